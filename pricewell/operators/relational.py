"""Generic relational building blocks: latest row per key, row numbers, filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.session import shared_dir


# So many rows can be grouped in one task's memory, even where each is a group of its own.
ROWS_PER_TASK = 200_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   n: int = 1, rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows per key under ``order``.

    ``row_number() <= n`` is planned as a WindowGroupLimit: a partial top-n
    runs in every map task before the shuffle, so a hot key sends at most
    ``n`` rows per task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to as many tasks as can group them in memory.

    Counting distinct values keeps each of them until all rows of a task are
    read. That spills where tasks take as much as a file holds. Groups that
    include ``keys`` are made without another shuffle.
    """
    tasks = max(rows.count() // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)


def different(c: str) -> Column:
    """Number of different values, without nulls, in groups that are small.

    Unlike several ``count_distinct`` in one aggregation it doesn't copy the
    rows for each of them, nor shuffle rows again that :func:`dealt` has dealt.
    """
    return F.size(F.collect_set(c)).cast("bigint")


def numbered(df: DataFrame, order: Sequence[Column | str], name: str,
             within: Sequence[str] = (), kind: str = "int") -> DataFrame:
    """Number rows from 1 in one order, without gathering them in one task.

    Rows are sorted over many tasks and numbered within each; then every task's
    rows get the number of rows before them. With ``within``, every group of
    rows with the same values there is numbered on its own, however large it is;
    null counts as a value.
    """
    shared_dir(df.sparkSession)
    placed = (df.sort(*[F.col(c).asc_nulls_first() for c in within], *order)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    placed = placed.withColumn("_part", F.shiftright("_at", 33))
    # One row per task of the sort and group in it.
    sizes = placed.groupBy("_part", *within).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = sizes.select("_part", *within, (F.sum("_rows").over(Window.partitionBy(*within).orderBy("_part"))
                                             - F.col("_rows") - F.col("_first")).alias("_before"))
    return (null_safe_join(placed, before, ["_part", *within])
            .withColumn(name, (F.col("_before") + F.col("_at") + 1).cast(kind))
            .drop("_part", "_at", "_before").select(*df.columns, name))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join where null keys match null keys, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def slice_rows(df: DataFrame, where: dict | None = None, not_null: Sequence[str] = (),
               positive: Sequence[str] = (), like: dict[str, str] | None = None) -> DataFrame:
    """Optional filters: equality, ``IN`` for lists, ``IS NULL`` for None;
    case-sensitive ``LIKE`` patterns in ``like``; then not-null and positivity
    checks. Every condition is a native predicate, so it reaches
    the Parquet scan where the column allows."""
    out = df
    for name, value in (where or {}).items():
        c = F.col(name)
        if value is None:
            out = out.filter(c.isNull())
        elif isinstance(value, (list, tuple, set, frozenset)):
            out = out.filter(c.isin(*value))
        else:
            out = out.filter(c == value)
    for name, pattern in (like or {}).items():
        out = out.filter(F.col(name).like(pattern))
    for name in not_null:
        out = out.filter(F.col(name).isNotNull())
    for name in positive:
        out = out.filter(F.col(name) > 0)
    return out


def in_period(lines: DataFrame, first: Column, last: Column) -> DataFrame:
    """Lines ordered from ``first`` to ``last``, both included.

    Where the lines are stored by ``order_month``, only those months are read.
    """
    day = F.col("order_date")
    if "order_month" in lines.columns:
        month = F.col("order_month")
        lines = lines.where((month >= F.trunc(first, "month")) & (month <= F.trunc(last, "month")))
    return lines.where((day >= first) & (day <= last))
