"""Merkle manifest of a dataset: one root digest that vouches for every row.

Every row is a leaf. The leaves of a group (say, a language) stand in order;
each run of neighbouring ones is hashed into a node, runs of nodes into nodes
above them, up to the group's own root. The groups' roots are hashed into one
root in the same way. Levels are stored as node rows that name their parent.

A copy of the dataset is checked by a recursive query: from every leaf it
climbs to the root, takes along the digests beside its path and folds the
copy's digest with them. Leaves of one run share all that stands beside them
further up, so they climb in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.stages import stored
from pricewell.operators.relational import null_safe_join, numbered

FANOUT = 8
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT id, parent, slot, folds, digest, subroot, CAST(array() AS array<binary>) AS beside FROM {starts}
    UNION ALL
    SELECT climb.id, node.parent, node.slot,
           transform(climb.folds, fold -> unhex(sha2(array_join(transform(node.digests,
               (d, i) -> lower(hex(if(i = climb.slot, fold, d)))), ''), 256))),
           node.digest, coalesce(climb.subroot, node.subroot),
           concat(climb.beside, filter(node.digests, (d, i) -> i <> climb.slot))
    FROM climb JOIN {nodes} AS node ON climb.parent = node.id)
SELECT id, folds, digest AS root, subroot, beside FROM climb WHERE parent IS NULL
"""


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record, in lowercase hex.

    A null value is hashed as ``-``, any other as the length of its UTF-8
    bytes, a colon and the value as text, so no two records read alike.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined_digest(digests: Column) -> Column:
    """SHA-256 of digests written one after another in lowercase hex."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def hex_text(digests: Column) -> Column:
    return F.array_join(F.transform(digests, lambda d: F.lower(F.hex(d))), "")


def _linked(nodes: DataFrame, level: int, groups: int | None) -> DataFrame:
    """Add ``id``, ``parent``, ``slot`` (the place there) and, for a group's root, ``subroot``.

    ``nodes`` has ``tree``, ``at`` and ``digest`` of a level's nodes and ``size``,
    how many the tree has there. ``groups`` is the number of groups, or None
    in the tree over their roots.
    """
    scope = "root" if groups is None else "group"
    top = F.col("size") == 1
    parent = F.when(~top, F.concat_ws("/", F.lit(scope), "tree", F.lit(level + 1), F.expr(f"at div {FANOUT}")))
    slot = F.col("at")
    if groups is not None and groups > 1:
        parent = F.coalesce(parent, F.concat_ws("/", F.lit("root"), F.lit(0), F.lit(1), F.expr(f"tree div {FANOUT}")))
        slot = F.when(top, F.col("tree")).otherwise(slot)
    return nodes.select(
        "*", F.concat_ws("/", F.lit(scope), "tree", F.lit(level), "at").alias("id"), parent.alias("parent"),
        (slot % FANOUT).cast("int").alias("slot"),
        (F.lit(None) if groups is None else F.when(top, F.col("digest"))).cast("binary").alias("subroot"))


def _levels_above(nodes: DataFrame, level: int, size: int, groups: int | None) -> list[DataFrame]:
    """Stored node rows of all levels above ``nodes``, where the largest tree has ``size`` nodes."""
    made = []
    while size > 1:
        level, size = level + 1, -(-size // FANOUT)
        runs = (nodes.where("size > 1").groupBy("tree", "size", F.expr(f"at div {FANOUT}").alias("run"))
                .agg(F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"].alias("digests")))
        nodes = stored(_linked(runs.select("tree", F.col("run").alias("at"), F.ceil(F.col("size") / FANOUT).alias("size"),
                                           "digests", joined_digest(F.col("digests")).alias("digest")), level, groups))
        made.append(nodes)
    return made


def _climb(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ascend from ``starts`` to the root; the query may return rows for any number of leaves."""
    spark = starts.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return stored(spark.sql(CLIMB, starts=starts, nodes=nodes))
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def check_rows(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and check a copy of each row against it.

    ``leaves`` has ``row_id``, ``group`` (any value; null comes first), and
    ``leaf`` and ``claimed``, the digests of a row and of its copy in hex. A
    group's rows are ordered by ``row_id``, then digest. The result has
    ``row_id``, ``leaf``, ``subroot`` (the group's root), ``root``,
    ``proof_sha256`` (digest of the digests beside the path to the root),
    ``folded_root`` (from the copy's digest and those) and ``verified``.
    Repeated rows are leaves of their own. A single row is its group's root, and
    a single group's root is the root of all. An empty table gives an empty result.
    """
    leaves = stored(leaves.select("row_id", "group", F.unhex("leaf").alias("leaf"), F.unhex("claimed").alias("claimed")))
    trees = stored(numbered(leaves.groupBy("group").agg(F.count("*").alias("rows")),
                            [F.col("group").asc_nulls_first()], "tree", kind="long").withColumn("tree", F.col("tree") - 1))
    groups, largest = trees.agg(F.count("*"), F.coalesce(F.max("rows"), F.lit(0))).first()

    # The lowest nodes hold the rows themselves; each copy's digest is folded in its row's place.
    placed = numbered(leaves, ["row_id", "leaf", "claimed"], "at", within=["group"], kind="long")
    runs = (placed.groupBy("group", F.expr(f"(at - 1) div {FANOUT}").alias("run"))
            .agg(F.sort_array(F.collect_list(F.struct("at", "row_id", "leaf", "claimed"))).alias("members")))
    members, alone = F.col("members"), F.col("rows") == 1
    folds = F.transform(members, lambda m: F.when(alone, m["claimed"]).otherwise(joined_digest(
        F.transform(members, lambda o: F.when(o["at"] == m["at"], m["claimed"]).otherwise(o["leaf"])))))
    starts = stored(_linked(null_safe_join(runs, trees, ["group"]).select(
        "tree", F.col("run").alias("at"), F.ceil(F.col("rows") / FANOUT).alias("size"), "members", folds.alias("folds"),
        F.when(alone, members[0]["leaf"]).otherwise(joined_digest(members["leaf"])).alias("digest")), 1, groups))

    levels = [starts, *_levels_above(starts, 1, -(-largest // FANOUT), groups)]
    roots = reduce(DataFrame.union, [x.where("size = 1").select("tree", "digest") for x in levels])
    levels += _levels_above(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("at"), F.lit(groups).alias("size"),
                                         "digest"), 0, groups, None)
    levels[0] = starts.where("false").withColumn("digests", F.array("digest"))
    nodes = reduce(DataFrame.union, [x.select("id", "parent", "slot", "digests", "digest", "subroot") for x in levels])

    row = F.col("member")
    beside = F.filter(members, lambda o: o["at"] != row["at"])["leaf"]
    return (starts.select("id", "members").join(_climb(starts, nodes), "id")
            .select("*", F.posexplode("members").alias("i", "member"))
            .withColumn("fold", F.col("folds")[F.col("i")])
            .select(row["row_id"].alias("row_id"), *[F.lower(F.hex(c)).alias(name) for c, name in (
                        (row["leaf"], "leaf"), ("subroot", "subroot"), ("root", "root"))],
                    F.sha2(F.concat(hex_text(beside), hex_text(F.col("beside"))), 256).alias("proof_sha256"),
                    F.lower(F.hex("fold")).alias("folded_root"), (F.col("fold") == F.col("root")).alias("verified")))
