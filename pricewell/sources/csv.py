"""Positional CSV loads with null tokens and a reject table.

The source files carry one header line and optional double quotes; the
texts ``NULL``, ``null`` and the empty string mean null. Spark's CSV
reader takes a single null token, so every column is read as text, the
tokens are mapped to null, and each column is cast with ``try_cast``.
Rows with the wrong number of fields or a value that does not cast are
kept apart with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricewell.functions.columns import first_match
from pricewell.sources import schemas

# Texts that mean null in the source files.
NULL_TOKENS = ("", "NULL", "null")
CORRUPT = "_corrupt_record"


def load_csv(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """Read ``path`` as ``table``: (typed accepted rows, rejects with reason and raw line).

    Texts stay as they are, outer spaces included. With ``multi_line``, quoted
    texts may hold line breaks; each file is then read by one task.
    """
    target = schemas.schema(table)
    text_schema = StructType([StructField(f.name, StringType()) for f in target.fields]
                             + [StructField(CORRUPT, StringType())])
    raw = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT).option("quote", '"').option("multiLine", multi_line)
           .option("escape", '"').schema(text_schema).csv(path))
    cleaned = {}
    bad_rules = [(F.col(CORRUPT).isNotNull(), "MALFORMED_ROW")]
    for f in target.fields:
        text = F.col(f.name)
        value = F.when(text.isNull() | text.isin(*NULL_TOKENS), F.lit(None)).otherwise(text)
        typed = value.try_cast(f.dataType)
        cleaned[f.name] = typed
        bad_rules.append((value.isNotNull() & typed.isNull(), f"BAD_{f.name.upper()}"))
    tagged = raw.select(*[c.alias(n) for n, c in cleaned.items()],
                        first_match(bad_rules, None).cast("string").alias("reject_reason"),
                        F.coalesce(F.col(CORRUPT),
                                   F.concat_ws(",", *[F.col(f.name) for f in target.fields]))
                        .alias("raw_line"))
    accepted = tagged.filter(F.col("reject_reason").isNull()).select(*target.fieldNames())
    rejects = tagged.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), "reject_reason", "raw_line")
    return accepted, rejects
