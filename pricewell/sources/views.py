"""Input tables as named views, and parameterized SQL over them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewell.sources import schemas
from pricewell.sources.tables import read_table


def register_views(spark: SparkSession, base_dir: str,
                   names: Sequence[str] | None = None) -> list[str]:
    """Register each input table as a temporary view of the same name."""
    names = list(names or schemas.TABLES)
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
    return names


def run_sql(spark: SparkSession, text: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run SQL with named parameters (``:name`` markers), never by pasting values into text."""
    return spark.sql(text, args=dict(args or {}))
