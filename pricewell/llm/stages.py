"""Steps that several operators share: stored intermediate tables and row keys."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricewell.session import shared_dir, ship_package


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared folder and go on from there.

    What follows doesn't recompute it, also when executors are lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def python_ready(df: DataFrame) -> DataFrame:
    """Let the Python workers of a local session import this package."""
    ship_package(df.sparkSession)
    return df
