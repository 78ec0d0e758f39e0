"""Writers for derived tables: full replacement and versioned appends.

Reruns never add rows twice. A derived table is replaced as a whole; a
versioned result (a model run or an optimization scenario) is written into
its own ``model_version=...`` (or ``scenario_id=...``) partition with
dynamic partition overwrite, so rerunning one version replaces that
version only and leaves the others in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored table.

    Reading the written files back cuts the lineage: later steps start from
    the stored rows instead of recomputing the plan that made them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_versioned(df: DataFrame, path: str, version: str, run_ts: Column | None = None,
                     version_col: str = "model_version",
                     time_col: str = "estimation_time") -> None:
    """Write ``df`` as one version of a versioned store.

    Rows are stamped with the version and the run time (timestamp without
    zone). Only the partition of that version is replaced.
    """
    ts = run_ts if run_ts is not None else F.localtimestamp()
    stamped = df.select(F.lit(version).alias(version_col), ts.cast("timestamp_ntz").alias(time_col),
                        *df.columns)
    (stamped.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(version_col)
     .parquet(path))


def read_version(spark: SparkSession, path: str, version: str,
                 version_col: str = "model_version") -> DataFrame:
    """Rows of one stored version; the filter prunes to its partition folder."""
    return spark.read.parquet(path).filter(F.col(version_col) == version)


def latest_version(store: DataFrame, version_col: str = "model_version",
                   time_col: str = "estimation_time") -> DataFrame:
    """Rows of the version with the greatest run time; ties go to the greatest version.

    The newest version is found by one ``max_by`` aggregate over the store
    and kept with a semi join, never by comparing version strings alone.
    """
    newest = store.groupBy().agg(
        F.max_by(F.col(version_col), F.struct(time_col, version_col)).alias("_v"))
    return store.join(F.broadcast(newest), F.col(version_col) == F.col("_v"),
                      "left_semi")


def input_fingerprint(spark: SparkSession, paths: list[str], salt: str = "") -> str:
    """A short digest of input datasets: every file's path, length and modification time."""
    import hashlib
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256(salt.encode())
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        folders, states = [path], []
        while folders:
            for f in fs.listStatus(folders.pop()):
                if f.isDirectory():
                    folders.append(f.getPath())
                else:
                    states.append(f"{f.getPath()}|{f.getLen()}|{f.getModificationTime()}")
        digest.update("\n".join([p, *sorted(states)]).encode())
    return digest.hexdigest()[:20]


def materialized(spark: SparkSession, path: str, build, partition_by: Sequence[str] = ()) -> DataFrame:
    """Read the table at ``path``, building and writing it first if it is absent.

    ``path`` should name the inputs' fingerprint, so a table is reused only
    for unchanged inputs. The table is written to a fresh sibling folder and
    renamed into place, so a reader never sees half a table; when two runs
    race, the first rename wins and both read the same rows.
    """
    import uuid
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    if not fs.exists(target):
        staging = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
        build().write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
        fs.mkdirs(target.getParent())
        # If another run published the same table first, the rename fails and
        # this copy stays beside it under its staging name.
        fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target)
    return spark.read.parquet(path)
