"""Session settings and the shared working folder.

The jobs lean on adaptive query execution: skewed order keys (one
distributor account holds about a tenth of all lines) are split by the
skew-join rule, and small shuffle partitions are coalesced.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoints of staged intermediate tables are deleted once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "pricewell",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for job outputs and stream checkpoints that every executor sees.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own under the temp directory,
    which is then also registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
            "spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="pricewell-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def cache_dir(spark: SparkSession) -> str:
    """Folder for tables stored per state of their inputs.

    ``spark.pricewell.cacheDir`` names a folder that outlives one
    application (for scheduled pipelines); by default the tables live in the
    application's shared folder.
    """
    configured = spark.conf.get("spark.pricewell.cacheDir", None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/cache"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used by local file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers.

    Grouped Python stages (``mapInPandas``, Pandas UDFs) call into this
    package on the executors. On a cluster the package ships with the
    application (``spark-submit --py-files`` or an installed wheel), so
    nothing is done there. A local session may start its workers from any
    folder, so once per application the package is zipped and handed to
    ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="pricewell-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "pricewell"), "zip",
                                  root_dir=os.path.dirname(pkg_dir),
                                  base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
