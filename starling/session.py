"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  AQE re-plans joins from runtime sizes (broadcasting only
# sides measured below the threshold), coalesces small shuffle partitions and splits
# skewed ones, which matters because one business can hold a tenth of all ratings.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WORK_DIR_KEY = "starling.work.dir"


def build_session(master: str = "local[*]", app_name: str = "starling",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be configured (a shared file system path); a job never
    falls back to a machine-local folder there.  In local mode an unset folder is created
    under the system temporary directory, which is what single-machine tests need.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="starling-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def work_dir(spark: SparkSession) -> str:
    """Folder for tables and files a job writes (predictions, quarantine, pairs).

    ``starling.work.dir`` wins when set; otherwise a per-session folder is made beside the
    checkpoints, so written outputs share the cluster's reliable storage.
    """
    configured = spark.conf.get(WORK_DIR_KEY, None)
    if configured:
        return configured
    base = ensure_checkpoint_dir(spark)
    path = base.rstrip("/") + "/starling-out-" + uuid.uuid4().hex[:12]
    spark.conf.set(WORK_DIR_KEY, path)
    return path


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh path for one written output of this run."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:8]}")
