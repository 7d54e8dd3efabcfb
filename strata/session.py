"""Session settings and run-wide constants."""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile

from pyspark.sql import SparkSession

# Load time stamped on every silver row, and the day reports measure ages and
# recency against.  One fixed value keeps reruns identical.
LOAD_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0)
REPORT_DATE = _dt.date(2025, 1, 1)

# Settings the jobs rely on: ANSI arithmetic (overflow and bad casts fail
# loudly), adaptive execution (runtime coalescing, skew splitting and
# broadcast choice) and a pinned UTC session zone for timestamp_ntz maths.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage (dense surrogate keys, stored dimensions,
    streaming state) write below it, so it must be a folder every executor
    can reach.  It is read from the session (``spark.checkpoint.dir``).  Only a
    single-machine ``local`` session without one gets a fresh private folder;
    on a cluster a missing setting is an error.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if not directory and spark.sparkContext.master.startswith("local"):
            directory = tempfile.mkdtemp(prefix="strata-checkpoint-")
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir to a "
            "shared folder every executor can reach")
    return directory.rstrip("/")


def storage_root(spark: SparkSession, folder: str) -> str:
    """Where the tables made from the extracts in ``folder`` are stored.

    It lies in the shared folder that ``spark.checkpoint.dir`` names and is the same in every session,
    so a job finds what its earlier runs stored.  Without that setting it lasts as long as the session.
    """
    base = checkpoint_root(spark)
    base = (spark.conf.get("spark.checkpoint.dir", None) or base).rstrip("/")
    return f"{base}/strata-store/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
