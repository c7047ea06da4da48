"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Largest lookup (in rows) that joins may broadcast. Lookup tables beyond it
# are joined with a shuffle instead.
BROADCAST_MAX_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared, durable folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh temporary folder, which is then recorded in the setting; a
    cluster session without it is an error, since a machine-local folder would
    not survive the loss of an executor.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a shared folder")
        base = tempfile.mkdtemp(prefix="landfall-")
        spark.conf.set(CHECKPOINT_DIR_KEY, base)
    spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` rows."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a lookup only when its size is checked to be small."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
