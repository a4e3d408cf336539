"""Spark session helpers shared by the jobs.

The library never creates machine-local scratch space on a cluster: folders for
checkpoints, saved models and streaming progress are taken from the session's
``spark.checkpoint.dir``, which a cluster points at shared storage. Only a session
with a local master may leave that setting out; it gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution with
# skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "fraudframe", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; only a local session may leave it unset.

    The local fallback is one folder per user under the system temporary
    directory, so saved models and streaming progress (keyed by a fingerprint
    of their input files) are reused by later sessions on the same machine.
    On a cluster each executor would write to its own disk, so an unset folder
    is an error there.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        import getpass
        import os

        current = os.path.join(tempfile.gettempdir(), f"fraudframe-{getpass.getuser()}")
        os.makedirs(current, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    return "/".join([base, *[p.strip("/") for p in parts]])


def fresh_work_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared checkpoint folder."""
    return work_path(spark, f"{label}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most this many rows at once to Python while the block runs its jobs.

    For rows that hold whole texts or long arrays: Spark keeps a few copies of a batch.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


__all__ = [
    "RECOMMENDED_CONF", "build_session", "ensure_checkpoint_dir", "work_path",
    "fresh_work_path", "path_exists", "arrow_batches", "materialize", "Scratch",
    "tables_fingerprint",
]


class Scratch:
    """Tables that one job writes to the shared folder and drops when it is done.

    ``save`` computes a table once and returns it read back, so several later steps
    share it and a lost executor rereads files instead of replaying the plan.
    Leaving the ``with`` block deletes the folder, so what the block returns must
    not read these tables any more (``checkpoint()`` it).
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = fresh_work_path(spark, label)

    def __enter__(self) -> Scratch:
        return self

    def save(self, df, name: str):
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def drop(self, name: str | None = None) -> None:
        """Delete one saved table, or all of them."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def __exit__(self, *error) -> None:
        self.drop()


def materialize(df):
    """Write ``df`` as Parquet under the shared checkpoint folder; read it back.

    Used where a costly intermediate (the prepared table) feeds several
    aggregations: it is computed once, in a single pass, and a lost executor
    re-reads the saved files instead of replaying the whole plan.
    """
    spark = df.sparkSession
    path = fresh_work_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def tables_fingerprint(spark: SparkSession, tables_dir: str, names) -> str:
    """A digest of the input files (names, sizes, modification times) of tables.

    Saved models and streaming progress are keyed by it, so changed inputs
    never reuse results computed from older files.
    """
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [tables_dir.rstrip("/")]
    for name in sorted(names):
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            parts.append(f"{name}:missing")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]
