"""Session construction and the shared working folder.

Jobs that persist tables (raw tables, quarantine, stream progress) write under
a root folder. On a cluster that root must be shared storage, so it is taken
from the session's ``spark.checkpoint.dir``; a local default is only set when
the session has none (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast decisions, partition coalescing and skew-join splitting).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "terrapulse") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="terrapulse-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession, name: str | None = None) -> str:
    """A fresh folder under the shared checkpoint folder for one job run.

    Each call gets its own sub-folder, so concurrent or repeated runs never
    touch each other's files.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    leaf = name or "run"
    return f"{base}/terrapulse/{leaf}-{uuid.uuid4().hex[:12]}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within this, many folders or files are listed in a few tasks for each core.

    By default each of them gets a task of its own, up to 10,000; starting these takes
    far longer than the listing. The session's setting is put back at the end.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme for code that must touch the local file system."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    return uri


def send_by_value(module) -> None:
    """Serialize a module's functions by value when they run on executors.

    Executor Python workers may not have this package installed; functions of
    a module registered here travel with the task (public cloudpickle API),
    so ``mapInPandas``/``applyInPandas`` kernels need nothing on the workers
    but NumPy, pandas and the standard library.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
