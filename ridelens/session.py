"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stream deduplication must remember every ride key ever seen (copies may
    # arrive at any time), so state lives in RocksDB on local disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ridelens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Input bytes per shuffle partition that jobs aim for; AQE merges partitions that turn out small.
INPUT_BYTES_PER_SHUFFLE_PARTITION = 512 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths`` (missing paths count 0)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            total += fs.getContentSummary(hpath).getLength()
    return total


def size_shuffle_partitions(spark: SparkSession, paths: list[str],
                            bytes_per_partition: int = INPUT_BYTES_PER_SHUFFLE_PARTITION) -> int:
    """Raise ``spark.sql.shuffle.partitions`` to one partition per ``bytes_per_partition`` of input.

    The setting is only ever raised: adaptive execution merges partitions that
    turn out small, but cannot split a partition that is too large for a task
    (outside skewed joins).  Returns the setting in force.
    """
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = -(-input_bytes(spark, paths) // bytes_per_partition)
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
        return wanted
    return current


#: Rows of whole texts that travel to a Python worker at a time.
TEXT_ROWS_PER_BATCH = 1000


def bound_text_batches(spark: SparkSession) -> None:
    """Have at most ``TEXT_ROWS_PER_BATCH`` rows sent to a Python worker at a time.

    A batch of whole texts is held several times over, by Spark and by the worker.
    The setting is only ever lowered.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXT_ROWS_PER_BATCH:
        spark.conf.set(name, str(TEXT_ROWS_PER_BATCH))


def checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Lineage is cut only with reliable checkpoints in that shared folder; the
    library never invents a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def default_output_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job writes when the caller names none.

    It lies under the session's warehouse folder and is keyed by the input
    folder, so runs over different inputs never read each other's tables.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return f"{warehouse.rstrip('/')}/ridelens/{key}"


@contextmanager
def run_folder(spark: SparkSession, data_dir: str, output_dir: str | None, job: str) -> Iterator[str]:
    """A new folder for the tables of one run of ``job``, named by a pointer once the run is complete.

    Runs never write where another one reads or writes, so jobs may run side by
    side, and a run that stops half-way leaves the earlier tables as they were.
    ``latest_run`` tells the folder of the last complete run.
    """
    root = output_dir or default_output_dir(spark, data_dir)
    folder = f"{root}/{job}/run-{uuid.uuid4().hex}"
    yield folder
    replace_file(spark, f"{root}/{job}/latest", folder)


def latest_run(spark: SparkSession, data_dir: str, output_dir: str | None, job: str) -> str | None:
    """Folder of the last complete run of ``job``, if there is one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{output_dir or default_output_dir(spark, data_dir)}/{job}/latest")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.text(path.toString()).first()[0]


#: How often a file is put in place of one that other runs replace at the same moment.
REPLACE_TRIES = 20


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file in one step: readers see the old content or the new, never a part."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target, new = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    conf = spark._jsc.hadoopConfiguration()
    stream = new.getFileSystem(conf).create(new)
    stream.write(bytearray(text.encode()))
    stream.close()
    overwrite = getattr(hadoop, "Options$Rename").OVERWRITE
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    options[0] = overwrite
    files = hadoop.FileContext.getFileContext(new.getFileSystem(conf).getUri(), conf)
    for tries_left in reversed(range(REPLACE_TRIES)):
        try:
            return files.rename(new, target, options)
        except Py4JJavaError as error:
            # Some file systems replace in two steps; another writer's file may appear between them.
            if not tries_left or "FileAlreadyExistsException" not in str(error.java_exception):
                raise


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends, as nothing reads them after a checkpoint."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
