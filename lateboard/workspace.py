"""Spark session utilities used by all jobs: shared storage, checkpoints and concurrent actions."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lateboard.sources.files import create_file, find_paths, remove_at_exit, remove_now

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")

_checkpoint_dir_lock = threading.Lock()
_batch_lock = threading.Lock()
_batch_limit_ref_counts: Counter[SparkSession] = Counter()
_original_batch_limits: dict[SparkSession, str | None] = {}
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder that lasts until
    the process ends.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or active_dir
            or _get_local_checkpoint_dir(sc.master)
        )
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _get_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="lateboard-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss. Partitions are preserved."""
    get_checkpoint_dir(df.sparkSession)
    # toDF assigns new expression IDs to the columns, so joining the result back to its source is unambiguous.
    return df.toDF(*df.columns).checkpoint(eager=True)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that scans of a large result benefit from column pruning.

    The files are deleted on process exit, or when the enclosing :func:`scratch_scope` exits.
    """
    spark = df.sparkSession
    path = f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    df.write.parquet(path)
    remove_at_exit(spark, path)
    if scope := _scope.get():
        scope.callback(remove_now, spark, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch Parquet tables that the current thread wrote within this context."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def limit_arrow_batch_bytes(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap Arrow batches sent to Python workers at roughly ``n_bytes``, regardless of row width.

    An existing lower limit is preserved. Contexts may overlap; the last one to exit restores the original setting.
    """
    with _batch_lock:
        current_limit = spark.conf.get(BATCH_BYTES_SETTING, None)
        if current_limit is None or _parse_byte_size(current_limit) > n_bytes:
            spark.conf.set(BATCH_BYTES_SETTING, n_bytes)
        _original_batch_limits.setdefault(spark, current_limit)
        _batch_limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _batch_lock:
            _batch_limit_ref_counts[spark] -= 1
            if not _batch_limit_ref_counts[spark]:
                del _batch_limit_ref_counts[spark]
                if (original_limit := _original_batch_limits.pop(spark)) is None:
                    spark.conf.unset(BATCH_BYTES_SETTING)
                else:
                    spark.conf.set(BATCH_BYTES_SETTING, original_limit)


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``500``, ``64m`` or ``1GB``, to a number of bytes."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def broadcast_file(spark: SparkSession, chunks: Iterable[bytes]) -> str:
    """Distribute a file of bounded size to all executors and return its name for ``SparkFiles.get``.

    Python workers can all memory-map one file, whereas each loads its own copy of a broadcast variable. The source
    file stays in the checkpoint directory until process exit so that executors added later can fetch it.
    """
    file_name = f"broadcast-{uuid.uuid4().hex}"
    path = f"{get_checkpoint_dir(spark)}/{file_name}"
    create_file(spark, path, chunks)
    remove_at_exit(spark, path)
    # find_paths qualifies the path with its file system scheme. Without one, Spark would treat it as a local file.
    spark.sparkContext.addFile(*find_paths(spark, path))
    return file_name


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame before expensive per-row work if at least half the cores would be idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as model parameters, using Arrow to avoid Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, tasks: Mapping[Key, Callable[[], Result]], max_workers: int = 8
) -> dict[Key, Result]:
    """Run independent Spark actions in a thread pool and return their results by key.

    On the first failure, cancel any pending tasks and propagate the exception.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(task))
            for key, task in tasks.items()
        }
        wait(futures.values(), return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return {key: future.result() for key, future in futures.items()}
