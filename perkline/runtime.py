"""Spark session utilities for shared temporary storage, small DataFrames and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perkline.functions.literals import identifier

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maximum number of rows to collect to the driver or broadcast when deciding by row count.
SMALL_TABLE_ROWS = 100_000

_SCRATCH_SCOPES: list[list[str]] = []
_VARIABLE_LENGTH_TYPES = ("string", "binary", "array", "map", "struct", "variant")

# Performance tuning only; results don't depend on these settings.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "perkline") -> SparkSession:
    """Get or create a SparkSession with ``SESSION_SETTINGS``. Resource sizing is left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="perkline-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared folder."""
    return f"{get_shared_folder(spark)}/perkline-{spark.sparkContext.applicationId}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under ``get_application_folder``."""
    path = f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    for scope_paths in _SCRATCH_SCOPES[-1:]:
        scope_paths.append(path)
    return path


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths that ``new_temp_path`` generated within the block.

    DataFrames built in the block can't be read afterwards, so results must be saved inside it.
    """
    _SCRATCH_SCOPES.append([])
    try:
        yield
    finally:
        for path in _SCRATCH_SCOPES.pop():
            _remove_temp_folder(spark, path)


def _remove_temp_folder(spark: SparkSession, path: str) -> None:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to Parquet in the shared folder.

    The copy survives executor loss. Unlike an RDD checkpoint, it supports column pruning on later
    reads and gives the optimizer accurate size statistics.
    """
    path = new_temp_path(df.sparkSession, "step")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_copy(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet-backed copy of ``df``, like ``materialize``, and delete it on exit."""
    spark = df.sparkSession
    path = new_temp_path(spark, "copy")
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        _remove_temp_folder(spark, path)


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a batch DataFrame, without reading any rows."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the session's broadcast threshold.

    The optimizer uses compressed file sizes, which understate highly repetitive data. Its estimate
    is therefore only used to rule out large DataFrames; any that appear small are measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold and measure_size_bytes(df) <= threshold


def measure_size_bytes(df: DataFrame) -> int:
    """Measure ``df`` as eight bytes per field plus the length of each string, binary or nested value."""
    variable_length_columns = [
        name for name, dtype in df.dtypes if dtype.startswith(_VARIABLE_LENGTH_TYPES)
    ]
    length_exprs = [
        f"coalesce(octet_length(string({identifier(name)})), 0)"
        for name in variable_length_columns
    ]
    row_bytes_expr = " + ".join([f"{8 * len(df.columns)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0]


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce to ``get_shuffle_parallelism`` partitions, to bound the number of sketches to merge."""
    return df.coalesce(get_shuffle_parallelism(df.sparkSession))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so that the optimizer knows its size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_if_small(
    df: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if head.num_rows <= max_rows else None


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a few independent Spark actions concurrently, so that their tasks share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
