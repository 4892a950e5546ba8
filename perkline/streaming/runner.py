"""Read tables as streams, and run streaming queries until all available data is processed."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from perkline.runtime import new_temp_path, is_local, materialize
from perkline.schemas import COLUMN_TYPES, to_ddl
from perkline.sources.tables import read_raw_table, table_path

# State is unbounded without a watermark, so keep it off-heap in RocksDB unless the session overrides this.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE_DEFAULTS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A replayed batch is split into one file per core, unless the files would have fewer rows than this.
MIN_ROWS_PER_FILE = 50_000

_QUERY_START_LOCK = threading.Lock()


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(to_ddl(COLUMN_TYPES[table_name]))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, folder: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches.

    Batches consist of whole files, so a table with too few files is first copied into smaller ones.
    """
    df = read_raw_table(spark, folder, table_name)
    path = table_path(folder, table_name)
    n_files = len(df.inputFiles())
    if n_files < max(n_batches, 2):
        path = new_temp_path(spark, f"{table_name}-replay")
        rows_per_batch = df.count() / n_batches
        rows_per_file = max(
            rows_per_batch / spark.sparkContext.defaultParallelism,
            min(rows_per_batch, MIN_ROWS_PER_FILE),
        )
        df.write.option("maxRecordsPerFile", math.ceil(rows_per_file)).parquet(path)
        n_files = len(spark.read.schema(df.schema).parquet(path).inputFiles())
    return read_parquet_stream(
        spark, path, table_name, max(round(n_files / n_batches), 1)
    )


def catch_up(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    """Process everything that has arrived since the checkpoint in ``folder``, then return."""
    with _QUERY_START_LOCK, _state_store_defaults(spark):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=f"{folder}/checkpoint"
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(
    stream_df: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Append each available row exactly once to the Parquet table ``folder/name``, and return the table."""
    spark = stream_df.sparkSession
    path = f"{folder}/{name}"
    writer = stream_df.writeStream.format("parquet").option("path", path)
    catch_up(
        spark, writer.partitionBy(partition_by) if partition_by else writer, folder
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[int, DataFrame], None],
    mode: str = "append",
) -> None:
    """Run ``catch_up``, passing each micro-batch's id and DataFrame to ``process_batch``.

    After an interruption the last batch is replayed with the same id, so ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_id, batch_df)
    )
    catch_up(stream_df.sparkSession, writer, folder)


def for_each_multi_table_batch(
    tables: Mapping[str, DataFrame],
    folder: str,
    process_batch: Callable[[int, dict[str, DataFrame]], None],
) -> None:
    """Run ``for_each_batch`` over several tables, passing ``process_batch`` the new rows keyed by table name.

    Static tables are delivered in full with the first batch.
    """
    streams = {name: df for name, df in tables.items() if df.isStreaming}
    # Each materialized file holds one table's rows, so Parquet statistics on ``_table`` let readers skip the others.
    tagged_streams = [
        df.selectExpr(f"'{name}' AS _table", f"struct(*) AS {name}")
        for name, df in streams.items()
    ]

    def dispatch_batch(batch_id: int, batch_df: DataFrame) -> None:
        materialized_df = materialize(batch_df)
        batch_dfs = {
            name: df.limit(0) if batch_id else df for name, df in tables.items()
        }
        batch_dfs |= {
            name: materialized_df.filter(f"_table = '{name}'").select(f"{name}.*")
            for name in streams
        }
        process_batch(batch_id, batch_dfs)

    for_each_batch(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_streams),
        folder,
        dispatch_batch,
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a starting query copies the session config."""
    defaults = (
        {}
        if spark.conf.get(STATE_STORE_PROVIDER_KEY, None)
        else dict(STATE_STORE_DEFAULTS)
    )
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is excessive in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
