"""Shared operator utilities for checkpointing, broadcasting models, and computing prefix sums."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from perkline.llm.arrays import Batches, column_to_numpy, lengths_to_offsets
from perkline.runtime import materialize, create_local_dataframe

# Delete shuffle files when their action finishes instead of waiting for garbage collection. Limit Arrow
# batches by byte size, since the default 10,000 rows can be very large when each row is a document.
_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Apply session settings that reduce disk and memory usage, restoring the originals on exit."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_CONF}
    try:
        for key, value in _LOW_RESOURCE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def checkpoint_step(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so it survives executor loss, and delete its shuffle files."""
    with frugally(df.sparkSession):
        return materialize(df, "zstd")


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its code, so executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def add_prefix_sum(
    df: DataFrame, order_by: Sequence[str | Column], value_expr: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of the integer SQL expression ``value_expr``.

    Rows are range-partitioned by ``order_by`` and each partition is summed in its own task, so skew
    in the leading sort key is not a problem. ``df`` is scanned twice and should be cheap to read.
    """
    sorted_df = df.selectExpr("*", f"bigint({value_expr}) AS _value").orderBy(*order_by)

    def sum_within_partition(batches: Batches) -> Batches:
        running_total = 0
        for batch in batches:
            prefix_sums = running_total + lengths_to_offsets(
                column_to_numpy(batch, "_value")
            )
            running_total = prefix_sums[-1]
            yield batch.append_column(output_col, pa.array(prefix_sums[:-1]))

    schema = StructType([*sorted_df.schema, StructField(output_col, LongType())])
    local_sums = checkpoint_step(
        sorted_df.mapInArrow(sum_within_partition, schema).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    return add_partition_offsets(local_sums, "_part", "_value", output_col).drop(
        "_part", "_value"
    )


def add_partition_offsets(
    df: DataFrame, partition_col: str, value_col: str, total_col: str
) -> DataFrame:
    """Convert ``total_col`` from a per-partition running total of ``value_col`` to a global one.

    Each partition is one task's output, so there are few enough to collect their totals to the driver.
    """
    totals = sorted(df.groupBy(partition_col).agg(F.sum(value_col)).collect())
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, f"{partition_col} int, _earlier bigint"
    )
    global_sums = df.join(F.broadcast(offsets_df), partition_col).withColumn(
        total_col, F.col(total_col) + F.col("_earlier")
    )
    return global_sums.select(*df.columns)
