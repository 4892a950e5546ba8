"""Helpers for converting rows to weighted points and aggregating over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import identifier

# Partial sums from up to this many partitions are merged on the driver; more are merged by a shuffle.
MAX_FAN_IN = 64


def axis_names(dimensions: int) -> list[str]:
    """Return the internal column names for a point's coordinates."""
    return [f"_x{axis}" for axis in range(dimensions)]


def alias_as_axes(coordinates: Sequence[str]) -> list[str]:
    """Return SQL expressions that cast ``coordinates`` to double and alias them to ``axis_names``."""
    return [
        f"double({identifier(name)}) AS _x{axis}"
        for axis, name in enumerate(coordinates)
    ]


def distinct_points(
    df: DataFrame, coordinates: Sequence[str], key: str, apart_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate rows into points, with the row count as ``weight`` and minimum key as ``point_id``.

    Many users have identical features, so deduplicating prevents partition skew. ``apart_by`` lists
    extra grouping columns. ``key`` is an integer column, and rows with the same key must map to the
    same point.
    """
    return (
        df.selectExpr(
            *alias_as_axes(coordinates), *apart_by, f"bigint({identifier(key)}) AS _key"
        )
        .groupBy(*axis_names(len(coordinates)), *apart_by)
        .agg(F.expr("min(_key) AS point_id"), F.expr("count(*) AS weight"))
    )


def seeded_uniform(key: str, seed: int) -> str:
    """Return SQL for a uniform pseudorandom number in (0, 1] that depends only on the key and seed."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}L, {identifier(key)}), 11) + 1) / {2**53}D"
    )


def batch_to_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Stack the given columns of an Arrow batch into a 2D NumPy array."""
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in columns]
    )


def ids_to_arrow(ids: np.ndarray) -> pa.Array:
    """Convert ids to an Arrow int64 array, mapping NaN back to null."""
    return pa.array(ids, pa.int64(), from_pandas=True)


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    n_partitions: int,
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting arrays of ``shape`` in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = sum(map(batch_fn, batches), np.zeros(shape))
        yield pa.record_batch({"partial": [partial.ravel()]})

    partials = df.mapInArrow(sum_partition, "partial array<double>")
    total = np.zeros(shape).ravel()
    if n_partitions <= MAX_FAN_IN:
        for (partial,) in partials.collect():
            total += partial
    else:
        for pos, value in (
            partials.select(F.posexplode("partial")).groupBy("pos").sum("col").collect()
        ):
            total[pos] = value
    return total.reshape(shape)
