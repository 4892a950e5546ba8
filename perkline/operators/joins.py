"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle. Here one input is nearly always an aggregate, so skewed keys are detected by sampling and
salted: their rows are distributed across salt buckets, and matching rows on the other side are
replicated to every bucket. Sampling affects only partitioning, never the join result.

A side is broadcast only after a size check. Every other join uses an explicit strategy hint, because
the planner would otherwise broadcast large tables that compress well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import identifier
from perkline.runtime import (
    SMALL_TABLE_ROWS,
    collect_if_small,
    fits_broadcast,
    get_shuffle_parallelism,
)

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20

# Salt buckets are hash-partitioned, so they must be much smaller than a partition to balance the load.
SALTS_PER_PARTITION = 16

COPIES_PER_CHUNK = 10_000

Keys = str | Sequence[str]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "inner",
    fits: bool | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key (inner, left, semi or anti join).

    ``fits`` is an optional precomputed ``fits_broadcast`` result for the lookup or a table at least as large.
    """
    keys = _as_list(on)
    if fits_broadcast(lookup_df) if fits is None else fits:
        return df.join(F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, find_skewed_keys(df, keys), None, how)


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` exists in ``other``, preserving duplicates. Null keys never match."""
    distinct_keys = other.select(key).dropna().distinct()
    return lookup_join(df, distinct_keys, key, "left_semi").select(
        *map(identifier, df.columns)
    )


def many_to_many_join(left: DataFrame, right: DataFrame, on: Keys) -> DataFrame:
    """Inner join two DataFrames that may both have duplicate or skewed keys."""
    keys = _as_list(on)
    if fits_broadcast(right) and fits_broadcast(left):
        # Even small inputs can have a large fan-out, so repartition to avoid joining in a single task.
        repartitioned_df = left.repartition(
            left.sparkSession.sparkContext.defaultParallelism
        )
        return repartitioned_df.join(F.broadcast(right), keys)
    return salted_join(
        left, right, keys, find_skewed_keys(left, keys), find_skewed_keys(right, keys)
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Counts are chunked and repartitioned before exploding, so a large count is spread across tasks.
    """
    count = identifier(count_col)
    other_cols = [identifier(name) for name in df.columns if name != count_col]
    chunks = df.filter(f"{count} > 0").selectExpr(
        *other_cols,
        f"explode(sequence(bigint({count}), 1, -{COPIES_PER_CHUNK})) AS {count}",
    )
    repartitioned_df = chunks.repartition(get_shuffle_parallelism(df.sparkSession))
    explode_sql = f"explode(sequence(1, least({count}, {COPIES_PER_CHUNK}))) AS {count}"
    return repartitioned_df.selectExpr(*other_cols, explode_sql).select(*other_cols)


def find_skewed_keys(df: DataFrame, on: Keys) -> DataFrame | None:
    """Return skewed keys with their salt bucket counts (``_slices``), or None if there are none.

    A key is skewed if its rows would fill over half a shuffle partition. The number of such keys is
    at most twice the partition count, which bounds the broadcast size.
    """
    keys = _as_list(on)
    n_partitions = get_shuffle_parallelism(df.sparkSession)
    sample = df.select(*keys).dropna().sample(fraction=SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    partition_load = F.try_divide(
        F.col("_rows") * n_partitions, counts.agg(F.sum("_rows")).scalar()
    )
    skewed_keys = (
        counts.withColumn("_filled", partition_load)
        .filter(f"_filled > 0.5 AND _rows > {MIN_SAMPLED_ROWS}")
        .selectExpr(
            *map(identifier, keys),
            f"int(ceil(_filled * {SALTS_PER_PARTITION})) AS _slices",
        )
    )
    arrow_table = skewed_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, skewed_keys.schema)
        if arrow_table.num_rows
        else None
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Keys,
    left_skewed_keys: DataFrame | None,
    right_skewed_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join two batch or streaming DataFrames, salting each side's keys from ``find_skewed_keys``.

    Salting the right side replicates left rows, which is correct only for an inner join.
    """
    keys, salt_cols = _as_list(on), []
    # Salt each side before replicating it, while its rows are still in their source positions.
    if right_skewed_keys is not None:
        right = _add_salt(right, right_skewed_keys, keys, "_right_slice")
    if left_skewed_keys is not None:
        left = _add_salt(left, left_skewed_keys, keys, "_left_slice")
        right = _replicate_per_salt(right, left_skewed_keys, keys, "_left_slice")
        salt_cols.append("_left_slice")
    if right_skewed_keys is not None:
        left = _replicate_per_salt(left, right_skewed_keys, keys, "_right_slice")
        salt_cols.append("_right_slice")
    return left.join(right.hint("merge"), [*keys, *salt_cols], how).drop(*salt_cols)


def summary_join(
    df: DataFrame,
    summary_df: DataFrame,
    on: Keys,
    how: str = "inner",
    max_rows: int = SMALL_TABLE_ROWS,
) -> DataFrame:
    """Join an aggregate with one row per key, such as one per segment, to its detail rows.

    The planner can't tell that such an aggregate is small, so its row count is checked first. It is
    broadcast if it has at most ``max_rows`` rows; otherwise this falls back to ``lookup_join``.
    """
    collected = collect_if_small(summary_df, max_rows)
    if collected is None:
        return lookup_join(df, summary_df, on, how)
    local_df = df.sparkSession.createDataFrame(collected, summary_df.schema)
    return df.join(F.broadcast(local_df), _as_list(on), how)


def with_global_aggregates(df: DataFrame, *agg_exprs: str) -> DataFrame:
    """Add named global SQL aggregates to every row without the single-partition shuffle of ``OVER ()``."""
    totals = df.selectExpr(f"struct({', '.join(agg_exprs)})").scalar()
    return df.withColumn("_totals", totals).select(
        *map(identifier, df.columns), "_totals.*"
    )


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _add_salt(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str], salt_col: str
) -> DataFrame:
    """Assign each row to one of its key's salt buckets.

    The salt is derived from row position rather than content, so exact duplicates are distributed
    too. The position must be deterministic so that a retried task assigns the same salts.
    """
    if df.isStreaming:
        indexed_df = _mark_skewed_keys(_with_stream_position(df), skewed_keys, keys)
    else:
        indexed_df = _with_sorted_position(_mark_skewed_keys(df, skewed_keys, keys))
    salt_sql = "int(pmod(xxhash64(_position), coalesce(_slices, 1)))"
    return indexed_df.selectExpr(
        *map(identifier, df.columns), f"{salt_sql} AS {salt_col}"
    )


def _with_sorted_position(marked_df: DataFrame) -> DataFrame:
    """Add a row ``_position`` per partition, sorting skewed rows first as shuffle order is nondeterministic."""
    content_sql = _row_content_sql(marked_df)
    return (
        marked_df.selectExpr(
            "*", f"nvl2(_slices, xxhash64({content_sql}), NULL) AS _digest"
        )
        .sortWithinPartitions("_digest", F.expr(f"nvl2(_slices, {content_sql}, NULL)"))
        .selectExpr("*", "monotonically_increasing_id() AS _position")
    )


def _with_stream_position(df: DataFrame) -> DataFrame:
    """Add ``_position`` from the Parquet file name and row index, since a stream can't be sorted.

    Falls back to the partition ID and row content if file metadata is unavailable.
    """
    try:
        return df.selectExpr(
            "*", "struct(_metadata.file_name, _metadata.row_index) AS _position"
        )
    except AnalysisException:
        return df.selectExpr(
            "*", f"struct(spark_partition_id(), {_row_content_sql(df)}) AS _position"
        )


def _row_content_sql(df: DataFrame) -> str:
    """Return SQL for a struct of all columns, casting maps to strings so it can be hashed and sorted."""
    fields = (
        f"string({identifier(c)})" if "map<" in dtype else identifier(c)
        for c, dtype in df.dtypes
    )
    return f"struct({', '.join(fields)})"


def _replicate_per_salt(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str], salt_col: str
) -> DataFrame:
    """Replicate each row once per salt bucket of its key."""
    salts_sql = "explode(sequence(0, coalesce(_slices, 1) - 1))"
    return _mark_skewed_keys(df, skewed_keys, keys).selectExpr(
        *map(identifier, df.columns), f"{salts_sql} AS {salt_col}"
    )


def _mark_skewed_keys(
    df: DataFrame, skewed_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Add the salt bucket count (``_slices``) for each row's key, or null if the key isn't skewed."""
    return df.join(F.broadcast(skewed_keys), keys, "left")
