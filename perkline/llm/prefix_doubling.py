"""Rank suffixes by their leading bytes using prefix doubling (Manber and Myers, 1993).

Suffixes are first ranked by a short prefix. Each round then pairs a position's rank with the rank at a
fixed offset, sorts the pairs in Spark, and assigns equal pairs the same new rank, doubling the prefix
length the ranks represent. Positions with a unique rank are discarded (Dementiev et al., 2008).
Iteration stops when no positions remain or the target length is reached.

Only equality matters here, so a rank is the first position with the same prefix. Within a repeated
passage, consecutive positions therefore have consecutive ranks. Each such *run* of ``count`` positions
is encoded as one row, so the cost of a round scales with the number of edits rather than bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.llm.arrays import (
    Batches,
    to_binary_array,
    rebatch_by_size,
    flatten_bytes,
    to_list_array,
    column_to_numpy,
    lengths_to_offsets,
    slice_by_budget,
    concat_ranges,
    run_offsets,
    rebatch_by_group,
)
from perkline.llm.minimizers import (
    MinimizerSegments,
    segment_by_minimizer,
    doubling_steps,
)
from perkline.llm.steps import checkpoint_step
from perkline.operators.joins import lookup_join

# A position packs the piece number into the high bits and the offset within the piece into this many low bits.
OFFSET_BITS = 20

# Initial ranks cover this many bytes and are computed in buckets that share a minimizer.
SEED_BYTES = 32
SEED_ANCHOR_BYTES = 12

# A bucket with more segments than this is skewed: it is deduplicated and, if necessary, split.
BUCKET_SIZE = 20_000

# Runs of rank pairs are bucketed by their first rank in blocks of this size, which bounds the bucket size.
BLOCK = 128

_BYTES_PER_BATCH = 1 << 20
_POSITIONS_PER_BATCH = 1 << 16

KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]


def find_repeated_prefixes(
    pieces: DataFrame, prefix_length: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return runs (``position``, ``rank``, ``count``) of positions whose next ``prefix_length`` bytes are repeated.

    ``pieces`` must have a unique ``piece`` number per row and ``content`` under ``2**OFFSET_BITS`` bytes.
    Prefixes never cross piece boundaries.
    """
    seed_bytes = min(SEED_BYTES, prefix_length)
    runs = _compute_initial_ranks(pieces, seed_bytes, bucket_size)
    for step in doubling_steps(seed_bytes, prefix_length):
        pairs = checkpoint_step(_build_rank_pairs(runs, step))
        if pairs.isEmpty():
            return pairs.select("position", "rank", "count")
        runs = _rerank(pairs)
    return runs


def _compute_initial_ranks(
    pieces: DataFrame, seed_bytes: int, bucket_size: int
) -> DataFrame:
    """Rank all positions by an exact comparison of their first ``seed_bytes`` bytes.

    Segments in non-skewed buckets are shuffled with their ``positions``. Skewed buckets are ranked
    without them and joined back afterwards.
    """

    def extract_prefixes(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_bytes(batch["content"])
        return sliding_window_view(data, seed_bytes)[
            concat_ranges(offsets[:-1], column_to_numpy(batch, "count"))
        ]

    def rank_segments(df: DataFrame, key_col: str) -> DataFrame:
        return _rank_positions(
            df.selectExpr("*", f"length(content) - {seed_bytes - 1} AS count"),
            ["bucket"],
            [key_col],
            extract_prefixes,
        )

    segments = checkpoint_step(_segment_pieces(pieces, seed_bytes))
    bucket_stats = segments.groupBy("bucket").agg(
        F.expr(f"sum(copies) > {bucket_size} AS busy"),
        F.expr(f"count(*) > {bucket_size} AS varied"),
    )
    flagged = lookup_join(
        segments, checkpoint_step(bucket_stats.filter("busy")), "bucket", "left"
    )
    unskewed_runs = rank_segments(
        flagged.filter("busy IS NULL").select(*segments.columns), "positions"
    )
    skewed = checkpoint_step(_split_skewed_buckets(flagged.filter("busy"), seed_bytes))
    skewed_runs = checkpoint_step(
        rank_segments(_deduplicate_segments(skewed, ["bucket", "content"]), "content")
    )
    all_runs = unskewed_runs.unionByName(
        lookup_join(skewed, skewed_runs, "content").select("positions", "runs")
    )
    return _to_absolute_runs(
        all_runs.selectExpr("explode(positions) AS position", "runs")
    )


def _segment_pieces(pieces: DataFrame, seed_bytes: int) -> DataFrame:
    """Split pieces into segments, each with its first ``position`` and all its ``positions`` within a batch.

    Similar pieces tend to share their smallest minimizer, so sorting by it puts most duplicates in one batch.
    """

    def segment_batches(
        batches: Batches,
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, MinimizerSegments]]:
        for batch in rebatch_by_size(batches, "content", _BYTES_PER_BATCH):
            data, offsets = flatten_bytes(batch["content"])
            yield batch, data, offsets, segment_by_minimizer(
                data, offsets, seed_bytes, min(SEED_ANCHOR_BYTES, seed_bytes)
            )

    def add_smallest_minimizer(batches: Batches) -> Batches:
        for batch, _, _, (row_idx, _, _, minimizer) in segment_batches(batches):
            yield batch.append_column(
                "least",
                pa.array(np.minimum.reduceat(minimizer, run_offsets(row_idx)[:-1])),
            )

    def extract_segments(batches: Batches) -> Batches:
        for batch, data, offsets, (row_idx, start, count, minimizer) in segment_batches(
            batches
        ):
            sizes = count + seed_bytes - 1
            contents = to_binary_array(
                data[concat_ranges(start, sizes)], lengths_to_offsets(sizes)
            ).dictionary_encode()
            order = np.argsort(contents.indices.to_numpy(), kind="stable")
            group_offsets = run_offsets(contents.indices.to_numpy()[order])
            position = (
                (column_to_numpy(batch, "piece")[row_idx] << OFFSET_BITS)
                + start
                - offsets[row_idx]
            )
            bucket = (minimizer[order[group_offsets[:-1]]] >> 16).astype(np.int32)
            columns = [
                bucket,
                contents.dictionary,
                to_list_array(position[order], group_offsets),
            ]
            yield pa.record_batch(columns, ["bucket", "content", "positions"])

    return (
        pieces.select("piece", "content")
        .filter(f"length(content) >= {seed_bytes}")
        .mapInArrow(
            add_smallest_minimizer, "piece bigint, content binary, least bigint"
        )
        .hint("rebalance", "least")
        .sortWithinPartitions("least")
        .mapInArrow(
            extract_segments, "bucket int, content binary, positions array<bigint>"
        )
        .selectExpr(
            "*", "array_min(positions) AS position", "bigint(size(positions)) AS copies"
        )
    )


def _split_skewed_buckets(segments: DataFrame, seed_bytes: int) -> DataFrame:
    """Split segments in high-cardinality (``varied``) buckets into single prefixes, rebucketed by their hash."""
    prefix_sql = f"substr(content, at + 1, {seed_bytes})"
    return segments.selectExpr(
        "*",
        f"explode(sequence(0, if(varied, length(content) - {seed_bytes}, 0))) AS at",
    ).selectExpr(
        f"if(varied, hash({prefix_sql}), bucket) AS bucket",
        f"if(varied, {prefix_sql}, content) AS content",
        "transform(positions, each -> each + at) AS positions",
        "position + at AS position",
        "copies",
    )


def _build_rank_pairs(runs: DataFrame, step: int) -> DataFrame:
    """Return runs pairing each position's ``rank`` with the rank ``step`` positions later, ``rank + gap``."""

    def pair_ranks(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, ["piece"]):
            position, rank, count = (
                column_to_numpy(batch, name) for name in ("position", "rank", "count")
            )
            merged_offsets = run_offsets(
                position - lengths_to_offsets(count)[:-1], rank - position
            )
            starts, deltas = (
                position[merged_offsets[:-1]],
                (rank - position)[merged_offsets[:-1]],
            )
            ends = (position + count)[merged_offsets[1:] - 1]
            bounds = np.unique(
                np.concatenate([starts, ends, starts - step, ends - step])
            )
            left_run, right_run = (
                np.searchsorted(starts, bounds[:-1] + shift, side="right") - 1
                for shift in (0, step)
            )
            valid = (
                (left_run >= 0)
                & (bounds[:-1] < ends[left_run])
                & (bounds[:-1] + step < ends[right_run])
            )
            position = bounds[:-1][valid]
            left_delta = deltas[left_run[valid]]
            right_delta = deltas[right_run[valid]]
            columns = [
                position,
                position + left_delta,
                step + right_delta - left_delta,
                np.diff(bounds)[valid],
            ]
            yield pa.record_batch(columns, ["position", "rank", "gap", "count"])

    partitioned = runs.repartition(
        F.shiftright("position", OFFSET_BITS)
    ).sortWithinPartitions("position")
    partitioned = partitioned.withColumn("piece", F.shiftright("position", OFFSET_BITS))
    pairs = partitioned.mapInArrow(
        pair_ranks, "position bigint, rank bigint, gap bigint, count bigint"
    )
    blocks_sql = (
        f"explode(sequence(rank div {BLOCK}, (rank + count - 1) div {BLOCK})) AS block"
    )
    return (
        pairs.selectExpr("*", blocks_sql)
        .selectExpr("*", f"greatest(rank, block * {BLOCK}) AS low")
        .selectExpr(
            "position + low - rank AS position",
            "low AS rank",
            "gap",
            f"int(least(rank + count, (block + 1) * {BLOCK}) - low) AS count",
        )
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    def extract_pair_keys(batch: pa.RecordBatch) -> np.ndarray:
        rank, gap, count = (column_to_numpy(batch, name) for name in key_cols)
        return np.column_stack(
            [concat_ranges(rank, count), concat_ranges(rank + gap, count)]
        ).view(np.uint8)

    key_cols = ["rank", "gap", "count"]
    deduped = _deduplicate_segments(
        pairs.selectExpr("*", "1 AS copies"), key_cols
    ).selectExpr("*", f"rank div {BLOCK} AS block")
    return _to_absolute_runs(
        lookup_join(
            pairs,
            checkpoint_step(
                _rank_positions(deduped, ["block", "gap"], key_cols, extract_pair_keys)
            ),
            key_cols,
        )
    )


def _deduplicate_segments(segments: DataFrame, key_cols: list[str]) -> DataFrame:
    """Collapse duplicate segments into one row with their first ``position`` and total ``copies``."""
    return segments.groupBy(*key_cols).agg(
        F.expr("min(position) AS position"), F.expr("sum(copies) AS copies")
    )


def _rank_positions(
    segments: DataFrame,
    bucket_cols: list[str],
    key_cols: list[str],
    extract_keys: KeyExtractor,
) -> DataFrame:
    """Return each segment's ``key_cols`` and ``runs`` of non-unique positions, dropping segments with none.

    ``extract_keys`` returns a row of bytes for each position in a batch. Equal rows must share a bucket.
    """

    def rank_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, bucket_cols):
            offsets = run_offsets(
                *(column_to_numpy(batch, name) for name in bucket_cols)
            )
            for bucket_slice in slice_by_budget(
                np.add.reduceat(column_to_numpy(batch, "count"), offsets[:-1]),
                _POSITIONS_PER_BATCH,
            ):
                chunk = batch[offsets[bucket_slice.start] : offsets[bucket_slice.stop]]
                yield chunk.select(key_cols).append_column(
                    "runs", _encode_rank_runs(chunk, extract_keys(chunk))
                )

    key_schema = segments.select(*key_cols).schema.toNullable().toDDL()
    partitioned = segments.repartition(*bucket_cols).sortWithinPartitions(*bucket_cols)
    ranked = partitioned.mapInArrow(
        rank_batches,
        f"{key_schema}, runs array<struct<at:bigint,rank:bigint,count:bigint>>",
    )
    return ranked.filter("size(runs) > 0")


def _encode_rank_runs(segments: pa.RecordBatch, keys: np.ndarray) -> pa.Array:
    start, count, copies = (
        column_to_numpy(segments, name) for name in ("position", "count", "copies")
    )
    packed = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    key_ids = packed.dictionary_encode().indices.to_numpy().astype(np.int64)
    position = concat_ranges(start, count)
    row_idx = np.repeat(np.arange(len(start)), count)
    first_position = np.full(key_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first_position, key_ids, position)
    rank = first_position[key_ids]
    is_repeated = (np.bincount(key_ids, np.repeat(copies, count)) > 1)[key_ids]
    offsets = run_offsets(row_idx, rank - position, is_repeated)
    run_starts = offsets[:-1][is_repeated[offsets[:-1]]]
    run_lengths = np.diff(offsets)[is_repeated[offsets[:-1]]]
    fields = [
        position[run_starts] - start[row_idx[run_starts]],
        rank[run_starts],
        run_lengths,
    ]
    runs = pa.StructArray.from_arrays(fields, ["at", "rank", "count"])
    return to_list_array(
        runs, np.searchsorted(row_idx[run_starts], np.arange(len(start) + 1))
    )


def _to_absolute_runs(segments: DataFrame) -> DataFrame:
    """Explode each segment's ``runs`` and convert their relative offsets to absolute positions."""
    runs = segments.selectExpr("position", "inline(runs)")
    return runs.selectExpr("position + at AS position", "rank", "count")
