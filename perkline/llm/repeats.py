"""Exact substring deduplication: remove passages that occur earlier in the corpus (Lee et al., ACL 2022).

Most text is unique, so ranking all suffixes would be wasteful. Windows whose minimizer occurs only
once are filtered out first, which cannot miss a repeat. ``prefix_doubling`` then checks the rest.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.llm.arrays import Batches, rebatch_by_size, flatten_bytes
from perkline.llm.minimizers import segment_by_minimizer
from perkline.llm.prefix_doubling import OFFSET_BITS, find_repeated_prefixes
from perkline.llm.spans import merge_spans
from perkline.llm.steps import checkpoint_step, add_prefix_sum
from perkline.operators.joins import lookup_join

MIN_BYTES = 100

# Long texts are ranked in pieces of this many windows, so no task needs an entire text.
PIECE_WINDOWS = 1 << 16

_TEXT_BYTES_PER_BATCH = 1 << 20
_TEXT_KEYS = ["doc_id", "text_hash"]
_UNBOUNDED_END = f"{2**62}L"


def find_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return the maximal byte spans (``doc_id``, ``start``, ``end``) that ``remove_repeats`` removes."""
    return _find_repeated_spans(_prepare_texts(documents), min_bytes).select(
        "doc_id", "start", "end"
    )


def remove_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Returns each row's ``doc_id``, UTF-8 length ``n_bytes``, removed ``spans`` and ``kept`` bytes, which may
    end mid-character. "Earlier" means in a document with a smaller id, or at a lower offset in the same one.
    Occurrences may overlap but never cross documents, and are all matched against the original input.

    Texts are never truncated, and null text is treated as empty. Identical rows count as one document, and
    each receives its result. Different texts with the same id are ordered by hash. Rows with a null id
    cannot be ordered, so they are left unchanged and do not affect other rows.
    """
    texts = _prepare_texts(documents)
    grouped_spans = _find_repeated_spans(texts, min_bytes).groupBy(*_TEXT_KEYS)
    spans_by_text = checkpoint_step(
        grouped_spans.agg(
            F.expr("sort_array(collect_list(struct(start, end))) AS spans")
        )
    )
    gaps_sql = _complement_spans("spans", "length(content)")
    parts_sql = f"transform({gaps_sql}, gap -> string(substr(content, int(gap.start) + 1, int(gap.end - gap.start))))"
    return (
        lookup_join(texts, spans_by_text, _TEXT_KEYS, "left")
        .withColumn("spans", F.expr("coalesce(spans, array())"))
        .selectExpr(
            "doc_id",
            "bigint(length(content)) AS n_bytes",
            "spans",
            f"binary(array_join({parts_sql}, '')) AS kept",
        )
    )


def _prepare_texts(documents: DataFrame) -> DataFrame:
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(binary(text), X'') AS content"
    )
    return texts.selectExpr("doc_id", "xxhash64(content) AS text_hash", "content")


def _complement_spans(spans_sql: str, limit_sql: str) -> str:
    """Build SQL for the complement of sorted, disjoint spans within the range from 0 to ``limit_sql``."""
    starts_sql = f"concat(array(0L), {spans_sql}.end)"
    ends_sql = f"concat({spans_sql}.start, array(bigint({limit_sql})))"
    gaps_sql = f"zip_with({starts_sql}, {ends_sql}, (low, high) -> struct(low AS start, high AS end))"
    return f"filter({gaps_sql}, gap -> gap.start < gap.end)"


def _find_repeated_spans(texts: DataFrame, window_size: int) -> DataFrame:
    if not 0 < window_size <= 2 ** (OFFSET_BITS - 1):
        raise ValueError(f"min_bytes must be from 1 to {2 ** (OFFSET_BITS - 1)}")
    eligible_texts = texts.filter(
        f"doc_id IS NOT NULL AND length(content) >= {window_size}"
    )
    pieces = checkpoint_step(_extract_candidate_pieces(eligible_texts, window_size))
    piece_keys = [*_TEXT_KEYS, "offset"]
    piece_ids = add_prefix_sum(
        pieces.select(*piece_keys), piece_keys, "1", "piece"
    ).hint("merge")
    duplicate_runs = find_repeated_prefixes(
        pieces.join(piece_ids, piece_keys), window_size
    ).filter("rank < position")
    windows = duplicate_runs.selectExpr(
        f"shiftright(position, {OFFSET_BITS}) AS piece",
        f"position % {2**OFFSET_BITS} AS at",
        "count",
    )
    spans = windows.join(piece_ids, "piece").selectExpr(
        *_TEXT_KEYS,
        "offset + at AS start",
        f"offset + at + count + {window_size - 1} AS end",
    )
    return merge_spans(spans, _TEXT_KEYS)


def _extract_candidate_pieces(texts: DataFrame, window_size: int) -> DataFrame:
    """Return the ``content`` and ``offset`` of pieces covering all windows that may be repeated."""
    full_range_sql = f"array(struct(0L AS start, {_UNBOUNDED_END} AS end))"
    clip_sql = f"run -> struct(run.start AS start, least(run.end, length(content) - {window_size - 1}) AS end)"
    runs_sql = f"filter(transform(coalesce(suspects, {full_range_sql}), {clip_sql}), run -> run.start < run.end)"
    size_sql = f"int(least(run.end - offset, {PIECE_WINDOWS}) + {window_size - 1})"
    piece_sql = (
        f"struct(offset, substr(content, int(offset) + 1, {size_sql}) AS content)"
    )
    split_sql = f"run -> transform(sequence(run.start, run.end - 1, {PIECE_WINDOWS}), offset -> {piece_sql})"
    with_candidates = lookup_join(
        texts,
        checkpoint_step(_find_candidate_windows(texts, window_size)),
        "doc_id",
        "left",
    )
    pieces = with_candidates.selectExpr(
        *_TEXT_KEYS,
        f"inline(flatten(transform({runs_sql}, {split_sql}))) AS (offset, content)",
    )
    return pieces.distinct()


def _find_candidate_windows(texts: DataFrame, window_size: int) -> DataFrame:
    """For ids with a single text, return ``suspects``: runs of window starts whose minimizer is not unique."""
    anchor_size = (window_size + 1) // 2

    def extract_segments(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "content", _TEXT_BYTES_PER_BATCH):
            data, offsets = flatten_bytes(batch["content"])
            row_idx, start, count, minimizer = segment_by_minimizer(
                data, offsets, window_size, anchor_size
            )
            packed = (start - offsets[row_idx]) << OFFSET_BITS | count
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "minimizer": minimizer,
                    "run": packed,
                }
            )

    segments = texts.drop("text_hash").mapInArrow(
        extract_segments, "doc_id bigint, minimizer bigint, run bigint"
    )
    unique_segments = (
        segments.groupBy("minimizer")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("max(doc_id) AS doc_id"),
            F.expr("max(run) AS run"),
        )
        .filter("n = 1")
    )
    start_sql = f"shiftright(run, {OFFSET_BITS})"
    spans_sql = f"transform(runs, run -> struct({start_sql} AS start, {start_sql} + run % {2**OFFSET_BITS} AS end))"
    # Exclude duplicate ids before collecting runs, so each list is bounded by the size of one text.
    duplicate_ids = checkpoint_step(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    return (
        lookup_join(
            unique_segments.select("doc_id", "run"),
            duplicate_ids,
            "doc_id",
            "left_anti",
        )
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(run)) AS runs"))
        .selectExpr("doc_id", f"{spans_sql} AS spans")
        .selectExpr(
            "doc_id", f"{_complement_spans('spans', _UNBOUNDED_END)} AS suspects"
        )
    )
