"""Detect benchmark contamination in training documents, tolerating word substitutions.

1. Prefilter the corpus against a fixed-size bitmap of the benchmark's ``spaced_seeds``, which discards
   nearly all text before any shuffle. Only deduplicated excerpts around candidate hits remain.
2. Join excerpt seeds to benchmark seeds to align each excerpt with benchmark items.
3. Verify each alignment word by word around its hits.

A frequent seed, such as one from a common instruction, would align every item that contains it with every
excerpt that contains it. Windows around such seeds are hashed with the ``full_masks`` on both sides instead.
A full-mask match already implies an overlap, so only the first item for each hash needs to be joined.

The benchmark is never broadcast. A very large one saturates the bitmap, which affects speed but not results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.llm.arrays import (
    Batches,
    rebatch_by_size,
    flatten_lists,
    to_list_array,
    column_to_numpy,
    lengths_to_offsets,
    concat_ranges,
)
from perkline.llm.spaced_seeds import (
    full_masks,
    hash_words,
    is_lossless,
    seed_hashes,
    filter_starts_within_texts,
)
from perkline.llm.spans import merge_spans
from perkline.llm.steps import checkpoint_step
from perkline.operators.joins import lookup_join, many_to_many_join

# The bitmap has 2**26 bits (8 MB). One million benchmark words set about 5% of them.
TABLE_BITS = 26

# Seeds that occur more often than this in the benchmark are matched with full masks instead.
MAX_SEED_OCCURRENCES = 64

_TEXT_BYTES_PER_BATCH = 256 << 10


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches. The ``masks`` must detect every such window.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "111101011", "11001001111")

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and begins and ends with a one"
            )
        if not 0 <= self.substitutions < self.window:
            raise ValueError("there must be fewer substitutions than words in a window")
        if not is_lossless(self.masks, self.window, self.substitutions):
            raise ValueError(
                "these masks would miss some overlaps; use lighter ones, or more"
            )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    table_bits: int = TABLE_BITS,
    seed_places: int = MAX_SEED_OCCURRENCES,
) -> DataFrame:
    """Return the maximal word spans ``[start, end)`` that overlap the benchmark.

    Each row has the ``doc_id`` and the minimum ``item_id`` that its span overlaps. Words are runs of
    letters and digits, indexed from 0; case, punctuation and whitespace are ignored.
    """
    items = checkpoint_step(_tokenize_benchmark(benchmark))
    item_seeds = checkpoint_step(_extract_seeds(items, rule))
    occurrences = checkpoint_step(
        _extract_candidate_excerpts(
            documents, _build_seed_bitmap(item_seeds, table_bits), rule
        )
    )
    excerpts = checkpoint_step(
        occurrences.select("digest", "words").dropDuplicates(["digest"])
    )
    hits = _match_seeds(excerpts, items, item_seeds, rule, seed_places)
    alignments = hits.groupBy("digest", "item", F.expr("at - item_at AS shift")).agg(
        F.expr("min(at) AS first_hit"), F.expr("max(at) AS last_hit")
    )
    verified = checkpoint_step(
        _verify(checkpoint_step(alignments), excerpts, items, rule)
    )
    matches = lookup_join(occurrences.drop("words"), verified, "digest").selectExpr(
        "*", "inline(spans)"
    )
    spans = matches.selectExpr(
        "doc_id", "offset + start AS start", "offset + end AS end", "item_id"
    )
    return merge_spans(spans, ["doc_id"], F.min("item_id").alias("item_id"))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and a summary of ``find_overlaps``.

    The summary has ``n_spans``, ``n_overlap_words`` and the minimum ``item_id`` (null if there is none).
    Texts are never truncated. Documents and items that are null, empty or too short for the rule
    never match. Rows with the same id, including null, are evaluated together and each get the same
    result. Benchmark items with a null id still count as contamination.
    """
    overlaps = find_overlaps(documents, benchmark, rule).groupBy(
        F.col("doc_id").alias("found_id")
    )
    summary = overlaps.agg(
        F.expr("count(*) AS n_spans"),
        F.expr("sum(end - start) AS n_words"),
        F.expr("min(item_id) AS item_id"),
    )
    ids = documents.selectExpr("bigint(doc_id) AS doc_id")
    return ids.join(summary, F.expr("doc_id <=> found_id"), "left").selectExpr(
        "doc_id",
        "n_spans IS NOT NULL AS contaminated",
        "coalesce(n_spans, 0) AS n_spans",
        "coalesce(n_words, 0) AS n_overlap_words",
        "item_id",
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "unhex(sha2(string(words), 224)) AS digest")


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate the items, returning ``words``, ``digest`` and the minimum ``item_id``."""

    def tokenize(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            words, offsets = hash_words(batch["text"])
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "words": to_list_array(words.view("i8"), offsets),
                }
            )

    texts = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    )
    items = _with_digest(
        texts.mapInArrow(tokenize, "item_id bigint, words array<bigint>")
    )
    return items.groupBy("digest").agg(
        F.expr("min(item_id) AS item_id"), F.expr("first(words) AS words")
    )


def _extract_seeds(passages: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each ``seed`` in each passage's ``words``, with the passage ``digest`` and word position ``at``."""

    def hash_seeds(batches: Batches) -> Batches:
        for batch in batches:
            words, offsets = flatten_lists(batch["words"])
            for mask, seeds in seed_hashes(words.view(np.uint64), rule.masks):
                starts, row_indices = filter_starts_within_texts(
                    np.arange(len(seeds)), len(mask), offsets
                )
                columns = [
                    batch["digest"].take(row_indices),
                    starts - offsets[row_indices],
                    seeds[starts].view("i8"),
                ]
                yield pa.record_batch(columns, ["digest", "at", "seed"])

    return passages.select("digest", "words").mapInArrow(
        hash_seeds, "digest binary, at bigint, seed bigint"
    )


def _match_seeds(
    excerpts: DataFrame,
    items: DataFrame,
    item_seeds: DataFrame,
    rule: OverlapRule,
    seed_places: int,
) -> DataFrame:
    """Join excerpt positions (``digest``, ``at``) to benchmark positions (``item``, ``item_at``) on seed."""
    item_columns = ["digest AS item", "at AS item_at", "seed"]
    seeds = checkpoint_step(_extract_seeds(excerpts, rule))
    hot_seeds = checkpoint_step(
        item_seeds.groupBy("seed")
        .count()
        .filter(f"count > {seed_places}")
        .select("seed")
    )
    if hot_seeds.isEmpty():
        return many_to_many_join(seeds, item_seeds.selectExpr(*item_columns), "seed")
    rare_seeds = checkpoint_step(
        lookup_join(item_seeds, hot_seeds, "seed", "left_anti").selectExpr(
            *item_columns
        )
    )
    excerpt_hashes = _extract_full_mask_seeds(
        excerpts, lookup_join(seeds, hot_seeds, "seed", "left_semi"), rule
    )
    item_hashes = _extract_full_mask_seeds(
        items, lookup_join(item_seeds, hot_seeds, "seed", "left_semi"), rule
    )
    first_items = item_hashes.groupBy("seed").agg(
        F.expr("min(struct(item_id IS NULL, item_id, digest, at)) AS first")
    )
    representatives = checkpoint_step(
        first_items.select("seed", "first.digest", "first.at").selectExpr(*item_columns)
    )
    return many_to_many_join(seeds, rare_seeds, "seed").unionByName(
        lookup_join(excerpt_hashes, representatives, "seed")
    )


def _extract_full_mask_seeds(
    passages: DataFrame, seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Hash every passage window that could contain one of ``seeds`` with each of the ``full_masks``."""
    lookback = rule.window - min(map(len, rule.masks))
    positions = seeds.selectExpr(
        "digest", f"explode(sequence(greatest(at - {lookback}, 0), at)) AS at"
    )
    starts = checkpoint_step(
        positions.groupBy("digest").agg(F.expr("collect_set(at) AS starts"))
    )
    windows_expr = f"inline(transform(starts, at -> struct(at, slice(words, int(at) + 1, {rule.window})))) AS (at, words)"
    columns = passages.drop("words").columns
    windows = checkpoint_step(
        lookup_join(passages, starts, "digest")
        .selectExpr(*columns, windows_expr)
        .hint("rebalance")
    )
    masked = windows.withColumn(
        "ones", F.explode(F.lit(full_masks(rule.window, rule.substitutions)))
    )
    hash_args = ", ".join(
        f"words[ones[{i}]]" for i in range(rule.window - rule.substitutions)
    )
    return masked.filter("array_max(ones) < size(words)").selectExpr(
        *columns, "at", f"xxhash64(ones, {hash_args}) AS seed"
    )


def _build_seed_bitmap(seeds: DataFrame, table_bits: int) -> np.ndarray:
    """Build a packed bitmap of the seeds, indexed by the top ``table_bits`` bits of each."""
    slots = seeds.selectExpr(f"shiftrightunsigned(seed, {64 - table_bits}) AS slot")
    bitmap_words = slots.groupBy(F.expr("slot div 64 AS word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
    )
    table = np.zeros(2**table_bits // 64, "<i8")
    collected = bitmap_words.toArrow()
    table[column_to_numpy(collected, "word")] = column_to_numpy(collected, "bits")
    return table.view(np.uint8)


def _extract_candidate_excerpts(
    documents: DataFrame, table: np.ndarray, rule: OverlapRule
) -> DataFrame:
    """Return the maximal runs of ``words`` that share a window with a bitmap hit, with their ``offset``."""
    broadcast_table = documents.sparkSession.sparkContext.broadcast(table)
    shift = np.uint64(65 - (len(table) * 8).bit_length())

    def extract_excerpts(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            words, offsets = hash_words(batch["text"])
            near_hit = np.zeros(len(words) + 1, bool)
            for mask, seeds in seed_hashes(words, rule.masks):
                slots = (seeds >> shift).view(np.int64)
                is_hit = (
                    broadcast_table.value.take(slots >> 3)
                    >> (slots.astype(np.uint8) & 7)
                    & 1
                )
                starts, row_indices = filter_starts_within_texts(
                    np.flatnonzero(is_hit.view(bool)), len(mask), offsets
                )
                range_starts = np.maximum(
                    starts + len(mask) - rule.window, offsets[row_indices]
                )
                near_hit[
                    concat_ranges(
                        range_starts,
                        np.minimum(starts + rule.window, offsets[row_indices + 1])
                        - range_starts,
                    )
                ] = True
            if near_hit.any():
                bounds = np.union1d(np.flatnonzero(np.diff(near_hit)) + 1, offsets)
                starts = bounds[:-1][near_hit[bounds[:-1]]]
                lengths = np.diff(bounds)[near_hit[bounds[:-1]]]
                _, row_indices = filter_starts_within_texts(starts, 1, offsets)
                excerpts = to_list_array(
                    words[concat_ranges(starts, lengths)].view("i8"),
                    lengths_to_offsets(lengths),
                )
                columns = [
                    batch["doc_id"].take(row_indices),
                    starts - offsets[row_indices],
                    excerpts,
                ]
                yield pa.record_batch(columns, ["doc_id", "offset", "words"])

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    return _with_digest(
        texts.mapInArrow(
            extract_excerpts, "doc_id bigint, offset bigint, words array<bigint>"
        )
    )


def _verify(
    alignments: DataFrame, excerpts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return, for each excerpt ``digest``, the ``spans`` that match an aligned item under ``rule``."""
    lookback = rule.window - 1
    min_matches = rule.window - rule.substitutions
    contexts = (
        lookup_join(alignments, excerpts, "digest")
        .selectExpr("*", f"int(greatest(first_hit - {lookback}, shift, 0)) AS low")
        .withColumn(
            "words",
            F.expr(f"slice(words, low + 1, int(last_hit) + {rule.window} - low)"),
        )
    )
    aligned = lookup_join(
        contexts,
        items.selectExpr("digest AS item", "item_id", "words AS theirs"),
        "item",
    )
    is_match = "word = get(theirs, int(low + i - shift))"
    match_positions = (
        f"array_compact(transform(words, (word, i) -> if({is_match}, low + i, NULL)))"
    )
    candidate_spans = f"transform(agreeing, (at, i) -> struct(at AS start, get(agreeing, i + {min_matches - 1}) + 1 AS end))"
    windows = aligned.selectExpr(
        "digest", "item_id", f"{match_positions} AS agreeing"
    ).selectExpr(
        "digest",
        "item_id",
        f"inline(filter({candidate_spans}, span -> span.end - span.start <= {rule.window}))",
    )
    distinct = windows.groupBy("digest", "start", "end").agg(
        F.min("item_id").alias("item_id")
    )
    spans = merge_spans(distinct, ["digest"], F.min("item_id").alias("item_id"))
    return spans.groupBy("digest").agg(
        F.expr("collect_list(struct(start, end, item_id)) AS spans")
    )
