import random
from collections import defaultdict
from itertools import combinations

import pytest
import regex

from perkline.llm import decontamination, queries
from perkline.llm.decontamination import OverlapRule, find_overlaps, flag_contaminated
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    generate_text,
    stored,
    generate_words,
)
from tests.support import assert_same_rows

BENCHMARK_WORDS = generate_words(1, 30)


def benchmark(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def find_contaminated_words(texts, items):
    """Return the (doc_id, position) of every word in a span that overlaps a benchmark item.

    A span runs from the first to the last of 11 matching words within a 13-word window, at any alignment offset.
    """

    def tokenize(text):
        return regex.findall(r"[\pL\pM\pN]+", (text or "").lower())

    inverted_index = defaultdict(list)
    for item_id, item in enumerate(items):
        for pos, word in enumerate(tokenize(item)):
            inverted_index[word].append((item_id, pos))
    contaminated = set()
    for doc_id, text in texts:
        diagonals = defaultdict(list)
        for pos, word in enumerate(tokenize(text)):
            for item_id, item_pos in inverted_index.get(word, ()):
                diagonals[item_id, pos - item_pos].append(pos)
        for match_positions in diagonals.values():
            for first, last in zip(match_positions, match_positions[10:]):
                contaminated |= {
                    (doc_id, pos) for pos in range(first, last + 1) if last - first < 13
                }
    return contaminated


def replace_words(words, positions):
    return " ".join(
        "other" if pos in positions else word for pos, word in enumerate(words)
    )


def test_matches_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        f"{generate_text(2, 20)} {replace_words(BENCHMARK_WORDS[5:18], positions)} {generate_text(3, 20)}"
        for positions in substitutions
    ]
    flags = flag_contaminated(
        make_documents_df(spark, texts),
        benchmark(spark, [(7, " ".join(BENCHMARK_WORDS))]),
    )
    expected = [
        (doc_id, len(positions) == 2, 7 if len(positions) == 2 else None)
        for doc_id, positions in enumerate(substitutions)
    ]
    assert_same_rows(flags.select("doc_id", "contaminated", "item_id"), expected)


@pytest.mark.parametrize("table_bits", [6, 26])
def test_overlaps_match_brute_force_even_with_saturated_hash_table(spark, table_bits):
    rng = random.Random(3)
    items, texts = (
        [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(count)]
        for count in (15, 60)
    )
    spans = find_overlaps(
        make_documents_df(spark, texts),
        benchmark(spark, list(enumerate(items))),
        table_bits=table_bits,
    )
    actual = [
        (row.doc_id, pos)
        for row in spans.collect()
        for pos in range(row.start, row.end)
    ]
    assert len(actual) > 100 and sorted(actual) == sorted(
        find_contaminated_words(enumerate(texts), items)
    )


def test_hot_seed_handling_preserves_spans_and_item_ids(spark):
    rng = random.Random(4)
    items, texts = (
        [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(count)]
        for count in (40, 60)
    )
    input_dfs = make_documents_df(spark, texts), benchmark(
        spark, [(item_id or None, item) for item_id, item in enumerate(items)]
    )
    baseline_spans = find_overlaps(*input_dfs, seed_places=1000).collect()
    actual = {
        (row.doc_id, pos) for row in baseline_spans for pos in range(row.start, row.end)
    }
    assert len(actual) > 100 and actual == find_contaminated_words(
        enumerate(texts), items
    )
    for max_seed_occurrences in (0, 1):
        assert_same_rows(
            find_overlaps(*input_dfs, seed_places=max_seed_occurrences),
            list(map(tuple, baseline_spans)),
        )


def test_shared_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    original_verify = decontamination._verify
    alignment_counts = []

    def verify_spy(alignments, *args):
        alignment_counts.append(alignments.count())
        return original_verify(alignments, *args)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    items = [
        (item_id, f"{' '.join(BENCHMARK_WORDS[:14])} question{item_id}")
        for item_id in range(5, 505)
    ]
    texts = [
        f"page{doc_id} {replace_words(BENCHMARK_WORDS[:14], {6})} end{doc_id}"
        for doc_id in range(500)
    ]
    spans = find_overlaps(make_documents_df(spark, texts), benchmark(spark, items))
    assert_same_rows(spans, [(doc_id, 1, 15, 5) for doc_id in range(500)])
    assert alignment_counts == [500]


def test_query_matches_brute_force(spark, small_dir):
    texts = [(row["doc_id"], row["text"]) for row in stored(small_dir)]
    contaminated_ids = [
        doc_id
        for doc_id, _ in find_contaminated_words(
            texts, [row["text"] for row in stored(small_dir, "benchmark")]
        )
    ]
    result = queries.benchmark_decontamination(spark, small_dir).select(
        "doc_id", "contaminated", "n_overlap_words"
    )
    assert contaminated_ids
    assert_same_rows(
        result,
        [
            (doc_id, doc_id in contaminated_ids, contaminated_ids.count(doc_id))
            for doc_id, _ in texts
        ],
    )


def test_handles_edge_case_rows(spark):
    full_text = " ".join(BENCHMARK_WORDS)
    null_id_text = generate_text(9, 11)
    items = [
        (4, full_text),
        (3, full_text),
        (3, full_text),
        (None, null_id_text),
        (5, None),
        (6, ""),
        (8, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, "«" + "»,\n—".join(BENCHMARK_WORDS).upper()),
        (5, f"{generate_text(5, 200_000)} {full_text} and {full_text}"),
        *[(6, null_id_text)] * 2,
        (None, full_text),
        (7, " ".join(BENCHMARK_WORDS[:10])),
        (8, " ".join(BENCHMARK_WORDS[10:20])),
    ]
    expected_clean = [(doc_id, False, 0, 0, None) for doc_id in (1, 2, 3, 7, 8)]
    expected_flagged = [
        (4, True, 1, 30, 3),
        (5, True, 2, 60, 3),
        *[(6, True, 1, 11, None)] * 2,
        (None, True, 1, 30, 3),
    ]
    assert_same_rows(
        flag_contaminated(make_df(spark, rows), benchmark(spark, items)),
        expected_clean + expected_flagged,
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], [(1, " ".join(BENCHMARK_WORDS))]), ([" ".join(BENCHMARK_WORDS)], [])],
)
def test_handles_empty_documents_or_benchmark(spark, texts, items):
    flags = flag_contaminated(make_documents_df(spark, texts), benchmark(spark, items))
    assert [row.contaminated for row in flags.collect()] == [False] * len(texts)


def test_rejects_seed_masks_that_would_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(substitutions=3)
