import math
import struct
from collections import defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from perkline.llm import queries
from perkline.llm.mixing import plan_mix, prose_quality
from tests.llm.corpus import make_df, stored
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_word_targets(sizes, weights):
    """Allocate the total word count by weight, capping each source at three epochs and redistributing the excess."""
    capped = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in capped]
        remaining_budget, total_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights[s] for s in uncapped_sources)
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        newly_capped = {
            source: 3.0 * sizes[source]
            for source, target in targets.items()
            if target > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def summarize_by_source(rows):
    docs_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        docs_by_source[source].append((doc_id, len((text or "").encode().split())))
    sizes = {
        source: sum(size for _, size in docs) for source, docs in docs_by_source.items()
    }
    sources = sorted(docs_by_source, key=lambda source: (source is None, source))
    return (
        docs_by_source,
        sizes,
        compute_word_targets(
            sizes, {source: 1 + i % 3 for i, source in enumerate(sources)}
        ),
    )


def exponential_key(doc_id):
    seed_hash = xxhash.xxh64_intdigest(struct.pack("<q", 42), 42)
    return -math.log(
        ((xxhash.xxh64_intdigest(struct.pack("<q", doc_id), seed_hash) >> 11) + 1)
        / 2**53
    )


def test_plan_matches_brute_force_when_skewed_source_spans_partitions(
    spark, many_tasks
):
    sources = ["hot"] * 12 + [
        "Z",
        "a",
        "a",
        "a",
        "é",
        "￿",
        "\U0001f600",
        "",
        None,
        None,
    ]
    rows = [
        (doc_id, "w " * (1 + doc_id * 7 % 40), sources[doc_id % len(sources)])
        for doc_id in range(1500)
    ]
    rows += [
        (2000, "one", "tiny"),
        (2001, None, "void"),
        (2002, " \n", "hot"),
        (2003, "w\t" * 100_000, "hot"),
    ]
    docs_by_source, sizes, targets = summarize_by_source(rows)
    expected = []
    for source, docs in docs_by_source.items():
        epochs, remainder = divmod(targets[source], sizes[source] or 1)
        for doc_id, size in sorted(docs, key=lambda doc: exponential_key(doc[0])):
            copies = int(epochs) + (0 < size / 2 <= remainder)
            remainder = remainder - size
            expected.append(
                (
                    doc_id,
                    source,
                    size,
                    sizes[source],
                    targets[source],
                    copies,
                    copies * size,
                )
            )
    assert {row[5] for row in expected} >= {0, 1, 3}
    assert_same_rows(plan_mix(make_df(spark, rows, SCHEMA), (1, 2, 3)), expected)


def test_query_meets_source_targets_within_tolerance(spark, medium_dir):
    docs_by_source, sizes, targets = summarize_by_source(
        (row["doc_id"], row["text"], row["source"]) for row in stored(medium_dir)
    )
    result = queries.source_mix(spark, medium_dir)
    assert result.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    plan = {row.doc_id: row for row in result.collect()}
    for source, docs in docs_by_source.items():
        rows = [plan[doc_id] for doc_id, _ in docs]
        assert [(row["size"], row.source_size) for row in rows] == [
            (size, sizes[source]) for _, size in docs
        ]
        assert rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(size for _, size in docs) / 2
        )
        assert max(row.copies for row in rows) <= min(
            3, min(row.copies for row in rows) + 1
        )


def test_sampling_is_quality_weighted_and_ranks_unscored_documents_last(spark):
    docs = make_df(spark, [(doc_id, "w", "only") for doc_id in range(8000)], SCHEMA)
    quality = F.expr("array(4, 1, NULL, double('nan'))[int(doc_id % 4)]")
    plan = plan_mix(docs, {"only": 1}, quality, budget_share=0.1)
    sampled_words = dict(plan.groupBy(F.expr("doc_id % 4")).sum("taken").collect())
    assert (
        sampled_words[2] == sampled_words[3] == 0
        and sampled_words[0] + sampled_words[1] == 800
    )
    assert 3 < sampled_words[0] / sampled_words[1] < 4.5


def test_named_weights_with_duplicate_rows_and_null_ids(spark):
    rows = (
        [(1, "a b", "x")] * 2
        + [(None, "c d", None)] * 2
        + [(2, "e f g h", "unnamed"), (3, "", "x")]
    )
    plan = plan_mix(make_df(spark, rows, SCHEMA), {"x": 5, None: 1}, prose_quality())
    assert_same_rows(
        plan.select("doc_id", "copies"),
        [(1, 3), (1, 2), (None, 1), (None, 0), (2, 0), (3, 2)],
    )


def test_handles_empty_input(spark):
    assert plan_mix(make_df(spark, [], SCHEMA), (1, 2, 3), prose_quality()).isEmpty()
