import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from perkline.llm import queries, simhash
from perkline.llm.bit_planes import find_near_pairs
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    find_connected_components,
    generate_text,
    stored,
)
from tests.support import assert_same_rows


def compute_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.sum(hashes >> np.uint64(bit) & np.uint64(1)) > len(hashes)
    )


def group_near_duplicates(fingerprints, radius=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


def signed(value):
    return value - (value >> 63 << 64)


def generate_clustered_fingerprints(count):
    """Generate fingerprints around two centroids by flipping up to 9 bits from a fixed set of 24."""
    rng = random.Random(7)
    centroids = [rng.getrandbits(64) for _ in range(2)]
    bit_positions = [63, *rng.sample(range(63), 23)]
    return [
        rng.choice(centroids)
        ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 9)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 33])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_hamming_radius(radius):
    fingerprints = generate_clustered_fingerprints(400)
    bucket_ends = np.repeat([1, 64, 130, 400], [1, 63, 66, 270])
    actual = [
        pair
        for batch in find_near_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    pairs = combinations(range(400), 2)
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if j < bucket_ends[i]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_query_matches_brute_force(spark, medium_dir, tmp_path):
    rows = [(row["doc_id"], row["text"]) for row in stored(medium_dir)]
    rows += [(-1 - doc_id, f"{text} a few more words") for doc_id, text in rows[::5]]
    make_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in rows}
    components = group_near_duplicates(fingerprints)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    result = queries.simhash_dedup(spark, str(tmp_path))
    assert result.columns == ["doc_id", "fingerprint", "component_id"]
    assert_same_rows(
        result,
        [
            (doc_id, f"{fingerprint:016x}", components[doc_id])
            for doc_id, fingerprint in fingerprints.items()
        ],
    )


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = dict(enumerate(generate_clustered_fingerprints(900)))
    df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints.values()))),
        "doc_id long, fingerprint long",
    )
    result = simhash.group_fingerprints(df, bucket_size=32)
    assert_same_rows(
        result.select("doc_id", "component_id"),
        list(group_near_duplicates(fingerprints).items()),
    )


def test_handles_edge_case_texts(spark):
    long_text = generate_text(1, 70_000)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "one two",
        "ONE\x0ctwo",
        "É a b c d",
        "é a b c d",
        long_text,
        long_text + " more",
    ]
    fingerprints = {doc_id: compute_simhash(text) for doc_id, text in enumerate(texts)}
    components = group_near_duplicates(fingerprints)
    assert [components[doc_id] for doc_id in (1, 2, 5, 7, 9)] == [0, 0, 4, 7, 8]
    expected = [
        (doc_id, signed(fingerprint), components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_same_rows(
        simhash.near_duplicate_groups(make_documents_df(spark, texts)), expected
    )


def test_handles_null_and_duplicate_ids(spark):
    rows = [(5, "a"), (5, "a"), (7, "a"), (None, "a"), (None, "b")]
    components = simhash.near_duplicate_groups(make_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(components, [(5, 5), (5, 5), (7, 5), (None, None), (None, None)])


def test_id_with_multiple_texts_merges_components(spark):
    rows = [(1, "a"), (2, "b"), (9, "a"), (9, "b"), (3, "c"), (None, "a"), (None, "c")]
    components = simhash.near_duplicate_groups(make_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        components, [(1, 1), (2, 1), (9, 1), (9, 1), (3, 3), (None, None), (None, None)]
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
