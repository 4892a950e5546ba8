"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Fingerprints are deduplicated first, so exact copies collapse to one row. Two fingerprints within
Hamming distance ``r`` agree on at least one of any ``r + 1`` disjoint sets of bits, so each is assigned
to that many buckets. Oversized buckets are split recursively on their varying bits, without missing any
pairs. Tasks compare within buckets using ``bit_planes`` and emit a spanning forest instead of all pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.clustering.geometry import DisjointSets
from perkline.llm.arrays import (
    Batches,
    rebatch_by_size,
    column_to_numpy,
    run_offsets,
    rebatch_by_group,
)
from perkline.llm.bit_planes import BITS, unpack_bits, find_near_pairs
from perkline.llm.components import find_component_roots, build_duplicate_id_edges
from perkline.llm.steps import checkpoint_step
from perkline.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Buckets larger than this are split further.
BUCKET_SIZE = 16_384

_TEXT_BYTES_PER_BATCH = 4 << 20
_SHINGLES_PER_CHUNK = np.iinfo(np.uint16).max
_BUCKET_KEYS = ["mask", "key"]


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``: the bits set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` words
    forms a single shingle; null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_texts(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            packed = b"".join(
                _compute_simhash(text or b"", shingle_words)
                for text in batch["text"].to_pylist()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": np.frombuffer(packed, "<i8")}
            )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    return texts.mapInArrow(fingerprint_texts, "doc_id bigint, fingerprint bigint")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Label the output of ``compute_fingerprints`` with the smallest ``doc_id`` in each connected component.

    Fingerprints are linked when their Hamming distance is at most ``max_distance``.
    """
    if not 0 <= max_distance < BITS or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and bucket_size at least 2 to that power"
        )
    fingerprints = checkpoint_step(fingerprints.select("doc_id", "fingerprint"))
    nodes = checkpoint_step(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = _find_spanning_edges(
        _assign_buckets(nodes, max_distance, bucket_size), max_distance
    )
    roots = find_component_roots(
        edges.union(
            build_duplicate_id_edges(fingerprints, nodes, "doc_id", "fingerprint")
        )
    )
    groups = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "coalesce(root, node) AS root"
    )
    return lookup_join(fingerprints, groups, "fingerprint", "left").selectExpr(
        "doc_id", "fingerprint", "nvl2(doc_id, root, NULL) AS component_id"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Texts are never truncated. Null and blank texts are grouped like any other. Rows with the same id each
    produce a result row and belong to one group; rows with a null id create no edges and have no group.
    """
    return group_fingerprints(
        compute_fingerprints(documents, shingle_words), max_distance
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_CHUNK]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()


def _assign_buckets(nodes: DataFrame, max_distance: int, bucket_size: int) -> DataFrame:
    """Replicate nodes into bounded-size buckets so that every pair within ``max_distance`` shares a bucket.

    A bucket holds the fingerprints for which ``fingerprint & mask`` equals ``key``.
    """
    masks_sql = _split_masks("-1L", max_distance)
    members = _explode_bucket_keys(
        nodes,
        F.lit(nodes.sparkSession.sql(f"SELECT {masks_sql}").first()[0]).cast(
            "array<bigint>"
        ),
    )
    finalized = []
    while True:
        bucket_stats = members.groupBy(*_BUCKET_KEYS).agg(
            F.expr("count(*) AS size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = bucket_stats.filter(f"size > {bucket_size}")
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, [*finalized, members])
        oversized = checkpoint_step(
            oversized.selectExpr(
                *_BUCKET_KEYS, f"{_split_masks('varying', max_distance)} AS masks"
            )
        )
        with_masks = checkpoint_step(
            lookup_join(members, oversized, _BUCKET_KEYS, "left")
        )
        finalized.append(with_masks.filter("masks IS NULL").drop("masks"))
        members = _explode_bucket_keys(
            with_masks.drop(*_BUCKET_KEYS), F.col("masks")
        ).distinct()


def _split_masks(varying_sql: str, max_distance: int) -> str:
    """Build SQL for ``max_distance + 1`` masks, each with all constant bits and a disjoint subset of varying bits."""
    bits_sql = f"filter(transform(sequence(0, {BITS - 1}), at -> shiftleft(1L, at)), bit -> bit & {varying_sql} != 0)"
    subset_sql = (
        f"filter({bits_sql}, (bit, rank) -> rank % {max_distance + 1} = choice)"
    )
    return f"transform(sequence(0, {max_distance}), choice -> reduce({subset_sql}, ~({varying_sql}), (all, bit) -> all | bit))"


def _explode_bucket_keys(nodes: DataFrame, masks: Column) -> DataFrame:
    exploded = nodes.select("node", "fingerprint", F.explode(masks).alias("mask"))
    return exploded.selectExpr("*", "fingerprint & mask AS key")


def _find_spanning_edges(members: DataFrame, max_distance: int) -> DataFrame:
    def build_spanning_forest(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, _BUCKET_KEYS):
            offsets = run_offsets(
                *(column_to_numpy(batch, name) for name in _BUCKET_KEYS)
            )
            bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
            disjoint_sets = DisjointSets(batch.num_rows)
            for left, right in find_near_pairs(
                column_to_numpy(batch, "fingerprint").view(np.uint64),
                bucket_ends,
                max_distance,
            ):
                disjoint_sets.unite(left, right)
            nodes = column_to_numpy(batch, "node")
            roots = nodes[disjoint_sets.find(np.arange(batch.num_rows))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    # A total sort order keeps the spanning forest deterministic across task retries.
    partitioned = members.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "fingerprint"
    )
    return partitioned.mapInArrow(build_spanning_forest, "a bigint, b bigint")
