"""Queries that run each operator with its production settings, given a session and a table directory.

Queries that write files use a new directory under ``spark.checkpoint.dir`` and report digests of the
data read back. Call the operator directly to choose the output path or to get texts, spans and ids.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from perkline.llm import (
    decontamination,
    embeddings,
    language,
    licenses,
    mixing,
    repeats,
    simhash,
    tokens,
    warc,
)
from perkline.llm.arrays import Batches, flatten_lists
from perkline.llm.secret_ledger import SecretLedger
from perkline.llm.secret_rules import BASE_RULES
from perkline.llm.steps import checkpoint_step
from perkline.runtime import new_temp_path
from perkline.sources.tables import table_path

# Hold out a third of the documents from training to measure the language model's accuracy.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, sf_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` documents."""
    documents = read_corpus_table(spark, sf_dir)
    model = language.fit_language_model(documents.filter(f"NOT {HOLDOUT_CONDITION}"))
    predictions = language.identify_languages(documents, model)
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "rejected"
    )


def simhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their 3-word shingles, linking those within Hamming distance 3."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, sf_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix that prioritizes prose, with source weights cycling through 1, 2 and 3."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, sf_dir), SOURCE_WEIGHT_CYCLE, mixing.prose_quality()
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents in which at least 11 of 13 consecutive words match a benchmark passage."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.flag_contaminated(
        read_corpus_table(spark, sf_dir), benchmark
    )


def warc_revisits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads, and read back each page's record metadata."""
    path = new_temp_path(spark, "archives")
    warc.write_archives(
        warc.plan_records(read_corpus_table(spark, sf_dir, "pages")), path
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, path), with_payloads=False
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors linked by a cosine similarity of at least 0.95, and keep the first of each cluster."""
    return embeddings.group_near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings")
    )


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token ids as ORC, and read back each document's start offset, length and checksum."""
    return write_and_check_tokens(
        read_corpus_table(spark, sf_dir), new_temp_path(spark, "tokens")
    )


def write_and_check_tokens(documents: DataFrame, path: str) -> DataFrame:
    """Write token shards with ``tokens.write_tokens`` and return their ``token_index``."""
    tokens.write_tokens(documents, path, tokens.resolve_tokenizer_path(TOKENIZER))
    return token_index(documents.sparkSession, path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token shards, replacing each row's ids with the CRC-32 of their little-endian uint32 encoding."""

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = flatten_lists(batch["ids"])
            checksums = [
                zlib.crc32(ids[start:stop].astype("<u4"))
                for start, stop in pairwise(offsets)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    shards = tokens.read_tokens(spark, path)
    return checkpoint_step(
        shards.mapInArrow(
            compute_checksums,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each document with the licenses whose names or notices it contains."""
    return licenses.scan_licenses(read_corpus_table(spark, sf_dir))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count and list each document's secrets as ``kind:start:end``, with a digest of the base rules' findings."""

    def format_findings_sql(findings_sql: str) -> str:
        return f"array_join(transform({findings_sql}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    scan_results = SecretLedger(spark, new_temp_path(spark, "ledger")).scan(
        read_corpus_table(spark, sf_dir)
    )
    kinds = tuple(rule.kind for rule in BASE_RULES)
    return scan_results.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, it -> it.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_findings_sql(f'filter(findings, it -> it.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_findings_sql('findings')} AS spans",
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove later occurrences of every 100-byte substring, and summarize each document's removed and kept bytes."""
    return repeats.remove_repeats(read_corpus_table(spark, sf_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "reduce(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
