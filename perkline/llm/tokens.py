"""Read and write a tokenized corpus as ORC, sorted by ascending ``doc_id``.

Each file is one ``shard`` covering a range of document ids, with one row per document. ORC run-length
encodes the integers and splits files into stripes, which Spark reads in parallel. A manifest lets
readers prune files that can't contain a requested document; row indexes and a Bloom filter on
``doc_id`` do the same for stripes and row groups.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.llm.arrays import Batches, rebatch_by_size, flatten_lists, to_list_array
from perkline.llm.steps import (
    add_partition_offsets,
    frugally,
    broadcast_with_code,
    checkpoint_step,
)
from perkline.llm.token_encoder import TokenEncoder
from perkline.operators.joins import summary_join
from perkline.sources import files

END_ID = 2

# ``start`` is the document's token offset within its shard.
SHARD_SCHEMA = "doc_id bigint, shard int, start bigint, n_tokens bigint, ids array<int>"

# ``shard_start`` is the total token count of all preceding shards.
MANIFEST_SCHEMA = "shard int, file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint, shard_start bigint"

_MANIFEST = "_manifest"
_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings that control the granularity of file splits and data skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1000
    false_positive_rate: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "maxRecordsPerFile": "0",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(self.rows_per_index_entry),
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positive_rate),
        }


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int = END_ID,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each ``text`` in full, append ``eos_token_id``, and write the shards to a new directory.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is only needed on the driver. Null or
    empty text produces just the EOS token, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are
    preserved. Ties on ``doc_id`` are broken by a hash of the text, and null ids sort first.
    """
    spark = documents.sparkSession
    # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
    encoder = broadcast_with_code(
        spark, TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode(batches: Batches) -> Batches:
        tokens_written = 0
        for batch in rebatch_by_size(batches, "text", _TEXT_BYTES_PER_BATCH):
            ids, offsets = flatten_lists(encoder.value.encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            columns = [
                tokens_written + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", "start", "n_tokens", "ids"]
            )
            tokens_written += len(ids)
            pa.default_memory_pool().release_unused()

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    shards = (
        texts.orderBy("doc_id", F.xxhash64("text"))
        .mapInArrow(
            encode, "doc_id bigint, start bigint, n_tokens bigint, ids array<int>"
        )
        .selectExpr(
            "doc_id", "spark_partition_id() AS shard", "start", "n_tokens", "ids"
        )
    )
    with frugally(spark):
        shards.write.options(**layout.options()).orc(path)
    _build_manifest(spark, path).write.parquet(f"{path}/{_MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest (one ``MANIFEST_SCHEMA`` row per shard), or rebuild it from the shards if it is missing."""
    if files.is_folder(spark, path) and files.exists(
        spark, f"{path}/{_MANIFEST}/_SUCCESS"
    ):
        file_names = [
            name
            for name in files.list_names(spark, f"{path}/{_MANIFEST}")
            if name.endswith(".parquet")
        ]
        part_paths = [
            files.literal_path(f"{path}/{_MANIFEST}/{name}") for name in file_names
        ]
        return spark.read.schema(MANIFEST_SCHEMA).parquet(*part_paths)
    return _build_manifest(spark, path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters.
    """
    return _with_global_offsets(_read_shards(spark, [path]), read_manifest(spark, path))


def read_documents(spark: SparkSession, path: str, doc_ids: Iterable[int]) -> DataFrame:
    """Return the ``read_tokens`` rows for ``doc_ids``, pruning shards by their id range."""
    unique_ids = sorted(set(doc_ids))
    id_array = F.lit(unique_ids).cast("array<bigint>")
    shard_filter = F.exists(
        id_array, lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id"))
    )
    return _read_matching_shards(spark, path, shard_filter).filter(
        F.col("doc_id").isin(unique_ids)
    )


def read_stream(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)``, for example to resume a training run.

    Returns ``read_tokens`` rows, with the first and last trimmed to the range. Only overlapping shards are read.
    """

    def clip_to_range(start_col: str) -> tuple[str, str]:
        return (
            f"greatest({start_col}, {start}L)",
            f"least({start_col} + n_tokens, {stop}L)",
        )

    df = _read_matching_shards(
        spark, path, F.expr(" < ".join(clip_to_range("shard_start")))
    )
    low, high = clip_to_range("start")
    ids_expr = f"slice(ids, int({low} - start) + 1, int({high} - {low})) AS ids"
    return df.filter(f"{low} < {high}").selectExpr(
        "doc_id", f"{low} AS start", f"{high} - {low} AS n_tokens", ids_expr
    )


def _read_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).orc(list(map(files.literal_path, paths)))


def _build_manifest(spark: SparkSession, path: str) -> DataFrame:
    by_shard = _read_shards(spark, [path]).groupBy(
        "shard", F.expr("_metadata.file_name AS file")
    )
    shard_stats = by_shard.agg(
        F.expr("min(doc_id) AS first_id"),
        F.expr("max(doc_id) AS last_id"),
        F.expr("count(*) AS n_documents"),
        F.expr("sum(n_tokens) AS n_tokens"),
        F.expr("0L AS shard_start"),
    )
    return add_partition_offsets(
        checkpoint_step(shard_stats), "shard", "n_tokens", "shard_start"
    )


def _read_matching_shards(
    spark: SparkSession, path: str, condition: Column
) -> DataFrame:
    """Return the ``read_tokens`` rows from shards whose manifest entry matches ``condition``."""
    manifest = read_manifest(spark, path).filter(condition)
    base_dir = path if files.is_folder(spark, path) else os.path.dirname(path)
    return _with_global_offsets(
        _read_shards(
            spark,
            [f"{base_dir}/{name}" for (name,) in manifest.select("file").collect()],
        ),
        manifest,
    )


def _with_global_offsets(shards: DataFrame, manifest: DataFrame) -> DataFrame:
    joined = summary_join(shards, manifest.select("shard", "shard_start"), "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + start AS start", "n_tokens", "ids"
    )
