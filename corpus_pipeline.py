"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Stages accept nulls, duplicate rows, extra columns and empty tables.

    python corpus_pipeline.py TABLES OUTPUT

The command checkpoints every stage under OUTPUT. If it is interrupted, run it again to resume.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perkline.llm import decontamination, language, mixing, selection, simhash, tokens
from perkline.llm.queries import (
    HOLDOUT_CONDITION,
    SOURCE_WEIGHT_CYCLE,
    TOKENIZER,
    read_corpus_table,
    token_index,
    write_and_check_tokens,
)
from perkline.llm.steps import frugally, checkpoint_step
from perkline.runtime import build_session, new_temp_path, releasing_scratch
from perkline.sources import files
from perkline.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confident language prediction, including those with null text or no letters."""
    return language.drop_rejected(
        docs, language.fit_language_model(docs.filter(f"NOT {HOLDOUT_CONDITION}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the lowest id. Rows with a null id are dropped."""
    groups = simhash.near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return selection.keep_once(docs, groups.filter("doc_id = component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark table in ``sf_dir``, and any rows that share their ids."""
    overlaps = decontamination.find_overlaps(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return selection.drop_documents(docs, overlaps)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return selection.repeat_documents(
        docs, mixing.plan_mix(docs, SOURCE_WEIGHT_CYCLE, mixing.prose_quality())
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids to ORC shards and return each row's location, length and checksum."""
    return write_and_check_tokens(docs, new_temp_path(spark, "tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the documents in ``sf_dir``, checkpointing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs


def prepare(spark: SparkSession, sf_dir: str, output: str) -> dict[str, int]:
    """Like ``run``, but write to ``output`` and skip stages completed by an earlier call.

    Intermediate documents are written to ``stages/<name>.parquet``, the shards to ``tokens`` and their
    checksums to ``index.parquet``. Returns the row count after each stage. Raises ``ValueError`` if
    ``output`` was created from different input files.
    """
    fingerprints = _fingerprint_inputs(spark, sf_dir)
    if (
        files.Journal(spark, f"{output}/_inputs").settle(lambda: fingerprints)
        != fingerprints
    ):
        raise ValueError(
            f"{output} was begun from other input files; choose a new folder"
        )

    def write_if_missing(name: str, write: Callable[[str], None]) -> str:
        """Return a result's path. If it is missing, write it to a staging path and commit once complete."""
        path = f"{output}/{name}"
        if not files.exists(spark, path):
            staging_path = f"{path.rpartition('/')[0]}/draft-{uuid.uuid4().hex}"
            with releasing_scratch(spark), frugally(spark):
                write(staging_path)
            files.commit_staged_path(spark, staging_path, path)
        return path

    def write_stage(stage: Stage, docs: DataFrame, path: str) -> None:
        stage(spark, docs, sf_dir).write.parquet(path, compression="zstd")

    docs, row_counts = read_corpus_table(spark, sf_dir), {}
    *selection_stages, (final_stage_name, _) = STAGES
    for name, stage in selection_stages:
        docs = spark.read.parquet(
            write_if_missing(
                f"stages/{name}.parquet", partial(write_stage, stage, docs)
            )
        )
        row_counts[name] = docs.count()
    shards_path = write_if_missing(
        "tokens",
        lambda path: tokens.write_tokens(
            docs, path, tokens.resolve_tokenizer_path(TOKENIZER)
        ),
    )
    index_path = write_if_missing(
        "index.parquet",
        lambda path: token_index(spark, shards_path).write.parquet(path),
    )
    return row_counts | {final_stage_name: spark.read.parquet(index_path).count()}


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> dict[str, int]:
    """Hash each input table's file paths, sizes and modification times, without opening the files."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    fingerprint_expr = "bit_xor(xxhash64(path, length, modificationTime))"
    tables = ("documents", "benchmark")
    return {
        name: reader.load(table_path(sf_dir, name))
        .selectExpr(fingerprint_expr)
        .first()[0]
        for name in tables
    }


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the results, or that of a run to finish"
    )
    options = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        for name, n_rows in prepare(spark, options.tables, options.output).items():
            print(f"{name}: {n_rows} rows")


if __name__ == "__main__":
    main()
