"""Run one corpus operator from a Parquet table to a new folder, keeping its texts, spans or files."""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from perkline.llm import (
    decontamination,
    embeddings,
    language,
    licenses,
    mixing,
    repeats,
    selection,
    simhash,
    tokens,
    warc,
)
from perkline.llm.secret_ledger import SecretLedger
from perkline.llm.steps import frugally
from perkline.runtime import build_session, releasing_scratch
from perkline.sources import files

# A command returns the DataFrame to write, or None if it writes its own output in another format.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _languages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Predict each document's language, and say whether the prediction is rejected."""
    model = language.fit_language_model(
        spark.read.parquet(options.labelled or options.input), options.max_examples
    )
    return language.identify_languages(spark.read.parquet(options.input), model)


def _near_duplicates(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the first document of each SimHash group."""
    documents_df = spark.read.parquet(options.input)
    groups_df = simhash.near_duplicate_groups(
        documents_df, options.shingle_words, options.max_distance
    )
    return selection.keep_once(documents_df, groups_df.filter("doc_id = component_id"))


def _overlaps(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the runs of words that overlap a benchmark."""
    return decontamination.find_overlaps(
        spark.read.parquet(options.input), spark.read.parquet(options.benchmark)
    )


def _mix(spark: SparkSession, options: Namespace) -> DataFrame:
    """Leave out or repeat documents until each source has its weight."""
    documents_df = spark.read.parquet(options.input)
    quality = mixing.prose_quality()
    plan = mixing.plan_mix(
        documents_df,
        dict(options.weights),
        quality,
        options.budget_share,
        options.max_epochs,
    )
    return selection.repeat_documents(documents_df, plan)


def _tokens(spark: SparkSession, options: Namespace) -> None:
    """Write the documents' token ids as ORC shards."""
    tokens.write_tokens(
        spark.read.parquet(options.input),
        options.output,
        options.tokenizer,
        options.end_id,
    )


def _repeats(spark: SparkSession, options: Namespace) -> DataFrame:
    """Give each document's removed spans and kept bytes, without the passages that occurred earlier."""
    return repeats.remove_repeats(spark.read.parquet(options.input), options.min_bytes)


def _vectors(spark: SparkSession, options: Namespace) -> DataFrame:
    """Group near-duplicate embeddings."""
    return embeddings.group_near_duplicate_vectors(
        spark.read.parquet(options.input), options.min_cosine
    )


def _archive(spark: SparkSession, options: Namespace) -> None:
    """Write pages as web archives in which each payload is stored once."""
    warc.write_archives(
        warc.plan_records(spark.read.parquet(options.input)), options.output
    )


def _merge_archives(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a folder of web archives, rather than a table, so that they share their payloads."""
    warc.deduplicate_archives(spark, options.input, options.output)


def _licenses(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the spans of license wording."""
    return licenses.find_license_spans(
        spark.read.parquet(options.input), min_score=options.min_score
    )


def _secrets(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the rows with secrets, scanning only the texts that the ledger hasn't seen."""
    findings_df = SecretLedger(spark, options.ledger).scan(
        spark.read.parquet(options.input), options.keys
    )
    return findings_df.filter("size(findings) > 0")


def _parse_source_weight(text: str) -> tuple[str, float]:
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def parse_options(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments into the selected ``command`` and its options."""
    parser = argparse.ArgumentParser(prog="python -m perkline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, **numeric_defaults: float
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("input")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        for option, default in numeric_defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)s"
            )
        subparser.set_defaults(command=command)
        return subparser

    add_command(
        "languages", _languages, max_examples=language.MAX_EXAMPLES
    ).add_argument(
        "--labelled",
        help="a table of text and lang to learn from; by default the input",
    )
    add_command(
        "near-duplicates",
        _near_duplicates,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=simhash.MAX_DISTANCE,
    )
    add_command("overlaps", _overlaps).add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    add_command(
        "mix", _mix, budget_share=1.0, max_epochs=mixing.MAX_EPOCHS
    ).add_argument(
        "--weights",
        required=True,
        nargs="+",
        type=_parse_source_weight,
        metavar="SOURCE=WEIGHT",
    )
    add_command("tokens", _tokens, end_id=tokens.END_ID).add_argument(
        "--tokenizer", required=True, help="its JSON file"
    )
    add_command("repeats", _repeats, min_bytes=repeats.MIN_BYTES)
    add_command("vectors", _vectors, min_cosine=embeddings.MIN_COSINE)
    add_command("archive", _archive)
    add_command("merge-archives", _merge_archives)
    add_command("licenses", _licenses, min_score=licenses.MIN_SCORE)
    secrets_parser = add_command("secrets", _secrets)
    secrets_parser.add_argument(
        "--ledger",
        required=True,
        help="a folder that is kept from one scan to the next",
    )
    secrets_parser.add_argument(
        "--keys",
        nargs="+",
        default=["doc_id"],
        help="the columns that say where a text was seen",
    )
    return parser.parse_args(argv)


def execute(spark: SparkSession, options: Namespace) -> None:
    """Run a parsed command and release its scratch tables. Fail fast if the output path already exists."""
    if files.exists(spark, options.output):
        raise FileExistsError(f"{options.output} already exists")
    with releasing_scratch(spark), frugally(spark):
        result_df = options.command(spark, options)
        if result_df is not None:
            result_df.write.parquet(options.output, compression="zstd")


def main() -> None:
    options = parse_options()
    with build_session("corpus") as spark:
        execute(spark, options)
