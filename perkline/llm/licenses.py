"""Detect license text by n-gram matching and diagonal voting, using only Spark SQL.

Each word trigram in a text is hashed and joined to its occurrences in the templates. A match votes
for its diagonal: its text position minus its template position. An exact copy puts all its votes on
one diagonal, and each inserted or deleted word shifts later votes to an adjacent one. Nearby
diagonals are therefore merged, and the span they cover is verified against the template.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkline.functions.literals import double
from perkline.llm.license_templates import NOTICES, PHRASES
from perkline.runtime import create_local_dataframe

Templates = Sequence[tuple[str, str]]

NGRAM_WORDS = 3

# Maximum gap between diagonals merged into one span, and minimum fraction of a span's words that must match.
MAX_DRIFT = 4
MIN_SCORE = 0.8

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT_KEYS = ["doc_id", "text_hash", "n_words"]
_TEMPLATE_KEYS = ["template", "label", "is_phrase", "template_words"]


def find_license_spans(
    documents: DataFrame,
    templates: Templates = (*PHRASES, *NOTICES),
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return each verified span's ``doc_id``, ``label``, word range ``[start, end)`` and ``score``.

    The score is the number of template words matched in order, divided by the length of the span or the
    template, whichever is longer. Only runs of at least three matching words count.
    """
    spans = _score_candidate_spans(
        documents,
        _build_template_ngrams(documents.sparkSession, (), templates),
        max_drift,
    )
    return spans.filter(f"score >= {double(min_score)}").select(
        "doc_id", "label", "start", "end", "score"
    )


def scan_licenses(
    documents: DataFrame,
    phrases: Templates = PHRASES,
    notices: Templates = NOTICES,
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Summarise the license matches in each document.

    ``n_base`` counts exact matches of ``phrases``. ``first_word`` and ``last_word`` are their minimum and
    maximum start positions (null if there are none), and ``base_labels`` lists their labels.
    ``labels`` also covers all other ``find_license_spans`` matches, and ``score`` is the best span score, or 0.

    Texts are split on non-alphanumeric ASCII characters, with A-Z lower-cased. They are never truncated,
    and null is treated as empty. The result has one row per distinct pair of ``doc_id`` and text,
    so duplicate rows are reported once. The id may be null.
    """
    spans = _score_candidate_spans(
        documents,
        _build_template_ngrams(documents.sparkSession, phrases, notices),
        max_drift,
    )
    phrase_filter = "FILTER (WHERE is_phrase AND exact)"
    score_filter = f"FILTER (WHERE score >= {double(min_score)})"
    summary = spans.groupBy(*_TEXT_KEYS).agg(
        F.expr(f"count(*) {phrase_filter} AS n_base"),
        F.expr(f"min(start) {phrase_filter} AS first_word"),
        F.expr(f"max(start) {phrase_filter} AS last_word"),
        F.expr(
            f"array_join(sort_array(collect_set(label) {phrase_filter}), ',') AS base_labels"
        ),
        F.expr(
            f"array_join(sort_array(collect_set(label) {score_filter}), ',') AS labels"
        ),
        F.expr(f"coalesce(max(score) {score_filter}, 0D) AS score"),
    )
    return summary.drop("text_hash")


def _tokenize(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Explode ``words`` into n-grams with position ``at`` and ``hash``, or one row of nulls if there are none."""
    ngram_count = f"greatest(size(words) - {NGRAM_WORDS - 1}, 0)"
    slices = ", ".join(
        f"slice(words, {offset + 1}, {ngram_count})" for offset in range(NGRAM_WORDS)
    )
    other_columns = [name for name in texts.columns if name != "words"]
    ngrams = texts.selectExpr(
        *other_columns, f"posexplode_outer(arrays_zip({slices})) AS (at, gram)"
    )
    return ngrams.selectExpr("*", "xxhash64(gram) AS hash")


def _build_template_ngrams(
    spark: SparkSession, phrases: Templates, notices: Templates
) -> DataFrame:
    rows = [
        (i, label, i < len(phrases), text)
        for i, (label, text) in enumerate([*phrases, *notices])
    ]
    templates = (
        create_local_dataframe(
            spark, rows, "template int, label string, is_phrase boolean, text string"
        )
        .withColumn("words", _tokenize(F.col("text")))
        .selectExpr("* EXCEPT (text)", "size(words) AS template_words")
    )
    if short_template := templates.filter(f"template_words < {NGRAM_WORDS}").head():
        raise ValueError(
            f"a template of {short_template.label} has fewer than {NGRAM_WORDS} words"
        )
    return _explode_ngrams(templates).withColumnsRenamed(
        {name: f"template_{name}" for name in ("at", "gram", "hash")}
    )


def _match_ngrams(documents: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Return n-grams that match a template, plus each text's first n-gram so that no text is dropped."""
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), _tokenize(text).alias("words")
    )
    ngrams = _explode_ngrams(texts.selectExpr("*", "bigint(size(words)) AS n_words"))
    # Safe to broadcast: the templates come from driver memory and do not grow with the corpus.
    joined = ngrams.join(
        F.broadcast(template_ngrams), F.expr("hash = template_hash"), "left"
    )
    verified_columns = [
        f"if(gram = template_gram, {name}, NULL) AS {name}"
        for name in [*_TEMPLATE_KEYS, "template_at"]
    ]
    return joined.filter("template IS NOT NULL OR nvl(at, 0) = 0").selectExpr(
        *_TEXT_KEYS, "at", *verified_columns
    )


def _score_candidate_spans(
    documents: DataFrame, template_ngrams: DataFrame, max_drift: int
) -> DataFrame:
    """Return all candidate spans with scores. Some texts also get a placeholder row with a null template."""
    hits = (
        _match_ngrams(documents, template_ngrams)
        .distinct()
        .repartition("doc_id", "text_hash")
    )
    diagonals = hits.groupBy(
        *_TEXT_KEYS, *_TEMPLATE_KEYS, F.expr("at - template_at AS diagonal")
    ).agg(
        F.expr("collect_list(struct(at, template_at)) AS votes"),
        F.expr(f"count(*) = template_words - {NGRAM_WORDS - 1} AS exact"),
    )
    # An exact match forms its own span so that adjacent copies are not merged.
    by_diagonal = Window.partitionBy(*_TEXT_KEYS, "template").orderBy("diagonal")
    within_drift = F.col("diagonal") - F.lag("diagonal").over(by_diagonal) <= max_drift
    continues_span = within_drift & ~F.col("exact") & ~F.lag("exact").over(by_diagonal)
    numbered = diagonals.withColumn("opens", ~F.coalesce(continues_span, F.lit(False)))
    numbered = numbered.withColumn("span", F.count_if("opens").over(by_diagonal))
    merged = numbered.groupBy(*_TEXT_KEYS, *_TEMPLATE_KEYS, "span").agg(
        F.expr("sort_array(flatten(collect_list(votes))) AS votes"),
        F.expr("any(exact) AS exact"),
    )
    chained = merged.selectExpr(
        "*", f"{_chain_matches('votes')} AS chain", "bigint(votes[0].at) AS start"
    )
    return chained.selectExpr(
        "*", f"bigint(chain.at + {NGRAM_WORDS}) AS end"
    ).selectExpr(
        *_TEXT_KEYS,
        *_TEMPLATE_KEYS,
        "exact",
        "start",
        "end",
        "chain.matched / greatest(template_words, end - start) AS score",
    )


def _chain_matches(votes: str) -> str:
    """Build SQL that chains matches advancing in both text and template, and counts the ``matched`` words."""
    advance = (
        f"least(vote.at - last.at, vote.template_at - last.template_at, {NGRAM_WORDS})"
    )
    initial_state = f"struct({votes}[0].at AS at, {votes}[0].template_at AS template_at, {NGRAM_WORDS} AS matched)"
    next_state = f"struct(vote.at AS at, vote.template_at AS template_at, last.matched + {advance} AS matched)"
    reduce_expr = f"reduce({votes}, {initial_state}, (last, vote) -> if({advance} > 0, {next_state}, last))"
    return f"nvl2(template, {reduce_expr}, NULL)"
