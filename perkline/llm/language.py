"""Language identification: fit a ``subword_model`` on a bounded sample, then classify each text in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.llm.arrays import rebatch_by_size
from perkline.llm.steps import broadcast_with_code
from perkline.llm.subword_model import SubwordModel, TrainingConfig, fit
from perkline.operators.joins import summary_join

UNDETERMINED = "und"

MAX_EXAMPLES = 12_000
EXAMPLE_CHARACTERS = 1000

_TEXT_BYTES_PER_BATCH = 1 << 20


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    example_characters: int = EXAMPLE_CHARACTERS,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no language or no letters.

    The training sample has at most ``max_examples`` distinct texts, roughly balanced across languages.
    Each contributes an excerpt of ``example_characters`` from a random offset. Sampling depends only on
    these two columns, so ids and partitioning do not affect the model.
    """
    rows = labelled.selectExpr("string(lang) AS lang", "text").filter(
        "lang IS NOT NULL"
    )
    lang_counts = rows.groupBy("lang").agg(F.expr("count(*) AS n_rows"))
    quota = max_examples / max(lang_counts.count(), 1)
    hashed = summary_join(rows, lang_counts, "lang").selectExpr(
        "*", f"shiftrightunsigned(xxhash64({config.seed}, text), 11) AS draw"
    )
    excerpt_start = (
        f"1 + int(draw % greatest(length(text) - {example_characters} + 1, 1))"
    )
    sample = (
        hashed.selectExpr("*", f"draw / {2**53}D * n_rows AS turn")
        .filter(f"turn < {quota}D")
        .filter(F.col("text").rlike(r"\p{L}"))
        .selectExpr(
            "turn",
            "lang",
            f"make_valid_utf8(substr(text, {excerpt_start}, {example_characters})) AS text",
        )
        .distinct()
        .orderBy("turn", "lang", "text")
        .limit(max_examples)
        .toArrow()
    )
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist(), config)


def identify_languages(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, probability ``score`` and ``rejected``.

    Predictions depend only on the full text, and ties are broken by language name. A prediction is rejected
    unless its score exceeds the calibrated threshold for its text length. Null texts and texts with no
    letters are rejected as ``und`` with score 0, as is every text if the model has no labels.
    Duplicate rows are preserved, and ids may be null.
    """
    return documents.select(
        "doc_id", _build_prediction_column(documents, model).alias("it")
    ).select("doc_id", "it.*")


def drop_rejected(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Filter out the rows that ``identify_languages`` rejects, without a shuffle. Other rows are unchanged."""
    return documents.filter(~_build_prediction_column(documents, model)["rejected"])


def _build_prediction_column(documents: DataFrame, model: SubwordModel) -> Column:
    # Safe to broadcast: the model size is set by its ``TrainingConfig``, regardless of corpus size.
    broadcast_model = broadcast_with_code(documents.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _TEXT_BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [_classify(batch["text"], broadcast_model.value) for batch in batches]
        )

    return F.arrow_udf(predict, "lang_pred string, score double, rejected boolean")(
        F.col("text").cast("binary")
    )


def _classify(encoded: pa.Array, model: SubwordModel) -> pa.Array:
    texts = [(text or b"").decode(errors="replace") for text in encoded.to_pylist()]
    label_indices = np.full(len(texts), len(model.labels))
    scores = np.zeros(len(texts))
    logits, counts = model.evidence(texts)
    if model.labels:
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        probabilities = model.probabilities(logits, counts)[has_letters]
        label_indices[has_letters], scores[has_letters] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
    fields = [
        pa.array([*model.labels, UNDETERMINED]).take(label_indices),
        scores,
        model.rejects(scores, counts),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "rejected"])
