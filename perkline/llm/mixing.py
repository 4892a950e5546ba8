"""Mix sources to target weights by upsampling small sources and downsampling large ones.

Each source first contributes as many full epochs as fit its target. The remainder is a weighted sample
without replacement (Efraimidis and Spirakis, 2006): documents are sorted by an exponential variate
divided by their quality, and selected while their cumulative size stays within the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import double
from perkline.llm.steps import checkpoint_step, add_prefix_sum
from perkline.operators.joins import lookup_join

Weights = Mapping[str | None, float] | Sequence[float]

MAX_EPOCHS = 3

# Floor for quality scores, also used when the score is missing. Documents at the floor are sampled last.
MIN_QUALITY = 1e-9

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NON_PROSE_PATTERN = r"[^a-z \p{L}\p{M}\s.,]"


def prose_quality() -> Column:
    """Return a score from 0 to 1 that drops steeply with the fraction of digits and symbols in ``text``."""
    return F.pow(
        1
        - F.try_divide(
            F.regexp_count("text", F.lit(_NON_PROSE_PATTERN)), F.length("text")
        ),
        8,
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 42,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Returns each row's ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and the number of words ``taken``. Documents are never split, so a source misses its target
    by at most half a document.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned
    round-robin to sources in code point order, nulls last. The total budget is ``budget_share`` of all words.
    Each target is capped at ``max_epochs`` times its source size, and the excess is redistributed by weight.

    Null is treated as a separate source. Null or blank texts have size 0 and appear only in full epochs.
    Sampling is deterministic: random values depend only on ``seed`` and ``doc_id``, and ties go to the lower
    id, then size. Duplicate rows and rows with a null id each count as a separate document.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    quality_score = F.nanvl(
        (F.lit(1) if quality is None else quality).cast("double"), F.lit(None)
    )
    uniform = F.expr(
        f"(shiftrightunsigned(xxhash64({seed}L, bigint(doc_id)), 11) + 1) / {2**53}D"
    )
    doc_sizes = checkpoint_step(
        documents.select(
            "doc_id",
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
            .cast("bigint")
            .alias("size"),
            (-F.log(uniform) / F.greatest(quality_score, F.lit(MIN_QUALITY))).alias(
                "key"
            ),
        )
    )
    sources = _with_targets(
        _compute_source_weights(doc_sizes, weights), budget_share, max_epochs
    )
    doc_offsets = add_prefix_sum(
        doc_sizes,
        [F.asc_nulls_last("source"), "key", "doc_id", "size"],
        "size",
        "before",
    )
    starts = doc_offsets.groupBy("source").agg(F.min("before").alias("source_start"))
    budgets = (
        _with_null_safe_key(sources)
        .join(_with_null_safe_key(starts).drop("source"), "source_key")
        .drop("source")
    )
    epochs = "bigint(floor(coalesce(try_divide(target, source_size), 0)))"
    fits_budget = (
        "size > 0 AND before - source_start + size / 2 <= target - epochs * source_size"
    )
    return (
        lookup_join(
            _with_null_safe_key(doc_offsets), checkpoint_step(budgets), "source_key"
        )
        .selectExpr("*", f"{epochs} AS epochs")
        .selectExpr(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            f"epochs + int({fits_budget}) AS copies",
        )
        .selectExpr("*", "copies * size AS taken")
    )


def _with_null_safe_key(df: DataFrame) -> DataFrame:
    """Add ``source_key``, a null-safe join key for ``source``."""
    return df.selectExpr("*", "coalesce(concat('=', source), '') AS source_key")


def _compute_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return checkpoint_step(
            sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
        )
    numbered = add_prefix_sum(sources, [F.asc_nulls_last("source")], "1", "number")
    weight = f"array({', '.join(map(double, values))})[int(number % {len(values)})] AS weight"
    return numbered.selectExpr("source", "source_size", weight)


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Set targets by water-filling: raise words per unit weight until uncapped sources use the remaining budget."""
    cap, level = f"source_size * {max_epochs}", 0.0
    while True:
        is_capped = f"weight * {double(level)} >= {cap}"
        remaining_budget = f"sum(source_size) * {double(budget_share)} - sum(if({is_capped}, {cap}, 0))"
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.selectExpr(
                "source",
                "source_size",
                f"least(weight * {double(level)}, {cap}) AS target",
            )
        level = next_level
