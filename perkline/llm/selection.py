"""Filter, deduplicate or repeat documents based on an operator's output, preserving all columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.llm.steps import checkpoint_step
from perkline.operators.joins import lookup_join
from perkline.runtime import fits_broadcast

# Key sets too large to broadcast are hashed into a bitmap of at most 2**20 words (8 MB).
_WORD_BITS = 20


def drop_documents(documents: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``unwanted``, using null-safe equality."""
    ids = checkpoint_step(unwanted.selectExpr(_null_safe_key("doc_id")).distinct())
    return lookup_join(
        _pack_with_key(documents, "doc_id"), ids, "key", "left_anti"
    ).select("row.*")


def keep_once(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` in ``wanted``, keeping the row with the smallest hash among duplicates.

    Most rows are resolved by id alone. Partial aggregation means each task shuffles only one row per
    duplicate id, however many rows share it.
    """
    keyed = _pack_with_key(documents, "doc_id")
    ids = wanted.selectExpr(_null_safe_key("doc_id"), "true AS wanted").distinct()
    key_counts = keyed.groupBy("key").count().join(ids.hint("merge"), "key", "left")
    duplicate_or_unwanted = checkpoint_step(
        key_counts.filter("count > 1 OR wanted IS NULL").select("key", "wanted")
    )
    selected = _anti_join(keyed, duplicate_or_unwanted.select("key"))
    duplicate_keys = duplicate_or_unwanted.filter("wanted").select("key")
    if not duplicate_keys.isEmpty():
        duplicate_groups = lookup_join(
            keyed, duplicate_keys, "key", "left_semi"
        ).groupBy("key")
        selected = selected.unionByName(
            duplicate_groups.agg(F.expr("min_by(row, xxhash64(string(row))) AS row"))
        )
    return selected.select("row.*")


def repeat_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row according to the plan's ``copies`` for its ``doc_id`` and ``source``.

    Rows that share both keys are indistinguishable, so they all use the minimum ``copies`` for that pair.
    """
    counts = plan.selectExpr(_null_safe_key("doc_id", "source"), "copies").groupBy(
        "key"
    )
    counts = checkpoint_step(
        counts.agg(F.min("copies").alias("copies")).filter("copies > 0")
    )
    selected = lookup_join(_pack_with_key(documents, "doc_id", "source"), counts, "key")
    return selected.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``keys``. A bitmap prefilter avoids shuffling definite non-matches.

    A very large key set saturates the bitmap, which affects performance but not correctness.
    """
    if fits_broadcast(keys):
        return lookup_join(df, keys, "key", "left_anti", fits=True)
    word_sql = f"shiftrightunsigned(xxhash64(key), {64 - _WORD_BITS}) AS word"
    bit_sql = "shiftleft(1L, int(xxhash64(key) & 63))"
    bitmap = checkpoint_step(
        keys.groupBy(F.expr(word_sql)).agg(F.expr(f"bit_or({bit_sql}) AS bits"))
    )
    with_bitmap = df.selectExpr("*", word_sql).join(F.broadcast(bitmap), "word", "left")
    might_match = F.expr(f"(nvl(bits, 0) & {bit_sql}) != 0")
    unmatched, candidates = (
        with_bitmap.filter(condition).select(*df.columns)
        for condition in (~might_match, might_match)
    )
    return unmatched.unionByName(
        lookup_join(candidates, keys, "key", "left_anti", fits=False)
    )


def _null_safe_key(*columns: str) -> str:
    """Build SQL for a non-null join ``key`` that matches exactly when all ``columns`` are null-safe equal."""
    return f"to_json(array({', '.join(f'string({name})' for name in columns)})) AS key"


def _pack_with_key(documents: DataFrame, *columns: str) -> DataFrame:
    """Add a join ``key`` and pack each document into a ``row`` struct to avoid collisions with helper columns."""
    return documents.selectExpr("struct(*) AS row", _null_safe_key(*columns))
