"""Utilities for text spans, represented as half-open intervals ``[start, end)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, keys: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per key, applying ``agg_exprs`` to each merged group."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn(
        "_opening",
        F.when(F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")),
    )
    merged_start = F.max("_opening").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        marked.withColumn("start", merged_start)
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), *agg_exprs)
    )
