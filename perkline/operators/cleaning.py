"""Row-level cleaning of missing values and hotel stay lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkline.functions.literals import identifier
from perkline.functions.numbers import measured

# Nights are counted by calendar date, so a stay from 23:59 to 00:01 is one night.
STAY_NIGHTS = "bigint(datediff(date(check_out_time), date(check_in_time)))"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns so it doesn't propagate through sums."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns(
        {name: F.expr(measured(identifier(name))) for name in double_cols}
    )


def fill_missing_with_zero(df: DataFrame) -> DataFrame:
    """Fill missing numeric values with 0 and missing booleans with false."""
    return df.fillna(0).fillna(False)


def clean_stays(hotels: DataFrame) -> DataFrame:
    """Recompute the unreliable ``nights`` column from the dates and keep stays of at least one night."""
    return hotels.withColumn("nights", F.expr(STAY_NIGHTS)).filter("nights > 0")
