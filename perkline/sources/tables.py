"""Read and write a folder of tables, such as a site's source database: one ``<name>.parquet`` file or folder each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from perkline.functions.literals import identifier
from perkline.operators.cleaning import nan_to_null
from perkline.schemas import (
    REQUIRED_TABLES,
    TABLE_NAMES,
    ExtraColumn,
    TravelTables,
    get_column_types,
    to_ddl,
)
from perkline.sources import files


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_raw_table(
    spark: SparkSession,
    folder: str,
    name: str,
    extra_columns: Sequence[ExtraColumn] = (),
) -> DataFrame:
    """Read a table's declared columns exactly as stored."""
    column_types = get_column_types(name, extra_columns)
    return (
        spark.read.schema(to_ddl(column_types))
        .parquet(table_path(folder, name))
        .selectExpr(*map(identifier, column_types))
    )


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    extra_columns: Sequence[ExtraColumn] = (),
) -> DataFrame:
    """Read a table's declared columns, converting NaN to null."""
    return nan_to_null(read_raw_table(spark, folder, name, extra_columns))


def read_tables(
    spark: SparkSession,
    folder: str,
    extra_columns: Sequence[ExtraColumn] = (),
    keep_all: bool = False,
) -> TravelTables:
    """Read users and sessions, plus flights and hotels if the site has them.

    With ``keep_all``, any other columns in the files are included after the declared ones.
    """

    def load_table(name: str) -> DataFrame:
        stored_dtypes = (
            spark.read.parquet(table_path(folder, name), mergeSchema=True).dtypes
            if keep_all
            else ()
        )
        return read_table(
            spark,
            folder,
            name,
            [*(ExtraColumn(name, *column) for column in stored_dtypes), *extra_columns],
        )

    table_names = (
        n
        for n in TABLE_NAMES
        if n in REQUIRED_TABLES or files.exists(spark, table_path(folder, n))
    )
    return TravelTables(**{name: load_table(name) for name in table_names})


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and read it back."""
    df.write.parquet(table_path(folder, name), mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))
