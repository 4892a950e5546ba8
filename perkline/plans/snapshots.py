"""Merge successive exports into one table holding the latest version of each record."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from perkline.runtime import run_in_parallel
from perkline.schemas import COLUMN_TYPES, ID_COLUMNS, to_ddl
from perkline.sources.archive import ExportArchive
from perkline.sources.batch_table import BatchTable
from perkline.sources.files import encode_folder_name
from perkline.sources.records import write_partitioned_records

logger = logging.getLogger(__name__)


def merge_exports(archive: ExportArchive, table: str, output_dir: str) -> DataFrame:
    """Upsert all pending exports of ``table``, oldest first, and return the merged table.

    Each record replaces the entire stored row with the same key. Duplicate keys within an export resolve
    to the last line. Lines that are corrupt or have no key are quarantined per export under
    ``output_dir/exports``.
    """
    spark = archive.lines.sparkSession
    columns = COLUMN_TYPES[table]
    key = ID_COLUMNS[table][0]
    target_table = BatchTable(
        spark, f"{output_dir}/{table}", f"{to_ddl(columns)}, file_name string", key
    )
    pending_files = [
        name for name in archive.of(table).file_names if not target_table.has(name)
    ]

    def validate_export(name: str) -> DataFrame:
        records = archive.only([name]).records(table, required=[key])
        return write_partitioned_records(
            records, columns, f"{output_dir}/exports/{encode_folder_name(name)}"
        ).valid

    # Spark keeps one row per key in each partition before the shuffle, so hot keys cannot cause skew.
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {key} ORDER BY line_id DESC) AS age"
    )
    for name, valid_df in run_in_parallel(
        spark, validate_export, pending_files
    ).items():
        target_table.commit(
            name,
            valid_df.selectExpr(*columns, "file_name", row_number_expr)
            .filter("age = 1")
            .drop("age"),
        )
        logger.info("applied %s", name)
    return target_table.read()
