"""The export archive: a landing folder stored as two tables, ``export_files`` and ``export_lines``.

Unlike raw files, the archive gives each line an ID, which line-level reporting jobs need. It can hold
any number of exports: they are filtered in Spark, and only the selected entries are collected.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.cells import split_record
from perkline.functions.literals import string
from perkline.runtime import estimate_size_bytes, fits_broadcast, create_local_dataframe
from perkline.schemas import COLUMN_TYPES, to_ddl
from perkline.sources import files
from perkline.sources.exports import is_export_of
from perkline.sources.records import cast_and_validate_records
from perkline.sources.tables import read_raw_table

# Part files are sized to give one per core, within these limits.
MIN_PIECE_BYTES = 4 * 2**20
MAX_PIECE_BYTES = 128 * 2**20

# At or above this many stored bytes per core, the archive's input splits provide enough parallelism.
MIN_BYTES_PER_CORE = 128 * 2**20


@dataclass(frozen=True, order=True)
class ExportFile:
    """Metadata for one export, ordered by export time and then by file name."""

    exported_at: datetime
    file_name: str
    header_line: str


@dataclass(frozen=True)
class ExportArchive:
    """A ``listing`` of exports, with their ``lines`` as a batch or streaming DataFrame."""

    listing: DataFrame
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ExportArchive:
        """Read the archive's two tables from ``folder``."""
        return cls(
            *(
                read_raw_table(spark, folder, name)
                for name in ("export_files", "export_lines")
            )
        )

    @cached_property
    def exports(self) -> list[ExportFile]:
        """The listing, collected to the driver. Filter the archive to the relevant exports first."""
        return sorted(ExportFile(**row.asDict()) for row in self.listing.collect())

    @property
    def file_names(self) -> list[str]:
        return [export.file_name for export in self.exports]

    def named(self, condition: Column) -> ExportArchive:
        """Filter the archive by a condition on ``file_name``."""
        return ExportArchive(
            self.listing.filter(condition), self.lines.filter(condition)
        )

    def only(self, file_names: Iterable[str]) -> ExportArchive:
        """Filter the archive to the given file names."""
        return self.named(F.col("file_name").isin(list(file_names)))

    def of(self, table: str) -> ExportArchive:
        """Filter the archive to the exports of ``table``."""
        return self.named(is_export_of(F.lit(table)))

    def latest(self, *tables: str, count: int = 1) -> ExportArchive:
        """Filter the archive to the latest ``count`` exports of each table, ranked by file name."""
        candidates = self.listing.withColumn("table", F.explode(F.lit(list(tables))))
        rank_expr = (
            "row_number() OVER (PARTITION BY `table` ORDER BY file_name DESC) AS age"
        )
        ranked = candidates.filter(is_export_of(F.col("table"))).selectExpr(
            "*", rank_expr
        )
        selected = set(
            ranked.filter(f"age <= {count}")
            .select(*COLUMN_TYPES["export_files"])
            .collect()
        )
        listing = create_local_dataframe(
            self.lines.sparkSession, selected, to_ddl(COLUMN_TYPES["export_files"])
        )
        return replace(self, listing=listing).only(
            export.file_name for export in selected
        )

    def headers(self) -> DataFrame:
        """Return each export's ``file_name`` and parsed header ``fields``."""
        fields_expr = (
            f"coalesce({split_record('header_line')}, split(header_line, ',', -1))"
        )
        return self.listing.selectExpr("file_name", f"{fields_expr} AS fields")

    def laid_out_lines(self, columns: Iterable[str] = ()) -> DataFrame:
        """Join each line to its export's header layout: the field count and the positions of ``columns``.

        Batch reads drop lines from unlisted exports. A stream would lose them permanently, so it fails instead.
        """
        positions = ", ".join(
            f"int(array_position(fields, {string(name)})) - 1" for name in columns
        )
        layouts = self.headers().selectExpr(
            "file_name",
            "size(fields) AS n_fields",
            f"CAST(array({positions}) AS array<int>) AS positions",
        )
        layouts = (
            F.broadcast(layouts) if fits_broadcast(layouts) else layouts.hint("merge")
        )
        if not self.lines.isStreaming:
            return _repartition_if_small(self.lines).join(layouts, "file_name")
        error_expr = "raise_error(concat('a line of ', file_name, ' has landed, but the export is not listed yet'))"
        checked_n_fields = F.expr(f"coalesce(n_fields, {error_expr})")
        return self.lines.join(layouts, "file_name", "left").withColumn(
            "n_fields", checked_n_fields
        )

    def records(self, table: str, required: Sequence[str] = ()) -> DataFrame:
        """Parse the lines into typed records of ``table``, with their validation results."""
        column_types = COLUMN_TYPES[table]
        return cast_and_validate_records(
            self.laid_out_lines(column_types), column_types, required
        )

    def land(self, bronze_folder: str, max_part_bytes: int = MAX_PIECE_BYTES) -> None:
        """Write the exports to the bronze folder, skipping any that already exist.

        Each export becomes a folder of part files with headers. All exports are staged in one pass,
        and each is renamed to its final path only once it is complete.
        """
        spark = self.lines.sparkSession
        existing_names = set(files.list_names(spark, bronze_folder))
        pending = self.only(set(self.file_names) - existing_names)
        for name in pending.file_names:
            if "/" in name or not name.strip("."):
                raise ValueError(f"{name!r} is not a plain file name")
        if not pending.exports:
            return
        staging_path = f"{bronze_folder}/_landing-{uuid.uuid4().hex}"
        parts = pending._headered_pieces(max_part_bytes)
        parts.write.partitionBy("export").option("maxRecordsPerFile", 0).text(
            staging_path, lineSep="\r\n"
        )
        for export_index, name in enumerate(pending.file_names):
            files.commit_staged_path(
                spark,
                f"{staging_path}/export={export_index}",
                f"{bronze_folder}/{name}",
            )

    def _headered_pieces(self, max_part_bytes: int) -> DataFrame:
        """Return the ``export`` index and ``line_text``, with one partition per part file, header first."""
        spark, lines = self.lines.sparkSession, self.lines
        sizes = dict(
            lines.groupBy("file_name").agg(F.sum(F.octet_length("line_text"))).collect()
        )
        bytes_per_core = sum(sizes.values()) / spark.sparkContext.defaultParallelism
        part_bytes = min(max(bytes_per_core, MIN_PIECE_BYTES), max_part_bytes)
        partition_ranges, headers = [], []
        for export_index, export in enumerate(self.exports):
            first_partition = len(headers)
            n_parts = max(math.ceil(sizes.get(export.file_name, 0) / part_bytes), 1)
            partition_ranges.append(
                (export.file_name, export_index, first_partition, n_parts)
            )
            headers += [
                (export_index, first_partition + i, None, export.header_line)
                for i in range(n_parts)
            ]
        ranges_df = create_local_dataframe(
            spark,
            partition_ranges,
            "file_name string, export int, first int, n_pieces int",
        )
        body_df = lines.join(F.broadcast(ranges_df), "file_name").selectExpr(
            "export",
            "first + pmod(hash(line_id), n_pieces) AS piece",
            "line_id",
            "line_text",
        )
        headers_df = create_local_dataframe(
            spark, headers, "export int, piece int, line_id bigint, line_text string"
        )
        return (
            body_df.unionByName(headers_df.coalesce(1))
            .repartitionById(len(headers), "piece")
            .sortWithinPartitions("export", F.asc_nulls_first("line_id"))
            .select("export", "line_text")
        )


def _repartition_if_small(lines: DataFrame) -> DataFrame:
    """Repartition a small archive, where each export would otherwise be parsed by only one or two tasks.

    A large archive keeps its input partitioning to avoid a shuffle.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if estimate_size_bytes(lines) >= cores * MIN_BYTES_PER_CORE:
        return lines
    return lines.repartition("line_id")
