"""The bronze layer: an append-only folder of immutable CSV exports.

An export is either a single file or a folder of part files that all start with the same header.
External exports are validated line by line, and invalid lines are quarantined. Exports written by
``add`` have a marker file and are read back losslessly, including line breaks inside values.
"""

from __future__ import annotations

import itertools
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.literals import identifier
from perkline.runtime import run_in_parallel
from perkline.schemas import (
    COLUMN_TYPES,
    REQUIRED_TABLES,
    TABLE_NAMES,
    ExtraColumn,
    TravelTables,
    get_column_types,
)
from perkline.sources import files
from perkline.sources.exports import (
    EXPORT_SUFFIX,
    get_latest_export,
    read_csv,
    read_lines,
    read_multiline_records,
    write_csv,
)
from perkline.sources.inference import infer_types, get_undeclared_column_names
from perkline.sources.records import (
    VALIDITY_PARTITION_EXPR,
    MALFORMED,
    UNREADABLE,
    PartitionedRecords,
    parse_header,
    write_partitioned_records,
    cast_and_validate_records,
    with_layout,
)

logger = logging.getLogger(__name__)

OWN_EXPORT_MARKER = "_WRITTEN_BY_PERKLINE"

_HEADER_PARTITION = "header"
_TYPICAL_HEADER_BYTES = 2**12


class MissingExportError(FileNotFoundError):
    """Raised when the bronze folder has no export of a required table."""


@dataclass(frozen=True)
class ExportDialect:
    """Parsing and schema options for external exports.

    With ``multiline``, quoted values may contain the file's line separator. Each part file is then read by
    a single task, and malformed quoting is repaired rather than quarantined. ``time_formats`` lists additional
    Spark datetime patterns, such as ``dd.MM.yyyy HH:mm``. ``extra_columns`` are loaded and validated
    like the declared columns. ``declared`` restricts each table's declared columns to the given names.

    Other columns are ignored or, with ``keep_all``, loaded as the narrowest type that fits all their values.
    """

    multiline: bool = False
    time_formats: Sequence[str] = ()
    extra_columns: Sequence[ExtraColumn] = ()
    keep_all: bool = False
    declared: Mapping[str, Sequence[str]] | None = None

    def columns(self, table: str) -> dict[str, str]:
        """Return the table's declared and extra columns, mapped to their types."""
        known_types = get_column_types(table, self.extra_columns)
        if self.declared is None:
            return known_types
        excluded = COLUMN_TYPES[table].keys() - self.declared.get(table, ())
        return {
            name: dtype for name, dtype in known_types.items() if name not in excluded
        }


DEFAULT_DIALECT = ExportDialect()


@dataclass(frozen=True)
class LoadedExport:
    """The typed rows and quarantined lines of a loaded export, both stored as Parquet."""

    table: str
    file_name: str
    records: PartitionedRecords
    names: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The valid, typed rows. Undeclared columns are stored under positional names and renamed here."""
        columns = self.records.columns
        valid_headers = self._stray_headers.filter("reason IS NULL").select(*columns)
        return (
            self.records.valid.select(*columns).union(valid_headers).toDF(*self.names)
        )

    @property
    def quarantined(self) -> DataFrame:
        """The rejected lines."""
        invalid_headers = self._stray_headers.filter("reason IS NOT NULL").drop(
            *self.records.columns
        )
        return self.records.quarantined.unionByName(invalid_headers)

    @property
    def _stray_headers(self) -> DataFrame:
        """Duplicate header lines, excluding one header per part file. They are validated like data lines."""
        lines = self.records.lane(_HEADER_PARTITION)
        duplicates = (
            lines.groupBy(*lines.columns)
            .count()
            .selectExpr("*", "explode(array_repeat(0, int(count) - 1))")
        )
        return duplicates.select(*lines.columns)

    def report(self) -> DataFrame:
        """Return a one-row summary that counts all non-empty data lines by validation result."""
        reasons = self.quarantined.select("reason").union(self.rows.selectExpr("NULL"))
        return reasons.select(
            F.lit(self.table).alias("table_name"),
            F.lit(self.file_name).alias("file_name"),
            F.expr("count(*) AS n_lines"),
            F.expr(f"count_if(reason = '{MALFORMED}') AS n_malformed"),
            F.expr(f"count_if(reason = '{UNREADABLE}') AS n_unreadable"),
            F.expr("count_if(reason IS NULL) AS n_loaded"),
        )


@dataclass(frozen=True)
class BronzeLoad:
    """The result of loading the latest export of each available table."""

    exports: Mapping[str, LoadedExport]

    @property
    def tables(self) -> TravelTables:
        return TravelTables(
            **{name: export.rows for name, export in self.exports.items()}
        )

    def report(self) -> DataFrame:
        """Return one ``LoadedExport.report`` row per table."""
        return reduce(
            DataFrame.union, [export.report() for export in self.exports.values()]
        )


@dataclass(frozen=True)
class BronzeLayer:
    """Reads and writes the exports in ``folder``."""

    spark: SparkSession
    folder: str
    dialect: ExportDialect = DEFAULT_DIALECT

    def latest(self) -> dict[str, str]:
        """Return the latest export name for each table that has an export."""
        names = list(files.list_names(self.spark, self.folder))
        return {
            table: name
            for table in TABLE_NAMES
            if (name := get_latest_export(table, names))
        }

    def add(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write a new export of each table, with columns in alphabetical order, and return the export names.

        All exports are staged before any becomes visible to readers.
        """
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        names = {
            table: f"{table}_export_{timestamp}{EXPORT_SUFFIX}" for table in tables
        }

        def stage_export(table: str) -> str:
            staging_path = f"{self._path(names[table])}.tmp"
            df = tables[table]
            write_csv(df.select(*map(identifier, sorted(df.columns))), staging_path)
            files.write_text(
                self.spark,
                f"{staging_path}/{OWN_EXPORT_MARKER}",
                json.dumps(dict(df.dtypes)),
            )
            return staging_path

        for table, staging_path in run_in_parallel(
            self.spark, stage_export, tables
        ).items():
            files.commit_staged_path(self.spark, staging_path, self._path(names[table]))
        for table, latest in self.latest().items():
            if names.get(table, latest) != latest:
                logger.warning(
                    "%s sorts after %s and will be loaded instead", latest, names[table]
                )
        return names

    def load(self, work_folder: str) -> BronzeLoad:
        """Load the latest exports into ``work_folder``. The flights and hotels tables are optional."""
        latest = self._require(*REQUIRED_TABLES)
        return BronzeLoad(
            run_in_parallel(
                self.spark, lambda t: self._load(t, latest[t], work_folder), latest
            )
        )

    def load_table(self, table: str, work_folder: str) -> LoadedExport:
        """Load the latest export of one table into ``work_folder``."""
        return self._load(table, self._require(table)[table], work_folder)

    def read_own_export(self, table: str, file_name: str) -> DataFrame:
        """Read an export written by ``add``, matching its columns to the table schema by name."""
        types, path = self.dialect.columns(table), self._path(file_name)
        names = parse_header(self._first_line(self._leading_pieces(path))[0])
        if self.dialect.keep_all:
            saved_types = json.loads(
                files.read_bytes(self.spark, f"{path}/{OWN_EXPORT_MARKER}") or "{}"
            )
            types |= {
                name: saved_types.get(name, "string")
                for name in names
                if name not in types
            }
        schema = ", ".join(
            f"{identifier(name)} {types.get(name, 'string')}" for name in names
        )
        return read_csv(self.spark, path, schema).selectExpr(
            *(
                (
                    identifier(name)
                    if name in names
                    else f"CAST(NULL AS {types[name]}) AS {name}"
                )
                for name in types
            )
        )

    def _path(self, file_name: str) -> str:
        return f"{self.folder}/{file_name}"

    def _require(self, *tables: str) -> dict[str, str]:
        latest = self.latest()
        if missing := [
            f"*{table}*{EXPORT_SUFFIX}" for table in tables if table not in latest
        ]:
            raise MissingExportError(
                f"nothing in {self.folder} matches {' or '.join(missing)}"
            )
        return latest

    def _load(self, table: str, file_name: str, work_folder: str) -> LoadedExport:
        path = self._path(file_name)
        output_path = f"{work_folder}/{table}"
        logger.info("loading %s from %s into %s", table, path, output_path)
        if not files.exists(self.spark, f"{path}/{OWN_EXPORT_MARKER}"):
            return LoadedExport(
                table, file_name, *self._check_lines(table, path, output_path)
            )
        df = self.read_own_export(table, file_name)
        known_types = self.dialect.columns(table)
        columns = [
            name if name in known_types else f"_field{index}"
            for index, name in enumerate(df.columns)
        ]
        null_exprs = [
            f"string(NULL) AS {c}"
            for c in ("piece", "line_text", "reason", "bad_columns")
        ]
        records = write_partitioned_records(
            df.toDF(*columns).selectExpr("*", *null_exprs), columns, output_path
        )
        return LoadedExport(table, file_name, records, df.columns)

    def _check_lines(
        self, table: str, path: str, output_path: str
    ) -> tuple[PartitionedRecords, list[str]]:
        """Validate and store an external export, returning its partitioned records and column names."""
        known_types = self.dialect.columns(table)
        part_paths = self._leading_pieces(path)
        header, line_sep = self._first_line(part_paths)
        fields = parse_header(header)
        if self.dialect.multiline:
            lines = read_multiline_records(self.spark, path, line_sep, len(fields))
            flagged_df = lines.withColumn("is_header", F.lit(False))
        else:
            flagged_df = read_lines(self.spark, path, line_sep).withColumn(
                "is_header", F.col("line_text") == header
            )
        undeclared = (
            get_undeclared_column_names(fields, known_types)
            if self.dialect.keep_all
            else {}
        )
        types = dict(known_types)
        if undeclared:
            duplicate_headers = (
                flagged_df.filter("is_header")
                .groupBy(*flagged_df.columns)
                .count()
                .filter("count > 1")
            )
            body_df = flagged_df.filter("NOT is_header").union(
                duplicate_headers.drop("count")
            )
            inferred_types = infer_types(with_layout(body_df, header, ()), undeclared)
            types |= {
                f"_field{index}": dtype for index, dtype in inferred_types.items()
            }
        lines_with_layout = with_layout(flagged_df, header, known_types, undeclared)
        records = cast_and_validate_records(
            lines_with_layout, types, time_formats=self.dialect.time_formats
        )
        partition_expr = (
            f"if(is_header, '{_HEADER_PARTITION}', {VALIDITY_PARTITION_EXPR})"
        )
        stored_df = write_partitioned_records(
            records, types, output_path, partition_expr
        ).stored
        if len(part_paths) > 1 and not self.dialect.multiline:
            header_flags = stored_df.groupBy("piece").agg(
                F.expr("bool_or(is_header) AS headed")
            )
            if headerless_part := header_flags.filter("NOT headed").first():
                raise ValueError(
                    f"{headerless_part.piece} lacks the header of the other pieces of {path}"
                )
        return PartitionedRecords(stored_df.drop("is_header"), list(types)), [
            *known_types,
            *undeclared.values(),
        ]

    def _leading_pieces(self, path: str) -> list[str]:
        """Return up to two of an export's file paths, enough to read the header and detect a multipart export."""
        if not files.is_folder(self.spark, path):
            return [path]
        names = files.list_names(self.spark, path)
        part_paths = (
            f"{path}/{name}" for name in names if not name.startswith(("_", "."))
        )
        non_empty_paths = (
            part_path
            for part_path in part_paths
            if files.read_bytes(self.spark, part_path, 1)
        )
        return list(itertools.islice(non_empty_paths, 2))

    def _first_line(self, part_paths: list[str]) -> tuple[str, str]:
        """Return an export's header and the line separator that follows it."""
        line, limit = b"", 0
        while part_paths and len(line) == limit:
            limit = 4 * limit or _TYPICAL_HEADER_BYTES
            line = files.read_bytes(self.spark, part_paths[0], limit).partition(b"\n")[
                0
            ]
        header = line.decode("utf-8-sig")
        return (header[:-1], "\r\n") if header.endswith("\r") else (header, "\n")
