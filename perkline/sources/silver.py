"""The silver layer: the cohort's typed, cleaned tables, one Parquet folder each."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkline.functions.literals import wall_clock
from perkline.schemas import COLUMN_TYPES, TravelTables, to_ddl
from perkline.sources import files
from perkline.sources.tables import table_path, write_table

_MONTH_PARTITION_COLUMN = "_start_month"


class IncompleteSilverError(FileNotFoundError):
    """Raised when the silver layer is missing or only partially written."""


@dataclass(frozen=True)
class SilverLayer:
    """Reads and writes the silver tables in ``folder``.

    Multiple tables can't be replaced atomically, so the layer uses a commit marker (``_seal``). It is
    invalidated before the first write and rewritten after the last. Only a committed layer can be read.
    """

    spark: SparkSession
    folder: str

    def is_complete(self) -> bool:
        """Return whether the layer is committed and every table in the commit marker still exists."""
        table_names = self._sealed_tables()
        return bool(table_names) and all(
            files.exists(self.spark, self._path(name)) for name in table_names
        )

    def read(self) -> TravelTables:
        """Read the committed tables, ignoring stale tables left by earlier writes."""
        read_parquet = self.spark.read.parquet
        return TravelTables(
            **{
                name: read_parquet(self._path(name)).drop(_MONTH_PARTITION_COLUMN)
                for name in self._complete_tables()
            }
        )

    def sessions_since(self, start: datetime) -> DataFrame:
        """Read the sessions that started at or after ``start``, pruning earlier month partitions."""
        self._complete_tables()
        sessions = self.spark.read.schema(to_ddl(COLUMN_TYPES["sessions"])).parquet(
            self._path("sessions")
        )
        if _MONTH_PARTITION_COLUMN in sessions.columns:
            sessions = sessions.filter(
                f"{_MONTH_PARTITION_COLUMN} >= DATE '{start:%Y-%m}-01'"
            ).drop(_MONTH_PARTITION_COLUMN)
        return sessions.filter(f"session_start >= {wall_clock(start)}")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Invalidate the commit marker, overwrite one table and read it back."""
        self.break_seal()
        if name != "sessions" or "session_start" not in df.columns:
            return write_table(df, self.folder, name)
        # Parquet statistics don't prune on timezone-naive timestamps, so partition sessions by month.
        with_month_df = df.withColumn(
            _MONTH_PARTITION_COLUMN, F.expr("trunc(date(session_start), 'month')")
        )
        writer = with_month_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self._path(name), mode="overwrite", partitionBy=_MONTH_PARTITION_COLUMN
        )
        stored_df = (
            self.spark.read.schema(with_month_df.schema)
            .parquet(self._path(name))
            .drop(_MONTH_PARTITION_COLUMN)
        )
        # An empty partitioned write produces no data files, so write unpartitioned to preserve the schema.
        return (
            stored_df
            if stored_df.inputFiles()
            else write_table(df.limit(0), self.folder, name)
        )

    def break_seal(self) -> None:
        """Invalidate the commit marker before modifying the tables."""
        if self._sealed_tables():
            self._seal.append({"tables": []})

    def seal(self, table_names: Sequence[str], metadata: Mapping[str, object]) -> None:
        """Commit ``table_names`` as a consistent set, with metadata on how they were built."""
        self._seal.append({"tables": list(table_names), **metadata})

    def details(self) -> dict:
        """Return the commit metadata, which is only an empty table list if the layer is uncommitted."""
        return self._seal.latest() or {"tables": []}

    @property
    def _seal(self) -> files.Journal:
        return files.Journal(self.spark, f"{self.folder}/_seal")

    def _sealed_tables(self) -> list[str]:
        return self.details()["tables"]

    def _complete_tables(self) -> list[str]:
        if not self.is_complete():
            raise IncompleteSilverError(f"{self.folder} holds no complete silver layer")
        return self._sealed_tables()

    def _path(self, name: str) -> str:
        return table_path(self.folder, name)
