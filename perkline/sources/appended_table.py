"""An append-only Parquet table with exactly-once writes of streaming micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from perkline.runtime import create_local_dataframe
from perkline.sources import files


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with the given ``schema``, stored at ``path`` and readable by any Parquet reader.

    Each batch is staged in a hidden folder and recorded in a journal before its files are moved into the
    table. A retry after a failure resumes moving the same files, so no row is written twice.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch, or resume an interrupted append, and return the batch's stored rows."""
        journal = files.Journal(self.spark, f"{self.path}/_journal")
        staging_path = f"{self.path}/_draft"
        last_batch_id = (journal.latest() or {"batch": -1})["batch"]
        if batch_id > last_batch_id:
            df.write.parquet(staging_path, mode="overwrite")
            journal.append({"batch": batch_id})
        if batch_id >= last_batch_id:
            for name in [
                name
                for name in files.list_names(self.spark, staging_path)
                if name.startswith("part-")
            ]:
                files.commit_staged_path(
                    self.spark,
                    f"{staging_path}/{name}",
                    f"{self.path}/{_batch_prefix(batch_id)}{name}",
                )
        return self.read().filter(
            f"startswith(_metadata.file_name, '{_batch_prefix(batch_id)}')"
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only those with a batch ID less than ``before``."""
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df
            if before is None
            else df.filter(f"_metadata.file_name < '{_batch_prefix(before)}'")
        )


def _batch_prefix(batch_id: int) -> str:
    return f"batch-{batch_id:010d}-"
