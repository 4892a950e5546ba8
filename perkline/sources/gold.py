"""The gold layer: ``user_segments`` as Parquet and CSV, with the model that produced it."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perkline.clustering.model import SegmentModel
from perkline.operators.joins import lookup_join
from perkline.sources.exports import read_csv, write_csv
from perkline.sources.files import Journal, exists, commit_staged_path

PARQUET_NAME = "user_segments.parquet"
CSV_NAME = "user_segments.csv"
STANDBY_NAME = "standby.parquet"
SUPERSEDED_FOLDER = "superseded"


class MissingGoldError(FileNotFoundError):
    """Raised when a required gold output is missing or incomplete."""


@dataclass(frozen=True)
class GoldLayer:
    """Reads and writes the segments in ``folder``. A journal tracks the current committed copy.

    New rows are first written in full to a standby copy, which serves reads while the primary copy is
    replaced. Even if a job fails, ``read`` and ``model`` return a complete version, either old or new.
    The published Parquet and CSV are staged and renamed into place, so external readers never see
    partial output either. Previous copies are retained under ``superseded``.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the current segments."""
        state = self._state()
        return self._read_copy(state["current"], state)

    def read_csv(self) -> DataFrame:
        """Read the segments from the CSV copy."""
        state = self._state()
        if not state["csv"] or state["current"] != PARQUET_NAME:
            raise MissingGoldError(f"{self.folder} holds no current CSV copy")
        schema = StructType.fromJson(state["schema"]).toNullable().toDDL()
        return read_csv(self.spark, f"{self.folder}/{CSV_NAME}", schema)

    def model(self) -> SegmentModel:
        """Load the model that was saved with the segments."""
        model_dict = self._state()["model"]
        if model_dict is None:
            raise MissingGoldError(
                f"the segments in {self.folder} were saved without a model"
            )
        return SegmentModel.from_dict(model_dict)

    def overwrite(
        self, segments: DataFrame, model: SegmentModel | None = None, csv: bool = True
    ) -> DataFrame:
        """Overwrite the segments and model, and return the segments as read back from storage.

        An existing CSV copy is always refreshed, regardless of ``csv``.
        """
        state = {
            "model": model.to_dict() if model else None,
            "csv": csv or exists(self.spark, f"{self.folder}/{CSV_NAME}"),
        }
        if self._journal.latest() is None:
            self._install(segments, state)
        else:
            self._finish_replacing()
            self._replace(segments, state)
        return self.read()

    def revise(self, segments: DataFrame) -> DataFrame:
        """Replace the segments with rows derived from ``read_for_revision``, keeping the model."""
        state = self._state()
        if state["current"] != PARQUET_NAME:
            raise RuntimeError(
                "an earlier revision is unfinished; start from read_for_revision()"
            )
        self._replace(segments, state)
        return self.read()

    def read_for_revision(self) -> DataFrame:
        """Complete any interrupted revision, then read the current segments."""
        self._finish_replacing()
        return self.read()

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Upsert whole rows by ``user_id`` and return the merged segments."""
        existing_df = self.read_for_revision()
        unchanged_df = lookup_join(
            existing_df, updates_df.select("user_id").distinct(), "user_id", "left_anti"
        )
        return self.revise(unchanged_df.unionByName(updates_df))

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/_journal")

    def _state(self) -> dict:
        state = self._journal.latest()
        if state is None:
            raise MissingGoldError(
                f"{self.folder} holds no complete gold; run the pipeline first"
            )
        return state

    def _read_copy(self, name: str, state: dict) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _replace(self, segments: DataFrame, state: dict) -> None:
        segments.write.parquet(f"{self.folder}/{STANDBY_NAME}", mode="overwrite")
        self._journal.append(
            state | {"current": STANDBY_NAME, "schema": segments.schema.jsonValue()}
        )
        self._finish_replacing()

    def _finish_replacing(self) -> None:
        state = self._state()
        if state["current"] == STANDBY_NAME:
            self._install(self._read_copy(STANDBY_NAME, state), state)

    def _install(self, segments: DataFrame, state: dict) -> None:
        state = state | {"current": PARQUET_NAME, "schema": segments.schema.jsonValue()}
        swap_folder = f"{self.folder}/{SUPERSEDED_FOLDER}/{uuid.uuid4().hex}"
        segments.write.parquet(f"{swap_folder}/new-{PARQUET_NAME}")
        if state["csv"]:
            staged_df = self.spark.read.schema(segments.schema).parquet(
                f"{swap_folder}/new-{PARQUET_NAME}"
            )
            write_csv(staged_df, f"{swap_folder}/new-{CSV_NAME}")
        for name in (PARQUET_NAME, CSV_NAME) if state["csv"] else (PARQUET_NAME,):
            if exists(self.spark, f"{self.folder}/{name}"):
                commit_staged_path(
                    self.spark, f"{self.folder}/{name}", f"{swap_folder}/{name}"
                )
            commit_staged_path(
                self.spark, f"{swap_folder}/new-{name}", f"{self.folder}/{name}"
            )
        self._journal.append(state)
