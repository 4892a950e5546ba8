"""A versioned Parquet table that commits each batch exactly once."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from perkline.runtime import create_local_dataframe
from perkline.sources import files
from perkline.sources.files import Journal

# Streaming batches have increasing integer IDs; other batches are identified by name.
BatchId = int | str

MAX_VERSIONS = 16

_INITIAL_STATE = {"version": 0, "oldest": 1, "last_number": -1, "names": []}


@dataclass(frozen=True)
class BatchTable:
    """A table with the given ``schema`` in ``folder``. Batches are upserted if ``key`` is set, otherwise appended.

    Commits are atomic: each batch is written to its own folder and then recorded in a journal.
    An upsert writes only the changed rows, and reads select the latest version of each key.
    A journal entry names only its own batch; earlier named batches are tracked by marker files.

    After ``max_versions`` batches, the next commit compacts the table by dropping obsolete rows: the
    older versions of each key or, in append mode, the rows that ``prune`` filters out.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str | None = None
    max_versions: int = MAX_VERSIONS
    prune: Callable[[DataFrame], DataFrame] | None = None

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return self._includes(self._state(), batch_id)

    def commit(self, batch_id: BatchId, df: DataFrame) -> None:
        """Commit a batch unless it is already committed. For upserts, keys must be unique within the batch."""
        state = self._state()
        if self._includes(state, batch_id):
            return
        for name in state["names"]:
            if not files.exists(self.spark, self._receipt(name)):
                files.write_text(self.spark, self._receipt(name), name)
        version = state["version"] + 1
        entry = _add_batch_to_state(state, batch_id) | {"version": version}
        versioned_df = df.selectExpr("*", f"{version}L AS _version")
        compact = self._newest if self.key else self.prune
        if compact and version - state["oldest"] >= self.max_versions:
            versioned_df = compact(self._stored(state).unionByName(versioned_df))
            entry["oldest"] = version
        versioned_df.write.parquet(self._path(version), mode="overwrite")
        self._journal.append(entry)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those whose key is in ``keys``."""
        state = self._state()
        df = self._stored(state)
        if keys is not None:
            df = df.join(keys.select(self.key).distinct(), self.key, "left_semi")
        if self.key and state["version"] > state["oldest"]:
            df = self._newest(df)
        return df.drop("_version")

    def read_last_batch(self) -> DataFrame:
        """Read the rows of the most recently committed batch."""
        state = self._state()
        last_version_df = self._stored(state | {"oldest": max(state["version"], 1)})
        return last_version_df.filter(f"_version = {state['version']}").drop("_version")

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/_journal")

    def _state(self) -> dict:
        return self._journal.latest() or _INITIAL_STATE

    def _includes(self, state: dict, batch_id: BatchId) -> bool:
        if isinstance(batch_id, str):
            return batch_id in state["names"] or files.exists(
                self.spark, self._receipt(batch_id)
            )
        return batch_id <= state["last_number"]

    def _receipt(self, batch_name: str) -> str:
        return (
            f"{self.folder}/_receipts/{hashlib.sha256(batch_name.encode()).hexdigest()}"
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/version-{version:010d}"

    def _stored(self, state: dict) -> DataFrame:
        schema = f"{self.schema}, _version bigint"
        paths = [
            self._path(version)
            for version in range(state["oldest"], state["version"] + 1)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        rank_expr = (
            f"row_number() OVER (PARTITION BY {self.key} ORDER BY _version DESC)"
        )
        return (
            versioned_df.selectExpr("*", f"{rank_expr} AS _age")
            .filter("_age = 1")
            .drop("_age")
        )


def _add_batch_to_state(state: dict, batch_id: BatchId) -> dict:
    return state | (
        {"names": [batch_id]}
        if isinstance(batch_id, str)
        else {"names": [], "last_number": batch_id}
    )
