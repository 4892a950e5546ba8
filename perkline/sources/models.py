"""Segment model persistence. Each save creates a new version, and loading returns the latest."""

from __future__ import annotations

from pyspark.sql import SparkSession

from perkline.clustering.model import SegmentModel
from perkline.sources.files import Journal


def save_model(spark: SparkSession, model: SegmentModel, folder: str) -> None:
    Journal(spark, folder).append(model.to_dict())


def load_model(spark: SparkSession, folder: str) -> SegmentModel:
    model_dict = Journal(spark, folder).latest()
    if model_dict is None:
        raise FileNotFoundError(f"{folder} holds no saved model")
    return SegmentModel.from_dict(model_dict)
