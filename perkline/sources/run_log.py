"""Run metrics that jobs report alongside their tables, such as outlier caps and cluster quality.

Metrics are logged and persisted as JSON under ``reports`` in the application's shared storage folder.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import SparkSession

from perkline.runtime import get_application_folder
from perkline.sources.files import Journal

logger = logging.getLogger(__name__)

_WRITE_LOCK = threading.Lock()


def report(spark: SparkSession, subject: str, metrics: dict) -> None:
    """Append the metrics to the subject's journal and log them."""
    with _WRITE_LOCK:
        _journal(spark, subject).append(metrics)
    logger.info("%s: %s", subject, metrics)


def read_last_report(spark: SparkSession, subject: str) -> dict | None:
    """Return this application's latest report on a subject, or None if there is none."""
    return _journal(spark, subject).latest()


def _journal(spark: SparkSession, subject: str) -> Journal:
    return Journal(spark, f"{get_application_folder(spark)}/reports/{subject}")
