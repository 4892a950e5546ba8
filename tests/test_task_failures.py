"""Jobs produce the same result when tasks fail midway and are retried, as happens when an executor is lost."""

from dataclasses import replace

import pytest
from pyspark import TaskContext

from perkline.operators.features import build_features
from perkline.operators.joins import many_to_many_join
from perkline.plans.cleansing import write_silver
from perkline.plans.segmentation import DBSCAN_SETTINGS, THREE_SEGMENTS, fit_segments
from perkline.queries import cohort_sql, features_sql
from perkline.sources.silver import SilverLayer
from perkline.sources.tables import read_tables
from tests.support import assert_matches_sql, assert_same_rows, get_physical_plan


@pytest.fixture
def unreliable(tmp_path):
    """Yield a DataFrame wrapper that makes each task fail once, after emitting half of its first batch."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            if task_context.attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("stands for a lost executor")
            yield batch

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())


def test_retries_do_not_drop_or_duplicate_silver_or_feature_rows(
    spark, odd_dir, tmp_path, no_broadcasts, unreliable
):
    source = read_tables(spark, odd_dir)
    flaky_source = replace(
        source, sessions=unreliable(source.sessions), flights=unreliable(source.flights)
    )
    silver = write_silver(flaky_source, SilverLayer(spark, str(tmp_path / "silver")))
    assert_matches_sql(silver.sessions, odd_dir, cohort_sql.COHORT_SESSIONS)
    assert_matches_sql(silver.flights, odd_dir, cohort_sql.COHORT_FLIGHTS)
    assert_matches_sql(
        build_features(flaky_source).rows, odd_dir, features_sql.USER_FEATURES
    )


def test_salted_join_matches_plain_join_after_retries(spark, no_broadcasts, unreliable):
    visits = spark.range(30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS visit"
    )
    bookings = spark.range(200).selectExpr("id div 2 AS key", "id AS booking")
    joined = many_to_many_join(unreliable(visits), bookings, "key")
    assert "_slice" in get_physical_plan(joined)
    assert_same_rows(joined, visits.join(bookings, "key"))


@pytest.mark.parametrize(
    "settings", [THREE_SEGMENTS, DBSCAN_SETTINGS], ids=lambda settings: settings.method
)
def test_retries_do_not_change_segments(spark, small_dir, unreliable, settings):
    features = build_features(read_tables(spark, small_dir)).rows
    assert_same_rows(
        fit_segments(unreliable(features), settings).segments,
        fit_segments(features, settings).segments,
    )
