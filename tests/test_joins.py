import pytest
from pyspark.sql import functions as F

from perkline.operators.extraction import extract_bookings
from perkline.operators.joins import (
    semi_join,
    lookup_join,
    many_to_many_join,
    repeat_rows,
    salted_join,
    summary_join,
)
from perkline.runtime import estimate_size_bytes, fits_broadcast, materialize
from perkline.streaming.runner import append_to_table
from tests.support import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def make_skewed_df(spark, n_rows, heavy_key, value_column):
    """Build a skewed DataFrame in which half the rows are identical and some keys are null."""
    return spark.range(n_rows, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {heavy_key}, nullif(id % 1001, 13)) AS key",
        f"id % 2 * id AS {value_column}",
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing to keep one task per shuffle partition, as with large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_ids = df.select(F.spark_partition_id().alias("task"))
        sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    finally:
        conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("heavy_key", [7, 5000])
def test_lookup_join_matches_plain_join(spark, how, heavy_key):
    df = make_skewed_df(spark, 20_000, heavy_key, "value")
    lookup = spark.range(900).selectExpr("id AS key", "-id AS found")
    joined = lookup_join(df, lookup, "key", how)
    assert "_slice" in get_physical_plan(joined)
    assert_same_rows(joined, df.join(lookup, "key", how))


def test_salting_distributes_duplicates_across_partitions(spark):
    df = make_skewed_df(spark, 200_000, 7, "value")
    lookup = spark.range(1001).toDF("key")
    assert max_partition_fraction(df.join(lookup, "key")) > 0.5
    assert max_partition_fraction(lookup_join(df, lookup, "key")) < 0.3


def test_salting_distributes_duplicates_from_single_input_partition(spark):
    df = spark.range(100_000, numPartitions=1).selectExpr("id % 2 * id AS key")
    assert (
        max_partition_fraction(lookup_join(df, spark.range(100_000).toDF("key"), "key"))
        < 0.25
    )


def test_salting_is_independent_of_input_order(spark, uncoalesced):
    # Spark's hash functions skip nulls, so these rows collide in pairs.
    df = spark.range(2000, numPartitions=2).selectExpr(
        "id div 1500 AS key",
        "if(id % 2 = 0, id div 2, NULL) AS a",
        "if(id % 2 = 1, id div 2, NULL) AS b",
    )
    skewed_keys = spark.range(1).selectExpr("id AS key", "64 AS _slices")

    def get_partition_assignments(sort_column):
        sorted_df = df.sortWithinPartitions(sort_column).mapInArrow(
            lambda batches: batches, df.schema
        )
        joined = salted_join(
            sorted_df, spark.range(2).toDF("key"), "key", skewed_keys, None
        )
        return joined.withColumn("task", F.spark_partition_id())

    assert get_partition_assignments("a").select("task").distinct().count() > 2
    assert_same_rows(get_partition_assignments("a"), get_partition_assignments("b"))


@pytest.mark.parametrize(("file_format", "value"), [("parquet", "0L"), ("json", "id")])
def test_salting_distributes_skewed_key_in_streaming_join(
    spark, tmp_path, file_format, value
):
    def make_stream(name, df):
        df.write.save(str(tmp_path / name), file_format)
        stream_df = spark.readStream.load(str(tmp_path / name), file_format, df.schema)
        return stream_df.filter("key IS NOT NULL").select(*df.columns)

    visits = make_stream(
        "visits",
        spark.range(4000, numPartitions=1).selectExpr("0L AS key", f"{value} AS value"),
    )
    skewed_keys = spark.range(1).selectExpr("id AS key", "128 AS _slices")
    joined = salted_join(
        visits,
        make_stream("bookings", spark.range(2).toDF("key")),
        "key",
        skewed_keys,
        None,
    )
    output_df = append_to_table(joined, str(tmp_path), "pairs")
    sizes = [
        size for _, size in output_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(sizes) == 4000 and max(sizes) < 1000


def test_uniform_keys_are_not_salted(spark):
    df = spark.range(100_000).selectExpr("id % 5000 AS key")
    assert "_slice" not in get_physical_plan(
        lookup_join(df, spark.range(9).toDF("key"), "key")
    )


@pytest.mark.parametrize("right_heavy_key", [7, 8])
def test_many_to_many_join_handles_skew_on_both_sides(spark, right_heavy_key):
    left = make_skewed_df(spark, 8000, 7, "a")
    right = make_skewed_df(spark, 8000, right_heavy_key, "b")
    checksum_exprs = ("count(*)", "sum(hash(key, a, b))")
    joined = many_to_many_join(left, right, "key")
    assert "_left_slice" in get_physical_plan(
        joined
    ) and "_right_slice" in get_physical_plan(joined)
    assert (
        joined.selectExpr(*checksum_exprs).first()
        == left.join(right, "key").selectExpr(*checksum_exprs).first()
    )


def test_many_to_many_join_parallelizes_fanout_of_small_inputs(spark):
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    duplicates = spark.range(1000, numPartitions=1).selectExpr("id div 1000 AS key")
    joined = many_to_many_join(duplicates, duplicates, "key")
    assert joined.count() == 1000**2
    assert max_partition_fraction(joined) <= 1.1 / spark.sparkContext.defaultParallelism


@pytest.fixture
def flood(spark, no_broadcasts):
    """Return two million rows with the same key, which compress to a few kilobytes of Parquet."""
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return materialize(spark.range(2_000_000, numPartitions=1).selectExpr("7L AS key"))


def test_highly_compressed_duplicates_are_not_broadcastable(flood):
    assert estimate_size_bytes(flood) < 100_000 and not fits_broadcast(flood)


@pytest.mark.parametrize("flood_first", [True, False])
def test_highly_compressed_duplicates_are_salted_instead_of_broadcast(
    spark, flood, flood_first
):
    sides = [flood, spark.range(100_000).toDF("key")]
    joined = many_to_many_join(*(sides if flood_first else sides[::-1]), "key")
    assert "SortMergeJoin" in get_physical_plan(joined)
    assert max_partition_fraction(joined) < 0.3


def test_highly_compressed_duplicates_are_salted_in_semi_join(spark, flood):
    assert (
        max_partition_fraction(
            lookup_join(flood, spark.range(2_000_000).toDF("key"), "key", "left_semi")
        )
        < 0.3
    )


def test_extract_bookings_distributes_skewed_trip_across_partitions(spark):
    trip_counts = spark.createDataFrame(
        [("hot", 3_000_001), ("other", 2)], "trip_id string, _mentions long"
    )
    bookings = extract_bookings(
        spark.createDataFrame([("hot",), (None,)], "trip_id string"), trip_counts
    )
    assert bookings.count() == 3_000_001
    assert max_partition_fraction(bookings) < 0.2


def test_repeat_rows_uses_count_column(spark):
    df = spark.createDataFrame(
        [("a", 2), ("b", 0), ("c", None), ("d", 1)], "name string, n int"
    )
    assert_same_rows(repeat_rows(df, "n"), [("a",), ("a",), ("d",)])


def test_semi_join_does_not_fan_out_or_match_null_keys(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "A"), (3, None)], "n int, key string"
    )
    right = spark.createDataFrame([("a",), ("a",), (None,)], "key string")
    assert_same_rows(semi_join(left, right, "key"), [(1, "a"), (1, "a")])


@pytest.mark.parametrize(("max_rows", "broadcast"), [(10, True), (9, False)])
def test_summary_join_broadcasts_only_within_row_limit(spark, max_rows, broadcast):
    df = spark.range(100).selectExpr("id % 10 AS key")
    joined = summary_join(df, df.groupBy("key").count(), "key", max_rows=max_rows)
    assert ("Broadcast" in get_physical_plan(joined)) == broadcast
    assert_same_rows(joined, [(i % 10, 10) for i in range(100)])
