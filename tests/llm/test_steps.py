import random
import subprocess
import sys
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from perkline.llm import selection
from perkline.llm.arrays import rebatch_by_group
from perkline.llm.components import find_component_roots
from perkline.llm.cross_polytope import CrossPolytopeLSH
from perkline.llm.spans import merge_spans
from perkline.llm.steps import broadcast_with_code, add_prefix_sum
from tests.llm.corpus import make_df, find_connected_components
from tests.support import assert_same_rows


@pytest.mark.parametrize("size", [1, 2, 3, 50])
def test_groups_are_never_split_across_batches(size):
    keys = [0, 0, 0, 1, 2, 2, 2, 2, 2, 2, 3, 4, 4]
    batches = pa.table({"key": keys}).to_batches(size)
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert sum(rebatched_keys, []) == keys
    assert all(a[-1] != b[0] for a, b in pairwise(rebatched_keys))


def test_prefix_sum_spans_all_partitions_of_skewed_key(spark, many_tasks):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id, 0) AS key", "id", "id % 7 AS value"
    )
    sorted_rows = sorted(tuple(row) for row in df.collect())
    prefix_sums = accumulate((value for *_, value in sorted_rows), initial=0)
    result = add_prefix_sum(df, ["key", "id"], "value", "before")
    assert len(result.inputFiles()) > 4
    assert_same_rows(
        result, [(*row, total) for row, total in zip(sorted_rows, prefix_sums)]
    )


def test_distributed_connected_components_handle_long_path_star_and_self_loop(spark):
    nodes = random.Random(1).sample(range(-100, 2**40), 140)
    edges = [
        *pairwise(nodes[:60]),
        *((nodes[60], leaf) for leaf in nodes[61:130]),
        (nodes[135], nodes[135]),
    ]
    roots = find_component_roots(
        spark.createDataFrame(edges * 2, "a long, b long"), links_in_memory=8
    )
    assert_same_rows(
        roots,
        [
            (node, root)
            for node, root in find_connected_components(nodes, edges).items()
            if node != root
        ],
    )


def test_broadcast_object_unpickles_without_package_installed(spark, tmp_path):
    broadcast_path = broadcast_with_code(spark, CrossPolytopeLSH(tables=7))._path
    script = f"import pickle, sys; sys.modules['perkline'] = None; print(pickle.load(open({broadcast_path!r}, 'rb')).tables)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], cwd=tmp_path, text=True
        ).strip()
        == "7"
    )


def test_merges_adjacent_and_nested_spans(spark):
    spans = [(1, 0, 10), (1, 2, 3), (1, 2, 3), (1, 10, 12), (1, 13, 14), (None, 0, 1)]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "id int, start int, end int"), ["id"]
    )
    assert_same_rows(merged_df, [(1, 0, 12), (1, 13, 14), (None, 0, 1)])


def test_selection_handles_null_and_duplicate_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, None), (None, "a")]
    docs = make_df(spark, rows, "doc_id bigint, source string")
    plan = spark.createDataFrame(
        [(1, "a", 0), (None, "a", 2)], "doc_id long, source string, copies long"
    )
    for apply_selection, expected in [
        (selection.drop_documents, [(2, None)]),
        (selection.keep_once, [(1, "a"), (None, "a")]),
        (selection.repeat_documents, [(None, "a")] * 2),
    ]:
        result = apply_selection(docs, plan)
        assert result.dtypes == docs.dtypes
        assert_same_rows(result.select("doc_id", "source"), expected)


def test_skewed_id_deduplication_is_independent_of_partitioning(spark, no_broadcasts):
    docs = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "string(id) AS text", "map(id, 1) AS extra"
    )
    selected_ids = spark.range(0, 9000, 2).toDF("doc_id")
    first_df, second_df = (
        selection.keep_once(docs.repartition(n_partitions), selected_ids).drop("extra")
        for n_partitions in (1, 7)
    )
    assert_same_rows(
        first_df.select("doc_id"),
        [(doc_id,) for doc_id in range(0, 9000, 2) if doc_id % 3 or not doc_id],
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_keep_once_avoids_shuffle_when_ids_are_unique_and_few_rows_are_dropped(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    result = selection.keep_once(docs, docs.filter("doc_id > 4"))
    assert result.count() == 95
    assert (
        "hashpartitioning" not in result._jdf.queryExecution().executedPlan().toString()
    )
