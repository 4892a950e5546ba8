from collections import Counter
from itertools import accumulate

import pytest

import corpus_pipeline
from perkline.llm.steps import checkpoint_step
from tests.llm.corpus import make_df, generate_text
from tests.support import assert_same_rows

SCHEMA = "doc_id bigint, text string, lang string, source string"
BENCHMARK_TEXT = generate_text(999, 25)


def clean_row(doc_id):
    lang, syllables = [
        ("aa", ("ka", "lo", "mi", "ru", "te")),
        ("bb", ("sté", "en", "oux", "qui", "da")),
    ][doc_id % 2]
    return (
        doc_id,
        generate_text(doc_id, 80, syllables=syllables),
        lang,
        ["large", "large", "large", "small", None][doc_id % 5],
    )


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(
        [(0, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [clean_row(doc_id) for doc_id in range(100)]
    rows += [
        (100, None, None, None),
        (101, "12 34", "aa", "large"),
        (102, rows[2][1].upper(), None, "small"),
    ]
    rows += [
        rows[4],
        (None, *rows[6][1:]),
        (103, f"{generate_text(103, 20_000)} {BENCHMARK_TEXT}", "aa", "small"),
    ]
    docs, ids_by_stage = make_df(spark, rows, SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = checkpoint_step(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes and set(output_df.collect()) <= set(
            docs.collect()
        )
        docs = output_df
        ids_by_stage.append(Counter(row.doc_id for row in output_df.collect()))
    clean_ids = Counter(range(100))
    assert ids_by_stage[:3] == [
        clean_ids + Counter([102, 4, None, 103]),
        clean_ids + Counter([103]),
        clean_ids,
    ]
    assert Counter(row.source for row in docs.collect()) == {
        "large": 17,
        "small": 33,
        None: 50,
    }

    index = (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).orderBy("start").collect()
    )
    assert [row.doc_id for row in index] == sorted(ids_by_stage[3].elements())
    assert [row.start + row.n_tokens for row in index] == list(
        accumulate(row.n_tokens for row in index)
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, folder, tmp_path, monkeypatch
):
    docs = make_df(
        spark,
        [*map(clean_row, range(60)), (60, None, None, None), clean_row(3)],
        SCHEMA,
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    output_dir = str(tmp_path / "out")
    stages = corpus_pipeline.STAGES
    failing_stages = [
        (
            name,
            lambda spark, docs, sf_dir: docs.filter("raise_error('stopped') = doc_id"),
        )
        for name, _ in stages
    ]

    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.prepare(spark, folder, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    row_counts = corpus_pipeline.prepare(spark, folder, output_dir)
    assert list(row_counts.items()) == list(
        zip(dict(stages), [61, 60, 60, 60, 60], strict=True)
    )
    mixed_df = spark.read.parquet(f"{output_dir}/stages/source_mixing.parquet")
    expected = corpus_pipeline.encode_tokens(spark, mixed_df, folder).collect()
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/index.parquet"), list(map(tuple, expected))
    )

    docs.limit(1).write.parquet(f"{folder}/documents.parquet", mode="append")
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.prepare(spark, folder, output_dir)


def test_pipeline_handles_empty_corpus(spark, folder):
    make_df(spark, [], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
