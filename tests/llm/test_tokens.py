import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from pyarrow import orc
from tokenizers import Tokenizer

from perkline.llm import queries, token_encoder
from perkline.llm.token_encoder import TokenEncoder
from perkline.llm.tokens import (
    OrcLayout,
    read_documents,
    read_manifest,
    read_stream,
    read_tokens,
    resolve_tokenizer_path,
    write_tokens,
)
from tests.llm.corpus import make_documents_df, make_df, generate_text, stored
from tests.support import assert_same_rows, get_physical_plan

FRAGMENTS = [
    *"ab Z \n\t\r'.,1é漢😀  \x85\x1c\0",
    "'s",
    "'ll",
    "  ",
    "the",
    "12",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER)


def encode_with_reference_tokenizer(path, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_across_cache_evictions(name, monkeypatch):
    monkeypatch.setattr(token_encoder, "MAX_REMEMBERED", 3000)
    rng = random.Random(5)
    path = resolve_tokenizer_path(name)
    with open(path, encoding="utf-8") as file:
        encoder = TokenEncoder(file.read())
    for batch_size in (0, 1, 4000, 4000, 4000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25)))
            for _ in range(batch_size)
        ]
        assert encoder.encode(
            pa.array(texts, pa.string())
        ).to_pylist() == encode_with_reference_tokenizer(path, texts)


def test_token_shards_query_matches_reference_tokenizer_across_shards(
    spark, medium_dir, path, many_tasks
):
    rows = sorted(stored(medium_dir), key=lambda row: row["doc_id"])
    encoded = [
        [*ids, 2]
        for ids in encode_with_reference_tokenizer(path, [row["text"] for row in rows])
    ]
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    result = queries.token_shards(spark, medium_dir)
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert_same_rows(result, expected)


def test_edge_case_rows_round_trip(spark, tmp_path, path):
    rows = [
        (None, "first"),
        (-3, None),
        (1, ""),
        (2, "a<|endoftext|>é"),
        (5, "same"),
        (5, "same"),
    ]
    rows.append((2**40, generate_text(1, 200_000)))
    write_tokens(make_df(spark, rows[::-1]), str(tmp_path / "tokens"), path)
    token_rows = read_tokens(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    decode = Tokenizer.from_file(path).decode
    decoded = [
        (row.doc_id, decode(row.ids[:-1], False), row.ids[-1]) for row in token_rows
    ]
    assert decoded == [(doc_id, text or "", 2) for doc_id, text in rows]
    assert [row.start + row.n_tokens for row in token_rows] == list(
        accumulate(len(row.ids) for row in token_rows)
    )


def test_orc_stripes_are_read_in_parallel_and_pruned_by_bloom_filters(
    spark, tmp_path, path
):
    docs = make_df(spark, [(2 * i, generate_text(i, 30)) for i in range(3000)])
    write_tokens(
        docs, str(tmp_path / "tokens"), path, layout=OrcLayout(1024, 1000, 0.001)
    )
    (file,) = (tmp_path / "tokens").glob("*.orc")
    assert orc.ORCFile(file).nstripes > 1
    assert orc.read_table(file)["doc_id"].to_pylist() == list(range(0, 6000, 2))

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(file)).filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(3000) <= 1000 and count_scanned_rows(3001) == 0
    assert "EqualTo(doc_id,8)" in get_physical_plan(
        read_tokens(spark, str(file)).filter("doc_id = 8")
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", file.stat().st_size // 4)
    try:
        assert (
            spark.read.orc(str(file))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_document_and_stream_range_reads_prune_unrelated_shards(
    spark, tmp_path, path, many_tasks
):
    folder = tmp_path / "tokens[1]"
    texts = [generate_text(doc_id, doc_id % 9) for doc_id in range(400)]
    write_tokens(
        make_df(spark, [(None, "no id"), *enumerate(texts)]), str(folder), path
    )
    rows = read_tokens(spark, str(folder)).orderBy("start").collect()
    stream = [
        token
        for ids in encode_with_reference_tokenizer(path, ["no id", *texts])
        for token in [*ids, 2]
    ]
    shards = read_manifest(spark, str(folder)).orderBy("shard").collect()
    assert len(shards) > 4 and sum(shard.n_documents for shard in shards) == 401
    # Deliberately corrupt the shards that should be pruned, so any read that opens one fails.
    for shard in [*shards[:2], *shards[4:]]:
        (folder / shard.file).write_bytes(b"damaged")

    doc_ids = [shards[2].first_id, shards[2].last_id, shards[3].last_id, 10**12]
    actual = read_documents(spark, str(folder), doc_ids * 2).orderBy("start").collect()
    assert len(actual) == 3 and actual == [row for row in rows if row.doc_id in doc_ids]
    first, middle, last = (shard.shard_start for shard in shards[2:5])
    for start, stop in [
        (first, last),
        (middle - 3, middle + 5),
        (middle, middle),
        (len(stream), 10**12),
    ]:
        chunks = read_stream(spark, str(folder), start, stop).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]
        assert all(
            chunk.ids == stream[chunk.start : chunk.start + chunk.n_tokens]
            for chunk in chunks
        )
    assert read_documents(spark, str(folder), []).isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.write_and_check_tokens(
        make_documents_df(spark, []), str(tmp_path / "tokens")
    ).isEmpty()
