import base64
import gzip
import hashlib
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from perkline.llm import queries, warc
from perkline.llm.queries_sql import ARCHIVED_PAGES
from perkline.llm.warc_format import parse_records
from tests.llm.corpus import make_df
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, html string"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def round_trip(spark, folder, rows, **options):
    warc.write_archives(
        warc.plan_records(make_df(spark, rows, SCHEMA), **options),
        str(folder / "archives"),
    )
    return warc.resolve_revisits(warc.read_archives(spark, str(folder / "archives")))


def members(folder):
    for path in (folder / "archives").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_warc_revisits_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/pages.parquet").to_view("pages")
        expected = pa.table(connection.sql(ARCHIVED_PAGES))
    result = queries.warc_revisits(spark, medium_dir).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (1, "http://a.example/é x\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
        *[(2, None, WARC_LIKE_PAYLOAD)] * 2,
        (None, "", WARC_LIKE_PAYLOAD),
        (3, "http://b.example/", None),
        (4, "http://b.example/", ""),
    ]
    records = round_trip(spark, tmp_path, rows)
    assert_same_rows(
        records.selectExpr(
            "page_id", "url", "record_type", "refers_to", "string(payload)"
        ),
        [
            (
                1,
                "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
                "revisit",
                2,
                WARC_LIKE_PAYLOAD,
            ),
            *[(2, None, "response", None, WARC_LIKE_PAYLOAD)] * 2,
            (None, None, "revisit", 2, WARC_LIKE_PAYLOAD),
            (3, "http://b.example/", "revisit", 4, ""),
            (4, "http://b.example/", "response", None, ""),
        ],
    )


def test_large_page_preserves_payload_size_and_digest(spark, tmp_path):
    html = "long " * 3_500_000
    records = round_trip(spark, tmp_path, [(1, "u", html)])
    assert_same_rows(
        records.select("payload_bytes", "payload_digest"), [(len(html), sha1(html))]
    )


def test_writes_one_gzip_member_per_record_and_deduplicates_payloads(spark, tmp_path):
    rows = [
        (page, f"http://{page}.example/", "<p>shared</p>" if page < 50 else "tiny")
        for page in range(52)
    ]
    records = round_trip(spark, tmp_path, rows, min_payload_bytes=5).collect()
    assert sorted(row.page_id for row in records if row.record_type == "response") == [
        49,
        50,
        51,
    ]
    assert len({row.record_id for row in records}) == 52
    raw_records = list(members(tmp_path))
    assert (
        len(raw_records) == 52
        and sum(b"<p>shared</p>" in record for record in raw_records) == 1
    )
    for record in raw_records:
        header, _, block = (
            record.decode().removesuffix("\r\n\r\n").partition("\r\n\r\n")
        )
        fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
        assert (fields["Content-Length"], fields["WARC-Block-Digest"]) == (
            str(len(block)),
            f"sha1:{sha1(block)}",
        )
        if fields["WARC-Type"] == "revisit":
            assert fields["WARC-Refers-To-Target-URI"] == "http://49.example/"


def test_deduplicates_payloads_across_crawls(spark, tmp_path):
    for crawl in (0, 10):
        pages = make_df(
            spark,
            [
                (crawl, "u", "same"),
                (crawl + 1, "u", "same"),
                (crawl + 2, "u", str(crawl)),
            ],
            SCHEMA,
        )
        warc.write_archives(warc.plan_records(pages), str(tmp_path / f"crawl-{crawl}"))
    warc.deduplicate_archives(
        spark, str(tmp_path / "crawl-*"), str(tmp_path / "merged")
    )
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "merged")))
    expected = [(0, 11), (1, 11), (2, None), (10, 11), (11, None), (12, None)]
    assert_same_rows(records.select("page_id", "refers_to"), expected)


def make_raw_warc_record(record_type, block, *fields):
    header = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return ("\r\n".join(header) + f"\r\n\r\n{block}\r\n\r\n").encode()


def test_third_party_revisits_resolve_by_digest_or_remain_unresolved(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_raw_warc_record("warcinfo", "x") + make_raw_warc_record("response", "body")
    )
    folded_headers = [
        f"WARC-Payload-Digest:\r\n sha1:{sha1(text)}" for text in ("body", "gone")
    ]
    revisits = [
        make_raw_warc_record("revisit", "", header) for header in folded_headers
    ]
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(revisits)))
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    expected = [("response", "body"), ("revisit", "body"), ("revisit", None)]
    assert_same_rows(records.selectExpr("record_type", "string(payload)"), expected)


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the archive.
    (tmp_path / "cut.warc").write_bytes(make_raw_warc_record("response", "body")[:-6])
    with pytest.raises(PythonException, match="cut.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_truncated_gzip_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the archive.
    archive = b"".join(
        gzip.compress(make_raw_warc_record("response", f"body {page}"))
        for page in range(3)
    )
    (tmp_path / "cut.warc.gz").write_bytes(archive[:-30])
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reads_gzip_archive_larger_than_binary_file_max_length(spark, tmp_path):
    bodies = [
        f"{page}\r\n\r\nWARC/1.0\r\n\0 WARC/WARC/1.WARC/1." * (page % 50)
        for page in range(3000)
    ]
    records = (gzip.compress(make_raw_warc_record("response", body)) for body in bodies)
    (tmp_path / "large.warc.gz").write_bytes(b"".join(records))
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        payloads = [
            bytes(row.payload)
            for row in warc.read_archives(spark, str(tmp_path)).collect()
        ]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert payloads == [body.encode() for body in bodies]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_parses_archive_streamed_in_single_byte_chunks(pack):
    archive = pack(
        make_raw_warc_record("response", "one")
        + make_raw_warc_record("response", "two")
    )
    chunks = (chunk for byte in archive for chunk in (b"", bytes([byte])))
    assert [record["payload"] for record in parse_records(chunks)] == [b"one", b"two"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).isEmpty()
