"""Deduplicated WARC archives, which store each payload once and duplicate captures as revisit records.

Only headers are grouped by payload digest, so a page with millions of duplicates reduces to one row
after the first aggregation. File I/O uses Spark's built-in readers and writers, so it works on any
storage that Spark supports and never commits output from failed tasks.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perkline.llm.arrays import Batches, rebatch_by_size
from perkline.llm.steps import frugally, checkpoint_step
from perkline.llm.warc_format import RESPONSE, REVISIT, format_record, parse_records
from perkline.operators.joins import lookup_join
from perkline.sources import files

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, original_id string, "
    "payload_digest string, payload binary"
)

# Approximate payload limit per file, in megabytes, since each file is read by a single task.
FILE_MEGABYTES = 64

_COMPRESSION_LEVEL = 3
_RECORDS_PER_BATCH = 256
_PAYLOAD_BYTES_PER_BATCH = 8 << 20

# Spark's text reader decompresses an archive as a stream and splits it on this delimiter.
_RECORD_PREFIX = b"WARC/1."


def plan_records(pages: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Build a record for ``write_archives`` from each row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_payload_bytes`` are deduplicated: the capture with the greatest
    ``(page_id, url)`` becomes the response, with nulls ranked lowest, and the rest become revisits.
    Null html is treated as an empty payload, and there is no payload size limit. Exact duplicate
    rows produce identical records.
    """
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "coalesce(binary(html), X'') AS payload",
    ).selectExpr(
        "*", "sha1(payload) AS sha1", "bigint(length(payload)) AS payload_bytes"
    )
    # SHA-1 collisions can be crafted, so require a second checksum to match as well.
    captures = captures.selectExpr("*", "xxhash64(payload) AS checksum")
    dedup_keys = ["sha1", "checksum"]
    originals = (
        captures.where(f"payload_bytes >= {min_payload_bytes}")
        .groupBy(*dedup_keys)
        .agg(
            F.expr("max(struct(page_id, url)) AS first"),
            F.expr("count(*) AS n_captures"),
        )
        .where("n_captures > 1")
    )
    is_revisit = "coalesce(first != struct(page_id, url), false)"
    return lookup_join(
        captures, checkpoint_step(originals), dedup_keys, "left"
    ).selectExpr(
        "page_id",
        "url",
        f"if({is_revisit}, '{REVISIT}', '{RESPONSE}') AS record_type",
        f"{_record_id('page_id', 'url')} AS record_id",
        f"if({is_revisit}, struct({_record_id('first.page_id', 'first.url')} AS record_id, first.url), NULL)"
        " AS original",
        f"{_hex_to_base32('sha1')} AS payload_digest",
        "payload_bytes",
        f"if({is_revisit}, NULL, payload) AS payload",
    )


def write_archives(
    records: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    file_megabytes: int = FILE_MEGABYTES,
) -> None:
    """Write ``plan_records`` output to a new directory of ``.warc.gz`` files, with one gzip member per record.

    Header ids, lengths and digests are all regenerated. ``captured_at`` defaults to the current time.
    """
    spark = records.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def compress(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "payload", 1 << 20):
            members = b"".join(
                _compress_gzip_member(format_record(row | {"date": date}))
                for row in batch.to_pylist()
            )
            # The text writer appends a NUL separator to each row, which supplies the last member's final byte.
            # A member of 16 MiB or more may end in a nonzero byte, so append an empty member in that case.
            nul_terminated = (
                members
                if members.endswith(b"\0")
                else members + _compress_gzip_member(b"")
            )
            yield pa.record_batch({"members": [nul_terminated[:-1]]})

    compressed = records.mapInArrow(compress, "members binary").selectExpr(
        "string(members)"
    )
    with frugally(spark):
        compressed.write.option("maxRecordsPerFile", file_megabytes).text(
            path, "none", lineSep="\0"
        )
    for name in list(files.list_names(spark, path)):
        if name.endswith(".txt"):
            files.commit_staged_path(
                spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
            )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read responses and revisits from the ``.warc`` and ``.warc.gz`` files at ``path``; see ``RECORD_SCHEMA``.

    Revisits have a null payload. A corrupt file fails the job with an error naming the file. ``.warc.gz``
    files are streamed, so they can be any size. Uncompressed files are read whole and must be under 2 GB.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse(batches: Batches) -> Batches:
        rebatched = rebatch_by_size(batches, "content", _PAYLOAD_BYTES_PER_BATCH)
        for file_path, rows in groupby(
            (row for batch in rebatched for row in batch.to_pylist()),
            itemgetter("path"),
        ):
            chunks = (
                _RECORD_PREFIX + row["content"] if i else row["content"]
                for i, row in enumerate(rows)
            )
            try:
                for records in _batch_records(parse_records(chunks)):
                    yield pa.RecordBatch.from_pylist(records, schema)
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{file_path} is damaged: {error}") from error

    # The text reader would split an uncompressed file across tasks, possibly inside a payload that embeds a record.
    uncompressed = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc").select(
        "path", "content"
    )
    gzipped = spark.read.text(
        path, lineSep=_RECORD_PREFIX.decode(), pathGlobFilter="*.warc.gz"
    )
    return uncompressed.union(
        gzipped.selectExpr("_metadata.file_path", "binary(value)")
    ).mapInArrow(parse, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Populate revisits from ``read_archives`` with their original's ``payload_bytes`` and, optionally, ``payload``.

    Revisits are joined to responses on payload digest and the referenced record id. If a revisit has no
    reference, the matching response with the greatest ``page_id`` is used. ``refers_to`` holds the
    original's ``page_id``. All three columns are null if the original is missing from ``records``.
    """
    payload_cols = ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    header_cols = [
        "page_id",
        "url",
        "record_type",
        "record_id",
        "original_id",
        "payload_digest",
    ]
    with_sizes = records.select(
        *header_cols,
        "payload",
        F.length("payload").cast("bigint").alias("payload_bytes"),
    )
    checkpointed = checkpoint_step(with_sizes.select(*header_cols, *payload_cols))
    responses = checkpointed.where(f"record_type = '{RESPONSE}'")
    revisits = checkpointed.where(f"record_type = '{REVISIT}'").selectExpr(
        *header_cols, "nvl(original_id, '') AS name"
    )
    join_keys = ["payload_digest", "name"]
    candidates = responses.selectExpr("*", "explode(array(record_id, '')) AS name")
    originals = (
        lookup_join(
            candidates, revisits.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        .groupBy(*join_keys)
        .agg(
            F.max(F.struct(F.col("page_id").alias("refers_to"), *payload_cols)).alias(
                "original"
            )
        )
    )
    resolved = lookup_join(
        revisits,
        checkpoint_step(originals.select(*join_keys, "original.*")),
        join_keys,
        "left",
    )
    return responses.unionByName(resolved.drop("name"), allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, captured_at: datetime | None = None
) -> None:
    """Deduplicate payloads across the archives at ``source`` (e.g. from multiple crawls) and write to ``target``.

    All headers are regenerated. A revisit whose original is missing fails the job to prevent data loss.
    """
    error_expr = "raise_error(concat('no original for the revisit of ', nvl(url, 'an unknown address')))"
    records = resolve_revisits(read_archives(spark, source))
    pages = records.selectExpr(
        "page_id", "url", f"coalesce(payload, {error_expr}) AS html"
    )
    write_archives(plan_records(pages), target, captured_at)


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    """Batch records by count and payload size. A batch's last record may push it over the size limit."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"] or b"")
        if len(batch) == _RECORDS_PER_BATCH or batch_bytes >= _PAYLOAD_BYTES_PER_BATCH:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _compress_gzip_member(content: bytes) -> bytes:
    return gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)


def _record_id(page_id_col: str, url_col: str) -> str:
    """Build SQL for a capture's deterministic, name-based UUID, so task retries write the same ids."""
    hash_expr = f"md5(concat_ws(' ', sha1, nvl(string({page_id_col}), '-'), {url_col}))"
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return (
        f"regexp_replace({hash_expr}, '{uuid_pattern}', '<urn:uuid:$1-$2-3$3-8$4-$5>')"
    )


def _hex_to_base32(sha1_col: str) -> str:
    """Build SQL that converts a hex SHA-1 digest to RFC 4648 Base32, 40 bits at a time."""
    chunks = (
        f"lpad(conv(substr({sha1_col}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    conv_alphabet = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    base32_alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return f"translate(concat({', '.join(chunks)}), '{conv_alphabet}', '{base32_alphabet}')"
