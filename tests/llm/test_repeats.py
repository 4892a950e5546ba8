import hashlib
import random
import re
from collections import Counter

import pytest

from perkline.llm import queries
from perkline.llm.prefix_doubling import OFFSET_BITS, find_repeated_prefixes
from perkline.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import make_documents_df, make_df, generate_text, stored
from tests.support import assert_same_rows


def remove_repeats_brute_force(rows, window=100):
    """Yield each document's ID, byte length, removed spans and remaining bytes after removing previously seen windows."""
    seen = set()
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for offset in range(len(content) - window + 1):
            if content[offset : offset + window] in seen:
                removal_mask[offset : offset + window] = b"\1" * window
            seen.add(content[offset : offset + window])
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(content), spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )


def collect_results(df):
    return [
        (doc_id, size, [tuple(span) for span in spans], bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in df.collect()
    ]


def generate_texts_with_repeats(count):
    """Generate texts that combine excerpts of earlier texts with single characters and repeating patterns."""
    rng = random.Random(6)
    texts = [generate_text(0, 80)]
    for _ in range(count):
        fragments = []
        for source in rng.choices(texts, k=rng.randint(1, 4)):
            start = rng.randrange(len(source))
            fragments += [
                source[start : start + rng.randint(20, 260)],
                rng.choice(["x", "é", "è", "ab" * 70]),
            ]
        texts.append("".join(fragments))
    rng.shuffle(texts)
    return texts


def test_query_matches_brute_force(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in stored(medium_dir)]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in remove_repeats_brute_force(rows)
    ]
    result = queries.suffix_array_dedup(spark, medium_dir)
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("window", [5, 100])
def test_repeated_substring_removal_matches_brute_force(spark, many_tasks, window):
    texts = generate_texts_with_repeats(300)
    actual = sorted(
        collect_results(remove_repeats(make_documents_df(spark, texts), window))
    )
    assert actual == list(remove_repeats_brute_force(enumerate(texts), window))


def test_rank_is_first_occurrence_even_in_oversized_buckets(spark):
    chunks = [
        (chunk_id, text.encode())
        for chunk_id, text in enumerate(generate_texts_with_repeats(100))
    ]
    prefixes = {
        (chunk_id << OFFSET_BITS) + offset: content[offset : offset + 50]
        for chunk_id, content in chunks
        for offset in range(len(content) - 49)
    }
    first_positions = {prefix: pos for pos, prefix in reversed(prefixes.items())}
    counts = Counter(prefixes.values())
    runs = find_repeated_prefixes(
        spark.createDataFrame(chunks, "piece long, content binary"), 50, bucket_size=4
    ).collect()
    ranks = sorted(
        (pos + offset, rank + offset)
        for pos, rank, run_length in runs
        for offset in range(run_length)
    )
    assert ranks == [
        (pos, first_positions[prefix])
        for pos, prefix in prefixes.items()
        if counts[prefix] > 1
    ]


def test_handles_edge_case_texts(spark):
    passage = "".join(generate_text(1, 50, syllables="abcdefgh").split())[:100]
    long_text = generate_text(2, 30_000)
    texts = [
        None,
        "",
        passage[:60],
        passage[60:],
        passage,
        passage[:99],
        f"<{passage}>",
        "a" * 100,
        "b" * 101,
    ]
    texts += [long_text, f"new {long_text}", "c" * 200_000]
    actual = sorted(collect_results(remove_repeats(make_documents_df(spark, texts))))
    assert [spans for _, _, spans, _ in actual[:9]] == [[]] * 6 + [
        [(1, 101)],
        [],
        [(1, 101)],
    ]
    assert actual == list(remove_repeats_brute_force(enumerate(texts)))


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(3, 40, syllables="abcdefgh")
    shared_prefix = generate_text(4, 40, syllables="ijklmnop")
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, text),
        (3, shared_prefix + "!"),
        (3, shared_prefix + "?"),
    ]
    removed_byte_counts = remove_repeats(make_df(spark, rows)).selectExpr(
        "doc_id", "n_bytes - length(kept)"
    )
    assert_same_rows(
        removed_byte_counts,
        [
            (None, 0),
            (1, 0),
            (1, 0),
            (2, len(text)),
            (2, len(text)),
            (3, 0),
            (3, len(shared_prefix)),
        ],
    )


@pytest.mark.parametrize("texts", [[], [generate_text(5, 100)]])
def test_returns_no_spans_without_repeats(spark, texts):
    assert find_repeats(make_documents_df(spark, texts)).isEmpty()


def test_texts_with_same_id_are_deduplicated_as_separate_documents(spark):
    passage = generate_text(7, 40)
    rows = [
        (0, passage),
        *((1, f"{generate_text(100 + i, 30)}<{i}>{passage}") for i in range(9)),
    ]
    result = remove_repeats(make_df(spark, rows))
    expected = [
        (0, passage),
        *((1, text.removesuffix(passage)) for _, text in rows[1:]),
    ]
    # The ">" before the passage also repeats, so only its first occurrence is kept.
    actual = sorted((row.doc_id, bytes(row.kept).decode()) for row in result.collect())
    assert [(doc_id, text.rstrip(">")) for doc_id, text in actual] == sorted(
        (doc_id, text.rstrip(">")) for doc_id, text in expected
    )
    assert sum(text.endswith(">") for _, text in actual) == 1
