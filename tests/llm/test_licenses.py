import random
import re

import pytest

from perkline.llm import queries
from perkline.llm.license_templates import NOTICES, PHRASES
from perkline.llm.licenses import find_license_spans, scan_licenses
from tests.llm.corpus import make_documents_df, make_df, generate_text, stored
from tests.support import assert_same_rows, capture_executed_plans

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
MIT_NOTICE_WORDS = dict(NOTICES)["mit"].split()


def expected_base_result(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )
    matches = [
        (pos, label)
        for label, phrase in PHRASES
        for pos in range(len(words))
        if words[pos] == phrase.split()[0]
        and words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_query_matches_brute_force_without_python_udfs(spark, medium_dir):
    result = queries.license_scan(spark, medium_dir)
    assert result.columns == [*BASE_COLUMNS, "labels", "score"]
    expected = [
        expected_base_result(row["doc_id"], row["text"]) for row in stored(medium_dir)
    ]
    plans = capture_executed_plans(
        spark, lambda: assert_same_rows(result.select(*BASE_COLUMNS), expected)
    )
    assert "BroadcastHashJoin" in plans and not re.search(
        "Python|Pandas|InArrow", plans
    )


def test_handles_adjacent_partial_and_reordered_phrases(spark):
    rng = random.Random(2)
    fragments = [
        "cc by nc",
        "CC-BY",
        "nc",
        "under the MIT",
        "the mit license",
        "license",
    ]
    fragments += ["Apache License, Version", "2", "é"]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(300)]
    rows = scan_licenses(make_documents_df(spark, texts)).collect()
    assert sorted(tuple(row)[:6] for row in rows) == [
        expected_base_result(*row) for row in enumerate(texts)
    ]
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )


def test_neighbouring_diagonals_are_merged_and_spans_verified(spark):
    edited_notice = [
        *MIT_NOTICE_WORDS[:8],
        "very",
        "kindly",
        *MIT_NOTICE_WORDS[8:16],
        *MIT_NOTICE_WORDS[17:],
    ]
    head = MIT_NOTICE_WORDS[:14]
    tail = MIT_NOTICE_WORDS[14:]
    word_lists = [
        MIT_NOTICE_WORDS,
        edited_notice,
        head,
        tail + head,
        head + ["far"] * 9 + tail,
        MIT_NOTICE_WORDS * 2,
    ]
    spans = find_license_spans(
        make_documents_df(spark, ["one two " + " ".join(words) for words in word_lists])
    )
    n_words = len(MIT_NOTICE_WORDS)
    expected = [
        (0, 2, n_words + 2, 1.0),
        (1, 2, n_words + 3, (n_words - 1) / (n_words + 1)),
    ]
    expected += [(5, 2, n_words + 2, 1.0), (5, n_words + 2, 2 * n_words + 2, 1.0)]
    assert_same_rows(spans.drop("label"), expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by"),
        *[(4, "cc_by_nc")] * 2,
        (4, "All rights reserved."),
        (None, "cc by nc"),
    ]
    rows += [
        (5, generate_text(1, 150_000) + " under the mit license"),
        (6, "under the MİT license; cc by ncé"),
    ]
    no_base_match = (0, None, None, "")
    expected = [
        (1, 0, *no_base_match, "", 0.0),
        (2, 0, *no_base_match, "", 0.0),
        (3, 2, *no_base_match, "", 0.0),
        (4, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0),
        (4, 3, *no_base_match, "all-rights-reserved", 1.0),
        (None, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0),
        (5, 150_004, 1, 150_000, 150_000, "mit", "mit", 1.0),
        (6, 7, *no_base_match, "", 0.0),
    ]
    assert_same_rows(scan_licenses(make_df(spark, rows)), expected)


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rejects_template_too_short_to_match(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(make_documents_df(spark, []), notices=[("short", "two words")])
