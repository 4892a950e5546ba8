"""Operators return the same result when tasks fail partway and are retried, as happens on executor loss."""

import pytest

from perkline.llm import queries, warc
from perkline.llm.mixing import plan_mix
from perkline.llm.repeats import find_repeats
from perkline.llm.secret_ledger import SecretLedger
from perkline.llm.simhash import near_duplicate_groups
from perkline.runtime import new_temp_path
from tests import test_task_failures
from tests.llm.corpus import make_df, generate_text
from tests.support import assert_same_rows

unreliable = test_task_failures.unreliable


def archive(docs):
    spark = docs.sparkSession
    pages = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    warc.write_archives(
        warc.plan_records(pages), path := new_temp_path(spark, "archives")
    )
    return warc.read_archives(spark, path)


def encode(docs):
    return queries.write_and_check_tokens(
        docs, new_temp_path(docs.sparkSession, "tokens")
    )


def scan(docs):
    return SecretLedger(
        docs.sparkSession, new_temp_path(docs.sparkSession, "ledger")
    ).scan(docs)


def mix(docs):
    return plan_mix(docs, (1, 2, 3))


@pytest.mark.parametrize(
    "operator", [archive, encode, scan, mix, near_duplicate_groups, find_repeats]
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, unreliable, operator):
    # The trailing digits are a fake secret.
    rows = [
        (doc_id, f"{generate_text(doc_id % 20, 40)} {'0' * 24}", str(doc_id % 4))
        for doc_id in range(60)
    ]
    docs = make_df(spark, rows, "doc_id bigint, text string, source string").select(
        "doc_id", "text", "source"
    )
    assert_same_rows(operator(unreliable(docs)), operator(docs))
