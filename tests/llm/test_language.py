import numpy as np
import pytest

from perkline.llm import queries
from perkline.llm.language import drop_rejected, fit_language_model, identify_languages
from perkline.llm.subword_model import hash_subwords
from tests.llm.corpus import make_documents_df, make_df, generate_text, stored

SCHEMA = "doc_id bigint, text string, lang string"

# Three synthetic languages, two of which share syllables.
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ru"),
    "bb": ("ka", "lo", "sté", "en"),
    "cc": ("ка", "ло", "ми", "ру"),
}


def generate_language_text(lang, seed, n_words):
    return generate_text(seed, n_words, syllables=SYLLABLES[lang])


LABELLED_ROWS = [
    (doc_id, generate_language_text(lang, doc_id, 40), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 60)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(
            spark,
            [*LABELLED_ROWS, (1, None, "dd"), (2, "123", "ee"), (3, "x", None)],
            SCHEMA,
        )
    )


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, medium_dir
):
    true_labels = {row["doc_id"]: row["lang"] for row in stored(medium_dir)}
    result = queries.language_id(spark, medium_dir)
    assert result.columns == ["doc_id", "held_out", "lang_pred", "score", "rejected"]
    held_out = result.filter("held_out AND lang_pred != 'und'").collect()
    assert 300 < len(held_out) < 370
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02


def test_subwords_respect_word_boundaries_and_cover_full_text():
    def count_subwords(text):
        return sum(len(buckets) for _, buckets in hash_subwords([text], 1024))

    assert count_subwords("abc") == 3 + 4 + 3 + 2
    assert count_subwords("Abc, 12 abc!" * 20_000) == 40_000 * count_subwords("abc")


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(model):
    true_labels = np.arange(3000) % 2
    texts = [
        generate_language_text(model.labels[label], 1000 + seed, 1)
        for seed, label in enumerate(true_labels)
    ]
    logits, counts = model.evidence(texts)
    probabilities = model.probabilities(logits, counts)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == true_labels
    assert abs(scores.mean() - is_correct.mean()) < 0.05
    is_rejected = model.rejects(scores, counts)
    assert is_correct[~is_rejected].mean() > 0.95 > is_correct[is_rejected].mean()


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        generate_language_text("aa", 1, 2000)
        + " "
        + generate_language_text("cc", 2, 100_000)
    )
    texts = [
        None,
        "",
        "12 34 !?",
        "漢字",
        mixed_language_text,
        generate_language_text("bb", 3, 30).upper(),
    ]
    rows = sorted(identify_languages(make_documents_df(spark, texts), model).collect())
    assert model.labels == ("aa", "bb", "cc")
    assert [tuple(row)[1:] for row in rows[:3]] == [("und", 0.0, True)] * 3
    assert rows[3].lang_pred in model.labels and rows[3].rejected
    assert [(row.lang_pred, row.rejected) for row in rows[4:]] == [
        ("cc", False),
        ("bb", False),
    ]


def test_drop_rejected_preserves_schema_and_duplicate_rows(spark, model):
    valid_text = generate_language_text("aa", 5, 30)
    docs = make_df(
        spark, [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)]
    )
    accepted_df = drop_rejected(docs, model)
    assert accepted_df.dtypes == docs.dtypes
    assert (
        accepted_df.count() == 3
        and accepted_df.exceptAll(docs.filter("text IS NOT NULL")).isEmpty()
    )


def test_model_is_invariant_to_ids_and_duplicate_rows(spark, model):
    renumbered_rows = [
        (-doc_id, text, lang) for doc_id, text, lang in LABELLED_ROWS[::-1]
    ]
    assert np.array_equal(
        fit_language_model(make_df(spark, renumbered_rows * 2, SCHEMA)).embeddings,
        model.embeddings,
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), (LABELLED_ROWS[:1], ("aa", 1.0, False))],
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(make_df(spark, rows, SCHEMA))
    assert (
        tuple(identify_languages(make_documents_df(spark, ["kalo"]), model).first())[1:]
        == expected
    )
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
