import zlib

import pytest

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillfold.llm.languages import fit_languages
from tillfold.llm.plans import read_corpus_table, document_languages


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two languages: ``aa``, which is written in two scripts, and ``bb``."""
    variants = [("aa", "aa"), ("cc", "aa"), ("bb", "bb")]
    rows = [
        (n, generate_text(n, 5 + n, variants[n % 3][0]), variants[n % 3][1])
        for n in range(150)
    ]
    return fit_languages(
        create_documents_df(spark, rows + EDGE_CASE_ROWS), sample_size=60
    )


def test_predicts_language_of_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = (
        document_languages(spark, data_dir)
        .join(read_corpus_table(spark, data_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)


def test_fits_separate_centroid_per_script(spark, model):
    rows = [
        (n, generate_text(f"new {n}", 100, lang), "wrong")
        for n, lang in enumerate(["aa", "cc", "bb"])
    ]
    predictions = collect_by_id(model.identify(create_documents_df(spark, rows)))
    assert [predictions[n].lang_pred for n in range(3)] == ["aa", "aa", "bb"]
    # A single centroid shared by two scripts would be 45 degrees from each, lowering the score.
    assert all(row.score > 0.85 and not row.rejected for row in predictions.values())


def test_unknown_languages_are_rejected_but_short_texts_are_not(spark, model):
    rows = [
        (1, generate_text(1, 100, "dd")),
        (2, "これは日本語です"),
        (3, generate_text("short", 2, "bb")),
    ]
    predictions = collect_by_id(model.identify(create_documents_df(spark, rows)))
    assert [predictions[n].rejected for n in (1, 2, 3)] == [True, True, False]
    assert {row.lang_pred for row in predictions.values()} <= {"aa", "bb"}


def test_prediction_uses_end_of_long_text(spark, model):
    text = f"{generate_text(1, 2000, 'aa')} {generate_text(2, 60_000, 'bb')}"
    assert (
        model.identify(create_documents_df(spark, [(1, text)])).first().lang_pred
        == "bb"
    )


def test_handles_edge_case_rows(spark, model):
    predictions_df = model.identify(
        with_conflicting_columns(
            create_documents_df(spark, EDGE_CASE_ROWS), "score", "LANG_PRED"
        )
    )
    predictions = collect_by_id(predictions_df)
    assert predictions_df.count() == len(EDGE_CASE_ROWS)
    for doc_id in (9001, 9002, 9003, 9004):
        assert (
            predictions[doc_id].lang_pred,
            predictions[doc_id].score,
            predictions[doc_id].rejected,
        ) == ("und", 0, True)
    assert {
        (predictions[n].lang_pred, predictions[n].rejected)
        for n in (9005, 9006, 9007, None)
    } == {("aa", False)}


def test_breaks_ties_by_language_code(spark):
    docs = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")]
    )
    assert {row.lang_pred for row in fit_languages(docs).identify(docs).collect()} == {
        "yy"
    }


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    model = fit_languages(create_documents_df(spark, []))
    assert model.identify(create_documents_df(spark, [])).collect() == []
    prediction = model.identify(create_documents_df(spark, [(1, "words")])).first()
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "und",
        0,
        False,
    )
