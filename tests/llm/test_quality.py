import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_df
from tillfold.llm.plans import read_corpus_table
from tillfold.llm.quality import co_train

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def test_held_out_labels_are_predicted_and_scores_are_calibrated(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, f"{data_root}/sf0.01", name)
        for name in ("documents", "labels")
    )
    model = co_train(docs, labels.filter("doc_id % 3 != 0"))
    rows = model.score(docs).join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    assert sum((row.quality_score >= 0.5) == row.quality for row in rows) >= 0.96 * len(
        rows
    )
    assert sum((row.quality_score - row.quality) ** 2 for row in rows) <= 0.03 * len(
        rows
    )
    assert model.pseudo_labels["metadata"] > 100


def test_metadata_pseudo_labels_train_text_view_on_unlabelled_spam(spark):
    # Synthetic pages: the spam source uses two vocabularies, but only the first is labelled.
    def make_page_row(doc_id):
        text = generate_text(doc_id, lang=["aa", "dd", "aa", "bb"][doc_id % 4])
        return doc_id, text, "aa", "spam" if doc_id % 2 else "news", 500

    docs = create_df(
        spark, [make_page_row(doc_id) for doc_id in range(1200)], DOCUMENTS_SCHEMA
    )
    labels = create_df(
        spark, [(n, 1 - n % 2) for n in range(400) if n % 4 != 3], LABELS_SCHEMA
    )
    held_out_df = create_df(
        spark,
        [make_page_row(doc_id) for doc_id in range(2003, 2100, 4)],
        DOCUMENTS_SCHEMA,
    )
    baseline, co_trained = (
        co_train(docs, labels, rounds=rounds, confidence=0.9) for rounds in (0, 2)
    )
    scores = [
        model.score(held_out_df).agg(F.avg("content_score")).first()[0]
        for model in (baseline, co_trained)
    ]
    assert 0.2 < scores[0] < 0.8 and scores[1] < 0.02
    assert min(co_trained.pseudo_labels.values()) > 0


def test_handles_edge_case_rows(spark):
    rows = [(n, generate_text(n) if n % 2 else "buy " * 50) for n in range(120)]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows + EDGE_CASE_ROWS),
        "quality_score",
        "good",
        "content",
        "metadata",
    )
    docs = docs.withColumn("source", F.expr("if(doc_id = 9007, NULL, source)"))
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 1),
        (3, 0),
        (5, None),
        (None, 0),
        (777, 1),
    ]
    scored_df = co_train(
        docs, create_df(spark, labels, LABELS_SCHEMA), max_labelled=60, rounds=1
    ).score(docs)
    rows_by_id = collect_by_id(scored_df)
    assert scored_df.count() == len(rows + EDGE_CASE_ROWS)
    assert [rows_by_id[n].quality_score for n in (9001, 9002, 9003)] == [0, 0, 0]
    assert all(
        rows_by_id[n].quality_score > 0.5 for n in (3, 101, 9005, 9006, 9007, None)
    )
    assert rows_by_id[100].quality_score < 0.5 and rows_by_id[100].good == "mine"


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_score_defaults_to_half_without_labels(spark, rows):
    docs = create_documents_df(spark, rows)
    scored_df = co_train(docs, create_df(spark, [], LABELS_SCHEMA), rounds=1).score(
        docs
    )
    assert [row.quality_score for row in scored_df.collect()] == [0.5] * len(rows)
