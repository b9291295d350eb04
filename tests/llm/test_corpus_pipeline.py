"""End-to-end pipeline tests on a synthetic corpus with rows for each filter stage to drop."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.made_up import create_df

BENCHMARK_ITEM = generate_text("item", 30)


def write_corpus_tables(spark, data_dir, docs, labels=(), items=()):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id bigint, quality bigint").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    clean = [
        (n, generate_text(n, 50 + n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 50)
    ]
    spam = [(n, "BUY NOW!!! " * (n - 90)) for n in range(100, 140)]
    unknown_lang = [(n, generate_text(n, 90, "cc"), None) for n in range(140, 150)]
    duplicates = [(150, clean[0][1]), (151, clean[2][1].replace("\n", " "))]
    contaminated = [(152, f"{generate_text(152)}\n{BENCHMARK_ITEM}")]
    rows = (
        clean
        + spam
        + unknown_lang
        + duplicates
        + contaminated
        + [row for row in EDGE_CASE_ROWS if row[0] != 9004]
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "quality_score",
        "score",
        "rejected",
        "copy",
        "item_id",
    )
    labels = [(n, int(not 100 <= n < 140)) for n in range(150) if n % 3]
    data_dir = write_corpus_tables(
        spark, tmp_path / "in", docs, labels, [(1, BENCHMARK_ITEM)]
    )

    packed_df = corpus_pipeline.run_pipeline(spark, data_dir, f"{tmp_path}/out")

    dropped_ids_by_stage = {
        "quality": {*range(100, 140), 9001, 9002, 9003},
        "language": set(range(140, 150)),
        "near_duplicates": {150, 151, None},
        "decontamination": {152},
    }
    expected = set(collect_sorted_rows(docs))
    for stage, ids in dropped_ids_by_stage.items():
        expected = {row for row in expected if row[0] not in ids}
        assert (
            set(collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/{stage}")))
            == expected
        ), stage
    assert collect_sorted_rows(
        packed_df.filter(F.col("token_start") == 0), "doc_id"
    ) == sorted(row[:1] for row in expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus_tables(spark, tmp_path, create_documents_df(spark, []))
    ).isEmpty()
