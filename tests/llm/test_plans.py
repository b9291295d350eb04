"""Tests that run every corpus plan on the sample data with simulated executor loss."""

import pytest

from tests.cluster import assert_scalable_plan, simulate_executor_loss
from tests.comparing import collect_sorted_rows
from tillfold.llm import plans

PER_DOCUMENT_PLANS = [
    plans.near_duplicate_components,
    plans.document_languages,
    plans.document_shards,
    plans.pseudo_likelihoods,
    plans.document_licenses,
    plans.quality_scores,
    plans.packed_documents,
]


@pytest.mark.parametrize(
    "plan", [*PER_DOCUMENT_PLANS, plans.benchmark_leaks, plans.nearest_vectors]
)
def test_results_are_complete_and_survive_executor_loss(
    spark, data_root, monkeypatch, plan
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        assert_scalable_plan(df)
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    result_df = plan(spark, f"{data_root}/sf0.001")
    assert_scalable_plan(result_df)
    rows = collect_sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert rows and collect_sorted_rows(result_df) == rows
    if plan in PER_DOCUMENT_PLANS:
        documents = plans.read_corpus_table(spark, f"{data_root}/sf0.001")
        assert sorted({row[:1] for row in rows}) == collect_sorted_rows(
            documents, "doc_id"
        )
