"""Fault tolerance tests: results are unchanged after a simulated loss of all executor state."""

import pytest

from tests.cluster import simulate_executor_loss
from tests.comparing import assert_tables_equal
from tillfold.plans.catalog import PLANS


@pytest.mark.parametrize("name", ["chain_item_performance", "item_name_clusters"])
def test_recovers_from_executor_loss_after_each_checkpoint(
    cramped, awkward_dir, monkeypatch, name
):
    expected = PLANS[name](cramped, awkward_dir).toArrow()
    df_class = type(cramped.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(cramped)
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    result_df = PLANS[name](cramped, awkward_dir)
    for _ in range(2):
        assert_tables_equal(result_df, expected)
        simulate_executor_loss(cramped)
