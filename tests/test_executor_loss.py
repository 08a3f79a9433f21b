"""Verify that intermediate data needed by downstream steps survives executor loss."""

import pytest

from radiolog import catalog
from tests.compare import assert_matches_sql
from tests.faults import simulate_executor_loss


@pytest.mark.parametrize(
    "name",
    [
        "assign_call_ids",
        "export_anytone_csv",
        "request_window_counts",
        "reply_graph_core",
    ],
)
def test_results_survive_executor_loss_after_each_checkpoint(
    spark, awkward_tables, monkeypatch, name
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    result = catalog.discover_queries()[name](spark, awkward_tables)
    for _ in range(2):
        assert_matches_sql(result, awkward_tables, name)
        simulate_executor_loss(spark)
