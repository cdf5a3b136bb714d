from pyspark.sql import functions as F

from assaylake.operators.conversations.events import PAYLOAD_COLUMNS, ordered_events
from tests.comparison import get_executed_plan
from tests.rows import make_df


def test_payloads_are_not_sorted_before_repartitioning(spark):
    # A synthetic message, logged twice.
    events = make_df(
        spark,
        "agent_events",
        [{"request_id": 1, "seq": 0, "kind": "final", "content": "Done"}] * 2,
    )
    ordered_df, _ = ordered_events(events, F.lit(True), *PAYLOAD_COLUMNS)
    assert "Sort" not in get_executed_plan(ordered_df).split("Exchange")[-1]
    assert [row.content for row in ordered_df.collect()] == ["Done"]
