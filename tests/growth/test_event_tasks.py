from pyspark.sql import functions as F

from assaylake.operators.conversations.responses import number_output_items
from tests.conftest import configured
from tests.rows import make_df


def test_sort_partition_size_stays_bounded_as_log_grows(spark):
    for n_requests in (100, 800):
        # Synthetic chunk events.
        events = [
            {"request_id": request_id, "seq": seq, "kind": "chunk", "content": "x"}
            for request_id in range(n_requests)
            for seq in range(5)
        ]
        with configured(spark, {"spark.assaylake.sortRows": 250}):
            items = number_output_items(make_df(spark, "agent_events", events))
            partition_sizes = [
                size
                for _, size in items.groupBy(F.spark_partition_id()).count().collect()
            ]
        assert sum(partition_sizes) == len(events) and max(partition_sizes) <= 500
