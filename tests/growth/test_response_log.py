from pyspark.sql import functions as F

from assaylake import settings
from assaylake.operators.conversations.responses import build_response_events
from assaylake.sources.inputs import read_table, stream_table
from assaylake.streaming.responses import ResponseLog
from tests.comparison import assert_same_rows
from tests.conftest import NO_BROADCAST_CONF, configured
from tests.rows import at, write_input_file


def test_skewed_request_spans_partitions_when_cursors_exceed_broadcast_limit(
    spark, tmp_path, warehouse
):
    # Synthetic chunk events.
    write_input_file(
        tmp_path,
        "agent_events",
        [
            {
                "request_id": request_id,
                "seq": seq,
                "ts": at(seq),
                "kind": "chunk",
                "content": "x",
            }
            for request_id, n_chunks in enumerate([400, 2, 2])
            for seq in range(n_chunks)
        ],
    )
    response_log = ResponseLog(warehouse, "responses")
    conf = {
        **NO_BROADCAST_CONF,
        settings.BLOCK_ROWS.key: 80,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        events = stream_table(spark, str(tmp_path), "agent_events")
        response_log.follow(
            events, warehouse.stream_checkpoint("responses")
        ).awaitTermination()
    for table in (response_log.inbox, response_log.log):
        assert (
            table.read()
            .groupBy(F.input_file_name())
            .count()
            .filter("count >= 400")
            .isEmpty()
        )
    expected = build_response_events(read_table(spark, str(tmp_path), "agent_events"))
    assert_same_rows(response_log.read().select(*expected.columns), expected)
