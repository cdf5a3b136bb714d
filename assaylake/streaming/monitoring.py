"""Streaming aggregates for monitoring failed requests and severe adverse events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from assaylake.functions.time import hour_start, month_start
from assaylake.operators.clinical.safety import FATAL_GRADE, is_severe
from assaylake.operators.conversations.requests import outcome
from assaylake.operators.scaling.groups import top_k
from assaylake.sources.tables import RevisionedTable, Warehouse
from assaylake.sources.workspace import materialize
from assaylake.streaming.runner import for_each_stateful_batch

_TRIAL_MONTH_KEYS = ["trial_id", "month_start"]


class ErrorCounts:
    """Hourly counts of requests, failures and storage outages."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.hours = RevisionedTable(warehouse, name, ["hour_start"])

    def follow(
        self, requests: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        outcomes = requests.select(
            "request_id",
            hour_start("received_at").alias("hour_start"),
            outcome().alias("outcome"),
        )
        counts = (
            outcomes.dropDuplicates(["request_id"])
            .groupBy("hour_start")
            .agg(
                F.count("*").alias("n_requests"),
                F.count_if(F.col("outcome") != "ok").alias("n_failed"),
                F.count_if(F.col("outcome") == "unavailable").alias("n_unavailable"),
            )
        )
        return for_each_stateful_batch(
            counts, self.hours.put, checkpoint, trigger_interval, "update"
        )

    def read(self) -> DataFrame:
        return self.hours.read().drop("revision")


class SafetyAlertOutbox:
    """An outbox with one alert for each trial and month that has at least `min_reports` severe reports.

    Alerts are stored but not sent. Late reports update an alert's counts and can move `raised_at` earlier.
    """

    def __init__(self, warehouse: Warehouse, name: str, min_reports: int = 3):
        self.outbox = RevisionedTable(warehouse, name, _TRIAL_MONTH_KEYS)
        self.tallies = RevisionedTable(warehouse, f"{name}_tallies", _TRIAL_MONTH_KEYS)
        self.least_reports = min_reports

    def follow(
        self,
        reports: DataFrame,
        trials: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        severe = reports.filter(is_severe()).select(
            "report_id", "trial_id", "grade", "reported_at"
        )

        def process_batch(batch: DataFrame, tag: str) -> None:
            counts = materialize(self._tallies_with(batch))
            alerts = counts.filter(F.col("n_severe") >= self.least_reports).join(
                trials, "trial_id", "left"
            )
            raised_at = F.array_max("earliest").alias("raised_at")
            # Write the counts last, because a replayed batch recomputes from the stored counts.
            self.outbox.put(
                alerts.select(
                    *_TRIAL_MONTH_KEYS,
                    "n_severe",
                    "n_fatal",
                    raised_at,
                    "drug",
                    "sponsor",
                ),
                tag,
            )
            self.tallies.put(counts, tag)

        return for_each_stateful_batch(
            severe.dropDuplicates(["report_id"]),
            process_batch,
            checkpoint,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.outbox.read().drop("revision")

    def _tallies_with(self, reports: DataFrame) -> DataFrame:
        """Return updated counts for each trial and month in `reports`.

        The `earliest` column keeps only the first `self.least_reports` report timestamps.
        """
        partials = reports.select(
            "trial_id",
            month_start("reported_at").alias("month_start"),
            F.lit(1).alias("n_severe"),
            (F.col("grade") == FATAL_GRADE).cast("int").alias("n_fatal"),
            F.array("reported_at").alias("earliest"),
        )
        if self.tallies.exists():
            partials = partials.unionByName(
                self.tallies.read_matching(partials, _TRIAL_MONTH_KEYS).drop("revision")
            )
        counts = partials.groupBy(*_TRIAL_MONTH_KEYS).agg(
            F.sum("n_severe").alias("n_severe"), F.sum("n_fatal").alias("n_fatal")
        )
        times = top_k(
            partials.withColumn("time", F.explode("earliest")),
            _TRIAL_MONTH_KEYS,
            ["time"],
            self.least_reports,
        )
        return counts.join(
            times.groupBy(*_TRIAL_MONTH_KEYS).agg(
                F.collect_list("time").alias("earliest")
            ),
            _TRIAL_MONTH_KEYS,
        )
