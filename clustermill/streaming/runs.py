"""Streaming jobs that consume the metrics and labels of clustering runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.scoring.agreement import external_scores
from clustermill.sources.metrics import distinct_records, typed_records
from clustermill.streaming.base import AggregatingJob


class BestRuns(AggregatingJob):
    """Tracks the run count and the run with the highest ARI per study, algorithm and representation."""

    source = "run_metrics"
    schema = """study_id bigint, algorithm string, representation string, n_runs bigint,
        best_run_seq bigint, best_ari double, runtime_sec double"""
    keys = ("study_id", "algorithm", "representation")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        records = distinct_records(
            typed_records(stream_df).select(*self.keys, "run_seq", "ari", "runtime_sec")
        )
        best_run = F.expr(
            "min(if(ari IS NULL, NULL, struct(-ari AS place, run_seq, ari, runtime_sec))) AS best"
        )
        aggregated = records.groupBy(*self.keys).agg(
            F.count("*").alias("n_runs"), best_run
        )
        return aggregated.selectExpr(
            *self.keys,
            "n_runs",
            "best.run_seq AS best_run_seq",
            "best.ari AS best_ari",
            "best.runtime_sec"
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class ExternalScores(AggregatingJob):
    """Maintains each run's contingency table against the static ``targets`` to derive its counts, ARI and NMI."""

    source = "run_labels"
    schema = "run_id string, label int, y string, n bigint"
    keys = ("run_id", "label", "y")

    def __init__(self, spark: SparkSession, folder: str, targets: DataFrame):
        super().__init__(spark, folder)
        self._targets = targets

    def transform(self, stream_df: DataFrame) -> DataFrame:
        labels = stream_df.drop("rep").dropDuplicates(["run_id", "row_id"])
        return (
            labels.join(self._targets, "row_id", "left")
            .groupBy(*self.keys)
            .agg(F.count("*").alias("n"))
        )

    def result(self) -> DataFrame:
        return external_scores(self.totals.read(), ["run_id"])
