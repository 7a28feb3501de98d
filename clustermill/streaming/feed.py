"""Streaming jobs that consume the text feed of matrix rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.clustering.models import RowModel
from clustermill.execution import checkpoint, run_concurrently
from clustermill.operators.scaling import max_abs_divisor
from clustermill.plans.ingest import store_matrix
from clustermill.sources.feed import (
    VERSION_ORDER,
    invalid_lines,
    parse_lines,
    valid_lines,
)
from clustermill.sources.tables import SCHEMAS
from clustermill.sources.versions import UpsertTable, VersionedTable
from clustermill.streaming.base import AggregatingJob, StreamJob


def _parse_distinct_valid_lines(stream_df: DataFrame) -> DataFrame:
    return valid_lines(parse_lines(stream_df.dropDuplicates(["line_id"])))


class MatrixIngest(StreamJob):
    """Upserts the latest version of each matrix row and quarantines invalid lines in ``rejected``.

    A row's class and entries are stored as one record, so the matrix and its targets are updated atomically.
    Upserts are idempotent, so this job needs no streaming state.
    """

    source = "feed_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{SCHEMAS['matrix_rows']}, line_id bigint, sent_at timestamp_ntz"
        self.rows = UpsertTable(
            spark, f"{folder}/matrix_rows", schema, ["row_id"], VERSION_ORDER
        )
        schema = f"{SCHEMAS['feed_lines']}, reason string"
        self.rejected = UpsertTable(
            spark, f"{folder}/rejected_lines", schema, ["line_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return parse_lines(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.rows.merge(valid_lines(parsed)),
            lambda: self.rejected.merge(invalid_lines(parsed)),
        )

    def result(self) -> DataFrame:
        return self.rows.read().select("row_id", "line_id", "y", "col_ids", "vals")

    def publish(self, raw_folder: str) -> None:
        """Export the current matrix and targets to ``raw_folder`` for use as study input."""
        self.rows.compact()
        store_matrix(self.result(), raw_folder)


class ColumnProfile(AggregatingJob):
    """Tracks each column's entry counts and max-abs divisor over all valid lines, including superseded row versions."""

    source = "feed_lines"
    schema = "col_id bigint, n_stored bigint, n_nonzero bigint, divisor double"
    keys = ("col_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        df = _parse_distinct_valid_lines(stream_df).selectExpr(
            "inline(arrays_zip(col_ids, vals)) AS (col_id, value)"
        )
        return df.groupBy("col_id").agg(
            F.count("*").alias("n_stored"),
            F.expr("count_if(value != 0) AS n_nonzero"),
            max_abs_divisor(F.max(F.abs("value"))).alias("divisor"),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


class ClassBalance(AggregatingJob):
    """Tracks valid line and entry counts by ``sent_at`` date and class, and each class's share of the day's lines."""

    source = "feed_lines"
    schema = "day date, y string, n_lines bigint, n_entries bigint, n_empty bigint"
    keys = ("day", "y")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        df = _parse_distinct_valid_lines(stream_df).selectExpr(
            "date(sent_at) AS day", "y", "size(col_ids) AS length"
        )
        return df.groupBy(*self.keys).agg(
            F.count("*").alias("n_lines"),
            F.sum("length").alias("n_entries"),
            F.expr("count_if(length = 0) AS n_empty"),
        )

    def result(self) -> DataFrame:
        class_counts = self.totals.read()
        daily_totals = class_counts.groupBy("day").agg(F.sum("n_lines").alias("on_day"))
        return class_counts.join(daily_totals, "day").selectExpr(
            *class_counts.columns, "n_lines / on_day AS share"
        )


class RowScoring(StreamJob):
    """Scales, projects and labels each valid line using saved models, and appends it to ``scored`` exactly once."""

    source = "feed_lines"

    def __init__(self, spark: SparkSession, folder: str, model: RowModel):
        super().__init__(spark, folder)
        self.model = model
        schema = """line_id bigint, row_id bigint, label int, distance double, n_unknown bigint,
            x array<double>, centre array<double>"""
        self._scored = VersionedTable(spark, f"{folder}/scored", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return _parse_distinct_valid_lines(stream_df).select(
            "line_id", "row_id", "col_ids", "vals"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._scored.write(
            batch_id, self.model.score(checkpoint(batch_df), key="line_id")
        )

    def result(self) -> DataFrame:
        return self._scored.read(*self._scored.after(None))
