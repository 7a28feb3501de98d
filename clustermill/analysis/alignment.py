"""Check that representations and labels cover exactly the target rows, comparing row IDs as well as counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.names import representation_rank
from clustermill.functions.numbers import is_vector
from clustermill.sources.labels import repartition_by_row_id


def check_alignment(
    vectors: DataFrame, labels: DataFrame, targets: DataFrame
) -> DataFrame:
    """Count the duplicate, missing, extra and malformed rows for each representation and each run."""
    is_malformed = ~is_vector("x", representation_rank("rep"))
    rows = vectors.select(
        F.lit(True).alias("is_rep"),
        F.col("rep").alias("name"),
        "row_id",
        is_malformed.alias("bad"),
    )
    rows = rows.union(labels.selectExpr("false", "run_id", "row_id", "false"))
    totals = (
        repartition_by_row_id(rows)
        .groupBy("is_rep", "name", "row_id", "bad")
        .count()
        .join(targets.selectExpr("row_id", "true AS expected"), "row_id", "left")
        .groupBy("is_rep", "name")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("sum(count - 1) AS n_repeats"),
            (targets.count() - F.count("expected")).alias("n_missing"),
            F.expr("count_if(expected IS NULL) AS n_extra"),
            F.count_if("bad").alias("n_malformed"),
        )
    )
    return totals.selectExpr(
        "if(is_rep, 'representation', 'labels') AS kind",
        *totals.columns[1:],
        "n_repeats + n_missing + n_extra + n_malformed = 0 AS aligned",
    )
