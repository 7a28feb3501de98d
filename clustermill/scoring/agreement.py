"""Cluster counts and agreement metrics between two labellings of the same rows, derived from contingency tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.names import NOISE
from clustermill.scoring.runs import Labellings
from clustermill.sources.labels import repartition_by_row_id, distinct_labels


def cluster_counts(labels: DataFrame) -> DataFrame:
    """Return cluster and noise counts for each run, and whether internal metrics apply to it."""
    sizes = (
        repartition_by_row_id(labels.drop("rep"))
        .distinct()
        .groupBy("run_id", "label")
        .agg(F.count("*").alias("size"))
    )
    agg_exprs = (
        "sum(size) AS n_rows",
        f"int(count_if(label != {NOISE})) AS n_clusters_found",
        f"sum(if(label = {NOISE}, size, 0)) AS n_noise",
        f"max(if(label != {NOISE}, size, NULL)) AS largest_cluster",
        f"min(if(label != {NOISE}, size, NULL)) AS smallest_cluster",
        f"count_if(label != {NOISE}) >= 2 AND count(*) < sum(size) AS scoreable",
    )
    return sizes.groupBy("run_id").agg(*map(F.expr, agg_exprs))


def class_contingency(labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Count rows per cluster and class as (run_id, label, y, n). ``y`` is null if the class is unknown."""
    with_targets = distinct_labels(labels).join(targets, "row_id", "left")
    return with_targets.groupBy("run_id", "label", "y").agg(F.count("*").alias("n"))


def agreement_scores(
    contingency: DataFrame,
    keys: Sequence[str],
    a: str = "label",
    b: str = "y",
    **extra_aggs: str,
) -> DataFrame:
    """Compute (n_rows, ari, nmi, mutual_information) per key from counts ``n`` of the labellings ``a`` and ``b``.

    Rows with a null ``b`` are excluded, and the scores are null if no rows remain. ARI and NMI are 1 for identical
    groupings and 0 if exactly one has a single group. NMI is normalised by the arithmetic mean of the entropies.
    Sums use decimals, so pair counts cannot overflow and results do not depend on summation order.
    ``extra_aggs`` maps output names to additional aggregates over the groups of ``a``. In those expressions,
    ``size`` counts all rows in the group, including those with a null ``b``.
    """
    keys = list(keys)
    margins = contingency.selectExpr("*", f"if({b} IS NULL, 0, n) AS counted")
    margins = margins.groupingSets(
        [[*keys, a, b], [*keys, a], [*keys, b]], *keys, a, b
    ).agg(
        F.sum("counted").alias("n"),
        F.sum("n").alias("size"),
        F.grouping_id().alias("margin"),
    )
    terms = {
        "pairs": "CAST(n AS decimal(18, 0)) * CAST(n - 1 AS decimal(18, 0))",
        "logs": "CAST(n * ln(greatest(n, 1)) AS decimal(38, 18))",
        "groups": "int(n > 0)",
    }
    sums = margins.groupBy(*keys).agg(
        F.expr("sum(if(margin = 0, n, 0)) AS n_rows"),
        *(
            F.expr(f"{aggregate} FILTER (WHERE margin = 1) AS {name}")
            for name, aggregate in extra_aggs.items()
        ),
        *(
            F.expr(f"sum(if(margin = {margin}, {term}, NULL)) AS {name}_{suffix}")
            for name, term in terms.items()
            for margin, suffix in enumerate(("ab", "a", "b"))
        ),
    )
    all_pairs = "CAST(n_rows AS decimal(18, 0)) * CAST(n_rows - 1 AS decimal(18, 0))"
    score_components = sums.selectExpr(
        *keys,
        *extra_aggs,
        "n_rows",
        "groups_ab = groups_a AND groups_ab = groups_b AS identical",
        "least(groups_a, groups_b) = 1 AS trivial",
        "double(pairs_ab) AS in_both",
        "double(pairs_a - pairs_ab) AS only_a",
        "double(pairs_b - pairs_ab) AS only_b",
        f"double({all_pairs} - pairs_a - pairs_b + pairs_ab) AS in_neither",
        "greatest(ln(n_rows) + try_divide(double(logs_ab - logs_a - logs_b), n_rows), 0D) AS information",
        "ln(n_rows) - try_divide(double(logs_a + logs_b), 2 * n_rows) AS mean_entropy",
    )
    ari_expr = """2 * (in_both * in_neither - only_a * only_b)
        / ((in_both + only_a) * (only_a + in_neither) + (in_both + only_b) * (only_b + in_neither))"""
    special_cases = (
        "CASE WHEN n_rows = 0 THEN NULL WHEN identical THEN 1D WHEN trivial THEN 0D"
    )
    return score_components.selectExpr(
        *keys,
        *extra_aggs,
        "n_rows",
        f"{special_cases} ELSE {ari_expr} END AS ari",
        f"{special_cases} ELSE least(information / mean_entropy, 1D) END AS nmi",
        "CASE WHEN n_rows = 0 THEN NULL WHEN trivial THEN 0D ELSE information END AS mutual_information",
    )


def external_scores(contingency: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cluster count, noise count, ARI and NMI per run. ``n_scored`` counts rows with a known class."""
    count_aggs = {
        "n_found": f"count(nullif(label, {NOISE}))",
        "n_noise": f"sum(if(label = {NOISE}, size, 0))",
    }
    return agreement_scores(contingency, keys, **count_aggs).selectExpr(
        *keys,
        "int(n_found) AS n_clusters_found",
        "n_noise",
        "n_rows AS n_scored",
        "ari",
        "nmi",
    )


def run_agreement(labels: DataFrame) -> DataFrame:
    """Compute (rep, run_a, run_b, n_rows, ari) for each pair of runs on a representation, over their shared rows."""
    labellings = Labellings.gather(labels)
    # Pair each point's labels within its partition and aggregate map-side, so only the counts are shuffled.
    contingency = (
        labellings.frame.selectExpr("clusters", "posexplode(clusters) AS (at, a)")
        .selectExpr("a", "explode(slice(clusters, at + 2, size(clusters))) AS b")
        .groupBy("a", "b")
        .count()
        .selectExpr(
            "int(shiftright(a, 32)) AS first",
            "int(shiftright(b, 32)) AS second",
            "a",
            "b",
            "count AS n",
        )
    )
    return (
        agreement_scores(contingency, ["first", "second"], "a", "b")
        .join(labellings.names.toDF("first", "run_a", "rep"), "first")
        .join(labellings.names.selectExpr("run AS second", "run_id AS run_b"), "second")
        .select("rep", "run_a", "run_b", "n_rows", "ari")
    )
