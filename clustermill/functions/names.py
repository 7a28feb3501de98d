"""Names and display labels for representations, runs and plots."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOISE = -1
SPARSE_REPRESENTATION = "full_sparse"

# The order in which parameters appear in a run's name.
PARAMETER_ORDER = ("n_clusters", "random_state", "eps", "min_samples", "metric")


def representation_name(rank: int) -> str:
    """Return the name of the dense representation with ``rank`` components."""
    return f"svd_{rank}"


def representation_rank(name: Column | str) -> Column:
    """Extract the rank R from a representation named ``svd_R``; return null for any other name."""
    return F.regexp_extract(name, r"\Asvd_([0-9]+)\z", 1).try_cast("int")


def file_safe(text: Column | str) -> Column:
    """Sanitise text to ASCII letters, digits, dots, underscores and hyphens, trimming underscores from both ends."""
    return F.btrim(F.regexp_replace(text, "[^A-Za-z0-9._-]+", "_"), F.lit("_"))


def four_decimals(value: Column) -> Column:
    """Format a number to four decimal places, rounding its exact binary value and always preserving a minus sign."""
    # The JVM's decimal formatter treats 0.00005 as an exact tie, although that double is slightly larger.
    return F.when(F.abs(value) == 0.00005, F.format_string("%.4f", value)).otherwise(
        F.call_function("format_number", value, F.lit("0.0000"))
    )


def plain_decimal(value: Column) -> Column:
    """Format ``value`` as the shortest string that round-trips, with no exponent and at least one decimal place."""
    text = value.cast("string")
    candidates = F.array(
        *(F.format_string(f"%.{decimals}e", F.abs(value)) for decimals in (14, 15, 16))
    )
    lossless = F.filter(
        candidates, lambda candidate: candidate.cast("double") == F.abs(value)
    )
    expanded = F.concat(
        F.when(value < 0, "-").otherwise(""),
        F.get(F.transform(lossless, _to_plain_decimal), 0),
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def _to_plain_decimal(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    n_int_digits = F.substring_index(scientific, "e", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), n_int_digits + 1), "0")
    return F.when(
        n_int_digits <= 0,
        F.concat(F.lit("0."), F.repeat(F.lit("0"), -n_int_digits), digits),
    ).otherwise(F.overlay(padded, F.lit("."), n_int_digits + 1, 0))


def parameter_suffix() -> Column:
    """Join a run record's parameters as underscore-separated ``name-value`` pairs; return null if it has none."""
    values = {name: F.col(f"param_{name}").cast("string") for name in PARAMETER_ORDER}
    values["eps"] = plain_decimal(F.col("param_eps"))
    pairs = [F.concat(F.lit(f"{name}-"), value) for name, value in values.items()]
    return F.nullif(F.concat_ws("_", *pairs), F.lit(""))


def run_name() -> Column:
    """Return the name under which a run record's labels are stored, or null if it has no parameters."""
    return F.concat(
        "algorithm", F.lit("_"), "representation", F.lit("_"), parameter_suffix()
    )


def model_label() -> Column:
    """Build a two-line bar chart label from the algorithm and representation."""
    return F.concat_ws("\n", "algorithm", "representation")


def plot_title() -> Column:
    """Build the title of a run's scatter plot, omitting null metrics."""
    return F.concat_ws(
        " | ",
        F.concat_ws(" on ", "algorithm", "representation"),
        F.concat(F.lit("ARI="), four_decimals(F.col("ari"))),
        F.concat(F.lit("clusters="), F.col("n_clusters_found").cast("string")),
        F.concat(F.lit("noise="), F.col("n_noise").cast("string")),
    )


def plot_file_stem() -> Column:
    """Build the scatter plot file stem for a run selected by ARI."""
    return file_safe(F.concat_ws("_", "algorithm", "representation", F.lit("ari")))


def legend_name(label: Column) -> Column:
    """Format a cluster label as a legend entry."""
    return F.when(label == NOISE, "noise (-1)").otherwise(label.cast("string"))


def heatmap_cell_text(metric: Column, value: Column) -> Column:
    """Format a heatmap cell: an integer for noise counts, four decimal places for scores."""
    return (
        F.when(value.isNull(), "nan")
        .when(metric == "n_noise", value.cast("bigint").cast("string"))
        .otherwise(four_decimals(value))
    )


def axis_name(metric: Column) -> Column:
    """Format a metric name as an axis label, with abbreviations in upper case."""
    return F.when(metric == "silhouette", F.initcap(metric)).otherwise(F.upper(metric))
