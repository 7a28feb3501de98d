"""Run records: one row of metrics and parameters per completed run, stored as a Parquet history or as CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.sources import files
from clustermill.sources.tables import read_table, require_columns, table_path

# Run record schema, in the column order of the metrics table.
RECORD_TYPES = {
    "run_seq": "bigint",
    "study_id": "bigint",
    "n_clusters_found": "int",
    "n_noise": "bigint",
    "silhouette": "double",
    "davies_bouldin": "double",
    "calinski_harabasz": "double",
    "ari": "double",
    "nmi": "double",
    "algorithm": "string",
    "representation": "string",
    "input_type": "string",
    "runtime_sec": "double",
    "model_saved": "boolean",
    "model_save_error": "string",
    "param_n_clusters": "int",
    "param_random_state": "int",
    "param_eps": "double",
    "param_min_samples": "int",
    "param_metric": "string",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
METRICS_CSV = "clustering_metrics.csv"

# RFC 4180 quoting, preserving whitespace and line breaks inside fields.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def typed_records(records: DataFrame) -> DataFrame:
    """Cast records to ``RECORD_TYPES``, replacing NaN and infinite values with null.

    Duplicates are kept because most analyses take maxima; use :func:`distinct_records` to remove them.
    """
    require_columns(records.columns, RECORD_COLUMNS, "The metrics table")

    def build_cast_expr(name: str, dtype: str) -> str:
        value = (
            f"if(abs({name}) < double('inf'), {name}, NULL)"
            if dtype == "double"
            else name
        )
        return f"CAST({value} AS {RECORD_TYPES[name]}) AS {name}"

    return records.selectExpr(
        *(
            build_cast_expr(name, dtype) if name in RECORD_TYPES else f"`{name}`"
            for name, dtype in records.dtypes
        )
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by ``run_seq``."""
    return records.dropDuplicates(["run_seq"])


def read_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed records for all studies from the ``run_metrics`` table, including ``finished_at``."""
    return typed_records(read_table(spark, folder, "run_metrics", check_columns=True))


def write_csv(df: DataFrame, folder: str, name: str, *partition_by: str) -> None:
    """Write CSV part files with headers, preserving row order. Nulls and empty strings become empty fields."""
    writer = df.write.options(
        **CSV_OPTIONS, emptyValue="", partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(f"{folder}/{name}", mode="overwrite")


def write_record_tables(
    records: DataFrame, folder: str, name: str, order_by: list[Column | str]
) -> None:
    """Write full records as sorted CSV, partitioned by ``table_name``."""
    ordered = records.orderBy("table_name", *order_by).select(
        "table_name", *RECORD_COLUMNS
    )
    write_csv(ordered, folder, name, "table_name")


def write_metrics_csv(records: DataFrame, folder: str) -> None:
    """Write the metrics table as CSV."""
    write_csv(typed_records(records).selectExpr(*RECORD_COLUMNS), folder, METRICS_CSV)


def read_metrics_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the metrics CSV. Columns may be in any order, and integer parameters may be written as ``5.0``."""
    path = f"{folder}/{METRICS_CSV}"
    files.require_paths(spark, path)
    options = CSV_OPTIONS | {"multiLine": True, "mode": "FAILFAST"}
    header = spark.read.options(**options).csv(path).columns
    require_columns(header, RECORD_COLUMNS, path)
    csv_types = RECORD_TYPES | dict.fromkeys(
        ("param_n_clusters", "param_random_state", "param_min_samples"), "double"
    )
    schema = ", ".join(f"`{name}` {csv_types.get(name, 'string')}" for name in header)
    records = (
        spark.read.options(**options, enforceSchema=False).schema(schema).csv(path)
    )
    return typed_records(records.select(*map(F.col, RECORD_COLUMNS)))


def records_path(spark: SparkSession, folder: str) -> str:
    """Return the metrics CSV path, or the ``run_metrics`` path if only that table exists."""
    csv_path = f"{folder}/{METRICS_CSV}"
    history_path = table_path(folder, "run_metrics")
    return (
        history_path
        if files.exists(spark, history_path) and not files.exists(spark, csv_path)
        else csv_path
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed run records from the metrics CSV, falling back to the Parquet history."""
    if records_path(spark, folder).endswith(METRICS_CSV):
        return read_metrics_csv(spark, folder)
    return read_run_history(spark, folder).drop("finished_at")
