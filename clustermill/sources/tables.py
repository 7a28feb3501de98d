"""Schemas and I/O for the Parquet tables in a data folder. Table ``name`` is the file or folder ``name.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clustermill.errors import InvalidInputError
from clustermill.sources import files

CELLS_SCHEMA = "row_id bigint, col_id bigint, value double"
TARGETS_SCHEMA = "row_id bigint, y string"

SCHEMAS = {
    "matrix_cells": CELLS_SCHEMA,
    "matrix_targets": TARGETS_SCHEMA,
    "matrix_columns": "col_id bigint, term string",
    "matrix_rows": "row_id bigint, y string, col_ids array<bigint>, vals array<double>",
    "matrix_summary": "measure string, value double",
    "feed_lines": "line_id bigint, row_id bigint, sent_at timestamp_ntz, line string",
    "libsvm_files": "file_id bigint, split string, body string",
    "scaled_cells": CELLS_SCHEMA,
    "sparse_points": CELLS_SCHEMA,
    "point_targets": TARGETS_SCHEMA,
    "dense_points": "rep string, row_id bigint, x array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "run_labels": "run_id string, rep string, row_id bigint, label int",
    "run_configs": "config_id bigint, study_id bigint, body string",
    "run_metrics": """
        run_seq bigint, study_id bigint, finished_at timestamp_ntz, n_clusters_found int, n_noise bigint,
        silhouette double, davies_bouldin double, calinski_harabasz double, ari double, nmi double,
        algorithm string, representation string, input_type string, runtime_sec double,
        model_saved boolean, model_save_error string, param_n_clusters double, param_random_state double,
        param_eps double, param_min_samples double, param_metric string""",
    "saved_centres": "centre_id bigint, rep string, n_clusters int, label int, centre array<double>",
    "saved_projection": "col_id bigint, divisor double, weights array<double>",
    "scaler": "col_id bigint, divisor double",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def require_tables(spark: SparkSession, folder: str, *names: str) -> None:
    """Raise ``MissingInputError`` listing any tables missing from ``folder``."""
    files.require_paths(spark, *(table_path(folder, name) for name in names))


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], source: str
) -> None:
    """Raise ``InvalidInputError`` listing any required columns missing from ``source``."""
    missing = sorted(set(required_cols) - set(actual_cols))
    if missing:
        raise InvalidInputError(f"{source} lacks the columns: {', '.join(missing)}")


def read_table(
    spark: SparkSession, folder: str, name: str, *, check_columns: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Spark fills columns missing from the files with nulls; set ``check_columns`` to raise an error instead.
    """
    path = table_path(folder, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    files.require_paths(spark, path)
    if check_columns:
        require_columns(spark.read.parquet(path).columns, schema.names, path)
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def write_table(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Overwrite table ``name`` and return a DataFrame backed by the written files."""
    path = table_path(folder, name)
    df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write with dynamic partition overwrite, leaving partitions not present in ``df`` unchanged."""
    df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")
