"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from clustermill.sources import files
from clustermill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string",
}


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. The ``benchmark`` schema is inferred, as ids may be numbers or strings."""
    path = table_path(corpus_dir, name)
    files.require_paths(spark, path)
    return (
        spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    ).parquet(path)


def read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the id and text of every document."""
    return read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a file scan to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
