"""Corpus pipeline: toxicity filtering, exact and near deduplication, benchmark decontamination, then tokenisation.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus folder containing ``documents``, ``labels`` and
``benchmark``. The four filter stages pass all input columns through unchanged, regardless of their names. Null
text is treated as empty, long texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.execution import stage
from clustermill.llm.decontamination import find_contamination
from clustermill.llm.exact_dedup import mark_exact_duplicates
from clustermill.llm.frames import filter_by_result
from clustermill.llm.near_dedup import drop_near_duplicates
from clustermill.llm.queries import TOXICITY_THRESHOLD, tokenise, fit_toxicity_model
from clustermill.llm.tables import ensure_min_partitions, read_corpus_table
from clustermill.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the corpus labels, score each row independently, and keep those below the threshold."""
    model = fit_toxicity_model(spark, sf_dir)
    return filter_by_result(
        docs, lambda df: score_toxicity(df, model), F.col("score") < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the row with the lowest doc_id (nulls last)."""
    return filter_by_result(docs, mark_exact_duplicates, F.col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id in each group of near duplicates, plus all rows with no words or a null id.

    Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the corpus benchmark, checking each row independently."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return filter_by_result(
        docs, lambda df: find_contamination(df, benchmark), F.col("n_hit") == 0
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row with its token ``ids``, token count, and digests of the ids and decoded text."""
    return tokenise(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materialising each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, ensure_min_partitions(docs), sf_dir))
    return docs
