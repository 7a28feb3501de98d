"""Predefined corpus queries: each takes a SparkSession and a data directory and returns one row per document or page.

Each query runs an operator with its default settings over a whole table and reports long outputs as SHA-256 digests,
so results are cheap to store and compare. Call the operator directly to get the full texts, spans and ids.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.llm.decontamination import find_contamination
from clustermill.llm.exact_dedup import mark_exact_duplicates, normalise_whitespace
from clustermill.llm.license_scan import scan_licenses
from clustermill.llm.near_dedup import find_near_duplicate_groups
from clustermill.llm.piece_coding import encode_and_decode
from clustermill.llm.piece_model import read_piece_model
from clustermill.llm.secret_scan import PATTERNS, scan_secrets
from clustermill.llm.sharding import assign_shards
from clustermill.llm.substring_dedup import remove_repeated_passages
from clustermill.llm.tables import ensure_min_partitions, read_corpus_table, read_texts
from clustermill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

N_SHARDS = 40
PIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3


def sql_statement(name: str) -> str:
    """Return the reference DuckDB SQL for the query ``name``. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte passages and return each document's removed byte count and a digest of the rest."""
    zero = F.lit(0).cast("bigint")
    return remove_repeated_passages(
        ensure_min_partitions(read_texts(spark, sf_dir))
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), zero).alias("n_bytes"),
        F.aggregate(
            "removed_spans", zero, lambda acc, span: acc + span.end - span.start
        ).alias("n_removed"),
        _array_size(F.col("removed_spans")).alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs = ensure_min_partitions(read_texts(spark, sf_dir))
    return find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(F.col("item_ids")).alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the regex matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    kinds = [pattern.kind for pattern in PATTERNS]
    return scan_secrets(read_texts(spark, sf_dir)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(filter_by_kind(*kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, maximum coverage and matches formatted as ``license:start:end:coverage``."""
    formatted = F.transform(
        "licenses",
        lambda m: F.concat_ws(":", m.license, m.start, m.end, F.round(m.coverage, 3)),
    )
    return scan_licenses(ensure_min_partitions(read_texts(spark, sf_dir))).select(
        "doc_id",
        _array_size(F.col("licenses")).alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias(
            "license_ids"
        ),
        F.array_max("licenses.coverage").alias("coverage"),
        F.array_join(formatted, ",").alias("spans"),
    )


def piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return tokenise(ensure_min_partitions(read_texts(spark, sf_dir))).drop("ids")


def tokenise(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids`` and token count, with digests of the ids and the decoded text.

    The standard model is read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    model = read_piece_model(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return encode_and_decode(docs.select("doc_id", "text"), model).select(
        "doc_id",
        _array_size(F.col("ids")).alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicate_groups(ensure_min_partitions(read_texts(spark, sf_dir)))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping identical texts in the same shard."""
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    sharded = assign_shards(
        read_texts(spark, sf_dir), N_SHARDS, columns=["doc_id", checksum]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting terms and examples. Training excludes ``held_out`` labels."""
    return score_toxicity(
        ensure_min_partitions(read_texts(spark, sf_dir)),
        fit_toxicity_model(spark, sf_dir),
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join("terms", ",").alias("terms"),
        F.array_join(F.col("evidence.doc_id").cast("array<string>"), ",").alias(
            "nearest_ids"
        ),
    )


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit on the documents in ``sf_dir`` and 75% of the labels; the rest are held out for evaluation."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(ensure_min_partitions(read_texts(spark, sf_dir)), train_labels)


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained after exact deduplication on whitespace-normalised text."""
    digest = F.sha2(normalise_whitespace(F.col("text")), 256).alias("text_sha256")
    return mark_exact_duplicates(read_texts(spark, sf_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _digest(strings: Column) -> Column:
    return F.sha2(F.concat_ws(",", strings), 256)
