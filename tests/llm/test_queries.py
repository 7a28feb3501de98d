import hashlib
import os
import zlib

import pyarrow.parquet as pq
import pytest
import sentencepiece

from clustermill.llm import queries
from clustermill.llm.__main__ import main
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import collect_by_id
from tests.llm.test_secret_scan import pattern_spans
from tests.llm.test_substring_dedup import brute_force


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def read_column_by_id(folder: str, table: str, column: str) -> dict:
    return dict(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=["doc_id", column])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(small_folder):
    return read_column_by_id(small_folder, "documents", "text")


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "exact_duplicates", "near_duplicates"]
)
def test_query_matches_reference_sql(spark, data_folder, name):
    actual = getattr(queries, name)(spark, data_folder).toArrow()
    assert_same_rows(actual, run_sql(queries.sql_statement(name), data_folder))


def test_repeated_passages(spark, small_folder, texts):
    expected = {
        (
            i,
            len(texts[i].encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for i, spans, remaining in brute_force(texts.items(), 200)
    }
    assert (
        set(map(tuple, queries.repeated_passages(spark, small_folder).collect()))
        == expected
    )


def test_secret_spans(spark, small_folder, texts):
    for row in queries.secret_spans(spark, small_folder).collect():
        expected_spans = [
            ":".join(map(str, span)) for span in pattern_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == digest(",".join(expected_spans)) and set(
            expected_spans
        ) <= set(row.spans.split(","))
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)


def test_license_matches_via_cli(spark, small_folder, texts, tmp_path):
    main(["license-matches", small_folder, f"{tmp_path}/found"])
    for row in spark.read.parquet(f"{tmp_path}/found").collect():
        has_notice = any(
            keyword in texts[row.doc_id]
            for keyword in ("Licensed under", "License", "All rights reserved")
        )
        assert (
            (row.n_matches > 0)
            == bool(row.license_ids)
            == bool(row.spans)
            == has_notice
        )


def test_piece_round_trip(spark, small_folder, texts):
    tokenizer = sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    )
    expected = {
        (i, len(ids), digest(",".join(map(str, ids))), digest(tokenizer.decode(ids)))
        for i, ids in zip(texts, tokenizer.encode(list(texts.values())))
    }
    assert (
        set(map(tuple, queries.piece_round_trip(spark, small_folder).collect()))
        == expected
    )


def test_balanced_shards(spark, small_folder, texts):
    actual = collect_by_id(queries.balanced_shards(spark, small_folder))
    assert {i: row.text_crc32 for i, row in actual.items()} == {
        i: zlib.crc32(t.encode()) for i, t in texts.items()
    }
    assert {row.shard for row in actual.values()} == set(range(queries.N_SHARDS))


def test_toxicity_of_held_out_documents(spark, data_folder):
    actual = collect_by_id(queries.toxicity_scores(spark, data_folder))
    labels = read_column_by_id(data_folder, "labels", "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        for i, row in actual.items()
    )
    outcomes = [
        (actual[i].predicted, toxic)
        for i, toxic in labels.items()
        if actual[i].held_out
    ]
    assert outcomes.count((1, 1)) > outcomes.count((0, 1)) and outcomes.count(
        (1, 0)
    ) <= 0.02 * len(outcomes)
