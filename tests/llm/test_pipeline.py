import os

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clustermill.execution import create_small_frame
from clustermill.llm.queries import PIECE_MODEL
from clustermill.llm.tables import SCHEMAS
from tests.llm.corpus import (
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import made_up_text

BENCHMARK_ITEM = make_random_text(-1, 30, 10**6)


def as_documents(spark, rows):
    return create_small_frame(
        spark,
        [(doc_id, text, None, "web", None) for doc_id, text in rows],
        SCHEMAS["documents"],
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus of 300 synthetic documents (every fifth is toxic), plus one for each later filter to drop."""
    path = tmp_path_factory.mktemp("corpus")
    injected_texts = [
        made_up_text(1).replace(" ", "\n"),
        replace_random_words(made_up_text(199), 1, 2),
        f"{make_random_text(-2, 50)} {BENCHMARK_ITEM}",
    ]
    texts = [*map(made_up_text, range(300)), *injected_texts]
    as_documents(spark, enumerate(texts)).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(250)]
    create_small_frame(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{path}/labels.parquet"
    )
    create_small_frame(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_encodes_only_clean_documents(spark, folder):
    actual = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in actual) == [i for i in range(300) if i % 5]
    assert all(row.n_tokens == len(row.ids) > 0 for row in actual)
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    assert all(row.ids == tokenizer.encode(made_up_text(row.doc_id)) for row in actual)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", [4]),
        ("exact_dedup", [1, 3]),
        ("near_dedup", [7]),
        ("decontamination", [8]),
        ("sentencepiece", []),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, name, dropped
):
    long_text = make_random_text(-3, 50_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "blarg snork fwib"),
        (None, "nameless"),
    ]
    rows += [(5, long_text), (6, f"{long_text} more"), (7, BENCHMARK_ITEM.upper())]
    run_stage = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(
        as_documents(spark, rows), "score", "kept", "n_hit", "ids", "other_0"
    )
    result_df = run_stage(spark, docs, folder)
    actual = result_df.collect()
    assert sorted(str(row.doc_id) for row in actual) == sorted(
        str(r[0]) for i, r in enumerate(rows) if i not in dropped
    )
    if dropped:
        assert result_df.dtypes == docs.dtypes and {
            (row.score, row.kept, row.n_hit) for row in actual
        } == {("mine",) * 3}
    assert run_stage(spark, as_documents(spark, []), folder).collect() == []
