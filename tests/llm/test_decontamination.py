from clustermill.execution import create_small_frame
from clustermill.llm.decontamination import find_contamination
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)

# Synthetic benchmark items.
QUESTION = "Which río of the old kingdom runs past nine mills before it meets the sea?"
BENCHMARK_ITEMS = [
    ("10", QUESTION, "The Silver Ouse"),
    ("9", QUESTION.upper().replace("Í", "í"), None),
    ("9", "?!", ""),
    (None, "a nameless item", None),
]
TEXTS = {
    1: "Ñandú 🙂: WHICH río, of the\nold -- kingdom runs past nine mills; and more.",
    2: "which río of the old kingdom runs past nine",
    3: "mills before it meets the sea",
    4: "the silver ouse, the silver ouse. But the silver ousel is a bird",
    5: "WHICH RÍO of the old kingdom runs past nine mills",
    6: f"{make_random_text(1, 200_000)} {QUESTION}",
    7: None,
    8: "",
    None: "A nameless item!",
}


def run_contamination_check(spark, rows, items=BENCHMARK_ITEMS, **options):
    benchmark = create_small_frame(
        spark, items, "item_id string, question string, answer string"
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows, 1), "n_hit", "item_ids", "field"
    )
    return find_contamination(docs, benchmark, ("question", "answer"), **options)


def test_matches_whole_words_per_document_with_spans_in_original_text(spark):
    results = collect_by_id(run_contamination_check(spark, TEXTS.items()))
    assert {
        i: (row.n_words, row.n_hit, row.item_ids) for i, row in results.items()
    } == {
        1: (14, 10, ["10", "9"]),
        2: (9, 0, []),
        3: (6, 0, []),
        4: (13, 6, ["10"]),
        5: (10, 0, []),
        6: (200_015, 15, ["10", "9"]),
        7: (0, 0, []),
        8: (0, 0, []),
        None: (3, 3, []),
    }
    assert {
        i: [row.text[start:end] for start, end in row.hit_spans]
        for i, row in results.items()
        if row.n_hit
    } == {
        1: ["WHICH río, of the\nold -- kingdom runs past nine mills"],
        4: ["the silver ouse, the silver ouse"],
        6: [QUESTION[:-1]],
        None: ["A nameless item"],
    }
    assert results[1].field == "mine"


def test_sharded_benchmark_matches_single_automaton(spark):
    rows = [*TEXTS.items(), (1, TEXTS[1])]
    sharded, unsharded = (
        run_contamination_check(spark, rows, automaton_bytes=size).collect()
        for size in (250, 10**6)
    )
    assert len(unsharded) == len(rows) and sorted(map(str, sharded)) == sorted(
        map(str, unsharded)
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert run_contamination_check(spark, []).collect() == []
    assert [
        (row.n_words, row.n_hit)
        for row in run_contamination_check(spark, [(1, "a b")], []).collect()
    ] == [(2, 0)]
