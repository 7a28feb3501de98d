"""Toxicity scoring with exact k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Toxic content is often just a few words in a long text, so a full vocabulary would match examples by topic. The
vocabulary is therefore limited to words that are significantly more common in toxic examples, plus a single
out-of-vocabulary term. Neighbour votes use inverse distance weighting. A logistic calibration, fitted on out-of-fold
votes (examples held out from both the vocabulary and the index), converts a vote into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import (
    checkpoint,
    checkpoint_and_count,
    scratch_table,
    create_small_frame,
)
from clustermill.kernels.arrays import (
    column,
    to_list_array,
    matrix,
    offsets,
    lookup_sorted,
    flatten_list_column,
    union_sets,
)
from clustermill.llm.block_max import BlockMaxIndex
from clustermill.llm.frames import annotate, share
from clustermill.llm.logistic import calibrate, logistic
from clustermill.llm.shingles import ShingleSets, band_keys
from clustermill.llm.words import ALPHANUMERIC, HashLookup, Words, as_bytes

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000
N_NEIGHBOURS = 15
N_EVIDENCE = 3

_FOLDS = 8
_MIN_SUPPORT = 3
_MIN_ODDS_RATIO = 8
_FALSE_DISCOVERY_RATE = 0.05
_MIN_DISTANCE = 0.01
_FAMILY_BANDS = 12
_FAMILY_ROWS = 4
_FAMILY_SHINGLE = 5

_RESULT_SCHEMA = """score double, terms array<string>,
    evidence array<struct<doc_id: bigint, similarity: double, toxic_share: double>>"""


@dataclass(frozen=True)
class _BagOfWords:
    """A text's total word count, with the sorted hashes and counts of its candidate terms."""

    n_words: int
    hashes: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class _Example:
    doc_id: int
    toxic: bool
    fold: int
    bag: _BagOfWords


class _NeighbourIndex:
    """A k-NN index of examples. Identical vectors share one entry, which votes with its fraction of toxic labels."""

    def __init__(
        self, vocabulary: np.ndarray, idf: np.ndarray, examples: list[_Example], k: int
    ):
        self.vocabulary = vocabulary
        self.idf = np.append(idf, 1.0)
        self.k = k
        by_vector = {}
        for example in examples:
            terms, weights = self.vector(example.bag)
            by_vector.setdefault(
                (tuple(terms.tolist()), tuple(weights.tolist())), []
            ).append(example)
        vectors = sorted(by_vector)
        self.doc_ids = np.array(
            [by_vector[vector][0].doc_id for vector in vectors], np.int64
        )
        self.shares = np.array(
            [
                np.mean([example.toxic for example in by_vector[vector]])
                for vector in vectors
            ]
        )
        self.index = BlockMaxIndex(
            np.repeat(
                np.arange(len(vectors)),
                np.array([len(terms) for terms, _ in vectors], np.int64),
            ),
            np.array([term for terms, _ in vectors for term in terms], np.int64),
            np.array([weight for _, weights in vectors for weight in weights]),
        )
        self.without_terms = self.index.nearest(
            np.array([len(vocabulary)]), np.ones(1), k
        )

    def vector(self, bag: _BagOfWords) -> tuple[np.ndarray, np.ndarray]:
        """Return term indices and L2-normalised (1 + ln count) * idf weights. The out-of-vocabulary term is last."""
        terms, in_vocab = lookup_sorted(self.vocabulary, bag.hashes)
        terms = np.append(terms[in_vocab], len(self.vocabulary))
        counts = np.append(
            bag.counts[in_vocab], bag.n_words - bag.counts[in_vocab].sum()
        )
        terms = terms[counts > 0]
        counts = counts[counts > 0]
        weights = (1 + np.log(counts)) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def poll(self, bag: _BagOfWords) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the weighted fraction of toxic votes, the nearest index entries and their similarities."""
        if bag.n_words and not len(bag.hashes):
            entries, similarities = self.without_terms
        else:
            entries, similarities = self.index.nearest(*self.vector(bag), self.k)
        weights = (1 - similarities + _MIN_DISTANCE) ** -2
        return (
            (
                float(weights @ self.shares[entries] / weights.sum())
                if len(entries)
                else 0.0
            ),
            entries,
            similarities,
        )


class ToxicityModel:
    """A k-NN index of examples with a logistic calibration of their votes; see :func:`fit_toxicity`."""

    def __init__(self, neighbours: _NeighbourIndex, slope: float, intercept: float):
        self.neighbours = neighbours
        self.slope = slope
        self.intercept = intercept
        self.lookup = HashLookup(neighbours.vocabulary)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list, list]:
        """Return the score, matched vocabulary terms and nearest examples for each text."""
        words, index = _tokenize(texts), self.neighbours
        positions, terms = self.lookup.find(words.hashes())
        bounds = np.searchsorted(positions, words.bounds).tolist()
        votes, matched_terms, evidence = [], [], []
        for n_words, start, stop in zip(words.counts.tolist(), bounds, bounds[1:]):
            doc_terms, first_idx, counts = np.unique(
                terms[start:stop], return_index=True, return_counts=True
            )
            vote, entries, similarities = index.poll(
                _BagOfWords(n_words, index.vocabulary[doc_terms], counts)
            )
            top_entries = entries[:N_EVIDENCE]
            votes.append(vote)
            matched_terms.append(
                [words.spelling(word) for word in np.sort(positions[start + first_idx])]
            )
            evidence.append(
                list(
                    zip(
                        index.doc_ids[top_entries],
                        similarities,
                        index.shares[top_entries],
                    )
                )
            )
        return (
            logistic(self.slope * np.array(votes) + self.intercept),
            matched_terms,
            evidence,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_neighbours: int = N_NEIGHBOURS,
) -> ToxicityModel:
    """Fit a model on the documents in ``labels`` (doc_id, toxic); document frequencies use all of ``docs``.

    Model size is bounded by sampling ``max_examples`` labelled documents and keeping at most ``max_terms`` terms.
    Near-duplicate examples count once; otherwise the ordinary words of a heavily duplicated text would look toxic.
    Rows with a null id, label or text are ignored. A document with several labels is toxic if any of them is toxic.
    """
    sample = scratch_table(_sample_labelled_docs(docs, labels, max_examples))
    sample = sample.join(F.broadcast(_deduplicate_examples(sample)), "serial")
    candidates, term_counts, totals, n_tested = _count_candidate_terms(
        sample, max_terms
    )
    idf = _compute_idf(docs, candidates)
    examples = _collect_examples(sample, candidates)

    def build_index(held_out_fold: int | None = None) -> _NeighbourIndex:
        is_train = np.arange(_FOLDS) != held_out_fold
        selected = _find_significant_terms(
            term_counts[:, is_train].sum(axis=1), totals[is_train].sum(axis=0), n_tested
        )
        train_examples = [
            example for example in examples if example.fold != held_out_fold
        ]
        return _NeighbourIndex(
            candidates[selected], idf[selected], train_examples, n_neighbours
        )

    fold_models = [build_index(fold) for fold in range(_FOLDS)]
    votes = np.array(
        [fold_models[example.fold].poll(example.bag)[0] for example in examples]
    )
    return ToxicityModel(
        build_index(),
        *calibrate(votes, np.array([example.toxic for example in examples], bool)),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), the vocabulary ``terms`` found in the text, and the nearest examples as ``evidence``.

    Scores depend only on the text, so null ids and duplicate rows have no effect. A text that is null or has no
    words has no neighbours and is scored as a vote of 0. Ties between examples are broken by their vectors. A model
    without toxic examples scores every text 0.
    """
    broadcast_model = share(docs.sparkSession, model)
    return annotate(
        docs, ["text"], _RESULT_SCHEMA, lambda texts: broadcast_model.value.judge(texts)
    )


def _tokenize(texts: pa.Array) -> Words:
    lowered = [
        text if text.isascii() else text.decode(errors="replace").lower().encode()
        for text in as_bytes(texts)
    ]
    return Words.split(lowered, ALPHANUMERIC, typographic=True)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents as full bags of words, with MinHash LSH keys for near-duplicate detection."""

    def extract_features(texts: pa.Array) -> list:
        words = _tokenize(texts)
        bags = [
            np.unique(hashes, return_counts=True)
            for hashes in np.split(words.hashes(), words.bounds[1:-1])
        ]
        signatures = ShingleSets.of(words, _FAMILY_SHINGLE).min_hashes(
            _FAMILY_BANDS * _FAMILY_ROWS
        )
        keys = band_keys(signatures, _FAMILY_BANDS, _FAMILY_ROWS)
        lsh_keys = to_list_array(np.full(len(texts), _FAMILY_BANDS), keys.ravel())
        return [
            words.counts,
            [hashes.view(np.int64) for hashes, _ in bags],
            [counts for _, counts in bags],
            lsh_keys,
        ]

    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("bool_or(boolean(toxic)) AS toxic")
    )
    sampled_labels = checkpoint(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("draw")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    schema = "n_words bigint, hashes array<bigint>, counts array<bigint>, family_keys array<bigint>"
    bags = annotate(texts, ["text"], schema, extract_features, keep_inputs=False)
    return bags.filter("n_words > 0").withColumn(
        "serial", F.monotonically_increasing_id()
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per id, then one per label in each near-duplicate cluster. Return their (serial, fold)."""
    first = F.min(F.struct("draw", "serial", "toxic", "family_keys")).alias("first")
    rows = sample.groupBy("doc_id").agg(first).select("doc_id", "first.*").toArrow()
    rows = rows.sort_by(
        [("draw", "ascending"), ("toxic", "ascending"), ("doc_id", "ascending")]
    )
    _, keys = flatten_list_column(rows, "family_keys")
    _, first_idx, inverse = np.unique(keys, return_index=True, return_inverse=True)
    clusters = union_sets(
        np.arange(rows.num_rows),
        np.arange(len(keys)) // _FAMILY_BANDS,
        first_idx[inverse] // _FAMILY_BANDS,
    )
    _, unique_idx = np.unique(2 * clusters + column(rows, "toxic"), return_index=True)
    folds = column(rows, "draw")[clusters[unique_idx]] % _FOLDS
    fold_assignments = list(
        zip(column(rows, "serial")[unique_idx].tolist(), folds.tolist())
    )
    return create_small_frame(
        sample.sparkSession, fold_assignments, "serial bigint, fold bigint"
    )


def _count_candidate_terms(
    sample: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the words most associated with toxic examples and their document counts by word, fold and label.

    Also return the same counts summed over all words, and the number of words that met the minimum support.
    """
    cells = sample.selectExpr("2 * fold + int(toxic) AS cell", "hashes")
    totals = np.zeros(2 * _FOLDS)
    for cell, n_words in cells.groupBy("cell").agg(F.sum(F.size("hashes"))).collect():
        totals[cell] = n_words
    prior = totals[1::2].sum() / max(totals.sum(), 1)

    cell_counts = F.array(
        *(F.count_if(F.col("cell") == cell) for cell in range(2 * _FOLDS))
    ).alias("tallies")
    words = cells.select("cell", F.explode("hashes").alias("word")).groupBy("word")
    words = words.agg(
        cell_counts, F.expr("count(*) AS n"), F.expr("sum(cell % 2) AS n_toxic")
    )
    tested, n_tested = checkpoint_and_count(
        words.filter(F.col("n") >= _MIN_SUPPORT), save=scratch_table
    )
    n, n_toxic = F.col("n"), F.col("n_toxic")
    is_candidate = (n_toxic >= _MIN_SUPPORT) & (
        n_toxic * (1 - prior) >= (n - n_toxic) * prior * _MIN_ODDS_RATIO / 2
    )
    top = (
        tested.filter(is_candidate)
        .orderBy(F.desc((n_toxic - n * prior) / F.sqrt(n)), "word")
        .limit(max_terms)
        .toArrow()
    )
    hashes = column(top, "word").view(np.uint64)
    order = np.argsort(hashes)
    term_counts = matrix(top, "tallies").reshape(len(order), _FOLDS, 2)
    return hashes[order], term_counts[order], totals.reshape(_FOLDS, 2), n_tested


def _find_significant_terms(
    term_counts: np.ndarray, totals: np.ndarray, n_tested: int
) -> np.ndarray:
    """Return a mask of toxic terms from (clean, toxic) counts, using Benjamini-Hochberg on a binomial tail bound."""
    clean, toxic = term_counts.T
    if not totals.all():
        return np.zeros(len(term_counts), bool)
    expected = (
        np.maximum(term_counts.sum(axis=1, keepdims=True), 1) * totals / totals.sum()
    )
    p_values = np.exp(
        -(term_counts * np.log(np.maximum(term_counts, 1) / expected)).sum(axis=1)
    )
    p_values[
        (toxic < _MIN_SUPPORT)
        | (toxic * totals[0] < _MIN_ODDS_RATIO * clean * totals[1])
    ] = 1
    ranked = np.sort(p_values)
    significant = ranked[
        ranked * n_tested <= _FALSE_DISCOVERY_RATE * np.arange(1, len(ranked) + 1)
    ]
    return p_values <= significant.max(initial=-1)


def _compute_idf(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute the smoothed IDF over all documents: 1 + ln((1 + document count) / (1 + document frequency))."""
    lookup = share(docs.sparkSession, HashLookup(vocabulary))
    n_terms = len(vocabulary)

    def find_terms(texts: pa.Array) -> list[pa.Array]:
        words = _tokenize(texts)
        positions, terms = lookup.value.find(words.hashes())
        return [to_list_array(np.diff(np.searchsorted(positions, words.bounds)), terms)]

    doc_terms = annotate(
        docs.select("text"),
        ["text"],
        "terms array<bigint>",
        find_terms,
        keep_inputs=False,
    )
    occurrences = doc_terms.select(
        F.explode(F.array_append(F.array_distinct("terms"), n_terms)).alias("term")
    )
    counts = np.zeros(n_terms + 1)
    for term, count in occurrences.groupBy("term").count().collect():
        counts[term] = count
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _collect_examples(sample: DataFrame, vocabulary: np.ndarray) -> list[_Example]:
    """Collect the examples with their bags filtered to ``vocabulary``, ordered by text hash and label."""

    def filter_to_vocabulary(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (lengths, hashes), (_, counts) = flatten_list_column(
                batch, "hashes"
            ), flatten_list_column(batch, "counts")
            _, in_vocab = lookup_sorted(vocabulary, hashes.view(np.uint64))
            lengths = np.diff(offsets(in_vocab)[offsets(lengths)])
            bags = [
                to_list_array(lengths, hashes[in_vocab]),
                to_list_array(lengths, counts[in_vocab]),
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], *bags], batch.schema.names
            )

    df = sample.select("draw", "doc_id", "toxic", "fold", "n_words", "hashes", "counts")
    rows = (
        df.mapInArrow(filter_to_vocabulary, df.schema)
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )
    return [
        _Example(
            doc_id,
            toxic,
            fold,
            _BagOfWords(
                n_words, np.array(hashes, np.int64).view(np.uint64), np.array(counts)
            ),
        )
        for _, doc_id, toxic, fold, n_words, hashes, counts in zip(
            *rows.to_pydict().values()
        )
    ]
