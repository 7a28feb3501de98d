"""URL filtering with allow/block rules, falling back to logistic regression on character n-grams. No shuffle."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.kernels.arrays import column, splitmix64
from clustermill.llm.frames import annotate, share
from clustermill.llm.logistic import logistic
from clustermill.llm.words import as_bytes, hash_ngrams

MAX_EXAMPLES = 20_000
N_FEATURES = 1 << 18
GRAM_SIZES = (3, 4, 5)
PENALTIES = (1e-3, 1e-4, 1e-5, 1e-6)
BLOCK_THRESHOLD = 0.5

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SEPARATORS = re.compile(r"[\W_]+")
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}.")

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given lower-case host and the given path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed n-gram and a bias."""

    weights: np.ndarray
    bias: float

    def block_probability(self, hosts: pa.Array, paths: pa.Array) -> np.ndarray:
        """Predict the probability that each URL should be blocked."""
        rows, features, values = _extract_ngram_features(
            hosts, paths, len(self.weights)
        )
        return logistic(
            np.bincount(rows, self.weights[features] * values, len(hosts)) + self.bias
        )


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path`` after the first ``://``; both are empty without it."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalties: Sequence[float] = PENALTIES,
    n_steps: int = 150,
) -> UrlModel:
    """Fit a model on (url, blocked) rows, sampling at most ``max_examples`` URLs.

    The L2 penalty is selected from ``penalties`` on an 80/20 train/validation split. Rows with a null are ignored.
    Duplicate URLs count once and are blocked if any of their rows is. With no rows, the model allows every URL.
    """
    urls = (
        labelled.dropna(subset=["url", "blocked"])
        .groupBy("url")
        .agg(F.expr("bool_or(boolean(blocked)) AS blocked"))
    )
    sample = (
        urls.orderBy(F.xxhash64("url"), "url")
        .limit(max_examples)
        .withColumns(split_url(F.col("url")))
        .toArrow()
    )
    if not sample.num_rows:
        return UrlModel(np.zeros(N_FEATURES), -np.inf)
    validation = sample[: len(sample) // 5]
    train = sample[len(sample) // 5 :]

    def squared_error(penalty: float) -> float:
        predicted = _descend(train, penalty, n_steps).block_probability(
            validation["host"], validation["path"]
        )
        return np.square(predicted - column(validation, "blocked")).sum()

    return _descend(
        sample,
        min(penalties, key=squared_error) if len(validation) else max(penalties),
        n_steps,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    block_threshold: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Add ``host``, ``path``, the model's ``score``, the matching ``rule`` or null, and the ``verdict`` for ``url``.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, a URL is blocked
    when its score is at least ``block_threshold``. A URL that is null or lacks ``://`` has an empty host and path and
    is scored from the bias alone. Rows are classified independently, so null ids and duplicate rows have no effect.
    """
    broadcast_model = share(pages.sparkSession, model)
    scored = annotate(
        pages.withColumns(split_url(F.col("url"))),
        ["url", "host", "path"],
        "score double",
        lambda _, hosts, paths: [broadcast_model.value.block_probability(hosts, paths)],
        _SLICE_BYTES,
    )
    ranked = sorted(rules, key=lambda rule: -len(rule.name))
    matches = [rule.fits(F.col("host"), F.col("path")) for rule in ranked]
    model_verdict = F.when(F.col("score") >= block_threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(match, rule.name) for match, rule in zip(matches, ranked)),
                F.expr("string(NULL)"),
            ),
            "verdict": F.coalesce(
                *(F.when(match, rule.verdict) for match, rule in zip(matches, ranked)),
                model_verdict,
            ),
        }
    )


def _descend(examples: pa.Table, penalty: float, n_steps: int) -> UrlModel:
    """Minimise the L2-regularised log loss on (host, path, blocked) rows by accelerated gradient descent."""
    rows, features, values = _extract_ngram_features(
        examples["host"], examples["path"], N_FEATURES
    )
    (active, features), labels = np.unique(features, return_inverse=True), column(
        examples, "blocked"
    )
    penalties = np.append(np.full(len(active), penalty), 0)

    def average_by_feature(per_row: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(features, per_row[rows] * values, len(active)), per_row.sum()
        ) / len(labels)

    def gradient(params: np.ndarray) -> np.ndarray:
        margins = np.bincount(rows, params[features] * values, len(labels)) + params[-1]
        return average_by_feature(logistic(margins) - labels) + penalties * params

    # Scale each weight's step by its own curvature bound. With a global bound, rare n-grams would barely be updated.
    curvatures = (
        average_by_feature(np.bincount(rows, values, len(labels)) + 1) / 4 + penalties
    )
    params = prev_params = np.zeros(len(active) + 1)
    for step in range(n_steps):
        lookahead = params + step / (step + 3) * (params - prev_params)
        params, prev_params = lookahead - gradient(lookahead) / curvatures, params
    weights = np.zeros(N_FEATURES)
    weights[active] = params[:-1]
    return UrlModel(weights, float(params[-1]))


def _extract_ngram_features(
    hosts: pa.Array, paths: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (row, feature, value) of every n-gram. Hosts and paths use different hash seeds.

    String boundaries and separators are normalised to one space, so features from ``ads.x`` generalise to ``x-ads``.
    Numbers in a path are normalised to ``0``: they identify individual pages and would cause overfitting.
    """
    entries = []
    for seed, part in enumerate(
        (hosts, pc.replace_substring_regex(paths, "[0-9]+", "0"))
    ):
        normalised = [
            _SEPARATORS.sub(" ", f" {text.decode(errors='replace').lower()} ")
            for text in as_bytes(part)
        ]
        lengths = np.fromiter(map(len, normalised), np.int64, len(normalised))
        characters = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
        row_idx = np.repeat(np.arange(len(normalised)), lengths)
        n_grams = sum(np.maximum(lengths - size + 1, 0) for size in GRAM_SIZES)
        for size in GRAM_SIZES:
            valid_starts = np.flatnonzero(row_idx[: 1 - size] == row_idx[size - 1 :])
            features = splitmix64(
                hash_ngrams(characters, size)[valid_starts], seed
            ) % np.uint64(n_features)
            entries.append(
                (
                    row_idx[valid_starts],
                    features.astype(np.int64),
                    n_grams[row_idx[valid_starts]] ** -0.5,
                )
            )
    return tuple(np.concatenate(parts) for parts in zip(*entries))
