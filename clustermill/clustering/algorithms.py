"""Algorithm registry: supported parameters and inputs, and the functions that fit a family of runs together."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.clustering.birch import fit_birch
from clustermill.clustering.dbscan import METRICS, DbscanParams, dbscan
from clustermill.clustering.kmeans import assign, fit_kmeans
from clustermill.clustering.mixture import fit_mixtures, memberships
from clustermill.clustering.ward import cut_tree, build_ward_tree
from clustermill.errors import InvalidRunError
from clustermill.execution import checkpoint, create_small_frame, union_all
from clustermill.functions.names import PARAMETER_ORDER, SPARSE_REPRESENTATION
from clustermill.operators.points import PointSet

DEFAULT_PARAMS = {
    "n_clusters": 2,
    "random_state": 42,
    "eps": 1.5,
    "min_samples": 10,
    "metric": "euclidean",
}
# Minimum allowed value of each integer parameter.
PARAM_MINIMUMS = {"n_clusters": 1, "random_state": 0, "min_samples": 1}


@dataclass(frozen=True)
class Run:
    """A run configuration: algorithm, representation and parameters. Create instances with :meth:`of`."""

    algorithm: str
    representation: str
    params: Mapping[str, Any]

    @classmethod
    def of(cls, algorithm: str, representation: str, **params: Any) -> "Run":
        """Create a validated run with defaults applied. The run name includes the metric only if set explicitly."""
        if algorithm not in ALGORITHMS:
            raise InvalidRunError(
                f"Unknown algorithm '{algorithm}'; choose from {', '.join(ALGORITHMS)}."
            )
        supported_params = ALGORITHMS[algorithm].parameters
        for name, value in params.items():
            if name not in supported_params or not _is_valid_param(name, value):
                raise InvalidRunError(f"'{algorithm}' cannot take {name}={value!r}.")
        params = {
            name: DEFAULT_PARAMS[name] for name in supported_params if name != "metric"
        } | params
        typed_params = {
            name: type(DEFAULT_PARAMS[name])(params[name])
            for name in PARAMETER_ORDER
            if name in params
        }
        run = cls(algorithm, representation, typed_params)
        run.require_input(sparse=run.input_type == "sparse")
        return run

    def require_input(self, *, sparse: bool) -> None:
        """Raise ``InvalidRunError`` if the input is sparse and the algorithm requires dense points."""
        if sparse and not ALGORITHMS[self.algorithm].takes_sparse:
            raise InvalidRunError(
                f"'{self.algorithm}' needs dense points, but '{self.representation}' is sparse."
            )

    def __getitem__(self, name: str) -> Any:
        return self.params.get(name, DEFAULT_PARAMS[name])

    @property
    def input_type(self) -> str:
        return "sparse" if self.representation == SPARSE_REPRESENTATION else "dense"

    @property
    def suffix(self) -> str:
        """The parameters formatted as a name suffix."""
        return "_".join(
            f"{name}-{np.format_float_positional(value, trim='0') if isinstance(value, float) else value}"
            for name, value in self.params.items()
        )

    @property
    def name(self) -> str:
        """The ``run_id`` under which the run's outputs are stored."""
        return f"{self.algorithm}_{self.representation}_{self.suffix}"

    @property
    def family(self) -> tuple:
        """The grouping key for runs that can share a single fit."""
        return self.algorithm, self.representation, self["random_state"], self["metric"]


def _is_valid_param(name: str, value: Any) -> bool:
    if name == "metric":
        return value in METRICS
    if name == "eps":
        return type(value) in (int, float) and 0 < value < math.inf
    return type(value) is int and PARAM_MINIMUMS[name] <= value < 2**31


class FitResult(NamedTuple):
    """Materialised ``labels`` (run, row_id, label), plus ``models`` (run, ...); ``run`` is an index into the family."""

    labels: DataFrame
    models: DataFrame


class Algorithm(NamedTuple):
    """An algorithm's supported parameters, whether it accepts sparse input, and its function for fitting a family."""

    parameters: tuple[str, ...]
    takes_sparse: bool
    fit: Callable[[PointSet, Sequence[Run]], FitResult]


def fit_family(points: PointSet, runs: Sequence[Run]) -> FitResult:
    """Fit runs from the same family on the points of their shared representation."""
    if len({run.family for run in runs}) != 1:
        raise InvalidRunError("Only runs of one family can share a fit.")
    runs[0].require_input(sparse=points.sparse)
    return ALGORITHMS[runs[0].algorithm].fit(points, runs)


def _get_cluster_counts(runs: Sequence[Run]) -> list[int]:
    return [run["n_clusters"] for run in runs]


def _build_fit_result(
    runs: Sequence[Run], labels: DataFrame, models: DataFrame
) -> FitResult:
    run_lookup = F.broadcast(
        create_small_frame(
            labels.sparkSession,
            list(enumerate(_get_cluster_counts(runs))),
            "run int, n_clusters int",
        )
    )
    labels = labels.join(run_lookup, "n_clusters").select("run", "row_id", "label")
    return FitResult(checkpoint(labels), models.join(run_lookup, "n_clusters"))


def _union_models(points: PointSet, models: Mapping[int, Any]) -> DataFrame:
    return union_all(
        model.to_frame(points.spark).withColumn("n_clusters", F.lit(k))
        for k, model in models.items()
    )


def _fit_kmeans(points: PointSet, runs: Sequence[Run]) -> FitResult:
    models = fit_kmeans(points, _get_cluster_counts(runs), runs[0]["random_state"])
    return _build_fit_result(
        runs, assign(points.frame, models), _union_models(points, models)
    )


def _fit_mixture(points: PointSet, runs: Sequence[Run]) -> FitResult:
    models = fit_mixtures(points, _get_cluster_counts(runs), runs[0]["random_state"])
    return _build_fit_result(
        runs, memberships(points.frame, models), _union_models(points, models)
    )


def _fit_ward(points: PointSet, runs: Sequence[Run]) -> FitResult:
    tree = build_ward_tree(points)
    labels = cut_tree(tree, points.frame, points.count, _get_cluster_counts(runs))
    return _build_fit_result(
        runs,
        labels,
        tree.withColumn("n_clusters", F.explode(F.lit(_get_cluster_counts(runs)))),
    )


def _fit_birch(points: PointSet, runs: Sequence[Run]) -> FitResult:
    model, _ = fit_birch(points, _get_cluster_counts(runs))
    return _build_fit_result(runs, model.predict(points), model.to_frame())


def _fit_dbscan(points: PointSet, runs: Sequence[Run]) -> FitResult:
    """Fit DBSCAN runs. Each run's model consists of its labels and core point flags."""
    labels = checkpoint(
        dbscan(
            points,
            [DbscanParams(run["eps"], run["min_samples"]) for run in runs],
            runs[0]["metric"],
        )
    )
    return FitResult(
        labels.select("run", "row_id", "label"),
        labels.select("run", "row_id", "label", "is_core"),
    )


ALGORITHMS = {
    "minibatch_kmeans": Algorithm(("n_clusters", "random_state"), True, _fit_kmeans),
    "agglomerative": Algorithm(("n_clusters",), False, _fit_ward),
    "gmm": Algorithm(("n_clusters", "random_state"), False, _fit_mixture),
    "birch": Algorithm(("n_clusters",), False, _fit_birch),
    "dbscan": Algorithm(("eps", "min_samples", "metric"), True, _fit_dbscan),
}
COUNTED_ALGORITHMS = tuple(
    name
    for name, algorithm in ALGORITHMS.items()
    if "n_clusters" in algorithm.parameters
)
