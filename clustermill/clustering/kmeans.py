"""k-means on dense or sparse points. One pass over the data updates every initialisation for every cluster count."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.clustering.centre_table import CentreTable
from clustermill.execution import scratch_table, union_all
from clustermill.functions.numbers import squared_norm
from clustermill.kernels.arrays import (
    column,
    matrix,
    offsets,
    flatten_list_column,
    to_arrow_table,
    nonzero_indices,
    hash_to_uniform,
)
from clustermill.kernels.distances import robust_centre, find_k_nearest
from clustermill.kernels.sparse import Block, as_dense, read_block, squared_norms
from clustermill.operators.points import (
    MODEL_VALUES,
    PointSet,
    SparseUpdate,
    map_batches,
    require_model_size,
    schema_of,
)
from clustermill.operators.tiles import apply_to_groups
from clustermill.sources.matrix import rows_to_cells

N_STARTS = 10
BATCH_SIZE = 1024
# Each initialisation is trained on a sample of this many batches before being refined on the full dataset.
INIT_BATCHES = 3
INIT_ITERATIONS = 25
MAX_PASSES = 100
# Refinement stops once a pass reassigns at most this fraction of the points.
CONVERGENCE_FRACTION = 0.01


@dataclass(frozen=True)
class Centres:
    """A k-means model. Row i of ``vectors`` is the centre of label i, over the sparse ``columns`` if given."""

    vectors: np.ndarray
    columns: np.ndarray | None = None

    SCHEMA = "label int, centre array<double>, col_ids array<bigint>"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per centre, for saving the model."""
        return spark.createDataFrame(self.to_table())

    def to_table(self, first_label: int = 0) -> pa.Table:
        """Return the rows of :meth:`to_frame` as an Arrow table."""
        n_centres = len(self.vectors)
        col_ids = (
            pa.nulls(n_centres, pa.list_(pa.int64()))
            if self.columns is None
            else np.tile(self.columns, (n_centres, 1))
        )
        return to_arrow_table(
            label=first_label + np.arange(n_centres, dtype=np.int32),
            centre=self.vectors,
            col_ids=col_ids,
        )

    @classmethod
    def from_table(cls, rows: pa.Table) -> "Centres":
        """Load a model from saved (label, centre) rows. Sparse models also have ``col_ids``."""
        rows = rows.sort_by("label")
        is_sparse = "col_ids" in rows.column_names and rows["col_ids"].null_count < len(
            rows
        )
        return cls(
            matrix(rows, "centre"),
            flatten_list_column(rows[:1], "col_ids")[1] if is_sparse else None,
        )

    def nearest(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centre and the squared distance to it. Ties go to the lowest label."""
        block = read_block(batch, self.columns)
        if self.columns is None:
            return find_k_nearest(block, self.vectors)[1:]
        lengths, values = flatten_list_column(batch, "vals")
        norms = np.bincount(
            np.repeat(np.arange(len(lengths)), lengths), np.square(values), len(lengths)
        )
        scores = squared_norms(self.vectors) - 2 * block.row_by_row(self.vectors.T)
        return scores.argmin(axis=1), np.maximum(norms + scores.min(axis=1), 0)


def assign(points: DataFrame, models: Mapping[int, Centres | CentreTable]) -> DataFrame:
    """Assign points to clusters, replacing each vector with one row (n_clusters, label, distance) per model.

    Only :class:`CentreTable` models require a shuffle.
    """
    if any(isinstance(model, CentreTable) for model in models.values()):
        return union_all(model.assign(points) for model in models.values())
    return _assign(points, lambda batch: [(batch, models)])


def assign_by_representation(
    points: DataFrame, models: Mapping[str, Mapping[int, Centres]]
) -> DataFrame:
    """Like :func:`assign`, but process all representations in one pass, selecting models by the ``rep`` column."""
    return _assign(
        points,
        lambda batch: [
            (batch.filter(pc.equal(batch["rep"], rep)), models[rep]) for rep in models
        ],
    )


def _assign(
    points: DataFrame, pair_with_models: Callable[[pa.RecordBatch], list[tuple]]
) -> DataFrame:
    passthrough_df = points.drop("x", "col_ids", "vals")
    passthrough_cols = passthrough_df.columns

    def assign_batch(batch: pa.RecordBatch):
        for rows, models in pair_with_models(batch):
            for n_clusters, model in models.items():
                labels, sq_dists = model.nearest(rows)
                yield to_arrow_table(
                    **{name: rows.column(name) for name in passthrough_cols},
                    n_clusters=np.full(len(labels), n_clusters, np.int32),
                    label=labels.astype(np.int32),
                    distance=np.sqrt(sq_dists),
                )

    return map_batches(
        points,
        assign_batch,
        f"{schema_of(passthrough_df)}, n_clusters int, label int, distance double",
    )


@dataclass(frozen=True)
class ClusterStats:
    """Per-cluster aggregates for one model and pass: point counts, vector sums and sums of squared distances."""

    counts: np.ndarray
    sums: np.ndarray
    costs: np.ndarray

    def means(self, fallback: np.ndarray) -> np.ndarray:
        """Return the mean of each cluster, using ``fallback`` for empty clusters."""
        return _cluster_means(self.counts, self.sums, fallback)


def compute_cluster_stats(
    points: PointSet, models: Sequence[Centres]
) -> list[ClusterStats]:
    """Compute exact cluster statistics for each model in a single pass over all points."""

    def aggregate_batch(batch: pa.RecordBatch):
        for model in models:
            labels, sq_dists = model.nearest(batch)
            membership = (labels[:, None] == np.arange(len(model.vectors))).astype(
                float
            )
            yield from (
                membership.sum(axis=0),
                (read_block(batch, model.columns).T @ membership).T,
                sq_dists @ membership,
            )

    shapes = [
        shape
        for m in models
        for shape in (m.vectors.shape[:1], m.vectors.shape, m.vectors.shape[:1])
    ]
    totals = points.sum(aggregate_batch, *shapes)
    return [ClusterStats(*totals[i : i + 3]) for i in range(0, len(totals), 3)]


def refit(
    points: PointSet, models: Sequence[Centres], iterations: int
) -> list[tuple[Centres, ClusterStats]]:
    """Run Lloyd's algorithm from the given centres and return each final model with its cluster statistics."""
    with points.cached():
        stats = compute_cluster_stats(points, models)
        for _ in range(iterations):
            updated = [
                Centres(s.means(model.vectors), model.columns)
                for model, s in zip(models, stats)
            ]
            if all(
                np.array_equal(new.vectors, old.vectors)
                for new, old in zip(updated, models)
            ):
                break
            models, stats = updated, compute_cluster_stats(points, updated)
    return list(zip(models, stats))


def fit_kmeans(
    points: PointSet,
    cluster_counts: Sequence[int],
    seed: int = 42,
    *,
    n_starts: int = N_STARTS,
    batch_size: int = BATCH_SIZE,
    max_passes: int = MAX_PASSES,
    max_values: int = MODEL_VALUES,
) -> dict[int, Centres | CentreTable]:
    """Fit k-means and return the best of ``n_starts`` initialisations for each cluster count.

    Each initialisation runs in its own task, where it is seeded by k-means++ and trained on a few batches of
    sampled points. Full passes over the data then refine and compare the candidates until the best one converges.
    With ``max_passes=1``, the only full pass is the one that selects the best candidate.

    Sparse centres with more than ``max_values`` values are stored in a distributed table and joined to the points.
    """
    cluster_counts = sorted(set(cluster_counts))
    if points.count == 0:
        return {
            k: Centres(np.zeros((k, points.width)), points.columns)
            for k in cluster_counts
        }
    seeds = [seed * n_starts + start for start in range(n_starts)]
    sample_size = max(INIT_BATCHES * batch_size, 8 * cluster_counts[-1])
    values_per_start = sum(cluster_counts) * (points.width + 3)
    if points.sparse and max(values_per_start, 8 * points.width) > max_values:
        initial_centres = _train_wide_starts(points, seeds, cluster_counts, sample_size)
        return {
            k: centres
            for k, (_, centres) in _refine_centres(
                points, initial_centres, cluster_counts, max_passes
            ).items()
        }
    require_model_size(values_per_start)

    best = {k: (np.inf, None) for k in cluster_counts}
    columns = points.columns
    with points.cached():
        mean, variance = _mean_and_variance(points)
        for seed_batch in batched(seeds, MODEL_VALUES // values_per_start):
            sampler = _CoresetSampler(seed_batch, sample_size / points.count, variance)

            def sample_batch(batch: pa.RecordBatch, sampler=sampler):
                return sampler(
                    batch,
                    _squared_distances(read_block(batch, columns), mean[None])[:, 0],
                )

            centres_df = _train_starts(
                points.map(sample_batch, _coreset_schema(points)),
                seed_batch,
                cluster_counts,
            )
            for k, result in _refine_centres(
                points,
                _to_centre_stack(centres_df, columns),
                cluster_counts,
                max_passes,
            ).items():
                best[k] = min(best[k], result, key=lambda candidate: candidate[0])
    return {k: Centres(vectors, columns) for k, (_, vectors) in best.items()}


def _mean_and_variance(points: PointSet) -> tuple[np.ndarray, float]:
    """Return the mean of the points and their total variance (mean squared distance to the mean)."""
    columns = points.columns

    def aggregate_batch(batch: pa.RecordBatch):
        block = read_block(batch, columns)
        return block.T @ np.ones((len(block), 1)), squared_norms(block).sum()

    mean, mean_square = (
        total / points.count
        for total in points.sum(aggregate_batch, (points.width,), ())
    )
    return mean, _total_variance(float(mean_square), mean @ mean)


def _total_variance(mean_square: float, squared_mean: float) -> float:
    return max(
        float(mean_square - squared_mean), 1e-12 * mean_square, np.finfo(float).tiny
    )


@dataclass(frozen=True)
class _CoresetSampler:
    """Samples a fraction of the points, approximately ``share``, for each seed.

    Points far from the mean get a higher sampling probability and a lower weight (a lightweight coreset; Bachem,
    Lucic and Krause, 2018), so small distant clusters are not missed. ``spread`` is the total variance.
    """

    seeds: Sequence[int]
    share: float
    spread: float

    def __call__(
        self, batch: pa.RecordBatch, sq_dists_to_mean: np.ndarray
    ) -> list[pa.Table]:
        ids = column(batch, "row_id")
        probs = np.minimum(self.share * (1 + sq_dists_to_mean / self.spread) / 2, 1)
        starts, rows = nonzero_indices(
            np.stack([hash_to_uniform(ids, seed) < probs for seed in self.seeds])
        )
        return [
            pa.table(batch.take(rows))
            .append_column("start", [starts])
            .append_column("weight", [1 / probs[rows]])
        ]


def _coreset_schema(points: PointSet) -> str:
    return f"{schema_of(points.frame.select('row_id', *points.vector))}, start bigint, weight double"


def _train_wide_starts(
    points: PointSet, seeds: list[int], cluster_counts: list[int], sample_size: int
) -> CentreTable:
    column_means = (
        rows_to_cells(points.frame)
        .groupBy("col_id")
        .agg((F.sum("value") / points.count).alias("value"))
    )
    mean = CentreTable.of(column_means.withColumn("label", F.lit(0)), 1)
    mean_square = points.frame.agg(F.avg(squared_norm("vals"))).first()[0]
    sampler = _CoresetSampler(
        seeds, sample_size / points.count, _total_variance(mean_square, mean.norms[0])
    )

    def sample_batch(batch: pa.RecordBatch, scores: np.ndarray):
        return sampler(
            batch.drop_columns("norm"),
            np.maximum(column(batch, "norm") + scores[:, 0], 0),
        )

    coresets = mean.score(
        points.frame.select("row_id", *points.vector),
        sample_batch,
        _coreset_schema(points),
    )
    return CentreTable.from_frame(
        _train_starts(coresets, seeds, cluster_counts), len(seeds) * sum(cluster_counts)
    )


def _train_starts(
    coresets: DataFrame, seeds: Sequence[int], cluster_counts: list[int]
) -> DataFrame:
    """Train initial centres on each coreset, with labels ordered by ``start`` and then by cluster count.

    A sparse centre covers only the columns present in its coreset.
    """

    def train(rows: pa.Table) -> pa.Table:
        rows, start = rows.sort_by("row_id"), rows["start"][0].as_py()
        columns = (
            np.unique(flatten_list_column(rows, "col_ids")[1])
            if "col_ids" in rows.column_names
            else None
        )
        block = read_block(rows, columns)
        weights = column(rows, "weight")
        centres = np.vstack(
            [
                _init_kmeans_plus_plus(
                    block, weights, k, np.random.default_rng([seeds[start], k])
                )
                for k in cluster_counts
            ]
        )
        prev_labels = None
        for _ in range(INIT_ITERATIONS):
            labels = _nearest_centres(_distance_scores(block, centres), cluster_counts)
            if np.array_equal(labels, prev_labels):
                break
            centres = _cluster_means(
                *_cluster_counts_and_sums(block, labels, len(centres), weights), centres
            )
            prev_labels = labels
        return Centres(centres, columns).to_table(first_label=start * len(centres))

    n_tasks = min(len(seeds), coresets.sparkSession.sparkContext.defaultParallelism)
    return apply_to_groups(
        coresets, ["start"], F.col("start"), n_tasks, train, Centres.SCHEMA
    )


def _to_centre_stack(centres_df: DataFrame, columns: np.ndarray | None) -> np.ndarray:
    rows = centres_df.toArrow().sort_by("label")
    if columns is None:
        return matrix(rows, "centre")
    return read_block(rows.rename_columns({"centre": "vals"}), columns).dense()


def _init_kmeans_plus_plus(
    block: Block, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centres with greedy k-means++: sample candidates by squared distance and keep the lowest-cost one."""
    centres = []
    min_sq_dists = np.full((len(block), 1), np.inf)
    sampling_weights = weights
    for _ in range(k):
        candidates = as_dense(
            block[
                rng.choice(
                    len(block),
                    2 + int(np.log(k)) if centres else 1,
                    p=sampling_weights / sampling_weights.sum(),
                )
            ]
        )
        candidate_sq_dists = np.minimum(
            _squared_distances(block, candidates), min_sq_dists
        )
        best_idx = (weights @ candidate_sq_dists).argmin()
        centres.append(candidates[best_idx])
        min_sq_dists = candidate_sq_dists[:, [best_idx]]
        sampling_weights = (
            weights * min_sq_dists[:, 0] if min_sq_dists.any() else weights
        )
    return np.array(centres)


def _refine_centres[Stack: (np.ndarray, CentreTable)](
    points: PointSet, centres: Stack, cluster_counts: list[int], max_passes: int
) -> dict[int, tuple[float, Stack]]:
    """Refine the centres and return the best model's cost and centres for each cluster count.

    A cluster count is excluded from later passes once its best model has converged.
    """
    step_fn = (
        _lloyd_step_distributed if isinstance(centres, CentreTable) else _lloyd_step
    )
    model_sizes = np.array(cluster_counts * (len(centres) // sum(cluster_counts)))
    prev_centres = None
    results = {}
    for remaining_passes in reversed(range(max_passes)):
        prev_centres, (centres, costs, n_reassigned) = centres, step_fn(
            points, centres, prev_centres, model_sizes
        )
        bounds = offsets(model_sizes)
        for k in set(model_sizes.tolist()):
            best_idx = _argmin_with_tolerance(np.where(model_sizes == k, costs, np.inf))
            if (
                n_reassigned[best_idx] <= CONVERGENCE_FRACTION * points.count
                or not remaining_passes
            ):
                results[k] = (
                    float(costs[best_idx]),
                    centres[bounds[best_idx] : bounds[best_idx + 1]],
                )
        is_active = ~np.isin(model_sizes, list(results))
        if not is_active.any():
            break
        active_rows = np.repeat(is_active, model_sizes)
        prev_centres = prev_centres[active_rows]
        centres = centres[active_rows]
        model_sizes = model_sizes[is_active]
    return results


def _lloyd_step(
    points: PointSet,
    centres: np.ndarray,
    prev_centres: np.ndarray | None,
    model_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one Lloyd iteration. Return the new centres and each model's cost and number of reassigned points."""
    columns = points.columns
    all_centres = (
        centres if prev_centres is None else np.vstack((centres, prev_centres))
    )
    n_centres = len(centres)
    norms = squared_norms(all_centres)

    def aggregate_batch(batch: pa.RecordBatch):
        if columns is None:
            block, used_cols = matrix(batch), slice(None)
            scores = _distance_scores(block, all_centres)
        else:
            block, used_cols = read_block(batch, columns).narrowed()
            scores = norms - 2 * (block @ all_centres[:, used_cols].T)
        labels, costs, is_reassigned = _assign_and_flag_changes(scores, model_sizes)
        counts, sums = _cluster_counts_and_sums(
            block, labels, n_centres, np.ones(len(block))
        )
        return (
            counts,
            SparseUpdate((slice(None), used_cols), sums),
            costs.sum(axis=0),
            is_reassigned.sum(axis=0),
        )

    counts, sums, costs, n_reassigned = points.sum(
        aggregate_batch,
        (n_centres,),
        centres.shape,
        model_sizes.shape,
        model_sizes.shape,
    )
    return _cluster_means(counts, sums, centres), costs, n_reassigned


def _lloyd_step_distributed(
    points: PointSet,
    centres: CentreTable,
    prev_centres: CentreTable | None,
    model_sizes: np.ndarray,
) -> tuple[CentreTable, np.ndarray, np.ndarray]:
    """Like :func:`_lloyd_step`, for distributed centres. Only three values per centre are collected to the driver."""

    def assign_batch(batch: pa.RecordBatch, scores: np.ndarray):
        labels, costs, is_reassigned = _assign_and_flag_changes(scores, model_sizes)
        vectors = {name: batch[name] for name in ("col_ids", "vals")}
        yield to_arrow_table(
            **vectors, labels=labels.astype(np.int32), costs=costs, moved=is_reassigned
        )

    all_centres = centres if prev_centres is None else centres.beside(prev_centres)
    vectors = points.frame.select("row_id", *points.vector)
    schema = f"{schema_of(vectors.drop('row_id'))}, labels array<int>, costs array<double>, moved array<boolean>"
    assignments = scratch_table(all_centres.score(vectors, assign_batch, schema))
    by_label = assignments.selectExpr(
        "inline(arrays_zip(labels, costs, moved))"
    ).groupBy("labels")
    totals = by_label.agg(
        *map(F.expr, ("count(*)", "sum(costs)", "count_if(moved)"))
    ).toArrow()
    counts, costs, n_reassigned = (
        np.bincount(totals["labels"], values, len(centres))
        for values in totals.columns[1:]
    )
    model_offsets = offsets(model_sizes)[:-1]
    return (
        centres.moved_to_means(assignments, counts),
        np.add.reduceat(costs, model_offsets),
        np.add.reduceat(n_reassigned, model_offsets),
    )


def _argmin_with_tolerance(costs: np.ndarray) -> int:
    """Return the index of the first near-minimal cost, so rounding error cannot decide between equivalent models."""
    return int((costs <= costs.min() + 1e-10 * abs(costs.min())).argmax())


def _distance_scores(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each centre, up to a per-point additive constant."""
    origin = (
        robust_centre(block)
        if isinstance(block, np.ndarray)
        else np.zeros(block.shape[1])
    )
    shifted = centres - origin
    scores = block @ (-2 * shifted.T)
    scores += squared_norms(shifted) + 2 * shifted @ origin
    return scores


def _nearest_centres(scores: np.ndarray, model_sizes: Sequence[int]) -> np.ndarray:
    """Return each point's nearest centre per model, as an index into the concatenated centres of all models."""
    return np.column_stack(
        [
            start + scores[:, start:end].argmin(axis=1)
            for start, end in pairwise(offsets(model_sizes))
        ]
    )


def _assign_and_flag_changes(
    scores: np.ndarray, model_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centre per model, its score, and whether the assignment changed.

    ``scores`` has columns for the current centres, followed by columns for the previous centres, if any.
    """
    labels = _nearest_centres(scores, model_sizes)
    prev_scores = scores[:, model_sizes.sum() :]
    is_reassigned = labels != (
        _nearest_centres(prev_scores, model_sizes) if prev_scores.size else -1
    )
    return labels, np.take_along_axis(scores, labels, axis=1), is_reassigned


def _cluster_counts_and_sums(
    block: Block, labels: np.ndarray, n_centres: int, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    membership = np.zeros((len(block), n_centres))
    np.put_along_axis(membership, labels, weights[:, None], axis=1)
    return membership.sum(axis=0), (block.T @ membership).T


def _cluster_means(
    counts: np.ndarray, sums: np.ndarray, fallback: np.ndarray
) -> np.ndarray:
    return np.divide(
        sums, counts[:, None], out=fallback.copy(), where=counts[:, None] > 0
    )


def _squared_distances(block: Block, centres: np.ndarray) -> np.ndarray:
    if isinstance(block, np.ndarray):
        return np.column_stack([squared_norms(block - centre) for centre in centres])
    return np.maximum(
        squared_norms(block)[:, None]
        + squared_norms(centres)
        - 2 * (block @ centres.T),
        0,
    )
