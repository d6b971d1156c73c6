"""A quality classifier: Gaussian kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a fixed number of columns, so any
number of labelled rows aggregates into one small system of normal equations.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    zeroifnull,
)

from waymesh.llm.text_statistics import STATISTICS, compute_text_statistics
from waymesh.llm.texts import map_texts
from waymesh.operators.skew import salted_join
from waymesh.sources.scratch import stage, stage_with_count, stage_measured

# Above this limit, skip the broadcast semi-join and compute statistics for all texts to avoid shuffling any text.
_MAX_BROADCAST_IDS = 2_000_000
# Prevents a statistic with near-zero variance among the labelled rows from dominating distances.
_MIN_STDDEV = 0.02
_MAX_Z_SCORE = 4
_CALIBRATION_STEPS = 200
# Floating-point sums vary slightly with partition order. Rounding them makes the fit reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel on the standardised values."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        spread: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        return cls(
            centre,
            spread,
            np.random.default_rng(seed).normal(
                0, 1 / bandwidth, (len(centre), n_features // 2)
            ),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with intercept `prior` and an isotonic calibration curve of (ridge score, probability)."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns, a quality `score` from 0 to 1, and `predicted`, which is 1 if `score` >= 0.5.

        Scores depend only on the text, so identical texts score the same. Every row is scored, with null text treated
        as empty. A worker needs about 10 times the size of its longest text.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            raw_score = (
                self.prior
                + self.features(compute_text_statistics(texts)) @ self.weights
            )
            score = np.interp(raw_score, *self.curve).round(_DECIMALS)
            return [score, (score >= 0.5).astype(np.int32)]

        return map_texts(docs, score_batch, "score DOUBLE, predicted INT", keep)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge_penalty: float = 0.1,
    seed: int = 1,
) -> QualityModel:
    """Fit a model with `n_features` random features on all documents with a `quality` of 0 or 1 in `labels`.

    Other labels and null ids are ignored, and multiple labels for an id are averaged. With no labelled documents,
    every text scores 0.5; with only one class, every text is assigned that class.
    """
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    mean_labels, n_labelled = stage_with_count(mean_labels)
    if n_labelled <= _MAX_BROADCAST_IDS:
        docs = docs.join(broadcast(mean_labels.select("doc_id")), "doc_id", "left_semi")
    doc_statistics = stage(
        map_texts(
            docs,
            lambda texts: [list(compute_text_statistics(texts))],
            "statistics ARRAY<DOUBLE>",
        )
    )
    statistic_columns = {
        name: col("statistics")[index] for index, name in enumerate(STATISTICS)
    }
    examples, moments = stage_measured(
        salted_join(doc_statistics, mean_labels, "doc_id").select(
            "statistics", "label"
        ),
        prior=coalesce(avg("label"), lit(0.5)),
        **{
            f"mean_{name}": zeroifnull(avg(column))
            for name, column in statistic_columns.items()
        },
        **{
            f"deviation_{name}": zeroifnull(stddev_pop(column))
            for name, column in statistic_columns.items()
        },
    )
    mean, stddev = (
        np.round([moments[f"{moment}_{name}"] for name in statistic_columns], _DECIMALS)
        for moment in ("mean", "deviation")
    )
    features = FourierFeatures.draw(
        mean, stddev + _MIN_STDDEV, n_features, bandwidth, seed
    )
    prior = round(moments["prior"], _DECIMALS)
    gram, rhs = _compute_normal_equations(examples, features, prior)
    inverse = _invert_matrix(gram + ridge_penalty * np.eye(len(gram)))
    weights = (inverse @ rhs).round(_DECIMALS)
    return QualityModel(
        features,
        prior,
        weights,
        _fit_calibration(examples, features, prior, weights, inverse),
    )


def _build_design_matrix(
    examples: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    statistics = (
        examples["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    )
    return features(statistics), examples["label"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'(y - prior) by summing within each partition, then aggregating the partial sums by cell."""
    n_features = 2 * features.frequencies.shape[1]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for design, label in (
            _build_design_matrix(batch, features) for batch in batches
        ):
            total += design.T @ np.column_stack([design, label - prior])
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "part": total.flat[cells]})

    cell_sums = (
        examples.mapInArrow(sum_partition, "cell BIGINT, part DOUBLE")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    augmented = np.zeros((n_features, n_features + 1))
    augmented.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return augmented[:, :-1], augmented[:, -1]


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a positive definite matrix without LAPACK, whose threads can deadlock after the process forks a JVM."""
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for pivot in range(len(matrix)):
        row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= augmented[:, pivot, None] * row
        augmented[pivot] = row
    return augmented[:, len(matrix) :]


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the leave-one-out scores.

    Ridge regression gives these scores in closed form. They are binned on a fixed grid, so only a few
    hundred rows are collected to the driver.
    """

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for design, label in (
            _build_design_matrix(batch, features) for batch in batches
        ):
            leverage = (design @ inverse * design).sum(axis=1)
            residual = (label - prior - design @ weights) / (1 - leverage)
            yield pa.record_batch(
                {"score": np.clip(label - residual, -1, 2), "label": label}
            )

    score_bin = expr(f"round(score * {_CALIBRATION_STEPS}) / {_CALIBRATION_STEPS}")
    scored = examples.mapInArrow(score_leave_one_out, "score DOUBLE, label DOUBLE")
    return fit_isotonic_curve(
        scored.groupBy(score_bin).agg(F.sum("label"), count("*")).collect()
        or [(0, prior, 1)]
    )


def fit_isotonic_curve(
    bins: Sequence[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the knots of the isotonic fit to (score, positives, examples) bins, using pool adjacent violators."""
    pools: list[tuple[float, float, float, int]] = []
    for score, positives, examples in sorted(bins):
        min_score = score
        while pools and pools[-1][2] * examples >= positives * pools[-1][3]:
            min_score, _, pool_positives, pool_examples = pools.pop()
            positives, examples = positives + pool_positives, examples + pool_examples
        pools.append((min_score, score, positives, examples))
    knots = {
        bound: positives / examples
        for *bounds, positives, examples in pools
        for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))
