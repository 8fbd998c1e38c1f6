"""Log-linear Tweedie regression: a fast, explainable rival to the boosted trees."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, log, log1p

from aislecast.models.learner import FormulaModel, Learner
from aislecast.operators.features import ENCODING_FEATURES, LAG_FEATURES
from aislecast.storage import ship_package

_LEVEL_FEATURES = (*LAG_FEATURES, "roll_mean_7", "roll_mean_28", *ENCODING_FEATURES)

# A term is redundant if the terms before it leave less than this share of its variance.
_MIN_RESIDUAL_VARIANCE = 1e-10

_TOLERANCE = 1e-9
_MAX_STEPS = 100


class LinearTweedieModel(FormulaModel):
    """Forecasts the exponential of ``intercept`` plus each term times its coefficient."""

    def __init__(self, intercept: float, coefficients: Mapping[str, float]):
        terms = _build_terms()
        weighted = [terms[name] * weight for name, weight in coefficients.items()]
        super().__init__(exp(sum(weighted, lit(intercept))))
        self.intercept = intercept
        self.coefficients = dict(coefficients)


class LinearTweedie(Learner):
    """Minimises the Tweedie deviance without a penalty, by Newton's method.

    The rows stay on the executors as matrices. A step is one job, which adds up their products.
    """

    def __init__(self, power: float = 1.1, target: str = "units"):
        super().__init__(
            (*_LEVEL_FEATURES, "price_ratio", "has_event", "snap", "dow"), target
        )
        self.power = power

    def _fit(self, dataset: DataFrame) -> LinearTweedieModel:
        terms = _build_terms()
        design = dataset.select(
            col(self.target).cast("double").alias("label"),
            *[term.alias(name) for name, term in terms.items()],
        )
        blocks = _blocks(design).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return _fit_blocks(blocks, list(terms), self.power)
        finally:
            blocks.unpersist()


def _build_terms() -> dict[str, Column]:
    terms = {
        **{f"log1p_{name}": log1p(name) for name in _LEVEL_FEATURES},
        "log_price_ratio": coalesce(log("price_ratio"), lit(0.0)),
        "has_event": col("has_event"),
        "snap": col("snap"),
        **{f"dow_{dow}": col("dow") == dow for dow in range(1, 7)},
    }
    return {name: term.cast("double") for name, term in terms.items()}


def _blocks(design: DataFrame) -> RDD:
    """The rows as matrices that have one row per column of ``design``. Nulls become NaN."""
    ship_package(design.sparkSession)
    width = len(design.columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            yield pa.record_batch({"block": [matrix.tobytes()]})

    packed = design.mapInArrow(pack, "block binary").rdd
    return packed.map(lambda row: np.frombuffer(row.block).reshape(width, -1))


def _fit_blocks(blocks: RDD, names: list[str], power: float) -> LinearTweedieModel:
    """The blocks hold the label, then the terms ``names``. These are fitted in standard units."""
    nothing = np.repeat([[0], [0], [np.inf], [-np.inf]], len(names) + 1, axis=1)
    counts, sums, least, greatest = blocks.map(_summarize_block).treeAggregate(
        nothing, _merged, _merged
    )
    if not np.isfinite(sums).all() or least[0] < 0:
        raise ValueError(
            "the terms must be numbers, and the target a number of at least 0"
        )
    if not sums[0]:
        return LinearTweedieModel(-np.inf, {})
    means = sums / counts
    scatter = blocks.map(partial(_scatter_matrix, means)).treeReduce(np.add)
    varying = (
        np.flatnonzero(~np.isclose(least, greatest, rtol=1e-12, atol=1e-12)[1:]) + 1
    )
    kept = varying[_independent_terms(scatter[np.ix_(varying, varying)])]
    if not len(kept):
        return LinearTweedieModel(float(np.log(means[0])), {})
    scales = np.sqrt(np.diag(scatter) / counts)[kept]

    def equations(weights: np.ndarray | None, block: np.ndarray) -> np.ndarray:
        """The Hessian beside the downhill slope. The first step starts from the labels."""
        terms = np.ones((len(kept) + 1, block.shape[1]))
        terms[1:] = (block[kept] - means[kept, None]) / scales[:, None]
        score = (
            np.log((block[0] + means[0]) / 2) if weights is None else weights @ terms
        )
        observed = block[0] * np.exp((1 - power) * score)
        expected = np.exp((2 - power) * score)
        curvature = expected + np.clip(power - 1, 0, 1) * (observed - expected)
        slope = observed - expected + (curvature * score if weights is None else 0)
        return np.column_stack([(terms * curvature) @ terms.T, terms @ slope])

    def step_from(weights: np.ndarray | None) -> np.ndarray:
        system = blocks.map(partial(equations, weights)).treeReduce(np.add)
        return np.linalg.lstsq(system[:, :-1], system[:, -1])[0]

    weights = step_from(None)
    for _ in range(_MAX_STEPS):
        step = step_from(weights)
        weights = weights + step
        if np.abs(step).max() < _TOLERANCE:
            break
    slopes = weights[1:] / scales
    coefficients = {names[n - 1]: slope for n, slope in zip(kept, slopes.tolist())}
    return LinearTweedieModel(float(weights[0] - slopes @ means[kept]), coefficients)


def _summarize_block(block: np.ndarray) -> np.ndarray:
    counts = np.full(len(block), block.shape[1])
    return np.stack([counts, block.sum(axis=1), block.min(axis=1), block.max(axis=1)])


def _merged(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    extremes = np.minimum(first[2], second[2]), np.maximum(first[3], second[3])
    return np.vstack([first[:2] + second[:2], *extremes])


def _scatter_matrix(means: np.ndarray, block: np.ndarray) -> np.ndarray:
    centred = block - means[:, None]
    return centred @ centred.T


def _independent_terms(scatter: np.ndarray) -> list[int]:
    """The terms that are no linear combination of the intercept and earlier terms."""
    scales = np.sqrt(np.diag(scatter))
    unexplained = scatter / np.outer(scales, scales)
    kept = []
    for position in range(len(scatter)):
        own = unexplained[position].copy()
        if own[position] > _MIN_RESIDUAL_VARIANCE:
            kept.append(position)
            unexplained -= np.outer(own, own) / own[position]
    return kept
