"""Single-pass linear least squares: tasks compute partial Gram matrices and the driver solves the small system."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, lit

# Singular values of the scaled Gram matrix below this relative cutoff are floating-point noise from collinear features.
_RANK_CUTOFF = 1e-13


@dataclass(frozen=True)
class LeastSquaresFit:
    weights: tuple[float, ...]
    n_examples: int


def fit_least_squares(
    examples: DataFrame,
    features: Column,
    target: Column,
    n_features: int,
    ridge: float = 0.0,
) -> LeastSquaresFit:
    """Fit a linear model with no intercept that predicts ``target`` from a ``features`` array of size ``n_features``.

    Collinear features, such as multiple one-hot blocks, are supported, and an all-zero feature gets weight 0. ``ridge``
    is the L2 regularization strength, expressed as an equivalent number of examples.
    """

    def sum_gram_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_features + 2, n_features + 2))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, n_features + 2)
            gram += rows.T @ rows
        yield pa.record_batch({"place": np.arange(gram.size), "value": gram.ravel()})

    # Append the target and a constant so that the Gram matrix also contains the right-hand side and the row count.
    augmented_df = examples.select(
        concat(features, array(target, lit(1.0))).alias("numbers")
    )
    partial_sums = augmented_df.mapInArrow(sum_gram_matrix, "place long, value double")
    sums = dict(partial_sums.groupBy("place").sum("value").collect())
    gram = np.array(
        [sums.get(index, 0.0) for index in range((n_features + 2) ** 2)]
    ).reshape(n_features + 2, -1)

    n_examples = int(gram[-1, -1])
    weights = np.zeros(n_features)
    nonzero_idx = np.flatnonzero(gram.diagonal()[:n_features])
    if nonzero_idx.size:
        scale = np.sqrt(gram.diagonal()[nonzero_idx])
        scaled_gram = (
            gram[np.ix_(nonzero_idx, nonzero_idx)] / np.outer(scale, scale)
            + np.eye(nonzero_idx.size) * ridge / n_examples
        )
        weights[nonzero_idx] = (
            np.linalg.lstsq(
                scaled_gram, gram[nonzero_idx, n_features] / scale, rcond=_RANK_CUTOFF
            )[0]
            / scale
        )
    return LeastSquaresFit(tuple(weights.tolist()), n_examples)
