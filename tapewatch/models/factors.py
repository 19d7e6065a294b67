"""Common market factors from principal component analysis (PCA) of all symbols' returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    expr,
    lit,
    posexplode,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tapewatch.functions.epoch import HOUR
from tapewatch.operators.bars import non_null_returns
from tapewatch.sources.tables import create_empty_df
from tapewatch.workspace import checkpoint_df

# Oversample the subspace so that the requested components converge even if their eigenvalues are close.
OVERSAMPLING_DIMENSIONS = 61
MAX_ITERATIONS = 200
# Added to the diagonal to keep the basis full rank when there are fewer hours than subspace dimensions.
_SPECTRAL_SHIFT = 0.1


def market_factors(
    trades: DataFrame, factor_count: int = 3, tolerance: float = 1e-6
) -> DataFrame:
    """Compute the principal components of the correlation matrix of hourly returns, treating missing returns as 0.

    Uses subspace iteration on the long-format returns, so the matrix is never materialised.
    Symbols with zero variance have undefined correlations and are excluded.
    """
    entries = checkpoint_df(
        _standardise_returns(checkpoint_df(non_null_returns(trades, HOUR)))
    )
    symbols = entries.filter("start IS NULL").select("symbol")
    symbol_count = symbols.count()
    if symbol_count == 0:
        return create_empty_df(
            trades.sparkSession,
            "factor int, symbol string, variance_share double, loading double",
        )
    subspace_dim = min(factor_count + OVERSAMPLING_DIMENSIONS, symbol_count)
    random_init = transform(
        sequence(lit(1), lit(subspace_dim)),
        lambda axis: xxhash64("symbol", axis) / 2.0**63,
    )
    basis = symbols.withColumn("basis", random_init)
    for _ in range(MAX_ITERATIONS):
        state = checkpoint_df(_with_correlation_product(basis, entries, subspace_dim))
        eigenvalues, rotation, residuals = _rayleigh_ritz(
            _gram_matrix(state), subspace_dim
        )
        if residuals[:factor_count].max() < tolerance:
            break
        basis = state.select(
            "symbol",
            _multiply_by_matrix("image", rotation / eigenvalues).alias("basis"),
        )
    loadings = state.select(
        "symbol",
        posexplode(_multiply_by_matrix("basis", rotation[:, :factor_count])).alias(
            "place", "loading"
        ),
    )
    variance_share = lit(
        np.maximum(eigenvalues[:factor_count] - _SPECTRAL_SHIFT, 0) / symbol_count
    )[col("place")]
    return loadings.select(
        (col("place") + 1).alias("factor"),
        "symbol",
        variance_share.alias("variance_share"),
        "loading",
    )


def _standardise_returns(hourly_returns: DataFrame) -> DataFrame:
    """Scale each symbol's returns by their centred L2 norm.

    An extra row per symbol, with a null ``start``, holds the mean term, whose outer product is subtracted later.
    """
    hour_count = hourly_returns.select("start").distinct().count()
    log_return = col("log_return")
    mean_term = try_divide(F.sum(log_return), lit(hour_count**0.5))
    sum_of_squares = F.sum(log_return * log_return) - mean_term * mean_term
    has_variance = (F.min(log_return) < F.max(log_return)) | (
        (count("*") < hour_count) & (F.max(log_return) != 0)
    )
    norm = when(has_variance & (sum_of_squares > 0), sqrt(sum_of_squares)).alias(
        "spread"
    )
    symbol_stats = (
        hourly_returns.groupBy("symbol").agg(norm, mean_term.alias("centre")).dropna()
    )
    scaled = hourly_returns.join(symbol_stats, "symbol").select(
        "symbol", "start", (log_return / col("spread")).alias("weight")
    )
    return scaled.union(
        symbol_stats.select("symbol", lit(None), col("centre") / col("spread"))
    )


def _with_correlation_product(
    basis: DataFrame, entries: DataFrame, subspace_dim: int
) -> DataFrame:
    """Add ``image``, the shifted correlation matrix times the basis, by aggregating by hour and then by symbol."""

    def weighted_sum(vector_col: str) -> Column:
        return expr(
            f"array({', '.join(f'sum(weight * {vector_col}[{axis}])' for axis in range(subspace_dim))})"
        )

    hourly_scores = entries.join(basis, "symbol").groupBy(col("start").alias("hour"))
    hourly_scores = hourly_scores.agg(weighted_sum("basis").alias("score"))
    signed_entries = entries.withColumn(
        "weight", expr("if(start IS NULL, -weight, weight)")
    )
    products = (
        signed_entries.join(hourly_scores, expr("start <=> hour"))
        .groupBy("symbol")
        .agg(weighted_sum("score").alias("image"))
    )
    shifted = zip_with(
        "image",
        "basis",
        lambda product, basis_value: product + _SPECTRAL_SHIFT * basis_value,
    )
    return basis.join(products, "symbol").withColumn("image", shifted)


def _gram_matrix(state: DataFrame) -> np.ndarray:
    """Compute the Gram matrix of ``basis``, ``image`` and a column of ones. Its size is independent of the row count."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch[0].flatten().to_numpy().reshape(len(batch), -1)
            yield pa.record_batch(
                {
                    "place": np.arange(rows.shape[1] ** 2),
                    "product": (rows.T @ rows).ravel(),
                }
            )

    row_vectors = state.select(concat("basis", "image", lit([1.0])).alias("columns"))
    sums = (
        row_vectors.mapInArrow(compute_partial_grams, "place bigint, product double")
        .groupBy("place")
        .sum("product")
        .toArrow()
    )
    return sums.sort_by("place")[1].to_numpy().reshape(round(len(sums) ** 0.5), -1)


def _rayleigh_ritz(
    gram: np.ndarray, subspace_dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values, the rotation from the basis to the unit Ritz vectors, and their relative residuals."""
    basis = slice(subspace_dim)
    image = slice(subspace_dim, 2 * subspace_dim)
    whitening = np.linalg.inv(np.linalg.cholesky(gram[basis, basis]))
    eigenvalues, eigenvectors = np.linalg.eigh(
        whitening @ gram[basis, image] @ whitening.T
    )
    eigenvalues = eigenvalues[::-1]
    rotation = whitening.T @ eigenvectors[:, ::-1]
    rotation *= np.where(gram[-1, basis] @ rotation < 0, -1, 1)
    squared_norms = (rotation * (gram[image, image] @ rotation)).sum(axis=0)
    return eigenvalues, rotation, np.sqrt(np.abs(squared_norms / eigenvalues**2 - 1))


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(vectors.flatten().to_numpy().reshape(len(vectors), -1) @ matrix)
        )

    return multiply(vector_col)
