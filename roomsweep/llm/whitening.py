"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

Spark first sums the vectors, and then the outer products of the centred vectors. Each task reduces its rows to a
partial upper triangle of the covariance matrix, and these are summed element-wise. Only that triangle is collected
to the driver, so its size depends on the vector width and not on the row count. ``eigen`` computes the components,
which are then broadcast.

Inputs have a ``vector`` column of integer or float arrays. A vector is *invalid* if it is null or contains a null
or non-finite value. Shorter vectors are zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_max,
    array_min,
    array_prepend,
    arrow_udf,
    col,
    posexplode,
)
from pyspark.sql.types import IntegralType

from roomsweep.llm.arrays import lengths_to_offsets, to_padded_matrix, row_sums
from roomsweep.llm.eigen import EPSILON, leading_eigenpairs
from roomsweep.llm.frames import checkpoint_and_free_shuffle
from roomsweep.session import broadcast_value

# A covariance matrix of this width takes 128 MB.
MAX_WIDTH = 4096

_BLOCK_CELLS = 1 << 20
_STORED_SCHEMA = "dimension int, sum string, loadings array<double>, count bigint, variances array<double>, total_variance double"


@dataclass(frozen=True)
class Centroid:
    """The ``count`` and per-dimension ``sums`` of a set of vectors. Sums are exact for integer vectors."""

    count: int
    sums: tuple[Fraction, ...]

    def mean_parts(self) -> np.ndarray:
        """Return the mean as two rows, the nearest doubles and their residuals, so a large mean loses no precision."""
        means = [total / self.count for total in self.sums]
        return (
            np.array(
                [[float(mean), float(mean - Fraction(float(mean)))] for mean in means]
            )
            .reshape(-1, 2)
            .T
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Unit-norm ``components`` as columns, their ``variances`` in descending order, and the data's total variance."""

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)


def fit_whitening(vectors: DataFrame, num_components: int) -> WhiteningModel:
    """Fit the top ``num_components`` of the population covariance of the valid ``vectors``, which are scanned twice.

    Rows are not deduplicated. Zero-variance directions cannot be whitened and are dropped, so an empty input or a
    single vector gives no components. Tied variances get an arbitrary orthonormal basis of their eigenspace.

    Raises:
        ValueError: if a vector is wider than ``MAX_WIDTH``, or so large that its square overflows a double.
    """
    centroid, covariance = compute_centred_covariance(vectors)
    variances, eigenvectors = leading_eigenpairs(covariance, num_components)
    has_variance = variances > len(covariance) * EPSILON * variances.max(initial=0)
    return WhiteningModel(
        centroid,
        eigenvectors[:, has_variance],
        variances[has_variance],
        float(covariance.trace()),
    )


def whiten(
    df: DataFrame, model: WhiteningModel, output_col: str = "whitened"
) -> DataFrame:
    """Add ``output_col`` with the whitened coordinates of each ``vector``, or null if the vector is invalid.

    Dimensions beyond the model's width are ignored. Each row is projected independently.
    """
    width = len(model.components)
    projection = model.components / np.sqrt(model.variances)
    broadcast_params = broadcast_value(
        df.sparkSession, (*model.centre.mean_parts(), projection)
    )

    def project(vectors: pa.Array) -> pa.Array:
        mean, residual, matrix = broadcast_params.value
        is_valid, rows = _to_valid_matrix(vectors, width)
        coordinates = ((rows - mean - residual) @ matrix).ravel()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_valid * matrix.shape[1]),
            coordinates,
            mask=pa.array(~is_valid),
        )

    return df.withColumn(output_col, arrow_udf(project, "array<double>")("vector"))


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model to a new Parquet table, one row per dimension, so later vectors can be whitened identically."""
    model_fields = model.centre.count, model.variances.tolist(), model.total_variance
    dimensions = enumerate(zip(map(str, model.centre.sums), model.components.tolist()))
    spark.createDataFrame(
        [(dim, *fields, *model_fields) for dim, fields in dimensions], _STORED_SCHEMA
    ).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``. The round trip is lossless."""
    table = (
        spark.read.schema(_STORED_SCHEMA).parquet(path).toArrow().sort_by("dimension")
    )
    if not len(table):
        return WhiteningModel(Centroid(0, ()), np.zeros((0, 0)), np.zeros(0), 0.0)
    first = table[:1].to_pylist()[0]
    sums = tuple(map(Fraction, table["sum"].to_pylist()))
    components = to_padded_matrix(table["loadings"], len(first["variances"]))
    return WhiteningModel(
        Centroid(first["count"], sums),
        components,
        np.array(first["variances"]),
        first["total_variance"],
    )


def compute_identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance of the whitened ``vectors`` and the identity."""
    _, covariance = compute_centred_covariance(
        checkpoint_and_free_shuffle(whiten(vectors.select("vector"), model, "vector"))
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def scaled_deviation(vector: Column, centroid: Centroid) -> Column:
    """Return the exact sum of ``(count * x - sum) ** 2`` over the centroid's dimensions, for an integer vector.

    The result is null if the vector is invalid or the sum overflows 64 bits.
    """
    count, (mean, residual) = centroid.count, centroid.mean_parts()
    sums = np.array([int(total) % 2**64 for total in centroid.sums], np.uint64).view(
        np.int64
    )

    def compute_deviation(vectors: pa.Array) -> pa.Array:
        is_valid, rows = _to_valid_matrix(vectors, len(sums))
        # Integers wrap on overflow, so they are exact whenever the result fits. Float estimates detect the overflow.
        deviations = count * rows.astype(np.int64) - sums
        in_range = (count * np.abs(rows - mean - residual) < 2**62).all(axis=1)
        totals = np.zeros(len(vectors), np.int64)
        totals[is_valid] = (deviations * deviations).sum(axis=1)
        is_valid[is_valid] = in_range & (
            (deviations.astype(float) ** 2).sum(axis=1) < 1.5 * 2**63
        )
        return pa.array(totals, mask=~is_valid | (totals < 0))

    return arrow_udf(compute_deviation, "bigint")(vector)


def compute_centred_covariance(vectors: DataFrame) -> tuple[Centroid, np.ndarray]:
    """Return the centroid and covariance matrix of the valid ``vectors``, centring them before multiplying."""
    vectors = vectors.select("vector").filter(_is_valid_vector())
    centroid = _compute_centroid(vectors)
    width, (mean, residual) = len(centroid.sums), centroid.mean_parts()
    if not width:
        return centroid, np.zeros((0, 0))

    def sum_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total, step = np.zeros((width, width)), _BLOCK_CELLS // width
        for block in (
            batch["vector"][i : i + step]
            for batch in batches
            for i in range(0, len(batch), step)
        ):
            centred = to_padded_matrix(block, width) - mean - residual
            total += centred.T @ centred
        if total.any():
            upper_triangle = [row[i:] for i, row in enumerate(total)]
            yield pa.record_batch(
                {"row": np.arange(width, dtype=np.int32), "line": upper_triangle}
            )

    partials = vectors.select(col("vector").cast("array<double>")).mapInArrow(
        sum_outer_products, "row int, line array<double>"
    )
    entries = (
        partials.select("row", posexplode("line"))
        .groupBy("row", "pos")
        .sum("col")
        .toArrow()
    )
    rows, offsets, sums = (column.to_numpy() for column in entries.columns)
    if not np.isfinite(sums).all():
        raise ValueError("The vectors are too large to be squared")
    covariance = np.zeros((width, width))
    covariance[rows, rows + offsets] = covariance[rows + offsets, rows] = (
        sums / centroid.count
    )
    return centroid, covariance


def _compute_centroid(vectors: DataFrame) -> Centroid:
    """Sum the vectors per dimension. A 1 is prepended to each, so that the first sum is the row count."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    entries = vectors.select(
        posexplode(array_prepend(F.slice("vector", 1, MAX_WIDTH + 1), 1))
    )
    totals = entries.groupBy("pos").agg(
        F.sum(col("col").cast("decimal(38, 0)" if is_integral else "double"))
    )
    count, *sums = totals.toArrow().sort_by("pos")[1].to_pylist() or [0]
    if len(sums) > MAX_WIDTH:
        raise ValueError(f"A vector may have at most {MAX_WIDTH} dimensions")
    return Centroid(int(count), tuple(map(Fraction, sums)))


def _to_valid_matrix(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid vectors, padded or truncated to ``width``."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    is_finite = (
        pc.is_finite(vectors.flatten()).fill_null(False).to_numpy(zero_copy_only=False)
    )
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False) & (
        row_sums(is_finite, lengths_to_offsets(lengths)) == lengths
    )
    valid_vectors = vectors.filter(is_valid)
    if not width:
        return is_valid, np.zeros((len(valid_vectors), 0))
    return is_valid, to_padded_matrix(
        (
            pc.list_slice(valid_vectors, 0, width)
            if (lengths > width).any()
            else valid_vectors
        ),
        width,
    )


def _is_valid_vector() -> Column:
    """Check that ``vector`` is valid. NaN sorts above infinity, so the min and max reveal any non-finite value."""
    values = array_append(col("vector").cast("array<double>"), 0.0)
    has_no_null = ~array_contains(values, math.inf)
    return (
        has_no_null & (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    )
