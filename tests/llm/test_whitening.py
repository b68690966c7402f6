import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from roomsweep.llm.eigen import Tridiagonal, leading_eigenpairs
from roomsweep.llm.whitening import (
    MAX_WIDTH,
    Centroid,
    fit_whitening,
    compute_identity_error,
    load_whitening,
    save_whitening,
    scaled_deviation,
    whiten,
)
from tests.llm.corpora import with_extra_columns


def make_matrix_with_spectrum(eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(37).normal(size=(len(eigenvalues), len(eigenvalues)))
    )
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_glued_wilkinson_matrix(num_blocks):
    """Build a matrix of weakly coupled Wilkinson blocks, whose eigenvalues come in nearly equal pairs."""
    off_diagonal = np.tile([1.0] * 20 + [1e-10], num_blocks)[:-1]
    return (
        np.diag(np.tile(np.abs(np.arange(-10.0, 11)), num_blocks))
        + np.diag(off_diagonal, 1)
        + np.diag(off_diagonal, -1)
    )


MATRICES = {
    "spread": make_matrix_with_spectrum(np.linspace(-3, 9, 64)),
    "tied": make_matrix_with_spectrum([5.0] * 10 + [2.0] * 10 + [0.0] * 10),
    "nearly tied": make_matrix_with_spectrum(1 + np.arange(20) * 1e-13),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(20)),
    "diagonal": np.diag([1.0, 3, 3, 0, 3, 2]),
    "identity": np.eye(7),
    "glued": make_glued_wilkinson_matrix(5),
    "huge": make_matrix_with_spectrum([1.0, 2, 3]) * 1e300,
    "tiny": make_matrix_with_spectrum([1.0, 2, 3]) * 1e-300,
    "one entry": np.array([[4.0]]),
    "two rows": np.array([[2.0, 1], [1, 2]]),
    "zero": np.zeros((3, 3)),
}


def table(spark, vectors, element_type="bigint"):
    return spark.createDataFrame(
        enumerate(vectors), f"vec_id bigint, vector array<{element_type}>"
    ).coalesce(3)


@pytest.mark.parametrize("name", MATRICES)
@pytest.mark.parametrize("count", [4, 200])
def test_eigenpairs_match_dense_solver(name, count):
    matrix = MATRICES[name]
    (eigenvalues, eigenvectors), scale = (
        leading_eigenpairs(matrix, count),
        np.abs(matrix).max(),
    )
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:count]).max()
        <= 1e-13 * scale
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-12 * scale
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-12
    )


def test_sturm_counts_handle_zero_pivots():
    matrix = Tridiagonal(np.zeros(4), np.ones(3))
    assert matrix.count_below(np.array([-2.0, -1, 0, 1, 2])).tolist() == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("offset", [0, 2**51])
def test_whitening_matches_numpy_regardless_of_mean_offset(spark, offset):
    rng = np.random.default_rng(38)
    matrix = np.rint(
        rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 20
    ).astype(np.int64)
    matrix[::3] = matrix[0]
    vectors_df = with_extra_columns(
        table(spark, (matrix + offset).tolist()), "whitened", "pos", "col", "row"
    )
    model = fit_whitening(vectors_df, 4)
    result_df = (
        whiten(vectors_df, model)
        .select("whitened", scaled_deviation(col("vector"), model.centre))
        .orderBy("vec_id")
    )
    actual, deviations = map(np.array, zip(*result_df.collect()))

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    expected = (
        (matrix - matrix.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-9
    )
    assert model.explained == pytest.approx(
        eigenvalues[:-5:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        deviations.tolist()
        == ((400 * matrix - matrix.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert (
        compute_identity_error(vectors_df, model)
        < 1e-12
        < 0.1
        < compute_identity_error(vectors_df.filter("vec_id < 9"), model)
    )


def test_handles_invalid_vectors_short_vectors_and_tied_eigenvalues(spark):
    valid_vectors = [[1.0], [-1.0, 0.0, 0.0], [0.0, 1.0], [0.0, -1.0], []]
    vectors_df = table(
        spark,
        [*valid_vectors, None, [1.0, None], [math.nan], [math.inf], [-math.inf, 1.0]],
        "double",
    )
    model = fit_whitening(vectors_df, 4)
    assert model.centre.count == 5 and model.explained == pytest.approx([0.5, 0.5])
    actual = [
        row.whitened for row in whiten(vectors_df, model).orderBy("vec_id").collect()
    ]
    assert (
        np.cov(np.array(actual[:5]).T, bias=True) == pytest.approx(np.eye(2))
        and actual[5:] == [None] * 5
    )
    assert whiten(
        table(spark, [[1, 0, 0, 99]]), model
    ).first().whitened == pytest.approx(actual[0])


@pytest.mark.parametrize("vectors", [[], [[3, 4]] * 3, [[]]])
def test_zero_variance_yields_no_components(spark, vectors):
    vectors_df = table(spark, vectors)
    model = fit_whitening(vectors_df, 4)
    assert [row.whitened for row in whiten(vectors_df, model).collect()] == [[]] * len(
        vectors
    )
    assert compute_identity_error(vectors_df, model) == 0


def test_scaled_deviation_is_null_on_int64_overflow(spark):
    deviation = scaled_deviation(
        col("vector"), Centroid(4, (Fraction(2**64 + 1), Fraction(-3)))
    )
    vectors_df = table(
        spark, [[2**62], [2**62 + 2**29, 1], [2**62 + 2**30], [-(2**63)]]
    ).orderBy("vec_id")
    assert [row[0] for row in vectors_df.select(deviation).collect()] == [
        10,
        (2**31 - 1) ** 2 + 49,
        None,
        None,
    ]


def test_rejects_vectors_exceeding_max_width(spark):
    with pytest.raises(ValueError, match="at most"):
        fit_whitening(table(spark, [[0] * (MAX_WIDTH + 1)]), 1)


@pytest.mark.parametrize(
    "vectors", [[[2**62 + i * i % 7, i % 3, -i] for i in range(30)], [[3, 4]] * 3, []]
)
def test_reloaded_model_matches_original_on_new_vectors(spark, tmp_path, vectors):
    model = fit_whitening(table(spark, vectors), 2)
    new_vectors_df = table(spark, [[2**62, 1, 5], [7], None])
    save_whitening(spark, model, str(tmp_path / "model"))
    loaded = load_whitening(spark, str(tmp_path / "model"))
    assert (
        loaded.centre == model.centre
        and loaded.explained.tolist() == model.explained.tolist()
    )
    assert loaded.components.tolist() == model.components.tolist()
    actual, expected = (
        [row.whitened for row in whiten(new_vectors_df, m).collect()]
        for m in (loaded, model)
    )
    assert (
        np.array(actual[:2]) == pytest.approx(np.array(expected[:2]), rel=1e-14)
        and actual[2] is None
    )
