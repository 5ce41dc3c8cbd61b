import math
from dataclasses import asdict

import numpy as np
import pytest

from footfall.llm.jacobi_davidson import leading_eigenpairs, minres
from footfall.llm.whitening import Whitening, fit_whitening, whiten, whitening_report
from footfall.session import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns
from tests.support import index_by_key, collect_rows

SPECTRA = {
    "flat": np.linspace(2, 1, 400),
    "steep": 0.5 ** np.arange(200),
    "repeated": np.repeat([5.0, 4.0, 1.0], [7, 40, 153]),
    "low rank": np.repeat([3.0, 2.0, 0.0], [1, 2, 97]),
    "zero": np.zeros(50),
    "tiny": np.array([2.0, 1.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return basis * eigenvalues @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_with_bounded_block_size(name):
    spectrum, block_sizes = SPECTRA[name], []
    matrix = make_matrix_with_spectrum(spectrum)
    values, vectors, _ = leading_eigenpairs(
        lambda block: block_sizes.append(block.shape[1]) or matrix @ block,
        len(matrix),
        16,
    )
    assert values == pytest.approx(spectrum[:16], abs=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert max(block_sizes) <= 22


def test_eigensolver_raises_when_not_converged():
    matrix = make_matrix_with_spectrum(SPECTRA["flat"])
    with pytest.raises(ArithmeticError, match="after 2 iterations"):
        leading_eigenpairs(matrix.__matmul__, len(matrix), 3, max_iterations=2)


@pytest.mark.parametrize("steps", [1, 4, 12])
def test_minres_minimizes_residual_over_krylov_subspace(steps):
    matrix = make_matrix_with_spectrum(np.linspace(-1, 2, 12))
    rhs_block = np.random.default_rng(1).normal(size=(12, 3)) * [1, 1e-9, 0]
    for rhs, actual in zip(
        rhs_block.T, minres(matrix.__matmul__, rhs_block, steps).T, strict=True
    ):
        krylov_vectors = (np.linalg.matrix_power(matrix, n) @ rhs for n in range(steps))
        basis = np.linalg.qr(np.column_stack(list(krylov_vectors))).Q
        expected = basis @ np.linalg.lstsq(matrix @ basis, rhs)[0]
        assert actual == pytest.approx(expected, rel=1e-6, abs=1e-18)


def test_report_matches_dense_solution_with_large_offset(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 30)) * np.linspace(3, 40, 30)).astype(
        np.int64
    )
    vectors[:100] = vectors[0]
    rows = list(enumerate((vectors + 10**12).tolist()))
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<long>"
    ).repartition(3)
    report = index_by_key(
        whitening_report(with_conflicting_columns(df), 4), "vec_id", "component"
    )

    distinct = np.unique(vectors, axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), range(30)])
    whitened = (vectors - distinct.mean(axis=0)) @ directions / np.sqrt(variances)
    deviations = np.square(len(distinct) * vectors - distinct.sum(axis=0)).sum(axis=1)
    assert len(report) == 300 * 4
    for (vec_id, component), row in report.items():
        assert (row["n"], row["deviation"]) == (201, deviations[vec_id])
        assert row["whitened"] == pytest.approx(whitened[vec_id, -component], abs=1e-11)
        assert row["explained"] == pytest.approx(
            variances[-component] / variances.sum(), 1e-12
        )
        assert row["identity_error"] < 1e-13


def test_fit_skips_invalid_vectors_and_drops_zero_variance_components(spark):
    invalid = [None, [1.0, None], [math.nan], [math.inf, 0.0]]
    valid = [[], [-0.0, 0.0, 0.0], [4.0], [4.0, 0.0], [4.0]]
    rows = [*enumerate([*valid, *invalid]), (None, [0.0])]
    df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    )
    model = fit_whitening(df)
    assert (model.centre.count, list(model.variances)) == (2, [pytest.approx(4)])
    result_df = whiten(df, model)
    low = [pytest.approx(-1)]
    high = [pytest.approx(1)]
    expected = [low, low, high, high, high, None, None, None, None, low]
    assert [row["whitened"] for row in collect_rows(result_df)] == expected
    assert result_df.columns == [*df.columns, "whitened"]


@pytest.mark.parametrize("fitted", [0, 40], ids=["empty fit", "three components"])
def test_reloaded_model_matches_original_on_new_vectors(spark, tmp_path, fitted):
    rows = list(enumerate(np.random.default_rng(3).normal(1e6, 1, (50, 5)).tolist()))
    schema = "vec_id long, embedding array<double>"
    model = fit_whitening(
        create_small_dataframe(spark, rows[:fitted], schema), components=3
    )
    model.to_table(spark).write.parquet(f"{tmp_path}/fit")
    model_df = spark.read.parquet(f"{tmp_path}/fit")
    holdout_df = create_small_dataframe(spark, rows[40:], schema)
    loaded = Whitening.from_table(model_df)
    np.testing.assert_equal(asdict(loaded), asdict(model))
    for row in collect_rows(whiten(holdout_df, loaded)):
        truncated_embedding = np.array(row["embedding"][: len(model.directions)])
        assert row["whitened"] == pytest.approx(model(truncated_embedding).tolist())
    with pytest.raises(ValueError, match="exactly one row"):
        Whitening.from_table(model_df.union(model_df))


@pytest.mark.parametrize(
    "rows", [[], [(1, [3, 4]), (2, [3, 4])]], ids=["empty", "one vector"]
)
def test_zero_variance_yields_no_components(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<long>")
    assert whitening_report(df).collect() == []
