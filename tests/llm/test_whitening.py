"""Whitening against an eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from laborstats.llm.whitening import whiten, whitening_job

SCHEMA = "vec_id bigint, x array<bigint>"


def expected(vectors, components=16):
    fit = np.unique(vectors, axis=0)
    centred = (len(fit) * fit - fit.sum(axis=0)) / len(fit)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    apart = len(fit) * vectors - fit.sum(axis=0)
    return apart / len(fit) @ axes / np.sqrt(values), (apart ** 2).sum(axis=1), values / np.trace(centred.T @ centred / len(fit))


def test_whitened_values_match_the_eigenvectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(200, 6)) * [90, 60, 40, 20, 9, 3]).astype(int) + 1_000_000
    vectors[50:60] = vectors[3]  # repeated vectors count once, and are all returned
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1, 2, None, 4, 5, 6]), (902, [1, 2]), (903, [])]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), "vec_id", "x", 4).toPandas().sort_values(["vec_id", "component"])
    want, deviation, explained = expected(vectors, 4)
    found = got["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert (got["deviation"].to_numpy()[::4] == deviation).all() and (got["n"] == 190).all()
    assert np.allclose(got["explained"][:4], explained, rtol=1e-9) and got["identity_error"].max() < 1e-9


def test_shared_deviations_and_empty_directions(spark):
    # two directions of equal deviation, one in which nothing differs, and one that copies another
    corners = [(0, 0), (0, 8), (8, 0), (8, 8)]
    rows = [(i, [a, b, 7, a]) for i, (a, b) in enumerate(corners)]
    got = whiten(spark.createDataFrame(rows, SCHEMA), "vec_id", "x").toPandas()
    assert sorted(set(got["component"])) == [1, 2] and got["identity_error"].max() < 1e-9
    square = whiten(spark.createDataFrame([(i, list(c)) for i, c in enumerate(corners)], SCHEMA), "vec_id", "x").toPandas()
    assert np.allclose(square["explained"], 0.5)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 5]), (2, [5, 5])]])
def test_vectors_that_do_not_differ_have_no_components(spark, rows):
    assert whiten(spark.createDataFrame(rows, SCHEMA), "vec_id", "x").collect() == []


def test_incomplete_embeddings_are_left_out(spark, tmp_path):
    rows = [(1, [0.1, 0.5]), (2, [0.3, -0.2]), (3, [0.9, 0.0]), (4, [float("nan"), 0.0]), (5, [float("inf"), 0.0]), (6, [None, 1.0])]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert {r["vec_id"] for r in whitening_job(spark, str(tmp_path)).collect()} == {1, 2, 3}
