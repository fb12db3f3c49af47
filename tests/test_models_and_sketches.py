"""Models and approximate statistics: brute force, held-out accuracy and error bounds."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from laborstats.plans import catalog, models
from laborstats.sources import tables


def monthly(small_dir, flag, measure="01"):
    rows = duckdb.sql(f"""
        SELECT series_id, year * 12 + CAST(substr(period, 2) AS INTEGER) AS idx, max(value)
        FROM '{small_dir}/ces_observations.parquet'
        WHERE substr(series_id, 3, 1) = '{flag}' AND ends_with(series_id, '{measure}')
          AND regexp_full_match(period, 'M(0[1-9]|1[0-2])') GROUP BY 1, 2""").fetchall()
    out = defaultdict(dict)
    for s, i, v in rows:
        out[s][i] = float(v)
    return out


def test_seasonal_factors_brute_force(spark, small_dir):
    want = {}
    for s, vals in monthly(small_dir, "U").items():
        ratios = defaultdict(list)
        for t, v in vals.items():
            window = [vals.get(t + k) for k in range(-6, 7)]
            if any(x is None for x in window):
                continue
            trend = (window[0] + window[12]) / 24 + sum(window[1:12]) / 12
            if trend != 0:
                ratios[(t - 1) % 12 + 1].append(v / trend)
        if len(ratios) == 12:
            raw = {m: sum(r) / len(r) for m, r in ratios.items()}
            mean = sum(raw.values()) / 12
            for m, r in raw.items():
                want[(s, m)] = r / mean
    got = {(r.series_id, r.month): r.factor for r in models.seasonal_factors_job(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_adjusted_values_remove_the_factors(spark, small_dir):
    rows = models.iterative_seasonal_adjustment_job(spark, small_dir).collect()
    assert rows
    assert all(math.isclose(r.adjusted * r.seasonal_factor, r.value, rel_tol=1e-9) for r in rows)
    per_series = defaultdict(set)
    for r in rows:
        per_series[r.series_id].add((r.month, round(r.seasonal_factor, 12)))
    assert all(len(v) == 12 for v in per_series.values())


def test_clusters_are_stable_and_cover_complete_series(spark, small_dir):
    a = {r.series_id: r.cluster for r in models.cluster_series_shapes_job(spark, small_dir).collect()}
    b = {r.series_id: r.cluster for r in models.cluster_series_shapes_job(spark, small_dir).collect()}
    assert a == b and a
    assert all(s.endswith("01") for s in a)


def test_distinct_series_estimates(spark, data_root):
    for folder in ("sf0.001", "sf0.1"):
        data_dir = f"{data_root}/{folder}"
        exact = dict(duckdb.sql(f"""SELECT substr(series_id, 4, 2), count(DISTINCT series_id)
                                    FROM '{data_dir}/ces_observations.parquet' GROUP BY 1""").fetchall())
        got = {r.sector_code: r.series_estimate for r in catalog.approx_distinct_series_job(spark, data_dir).collect()}
        assert set(got) == set(exact)
        for code, n in exact.items():
            assert got[code] == n if n < 100 else abs(got[code] - n) <= 0.1 * n


def test_quantiles_are_values_with_close_ranks(spark, small_dir):
    values = defaultdict(list)
    for s, p, v in duckdb.sql(f"SELECT series_id, period, value FROM '{small_dir}/ces_observations.parquet'").fetchall():
        if re.fullmatch(r"M(0[1-9]|1[0-2])", p):
            values[s[-2:]].append(v)
    for r in catalog.approx_value_quantiles_job(spark, small_dir).collect():
        vals = sorted(values[r.measure])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_sample_takes_whole_series_reproducibly(spark, data_root, folder):
    obs = tables.observations(spark, f"{data_root}/{folder}")
    sample = catalog.sample_series(obs)
    chosen = {r.series_id for r in sample.select("series_id").distinct().collect()}
    total = obs.select("series_id").distinct().count()
    assert chosen == {r.series_id for r in catalog.sample_series(obs).select("series_id").distinct().collect()}
    assert abs(len(chosen) - 0.01 * total) <= 4 * math.sqrt(0.01 * 0.99 * total)
    assert len(chosen) >= 1
    assert sample.count() == obs.where(F.col("series_id").isin(list(chosen))).count()
