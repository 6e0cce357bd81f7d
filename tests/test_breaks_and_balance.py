"""Trend breaks against all splits, and balanced accounts against the conditions that define them."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from silverbook import jobs
from silverbook.plans import breaks
from tests.conftest import rows_of, same_rows


def best_split(points: list[tuple[int, float]]) -> list[tuple]:
    """The best of all splits into runs of four points or more, by plain least squares."""

    def line(run):
        years, logs = np.array(run).T
        slope, level = np.polyfit(years - years[0], logs, 1)
        return slope, float(((logs - level - slope * (years - years[0])) ** 2).sum())

    fits, found, n = {}, [], len(points)
    for i, j in itertools.combinations(range(n + 1), 2):
        if j - i >= 4:
            fits[i, j] = line(points[i:j])
    for k in range(n // 4):
        for inner in itertools.combinations(range(4, n - 3), k):
            edges = [0, *inner, n]
            runs = list(zip(edges, edges[1:]))
            if all(r in fits for r in runs):
                found.append((sum(fits[r][1] for r in runs) + 0.05 * k, k, inner, runs))
    least = min((f[0] for f in found), default=0)
    runs = min((f[1:] for f in found if f[0] <= least + 1e-9), default=(0, (), []))[2]
    return [(s + 1, points[i][0], points[j - 1][0], math.expm1(fits[i, j][0])) for s, (i, j) in enumerate(runs)]


def test_breaks_are_the_best_of_all_splits(spark):
    rng = np.random.default_rng(4)
    series = {}
    for m in range(40):
        steps = np.repeat(rng.normal(0.05, 0.15, 6), 4)[:22] + rng.normal(0, 0.02 * (m % 3), 22)
        series[m] = [(2002 + k, float(v)) for k, v in enumerate(np.exp(12 + np.cumsum(steps))) if rng.random() > 0.1]
    series |= {40: [(2002 + k, 5.0) for k in range(22)], 41: [(2002, 1.0), (2010, 2.0), (2011, 0.0), (2012, -3.0), (2013, 4.0)], 42: [(2002 + 3 * k, 2.0**k) for k in range(4)]}
    # Equal steps up and down: splits with the same costs.
    series[43] = [(2002 + k, math.exp(0.5 * (k // 4 % 2))) for k in range(20)]
    rows = [(m, y, x) for m, s in series.items() for y, x in s]
    got = rows_of(breaks.trend_runs(spark.createDataFrame(rows, "municipio_id long, ano int, x double"), 22))
    expected = [(m, *run) for m, s in series.items() for run in best_split([(y, math.log(x)) for y, x in s if x > 0])]
    assert len(got) > 60 and same_rows(got, expected, digits=7)


def test_breaks_of_an_edition(spark, mid_dir):
    got = rows_of(jobs.gdp_structural_breaks(spark, mid_dir))
    values: dict[int, dict[int, float]] = {}
    repeated = set()
    for m, year_id, x in rows_of(jobs.fact_pib(spark, mid_dir)):
        if x is not None and x > 0:
            if values.get(m, {}).get(2001 + year_id, x) != x:
                repeated.add(m)
            values.setdefault(m, {})[2001 + year_id] = max(x, values.get(m, {}).get(2001 + year_id, x))
    some = {*sorted(values)[::60], *repeated}
    expected = [(m, *run) for m in some for run in best_split([(y, math.log(x)) for y, x in sorted(values[m].items())])]
    assert same_rows([r for r in got if r[0] in some], expected, digits=7)
