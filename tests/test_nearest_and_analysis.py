"""Nearest-station attribution (both strategies against brute force) and the
jobs built on it."""

from __future__ import annotations

import math
import random
from datetime import date
from terrapulse.plans import analysis


def _brute(points, sites):
    out = []
    for lat, lon in points:
        if lat is None or lon is None or not sites:
            out.append((lat, lon, None, None, None))
            continue
        best = min(((lat - s_lat) ** 2 + (lon - s_lon) ** 2, code, state)
                   for code, state, s_lat, s_lon in sites)
        out.append((lat, lon, best[1], best[2], math.sqrt(best[0])))
    return sorted(out, key=str)


def test_correlations_need_two_pairs(spark):
    climate = spark.createDataFrame([(date(2024, 1, 1), 30.0), (date(2024, 2, 1), 32.0),
                                     (date(2024, 3, 1), 34.0)],
                                    "year_month date, avg_temp_max_c double")
    staged = spark.createDataFrame([(date(2024, 1, 5),), (date(2024, 2, 5),), (date(2024, 2, 6),),
                                    (date(2024, 3, 5),), (date(2024, 3, 6),), (date(2024, 3, 7),)],
                                   "acquired_date date")
    r = analysis.heat_fire(climate, staged).first()
    assert r.n == 3 and abs(r.r - 1.0) < 1e-12
    one = analysis.heat_fire(climate.limit(1), staged).first()
    assert (one.n, one.r) == (1, None)
