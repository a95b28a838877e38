"""The search for the nearest station against measuring every distance."""

from __future__ import annotations

import numpy as np

from terrapulse.plans.fire_weather import nearest_places


def test_nearest_places_equal_measuring_all_distances():
    pick = np.random.default_rng(3)
    lat, lon = pick.uniform(-24, -2, 3000).round(2), pick.uniform(-60, -41, 3000).round(2)
    to_lat, to_lon = pick.uniform(-24, -2, 500).round(1), pick.uniform(-60, -41, 500).round(1)
    to_lat[400:], to_lon[400:] = to_lat[:100], to_lon[:100]  # equal places: the first one counts
    lat[7] = np.nan
    plain = ((lat[:, None] - to_lat) ** 2 + (lon[:, None] - to_lon) ** 2).argmin(axis=1)
    plain[7] = -1
    assert (nearest_places(lat, lon, to_lat, to_lon) == plain).all()
    assert (nearest_places(lat, lon, to_lat[:0], to_lon[:0]) == -1).all()
