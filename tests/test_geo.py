"""Spatial operators against brute force over every pair of cities."""

from __future__ import annotations

import math
import random

import pytest

from zonecast.operators import geo
from zonecast.plans import geo as geo_plans


def haversine(a, b) -> float:
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi, dlmb = p2 - p1, math.radians(b[1]) - math.radians(a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlmb / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def brute_neighbors(points: dict[str, tuple[float, float]], k: int) -> list[tuple]:
    out = []
    for c, p in points.items():
        others = sorted((round(haversine(p, q), 9), n) for n, q in points.items() if n != c)
        out += [(c, r + 1, n, round(d, 6)) for r, (d, n) in enumerate(others[:k])]
    return sorted(out)


def brute_regions(points: dict[str, tuple[float, float]], radius: float) -> list[tuple]:
    parent = {c: c for c in points}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c

    names = sorted(points)
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            if haversine(points[a], points[b]) <= radius:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for c in names:
        members.setdefault(find(c), []).append(c)
    return sorted((c, min(m), len(m)) for m in members.values() for c in m)


def made_up_cities() -> dict[str, tuple[float, float]]:
    """Invented places: a dense cluster, a chain of 20 km hops, poles, the date line and scattered points."""
    rng = random.Random(7)
    pts = {f"dense-{i:03d}": (48.85 + rng.uniform(-0.05, 0.05), 2.35 + rng.uniform(-0.05, 0.05)) for i in range(150)}
    pts.update({f"chain-{i:02d}": (10.0, 30.0 + i * 0.18) for i in range(8)})
    pts.update({"north": (90.0, 0.0), "north-2": (89.9, 120.0), "south": (-90.0, 45.0)})
    pts.update({"east-edge": (0.0, 179.99), "west-edge": (0.0, -179.99)})
    pts.update({"twin-a": (-33.0, 151.0), "twin-b": (-33.0, 151.0)})
    pts.update({f"scatter-{i:02d}": (rng.uniform(-80, 80), rng.uniform(-180, 180)) for i in range(40)})
    return pts


def _frame(spark, points):
    return spark.createDataFrame([(c, p[0], p[1]) for c, p in points.items()], "city string, lat double, lon double")


def _rounded(rows):
    return sorted((r.city, r.rank, r.neighbor, round(r.distance_km, 6)) for r in rows)


def test_nearest_neighbors_made_up_points(spark):
    pts = made_up_cities()
    got = geo.nearest_neighbors(_frame(spark, pts), 3).collect()
    assert _rounded(got) == brute_neighbors(pts, 3)


def test_proximity_regions_made_up_points(spark):
    pts = made_up_cities()
    got = geo.proximity_regions(_frame(spark, pts), 25.0).collect()
    assert sorted((r.city, r.region, r.region_size) for r in got) == brute_regions(pts, 25.0)


def test_no_join_passes_cities_through_the_driver(spark):
    cities = _frame(spark, made_up_cities())
    for result in (geo.near_pairs(cities, 25.0), geo.proximity_regions(cities, 25.0), geo.nearest_neighbors(cities, 3)):
        result.collect()
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_plans_match_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    pts = {r.city: (r.lat, r.lon) for r in geo_plans.located_cities(spark, folder).collect()}
    assert _rounded(geo_plans.nearest_neighbors(spark, folder).collect()) == brute_neighbors(pts, 3)
    got = geo_plans.nearby_city_regions(spark, folder).collect()
    assert sorted((r.city, r.region, r.region_size) for r in got) == brute_regions(pts, 25.0)
