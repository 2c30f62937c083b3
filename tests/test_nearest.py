"""Nearest stations and likely ids against comparing all with all."""

from __future__ import annotations

import math
import random

from isotherm.operators.id_match import suggest_station_ids
from isotherm.operators import positions
from isotherm.operators.positions import EARTH_RADIUS_KM, nearest_by_group, station_positions


def _distance(a, b):
    (lat, lon), (other_lat, other_lon) = (map(math.radians, p) for p in (a, b))
    square = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1, square)))


def test_nearest_equals_brute_force(spark):
    draw = random.Random(1)
    edges = [(90.0, 0.0), (90.0, 120.0), (-90.0, 5.0), (0.0, 180.0), (0.0, -180.0), (0.1, -179.9), (10.0, 10.0), (10.0, 10.0)]
    points = edges + [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)] + [(draw.gauss(40, 0.1), draw.gauss(-100, 0.1)) for _ in range(40)]
    rows = [(f"{i:03d}", draw.choice(["a", "b"]), *p) for i, p in enumerate(points)] + [("000", "a", 40.0, -100.0), ("far", "c", 1.0, 1.0)]
    givers = [r for r in rows if draw.random() < 0.4 and r[1] != "c"]
    schema = "id string, kind string, lat double, lon double"
    found = {(r["id"], r["kind"]): (r["nearest_id"], r["distance_km"]) for r in nearest_by_group(spark.createDataFrame(rows, schema), spark.createDataFrame(givers, schema), "kind").collect()}
    expected = {}
    for i, kind, *place in rows:
        for other, other_kind, *there in givers:
            if kind == other_kind:
                expected[i, kind] = min(expected.get((i, kind), (math.inf, "")), (_distance(place, there), other))
    assert found.keys() == expected.keys()
    for key, (far, _) in expected.items():
        assert math.isclose(found[key][1], far, rel_tol=1e-9, abs_tol=1e-4)
    assert nearest_by_group(spark.createDataFrame([], schema), spark.createDataFrame(givers, schema), "kind").count() == 0


def test_dense_stations_are_searched_in_smaller_cells(spark):
    draw = random.Random(2)
    rows = [(f"{i:04d}", "a", draw.uniform(40, 40.4), draw.uniform(-100, -99.6)) for i in range(2000)]
    givers = spark.createDataFrame(rows[:1500], "id string, kind string, lat double, lon double")
    crowd, few = (positions.first_cell(positions._in_space(df), "kind") for df in (givers, givers.limit(3)))
    assert crowd <= few / 8
    found = nearest_by_group(spark.createDataFrame(rows[1500:], givers.schema), givers, "kind").collect()
    assert len(found) == 500
    for r in found:
        far, nearest = min((_distance(rows[int(r["id"])][2:], there), other) for other, _, *there in rows[:1500])
        assert r["nearest_id"] == nearest and math.isclose(r["distance_km"], far, rel_tol=1e-9)


def test_positions_outside_the_globe_do_not_count(spark):
    rows = [("1", 90.0, 180.0), ("1", 90.0, 180.0), ("2", 90.1, 0.0), ("3", None, 0.0), ("4", float("nan"), 0.0), ("5", -0.0, 0.0), ("5", 0.0, 0.0)]
    found = station_positions(spark.createDataFrame(rows, "station_id string, lat double, lon double"))
    assert sorted(r["station_id"] for r in found.collect()) == ["1", "5"]


def _changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggested_ids_are_found_once_without_a_sort(spark):
    """Tasks don't gather the suggestions, of which there are many times more than ids."""
    stations, readings = (spark.createDataFrame([(i,) for i in ids], "station_id string") for ids in (["110", "100"], ["0110", "101", "11"]))
    found = suggest_station_ids(stations, readings)
    assert sorted(r[:3] for r in found.collect()) == [("0110", "110", 0), ("101", "100", 1), ("11", "110", 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "Aggregate" not in plan


def test_suggested_ids_equal_brute_force(spark):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("001é ", k=draw.randint(0, 5)))
    catalog, ids = {word() for _ in range(60)}, [word() for _ in range(200)]
    stations = spark.createDataFrame([(s,) for s in catalog for _ in range(2)], "station_id string")
    found = suggest_station_ids(stations, spark.createDataFrame([(s,) for s in ids], "station_id string"))
    expected = []
    for unknown in set(ids) - catalog:
        far = {s: _changes(unknown.lstrip("0"), s.lstrip("0")) for s in catalog}
        expected += [(unknown, s, d, ids.count(unknown)) for s, d in far.items() if d == min(far.values()) and d <= 1]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
