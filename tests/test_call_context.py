"""Nearest neighborhoods and busy units against plain Python."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from embertide.operators.nearest import EARTH_METRES, nearest_locations
from embertide.plans.call_context import delay_by_busy_units, missing_neighborhoods, with_filled_neighborhoods


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_METRES * math.asin(min(1, math.sqrt(h)))


def test_nearest_location_everywhere_on_the_globe(spark):
    rng = random.Random(3)
    anywhere = lambda: (rng.uniform(-180, 180), math.degrees(math.asin(rng.uniform(-1, 1))))
    town = lambda: (-122.4 + rng.uniform(-0.1, 0.1), 37.7 + rng.uniform(-0.1, 0.1))
    edges = [(180.0, 10.0), (-179.999, 10.0), (0.0, 90.0), (77.0, 89.9999), (12.0, -90.0), (0.0, 0.0), (90.0, 0.0)]
    places = [anywhere() for _ in range(60)] + [town() for _ in range(300)] + edges
    searches = [anywhere() for _ in range(60)] + [town() for _ in range(60)] + places[:20]
    searches += [(-180.0, 10.1), (179.9995, 10.0), (-100.0, 89.99995), (50.0, -89.0), (-123.5, 37.7), (-57.6, -37.7)]
    frame = lambda rows: spark.createDataFrame([*rows, rows[0], (None, 1.0)], "lon double, lat double")
    got = {(r.lon, r.lat): r for r in nearest_locations(frame(searches), frame(places)).collect()}
    assert set(got) == set(searches)
    for search, row in got.items():
        assert abs(row.distance_m - min(metres(search, place) for place in places)) < 1e-3
        assert abs(metres(search, (row.near_lon, row.near_lat)) - row.distance_m) < 1e-3
    assert got[places[0]].distance_m == 0


def test_missing_neighborhoods_come_from_the_nearest_location(spark):
    rows = [
        ("a", "Mission", "POINT (1 1)"), ("b", "Mission", "POINT (1 1)"), ("c", "Castro", "POINT (1 1)"),
        ("d", "Sunset", "POINT (2 1)"), ("e", "Noe", "POINT (2 1)"), ("f", None, "POINT (1.4 1)"),
        ("g", None, "POINT (2 1)"), ("h", None, "nowhere"), ("i", None, None), ("j", "Marina", None),
    ]
    calls = spark.createDataFrame(rows, "RowID string, Neighborhood string, CaseLocation string")
    found = missing_neighborhoods(calls)
    assert {r.RowID: (r.filled, r.distance_m == 0) for r in found.collect()} == {"f": ("Mission", False), "g": ("Noe", True)}
    filled = {r.RowID: r.Neighborhood for r in with_filled_neighborhoods(calls, found).collect()}
    assert filled == {**{r[0]: r[1] for r in rows}, "f": "Mission", "g": "Noe"}
    unknown = missing_neighborhoods(calls.where("RowID = 'g'"))
    assert [tuple(r) for r in unknown.collect()] == [("g", None, None)]


def test_busy_units_match_counting_one_by_one(spark):
    rng = random.Random(11)
    text = lambda t: t.strftime("%m/%d/%Y %I:%M:%S %p")
    start = datetime(2024, 3, 9, 22)
    rows = []
    for call in range(220):
        received = start + timedelta(minutes=5 * rng.randrange(150))
        for unit in rng.sample("ABCDEF", rng.randint(1, 3)):
            # Some units are dispatched before the call was received, and some stay for days.
            dispatched = received + timedelta(minutes=5 * rng.choice([-2, 0, 0, 1, 2]))
            free = dispatched + timedelta(minutes=5 * rng.choice([-1, 0, 1, 3, 9, 400]))
            rows.append((call, unit, rng.choice(["B01", "B02", None]), text(received),
                         rng.choice([text(dispatched), text(dispatched), "soon"]), text(free),
                         text(received + timedelta(minutes=rng.choice([-1, 0, 4, 7])))))
    calls = spark.createDataFrame(
        rows, "CallNumber long, UnitID string, Battalion string, ReceivedDtTm string, DispatchDtTm string, "
              "AvailableDtTm string, OnSceneDtTm string")
    read = lambda t: None if t == "soon" else datetime.strptime(t, "%m/%d/%Y %I:%M:%S %p")
    want, seconds = Counter(), defaultdict(float)
    for call, _, battalion, received, _, _, on_scene in rows:
        delay, at = (read(on_scene) - read(received)).total_seconds(), read(received)
        if battalion and delay > 0:
            busy = {u for c, u, b, _, d, a, _ in rows if b == battalion and c != call and read(d) and read(d) <= at < read(a)}
            want[battalion, len(busy)] += 1
            seconds[battalion, len(busy)] += delay
    got = {(r.Battalion, r.busy_units): (r.dispatches, r.avg_delay) for r in delay_by_busy_units(calls).collect()}
    assert got == {key: (n, seconds[key] / n) for key, n in want.items()} and len(got) > 8
