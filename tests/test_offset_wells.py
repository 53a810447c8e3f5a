"""Nearest wells against a comparison of all pairs. Locations and volumes are made up for the tests."""

import datetime as dt
import math
import random

from wellspark.plans.offsets import EARTH_KM, offset_wells
from wellspark.plans.performance import milestone_volumes


def _km(a, b):
    lat, lon, other_lat, other_lon = map(math.radians, (*a, *b))
    half = lambda x, y: math.sin((x - y) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1.0, math.sqrt(half(lat, other_lat) + math.cos(lat) * math.cos(other_lat) * half(lon, other_lon))))


def _offsets(spark, places, months=12):
    prop = spark.createDataFrame([(n, *p) for n, p in places.items()], "PROPNUM string, LATITUDE double, LONGITUDE double")
    rows = [(n, dt.date(2020, m + 1, 1), 1000.0 * i, 1.0) for i, n in enumerate(places) for m in range(months)]
    mon = spark.createDataFrame(rows, "Aries_Prop_Num string, Prod_Dt date, Vol_Gas_Prod_Mcf double, Vol_Oil_Prod_Bbl double")
    return offset_wells(prop, mon).collect()


def test_offsets_equal_all_pairs(spark):
    r = random.Random(2)
    places = {f"field{i}": (32 + r.gauss(0, 0.02), -102 + r.gauss(0, 0.02)) for i in range(60)}
    places |= {f"pad{i:02}": (31.5, -101.0) for i in range(20)}
    places |= {f"line{i}": (r.uniform(-1, 1), r.choice((179.9, -179.9)) + r.uniform(-0.09, 0.09)) for i in range(12)}
    places |= {f"pole{i}": (r.choice((89.9, -89.99)), r.uniform(-180, 180)) for i in range(8)} | {"far": (-40.0, 20.0)}
    got = {(x.PROPNUM, x["rank"]): x for x in _offsets(spark, places)}
    gas = {n: 12.0 * i for i, n in enumerate(places)}
    assert len(got) == 5 * len(places)
    for name, place in places.items():
        nearest = sorted((round(_km(place, p), 9), n) for n, p in places.items() if n != name)[:5]
        for rank, (km, other) in enumerate(nearest, 1):
            row = got[name, rank]
            assert (row.offset_propnum, row.CUMGAS_12MMCF, row.offset_cumgas_12mmcf) == (other, gas[name], gas[other])
            assert math.isclose(row.distance_km, km, abs_tol=1e-6)


def test_few_wells_and_missing_locations(spark):
    got = _offsets(spark, {"a": (1.0, 2.0), "b": (-1.0, -178.0), "c": (None, 2.0), "d": (float("nan"), 2.0)})
    assert sorted((x.PROPNUM, x["rank"], x.offset_propnum) for x in got) == [("a", 1, "b"), ("b", 1, "a")]
    assert _offsets(spark, {"a": (1.0, 2.0), "b": (1.0, 2.0)}, months=11) == []


def test_milestones_send_few_rows_per_task(spark, small):
    plan = milestone_volumes(spark.read.parquet(f"{small}/mon_prod.parquet"))._jdf.queryExecution().executedPlan().toString()
    before, after = plan.rindex("WindowGroupLimit"), plan.index("Exchange hashpartitioning(Aries_Prop_Num")
    assert "Partial" in plan[before:] and after < before
