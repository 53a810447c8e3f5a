"""Jobs with approximate or fitted answers, checked against exact brute force."""

import random
import statistics
import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from wellspark.plans.surveillance import VOLUMES, usual_volumes
from wellspark.plans import performance
from wellspark.sources.tables import load_tables


def _rank_ok(values, value, q):
    """``value`` is in ``values`` at an ascending rank within 1% (at least one place) of q*n."""
    values = sorted(values)
    n = len(values)
    tolerance = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - q * n) <= tolerance for r in ranks)


def test_type_curve_percentiles_are_group_values_of_the_right_rank(spark, medium):
    wells = performance.well_milestones(*load_tables(spark, medium, ["prop", "mon_prod"]).values())
    groups = {}
    for r in wells.where(F.col("CUMGAS_12MMCF").isNotNull()).collect():
        groups.setdefault((r["TYPE_CURVE_REGION"], r["VINTAGE"]), []).append(r["CUMGAS_12MMCF"])
    out = performance.type_curve_percentiles(wells).collect()
    assert {(r["TYPE_CURVE_REGION"], r["VINTAGE"]) for r in out} == set(groups)
    for r in out:
        values = groups[(r["TYPE_CURVE_REGION"], r["VINTAGE"])]
        assert r["wells"] == len(values)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(values, r[name], q), (r, sorted(values))


def test_decline_fit_matches_least_squares(spark):
    # Made-up monthly series: a clean exponential, a noisy one with a zero
    # month and a ramp before the peak, a single producing month, and a
    # flat well.
    series = {
        "CLEAN": [1000.0 * math.exp(-0.05 * t) for t in range(24)],
        "NOISY": [200.0, 600.0, 900.0, 850.0, 0.0, 700.0, 720.0, 610.0, 580.0, None, 500.0, 470.0],
        "ONE": [None, 300.0],
        "FLAT": [100.0] * 6,
    }
    day = lambda m: dt.date(2020 + m // 12, m % 12 + 1, 28)
    rows = [(w, day(m), g) for w, gs in series.items() for m, g in enumerate(gs)]
    # The clean decline again with every other month missing, and with every row repeated.
    rows += [("GAPS", day(m), g) for m, g in enumerate(series["CLEAN"]) if m % 2 == 0]
    rows += [("TWICE", day(m), g) for m, g in enumerate(series["CLEAN"])] * 2
    mon_prod = spark.createDataFrame(rows, "Aries_Prop_Num string, Prod_Dt date, Vol_Gas_Prod_Mcf double")
    prop = spark.createDataFrame([(w, "R1") for w in series], "PROPNUM string, TYPE_CURVE_REGION string")
    got = {r["PROPNUM"]: r for r in performance.decline_curve_fit(prop, mon_prod).collect()}
    for w in ("GAPS", "TWICE"):
        assert math.isclose(got[w]["decline_per_month"], 0.05, rel_tol=1e-9)
    for w, gs in series.items():
        pts = [(m + 1, g) for m, g in enumerate(gs) if g is not None and g > 0]
        peak_q = max(g for _, g in pts)
        peak = min(m for m, g in pts if g == peak_q)
        use = [(m - peak, math.log(g)) for m, g in pts if m >= peak]
        r = got[w]
        assert r["months_fitted"] == len(use)
        if len(use) < 2:
            assert r["decline_per_month"] is None
            continue
        t, y = np.array([u[0] for u in use], float), np.array([u[1] for u in use], float)
        slope, intercept = np.polyfit(t, y, 1)
        assert math.isclose(r["decline_per_month"], -slope, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["qi_mcf"], math.exp(intercept), rel_tol=1e-9)
        assert math.isclose(r["annual_effective_decline"], 1 - math.exp(12 * slope), rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(got["CLEAN"]["decline_per_month"], 0.05, rel_tol=1e-9)
    assert math.isclose(got["CLEAN"]["r_squared"], 1.0, rel_tol=1e-9)


def test_usual_volumes_are_exact_medians(spark):
    # Made-up volumes: a large well, ties, an even and a single count.
    r = random.Random(4)
    volumes = {"large": [r.lognormvariate(3, 1) for _ in range(30_001)], "ties": [5.0] * 700 + [7.0] * 700, "even": [1.0, 2.0, 4.0, -8.0], "one": [3.0, 0.0, None]}
    volumes[None] = [9.0, float("nan"), 1.0]
    rows = [(well, v, None, None, None) for well, values in volumes.items() for v in values]
    daily = spark.createDataFrame(rows, "Aries_Prop_Num string, " + ", ".join(f"{c} double" for c in VOLUMES))
    got = {x.Aries_Prop_Num: x.usual_volume for x in usual_volumes(daily).collect()}
    assert got == {well: statistics.median(abs(v) for v in values if v and v == v) for well, values in volumes.items()}
