"""Laws the jobs must keep whatever the data and its partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from wellspark import jobs
from wellspark.functions.components import QUALITY_COLUMNS
from wellspark.operators import sequence
from wellspark.operators.sequence import ordered_scan
from wellspark.plans import net_volumes
from wellspark.sources.tables import load_tables


def _brute_force(rows):
    """Per-key row numbers, fills and null-poisoned running sums, computed in plain Python."""
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    out = {}
    for k, items in groups.items():
        items.sort(key=lambda r: (r[1], r[2] is None, r[2] or 0))
        total, known = 0.0, True
        for i, (_, t, v) in enumerate(items):
            up = v if v is not None else next((x[2] for x in items[i + 1:] if x[2] is not None), None)
            down = v if v is not None else next((x[2] for x in reversed(items[:i]) if x[2] is not None), None)
            known = known and v is not None
            total += v or 0.0
            out[(k, i + 1)] = (t, up, down, total if known else None)
    return out


@pytest.mark.parametrize("split", [False, True], ids=["whole", "cut"])
def test_scan_matches_brute_force_with_a_hot_key(spark, monkeypatch, split):
    if split:
        monkeypatch.setattr(sequence, "KEY_ROWS", 1)
    rng = random.Random(7)
    # Made-up series: key "hot" holds most rows, None is a key of its own.
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randint(1, 500), rng.choice([None, float(rng.randint(0, 9))]))
            for _ in range(4000)]
    df = spark.createDataFrame(rows, "k string, t int, v double").repartition(13)
    out = ordered_scan(df.withColumn("u", F.col("v")).withColumn("w", F.col("v")), "k", ["t", "v"], index="n",
                       fill_up=["v"], fill_down=["u"], fill_up_then_down=["w"], totals={"s": "v"},
                       at_index={"s3": ("s", 3), "s700": ("s", 700)})
    got = {(r.k, r.n): (r.t, r.v, r.u, r.s) for r in out.collect()}
    assert got == _brute_force(rows)
    expected = _brute_force(rows)
    for r in out.collect():
        up, down = expected[(r.k, r.n)][1], expected[(r.k, r.n)][2]
        assert r.w == (up if up is not None else down)
        assert r.s3 == expected.get((r.k, 3), (None,) * 4)[3]
        assert r.s700 == expected.get((r.k, 700), (None,) * 4)[3]


def test_scan_ignores_input_partitioning(spark, small):
    mon = load_tables(spark, small, ["mon_prod"])["mon_prod"]
    one = jobs.performance.cumulative_volumes(mon.coalesce(1)).collect()
    many = jobs.performance.cumulative_volumes(mon.repartition(17)).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)


def test_fill_keeps_known_values_and_is_idempotent(spark, small):
    t = load_tables(spark, small)
    raw = net_volumes.monthly_sequenced(t, fill=False)
    filled = net_volumes.monthly_sequenced(t)
    again = ordered_scan(filled, "PROPNUM", ["DAYS"], fill_up_then_down=list(net_volumes.FILLED_COLUMNS))
    key = ["PROPNUM", "DAYS"]
    a = {tuple(r[k] for k in key): r for r in raw.collect()}
    b = {tuple(r[k] for k in key): r for r in filled.collect()}
    c = {tuple(r[k] for k in key): r for r in again.collect()}
    assert a.keys() == b.keys() == c.keys()
    for k in a:
        for col in net_volumes.FILLED_COLUMNS:
            if a[k][col] is not None:
                assert b[k][col] == a[k][col]
            assert c[k][col] == b[k][col]


def test_monthly_sums_equal_daily_sums(spark, small):
    daily = load_tables(spark, small, ["daily"])["daily"]
    monthly = jobs.aggregates.monthly_volumes(daily)
    d = daily.agg(F.sum("Vol_Gas_Prod_Mcf"), F.sum("Vol_Oil_Sales_Bbl")).first()
    m = monthly.agg(F.sum("GRGAS_Mcf_Prod"), F.sum("GROIL_Bbl_Sales")).first()
    assert abs(d[0] - m[0]) < 1e-6 * max(1.0, abs(d[0])) and abs(d[1] - m[1]) < 1e-6 * max(1.0, abs(d[1]))


def test_shrunk_gas_plus_shrink_is_sales(spark, small):
    rows = jobs.monthly_net_rows(spark, small).where(F.col("Total_Shrink_Mcf_w_Ethane").isNotNull()).collect()
    assert rows
    for r in rows:
        assert abs(r.GRGAS_Mcf_Shrunk_w_Ethane + r.Total_Shrink_Mcf_w_Ethane - r.GRGAS_Mcf_Sales) < 1e-6 * max(
            1.0, abs(r.GRGAS_Mcf_Sales))


def test_daily_rows_repeat_per_plan_row(spark, small):
    t = load_tables(spark, small)
    rows = net_volumes.daily_net_rows(t).count()
    assert net_volumes.daily_net_volumes(t).count() >= rows
    assert set(QUALITY_COLUMNS) <= set(net_volumes.daily_net_volumes(t).columns)


def test_hot_key_is_split_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(sequence, "KEY_ROWS", 1)
    # Made-up series in which one key holds nine rows in ten.
    rows = [("hot" if i % 10 else f"w{i}", i, float(i % 7) if i % 3 else None) for i in range(20000)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = ordered_scan(df, "k", ["t"], index="n", fill_down=["v"])
        hot = out.where(F.col("k") == "hot").select("n", "t", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    largest = max(sum(r.task == task for r in hot) for task in {r.task for r in hot})
    assert len({r.task for r in hot}) >= 4 and largest < 0.6 * len(hot)
    assert sorted(r.n for r in hot) == list(range(1, len(hot) + 1))
    assert all(a.t < b.t for a, b in zip(sorted(hot, key=lambda r: r.n), sorted(hot, key=lambda r: r.n)[1:]))


def test_a_series_with_one_value_only_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(sequence, "KEY_ROWS", 1)
    df = spark.createDataFrame([("a", None, 1.0)] * 50 + [("a", 3, None)], "k string, t int, v double")
    got = ordered_scan(df, "k", ["t"], index="n", fill_up_then_down=["v"], totals={"s": "v"}).collect()
    assert sorted((r.n, r.t, r.v, r.s) for r in got if r.t) == [(1, 3, 1.0, None)]
    assert sorted(r.n for r in got) == list(range(1, 52))


def test_rows_of_each_key_are_counted_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(sequence, "KEY_ROWS", 20)
    df = spark.range(100).select(F.when(F.col("id") % 4 > 0, "big").alias("k"), F.col("id").alias("t"))
    read = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = ordered_scan(df, "k", ["t"], index="n", sizes=df.select("k").mapInPandas(counting, "k string")).collect()
    assert read.value == 100
    assert sorted((r.k or "", r.n) for r in rows) == [("", n) for n in range(1, 26)] + [("big", n) for n in range(1, 76)]
