"""The expanding join gives exactly the rows of a many-to-many left join."""

from pyspark.sql import functions as F

from wellspark.operators.joins import expanding_join, keyed_join


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_expanding_join_equals_left_join(spark):
    left = spark.createDataFrame(
        [(1, "a", 1.0), (1, "a", 1.0), (2, "b", None), (3, None, 2.0), (None, "c", 3.0), (None, None, 4.0)],
        "k long, m string, v double",
    )
    right = spark.createDataFrame(
        [(1, "x", 10.0), (1, "y", 11.0), (1, "y", 11.0), (2, "z", None), (None, "n", 5.0), (9, "u", 1.0)],
        "rk long, label string, w double",
    )
    for match_nulls in (True, False):
        expected = keyed_join(left, right, [("k", "rk")], "left", match_nulls)
        got = expanding_join(left, right, [("k", "rk")], match_nulls)
        assert got.columns == expected.columns == ["k", "m", "v", "label", "w"]
        assert _rows(got) == _rows(expected)


def test_expanding_join_on_two_keys(spark):
    left = spark.range(0, 50).select(
        (F.col("id") % 5).alias("a"), (F.col("id") % 3).cast("string").alias("b"), F.col("id")
    )
    right = spark.range(0, 40).select(
        (F.col("id") % 4).alias("ra"), (F.col("id") % 2).cast("string").alias("rb"), (F.col("id") * 2).alias("p")
    )
    pairs = [("a", "ra"), ("b", "rb")]
    assert _rows(expanding_join(left, right, pairs)) == _rows(keyed_join(left, right, pairs, "left"))


def test_plan_joins_without_broadcast_give_the_same_rows(spark, small, monkeypatch):
    from wellspark import jobs
    from wellspark.operators import joins

    expected_month = _rows(jobs.join_plan_by_month(spark, small))
    expected_node = _rows(jobs.join_plan_by_node(spark, small))
    # Force the paths taken when the plan is too large to broadcast.
    monkeypatch.setattr(joins, "BROADCAST_VALUE_LIMIT", 0)
    monkeypatch.setattr(joins.checked_broadcast, "__defaults__", (0,))
    month = jobs.join_plan_by_month(spark, small)
    assert "__bucket" in month._jdf.queryExecution().sparkPlan().toString()
    assert _rows(month) == expected_month
    assert _rows(jobs.join_plan_by_node(spark, small)) == expected_node


def test_daily_rows_without_broadcast_are_the_same(spark, small, monkeypatch):
    from wellspark import jobs
    from wellspark.operators import joins

    expected = _rows(jobs.daily_net_rows(spark, small))
    monkeypatch.setattr(joins.checked_broadcast, "__defaults__", (0,))
    assert _rows(jobs.daily_net_rows(spark, small)) == expected


def test_rows_pair_with_any_number_of_plants(spark):
    from wellspark.operators.joins import pair_with_plants

    plants = spark.range(12_000).select(F.col("id").cast("string").alias("Plant_Name"), F.lit(0.5).alias("C2_RF"))
    paired = pair_with_plants(spark.createDataFrame([(1,), (None,)], "k long"), plants)
    assert paired.columns == ["k", "plant", "C2_RF"]
    assert paired.groupBy("k").agg(F.count_distinct("plant")).orderBy("k").collect() == [(None, 12_000), (1, 12_000)]
