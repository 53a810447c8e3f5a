"""Streams, refreshes and snapshots: restarts neither lose nor double count."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import diff_rows
from wellspark import jobs
from wellspark.plans.performance import well_performance
from wellspark.sources import keyed
from wellspark.sources.tables import load_tables, read_table
from wellspark.streaming import refresh, rollups


def _split_into_files(df, folder, parts):
    # Rows are spread over several files so that the stream reads them in batches.
    df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition("__part").drop(
        "__part").write.parquet(folder)


def test_monthly_volumes_stream_resumes_exactly(spark, small):
    work = tempfile.mkdtemp(prefix="stream-")
    daily = read_table(spark, small, "daily")
    incoming = os.path.join(work, "incoming")
    _split_into_files(daily, incoming, 4)
    out, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    first = rollups.start_monthly_volumes_stream(spark, incoming, daily.schema, out, ckpt, files_per_batch=1)
    first.awaitTermination()
    # Late rows: a second copy of the first two files arrives after a restart.
    late = os.path.join(incoming, "late")
    daily.limit(300).write.parquet(late)
    again = rollups.start_monthly_volumes_stream(spark, incoming + "/*", daily.schema, out, ckpt, files_per_batch=2)
    again.awaitTermination()
    expected = jobs.aggregates.monthly_volumes(daily.unionByName(spark.read.parquet(late))).collect()
    got = rollups.monthly_volumes_table(spark, out).collect()
    assert not diff_rows([tuple(r) for r in got], [tuple(r) for r in expected])


def _stored_files(folder):
    return {os.path.join(path, f) for path, _, files in os.walk(os.path.join(folder, "data")) for f in files if f.endswith(".parquet")}


def test_stream_storage_follows_the_months_not_the_batches(spark, small):
    work = tempfile.mkdtemp(prefix="stream-")
    daily = read_table(spark, small, "daily")
    incoming, out = os.path.join(work, "incoming"), os.path.join(work, "table")
    for copy in range(6):
        daily.coalesce(1).write.parquet(os.path.join(incoming, str(copy)))
    query = rollups.start_monthly_volumes_stream(
        spark, incoming + "/*", daily.schema, out, os.path.join(work, "checkpoint"), files_per_batch=1)
    query.awaitTermination()
    # Six batches touch the same months: the last version and the one before it stay.
    last = refresh.latest_commit(spark, out)
    assert last[0] == 6
    live = keyed.bucket_folders(spark, out, last[1])
    versions = {f.split("/data/")[1].split("/")[0] for f in _stored_files(out)}
    assert len(versions) == 2 and len(_stored_files(out)) <= 2 * (len(live) + 8)
    got = rollups.monthly_volumes_table(spark, out)
    assert got.count() == jobs.monthly_volumes(spark, small).count()


def test_gas_quality_stream_equals_batch(spark, small):
    state = tempfile.mkdtemp(prefix="gas-stream-")
    got = jobs.gas_quality_stream(spark, small, state).collect()
    expected = jobs.monthly_gas_quality(spark, small).collect()
    assert not diff_rows([tuple(r) for r in got], [tuple(r) for r in expected])


def test_refresh_replaces_only_changed_wells(spark, small):
    t = load_tables(spark, small, ["prop", "mon_prod"])
    table = tempfile.mkdtemp(prefix="refresh-")
    first = refresh.refresh_well_performance(spark, t["prop"], t["mon_prod"], table).collect()
    assert not refresh._changed_wells(
        refresh.fingerprints(t["prop"], t["mon_prod"]), spark.read.parquet(
            refresh.part_path(table, refresh.FINGERPRINTS, refresh.latest_commit(spark, table)[1]))).count()
    same = refresh.refresh_well_performance(spark, t["prop"], t["mon_prod"], table).collect()
    assert not diff_rows([tuple(r) for r in first], [tuple(r) for r in same])
    # A made-up extra month for one well changes that well only.
    well = t["mon_prod"].select("Aries_Prop_Num").first()[0]
    extra = spark.createDataFrame([(well, None, 1.0, 2.0)], t["mon_prod"].schema).withColumn(
        "Prod_Dt", F.to_date(F.lit("2030-01-31")))
    grown = t["mon_prod"].unionByName(extra)
    before = _stored_files(table)
    updated = refresh.refresh_well_performance(spark, t["prop"], grown, table).collect()
    expected = well_performance(t["prop"], grown).collect()
    assert not diff_rows([tuple(r) for r in updated], [tuple(r) for r in expected])
    rewritten = {os.path.basename(os.path.dirname(f)) for f in _stored_files(table) - before}
    assert len(rewritten) == 1


def test_refresh_sees_a_value_move_to_another_column(spark, small):
    t = load_tables(spark, small, ["prop", "mon_prod"])
    well = t["mon_prod"].select("Aries_Prop_Num").first()[0]
    table = tempfile.mkdtemp(prefix="refresh-")
    # A made-up month whose volume is first booked as oil, then as gas.
    for gas, oil in ((None, 5.0), (5.0, None)):
        row = spark.createDataFrame([(well, gas, oil)], "Aries_Prop_Num string, Vol_Gas_Prod_Mcf double, Vol_Oil_Prod_Bbl double")
        row = row.withColumn("Prod_Dt", F.to_date(F.lit("2030-01-31")))
        months = t["mon_prod"].unionByName(row)
        got = refresh.refresh_well_performance(spark, t["prop"], months, table).collect()
        expected = well_performance(t["prop"], months).collect()
        assert not diff_rows([tuple(r) for r in got], [tuple(r) for r in expected])


def test_streams_clean_stored_names_and_accept_empty_tables(spark, small):
    source = tempfile.mkdtemp(prefix="stored-names-")
    daily = read_table(spark, small, "daily")
    daily.withColumnRenamed("Vol_Gas_Prod_Mcf", "Vol_Gas_Prod_(Mcf)").write.parquet(f"{source}/daily.parquet")
    read_table(spark, small, "gas").limit(0).write.parquet(f"{source}/gas.parquet")
    got = jobs.monthly_volumes_stream(spark, source).collect()
    assert not diff_rows([tuple(r) for r in got], [tuple(r) for r in jobs.monthly_volumes(spark, source).collect()])
    assert jobs.gas_quality_stream(spark, source).collect() == []
