"""Ready-to-run jobs: each takes a Spark session and the folder of input tables.

The folder holds one Parquet table per input name (``prop.parquet``,
``daily.parquet`` ...). Every job returns a lazy DataFrame; nothing is
collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.functions.components import GALLONS_PER_BBL, GAS_COLUMNS, HEATING_VALUE, MCF_PER_MMCF, QUALITY_COLUMNS
from wellspark.functions.dates import month_end, vintage_year
from wellspark.functions.measures import MEASURE_COLUMNS
from wellspark.operators import aggregates, columns, joins
from wellspark.operators.sequence import ordered_scan
from wellspark.plans import corrections, net_volumes, offsets, performance, planning, recovery, reports, surveillance
from wellspark.plans.options import Options
from wellspark.sources.snapshot import read_snapshot, snapshot_tables
from wellspark.sources.storage import new_run_dir
from wellspark.sources.tables import column_report, load_tables, name_report, read_table, table_path
from wellspark.streaming import refresh, rollups


def _tables(spark: SparkSession, source: str, *names: str):
    return load_tables(spark, source, names)


# Well performance -------------------------------------------------------------------------


def well_performance(spark: SparkSession, source: str) -> DataFrame:
    """Per-well monthly performance table with running totals and milestones."""
    t = _tables(spark, source, "prop", "mon_prod")
    return performance.well_performance(t["prop"], t["mon_prod"])


def well_performance_skip_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Well performance whose running totals skip missing volumes."""
    t = _tables(spark, source, "prop", "mon_prod")
    return performance.well_performance(t["prop"], t["mon_prod"], skip_nulls=True)


def period_index(spark: SparkSession, source: str) -> DataFrame:
    """Months on production per well, counting rows."""
    return performance.period_index(read_table(spark, source, "mon_prod"))


def cumulative_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Running gas and oil totals per well."""
    return performance.cumulative_volumes(read_table(spark, source, "mon_prod"))


def milestone_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Each well's cumulative gas and oil at months 3, 6 and 12."""
    return performance.milestone_volumes(read_table(spark, source, "mon_prod"))


def lateral_normalized(spark: SparkSession, source: str) -> DataFrame:
    """Monthly gas and oil per 1000 ft of lateral."""
    return well_performance(spark, source).select("PROPNUM", "MONTHS", "EFF_LAT", "GAS_MCF_1000", "OIL_BBL_1000")


def vintage_year_job(spark: SparkSession, source: str) -> DataFrame:
    """First-production year of every well, as text."""
    prop = read_table(spark, source, "prop")
    return prop.select(
        "PROPNUM", "FIRST_PROD", vintage_year("FIRST_PROD", prop.schema["FIRST_PROD"].dataType).alias("VINTAGE")
    )


def type_curve_by_vintage(spark: SparkSession, source: str) -> DataFrame:
    """Mean normalised monthly volumes by peer region, vintage and month on production."""
    return performance.type_curve_by_vintage(well_performance(spark, source))


def top_wells_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Ten wells with the largest 12-month cumulative gas per peer region."""
    t = _tables(spark, source, "prop", "mon_prod")
    return performance.top_wells_by_region(performance.well_milestones(t["prop"], t["mon_prod"]))


def type_curve_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """P10, P50, P90 of 12-month cumulative gas per peer region and vintage."""
    t = _tables(spark, source, "prop", "mon_prod")
    return performance.type_curve_percentiles(performance.well_milestones(t["prop"], t["mon_prod"]))


def offset_wells(spark: SparkSession, source: str) -> DataFrame:
    """Each well's 12-month cumulative gas beside that of its five nearest wells."""
    t = _tables(spark, source, "prop", "mon_prod")
    return offsets.offset_wells(t["prop"], t["mon_prod"])


def decline_curve_fit(spark: SparkSession, source: str) -> DataFrame:
    """Exponential decline fitted to each well's monthly gas."""
    t = _tables(spark, source, "prop", "mon_prod")
    return performance.decline_curve_fit(t["prop"], t["mon_prod"])


def conditional_value(spark: SparkSession, source: str) -> DataFrame:
    """Monthly gas of months with a positive volume, else null."""
    mon = read_table(spark, source, "mon_prod")
    return mon.select(
        "Aries_Prop_Num", "Prod_Dt", "Vol_Gas_Prod_Mcf",
        columns.conditional_value(F.col("Vol_Gas_Prod_Mcf") > 0, F.col("Vol_Gas_Prod_Mcf")).alias("Producing_Gas_Mcf"),
    )


def join_wells(spark: SparkSession, source: str) -> DataFrame:
    """Monthly production with well attributes, unknown wells kept."""
    t = _tables(spark, source, "prop", "mon_prod")
    attrs = (
        "API", "PROPNUM", "WELLCOMPID", "LEASE", "BUDGET_NODE", "TYPE_CURVE_REGION", "TYPE_CURVE_SUBREGION",
        "FIRST_PROD", "EFF_LAT", "RSV_CAT", "ZONE", "REGION9",
    )
    joined = joins.join_wells(t["mon_prod"].select(*performance.MONTHLY_COLUMNS), t["prop"], attrs)
    return joined.select(
        "PROPNUM", "Prod_Dt", "Vol_Gas_Prod_Mcf", "Vol_Oil_Prod_Bbl", *[a for a in attrs if a != "PROPNUM"]
    )


# Gas recovery -----------------------------------------------------------------------------


def gas_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Wellhead and recovered liquids per completion and month."""
    t = _tables(spark, source, "gas", "plant_rf")
    return recovery.gas_recovery(t["gas"], t["plant_rf"])


def recovery_ratio(spark: SparkSession, source: str) -> DataFrame:
    """Recovered share of wellhead liquids per completion and month."""
    return recovery.recovery_ratios(gas_recovery(spark, source))


def recovery_ratio_preview(spark: SparkSession, source: str) -> DataFrame:
    """The first six completion-months' recovery ratios."""
    return recovery.recovery_ratio_preview(gas_recovery(spark, source))


def wellhead_liquids(spark: SparkSession, source: str) -> DataFrame:
    """GPM and NGL yield of every gas sample."""
    return recovery.sample_liquids(read_table(spark, source, "gas"))


def monthly_gas_quality(spark: SparkSession, source: str) -> DataFrame:
    """Mean gas analysis per completion and month."""
    return aggregates.monthly_gas_quality(read_table(spark, source, "gas"))


def mean_recovery(spark: SparkSession, source: str) -> DataFrame:
    """One row of mean recovery factors."""
    return aggregates.mean_recovery(read_table(spark, source, "plant_rf"))


def drop_by_position(spark: SparkSession, source: str) -> DataFrame:
    """Recovery factors without the plant label column."""
    return columns.drop_by_position(read_table(spark, source, "plant_rf"))


def join_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Monthly gas analysis with the mean recovery factors on every row."""
    t = _tables(spark, source, "gas", "plant_rf")
    return recovery.joined_recovery(t["gas"], t["plant_rf"])


def per_plant_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Recovered liquids of each completion-month under each plant's factors."""
    t = _tables(spark, source, "gas", "plant_rf")
    return recovery.per_plant_recovery(t["gas"], t["plant_rf"])


# Net volumes --------------------------------------------------------------------------------

#: What net volumes are computed from, and that with the plan they are set beside.
VOLUME_INPUTS = ("prop", "daily", "interest", "gas", "cond", "plant_rf")
NET_INPUTS = (*VOLUME_INPUTS, "fcube")


def monthly_net_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Net volumes per well-month beside the plan of the well's node."""
    return net_volumes.monthly_net_volumes(_tables(spark, source, *NET_INPUTS))


def daily_net_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Net volumes per well-day beside every node's plan of the month."""
    return net_volumes.daily_net_volumes(_tables(spark, source, *NET_INPUTS))


def daily_net_rows(spark: SparkSession, source: str) -> DataFrame:
    """Net volumes per well-day before the plan join."""
    return net_volumes.daily_net_rows(_tables(spark, source, *VOLUME_INPUTS))


def monthly_net_rows(spark: SparkSession, source: str) -> DataFrame:
    """Net volumes per well-month before the plan join."""
    return net_volumes.monthly_net_rows(_tables(spark, source, *VOLUME_INPUTS))


def net_volume_measures(spark: SparkSession, source: str) -> DataFrame:
    """Recovered liquids, shrink, net gas, oil, NGL and BOE of each well-month."""
    return monthly_net_rows(spark, source).select("PROPNUM", "MON_END_DATE", "DAYS", *MEASURE_COLUMNS)


_FILL_OUTPUT = ("PROPNUM", "MON_END_DATE", "DAYS", *net_volumes.FILLED_COLUMNS)


def fill_quality(spark: SparkSession, source: str) -> DataFrame:
    """The twelve quality columns filled within each well, next value first."""
    t = _tables(spark, source, *VOLUME_INPUTS)
    return net_volumes.monthly_sequenced(t).select(*_FILL_OUTPUT)


def fill_quality_table_scope(spark: SparkSession, source: str) -> DataFrame:
    """The twelve quality columns filled across the whole table, over well boundaries."""
    t = _tables(spark, source, *VOLUME_INPUTS)
    return net_volumes.monthly_sequenced(t, Options(fill_scope="table")).select(*_FILL_OUTPUT)


def _monthly_wells(spark: SparkSession, source: str, columns_: tuple[str, ...]) -> DataFrame:
    t = _tables(spark, source, "prop", "daily")
    return joins.join_wells(aggregates.monthly_volumes(t["daily"]), t["prop"], columns_)


def join_gas_samples(spark: SparkSession, source: str) -> DataFrame:
    """Each well-month with that month's mean gas analysis."""
    wells = _monthly_wells(spark, source, ("PROPNUM", "WELLCOMPID"))
    joined = joins.join_gas_samples(wells, read_table(spark, source, "gas"))
    return joined.select("PROPNUM", "MON_END_DATE", "WELLCOMPID", *QUALITY_COLUMNS)


def _filled_gas(spark: SparkSession, source: str, direction: str) -> DataFrame:
    rows = join_gas_samples(spark, source)
    kwargs = {"fill_up" if direction == "up" else "fill_down": QUALITY_COLUMNS}
    return ordered_scan(rows, "PROPNUM", ["MON_END_DATE"], **kwargs).select(
        "PROPNUM", "MON_END_DATE", *QUALITY_COLUMNS
    )


def fill_up(spark: SparkSession, source: str) -> DataFrame:
    """Monthly gas analysis filled from the well's next sampled month."""
    return _filled_gas(spark, source, "up")


def fill_down(spark: SparkSession, source: str) -> DataFrame:
    """Monthly gas analysis filled from the well's previous sampled month."""
    return _filled_gas(spark, source, "down")


def join_condensate(spark: SparkSession, source: str) -> DataFrame:
    """Each well-month with every condensate sample of the month."""
    wells = _monthly_wells(spark, source, ("PROPNUM", "WELLCOMPID"))
    joined = joins.join_condensate(wells, read_table(spark, source, "cond"))
    return joined.select(
        "PROPNUM", "MON_END_DATE", "WELLCOMPID", "SampleDate",
        "Shrinkage_Factor_Stock_Tank_Liquid", "API_Gravity_Separator_Liquid",
    )


def join_interest(spark: SparkSession, source: str) -> DataFrame:
    """Every well with its ownership rows."""
    t = _tables(spark, source, "prop", "interest")
    return joins.join_interest(t["prop"].select("PROPNUM", "WELLCOMPID"), t["interest"])


def join_plan_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Each well-month with every node's plan of the month."""
    t = _tables(spark, source, "daily", "fcube")
    joined = joins.join_plan_by_month(aggregates.monthly_volumes(t["daily"]), t["fcube"])
    return joined.select(
        "Aries_Prop_Num", "MON_END_DATE", "ScenarioName", "NetSalesGasMCF", "NetSalesOilBBLs",
        "NetSalesNGLBBLs", "BudgetNode",
    )


def join_plan_by_node(spark: SparkSession, source: str) -> DataFrame:
    """Each well-month with the plan of the well's own node."""
    wells = _monthly_wells(spark, source, ("PROPNUM", "BUDGET_NODE"))
    joined = joins.join_plan_by_node(wells, read_table(spark, source, "fcube"))
    return joined.select(
        "PROPNUM", "MON_END_DATE", "BUDGET_NODE", "ScenarioName", "NetSalesGasMCF", "NetSalesOilBBLs",
        "NetSalesNGLBBLs",
    )


def monthly_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Daily volumes rolled up to well-months."""
    return aggregates.monthly_volumes(read_table(spark, source, "daily"))


def rename_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Daily rows under the gross-volume names."""
    return columns.rename_volumes(read_table(spark, source, "daily"))


def filter_scenarios(spark: SparkSession, source: str) -> DataFrame:
    """Budget and Forecast rows of the plan cube."""
    return columns.filter_scenarios(read_table(spark, source, "fcube"))


def _stacked(parts: dict[str, DataFrame]) -> DataFrame:
    """All rows of several tables, each with its table's name; columns that a table lacks are null."""
    named = [df.select(F.lit(name).alias("table"), "*") for name, df in parts.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def select_columns(spark: SparkSession, source: str) -> DataFrame:
    """Every input of the net-volume jobs cut to the columns they carry, one table after the other."""
    wanted = {
        "prop": joins.WELL_COLUMNS,
        "daily": ("Aries_Prop_Num", "Prod_Dt", *columns.GROSS_VOLUME_NAMES),
        "interest": ("WellCompletionEKey", "NetRevenueInterest", "GrossWorkingInterest"),
        "gas": ("SampleDate", "WellCompletionEKey", *GAS_COLUMNS.values(), HEATING_VALUE),
        "cond": ("WellCompletionEKey", "SampleDate", "Shrinkage_Factor_Stock_Tank_Liquid", "API_Gravity_Separator_Liquid"),
        "fcube": columns.PLAN_COLUMNS,
    }
    t = _tables(spark, source, *wanted)
    return _stacked({name: columns.select_columns(t[name], names) for name, names in wanted.items()})


def derive_columns(spark: SparkSession, source: str) -> DataFrame:
    """Wells, production and gas samples with the columns derived from each, later ones seeing earlier ones.

    Wells get their vintage; daily and monthly production a month end, a
    producing flag and a gas-oil ratio; gas samples a month end, their liquid
    content and its yield.
    """
    t = _tables(spark, source, "prop", "daily", "mon_prod", "gas")
    production = [
        {"MON_END_DATE": month_end("Prod_Dt"), "prod": F.lit(1).cast("long")},
        {"producing": F.col("Vol_Gas_Prod_Mcf") > 0},
        {"GOR_Mcf_per_Bbl": F.when(F.col("producing"), F.try_divide("Vol_Gas_Prod_Mcf", "Vol_Oil_Prod_Bbl"))},
    ]
    liquids = [F.col(c) for c in GAS_COLUMNS.values()]
    stages = {
        "prop": [{"VINTAGE": vintage_year("FIRST_PROD", t["prop"].schema["FIRST_PROD"].dataType)}],
        "daily": production,
        "mon_prod": production,
        "gas": [
            {"DATE": month_end("SampleDate"), "GPM": sum(liquids[1:], liquids[0])},
            {"NGLYield": F.col("GPM") / GALLONS_PER_BBL * MCF_PER_MMCF},
        ],
    }
    return _stacked({name: columns.derive_columns(t[name], steps) for name, steps in stages.items()})


def sort_series(spark: SparkSession, source: str) -> DataFrame:
    """All daily rows in well, then day order."""
    daily = read_table(spark, source, "daily")
    return daily.orderBy(F.col("Aries_Prop_Num").asc_nulls_last(), F.col("Prod_Dt").asc_nulls_last())


def head_rows(spark: SparkSession, source: str) -> DataFrame:
    """The first six daily rows in series order (a top-k)."""
    daily = read_table(spark, source, "daily")
    order = ["Aries_Prop_Num", "Prod_Dt", "Record_Updated", *columns.GROSS_VOLUME_NAMES]
    return daily.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(6)


def month_end_job(spark: SparkSession, source: str) -> DataFrame:
    """Distinct production and sample days with their month end."""
    t = _tables(spark, source, "daily", "gas")
    return reports.month_ends(t["daily"], t["gas"])


# Reports and checks -----------------------------------------------------------------------


def lease_monthly_boe(spark: SparkSession, source: str) -> DataFrame:
    """Net BOE per lease and month."""
    return reports.lease_monthly_boe(net_volumes.monthly_net_groups(_tables(spark, source, *VOLUME_INPUTS)))


def reserve_category_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Gross sales and net BOE per reserve category and month."""
    return reports.reserve_category_volumes(net_volumes.monthly_net_groups(_tables(spark, source, *VOLUME_INPUTS)))


def active_wells_per_node(spark: SparkSession, source: str) -> DataFrame:
    """Approximate producing wells per budget node and month."""
    return reports.active_wells_per_node(_monthly_wells(spark, source, ("PROPNUM", "BUDGET_NODE")))


def node_plan_variance(spark: SparkSession, source: str) -> DataFrame:
    """Node monthly net sales beside Budget and Forecast."""
    t = _tables(spark, source, *NET_INPUTS)
    return reports.node_plan_variance(net_volumes.monthly_net_groups(t), t["fcube"])


def unmatched_production(spark: SparkSession, source: str) -> DataFrame:
    """Daily production of wells missing from the master."""
    t = _tables(spark, source, "prop", "daily")
    return reports.unmatched_production(t["daily"], t["prop"])


def interest_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Completions with several ownership rows."""
    return reports.interest_conflicts(read_table(spark, source, "interest"))


def unsampled_wells(spark: SparkSession, source: str) -> DataFrame:
    """Producing wells never sampled for gas."""
    t = _tables(spark, source, "prop", "daily", "gas")
    return reports.unsampled_wells(t["prop"], t["daily"], t["gas"])


def daily_monthly_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Monthly sums of daily volumes against the monthly table."""
    t = _tables(spark, source, "daily", "mon_prod")
    return reports.daily_monthly_reconciliation(t["daily"], t["mon_prod"])


def multi_sample_months(spark: SparkSession, source: str) -> DataFrame:
    """Completion-months with several condensate samples."""
    return reports.multi_sample_months(read_table(spark, source, "cond"))


def duplicate_daily_rows(spark: SparkSession, source: str) -> DataFrame:
    """Well-days reported more than once."""
    return reports.duplicate_daily_rows(read_table(spark, source, "daily"))


def prior_period_adjustments(spark: SparkSession, source: str) -> DataFrame:
    """Sales booked before and after each month's close."""
    return surveillance.prior_period_adjustments(read_table(spark, source, "daily"))


def production_downtime(spark: SparkSession, source: str) -> DataFrame:
    """Unbroken runs of days on which a well did not produce."""
    return surveillance.production_downtime(read_table(spark, source, "daily"))


def suspect_daily_volumes(spark: SparkSession, source: str) -> DataFrame:
    """Daily volumes far above the well's usual level."""
    return surveillance.suspect_daily_volumes(read_table(spark, source, "daily"))


def well_decline_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Each well's fitted decline over the plan's coming months."""
    t = _tables(spark, source, "prop", "mon_prod", "fcube")
    return surveillance.well_decline_forecast(t["prop"], t["mon_prod"], t["fcube"])


def sales_accrual(spark: SparkSession, source: str) -> DataFrame:
    """Known sales of every well-month, and those expected once late rows are in."""
    return planning.sales_accrual(read_table(spark, source, "daily"))


def undeveloped_well_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Monthly gas and oil of wells without production, from their region's type curve."""
    t = _tables(spark, source, "prop", "mon_prod")
    return planning.undeveloped_well_forecast(t["prop"], t["mon_prod"], performance.well_performance(t["prop"], t["mon_prod"]))


def well_plan_gap(spark: SparkSession, source: str) -> DataFrame:
    """Each well's monthly net volumes beside its share of the node's plan."""
    t = _tables(spark, source, *NET_INPUTS)
    return planning.well_plan_gap(net_volumes.monthly_net_groups(t), t["fcube"])


# Catalog, snapshots, streams and refreshes ------------------------------------------------------


def load_tables_job(spark: SparkSession, source: str) -> DataFrame:
    """Schema and size of every production input, with cleaned column names."""
    return column_report(spark, source)


def normalize_columns_job(spark: SparkSession, source: str) -> DataFrame:
    """Stored and cleaned column names of every production input."""
    return name_report(spark, source)


def snapshot_tables_job(spark: SparkSession, source: str, target: str | None = None,
                        replace: bool = False, best_effort: bool = False) -> DataFrame:
    """Save all inputs and both net-volume results; returns the manifest.

    Without ``target`` the snapshot goes to a new folder under the session's
    shared work folder.
    """
    inputs = load_tables(spark, source)
    tables = {
        **inputs,
        "daily_net_volumes": lambda: net_volumes.daily_net_volumes(inputs),
        "monthly_net_volumes": lambda: net_volumes.monthly_net_volumes(inputs),
    }
    target = target or new_run_dir(spark, "snapshots")
    return snapshot_tables(spark, tables, target, replace=replace, best_effort=best_effort)


def snapshot_changes(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Well-months whose net volumes changed between two saved snapshots.

    Net volumes are computed from the inputs saved in each, so a difference comes
    from the data alone, not from the version of the library that saved them.
    """
    saved = [{name: read_snapshot(spark, target, name) for name in VOLUME_INPUTS} for target in (old, new)]
    return corrections.volume_changes(*[net_volumes.monthly_net_groups(tables) for tables in saved])


def clean_daily_volumes(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Save clean daily volumes and the rows of no known well; returns the clean ones.

    Both are tables of the snapshot at ``target`` (a new folder by default): ``daily``,
    for other jobs to read, and ``quarantine``, with the reason of each row.
    """
    t = _tables(spark, source, "prop", "daily")
    clean, quarantine = corrections.clean_daily_volumes(t["daily"], t["prop"])
    target = target or new_run_dir(spark, "clean-daily-volumes")
    snapshot_tables(spark, {"daily": clean, "quarantine": quarantine}, target)
    return read_snapshot(spark, target, "daily")


def _stream_input(source: str, name: str) -> str:
    # A glob, so that a table stored as one file or as a folder of files both stream.
    return f"{source.rstrip('/')}/{name}.parquet*"


def monthly_volumes_stream(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Monthly volumes kept current from the daily table read as a stream.

    ``state`` holds the output table and the stream checkpoint; running again
    with the same ``state`` resumes where the last run stopped. Returns the
    current table after all available rows are processed.
    """
    state = state or new_run_dir(spark, "monthly-volumes-stream")
    schema = spark.read.parquet(table_path(source, "daily")).schema
    query = rollups.start_monthly_volumes_stream(
        spark, _stream_input(source, "daily"), schema, f"{state}/table", f"{state}/checkpoint"
    )
    query.awaitTermination()
    return rollups.monthly_volumes_table(spark, f"{state}/table")


def gas_quality_stream(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Monthly gas analysis kept current from the gas samples read as a stream."""
    state = state or new_run_dir(spark, "gas-quality-stream")
    schema = spark.read.parquet(table_path(source, "gas")).schema
    query = rollups.start_gas_quality_stream(
        spark, _stream_input(source, "gas"), schema, f"{state}/table", f"{state}/checkpoint"
    )
    query.awaitTermination()
    return rollups.gas_quality_table(spark, f"{state}/table")


def well_performance_refresh(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Bring a stored well performance table up to date, replacing changed wells."""
    t = _tables(spark, source, "prop", "mon_prod")
    table = table or new_run_dir(spark, "well-performance")
    return refresh.refresh_well_performance(spark, t["prop"], t["mon_prod"], table)
