"""Roll-ups: monthly volumes, monthly gas analysis and mean recovery factors.

All are hash aggregations with a partial (map-side) step, so a hot well is
pre-aggregated in every task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.components import COMPONENTS, GAS_COLUMNS, HEATING_VALUE
from wellspark.functions.dates import month_end
from wellspark.functions.measures import gpm_to_yield, no_nan, wellhead_gpm
from wellspark.operators.columns import GROSS_VOLUME_NAMES, drop_by_position


def monthly_volumes(daily: DataFrame, key: str = "Aries_Prop_Num", date: str = "Prod_Dt") -> DataFrame:
    """Sum the four daily volumes per well and month end; an all-missing sum is 0."""
    return daily.groupBy(F.col(key), month_end(date).alias("MON_END_DATE")).agg(
        *[F.coalesce(F.sum(src), F.lit(0.0)).alias(dst) for src, dst in GROSS_VOLUME_NAMES.items()]
    )


def gas_quality_aggregates(nglyield_name: str = "NGLYield_WH", nglyield_per_sample: bool = False):
    """The ten unweighted means of a month's gas samples, as aggregate columns.

    NaN counts as missing. ``GPM_WH`` averages only samples whose seven
    components are all known. The yield is either derived from ``GPM_WH`` or
    averaged per sample.
    """
    gpm = wellhead_gpm()
    aggs = [F.avg(no_nan(HEATING_VALUE)).alias("BTU")]
    aggs += [F.avg(no_nan(GAS_COLUMNS[c])).alias(f"{c}_WH") for c in COMPONENTS]
    aggs.append(F.avg(gpm).alias("GPM_WH"))
    if nglyield_per_sample:
        aggs.append(F.avg(gpm_to_yield(gpm)).alias(nglyield_name))
    return aggs


def monthly_gas_quality(gas: DataFrame) -> DataFrame:
    """Mean gas analysis per completion and sample month (``DATE``)."""
    out = gas.groupBy(F.col("WellCompletionEKey"), month_end("SampleDate").alias("DATE")).agg(
        *gas_quality_aggregates()
    )
    return out.withColumn("NGLYield_WH", gpm_to_yield(F.col("GPM_WH")))


def mean_recovery(plant_rf: DataFrame) -> DataFrame:
    """One row: the mean of every column but the first, over all rows.

    A single missing or NaN value makes that column's mean missing.
    """
    factors = drop_by_position(plant_rf)
    return factors.agg(
        *[
            F.when(F.count(no_nan(c)) == F.count(F.lit(1)), F.avg(c)).alias(c)
            for c in factors.columns
        ]
    )
