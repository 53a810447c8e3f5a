"""Gas recovery: wellhead liquids and what the plant recovers of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspark.functions.components import COMPONENTS
from wellspark.functions.dates import month_end
from wellspark.functions.measures import ratio, recovered_components, recovery_ratio, total, wellhead_liquids
from wellspark.operators.aggregates import gas_quality_aggregates, monthly_gas_quality
from wellspark.operators.joins import join_recovery, pair_with_plants

#: Output columns of the gas recovery table, in order.
GAS_RECOVERY_COLUMNS = (
    "WellCompletionEKey", "DATE", "BTU", *(f"{c}_WH" for c in COMPONENTS), "GPM_WH", "NGLYield",
    *(f"{c}_RF" for c in COMPONENTS), *(f"{c}_Sales" for c in COMPONENTS), "GPM_Sales",
)


def sample_liquids(gas: DataFrame) -> DataFrame:
    """GPM and NGL yield of every gas sample, repeats kept."""
    return wellhead_liquids(gas).select("Sample_ID", "WellCompletionEKey", "SampleDate", "GPM", "NGLYield")


def gas_recovery(gas: DataFrame, plant_rf: DataFrame) -> DataFrame:
    """Wellhead and recovered liquids per completion and sample month.

    The yield here is the mean of each sample's own yield; the recovered
    total ``GPM_Sales`` includes ethane.
    """
    quality = gas.groupBy(F.col("WellCompletionEKey"), month_end("SampleDate").alias("DATE")).agg(
        *gas_quality_aggregates("NGLYield", nglyield_per_sample=True)
    )
    out = recovered_components(join_recovery(quality, plant_rf))
    out = out.withColumn("GPM_Sales", total(f"{c}_Sales" for c in COMPONENTS))
    return out.select(*GAS_RECOVERY_COLUMNS)


def recovery_ratios(recovery: DataFrame) -> DataFrame:
    """``GPM_Perc`` of each completion-month of the gas recovery table."""
    return recovery_ratio(recovery).select("WellCompletionEKey", "DATE", "GPM_Perc")


def recovery_ratio_preview(recovery: DataFrame, rows: int = 6) -> DataFrame:
    """The first completion-months' recovery ratios, for a quick check (a top-k)."""
    return (
        recovery_ratios(recovery)
        .orderBy(F.col("WellCompletionEKey").asc_nulls_last(), F.col("DATE").asc_nulls_last())
        .limit(rows)
    )


def joined_recovery(gas: DataFrame, plant_rf: DataFrame) -> DataFrame:
    """The monthly gas analysis with the mean recovery factors on every row."""
    return join_recovery(monthly_gas_quality(gas), plant_rf)


def per_plant_recovery(gas: DataFrame, plant_rf: DataFrame) -> DataFrame:
    """Recovered liquids of each completion-month under each plant's own factors."""
    quality = monthly_gas_quality(gas)
    paired = pair_with_plants(quality, plant_rf)
    sales = total(F.col(f"{c}_WH") * F.col(f"{c}_RF") for c in COMPONENTS)
    return paired.select(
        "WellCompletionEKey", "DATE", "plant", "GPM_WH", sales.alias("GPM_Sales"),
    ).withColumn("GPM_Perc", ratio("GPM_Sales", "GPM_WH"))
