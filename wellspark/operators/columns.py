"""Column-level operators: select, rename, drop by position, derive, filter."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Daily volume columns and the gross-volume names the net-volume jobs use.
GROSS_VOLUME_NAMES = {
    "Vol_Gas_Prod_Mcf": "GRGAS_Mcf_Prod",
    "Vol_Oil_Prod_Bbl": "GROIL_Bbl_Prod",
    "Vol_Gas_Sales_Mcf": "GRGAS_Mcf_Sales",
    "Vol_Oil_Sales_Bbl": "GROIL_Bbl_Sales",
}

#: Plan scenarios the net-volume jobs compare with; matched exactly.
PLAN_SCENARIOS = ("Budget", "Forecast")

#: Plan cube columns kept by :func:`filter_scenarios`.
PLAN_COLUMNS = (
    "ProductionMonthEndDate", "ScenarioName", "NetSalesGasMCF", "NetSalesOilBBLs",
    "NetSalesNGLBBLs", "BudgetNode",
)


def select_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep and order the named columns."""
    return df.select(*columns)


def rename_volumes(daily: DataFrame) -> DataFrame:
    """Give the daily volume columns their gross-volume names."""
    return daily.withColumnsRenamed(GROSS_VOLUME_NAMES)


def drop_by_position(df: DataFrame, position: int = 0) -> DataFrame:
    """Drop the column at ``position`` (0 is the first), whatever its name."""
    return df.drop(df.columns[position])


def derive_columns(df: DataFrame, stages: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Add columns stage by stage; later stages see earlier ones, a repeated name overwrites."""
    for stage in stages:
        df = df.withColumns(dict(stage))
    return df


def conditional_value(test: Column, value: Column) -> Column:
    """The value where the test holds, else null."""
    return F.when(test, value)


def filter_scenarios(fcube: DataFrame, scenarios: Sequence[str] = PLAN_SCENARIOS) -> DataFrame:
    """Plan rows whose scenario name is exactly one of ``scenarios``, with the plan columns."""
    return fcube.where(F.col("ScenarioName").isin(*scenarios)).select(*PLAN_COLUMNS)
