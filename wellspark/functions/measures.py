"""Production measures as column expressions.

A missing operand gives a missing result; nothing is coalesced to zero.
Sums are written left to right in component order so every engine adds in
the same order.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspark.functions.components import (
    COMPONENTS,
    GALLONS_PER_BBL,
    GAS_COLUMNS,
    MCF_PER_BOE,
    MCF_PER_MMCF,
    SHRINK_MCF_PER_GAL,
    VARIANTS,
)


def total(cols) -> Column:
    """Left-to-right sum; null if any term is null."""
    return reduce(add, [F.col(c) if isinstance(c, str) else c for c in cols])


def no_nan(col: Column | str) -> Column:
    """The value, with NaN turned into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def gpm_to_yield(gpm: Column) -> Column:
    """Gallons per Mcf to barrels per MMcf."""
    return gpm / F.lit(GALLONS_PER_BBL) * F.lit(MCF_PER_MMCF)


def wellhead_gpm() -> Column:
    """Liquid content of one gas sample: the sum of its seven components."""
    return total(no_nan(GAS_COLUMNS[c]) for c in COMPONENTS)


def wellhead_liquids(gas: DataFrame) -> DataFrame:
    """GPM and NGL yield of each gas sample; null when any component is null or NaN."""
    return gas.withColumn("GPM", wellhead_gpm()).withColumn("NGLYield", gpm_to_yield(F.col("GPM")))


def recovered_components(df: DataFrame) -> DataFrame:
    """``{c}_Sales = {c}_WH * {c}_RF``: gallons per Mcf the plant recovers."""
    return df.withColumns({f"{c}_Sales": F.col(f"{c}_WH") * F.col(f"{c}_RF") for c in COMPONENTS})


def sales_gpm(df: DataFrame, variants=tuple(VARIANTS)) -> DataFrame:
    """Recovered total with and without ethane, ``GPM_Sales_{v}``."""
    return df.withColumns(
        {f"GPM_Sales_{v}": total(f"{c}_Sales" for c in VARIANTS[v]) for v in variants}
    )


def sales_yield(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"NGLYield_Sales_{v}": gpm_to_yield(F.col(f"GPM_Sales_{v}")) for v in VARIANTS}
    )


def component_shrink(df: DataFrame, ethane_shrink: str = "c3") -> DataFrame:
    """Gas lost to each recovered component, Mcf.

    With ``ethane_shrink="c3"`` ethane's shrink is computed from propane's
    recovered liquid and factor, as the default figures are computed.
    """
    exprs = {}
    for c in COMPONENTS:
        src = "C3" if (c == "C2" and ethane_shrink == "c3") else c
        exprs[f"{c}_Shrink_Mcf"] = (
            F.col("GRGAS_Mcf_Sales") * F.col(f"{src}_Sales") * F.lit(SHRINK_MCF_PER_GAL[src])
        )
    return df.withColumns(exprs)


def total_shrink(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"Total_Shrink_Mcf_{v}": total(f"{c}_Shrink_Mcf" for c in VARIANTS[v]) for v in VARIANTS}
    )


def gross_shrunk_gas(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {f"GRGAS_Mcf_Shrunk_{v}": F.col("GRGAS_Mcf_Sales") - F.col(f"Total_Shrink_Mcf_{v}") for v in VARIANTS}
    )


def net_sales(df: DataFrame) -> DataFrame:
    """The owner's share of gas and oil sales; the interest is in percent."""
    nri = F.col("NetRevenueInterest")
    return df.withColumns(
        {
            "NETGAS_Mcf": F.col("GRGAS_Mcf_Sales") * nri / F.lit(100.0),
            "NETOIL_Bbl": F.col("GROIL_Bbl_Sales") * nri / F.lit(100.0),
        }
    )


def net_shrunk_gas(df: DataFrame, net_shrink: str = "gross") -> DataFrame:
    """Net gas less shrink; "gross" (the default) takes the whole gross shrink."""
    exprs = {}
    for v in VARIANTS:
        shrink = F.col(f"Total_Shrink_Mcf_{v}")
        if net_shrink == "scaled":
            shrink = shrink * F.col("NetRevenueInterest") / F.lit(100.0)
        exprs[f"NETGAS_Mcf_Shrunk_{v}"] = F.col("NETGAS_Mcf") - shrink
    return df.withColumns(exprs)


def net_ngl(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"NETNGL_Bbl_{v}": F.col("GRGAS_Mcf_Sales") / F.lit(MCF_PER_MMCF)
            * F.col("NetRevenueInterest") / F.lit(100.0) * F.col(f"NGLYield_Sales_{v}")
            for v in VARIANTS
        }
    )


def net_boe(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            f"NETBOE_Prod_{v}": F.col("NETOIL_Bbl") + F.col(f"NETGAS_Mcf_Shrunk_{v}") / F.lit(MCF_PER_BOE)
            + F.col(f"NETNGL_Bbl_{v}")
            for v in VARIANTS
        }
    )


def net_volume_measures(df: DataFrame, ethane_shrink: str = "c3", net_shrink: str = "gross") -> DataFrame:
    """All net-volume measures, each stage seeing the columns of the one before."""
    df = recovered_components(df)
    df = sales_gpm(df)
    df = sales_yield(df)
    df = component_shrink(df, ethane_shrink)
    df = total_shrink(df)
    df = gross_shrunk_gas(df)
    df = net_sales(df)
    df = net_shrunk_gas(df, net_shrink)
    df = net_ngl(df)
    return net_boe(df)


#: Names the net-volume measures add, in order.
MEASURE_COLUMNS = (
    *(f"{c}_Sales" for c in COMPONENTS),
    *(f"GPM_Sales_{v}" for v in VARIANTS),
    *(f"NGLYield_Sales_{v}" for v in VARIANTS),
    *(f"{c}_Shrink_Mcf" for c in COMPONENTS),
    *(f"Total_Shrink_Mcf_{v}" for v in VARIANTS),
    *(f"GRGAS_Mcf_Shrunk_{v}" for v in VARIANTS),
    "NETGAS_Mcf",
    "NETOIL_Bbl",
    *(f"NETGAS_Mcf_Shrunk_{v}" for v in VARIANTS),
    *(f"NETNGL_Bbl_{v}" for v in VARIANTS),
    *(f"NETBOE_Prod_{v}" for v in VARIANTS),
)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives null, never an error or infinity, on a zero divisor."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n, d)


def recovery_ratio(df: DataFrame, sales: str = "GPM_Sales", wellhead: str = "GPM_WH") -> DataFrame:
    """``GPM_Perc``: the recovered share of wellhead liquids, as a fraction."""
    return df.withColumn("GPM_Perc", ratio(sales, wellhead))


def lateral_normalized(df: DataFrame, length: str = "EFF_LAT") -> DataFrame:
    """Monthly volumes per 1000 ft of effective lateral; null for a zero or null length."""
    return df.withColumns(
        {
            "GAS_MCF_1000": ratio("Vol_Gas_Prod_Mcf", length) * F.lit(1000.0),
            "OIL_BBL_1000": ratio("Vol_Oil_Prod_Bbl", length) * F.lit(1000.0),
        }
    )
