"""Reading the production inputs and cleaning their column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The production inputs, by the names the jobs use.
INPUT_TABLES = ("prop", "daily", "mon_prod", "interest", "gas", "cond", "plant_rf", "fcube")

#: Columns each input must carry after name clean-up.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "prop": (
        "API", "PROPNUM", "WELLCOMPID", "LEASE", "BUDGET_NODE", "TYPE_CURVE_REGION",
        "TYPE_CURVE_SUBREGION", "LATITUDE", "LATITUDE_BH", "LONGITUDE", "LONGITUDE_BH",
        "FIRST_PROD", "EFF_LAT", "RSV_CAT",
    ),
    "daily": (
        "Aries_Prop_Num", "Prod_Dt", "Vol_Gas_Prod_Mcf", "Vol_Oil_Prod_Bbl",
        "Vol_Gas_Sales_Mcf", "Vol_Oil_Sales_Bbl",
    ),
    "mon_prod": ("Aries_Prop_Num", "Prod_Dt", "Vol_Gas_Prod_Mcf", "Vol_Oil_Prod_Bbl"),
    "interest": ("WellCompletionEKey", "NetRevenueInterest", "GrossWorkingInterest"),
    "gas": (
        "WellCompletionEKey", "SampleDate", "Ethane_C2_Dry", "Propane_C3_Dry",
        "Isobutane_iC4_Dry", "n_Butane_nC4_Dry", "Isopentane_iC5_Dry", "n_Pentane_nC5_Dry",
        "Hexanes_Plus_C6Plus_Dry", "Heating_Value_Dry",
    ),
    "cond": (
        "WellCompletionEKey", "SampleDate", "Shrinkage_Factor_Stock_Tank_Liquid",
        "API_Gravity_Separator_Liquid",
    ),
    "plant_rf": (),
    "fcube": (
        "ProductionMonthEndDate", "ScenarioName", "NetSalesGasMCF", "NetSalesOilBBLs",
        "NetSalesNGLBBLs", "BudgetNode",
    ),
}

_DELETE = re.compile(r"[-()%]")
_UNDERSCORE = re.compile(r"[ /]")


def clean_name(name: str) -> str:
    """Column-name clean-up: delete '-', '(', ')' and '%'; turn space and '/' into '_'.

    Nothing is trimmed, merged or case-folded, so 'x-y/z %' becomes 'xy_z_'.
    """
    return _UNDERSCORE.sub("_", _DELETE.sub("", name))


def cleaned_names(table_name: str, names: Iterable[str]) -> list[str]:
    """Clean every name and fail, naming both sources, if two clash ignoring case."""
    names = list(names)
    seen: dict[str, str] = {}
    out = []
    for source in names:
        clean = clean_name(source)
        folded = clean.lower()
        if folded in seen:
            raise ValueError(
                f"table {table_name!r}: columns {seen[folded]!r} and {source!r} "
                f"both clean to {clean!r}"
            )
        seen[folded] = source
        out.append(clean)
    return out


def normalize_columns(df: DataFrame, table_name: str = "table") -> DataFrame:
    """Rename every column of ``df`` by :func:`clean_name`; a pure projection."""
    new = cleaned_names(table_name, df.columns)
    if new == df.columns:
        return df
    return df.toDF(*new)


def require_columns(df: DataFrame, table_name: str, columns: Iterable[str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"table {table_name!r} lacks columns {missing}")
    return df


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one input by name from ``source`` and clean its column names."""
    try:
        df = spark.read.parquet(table_path(source, name))
    except AnalysisException as exc:
        raise FileNotFoundError(f"input table {name!r} not found under {source}") from exc
    df = normalize_columns(df, name)
    return require_columns(df, name, REQUIRED_COLUMNS.get(name, ()))


class Catalog(dict):
    """Named input tables. Loading a name again replaces the earlier table."""

    def load(self, spark: SparkSession, source: str, names: Iterable[str] = INPUT_TABLES) -> "Catalog":
        for name in names:
            self[name.lower()] = read_table(spark, source, name)
        return self

    def add(self, tables: Mapping[str, DataFrame]) -> "Catalog":
        for name, df in tables.items():
            self[name.lower()] = normalize_columns(df, name)
        return self


def load_tables(spark: SparkSession, source: str, names: Iterable[str] = INPUT_TABLES) -> Catalog:
    """Load the named inputs from ``source`` into a fresh :class:`Catalog`."""
    return Catalog().load(spark, source, names)


def column_report(spark: SparkSession, source: str, names: Iterable[str] = INPUT_TABLES) -> DataFrame:
    """One row per column of each named input: its position, cleaned and stored name, type and the table's rows.

    Fails, naming the table, when a table is missing or two cleaned names
    collide. Row counts are computed by Spark as part of the same query.
    """
    parts = []
    for name in names:
        try:
            raw = spark.read.parquet(table_path(source, name))
        except AnalysisException as exc:
            raise FileNotFoundError(f"input table {name!r} not found under {source}") from exc
        clean = cleaned_names(name, raw.columns)
        entries = [
            F.struct(
                F.lit(i + 1).cast("long").alias("ordinal"),
                F.lit(c).alias("column_name"),
                F.lit(field.name).alias("source_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
            )
            for i, (c, field) in enumerate(zip(clean, raw.schema.fields))
        ]
        per_table = raw.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name.lower()).alias("table_name"), F.explode(F.array(*entries)).alias("c"), "row_count"
        )
        parts.append(per_table.select("table_name", "c.*", "row_count"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def name_report(spark: SparkSession, source: str, names: Iterable[str] = INPUT_TABLES) -> DataFrame:
    """One row per column of each named input: position, stored name and cleaned name."""
    rows = []
    for name in names:
        try:
            stored = spark.read.parquet(table_path(source, name)).columns
        except AnalysisException as exc:
            raise FileNotFoundError(f"input table {name!r} not found under {source}") from exc
        for i, (src, clean) in enumerate(zip(stored, cleaned_names(name, stored))):
            rows.append((name.lower(), i + 1, src, clean))
    return spark.createDataFrame(rows, "table_name string, ordinal bigint, source_name string, clean_name string")
