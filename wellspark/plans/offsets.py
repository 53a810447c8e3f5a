"""Nearest neighbours of every well on the globe.

Surface locations become points on a unit sphere, which has no date line and no
poles to treat apart. Space is cut into cubes: all points that are no further from
a well than a cube's side lie in its own cube or the 26 around it. A well with
enough neighbours that near is done; the others search again in larger cubes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellspark.plans.performance import milestone_volumes
from wellspark.sources.storage import stored

EARTH_KM = 6371.0088
#: Side of the first cubes, and how much larger the next ones are.
FIRST_CUBE_KM, GROWTH = 2.0, 4.0

PLACE = ("LATITUDE", "LONGITUDE")


def _distance(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in radians; right for neighbours and antipodes alike."""
    lat, lon, other_lat, other_lon = map(F.radians, (lat, lon, other_lat, other_lon))
    half = lambda a, b: F.pow(F.sin((a - b) / 2), 2)
    return 2 * F.asin(F.least(F.sqrt(half(lat, other_lat) + F.cos(lat) * F.cos(other_lat) * half(lon, other_lon)), F.lit(1.0)))


def _cube(side: float, shift: tuple[Column, Column, Column]) -> Column:
    return F.struct(*[(F.floor(F.col(c) / side) + by).alias(c) for c, by in zip("xyz", shift)])


def _search(waiting: DataFrame, places: DataFrame, side: float, wanted: int) -> DataFrame:
    """The ``wanted`` nearest wells found for every waiting place, and whether none can be nearer."""
    steps = F.array(*map(F.lit, (-1, 0, 1)))
    around = waiting.withColumns({"i": F.explode(steps)}).withColumns({"j": F.explode(steps)}).withColumns({"k": F.explode(steps)})
    around = around.select(*PLACE, _cube(side, (F.col("i"), F.col("j"), F.col("k"))).alias("cube"))
    known = places.select(*[F.col(c).alias(f"near_{c}") for c in PLACE], "wells", _cube(side, (F.lit(0),) * 3).alias("cube"))
    away = _distance(*PLACE, *[f"near_{c}" for c in PLACE])
    pairs = around.join(known, "cube").select(*PLACE, away.alias("away"), F.inline("wells"))
    # Places a thousandth of a millimetre apart are one place, whatever rounding makes of them.
    nearest = Window.partitionBy(*PLACE).orderBy(F.round(F.col("away") * EARTH_KM, 9), "PROPNUM")
    best = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= wanted)
    near = F.array_sort(F.collect_list(F.struct("rank", "PROPNUM", "gas", "away")))
    complete = (F.count("*") == wanted) & (2 * F.sin(F.max("away") / 2) <= side) | F.lit(side > 2)
    return best.groupBy(*PLACE).agg(near.alias("near"), complete.alias("complete"))


def offset_wells(prop: DataFrame, mon_prod: DataFrame, k: int = 5) -> DataFrame:
    """Each well with 12 months of gas and a known location beside its ``k`` nearest such wells.

    One row per well and ``rank``; wells at the same distance rank by PROPNUM. Of
    wells at one place only the first ``k + 1`` can be anyone's neighbours, so a
    place with very many wells costs no more than another.
    """
    located = prop.select("PROPNUM", *[F.col(c).cast("double").alias(c) for c in PLACE])
    located = located.where(" and ".join(f"{c} is not null and not isnan({c})" for c in PLACE))
    gas = milestone_volumes(mon_prod).select(F.col("Aries_Prop_Num").alias("PROPNUM"), "CUMGAS_12MMCF").where("CUMGAS_12MMCF is not null")
    wells = stored(located.join(gas, "PROPNUM"))

    first = Window.partitionBy(*PLACE).orderBy("PROPNUM")
    listed = F.collect_list(F.struct("PROPNUM", F.col("CUMGAS_12MMCF").alias("gas")))
    places = wells.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).groupBy(*PLACE).agg(listed.alias("wells"))
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    places = stored(places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}))

    waiting, side, found = places, FIRST_CUBE_KM / EARTH_KM, []
    while not found or not waiting.isEmpty():
        searched = stored(_search(waiting, places, side, k + 1))
        found.append(searched.where("complete"))
        waiting = waiting.join(found[-1].select(*PLACE), [*PLACE], "left_anti")
        side *= GROWTH
    near = reduce(DataFrame.union, found)
    others = F.slice(F.filter("near", lambda n: n["PROPNUM"] != F.col("PROPNUM")), 1, k)
    rows = wells.join(near, [*PLACE]).select("PROPNUM", "CUMGAS_12MMCF", F.posexplode(others).alias("place", "offset"))
    return rows.select(
        "PROPNUM", (F.col("place") + 1).cast("long").alias("rank"), F.col("offset.PROPNUM").alias("offset_propnum"),
        (F.col("offset.away") * EARTH_KM).alias("distance_km"), "CUMGAS_12MMCF", F.col("offset.gas").alias("offset_cumgas_12mmcf"),
    )
