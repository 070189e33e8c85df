"""Networks of places on the globe: places within reach of each other, and chains of them.

Cells of a grid are made so small that all places in one are within reach of each other, so
only cells have to be linked.  Whether two cells have places within reach is mostly clear from
the boxes that hold their places; where it isn't, both are cut into finer cells, until it is.
Places are never paired with each other, however many stand close together.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected
from .nearest_places import EARTH_KM, in_space

_AXES = ("x", "y", "z")
_CELL = [f"c{a}" for a in _AXES]
# A distance this close to the reach may count either way: one millimetre, on the unit sphere.
_TOLERANCE = 1e-6 / EARTH_KM


def _boxes(finest: DataFrame, bits: int) -> DataFrame:
    """Cells ``bits`` halvings coarser than the finest, each with the box that holds its places."""
    return finest.groupBy("home", *[F.shiftright(c, bits).alias(c) for c in _CELL]).agg(
        *[F.min(f"least_{a}").alias(f"least_{a}") for a in _AXES], *[F.max(f"most_{a}").alias(f"most_{a}") for a in _AXES])


def _undecided(pairs: DataFrame, chord: float) -> DataFrame:
    """Pairs of cells ``a`` and ``b`` that may have places within reach; ``linked`` where all are."""
    def squares(gap) -> Column:
        return sum(F.pow(gap(*[F.col(f"{s}.{bound}_{axis}") for s in "ab" for bound in ("least", "most")]), 2) for axis in _AXES)
    near = squares(lambda al, am, bl, bm: F.greatest(bl - am, al - bm, F.lit(0.0)))
    far = squares(lambda al, am, bl, bm: F.greatest(bm - al, am - bl))
    return pairs.where(near <= chord**2).select(
        F.col("a.home").alias("a"), F.col("b.home").alias("b"), (far <= (chord + _TOLERANCE / 2) ** 2).alias("linked"),
        *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in "ab" for c in _CELL])


def place_networks(places: DataFrame, place_id: str, reach_km: float, folder: str) -> DataFrame:
    """The input rows with network_id, the smallest id in the place's network, and network_size.

    Two places are linked if the way between them on a sphere is at most ``reach_km``; a network
    is what chains of links join.  Places have a unique whole number as id, and a latitude and
    a longitude in degrees, within their bounds.  Tables in between are written below ``folder``.
    """
    spark = places.sparkSession
    chord = 2 * math.sin(min(max(reach_km / EARTH_KM, _TOLERANCE), math.pi) / 2)
    side = chord / math.sqrt(3)
    steps = math.ceil(math.log(side * math.sqrt(3) * 4 / _TOLERANCE, 4))
    cells = {f"c{a}": F.floor((F.col(a) + 1) / side * 4**steps) for a in _AXES}
    in_space(places, "place").withColumns(cells).write.parquet(f"{folder}/places")
    placed = spark.read.parquet(f"{folder}/places")

    # A home is a cell of the coarsest grid, named for its smallest id.
    coarsest = [F.shiftright(c, 2 * steps).alias(f"home_{c}") for c in _CELL]
    homes = placed.groupBy(*coarsest).agg(F.min(f"place.{place_id}").alias("home"), F.count("*").alias("n"))
    homes.write.parquet(f"{folder}/homes")
    homes = spark.read.parquet(f"{folder}/homes")
    at_home = [f"home_{c}" for c in _CELL]
    (placed.groupBy(*_CELL, *coarsest).agg(*[F.min(a).alias(f"least_{a}") for a in _AXES], *[F.max(a).alias(f"most_{a}") for a in _AXES])
     .join(homes, at_home).drop(*at_home, "n").write.parquet(f"{folder}/cells"))
    finest = spark.read.parquet(f"{folder}/cells")

    # Cells within reach are at most two cells apart on each axis; each pair is looked at once.
    top = _boxes(finest, 2 * steps)
    away = [(x, y, z) for x in range(3) for y in range(-2, 3) for z in range(-2, 3) if (x, y, z) > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(v).alias(f"d{a}") for a, v in zip(_AXES, offset, strict=True)]) for offset in away])
    around = top.select("*", F.inline(offsets))
    pairs = around.alias("a").join(top.alias("b"), [F.col(f"a.c{a}") + F.col(f"a.d{a}") == F.col(f"b.c{a}") for a in _AXES])
    links = []
    for step in range(steps + 1):
        _undecided(pairs, chord).write.parquet(f"{folder}/pairs-{step}")
        found = spark.read.parquet(f"{folder}/pairs-{step}")
        links.append(found.where("linked").select("a", "b").distinct())
        unclear = found.where("not linked").join(links[-1], ["a", "b"], "left_anti")
        if unclear.isEmpty():
            break
        finer = _boxes(finest, 2 * (steps - step - 1)).select("*", *[F.shiftright(c, 2).alias(f"in_{c}") for c in _CELL])
        pairs = unclear.alias("u")
        for s in "ab":
            pairs = pairs.join(finer.alias(s), [F.col(f"u.{s}_{c}") == F.col(f"{s}.in_{c}") for c in _CELL])

    network = connected(reduce(DataFrame.union, links), f"{folder}/networks")
    joined = homes.join(network, F.col("home") == F.col("node"), "left").withColumn("network_id", F.coalesce("component", "home"))
    sizes = joined.groupBy("network_id").agg(F.sum("n").alias("network_size"))
    return (placed.select("place.*", *coarsest).join(joined.select(*at_home, "network_id").join(sizes, "network_id"), at_home)
            .drop(*at_home))
