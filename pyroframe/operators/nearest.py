"""The nearest point of another owner on a sphere, within groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIRST_SIDE, GROWTH = 2.0**-10, 4.0  # of the cells, for a sphere of radius 1
CELL = ["cell_x", "cell_y", "cell_z"]


def in_cells(points: DataFrame, side: float, reach: float = 0.0) -> DataFrame:
    """The points with the cell of space that they are in; with a ``reach``, a row for each cell
    that is no farther along any axis. Cells are ``side`` wide, for a sphere of radius 1."""
    turn, up = F.radians("longitude"), F.radians("latitude")
    for cell, at in zip(CELL, (F.cos(up) * F.cos(turn), F.cos(up) * F.sin(turn), F.sin(up))):
        at = F.nanvl(at, F.lit(0.0))  # the centre of the sphere for a place that is not a number
        points = points.withColumn(cell, F.explode(F.sequence(F.floor((at - reach) / side), F.floor((at + reach) / side))))
    return points


def nearest_other(points: DataFrame) -> DataFrame:
    """For each point the nearest one in its group with another owner: ``id``, ``other_id`` and
    the ``angle`` between them in radians. Ties go to the smaller owner, then the smaller id.
    Points without any other owner in their group are left out.

    ``points`` has ``id``, ``group``, ``owner``, ``longitude`` and ``latitude`` in degrees. They
    are sorted into cells of space, and each looks for others within a quarter of a cell's width,
    so in one or two cells along each axis. One that finds none looks again among larger cells.
    Points of one owner at one place search once. All joins are merged from both sides' shuffled
    rows, as any of them can have a row for each point, too many to send whole to every executor.
    """
    places = points.groupBy("group", "owner", "longitude", "latitude").agg(F.min("id").alias("id"))
    several = places.groupBy("group").agg((F.min("owner") < F.max("owner")).alias("several")).where("several").select("group")
    places = places.join(several.hint("merge"), "group").checkpoint()
    left, side, found = places, FIRST_SIDE, []
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    height = half("latitude", "to_latitude") + F.cos(F.radians("latitude")) * F.cos(F.radians("to_latitude")) * half("longitude", "to_longitude")
    while True:
        reach = side / 4
        held = in_cells(places, side).select("group", *CELL, F.col("owner").alias("to_owner"), F.col("id").alias("other_id"),
                                             F.col("longitude").alias("to_longitude"), F.col("latitude").alias("to_latitude"))
        met = (in_cells(left, side, reach).join(held.hint("merge"), ["group", *CELL]).where(F.col("owner") != F.col("to_owner"))
               .withColumn("angle", 2 * F.asin(F.least(F.sqrt(height), F.lit(1.0)))))
        near = met.where(F.col("angle") <= reach * (1 - 1e-9)) if reach < 2 else met  # an arc is longer than its chord
        sure = near.groupBy("id").agg(F.min(F.struct("angle", "to_owner", "other_id")).alias("best")).checkpoint()
        found.append(sure)
        left = left.join(sure.hint("merge"), "id", "left_anti").checkpoint()
        if reach >= 2 or left.isEmpty():
            break
        side *= GROWTH
    first = places.select("group", "owner", "longitude", "latitude", F.col("id").alias("place"))
    links = reduce(DataFrame.union, found).select(F.col("id").alias("place"), F.col("best.other_id"), F.col("best.angle"))
    return points.join(first.hint("merge"), ["group", "owner", "longitude", "latitude"]).join(links.hint("merge"), "place").select("id", "other_id", "angle")
