"""Density clustering (DBSCAN) of two-dimensional points, fully on Spark.

Semantics: points are neighbours when their squared Euclidean distance, computed in
doubles, is at most the double nearest to eps^2; a point is core when it has at least ``min_samples``
neighbours counting itself and points at equal coordinates; clusters are connected
groups of core points, labelled by their smallest core key; a non-core point next to
a core point takes the smallest such label; everything else is noise (-1).

Plan:

1. Identical coordinates collapse into one weighted site (a hot spot costs one row).
2. Sites fall into square cells of side just under eps/sqrt(2), so any two points of
   one cell are neighbours. A cell holding ``min_samples`` points is entirely core and
   internally connected, so its points are never paired with each other.
3. Each site of any other cell is paired with the sites of the nearby cells (offsets -2..2),
   filtered on the exact distance. There are fewer than ``min_samples`` such sites in a cell,
   so the pairs grow with the points.
4. Whether two dense cells touch is decided by their bounding boxes: boxes that lie far
   enough apart can't, boxes that lie close enough together must, and others are split until
   few points are left in them. Denser cells therefore need hardly more comparisons.
5. Core sites become graph nodes (a dense cell is one node); connected components are
   found with alternating large-star / small-star rounds (Kiveris et al., 2014), each
   round checkpointed to the session's shared checkpoint folder.
"""

from __future__ import annotations

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyroframe.functions.columns import ident


def connected_components(edges: DataFrame, max_rounds: int = 64, checkpoint: bool = True) -> DataFrame:
    """``node, label`` for every node that appears in ``edges(u, v)``; the label is the
    smallest node of its component. Edges are undirected; self-loops are ignored."""
    e = (edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
         .where(F.col("u") != F.col("v")).distinct())
    for _ in range(max_rounds):
        # Large star: attach every larger neighbour to the smallest node of the neighbourhood.
        m = e.groupBy("u").agg(F.min("v").alias("mv")).withColumn("m", F.least("u", "mv"))
        large = e.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        e = large.union(large.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        # Small star: attach a node and its smaller neighbours to the smallest of them.
        smaller = e.where(F.col("v") < F.col("u"))
        sm = smaller.groupBy("u").agg(F.min("v").alias("m"))
        small = (smaller.join(sm, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(sm.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")))
        e = small.union(small.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        e = e.checkpoint(eager=True) if checkpoint else e.cache()
        down = e.where(F.col("v") < F.col("u"))
        # Converged when the edges form stars: no node is both a parent and a child, and
        # every child has exactly one parent (its component's smallest node).
        chained = down.select(F.col("v").alias("x")).intersect(down.select(F.col("u").alias("x")))
        forked = down.groupBy("u").agg(F.count(F.lit(1)).alias("k")).where("k > 1")
        if chained.limit(1).count() == 0 and forked.limit(1).count() == 0:
            parents = down.groupBy("u").agg(F.min("v").alias("label"))
            nodes = e.select(F.col("u").alias("node")).distinct()
            return (nodes.join(parents.withColumnRenamed("u", "node"), "node", "left")
                    .select("node", F.coalesce("label", "node").alias("label")))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


COMPARED = 1_000  # pairs of points in two boxes that are compared one by one
_SQUARE = "(ax - bx) * (ax - bx) + (ay - by) * (ay - by)"


def touching_groups(points: DataFrame, pairs: DataFrame, eps2: float) -> DataFrame:
    """Those ``pairs(u, v)`` of groups that have two points within the distance whose square is
    ``eps2``. ``points`` has the ``node`` that names a group, and ``x`` and ``y``."""
    apart = [F.greatest(F.lit(0.0), F.col(f"a.least_{c}") - F.col(f"b.most_{c}"), F.col(f"b.least_{c}") - F.col(f"a.most_{c}")) for c in "xy"]
    across = [F.greatest(F.col(f"a.most_{c}") - F.col(f"b.least_{c}"), F.col(f"b.most_{c}") - F.col(f"a.least_{c}")) for c in "xy"]
    nearest, farthest = (x * x + y * y for x, y in (apart, across))
    boxed = points.select("node", F.lit("").alias("box"), "x", "y")
    left = pairs.select("u", "v", F.lit("").alias("box_u"), F.lit("").alias("box_v"))
    found = []
    while True:
        boxes = boxed.groupBy("node", "box").agg(F.min("x").alias("least_x"), F.max("x").alias("most_x"), F.min("y").alias("least_y"),
                                                 F.max("y").alias("most_y"), F.count(F.lit(1)).alias("n")).checkpoint()
        met = (left.join(boxes.alias("a"), (F.col("u") == F.col("a.node")) & (F.col("box_u") == F.col("a.box")))
               .join(boxes.alias("b"), (F.col("v") == F.col("b.node")) & (F.col("box_v") == F.col("b.box"))).where(nearest <= eps2)
               .select("u", "v", "box_u", "box_v", (farthest <= eps2).alias("sure"), (F.col("a.n") * F.col("b.n") <= COMPARED).alias("few")).checkpoint())
        sure = met.where("sure").select("u", "v").distinct()
        unsure = met.join(sure, ["u", "v"], "left_anti")
        here, there = boxed.selectExpr("node AS u", "box AS box_u", "x AS ax", "y AS ay"), boxed.selectExpr("node AS v", "box AS box_v", "x AS bx", "y AS by")
        compared = unsure.where("few").join(here, ["u", "box_u"]).join(there, ["v", "box_v"]).where(f"{_SQUARE} <= {eps2!r}D").select("u", "v").distinct()
        close = sure.union(compared).checkpoint()
        found.append(close)
        left = unsure.where("NOT few").join(close, ["u", "v"], "left_anti")
        if left.isEmpty():
            return reduce(DataFrame.union, found)
        # Split every box that is still needed at its middle, both ways.
        needed = left.select(F.col("u").alias("node"), F.col("box_u").alias("box")).union(left.select("v", "box_v")).distinct()
        middle = boxes.join(needed, ["node", "box"], "left_semi").selectExpr("node", "box", *[f"least_{c} + (most_{c} - least_{c}) / 2 AS middle_{c}" for c in "xy"])
        part = F.concat("box", (F.col("x") > F.col("middle_x")).cast("int").cast("string"), (F.col("y") > F.col("middle_y")).cast("int").cast("string"))
        boxed = boxed.join(middle, ["node", "box"]).select("node", F.col("box").alias("parent"), part.alias("box"), "x", "y").checkpoint()
        parts = boxed.select("node", "parent", "box").distinct()
        left = (left.join(parts.selectExpr("node AS u", "parent AS box_u", "box AS part_u"), ["u", "box_u"])
                .join(parts.selectExpr("node AS v", "parent AS box_v", "box AS part_v"), ["v", "box_v"])
                .selectExpr("u", "v", "part_u AS box_u", "part_v AS box_v"))
        boxed = boxed.drop("parent")


def dbscan(df: DataFrame, key: str, coords=("pca_0", "pca_1"), eps: float = 0.8,
           min_samples: int = 5, max_rounds: int = 64) -> DataFrame:
    """``key, cluster`` for every row of ``df`` (cluster -1 is noise)."""
    xname, yname = coords
    eps2 = float(Decimal(str(eps)) ** 2)  # 0.8 squared in doubles is above 0.64
    side = float(eps) / math.sqrt(2.0) * (1.0 - 1e-9)
    pts = df.select(F.col(ident(key)).alias("_key"), F.col(ident(xname)).cast("double").alias("x"),
                    F.col(ident(yname)).cast("double").alias("y"))
    sites = (pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w"), F.min("_key").alias("sid"))
             .withColumn("cx", F.floor(F.col("x") / side)).withColumn("cy", F.floor(F.col("y") / side)))
    cells = sites.groupBy("cx", "cy").agg(F.sum("w").alias("cw"), F.min("sid").alias("cmin"))
    sites = (sites.join(cells, ["cx", "cy"])
             .withColumn("dense", F.col("cw") >= min_samples)
             .checkpoint(eager=True))

    steps = [(dx, dy) for dx in range(-2, 3) for dy in range(-2, 3)]
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in steps])
    probes = (sites.where("NOT dense").select("sid", "x", "y", "cx", "cy", F.explode(offsets).alias("o"))
              .select(F.col("sid").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"),
                      (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy")))
    other = sites.select(F.col("sid").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"),
                         F.col("w").alias("bw"), "cx", "cy")
    pairs = (probes.join(other, ["cx", "cy"]).where(f"a <> b AND {_SQUARE} <= {eps2!r}D")
             .select("a", "b", "bw").checkpoint(eager=True))

    solid = cells.where(F.col("cw") >= min_samples)
    ahead = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in steps if (dx, dy) > (0, 0)])  # each pair of cells once
    nearby = (solid.select(F.col("cmin").alias("u"), "cx", "cy", F.explode(ahead).alias("o"))
              .select("u", (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"))
              .join(solid.select(F.col("cmin").alias("v"), "cx", "cy"), ["cx", "cy"]).select("u", "v").checkpoint())
    touching = touching_groups(sites.where("dense").select(F.col("cmin").alias("node"), "x", "y"), nearby, eps2)

    degree = pairs.groupBy("a").agg(F.sum("bw").alias("nw"))
    status = (sites.join(degree, sites["sid"] == degree["a"], "left")
              .withColumn("core", F.col("dense") | ((F.col("w") + F.coalesce("nw", F.lit(0))) >= min_samples))
              .withColumn("node", F.when(F.col("dense"), F.col("cmin")).otherwise(F.col("sid")))
              .select("sid", "x", "y", "core", "node"))
    core = status.where("core").select("sid", "node")
    core_pairs = (pairs.join(core.withColumnRenamed("sid", "a").withColumnRenamed("node", "na"), "a")
                  .join(core.withColumnRenamed("sid", "b").withColumnRenamed("node", "nb"), "b"))
    edges = core_pairs.where(F.col("na") != F.col("nb")).select(F.col("na").alias("u"), F.col("nb").alias("v")).union(touching)
    comps = connected_components(edges, max_rounds=max_rounds)
    node_label = (core.select("node").distinct()
                  .join(comps, "node", "left")
                  .select("node", F.coalesce("label", "node").alias("label")))
    core_label = core.join(node_label, "node").select("sid", "label")
    border = (pairs.join(status.where(~F.col("core")).select(F.col("sid").alias("a")), "a")
              .join(core_label.withColumnRenamed("sid", "b"), "b")
              .groupBy("a").agg(F.min("label").alias("label"))
              .withColumnRenamed("a", "sid"))
    site_label = (status.select("sid", "x", "y")
                  .join(core_label.union(border), "sid", "left")
                  .select("x", "y", F.coalesce("label", F.lit(-1)).cast("bigint").alias("cluster")))
    return (pts.join(site_label, ["x", "y"], "left")
            .select(F.col("_key").alias(key), F.coalesce("cluster", F.lit(-1)).cast("bigint").alias("cluster")))
