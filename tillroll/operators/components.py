"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Parts that the neighbours of one node are dealt to, so that a hub never lies in one task.
SALTS = 16


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with m: the smallest of u and all its v."""
    smallest = (pairs.groupBy("u").agg(F.min("v").alias("m"))
                .select("u", F.least("u", "m").alias("m"),
                        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return pairs.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int")).join(smallest, ["u", "salt"])


def _pairs(*columns: tuple[str, str]) -> Column:
    """One row (u, v) for each of the given pairs of columns, as struct column p."""
    return F.explode(F.array(*[F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in columns])).alias("p")


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component, as (node, root).

    ``links`` has two columns of nodes; direction, repeats and self-links don't matter. Each pass hangs the
    larger neighbours of a node on its smallest neighbour, then the node and its smaller neighbours likewise,
    until only stars around the roots are left. Edges never grow in number. No links give no rows.
    """
    a, b = links.columns
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct())
    seen = None
    while True:
        both = edges.select(_pairs(("u", "v"), ("v", "u")))
        down = _with_smallest(both.select("p.*")).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        up = _with_smallest(down).select(_pairs(("v", "m"), ("u", "m"))).select("p.*")
        edges = materialize(up.where("u > v").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(_pairs(("u", "v"), ("v", "v"))).select(F.col("p.u").alias("node"), F.col("p.v").alias("root")).distinct()
