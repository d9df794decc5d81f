"""Stands: neighbouring hexes of one type, joined across tile borders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sylvan.operators.graphs import connected_components
from sylvan.settings import RULES


def neighbour_links(hexes: DataFrame, kind: str) -> DataFrame:
    """Pairs (a, b) that link all neighbours of one ``kind`` in ``hexes`` (HEXID, rings, kind).

    Neighbours share an edge: two consecutive corners, in either direction.
    Every hex at an edge is linked to the first one there, so the pairs don't
    grow with the square of the hexes that lie on each other.  A null kind
    counts as a kind.
    """
    ends = F.expr("flatten(transform(rings, r -> transform(sequence(1, greatest(size(r) - 1, 1)), i -> struct(least(r[i - 1], r[i]) AS p, greatest(r[i - 1], r[i]) AS q))))")
    edges = hexes.select("HEXID", kind, F.explode(ends).alias("e")).select("HEXID", kind, "e.p.x", "e.p.y", F.col("e.q.x").alias("x2"), F.col("e.q.y").alias("y2"))
    edges = edges.where("x <> x2 OR y <> y2")
    first = F.min("HEXID").over(Window.partitionBy("x", "y", "x2", "y2", kind))
    return edges.select(F.col("HEXID").alias("a"), first.alias("b")).where("a <> b")


def delineate_stands(spark: SparkSession, hexes: DataFrame, types: DataFrame) -> DataFrame:
    """The stand of every hex of ``hexes`` (HEXID, rings), with its size.

    A stand is a largest set of hexes of one STAND_TYPE in ``types`` (HEXID,
    STAND_TYPE) that chains of neighbours link; hexes without a type form
    stands of their own kind.  STAND_ID is its smallest HEXID, as text.
    """
    typed = hexes.select("HEXID", "rings").join(types.select("HEXID", "STAND_TYPE"), "HEXID", "left")
    joined = connected_components(spark, neighbour_links(typed, "STAND_TYPE")).withColumnsRenamed({"node": "HEXID", "component": "STAND_ID"})
    stands = typed.drop("rings").join(joined, "HEXID", "left").withColumn("STAND_ID", F.coalesce("STAND_ID", "HEXID"))
    sizes = stands.groupBy("STAND_ID").agg(F.count("*").alias("N_HEXES"))
    hectares = F.col("N_HEXES") * F.lit(RULES.hex_area / 10_000)
    return stands.join(sizes, "STAND_ID").select("HEXID", "STAND_ID", "STAND_TYPE", "N_HEXES", hectares.alias("AREA_HA"))
