"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from every id in ``links`` (a, b).

    In each round a vertex points to its smallest neighbour if that is
    smaller, pointers are followed two steps, and links are redrawn between
    the vertices they lead to. Stars take two or three rounds, and a chain
    halves each round. The pointers and links of every round are written to
    the shared folder. No links give no rows.
    """
    edges = materialize(links.select("a", "b").where("a != b").distinct(), "links")
    labels = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().select("id", F.col("id").alias("component"))
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")), "pointers")
        up = near.join(near.toDF("up", "top"), "up").select("a", F.col("top").alias("up"))
        edges = edges.join(up.toDF("a", "x"), "a").join(up.toDF("b", "y"), "b").where("x != y")
        edges = materialize(edges.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        labels = labels.join(up.toDF("component", "up"), "component", "left").select("id", F.coalesce("up", "component").alias("component"))
    return labels
