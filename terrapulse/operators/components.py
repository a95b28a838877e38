"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.session import work_root
from terrapulse.sources.warehouse import materialize


def _rank(node: str, turn: int) -> Column:
    """Order of nodes in a round: by id in the first, by a new hash in each later one."""
    return F.struct(F.xxhash64(node, F.lit(turn)) if turn else F.lit(0).cast("long"), F.col(node).alias("node"))


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: columns id and component.

    ``links`` has two id columns, a and b, in any order. In each round every node
    moves to its first neighbour and links are redrawn between the nodes moved to.
    The first round settles stars around their smallest node. Later ones order
    nodes by hashes, which about halves them each time, also along chains with
    rising ids. No table is ever gathered in one place, and a node with very many
    links is only a join key whose other side has one row.
    """
    root = work_root(links.sparkSession, "components")
    moves = []
    links = materialize(links.select("a", "b").where("a <> b").distinct(), f"{root}/links-0")
    while not links.isEmpty():
        turn = len(moves)
        both = links.union(links.select("b", "a"))
        move = materialize(both.groupBy(F.col("a").alias("id")).agg(F.min(_rank("b", turn)).alias("first"))
                           .select("id", F.least(_rank("id", turn), "first").getField("node").alias("to")),
                           f"{root}/moves-{turn}")
        moves.append(move)
        for end in ("a", "b"):
            links = links.join(move, F.col(end) == F.col("id")).drop("id", end).withColumnRenamed("to", end)
        links = materialize(links.where("a <> b").select("a", "b").distinct(), f"{root}/links-{turn + 1}")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moves[0].withColumnRenamed("to", "component")
    if len(moves) == 1:
        return found
    for move in moves[1:]:
        found = found.join(move.withColumnRenamed("id", "at"), F.col("component") == F.col("at"), "left").select(
            found["id"], F.coalesce("to", "component").alias("component"))
    found = materialize(found, f"{root}/found")
    smallest = found.groupBy(F.col("component").alias("at")).agg(F.min("id").alias("smallest"))
    return found.join(smallest, F.col("component") == F.col("at")).select("id", F.col("smallest").alias("component"))
