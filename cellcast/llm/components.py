"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (src, dst): nodes share a root if they are connected.

    Each round points every node at the smallest of itself and its neighbours and replaces links by
    links between those, until none is left; then the rounds' pointers are followed. A round is a
    partial aggregate and two joins, so a node with very many links is never gathered in one place.
    """
    rounds = []
    links = materialize(links.where("src <> dst"), "links")
    while not links.isEmpty():
        both = links.union(links.select("dst", "src"))
        parents = materialize(
            both.groupBy(F.col("src").alias("node")).agg(F.least(F.first("src"), F.min("dst")).alias("parent")), "parents"
        )
        rounds.append(parents)
        links = materialize(
            links.join(parents.toDF("src", "low"), "src")
            .join(parents.toDF("dst", "high"), "dst")
            .where("low <> high")
            .select(F.least("low", "high").alias("src"), F.greatest("low", "high").alias("dst"))
            .distinct(),
            "links",
        )
    if not rounds:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    roots = rounds.pop().toDF("node", "root")
    while rounds:
        above = roots.toDF("parent", "root")
        roots = rounds.pop().join(above, "parent", "left").select("node", F.coalesce("root", "parent").alias("root"))
    return roots
