"""Connected components of a link table.

Two steps alternate until every component is a star around its smallest node.
The large step links each node's larger neighbours to the smallest node it
knows; the small step does the same for its smaller neighbours and itself.
Distances shrink by a constant factor each time, so the number of steps
follows the logarithm of the longest chain. A step needs only minimums by
node, which Spark pre-aggregates, and a join, which it can split: a node with
very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.layers import scratch_dir


def _large(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    hub = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    return both.where(F.col("dst") > F.col("src")).join(hub, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))


def _small(edges: DataFrame) -> DataFrame:
    hub = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = edges.join(hub, "src").where(F.col("dst") != F.col("_m")).select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    return moved.unionByName(hub.select("src", F.col("_m").alias("dst")))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of its component, for every
    node with a link to another one.

    ``edges`` has src and dst of one ordered type. Links count in both
    directions; repeated links, links with a null end and links of a node to
    itself change nothing. Each step is written to the session's checkpoint
    folder, so a lost executor costs one step at most.
    """
    scratch_dir(edges.sparkSession)
    stars = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    before, now = None, _mark(stars)
    while now != before and now[0]:
        stars = _small(_large(stars)).distinct().checkpoint()
        before, now = now, _mark(stars)
    nodes = stars.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    return nodes.unionByName(stars.select(F.col("dst").alias("node"), F.col("dst").alias("label")).distinct())
