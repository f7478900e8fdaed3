"""Connected components of a graph given as a table of links.

Links are rewritten in rounds until every node links straight to the smallest
node of its component (the alternating "large star" and "small star" steps).
Each step needs only the smallest neighbour of each node, which Spark
aggregates before it shuffles, so a node with very many links does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """Links ``a, b`` with ``m``, the smallest of ``a`` and all nodes it links to."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(smallest, "a")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _smallest_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Expects ``a > b``; also links each node's other smaller neighbours to the smallest."""
    near = _smallest_neighbour(links)
    own = near.select("a", F.col("m").alias("b"))
    return own.union(near.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node, the component being its smallest node.

    ``links`` has two columns of one ordered type; direction, order, repeats and
    links of a node to itself do not matter, and rows with a NULL are ignored.
    Nodes that link to no other node are left out.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (a != b).alias("other"))
             .filter("other").select("a", "b").distinct().checkpoint())
    before = None
    while True:
        now = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = _small_star(_large_star(links)).checkpoint()
