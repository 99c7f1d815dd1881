"""Connected components of a table of links, by alternating stars.

Every round hangs the neighbours of each node on its smallest neighbour. A
node's neighbours are only ever reduced to their minimum, so a node with very
many links needs no task of its own size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another one; component
    is the smallest node that it reaches. ``links`` has long columns a and b in
    any direction; nulls, loops and repeated links don't matter."""

    def step(up: DataFrame, both: DataFrame) -> DataFrame:
        """``up``: links to hang lower; ``both``: whose minimum to hang them on."""
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_least"))
        return up.join(least, "a")

    def turned(df: DataFrame) -> DataFrame:
        return df.select(F.col("b").alias("a"), F.col("a").alias("b"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, "components")
    now, before = state(links), None
    while now != before:
        # Larger neighbours of each node go to the least node around it ...
        large = step(turned(links), links.unionByName(turned(links)))
        large = large.select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        # ... then each node and its smaller neighbours to the least of these.
        small = step(large, large)
        small = small.select(F.explode(F.array(F.struct("a", F.col("_least").alias("b")), F.struct(F.col("b").alias("a"), F.col("_least").alias("b")))).alias("_x"))
        links = written(small.select("_x.a", "_x.b").where("a <> b").distinct(), "components")
        now, before = state(links), now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
