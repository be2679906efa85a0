"""Connected components of a graph given as a table of links, in built-in functions.

Links are rewired in turns until each component is a star around its smallest node: every
node first passes its smallest neighbour on to its larger ones, then to its smaller ones.
The number of turns grows with the logarithm of the longest chain. Each turn's links are
written under the checkpoint folder, so a lost executor repeats at most one turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reefcast.storage import materialize


def _rewired(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a, b), a > b, after passing on each node's smallest neighbour."""
    if larger:
        seen = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
    else:
        seen = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    least = seen.groupBy("node").agg(F.min("near").alias("least"))
    low = F.least("node", "least")
    both = seen.join(least, "node")
    passed = (both.where("near > node") if larger else both).select(F.col("near").alias("a"), low.alias("b"))
    if not larger:
        passed = passed.unionByName(least.select(F.col("node").alias("a"), low.alias("b")))
    return passed.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """`links` (a, b: comparable ids) -> node, root: the smallest node it is connected to.

    Repeated links, links of a node to itself and null ends do no harm; nodes without a
    link to another one are absent.
    """
    now = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    mark = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == mark or not state[0]:
            break
        mark = state
        now = materialize(_rewired(_rewired(now, larger=True), larger=False))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
