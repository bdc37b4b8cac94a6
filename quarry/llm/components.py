"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``links(a, b)``; ``root`` is the component's smallest node.

    Each pass hangs a node's larger neighbours under its smallest one, then
    does the same among the smaller neighbours, which halves path lengths. It
    ends when every node hangs directly under its root. All steps are joins
    and minimums, so a node with very many links is combined before it is
    shuffled. Links with a null end are ignored.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct())
    links, before = stored(links, "links"), None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = after
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = hung.groupBy("a").agg(F.min("b").alias("m"))
        under = hung.join(low, "a")
        links = stored(under.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(low).distinct(), "links")
