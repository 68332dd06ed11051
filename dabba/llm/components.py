"""Connected components of a large graph of 64-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dabba.session import shared_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, root) of every linked id; ``links`` has the long columns a and b.

    Every round gives an id the smallest root among its own and its
    neighbours', then the root of that root, so that long chains shorten by
    half each time.  The least root per id is aggregated before the shuffle,
    which keeps ids with very many links cheap.  Each round's table goes to
    the checkpoint folder; a lost executor costs no earlier round.
    """
    shared_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.where("a != b").distinct().checkpoint()
    roots = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least")).select(
        "id", F.least("id", "least").alias("root")
    )
    while True:
        offers = edges.join(roots, edges.b == roots.id).groupBy("a").agg(F.min("root").alias("offer"))
        nearer = roots.join(offers, roots.id == offers.a).select(
            "id", F.col("root").alias("old"), F.least("root", "offer").alias("near")
        )
        onward = roots.select(F.col("id").alias("near"), F.col("root").alias("far"))
        stepped = nearer.join(onward, "near").select(
            "id", "old", F.least("near", "far").alias("root")
        ).checkpoint()
        roots = stepped.select("id", "root")
        if stepped.where("old != root").isEmpty():
            return roots
