"""Connected components of an undirected graph given as an edge DataFrame.

Used to split a log of requests into groups that cannot affect each other,
so that each group can be replayed on its own.  Each round every node takes
the smallest label among itself and its neighbours and then jumps to the
label of that label (pointer jumping), so labels travel doubling distances
and the number of rounds grows with the logarithm of the graph's diameter.
Every round's labels are written as a small table below the session's
checkpoint folder and read back, which cuts the lineage in one job per round.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.sinks import ensure_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node id of the component.

    Node ids may have any type with an order; a self-loop adds an isolated node.
    Rounds go on until no label changes.
    """
    spark = edges.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/ledgerloom/components/{uuid.uuid4().hex}"
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    sym = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    sym = sym.unionByName(sym.select("a", F.col("a").alias("b"))).distinct()
    sym.write.mode("overwrite").parquet(f"{folder}/edges")
    sym = spark.read.parquet(f"{folder}/edges")

    labels = sym.groupBy("a").agg(F.min("b").alias("label")).select(
        F.col("a").alias("node"), "label", F.lit(True).alias("changed")
    )
    for round_no in count():
        path = f"{folder}/round={round_no}"
        labels.write.mode("overwrite").parquet(path)
        current = spark.read.schema(labels.schema).parquet(path)
        if round_no > 0 and current.filter("changed").limit(1).count() == 0:
            return current.select("node", F.col("label").alias("component"))
        # Every node has a self-loop, so its own current label arrives with
        # its neighbours' and "old" needs no extra join.
        nearest = (
            sym.join(current, sym["b"] == current["node"])
            .groupBy(sym["a"].alias("node"))
            .agg(
                F.min("label").alias("near"),
                F.min(F.when(sym["a"] == sym["b"], F.col("label"))).alias("old"),
            )
        )
        hop = current.select(F.col("node").alias("near"), F.col("label").alias("far"))
        labels = (
            nearest.join(hop, "near", "left")
            .select("node", F.least("near", F.coalesce("far", "near")).alias("label"), "old")
            .select("node", "label", (F.col("label") != F.col("old")).alias("changed"))
        )
