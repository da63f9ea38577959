"""The tenants most likely meant by names that match none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.text import canonical_name, usable
from ledgerloom.operators.changes import resolve_feed_tenants

# Names may differ in one of so many characters.
CHARACTERS_PER_EDIT = 4


def _pairs(name: str) -> Column:
    """The neighbouring characters of a name with a mark at both ends, repeated pairs numbered."""
    marked = f"concat('\\t', {name}, '\\n')"
    pairs = f"transform(sequence(1, length({marked}) - 1), i -> substring({marked}, i, 2))"
    return F.expr(f"transform({pairs}, (p, i) -> concat(p, size(filter(slice({pairs}, 1, i), q -> q = p))))")


def _indexed(names: DataFrame, name: str, *columns: str) -> DataFrame:
    named = names.withColumn("_name", canonical_name(name))
    return named.select(*columns, F.col("_name").alias(f"{name}_text"), F.explode(_pairs("_name")).alias("_pair"))


def suggest_tenants(feed: DataFrame, tenants: DataFrame) -> DataFrame:
    """For each unknown tenant name of the feed, the tenants at its smallest edit distance.

    Names are compared without regard to case and white space; the distance may be at most
    a quarter of the longer name.  An edit changes at most two of a name's character pairs,
    so names that close share more than half of their pairs: an index of pairs proposes the
    candidates, and only these are measured.  ``change_count`` says how many changes carry
    the name.
    """
    unknown = resolve_feed_tenants(feed, tenants).filter(~F.col("found") & usable("client_name"))
    asked = _indexed(unknown.select("client_name"), "client_name", "client_name")
    known = tenants.select("client_id", F.col("client_name").alias("suggested_name"))
    offered = _indexed(known, "suggested_name", "client_id", "suggested_name")

    names = ["client_name", "client_id", "suggested_name", "client_name_text", "suggested_name_text"]
    longer = F.greatest(F.length("client_name_text"), F.length("suggested_name_text"))
    shared = asked.join(offered, "_pair").groupBy(*names).agg(F.count("*").alias("_shared"))
    measured = shared.filter(F.col("_shared") > longer / 2).withColumn(
        "distance", F.levenshtein("client_name_text", "suggested_name_text")
    )
    best = F.min("distance").over(Window.partitionBy("client_name"))
    near = measured.filter(F.col("distance") * CHARACTERS_PER_EDIT <= longer).withColumn("_best", best)
    changes = feed.groupBy("client_name").agg(F.count_distinct("change_id").alias("change_count"))
    return near.filter("distance = _best").join(changes, "client_name").select(
        "client_name", "client_id", "suggested_name", "distance", "change_count"
    )
