"""Ledger postings one by one: numbered within their line, loaded twice, or under split categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.ordering import SCAN_ORDER
from ledgerloom.functions.text import canonical_name
from ledgerloom.operators.ledger import LINE_KEYS, amount_sums, with_line_keys
from ledgerloom.schemas import LEDGER, MONEY, SUM_MONEY
from ledgerloom.sources.sinks import materialize


def line_postings(ledger: DataFrame) -> DataFrame:
    """Every posting with its number within its account line, from 1 in scan order, and running sums.

    Rows still tied in scan order follow ``actual``, then ``budget_amount``.  The ledger is
    range partitioned by line and order, so a line of any size is spread over tasks: each
    numbers its own part of a line, and goes on from the counts and sums of the parts before.
    """
    line = [F.col(c).asc_nulls_first() for c in LINE_KEYS]
    order = [F.col(c).asc_nulls_first() for c in (*SCAN_ORDER, "actual", "budget_amount")]
    # Written first: choosing range borders reads its input once more, and the parts have to stay as they are.
    parts = with_line_keys(ledger).repartitionByRange(*line, *order).withColumn("_part", F.spark_partition_id())
    parts = materialize(parts, "line-postings")

    totals = parts.groupBy(*LINE_KEYS, "_part").agg(F.count("*").alias("_n"), *amount_sums())
    earlier = Window.partitionBy(*LINE_KEYS).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *[F.col(c).alias(f"_{c}") for c in LINE_KEYS],
        F.col("_part").alias("_from"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("actual").over(earlier), F.lit(0)).alias("_actual"),
        F.coalesce(F.sum("budget_amount").over(earlier), F.lit(0)).alias("_budget"),
    )
    within = Window.partitionBy("_part", *LINE_KEYS).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast(MONEY)
    here = parts.select(
        "*",
        F.count("*").over(within).alias("_here"),
        F.sum(F.coalesce("actual", zero)).over(within).alias("_actual_here"),
        F.sum(F.coalesce("budget_amount", zero)).over(within).alias("_budget_here"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LINE_KEYS]
    return here.join(carried, [F.col("_part") == F.col("_from"), *same]).select(
        *LINE_KEYS,
        (F.col("_rows") + F.col("_here")).alias("posting_no"),
        "entry_id",
        "ordering_id",
        "txn_date",
        "actual",
        "budget_amount",
        (F.col("_actual") + F.col("_actual_here")).cast(SUM_MONEY).alias("running_actual"),
        (F.col("_budget") + F.col("_budget_here")).cast(SUM_MONEY).alias("running_budget"),
    )


def repeated_postings(ledger: DataFrame) -> DataFrame:
    """Postings stored more than once, equal in all columns, and what their further copies add to the sums.

    NULL equals NULL but not the empty text.  Copies are counted before the shuffle.
    """
    columns = LEDGER.fieldNames()
    extra = F.col("copies") - 1
    return (
        ledger.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(
            *columns,
            "copies",
            (extra * F.coalesce("actual", F.lit(0))).cast(SUM_MONEY).alias("extra_actual"),
            (extra * F.coalesce("budget_amount", F.lit(0))).cast(SUM_MONEY).alias("extra_budget"),
        )
    )


def split_categories(ledger: DataFrame) -> DataFrame:
    """Categories that a tenant's statement shows several times, as their spellings differ in case or white space.

    One row per spelling, with the name they have in common, the number of ledger rows and
    their sums.  The rows are summed by spelling first; only these few are then compared.
    """
    spellings = ledger.groupBy("client_id", "parent_account").agg(F.count("*").alias("row_count"), *amount_sums())
    alike = Window.partitionBy("client_id", "merged_name")
    return (
        spellings.withColumn("merged_name", canonical_name("parent_account"))
        .withColumn("_spellings", F.count("*").over(alike))
        .filter("_spellings > 1")
        .select("client_id", "parent_account", "merged_name", "row_count", "actual", "budget_amount")
    )
