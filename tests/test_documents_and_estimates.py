"""JSON report documents and approximate entry counts."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans import jobs
from ledgerloom.sources.tables import read_table


def test_documents_hold_the_ordered_report(spark, small_dir):
    docs = {r.client_id: json.loads(r.doc, parse_float=Decimal) for r in jobs.report_documents(spark, small_dir).collect()}
    tenants = {r.client_id for r in read_table(spark, small_dir, "tenants").collect()}
    assert set(docs) == tenants
    report = jobs.financial_report(spark, small_dir).orderBy("client_id", "line_no").collect()
    by_tenant = {}
    for r in report:
        by_tenant.setdefault(r.client_id, []).append(r)
    for cid, doc in docs.items():
        lines = by_tenant.get(cid, [])
        assert set(doc) == {"data", "totalActual", "totalBudget"}
        assert len(doc["data"]) == len(lines)
        assert Decimal(doc["totalActual"]) == sum((r.actual for r in lines), Decimal("0"))
        for item, row in zip(doc["data"], lines):
            assert set(item) == {"entry_id", "ordering_id", "parent_account", "sub_account", "child_account", "actual",
                                 "budget_amount", "comment_text", "comment_by", "comment_date", "txnDate"}
            assert item["entry_id"] == row.entry_id and Decimal(item["actual"]) == row.actual
            assert item["txnDate"] == (None if row.txn_date is None else row.txn_date.isoformat())
            if row.comment_date is not None:
                assert item["comment_date"].endswith("Z")


def test_approximate_entries_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    approx = jobs.approx_entry_counts(spark, data_dir)
    exact = (
        read_table(spark, data_dir, "ledger_lines")
        .filter(F.col("txn_date").isNotNull())
        .groupBy("client_id", F.trunc("txn_date", "month").alias("month_start"))
        .agg(F.countDistinct("entry_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    joined = approx.join(exact, ["client_id", "month_start"], "full").collect()
    assert joined and all(r.exact is not None and r.approx_entries is not None for r in joined)
    assert all(r.row_count == r.rows for r in joined)
    assert all(abs(r.approx_entries - r.exact) <= 0.05 * r.exact for r in joined)
