"""The monthly report and statement on the hand-made golden tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.operators import comments as cm
from ledgerloom.operators import statement as st
from ledgerloom.operators.joins import registered
from ledgerloom.functions.months import filter_month
from ledgerloom.plans import report as rp
from tests.golden import tables

EXPECTED = {
    # (client, line_no): entry, ordering, parent, actual, budget, comment, category_no, item_no
    ("c1", 1): ("e01", "1", "Income", "1500.00", "800.00", "created last", 1, 1),
    ("c1", 2): ("e07", "1.5", "Income", "-50.00", "-100.00", None, 1, 2),
    ("c1", 3): ("e04", "10", "Expenses", "450.00", "400.00", "tie b", 3, 2),
    ("c1", 4): ("e03", "2", "Cost of Sales", "300.00", "200.00", None, 2, 1),
    ("c1", 5): ("e06", "3", "Expenses", "120.00", "0.00", None, 3, 1),
    ("c2", 1): ("e01", "1", "Income", "9.00", "10.00", None, 1, 1),
}


def test_report_lines(spark):
    ledger, comments, tenants = tables(spark)
    report = rp.financial_report(ledger, comments, tenants, "2024-03")
    ordered = st.order_statement(report)
    got = {
        (r.client_id, r.line_no): (
            r.entry_id,
            r.ordering_id,
            r.parent_account,
            str(r.actual),
            str(r.budget_amount),
            r.comment_text,
            r.category_no,
            r.item_no,
        )
        for r in ordered.collect()
    }
    assert got == EXPECTED


def test_report_dates_follow_first_dated_row(spark):
    ledger, comments, tenants = tables(spark)
    report = rp.financial_report(ledger, comments, tenants, "2024-03")
    dates = {(r.client_id, r.line_no): str(r.txn_date) for r in report.collect()}
    assert dates[("c1", 1)] == "2024-03-05"
    assert dates[("c1", 3)] == "2024-03-15"


def test_statement_variance_and_favorability(spark):
    ledger, comments, tenants = tables(spark)
    report = rp.financial_report(ledger, comments, tenants, "2024-03")
    rows = {
        (r.client_id, r.row_type, r.line_no, r.parent_account): r
        for r in rp.financial_statement(report, tenants).collect()
    }
    income = rows[("c1", "line", 1, "Income")]
    assert income.variance == Decimal("700.00") and income.variance_pct == 87.5 and income.is_favorable
    refunds = rows[("c1", "line", 2, "Income")]
    assert refunds.variance == Decimal("50.00") and refunds.variance_pct == -50.0 and refunds.is_favorable
    travel = rows[("c1", "line", 5, "Expenses")]
    assert travel.variance_pct == 0.0 and not travel.is_favorable
    cos = rows[("c1", "line", 4, "Cost of Sales")]
    assert cos.is_income and cos.is_favorable
    c2 = rows[("c2", "line", 1, "Income")]
    assert c2.variance_pct == -10.0 and not c2.is_favorable and c2.trend == "down"
    sub = rows[("c1", "subtotal", None, "Expenses")]
    assert (sub.actual, sub.budget_amount, sub.category_no) == (Decimal("570.00"), Decimal("400.00"), 3)
    total_c3 = rows[("c3", "total", None, None)]
    assert (total_c3.actual, total_c3.budget_amount, total_c3.is_income) == (Decimal("0.00"), Decimal("0.00"), None)
    assert total_c3.is_favorable


def test_subtotals_and_totals(spark):
    ledger, _, tenants = tables(spark)
    rows = filter_month(registered(ledger, tenants), "2024-03")
    subs = {(r.client_id, r.parent_account): (str(r.actual), str(r.budget_amount)) for r in st.category_subtotals(rows).collect()}
    assert subs[("c1", "Income")] == ("1450.00", "700.00")
    assert subs[("c1", "Cost of Sales")] == ("300.00", "200.00")
    assert subs[("c1", "Expenses")] == ("570.00", "400.00")
    totals = {r.client_id: (str(r.total_actual), str(r.total_budget)) for r in st.grand_totals(rows, tenants).collect()}
    assert totals == {"c1": ("2320.00", "1300.00"), "c2": ("9.00", "10.00"), "c3": ("0.00", "0.00")}


def test_unusable_month_keeps_every_row(spark):
    ledger, comments, tenants = tables(spark)
    for month in (None, "2024-13", "2024", "abc"):
        report = rp.financial_report(ledger, comments, tenants, month)
        line = report.filter((F.col("client_id") == "c1") & (F.col("parent_account") == "Income")
                             & (F.col("sub_account") == "Services")).collect()
        assert len(line) == 1
        assert (str(line[0].actual), str(line[0].budget_amount)) == ("2200.00", "1525.00")
        assert line[0].entry_id == "e09" and str(line[0].txn_date) == "2024-03-05"


def test_comment_winners(spark):
    _, comments, _ = tables(spark)
    assert {r.comment_id for r in cm.latest_comment_per_entry(comments).collect()} == {"k2", "k3", "k5", "k6"}


def test_report_without_comment_source(spark):
    ledger, _, tenants = tables(spark)
    report = rp.financial_report(ledger, None, tenants, "2024-03")
    assert report.filter(F.col("comment_text").isNotNull()).count() == 0
    assert report.count() == 6


def test_format_statement(spark):
    ledger, comments, tenants = tables(spark)
    report = rp.financial_report(ledger, comments, tenants, "2024-03")
    rows = rp.format_statement(rp.statement_rows(report, tenants), "2024-03").collect()
    by_key = {(r.client_id, r.row_type, r.category_no, r.item_no): r for r in rows}
    line = by_key[("c1", "line", 1, 2)]
    assert (line.title, line.actual_text, line.budget_text, line.pct_text) == ("March 2024", "-$50.00", "-$100.00", "-50.0%")
    assert line.child_text == "—" and line.comment_out == "—"
    assert by_key[("c1", "subtotal", 3, None)].label == "Total Expenses"
    total = by_key[("c1", "total", None, None)]
    assert total.label == "GRAND TOTAL" and total.actual_text == "$2,320.00"
