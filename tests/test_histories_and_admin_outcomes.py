"""Statements and comments over months, repaired entry ids and administrative outcomes, on rows made up here."""

import datetime as dt
import os
import subprocess
import sys

import ledgerloom
from ledgerloom.operators.comments import relink_comments
from ledgerloom.plans import jobs, report
from ledgerloom.sources.tables import read_table
from tests.test_written_results import at, comment, found, line, table


def test_each_months_statement_is_that_of_the_month_alone(spark, small_dir):
    columns = [c for c in report.STATEMENT_COLUMNS]
    history = jobs.monthly_statement_history(spark, small_dir)
    ledger, log, tenants = (read_table(spark, small_dir, n) for n in ("ledger_lines", "entry_comments", "tenants"))
    rows = report.statement_rows(report.financial_report(ledger, log, tenants, "2024-03"), tenants)
    month = history.filter("month_start = date'2024-03-01'")
    assert found(month, *columns, "comment_text") == found(rows, *columns, "comment_text")
    months = history.select("month_start").distinct().count()
    assert history.filter("row_type = 'total'").count() == months * tenants.count()


def test_comments_are_carried_forward_to_later_months(spark):
    def month(m, entry, parent="Rent"):
        return line(entry, parent) | dict(txn_date=dt.date(2024, m, 1))

    ledger = table(spark, "ledger_lines", *[month(m, f"e{m}") for m in (1, 2, 3, 5, 6)], month(1, "s1", "Sales"), month(2, "s2", "Sales"))
    log = table(spark, "entry_comments", comment("k1", "e1", at(1)), comment("k3", "e3", at(3), text=" "), comment("k6", "s2", at(9)))
    tenants = table(spark, "tenants", dict(client_id="a"))
    rows = report.carry_comments_forward(report.monthly_lines(ledger, log, tenants))
    assert found(rows, "entry_id", "from_month", "comment_text") == [
        ("e2", dt.date(2024, 1, 1), "text k1"), ("e5", dt.date(2024, 3, 1), " "), ("e6", dt.date(2024, 3, 1), " ")]


def test_lost_comments_are_relinked_only_where_one_entry_is_alike(spark):
    ledger = table(spark, "ledger_lines", line("E-1"), line("E-1"), line("x"), line("X "), line("e-9", client="b"))
    log = table(spark, "entry_comments", *[comment(f"k{i}", e, at(1)) for i, e in enumerate(["E-1", " e-1 ", " x ", "x", "e-9"])])
    repaired = relink_comments(log, ledger)
    assert found(repaired, "comment_id", "entry_id", "repair") == [
        ("k0", "E-1", "linked"), ("k1", "E-1", "relinked"), ("k2", " x ", "ambiguous"), ("k3", "x", "linked"), ("k4", "e-9", "unknown")]
    assert relink_comments(repaired, ledger).filter("repair = 'relinked'").isEmpty()


SCRIPT = """
import sys
sys.path.append({library!r})
from ledgerloom.plans import jobs
from ledgerloom.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={{"spark.checkpoint.dir": {work!r}, "spark.ui.enabled": "false"}})
print("outcomes", jobs.admin_request_outcomes(spark, {data!r}).count())
"""


def test_requests_replay_where_only_the_driver_has_the_library(small_dir, tmp_path):
    library = os.path.dirname(os.path.dirname(ledgerloom.__file__))
    script = SCRIPT.format(library=library, work=str(tmp_path / "work"), data=small_dir)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "outcomes" in done.stdout, done.stderr[-3000:]
