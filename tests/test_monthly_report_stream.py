"""The report stream against the reports computed at once."""

import datetime as dt

from ledgerloom.plans import jobs
from ledgerloom.plans.report import monthly_lines
from ledgerloom.sources.sinks import write_table
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import monthly_reports as mr
from ledgerloom.streaming.sources import stream_table
from tests.test_written_results import at, comment, found, line, table


def _expected(spark, data_dir):
    ledger, tenants = (read_table(spark, data_dir, name) for name in ("ledger_lines", "tenants"))
    return monthly_lines(ledger, jobs.apply_comment_changes(spark, data_dir), tenants)


def test_published_reports_equal_those_computed_at_once(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        expected = _expected(spark, folder)
        assert found(jobs.stream_monthly_reports(spark, folder), *expected.columns) == found(expected, *expected.columns)


def test_only_touched_months_are_published_again_also_after_a_restart(spark, tmp_path):
    state = mr.ReportState(str(tmp_path / "state"))
    tenants = table(spark, "tenants", dict(client_id="a", client_name="Acme"), dict(client_id="b", client_name="Beta"))
    mr.initialise(spark, state, table(spark, "entry_comments", comment("k0", "e1", at(1), text="old")))

    def change(key, op, entry, day, text=None):
        return dict(change_id=key, op=op, client_name="Acme", entry_id=entry, comment_text=text, created_by="u", ts=at(day), arrived_at=at(day))

    def april(entry, **other):
        return line(entry, **other) | dict(txn_date=dt.date(2024, 4, 2))

    def run(postings, changes):
        """Deliver rows as new files to a stream started anew."""
        write_table(table(spark, "ledger_lines", *postings), str(tmp_path / "ledger"), mode="append")
        write_table(table(spark, "comment_feed", *changes), str(tmp_path / "feed"), mode="append")
        ledger = stream_table(spark, "", "ledger_lines", path=str(tmp_path / "ledger"))
        feed = stream_table(spark, "", "comment_feed", path=str(tmp_path / "feed"))
        mr.start_monthly_reports(spark, ledger, feed, tenants, state).awaitTermination()
        return found(mr.published_reports(spark, state), "client_id", "month_start", "actual", "comment_text")

    def published():
        rows = spark.read.parquet(state.published)
        last = rows.agg({"batch_id": "max"}).first()[0]
        return found(rows.filter(rows.batch_id == last), "client_id", "month_start")

    march, later = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    first = run([line("e1", actual="5"), line("e1", actual="5"), april("e2", actual="7"), line("e1", client="b", actual="1"),
                 line("e1", client="nobody", actual="1"), line("e9", day=None, actual="1")], [change("c1", "add", "e3", 2, "early")])
    assert [(c, m, int(x), t) for c, m, x, t in first] == [("a", march, 10, "old"), ("a", later, 7, None), ("b", march, 1, None)]
    # A replayed change, a refused one, and a posting whose entry has a comment already.
    second = run([april("e3", actual="2")], [change("c1", "add", "e3", 2, "early"), change("c2", "add", "", 3, "x")])
    assert [(c, m, int(x), t) for c, m, x, t in second] == [("a", march, 10, "old"), ("a", later, 9, "early"), ("b", march, 1, None)]
    assert published() == [("a", later)]
    third = run([], [change("c3", "delete", "e1", 4)])
    assert [(c, m, int(x), t) for c, m, x, t in third] == [("a", march, 10, None), ("a", later, 9, "early"), ("b", march, 1, None)]
    assert published() == [("a", march)]
    assert found(spark.read.parquet(state.comments.quarantine), "change_id") == [("c2",)]
