"""Named jobs over a data folder: ledger, report and statement.

Each job takes ``(spark, data_dir)`` plus keyword parameters with defaults,
reads the tables it needs with their declared schemas and returns a
DataFrame.  Jobs that publish a table write it below the session's shared
checkpoint folder (``sources.sinks.JobOutput``) and return what they read
back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.months import filter_month, month_start
from ledgerloom.operators import admin_log as al
from ledgerloom.operators import changes as ch
from ledgerloom.operators import comments as cm
from ledgerloom.operators import ledger as lg
from ledgerloom.operators import postings as po
from ledgerloom.operators import quality as qa
from ledgerloom.operators import registry as rg
from ledgerloom.operators import replication as rep
from ledgerloom.operators import statement as st
from ledgerloom.operators import tenants as tn
from ledgerloom.operators import users as us
from ledgerloom.operators.access import (
    access_history as _access_history,
    check_access as _check_access,
    effective_access as _effective_access,
    eligible_users as _eligible_users,
    inactive_user_grants as _inactive_user_grants,
    user_access_summary as _user_access_summary,
    users_with_roles as _users_with_roles,
)
from ledgerloom.operators.joins import registered
from ledgerloom.operators.suggestions import suggest_tenants as _suggest_tenants
from ledgerloom.plans import comment_impact as ci
from ledgerloom.plans import report as rp
from ledgerloom.plans import report_requests as rr
from ledgerloom.plans import sync as sy
from ledgerloom.schemas import COMMENT_FEED, COMMENTS, GRANTS, LEDGER, REPLICA, REPORT_COLUMNS, TENANTS, USERS, simple_schema
from ledgerloom.sources.sinks import JobOutput, materialize, read_back, write_table
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import comment_sync as cs
from ledgerloom.streaming import latest_comments as lc
from ledgerloom.streaming import logins as lg_stream
from ledgerloom.streaming import monthly_reports as mr
from ledgerloom.streaming.sources import stream_table

# Month reported when a caller names none.
DEFAULT_MONTH = "2024-03"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- ledger -----------------------------------------------------------------


def ledger_month(spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    """Ledger rows of one calendar month (lenient month parameter)."""
    return filter_month(_t(spark, data_dir, "ledger_lines"), month)


def normalize_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.normalize_lines(_t(spark, data_dir, "ledger_lines"))


def account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.account_lines(_t(spark, data_dir, "ledger_lines"))


def line_representatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.line_representatives(_t(spark, data_dir, "ledger_lines"))


def line_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return lg.line_members(_t(spark, data_dir, "ledger_lines"))


def line_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting numbered within its account line, with running sums, to be browsed page by page."""
    return po.line_postings(_t(spark, data_dir, "ledger_lines"))


def repeated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings loaded more than once, and what the further copies add to the sums."""
    return po.repeated_postings(_t(spark, data_dir, "ledger_lines"))


def split_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories shown several times because their spellings differ in case or white space."""
    return po.split_categories(_t(spark, data_dir, "ledger_lines"))


def line_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = cm.latest_comment_per_entry(_t(spark, data_dir, "entry_comments"))
    return lg.line_comments(_t(spark, data_dir, "ledger_lines"), latest)


def ledger_with_latest_comment(spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    rows = filter_month(_t(spark, data_dir, "ledger_lines"), month)
    latest = cm.latest_comment_per_entry(_t(spark, data_dir, "entry_comments"))
    return lg.attach_latest_comments(rows, latest).select(
        "client_id",
        "entry_id",
        "ordering_id",
        "txn_date",
        "parent_account",
        "sub_account",
        "child_account",
        "actual",
        "budget_amount",
        *lg.COMMENT_COLUMNS,
    )


def approx_entry_counts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct entries per tenant and month."""
    rows = _t(spark, data_dir, "ledger_lines").filter(F.col("txn_date").isNotNull())
    return rows.groupBy("client_id", month_start("txn_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("entry_id", rsd).cast("double").alias("approx_entries"),
    )


def ledger_date_profile(
    spark: SparkSession, data_dir: str, n: int = 5, month: str | None = None
) -> DataFrame:
    """First ``n`` rows per tenant in scan order with their date parts, and the row count."""
    rows = filter_month(_t(spark, data_dir, "ledger_lines"), month)
    order = Window.partitionBy("client_id").orderBy(
        *[
            F.col(c).asc_nulls_first()
            for c in (
                "ordering_id",
                "txn_date",
                "parent_account",
                "entry_id",
                "sub_account",
                "child_account",
                "actual",
                "budget_amount",
            )
        ]
    )
    sample = rows.withColumn("sample_no", F.row_number().over(order)).filter(F.col("sample_no") <= n)
    counts = rows.groupBy("client_id").agg(F.count(F.lit(1)).alias("total_rows"))
    return sample.join(counts, "client_id").select(
        "client_id",
        "sample_no",
        "entry_id",
        "ordering_id",
        "txn_date",
        F.year("txn_date").alias("year"),
        F.month("txn_date").alias("month_no"),
        F.dayofmonth("txn_date").alias("day"),
        "total_rows",
    )


# --- comments -----------------------------------------------------------------


def latest_comment_per_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.latest_comment_per_entry(_t(spark, data_dir, "entry_comments"))


def comments_for_month_entries(spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    rows = filter_month(registered(_t(spark, data_dir, "ledger_lines"), _t(spark, data_dir, "tenants")), month)
    return cm.comments_for_entries(_t(spark, data_dir, "entry_comments"), rows)


def recent_comments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return cm.recent_comments(_t(spark, data_dir, "entry_comments"), k)


def comment_previews(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    return cm.comment_previews(_t(spark, data_dir, "entry_comments"), n)


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.orphan_comments(_t(spark, data_dir, "entry_comments"), _t(spark, data_dir, "ledger_lines"))


def relink_comments(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Repair entry ids that differ from the ledger's in case or outer white space only.

    Writes the repaired log, and beside it the changed and the ambiguous versions for review.
    """
    out = out or JobOutput.create(spark, "relink_comments")
    repaired = cm.relink_comments(_t(spark, data_dir, "entry_comments"), _t(spark, data_dir, "ledger_lines"))
    write_table(repaired, out.path("repaired"))
    stored = spark.read.schema(repaired.schema).parquet(out.path("repaired"))
    write_table(stored.select(*ch.LOG_COLUMNS), out.path("log"))
    write_table(stored.filter(F.col("repair").isin("relinked", "ambiguous")), out.path("review"))
    return stored


# --- statement ----------------------------------------------------------------


def classify_accounts(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = st.INCOME_KEYWORDS
) -> DataFrame:
    return st.classify_accounts(_t(spark, data_dir, "ledger_lines"), keywords)


def line_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lg.account_lines(_t(spark, data_dir, "ledger_lines")).drop("row_count")
    return st.with_variance(lines)


def line_favorability(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = lg.account_lines(_t(spark, data_dir, "ledger_lines")).drop("row_count")
    return st.with_favorability(lines).select(*lg.LINE_KEYS, "variance", "is_income", "is_favorable", "trend")


def _month_rows(spark: SparkSession, data_dir: str, month: str | None) -> tuple[DataFrame, DataFrame]:
    tenants = _t(spark, data_dir, "tenants")
    rows = filter_month(registered(_t(spark, data_dir, "ledger_lines"), tenants), month)
    return rows, tenants


def category_subtotals(spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    rows, _ = _month_rows(spark, data_dir, month)
    return st.category_subtotals(rows)


def grand_totals(spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    rows, tenants = _month_rows(spark, data_dir, month)
    return st.grand_totals(rows, tenants)


def statement_rollup(spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    rows, tenants = _month_rows(spark, data_dir, month)
    return st.statement_rollup(rows, tenants)


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    reps = lg.line_representatives(_t(spark, data_dir, "ledger_lines"))
    return st.order_report(reps).select(*lg.LINE_KEYS, "ordering_id", "line_no")


def _report(spark: SparkSession, data_dir: str, month: str | None) -> tuple[DataFrame, DataFrame]:
    tenants = _t(spark, data_dir, "tenants")
    report = rp.financial_report(
        _t(spark, data_dir, "ledger_lines"), _t(spark, data_dir, "entry_comments"), tenants, month
    )
    return report, tenants


def financial_report(
    spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH, out: JobOutput | None = None
) -> DataFrame:
    """The monthly report; writes it partitioned by tenant with totals beside it."""
    report, tenants = _report(spark, data_dir, month)
    out = out or JobOutput.create(spark, "financial_report")
    write_table(report, out.path("report"), partition_by=["client_id"])
    stored = read_back(spark, out.path("report"), report.schema).select(*REPORT_COLUMNS)
    write_table(rp.report_totals(stored, tenants), out.path("totals"))
    return stored


def order_statement(spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    report, _ = _report(spark, data_dir, month)
    return st.order_statement(report).select(
        "client_id", "line_no", "parent_account", "ordering_id", "prefix", "category_no", "item_no"
    )


def financial_statement(
    spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH, out: JobOutput | None = None
) -> DataFrame:
    """The statement as displayed; writes it partitioned by tenant."""
    out = out or JobOutput.create(spark, "financial_statement")
    report, tenants = _report(spark, data_dir, month)
    statement = rp.financial_statement(report, tenants)
    write_table(statement, out.path("statement"), partition_by=["client_id"])
    return read_back(spark, out.path("statement"), statement.schema).select(*rp.STATEMENT_COLUMNS)


def format_statement(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Export-ready statement text."""
    report, tenants = _report(spark, data_dir, month)
    return rp.format_statement(rp.statement_rows(report, tenants), month)


def report_documents(
    spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH, out: JobOutput | None = None
) -> DataFrame:
    """One JSON document per tenant; writes one text file per tenant folder."""
    report, tenants = _report(spark, data_dir, month)
    docs = rp.report_documents(report, tenants)
    out = out or JobOutput.create(spark, "report_documents")
    write_table(docs, out.path("documents"), partition_by=["client_id"], fmt="text")
    stored = read_back(spark, out.path("documents"), simple_schema("value string, client_id string"), fmt="text")
    return stored.select("client_id", F.col("value").alias("doc"))


def monthly_account_history(
    spark: SparkSession, data_dir: str, out: JobOutput | None = None
) -> DataFrame:
    """Every month's report at once; writes it partitioned by month."""
    tenants = _t(spark, data_dir, "tenants")
    history = rp.monthly_lines(_t(spark, data_dir, "ledger_lines"), _t(spark, data_dir, "entry_comments"), tenants)
    out = out or JobOutput.create(spark, "monthly_account_history")
    write_table(history, out.path("history"), partition_by=["month_start"])
    return read_back(spark, out.path("history"), history.schema).select(*history.columns)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's report, written once for jobs that read it more than once."""
    tables = [_t(spark, data_dir, name) for name in ("ledger_lines", "entry_comments", "tenants")]
    return materialize(rp.monthly_lines(*tables), "monthly-lines")


def monthly_statement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The displayed statement of every month at once."""
    return rp.statement_history(_history(spark, data_dir), _t(spark, data_dir, "tenants"))


def carry_comments_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drafts for report lines without a comment: what the account line last showed in an earlier month."""
    return rp.carry_comments_forward(_history(spark, data_dir))


def tenant_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.tenant_month_totals(_t(spark, data_dir, "ledger_lines"), _t(spark, data_dir, "tenants"))


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    tenants = _t(spark, data_dir, "tenants")
    history = rp.monthly_lines(_t(spark, data_dir, "ledger_lines"), _t(spark, data_dir, "entry_comments"), tenants)
    return rp.comment_coverage(history)


# --- users and access ---------------------------------------------------------


def users_with_roles(
    spark: SparkSession,
    data_dir: str,
    user_ids: Sequence[str] | None = None,
    emails: Sequence[str] | None = None,
) -> DataFrame:
    return _users_with_roles(_t(spark, data_dir, "app_users"), _t(spark, data_dir, "access_roles"), user_ids, emails)


def eligible_users(spark: SparkSession, data_dir: str, allowed_roles: Sequence[str] | None = None) -> DataFrame:
    return _eligible_users(_t(spark, data_dir, "app_users"), _t(spark, data_dir, "access_roles"), allowed_roles)


def effective_access(spark: SparkSession, data_dir: str, policy: str = "admin_or_grant") -> DataFrame:
    return _effective_access(
        _t(spark, data_dir, "app_users"),
        _t(spark, data_dir, "access_roles"),
        _t(spark, data_dir, "tenant_grants"),
        _t(spark, data_dir, "tenants"),
        policy,
    )


def check_access(spark: SparkSession, data_dir: str, policy: str = "admin_or_grant") -> DataFrame:
    requests = _t(spark, data_dir, "admin_requests").filter(
        F.col("email").isNotNull() & F.col("client_name").isNotNull()
    )
    return _check_access(
        requests,
        _t(spark, data_dir, "app_users"),
        _t(spark, data_dir, "access_roles"),
        _t(spark, data_dir, "tenant_grants"),
        _t(spark, data_dir, "tenants"),
        policy,
    )


def inactive_user_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inactive_user_grants(
        _t(spark, data_dir, "tenant_grants"), _t(spark, data_dir, "app_users"), _t(spark, data_dir, "access_roles")
    )


def user_report(
    spark: SparkSession,
    data_dir: str,
    month: str | None = DEFAULT_MONTH,
    policy: str = "admin_or_grant",
    user_ids: Sequence[str] | None = None,
) -> DataFrame:
    """The monthly report as each active user may see it.

    With ``user_ids``, only for those users, and only their tenants are reported.
    """
    users, roles = _t(spark, data_dir, "app_users"), _t(spark, data_dir, "access_roles")
    grants, tenants = _t(spark, data_dir, "tenant_grants"), _t(spark, data_dir, "tenants")
    if user_ids is not None:
        users = users.filter(F.col("user_id").isin(list(user_ids)))
        tenants = tenants.join(_effective_access(users, roles, grants, tenants, policy), "client_id", "left_semi")
    report = rp.financial_report(
        _t(spark, data_dir, "ledger_lines"), _t(spark, data_dir, "entry_comments"), tenants, month
    )
    return rp.user_report(report, users, roles, grants, tenants, policy)


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the reports that editors load again are served, with their size and totals."""
    return rr.answer_report_requests(
        rr.requests_after_edits(_t(spark, data_dir, "comment_feed")),
        _t(spark, data_dir, "app_users"),
        _t(spark, data_dir, "access_roles"),
        _t(spark, data_dir, "tenant_grants"),
        _t(spark, data_dir, "tenants"),
        _t(spark, data_dir, "ledger_lines"),
    )


# --- comment changes ----------------------------------------------------------


def resolve_feed_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.resolve_feed_tenants(_t(spark, data_dir, "comment_feed"), _t(spark, data_dir, "tenants"))


def feed_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.feed_late_changes(_t(spark, data_dir, "comment_feed"))


def _validated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.validate_changes(_t(spark, data_dir, "comment_feed"), _t(spark, data_dir, "tenants"))


def apply_comment_changes(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Apply the whole feed as one batch; quarantine rejects, write log and outcomes."""
    out = out or JobOutput.create(spark, "apply_comment_changes")
    validated = _validated_feed(spark, data_dir)
    write_table(validated, out.path("validated"))
    validated = spark.read.parquet(out.path("validated"))
    comments = _t(spark, data_dir, "entry_comments")
    write_table(ch.rejected_changes(validated), out.path("quarantine"))
    write_table(ch.change_outcomes(comments, validated), out.path("outcomes"))
    log = ch.apply_changes(comments, validated)
    write_table(log, out.path("log"))
    return read_back(spark, out.path("log"), COMMENTS).select(*ch.LOG_COLUMNS)


def comment_change_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.change_outcomes(_t(spark, data_dir, "entry_comments"), _validated_feed(spark, data_dir))


def report_comment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines of any month whose comment the pending feed changes, before and after."""
    validated = materialize(_validated_feed(spark, data_dir), "validated-changes")
    return ci.report_comment_changes(
        _t(spark, data_dir, "ledger_lines"),
        _t(spark, data_dir, "entry_comments"),
        validated,
        _t(spark, data_dir, "tenants"),
    )


def suggest_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For unknown tenant names of the feed, the tenants most likely meant."""
    return _suggest_tenants(_t(spark, data_dir, "comment_feed"), _t(spark, data_dir, "tenants"))


# --- replication --------------------------------------------------------------


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.reconcile_counts(_t(spark, data_dir, "entry_comments"), _t(spark, data_dir, "comment_replica"))


def replica_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment versions that the log and the replica hold a different number of times."""
    return rep.replica_differences(_t(spark, data_dir, "entry_comments"), _t(spark, data_dir, "comment_replica"))


def replication_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.replication_audit(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "entry_comments"), _t(spark, data_dir, "comment_replica")
    )


def latest_comments_view(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """The replica's latest view, written beside a copy of the replica and named."""
    out = out or JobOutput.create(spark, "latest_comments_view")
    view = cm.latest_comments_view(_t(spark, data_dir, "comment_replica"))
    write_table(view, out.path("replica_latest_comments"))
    stored = read_back(spark, out.path("replica_latest_comments"), REPLICA)
    stored.createOrReplaceTempView(sy.LATEST_VIEW)
    return stored


def _sync(spark: SparkSession, data_dir: str, purge_empty: bool, out: JobOutput | None) -> sy.SyncResult:
    out = out or JobOutput.create(spark, "sync_comments_purge_empty" if purge_empty else "sync_comments")
    target = out.path("replica")
    write_table(_t(spark, data_dir, "comment_replica"), target, partition_by=["client_id"])
    return sy.sync_comments(
        spark,
        _t(spark, data_dir, "entry_comments"),
        _t(spark, data_dir, "tenants"),
        target,
        out,
        purge_empty=purge_empty,
    )


def sync_comments(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Snapshot sync into a copy of the stored replica; empty tenants keep stale rows."""
    return _sync(spark, data_dir, False, out).target


def sync_comments_purge_empty(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Snapshot sync that also clears registered tenants without comments."""
    return _sync(spark, data_dir, True, out).target


def sync_comments_audit(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Per registered tenant, the log's rows and the replica's after the snapshot sync."""
    return _sync(spark, data_dir, False, out).audit


def ingest_ledger(
    spark: SparkSession, data_dir: str, clients: Sequence[str] | None = None, out: JobOutput | None = None
) -> DataFrame:
    """Load the ledger with its declared schema into a table partitioned by tenant, each file in date order."""
    out = out or JobOutput.create(spark, "ingest_ledger")
    df = read_table(spark, data_dir, "ledger_lines", clients=clients, verify=True)
    write_table(df, out.path("ledger"), partition_by=["client_id"], sort_by=["txn_date"])
    return read_back(spark, out.path("ledger"), LEDGER)


def ingest_comments(
    spark: SparkSession, data_dir: str, clients: Sequence[str] | None = None, out: JobOutput | None = None
) -> DataFrame:
    """Load every comment version with its declared schema, partitioned by tenant."""
    out = out or JobOutput.create(spark, "ingest_comments")
    df = read_table(spark, data_dir, "entry_comments", clients=clients, verify=True)
    write_table(df, out.path("comments"), partition_by=["client_id"])
    return read_back(spark, out.path("comments"), COMMENTS)


# --- tenants --------------------------------------------------------------------


def list_tenants(spark: SparkSession, data_dir: str, active_only: bool = False) -> DataFrame:
    return tn.list_tenants(_t(spark, data_dir, "tenants"), active_only)


def search_tenants(spark: SparkSession, data_dir: str, term: str = "", exact: bool = False) -> DataFrame:
    return tn.search_tenants(_t(spark, data_dir, "tenants"), term, exact)


def tenant_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return tn.tenant_display_names(_t(spark, data_dir, "tenants"))


def register_clients(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    out = out or JobOutput.create(spark, "register_clients")
    tenants, outcomes = tn.register_clients(_t(spark, data_dir, "tenants"), _t(spark, data_dir, "admin_requests"))
    write_table(outcomes, out.path("outcomes"))
    write_table(tenants, out.path("tenants"))
    return read_back(spark, out.path("tenants"), TENANTS)


def insert_missing_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    return tn.insert_missing_tenants(_t(spark, data_dir, "tenants"), _t(spark, data_dir, "admin_requests"))


def delete_clients(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Delete tenants and their grants: grants are written first, then tenants."""
    out = out or JobOutput.create(spark, "delete_clients")
    tenants, grants, outcomes = tn.delete_clients(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "tenant_grants"), _t(spark, data_dir, "admin_requests")
    )
    write_table(grants, out.path("tenant_grants"))
    write_table(tenants, out.path("tenants"))
    write_table(outcomes, out.path("outcomes"))
    return read_back(spark, out.path("tenant_grants"), GRANTS)


# --- users and grants -------------------------------------------------------------


def create_users(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    out = out or JobOutput.create(spark, "create_users")
    users, outcomes = us.create_users(
        _t(spark, data_dir, "app_users"), _t(spark, data_dir, "access_roles"), _t(spark, data_dir, "admin_requests")
    )
    write_table(outcomes, out.path("outcomes"))
    write_table(users, out.path("app_users"))
    return read_back(spark, out.path("app_users"), USERS)


def update_users(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    out = out or JobOutput.create(spark, "update_users")
    users, outcomes = us.update_users(
        _t(spark, data_dir, "app_users"), _t(spark, data_dir, "access_roles"), _t(spark, data_dir, "admin_requests")
    )
    write_table(outcomes, out.path("outcomes"))
    write_table(users, out.path("app_users"))
    return read_back(spark, out.path("app_users"), USERS).select(
        "user_id", "email", "first_name", "last_name", "role_id", "is_active", "updated_at"
    )


def delete_users(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    out = out or JobOutput.create(spark, "delete_users")
    users, outcomes = us.delete_users(
        _t(spark, data_dir, "app_users"), _t(spark, data_dir, "tenant_grants"), _t(spark, data_dir, "admin_requests")
    )
    write_table(outcomes, out.path("outcomes"))
    write_table(users, out.path("app_users"))
    return read_back(spark, out.path("app_users"), USERS).select(
        "user_id", "email", "first_name", "last_name", "role_id", "is_active"
    )


def grant_access(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    out = out or JobOutput.create(spark, "grant_access")
    grants, outcomes = us.grant_access(
        _t(spark, data_dir, "tenant_grants"),
        _t(spark, data_dir, "app_users"),
        _t(spark, data_dir, "tenants"),
        _t(spark, data_dir, "admin_requests"),
    )
    write_table(outcomes, out.path("outcomes"))
    write_table(grants, out.path("tenant_grants"))
    return read_back(spark, out.path("tenant_grants"), GRANTS)


def revoke_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return us.revoke_access(
        _t(spark, data_dir, "tenant_grants"),
        _t(spark, data_dir, "app_users"),
        _t(spark, data_dir, "tenants"),
        _t(spark, data_dir, "admin_requests"),
    )


def record_logins(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Last login per user; writes ``app_users`` with the new values."""
    out = out or JobOutput.create(spark, "record_logins")
    users = _t(spark, data_dir, "app_users")
    result = us.record_logins(users, _t(spark, data_dir, "access_roles"), _t(spark, data_dir, "login_events"))
    write_table(result, out.path("logins"))
    result = spark.read.parquet(out.path("logins"))
    updated = users.drop("last_login").join(result.select("user_id", "last_login"), "user_id", "left")
    write_table(updated.select(*USERS.fieldNames()), out.path("app_users"))
    return result


# --- data quality -------------------------------------------------------------


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    names = [
        "tenants",
        "access_roles",
        "app_users",
        "tenant_grants",
        "entry_comments",
        "ledger_lines",
        "comment_replica",
    ]
    return qa.constraint_violations({n: _t(spark, data_dir, n) for n in names})


# --- streams --------------------------------------------------------------------


def stream_latest_comments(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Run the latest-comment stream once over the comment log and return its result."""
    out = out or JobOutput.create(spark, "stream_latest_comments")
    versions = stream_table(spark, data_dir, "entry_comments")
    query = lc.start_latest_comments(versions, out.path("updates"), out.path("checkpoint"))
    query.awaitTermination()
    return lc.current_latest(spark, out.path("updates"))


def stream_login_last_seen(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Run the last-login stream once over the login log and return per-user results."""
    out = out or JobOutput.create(spark, "stream_login_last_seen")
    events = stream_table(spark, data_dir, "login_events")
    query = lg_stream.start_login_tracker(events, out.path("updates"), out.path("checkpoint"))
    query.awaitTermination()
    return lg_stream.last_seen(
        spark, _t(spark, data_dir, "app_users"), _t(spark, data_dir, "access_roles"), out.path("updates")
    )


def _run_comment_sync(spark: SparkSession, data_dir: str, out: JobOutput) -> cs.SyncState:
    state = cs.SyncState(root=out.path("state"), replica=out.path("replica"))
    write_table(_t(spark, data_dir, "comment_replica"), state.replica, partition_by=["client_id"])
    cs.initialise(spark, state, _t(spark, data_dir, "entry_comments"))
    feed = stream_table(spark, data_dir, "comment_feed")
    cs.start_comment_sync(spark, feed, _t(spark, data_dir, "tenants"), state).awaitTermination()
    return state


def stream_comment_sync(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Run the comment sync stream once over the feed; return the final log."""
    return cs.current_log(spark, _run_comment_sync(spark, data_dir, out or JobOutput.create(spark, "stream_comment_sync")))


def stream_comment_sync_quarantine(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Run the comment sync stream once over the feed; return the changes it refused, with the reasons."""
    state = _run_comment_sync(spark, data_dir, out or JobOutput.create(spark, "stream_comment_sync_quarantine"))
    return spark.read.parquet(state.quarantine).select(*COMMENT_FEED.fieldNames(), "reject_reason")


def stream_monthly_reports(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Run the report stream once over all postings and comment changes; return the published reports."""
    state = mr.ReportState((out or JobOutput.create(spark, "stream_monthly_reports")).path("state"))
    mr.initialise(spark, state, _t(spark, data_dir, "entry_comments"))
    ledger, feed = (stream_table(spark, data_dir, name) for name in ("ledger_lines", "comment_feed"))
    mr.start_monthly_reports(spark, ledger, feed, _t(spark, data_dir, "tenants"), state).awaitTermination()
    return mr.published_reports(spark, state)


# --- sequential registry replays -----------------------------------------------------


def _replay_tenants(spark: SparkSession, data_dir: str, action: str, out: JobOutput | None) -> DataFrame:
    out = out or JobOutput.create(spark, action + "s")
    tenants, outcomes, _ = rg.replay_registry(
        _t(spark, data_dir, "tenants"), _t(spark, data_dir, "admin_requests"), actions=[action]
    )
    write_table(outcomes, out.path("outcomes"))
    write_table(tenants, out.path("tenants"))
    return read_back(spark, out.path("tenants"), TENANTS)


def update_clients(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Tenant updates by id, one by one; writes outcomes and the new registry."""
    return _replay_tenants(spark, data_dir, "update_client", out)


def rename_clients(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Case-insensitive renames, one by one; writes outcomes and the new registry."""
    return _replay_tenants(spark, data_dir, "rename_client", out)


def upsert_clients(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Insert-or-update by exact name, one by one; writes outcomes and the new registry."""
    return _replay_tenants(spark, data_dir, "upsert_client", out)


def apply_admin_requests(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """Replay the whole administrative log; writes the three tables, returns outcomes."""
    out = out or JobOutput.create(spark, "apply_admin_requests")
    result = al.replay_admin_log(
        _t(spark, data_dir, "tenants"),
        _t(spark, data_dir, "access_roles"),
        _t(spark, data_dir, "app_users"),
        _t(spark, data_dir, "tenant_grants"),
        _t(spark, data_dir, "admin_requests"),
    )
    write_table(result.tenants, out.path("tenants"))
    write_table(result.users, out.path("app_users"))
    write_table(result.grants, out.path("tenant_grants"))
    write_table(result.outcomes, out.path("outcomes"))
    return spark.read.parquet(out.path("outcomes"))


def admin_request_outcomes(spark: SparkSession, data_dir: str, out: JobOutput | None = None) -> DataFrame:
    """The outcome of every administrative request, each seeing the effects of earlier ones."""
    out = out or JobOutput.create(spark, "admin_request_outcomes")
    return apply_admin_requests(spark, data_dir, out).select("request_id", "action", "outcome")


def access_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who could see which tenant's figures, from when to when, by the administrative log."""
    roles = _t(spark, data_dir, "access_roles")
    replay = al.replay_admin_log(
        _t(spark, data_dir, "tenants"), roles, _t(spark, data_dir, "app_users"), _t(spark, data_dir, "tenant_grants"),
        _t(spark, data_dir, "admin_requests"),
    )
    return _access_history(replay.tenant_periods, roles, replay.role_periods, replay.grant_periods)


# --- further reports ------------------------------------------------------------------


def top_variances(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    """The month's report lines with the largest absolute variance, per tenant."""
    report, _ = _report(spark, data_dir, month)
    return rp.top_variances(report, k)


def ytd_category_totals(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Month and year-to-date sums per registered tenant and category."""
    return rp.ytd_category_totals(_t(spark, data_dir, "ledger_lines"), _t(spark, data_dir, "tenants"), month)


def comment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment versions, entries and authors per tenant and month."""
    return cm.comment_activity(_t(spark, data_dir, "entry_comments"))


def unbudgeted_lines(spark: SparkSession, data_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    """The month's report lines booked against a zero budget."""
    report, _ = _report(spark, data_dir, month)
    return rp.unbudgeted_lines(report)


def user_access_summary(spark: SparkSession, data_dir: str, policy: str = "admin_or_grant") -> DataFrame:
    """Per user, the number of tenants reachable under the policy."""
    return _user_access_summary(
        _t(spark, data_dir, "app_users"),
        _t(spark, data_dir, "access_roles"),
        _t(spark, data_dir, "tenant_grants"),
        _t(spark, data_dir, "tenants"),
        policy,
    )
