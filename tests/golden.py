"""Hand-made golden tables: three tenants, c1 with edge cases, c2 reusing an
entry id without comments, c3 without rows.  Rows are invented for the tests."""

import datetime as dt
from decimal import Decimal

from ledgerloom.schemas import COMMENTS, LEDGER, TENANTS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def m(x):
    return None if x is None else Decimal(x)


LEDGER_ROWS = [
    ("c1", "e01", "1", d("2024-03-05"), "Income", "Services", None, m("1000.00"), m("800.00")),
    ("c1", "e02", "1", d("2024-03-20"), "Income", "Services", "", m("500.00"), None),
    ("c1", "e03", "2", d("2024-03-09"), "Cost of Sales", None, None, m("300.00"), m("200.00")),
    ("c1", "e04", "10", d("2024-03-15"), "Expenses", "Rent", None, m("400.00"), m("400.00")),
    ("c1", "e05", "9", d("2024-03-01"), "Expenses", "Rent", None, m("50.00"), None),
    ("c1", "e06", "3", d("2024-03-31"), "Expenses", "Travel", "Air", m("120.00"), m("0.00")),
    ("c1", "e07", "1.5", d("2024-03-12"), "Income", "Refunds", None, m("-50.00"), m("-100.00")),
    ("c1", "e08", "1", d("2024-04-01"), "Income", "Services", None, m("700.00"), m("700.00")),
    ("c1", "e09", "1", None, "Income", "Services", None, None, m("25.00")),
    ("c2", "e01", "1", d("2024-03-05"), "Income", "Services", None, m("9.00"), m("10.00")),
]

COMMENT_ROWS = [
    ("k1", "c1", "e01", "first draft", "u1", ts("2024-03-21"), ts("2024-03-21")),
    ("k2", "c1", "e01", "updated last", "User", ts("2024-03-22"), ts("2024-03-30")),
    ("k3", "c1", "e02", "created last", "u2", ts("2024-03-25"), ts("2024-03-25")),
    ("k4", "c1", "e04", "tie a", "u1", ts("2024-03-26"), ts("2024-03-26")),
    ("k5", "c1", "e04", "tie b", "u2", ts("2024-03-26"), ts("2024-03-26")),
    ("k6", "c1", "e99", "orphan", "u1", ts("2024-03-27"), ts("2024-03-27")),
]

TENANT_ROWS = [
    ("c1", "Acme Corp", "acme", "acme_corp_comments", "active", ts("2023-01-01"), None),
    ("c2", "beta_llc", "beta", "beta_llc_comments", "active", ts("2023-01-01"), None),
    ("c3", "Gamma", "gamma", "gamma_comments", None, ts("2023-01-01"), None),
]


def tables(spark):
    return (
        spark.createDataFrame(LEDGER_ROWS, LEDGER),
        spark.createDataFrame(COMMENT_ROWS, COMMENTS),
        spark.createDataFrame(TENANT_ROWS, TENANTS),
    )
