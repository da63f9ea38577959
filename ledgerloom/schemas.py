"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas, never inferred: inference would,
for example, turn a partition folder ``client_id=0`` into an integer.
Money is DECIMAL(18,2); timestamps are instants (session time zone only
affects rendering).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
SUM_MONEY = DecimalType(28, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LEDGER = _schema(
    ("client_id", StringType()),
    ("entry_id", StringType()),
    ("ordering_id", StringType()),
    ("txn_date", DateType()),
    ("parent_account", StringType()),
    ("sub_account", StringType()),
    ("child_account", StringType()),
    ("actual", MONEY),
    ("budget_amount", MONEY),
)

COMMENTS = _schema(
    ("comment_id", StringType()),
    ("client_id", StringType()),
    ("entry_id", StringType()),
    ("comment_text", StringType()),
    ("created_by", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

REPLICA = _schema(
    ("client_id", StringType()),
    ("entry_id", StringType()),
    ("comment_text", StringType()),
    ("created_by", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

COMMENT_FEED = _schema(
    ("change_id", StringType()),
    ("op", StringType()),
    ("client_name", StringType()),
    ("entry_id", StringType()),
    ("comment_text", StringType()),
    ("created_by", StringType()),
    ("ts", TimestampType()),
    ("arrived_at", TimestampType()),
)

TENANTS = _schema(
    ("client_id", StringType()),
    ("client_name", StringType()),
    ("dataset", StringType()),
    ("comments_table_name", StringType()),
    ("status", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

ROLES = _schema(
    ("role_id", StringType()),
    ("role_name", StringType()),
    ("description", StringType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

USERS = _schema(
    ("user_id", StringType()),
    ("email", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("role_id", StringType()),
    ("is_active", BooleanType()),
    ("last_login", TimestampType()),
    ("created_at", TimestampType()),
    ("updated_at", TimestampType()),
)

GRANTS = _schema(
    ("user_id", StringType()),
    ("client_id", StringType()),
    ("created_at", TimestampType()),
)

LOGINS = _schema(
    ("login_id", LongType()),
    ("email", StringType()),
    ("ts", TimestampType()),
    ("outcome", StringType()),
)

ADMIN_REQUESTS = _schema(
    ("request_id", StringType()),
    ("ts", TimestampType()),
    ("action", StringType()),
    ("client_id", StringType()),
    ("client_name", StringType()),
    ("new_name", StringType()),
    ("dataset", StringType()),
    ("email", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("role_name", StringType()),
)

# Table name in a data folder -> declared schema.
TABLES: dict[str, StructType] = {
    "ledger_lines": LEDGER,
    "entry_comments": COMMENTS,
    "comment_replica": REPLICA,
    "comment_feed": COMMENT_FEED,
    "tenants": TENANTS,
    "access_roles": ROLES,
    "app_users": USERS,
    "tenant_grants": GRANTS,
    "login_events": LOGINS,
    "admin_requests": ADMIN_REQUESTS,
}

# Columns of one report line, in output order.
REPORT_COLUMNS = [
    "client_id",
    "line_no",
    "entry_id",
    "ordering_id",
    "parent_account",
    "sub_account",
    "child_account",
    "actual",
    "budget_amount",
    "comment_text",
    "comment_by",
    "comment_date",
    "txn_date",
]

_SIMPLE_TYPES = {
    "string": StringType(),
    "timestamp": TimestampType(),
    "date": DateType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
}


def simple_schema(ddl: str) -> StructType:
    """``"a string, b bigint"`` -> StructType, without a running session."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.split()
        fields.append((name, _SIMPLE_TYPES[dtype]))
    return _schema(*fields)
