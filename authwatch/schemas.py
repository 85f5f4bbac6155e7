"""Declared schemas of every input table. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


LOGIN_EVENTS = _schema(
    ("seq", LongType()), ("ts", TimestampType()), ("event_code", IntegerType()), ("payload", StringType())
)
LOGIN_POLICY = _schema(("setting_id", IntegerType()), ("description", StringType()), ("value", IntegerType()))
MONITORED_EVENTS = _schema(("event_code", IntegerType()), ("enabled", BooleanType()))
MESSAGE_FILTERS = _schema(("filter_id", IntegerType()), ("filter_text", StringType()))
ALLOWLIST = _schema(("ip", StringType()), ("description", StringType()))
CIDR_REQUESTS = _schema(
    ("seq", LongType()),
    ("added_at", TimestampType()),
    ("ip", StringType()),
    ("prefix_len", IntegerType()),
    ("description", StringType()),
)
INTERFACES = _schema(("host", StringType()), ("ip", StringType()), ("netmask", StringType()), ("gateway", StringType()))
UNBLOCK_REQUESTS = _schema(
    ("seq", LongType()), ("ts", TimestampType()), ("ip", StringType()), ("user_name", StringType())
)
GEO_RESPONSES = _schema(("seq", LongType()), ("ts", TimestampType()), ("ip", StringType()), ("body", StringType()))
ACCOUNTS = _schema(("user_name", StringType()), ("disabled", BooleanType()), ("is_admin", BooleanType()))
CLIENT_STATUS = _schema(
    ("ip", StringType()),
    ("last_failure_at", TimestampType()),
    ("unblock_at", TimestampType()),
    ("reset_at", TimestampType()),
    ("failures", LongType()),
    ("blocked", BooleanType()),
    ("rule_name", StringType()),
)
AUDIT_LOG = _schema(
    ("ip", StringType()),
    ("log_seq", LongType()),
    ("ts", TimestampType()),
    ("action", StringType()),
    ("description", StringType()),
)

# Derived shapes.
FAILURES = _schema(
    ("seq", LongType()),
    ("ts", TimestampType()),
    ("event_code", IntegerType()),
    ("ip", StringType()),
    ("user_name", StringType()),
    ("message", StringType()),
)
GEO = _schema(
    ("ip", StringType()),
    ("host", StringType()),
    ("isp", StringType()),
    ("city", StringType()),
    ("country_code", StringType()),
    ("country_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("updated_at", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "login_events": LOGIN_EVENTS,
    "login_policy": LOGIN_POLICY,
    "monitored_events": MONITORED_EVENTS,
    "message_filters": MESSAGE_FILTERS,
    "allowlist": ALLOWLIST,
    "cidr_requests": CIDR_REQUESTS,
    "interfaces": INTERFACES,
    "unblock_requests": UNBLOCK_REQUESTS,
    "geo_responses": GEO_RESPONSES,
    "accounts": ACCOUNTS,
    "client_status": CLIENT_STATUS,
    "audit_history": AUDIT_LOG,
}
