"""Raw failed-login payloads to structured failures.

A payload is the comma-joined insertion strings of one log record: for a
failed login ``user, reason, [CLIENT: address]``; for the packet errors just
``[CLIENT: address]``. Two parsing modes exist:

* ``legacy`` reads the user and message from fields 1 and 2 and the address
  from the first field holding a client tag. A message with commas is cut at
  its first comma, and a user name that itself holds a client tag decides the
  address.
* ``hardened`` trusts only the last tagged field for the address and keeps the
  whole message between the user and that field.

Everything is built from ``split``/``filter``/``regexp_extract`` so the parse
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.config import LOGIN_FAILED, PACKET_MESSAGES, PARSED_CODES
from authwatch.functions.text import norm_ip, utrim

TAG = "[CLIENT: "
# Text between a tag and the last ']' of the same comma field: the match
# cannot cross a comma, so the leftmost match lies in the first field that
# holds a tag followed later by ']', and the greedy group runs to that
# field's last ']'.
_FIELD_TAG = r"\[CLIENT: ([^,]*)\]"
_TAGGED = r"(?s)\[CLIENT: (.*)\]"


def _fields(payload: Column) -> Column:
    return F.split(payload, ",", -1)


def _tag_address(field: Column) -> Column:
    """Address inside a tagged field, trimmed and lower-cased ('' if none)."""
    return norm_ip(F.regexp_extract(field, _TAGGED, 1))


def _packet_message(code: Column) -> Column:
    out = F.lit(None).cast("string")
    for c, text in PACKET_MESSAGES.items():
        out = F.when(code == c, F.lit(text)).otherwise(out)
    return out


def legacy_address(payload: Column) -> Column:
    """Address of the first field holding ``[CLIENT: `` followed later by ``]``.

    NULL when no field has one; '' when the tag is empty.
    """
    return F.when(payload.rlike(_FIELD_TAG), norm_ip(F.regexp_extract(payload, _FIELD_TAG, 1)))


def _last_tag_index(payload: Column) -> Column:
    """1-based index of the last comma field containing the tag, 0 if none.

    The last occurrence is found on the reversed text; its field index is one
    more than the number of commas before it. String functions only, so the
    expression stays inside generated code.
    """
    from_end = F.locate(TAG[::-1], F.reverse(payload))
    start = F.length(payload) - from_end - len(TAG) + 2
    before = F.substring(payload, F.lit(1), start - 1)
    commas = F.length(before) - F.length(F.regexp_replace(before, ",", ""))
    return F.when(from_end > 0, commas + 1).otherwise(F.lit(0))


def hardened_address(payload: Column) -> Column:
    """Address of the last field containing ``[CLIENT: ``."""
    idx = _last_tag_index(payload)
    field = F.get(_fields(payload), (idx - 1).cast("int"))
    return F.when(idx > 0, _tag_address(field))


def parse_events(raw: DataFrame, mode: str = "legacy") -> DataFrame:
    """Parse raw events into ``failures`` without any filter beyond parsing.

    Keeps the four parsed event codes and non-NULL payloads. For 18456 the
    user name and message are comma fields (trimmed of Unicode white space,
    an empty user name becomes NULL); packet codes get a NULL user name and a
    fixed message. Rows without an address are dropped. ``<local machine>``
    is kept as an address. Repeated input rows stay repeated.
    """
    return (
        _parsed_columns(raw, mode)
        .filter(F.col("_code_ok") & F.col("payload").isNotNull() & F.col("_ip_ok"))
        .select("seq", "ts", "event_code", "ip", "user_name", "message")
    )


def _parsed_columns(raw: DataFrame, mode: str) -> DataFrame:
    if mode not in ("legacy", "hardened"):
        raise ValueError(f"unknown parsing mode {mode!r}")
    fields = _fields(F.col("payload"))
    code = F.col("event_code")
    login = code == LOGIN_FAILED
    if mode == "legacy":
        ip = legacy_address(F.col("payload"))
        user = utrim(F.get(fields, 0))
        message = F.coalesce(utrim(F.get(fields, 1)), F.lit(""))
    else:
        idx = _last_tag_index(F.col("payload"))
        ip = hardened_address(F.col("payload"))
        user = utrim(F.get(fields, 0))
        between = F.when(idx > 2, F.array_join(F.slice(fields, 2, idx - 2), ",")).otherwise(F.lit(""))
        message = utrim(between)
    user = F.when(login, F.nullif(user, F.lit(""))).cast("string")
    message = F.when(login, message).otherwise(_packet_message(code))
    return raw.withColumns(
        {
            "ip": ip,
            "user_name": user,
            "message": message,
            "_code_ok": code.isin(*PARSED_CODES),
        }
    ).withColumn("_ip_ok", F.col("ip").isNotNull() & (F.col("ip") != ""))


def quarantine_reasons(
    raw: DataFrame, monitored: DataFrame, filters: DataFrame, mode: str = "legacy"
) -> DataFrame:
    """Every raw row with its parsed columns and the first check it fails.

    ``reason`` is NULL for accepted rows, otherwise the first of
    ``null_payload``, ``unsupported_code``, ``no_address``, ``local``,
    ``not_monitored`` and ``excluded``. Both the accepted failures and the
    quarantine are projections of this one DataFrame, so a raw row lands in
    exactly one of them.
    """
    from authwatch.operators.filters import is_excluded, is_local, monitored_codes

    parsed = _parsed_columns(raw, mode)
    codes = F.broadcast(monitored_codes(monitored).withColumn("_monitored", F.lit(True)))
    parsed = parsed.join(codes, "event_code", "left")
    parsed = is_excluded(parsed, filters)
    reason = (
        F.when(F.col("payload").isNull(), "null_payload")
        .when(~F.col("_code_ok"), "unsupported_code")
        .when(~F.col("_ip_ok"), "no_address")
        .when(is_local(F.col("ip")), "local")
        .when(F.col("_monitored").isNull(), "not_monitored")
        .when(F.col("_excluded"), "excluded")
    )
    return parsed.withColumn("reason", reason).drop("_code_ok", "_ip_ok", "_monitored", "_excluded")
