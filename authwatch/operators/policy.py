"""Policy settings and the per-failure policy hooks.

The settings table has one row per setting. It is folded to a single row with
conditional aggregation; a one-row DataFrame is the one broadcast whose size
is bounded by construction, so every job joins it with ``crossJoin``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authwatch.config import (
    BLOCK_HOURS,
    PACKET_CODES,
    PENALTY_HOURS,
    POLICY_DEFAULTS,
    RESET_MINUTES,
    RETENTION_DAYS,
    THRESHOLD,
)
from authwatch.functions.text import utrim
from authwatch.functions.time import lit_ts


def _setting(setting_id: int) -> Column:
    return F.max(F.when(F.col("setting_id") == setting_id, F.col("value")))


def effective_policy(policy: DataFrame) -> DataFrame:
    """One row with the five effective settings and their edge rules.

    ``reset_minutes`` is at least 1; ``block_hours`` is NULL (permanent) when
    0 or less; ``penalty_hours`` is at least 0; ``retention_days`` is NULL
    (keep everything) when 0 or less. A missing setting gives NULL.
    """
    raw = policy.agg(*[_setting(i).alias(f"v{i}") for i in range(1, 6)])
    v1, v2, v3, v4, v5 = (F.col(f"v{i}") for i in range(1, 6))
    return raw.select(
        F.when(v1.isNotNull(), F.greatest(v1, F.lit(1))).alias("reset_minutes"),
        v2.alias("threshold"),
        F.when(v3 > 0, v3).alias("block_hours"),
        F.when(v4.isNotNull(), F.greatest(v4, F.lit(0))).alias("penalty_hours"),
        F.when(v5 > 0, v5).alias("retention_days"),
    )


def attach_policy(df: DataFrame, policy: DataFrame) -> DataFrame:
    """Add the five effective settings to every row (one-row broadcast)."""
    return df.crossJoin(F.broadcast(effective_policy(policy)))


@dataclass(frozen=True)
class Policy:
    """Settings as plain values, for the replay fold and for what-if scenarios.

    ``block_hours`` and ``retention_days`` are ``None`` when off.
    """

    reset_minutes: int = POLICY_DEFAULTS[RESET_MINUTES]
    threshold: int = POLICY_DEFAULTS[THRESHOLD]
    block_hours: int | None = POLICY_DEFAULTS[BLOCK_HOURS]
    penalty_hours: int = POLICY_DEFAULTS[PENALTY_HOURS]
    retention_days: int | None = POLICY_DEFAULTS[RETENTION_DAYS]

    @staticmethod
    def from_settings(settings: dict[int, int]) -> Policy:
        """Apply the edge rules to raw setting values; a missing one takes its default."""
        get = {**POLICY_DEFAULTS, **{k: v for k, v in settings.items() if v is not None}}
        return Policy(
            reset_minutes=max(1, get[RESET_MINUTES]),
            threshold=get[THRESHOLD],
            block_hours=get[BLOCK_HOURS] if get[BLOCK_HOURS] > 0 else None,
            penalty_hours=max(0, get[PENALTY_HOURS]),
            retention_days=get[RETENTION_DAYS] if get[RETENTION_DAYS] > 0 else None,
        )

    def with_raw(self, **raw: int) -> Policy:
        """Override settings with raw values, applying the same edge rules."""
        fixed = {}
        for name, value in raw.items():
            if name == "block_hours":
                fixed[name] = value if value > 0 else None
            elif name == "retention_days":
                fixed[name] = value if value > 0 else None
            elif name == "reset_minutes":
                fixed[name] = max(1, value)
            elif name == "penalty_hours":
                fixed[name] = max(0, value)
            else:
                fixed[name] = value
        return replace(self, **fixed)


def load_policy(policy: DataFrame) -> Policy:
    """Read the settings table (five rows) into a ``Policy``."""
    rows = policy.select("setting_id", "value").filter(F.col("setting_id").between(1, 5)).collect()
    return Policy.from_settings({r["setting_id"]: r["value"] for r in rows})


def risky_accounts(accounts: DataFrame) -> DataFrame:
    """Lower-cased user names of disabled or administrator accounts."""
    flagged = F.coalesce(F.col("disabled"), F.lit(False)) | F.coalesce(F.col("is_admin"), F.lit(False))
    return accounts.filter(flagged).select(F.lower(F.col("user_name")).alias("user_key")).distinct()


def with_risk(failures: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Flag failures that warrant threshold 1.

    Packet errors are risky; so are failures whose user name equals, ignoring
    case, a disabled or administrator account. Accounts are one row per user
    and are joined on the lower-cased name (a shuffle join that Spark turns
    into a broadcast when the account table is small).
    """
    packet = F.col("event_code").isin(*PACKET_CODES)
    if accounts is None:
        return failures.withColumn("risky", packet)
    risky = risky_accounts(accounts).withColumn("_risky_account", F.lit(True))
    joined = failures.withColumn("user_key", F.lower(F.col("user_name"))).join(risky, "user_key", "left")
    return joined.withColumn("risky", packet | F.coalesce(F.col("_risky_account"), F.lit(False))).drop(
        "user_key", "_risky_account"
    )


def with_threshold(failures: DataFrame, policy: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Threshold per failure: 1 when risky, else the policy threshold."""
    flagged = with_risk(failures, accounts).crossJoin(F.broadcast(effective_policy(policy).select("threshold")))
    return flagged.withColumn(
        "threshold", F.when(F.col("risky"), F.lit(1)).otherwise(F.col("threshold")).cast("int")
    ).drop("risky")


def with_reset_time(failures: DataFrame, policy: DataFrame) -> DataFrame:
    """``reset_at = ts + max(1, reset minutes)`` minutes."""
    settings = F.broadcast(effective_policy(policy).select("reset_minutes"))
    return failures.crossJoin(settings).withColumn(
        "reset_at", F.timestamp_add("MINUTE", F.col("reset_minutes"), F.col("ts"))
    ).drop("reset_minutes")


def prior_blocks(audit: DataFrame, at: Column, retention_days: Column) -> Column:
    """Condition selecting 'Blocked' rows that count toward the penalty at ``at``."""
    within = F.col("ts").isNull() | retention_days.isNull() | (
        F.col("ts") >= F.timestamp_add("DAY", -retention_days, at)
    )
    return (F.col("action") == "Blocked") & within


def unblock_time(last_failure: Column, blocks: Column, block_hours: Column, penalty_hours: Column) -> Column:
    """Block deadline: ``last failure + block_hours + blocks * penalty_hours`` hours.

    NULL (permanent) when ``block_hours`` is NULL or the last failure is unknown.
    """
    hours = block_hours + blocks * penalty_hours
    return F.when(block_hours.isNotNull() & last_failure.isNotNull(), F.timestamp_add("HOUR", hours, last_failure))


def with_unblock_time(clients: DataFrame, audit: DataFrame, policy: DataFrame, at: str) -> DataFrame:
    """Add ``prior_blocks`` and ``unblock_at`` to ``clients`` (ip, last_failure_at).

    ``prior_blocks`` counts the address's 'Blocked' audit rows (exact text)
    with a NULL time or a time within the retention days before ``at``.
    """
    settings = F.broadcast(effective_policy(policy))
    at_col = lit_ts(at)
    counted = (
        audit.crossJoin(settings)
        .filter(prior_blocks(audit, at_col, F.col("retention_days")))
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("prior_blocks"))
    )
    out = clients.join(counted, "ip", "left").crossJoin(settings)
    out = out.withColumn("prior_blocks", F.coalesce(F.col("prior_blocks"), F.lit(0)).cast("long"))
    return out.withColumn(
        "unblock_at",
        unblock_time(F.col("last_failure_at"), F.col("prior_blocks"), F.col("block_hours"), F.col("penalty_hours")),
    ).drop("reset_minutes", "threshold", "block_hours", "penalty_hours", "retention_days")


def trimmed_nonempty(col: Column) -> Column:
    return col.isNotNull() & (utrim(col) != "")
