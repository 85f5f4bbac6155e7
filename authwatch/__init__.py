"""Failed-login analytics on Spark.

Turns raw authentication-failure logs into accepted failures, replays them
through a per-address block state machine (count, block, expire, allowlist,
repeat-offender penalty), and derives the audit log, firewall rule feed,
client state, geolocation dimension and reports from the result. Every job is
a function from DataFrames (or a folder of Parquet tables) to DataFrames, with
streaming variants built on Structured Streaming.
"""

from authwatch.config import POLICY_DEFAULTS, RULE_GROUP

__all__ = ["POLICY_DEFAULTS", "RULE_GROUP"]
