"""Constants and session helpers shared by every job."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import SparkSession

# Firewall rule group; a rule is named "<group> - <ip>".
RULE_GROUP = "failed-login block"

# Event codes: 18456 failed login; 17828, 17832 and 17836 malformed packets.
LOGIN_FAILED = 18456
PACKET_CODES = (17828, 17832, 17836)
PARSED_CODES = (LOGIN_FAILED, *PACKET_CODES)

# Fixed failure messages for the packet codes, which carry no reason text.
PACKET_MESSAGES = {
    17828: "Pre-login handshake was malformed; the session was dropped.",
    17832: "Login packet was malformed; the session was dropped.",
    17836: "Packet length did not match the bytes received; the session was dropped.",
}

# Audit actions.
LOGIN_FAILURE = "Login Failure"
BLOCKED = "Blocked"
IGNORED = "Ignored"
UNBLOCK = "Unblock"
RESET_COUNTER = "Reset Counter"
ACTIONS = (LOGIN_FAILURE, BLOCKED, IGNORED, UNBLOCK, RESET_COUNTER)

# Policy setting ids and their defaults: counter reset minutes, failure
# threshold, block hours, penalty hours per earlier block, retention days.
RESET_MINUTES, THRESHOLD, BLOCK_HOURS, PENALTY_HOURS, RETENTION_DAYS = 1, 2, 3, 4, 5
POLICY_DEFAULTS = {
    RESET_MINUTES: 15,
    THRESHOLD: 3,
    BLOCK_HOURS: 24,
    PENALTY_HOURS: 24,
    RETENTION_DAYS: 90,
}

LOCAL_MACHINE = "<local machine>"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming state write below it. It is read
    from the session and never invented here, so a job cannot fall back to a
    machine-local folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/authwatch/{name}-{uuid.uuid4().hex}"


def ship_code() -> None:
    """Pickle this package's worker functions by value.

    Python workers then run the fold and the streaming state functions
    without the package being installed on executors.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["authwatch"])
