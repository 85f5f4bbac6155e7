"""Shared fragments of the reference SQL (DuckDB dialect) that the tests run beside each job.

The reference SQL states what a job returns in plain set terms over the
same input tables, registered as views under their names. It is written
independently of the DataFrame code and used only to check it.
"""

# Unicode white space at either end of a text.
WS = r"[\t\n\x{0B}\f\r\p{Z}\x{1C}-\x{1F}\x{85}]"


def utrim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def ipv4_num(expr: str) -> str:
    """Number of a dotted IPv4 text (trimmed; octets 0-255) or NULL."""
    t = utrim(expr)
    pat = r"^(\d+)\.(\d+)\.(\d+)\.(\d+)$"
    octs = [f"TRY_CAST(regexp_extract({t}, '{pat}', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{o} BETWEEN 0 AND 255" for o in octs)
    return (
        f"(CASE WHEN regexp_matches({t}, '{pat}') AND {ok} "
        f"THEN {octs[0]} * 16777216 + {octs[1]} * 65536 + {octs[2]} * 256 + {octs[3]} END)"
    )


def ipv4_text(expr: str) -> str:
    e = f"({expr})"
    return (
        f"(CASE WHEN {e} IS NOT NULL THEN CAST(({e} // 16777216) % 256 AS VARCHAR) || '.' || "
        f"CAST(({e} // 65536) % 256 AS VARCHAR) || '.' || CAST(({e} // 256) % 256 AS VARCHAR) || '.' || "
        f"CAST({e} % 256 AS VARCHAR) END)"
    )


PACKET_MESSAGE = (
    "CASE event_code "
    "WHEN 17828 THEN 'Pre-login handshake was malformed; the session was dropped.' "
    "WHEN 17832 THEN 'Login packet was malformed; the session was dropped.' "
    "WHEN 17836 THEN 'Packet length did not match the bytes received; the session was dropped.' END"
)

TAGGED = r"(?s)\[CLIENT: .*\]"
TAG_VALUE = r"(?s)\[CLIENT: (.*)\]"

def legacy_ip(f: str) -> str:
    """Address of the first field holding the tag followed later by ']'."""
    first = f"list_filter({f}, lambda x: regexp_matches(x, '{TAGGED}'))[1]"
    return f"lower({utrim(f"regexp_extract({first}, '{TAG_VALUE}', 1)")})"


def last_tag_index(f: str) -> str:
    """1-based index of the last field containing the tag, 0 if none."""
    return f"coalesce(list_max(list_filter(range(1, len({f}) + 1), lambda i: contains({f}[i], '[CLIENT: '))), 0)"


def hardened_ip(f: str, k: str) -> str:
    return f"CASE WHEN {k} > 0 THEN lower({utrim(f"regexp_extract({f}[{k}], '{TAG_VALUE}', 1)")}) END"


RAW = """raw AS (
  SELECT *, string_split(payload, ',') AS f FROM login_events
  WHERE seq IS NOT NULL AND ts IS NOT NULL AND event_code IS NOT NULL
)"""

# Legacy parse of every raw row with a supported code and a payload.
LEGACY_PARSE = f"""
{RAW},
parsed_all AS (
  SELECT seq, ts, event_code, payload, f,
         {legacy_ip("f")} AS ip,
         CASE WHEN event_code = 18456 THEN nullif({utrim("f[1]")}, '') END AS user_name,
         CASE WHEN event_code = 18456 THEN coalesce({utrim("f[2]")}, '') ELSE {PACKET_MESSAGE} END AS message
  FROM raw
),
parsed AS (
  SELECT * FROM parsed_all WHERE event_code IN (18456, 17828, 17832, 17836) AND payload IS NOT NULL
),
normalized AS (
  SELECT seq, ts, event_code, ip, user_name, message FROM parsed WHERE ip IS NOT NULL AND ip <> ''
)"""

# Hardened parse: the last field containing the tag gives the address.
HARDENED_PARSE = f"""
{RAW},
hparsed AS (
  SELECT seq, ts, event_code, payload, f, k,
         {hardened_ip("f", "k")} AS ip,
         CASE WHEN event_code = 18456 THEN nullif({utrim("f[1]")}, '') END AS user_name,
         CASE WHEN event_code = 18456 THEN
              CASE WHEN k > 2 THEN {utrim("array_to_string(f[2:k-1], ',')")} ELSE '' END
              ELSE {PACKET_MESSAGE} END AS message
  FROM (SELECT *, {last_tag_index("f")} AS k FROM raw
        WHERE event_code IN (18456, 17828, 17832, 17836) AND payload IS NOT NULL)
),
hnormalized AS (
  SELECT seq, ts, event_code, ip, user_name, message FROM hparsed WHERE ip IS NOT NULL AND ip <> ''
)"""

FILTERS = """
monitored AS (SELECT DISTINCT event_code FROM monitored_events WHERE enabled),
texts AS (SELECT DISTINCT lower(filter_text) AS t FROM message_filters WHERE filter_text IS NOT NULL AND filter_text <> '')"""


def accepted(source: str) -> str:
    """Rows of ``source`` that pass the local, monitored and exclusion guards."""
    return f"""
SELECT s.* FROM {source} s
WHERE s.ip <> '<local machine>'
  AND s.event_code IN (SELECT event_code FROM monitored)
  AND NOT EXISTS (SELECT 1 FROM texts WHERE contains(lower(s.message), texts.t))"""


ACCEPTED = f"""
WITH {LEGACY_PARSE.strip()},
{FILTERS.strip()},
accepted AS ({accepted("normalized")})"""

POLICY = """
settings AS (
  SELECT
    CASE WHEN max(value) FILTER (WHERE setting_id = 1) IS NOT NULL THEN greatest(max(value) FILTER (WHERE setting_id = 1), 1) END AS reset_minutes,
    max(value) FILTER (WHERE setting_id = 2) AS threshold,
    CASE WHEN max(value) FILTER (WHERE setting_id = 3) > 0 THEN max(value) FILTER (WHERE setting_id = 3) END AS block_hours,
    CASE WHEN max(value) FILTER (WHERE setting_id = 4) IS NOT NULL THEN greatest(max(value) FILTER (WHERE setting_id = 4), 0) END AS penalty_hours,
    CASE WHEN max(value) FILTER (WHERE setting_id = 5) > 0 THEN max(value) FILTER (WHERE setting_id = 5) END AS retention_days
  FROM login_policy
)"""

RANGES = f"""
ranges AS (
  SELECT seq, added_at, description, p AS prefix_len,
         (n // CAST(pow(2, 32 - p) AS BIGINT)) * CAST(pow(2, 32 - p) AS BIGINT) AS lo,
         (n // CAST(pow(2, 32 - p) AS BIGINT)) * CAST(pow(2, 32 - p) AS BIGINT) + CAST(pow(2, 32 - p) AS BIGINT) - 1 AS hi
  FROM (SELECT *, {ipv4_num("ip")} AS n, coalesce(prefix_len, 32) AS p FROM cidr_requests)
  WHERE n IS NOT NULL AND p BETWEEN 1 AND 32
)"""


def coverage(addresses: str) -> str:
    """Coverage of the distinct ``ip`` values of ``addresses`` (always, covered_from)."""
    return f"""
cov_entries AS (
  SELECT a.ip, TRUE AS exact, CAST(NULL AS TIMESTAMPTZ) AS added_at, 0 AS n_range
  FROM (SELECT DISTINCT ip FROM {addresses}) a
  WHERE a.ip IN (SELECT lower({utrim("ip")}) FROM allowlist)
  UNION ALL
  SELECT a.ip, FALSE, r.added_at, 1
  FROM (SELECT DISTINCT ip, {ipv4_num("ip")} AS n FROM {addresses}) a JOIN ranges r ON a.n BETWEEN r.lo AND r.hi
),
coverage AS (
  SELECT ip, bool_or(exact) AS exact_entry, CAST(sum(n_range) AS BIGINT) AS ranges,
         bool_or(added_at IS NULL) AS always,
         CASE WHEN bool_or(added_at IS NULL) THEN NULL ELSE min(added_at) END AS covered_from
  FROM cov_entries GROUP BY ip
)"""
