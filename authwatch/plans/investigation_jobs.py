"""Investigation jobs over the typed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authwatch.operators import investigation
from authwatch.plans.detection_jobs import THRESHOLD_ALERTS_SQL
from authwatch.session import table


def compromised_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likely break-ins: successful logins right after a brute-force burst from the same IP."""
    return investigation.compromised_logins(table(spark, tables_dir, "auth_events"))


def credential_stuffing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs that fail on many different accounts within five minutes."""
    return investigation.credential_stuffing_alerts(table(spark, tables_dir, "auth_events"))


def attack_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attacker's alerts merged into incidents: extent, peak, accounts tried and logins."""
    return investigation.attack_incidents(table(spark, tables_dir, "auth_events"))


# DuckDB statements of these jobs, used as tests.
_TIMED_SQL = r"""
timed AS (
  SELECT *, CASE WHEN regexp_full_match(producer_ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)')
    THEN try_cast(replace(producer_ts, 'Z', '+00:00') AS TIMESTAMPTZ) END AS ts
  FROM auth_events WHERE source_ip <> ''),
f AS (SELECT source_ip, "user", ts, epoch_us(ts) AS us, (epoch_us(ts) // 30000000) * 30 AS bucket
  FROM timed WHERE status = 'failed' AND ts IS NOT NULL)
"""

COMPROMISED_LOGINS_SQL = "WITH " + _TIMED_SQL + """,
l AS (SELECT *, row_number() OVER () AS id FROM timed WHERE status = 'accepted' AND ts IS NOT NULL)
SELECT any_value(l.source_ip) AS source_ip, any_value(l.ts) AS login_ts, any_value(l."user") AS "user",
  any_value(l.port) AS port, any_value(l.host) AS host, count(*) AS failures
FROM l JOIN f ON l.source_ip = f.source_ip AND f.us BETWEEN epoch_us(l.ts) - 300000000 AND epoch_us(l.ts)
GROUP BY l.id HAVING count(*) >= 50
"""

CREDENTIAL_STUFFING_ALERTS_SQL = "WITH " + _TIMED_SQL + """,
e AS (SELECT DISTINCT source_ip, bucket FROM f)
SELECT e.source_ip, e.bucket - 270 AS window_start, count(DISTINCT f."user") AS users, count(*) AS failures
FROM e JOIN f ON e.source_ip = f.source_ip AND f.bucket BETWEEN e.bucket - 270 AND e.bucket
GROUP BY e.source_ip, e.bucket HAVING count(DISTINCT f."user") >= 20
"""

ATTACK_INCIDENTS_SQL = "WITH " + _TIMED_SQL + ", a AS (" + THRESHOLD_ALERTS_SQL + """),
s AS (SELECT *, CASE WHEN window_start <= lag(window_start) OVER w + 300 THEN 0 ELSE 1 END AS opens FROM a
  WINDOW w AS (PARTITION BY source_ip ORDER BY window_start)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY source_ip ORDER BY window_start) AS n FROM s),
i AS (SELECT source_ip, n, min(window_start) AS started, max(window_start) + 300 AS ended, count(*) AS alerts,
  max(window_count) AS peak_window_count FROM n GROUP BY source_ip, n)
SELECT i.source_ip, started, ended, alerts, peak_window_count, count(*) FILTER (WHERE status = 'failed') AS failures,
  count(DISTINCT CASE WHEN status = 'failed' THEN "user" END) AS users_tried, count(*) FILTER (WHERE status = 'accepted') AS logins
FROM i JOIN timed t ON i.source_ip = t.source_ip AND epoch_us(ts) >= started * 1000000 AND epoch_us(ts) < ended * 1000000
GROUP BY ALL
"""


def distributed_attack_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts tried from many source IPs at once, each too quiet to alert by itself."""
    return investigation.distributed_attack_alerts(table(spark, tables_dir, "auth_events"))


DISTRIBUTED_ATTACK_ALERTS_SQL = "WITH " + _TIMED_SQL + ", a AS (" + THRESHOLD_ALERTS_SQL + """),
q AS (SELECT * FROM f WHERE "user" IS NOT NULL AND source_ip NOT IN (SELECT source_ip FROM a)),
e AS (SELECT DISTINCT "user", bucket FROM q)
SELECT e."user", e.bucket - 270 AS window_start, count(DISTINCT q.source_ip) AS source_ips, count(*) AS failures
FROM e JOIN q ON e."user" = q."user" AND q.bucket BETWEEN e.bucket - 270 AND e.bucket
GROUP BY e."user", e.bucket HAVING count(DISTINCT q.source_ip) >= 20
"""
