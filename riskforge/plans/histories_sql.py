"""Reference SQL of the history jobs, over the raw tables."""

from __future__ import annotations

from riskforge.plans.ingest_sql import CLEAN_TRANSACTION_LOG_SQL

_TIMED = f"""
clean AS ({CLEAN_TRANSACTION_LOG_SQL}),
timed AS (SELECT * FROM clean WHERE CustomerId IS NOT NULL AND event_time IS NOT NULL)
"""

TRANSACTION_VELOCITY_SQL = f"""
WITH {_TIMED}
SELECT TransactionId, CustomerId, event_time,
  count(*) OVER hour AS count_1h, coalesce(sum(Amount) OVER hour, 0) AS amount_1h,
  count(*) OVER day AS count_1d, coalesce(sum(Amount) OVER day, 0) AS amount_1d,
  count(*) OVER week AS count_7d, coalesce(sum(Amount) OVER week, 0) AS amount_7d
FROM timed
WINDOW
  hour AS (PARTITION BY CustomerId ORDER BY event_time RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  day AS (PARTITION BY CustomerId ORDER BY event_time RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  week AS (PARTITION BY CustomerId ORDER BY event_time RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

CUSTOMER_SESSIONS_SQL = f"""
WITH {_TIMED},
gaps AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY CustomerId ORDER BY event_time) > INTERVAL 168 HOURS AS parted FROM timed
),
numbered AS (
  SELECT *, 1 + count(*) FILTER (WHERE parted) OVER (PARTITION BY CustomerId ORDER BY event_time) AS session FROM gaps
)
SELECT CustomerId, session, min(event_time) AS started_at, max(event_time) AS ended_at,
  count(*) AS transactions, coalesce(sum(Amount), 0)::DOUBLE AS monetary
FROM numbered GROUP BY CustomerId, session
"""
