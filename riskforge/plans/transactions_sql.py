"""Reference SQL (DuckDB dialect) for the transaction-log jobs.

Each constant states in plain SQL what the job of the same name returns,
over views named like the tables. The test suite runs them on DuckDB and
compares with the Spark result.
"""

from __future__ import annotations

from riskforge.functions.timestamps import EVENT_TIME_PATTERN


def event_time_sql(c: str) -> str:
    """DuckDB expression for the parsed UTC event time of text column ``c``."""
    return f"""(CASE WHEN regexp_matches({c}, '{EVENT_TIME_PATTERN}') THEN
        try_strptime(substr({c}, 1, 10) || ' ' || substr({c}, 12, 8), '%Y-%m-%d %H:%M:%S')
        - to_minutes(CASE WHEN length({c}) = 25
              THEN (CASE WHEN substr({c}, 20, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr({c}, 21, 2) AS INTEGER) * 60 + CAST(substr({c}, 24, 2) AS INTEGER))
              ELSE 0 END)
      END)"""


# The log with event_time parsed and NaN amounts as NULL.
PARSED_LOG = f"""parsed AS (
  SELECT *, {event_time_sql('TransactionStartTime')} AS event_time,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS amt
  FROM txn_log)"""

PARSE_TIMESTAMPS_SQL = f"""WITH {PARSED_LOG}
SELECT TransactionId, ingest_ts, TransactionStartTime, event_time FROM parsed"""

TIME_FEATURES_SQL = f"""WITH {PARSED_LOG}
SELECT TransactionId, ingest_ts, event_time,
       CAST(hour(event_time) AS INTEGER) AS hour, CAST(day(event_time) AS INTEGER) AS day,
       CAST(month(event_time) AS INTEGER) AS month, CAST(year(event_time) AS INTEGER) AS year,
       CAST(isodow(event_time) - 1 AS INTEGER) AS dayofweek
FROM parsed"""

SNAPSHOT_TIME_SQL = f"""WITH {PARSED_LOG}
SELECT max(event_time) AS snapshot, CAST(count(event_time) AS BIGINT) AS rows_with_time FROM parsed"""

_RFM_SELECT = """CAST(coalesce(floor((s.snap - epoch_us(max(event_time))) / 86400000000.0), 0) AS BIGINT) AS recency,
       CAST(count(*) AS BIGINT) AS frequency,
       coalesce(sum(amt), 0.0) AS monetary,
       coalesce(avg(amt), 0.0) AS avg_transaction,
       coalesce(stddev_samp(amt), 0.0) AS std_transaction,
       CASE WHEN coalesce(sum(amt), 0.0) > -1 THEN ln(1 + coalesce(sum(amt), 0.0)) END AS monetary_log,
       ln(1 + count(*)) AS frequency_log"""

_FRAUD_SELECT = """CAST(coalesce(sum(FraudResult), 0) AS BIGINT) AS fraud_count,
       avg(FraudResult) AS fraud_rate,
       CAST(count(FraudResult) AS BIGINT) AS total_transactions"""

_SNAPSHOT = "snap AS (SELECT epoch_us(max(event_time)) AS snap FROM parsed)"

RFM_FEATURES_SQL = f"""WITH {PARSED_LOG}, {_SNAPSHOT}
SELECT CustomerId, {_RFM_SELECT}
FROM parsed, snap AS s WHERE CustomerId IS NOT NULL GROUP BY CustomerId, s.snap"""

FRAUD_FEATURES_SQL = f"""WITH {PARSED_LOG}
SELECT CustomerId, {_FRAUD_SELECT}
FROM parsed WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""

# The five product categories this data yields, named as the job names its columns.
_PRODUCTS = ["airtime", "financial_services", "utility_bill", "data_bundles", "tv"]
_CHANNELS = ["ChannelId_1", "ChannelId_2", "ChannelId_3", "ChannelId_4", "ChannelId_5"]
_PRODUCT_SELECT = ",\n       ".join(
    f"CAST(count(*) FILTER (WHERE ProductCategory = '{p}') AS BIGINT) AS product_{p}" for p in _PRODUCTS
)
_CHANNEL_SELECT = ",\n       ".join(
    f"CAST(count(*) FILTER (WHERE ChannelId = '{c}') AS BIGINT) AS channel_{c}" for c in _CHANNELS
)

PRODUCT_FEATURES_SQL = f"""SELECT CustomerId, {_PRODUCT_SELECT}
FROM txn_log WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""

CHANNEL_FEATURES_SQL = f"""SELECT CustomerId, {_CHANNEL_SELECT}
FROM txn_log WHERE CustomerId IS NOT NULL GROUP BY CustomerId"""

DISTINCT_CHANNELS_SQL = """SELECT ChannelId, min(ingest_ts) AS first_seen, CAST(count(*) AS BIGINT) AS rows
FROM txn_log WHERE ChannelId IS NOT NULL GROUP BY ChannelId"""

CUSTOMER_FEATURES_UNIMPUTED_SQL = f"""WITH {PARSED_LOG}, {_SNAPSHOT}
SELECT CustomerId, {_RFM_SELECT},
       {_FRAUD_SELECT},
       {_PRODUCT_SELECT},
       {_CHANNEL_SELECT}
FROM parsed, snap AS s WHERE CustomerId IS NOT NULL GROUP BY CustomerId, s.snap"""

TOP_CATEGORIES_SQL = """SELECT CAST(row_number() OVER (ORDER BY transactions DESC, ProductCategory) AS INTEGER) AS rank,
       ProductCategory, transactions
FROM (SELECT ProductCategory, CAST(count(*) AS BIGINT) AS transactions
      FROM txn_log WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory)
ORDER BY transactions DESC, ProductCategory LIMIT 10"""

PREVIEW_ROWS_SQL = """SELECT * FROM txn_log ORDER BY TransactionId, ingest_ts LIMIT 5"""

CUSTOMER_MEASURES_SQL = f"""WITH {PARSED_LOG}, {_SNAPSHOT}
SELECT CustomerId, {_RFM_SELECT},
       {_FRAUD_SELECT}
FROM parsed, snap AS s WHERE CustomerId IS NOT NULL GROUP BY CustomerId, s.snap"""
