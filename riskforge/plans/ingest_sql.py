"""Reference SQL (DuckDB dialect) for cleaning the landed feed."""

from __future__ import annotations

from riskforge.plans.transactions_sql import event_time_sql

_PAYLOAD = ["CustomerId", "event_time", "Amount", "Value", "ProductCategory", "ChannelId", "FraudResult"]

CLEAN_TRANSACTION_LOG_SQL = f"""WITH staged AS (
  SELECT TransactionId, CustomerId, {event_time_sql('TransactionStartTime')} AS event_time,
         CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
         CASE WHEN isnan(Value) THEN NULL ELSE Value END AS Value,
         ProductCategory, ChannelId, FraudResult, ingest_ts
  FROM txn_log),
latest AS (
  SELECT TransactionId, max(ingest_ts) AS ingest_ts, CAST(count(DISTINCT ingest_ts) AS BIGINT) AS versions
  FROM staged GROUP BY TransactionId)
SELECT DISTINCT s.TransactionId, {", ".join("s." + c for c in _PAYLOAD)}, s.ingest_ts, l.versions
FROM staged s JOIN latest l ON s.TransactionId = l.TransactionId AND s.ingest_ts = l.ingest_ts"""

# Over the tables ``clean`` (the clean log) and ``exports`` (the loaded export rows).
BACKFILL_EXPORTS_SQL = """
WITH last_export AS (
  SELECT * FROM exports WHERE TransactionId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TransactionId ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT TransactionId, CustomerId, event_time, Amount, Value, ProductCategory, ChannelId, FraudResult, 'feed' AS source FROM clean
UNION ALL
SELECT TransactionId, CustomerId, TransactionStartTime, Amount, Value, ProductCategory, ChannelId, FraudResult, 'export'
FROM last_export e WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.TransactionId = e.TransactionId)
"""
