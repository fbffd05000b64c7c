"""Reference SQL (DuckDB dialect) for the profiling jobs."""

from __future__ import annotations

from riskforge.plans.transactions_sql import PARSED_LOG

_COLUMNS = [
    ("TransactionId", "string", False),
    ("CustomerId", "string", False),
    ("TransactionStartTime", "string", False),
    ("Amount", "double", True),
    ("Value", "double", True),
    ("ProductCategory", "string", False),
    ("ChannelId", "string", False),
    ("FraudResult", "int", False),
    ("batch_id", "bigint", False),
    ("ingest_ts", "timestamp", False),
]


def _present(col: str, floating: bool) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))" if floating else f"({col} IS NOT NULL)"


TABLE_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS spark_type, "
    f"CAST(count(*) FILTER (WHERE {_present(c, fl)}) AS BIGINT) AS present, CAST(count(*) AS BIGINT) AS total_rows FROM txn_log"
    for i, (c, t, fl) in enumerate(_COLUMNS)
)

MISSING_REPORT_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE NOT {_present(c, fl)}) AS BIGINT) AS missing, "
    f"100.0 * count(*) FILTER (WHERE NOT {_present(c, fl)}) / count(*) AS percent FROM txn_log"
    for c, _, fl in _COLUMNS
) + "\n) WHERE missing > 0"

_NUMERIC = ["Amount", "Value", "FraudResult", "batch_id"]


def _clean(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max FROM (SELECT {_clean(c)} AS v FROM txn_log)"""
    for c in _NUMERIC
)

AMOUNT_HISTOGRAM_SQL = f"""WITH v AS (SELECT {_clean('Amount')} AS v FROM txn_log WHERE {_clean('Amount')} IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 50 AS w FROM r),
b AS (SELECT CAST(least(floor((v - lo) / w), 49) AS INTEGER) AS bin, count(*) AS n FROM v, w GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS lower, lo + (i + 1) * w AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS transactions
FROM range(50) t(i) CROSS JOIN w LEFT JOIN b ON b.bin = t.i"""

FRAUD_BALANCE_SQL = """SELECT FraudResult, CAST(count(*) AS BIGINT) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM txn_log) AS percent
FROM txn_log WHERE FraudResult IS NOT NULL GROUP BY FraudResult"""

AMOUNT_BY_FRAUD_SQL = f"""SELECT FraudResult, avg({_clean('Amount')}) AS mean_amount
FROM txn_log WHERE FraudResult IS NOT NULL GROUP BY FraudResult"""

DAILY_VOLUME_SQL = f"""WITH {PARSED_LOG}
SELECT CAST(event_time AS DATE) AS date, CAST(count(*) AS BIGINT) AS rows
FROM parsed WHERE event_time IS NOT NULL GROUP BY 1"""

# Per hour: rows that landed within a day of their event time, repeats once.
HOURLY_FRAUDS_SQL = f"""WITH {PARSED_LOG},
once AS (
  SELECT TransactionId, event_time, arg_min(coalesce(FraudResult, 0), ingest_ts) AS fraud
  FROM parsed WHERE ingest_ts::TIMESTAMP <= event_time + INTERVAL 24 HOUR GROUP BY ALL)
SELECT date_trunc('hour', event_time) AS hour, count(*) AS transactions, CAST(sum(fraud) AS BIGINT) AS fraud_count
FROM once GROUP BY 1"""

_PAIRS = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
       {"CASE WHEN regr_sxx(y, x) > 0 THEN 1.0 END" if a == b else
        "CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END"} AS corr
FROM (SELECT {_clean(a)} AS x, {_clean(b)} AS y FROM txn_log)"""
    for a in _NUMERIC
    for b in _NUMERIC
)
CORRELATION_MATRIX_SQL = _PAIRS

BOXPLOT_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, med AS median, q3,
       (SELECT min(v) FROM vals_{c} WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(v) FROM vals_{c} WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT CAST(count(*) AS BIGINT) FROM vals_{c} WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM vals_{c})"""
    for c in ["Amount", "Value"]
)
BOXPLOT_OUTLIERS_SQL = (
    "WITH "
    + ", ".join(f"vals_{c} AS (SELECT {_clean(c)} AS v FROM txn_log WHERE {_clean(c)} IS NOT NULL)" for c in ["Amount", "Value"])
    + "\n"
    + BOXPLOT_OUTLIERS_SQL
)
