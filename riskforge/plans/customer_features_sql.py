"""Reference SQL (DuckDB dialect) for the customer feature tables."""

from __future__ import annotations

from riskforge.plans import transactions_sql as tx

_MEASURES = [
    "recency", "frequency", "monetary", "avg_transaction", "std_transaction",
    "monetary_log", "frequency_log", "fraud_count", "fraud_rate", "total_transactions",
]
_FEATURES = _MEASURES + [f"product_{p}" for p in tx._PRODUCTS] + [f"channel_{c}" for c in tx._CHANNELS]


def _unimputed(source: str, snapshot_source: str) -> str:
    return f"""snap AS (SELECT epoch_us(max(event_time)) AS snap FROM {snapshot_source}),
u AS (SELECT CustomerId, {tx._RFM_SELECT},
       {tx._FRAUD_SELECT},
       {tx._PRODUCT_SELECT},
       {tx._CHANNEL_SELECT}
      FROM {source}, snap AS s WHERE CustomerId IS NOT NULL GROUP BY CustomerId, s.snap)"""


def _medians(table: str) -> str:
    return "med AS (SELECT " + ", ".join(f"coalesce(median({c}), 0.0) AS {c}" for c in _FEATURES) + f" FROM {table})"


_IMPUTED = "imp AS (SELECT u.CustomerId, " + ", ".join(
    f"coalesce(CAST(u.{c} AS DOUBLE), med.{c}) AS {c}" for c in _FEATURES
) + " FROM u, med)"

BUILD_CUSTOMER_FEATURES_SQL = f"""WITH {tx.PARSED_LOG}, {_unimputed('parsed', 'parsed')}, {_medians('u')}, {_IMPUTED}
SELECT * FROM imp"""

_STATS = "st AS (SELECT " + ", ".join(
    f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}, min({c}) = max({c}) AS k_{c}" for c in _MEASURES
) + " FROM imp)"

BUILD_SCALED_FEATURES_SQL = f"""WITH {tx.PARSED_LOG}, {_unimputed('parsed', 'parsed')}, {_medians('u')}, {_IMPUTED}, {_STATS}
SELECT imp.CustomerId, {", ".join(
    f"CASE WHEN st.k_{c} THEN 0.0 ELSE (imp.{c} - st.m_{c}) / st.s_{c} END AS {c}" for c in _MEASURES)},
       {", ".join("imp." + c for c in _FEATURES[10:])}
FROM imp, st"""

_CUT = "TIMESTAMP '2023-05-01 00:00:00'"

APPLY_FITTED_FEATURES_SQL = f"""WITH {tx.PARSED_LOG},
fit_rows AS (SELECT * FROM parsed WHERE event_time < {_CUT}),
apply_rows AS (SELECT * FROM parsed WHERE event_time >= {_CUT}),
fit_snap AS (SELECT epoch_us(max(event_time)) AS snap FROM fit_rows),
fit_u AS (SELECT CustomerId, {tx._RFM_SELECT},
       {tx._FRAUD_SELECT},
       {tx._PRODUCT_SELECT},
       {tx._CHANNEL_SELECT}
      FROM fit_rows, fit_snap AS s WHERE CustomerId IS NOT NULL GROUP BY CustomerId, s.snap),
{_medians('fit_u')},
u AS (SELECT CustomerId, {tx._RFM_SELECT},
       {tx._FRAUD_SELECT},
       {tx._PRODUCT_SELECT},
       {tx._CHANNEL_SELECT}
      FROM apply_rows, fit_snap AS s WHERE CustomerId IS NOT NULL GROUP BY CustomerId, s.snap),
{_IMPUTED}
SELECT * FROM imp"""
