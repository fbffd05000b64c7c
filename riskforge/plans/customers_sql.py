"""Reference SQL (DuckDB dialect) for the labelled-customer and prediction jobs."""

from __future__ import annotations

# Columns of the labelled customer extract, in table order.
LABELED_COLUMNS = [
    "CustomerId", "recency", "frequency", "monetary", "avg_transaction", "std_transaction",
    "monetary_log", "frequency_log", "fraud_count", "fraud_rate", "total_transactions",
    "product_financial_services", "product_airtime", "product_utility_bill", "product_data_bundles",
    "product_tv", "channel_ChannelId_1", "channel_ChannelId_2", "channel_ChannelId_3",
    "channel_ChannelId_5", "is_high_risk",
]
FEATURES = LABELED_COLUMNS[1:-1]
MEASURES = FEATURES[:10]


def _finite(c: str) -> str:
    return f"(CASE WHEN isnan(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END)"


_MEDIANS = "med AS (SELECT " + ", ".join(f"coalesce(median({_finite(c)}), 0.0) AS {c}" for c in FEATURES) + " FROM labeled_customers)"
_IMPUTED = ", ".join(f"coalesce({_finite('l.' + c)}, med.{c}) AS {c}" for c in FEATURES)

MEDIAN_IMPUTE_SQL = f"""WITH {_MEDIANS}
SELECT l.CustomerId, {_IMPUTED}, l.is_high_risk FROM labeled_customers l, med"""

TRAINING_FRAME_SQL = f"""WITH {_MEDIANS}
SELECT l.CustomerId, CAST(l.is_high_risk AS INTEGER) AS label,
       [{", ".join(f"coalesce({_finite('l.' + c)}, med.{c})" for c in FEATURES)}] AS features,
       [{", ".join(f"'{c}'" for c in FEATURES)}] AS feature_names
FROM labeled_customers l, med"""

_STATS = "st AS (SELECT " + ", ".join(
    f"avg(CAST({c} AS DOUBLE)) AS m_{c}, stddev_pop(CAST({c} AS DOUBLE)) AS s_{c}, min({c}) = max({c}) AS k_{c}"
    for c in MEASURES
) + " FROM labeled_customers)"
STANDARDIZE_SQL = f"""WITH {_STATS}
SELECT l.CustomerId, {", ".join(
    f"CASE WHEN st.k_{c} THEN (CASE WHEN l.{c} IS NOT NULL THEN 0.0 END) ELSE (CAST(l.{c} AS DOUBLE) - st.m_{c}) / st.s_{c} END AS {c}"
    for c in MEASURES)},
       {", ".join(f"l.{c}" for c in FEATURES[10:])}, l.is_high_risk
FROM labeled_customers l, st"""

BALANCED_WEIGHTS_SQL = """WITH c AS (SELECT is_high_risk, count(*) AS n_c FROM labeled_customers GROUP BY 1),
k AS (SELECT count(*) AS classes, sum(n_c) AS n FROM c)
SELECT l.CustomerId, l.is_high_risk, CAST(k.n AS DOUBLE) / (k.classes * c.n_c) AS weight
FROM labeled_customers l JOIN c USING (is_high_risk), k"""

LABEL_DISTRIBUTION_SQL = """SELECT is_high_risk, CAST(count(*) AS BIGINT) AS customers,
       100.0 * count(*) / (SELECT count(*) FROM labeled_customers) AS percent
FROM labeled_customers GROUP BY is_high_risk"""

_STAND_IN = """seg AS (SELECT *, CAST(CASE WHEN recency >= 60 THEN 0 WHEN frequency <= 10 THEN 1 ELSE 2 END AS INTEGER) AS cluster
              FROM labeled_customers)"""


def _round_mean(c: str) -> str:
    return f"round_even(CAST(sum(CAST({c} AS DECIMAL(38,10))) AS DOUBLE) / count({c}) * 100, 0) / 100"


_PROFILE = f"""prof AS (SELECT cluster, {_round_mean('recency')} AS recency, {_round_mean('frequency')} AS frequency,
                     {_round_mean('monetary')} AS monetary, CAST(count(*) AS BIGINT) AS customers
              FROM seg GROUP BY cluster)"""


def _inv(c: str) -> str:
    return f"(CASE WHEN {c} + 1 = 0 THEN CAST('inf' AS DOUBLE) ELSE 1.0 / ({c} + 1) END)"


_WINNER = f"""win AS (SELECT cluster, recency + {_inv('frequency')} + {_inv('monetary')} AS score
              FROM prof ORDER BY score DESC, cluster LIMIT 1)"""

CLUSTER_PROFILE_SQL = f"WITH {_STAND_IN}, {_PROFILE} SELECT * FROM prof"
RISKIEST_CLUSTER_SQL = f"WITH {_STAND_IN}, {_PROFILE}, {_WINNER} SELECT cluster, score FROM win"
HIGH_RISK_FLAG_SQL = f"""WITH {_STAND_IN}, {_PROFILE}, {_WINNER}
SELECT seg.CustomerId, seg.cluster, CAST(seg.cluster = win.cluster AS INTEGER) AS flag FROM seg, win"""

_SPLIT = """c AS (SELECT is_high_risk, count(*) AS n_c FROM labeled_customers GROUP BY 1),
t AS (SELECT sum(n_c) AS n, CAST(ceil(0.2 * sum(n_c)) AS BIGINT) AS size FROM c),
q0 AS (SELECT c.is_high_risk, (t.size * c.n_c) // t.n AS base, (t.size * c.n_c) % t.n AS rem FROM c, t),
q AS (SELECT is_high_risk, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, is_high_risk)
                                        <= (SELECT size FROM t) - (SELECT sum(base) FROM q0) THEN 1 ELSE 0 END AS quota
      FROM q0),
r AS (SELECT CustomerId, is_high_risk,
             row_number() OVER (PARTITION BY is_high_risk ORDER BY md5('42:' || CustomerId), CustomerId) - 1 AS rk
      FROM labeled_customers)"""

STRATIFIED_SPLIT_SQL = f"""WITH {_SPLIT}
SELECT r.CustomerId, r.is_high_risk, CASE WHEN r.rk < q.quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q USING (is_high_risk)"""

STRATIFIED_FOLDS_SQL = f"""WITH {_SPLIT}
SELECT r.CustomerId, r.is_high_risk, CAST((r.rk - q.quota) % 5 AS INTEGER) AS fold
FROM r JOIN q USING (is_high_risk) WHERE r.rk >= q.quota"""

LABEL_SHARE_BY_SPLIT_SQL = f"""WITH {_SPLIT},
s AS (SELECT r.is_high_risk, CASE WHEN r.rk < q.quota THEN 'test' ELSE 'train' END AS split
      FROM r JOIN q USING (is_high_risk))
SELECT split, is_high_risk, CAST(count(*) AS BIGINT) AS customers,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS percent
FROM s GROUP BY split, is_high_risk"""

_COUNTS = """cm AS (SELECT model,
       CAST(count(*) FILTER (WHERE is_high_risk = 0 AND probability <= 0.5) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE is_high_risk = 0 AND probability > 0.5) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE is_high_risk = 1 AND probability <= 0.5) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE is_high_risk = 1 AND probability > 0.5) AS BIGINT) AS tp
FROM model_predictions GROUP BY model)"""

_METRICS = """mt AS (SELECT model,
       CAST(tp + tn AS DOUBLE) / (tn + fp + fn + tp) AS accuracy,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
       tn + fp + fn + tp AS test_rows
FROM cm)"""

_F1 = "coalesce(2.0 * precision * recall / nullif(precision + recall, 0), 0.0)"

CONFUSION_MATRIX_SQL = f"WITH {_COUNTS} SELECT * FROM cm"
CLASSIFICATION_METRICS_SQL = f"""WITH {_COUNTS}, {_METRICS}
SELECT model, accuracy, precision, recall, {_F1} AS f1 FROM mt"""

_AUC = """auc AS (SELECT m.model, a.roc_auc FROM (SELECT DISTINCT model FROM model_predictions) m
  LEFT JOIN (SELECT p.model,
                    sum(CASE WHEN p.probability > n.probability THEN 1.0
                             WHEN p.probability = n.probability THEN 0.5 ELSE 0.0 END) / count(*) AS roc_auc
             FROM model_predictions p JOIN model_predictions n
               ON p.model = n.model AND p.is_high_risk = 1 AND n.is_high_risk = 0
             GROUP BY p.model) a USING (model))"""

ROC_AUC_SQL = f"WITH {_AUC} SELECT model, roc_auc FROM auc"

_ORDINAL = """CAST(coalesce(CASE model WHEN 'logistic_regression' THEN 1 WHEN 'random_forest' THEN 2
                                  WHEN 'random_forest_tuned' THEN 3 WHEN 'xgboost' THEN 4 END,
                     4 + dense_rank() OVER (PARTITION BY model IN ('logistic_regression', 'random_forest',
                                                                   'random_forest_tuned', 'xgboost')
                                           ORDER BY model)) AS INTEGER)"""


def _r4(c: str) -> str:
    return f"round_even({c} * 10000, 0) / 10000"


COMPARE_MODELS_SQL = f"""WITH {_COUNTS}, {_METRICS}, {_AUC}
SELECT model, {_ORDINAL} AS ordinal, CAST(test_rows AS BIGINT) AS test_rows,
       {_r4('accuracy')} AS accuracy, {_r4('precision')} AS precision, {_r4('recall')} AS recall,
       {_r4(_F1)} AS f1, {_r4('roc_auc')} AS roc_auc
FROM mt JOIN auc USING (model)"""

BEST_MODEL_SQL = f"""WITH {_AUC}
SELECT model, roc_auc FROM (SELECT model, roc_auc, {_ORDINAL} AS ord FROM auc)
WHERE roc_auc IS NOT NULL ORDER BY roc_auc DESC, ord LIMIT 1"""

RISK_DECISION_SQL = """SELECT model, CustomerId, probability AS risk_probability,
       CASE WHEN probability >= 0.5 THEN 'High Risk' WHEN probability < 0.5 THEN 'Low Risk' END AS risk_label,
       CASE WHEN probability >= 0.5 THEN probability WHEN probability < 0.5 THEN 1 - probability END AS confidence
FROM model_predictions"""
