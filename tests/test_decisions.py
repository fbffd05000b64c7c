"""Reasons against single changes made by hand, and monthly decisions against logs that end with the month."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from riskforge.plans import decisions
from riskforge.plans.customer_features import build_customer_features, label_backtest
from riskforge.plans.models import current_bundle
from riskforge.plans.scoring import score_customers
from riskforge.sources.tables import with_event_time
from riskforge.sources.workspace import current_location


def test_each_month_is_decided_as_it_was_then(spark, odd_dir, tmp_path):
    bundle = current_bundle(spark, odd_dir)
    moved = decisions.risk_migration(spark, odd_dir, bundle).collect()
    months = sorted({r.month for r in moved})
    log = with_event_time(spark.read.parquet(f"{odd_dir}/txn_log.parquet"))
    before = {}
    for month in months[:3]:
        end = F.concat(F.add_months(F.lit(month), 1).cast("string"), F.lit("T00:00:00Z")).cast("timestamp")
        log.where(F.col("event_time") < end).drop("event_time").write.parquet(f"{tmp_path}/{month}/txn_log.parquet")
        now = {r.CustomerId: r.risk_label for r in score_customers(spark, f"{tmp_path}/{month}", bundle).collect()}
        want = Counter((before.get(c, "New"), label) for c, label in now.items())
        assert {(r.from_label, r.to_label): r.customers for r in moved if r.month == month} == want
        before = now
