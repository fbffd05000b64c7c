"""Customer features as they stood at the end of every month."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.numeric import nan_to_null
from riskforge.functions.timestamps import utc_date
from riskforge.operators.features import ALL_BLOCKS, PRODUCT_PREFIX, block_aggregations, finish_blocks
from riskforge.operators.quantiles import exact_quantiles
from riskforge.sources.tables import EVENT_TIME, KEY, transactions_for_features


def _timed(log: DataFrame) -> DataFrame:
    tx = transactions_for_features(log).where(F.col(EVENT_TIME).isNotNull())
    return tx.withColumn("month", F.trunc(utc_date(EVENT_TIME), "month"))


def _months(rows: DataFrame) -> list:
    return sorted(r["month"] for r in rows.select("month").distinct().collect())


def monthly_features(log: DataFrame, products: list[str] | None = None, channels: list[str] | None = None) -> DataFrame:
    """RFM and fraud features per customer and month, from the rows up to that month's end.

    Counts in the given product categories and channels follow, if any are given.

    Rows are reduced to one per customer and month; running sums over a
    customer's months give each state, which holds until the next active
    month. Squared deviations are summed around the customer's first monthly
    mean, so they don't cancel out. Only one row per calendar month reaches
    the driver: the latest event time, from which recency counts.
    """
    tx = _timed(log)
    counts = block_aggregations(("product", "channel"), products, channels)
    count_names = [f"_p{i}" for i in range(len(products or []))] + [f"_c{i}" for i in range(len(channels or []))]
    latest = tx.groupBy("month").agg(F.unix_micros(F.max(EVENT_TIME)).alias("last")).orderBy("month").collect()
    months = [r["month"] for r in latest]
    known = list(zip(months, accumulate((r["last"] for r in latest), max)))
    snapshots = log.sparkSession.createDataFrame(known, "month date, _snapshot bigint")
    states = tx.where(F.col(KEY).isNotNull()).groupBy(KEY, "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("Amount").alias("amounts"),
        F.sum("Amount").alias("total"),
        F.avg("Amount").alias("mean"),
        (F.var_pop("Amount") * F.count("Amount")).alias("m2"),
        F.max(EVENT_TIME).alias("last"),
        F.sum("FraudResult").alias("fraud"),
        F.count("FraudResult").alias("flags"),
        *counts,
    )
    in_order = Window.partitionBy(KEY).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    centred = states.withColumn("centre", F.first("mean", ignorenulls=True).over(so_far))
    away = F.col("mean") - F.col("centre")
    count, total = F.sum("amounts").over(so_far), F.sum("total").over(so_far)
    squares = F.sum(F.when(F.col("amounts") > 0, F.col("m2") + F.col("amounts") * away * away)).over(so_far)
    shift = F.try_divide(total, count) - F.col("centre")
    spread = F.sqrt(F.greatest(squares - count * shift * shift, F.lit(0.0)) / (count - 1))
    running = centred.select(
        KEY,
        F.col("month").alias("_from"),
        F.lead("month").over(in_order).alias("_until"),
        F.max("last").over(so_far).alias("_last_time"),
        F.sum("n").over(so_far).alias("frequency"),
        total.alias("_monetary"),
        F.try_divide(total, count).alias("_avg"),
        F.when(count > 1, spread).alias("_std"),
        F.sum("fraud").over(so_far).alias("_fraud_sum"),
        F.try_divide(F.sum("fraud").over(so_far), F.sum("flags").over(so_far)).alias("fraud_rate"),
        F.sum("flags").over(so_far).alias("total_transactions"),
        *[F.sum(c).over(so_far).alias(c) for c in count_names],
    )
    every = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    held = F.filter(every, lambda m: (m >= F.col("_from")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    rows = running.withColumn("month", F.explode(held)).join(F.broadcast(snapshots), "month")
    keyed = rows.withColumn("_row", F.struct("month", KEY))
    finished = finish_blocks(keyed, F.col("_snapshot"), ALL_BLOCKS, products, channels, key="_row")
    return finished.select("_row.*", *[c for c in finished.columns if c != "_row"])


def monthly_top_products(log: DataFrame, k: int = 5) -> dict:
    """Per month, the ``k`` most frequent product categories of all rows up to its end; ties go to the name that sorts first."""
    tx = _timed(log)
    months = _months(tx)
    counts = tx.where(F.col("ProductCategory").isNotNull()).groupBy("ProductCategory", "month").agg(F.count(F.lit(1)).alias("n"))
    later = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<date>"), lambda m: m >= F.col("month"))
    so_far = counts.select("ProductCategory", "n", F.explode(later).alias("month")).groupBy("month", "ProductCategory").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("n"), "ProductCategory"))
    top = so_far.withColumn("rank", rank).where(F.col("rank") <= k).collect()
    return {m: [r["ProductCategory"] for r in top if r["month"] == m] for m in months}


def as_known_then(history: DataFrame, top_products: dict) -> DataFrame:
    """Completes monthly features as a job run at each month's end would have.

    Products outside that month's top categories count 0, and missing values take the median of that month's customers.
    """
    months = _months(history)

    def value(c: str):
        if not c.startswith(PRODUCT_PREFIX):
            return F.col(c)
        kept = [m for m, products in top_products.items() if c.removeprefix(PRODUCT_PREFIX) in products]
        return F.when(F.col("month").isin(kept), F.col(c)).otherwise(0)

    # Only these features can be missing once a customer has a transaction.
    gaps = {c: nan_to_null(c) for c in ("monetary_log", "fraud_rate")}
    by_month = history.select(*[F.when(F.col("month") == m, v).alias(f"{c}_{i}") for c, v in gaps.items() for i, m in enumerate(months)])
    medians = {name: v or 0.0 for name, (v,) in exact_quantiles(by_month, by_month.columns, [0.5]).items()}

    def filled(c: str):
        typical = F.coalesce(*[F.when(F.col("month") == m, F.lit(medians[f"{c}_{i}"])) for i, m in enumerate(months)], F.lit(0.0))
        return F.coalesce(gaps[c], typical)

    return history.select(*[(filled(c) if c in gaps else value(c)).alias(c) for c in history.columns])


def moves(labels: DataFrame, label: str, first: str = "New") -> DataFrame:
    """Customers per month, label in the month before and label now; a customer's first month comes from ``first``."""
    before = F.lag(label, 1, first).over(Window.partitionBy(KEY).orderBy("month"))
    pairs = labels.select("month", before.alias("from_label"), F.col(label).alias("to_label"))
    return pairs.groupBy("month", "from_label", "to_label").agg(F.count(F.lit(1)).alias("customers"))
