"""Incremental refresh of the customer features, landing batch by landing batch.

The stored state is mergeable, so a refresh reads only the new rows and adds
only their state, one partition per landing batch. State rows are in long form:

* kind 'customer': per customer, row count, count / sum / M2 of the amounts
  (M2 is the sum of squared deviations; any number of partial states combine
  exactly by the law of total variance, M2 = sum(M2_i + n_i * (mean_i -
  mean)^2)), latest event time, and fraud sum and count;
* kinds 'product' and 'channel': rows per customer and value, so a customer
  with many distinct values never becomes one oversized row.

Rows without a customer are kept as a group of their own, because the
snapshot, the top categories and the channel set follow all rows. These, and
with them recency and the product and channel columns, are derived when the
table is read. As every batch has its own state, the features can be read as
they stood after any batch, and a batch that is processed again replaces its
own state only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.numeric import log1p_or_null
from riskforge.functions.timestamps import whole_days_between
from riskforge.operators.features import CHANNEL_PREFIX, PRODUCT_PREFIX
from riskforge.sources.tables import EVENT_TIME, KEY, transactions_for_features

CUSTOMER, PRODUCT, CHANNEL = "customer", "product", "channel"
GROUP = [KEY, "kind", "value"]
BATCH = "batch_id"


def batch_state(rows: DataFrame) -> DataFrame:
    """The partial state of every landing batch in ``rows``, in one pass."""

    def entry(kind: str, value: Column, amount: Column, fraud: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), amount.alias("amount"), fraud.alias("fraud"))

    no_text, no_amount, no_fraud = (F.lit(None).cast(t) for t in ("string", "double", "int"))
    entries = F.array(
        entry(CUSTOMER, no_text, F.col("Amount"), F.col("FraudResult").cast("int")),
        entry(PRODUCT, F.col("ProductCategory"), no_amount, no_fraud),
        entry(CHANNEL, F.col("ChannelId"), no_amount, no_fraud),
    )
    long = transactions_for_features(rows, keep=[BATCH]).select(BATCH, KEY, EVENT_TIME, F.inline(entries))
    return (
        long.where((F.col("kind") == CUSTOMER) | F.col("value").isNotNull())
        .groupBy(BATCH, *GROUP)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("amount").alias("amt_n"),
            F.sum("amount").alias("amt_sum"),
            (F.var_pop("amount") * F.count("amount")).alias("amt_m2"),
            F.max(EVENT_TIME).alias("last_time"),
            F.sum("fraud").alias("fraud_sum"),
            F.count("fraud").alias("fraud_n"),
        )
    )


def merge_state(rows: DataFrame) -> DataFrame:
    """Combines any number of partial states per group."""
    group = Window.partitionBy(*GROUP)
    mean_all = F.try_divide(F.sum("amt_sum").over(group), F.sum("amt_n").over(group))
    deviation = F.col("amt_sum") / F.col("amt_n") - F.col("_mean_all")
    return rows.withColumn("_mean_all", mean_all).groupBy(*GROUP).agg(
        F.sum("n").alias("n"),
        F.sum("amt_n").alias("amt_n"),
        F.sum("amt_sum").alias("amt_sum"),
        F.sum(F.when(F.col("amt_n") > 0, F.col("amt_m2") + F.col("amt_n") * deviation * deviation)).alias("amt_m2"),
        F.max("last_time").alias("last_time"),
        F.sum("fraud_sum").alias("fraud_sum"),
        F.sum("fraud_n").alias("fraud_n"),
    )


def _vocabulary(batches: DataFrame, top_products: int) -> tuple[int | None, list[str], list[str]]:
    """Latest event time in microseconds, the most frequent products, and every channel.

    Counts and latest times add up over batches, so the partial states need not be merged per customer first.
    """
    values = batches.groupBy("kind", "value").agg(F.sum("n").alias("n"), F.max("last_time").alias("last_time")).persist()
    try:
        snapshot = values.agg(F.unix_micros(F.max("last_time"))).first()[0]
        products = values.where(F.col("kind") == PRODUCT).orderBy(F.desc("n"), "value").limit(top_products).collect()
        channels = values.where(F.col("kind") == CHANNEL).orderBy("value").collect()
    finally:
        values.unpersist()
    return snapshot, [r["value"] for r in products], [r["value"] for r in channels]


def features_from_state(batches: DataFrame, top_products: int = 5) -> DataFrame:
    """The unimputed customer features implied by the state of some landing batches."""
    snapshot, products, channels = _vocabulary(batches, top_products)
    # Dealt by customer once, the rows serve the merge per group and the one per customer without moving again.
    state = merge_state(batches.repartition(KEY))

    def rows_of(kind: str, value: str | None = None) -> Column:
        chosen = F.col("kind") == kind
        return F.coalesce(F.sum(F.when(chosen if value is None else chosen & (F.col("value") == F.lit(value)), F.col("n"))), F.lit(0))

    customers = state.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        rows_of(CUSTOMER).alias("frequency"),
        *[F.sum(c).alias(c) for c in ("amt_n", "amt_sum", "amt_m2", "fraud_sum", "fraud_n")],
        F.max("last_time").alias("last_time"),
        *[rows_of(PRODUCT, v).alias(PRODUCT_PREFIX + v) for v in products],
        *[rows_of(CHANNEL, v).alias(CHANNEL_PREFIX + v) for v in channels],
    )
    days = F.lit(None) if snapshot is None else whole_days_between(F.col("last_time"), F.lit(snapshot))
    monetary = F.coalesce(F.col("amt_sum"), F.lit(0.0))
    deviation = F.sqrt(F.greatest(F.col("amt_m2"), F.lit(0.0)) / (F.col("amt_n") - 1))
    return customers.select(
        KEY,
        F.coalesce(days, F.lit(0)).cast("long").alias("recency"),
        "frequency",
        monetary.alias("monetary"),
        F.coalesce(F.try_divide(F.col("amt_sum"), F.col("amt_n")), F.lit(0.0)).alias("avg_transaction"),
        F.when(F.col("amt_n") >= 2, deviation).otherwise(F.lit(0.0)).alias("std_transaction"),
        log1p_or_null(monetary).alias("monetary_log"),
        F.log1p(F.col("frequency")).alias("frequency_log"),
        F.coalesce(F.col("fraud_sum"), F.lit(0)).cast("long").alias("fraud_count"),
        F.try_divide(F.col("fraud_sum").cast("double"), F.col("fraud_n")).alias("fraud_rate"),
        F.col("fraud_n").alias("total_transactions"),
        *[F.col(f"`{PRODUCT_PREFIX}{v}`") for v in products],
        *[F.col(f"`{CHANNEL_PREFIX}{v}`") for v in channels],
    )
