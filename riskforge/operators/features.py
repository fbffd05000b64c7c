"""Per-customer features from a transaction log.

Four blocks describe each customer:

* RFM: recency (whole days from the last transaction to the snapshot),
  frequency (row count), monetary / avg_transaction / std_transaction
  (sum, mean, sample deviation of Amount), and the logs ln(1 + x) of
  monetary and frequency.
* Fraud: fraud_count, fraud_rate and total_transactions (known flags).
* Product: transaction counts in the most frequent product categories.
* Channel: transaction counts through every channel seen.

What is learned from data - the snapshot time, the top categories and the
channel set - is fitted once (``CustomerFeatures.fit``) and kept in the
model's params, so new data gets the same columns. The blocks are computed
together in a single ``groupBy(CustomerId).agg(...)``: one shuffle, with
partial aggregation on the map side, so a customer holding a large share of
all rows costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.numeric import log1p_or_null
from riskforge.functions.timestamps import whole_days_between
from riskforge.sources.tables import EVENT_TIME, KEY, transactions_for_features

RFM_COLUMNS = [
    "recency",
    "frequency",
    "monetary",
    "avg_transaction",
    "std_transaction",
    "monetary_log",
    "frequency_log",
]
FRAUD_COLUMNS = ["fraud_count", "fraud_rate", "total_transactions"]
MEASURE_COLUMNS = RFM_COLUMNS + FRAUD_COLUMNS
PRODUCT_PREFIX = "product_"
CHANNEL_PREFIX = "channel_"
ALL_BLOCKS = ("rfm", "fraud", "product", "channel")


@dataclass(frozen=True)
class Vocabulary:
    """What the features learn from the fit data."""

    snapshot_micros: int | None
    rows_with_time: int
    products: list[str]
    channels: list[str]


def snapshot_time(tx: DataFrame) -> DataFrame:
    """One row: the latest event time over all rows, and how many rows have one."""
    return tx.agg(F.max(EVENT_TIME).alias("snapshot"), F.count(EVENT_TIME).alias("rows_with_time"))


def _check_names(prefix: str, values: list[str], case_sensitive: bool = False) -> None:
    """Values become column names, so two that differ only in case need a case-sensitive session."""
    if case_sensitive:
        return
    seen: dict[str, str] = {}
    for v in values:
        low = (prefix + v).lower()
        if low in seen:
            raise ValueError(
                f"values {seen[low]!r} and {v!r} differ only in case; their columns need spark.sql.caseSensitive=true"
            )
        seen[low] = v


def fit_vocabulary(tx: DataFrame, top_products: int = 5) -> Vocabulary:
    """Snapshot, top product categories and channel set from one scan of the log.

    The log is first reduced to one row per (category, channel) pair, which
    is persisted: the log is scanned once, and the three answers are read from
    the small reduced table in a single job.
    """
    pairs = tx.groupBy("ProductCategory", "ChannelId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(EVENT_TIME).alias("last_time"),
        F.count(EVENT_TIME).alias("timed_rows"),
    )
    snapshot = pairs.agg(
        F.lit("snapshot").alias("kind"),
        F.lit(None).cast("string").alias("value"),
        F.unix_micros(F.max("last_time")).alias("n"),
        F.sum("timed_rows").alias("m"),
    )
    products = (
        pairs.where(F.col("ProductCategory").isNotNull())
        .groupBy("ProductCategory")
        .agg(F.sum("rows").alias("n"))
        .orderBy(F.desc("n"), F.asc("ProductCategory"))
        .limit(top_products)
        .select(F.lit("product").alias("kind"), F.col("ProductCategory").alias("value"), "n", F.lit(None).cast("long").alias("m"))
    )
    channels = (
        pairs.where(F.col("ChannelId").isNotNull())
        .select("ChannelId")
        .distinct()
        .select(
            F.lit("channel").alias("kind"),
            F.col("ChannelId").alias("value"),
            F.lit(None).cast("long").alias("n"),
            F.lit(None).cast("long").alias("m"),
        )
    )
    pairs.persist()
    try:
        rows = snapshot.unionByName(products).unionByName(channels).collect()
    finally:
        pairs.unpersist()
    snap = next(r for r in rows if r["kind"] == "snapshot")
    top = sorted((r for r in rows if r["kind"] == "product"), key=lambda r: (-r["n"], r["value"]))
    product_values = [r["value"] for r in top]
    channel_values = sorted(r["value"] for r in rows if r["kind"] == "channel")
    case_sensitive = tx.sparkSession.conf.get("spark.sql.caseSensitive", "false").lower() == "true"
    _check_names(PRODUCT_PREFIX, product_values, case_sensitive)
    _check_names(CHANNEL_PREFIX, channel_values, case_sensitive)
    return Vocabulary(snap["n"], int(snap["m"] or 0), product_values, channel_values)


def fit_snapshot_micros(tx: DataFrame) -> int | None:
    """Latest event time as microseconds since the epoch (None if no row has a time)."""
    return tx.agg(F.unix_micros(F.max(EVENT_TIME)).alias("m")).first()["m"]


def block_aggregations(
    blocks: tuple[str, ...] = ALL_BLOCKS, products: list[str] | None = None, channels: list[str] | None = None
) -> list[Column]:
    """The aggregate expressions behind the requested blocks (raw, before finishing)."""
    aggs: list[Column] = []
    if "rfm" in blocks:
        aggs += [
            F.max(EVENT_TIME).alias("_last_time"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("Amount").alias("_monetary"),
            F.avg("Amount").alias("_avg"),
            F.stddev_samp("Amount").alias("_std"),
        ]
    if "fraud" in blocks:
        aggs += [
            F.sum("FraudResult").alias("_fraud_sum"),
            F.avg("FraudResult").alias("fraud_rate"),
            F.count("FraudResult").alias("total_transactions"),
        ]
    if "product" in blocks:
        aggs += [F.count_if(F.col("ProductCategory") == F.lit(v)).alias(f"_p{i}") for i, v in enumerate(products or [])]
    if "channel" in blocks:
        aggs += [F.count_if(F.col("ChannelId") == F.lit(v)).alias(f"_c{i}") for i, v in enumerate(channels or [])]
    return aggs


def finish_blocks(
    grouped: DataFrame,
    snapshot_micros: int | None,
    blocks: tuple[str, ...] = ALL_BLOCKS,
    products: list[str] | None = None,
    channels: list[str] | None = None,
    key: str = KEY,
) -> DataFrame:
    """Turns the raw aggregates into the feature columns, in feature order."""
    out: list[Column] = [F.col(key)]
    if "rfm" in blocks:
        if snapshot_micros is None:
            recency = F.lit(0).cast("long")
        else:
            recency = F.coalesce(whole_days_between(F.col("_last_time"), F.lit(snapshot_micros)), F.lit(0).cast("long"))
        monetary = F.coalesce(F.col("_monetary"), F.lit(0.0))
        out += [
            recency.alias("recency"),
            F.col("frequency"),
            monetary.alias("monetary"),
            F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_transaction"),
            F.coalesce(F.col("_std"), F.lit(0.0)).alias("std_transaction"),
            log1p_or_null(monetary).alias("monetary_log"),
            F.log1p(F.col("frequency")).alias("frequency_log"),
        ]
    if "fraud" in blocks:
        out += [
            F.coalesce(F.col("_fraud_sum"), F.lit(0).cast("long")).alias("fraud_count"),
            F.col("fraud_rate"),
            F.col("total_transactions"),
        ]
    if "product" in blocks:
        out += [F.col(f"_p{i}").alias(PRODUCT_PREFIX + v) for i, v in enumerate(products or [])]
    if "channel" in blocks:
        out += [F.col(f"_c{i}").alias(CHANNEL_PREFIX + v) for i, v in enumerate(channels or [])]
    return grouped.select(*out)


def customer_aggregate(
    tx: DataFrame,
    snapshot_micros: int | None,
    products: list[str] | None = None,
    channels: list[str] | None = None,
    blocks: tuple[str, ...] = ALL_BLOCKS,
    key: str = KEY,
) -> DataFrame:
    """One row per non-null customer with the requested blocks, fused into one aggregate.

    ``tx`` holds ``event_time``, ``Amount`` (NaN already NULL), ``FraudResult``,
    ``ProductCategory`` and ``ChannelId``. Rows with a NULL key are dropped
    here, after the snapshot and vocabularies were fitted on all rows.
    """
    aggs = block_aggregations(blocks, products, channels)
    # A block with an empty vocabulary still yields one row per customer.
    grouped = tx.where(F.col(key).isNotNull()).groupBy(key).agg(*(aggs or [F.count(F.lit(1)).alias("_rows")]))
    return finish_blocks(grouped, snapshot_micros, blocks, products, channels, key)


class _FeatureParams(Params):
    topProducts = Param(Params._dummy(), "topProducts", "number of product categories kept", TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(topProducts=5)


class CustomerFeatures(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator: transactions in, one unimputed feature row per customer out."""

    @keyword_only
    def __init__(self, *, topProducts: int = 5) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CustomerFeaturesModel":
        tx = transactions_for_features(dataset)
        vocab = fit_vocabulary(tx, self.getOrDefault("topProducts"))
        model = CustomerFeaturesModel(
            snapshotMicros=vocab.snapshot_micros if vocab.snapshot_micros is not None else -1,
            hasSnapshot=vocab.snapshot_micros is not None,
            products=vocab.products,
            channels=vocab.channels,
        )
        return self._copyValues(model)


class CustomerFeaturesModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted snapshot and vocabularies; ``transform`` never re-learns them."""

    snapshotMicros = Param(Params._dummy(), "snapshotMicros", "snapshot as epoch microseconds", TypeConverters.toInt)
    hasSnapshot = Param(Params._dummy(), "hasSnapshot", "whether any fit row had an event time", TypeConverters.toBoolean)
    products = Param(Params._dummy(), "products", "fitted product categories", TypeConverters.toListString)
    channels = Param(Params._dummy(), "channels", "fitted channels", TypeConverters.toListString)

    @keyword_only
    def __init__(
        self,
        *,
        snapshotMicros: int = -1,
        hasSnapshot: bool = False,
        products: list[str] | None = None,
        channels: list[str] | None = None,
    ) -> None:
        super().__init__()
        self._setDefault(snapshotMicros=-1, hasSnapshot=False, products=[], channels=[])
        self._set(**self._input_kwargs)

    @property
    def snapshot_micros(self) -> int | None:
        return self.getOrDefault("snapshotMicros") if self.getOrDefault("hasSnapshot") else None

    @property
    def feature_names(self) -> list[str]:
        return (
            MEASURE_COLUMNS
            + [PRODUCT_PREFIX + p for p in self.getOrDefault("products")]
            + [CHANNEL_PREFIX + c for c in self.getOrDefault("channels")]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tx = transactions_for_features(dataset)
        return customer_aggregate(
            tx, self.snapshot_micros, self.getOrDefault("products"), self.getOrDefault("channels")
        )


def top_values(df: DataFrame, column: str, k: int, count_name: str = "transactions") -> DataFrame:
    """The k most frequent non-null values with their row counts, ranked 1..k.

    Ties in count go to the value that sorts first by code point. The limit
    is a per-partition top-k followed by one small merge.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = counted.orderBy(F.desc(count_name), F.asc(column)).limit(k)
    # The ranking window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(column)))
    return top.select(rank.cast("int").alias("rank"), column, count_name).orderBy("rank")


def first_appearance(df: DataFrame, column: str, order_col: str = "ingest_ts") -> DataFrame:
    """Each distinct non-null value with its earliest ``order_col`` and its row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.min(order_col).alias("first_seen"), F.count(F.lit(1)).alias("rows"))
    )
