"""Proxy risk label: cluster customers on recency, frequency and monetary,
score each cluster's mean R, F, M, and flag the most disengaged cluster.

The clustering is MLlib k-means run from several seeds, keeping the start
with the lowest cost; the convergence tolerance is 0, so the result is a
fixed point where every customer is nearest its own cluster's mean. The
starts are independent fits over the same persisted vectors and are
submitted from driver threads in parallel. Only the k cluster means ever
reach the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.ml import Model, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskforge.functions.numeric import exact_mean, non_finite_to_null, round_half_even
from riskforge.operators.transforms import MedianImputer, PopulationScaler
from riskforge.sources.workspace import new_output_dir

RFM = ["recency", "frequency", "monetary"]
LOG_FALLBACK = {"frequency": "frequency_log", "monetary": "monetary_log"}


def rfm_sources(columns: list[str]) -> dict[str, str]:
    """Which input column stands for recency, frequency and monetary.

    When frequency or monetary is absent, their log columns stand in; without
    those either, the table cannot be clustered.
    """
    if all(c in columns for c in RFM):
        return {c: c for c in RFM}
    missing = [LOG_FALLBACK[c] for c in ("frequency", "monetary") if LOG_FALLBACK[c] not in columns]
    if "recency" not in columns or missing:
        raise ValueError(f"need recency, frequency and monetary, or recency and {sorted(LOG_FALLBACK.values())}")
    return {"recency": "recency", **LOG_FALLBACK}


def _copied_rfm(df: DataFrame, prefix: str) -> tuple[DataFrame, list[str]]:
    """Adds finite copies of the columns that stand for R, F, M, and names them."""
    sources = rfm_sources(df.columns)
    copies = [non_finite_to_null(F.col(sources[c]).cast("double")).alias(prefix + c) for c in RFM]
    return df.select("*", *copies), [prefix + c for c in RFM]


def fit_standardizer(df: DataFrame, prefix: str = "_z_") -> PipelineModel:
    """Medians that fill missing and non-finite R, F, M, and the means and deviations that z-score them."""
    copied, added = _copied_rfm(df, prefix)
    imputer = MedianImputer(inputCols=added).fit(copied)
    return PipelineModel(stages=[imputer, PopulationScaler(inputCols=added).fit(imputer.transform(copied))])


def with_standardized_rfm(df: DataFrame, prefix: str = "_z_", standardizer: PipelineModel | None = None) -> tuple[DataFrame, list[str]]:
    """Adds z-scored copies of R, F, M, by a given standardizer or one fitted on ``df``.

    The input columns are left as they are; returns the frame and the names
    of the added columns, in R, F, M order.
    """
    copied, added = _copied_rfm(df, prefix)
    return (standardizer or fit_standardizer(df, prefix)).transform(copied), added


def kmeans_clusters(
    points: DataFrame, columns: list[str] = RFM, k: int = 3, starts: int = 10, max_iter: int = 300, seed: int = 42
) -> DataFrame:
    """Best of ``starts`` seeded k-means runs; adds ``cluster`` and ``distance``.

    Clusters are renumbered by ascending mean of the first column, and
    ``distance`` is the squared Euclidean distance to the cluster's mean.
    """
    vec = VectorAssembler(inputCols=columns, outputCol="_features").transform(points).persist()

    def fit(i: int):
        model = KMeans(k=k, maxIter=max_iter, seed=seed + i, tol=0.0, featuresCol="_features", predictionCol="_raw").fit(vec)
        return model.summary.trainingCost, i, model

    try:
        workers = max(1, min(starts, points.sparkSession.sparkContext.defaultParallelism))
        with ThreadPoolExecutor(max_workers=workers) as pool:
            fitted = list(pool.map(fit, range(starts)))
        best = min(fitted, key=lambda t: (t[0], t[1]))[2]
        assigned = best.transform(vec).drop("_features")
        means = assigned.groupBy("_raw").agg(*[F.avg(c).alias(f"_m_{c}") for c in columns]).collect()
    finally:
        vec.unpersist()
    order = sorted(means, key=lambda r: (r[f"_m_{columns[0]}"], r["_raw"]))
    renumber = F.create_map(*[x for new, r in enumerate(order) for x in (F.lit(r["_raw"]), F.lit(new))])
    centre = {r["_raw"]: [r[f"_m_{c}"] for c in columns] for r in means}
    dist: Column = F.lit(0.0)
    for j, c in enumerate(columns):
        m = F.create_map(*[x for raw, vals in centre.items() for x in (F.lit(raw), F.lit(vals[j]))])
        dist = dist + F.pow(F.col(c) - F.element_at(m, F.col("_raw")), 2)
    return assigned.select(
        *points.columns, F.element_at(renumber, F.col("_raw")).cast("int").alias("cluster"), dist.alias("distance")
    )


def stand_in_cluster(recency: str = "recency", frequency: str = "frequency") -> Column:
    """A fixed segmentation from raw values, for checks that need no fitted model:
    0 if recency >= 60, else 1 if frequency <= 10, else 2."""
    return (
        F.when(F.col(recency) >= 60, F.lit(0))
        .when(F.col(frequency) <= 10, F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def cluster_profile(
    df: DataFrame, cluster: str = "cluster", columns: list[str] = RFM, places: int = 2
) -> DataFrame:
    """Mean of R, F, M per cluster (named recency, frequency, monetary), rounded
    half-to-even, with the cluster's size.

    Means come from exact decimal sums, so they do not depend on partitioning.
    """
    return df.groupBy(cluster).agg(
        *[round_half_even(exact_mean(c), places).alias(name) for c, name in zip(columns, RFM)],
        F.count(F.lit(1)).alias("customers"),
    )


def _inverse_plus_one(x: Column) -> Column:
    return F.when(x + 1 == 0, F.lit(float("inf"))).otherwise(F.lit(1.0) / (x + 1))


def disengagement_score(r: Column, f: Column, m: Column) -> Column:
    """R + 1/(F+1) + 1/(M+1); a zero denominator gives +infinity."""
    return r + _inverse_plus_one(f) + _inverse_plus_one(m)


def riskiest_cluster(profile: DataFrame, cluster: str = "cluster") -> DataFrame:
    """The cluster with the highest score on its rounded means; ties go to the lowest id."""
    scored = profile.select(
        cluster, disengagement_score(F.col("recency"), F.col("frequency"), F.col("monetary")).alias("score")
    )
    return scored.orderBy(F.desc("score"), F.asc(cluster)).limit(1)


def flag_cluster(df: DataFrame, winner: int, cluster: str = "cluster", name: str = "is_high_risk") -> DataFrame:
    """Adds ``name`` = 1 for rows of the chosen cluster, else 0."""
    return df.withColumn(name, (F.col(cluster) == F.lit(winner)).cast("int"))


class NearestCluster(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Gives rows with z-scored R, F, M the number of the nearest saved cluster mean, and the label that goes with it.

    Adds cluster, distance (squared Euclidean) and is_high_risk; ties go to the lowest number.
    """

    centres = Param(Params._dummy(), "centres", "mean R, F, M of each cluster, one after another", TypeConverters.toListFloat)
    flagged = Param(Params._dummy(), "flagged", "number of the high-risk cluster", TypeConverters.toInt)
    prefix = Param(Params._dummy(), "prefix", "what the names of the z-scored columns start with", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, centres: list[float] | None = None, flagged: int | None = None, prefix: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centres, columns = self.getOrDefault("centres"), [self.getOrDefault("prefix") + c for c in RFM]
        away = [sum(((F.col(c) - F.lit(centres[k + j])) ** 2 for j, c in enumerate(columns)), F.lit(0.0)) for k in range(0, len(centres), len(RFM))]
        placed = dataset.withColumn("_away", F.array(*away)).withColumn("distance", F.array_min("_away"))
        numbered = placed.withColumn("cluster", (F.array_position("_away", F.col("distance")) - 1).cast("int")).drop("_away")
        return flag_cluster(numbered, self.getOrDefault("flagged"))


def fit_label_model(df: DataFrame, starts: int = 10, seed: int = 42, prefix: str = "_z_") -> PipelineModel:
    """The label as a model that can be saved: the standardizer, the cluster means and the high-risk cluster.

    On the customers it was fitted on, ``label_with`` gives the labels of ``high_risk_label``.
    """
    standardizer = fit_standardizer(df, prefix)
    points, zcols = with_standardized_rfm(df, prefix, standardizer)
    path = new_output_dir(df.sparkSession, "stages/clusters")
    kmeans_clusters(points, zcols, starts=starts, seed=seed).select("cluster", *zcols).write.parquet(path)
    clusters = df.sparkSession.read.parquet(path)
    means = clusters.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in zcols]).orderBy("cluster").collect()
    flagged = riskiest_cluster(cluster_profile(clusters, columns=zcols)).first()["cluster"]
    nearest = NearestCluster(centres=[r[c] for r in means for c in zcols], flagged=flagged, prefix=prefix)
    return PipelineModel(stages=[*standardizer.stages, nearest])


def label_with(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds cluster, distance and is_high_risk by a fitted label model; nothing is fitted on ``df``."""
    copied, zcols = _copied_rfm(df, model.stages[-1].getOrDefault("prefix"))
    return model.transform(copied).drop(*zcols)


def high_risk_label(df: DataFrame, starts: int = 10, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Clusters standardised RFM and flags the most disengaged cluster.

    Returns (the input rows with ``cluster``, ``distance`` and
    ``is_high_risk`` added, cluster summary of rounded mean R, F, M in the
    clustering units with each cluster's score). The input columns pass
    through unchanged; the standardised copies exist only for clustering. The
    assignment is written once, and the summary and the rows are read from it.
    """
    points, zcols = with_standardized_rfm(df)
    assigned = kmeans_clusters(points, zcols, starts=starts, seed=seed)
    path = new_output_dir(df.sparkSession, "stages/clusters")
    assigned.write.parquet(path)
    clusters = df.sparkSession.read.schema(assigned.schema).parquet(path)
    summary = cluster_profile(clusters, columns=zcols).withColumn(
        "score", disengagement_score(F.col("recency"), F.col("frequency"), F.col("monetary"))
    )
    winner = riskiest_cluster(summary).first()["cluster"]
    return flag_cluster(clusters, winner).drop(*zcols), summary
