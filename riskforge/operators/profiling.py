"""Profiles of a transaction table: the numbers behind the usual EDA charts.

Every profile is one or two aggregation passes over the table. Results are
small (one row per column, bin, flag value or day) and are built as
DataFrames; nothing but per-column statistics reaches the driver. NaN in a
double column counts as missing everywhere, as an empty string does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskforge.functions.numeric import is_floating, nan_to_null, numeric_columns, present
from riskforge.functions.timestamps import utc_date
from riskforge.operators.quantiles import approx_quantiles, exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def _inline(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark type name, present values, and the table's row count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(present(f.name, is_floating(f.dataType))).alias(f"_p{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("spark_type"),
            F.col(f"_p{i}").alias("present"),
            F.col("_total").alias("total_rows"),
        )
        for i, f in enumerate(fields)
    ]
    return _inline(one, structs)


def missing_report(df: DataFrame) -> DataFrame:
    """Missing count and percentage for each column that has missing values."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count_if(~present(f.name, is_floating(f.dataType))).alias(f"_m{i}") for i, f in enumerate(fields)
    ]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"), F.col("_total").alias("_total"))
        for i, f in enumerate(fields)
    ]
    return (
        _inline(one, structs)
        .where(F.col("missing") > 0)
        .select("column_name", "missing", (F.lit(100.0) * F.col("missing") / F.col("_total")).alias("percent"))
        .orderBy(F.desc("percent"), "column_name")
    )


def _describe(df: DataFrame, columns: list[str] | None, quantiles) -> DataFrame:
    spark = df.sparkSession
    cols = columns if columns is not None else numeric_columns(df.schema)
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    stats = clean.agg(*aggs).first() if cols else None
    qs = quantiles(clean, cols, QUARTILES)
    rows = [
        (c, stats[f"n{i}"], stats[f"mean{i}"], stats[f"std{i}"], stats[f"min{i}"], *qs[c], stats[f"max{i}"])
        for i, c in enumerate(cols)
    ]
    schema = (
        "column_name string, count bigint, mean double, std double, min double, "
        "q25 double, q50 double, q75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per numeric column."""
    return _describe(df, columns, exact_quantiles)


def approx_describe(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """describe_numeric with quartiles from one approximate pass (rank error count / accuracy)."""
    return _describe(df, columns, lambda d, c, p: approx_quantiles(d, c, p, accuracy))


def amount_histogram(df: DataFrame, column: str = "Amount", bins: int = 50) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed, empty bins kept.

    When every value is the same the range is widened by 0.5 on each side.
    """
    spark = df.sparkSession
    values = df.select(nan_to_null(F.col(column).cast("double")).alias("v")).where(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lower double, upper double, transactions bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = values.groupBy(
        F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int").alias("bin")
    ).agg(F.count(F.lit(1)).alias("transactions"))
    edges = spark.range(bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(width)).alias("upper"),
    )
    # At most `bins` count rows, so broadcasting them is bounded.
    return edges.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("transactions", F.lit(0).cast("long")).alias("transactions")
    )


def fraud_balance(df: DataFrame, flag: str = "FraudResult") -> DataFrame:
    """Rows per non-null flag value and their share of all rows (NULL flags in the denominator)."""
    counts = df.groupBy(flag).agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the few flag values only.
    total = F.sum("rows").over(Window.partitionBy())
    return (
        counts.select(flag, "rows", (F.lit(100.0) * F.col("rows") / total).alias("percent"))
        .where(F.col(flag).isNotNull())
    )


def amount_by_flag(df: DataFrame, flag: str = "FraudResult", column: str = "Amount") -> DataFrame:
    """Mean of the non-missing amounts per non-null flag value."""
    return (
        df.where(F.col(flag).isNotNull())
        .groupBy(flag)
        .agg(F.avg(nan_to_null(column)).alias("mean_amount"))
    )


def daily_volume(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Rows per UTC calendar date of the event time; days without rows are absent."""
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(utc_date(time_col).alias("date"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair over the rows where both are present.

    Each unordered pair is aggregated once and reported in both orders, so
    the matrix is exactly symmetric. A pair with fewer than two rows or a
    constant side gives NULL; the diagonal is 1 wherever it is defined.
    """
    cols = columns if columns is not None else numeric_columns(df.schema)
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
    aggs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            sxx = F.regr_sxx(F.col(b), F.col(a))
            syy = F.regr_syy(F.col(b), F.col(a))
            if i == j:
                corr = F.when(sxx > 0, F.lit(1.0))
            else:
                corr = F.try_divide(F.regr_sxy(F.col(b), F.col(a)), F.sqrt(sxx * syy))
            aggs.append(nan_to_null(corr).alias(f"c{i}_{j}"))
    one = clean.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            structs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{lo}_{hi}").alias("corr")))
    return _inline(one, structs)


def _boxplot(df: DataFrame, columns: list[str], quantiles) -> DataFrame:
    spark = df.sparkSession
    clean = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    qs = quantiles(clean, columns, QUARTILES)
    aggs = []
    fences = {}
    for i, c in enumerate(columns):
        q1, _, q3 = qs[c]
        if q1 is None:
            continue
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        fences[c] = (lo, hi)
        v = F.col(c)
        aggs += [
            F.min(F.when(v >= F.lit(lo), v)).alias(f"lw{i}"),
            F.max(F.when(v <= F.lit(hi), v)).alias(f"uw{i}"),
            F.count_if((v < F.lit(lo)) | (v > F.lit(hi))).alias(f"o{i}"),
        ]
    stats = clean.agg(*aggs).first() if aggs else None
    rows = []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        if c in fences:
            rows.append((c, q1, med, q3, stats[f"lw{i}"], stats[f"uw{i}"], stats[f"o{i}"]))
        else:
            rows.append((c, None, None, None, None, None, 0))
    schema = (
        "column_name string, q1 double, median double, q3 double, "
        "lower_whisker double, upper_whisker double, outliers bigint"
    )
    return spark.createDataFrame(rows, schema)


def boxplot_outliers(df: DataFrame, columns: list[str] = ("Amount", "Value")) -> DataFrame:
    """Exact quartiles, 1.5 IQR fences, whiskers at the furthest values inside them, outlier counts."""
    return _boxplot(df, list(columns), exact_quantiles)


def approx_boxplot(df: DataFrame, columns: list[str] = ("Amount", "Value"), accuracy: int = 10_000) -> DataFrame:
    """boxplot_outliers with approximate quartiles; fences, whiskers and counts follow exactly from them."""
    return _boxplot(df, list(columns), lambda d, c, p: approx_quantiles(d, c, p, accuracy))


def global_profiles(
    df: DataFrame, columns: list[str] | None = None, boxplot_columns: list[str] = ("Amount", "Value")
) -> dict[str, DataFrame]:
    """Overview, missing report, describe statistics and correlations from ONE aggregation pass, and boxplots.

    The first four profiles are all global aggregates over the same rows, so
    they share a single scan; only the quartiles, which need their own passes,
    are computed separately, and the boxplots use the same ones. Returns
    DataFrames shaped like ``table_overview``, ``missing_report``,
    ``describe_numeric``, ``correlation_matrix`` and ``boxplot_outliers``;
    boxplots cover those of ``boxplot_columns`` that are profiled.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    cols = columns if columns is not None else numeric_columns(df.schema)
    clean = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(present(f.name, is_floating(f.dataType))).alias(f"_p{i}") for i, f in enumerate(fields)]
    for i, c in enumerate(cols):
        v = clean[c]
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            x, y = clean[a], clean[cols[j]]
            sxx = F.regr_sxx(y, x)
            corr = F.when(sxx > 0, F.lit(1.0)) if i == j else F.try_divide(F.regr_sxy(y, x), F.sqrt(sxx * F.regr_syy(y, x)))
            aggs.append(nan_to_null(corr).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    total = row["_total"]
    overview = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), row[f"_p{i}"], total) for i, f in enumerate(fields)],
        "position int, column_name string, spark_type string, present bigint, total_rows bigint",
    )
    missing = spark.createDataFrame(
        [
            (f.name, total - row[f"_p{i}"], 100.0 * (total - row[f"_p{i}"]) / total)
            for i, f in enumerate(fields)
            if total - row[f"_p{i}"] > 0
        ],
        "column_name string, missing bigint, percent double",
    )
    qs = exact_quantiles(df.select(*[clean[c].alias(c) for c in cols]), cols, QUARTILES)
    describe = spark.createDataFrame(
        [
            (c, row[f"n{i}"], row[f"mean{i}"], row[f"std{i}"], row[f"min{i}"], *qs[c], row[f"max{i}"])
            for i, c in enumerate(cols)
        ],
        "column_name string, count bigint, mean double, std double, min double, "
        "q25 double, q50 double, q75 double, max double",
    )
    correlation = spark.createDataFrame(
        [(a, b, row[f"c{min(i, j)}_{max(i, j)}"]) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "col_a string, col_b string, corr double",
    )
    boxplot = _boxplot(df, [c for c in boxplot_columns if c in cols], lambda *_: qs)
    return {"overview": overview, "missing": missing, "describe": describe, "correlation": correlation, "boxplot": boxplot}
