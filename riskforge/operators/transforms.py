"""Fitted column transforms: median imputation and z-scoring.

Both are ``pyspark.ml`` estimators whose fitted statistics live in params,
so they can sit in a saved ``PipelineModel`` and be applied unchanged to new
data. Fitting is one or two aggregation passes; transforming is a
projection, so it adds no shuffle.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.functions.numeric import nan_to_null
from riskforge.operators.quantiles import approx_quantiles, exact_quantiles


class _ImputerParams(HasInputCols):
    excludeCols = Param(
        Params._dummy(),
        "excludeCols",
        "when inputCols is unset, every column but these is imputed",
        TypeConverters.toListString,
    )
    relativeError = Param(
        Params._dummy(),
        "relativeError",
        "0 for exact medians; otherwise the rank error allowed, as a share of the count",
        TypeConverters.toFloat,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(relativeError=0.0, excludeCols=[])

    def resolved_columns(self, dataset: DataFrame) -> list[str]:
        if self.isSet(self.inputCols):
            return self.getInputCols()
        excluded = set(self.getOrDefault("excludeCols"))
        return [c for c in dataset.columns if c not in excluded]


class MedianImputer(Estimator, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fills NULLs with each column's median; every input column becomes double.

    Exact medians (the default) average the two middle values of an even
    count. A column with no value at all is filled with 0.
    """

    @keyword_only
    def __init__(
        self, *, inputCols: list[str] | None = None, excludeCols: list[str] | None = None, relativeError: float = 0.0
    ) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = self.resolved_columns(dataset)
        clean = dataset.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in cols])
        err = self.getOrDefault("relativeError")
        if err > 0:
            qs = approx_quantiles(clean, cols, [0.5], accuracy=max(1, int(round(1.0 / err))))
        else:
            qs = exact_quantiles(clean, cols, [0.5])
        medians = [0.0 if qs[c][0] is None else float(qs[c][0]) for c in cols]
        return self._copyValues(MedianImputerModel(inputCols=cols, medians=medians))


class MedianImputerModel(Model, _ImputerParams, DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "fill value per input column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, medians: list[float] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def fill_values(self) -> dict[str, float]:
        return dict(zip(self.getInputCols(), self.getOrDefault("medians")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fills = self.fill_values()
        return dataset.select(
            *[
                F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(fills[c])).alias(c) if c in fills else F.col(c)
                for c in dataset.columns
            ]
        )


class PopulationScaler(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores columns with the population deviation (divisor n).

    A column whose non-null values are all equal becomes 0 on those rows.
    NULLs stay NULL; other columns pass through unchanged.
    """

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        row = dataset.agg(*aggs).first()
        means, sds = [], []
        for i in range(len(cols)):
            constant = row[f"lo{i}"] is None or row[f"lo{i}"] == row[f"hi{i}"]
            means.append(0.0 if row[f"m{i}"] is None else float(row[f"m{i}"]))
            sds.append(0.0 if constant else float(row[f"s{i}"]))
        return self._copyValues(PopulationScalerModel(means=means, stds=sds))


class PopulationScalerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted mean per column", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviation per column; 0 for constant", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, means: list[float] | None = None, stds: list[float] | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stats = {
            c: (m, s)
            for c, m, s in zip(self.getInputCols(), self.getOrDefault("means"), self.getOrDefault("stds"))
        }
        out = []
        for c in dataset.columns:
            if c not in stats:
                out.append(F.col(c))
                continue
            m, s = stats[c]
            x = F.col(c).cast("double")
            scaled = (x - F.lit(m)) / F.lit(s) if s > 0 else F.when(x.isNotNull(), F.lit(0.0))
            out.append(scaled.alias(c))
        return dataset.select(*out)
