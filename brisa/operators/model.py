"""The baseline forecasting model as a ``pyspark.ml`` pipeline.

Four stages: lag and moving-average features of the target, zero fill,
Yeo-Johnson with standardisation (lambda fitted per feature), and a regressor
predicting the training mean of the target.  All stages save and load with
the standard ML persistence, so a fitted model can be applied to new daily
rows later.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisa.operators.timeseries import window_features
from brisa.operators.transforms import fit_power_lambda, unpivot_numeric, yeo_johnson

SIZES = [2, 3, 5, 7]


class _Cols(Params):
    inputCol = Param(Params._dummy(), "inputCol", "target column", TypeConverters.toString)
    orderCol = Param(Params._dummy(), "orderCol", "time order column", TypeConverters.toString)
    featureCols = Param(Params._dummy(), "featureCols", "feature columns", TypeConverters.toListString)


class WindowFeatures(Transformer, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``{col}_rm_k`` and ``{col}_lag_k`` for each size (one window pass)."""

    sizes = Param(Params._dummy(), "sizes", "window sizes and lags", TypeConverters.toListInt)

    @keyword_only
    def __init__(self, inputCol: str = "price", orderCol: str = "day", sizes: list[int] | None = None):
        super().__init__()
        self._setDefault(inputCol="price", orderCol="day", sizes=SIZES)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def output_columns(self) -> list[str]:
        c, ks = self.getOrDefault("inputCol"), self.getOrDefault("sizes")
        return [f"{c}_rm_{k}" for k in ks] + [f"{c}_lag_{k}" for k in ks]

    def _transform(self, df: DataFrame) -> DataFrame:
        ks = self.getOrDefault("sizes")
        return window_features(df, self.getOrDefault("inputCol"), ks, ks, order_col=self.getOrDefault("orderCol"))


class ZeroFill(Transformer, _Cols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls in the feature columns with 0."""

    @keyword_only
    def __init__(self, featureCols: list[str] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault("featureCols")
        return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


class _YJParams(_Cols):
    lambdas = Param(Params._dummy(), "lambdas", "fitted lambda per feature", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "mean of the transform per feature", TypeConverters.toListFloat)
    sds = Param(Params._dummy(), "sds", "population sd of the transform per feature", TypeConverters.toListFloat)


class YeoJohnsonStandardizer(Estimator, _YJParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a Yeo-Johnson lambda per feature (maximum likelihood) and the
    moments of the transformed values; the model transforms and standardises."""

    @keyword_only
    def __init__(self, featureCols: list[str] | None = None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "YeoJohnsonModel":
        cols = self.getOrDefault("featureCols")
        long = unpivot_numeric(df, [], cols)
        lambdas = fit_power_lambda(long, ["column_name"], "value")
        with_lam = long.join(lambdas.select("column_name", "lambda"), "column_name")
        g = yeo_johnson(F.col("value"), F.col("lambda"))
        moments = with_lam.groupBy("column_name", "lambda").agg(
            F.avg(g).alias("m"), F.stddev_pop(g).alias("s")
        )
        # One small row per feature: the fitted parameters live in the model.
        fitted = {r["column_name"]: r for r in moments.collect()}
        model = YeoJohnsonModel(
            featureCols=cols,
            lambdas=[float(fitted[c]["lambda"]) for c in cols],
            means=[float(fitted[c]["m"]) for c in cols],
            sds=[float(fitted[c]["s"]) for c in cols],
        )
        return model._copyValues(model)


class YeoJohnsonModel(Model, _YJParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, featureCols=None, lambdas=None, means=None, sds=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def fitted(self) -> list[tuple[str, float]]:
        return list(zip(self.getOrDefault("featureCols"), self.getOrDefault("lambdas")))

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault("featureCols")
        lam, m, s = (self.getOrDefault(p) for p in ("lambdas", "means", "sds"))
        out = {}
        for c, lc, mc, sc in zip(cols, lam, m, s):
            g = yeo_johnson(F.col(c).cast("double"), F.lit(lc))
            out[c] = F.lit(0.0) if sc == 0 else (g - F.lit(mc)) / F.lit(sc)
        return df.withColumns(out)


class _MeanParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "target column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    mean = Param(Params._dummy(), "mean", "training mean of the target", TypeConverters.toFloat)


class MeanBaseline(Estimator, _MeanParams, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts the training mean of the label for every row."""

    @keyword_only
    def __init__(self, labelCol: str = "price", predictionCol: str = "prediction"):
        super().__init__()
        self._setDefault(labelCol="price", predictionCol="prediction")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, df: DataFrame) -> "MeanBaselineModel":
        mean = df.agg(F.avg(self.getOrDefault("labelCol"))).first()[0]
        return MeanBaselineModel(
            labelCol=self.getOrDefault("labelCol"),
            predictionCol=self.getOrDefault("predictionCol"),
            mean=float(mean),
        )


class MeanBaselineModel(Model, _MeanParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, labelCol=None, predictionCol=None, mean=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOrDefault("predictionCol"), F.lit(self.getOrDefault("mean")))


def baseline_pipeline(target: str = "price", order_col: str = "day", sizes: list[int] = SIZES) -> Pipeline:
    """Features, zero fill, Yeo-Johnson with standardisation, mean regressor."""
    feats = WindowFeatures(inputCol=target, orderCol=order_col, sizes=sizes)
    cols = feats.output_columns()
    return Pipeline(
        stages=[
            feats,
            ZeroFill(featureCols=cols),
            YeoJohnsonStandardizer(featureCols=cols),
            MeanBaseline(labelCol=target),
        ]
    )
