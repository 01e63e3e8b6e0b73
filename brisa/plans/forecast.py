"""Mean-baseline forecasting of daily revenue: fit, horizon and holdout score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisa.operators.relational import with_scalars
from brisa.plans.series import daily_revenue
from brisa.sources.tables import written

HORIZON = 60


def fit_mean_baseline(daily: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The mean-value model per series: ``(*by, n_days, first_day, last_day, fitted_mean)``."""
    return daily.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.avg("price").alias("fitted_mean"),
    )


def forecast_days(model: DataFrame, by: tuple[str, ...] = (), horizon: int = HORIZON) -> DataFrame:
    """``horizon`` rows per series after its last day, each predicting the fitted mean."""
    return model.select(
        *by,
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("day"),
        F.col("fitted_mean").alias("forecast"),
    )


def mean_baseline_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    by = ("channel_fixed",)
    return fit_mean_baseline(daily_revenue(spark, folder, by), by)


def forecast_horizon_60d(spark: SparkSession, folder: str) -> DataFrame:
    """The mean baseline's next 60 days, saved as a table."""
    return written(forecast_days(fit_mean_baseline(daily_revenue(spark, folder))), "forecast")


def forecast_by_channel_60d(spark: SparkSession, folder: str) -> DataFrame:
    by = ("channel_fixed",)
    return forecast_days(fit_mean_baseline(daily_revenue(spark, folder, by), by), by)


def holdout_metrics(daily: DataFrame, by: tuple[str, ...] = (), test_days: int = HORIZON) -> DataFrame:
    """Score the mean baseline on each series' last ``test_days`` dates.

    The prediction is the mean of the earlier (training) dates only; MAE,
    RMSE and MAPE (over non-zero actuals, in percent) are one aggregate."""
    from pyspark.sql import Window

    w = Window.partitionBy(*by) if by else Window.partitionBy()
    ranked = daily.withColumn("__from_end", F.row_number().over(w.orderBy(F.col("day").desc())))
    is_test = F.col("__from_end") <= test_days
    fitted = ranked.withColumn("__pred", F.avg(F.when(~is_test, F.col("price"))).over(w))
    err = F.col("price") - F.col("__pred")
    return fitted.groupBy(*by).agg(
        F.count_if(~is_test).cast("long").alias("n_train"),
        F.count_if(is_test).cast("long").alias("n_test"),
        F.avg(F.when(is_test, F.abs(err))).alias("mae"),
        F.sqrt(F.avg(F.when(is_test, err * err))).alias("rmse"),
        (100.0 * F.avg(F.when(is_test & (F.col("price") != 0), F.abs(err) / F.abs(F.col("price"))))).alias("mape"),
    )


def forecast_holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return holdout_metrics(daily_revenue(spark, folder))


def baseline_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the four-stage baseline pipeline on the daily revenue table, save
    it, load it back and report, per feature, its lambda and the prediction
    the loaded model gives on the daily rows."""
    from pyspark.ml import PipelineModel

    from brisa.operators.model import baseline_pipeline
    from brisa.session import fresh_path

    daily = daily_revenue(spark, folder)
    fitted = baseline_pipeline().fit(daily)
    path = fresh_path(spark, "baseline-model")
    fitted.write().overwrite().save(path)
    model = PipelineModel.load(path)
    scored = model.transform(daily)
    prediction = scored.agg(F.max("prediction").alias("prediction"))
    lambdas = spark.createDataFrame(model.stages[2].fitted(), "feature string, lambda double")
    return with_scalars(lambdas, prediction).select("feature", "lambda", "prediction")


def revenue_model_forecast_60d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue for the next 60 days from its trend and seasons, and the same for the
    last 60 days as if they were not known yet, beside the mean baseline."""
    from brisa.operators.seasonal import forecast_series

    return forecast_series(daily_revenue(spark, folder), HORIZON)
