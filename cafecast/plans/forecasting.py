"""Revenue model jobs: training rows, fit, R-squared, predictions and the prediction pages.

The model is refit on every run on all training rows (no hold-out) and every
stored forecast day is scored, past days included.  ``daily_revenue_forecast``
replaces the prediction table whole on each run; the prediction pages read the
same predictions without republishing them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.functions.calendar import weekday_name
from cafecast.functions.text import location_key
from cafecast.operators import model
from cafecast.plans.history import joined_sales_weather
from cafecast.plans.live import (
    LiveRun,
    ingest_forecasts,
    land_sales,
    live_revenue,
    live_run,
    route_sales,
    stored_forecasts,
)
from cafecast.session import materialize, run_folder
from cafecast.sources import tables

log = logging.getLogger(__name__)


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.training_set(joined_sales_weather(spark, data_dir))


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, written once: the fit, R-squared and scoring all read them."""
    return materialize(spark, training_set(spark, data_dir), "training-set")


def forecast_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.forecast_scoring_features(stored_forecasts(spark, data_dir))


def model_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_matrix(_training(spark, data_dir))


def revenue_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = model.fit_revenue_model(_training(spark, data_dir))
    return model.coefficient_table(spark, fitted)


def revenue_model_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _training(spark, data_dir)
    return model.r_squared(train, model.fit_revenue_model(train))


def revenue_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model's and a plain average's revenue are off in each month that neither had seen."""
    return model.backtest(spark, _training(spark, data_dir))


def weather_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue of each shop beside what it usually earns under the same weather."""
    return model.weather_adjusted_trend(training_set(spark, data_dir))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted revenue for every stored forecast day, from a model fitted on all history shop-days."""
    fitted = model.fit_revenue_model(_training(spark, data_dir))
    return model.predict_revenue(forecast_scoring_features(spark, data_dir), fitted)


def publish_predictions(spark: SparkSession, data_dir: str, forecasts: DataFrame, path: str) -> None:
    """Fit on all history shop-days, score every forecast day and replace the prediction table at ``path``.

    A table that already holds these predictions stays as it is.  R-squared on the training rows is
    reported in the log.
    """
    train = _training(spark, data_dir)
    fitted = model.fit_revenue_model(train)
    r2 = model.r_squared(train, fitted).first()
    log.info("revenue model fitted on %s rows, R-squared %s", r2["training_rows"], r2["r2"])
    new = model.predict_revenue(model.forecast_scoring_features(forecasts), fitted)
    if tables.table_exists(spark, path):
        new = materialize(spark, new, "predictions")
        if tables.same_content(new, tables.read_output(spark, path).drop("created_at")):
            return
    tables.replace(spark, new.withColumn("created_at", F.current_timestamp()), path)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted revenue of every stored forecast day, after replacing the prediction table."""
    path = f"{run_folder(spark, 'predictions')}/sales_prediction"
    publish_predictions(spark, data_dir, stored_forecasts(spark, data_dir), path)
    return tables.read_output(spark, path).drop("created_at")


def refresh_live(spark: SparkSession, data_dir: str, root: str) -> LiveRun:
    """Run the five live jobs in dependency order on the tables and checkpoints below ``root``.

    Each job takes up what has arrived since its last run and leaves its tables alone if nothing has, so
    a run that stopped midway is finished by the next one.
    """
    run = LiveRun(root.rstrip("/"))
    ingest_forecasts(spark, data_dir, run)
    land_sales(spark, data_dir, run)
    route_sales(spark, run)
    live_revenue(spark, run)
    publish_predictions(spark, data_dir, tables.read_output(spark, run.forecasts), run.predictions)
    return run


def live_feeds_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring every live table up to date; one row per table with its row count.

    Give a lasting ``root`` to continue from one run to the next; without one, all messages are taken anew.
    """
    run = refresh_live(spark, data_dir, root or run_folder(spark, "live-refresh"))
    written = {"weather_forecast": tables.read_output(spark, run.forecasts), "raw_sales": spark.read.parquet(run.raw),
               "curated_sales": spark.read.parquet(run.curated), "rejected_sales": spark.read.parquet(run.rejects),
               "live_store_day_revenue": tables.read_output(spark, run.revenue),
               "sales_prediction": tables.read_output(spark, run.predictions)}
    counts = [(name, tables.row_count(table)) for name, table in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _with_weekday(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("weekday", weekday_name("prediction_date"))


def prediction_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _with_weekday(predictions(spark, data_dir))
    return preds.select("prediction_date", "weekday", "store_location",
                        F.round("predicted_revenue", 2).alias("predicted_revenue"), "temperature_mean",
                        "weather_condition", "temp_category", "day_of_week") \
        .orderBy("prediction_date", "store_location")


def _mean_prediction() -> F.Column:
    return F.round(F.avg("predicted_revenue"), 2).alias("avg_predicted_revenue")


def predicted_by_weekday_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _with_weekday(predictions(spark, data_dir))
    return preds.groupBy("weekday", "day_of_week", "weather_condition").agg(_mean_prediction()) \
        .orderBy("day_of_week", "weather_condition")


def predicted_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = _with_weekday(predictions(spark, data_dir))
    return preds.groupBy("weekday", "day_of_week").agg(_mean_prediction()).orderBy("day_of_week")


def predicted_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = predictions(spark, data_dir)
    return preds.groupBy("weather_condition").agg(_mean_prediction()) \
        .orderBy(F.col("avg_predicted_revenue").desc_nulls_last(), "weather_condition")


def predicted_vs_actual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prediction beside the revenue the live stream recorded for that shop and day."""
    preds = predictions(spark, data_dir)
    run = live_run(spark, data_dir, stages=3)
    actual = (tables.read_output(spark, run.revenue)
              .groupBy(location_key("store_location").alias("_key"), F.col("transaction_date").alias("_date"))
              .agg(F.sum("revenue_per_day").cast("decimal(38,2)").alias("actual_revenue")))
    joined = preds.join(actual, (location_key(preds["store_location"]) == actual["_key"])
                        & (preds["prediction_date"] == actual["_date"]), "left")
    error = F.col("actual_revenue").cast("double") - F.col("predicted_revenue")
    return joined.select("store_location", "prediction_date", "predicted_revenue", "actual_revenue",
                         error.alias("error"))
