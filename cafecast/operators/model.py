"""Linear revenue model: training rows, feature encoding, least-squares fit and scoring.

The fit is ordinary least squares with an intercept and no penalty.  One-hot
blocks plus an intercept are collinear, so coefficients are not unique; the
model takes the minimum-norm solution on centred data, under which each
one-hot block's coefficients sum to zero and a label unseen in training adds
nothing.

The heavy part is distributed: Spark computes, per (condition, band) pair,
the row count, means and covariances of the numeric features and the target
in one aggregation.  Only those few rows reach the driver, where they are
combined into the feature covariance matrix whose pseudo-inverse gives the
coefficients.  Scoring and R-squared are column
expressions evaluated by Spark.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.functions.calendar import day_of_week, month_number
from cafecast.functions.labels import temperature_band, weather_condition
from cafecast.functions.money import line_revenue
from cafecast.operators.weather_reports import SUMMARY_KEYS

NUMERIC_FEATURES = ["temperature_mean", "rain_sum", "day_of_week", "month"]
TRAINING_COLUMNS = [*SUMMARY_KEYS, "total_revenue", "day_of_week", "month"]
MODEL_VERSION = "linear_v1"
# Singular values below this fraction of the largest are treated as zero.
PINV_RCOND = 1e-10

# Models of single shops are fitted in tasks; this module travels with them, so executors needn't have it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def training_set(joined: DataFrame) -> DataFrame:
    """One row per shop-day with weather: true revenue (price times quantity) and calendar features."""
    present = F.lit(True)
    for k in SUMMARY_KEYS:
        present = present & F.col(k).isNotNull()
    days = (joined.where(present).groupBy(*SUMMARY_KEYS)
            .agg(F.sum(line_revenue()).cast("double").alias("total_revenue"))
            .where(F.col("total_revenue").isNotNull()))
    return days.select(*SUMMARY_KEYS, "total_revenue",
                       day_of_week("transaction_date").alias("day_of_week"),
                       month_number("transaction_date").alias("month"))


def forecast_scoring_features(forecasts: DataFrame) -> DataFrame:
    """Scoring rows from stored forecasts: plain shop name, rain default 0, labels, calendar parts."""
    return forecasts.select(
        F.substring_index("store_location", ",", 1).alias("store_location"),
        "date", "temperature_mean",
        F.coalesce(F.col("rain_sum"), F.lit(0.0)).alias("rain_sum"),
        weather_condition("weather_code", "cloudy").alias("weather_condition"),
        temperature_band("temperature_mean").alias("temp_category"),
        day_of_week("date").alias("day_of_week"),
        month_number("date").alias("month"),
    )


def label_levels(train: DataFrame, column: str) -> list[str]:
    """Sorted distinct labels of a training column; bounded by the label vocabulary."""
    return sorted(r[0] for r in train.select(column).distinct().collect() if r[0] is not None)


def feature_columns(conditions: list[str], bands: list[str]) -> list[tuple[str, Column]]:
    """Named feature expressions: numeric features, then one indicator per condition and per band."""
    cols = [(f, F.col(f).cast("double")) for f in NUMERIC_FEATURES]
    cols += [(f"weather_condition={c}", F.when(F.col("weather_condition") == c, 1.0).otherwise(0.0))
             for c in conditions]
    cols += [(f"temp_category={b}", F.when(F.col("temp_category") == b, 1.0).otherwise(0.0)) for b in bands]
    return cols


@dataclass
class RevenueModel:
    conditions: list[str]
    bands: list[str]
    intercept: float | None
    coefficients: list[float] = field(default_factory=list)
    training_rows: int = 0
    mean_revenue: float | None = None

    @property
    def names(self) -> list[str]:
        return [n for n, _ in feature_columns(self.conditions, self.bands)]

    def score(self) -> Column:
        """Raw fitted value as a column expression (null before any training row)."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        expr = F.lit(float(self.intercept))
        for (_, col), beta in zip(feature_columns(self.conditions, self.bands), self.coefficients):
            if beta != 0.0:
                expr = expr + col * F.lit(float(beta))
        return expr


@dataclass
class Moments:
    """Size, means and centred cross products of the numeric features and the target, which can be merged."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n, delta = self.n + other.n, other.mean - self.mean
        return Moments(n, self.mean + delta * (other.n / n),
                       self.products + other.products + np.outer(delta, delta) * (self.n * other.n / n))


def _moments_per_label(train: DataFrame, *by: Column) -> DataFrame:
    """Size, means and covariances of the numeric features and the target per ``by`` and label pair."""
    cols = [F.col(c).cast("double") for c in [*NUMERIC_FEATURES, "total_revenue"]]
    present = F.col("weather_condition").isNotNull() & F.col("temp_category").isNotNull()
    return train.where(present).groupBy(*by, "weather_condition", "temp_category").agg(
        F.count(F.lit(1)).alias("n"), F.array(*map(F.avg, cols)).alias("mean"),
        F.array(*[F.covar_pop(a, b) for a in cols for b in cols]).alias("cov"))


def _moments(n: int, mean: list[float], cov: list[float]) -> Moments:
    return Moments(n, np.array(mean), np.array(cov).reshape(len(mean), len(mean)) * n)


def _label_moments(train: DataFrame, by: Column) -> dict:
    """Moments per value of ``by`` and (condition, band) pair.

    Every row of a label pair has the same one-hot features, so these moments
    determine the full feature covariance.  The driver gets one row per value of ``by`` and
    label pair present, bounded by the calendar and the label vocabulary.
    """
    rows = _moments_per_label(train, by.alias("by")).collect()
    found: dict = {}
    for r in sorted(rows, key=lambda r: (r["by"], r["weather_condition"], r["temp_category"])):
        found.setdefault(r["by"], {})[r["weather_condition"], r["temp_category"]] = _moments(r["n"], r["mean"], r["cov"])
    return found


def _fit(groups: dict[tuple[str, str], Moments]) -> RevenueModel:
    """Solve the centred normal equations of the merged label pairs through a pseudo-inverse."""
    conditions, bands = (sorted({labels[i] for labels in groups}) for i in range(2))
    d = len(NUMERIC_FEATURES) + len(conditions) + len(bands)
    if not groups:
        return RevenueModel(conditions, bands, None, [0.0] * d, 0)
    numeric = [*range(len(NUMERIC_FEATURES)), d]
    total = None
    for (condition, band), moments in groups.items():
        whole = Moments(moments.n, np.zeros(d + 1), np.zeros((d + 1, d + 1)))
        whole.mean[numeric] = moments.mean
        whole.mean[len(NUMERIC_FEATURES) + conditions.index(condition)] = 1.0
        whole.mean[len(NUMERIC_FEATURES) + len(conditions) + bands.index(band)] = 1.0
        whole.products[np.ix_(numeric, numeric)] = moments.products
        total = whole if total is None else total + whole
    cov = total.products / total.n
    beta = np.linalg.pinv(cov[:d, :d], rcond=PINV_RCOND, hermitian=True) @ cov[:d, d]
    intercept = float(total.mean[d] - total.mean[:d] @ beta)
    return RevenueModel(conditions, bands, intercept, [float(b) for b in beta], int(total.n), float(total.mean[d]))


def fit_revenue_model(train: DataFrame) -> RevenueModel:
    """Least squares on all training rows, minimum-norm on centred data."""
    return _fit(_label_moments(train, F.lit(0)).get(0, {}))


def backtest(spark: SparkSession, train: DataFrame) -> DataFrame:
    """Score every month but the first with the model fitted on all rows before it.

    One pass takes the moments of every month, which are merged month by month into the models; a second
    scores each row with the model of its month.  Errors are mean absolute differences to the revenue
    of a day, ``baseline_error`` that of the mean revenue of the rows fitted.
    """
    month = F.trunc("transaction_date", "month")
    so_far: dict[tuple[str, str], Moments] = {}
    models = []
    for start, groups in sorted(_label_moments(train, month).items()):
        if so_far:
            fitted = _fit(so_far)
            weights = dict(zip(fitted.names, fitted.coefficients, strict=True))
            models.append((start, fitted.training_rows, fitted.mean_revenue, fitted.intercept, weights))
        for labels, moments in groups.items():
            so_far[labels] = so_far[labels] + moments if labels in so_far else moments
    models = spark.createDataFrame(models, "tested date, training_rows bigint, baseline double, intercept double, "
                                           "weights map<string,double>")

    def weight(name: Column) -> Column:
        return F.coalesce(F.try_element_at("weights", name), F.lit(0.0))

    score = F.col("intercept")
    for feature in NUMERIC_FEATURES:
        score = score + F.col(feature) * weight(F.lit(feature))
    for label in ("weather_condition", "temp_category"):
        score = score + weight(F.concat(F.lit(f"{label}="), label))
    revenue = F.col("total_revenue")
    return train.withColumn("tested", month).join(models, "tested").groupBy(F.col("tested").alias("month")).agg(
        F.max("training_rows").alias("training_rows"), F.count(F.lit(1)).alias("scored_rows"),
        F.avg(revenue).alias("mean_revenue"),
        F.avg(F.abs(F.greatest(score, F.lit(0.0)) - revenue)).alias("model_error"),
        F.avg(F.abs(F.col("baseline") - revenue)).alias("baseline_error"))


def _expected_by_month(months: pd.DataFrame) -> pd.DataFrame:
    """Fit one shop's model on its monthly moments; a month's fitted values add up to its size times their mean."""
    months = months.sort_values(["month", "weather_condition", "temp_category"])
    groups: dict[tuple[str, str], Moments] = {}
    for r in months.itertuples():
        labels, moments = (r.weather_condition, r.temp_category), _moments(r.n, r.mean, r.cov)
        groups[labels] = groups[labels] + moments if labels in groups else moments
    fitted = _fit(groups)
    numeric, labelled = np.split(np.array(fitted.coefficients), [len(NUMERIC_FEATURES)])
    conditions = dict(zip(fitted.conditions, labelled))
    bands = dict(zip(fitted.bands, labelled[len(conditions):]))
    expected = [r.n * (fitted.intercept + r.mean[:-1] @ numeric + conditions[r.weather_condition] + bands[r.temp_category])
                for r in months.itertuples()]
    sums = months.assign(days=months["n"], revenue=[r.n * r.mean[-1] for r in months.itertuples()], expected_revenue=expected)
    return sums.groupby(["store_location", "month"], as_index=False)[["days", "revenue", "expected_revenue"]].sum()


def weather_adjusted_trend(train: DataFrame) -> DataFrame:
    """Revenue of each shop and month beside what the shop's own model expects under the same conditions.

    Each shop's model is fitted on all its rows, so over all months both add up to the same.  Spark sums
    the rows up per shop, month and label pair; a task fits a shop from these sums, whose number is bounded by
    the calendar and the labels, not by rows.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    return _moments_per_label(train, F.col("store_location"), month).groupBy("store_location").applyInPandas(
        _expected_by_month, "store_location string, month date, days bigint, revenue double, expected_revenue double")


def r_squared(train: DataFrame, model: RevenueModel) -> DataFrame:
    """Training rows and R-squared of the fitted values (null when total_revenue is constant).

    One pass: the total sum of squares is the row count times the population
    variance of the target.
    """
    scored = train.select(F.col("total_revenue").alias("y"), model.score().alias("f"))
    stats = scored.agg(F.count(F.lit(1)).alias("training_rows"),
                       F.sum((F.col("y") - F.col("f")) ** 2).alias("ss_res"),
                       (F.count(F.lit(1)) * F.var_pop("y")).alias("ss_tot"))
    r2 = F.when(F.col("ss_tot") > 0, F.lit(1.0) - F.col("ss_res") / F.col("ss_tot"))
    return stats.select(F.col("training_rows").cast("bigint"), r2.cast("double").alias("r2"))


def predict_revenue(scoring: DataFrame, model: RevenueModel) -> DataFrame:
    """Predicted revenue per forecast day: floored at 0, rounded half to even to whole units."""
    raw = model.score()
    missing = F.col("temperature_mean").isNull() | F.col("rain_sum").isNull() | raw.isNull()
    predicted = F.when(missing, F.lit(None)).otherwise(F.bround(F.greatest(raw, F.lit(0.0)), 0))
    return scoring.select(
        F.col("date").alias("prediction_date"), "store_location",
        predicted.cast("double").alias("predicted_revenue"),
        "temperature_mean", "weather_condition", "temp_category", "day_of_week",
        F.lit(MODEL_VERSION).alias("model_version"),
    )


def feature_matrix(train: DataFrame, model: RevenueModel | None = None) -> DataFrame:
    """Each training row with its numeric feature vector (array of doubles)."""
    conditions = model.conditions if model else label_levels(train, "weather_condition")
    bands = model.bands if model else label_levels(train, "temp_category")
    feats = [c for _, c in feature_columns(conditions, bands)]
    return train.select("transaction_date", "store_location", "total_revenue",
                        F.array(*feats).alias("features"))


def coefficient_table(spark: SparkSession, model: RevenueModel) -> DataFrame:
    """The fitted intercept and one coefficient per feature, for inspection."""
    rows = [("intercept", model.intercept)] + list(zip(model.names, model.coefficients))
    return spark.createDataFrame([(t, None if c is None else float(c)) for t, c in rows],
                                 "term string, coefficient double")
