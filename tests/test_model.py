"""Revenue model against a direct minimum-norm least-squares solution."""

import numpy as np
from pyspark.sql import functions as F

from cafecast.operators import model


def _training(spark):
    # Made-up shop-days for the test, with every label block collinear with the intercept.
    rng = np.random.default_rng(7)
    conds, bands = ["clear", "rain", "snow"], ["cold", "mild", "warm"]
    rows = []
    for i in range(120):
        t = float(rng.uniform(-5, 30))
        r = float(rng.choice([0.0, 0.5, 3.0]))
        dow, month = i % 7, i % 12 + 1
        c, b = conds[i % 3], bands[(i // 3) % 3]
        y = 40 + 2.5 * t - 1.5 * r + dow + 0.5 * month + {"clear": 5, "rain": -3, "snow": 0}[c] + float(rng.normal())
        rows.append((t, r, dow, month, c, b, y))
    return spark.createDataFrame(rows, "temperature_mean double, rain_sum double, day_of_week int, month int, "
                                       "weather_condition string, temp_category string, total_revenue double")


def _design(rows, conds, bands):
    return np.array([[r["temperature_mean"], r["rain_sum"], r["day_of_week"], r["month"]]
                     + [1.0 if r["weather_condition"] == c else 0.0 for c in conds]
                     + [1.0 if r["temp_category"] == b else 0.0 for b in bands] for r in rows])


def test_fit_matches_minimum_norm_least_squares(spark):
    train = _training(spark)
    fitted = model.fit_revenue_model(train)
    rows = train.collect()
    x = _design(rows, fitted.conditions, fitted.bands)
    y = np.array([r["total_revenue"] for r in rows])
    xm, ym = x.mean(axis=0), y.mean()
    beta = np.linalg.lstsq(x - xm, y - ym, rcond=None)[0]
    intercept = ym - xm @ beta
    assert np.allclose(fitted.coefficients, beta, atol=1e-6)
    assert abs(fitted.intercept - intercept) < 1e-6

    new = spark.createDataFrame([(10.0, 0.0, 2, 6, "thunderstorm", "freezing"), (20.0, 3.0, 5, 1, "rain", "warm")],
                                "temperature_mean double, rain_sum double, day_of_week int, month int, "
                                "weather_condition string, temp_category string")
    got = [r[0] for r in new.select(fitted.score()).collect()]
    want = intercept + _design(new.collect(), fitted.conditions, fitted.bands) @ beta
    assert np.allclose(got, want, atol=1e-6)

    fitted_values = intercept + x @ beta
    r2 = 1 - ((y - fitted_values) ** 2).sum() / ((y - ym) ** 2).sum()
    row = model.r_squared(train, fitted).first()
    assert row["training_rows"] == 120 and abs(row["r2"] - r2) < 1e-9


def test_unseen_label_adds_nothing_and_scores_are_floored(spark):
    train = _training(spark)
    fitted = model.fit_revenue_model(train)
    block = [b for n, b in zip(fitted.names, fitted.coefficients) if n.startswith("weather_condition=")]
    assert abs(sum(block)) < 1e-8
    scoring = spark.createDataFrame(
        [("2024-12-20", 10.0, 0.0, "foggy", "mild", 4, 12), ("2024-12-21", None, 0.0, "rain", "warm", 5, 12),
         ("2024-12-22", -500.0, 0.0, "rain", "freezing", 6, 12)],
        "date string, temperature_mean double, rain_sum double, weather_condition string, temp_category string, "
        "day_of_week int, month int").withColumn("date", F.col("date").cast("date")) \
        .withColumn("store_location", F.lit("Lantern Wharf"))
    preds = {r["prediction_date"].isoformat(): r["predicted_revenue"]
             for r in model.predict_revenue(scoring, fitted).collect()}
    assert preds["2024-12-21"] is None
    assert preds["2024-12-22"] == 0.0
    assert preds["2024-12-20"] == float(round(preds["2024-12-20"]))


def test_constant_target_gives_null_r2(spark):
    df = spark.createDataFrame([(1.0, 0.0, 1, 1, "clear", "cold", 5.0), (2.0, 1.0, 2, 2, "rain", "mild", 5.0)],
                               "temperature_mean double, rain_sum double, day_of_week int, month int, "
                               "weather_condition string, temp_category string, total_revenue double")
    assert model.r_squared(df, model.fit_revenue_model(df)).first()["r2"] is None
