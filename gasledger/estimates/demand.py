"""Regional gas demand as a function of the weather."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from gasledger.estimates.lines import with_fitted_line
from gasledger.functions.columns import exprs
from gasledger.functions.numbers import finite_or_null
from gasledger.operators.links import explode_link_endpoints
from gasledger.operators.skew import fan_out

LINK = ("pubob_id", "weather_id")
MIN_FIT_DAYS = 10
MIN_TRAINING_DAYS = 20


def join_weather_and_demand(current: DataFrame, links: DataFrame) -> DataFrame:
    """Return the weather index ``x`` and demand ``y`` per weather link and day with both values."""
    return (
        fan_out(current, explode_link_endpoints(links, "weather"))
        .groupBy(*exprs("from_id AS pubob_id", "to_id AS weather_id"), "gas_day")
        .agg(
            F.max(when(col("is_linked"), finite_or_null("value_raw"))).alias("x"),
            expr("max(value_mcm) FILTER (WHERE NOT is_linked) AS y"),
        )
        .where("x IS NOT NULL AND y IS NOT NULL")
    )


def fit_weather_regression(
    observations: DataFrame, min_days: int = MIN_FIT_DAYS
) -> DataFrame:
    """Fit an ordinary least-squares regression per link, without removing outliers."""
    return (
        observations.groupBy(*LINK)
        .agg(
            *exprs(
                "count(*) AS days",
                "regr_slope(y, x) AS slope",
                "regr_intercept(y, x) AS intercept",
                "IF(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared",
                "min(x) < max(x) AS varies",
            )
        )
        .where(col("varies") & (col("days") >= min_days))
        .drop("varies")
    )


def forecast_demand(
    observations: DataFrame, test_from: date, min_days: int = MIN_TRAINING_DAYS
) -> DataFrame:
    """Predict demand from weather and a weekend flag, splitting train and test at ``test_from``."""
    examples = observations.withColumn("training", col("gas_day") < test_from)
    return (
        with_fitted_line(examples, LINK, kind_of_day="weekday(gas_day) >= 5")
        .where(~col("training") & (col("examples") >= min_days))
        .selectExpr(
            *LINK,
            "gas_day",
            "y AS actual_mcm",
            "usual_y AS baseline_mcm",
            "fitted AS predicted_mcm",
        )
    )


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the forecast and the baseline."""
    return predictions.where("actual_mcm != 0").selectExpr(
        "percentile_approx(abs(predicted_mcm / actual_mcm - 1), 0.5) AS model_error",
        "percentile_approx(abs(baseline_mcm / actual_mcm - 1), 0.5) AS baseline_error",
    )
