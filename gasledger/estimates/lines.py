"""Linear regression that is robust to occasional values reported in the wrong unit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# A value is an outlier beyond this multiple of the 90th percentile deviation from the median.
OUTLIER_FACTOR = 4
# Ratio between adjacent units; mixing them up is the most common cause of outliers.
UNIT_STEP = 1000


def with_fitted_line(
    df: DataFrame, series_keys: Sequence[str], kind_of_day: str = "true"
) -> DataFrame:
    """Add ``fitted``, from a per-series regression of ``y`` on ``x`` over the ``training`` rows.

    Also adds the training rows' count (``examples``) and median (``usual_y``). The boolean SQL
    expression ``kind_of_day`` splits days into two groups with a shared slope and separate
    intercepts. A series has one row per day, so all windows share one small partition.
    """
    series_window = f"OVER (PARTITION BY {', '.join(series_keys)})"
    day_group_window = f"OVER (PARTITION BY {', '.join(series_keys)}, {kind_of_day})"

    def outlier_threshold_expr(column: str) -> str:
        deviation = f"IF(training, abs({column} - usual_{column}), NULL)"
        return f"{OUTLIER_FACTOR} * percentile({deviation}, 0.9) {series_window} AS reach_{column}"

    def inlier_mean_expr(column: str) -> str:
        mean = f"avg(IF(sound, {column}, NULL))"
        return f"coalesce({mean} {day_group_window}, {mean} {series_window}, usual_{column}) AS mean_{column}"

    corrected_x = f"""
        CASE WHEN abs(x - usual_x) <= reach_x THEN x
             WHEN abs(x / {UNIT_STEP} - usual_x) <= reach_x THEN x / {UNIT_STEP}
             ELSE usual_x END"""
    return (
        df.selectExpr(
            "*",
            f"count(IF(training, 1, NULL)) {series_window} AS examples",
            f"percentile(IF(training, x, NULL), 0.5) {series_window} AS usual_x",
            f"percentile(IF(training, y, NULL), 0.5) {series_window} AS usual_y",
        )
        .selectExpr("*", outlier_threshold_expr("x"), outlier_threshold_expr("y"))
        .selectExpr(
            "*",
            "training AND abs(x - usual_x) <= reach_x AND abs(y - usual_y) <= reach_y AS sound",
        )
        .selectExpr("*", inlier_mean_expr("x"), inlier_mean_expr("y"))
        .selectExpr(
            "*",
            f"regr_slope(y - mean_y, IF(sound, x - mean_x, NULL)) {series_window} AS slope",
        )
        .selectExpr(
            *df.columns,
            "examples",
            "usual_y",
            f"mean_y + coalesce(slope, 0D) * ({corrected_x} - mean_x) AS fitted",
        )
    )
