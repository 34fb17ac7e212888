"""Correlate prices with the balance and its components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, date_add, explode, expr, lit, rank, sequence

from gasledger.functions.numbers import (
    CUBIC_METRE_PLACES,
    display_round,
    finite_or_null,
)
from gasledger.operators.revisions import get_current_figures
from gasledger.operators.skew import join_daily, lookup
from gasledger.workspace import eager_checkpoint

MAX_LAG_DAYS = 7
PAIRS_PER_TASK = 200_000

_CORRELATION_DECIMALS = 6


def get_current_prices(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the current ``(price_id, gas_day, price)`` rows in each item's published unit."""
    current = get_current_figures(log, catalogue.where("category = 'Price'"))
    prices = current.select("pubob_id", "gas_day", finite_or_null("value_raw"))
    return prices.toDF("price_id", "gas_day", "price").where("price IS NOT NULL")


def get_driver_values(breakdown: DataFrame, balance: DataFrame) -> DataFrame:
    """Return ``(gas_day, driver, side, mcm)`` for components and the balance on complete days."""
    complete = balance.where("complete")
    components = join_daily(breakdown, complete, "left_semi")
    drivers = components.selectExpr(
        "gas_day", "component AS driver", "side", "volume_mcm AS mcm"
    )
    drivers = drivers.union(
        complete.selectExpr("gas_day", "'balance'", "NULL", "balance_mcm")
    )
    return drivers.withColumn("mcm", display_round("mcm", CUBIC_METRE_PLACES))


def _centred_rank(name: str, group_key: Sequence[str]) -> Column:
    """Return the mean-centred average rank per group, doubled so tied ranks remain integers."""
    window = Window.partitionBy(*group_key).orderBy(name)
    min_rank = rank().over(window)
    max_rank = count("*").over(window)
    return min_rank + max_rank - count("*").over(Window.partitionBy(*group_key)) - 1


def rank_correlation(
    pairs: DataFrame, group_key: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute the number of ``pairs`` and Spearman's ``rank_correlation`` per group.

    The correlation is null if either column is constant. All sums use integers, so results do not
    depend on summation order.
    """
    ranks = pairs.select(
        *group_key, *(_centred_rank(name, group_key) for name in (x_col, y_col))
    )
    correlation = expr("try_divide(sum(x * y), sqrt(double(sum(x * x)) * sum(y * y)))")
    return (
        ranks.toDF(*group_key, "x", "y")
        .groupBy(*group_key)
        .agg(count("*").alias("pairs"), correlation.alias("rank_correlation"))
    )


def correlate_price_drivers(
    prices: DataFrame, drivers: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Compute the rank correlation of each price with each driver at lags 0 to ``max_lag_days``.

    Gaps are never filled. A group has at most one pair per calendar day. Prices are shuffled before
    the fan-out join with the lagged drivers, and not again if the drivers can be broadcast. The
    task count is based on the number of pairs, as Spark would use only the small input size.
    """
    lagged = drivers.withColumn(
        "lag_days", explode(sequence(lit(0), lit(max_lag_days)))
    )
    lagged = eager_checkpoint(
        lagged.withColumn("gas_day", date_add("gas_day", "lag_days"))
    )
    prices = eager_checkpoint(prices)
    pair_counts = join_daily(prices, lagged.groupBy("gas_day").count())
    num_tasks = (pair_counts.agg(F.sum("count")).first()[0] or 0) // PAIRS_PER_TASK + 1
    pairs = lookup(
        prices.repartition(num_tasks, "price_id"),
        lagged,
        "gas_day",
        salt_by=["price_id"],
    )
    pairs = pairs.repartition(num_tasks, "price_id")
    result = rank_correlation(
        pairs, ["price_id", "driver", "side", "lag_days"], "price", "mcm"
    )
    return result.withColumn(
        "rank_correlation", F.round("rank_correlation", _CORRELATION_DECIMALS)
    )
