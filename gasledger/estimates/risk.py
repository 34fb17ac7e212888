"""Estimate the probability that a newly published figure will be revised.

The model sums two log-odds terms: a base rate for figures whose first publications have the same
features, and a per-item effect that is shrunk towards zero for items with few figures.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from gasledger.functions.columns import exprs
from gasledger.operators.revisions import (
    FIGURE_KEY,
    PUBLICATION_COLUMNS,
    filter_dated_rows,
    revision_order,
)
from gasledger.operators.skew import lookup

# Strength of the prior that shrinks item effects towards zero; 2 equals about eight figures.
ITEM_SHRINKAGE = 2.0
RISK_DECIMAL_PLACES = 4


def get_first_publications(log: DataFrame) -> DataFrame:
    """Return each figure's first quality flag and feature hash (``traits``), and a revised label."""
    publication_cols = ", ".join(PUBLICATION_COLUMNS)
    figures = (
        filter_dated_rows(log)
        .groupBy(*FIGURE_KEY)
        .agg(
            F.min(struct(*revision_order(log), "quality_indicator")).alias("oldest"),
            expr(
                f"min(struct({publication_cols})) != max(struct({publication_cols})) AS revised"
            ),
        )
    )
    return figures.selectExpr(
        *FIGURE_KEY,
        "oldest.quality_indicator AS first_flag",
        "revised",
        """xxhash64(oldest.quality_indicator, oldest.applicable_at IS NULL,
                    oldest.generated_time IS NULL) AS traits""",
    )


def predict_revision_risk(figures: DataFrame, test_from: date) -> DataFrame:
    """Train on the figures before ``test_from`` and predict the revision risk of the rest."""
    is_training = col("gas_day") < test_from
    train_counts = (
        figures.where(is_training)
        .groupBy("pubob_id", "traits")
        .agg(*exprs("count(*) AS n", "count_if(revised) AS hits"))
    )
    base_rates = train_counts.groupBy("traits").agg(
        expr("(sum(hits) + 1) / (sum(n) + 2) AS rate")
    )
    effect_sql = (
        f"sum(hits - n * rate) / (sum(n * rate * (1 - rate)) + {ITEM_SHRINKAGE}D)"
    )
    item_effects = (
        lookup(train_counts, base_rates, "traits")
        .groupBy("pubob_id")
        .agg(expr(effect_sql).alias("lean"))
    )

    test_figures = lookup(figures.where(~is_training), base_rates, "traits", "left")
    log_odds = "coalesce(ln(rate / (1 - rate)), 0D) + coalesce(lean, 0D)"
    return test_figures.join(item_effects, "pubob_id", "left").selectExpr(
        *FIGURE_KEY,
        "first_flag",
        "revised",
        f"round(1 / (1 + exp(-({log_odds}))), {RISK_DECIMAL_PLACES}) AS risk",
    )


def compute_auc(predictions: DataFrame) -> float | None:
    """Compute the ROC AUC of the risk scores, counting ties as half.

    Risks are rounded, so the unpartitioned window covers at most 10,001 distinct scores.
    """
    score_counts = predictions.groupBy("risk").agg(
        *exprs("count_if(revised) * 1D AS hits", "count_if(NOT revised) * 1D AS misses")
    )
    cumulative = score_counts.selectExpr(
        "*", "sum(misses) OVER (ORDER BY risk) - misses / 2 AS beaten"
    )
    return cumulative.selectExpr(
        "try_divide(sum(hits * beaten), sum(hits) * sum(misses))"
    ).first()[0]
