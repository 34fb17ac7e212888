"""Balance models, which map items to supply and demand components.

A model is a DataFrame of members, so one table can hold any number of models. Tier 0 members are
a component's official source; all others are fallbacks for days when that source has no data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from gasledger.functions.columns import exprs
from gasledger.functions.numbers import finite_or_null
from gasledger.functions.units import value_to_mcm
from gasledger.operators.catalogue import active_items
from gasledger.operators.skew import lookup

DEFAULT_MODEL = "default"
MODES = ("sum", "sign_positive", "sign_negative")
SIDES = ("supply", "demand")
MEMBER_SCHEMA = "model_name STRING, component STRING, side STRING, agg_mode STRING, tier INT, pubob_id STRING"


@dataclass(frozen=True)
class Component:
    """A supply or demand component of a balance, used to declare a model in Python."""

    name: str
    side: str
    items: Sequence[str]
    fallback: Sequence[str] = ()
    mode: str = "sum"

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(
                f"component {self.name!r} has the unknown mode {self.mode!r}"
            )


def declare_model(
    spark: SparkSession, components: Iterable[Component], name: str = DEFAULT_MODEL
) -> DataFrame:
    members = [
        (name, component.name, component.side, component.mode, tier, item)
        for component in components
        for tier, items in enumerate((component.items, component.fallback))
        for item in items
    ]
    return spark.createDataFrame(members, MEMBER_SCHEMA)


def _is_unknown_mode() -> Column:
    return ~coalesce("agg_mode", lit("")).isin(*MODES)


def select_models(models: DataFrame, *names: str) -> DataFrame:
    """Return the members of the named models. Raise ``ValueError`` if any has an unknown mode."""
    members = models.where(col("model_name").isin(*names))
    for row in members.where(_is_unknown_mode()).take(1):
        raise ValueError(
            f"model {row.model_name!r} gives {row.component!r} the unknown mode {row.agg_mode!r}"
        )
    return members


def rejected_models(models: DataFrame) -> DataFrame:
    """Return the distinct ``(model_name, agg_mode)`` pairs with an unknown aggregation mode."""
    return models.where(_is_unknown_mode()).select("model_name", "agg_mode").distinct()


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Return the members of all models that use only known aggregation modes."""
    rejected = models.where(_is_unknown_mode()).select("model_name").distinct()
    return lookup(models, rejected, "model_name", "left_anti")


def validate_models(
    models: DataFrame, catalogue: DataFrame, log: DataFrame
) -> DataFrame:
    """Count validation issues per model. Unknown modes make it invalid; the rest are warnings."""
    row_counts = models.groupBy(*models.columns).count()
    model_stats = row_counts.groupBy("model_name").agg(
        *exprs(
            "count(DISTINCT component) AS components", "sum(count - 1) AS repeated_rows"
        ),
        count_if(_is_unknown_mode()).alias("unknown_modes"),
        count_if(~col("side").isin(*SIDES)).alias("unknown_sides"),
    )

    units = (
        log.where(finite_or_null("value_raw").isNotNull())
        .select("pubob_id", "unit_raw")
        .distinct()
    )
    with_data = (
        units.where(value_to_mcm(lit(1.0)).isNotNull()).select("pubob_id").distinct()
    )
    status = with_data.selectExpr("pubob_id", "true AS heard").join(
        active_items(catalogue).selectExpr("pubob_id", "true AS active"),
        "pubob_id",
        "full",
    )
    members = lookup(
        models.select("model_name", "pubob_id").distinct(), status, "pubob_id", "left"
    )
    coverage = members.groupBy("model_name").agg(
        *exprs(
            "count(*) AS members",
            "count_if(active IS NULL) AS inactive_members",
            "count_if(heard IS NULL) AS silent_members",
        )
    )
    return model_stats.join(coverage, "model_name").selectExpr(
        "model_name",
        "components",
        "members",
        "repeated_rows",
        "unknown_modes",
        "unknown_sides",
        "inactive_members",
        "silent_members",
        "unknown_modes = 0 AS valid",
    )
