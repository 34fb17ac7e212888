"""Unit conversion and balance classification settings for a store."""

from __future__ import annotations

from dataclasses import dataclass

from gasledger.functions.units import GWH_PER_MCM
from gasledger.operators.balance import BALANCED_BAND


@dataclass(frozen=True)
class Settings:
    """The mcm-to-GWh conversion factor and the daily surplus and deficit thresholds in mcm.

    A store retains the settings of its first job until ``maintenance.restate`` changes them.
    """

    gwh_per_mcm: float = GWH_PER_MCM
    surplus_above: float = BALANCED_BAND[1]
    deficit_below: float = BALANCED_BAND[0]

    def __post_init__(self) -> None:
        if not 0 < self.gwh_per_mcm < float("inf"):
            raise ValueError("the conversion factor must be a positive number")
        if not self.deficit_below <= self.surplus_above:
            raise ValueError("the deficit limit must not be above the surplus limit")

    @property
    def band(self) -> tuple[float, float]:
        return self.deficit_below, self.surplus_above
