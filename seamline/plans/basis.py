"""Reference years for harmonization: the anchor year for splicing and the dollar years for currency conversion."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline import vocabulary as V


@dataclass(frozen=True)
class Basis:
    """The anchor year, dollar years and price levels used for a harmonization.

    By default, conversion uses three fixed price levels and outlook prices must be in 2022 dollars.

    An ``indexed`` basis reads its levels from the ``price_index`` table instead. It accepts any dollar year,
    and each outlook price and existing assumptions row is converted from the year in its label.
    """

    anchor: int = V.ANCHOR_YEAR
    dollar_year: int = V.MODEL_DOLLAR_YEAR
    simulation_dollar_year: int = V.SIMULATION_DOLLAR_YEAR
    indexed: bool = False
    price_levels: Mapping[int, float] = field(
        default_factory=lambda: V.PRICE_LEVELS, repr=False, hash=False
    )

    def __post_init__(self) -> None:
        if (
            not self.indexed
            and not {self.dollar_year, self.simulation_dollar_year}
            <= self.price_levels.keys()
        ):
            raise ValueError(
                f"without a price index the dollar years must be among {sorted(self.price_levels)}"
            )

    def with_index(self, price_index: DataFrame) -> Basis:
        """Return a copy with the index's price levels. Dollar years have four digits, so the collect is bounded."""
        levels = (
            price_index.where("year BETWEEN 0 AND 9999")
            .groupBy("year")
            .agg(F.max("deflator"))
            .dropna()
        )
        return replace(self, price_levels=dict(levels.collect()))

    def factor(self, from_year: int) -> float:
        """Return the conversion factor to ``dollar_year``; NaN if a price level is missing or the divisor is zero."""
        target = self.price_levels.get(self.dollar_year)
        source = self.price_levels.get(from_year)
        return target / source if target is not None and source else float("nan")

    @property
    def fingerprint(self) -> str:
        """A hash of the settings and price levels, used to identify the basis that produced a stored result."""
        return hashlib.sha256(
            f"{self!r} {sorted(self.price_levels.items())}".encode()
        ).hexdigest()

    @property
    def units(self) -> dict[str, str]:
        return {
            name: unit.replace(f"{V.MODEL_DOLLAR_YEAR}$", f"{self.dollar_year}$")
            for name, unit in V.UNITS.items()
        }


STANDARD = Basis()
ROLLOVER = Basis(anchor=2025, dollar_year=2020, indexed=True)
