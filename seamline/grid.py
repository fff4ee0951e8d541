"""Regular time grid for a model's time series."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Grid:
    """Integer time points ``first, first + step, ...`` up to and including ``last``."""

    first: int
    last: int
    step: int = 1

    def __post_init__(self) -> None:
        if self.step < 1:
            raise ValueError(f"a grid's step must be positive, not {self.step}")

    @property
    def points(self) -> range:
        return range(self.first, self.last + 1, self.step)

    def until(self, time: int) -> Grid:
        """Return the grid truncated to points at or before ``time``."""
        return Grid(self.first, min(self.last, time), self.step)

    def holds(self, time: str) -> str:
        """Return a SQL predicate checking that ``time`` is a grid point."""
        is_aligned = f"pmod({time}, {self.step}) = {self.first % self.step}"
        return f"({time} >= {self.first} AND {time} <= {self.last} AND {is_aligned})"

    def count_before(self, time: str) -> str:
        """Return SQL that counts the grid points before ``time``, or all points if it is null."""
        steps = f"({time} + {self.step - 1 - self.first}L) DIV {self.step}"
        return f"int(greatest(0, least({len(self.points)}, {steps})))"

    def as_array(self) -> str:
        """Return the grid points as a SQL array literal."""
        return f"CAST(array({', '.join(map(str, self.points))}) AS ARRAY<INT>)"
