"""Classification of emission values (gCO2/kWh) into named levels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


@dataclass(frozen=True)
class Levels:
    """Buckets with inclusive upper bounds. The last label is for values above the last bound."""

    bounds: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("There must be one label more than there are bounds")
        if list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError("Bounds must rise strictly")

    def classify(self, value: Column) -> Column:
        """Return the label of the value's bucket, or ``unknown`` for null."""
        label = F.when(value.isNull(), UNKNOWN)
        for bound, name in zip(self.bounds, self.labels):
            label = label.when(value <= bound, name)
        return label.otherwise(self.labels[-1])


# Upper bounds and labels for grid intensities and fuel emission factors.
INTENSITY_LEVELS = Levels((100, 200, 300), ("low", "moderate", "high", "very high"))
FACTOR_LEVELS = Levels((150, 400), ("low", "medium", "high"))
