"""Numeric bucketing for age groups, credit tiers, payment sizes and churn statuses."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, lit, when

from cardloom.functions import ColumnOrName, as_column


class Band(NamedTuple):
    """A labelled range from `low` to `high`, inclusive. One end may be unbounded."""

    label: str
    low: int | None = None
    high: int | None = None

    def holds(self, value: Column) -> Column:
        if self.low is None:
            return value <= self.high
        if self.high is None:
            return value >= self.low
        return value.between(self.low, self.high)


@dataclass(frozen=True)
class Bands:
    """Labels values by the first matching band. Nulls and unmatched values get `otherwise`."""

    bands: tuple[Band, ...]
    otherwise: str

    @property
    def labels(self) -> tuple[str, ...]:
        return (*(band.label for band in self.bands), self.otherwise)

    def of(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        first, *rest = self.bands
        label_expr = when(first.holds(value), first.label)
        for band in rest:
            label_expr = label_expr.when(band.holds(value), band.label)
        return label_expr.otherwise(self.otherwise)


def list_position(value: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return a sort key in the order of `labels`. Nulls and unlisted values sort first."""
    return coalesce(array_position(lit(list(labels)), as_column(value)), lit(0))


# Band labels and bounds used by the reports.
AGE_SEGMENTS = Bands((Band("18-29", 18, 29), Band("30-49", 30, 49)), "50+")
AGE_GROUPS = Bands(
    (Band("18-25", 18, 25), Band("26-39", 26, 39), Band("40-59", 40, 59)), "60+"
)
AGE_BRACKETS = Bands(
    (
        Band("18-24", 18, 24),
        Band("25-34", 25, 34),
        Band("35-44", 35, 44),
        Band("45-54", 45, 54),
        Band("55-64", 55, 64),
    ),
    "65+",
)
CREDIT_TIERS = Bands(
    (
        Band("Poor (<580)", high=579),
        Band("Fair (580-669)", 580, 669),
        Band("Good (670-739)", 670, 739),
        Band("Very Good (740-799)", 740, 799),
    ),
    "Excellent (800+)",
)
CREDIT_GRADES = Bands((Band("Excellent", 750), Band("Good", 650)), "Fair/Poor")
HOLDING_TIERS = Bands(
    (Band("Low Holdings", 1, 1), Band("Medium Holdings", 2, 4)), "High Holdings"
)
SIZE_TIERS = Bands((Band("High Value", 500), Band("Medium Value", 100)), "Low Value")
RFM_SEGMENTS = Bands(
    (Band("Champions", 13), Band("Loyal", 10), Band("At Risk", 7)), "Dormant"
)
CHURN_STATUSES = Bands((Band("Churned", 366), Band("At Risk", 91)), "Active")
CHURN_TIERS = Bands(
    (Band("Churned", 366), Band("At Risk", 181), Band("Cooling", 91)), "Active"
)
