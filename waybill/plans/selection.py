"""Dashboard filters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.text import matches_search


@dataclass(frozen=True)
class FilterSelection:
    """A user's filter values. None means unset, so a region named "All" has no special meaning.

    The ship date range is inclusive and applies only when both bounds are set. If neither is set,
    it spans all ship dates and so excludes shipments without one. ``search`` filters the shipment
    list, but not the aggregates.
    """

    region: str | None = None
    status: str | None = None
    first_day: date | None = None
    last_day: date | None = None
    search: str | None = None

    @property
    def has_date_range(self) -> bool:
        return self.first_day is not None and self.last_day is not None

    def selected(self, gold: DataFrame) -> DataFrame:
        """Apply the region, status and date filters. Strings must match exactly."""
        if self.region is not None:
            gold = gold.where(F.col("region") == self.region)
        if self.status is not None:
            gold = gold.where(F.col("status") == self.status)
        if self.has_date_range:
            gold = gold.where(F.col("ship_date").between(self.first_day, self.last_day))
        elif self.first_day is None and self.last_day is None:
            gold = gold.where(F.col("ship_date").isNotNull())
        return gold

    def found(self, gold: DataFrame) -> DataFrame:
        """Apply the filters, then keep rows whose shipment_id contains the search text, if any."""
        filtered = self.selected(gold)
        return (
            filtered.where(matches_search(F.col("shipment_id"), self.search))
            if self.search
            else filtered
        )
