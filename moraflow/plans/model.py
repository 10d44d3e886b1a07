"""The star as derived from staging: usable rows, fact rows and current
dimension members, all lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow.config import materialize
from moraflow.functions.keys import officer_hash
from moraflow.operators import dimensions as D
from moraflow.operators.slices import unusable_slices, usable_rows, with_feed_order
from moraflow.operators.star import detail_view, fact_rows


@dataclass
class DerivedStar:
    """Everything a full rebuild from staging defines, without keys."""

    staging: DataFrame
    feeds: DataFrame
    unusable: DataFrame = field(init=False)
    usable: DataFrame = field(init=False)

    def __post_init__(self) -> None:
        self.unusable = unusable_slices(self.staging)
        self.usable = usable_rows(self.staging, self.unusable)
        self._settled = False

    def _settle(self) -> None:
        """Before plans that use the usable rows several times (dimensions
        beside the fact), write the small list of unusable slices once, so
        every branch reads it instead of re-aggregating staging."""
        if not self._settled:
            self.unusable = materialize(self.unusable, "unusable-slices")
            self.usable = usable_rows(self.staging, self.unusable)
            self._settled = True

    @property
    def ordered(self) -> DataFrame:
        """Usable rows with the load-order columns.  Only dimension picking
        needs the feed position; the fact does not pay for that join."""
        self._settle()
        return with_feed_order(self.usable, self.feeds)

    @property
    def fact(self) -> DataFrame:
        return fact_rows(self.usable)

    def members(self, name: str) -> DataFrame:
        spec = next(s for s in D.ALL if s.name == name)
        return D.members(spec, self.ordered)

    def all_members(self) -> dict[str, DataFrame]:
        ordered = self.ordered
        return {s.name: D.members(s, ordered) for s in D.ALL}

    @property
    def detail(self) -> DataFrame:
        members = self.all_members()
        return detail_view(self.fact, members)

    def detail_of_few(self, rows: DataFrame) -> DataFrame:
        """The detail view of some fact rows, few enough to broadcast.  Members are put
        together from the staged rows that share a key with them."""
        rows = materialize(rows, "few-fact-rows")
        ordered = self.ordered.withColumn("oficial_credito_hash", officer_hash())
        members = {
            s.name: D.members(s, ordered.join(F.broadcast(rows.select(s.natural_key).distinct()), s.natural_key, "left_semi"))
            for s in D.ALL
            if s.name not in ("empresa", "distribuidor")
        }
        return detail_view(rows, members)
