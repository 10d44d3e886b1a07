"""Hash keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moraflow import schemas as S


def officer_hash(*cols: Column) -> Column:
    """Lowercase hex MD5 of the salesperson and four officers, NULL taken as
    '' and joined by '|'.  This one equality key replaces five null-safe
    comparisons.  NULL and '' hash alike, as the warehouse always has."""
    values = cols or tuple(F.col(c) for c in S.OFFICER_COLUMNS)
    return F.md5(F.concat_ws("|", *[F.coalesce(c, F.lit("")) for c in values]))
