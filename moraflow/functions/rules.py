"""Labelling rules for a contract snapshot.

Both rules are plain ``CASE`` expressions so they stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moraflow import schemas as S


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def classify_arrears(receivable: Column, overdue: Column) -> Column:
    """EXCLUIDO when nothing is receivable, else PREVENTIVA when nothing is
    overdue, else MORA.  NULL counts as 0; negative amounts are non-zero."""
    return (
        F.when(_zero_if_null(receivable) == 0, F.lit(S.EXCLUDED))
        .when(_zero_if_null(overdue) == 0, F.lit(S.PREVENTIVE))
        .otherwise(F.lit(S.OVERDUE))
    )


def days_status(days_unpaid: Column) -> Column:
    """SIN_DATO for NULL, ADELANTADO below 0, AL_DIA at 0, EN_MORA above 0."""
    return (
        F.when(days_unpaid.isNull(), F.lit(S.NO_DATA))
        .when(days_unpaid < 0, F.lit(S.AHEAD))
        .when(days_unpaid == 0, F.lit(S.CURRENT))
        .otherwise(F.lit(S.LATE))
    )


def lenient_number(text: Column) -> Column:
    """Read an untyped report amount leniently as a double.

    Trim, delete thousands dots, turn the decimal comma into a dot and parse.
    NULL, empty, NaN in any case or unparsable text gives NULL, so that the
    rules above treat it as 0 (class) or no data (days).
    """
    cleaned = F.regexp_replace(F.regexp_replace(F.trim(text), r"\.", ""), ",", ".")
    # Spark's cast also takes Java spellings such as 9d, which are no numbers here.
    number = r"(?i)^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?$|^[+-]?inf(inity)?$"
    return F.when(cleaned.rlike(number), cleaned.try_cast("double"))


def classify_arrears_lenient(receivable_text: Column, overdue_text: Column) -> Column:
    return classify_arrears(lenient_number(receivable_text), lenient_number(overdue_text))


def days_status_lenient(days_text: Column) -> Column:
    return days_status(lenient_number(days_text))
