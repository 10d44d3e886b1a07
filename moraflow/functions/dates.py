"""Date parsing rules: sale dates in staging and snapshot dates in file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# The first day-month-year stamp in a delivery's file name.
_NAME_DATE = r"([0-9]{2}-[0-9]{2}-[0-9]{4})"


def sale_date_is_blank(text: Column) -> Column:
    t = F.trim(text)
    return t.isNull() | (t == "")


def parse_sale_date(text: Column) -> Column:
    """Sale date under the accepted formats: yyyy-MM-dd,
    'yyyy-MM-dd HH:mm:ss' (date part kept) and d/M/yyyy.  Blank and anything
    else give NULL; :func:`sale_date_is_valid` tells them apart."""
    t = F.trim(text)
    return (
        F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_ISO_TIMESTAMP), F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))))
        .when(t.rlike(_DAY_MONTH_YEAR), F.try_to_date(t, "d/M/yyyy"))
    )


def sale_date_is_valid(text: Column) -> Column:
    """True for blank values and real dates in an accepted format."""
    return sale_date_is_blank(text) | parse_sale_date(text).isNotNull()


def name_date_text(file_name: Column) -> Column:
    """The leftmost DD-MM-YYYY substring of a file name, or '' if none."""
    return F.regexp_extract(file_name, _NAME_DATE, 1)


def snapshot_date_from_name(file_name: Column, today: Column) -> Column:
    """Snapshot date of a delivery: its first DD-MM-YYYY stamp, else today.
    An impossible stamp such as 31-06-2026 gives NULL."""
    stamp = name_date_text(file_name)
    return F.when(stamp == "", today).otherwise(F.try_to_date(stamp, "dd-MM-yyyy"))


def snapshot_date_is_valid(file_name: Column) -> Column:
    stamp = name_date_text(file_name)
    return (stamp == "") | F.try_to_date(stamp, "dd-MM-yyyy").isNotNull()
