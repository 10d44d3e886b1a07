"""Masking of personal data for wide audiences.  Lengths are counted in
Unicode code points and NULL stays NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_all_but_last(c: Column, keep: int, mask_char: str) -> Column:
    """Replace every code point except the last ``keep`` with ``mask_char``."""
    hidden = F.greatest(F.char_length(c) - F.lit(keep), F.lit(0))
    return F.concat(F.repeat(F.lit(mask_char), hidden), F.substr(c, hidden + F.lit(1)))


def mask_name(c: Column) -> Column:
    """Keep the first code point; every later non-space code point becomes '*'."""
    return F.concat(F.substr(c, F.lit(1), F.lit(1)), F.regexp_replace(F.substr(c, F.lit(2)), "[^ ]", "*"))
