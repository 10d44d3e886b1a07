"""File-name glob matching as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_regex(pattern: Column) -> Column:
    r"""Turn a glob into an anchored Java regex: '*' matches any run of
    characters, '?' exactly one, everything else is literal and
    case-sensitive.  Literal runs are quoted with \Q...\E."""
    quoted = F.replace(pattern, F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
    body = F.replace(F.replace(quoted, F.lit("*"), F.lit("\\E.*\\Q")), F.lit("?"), F.lit("\\E.\\Q"))
    return F.concat(F.lit("(?s)^\\Q"), body, F.lit("\\E$"))


def glob_matches(name: Column, pattern: Column) -> Column:
    return F.regexp_like(name, glob_regex(pattern))
