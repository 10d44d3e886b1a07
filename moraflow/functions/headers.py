"""Canonical staging names for raw report header fields.

Spark SQL has no Unicode normalisation function, so the NFKD fold to ASCII
is a small vectorised pandas UDF applied to header fields only (one short
array per file); lower-casing, separator runs and aliases are built-in
expressions.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's helpers to Python workers by value, so the UDF runs
# even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Header spellings that name the same staging column.
ALIASES = {
    "no_contrato": "numero_contrato",
    "n_contrato": "numero_contrato",
    "fecha_de_venta": "fecha_venta",
}


def _fold(name):
    if name is None:
        return None
    return unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")


@pandas_udf(T.ArrayType(T.StringType()))
def ascii_fold(names: pd.Series) -> pd.Series:
    """NFKD each name, then drop every code point outside ASCII."""
    return names.map(lambda arr: None if arr is None else [_fold(n) for n in arr])


def canonical_name(folded: Column) -> Column:
    """Lower-case, each run outside a-z0-9 becomes '_', outer '_' stripped,
    then the aliases."""
    snake = F.regexp_replace(F.regexp_replace(F.lower(folded), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    out = snake
    for alias, target in ALIASES.items():
        out = F.when(snake == alias, F.lit(target)).otherwise(out)
    return out


def canonical_names(raw: Column) -> Column:
    """Canonical names of an array of raw header fields."""
    return F.transform(ascii_fold(raw), canonical_name)


def with_occurrence_suffix(names: Column) -> Column:
    """The k-th repeat (k >= 2) of a name gets '_k', left to right.  A
    generated name is not checked against real names."""

    def suffixed(x: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(names, 1, i), lambda y: y == x))
        return F.when(earlier == 0, x).otherwise(F.concat(x, F.lit("_"), (earlier + 1).cast("string")))

    return F.transform(names, suffixed)


def header_collides(names: Column) -> Column:
    """True when the final names are not all distinct, or one is empty or
    starts with a digit; such a file cannot load."""
    return (F.size(F.array_distinct(names)) != F.size(names)) | F.exists(
        names, lambda x: x.isNull() | (x == "") | x.rlike("^[0-9]")
    )
