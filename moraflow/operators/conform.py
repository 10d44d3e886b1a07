"""From parsed report records to typed staging rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moraflow import schemas as S
from moraflow.functions.amounts import amount_is_valid, parse_amount
from moraflow.functions.headers import canonical_names, header_collides, with_occurrence_suffix
from moraflow.functions.rules import classify_arrears_lenient, days_status_lenient


def with_header_names(files: DataFrame) -> DataFrame:
    """Add ``columnas`` (deduplicated canonical names) and ``colision`` to files with a
    ``raw_header``; NULL where the file is not ``ok``."""
    return (
        files.withColumn("raw_header", F.when(F.col("ok"), F.col("raw_header")))
        .withColumn("_canon", canonical_names(F.col("raw_header")))
        .withColumn("columnas", with_occurrence_suffix(F.col("_canon")))
        .withColumn("colision", header_collides(F.col("columnas")))
        .drop("_canon")
    )


def column_positions(names_col: str = "columnas") -> F.Column:
    """For each of the 32 staging columns, its 1-based position in the
    file's header, 0 when the file lacks it."""
    return F.array(*[F.array_position(F.col(names_col), c).cast("int") for c in S.REPORT_COLUMNS])


def conformed_records(records: DataFrame) -> DataFrame:
    """Data records in the 32-column layout, every value text as parsed.
    ``records`` is one row per record with ``fields`` and ``_pos`` (from
    :func:`column_positions`); absent columns are NULL, unknown ones drop."""
    # Picked as one array: 32 conditions in one projection make a method that the JVM
    # doesn't compile.
    values = F.transform("_pos", lambda p: F.when(p > 0, F.element_at(F.col("fields"), p)))
    picked = records.where(F.col("record_no") > 0).withColumn("_values", values)
    return picked.select("*", *[F.col("_values")[i].alias(c) for i, c in enumerate(S.REPORT_COLUMNS)]).drop("fields", "_pos", "_values")


def typed_measures(conformed: DataFrame) -> DataFrame:
    """Type the eight amounts; ``valido`` is false when any of them cannot
    be typed exactly, and then every amount of the record is NULL.

    The amounts are typed as one array, which keeps the generated code small enough for
    the JVM to compile."""
    checked = conformed.withColumn("_texts", F.array(*S.AMOUNT_COLUMNS)).withColumn("valido", F.forall("_texts", amount_is_valid))
    amounts = F.when(F.col("valido"), F.transform("_texts", lambda x: parse_amount(x, checked=True)))
    return checked.withColumn("_amounts", amounts).withColumns({c: F.col("_amounts")[i] for i, c in enumerate(S.AMOUNT_COLUMNS)}).drop("_texts", "_amounts")


def lenient_labels(conformed: DataFrame) -> DataFrame:
    """Both labels from the untyped amount texts."""
    return conformed.select(
        "path",
        "record_no",
        classify_arrears_lenient(F.col("monto_por_cobrar"), F.col("valor_en_mora")).alias("clasificacion"),
        days_status_lenient(F.col("dias_impago")).alias("estado_dias"),
    )
