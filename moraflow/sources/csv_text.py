"""Report files as headed CSV, split into records and fields by Spark SQL expressions.

A file is taken as its physical lines, in numbered blocks.  Whether a line break ends a
record depends on all quotes before it, as quoted fields may hold line breaks.  So quotes
are counted per block, and the blocks' counts, added up, tell each block whether it begins
inside a quoted field and which record comes first.  Many tasks can then cut one file into
records, and only records that span lines have to be put together.

Lines come from delivered bytes (:func:`content_lines`), or straight from a folder
(:func:`folder_lines`), where Spark reads the parts of a file side by side and files may
have any size.

A file that cannot be decoded, has an unclosed quote or text beside a quoted field, or
has a record whose field count differs from the header's is unreadable as a whole.  A bad
file never fails the job.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from moraflow.config import materialize
from moraflow.sources.inbox import plain_path

# Bytes of a delivered file after which its next line begins another block.
BLOCK_BYTES = 1 << 20

# Charsets that Spark decodes itself, by normalised name.
_UTF8 = ("utf-8", "utf8")
_LATIN1 = ("iso-8859-1", "latin-1", "latin1", "iso8859-1")
_ASCII = ("us-ascii", "ascii")

# Bytes in which the end of a line is looked for first.
_LOOK_BYTES = 1 << 14

# Encodings in which a line feed is always the byte 0A, and 0A always a line feed, and
# what stands before it doesn't change how the next line is read.
_BY_LINE = (
    r"^(utf-?8|(us-)?ascii|latin[-_]?\d+|iso[-_]?8859[-_]\d+|(windows[-_]|cp)?(125[0-8]|437|85[0258]|86[0-9]|874|932|936|949|950)"
    r"|koi8[-_][ru]|mac[-_]?roman|gbk|gb2312|gb18030|big5|shift[-_]?jis|euc[-_]?(jp|kr))$"
)


def _charset(encoding: Column) -> Column:
    return F.lower(F.trim(F.coalesce(encoding, F.lit("utf-8"))))


@F.pandas_udf(StringType())
def _decoded_elsewhere(content: pd.Series, encoding: pd.Series) -> pd.Series:
    """Text in any other encoding that Python knows; NULL if the bytes are
    not valid in it or nobody knows it."""

    def decode(data, name):
        try:
            return None if data is None else codecs.decode(bytes(data), name)
        except (LookupError, ValueError):
            return None

    return pd.Series([decode(data, name) for data, name in zip(content, encoding)], dtype=object)


def decoded_text(content: Column, encoding: Column) -> Column:
    """The text, or NULL when its bytes are not valid in the feed's encoding
    (or nobody knows the encoding)."""
    cs = _charset(encoding)
    raw_utf8 = content.cast("string")
    return (
        F.when(cs.isin(*_UTF8) & F.is_valid_utf8(raw_utf8), raw_utf8)
        .when(cs.isin(*_ASCII) & F.is_valid_utf8(raw_utf8) & ~raw_utf8.rlike("[^\\x00-\\x7F]"), raw_utf8)
        .when(cs.isin(*_LATIN1), F.decode(content, "ISO-8859-1"))
        .when(~cs.isin(*_UTF8, *_ASCII, *_LATIN1), _decoded_elsewhere(F.when(~cs.isin(*_UTF8, *_ASCII, *_LATIN1), content), cs))
    )


def _regex_literal(delimiter: Column) -> Column:
    return F.when(delimiter.rlike("^[A-Za-z0-9]$"), delimiter).otherwise(F.concat(F.lit("\\"), delimiter))


def field_regex(delimiter: Column) -> Column:
    """One field followed by the delimiter: a fully quoted value or an
    unquoted run without quotes or delimiters."""
    d = _regex_literal(delimiter)
    return F.concat(F.lit('("[^"]*+(?:""[^"]*+)*+"|[^"'), d, F.lit("]*+)"), d)


def _unquote(token: Column) -> Column:
    """An unquoted empty token is NULL; a quoted one loses its outer quotes
    and its doubled quotes become single ones."""
    inner = F.substr(token, F.lit(2), F.length(token) - 2)
    return (
        F.when(token == "", F.lit(None).cast("string"))
        .when(token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(token)
    )


def _blocks_of_bytes(content: Column, charset: Column, block_bytes: int) -> Column:
    """A file's bytes in blocks that begin with the first new line after each
    ``block_bytes``.  A file is one block if its encoding might not let its lines be decoded
    on their own."""
    # What is left of a line, read as Latin-1 characters, one for each byte.
    rest = (
        F.when(charset == "utf-16-le", r"^(?s)(?:(?!\n\x00)..)*+\n\x00")
        .when(charset == "utf-16-be", r"^(?s)(?:(?!\x00\n)..)*+\x00\n")
        .when(charset.rlike(_BY_LINE), r"^[^\n]*+\n")
    )

    def blocks(data: Column) -> Column:
        size, step = F.octet_length(data), block_bytes + block_bytes % 2

        def line_after(k: Column) -> Column:
            def skipped(most: Column) -> Column:
                return F.length(F.regexp_substr(F.decode(F.substring(data, k * step + 1, most), "ISO-8859-1"), rest))

            # Few lines are longer than the first look.
            near = skipped(F.lit(_LOOK_BYTES))
            return F.when(k == 0, 0).otherwise(F.coalesce(k * step + near, k * step + skipped(size), size))

        last = F.when(rest.isNull(), 0).otherwise(F.floor(size / step).cast("int"))
        bounds = F.array_distinct(F.concat(F.transform(F.sequence(F.lit(0), last), line_after), F.array(size)))
        starts, ends = (F.slice(bounds, F.lit(k), F.size(bounds) - 1) for k in (1, 2))
        return F.zip_with(starts, ends, lambda a, b: F.substring(data, a + 1, b - a))

    # As an element of an array, the bytes are not copied each time they are named.
    return F.transform(F.array(content), blocks)[0]


def _pieces_of_block(block: Column, charset: Column) -> Column:
    """What is decoded at once of a block: all of it where Spark decodes, else each line with
    its line feed.  Python workers get many rows at a time, so these have to be short."""
    line = (
        F.when(charset == "utf-16-le", r"(?s)(?!\z)(?:(?!\n\x00)..)*+(?:\n\x00|.?\z)")
        .when(charset == "utf-16-be", r"(?s)(?!\z)(?:(?!\x00\n)..)*+(?:\x00\n|.?\z)")
        .when(charset.rlike(_BY_LINE) & ~charset.isin(*_UTF8, *_ASCII, *_LATIN1), r"(?!\z)[^\n]*+\n?")
    )
    # Latin-1 has a character for each byte.
    lines = F.regexp_extract_all(F.decode(block, "ISO-8859-1"), line, F.lit(0))
    return F.when(line.isNull() | (F.octet_length(block) == 0), F.array(block)).otherwise(F.transform(lines, lambda x: F.encode(x, "ISO-8859-1")))


def content_lines(files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The lines of files given by path, content, delimitador and encoding.  What
    cannot be decoded is a line that is NULL.  A leading byte-order mark is dropped.

    The task that reads a file only cuts it into blocks; these are dealt out before they
    are decoded and cut into lines, so that one file keeps many tasks busy and no task, nor
    its Python worker, holds the text of a whole file."""
    charset, mark = _charset(F.col("encoding")), F.hex(F.substring("content", 1, 2))
    # The mark of a UTF-16 file tells how to read all of its blocks.
    utf16 = charset.isin("utf-16", "utf16", "utf_16")
    known = files.select(
        "path",
        "delimitador",
        F.when(utf16, F.when(mark == "FEFF", "utf-16-be").otherwise("utf-16-le")).otherwise(charset).alias("encoding"),
        F.when(utf16 & mark.isin("FEFF", "FFFE"), F.substr("content", F.lit(3))).otherwise(F.col("content")).alias("content"),
    )
    cut = known.select("path", "delimitador", "encoding", F.posexplode(_blocks_of_bytes(F.col("content"), F.col("encoding"), block_bytes)).alias("block", "bytes"))
    dealt = cut.repartition("path", "block")
    pieces = dealt.select("path", "delimitador", "encoding", F.col("block").cast("long").alias("block"), F.posexplode(_pieces_of_block(F.col("bytes"), F.col("encoding"))).alias("piece", "bytes"))
    # The line feed before the next piece is no line of its own.
    text = F.regexp_replace(decoded_text(F.col("bytes"), F.col("encoding")), "\n\\z", "")
    text = F.when((F.col("block") == 0) & (F.col("piece") == 0), F.regexp_replace(text, "^\\x{FEFF}", "")).otherwise(text)
    lines = F.coalesce(F.split(text, "\n"), F.array(F.lit(None).cast("string")))
    # A block has many pieces of one line, or one piece.
    numbered = pieces.select("path", "delimitador", "block", "piece", F.posexplode(lines).alias("nth", "line"))
    return numbered.select("path", "delimitador", "block", (F.col("piece") + F.col("nth")).cast("long").alias("nth"), "line")


def folder_lines(spark: SparkSession, folder: str, settings: DataFrame) -> DataFrame:
    """The lines of files below ``folder``, read part by part, whatever their size.

    ``settings`` (path, delimitador, encoding) names the files to take.  Their encoding
    must keep line feeds as single bytes, which all but UTF-16 and UTF-32 do; those need
    :func:`content_lines`.  The lines are written once, as a second reading might cut the
    files elsewhere."""
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    # Spark gives this path encoded as in a URL, where a plus stands for itself.
    path = plain_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))))
    lines = read.select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("nth"),
        F.col("value").cast("binary").alias("bytes"),
    )
    known = settings.where(~_charset(F.col("encoding")).rlike("^utf[-_]?(16|32)")).select("path", "delimitador", "encoding")
    text = decoded_text(F.col("bytes"), F.col("encoding"))
    return materialize(lines.join(known, "path").select("path", "delimitador", "block", "nth", text.alias("line")), "report-lines")


def _split_fields(record: Column, delimiter: Column) -> tuple[Column, Column]:
    """A record's fields, and whether nothing of its text is left beside them.  Only
    records with quotes need the regular expression of a field."""
    text, pattern = F.concat(record, delimiter), field_regex(delimiter)
    plain = ~record.contains('"')
    simple = F.transform(F.split(record, _regex_literal(delimiter)), lambda x: F.nullif(x, F.lit("")))
    fields = F.when(plain, simple).otherwise(F.transform(F.regexp_extract_all(text, pattern, 1), _unquote))
    return fields.alias("fields"), (plain | (F.regexp_replace(text, pattern, F.lit("")) == "")).alias("whole")


def _blocks(lines: DataFrame) -> DataFrame:
    """Per block: whether it begins inside a quoted field (``inside`` 1), how many records
    begin before it, and whether the file is sound: decoded, with all quotes closed."""
    # The delimiter is the same in all of a file.  With it, this reads the very shuffle that
    # the lines themselves come from.
    totals = lines.groupBy("path", "delimitador", "block").agg(
        F.sum("own").alias("quotes"), F.max("outside").alias("outside"), F.max("within").alias("within"), F.bool_and(F.col("line").isNotNull()).alias("decoded")
    )
    file = Window.partitionBy("path")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    known = totals.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("outside")).otherwise(F.col("within"))
    return known.select(
        "path",
        "block",
        "inside",
        F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("earlier"),
        ((F.sum("quotes").over(file) % 2 == 0) & F.bool_and("decoded").over(file)).alias("sound"),
    )


def _placed_lines(lines: DataFrame) -> DataFrame:
    """Each line of a sound file with its record's number, and whether it is all of it."""
    so_far = Window.partitionBy("path", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ~F.col("line").isin("", "\r")
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    counted = lines.withColumn("own", F.coalesce(quotes, F.lit(0)).cast("long")).withColumn("quotes", F.sum("own").over(so_far))
    # Records begun in the block up to here, if the block begins outside or within a
    # quoted field.
    odd = (F.col("quotes") - F.col("own")) % 2
    counted = counted.withColumns({name: F.count_if(filled & (odd == k)).over(so_far) for k, name in enumerate(("outside", "within"))})
    joined = counted.join(_blocks(counted), ["path", "block"]).where("sound")
    begins = (F.col("quotes") - F.col("own") + F.col("inside")) % 2 == 0
    ends = (F.col("quotes") + F.col("inside")) % 2 == 0
    begun = F.when(F.col("inside") == 0, F.col("outside")).otherwise(F.col("within"))
    return joined.where(~begins | filled).select(
        "path", F.coalesce("delimitador", F.lit(",")).alias("delimiter"), "block", "nth", "line", (F.col("earlier") + begun - 1).alias("record_no"), (begins & ends).alias("single")
    )


@dataclass
class Records:
    """``rows``: path, record_no (0 for the header, then 1, 2, ... in file order) and
    fields.  ``files``: per file with records whether it is readable (``ok``), its data
    records (``filas``) and its ``raw_header``."""

    rows: DataFrame
    files: DataFrame

    def readable(self) -> DataFrame:
        return self.rows.select("path", "record_no", "fields").join(self.files.where("ok").select("path"), "path", "left_semi")


def parse_lines(lines: DataFrame) -> Records:
    """Records from lines: path, delimitador, block, nth (the order within the block) and
    line (without its line feed; NULL if it could not be decoded)."""
    placed = _placed_lines(lines)
    line = F.col("line")
    record = F.when(F.col("single"), F.when(line.endswith("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line))
    # Written once: the verdict on a file needs all of its records.
    split = materialize(
        placed.select("path", "delimiter", "record_no", "block", "nth", F.when(~F.col("single"), F.col("line")).alias("part"), *_split_fields(record, F.col("delimiter"))),
        "report-records",
    )
    columns = ["path", "record_no", "fields", "whole"]
    parts = split.where(F.col("part").isNotNull()).groupBy("path", "delimiter", "record_no").agg(F.array_sort(F.collect_list(F.struct("block", "nth", "part"))).alias("parts"))
    text = F.regexp_replace(F.array_join("parts.part", "\n"), "\r$", "")
    spanning = parts.select("path", "record_no", *_split_fields(text, F.col("delimiter")))
    rows = split.where(F.col("part").isNull()).select(*columns).unionByName(spanning)
    size = F.size("fields")
    verdicts = rows.groupBy("path").agg((F.bool_and("whole") & (F.min(size) == F.max(size))).alias("ok"), (F.count("*") - 1).alias("filas"))
    header = rows.where("record_no = 0").select("path", F.col("fields").alias("raw_header"))
    return Records(rows, verdicts.join(header, "path"))
