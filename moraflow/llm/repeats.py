"""Removal of long repeated passages, found with suffix arrays.

A byte goes if it lies in a string of 100 bytes that also starts earlier: in a
document with a smaller id, or further up in the same one.  Texts are compared
as UTF-8 bytes, and no match crosses from document to document.

Equal strings are brought together without moving the corpus.  Each window of
100 bytes has a marker, the smallest hash among its 32-byte grams, and following
windows with one marker form a piece.  Equal windows have equal markers, so a
window can only repeat in pieces of its own marker.  Markers that occur once are
dropped; pieces with equal contents count as one; and only pieces that share a
marker but differ are fetched, dealt out by marker, and searched with a suffix
array and its common prefixes.  Where a common line gives its marker to more pieces than
one suffix array should hold, their windows are dealt out by hashes of all their bytes.

Defined cases: NULL counts as the empty text; texts under 100 bytes lose
nothing; rows that repeat a whole (id, text) pair stand at one place, so neither
is earlier than the other; different texts under one id are ordered by their
hashes; a NULL id comes first; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moraflow.config import materialize
from moraflow.llm import texts as X
from moraflow.llm.suffixes import permuted_common_prefixes, suffix_array
from moraflow.sources.tables import read_table

LENGTH = 100
GRAM = 32
_GRAMS = LENGTH - GRAM + 1
#: Low bits of a gram's key that hold its place, so that minima can be located.
_PLACE = np.uint64((1 << 26) - 1)
#: Periodic texts give endless pieces; they are cut after so many windows.
MOST_WINDOWS = 512
#: Suffix arrays are built over about so many bytes at a time.
SHARD_BYTES = 1 << 20
#: Equal pieces are looked for in about so many bytes of text before the shuffle.
TOGETHER_BYTES = 8 << 20
#: Windows of common markers are hashed about so many at a time.
WINDOWS_AT_ONCE = 1 << 18
_U = np.uint64
DEALT = "marker long, doc long, tag long, start int, n int, piece binary"
PIECES = "marker long, content long, doc long, tag long, start int, n int, turns boolean, later boolean"


def _keyed(documents: DataFrame) -> DataFrame:
    """Documents with ``doc`` and ``tag``, which tell any two texts apart."""
    return documents.withColumns(_place_columns())


def _place_columns() -> dict[str, Column]:
    return {"doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), "tag": F.xxhash64(F.coalesce("text", F.lit("")))}


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` values in a row."""
    n = len(values)
    padded = np.full((-(-n // width) + 1) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def pieces(block: X.Block) -> tuple[np.ndarray, ...]:
    """marker, content hash, text, start and number of windows of each piece, and
    whether its marker stands in it at several places, as it must for windows of
    one piece to be equal."""
    n = len(block.data)
    if n < LENGTH:
        none = np.zeros(0, np.int64)
        return none.view(_U), none.view(_U), none, none, none, none.astype(bool)
    sums = X.prefix_sums(block.data)
    at = np.arange(n - GRAM + 1, dtype=np.int64)
    grams = X.hash_ranges(sums, at, at + GRAM)
    least = _sliding_min((grams & ~_PLACE) | (at.view(_U) & _PLACE), _GRAMS)
    valid = np.zeros(len(least) + 1, np.int32)
    long = block.ends - block.starts >= LENGTH
    np.add.at(valid, block.starts[long], 1)
    np.add.at(valid, block.ends[long] - LENGTH + 1, -1)
    windows = np.flatnonzero(np.cumsum(valid[:-1]))
    if not len(windows):
        return pieces(X.Block(0, block.data[:0], block.starts[:0], block.ends[:0]))
    stands = windows + ((least[windows] - windows.view(_U)) & _PLACE).view(np.int64)
    marker = grams[stands]
    new = np.ones(len(windows), bool)
    new[1:] = (marker[1:] != marker[:-1]) | (windows[1:] != windows[:-1] + 1)
    text_starts = np.searchsorted(windows, block.starts[long])
    new[text_starts] = True
    first = np.flatnonzero(new)
    place = np.arange(len(windows)) - np.repeat(first, np.diff(np.append(first, len(windows))))
    first = np.flatnonzero(place % MOST_WINDOWS == 0)
    count = np.diff(np.append(first, len(windows)))
    start = windows[first]
    text = X.text_of(start, block)
    return marker[first], X.hash_ranges(sums, start, start + count + LENGTH - 1), text, start - block.starts[text], count, stands[first] != stands[first + count - 1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of all texts.  Among equal pieces of neighbouring texts all but
    the first are known to be repeats: they carry a marker of their own, so that
    copies of a common passage do not meet in one task."""
    for batch in batches:
        doc, tag = batch["doc"].to_numpy(), batch["tag"].to_numpy()
        found, size = [], 0
        for block in X.blocks(batch["text"]):
            marker, content, text, start, n, turns = pieces(block)
            found.append((marker, content, text + block.first_row, start, n, turns))
            size += len(block.data)
            if size >= TOGETHER_BYTES:
                yield _marked(doc, tag, found)
                found, size = [], 0
        if found:
            yield _marked(doc, tag, found)


def _marked(doc: np.ndarray, tag: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    marker, content, row, start, n, turns = map(np.concatenate, zip(*found))
    order = np.lexsort((start, tag[row], doc[row], content))
    same = np.zeros(len(order), bool)
    ranked, place = content[order], row[order]
    same[1:] = (ranked[1:] == ranked[:-1]) & (marker[order][1:] == marker[order][:-1])
    # The same place twice is a repeated row and no repeat.
    twin = same.copy()
    twin[1:] &= (doc[place][1:] == doc[place][:-1]) & (tag[place][1:] == tag[place][:-1]) & (start[order][1:] == start[order][:-1])
    order, same = order[~twin], same[~twin]
    later = np.zeros(len(marker), bool)
    later[order[same]] = True
    kept = np.sort(order)
    marker = np.where(later, X.mix(doc[row].view(_U) * _U(31) + start.astype(_U)), marker)
    columns = (marker.view(np.int64), content.view(np.int64), doc[row], tag[row], start.astype(np.int32), n.astype(np.int32), turns, later)
    return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], names=[c.split()[0] for c in PIECES.split(", ")])


def _search(rows: list[tuple[np.ndarray, ...]], texts: list[bytes]) -> pa.RecordBatch | None:
    """Windows of some pieces that equal an earlier one, as ranges."""
    doc, tag, start, n = (np.concatenate([r[k] for r in rows]) for k in range(4))
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8) + np.uint8(1)  # no UTF-8 text holds byte 255
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths + 1) - lengths - 1
    place = np.empty(len(doc), np.int64)
    by_place = np.lexsort((start, tag, doc))
    moved = np.zeros(len(doc), bool)  # repeated rows share one place
    for c in (doc[by_place], tag[by_place], start[by_place]):
        moved[1:] |= c[1:] != c[:-1]
    place[by_place] = np.cumsum(moved)
    order = suffix_array(joined)
    _, shared = permuted_common_prefixes(joined, order)
    group = np.cumsum(shared[order] < LENGTH)
    piece = np.repeat(np.arange(len(doc)), n)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    rank = np.full(len(joined), -1, np.int64)
    rank[begins[piece] + offset] = place[piece] * (2 * MOST_WINDOWS) + offset
    ranked = rank[order]
    real = ranked >= 0
    group, ranked, at = group[real], ranked[real], order[real]
    opens = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    smallest = np.minimum.reduceat(ranked, opens)
    repeated = np.zeros(len(joined) + 1, bool)
    repeated[at[ranked > np.repeat(smallest, np.diff(np.append(opens, len(group))))]] = True
    edges = np.flatnonzero(repeated[1:] != repeated[:-1]) + 1
    if repeated[0]:
        edges = np.concatenate([[0], edges])
    if not len(edges):
        return None
    a, b = edges[::2], edges[1::2]
    owner = np.searchsorted(begins, a, side="right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[owner]), pa.array(tag[owner]), pa.array((start[owner] + a - begins[owner]).astype(np.int32)), pa.array((b - a).astype(np.int32))],
        names=["doc", "tag", "start", "n"],
    )


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of a partition sorted by marker and place.  Pieces are cut
    into shards between markers; see ``_windows`` for rows without bytes."""
    rows, texts, size, last = [], [], 0, None
    first = [np.zeros(0, np.int64)] * 4
    for batch in batches:
        length = pc.binary_length(batch["piece"]).fill_null(-1).to_numpy()
        known, single, whole = (batch.filter(pa.array(k)) for k in (length < 0, length == 0, length > 0))
        if len(known):
            yield known.select(["doc", "tag", "start", "n"])
        if len(single):
            # The first row of a marker is the earliest; that of the last marker is carried on.
            place = [np.concatenate([f, single[c].to_numpy()]) for f, c in zip(first, ("marker", "doc", "tag", "start"))]
            opens = np.flatnonzero(np.concatenate([[True], place[0][1:] != place[0][:-1]]))
            earliest = np.repeat(opens, np.diff(np.append(opens, len(place[0]))))
            later = np.any([c != c[earliest] for c in place[1:]], axis=0)
            first = [c[opens[-1:]] for c in place]
            yield _ranges(*(c[later] for c in place[1:]), np.ones(later.sum()))
        marker = whole["marker"].to_numpy()
        columns = [whole[c].to_numpy() for c in ("doc", "tag", "start", "n")]
        content = whole["piece"].to_pylist()
        changes = [0, *(np.flatnonzero(marker[1:] != marker[:-1]) + 1).tolist(), len(marker)] if len(marker) else []
        for a, b in zip(changes, changes[1:]):
            if size >= SHARD_BYTES and marker[a] != last:
                if (found := _search(rows, texts)) is not None:
                    yield found
                rows, texts, size = [], [], 0
            rows.append(tuple(c[a:b] for c in columns))
            texts += content[a:b]
            size += sum(map(len, content[a:b]))
            last = marker[b - 1]
    if texts and (found := _search(rows, texts)) is not None:
        yield found


def _ranges(doc: np.ndarray, tag: np.ndarray, start: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(doc), pa.array(tag), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, names=["doc", "tag", "start", "n"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the pieces asked for, out of their texts, and the windows of
    those with a common marker."""
    for batch in batches:
        asked = batch["asked"]
        counts = np.diff(asked.offsets.to_numpy())
        flat = asked.flatten()
        marker, start, n = (flat.field(k).to_numpy() for k in range(3))
        common = flat.field(3).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(batch)), counts)
        doc, tag = batch["doc"].to_numpy()[row], batch["tag"].to_numpy()[row]
        texts = [t.encode() for t in batch["text"].to_pylist()]

        def cut(at: np.ndarray) -> list[bytes]:
            return [texts[r][s : s + k + LENGTH - 1] for r, s, k in zip(row[at].tolist(), start[at].tolist(), n[at].tolist())]

        at = np.flatnonzero(~common)
        yield _dealt(marker[at], doc[at], tag[at], start[at], n[at], pa.array(cut(at), pa.binary()))
        at = np.flatnonzero(common)
        turns = np.flatnonzero(np.diff(np.cumsum(n[at]) // WINDOWS_AT_ONCE, prepend=-1))
        for some in np.split(at, turns[1:]) if len(at) else ():
            yield from _windows(doc[some], tag[some], start[some], n[some], cut(some))


def _dealt(marker: np.ndarray, doc: np.ndarray, tag: np.ndarray, start: np.ndarray, n: np.ndarray, piece: pa.Array) -> pa.RecordBatch:
    columns = [pa.array(c) for c in (marker, doc, tag, start.astype(np.int32), n.astype(np.int32))]
    return pa.RecordBatch.from_arrays([*columns, piece], names=[c.split()[0] for c in DEALT.split(", ")])


def _windows(doc: np.ndarray, tag: np.ndarray, start: np.ndarray, n: np.ndarray, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The windows of some pieces, each with the hash of its bytes as its marker and
    no bytes.  Those that repeat one of these pieces are known to be repeats: their
    bytes are NULL, and they carry markers of their own, so that copies of a common
    window do not meet in one task."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    piece = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    at = offset + (np.cumsum(n + LENGTH - 1) - n - LENGTH + 1)[piece]
    content = X.hash_ranges(X.prefix_sums(data), at, at + LENGTH).view(np.int64)
    doc, tag, start = doc[piece], tag[piece], start[piece] + offset
    order = np.lexsort((start, tag, doc, content))
    ranked = content[order]
    opens = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    earliest = order[np.repeat(opens, np.diff(np.append(opens, len(order))))]
    later = np.zeros(len(order), bool)
    later[order] = np.any([c[order] != c[earliest] for c in (doc, tag, start)], axis=0)
    one = order[opens]
    yield _dealt(content[one], doc[one], tag[one], start[one], np.ones(len(one)), pa.array([b""] * len(one), pa.binary()))
    before = np.concatenate([[False], later[:-1] & (piece[1:] == piece[:-1])])
    run = np.flatnonzero(later & ~before)
    length = np.bincount(np.cumsum(later & ~before)[later] - 1, minlength=len(run))
    own = X.mix(doc[run].view(_U) * _U(31) + start[run].astype(_U)).view(np.int64)
    yield _dealt(own, doc[run], tag[run], start[run], length, pa.nulls(len(run), pa.binary()))


def _dealt_out(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """What is to be compared, with the marker that brings it together."""
    asked = found.where("not later").groupBy("doc", "tag").agg(F.collect_list(F.struct("marker", "start", "n", "common")).alias("asked"))
    places = keyed.select("doc", "tag", "text").join(asked, ["doc", "tag"])
    return places.select("doc", "tag", "text", "asked").mapInArrow(_fetch, DEALT)


def shared_pieces(keyed: DataFrame) -> DataFrame:
    """Pieces that equal an earlier one (``later``) or must be compared with others
    of their marker; ``common`` where these are too many for one suffix array."""
    cut = keyed.select("doc", "tag", "text").mapInArrow(_cut, PIECES)
    marked, equal = Window.partitionBy("marker"), Window.partitionBy("marker", "content").orderBy("doc", "tag", "start")
    return (
        cut.withColumn("later", F.col("later") | (F.rank().over(equal) > 1))
        .withColumn("differ", F.min("content").over(marked) != F.max("content").over(marked))
        .withColumn("common", F.sum(F.when(~F.col("later"), F.col("n") + LENGTH - 1).otherwise(0)).over(marked) > SHARD_BYTES)
        .where(F.col("later") | F.col("differ") | F.col("turns"))
        .select("marker", "doc", "tag", "start", "n", "later", "common")
    )


def repeated_ranges(keyed: DataFrame) -> DataFrame:
    """doc, tag and ``ranges``, the runs of repeated windows in that text as
    (start, n) pairs; texts without any are left out."""
    found = materialize(shared_pieces(keyed), "shared-pieces")
    searched = (
        _dealt_out(keyed, found)
        .repartition("marker")
        .sortWithinPartitions("marker", "doc", "tag", "start")
        .mapInArrow(_search_shards, "doc long, tag long, start int, n int")
    )
    ranges = found.where("later").select("doc", "tag", "start", "n").unionByName(searched)
    return ranges.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def _kept(text: bytes, ranges: list[dict] | None) -> tuple[bytes, int, int]:
    """What is left of a text, the bytes removed and the runs they form."""
    if not ranges:
        return text, 0, 0
    turns = np.zeros(len(text) + 1, np.int64)
    start = np.array([r["start"] for r in ranges])
    np.add.at(turns, start, 1)
    np.add.at(turns, start + [r["n"] + LENGTH - 1 for r in ranges], -1)
    gone = np.cumsum(turns)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def _with_ranges(documents: DataFrame, name: str) -> DataFrame:
    """The documents with a column ``name`` of their repeated ranges."""
    keyed = _keyed(documents.select("doc_id", "text"))
    at = X.unused_name("_place", [*documents.columns, name])
    found = repeated_ranges(keyed).select(F.struct("doc", "tag").alias(at), F.col("ranges").alias(name))
    place = F.struct(*(c.alias(n) for n, c in _place_columns().items()))
    return documents.withColumn(at, place).join(found, at, "left").drop(at)


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their texts.  Characters
    of which only some bytes were repeated go as a whole."""
    columns = documents.columns
    name = X.unused_name("_repeated", columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                t if not r else _kept(t.encode(), r)[0].decode(errors="ignore")
                for t, r in zip(batch["text"].to_pylist(), batch[name].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch[c] for c in columns], names=columns)

    rows = _with_ranges(documents.withColumn("text", F.col("text").cast("string")), name)
    return rows.select(*columns, name).mapInArrow(run, documents.schema)


def removal_digests(documents: DataFrame) -> DataFrame:
    """Bytes, removed bytes and runs, and a digest of what is left, by text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["text"].to_pylist(), batch["_repeated"].to_pylist()):
                data = (text or "").encode()
                left, removed, runs = _kept(data, ranges)
                rows.append((len(data), removed, runs, hashlib.sha256(left).hexdigest()))
            n, removed, runs, digest = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(digest, pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return _with_ranges(documents.select("doc_id", "text"), "_repeated").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "_repeated").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the passages that documents share with earlier text."""
    return removal_digests(read_table(spark, tables_dir, "documents"))
