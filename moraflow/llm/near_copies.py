"""SimHash near-duplicate groups, compared bit-sliced.

A document's fingerprint has 64 bits; bit i is one if over half of its word
shingles' hashes have it.  Documents whose fingerprints differ in at most three
bits are linked, and links are followed to whole components.

Fingerprints are first made distinct, so any number of copies costs one row.
Two fingerprints that differ in three bits agree on at least three of six bit
ranges; each fingerprint is dealt once to each choice of three, and only those
that agree there are compared.  A comparison holds the bit planes of many
fingerprints vertically, one machine word for 64 of them, and adds up all
distances with carry-save counters: two counter planes and a sticky overflow
plane.  A block is given up as soon as all of its distances have overflowed.

Defined cases: a NULL or blank text has fingerprint zero, which links like any
other; a text with fewer words than a shingle is one shingle; repeated ids and
rows share their group; a NULL id takes part and gets the component of its
fingerprint; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.config import materialize
from moraflow.llm import texts as X
from moraflow.operators.components import connected_components
from moraflow.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 3
_CUTS = (0, 11, 22, 33, 43, 54, 64)
#: Bit masks of which two fingerprints within the radius share one at least.
MASKS = tuple(
    sum(((1 << _CUTS[k + 1]) - (1 << _CUTS[k])) for k in chosen) for chosen in combinations(range(6), 6 - RADIUS)
)
#: Groups above this many fingerprints are compared part by part in many tasks.
PART = 4096
_FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_U = np.uint64


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in X.blocks(batch["text"], X.BLOCK_BYTES // 2):
                bits = np.fromiter((_fingerprint(block.text(i), shingle_words) for i in range(len(block))), _U, len(block))
                ids = batch["doc_id"].slice(block.first_row, len(block))
                yield pa.RecordBatch.from_arrays([ids, pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def _fingerprint(text: bytes, size: int) -> int:
    words = text.translate(_FOLD).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for k in range(0, len(ends), 65536):
        hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[k:], ends[k : k + 65536])], _U)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little")


def planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of fingerprints: row b, word w holds bit b of numbers
    64 w .. 64 w + 63."""
    padded = np.zeros(-len(prints) % 64 + len(prints), _U)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(_U)


def within_radius(queries: np.ndarray, prints: np.ndarray, stored: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (query, print) that differ in at most three bits."""
    stored = planes(prints) if stored is None else stored
    n_words = stored.shape[1]
    asked = np.repeat(np.arange(len(queries)), n_words)
    word = np.tile(np.arange(n_words), len(queries))
    low, high, over = (np.zeros(len(asked), _U) for _ in range(3))
    for b in range(64):
        flip = _U(0) - ((queries >> _U(b)) & _U(1))
        differs = stored[b][word] ^ flip[asked]
        carry = low & differs
        low ^= differs
        over |= high & carry
        high ^= carry
        if b % 8 == 7:  # drop the blocks in which every distance is over three
            alive = over != _U(0xFFFFFFFFFFFFFFFF)
            if not alive.all():
                asked, word, low, high, over = asked[alive], word[alive], low[alive], high[alive], over[alive]
            if not len(asked):
                break
    bits = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    found = word[at] * 64 + bit
    real = found < len(prints)
    return asked[at][real], found[real]


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest index that links a-b lead to from each of n indexes."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        np.minimum.at(root, before, root)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _compare(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the close pairs of one group join, at most one for
    each fingerprint, each to the smallest of its local component."""
    prints = np.unique(prints)
    stored = planes(prints)
    step = max(1, (1 << 18) // stored.shape[1])
    pairs = [within_radius(prints[k : k + step], prints, stored) for k in range(0, len(prints), step)]
    a = np.concatenate([q + k for (q, _), k in zip(pairs, range(0, len(prints), step))])
    b = np.concatenate([p for _, p in pairs])
    root = _roots(a, b, len(prints))
    moved = root != np.arange(len(prints))
    return prints[moved], prints[root[moved]]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the groups of a partition that is sorted by group."""

    def out(a, b):
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["src", "dst"])

    held_group, held = np.zeros(0, np.int64), np.zeros(0, _U)
    for batch in batches:
        group = np.concatenate([held_group, batch["grp"].to_numpy()])
        prints = np.concatenate([held, batch["bits"].to_numpy().view(_U)])
        cut = int(np.searchsorted(group, group[-1])) if (np.diff(group) >= 0).all() else _last_run(group)
        yield from (out(*x) for x in _groups(group[:cut], prints[:cut]))
        held_group, held = group[cut:], prints[cut:]
    yield from (out(*x) for x in _groups(held_group, held))


def _last_run(group: np.ndarray) -> int:
    changes = np.flatnonzero(group[1:] != group[:-1])
    return int(changes[-1]) + 1 if len(changes) else 0


def _groups(group: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of two, by far the most, are compared all at once."""
    if not len(group):
        return
    starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    sizes = np.diff(np.append(starts, len(group)))
    pair = starts[sizes == 2]
    a, b = prints[pair], prints[pair + 1]
    close = np.bitwise_count(a ^ b) <= RADIUS
    yield np.maximum(a, b)[close], np.minimum(a, b)[close]
    for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
        found = _compare(prints[s : s + n])
        if len(found[0]):
            yield found


def links(distinct_bits: DataFrame) -> DataFrame:
    """src and dst, enough links between distinct fingerprints within the radius
    to join all that are connected."""
    keyed = distinct_bits.select(
        "bits", F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(_signed(m)))) for k, m in enumerate(MASKS)])).alias("grp")
    )
    sizes = keyed.groupBy("grp").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, "grp")
    # A large group is dealt in parts, and every pair of parts is a group of its own.
    parts = F.ceil(F.col("size") / F.lit(PART)).cast("int")
    own = F.pmod(F.xxhash64("bits", F.lit(1)), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    large = shared.where(F.col("size") > PART).select("bits", "grp", own.alias("own"), other.alias("other"))
    dealt = shared.where(F.col("size") <= PART).select("grp", "bits").unionByName(
        large.select(F.xxhash64("grp", F.least("own", "other"), F.greatest("own", "other")).alias("grp"), "bits")
    )
    return dealt.repartition("grp").sortWithinPartitions("grp").mapInArrow(_linked, "src long, dst long").distinct()


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_copy_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest
    document id that links lead to."""
    prints = materialize(fingerprints(documents, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = connected_components(materialize(links(distinct.select("bits")), "fingerprint-links"))
    member = distinct.join(joined.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = member.join(smallest, "component").select("bits", "component_id")
    return prints.join(groups, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents with their near copies."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
