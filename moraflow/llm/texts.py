"""Whole-batch text primitives for Arrow tasks.

A block holds the UTF-8 bytes of some texts end to end.  Words, lines and
hashes are computed for all of its texts at once with numpy, so a task's cost
follows its bytes and not its number of rows.  Blocks are cut between texts,
never inside one: a text longer than the block size is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.int64).astype(_U)
_FOLDED_CODES = _CODES.copy()
_FOLDED_CODES[65:91] = _CODES[97:123]
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of letters and digits; every byte of a non-ASCII character counts.
LETTER = np.zeros(256, bool)
LETTER[48:58] = LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
_powers: dict[str, np.ndarray] = {}
#: A prime and a base for second hashes, whose sums wrap at the prime.
_PRIME, _PRIME_BASE = (1 << 31) - 1, 1_103_515_245


@dataclass
class Block:
    """``data`` holds the bytes; text i is ``data[starts[i]:ends[i]]``."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def __len__(self) -> int:
        return len(self.starts)


@dataclass
class Spans:
    """Byte ranges inside a block, in order, with the text each lies in."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def per_text(self, n: int) -> np.ndarray:
        return np.bincount(self.text, minlength=n)


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks; NULL counts as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    column = column.fill_null("") if column.null_count else column
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        at = offsets[row : stop + 1] - offsets[row]
        yield Block(row, data[offsets[row] : offsets[stop]], at[:-1], at[1:])
        row = stop


def _runs(inside: np.ndarray, block: Block) -> Spans:
    """Maximal runs of True bytes that do not cross from text to text."""
    n = len(inside)
    before = np.empty(n + 1, bool)
    before[0], before[1:] = False, inside
    after = np.empty(n + 1, bool)
    after[:n], after[n] = inside, False
    cuts = np.concatenate([block.starts, block.ends])
    opens = before[:-1] < inside
    inner = cuts[cuts < n]
    opens[inner] = inside[inner]
    closes = after[1:] < inside
    inner = cuts[cuts > 0] - 1
    closes[inner] = inside[inner]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Spans(starts, ends, text_of(starts, block))


def text_of(at: np.ndarray, block: Block) -> np.ndarray:
    """The text that each byte position lies in (empty texts hold none)."""
    return np.searchsorted(block.ends, at, side="right")


def words(block: Block) -> Spans:
    """Runs of bytes that are no ASCII white space."""
    return _runs(~WHITE[block.data], block)


def letter_runs(block: Block) -> Spans:
    """Words without the punctuation around them."""
    return _runs(LETTER[block.data], block)


def lines(block: Block) -> Spans:
    """Non-empty runs between line feeds."""
    return _runs(block.data != 10, block)


def _power(base: np.uint64, n: int, name: str) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2 ** 64, kept for the next block."""
    have = _powers.get(name)
    if have is None or len(have) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, _U)
        steps[0] = 1
        have = np.cumprod(steps, dtype=_U)
        if n <= 2 * BLOCK_BYTES:
            _powers[name] = have
    return have[: n + 1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all 64 bits, so that any bits of the result can be a bucket."""
    h = h ^ (h >> _U(32))
    h = h * _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    h *= _U(0xD6E8FEB86659FD93)
    h ^= h >> _U(32)
    return h


def prefix_sums(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running polynomial sums from which any range's hash follows."""
    codes = (_FOLDED_CODES if fold_case else _CODES)[data]
    codes *= _power(_BASE, len(data), "up")[:-1]
    sums = np.empty(len(data) + 1, _U)
    sums[0] = 0
    np.cumsum(codes, out=sums[1:])
    return sums


def hash_ranges(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges: equal bytes give equal hashes wherever
    they stand and in whatever block."""
    h = sums[ends] - sums[starts]
    h *= _power(_BASE_INVERSE, len(sums), "down")[starts]
    return mix(h)


def _prime_power(base: int, n: int, name: str) -> np.ndarray:
    """base ** 0 .. base ** n modulo the prime, kept for the next block."""
    have = _powers.get(name, np.ones(1, np.int64))
    while len(have) <= n:
        have = np.concatenate([have, have * pow(base, len(have), _PRIME) % _PRIME])
    if n <= 2 * BLOCK_BYTES:
        _powers[name] = have
    return have[: n + 1]


def sure_hashes(data: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges that also tell long repetitive patterns apart.  Sums that
    wrap at 2 ** 64 are equal for some of these whatever the base, so a second
    sum, modulo a prime, is mixed in.  ``sums`` are the ``prefix_sums`` of ``data``."""
    codes = (_CODES >> _U(33)).astype(np.int64)[data]
    codes *= _prime_power(_PRIME_BASE, len(data), "prime up")[:-1]
    codes %= _PRIME
    running = np.concatenate([[0], np.cumsum(codes)])
    second = (running[ends] - running[starts]) % _PRIME
    second *= _prime_power(pow(_PRIME_BASE, -1, _PRIME), len(data), "prime down")[starts]
    return mix(hash_ranges(sums, starts, ends) + (second % _PRIME).astype(_U))


def per_text_sums(values: np.ndarray, block: Block) -> np.ndarray:
    """Sum one value per byte over each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[block.ends] - sums[block.starts]


def unused_name(name: str, columns: Iterable[str]) -> str:
    """``name``, with as many underscores in front as make it unlike all ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
