"""Suffix arrays by induced sorting, and the common prefixes of neighbours.

Everything is done in whole-array steps.  Suffixes are classified as smaller or
larger than the next one; the leftmost smaller suffixes of each run are sorted by
their substrings, named, and sorted as a shorter text if names repeat; all other
suffixes are then induced from them, bucket by bucket.
"""

from __future__ import annotations

import numpy as np

#: Texts with more different symbols are sorted by prefix doubling: induction
#: would take one step for each symbol.
MOST_SYMBOLS = 2048


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions of the suffixes of ``text`` (integers from 0 up) in order."""
    text = np.asarray(text, np.int32)
    n = len(text)
    if n < 2:
        return np.arange(n, dtype=np.int32)
    n_symbols = int(text.max()) + 2
    if n_symbols > MOST_SYMBOLS:
        return _by_doubling(text)
    # A closing symbol smaller than all others ends the text.
    text = np.append(text + 1, np.int32(0))
    smaller = _smaller_than_next(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(text, minlength=n_symbols))
    steps = _Induction(text, smaller, ends)
    order = steps.run(leftmost)
    is_leftmost = np.zeros(n + 1, bool)
    is_leftmost[leftmost] = True
    ranked = order[is_leftmost[order]]
    names, n_names = _name(text, ranked, leftmost)
    if n_names < len(leftmost):
        ranked = leftmost[suffix_array(names)]
    return steps.run(ranked)[1:]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; runs of one symbol
    follow the symbol after the run."""
    n = len(text)
    smaller = np.zeros(n, bool)
    smaller[-1] = True
    change = np.flatnonzero(text[1:] != text[:-1])
    if len(change):
        verdict = text[change] < text[change + 1]
        lengths = np.diff(np.concatenate([[-1], change]))
        smaller[: change[-1] + 1] = np.repeat(verdict, lengths)
    return smaller


def _name(text: np.ndarray, ranked: np.ndarray, leftmost: np.ndarray) -> tuple[np.ndarray, int]:
    """Number the substrings between leftmost smaller suffixes in their order;
    equal substrings get one number.  Returns the numbers in text order."""
    stop = np.empty(len(text), np.int32)
    stop[leftmost] = np.append(leftmost[1:], len(text) - 1)
    length = stop[ranked] - ranked
    differs = np.ones(len(ranked), bool)
    differs[1:] = length[1:] != length[:-1]
    open_pairs = np.flatnonzero(~differs)
    offset = 0
    while len(open_pairs):
        a, b = ranked[open_pairs] + offset, ranked[open_pairs - 1] + offset
        other = text[a] != text[b]
        differs[open_pairs[other]] = True
        open_pairs = open_pairs[~other & (offset < length[open_pairs])]
        offset += 1
    names = np.empty(len(text), np.int32)
    names[ranked] = np.cumsum(differs) - 1
    return names[leftmost], int(differs.sum())


class _Induction:
    """Sorts all suffixes of a text from its sorted leftmost smaller ones."""

    def __init__(self, text: np.ndarray, smaller: np.ndarray, ends: np.ndarray):
        self.text, self.ends = text, ends
        self.starts = np.concatenate([[0], ends[:-1]])
        larger = np.bincount(text[~smaller], minlength=len(ends))
        self.larger_ends = self.starts + larger
        before = np.empty(len(text), bool)  # whether the suffix before is a larger one
        before[0], before[1:] = False, ~smaller[:-1]
        self.larger_before = before
        self.smaller_before = ~before
        self.smaller_before[0] = False

    def run(self, leftmost: np.ndarray) -> np.ndarray:
        text, starts, ends = self.text, self.starts.tolist(), self.ends.tolist()
        order = np.full(len(text), -1, np.int32)
        symbols = text[leftmost]
        seeds = np.split(leftmost[np.argsort(symbols, kind="stable")], np.cumsum(np.bincount(symbols, minlength=len(ends)))[:-1])
        # Larger suffixes, smallest symbols first: each bucket's front fills
        # from the suffixes after them, and then from itself.
        fill = self.starts.copy()
        for symbol in range(len(ends)):
            at = starts[symbol]
            while at < fill[symbol]:
                found = order[at : fill[symbol]]
                at = int(fill[symbol])
                self._append(found, order, fill)
            self._append(seeds[symbol], order, fill)
        # Smaller suffixes, largest symbols first, from each bucket's back.
        fill = self.ends.copy()
        larger_ends = self.larger_ends.tolist()
        for symbol in range(len(ends) - 1, -1, -1):
            at = ends[symbol]
            while at > fill[symbol]:
                found = order[fill[symbol] : at][::-1]
                at = int(fill[symbol])
                self._prepend(found, order, fill)
            self._prepend(order[starts[symbol] : larger_ends[symbol]][::-1], order, fill)
        order[0] = len(text) - 1
        return order

    def _append(self, found: np.ndarray, order: np.ndarray, fill: np.ndarray) -> None:
        found = found[self.larger_before[found]] - 1
        if len(found):
            found, symbol, place = _dealt(found, self.text)
            order[fill[symbol] + place] = found
            fill += np.bincount(symbol, minlength=len(fill))

    def _prepend(self, found: np.ndarray, order: np.ndarray, fill: np.ndarray) -> None:
        found = found[self.smaller_before[found]] - 1
        if len(found):
            found, symbol, place = _dealt(found, self.text)
            order[fill[symbol] - 1 - place] = found
            fill -= np.bincount(symbol, minlength=len(fill))


def _dealt(found: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes by first symbol, with their place among those that share it."""
    symbol = text[found].astype(np.int16)
    by_symbol = np.argsort(symbol, kind="stable")
    found, symbol = found[by_symbol], symbol[by_symbol]
    first = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
    place = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    return found, symbol, place


def _by_doubling(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by twice as many symbols each time."""
    n, width = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - width, 0)] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        if rank[order[-1]] == n - 1:
            return order.astype(np.int32)
        width *= 2


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position the suffix before it in order (-1: none), and how many
    symbols the two share.  Symbols are below 256.

    Where both suffixes follow one and the same symbol, the length is that of the
    position before less one; only the others are compared."""
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    lead = np.ones(n, bool)
    inner = np.flatnonzero((before[1:] > 0)) + 1
    lead[inner] = text[inner - 1] != text[before[inner] - 1]
    compared = np.flatnonzero(lead & (before >= 0))
    # Eight symbols at a time, read as one number.
    padded = np.concatenate([text, np.zeros(8, text.dtype)]).astype(np.uint64)
    eight = np.zeros(n, np.uint64)
    for k in range(8):
        eight |= (padded[k : k + n] & np.uint64(0xFF)) << np.uint64(8 * k)
    a, b, at = compared, before[compared], compared
    while len(at):
        inside = np.maximum(a, b) + 8 <= n
        same = inside.copy()
        same[inside] = eight[a[inside]] == eight[b[inside]]
        x, y, k = a[~same], b[~same], at[~same]
        while len(k):
            go = np.maximum(x, y) < n
            go[go] = text[x[go]] == text[y[go]]
            x, y, k = x[go] + 1, y[go] + 1, k[go]
            shared[k] += 1
        shared[at[same]] += 8
        a, b, at = a[same] + 8, b[same] + 8, at[same]
    leads = np.maximum.accumulate(np.where(lead, np.arange(n), 0))
    return before, np.where(lead, shared, shared[leads] - (np.arange(n) - leads))
