"""Find documents that give benchmark passages away, also reworded ones.

1. Word weights: inverse document frequencies over the whole corpus.
2. A latent space: a randomised singular value decomposition of the passages' TF-IDF
   matrix, with the products taken where the passages lie.  There is one space for every
   ``ITEMS_A_SPACE`` items, so that it tells them apart however many there are.
3. Candidates: every document is read in overlapping windows that grow with the
   items' lengths.  Items are candidates for the windows near them in the latent space.
   Words that no item has don't count there, so text in other languages around a copy
   does no harm.  Beside that, an index from words to items gives the windows that hold
   most of an item's telling words.
4. Checks: item and window must share a long common subsequence of words, and some of
   the item's telling words, its answer.

The benchmark is searched for in blocks of items, each in one pass over the
documents, so what a task holds is bounded however large the benchmark is.

Defined cases: NULL and blank texts and items match nothing; items of the same
text are each reported; items of under 8 words must stand in the text word for word,
as a share of so few is met by chance; rows that repeat an id are judged one by one and their
pairs reported once; without items nothing is found and every document is kept.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moraflow.llm import texts as X
from moraflow.sources.tables import read_table

BUCKET_BITS = 16
RANK, EXTRA = 96, 16
#: Cosine from which a window is a candidate.
MIN_COSINE = 0.6
#: Share of all of an item's words in order, and of its telling words, that must be
#: found.  Items of fewer than ``SHORT`` words must be found whole.
MIN_SHARE, MIN_ANSWER = 0.6, 0.3
SHORT = 8
#: A match may be longer than its item by this factor.
STRETCH = 1.25
ITEMS_AT_ONCE, ITEMS_A_SPACE = 2048, 256
#: Pairs of windows and items that are counted at a time.
PAIRS_AT_ONCE = 1 << 20
#: Chunks of words whose vectors are held at a time.
CHUNKS_AT_ONCE = 256
_U = np.uint64
_N = 1 << BUCKET_BITS


def _words(block: X.Block) -> tuple[np.ndarray, np.ndarray]:
    """Case-folded word hashes without punctuation, and the text of each."""
    spans = X.letter_runs(block)
    return X.hash_ranges(X.prefix_sums(block.data, fold_case=True), spans.starts, spans.ends), spans.text


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> _U(64 - BUCKET_BITS)).astype(np.int64)


def word_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of each word bucket over all documents.  It is 1
    for a word in all of them, so a passage that all hold keeps its weight."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(_N + 1, np.int64), 0
        for batch in batches:
            texts += len(batch)
            for block in X.blocks(batch["text"]):
                hashes, text = _words(block)
                keys = np.sort((text.astype(np.int64) << BUCKET_BITS) | _buckets(hashes))
                first = np.ones(len(keys), bool)
                first[1:] = keys[1:] != keys[:-1]
                seen[:_N] += np.bincount(keys[first] & (_N - 1), minlength=_N)
        seen[_N] = texts
        bucket = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(seen[bucket])], names=["bucket", "n"])

    found = documents.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(_N + 1)
    n[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return (1 + np.log((n[_N] + 1) / (n[:_N] + 1))).astype(np.float32)


def _item_rows(batch: pa.RecordBatch, weights: np.ndarray, used: np.ndarray) -> Iterator[np.ndarray]:
    """Unit TF-IDF rows of benchmark passages over the buckets ``used``, some at a time."""
    for block in X.blocks(batch["text"], 1 << 15):
        hashes, text = _words(block)
        rows = np.zeros((len(block), len(used)), np.float32)
        np.add.at(rows, (text, np.searchsorted(used, _buckets(hashes))), 1)
        rows *= weights[used]
        yield rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def latent_space(items: DataFrame, weights: np.ndarray, used: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Buckets ``used`` x rank: the leading right singular vectors of the items' TF-IDF
    matrix A.  A random sketch is multiplied by A'A, made orthogonal, and the small matrix
    that A'A becomes on it is solved."""
    width = min(rank + EXTRA, len(used))
    start = np.random.default_rng(7).standard_normal((len(used), width)).astype(np.float32)

    def summed(product: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
        """Add up a product over all items; its rows are few, as items come in blocks."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, np.float32)
            for batch in batches:
                for rows in _item_rows(batch, weights, used):
                    total += product(rows)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

        parts = items.select("text").mapInArrow(run, "total binary").toArrow()["total"]
        return sum((np.frombuffer(p.as_py(), np.float32).reshape(shape) for p in parts), np.zeros(shape, np.float32))

    basis = np.linalg.qr(summed(lambda rows: rows.T @ (rows @ start), start.shape))[0]
    values, vectors = np.linalg.eigh(summed(lambda rows: (rows @ basis).T @ (rows @ basis), (basis.shape[1],) * 2))
    kept = [k for k in np.argsort(-values)[:rank] if values[k] > 1e-6 * values.max()]
    return basis @ vectors[:, kept].astype(np.float32)


@dataclass
class Postings:
    """The items of like length that each word is telling for: those of word k are
    ``items[starts[k]:starts[k + 1]]``.  Two neighbouring chunks of ``chunk`` words
    hold any stretch that could match one of them."""

    chunk: int
    starts: np.ndarray
    items: np.ndarray


@dataclass
class Items:
    """A block of benchmark items, ready to be looked for.  ``vocabulary`` holds all
    telling words in order, ``known`` the buckets they fall in, and ``needed`` how
    many of its telling words each item asks for."""

    ids: list[int]
    latent: np.ndarray
    words: list[list[int]]
    telling: list[set[int]]
    place: np.ndarray
    space: np.ndarray
    vocabulary: np.ndarray
    known: np.ndarray
    needed: np.ndarray
    postings: list[Postings]


def _share(item: list[int]) -> float:
    return MIN_SHARE if len(item) >= SHORT else 1.0


def _stretch(item: list[int]) -> int:
    """Words in the longest stretch that may match an item."""
    return int(STRETCH * len(item)) + 1


def prepare(items: list[tuple[int, str]], weights: np.ndarray, used: np.ndarray, space: np.ndarray) -> Items:
    """Latent vectors, words and telling words: the third with the largest
    weights.  ``space`` has a row for each word bucket in ``used``."""
    place = np.full(_N, -1, np.int32)
    place[used] = np.arange(len(used))
    compact = space * weights[used, None]
    latent, words, telling = [], [], []
    for _, text in items:
        hashes = np.concatenate([np.zeros(0, _U), *(_words(b)[0] for b in X.blocks(pa.array([text], pa.string())))])
        latent.append(_latent(hashes, place, compact))
        words.append(hashes.tolist())
        distinct = np.unique(hashes)
        heavy = np.argsort(-weights[_buckets(distinct)], kind="stable")
        telling.append(distinct[heavy[: -(-len(distinct) // 3)]])
    vocabulary, word = np.unique(np.concatenate(telling), return_inverse=True)
    owner = np.repeat(np.arange(len(items)), [len(t) for t in telling])
    chunk = np.array([1 << max(5, (_stretch(w) - 1).bit_length()) for w in words])
    postings = []
    for size in np.unique(chunk[owner]).tolist():
        here = np.flatnonzero(chunk[owner] == size)
        here = here[np.argsort(word[here], kind="stable")]
        postings.append(Postings(size, np.searchsorted(word[here], np.arange(len(vocabulary) + 1)), owner[here]))
    known = np.zeros(_N, bool)
    known[_buckets(vocabulary)] = True
    needed = np.array([np.ceil(_share(w) * len(t) - 1e-9) for w, t in zip(words, telling)])
    return Items(
        [i for i, _ in items], np.array(latent, np.float32), words, [set(t.tolist()) for t in telling], place, compact, vocabulary, known, needed, postings
    )


def _latent(hashes: np.ndarray, place: np.ndarray, space: np.ndarray) -> np.ndarray:
    """Unit vector of a passage in the latent space."""
    at = place[_buckets(hashes)]
    vector = space[at[at >= 0]].sum(axis=0)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one machine step per word of
    ``b``: bit i of the row is 0 where the length grows at a[i]."""
    places: dict[int, int] = {}
    for k, w in enumerate(a):
        places[w] = places.get(w, 0) | (1 << k)
    full = (1 << len(a)) - 1
    row = full
    for w in b:
        if hit := row & places.get(w, 0):
            row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def _matches(item: list[int], telling: set[int], around: list[int]) -> tuple[float, float, int]:
    """Shares of the telling words and of the common subsequence in the best
    stretch of ``around`` that is little longer than the item, and its start.
    Without enough telling words, the sequence is not looked for."""
    answer = len(telling.intersection(around)) / max(len(telling), 1)
    if answer < MIN_ANSWER:
        return answer, 0.0, 0
    length, best, start = _stretch(item), 0, 0
    step = max(1, length - len(item))
    for k in range(0, max(1, len(around) - length + step), step):
        if (shared := common_subsequence(item, around[k : k + length])) > best:
            best, start = shared, k
    return answer, best / len(item), start


def _candidates(hashes: np.ndarray, text: np.ndarray, first_word: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, begin, end) of each window of words that holds enough of an
    item's telling words."""
    at = np.flatnonzero(items.known[_buckets(hashes)])
    word = np.searchsorted(items.vocabulary, hashes[at])
    real = items.vocabulary[np.minimum(word, len(items.vocabulary) - 1)] == hashes[at]
    at, word = at[real], word[real]
    ends = np.append(first_word[1:], len(hashes))
    for part in items.postings:
        asked = part.starts[word + 1] > part.starts[word]
        place, telling = at[asked], word[asked]
        chunks = -(-(ends - first_word) // part.chunk)
        base = np.cumsum(chunks) - chunks
        nth = (place - first_word[text[place]]) // part.chunk
        window = base[text[place]] + nth
        # A window is a chunk and the next one of the same text.
        keys = np.unique(np.concatenate([window, window[nth > 0] - 1]) * len(items.vocabulary) + np.concatenate([telling, telling[nth > 0]]))
        window, telling = np.divmod(keys, len(items.vocabulary))
        counts = part.starts[telling + 1] - part.starts[telling]
        before = np.cumsum(counts) - counts
        opens = np.flatnonzero(np.diff(window, prepend=-1))
        cuts = opens[np.flatnonzero(np.diff(before[opens] // PAIRS_AT_ONCE, prepend=-1))]
        for a, b in zip(cuts, np.append(cuts[1:], len(keys))):
            n = counts[a:b]
            posting = np.arange(n.sum()) + np.repeat(part.starts[telling[a:b]] - before[a:b] + before[a], n)
            pairs, found = np.unique(np.repeat(window[a:b], n) * len(items.ids) + part.items[posting], return_counts=True)
            chosen, item = np.divmod(pairs, len(items.ids))
            enough = found >= items.needed[item]
            chosen, item = chosen[enough], item[enough]
            t = np.searchsorted(base + chunks, chosen, side="right")
            begin = first_word[t] + (chosen - base[t]) * part.chunk
            yield from zip(t.tolist(), item.tolist(), begin.tolist(), np.minimum(begin + 2 * part.chunk, ends[t]).tolist())


def _turns(text: np.ndarray, nth: np.ndarray) -> np.ndarray:
    """Where another text or chunk begins."""
    return np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(nth, prepend=-1) != 0))


def _similar(hashes: np.ndarray, text: np.ndarray, first_word: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, begin, end) of each window of words near an item in the latent
    space."""
    row = items.place[_buckets(hashes)]
    at = np.flatnonzero(row >= 0)
    if not len(at):
        return
    t, ends, parts = text[at], np.append(first_word[1:], len(hashes)), sorted(items.postings, key=lambda part: part.chunk)
    size = parts[0].chunk
    nth = (at - first_word[t]) // size
    opens = _turns(t, nth)
    # Word vectors are added up some chunks at a time, as a text may be very long.
    cuts = [*range(0, len(opens), CHUNKS_AT_ONCE), len(opens)]
    stops = np.append(opens, len(at))
    sums = np.concatenate([np.add.reduceat(items.space[row[at[stops[a] : stops[b]]]], opens[a:b] - opens[a], axis=0) for a, b in zip(cuts, cuts[1:])])
    t, nth = t[opens], nth[opens]
    for part in parts:
        asked = np.unique(part.items)
        # Chunk sizes are powers of two, so larger chunks are made of smaller ones.
        nth, size = nth // (part.chunk // size), part.chunk
        opens = _turns(t, nth)
        sums, t, nth = np.add.reduceat(sums, opens, axis=0), t[opens], nth[opens]
        # A window is a chunk and the next one of the same text.
        follows = np.flatnonzero((t[1:] == t[:-1]) & (nth[1:] == nth[:-1] + 1))
        windows = sums.copy()
        windows[follows] += sums[follows + 1]
        windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
        window, item = np.nonzero(windows @ items.latent[asked].T >= MIN_COSINE)
        begin = first_word[t[window]] + nth[window] * part.chunk
        yield from zip(t[window].tolist(), asked[item].tolist(), begin.tolist(), np.minimum(begin + 2 * part.chunk, ends[t[window]]).tolist())


def leaks_in(block: X.Block, items: Items) -> Iterator[tuple[int, int, float, float, float]]:
    """(text, item, cosine, answer share, sequence share) of each pair found."""
    hashes, text = _words(block)
    if not len(hashes) or not len(items.vocabulary):
        return
    best: dict[tuple[int, int], tuple[float, float, int]] = {}
    first_word = np.searchsorted(text, np.arange(len(block)))
    for t, i, begin, end in {*_similar(hashes, text, first_word, items), *_candidates(hashes, text, first_word, items)}:
        answer, sequence, start = _matches(items.words[i], items.telling[i], hashes[begin:end].tolist())
        if sequence >= _share(items.words[i]):
            best[t, i] = max(best.get((t, i), (0.0, 0.0, 0)), (sequence, answer, begin + start))
    for (t, i), (sequence, answer, start) in best.items():
        passage = hashes[start : min(start + len(items.words[i]), int(np.searchsorted(text, t, side="right")))]
        yield t, i, float(_latent(passage, items.place, items.space) @ items.latent[i]), answer, sequence


def _prepared(spark: SparkSession, held: list[tuple[int, str]], weights: np.ndarray) -> list[Items]:
    made = []
    for k in range(0, len(held), ITEMS_A_SPACE):
        part = held[k : k + ITEMS_A_SPACE]
        used = np.unique(np.concatenate([_buckets(_words(b)[0]) for _, text in part for b in X.blocks(pa.array([text], pa.string()))]))
        if len(used):
            space = latent_space(spark.createDataFrame(part, "item_id long, text string"), weights, used)
            made.append(prepare(part, weights, used, space))
    return made


def _item_blocks(documents: DataFrame, benchmark: DataFrame) -> Iterator[list[Items]]:
    """The benchmark in blocks of bounded size, ordered by id."""
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    weights = word_weights(documents)
    held: list[tuple[int, str]] = []
    for row in items.orderBy("item_id", "text").toLocalIterator():
        held.append((row["item_id"], row["text"]))
        if len(held) == ITEMS_AT_ONCE:
            yield _prepared(documents.sparkSession, held, weights)
            held = []
    if held:
        yield _prepared(documents.sparkSession, held, weights)


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and how well they match, for each benchmark item that a
    document gives away."""
    schema = "doc_id long, item_id long, cosine double, answer_share double, sequence_share double"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = rows.sparkSession.createDataFrame([], schema)
    for items in _item_blocks(documents, benchmark):
        shared = rows.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in X.blocks(batch["text"], X.BLOCK_BYTES // 2):
                    hits = [(t, items.ids[i], *scores) for items in shared.value for t, i, *scores in leaks_in(block, items)]
                    text, item, *scores = zip(*hits) if hits else ((),) * 5
                    ids = batch["doc_id"].take(pa.array([block.first_row + t for t in text], pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(item, pa.int64()), *(pa.array(s, pa.float64()) for s in scores)],
                        names=["doc_id", "item_id", "cosine", "answer_share", "sequence_share"],
                    )

        found = found.unionByName(rows.mapInArrow(run, schema))
    return found.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in ("cosine", "answer_share", "sequence_share")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that give no benchmark item away."""
    kept = documents
    for items in _item_blocks(documents, benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                for block in X.blocks(batch["text"], X.BLOCK_BYTES // 2):
                    clean[[block.first_row + hit[0] for items in shared.value for hit in leaks_in(block, items)]] = False
                yield batch.filter(pa.array(clean))

        kept = kept.mapInArrow(run, documents.schema)
    return kept


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items given away by documents."""
    return leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
