"""Ranked lexical search: the best documents for each item of a query set, exactly.

A document's score for an item is a sum over the item's terms of the term's weight times
a number that grows with its count in the document and falls with the document's length.
That is a product of two sparse vectors, so whole groups can be compared at once: one
tree over the items and one over each batch of documents hold, per node, the greatest
value of every coordinate.  The product of two nodes' maxima bounds the score of every
pair below them.  If it is less than the weakest score among the best ``k`` of all those
items, no pair below can matter, and the whole pair of groups is passed over.  Nothing is
lost by that; all numbers are whole and small enough for doubles to hold exactly.

Texts are read once.  What stays of a document is its length and its counts of the terms
that the items ask for, which every task turns into trees in batches of bounded size.
Each task returns at most ``k`` documents per item.  The query set goes through the driver
in parts of at most ``MOST_TERMS`` different terms, each with a pass over the texts.

Defined cases: NULL and empty texts have no terms and are in no result; items without
terms get no rows; items that share an id are one item with the terms of all; documents
that share an id are ranked by themselves; a document without an id comes after those with
the same score; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moraflow.config import materialize
from moraflow.llm import texts as X
from moraflow.sources.tables import read_table

BEST = 50
#: Different terms of the items that share a pass over the texts, and of those that share a tree.
MOST_TERMS, TREE_TERMS = 1 << 20, 1 << 13
#: Documents of a batch, and rows of a tree's leaf.
BATCH, LEAF = 512, 16
#: Columns by which rows of a tree are compared.
LIKENESS = 64
#: Places of documents without an id, after all others.
NO_ID = (1 << 63) - 1


def term_hashes(block: X.Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term (run of letters and digits, A-Z folded) and its text."""
    found = X.letter_runs(block)
    return X.hash_ranges(X.prefix_sums(block.data, fold_case=True), found.starts, found.ends), found.text


@dataclass
class Node:
    """Neighbouring rows of a matrix in its tree's order, the greatest value of each
    column, and the columns where that is not 0."""

    start: int
    stop: int
    most: np.ndarray
    parts: tuple[Node, ...] = ()

    def __post_init__(self) -> None:
        self.columns = np.flatnonzero(self.most)


def tree(matrix: np.ndarray) -> tuple[Node, np.ndarray]:
    """The rows' tree and their order in it.  Rows are compared by the columns used most."""
    used = np.count_nonzero(matrix, axis=0)
    looks = (matrix[:, np.argsort(-used, kind="stable")[:LIKENESS]] > 0).astype(np.float32)
    order = np.arange(len(matrix))
    return _halve(matrix, looks, order, 0, len(matrix)), order


def _halve(matrix: np.ndarray, looks: np.ndarray, order: np.ndarray, start: int, stop: int) -> Node:
    """Halve rows until leaves are small, each time along the line between two rows that
    are far apart, so that similar rows share a node and the maxima stay low."""
    rows = order[start:stop]
    if len(rows) <= LEAF:
        return Node(start, stop, matrix[rows].max(axis=0))
    seen = looks[rows]
    one = seen[np.argmin(seen @ seen[0])]
    other = seen[np.argmin(seen @ one)]
    order[start:stop] = rows[np.argsort(seen @ (one - other), kind="stable")]
    middle = (start + stop) // 2
    parts = _halve(matrix, looks, order, start, middle), _halve(matrix, looks, order, middle, stop)
    return Node(start, stop, np.maximum(parts[0].most, parts[1].most), parts)


@dataclass
class Items:
    """Items that share a tree, in its order: their places, the terms they use, and per
    item and term the term's weight or 0."""

    places: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    root: Node


def item_groups(items: list[np.ndarray], weight: np.ndarray) -> list[Items]:
    """Deal items (sorted term numbers each) into groups of bounded width.  Items with a
    frequent term in common, such as those of one language, come together."""
    common = [min(terms.tolist(), key=lambda t: (weight[t], t), default=-1) for terms in items]
    groups, held, used = [], [], set()
    for k in sorted((k for k in range(len(items)) if len(items[k])), key=lambda k: (common[k], k)):
        if held and len(used.union(items[k].tolist())) > TREE_TERMS:
            groups.append(held)
            held, used = [], set()
        held.append(k)
        used.update(items[k].tolist())
    made = []
    for places in [*groups, held] if held else groups:
        terms = np.unique(np.concatenate([items[k] for k in places]))
        weights = np.zeros((len(places), len(terms)))
        for row, k in enumerate(places):
            at = np.searchsorted(terms, items[k])
            weights[row, at] = weight[items[k]]
        root, order = tree(weights)
        made.append(Items(np.array(places)[order], terms, weights[order], root))
    return made


class BestDocuments:
    """The best ``k`` documents so far of each of ``n`` items."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.scores = [np.zeros(0)] * n
        self.ids = [np.zeros(0, np.int64)] * n
        #: The score of each item's kth document; below it nothing counts.
        self.weakest = np.zeros(n)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores[item], self.ids[item] = scores[best], ids[best]
        if len(best) == self.k:
            self.weakest[item] = scores[best[-1]]


def search_batch(items: Items, documents: np.ndarray, ids: np.ndarray, best: BestDocuments) -> int:
    """Compare documents (a row of term values each) with items through both trees.
    Returns how many pairs had to be scored."""
    scored = 0
    root, order = tree(documents)
    by_term, ids = np.ascontiguousarray(documents[order].T), ids[order]
    pairs = [(items.root, root)]
    while pairs:
        asked, found = pairs.pop()
        columns, places = asked.columns, items.places[asked.start : asked.stop]
        most = found.most[columns]
        bound = asked.most[columns] @ most
        if bound == 0 or bound < best.weakest[places].min():
            continue
        if found.parts and (found.stop - found.start >= asked.stop - asked.start or not asked.parts):
            pairs.extend((asked, part) for part in found.parts)
        elif asked.parts:
            pairs.extend((part, found) for part in asked.parts)
        else:
            # Single items against the group of documents, then the pairs that are left.
            weights = items.weights[asked.start : asked.stop, columns]
            left = weights @ most >= best.weakest[places]
            scores = weights[left] @ by_term[columns, found.start : found.stop]
            scored += scores.size
            good = (scores > 0) & (scores >= best.weakest[places[left]][:, None])
            for row in np.flatnonzero(good.any(axis=1)):
                best.add(places[left][row], scores[row, good[row]], ids[found.start : found.stop][good[row]])
    return scored


def term_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n_terms and, for the terms in ``vocabulary`` (sorted hashes), their numbers
    and counts.  Documents without any term are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for block in X.blocks(batch["text"]):
                hashes, text = term_hashes(block)
                n_terms = np.bincount(text, minlength=len(block))
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                asked = known[place] == hashes
                found, times = np.unique(text[asked] * len(known) + place[asked], return_counts=True)
                text, term = np.divmod(found, len(known))
                offsets = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                rows = pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(block.first_row, len(block)),
                        pa.array(n_terms),
                        pa.ListArray.from_arrays(offsets, pa.array(term.astype(np.int32))),
                        pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64))),
                    ],
                    names=["doc_id", "n_terms", "terms", "times"],
                )
                yield rows.filter(pa.array(n_terms > 0))

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, times array<long>")


def term_values(times: np.ndarray, n_terms: np.ndarray, n_documents: int, n_all: int) -> np.ndarray:
    """What a term's count in a document adds per unit of weight: it levels off with the
    count, later in longer documents."""
    lengths = n_terms.astype(object) if int(n_terms.max(initial=0)) * 50 * n_documents >= 1 << 63 else n_terms
    length = (50 + 50 * lengths * n_documents // n_all).astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 20 * length)


def _search(counts: DataFrame, groups: list[Items], n_items: int, k: int, n_documents: int, n_all: int) -> DataFrame:
    shared = counts.sparkSession.sparkContext.broadcast(groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(n_items, k)
        for whole in batches:
            for first in range(0, len(whole), BATCH):
                batch = whole.slice(first, BATCH)
                terms, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
                row = np.repeat(np.arange(len(batch)), batch["terms"].value_lengths().to_numpy())
                value = term_values(times, batch["n_terms"].to_numpy()[row], n_documents, n_all)
                ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
                for items in shared.value:
                    at = np.minimum(np.searchsorted(items.terms, terms), len(items.terms) - 1)
                    used = items.terms[at] == terms
                    values = np.zeros((len(batch), len(items.terms)))
                    values[row[used], at[used]] = value[used]
                    search_batch(items, values, ids, best)
        item = np.repeat(np.arange(n_items), [len(ids) for ids in best.ids])
        ids, scores = np.concatenate(best.ids), np.concatenate(best.scores).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], names=["item", "doc_id", "score"])

    found = counts.where("size(terms) > 0").mapInArrow(run, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _item_parts(items: DataFrame) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """Ids and term hashes of the items, in parts of bounded size."""
    ids, terms, n = [], [], 0
    for row in items.select(F.col("item_id").cast("long").alias("item_id"), "text").orderBy("item_id").toLocalIterator():
        found = [term_hashes(block)[0] for block in X.blocks(pa.array([row["text"]], pa.string()))]
        if ids and ids[-1] == row["item_id"]:
            terms[-1] = np.union1d(terms[-1], found[0])
            continue
        if n > MOST_TERMS:
            yield ids, terms
            ids, terms, n = [], [], 0
        ids.append(row["item_id"])
        terms.append(np.unique(found[0]))
        n += len(terms[-1])
    if ids:
        yield ids, terms


def best_documents(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` documents (doc_id, text) that match
    each item (item_id, text) best; fewer where fewer score above 0."""
    spark = documents.sparkSession
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for ids, terms in _item_parts(items):
        vocabulary = np.unique(np.concatenate(terms))
        if not len(vocabulary):
            continue
        counts = materialize(term_counts(documents, vocabulary), "term-counts")
        n_documents, n_all = counts.agg(F.count("*"), F.sum("n_terms")).first()
        if not n_documents:
            continue
        held = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holders = np.zeros(len(vocabulary), np.int64)
        holders[held["term"].to_numpy()] = held["count"].to_numpy()
        weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in holders.tolist()])
        groups = item_groups([np.searchsorted(vocabulary, t) for t in terms], weight)
        found = _search(counts, groups, len(ids), k, n_documents, n_all)
        names = spark.createDataFrame(pa.table([pa.array(range(len(ids)), pa.int64()), pa.array(ids, pa.int64())], names=["item", "item_id"]))
        found = found.join(names, "item")
        result = result.unionByName(found.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))
    return result


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
