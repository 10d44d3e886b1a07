"""Ranked search against scores worked out one by one."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from moraflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_ranks(documents, items, k):
    counts = [(i, Counter(terms_of(t))) for i, t in documents if terms_of(t)]
    n_documents, n_all = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        scored = []
        for i, c in counts:
            length = 100 - 50 + (50 * sum(c.values()) * n_documents) // n_all
            score = sum(
                math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * length)) for t in set(terms_of(text))
            )
            scored += [(-score, i)] if score > 0 else []
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


def made_up_texts(n, seed):
    """Invented texts in two made-up languages, with copies, odd bytes and gaps."""
    rng = random.Random(seed)
    langs = [["the", "THE", "of", *(f"w{k}" for k in range(80))], ["der", "Über", "ÜBER", "été_x", *(f"v{k}" for k in range(80))]]
    texts = [None, "", " --- ", "the " * 3000]
    for _ in range(n - len(texts)):
        words = rng.choice(langs)
        texts.append(rng.choice([" ", "\n", "\x00-"]).join(rng.choices(words, k=rng.choice([3, 20, 60]))))
    return texts[: n // 2] + texts[: n - n // 2]


@pytest.mark.parametrize("tree_terms", [40, 1 << 13])
def test_ranks_equal_brute_force(spark, monkeypatch, tree_terms):
    monkeypatch.setattr(ranked_search, "TREE_TERMS", tree_terms)
    documents = list(enumerate(made_up_texts(900, 1)))
    items = list(enumerate(made_up_texts(40, 2)[4:]))
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in documents], "doc_id int, text string, rank int, item string").repartition(3)
    found = ranked_search.best_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == expected_ranks(documents, items, 7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    named = lambda df: df.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.best_documents(none, named(some)).count() == 0
    assert ranked_search.best_documents(some, named(none)).count() == 0
    assert ranked_search.best_documents(some, named(some)).count() == 1


def test_groups_are_passed_over():
    """Once good documents are known, most pairs are never scored."""
    rng = np.random.default_rng(4)
    weights = np.eye(64)[rng.integers(0, 64, 200)] * 1000
    items = ranked_search.item_groups([np.flatnonzero(row) for row in weights], np.full(64, 1000))
    best = ranked_search.BestDocuments(200, 5)
    documents = np.eye(64)[rng.integers(0, 64, 512)] * rng.integers(1, 9, (512, 1))
    scored = [sum(ranked_search.search_batch(group, documents[:, group.terms] * size, np.arange(512), best) for group in items) for size in (9, 1)]
    assert scored[0] < 200 * 512 / 2 and scored[1] < scored[0] / 2
