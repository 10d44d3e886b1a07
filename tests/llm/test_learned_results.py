"""Operators that learn, by held-out accuracy or known matches."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from moraflow.llm import benchmark_leaks, importance, languages, quality_rules, url_filters
from moraflow.sources.tables import read_table


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def odd_documents(spark):
    rows = [(1, None), (1, ""), (None, "12 34"), (2, "word " * 20_000), (2, "word " * 20_000)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_quality_classifier_on_held_out_documents(spark, tables_dir):
    labels = read_table(spark, tables_dir, "labels")
    documents = read_table(spark, tables_dir, "documents")
    model = quality_rules.train(documents, labels)
    apart = F.pmod(F.shiftright(F.xxhash64("doc_id"), 20), F.lit(5)) == 0
    judged = quality_rules.judge(documents.where(apart), model).where("not base_failed").join(labels, "doc_id")
    shares = {(r["quality"], r["toxic"]): r["kept"] for r in judged.groupBy("quality", "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1, 0] > 0.97 and shares[0, 0] < 0.05 and shares[1, 1] < 0.5
    odd = quality_rules.judge(odd_documents(spark), model).collect()
    assert len(odd) == 5 and not any(r["kept"] for r in odd)


def test_languages_on_held_out_documents(spark, tables_dir):
    documents = read_table(spark, tables_dir, "documents")
    models = languages.learn(documents)
    found = languages.identify(documents, models).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    right = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = languages.identify(odd_documents(spark), models).collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and all(r["score"] == 0 for r in odd[:3])


def test_rare_languages_are_learned(spark):
    # Invented texts: one in a thousand is in the second language.
    rows = [(k, "ab" * 20, "common") if k % 1000 else (k, "xy" * 20, "rare") for k in range(20_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert languages.learn(documents, max_learned=40).langs == ["common", "rare"]


def test_mixed_text_has_both_languages(spark, tables_dir):
    documents = read_table(spark, tables_dir, "documents")
    models = languages.learn(documents)
    halves = [documents.where(f"lang = '{lang}' and n_chars > 2000").orderBy("doc_id").first()["text"][:2000] for lang in ("de", "en")]
    mixed = languages.identify(spark.createDataFrame([(1, " ".join(halves))], "doc_id long, text string"), models).first()
    assert set(mixed["langs"]) == {"de", "en"} and 0.3 < mixed["score"] < 0.7


def test_every_copied_benchmark_passage_is_found(spark, tables_dir):
    documents, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    passages = [(r["item_id"], r["text"]) for r in items.collect()]
    copied = {(r["doc_id"], i) for r in documents.collect() for i, p in passages if r["text"] and p in r["text"]}
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaked_items(documents, items).collect()}
    assert copied <= found and len(found) <= 1.02 * len(copied)


def test_reworded_passages_are_found_and_others_left(spark, tables_dir):
    documents, items = read_table(spark, tables_dir, "documents").limit(500), read_table(spark, tables_dir, "benchmark")
    rng = random.Random(6)
    row = max(items.collect(), key=lambda r: len(r["text"]))
    words = row["text"].split()
    reworded = " ".join(w if rng.random() > 0.15 else "otherwise" for w in words)
    made_up = spark.createDataFrame([(1, "so " * 50 + reworded + " and so on" * 9), (2, None), (3, "so " * 300)], "doc_id long, text string")
    both = documents.select("doc_id", "text").withColumn("doc_id", F.col("doc_id") + 10).unionByName(made_up)
    found = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks.leaked_items(both, items).where("doc_id < 10").collect()}
    assert found == {(1, row["item_id"])}
    assert benchmark_leaks.without_leaks(made_up, items.limit(0)).count() == 3


def test_common_subsequence():
    rng = random.Random(7)
    for _ in range(300):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert benchmark_leaks.common_subsequence(a, b) == best[-1, -1]


def test_url_classifier_on_hosts_it_never_saw(spark):
    urls = ["http://bets-casino.test/now", "http://adult-pills.test/", "http://library.test/books", "http://city-weather.test/en/4", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = url_filters.judge(pages, url_filters.train(spark)).orderBy("page_id").collect()
    assert [r["verdict"] for r in verdicts] == ["block", "block", "allow", "allow", "allow"]


def test_importance_sample(spark, tables_dir):
    sample = importance.document_sample(spark, tables_dir).join(read_table(spark, tables_dir, "labels"), "doc_id")
    kept = {r["good"]: r["kept"] for r in sample.groupBy(F.expr("quality = 1 and toxic = 0").alias("good")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[True] > kept[False] + 0.3
    odd = importance.resample(odd_documents(spark), odd_documents(spark).limit(0), share=0.5)
    assert odd.count() == 5


def test_cut_off_is_the_kth_largest(spark):
    rng = np.random.default_rng(8)
    values = np.round(rng.standard_normal(3000) * 10.0 ** rng.integers(-3, 4, 3000), 3)
    frame = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 17, 1500, 2999):
        assert importance.cut_off(frame, "v", k) == np.sort(values)[-k]


def test_copies_of_any_length_are_found_in_other_text(spark):
    # Invented words of two languages; copies stand in text of the other language.
    rng = random.Random(8)
    prose = lambda language, n: " ".join(f"{language}{int(5000 * rng.random() ** 3)}" for _ in range(n))
    items = [(k, prose("ab"[k % 2], rng.choice((7, 15, 40, 400)))) for k in range(3000)]
    copied = range(0, 3000, 10)
    documents = [(k, f"{prose('b', 300)} {items[k][1]} {prose('b', 300)}") for k in copied] + [(k, prose("a", 600)) for k in range(3000, 3050)]
    found = benchmark_leaks.leaked_items(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(k, k) for k in copied}


@pytest.mark.parametrize("every", [1, 3])
def test_widely_copied_passages_are_found(spark, every):
    # Invented words: one passage stands in each or in every third text.
    rng = random.Random(9)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    passage = prose(40)
    documents = spark.createDataFrame([(k, prose(200) + (f" {passage} " if k % every == 0 else " ") + prose(200)) for k in range(60)], "doc_id long, text string")
    found = benchmark_leaks.leaked_items(documents, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(0, 60, every))
    assert min(r["cosine"] for r in found) > 0.99


def test_url_classifier_on_held_out_urls(spark):
    """Every labelled URL is judged once by a model that never saw it."""
    urls = url_filters.labelled_urls()
    blocked = found = right = 0
    for part in range(4):
        model = url_filters.train(spark, [u for i, u in enumerate(urls) if i % 4 != part])
        apart = [(i, f"https://{url}", label) for i, (url, label) in enumerate(urls) if i % 4 == part]
        pages = spark.createDataFrame(apart, "page_id long, url string, label int")
        labels = {i: label for i, _, label in apart}
        for r in url_filters.judge(pages, model, rules=()).collect():
            blocked += labels[r.page_id]
            found += r.verdict == "block"
            right += r.verdict == "block" and labels[r.page_id]
    print(f"precision {right / found:.3f}, recall {right / blocked:.3f} of {blocked}")
    assert right / found >= 0.9 and right / blocked >= 0.8
