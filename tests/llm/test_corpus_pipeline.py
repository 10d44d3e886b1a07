"""The stages of the corpus pipeline on odd rows.  All texts are made up."""

import os
import random

import pytest

import corpus_pipeline as C

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
COLUMNS = "doc_id long, text string, n_chars int, _row string, _place int, _repeated int, ids string, label int"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(9000)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(5, prose(1)), (None, prose(1)), (3, prose(1)), (None, prose(2)), (None, prose(2)), (4, prose(3)), (4, prose(4)), (4, prose(4)), (None, prose(5)), (6, None), (7, ""), (8, prose(6, 30_000))]
    return spark.createDataFrame([(i, t, 0, "x", 1, 2, "y", 3) for i, t in rows], COLUMNS).repartition(3)


def test_one_of_each_group_stays(spark, docs):
    kept = C.keep_one_of_each_group(spark, docs, TABLES)
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(3, prose(1)), (None, prose(2)), (4, prose(3)), (4, prose(4)), (None, prose(5)), (6, None), (8, prose(6, 30_000))], key=str)


@pytest.mark.parametrize("stage", [f for _, f in C.STAGES[2:]], ids=[n for n, _ in C.STAGES[2:]])
def test_later_stages_keep_rows_and_columns(spark, docs, stage):
    done = stage(spark, docs, TABLES)
    assert done.count() == docs.count() and set(done.columns) >= set(docs.columns) - {"ids"}
    assert stage(spark, docs.limit(0), TABLES).count() == 0
