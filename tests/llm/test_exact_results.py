"""Operators with one right answer, against brute force or a public library."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from moraflow.llm import byte_pairs, chats, near_copies, piece_counts, quality_rules, repeats, suffixes
from moraflow.llm import texts as X
from moraflow.llm.url_filters import host_and_path, match_rules

WORDS = ["the", "thing", "été", "of", "anan", "xyz", "a", "Über", "--"]


def made_up_text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def made_up_documents():
    """Invented texts with copies, shared passages, periodic runs and gaps."""
    rng = random.Random(3)
    passages = [made_up_text(rng, 60) for _ in range(4)]
    kinds = [
        lambda: None,
        lambda: "",
        lambda: " \n\t ",
        lambda: "ab" * rng.randint(1, 700),
        lambda: "x" * rng.randint(90, 2500),
        lambda: made_up_text(rng, rng.randint(1, 90)),
        lambda: rng.choice(passages) + " " + made_up_text(rng, 3) + "\n" + rng.choice(passages),
        lambda: rng.choice(passages)[7:],
        lambda: rng.choice(passages),
    ]
    return [(i, rng.choice(kinds)()) for i in range(250)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    # The extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, -1, "x") for i, t in rows], "doc_id long, text string, tag int, kept string").repartition(5)


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_suffix_arrays_and_common_prefixes(monkeypatch):
    rng = np.random.default_rng(1)
    for most in (3, 6, 2048):
        monkeypatch.setattr(suffixes, "MOST_SYMBOLS", most)
        for _ in range(200):
            text = rng.integers(0, rng.integers(1, 5), rng.integers(0, 50)).astype(np.uint8)
            data, n = text.tobytes(), len(text)
            order = suffixes.suffix_array(text)
            assert order.tolist() == sorted(range(n), key=lambda k: data[k:])
            if not n:
                continue
            before, shared = suffixes.permuted_common_prefixes(text, order)
            for a, b in zip(order, order[1:]):
                assert before[b] == a
                assert shared[b] == len(os.path.commonprefix([data[a:], data[b:]]))


def test_repeated_passages(spark, documents, rows):
    seen, expected = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(left).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in repeats.removal_digests(documents).collect()} == expected
    cut = repeats.without_repeats(documents)
    assert cut.columns == documents.columns
    for r in cut.collect():
        assert r["tag"] == -1 and len((r["text"] or "").encode()) <= expected[r["doc_id"]][0] - expected[r["doc_id"]][1]
    assert repeats.removal_digests(empty(spark)).count() == 0


def test_pieces_around_a_common_line_are_dealt_out(spark, documents, rows, monkeypatch):
    whole = sorted(map(tuple, repeats.removal_digests(documents).collect()))
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1000)
    assert sorted(map(tuple, repeats.removal_digests(documents).collect())) == whole
    rng = random.Random(10)
    line = "A line that very many of these invented texts have in common."
    prose = lambda: " ".join(str(rng.random()) for _ in range(10))
    texts = spark.createDataFrame([(k, f"{prose()}\n{line}\n{prose()}") for k in range(500)], "doc_id long, text string")
    keyed = repeats._keyed(texts)
    dealt = repeats._dealt_out(keyed, repeats.shared_pieces(keyed)).groupBy("marker").agg(F.count("*").alias("n"), F.sum(F.length("piece")).alias("bytes"))
    most = dealt.agg(F.max("n"), F.max("bytes")).first()
    assert most[0] <= 20 and most[1] <= 1000


def test_repeated_rows_and_ids_keep_their_own_text(spark):
    rng = random.Random(9)
    one, two = made_up_text(rng, 50), made_up_text(rng, 50)
    twice = spark.createDataFrame([(1, one), (1, one), (None, two), (None, None)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeats.removal_digests(twice).collect()] == [0] * 4


def test_near_copy_groups(spark, documents, rows):
    prints = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        before = dict(component)
        for i in prints:
            component[i] = min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
        if before == component:
            break
    found = near_copies.near_copy_groups(documents).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in found} == {i: (prints[i], component[i]) for i in prints}
    assert near_copies.near_copy_groups(empty(spark)).count() == 0


def test_large_groups_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART", 8)
    rng = random.Random(4)
    centre = rng.getrandbits(62)
    prints = sorted({centre ^ sum(1 << b for b in rng.sample(range(12), rng.randint(0, 4))) for _ in range(120)})
    found = near_copies.links(spark.createDataFrame([(p,) for p in prints], "bits long")).collect()
    assert all((r["src"] ^ r["dst"]).bit_count() for r in found)
    joined = {p: p for p in prints}
    for _ in prints:
        for r in found:
            low = min(joined[r["src"]], joined[r["dst"]])
            joined[r["src"]] = joined[r["dst"]] = low
    assert len(set(joined.values())) == 1


def test_base_statistics(documents, rows):
    found = {r["doc_id"]: r for r in quality_rules.judge(documents, _neutral_model()).collect()}
    for i, text in rows:
        data = (text or "").encode()
        words = data.split()
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        twice = {t for t in triples if triples.count(t) > 1}
        covered = {k + j for k, t in enumerate(triples) if t in twice for j in range(3)}
        lines, earlier, repeated = (text or "").split("\n"), set(), 0
        for line in lines:
            if line.encode().split():
                repeated += line in earlier
                earlier.add(line)
        r = found[i]
        assert r["n_words"] == len(words) and r["word_chars"] == sum(len(w.decode()) for w in words)
        assert r["n_symbols"] == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r["n_dup_lines"] == repeated and r["n_repeat_words"] == len(covered)
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert r["kept"] == (not r["base_failed"])


def _neutral_model():
    return quality_rules.linear.LinearModel(np.zeros(1 << quality_rules.FEATURE_BITS, np.float32), 1.0)


def test_tokens_equal_the_public_tokenizer(spark, documents, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY)
    public, definition = Tokenizer.from_file(path), byte_pairs.read_vocabulary()
    for r in byte_pairs.encode_documents(documents, definition).collect():
        ids = public.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == public.decode(ids, skip_special_tokens=False)
    codec, rng = byte_pairs.BytePairs(definition), random.Random(5)
    parts = ["'s", "'Re", " ", "\t", "é", "e\u0301", "Σ", "İ", "ß", "<|endoftext|>", "<|", "12", "漢", "🙂", "\x00", "\x1c", "the", "a" * 150]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert codec.encode(text).tolist() == public.encode(text, add_special_tokens=False).ids
    assert byte_pairs.token_digests(empty(spark), definition).count() == 0


def test_piece_counts_equal_greedy_cutting(spark, documents, rows):
    definition = byte_pairs.read_vocabulary(name=piece_counts.VOCABULARY)
    pieces = set(piece_counts.vocabulary_bytes(definition))

    def greedy(word):
        n = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in pieces) :]
            n += 1
        return n

    counts = {r["doc_id"]: (r["n_words"], r["n_pieces"]) for r in piece_counts.count_pieces(documents, definition).collect()}
    for i, text in rows:
        words = (text or "").encode().split()
        if all(len(w) < 200 for w in words):
            assert counts[i] == (len(words), sum(greedy(b" " + w) for w in words))


def test_url_rules(spark):
    urls = [
        ("http://WWW.Example.com/en/1?x=/", "www.example.com", "/en/1", "www.example.com/en/"),
        ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        ("http://a.net/fr/x#y", "a.net", "/fr/x", "net/fr/"),
        ("http://com", "com", "", None),
        ("no scheme", "", "", None),
        (None, "", "", None),
        ("a://b://c/d", "b:", "//c/d", None),
    ]
    found = match_rules(host_and_path(spark.createDataFrame([(u[0],) for u in urls], "url string"))).collect()
    assert [(r["url"], r["host"], r["path"], r["rule"]) for r in found] == urls


def test_chats_drop_snapshots_and_equal_logs(spark):
    # Invented turns; 1 is a snapshot of 2, 3 equals 2, and 5 repeats a row.
    turns = [
        (1, 0, "user", "hi"),
        *[(c, t, r, x) for c in (3, 2) for t, r, x in ((0, "user", "hi"), (1, "assistant", "hello <|im_end|>"))],
        (4, 0, "user", "hi"),
        (4, 1, "assistant", "no"),
        (5, 0, None, None),
        (5, 0, None, None),
        (None, 7, "user", "lost"),
    ]
    found = {r["conv_id"]: r for r in chats.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {2, 4, 5, None}
    assert found[2]["n_equal"] == 2 and found[5]["n_turns"] == 1
    assert found[2]["chat"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <im_end><|im_end|>\n"


def test_long_patterns_are_not_taken_for_repeated_lines():
    """Lines of bits by the parity of their place, made up so that sums modulo 2 ** 64 are equal."""
    pattern = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    opposite = pattern.translate(str.maketrans("ab", "ba"))
    column = pa.array([f"{pattern}\n{opposite}", f"{pattern}\n{pattern}", "", None, f"x {pattern} y\n{opposite} {pattern} y"])
    counts = [quality_rules.statistics(b) for b in X.blocks(column)]
    assert np.concatenate([c["n_dup_lines"] for c in counts]).tolist() == [0, 1, 0, 0, 0]
    words = " ".join([pattern, "b", "c", opposite, "b", "c"])
    assert quality_rules.statistics(next(X.blocks(pa.array([words]))))["n_repeat_words"].tolist() == [0]
