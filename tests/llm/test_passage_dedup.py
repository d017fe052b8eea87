import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from vaultkit.llm import passage_dedup
from vaultkit.llm.passage_index import PassageIndex


def plain(texts, length):
    """Words, removed words and digest of each text, by counting all windows."""
    words = {i: (t or "").encode().split() for i, t in texts}
    counts = Counter(tuple(w[k:k + length]) for i, w in words.items() for k in range(len(w) - length + 1))
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - length + 1):
            if counts[tuple(w[k:k + length])] > 1:
                gone.update(range(k, k + length))
        left = [x for k, x in enumerate(w) if k not in gone]
        out[i] = len(w), len(gone), hashlib.sha256(b" ".join(left)).hexdigest()
    return out


def test_backward_search_counts_passages():
    draw = np.random.default_rng(0)
    codes = draw.integers(5, 9, 600)
    ends = np.array([200, 350, 600])
    index = PassageIndex(codes, ends, 6)
    starts = np.concatenate([np.arange(a, b - 5) for a, b in zip([0, 200, 350], ends, strict=True)])
    counts = Counter(tuple(codes[s:s + 6]) for s in starts)
    assert index.repeated(codes, starts, 6).tolist() == [counts[tuple(codes[s:s + 6])] > 1 for s in starts]
    assert not index.repeated(np.array([1, 5, 5, 5, 5, 5]), np.array([0]), 6).any()


def test_removed_words_equal_counting_all_windows(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "COMMON_ANCHOR", 20)
    monkeypatch.setattr(passage_dedup, "SHARD_WORDS", 3000)
    draw = random.Random(1)
    fresh = lambda n: [f"w{draw.randint(0, 10**6)}" for _ in range(n)]
    shared, line = [fresh(n) for n in (34, 35, 36, 60, 90, 400)], fresh(34)
    texts = []
    for k in range(150):
        words = fresh(draw.randint(0, 80))
        if k % 3 == 0:
            words += draw.choice(shared)
        if k % 2 == 0:
            words += line
        texts.append(draw.choice([" ", "\n", " \t "]).join(words + fresh(draw.randint(0, 50))))
    edited = texts[3].split()
    edited[len(edited) // 2] = "edited"
    twice = fresh(50)
    texts += [texts[0], texts[0], " ".join(edited), None, "", "one", "same " * 34, "same " * 35, "same " * 36, "same " * 3000,
              " ".join(twice + fresh(9) + twice), "é ß " * 40, "A b " * 20, "a b " * 20]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, copies int").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_dedup.digests(docs).collect()}
    assert got == plain(rows, 35)
    left = passage_dedup.remove_repeats(docs)
    assert left.columns == docs.columns
    by_id = {r.doc_id: r.text for r in left.where(F.col("doc_id").isin(0, 1, len(texts) - 11)).collect()}
    assert hashlib.sha256(by_id[0].encode()).hexdigest() == got[0][2]
    assert by_id[len(texts) - 11] is None


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert passage_dedup.digests(docs).count() == 0 and passage_dedup.remove_repeats(docs).count() == 0


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in passage_dedup.digests(docs).collect()}
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()], 35)
