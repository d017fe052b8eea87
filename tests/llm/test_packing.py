import os
import random
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultkit.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


TEXTS = [None, "", "a", "Don't stop<|endoftext|> now", "é 日本 🙂\x00 \t\n  x", "word " * 2047, "word " * 2048, "word " * 9000, "x" * 30000, " " * 50000]


def test_pieces_hold_the_tokens_of_each_document(spark, tokenizer, ranks):
    draw = random.Random(1)
    texts = TEXTS + ["".join(draw.choice("ab é1.,'\n 　中  ") for _ in range(draw.randint(1, 300))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    found = {}
    for r in packing.token_pieces(docs, ranks).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(found[i], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert sum(r.length for r in own) == len(ids) and all(r.length == 2048 for r in own[1:])
        assert len(own) == -(-len(ids) // 2048)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())


def test_runs_of_white_space(spark, tokenizer, ranks, monkeypatch):
    blanks = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    assert packing.token_pieces(blanks, ranks).agg(F.sum("length")).first()[0] > 1
    monkeypatch.setattr(packing, "LONG_SPACE", regex.compile(r"\s{3,}"))
    with open(ranks, "rb") as f:
        encoding = packing._encoding(f.read())
    draw = random.Random(9)
    for _ in range(3000):
        text = "".join(draw.choice([" ", "  ", "   ", "    ", "\n", "\t", "　", "a", "7", "!", "'s", "<|endoftext|>"]) for _ in range(12))
        assert packing._ids(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_fewest_sequences_of_small_cases():
    """Certified packings have as few sequences as trying all ways to share them."""
    def fewest(lengths, size, rooms=()):
        if not lengths:
            return len(rooms)
        first, rest = lengths[0], lengths[1:]
        ways = [fewest(rest, size, (*rooms[:k], r - first, *rooms[k + 1:])) for k, r in enumerate(rooms) if r >= first]
        return min([*ways, fewest(rest, size, (*rooms, size - first))])

    draw, certified = np.random.default_rng(5), 0
    for _ in range(150):
        size = int(draw.integers(5, 15))
        lengths = draw.integers(1, size + 1, draw.integers(1, 7))
        used, least = len(packing.best_fit_decreasing(lengths, size)[2]), fewest(tuple(lengths.tolist()), size)
        bound = packing.lower_bound(np.bincount(lengths, minlength=size + 1))
        assert bound <= least <= used
        certified += bound == used
    assert certified > 100


def test_lower_bound_never_exceeds_a_packing():
    draw = np.random.default_rng(2)
    for _ in range(200):
        size = int(draw.integers(4, 40))
        lengths = draw.integers(1, size + 1, draw.integers(1, 30))
        sequence, offset, room = packing.best_fit_decreasing(lengths, size)
        bound = packing.lower_bound(np.bincount(lengths, minlength=size + 1))
        assert -(-lengths.sum() // size) <= bound <= len(room)
        for s in range(len(room)):
            own = np.argsort(np.where(sequence == s, offset, 10**6))[:(sequence == s).sum()]
            assert (np.cumsum(lengths[own]) - lengths[own] == offset[own]).all() and lengths[own].sum() == size - room[s]


def test_partitions_exchange_what_does_not_fit(spark):
    lengths = np.random.default_rng(4).integers(1, 2049, 20000)
    pieces = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)] + [(None, 5), (3, 5)], "doc_id long, length long")
    got = packing.pack(pieces, pieces_per_task=2000)
    rows = got.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"),
                                          F.count_distinct("offset").alias("places"), F.count("*").alias("n")).toPandas()
    assert rows.n.sum() == 20002 and (rows.used <= 2048).all() and (rows.used == rows.end).all() and (rows.places == rows.n).all()
    assert len(rows) <= 1.01 * packing.lower_bound(np.bincount([*lengths, 5, 5], minlength=2049))
    assert packing.pack(pieces.limit(0)).count() == 0
