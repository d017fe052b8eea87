import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vaultkit.llm.byte_encoding import ByteModel, Encoder, encode_documents

ODD = [
    None, "", " ", "  ", "a", "a  b", "\x00a", "a\tb\n\nc", "Don't we'll 'tis", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>",
    "<|endoftext", "aaaa aaaaaaa bcbcbc", "日本語のテキスト 한국어", "🙂🙃 é ​", "1234567 3.14", "    def f(x):\n        return x",
    "x" * 5000, "ab" * 3000, " " * 7000 + "end" + " " * 3000, "\x1c\x1d a", "Ġ ĠĠ",
    # Characters that some versions of Unicode don't know as letters yet.
    "a՘b ࢏1౜ ₝", "".join(map(chr, range(0x323A0, 0x32400))),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def model(path):
    return ByteModel.load(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def texts():
    draw = random.Random(5)
    out = [t or "" for t in ODD] + [" " * n + "x" for n in range(150)]
    out += ["".join(draw.choice("abcdeinrst  \n.,'-éß中1　") for _ in range(draw.randint(1, 120))) for _ in range(3000)]
    out += ["".join(draw.choice("anotheri") for _ in range(40)) for _ in range(1000)]
    out += ["".join(chr(draw.choice([draw.randint(1, 0xD7FF), draw.randint(0xE000, 0x32FFF)])) for _ in range(12)) for _ in range(1000)]
    return out


def test_ids_and_text_equal_the_library(model, library):
    for text, found in zip(texts(), Encoder(model).encode(texts()), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found, "<u4").tolist() == ids, text
        assert model.decode(ids) == library.decode(ids, skip_special_tokens=False), text


def test_special_tokens_as_ordinary_text(path, model):
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    text = "a<|endoftext|> b"
    assert np.frombuffer(Encoder(model, special=False).encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_neighbours_that_merge_apart_or_together(model):
    draw = np.random.default_rng(1)
    a, b = draw.integers(0, 50256, (2, 20000))
    apart = model.compatible(a, b)
    assert 0 < apart.sum() < len(a)
    for x, y, expected in zip(a.tolist(), b.tolist(), apart.tolist(), strict=True):
        assert (model.merge(model.tokens[x] + model.tokens[y]) == [x, y]) == expected


def test_broken_ids_decode_like_the_library(model, library):
    draw = np.random.default_rng(2)
    for _ in range(2000):
        ids = draw.integers(0, 50257, 6).tolist()
        assert model.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_rows_of_a_table(spark, model, library):
    rows = [(i, t, i) for i, t in enumerate(ODD)] + [(3, ODD[3], 0), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(encode_documents(docs, model, keep_ids=True).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    for r, (_, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0])), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert encode_documents(docs.limit(0), model).count() == 0
