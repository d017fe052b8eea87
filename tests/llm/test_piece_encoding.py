import hashlib
import os
import random

import pytest
import sentencepiece

from vaultkit.llm.piece_encoding import PieceModel, encode_documents

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "▁x", "\x00a", "ﬁ ①", "a\tb\n\nc", "<s>hi</s> <0x41>",
    "aaaa aaaaaaa bcbcbc", "日本語のテキスト 한국어", "🙂🙃 é ​", "1234567 3.14", "    def f(x):\n        return x",
    "x" * 5000, "ab" * 3000, " " * 700 + "end" + " " * 300,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.load(path)


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def test_ids_and_text_equal_the_library(model, library):
    draw = random.Random(3)
    texts = [t or "" for t in ODD] + [" " * n + "x" for n in range(150)] + [" " * n for n in range(150)]
    texts += ["".join(draw.choice("abcdeinrst  \n.,'-éß中1") for _ in range(draw.randint(1, 120))) for _ in range(3000)]
    texts += ["".join(draw.choice("anot") for _ in range(60)) for _ in range(1000)]
    for text in texts:
        ids = library.encode(text)
        assert model.encode(text) == ids, text
        assert model.decode(ids) == library.decode(ids), text


def test_rows_of_a_table(spark, model, library):
    rows = [(i, t, i) for i, t in enumerate(ODD)] + [(3, ODD[3], 0), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(encode_documents(docs, model, keep_ids=True).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    for r, (_, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0])), strict=True):
        ids = library.encode(text or "")
        assert r.ids == ids and r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert encode_documents(docs.limit(0), model).count() == 0
