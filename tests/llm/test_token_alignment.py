import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from vaultkit.llm import token_alignment
from vaultkit.llm.byte_encoding import ByteModel, byte_alphabet

TEXTS = [None, "", " ", "a", "Hello there, hello there.", "a<|endoftext|>b", "é 日本 🙂\x00 \t\n  x", "▁ is written as a blank", "x" * 3000,
         " " * 500 + "end", "Don't!", "the the the", "Hello there, hello there."]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignment(texts, paths):
    """Each text's groups and links by comparing every token with every other."""
    a_model, b_model = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    alphabet, out = byte_alphabet(), []
    for text in texts:
        if not text:
            out.append(([], [], 0, 0))
            continue
        a = [(i, bytes(alphabet[c] for c in a_model.id_to_token(i))) for i in a_model.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
             for i, p in ((i, b_model.id_to_piece(i)) for i in b_model.encode(text))]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            out.append(([], [], 0, 0))
            continue
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((at, at + len(token), i))
                at += len(token)
            spans.append(own)
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[[i for s, e, i in own if low <= s and e <= high] for own in spans] for low, high in zip([0, *cuts], cuts)]
        links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
        out.append((groups, links, len(a), len(b)))
    return out


def test_equals_comparing_all_tokens(spark, paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK", 400)  # several blocks in each task
    draw = random.Random(7)
    texts = TEXTS + ["".join(draw.choice("abcdeinrst  \n.,'-éß中1") for _ in range(draw.randint(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = {r.doc_id: r for r in token_alignment.align_documents(docs, ByteModel.load(paths[0]), paths[1], keep_groups=True).collect()}
    expected = plain_alignment(texts, paths)
    counts = Counter(pair for _, links, _, _ in expected for pair in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    assert sorted(got) == list(range(len(texts)))
    assert any(text and not n for text, (_, _, n, _) in zip(texts, expected))
    for i, (groups, links, n_a, n_b) in enumerate(expected):
        r = got[i]
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, len(groups), len(links), written), texts[i]
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert r.n_best == sum(counts[p] == best[p[1]] for p in links) and r.count_sum == sum(counts[p] for p in links)


def test_tables_without_tokens(spark, paths):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, None)], "doc_id long, text string")
    model = ByteModel.load(paths[0])
    rows = token_alignment.align_documents(docs, model, paths[1]).collect()
    assert len(rows) == 3 and all(r.n_a == r.n_links == r.count_sum == 0 and r.groups_sha256 == "" for r in rows)
    assert token_alignment.align_documents(docs.limit(0), model, paths[1]).count() == 0
