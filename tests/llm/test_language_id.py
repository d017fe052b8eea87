import random

import numpy as np
from pyspark.sql import functions as F

from vaultkit.llm import jobs, language_id

# Made-up languages: words over different syllables.
SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["schle", "gur", "ent", "burg"], "xc": ["éa", "çon", "tio", "lle"]}


def sentence(draw, lang, n):
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randint(1, 4))) for _ in range(n))


def test_probabilities_of_the_next_character_sum_to_one():
    codes = np.array([[97, 98, 97, 98], [98, 97, 98, 99], [97, 98, 99, 32], [98, 99, 32, 97]], np.uint64)
    owner, counts = np.array([0, 0, 0, 1]), np.array([3, 1, 2, 5])
    model = language_id.LanguageModel.fit(["a", "b"], owner, codes, counts)
    letters = [97, 98, 99, 32]
    for context in ([97, 98, 97], [98, 97, 98], [99, 99, 99]):
        total = 0
        for c in letters:
            keys = language_id._keys(np.array([*context, c], np.uint64))
            p, weight = None, np.zeros(2)
            for n in range(4, 0, -1):
                at, hit = language_id._find(model.grams[n - 1], keys[n - 1][-1:])
                if hit[0]:
                    p = np.exp(weight + model.log_p[n - 1][at[0]])
                    break
                if n > 1:
                    at, hit = language_id._find(model.contexts[n - 1], keys[n - 2][-2:-1])
                    weight = weight + (model.log_gamma[n - 1][at[0]] if hit[0] else 0)
            total = total + (p if p is not None else np.exp(weight + model.unseen))
        assert np.allclose(total, 1, atol=1e-5)


def test_languages_rejection_and_odd_rows(spark):
    draw = random.Random(5)
    rows = [(i, sentence(draw, lang, draw.randint(3, 200)), lang, "x") for i, lang in enumerate(["xa", "xb", "xc"] * 100)]
    odd = [(900, None, "xa", "x"), (901, "", None, "x"), (902, "12 345 !?", "xb", "x"), (903, "ЖЩЮ ФЫВАП ЪЁЯЧ " * 20, None, "x"),
           (904, sentence(draw, "xb", 60000), None, "x"), (904, sentence(draw, "xa", 5), None, "x"), (None, sentence(draw, "xc", 9), "xc", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    got = language_id.identify(docs, language_id.train(docs, sample_texts=50)).collect()
    assert len(got) == len(rows) + len(odd)
    for r in got:
        assert 0 <= r.lang_score <= 1
        if r.text is None or not any(c.isalpha() for c in r.text):
            assert (r.lang_pred, r.lang_rejected) == ("und", True)
        elif r.doc_id == 903:
            assert r.lang_rejected
        else:
            assert r.lang_pred == (r.lang or {60000: "xb", 5: "xa"}[len(r.text.split())]) and not r.lang_rejected
    assert language_id.train(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}
    assert language_id.identify(docs.limit(0), None).count() == 0


def test_a_rare_language_keeps_its_texts_and_leaves_others_alone(spark):
    draw = random.Random(8)
    common = [(i, sentence(draw, lang, draw.randint(3, 200)), lang) for i, lang in enumerate(["xa", "xb"] * 150)]
    rare = [(1000 + i, sentence(draw, "xc", 60), "xc" if i < 3 else None) for i in range(60)]
    schema = "doc_id long, text string, lang string"
    alone = language_id.train(spark.createDataFrame(common, schema), sample_texts=60)
    model = language_id.train(spark.createDataFrame(common + rare, schema), sample_texts=60)
    assert model.languages == ["xa", "xb", "xc"] and np.allclose(model.usual[:, :2], alone.usual, rtol=0.02)
    got = language_id.identify(spark.createDataFrame(rare, schema), model).collect()
    assert all(r.lang_pred == "xc" and not r.lang_rejected for r in got)
    names, _, rejected = model.judge(["ЖЩЮ ФЫВАП ЪЁЯЧ " * 20], 6.0)
    assert rejected.all()


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = jobs.document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id")
    held = got.where("held_out and lang is not null")
    assert held.where(F.col("lang_pred") == F.col("lang")).count() >= 0.97 * held.count()
    assert got.where("rejected and lang_pred <> 'und'").count() <= 0.002 * got.count()
