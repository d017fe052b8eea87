import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vaultkit.llm import jobs, text_arrays, toxicity


def test_gradients_equal_differences():
    network = toxicity.Network(3)
    for k in network.weights:
        network.weights[k] = network.weights[k].astype(np.float64)
    block = next(text_arrays.blocks(pa.array(["one two three one", "four", "five six two " * 4])))
    words, number, of_row = toxicity.read_words(block)
    at, target = toxicity._fill(number, of_row[:-1], of_row[1:]), np.array([1.0, 0, 1])
    loss = lambda: -np.mean(np.log(np.where(target == 1, p := network.scores(words, at), 1 - p)))
    for name, g in network.gradients(words, at, target).items():
        where = np.unravel_index(np.abs(g).argmax(), g.shape)
        weight = network.weights[name]
        weight[where] += 1e-4
        above = loss()
        weight[where] -= 2e-4
        below = loss()
        weight[where] += 1e-4
        assert np.isclose(g[where], (above - below) / 2e-4, rtol=0.02, atol=1e-5), name


def test_whole_texts_and_odd_rows(spark):
    draw = random.Random(1)
    # Made-up abuse: any word that begins with "grumf".
    word = lambda: "".join(draw.choice(["ba", "lo", "ne", "ti", "ras", "mu"]) for _ in range(draw.randint(1, 3)))
    rows = []
    for i in range(500):
        words = [word() for _ in range(draw.randint(5, 150))]
        if i % 2:
            for _ in range(1 + len(words) // 30):
                words[draw.randrange(len(words))] = "Grumf" + word()
        rows.append((i, " ".join(words), i % 2, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    network = toxicity.train(docs, docs)
    late = " ".join([word() for _ in range(3000)] + ["grumftiti"] + [word() for _ in range(100)])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "?! ..."), (4, late), (4, late), (5, late.replace("grumf", "ba"))], "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.score(odd, network).collect()}
    assert got[1] == got[2] == got[3] == 0 and got[4] > 0.7 > got[5]
    assert toxicity.train(docs, docs.where("toxic = 0")) is None
    assert toxicity.score(docs.limit(0), network).count() == 0


def test_toxic_words_anywhere_in_long_texts(spark):
    draw = random.Random(2)
    # Made-up abuse again, all of it within one stretch of 20 words.
    word = lambda: "".join(draw.choice(["ba", "lo", "ne", "ti", "ras", "mu"]) for _ in range(draw.randint(1, 3)))

    def text(toxic):
        words = [word() for _ in range(draw.randint(1200, 1800))]
        at = draw.randrange(len(words) - 20)
        for k in range(at, at + 20, 2):
            words[k] = ("grumf" if toxic else "ba") + word()
        return " ".join(words)

    rows = [(i, text(i % 2), i % 2) for i in range(360)]
    docs = spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int")
    network = toxicity.train(docs, docs)
    found = network.score_texts([t for _, t, _ in rows[300:]]) >= 0.7
    assert (found == [t == 1 for _, _, t in rows[300:]]).mean() >= 0.95


def test_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    got = jobs.document_toxicity(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").where("held_out")
    right = {(r.toxic, r.predicted): r["count"] for r in got.groupBy("toxic", F.col("predicted")).count().collect()}
    # A few labels contradict their texts, and some toxic stems begin harmless words too.
    assert right.get((1, 1), 0) >= 0.75 * (right.get((1, 1), 0) + right.get((1, 0), 0))
    assert right.get((0, 1), 0) <= 0.04 * right.get((0, 0), 0)
