import random
import re

import numpy as np
import pytest

from vaultkit.llm import near_dedup

SPACE = re.compile(rb"[^\x20\x09-\x0D]+")


def plain_set(text, k):
    words = [w.lower() for w in SPACE.findall((text or "").encode())]
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if len(words) >= k else {tuple(words)} - {()}


def plain_components(texts, k, percent):
    sets, parent = {i: plain_set(t, k) for i, t in texts.items()}, {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in texts:
        for j in texts:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in texts}


def changed(draw, words, share):
    return [draw.choice(VOCABULARY) if draw.random() < share else w for w in words]


VOCABULARY = [f"w{k}" for k in range(4000)]


@pytest.mark.parametrize("k", [2, 5])
def test_components_equal_comparing_all_pairs(spark, k):
    draw = random.Random(k)
    texts = []
    for _ in range(60):
        base = [draw.choice(VOCABULARY) for _ in range(draw.randint(20, 200))]
        texts += [" ".join(base)] + [" ".join(changed(draw, base, draw.choice([0, 0.005, 0.02, 0.08]))) for _ in range(draw.randint(0, 3))]
    base = [draw.choice(VOCABULARY) for _ in range(80)]
    texts += [" ".join(changed(draw, base, 0.03)) for _ in range(120)]
    # A chain: each text near the next, its ends far apart.
    for _ in range(25):
        base = base[4:] + [draw.choice(VOCABULARY) for _ in range(4)]
        texts.append(" ".join(base))
    texts += [None, "", " \t\n", "One", "one", "a b", "A  b", "x y z", texts[0].upper(), texts[0], " ".join(VOCABULARY * 3)]
    draw.shuffle(texts)
    by_id = dict(enumerate(texts, 10))
    docs = spark.createDataFrame([(i, t, 1) for i, t in by_id.items()], "doc_id long, text string, band int").repartition(5)
    expected = plain_components(by_id, k, 80)
    got = near_dedup.components(docs, words=k).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def template_documents(spark, n, draw):
    """Documents that share two thirds of their words, in place, and no more."""
    template = [draw.choice(VOCABULARY) for _ in range(90)]
    texts = [" ".join(w if (k // 6) % 3 else f"own{draw.randrange(10**9)}" for k, w in enumerate(template)) for _ in range(n)]
    return spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "id long, label long, body string")


def test_templates_bring_few_pairs(spark):
    draw = random.Random(11)
    pairs = [near_dedup.pairs_by_rare_shingles(template_documents(spark, n, draw), 2, 80).count() for n in (500, 2000)]
    assert pairs[1] <= 2000
    copies = template_documents(spark, 60, draw)
    other = copies.selectExpr("id + 100 as id", "label + 100 as label", "body || ' end' as body")
    found = {tuple(r) for r in near_dedup.pairs_by_rare_shingles(copies.unionByName(other), 2, 80).collect()}
    assert {(i, i + 100) for i in range(60)} <= found


def test_changed_copies_of_one_text_bring_few_pairs_and_all_similar_ones(spark):
    """Copies that differ in common words, most of them a little below the wanted similarity."""
    draw = random.Random(5)
    base = [draw.choice(VOCABULARY) for _ in range(150)]
    texts = {i: " ".join(draw.choice(["the", "of", "and"]) if draw.random() < 0.08 else w for w in base) for i in range(400)}
    sets = {i: plain_set(t, 2) for i, t in texts.items()}
    similar = {(i, j) for i in texts for j in range(i + 1, 400) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}
    rows = spark.createDataFrame([(i, i, t) for i, t in texts.items()], "id long, label long, body string")
    made = {tuple(r) for r in near_dedup.pairs_by_rare_shingles(rows, 2, 80).collect()}
    assert similar and similar <= made
    assert len(made) <= 20_000


def test_sketches_estimate_high_similarities():
    draw = np.random.default_rng(1)
    flips = []
    for _ in range(200):
        common, a, b = draw.integers(0, 2**60, 400), draw.integers(0, 2**60, 50), draw.integers(0, 2**60, 50)
        samples = [np.array([(np.concatenate([common, x]).astype(np.uint64) * f).min() for f in near_dedup._FACTORS]) for x in (a, b)]
        flips.append((samples[0] != samples[1]).mean())
    assert abs(np.mean(flips) - 0.2) < 0.02
    assert near_dedup.most_flips(1.0) < near_dedup.most_flips(0.9) < near_dedup.most_flips(0.8) < 110


def test_repeated_and_missing_ids_and_no_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (3, "q r s t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.component_id) for r in near_dedup.components(docs, 2).collect()) == [(1, 1), (1, 1), (2, 1), (3, 3)]
    assert sorted(r.doc_id or 0 for r in near_dedup.deduplicate(docs, 2).collect()) == [0, 1, 1, 3]
    assert near_dedup.components(docs.limit(0), 2).count() == 0


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.components(docs, words=2).collect()}
    assert got == plain_components({r.doc_id: r.text for r in docs.orderBy("doc_id").collect()}, 2, 80)
