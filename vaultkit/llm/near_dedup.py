"""Near-duplicate documents by MinHash bands and odd sketches.

A document is its set of distinct word shingles. Documents with equal sets form
a class at once. Class representatives are compared where a band of MinHash
values agrees. Each also has an odd sketch: a bitmap in which every MinHash
sample flips one bit, so that the bits set in the XOR of two sketches tell a high
similarity precisely. A second bitmap holds the parity of the set itself; two of
them never differ in more bits than the sets do in shingles, which rules out most
pairs just below the wanted similarity. The others are confirmed on full sets.

No bucket emits all its pairs. Its members are first compared with one of them.
Members of buckets that then still hold several components, such as documents on
one template that aren't similar enough, are only compared where they share one
of their rarest shingles, which similar sets always do. Two similar documents are
thus either linked or already connected, as far as they share a band (at 0.8, all
but 5 in 100,000 pairs do).

Defined results: a text that is NULL, empty or without words has no shingles and
is linked with nothing; rows of one id count as one document with the union of
links; rows without an id are left out of the groups and get no component;
columns other than id and text are not read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm import text_arrays
from vaultkit.operators.graph import min_label_components
from vaultkit.session import fixed

BANDS, ROWS = 25, 5
SAMPLES = BANDS * ROWS
#: Bits of the MinHash samples' odd sketch, and of the set's own.
SKETCH_BITS, SET_BITS = 512, 1024
#: Counters of how common shingles are. Shingles that share one only make the choice of the rarest less good, not wrong.
COUNTERS = 1 << 20
_FACTORS = text_arrays.mixed(np.arange(1000, 1000 + SAMPLES, dtype=np.uint64)) | np.uint64(1)
_PLACES = text_arrays.mixed(np.arange(5000, 5100, dtype=np.uint64)) | np.uint64(1)


def shingles(block: text_arrays.Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted hashes, all rows in a row, and where each row's begin.

    A shingle is ``words`` words in a row, A to Z in lower case; fewer words are one shingle.
    """
    found = text_arrays.words(block)
    keys = text_arrays.word_hashes(block, found, text_arrays.LOWER)
    sizes = np.diff(found.of_row)
    row = np.repeat(np.arange(block.rows), sizes)
    left = found.of_row[row + 1] - np.arange(len(row))
    out = np.zeros(len(keys), np.uint64)
    for k in range(words):
        part = np.zeros(len(keys), np.uint64)
        part[:len(keys) - k] = keys[k:] * _PLACES[k]
        out += np.where(left > k, part, 0)
    whole = (left >= words) | ((sizes[row] < words) & (left == sizes[row]))
    out = text_arrays.mixed(out + np.minimum(left, words).astype(np.uint64))[whole]
    row = row[whole]
    order = np.lexsort((out, row))
    out, row = out[order], row[order]
    fresh = np.append(True, (out[1:] != out[:-1]) | (row[1:] != row[:-1]))[:len(out)]
    return out[fresh], np.searchsorted(row[fresh], np.arange(block.rows + 1))


def _parities(places: np.ndarray, rows: int, bits: int) -> np.ndarray:
    """Bitmaps with the parity of how often each row's bits are named; ``places`` counts through all rows' bits."""
    odd = np.bincount(places, minlength=rows * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(rows, bits // 64)


def signatures(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles``, a 128-bit digest of the set, the ``bands``, and the ``sketch``: both bitmaps, then the set's size."""
    kind = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column(1)):
                keys, first = shingles(block, words)
                n = np.diff(first)
                some = np.flatnonzero(n)
                samples = np.empty((SAMPLES, len(some)), np.uint64)
                if len(some):
                    for k, factor in enumerate(_FACTORS):
                        samples[k] = np.minimum.reduceat(keys * factor, first[some])
                    digests = [np.add.reduceat(text_arrays.mixed(keys ^ salt), first[some]) for salt in _PLACES[90:92]]
                else:
                    digests = [np.zeros(0, np.uint64)] * 2
                bands = np.zeros((len(some), BANDS), np.uint64)
                for k in range(SAMPLES):
                    bands[:, k // ROWS] = text_arrays.mixed(bands[:, k // ROWS] + samples[k] + np.uint64(k + 1))
                flips = (text_arrays.mixed(samples + _FACTORS[:, None]) % np.uint64(SKETCH_BITS)).astype(np.int64)
                own = np.repeat(np.arange(len(some)), n[some]) * SET_BITS + (keys % np.uint64(SET_BITS)).astype(np.int64)
                sketch = np.column_stack([_parities((flips + np.arange(len(some)) * SKETCH_BITS).ravel(), len(some), SKETCH_BITS),
                                          _parities(own, len(some), SET_BITS), n[some]])
                at = np.full(block.rows, -1)
                at[some] = np.arange(len(some))
                where = pa.array(at, pa.int64(), mask=at < 0)
                lists = lambda a: pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(a).view(np.int64).ravel()), a.shape[1]).cast(
                    pa.list_(pa.int64())).take(where)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, block.rows), pa.array(n, pa.int64()),
                     *[pa.array(d.view(np.int64)).take(where) for d in digests], lists(bands), lists(sketch)],
                    ["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select(id_col, text_col).mapInArrow(
        sign, f"id {kind}, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def most_flips(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ at most, but for one pair in some 30,000."""
    differing = SAMPLES * (1 - similarity) + 4 * math.sqrt(SAMPLES * similarity * (1 - similarity))
    odd = SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing)) / 2
    return math.ceil(odd + 2 * math.sqrt(odd) / 2)


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether two sketches allow the similarity."""
    bits = [F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range((SKETCH_BITS + SET_BITS) // 64)]
    samples, sets = bits[:SKETCH_BITS // 64], bits[SKETCH_BITS // 64:]
    both = F.col(a)[len(bits)] + F.col(b)[len(bits)]
    add = lambda columns: reduce(lambda x, y: x + y, columns)
    return (add(samples) <= most_flips(percent / 100)) & (add(sets) * (100 + percent) <= both * (100 - percent))


def _confirmed(pairs: DataFrame, bodies: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``percent`` per cent of their union in common."""
    one, two = (bodies.select(F.col("id").alias(c), F.col("body").alias(f"body_{c}")) for c in "ab")
    kind = pairs.schema["a"].dataType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 128):
                part = batch.slice(low, 128)
                text = pa.concat_arrays([part.column(2), part.column(3)])
                n, linked = part.num_rows, []
                sets = []
                for block in text_arrays.blocks(text):
                    keys, first = shingles(block, words)
                    sets += np.split(keys, first[1:-1])
                for k in range(n):
                    common = len(np.intersect1d(sets[k], sets[n + k], assume_unique=True))
                    linked.append(100 * common >= percent * (len(sets[k]) + len(sets[n + k]) - common))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return pairs.join(one, "a").join(two, "b").select("a", "b", "body_a", "body_b").mapInArrow(check, f"a {kind}, b {kind}")


def pairs_by_rare_shingles(labelled: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different labels that may reach the similarity, among rows of ``id``, ``label`` and ``body``.

    Sets that have ``percent`` per cent of their union in common share one of
    their rarest shingles, however shingles are ordered, if each set names all but
    that share of its own. Ordered by how common they are, text that many
    documents have in common brings no pairs.

    All that two sets share comes at or after the first shingle that both name.
    Where too little of either set is left there, the pair can't be similar and
    isn't made. The smaller set has the least to spare, so it names fewer.
    """
    kind = labelled.schema["id"].dataType.simpleString()
    place = lambda keys: (keys % np.uint64(COUNTERS)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for block in text_arrays.blocks(batch.column(0)):
                total += np.bincount(place(shingles(block, words)[0]), minlength=COUNTERS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    counted = labelled.select("body").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[counted["at"].to_numpy()] = counted["n"].to_numpy()
    shared = labelled.sparkSession.sparkContext.broadcast(common)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column(2)):
                keys, first = shingles(block, words)
                size = np.diff(first)
                row = np.repeat(np.arange(block.rows), size)
                order = np.lexsort((keys, shared.value[place(keys)], row))
                left = first[row + 1] - np.arange(len(keys))
                named = 100 * left >= percent * size[row]
                row = row[named]
                whose = pa.array(block.first + row, pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(whose), batch.column(1).take(whose), pa.array(size[row], pa.int64()),
                                                  pa.array(left[named]), pa.array(keys[order][named].view(np.int64))],
                                                 ["id", "label", "size", "left", "shingle"])

    named = fixed(labelled.select("id", "label", "body").mapInArrow(rarest, f"id {kind}, label {kind}, size long, left long, shingle long"))
    smaller = named.where((100 + percent) * F.col("left") >= 2 * percent * F.col("size"))
    one, two = (df.select("shingle", *[F.col(x).alias(f"{x}_{c}") for x in ("id", "label", "size", "left")])
                for df, c in ((smaller, "a"), (named, "b")))
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("size_a") + F.col("size_b"))
    return one.join(two, (one["shingle"] == two["shingle"]) & (F.col("label_a") != F.col("label_b"))
                    & (F.col("size_a") <= F.col("size_b")) & enough).select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` (it is that id)."""
    signed = fixed(signatures(docs.where(F.col(id_col).isNotNull()), words, id_col, text_col))
    # Equal sets have equal bands and sketches, so any row's will do.
    classes = fixed(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = fixed(banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last"))
    members = fixed(banded.join(shared.select("band", "hub"), "band"))
    compared = members.select("id").distinct()
    sketches = fixed(classes.join(compared, "id", "left_semi").select("id", "sketch"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    bodies = fixed(texts.join(sketches.select("id"), "id", "left_semi").distinct())

    def confirmed(pairs: DataFrame) -> DataFrame:
        one, two = (sketches.select(F.col("id").alias(c), F.col("sketch").alias(f"sketch_{c}")) for c in "ab")
        likely = pairs.join(one, "a").join(two, "b").where(_alike("sketch_a", "sketch_b", percent)).select("a", "b")
        return fixed(_confirmed(fixed(likely), bodies, words, percent))

    links = confirmed(members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct())
    nodes = sketches.select(F.col("id").alias("node"))
    for attempt in range(3):
        labels = min_label_components(nodes, links, src="a", dst="b")
        labelled = fixed(members.join(labels.withColumnRenamed("node", "id"), "id").select("id", "band", "label"))
        # Only buckets that still hold several components have anything left to find.
        drawn = F.max_by("id", F.xxhash64("id", "band", F.lit(attempt)))
        unsettled = fixed(labelled.groupBy("band").agg(
            F.min("label").alias("low"), F.max("label").alias("high"), drawn.alias("hub"),
            F.max_by("label", F.xxhash64("id", "band", F.lit(attempt))).alias("hub_label")).where("low < high"))
        if attempt < 2:
            # Another member of the bucket, drawn anew, gathers most of a large group's stragglers.
            pairs = labelled.join(unsettled, "band").where("label <> hub_label").select(F.col("hub").alias("a"), F.col("id").alias("b"))
        else:
            rest = labelled.join(unsettled.select("band"), "band", "left_semi").select("id", "label").distinct()
            pairs = pairs_by_rare_shingles(fixed(rest.join(bodies, "id")), words, percent)
        found = confirmed(pairs.distinct())
        links = fixed(links.unionByName(found))
    labels = fixed(classes.select("set_a", "set_b", F.col("id").alias("node")).join(
        min_label_components(nodes, links, src="a", dst="b"), "node", "left").select(
        "set_a", "set_b", F.coalesce("label", "node").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return signed.select("id", "n_shingles", "set_a", "set_b").join(labels, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def deduplicate(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id; rows without an id stay."""
    dropped = components(docs, words, percent, id_col, text_col).where("not kept").select(F.col(id_col).alias("dropped_id"))
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
