"""Which tokens of two tokenisers cover the same text, and how firmly token pairs belong together.

The tokens of both tokenisers are sorted by where they start, in one array for
many texts. A new group begins where a start reaches the furthest end so far,
which is where tokens of both end together. Within a group, the tokens that
last started at each place overlap; these are the links. Links are counted over
the whole corpus, so that each text's links can be weighed: a text whose links
are mostly the best known ones for their tokens transfers well.

Counts travel per block of texts, not per link: a block sends each distinct pair
once and gets that pair's count back.

Defined results: a text that is NULL or empty, or that either tokeniser doesn't
give back byte for byte, has no tokens, zeros and empty groups; repeated rows
count as texts of their own; other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.llm.byte_encoding import ByteModel, Encoder
from vaultkit.llm.text_arrays import blocks
from vaultkit.session import fixed

#: Bytes of text aligned at once, unless one text alone has more.
BLOCK = 1 << 20


class Tokens(NamedTuple):
    """The tokens of several texts in a row, and how many each text has."""

    ids: np.ndarray
    counts: np.ndarray


class Vocabulary:
    """The bytes that each token id stands for."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        size = self.size[ids]
        return self.flat[np.arange(size.sum()) + np.repeat(self.first[ids] - np.cumsum(size) + size, size)]


class Alignment(NamedTuple):
    """Groups and links of all texts in a row.

    ``group_a`` and ``group_b`` number the group of each token; ``link_a`` and
    ``link_b`` are the positions of linked tokens among their side's.
    """

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray


def align(size_a: np.ndarray, size_b: np.ndarray) -> Alignment:
    """Align tokens by their lengths in bytes; both sides cover the same bytes without gaps."""
    n = len(size_a)
    size = np.concatenate([size_a, size_b])
    end = np.concatenate([np.cumsum(size_a), np.cumsum(size_b)])
    start = end - size
    side = np.repeat([0, 1], [n, len(size_b)])
    order = np.lexsort((side, start))
    start, reach, is_a = start[order], np.maximum.accumulate(end[order]), order < n
    group = np.cumsum(np.append(True, start[1:] >= reach[:-1])[:len(start)]) - 1
    latest_a = np.maximum.accumulate(np.where(is_a, order, 0))
    latest_b = np.maximum.accumulate(np.where(is_a, 0, order - n))
    settled = np.append(start[1:] != start[:-1], True)[:len(start)]
    return Alignment(group[is_a], group[~is_a], latest_a[settled], latest_b[settled])


class GroupWriter:
    """Writes groups as text: ids joined by commas, ``|`` between the two sides, ``;`` between groups."""

    def __init__(self, ids: int):
        self.ids = ids
        self.parts = [b"%b%d" % (mark, i) for mark in (b",", b"|", b";") for i in range(ids)]

    def write(self, a: np.ndarray, b: np.ndarray, found: Alignment, places: np.ndarray) -> list[bytes]:
        """The groups of each text; ``places`` is where each text's tokens (of both sides) begin and the last end."""
        groups = int(found.group_a[-1]) + 1 if len(found.group_a) else 0
        in_a, in_b = np.bincount(found.group_a, minlength=groups), np.bincount(found.group_b, minlength=groups)
        begins = lambda group: np.append(True, group[1:] != group[:-1])[:len(group)]
        parts = np.empty(len(a) + len(b), np.int64)
        parts[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[found.group_a]] = a + 2 * self.ids * begins(found.group_a)
        parts[np.arange(len(b)) + np.cumsum(in_a)[found.group_b]] = b + self.ids * begins(found.group_b)
        text = list(map(self.parts.__getitem__, parts.tolist()))
        return [b"".join(text[low:high])[1:] for low, high in zip(places.tolist(), places[1:].tolist(), strict=False)]


def _same(expected: np.ndarray, where: np.ndarray, tokens: Tokens, vocabulary: Vocabulary) -> np.ndarray:
    """For each text, whether its tokens spell the expected bytes from ``where`` to the next."""
    size = np.add.reduceat(np.append(vocabulary.size[tokens.ids], 0), np.cumsum(tokens.counts) - tokens.counts)
    size[tokens.counts == 0] = 0
    fits = size == np.diff(where)
    spelled = vocabulary.spelled(tokens.ids[np.repeat(fits, tokens.counts)])
    differs = np.append(0, np.cumsum(spelled != expected[np.repeat(fits, np.diff(where))]))
    ends = np.cumsum(size[fits])
    fits[np.flatnonzero(fits)[differs[ends] > differs[ends - size[fits]]]] = False
    return fits


def align_documents(docs: DataFrame, model: ByteModel, pieces_path: str, id_col: str = "doc_id", text_col: str = "text",
                    keep_groups: bool = False) -> DataFrame:
    """Align each text's tokens by ``model`` (A, with a blank in front) and by a SentencePiece model (B).

    Returns the id, the numbers of tokens ``n_a`` and ``n_b``, groups and links,
    ``n_best`` (links whose pair is linked most often of all pairs with that B
    token), ``count_sum`` (how often the corpus links the pairs of all links),
    ``groups_sha256`` and, with ``keep_groups``, the text that it digests.
    """
    with open(pieces_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((model, f.read()))
    kind = docs.schema[id_col].dataType.simpleString()
    fields = [("id", kind), ("block", "long"), ("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("n_links", "long"),
              ("groups_sha256", "string"), ("groups", "string"), ("pair", "array<int>"), ("times", "array<int>"),
              ("block_pairs", "array<long>"), ("block_times", "array<long>")]
    names = [n for n, _ in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, vocabulary_a, vocabulary_b = _encoders(*shared.value)
        writer = GroupWriter(max(len(vocabulary_a.size), len(vocabulary_b.size)))
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK):
                texts = [t or "" for t in batch.column(1).slice(block.first, block.rows).to_pylist()]
                a, b = encode(texts)
                where = np.append(0, np.cumsum(np.diff(block.offsets) + 1))
                expected = np.insert(block.data, block.offsets[:-1], 32)
                whole = (np.diff(block.offsets) > 0) & _same(expected, where, a, vocabulary_a) & _same(expected, where, b, vocabulary_b)
                ids_a, ids_b = a.ids[np.repeat(whole, a.counts)], b.ids[np.repeat(whole, b.counts)]
                n_a, n_b = np.where(whole, a.counts, 0), np.where(whole, b.counts, 0)
                found = align(vocabulary_a.size[ids_a], vocabulary_b.size[ids_b])
                written = writer.write(ids_a, ids_b, found, np.append(0, np.cumsum(n_a + n_b)))
                text_of = np.repeat(np.arange(block.rows), n_a)
                n_links = np.bincount(text_of[found.link_a], minlength=block.rows)
                n_groups = np.bincount(text_of[np.flatnonzero(np.diff(found.group_a, prepend=-1))], minlength=block.rows)
                pairs, pair = np.unique(ids_a[found.link_a] << 32 | ids_b[found.link_b], return_inverse=True)
                own, times = np.unique(text_of[found.link_a] << 32 | pair, return_counts=True)
                ends = np.append(0, np.cumsum(np.bincount(own >> 32, minlength=block.rows))).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (own & 0xFFFFFFFF, times)]
                of_block = [pa.array([x] + [None] * (block.rows - 1), pa.list_(pa.int64()))
                            for x in (pairs, np.bincount(pair, minlength=len(pairs)))]
                digests = [hashlib.sha256(w).hexdigest() if w else "" for w in written]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(block.first, block.rows), pa.array(np.full(block.rows, number)),
                    *[pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_links)], pa.array(digests),
                    pa.array([w.decode() for w in written] if keep_groups else [None] * block.rows, pa.string()), *lists, *of_block], names)
                number += 1

    texts = fixed(docs.select(id_col, text_col).mapInArrow(run, ", ".join(f"{n} {t}" for n, t in fields)))
    of_blocks = texts.where("block_pairs is not null").select("block", F.posexplode(F.arrays_zip("block_pairs", "block_times"))).select(
        "block", "pos", F.col("col.block_pairs").alias("key"), F.col("col.block_times").alias("n"))
    totals = of_blocks.groupBy("key").agg(F.sum("n").alias("total"))
    # A B token has no more pairs than there are A tokens, so no window grows with the corpus.
    most = F.max("total").over(Window.partitionBy(F.col("key").bitwiseAND(0xFFFFFFFF)))
    known = of_blocks.join(totals.withColumn("best", F.col("total") == most), "key").select(F.col("block").alias("in_block"), "pos", "total", "best")
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"] + ["groups"] * keep_groups
    kinds = dict(fields) | {"n_best": "long", "count_sum": "long"}
    weighed = texts.drop("block_pairs", "block_times").groupBy("block").cogroup(known.groupBy("in_block")).applyInArrow(
        _weigher(columns), ", ".join(f"{c} {kinds[c]}" for c in columns))
    return weighed.withColumnRenamed("id", id_col)


def _weigher(columns: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Give the texts of a block the counts of their pairs."""

    def weigh(texts: pa.Table, known: pa.Table) -> pa.Table:
        total, best = np.zeros((2, len(known)), np.int64)
        at = known["pos"].to_numpy()
        total[at], best[at] = known["total"].to_numpy(), known["best"].to_numpy()
        pair, times = (texts[c].combine_chunks() for c in ("pair", "times"))
        size = pair.value_lengths().to_numpy()
        pair, times = pair.flatten().to_numpy(), times.flatten().to_numpy()
        ends = np.cumsum(size)
        for name, values in (("n_best", best), ("count_sum", total)):
            sums = np.append(0, np.cumsum(values[pair] * times))
            texts = texts.append_column(name, pa.array(sums[ends] - sums[ends - size], pa.int64()))
        return texts.select(columns)

    return weigh


def _encoders(model: ByteModel, pieces: bytes) -> tuple[Callable[[list[str]], tuple[Tokens, Tokens]], Vocabulary, Vocabulary]:
    """A function that encodes texts both ways, and both vocabularies."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    encoder = Encoder(model, special=False)
    names = [processor.id_to_piece(i) for i in range(len(processor))]
    spelled = [b"" if processor.is_control(i) or processor.is_unknown(i) else bytes([int(p[3:5], 16)]) if processor.is_byte(i)
               else p.replace("▁", " ").encode() for i, p in enumerate(names)]

    def encode(texts: list[str]) -> tuple[Tokens, Tokens]:
        a = [np.frombuffer(ids, "<u4") for ids in encoder.encode([" " + t for t in texts])]
        b = processor.encode(texts, num_threads=1)
        return tuple(Tokens(np.concatenate([*map(np.asarray, side), []]).astype(np.int64), np.array([len(x) for x in side], np.int64))
                     for side in (a, b))

    return encode, Vocabulary(model.tokens), Vocabulary(spelled)
