"""Removal of passages that occur more than once in a corpus, inside documents or across them.

Every window of ``length`` consecutive words has an anchor, the smallest hash
among its shorter word runs, so equal windows have equal anchors. Consecutive
windows with one anchor form a stretch. Only stretches whose anchor occurs again
can hold a repeat; they are dealt out by anchor into shards. Each shard builds a
compressed full-text index of its distinct stretches and streams them against it
by backward search; windows with two occurrences or more are reported.

An anchor shared by very many different stretches, such as a common line in
changing company, is dealt out window by window instead, so no shard outgrows a
task. Texts are handled once however many copies there are.

Defined results: a text that is NULL or empty has no words and loses none; rows
with equal texts lose equal words, whatever their ids; other columns stay.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.llm import text_arrays
from vaultkit.llm.passage_index import PassageIndex
from vaultkit.session import fixed

LENGTH = 35
ANCHOR = 12
#: Words that one index holds, and different stretches of one anchor from which on single windows are dealt out.
SHARD_WORDS, COMMON_ANCHOR = 1 << 19, 500


def run_hashes(keys: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    out = np.zeros(max(0, len(keys) - length + 1), np.uint64)
    for k in range(length):
        out = (out ^ keys[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def stretches(keys: np.ndarray, of_row: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first word, number of windows, anchor and its occurrences (1, or 2 for more) of each maximal run of windows with one anchor."""
    if len(keys) < length:
        return *np.zeros((3, 0), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs, width = run_hashes(keys, ANCHOR), length - ANCHOR + 1
    anchor = _window_minimum(runs, width)
    row = np.repeat(np.arange(len(of_row) - 1), np.diff(of_row))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= of_row[row + 1]
    at = np.flatnonzero(inside)
    fresh = np.append(True, (np.diff(at) > 1) | (row[at[1:]] != row[at[:-1]]) | (anchor[at[1:]] != anchor[at[:-1]]))[:len(at)]
    begin = np.flatnonzero(fresh)
    first, windows = at[begin], np.diff(np.append(begin, len(at)))
    # Where words repeat in a cycle, a stretch holds its anchor, and perhaps equal windows, more than once.
    place = np.arange(2 * width - 1)
    own = runs[np.minimum(first[:, None] + place, len(runs) - 1)] == anchor[first][:, None]
    often = (own & (place < (windows + width - 1)[:, None])).sum(1)
    return row[first], first, windows, anchor[first], np.where((often > 1) | (windows > width), 2, 1)


def _text_key(text: Column) -> list[Column]:
    """96 bits that tell texts apart."""
    return [F.xxhash64(text).alias("key_a"), F.hash(text).alias("key_b")]


def _digest(keys: np.ndarray, first: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``words`` words, from hashes of all its word pairs and its length."""
    weights = np.multiply.accumulate(np.full(len(keys) + 1, 0xD1342543DE82EF95, np.uint64))
    back = np.multiply.accumulate(np.full(len(keys) + 1, pow(0xD1342543DE82EF95, -1, 1 << 64), np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(text_arrays.mixed(keys) * weights[:-1]))
    return text_arrays.mixed((sums[first + words] - sums[first]) * back[first] + words.astype(np.uint64))


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column(2)):
                found = text_arrays.words(block)
                keys = text_arrays.word_hashes(block, found)
                row, first, windows, anchor, times = stretches(keys, found.of_row, length)
                place = pa.array(block.first + row, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(place), batch.column(1).take(place), pa.array(anchor.view(np.int64)),
                     pa.array(_digest(keys, first, windows + length - 1).view(np.int64)),
                     pa.array((first - found.of_row[row]).astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(times.astype(np.int32))],
                    ["key_a", "key_b", "anchor", "stretch", "first", "windows", "times"])

    return docs.mapInArrow(run, "key_a long, key_b int, anchor long, stretch long, first int, windows int, times int")


def _cut_out(texts: DataFrame, length: int, with_words: bool) -> DataFrame:
    """The stretches listed with each text, those of common anchors window by window; with their words or their place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column(2)):
                keys = text_arrays.word_hashes(block, found := text_arrays.words(block))
                listed = batch.column(4).slice(block.first, block.rows)
                row = np.repeat(np.arange(block.rows), np.diff(listed.offsets.to_numpy()))
                anchor, stretch, first, windows, common = (np.asarray(c) for c in listed.flatten().flatten())
                # Each window of a common anchor becomes a stretch of its own, dealt out by its content.
                times = np.where(common, windows, 1)
                row, anchor, stretch, common = (np.repeat(x, times) for x in (row, anchor, stretch, common))
                within = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                first = np.repeat(first, times) + within
                windows = np.where(common, 1, np.repeat(windows, times))
                at = first + found.of_row[row]
                if common.any():
                    stretch = np.where(common, _digest(keys, at, windows + length - 1).view(np.int64), stretch)
                    anchor = np.where(common, stretch, anchor)
                columns = [pa.array(anchor), pa.array(stretch), pa.array(windows.astype(np.int32))]
                place = pa.array(block.first + row, pa.int64())
                if with_words:
                    short = (keys >> np.uint64(32)).astype("<u4")
                    words = [short[a:b].tobytes() for a, b in zip(at, at + windows + length - 1, strict=True)]
                    columns += [batch.column(3).take(place), pa.array(words, pa.binary())]
                    names = ["anchor", "stretch", "windows", "copies", "words"]
                else:
                    columns += [batch.column(0).take(place), batch.column(1).take(place), pa.array(first.astype(np.int32))]
                    names = ["anchor", "stretch", "windows", "key_a", "key_b", "first"]
                yield pa.RecordBatch.from_arrays(columns, names)

    rest = "copies long, words binary" if with_words else "key_a long, key_b int, first int"
    return texts.mapInArrow(run, f"anchor long, stretch long, windows int, {rest}")


def _search(passages: DataFrame, length: int) -> DataFrame:
    """The repeated windows of each distinct stretch, as ranges; rows come sorted by anchor."""
    def search(rows: pa.Table) -> pa.RecordBatch:
        codes = np.frombuffer(b"".join(rows["words"].to_pylist()), "<u4")
        windows, copies = rows["windows"].to_numpy(), rows["copies"].to_numpy()
        ends = np.cumsum(windows + length - 1)
        index = PassageIndex(codes, ends, length)
        owner = np.repeat(np.arange(len(windows)), windows)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (ends - windows - length + 1)[owner] + within
        # The windows of a stretch with copies occur again in these; the index tells for the others.
        repeated = copies[owner] > 1
        single = np.flatnonzero(~repeated)
        repeated[single] = index.repeated(codes, starts[single], length)
        edge = np.flatnonzero(np.diff(np.concatenate([[0], repeated, [0]])) | np.append(within == 0, True))
        low, high = edge[:-1][repeated[edge[:-1]]], edge[1:][repeated[edge[:-1]]]
        of = pa.array(owner[low])
        return pa.RecordBatch.from_arrays(
            [rows["anchor"].combine_chunks().take(of), rows["stretch"].combine_chunks().take(of),
             pa.array(within[low].astype(np.int32)), pa.array((within[low] + high - low).astype(np.int32))],
            ["anchor", "stretch", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, words = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            words += sum(map(len, batch.column(4).to_pylist())) // 4
            if words > SHARD_WORDS:
                rows = pa.Table.from_batches(waiting).combine_chunks()
                # An anchor's stretches stay together: the last one waits for more.
                anchors = rows["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield search(rows.slice(0, cut))
                    waiting = rows.slice(cut).to_batches()
                    words = sum(map(len, rows["words"].slice(cut).to_pylist())) // 4
        if waiting:
            yield search(pa.Table.from_batches(waiting))

    return passages.select("anchor", "stretch", "windows", "copies", "words").repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(run, "anchor long, stretch long, low int, high int")


def repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Distinct texts with repeated windows: key, ``text`` and ``ranges`` of words to remove."""
    texts = docs.where(F.length(text_col) >= 2 * length - 1).select(*_text_key(F.col(text_col)), F.col(text_col).alias("text"))
    found = fixed(_find_stretches(texts, length))
    anchors = found.groupBy("anchor").agg(F.sum("times").alias("n")).where("n > 1")
    different = found.join(fixed(anchors.select("anchor")), "anchor", "left_semi")
    listed = fixed(different.groupBy("anchor", "stretch").agg(F.count("*").alias("n")).groupBy("anchor").agg(
        (F.count("*") > COMMON_ANCHOR).alias("common")))
    wanted = found.join(listed, "anchor").groupBy("key_a", "key_b").agg(
        F.collect_set(F.struct("anchor", "stretch", "first", "windows", "common")).alias("listed"))
    distinct = texts.groupBy("key_a", "key_b").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    some = fixed(distinct.join(wanted, ["key_a", "key_b"]).select("key_a", "key_b", "text", "copies", "listed"))
    passages = _cut_out(some, length, True).groupBy("anchor", "stretch").agg(
        F.first("windows").alias("windows"), F.sum("copies").alias("copies"), F.first("words").alias("words"))
    again = fixed(_search(passages, length))
    marked = _cut_out(some, length, False).join(again, ["anchor", "stretch"]).groupBy("key_a", "key_b").agg(F.collect_set(
        F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high") + length - 1).alias("high"))).alias("ranges"))
    return some.select("key_a", "key_b", "text").join(marked, ["key_a", "key_b"])


def _kept_words(text: str, ranges: list[dict]) -> tuple[int, list[bytes]]:
    words = text.encode().split()
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, [r["low"] for r in ranges], 1)
    np.add.at(inside, [r["high"] for r in ranges], -1)
    keep = np.cumsum(inside)[:-1] == 0
    return len(words), [w for w, k in zip(words, keep.tolist(), strict=True) if k]


def remove_repeats(docs: DataFrame, length: int = LENGTH, text_col: str = "text") -> DataFrame:
    """Replace texts with repeated passages by their other words, joined by blanks; rows and other columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [b" ".join(_kept_words(t, r)[1]).decode() for t, r in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(left, pa.string())], ["key_a", "key_b", "left"])

    shorter = fixed(repeats(docs, length, text_col).mapInArrow(run, "key_a long, key_b int, left string"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_text_key(F.col(text_col)))
    joined = rows.join(shorter, ["key_a", "key_b"], "left")
    return joined.select(*[(F.coalesce("left", f"row.`{c}`") if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def digests(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest of the kept words joined by blanks."""
    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_kept_words(t, r) for t, r in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([n - len(k) for n, k in found], pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(k)).hexdigest() for _, k in found], pa.string())], ["key_a", "key_b", "n_removed", "left"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(t.as_py() or "").encode().split() for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([len(w) for w in words], pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words], pa.string())], ["id", "key_a", "key_b", "n_words", "whole"])

    changed = fixed(repeats(docs, length, text_col).mapInArrow(shortened, "key_a long, key_b int, n_removed long, left string"))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, *_text_key(F.col(text_col)), text_col).mapInArrow(whole, f"id {kind}, key_a long, key_b int, n_words long, whole string")
    return rows.join(changed, ["key_a", "key_b"], "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("left", "whole").alias("kept_sha256"))
