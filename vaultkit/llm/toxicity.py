"""Toxicity scores from a small recurrent network over characters and words.

A text is read in overlapping windows of words. Each word enters as an embedding
of the word itself beside the embeddings of its runs of letters; a gated
recurrent layer reads the window in both directions, attention pools its states,
and a logistic unit gives the window's score. A text scores as its worst window.

Labels belong to texts, not windows. So two networks first learn from half of the
texts each, with every window of a toxic text marked toxic; each then marks the
windows of the other half, which it can't have learned by heart. The network that
scores learns from these marks.

Defined results: a text that is NULL, empty or without words scores 0; repeated
rows score alike; other columns stay; without labels of both kinds all score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.llm import text_arrays

WINDOW, STRIDE = 32, 16
WIDTH, HIDDEN = 12, 12
WORD_BUCKETS, LETTER_BUCKETS = 1 << 14, 1 << 15
#: Labelled texts of each kind that the network learns from, on average.
SAMPLE_TEXTS = 1200
#: Windows that the final network reads in training, repeats counted.
WINDOWS_READ = 80_000
_LETTERS = text_arrays.byte_set(bytes(range(128, 256)) + b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


@dataclass
class Vocabulary:
    """Distinct words of some texts: bucket, and runs of letters in a row with each word's first."""

    word: np.ndarray
    letters: np.ndarray
    first: np.ndarray


def read_words(block: text_arrays.Block) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The distinct words of a block, the number of each word in order, and each row's first word."""
    found = text_arrays.words(block, _LETTERS)
    keys, at, number = np.unique(text_arrays.word_hashes(block, found, text_arrays.LOWER), return_index=True, return_inverse=True)
    starts, sizes = found.starts[at], (found.ends - found.starts)[at]
    # Runs of four letters of "<word>": one per byte, with the one before and the two after it, or the edge.
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)
    position, last = place + np.repeat(starts, sizes), np.repeat(sizes, sizes) - 1
    data = np.append(text_arrays.LOWER[block.data], [0, 0]).astype(np.uint64)
    run = np.where(place > 0, data[position - 1], 1) << np.uint64(8) | data[position]
    for k in (1, 2):
        run = run << np.uint64(8) | np.where(place + k <= last, data[position + k], 2)
    letters = text_arrays.mixed(run) % np.uint64(LETTER_BUCKETS)
    return Vocabulary((keys % np.uint64(WORD_BUCKETS)).astype(np.int64), letters.astype(np.int64), first), number, found.of_row


def windows(of_row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and row of all overlapping windows; the last one of a row may be shorter."""
    sizes = np.diff(of_row)
    count = np.where(sizes > 0, np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1, 0)
    row = np.repeat(np.arange(len(sizes)), count)
    return of_row[row] + STRIDE * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)), row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """The network's weights, its forward pass and its training."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        make = lambda *shape: (draw.standard_normal(shape) * (0.1 if shape[0] > 1000 else shape[0] ** -0.5)).astype(np.float32)
        self.weights = {"word": make(WORD_BUCKETS, WIDTH), "letters": make(LETTER_BUCKETS, WIDTH), "in": make(2 * WIDTH, 6 * HIDDEN),
                        "bias": np.zeros(6 * HIDDEN, np.float32), "left": make(HIDDEN, 3 * HIDDEN), "right": make(HIDDEN, 3 * HIDDEN),
                        "attend": make(2 * HIDDEN, HIDDEN), "query": make(HIDDEN), "out": make(2 * HIDDEN), "shift": np.zeros(1, np.float32)}

    def _inputs(self, words: Vocabulary, known: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Each word's vector, and its part in the gates of both directions; a last row of zeros stands for no word."""
        w = self.weights
        sizes = np.diff(np.append(words.first, len(words.letters)))
        letters = np.add.reduceat(w["letters"][words.letters], words.first) / np.sqrt(sizes)[:, None].astype(np.float32)
        x = np.concatenate([w["word"][words.word] * known, letters], 1)
        return x, np.concatenate([x @ w["in"] + w["bias"], np.zeros((1, 6 * HIDDEN), np.float32)])

    def _read(self, gates: np.ndarray, at: np.ndarray, memory: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of one direction; ``at`` holds the words of each window in reading order, -1 for none."""
        h, states = np.zeros((len(at), HIDDEN), np.float32), []
        for column in at.T:
            x, m = gates[column], h @ memory
            zr = _sigmoid(x[:, :2 * HIDDEN] + m[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN:] + r * m[:, 2 * HIDDEN:])
            new = n + z * (h - n)
            here = (column >= 0)[:, None]
            if trace is not None:
                trace.append((h, z, r, n, m[:, 2 * HIDDEN:], here))
            h = np.where(here, new, h)
            states.append(h)
        return np.stack(states, 1)

    def _pool(self, both: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        seen = np.tanh(both @ w["attend"])
        weight = np.where(here, np.exp(seen @ w["query"]), 0)
        weight /= weight.sum(1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", weight, both)
        return seen, weight, pooled, _sigmoid(pooled @ w["out"] + w["shift"])

    def scores(self, words: Vocabulary, at: np.ndarray) -> np.ndarray:
        """The score of each window of word numbers."""
        _, gates = self._inputs(words)
        left = self._read(gates[:, :3 * HIDDEN], at, self.weights["left"])
        right = self._read(gates[:, 3 * HIDDEN:], at[:, ::-1], self.weights["right"])[:, ::-1]
        return self._pool(np.concatenate([left, right], 2), at >= 0)[3]

    def gradients(self, words: Vocabulary, at: np.ndarray, target: np.ndarray, known: np.ndarray | float = 1.0) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the windows."""
        w, h = self.weights, HIDDEN
        x, gates = self._inputs(words, known)
        traces: tuple[list, list] = ([], [])
        left = self._read(gates[:, :3 * h], at, w["left"], traces[0])
        right = self._read(gates[:, 3 * h:], at[:, ::-1], w["right"], traces[1])[:, ::-1]
        both = np.concatenate([left, right], 2)
        seen, weight, pooled, p = self._pool(both, at >= 0)
        off = ((p - target) / len(at)).astype(np.float32)
        g = {"out": pooled.T @ off, "shift": off.sum(keepdims=True)}
        d_pooled = off[:, None] * w["out"]
        d_both = weight[:, :, None] * d_pooled[:, None]
        d_weight = np.einsum("bth,bh->bt", both, d_pooled)
        d_logit = weight * (d_weight - (weight * d_weight).sum(1, keepdims=True))
        g["query"] = np.einsum("bt,bth->h", d_logit, seen)
        d_seen = d_logit[:, :, None] * w["query"] * (1 - seen ** 2)
        g["attend"] = np.einsum("bti,btj->ij", both, d_seen)
        d_both = d_both + d_seen @ w["attend"].T
        d_gates = np.zeros_like(gates)
        for side, name in enumerate(("left", "right")):
            order = at if side == 0 else at[:, ::-1]
            out = d_both[:, :, :h] if side == 0 else d_both[:, ::-1, h:]
            g[name], carried = np.zeros_like(w[name]), np.zeros((len(at), h), np.float32)
            steps = []
            for t in range(at.shape[1] - 1, -1, -1):
                old, z, r, n, m, here = traces[side][t]
                d = carried + out[:, t]
                active = np.where(here, d, 0)
                d_n = active * (1 - z) * (1 - n ** 2)
                d_z, d_r = active * (old - n) * z * (1 - z), d_n * m * r * (1 - r)
                d_m = np.concatenate([d_z, d_r, d_n * r], 1)
                g[name] += old.T @ d_m
                carried = np.where(here, active * z, d) + d_m @ w[name].T
                steps.append(np.concatenate([d_z, d_r, d_n], 1))
            np.add.at(d_gates[:, 3 * h * side:3 * h * (side + 1)], order.T[::-1].reshape(-1), np.concatenate(steps))
        d_gates = d_gates[:-1]
        g["in"], g["bias"] = x.T @ d_gates, d_gates.sum(0)
        d_x = d_gates @ w["in"].T
        g["word"], g["letters"] = np.zeros_like(w["word"]), np.zeros_like(w["letters"])
        np.add.at(g["word"], words.word, d_x[:, :WIDTH] * known)
        sizes = np.diff(np.append(words.first, len(words.letters)))
        np.add.at(g["letters"], words.letters, np.repeat(d_x[:, WIDTH:] / np.sqrt(sizes)[:, None].astype(np.float32), sizes, 0))
        return g

    def fit(self, texts: list[str], toxic: np.ndarray, epochs: int = 8, common: int = 3, batch: int = 128, seed: int = 1) -> None:
        """Learn from windows of text that are toxic or not; an epoch has at most ``common`` times as many of one kind as of the other."""
        draw = np.random.default_rng(seed)
        slots = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.weights.items()}
        kinds, step = [np.flatnonzero(toxic), np.flatnonzero(~toxic)], 0
        most = common * min(map(len, kinds))
        for epoch in range(epochs):
            order = draw.permutation(np.concatenate([draw.permutation(k)[:most] for k in kinds]))
            for low in range(0, len(order), batch):
                own, step = order[low:low + batch], step + 1
                block = next(text_arrays.blocks(pa.array([texts[k] for k in own]), 1 << 30))
                words, number, of_row = read_words(block)
                # A word is often hidden, so that its letters have to tell.
                known = (draw.random(len(words.word)) < 0.6)[:, None].astype(np.float32)
                rate = 0.01 * min(1, step / 20) * (1 - 0.8 * epoch / epochs)
                for k, g in self.gradients(words, _fill(number, of_row[:-1], of_row[1:]), toxic[own].astype(np.float32), known).items():
                    first, second = slots[k]
                    first += 0.1 * (g - first)
                    second += 0.01 * (g * g - second)
                    self.weights[k] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)

    def score_texts(self, texts: list[str]) -> np.ndarray:
        """Scores of whole texts, each the highest of its windows."""
        return np.concatenate([np.zeros(0), *[self.score_block(b) for b in text_arrays.blocks(pa.array(texts, pa.string()))]])

    def score_block(self, block: text_arrays.Block) -> np.ndarray:
        words, number, of_row = read_words(block)
        out = np.zeros(block.rows)
        first, row = windows(of_row)
        for low in range(0, len(first), 8192):
            some, rows = first[low:low + 8192], row[low:low + 8192]
            np.maximum.at(out, rows, self.scores(words, _fill(number, some, of_row[rows + 1])))
        return out


def _fill(number: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Word numbers of windows that begin at ``first``, -1 beyond ``end``."""
    at = first[:, None] + np.arange(WINDOW)
    return np.where(at < end[:, None], np.append(number, 0)[np.minimum(at, len(number))], -1)


def learn(texts: list[str], toxic: np.ndarray, half: np.ndarray, windows_read: int = WINDOWS_READ) -> Network:
    """A network that tells which windows make texts toxic; ``half`` parts the texts in two."""
    marks = toxic.copy()
    for side in (False, True):
        own = half == side
        if toxic[own].any() and not toxic[own].all():
            marker = Network(side + 1)
            # With many clean windows beside them, the clean ones of toxic texts look clean.
            marker.fit([texts[k] for k in np.flatnonzero(own)], toxic[own], _epochs(toxic[own], windows_read // 2), common=10)
            other = np.flatnonzero(~own & toxic)
            marks[other] = marker.score_texts([texts[k] for k in other]) > 0.9
    network = Network()
    if marks.any():
        network.fit(texts, marks, _epochs(marks, windows_read))
    return network


def _epochs(toxic: np.ndarray, windows_read: int) -> int:
    """How often to read the windows, so that a small sample is read more often."""
    rare = min(toxic.sum(), (~toxic).sum())
    return int(np.clip(windows_read / (4 * rare), 3, 60))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_texts: int = SAMPLE_TEXTS) -> Network | None:
    """Train on about ``sample_texts`` texts of each label (1 toxic, 0 not), picked by a hash of the id.

    The sample is drawn from the labels alone, so that only its texts are moved.
    All windows of a sampled text are used, wherever its toxic words are.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).distinct()
    sizes = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("toxic") == 1, min(1.0, sample_texts / sizes[1])).otherwise(min(1.0, sample_texts / sizes[0]))
    chosen = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30)) < share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    # The sample has a fixed size, whatever the number of labels.
    sample = texts.join(F.broadcast(chosen), "id").select("id", "text", "toxic")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_arrays.blocks(batch.column(1)):
                found = text_arrays.words(block, _LETTERS)
                first, row = windows(found.of_row)
                last = np.minimum(first + WINDOW, found.of_row[row + 1]) - 1
                texts = [block.data[a:b].tobytes().decode() for a, b in zip(found.starts[first], found.ends[last], strict=True)]
                labels = batch.column(2).take(pa.array(block.first + row, pa.int64())).cast(pa.int32())
                ids = batch.column(0).take(pa.array(block.first + row, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(texts, pa.string()), labels], ["id", "text", "toxic"])

    kind = texts.schema["id"].dataType.simpleString()
    found = sample.mapInArrow(cut, f"id {kind}, text string, toxic int").withColumn(
        "half", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0).toArrow().to_pandas().sort_values(["toxic", "id", "text"])
    toxic = found["toxic"].to_numpy() == 1
    if toxic.all() or not toxic.any():
        return None
    return learn(found["text"].tolist(), toxic, found["half"].to_numpy())


def score(docs: DataFrame, network: Network | None, text_col: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``, the toxicity of each whole text from 0 to 1; a column of that name is replaced."""
    if network is None:
        return docs.withColumn(out, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(np.concatenate([np.zeros(0), *[shared.value.score_block(b) for b in text_arrays.blocks(pa.array(series, pa.string()))]]))

    return docs.withColumn(out, scored(F.col(text_col)))
