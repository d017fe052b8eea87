"""Byte-level BPE encoding and decoding that guesses first and merges only where the guess is wrong.

Each word is first cut greedily into its longest tokens. That is the right
encoding exactly if no two neighbouring tokens would have merged across their
border, which one vectorised check tests for all neighbours of all words at
once. Only the words that fail it are merged pair by pair. Ids and texts equal
those of the ``tokenizers`` library without added special tokens.

Defined results: a NULL text counts as empty and has no ids; repeated rows give
repeated results; other columns are not read. Texts are encoded whole.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.iinfo(np.int64).max
#: Distinct words after which a worker forgets those it hasn't met since the last time; bounds its memory, not the result.
REMEMBERED_WORDS = 200_000
#: Bytes from which a word is merged without a guess, whose rounds grow with the longest word.
LONG_WORD = 1000
#: Tokens whose bytes are put together at once.
DECODED_AT_ONCE = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary, and that byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class ByteModel:
    """A vocabulary as lookup arrays.

    ``step`` is the merge that makes a token of ``left`` and ``right``, -1 for a
    byte. ``edges`` and ``node_token`` are a tree of all tokens by their bytes.
    """

    tokens: list[bytes]
    special: dict[str, int]
    byte_ids: list[int]
    merges: dict[int, tuple[int, int]]
    pairs: np.ndarray
    pair_step: np.ndarray
    step: np.ndarray
    left: np.ndarray
    right: np.ndarray
    edges: np.ndarray
    node_token: np.ndarray
    flat: np.ndarray
    first: np.ndarray
    checked: set[str] = field(default_factory=set)
    stand_ins: dict[int, str] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> ByteModel:
        """Read the JSON file of a byte-level BPE tokeniser that splits words by the usual pattern."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"]
                or not splitter["use_regex"] or model["unk_token"] or model["ignore_merges"] or model["dropout"]):
            raise ValueError("only plain byte-level BPE models without a normaliser are supported")
        alphabet, vocab = byte_alphabet(), model["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *special.values()]) + 1
        tokens = [b""] * size
        for name, i in vocab.items():
            tokens[i] = bytes([alphabet[c] for c in name])
        for name, i in special.items():
            tokens[i] = name.encode()
        byte_ids = [vocab[c] for c in sorted(alphabet, key=alphabet.get)]
        step, left, right = np.full(size, -1), np.arange(size), np.arange(size)
        merges = {}
        for n, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            whole = vocab[a + b]
            if step[whole] >= 0 or max(step[vocab[a]], step[vocab[b]], -1) >= n:
                raise ValueError("each token must come from one merge, after those of its parts")
            step[whole], left[whole], right[whole] = n, vocab[a], vocab[b]
            merges[vocab[a] << 32 | vocab[b]] = n, whole
        pairs = np.array(sorted(merges), np.int64)
        lengths = [len(t) for t in tokens]
        self = cls(tokens, special, byte_ids, merges, pairs, np.array([merges[k][0] for k in pairs.tolist()]), step, left, right,
                   np.zeros(0, np.int64), np.zeros(0, np.int64), np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *lengths]))
        # A token that its own bytes don't lead to never appears, so it is no guess.
        self._grow_tree([i for i in vocab.values() if self.merge(tokens[i]) == [i]])
        return self

    def _grow_tree(self, ids: Iterable[int]) -> None:
        """A node per distinct beginning of a token; an edge is the node it leaves, the byte, and the node it leads to."""
        nodes, edges, ending = {b"": 0}, {}, {}
        for i in ids:
            token = self.tokens[i]
            for k in range(1, len(token) + 1):
                if token[:k] not in nodes:
                    nodes[token[:k]] = len(nodes)
                    edges[nodes[token[:k - 1]] << 8 | token[k - 1]] = nodes[token[:k]]
            ending[nodes[token]] = i
        keys = np.array(sorted(edges), np.int64)
        self.edges = np.stack([keys, np.array([edges[k] for k in keys.tolist()], np.int64)])
        self.node_token = np.array([ending.get(n, -1) for n in range(len(nodes))])

    def merge(self, word: bytes) -> list[int]:
        """The exact ids of one word: the earliest learned pair merges first, the leftmost of equals."""
        symbols: list[int | None] = [self.byte_ids[b] for b in word]
        n, merges = len(symbols), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []
        for k in range(n - 1):
            pair = symbols[k] << 32 | symbols[k + 1]
            if pair in merges:
                heap.append((merges[pair][0], k, pair))
        heapify(heap)
        while heap:
            _, k, pair = heappop(heap)
            m = after[k]
            if m >= n or symbols[k] is None or symbols[k] << 32 | symbols[m] != pair:
                continue
            symbols[k], symbols[m] = merges[pair][1], None
            m = after[k] = after[m]
            if m < n:
                before[m] = k
            for a, b in ((before[k], k), (k, m)):
                if a >= 0 and b < n:
                    pair = symbols[a] << 32 | symbols[b]
                    if pair in merges:
                        heappush(heap, (merges[pair][0], a, pair))
        return [s for s in symbols if s is not None]

    def guess(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut all words into their longest tokens from the left; returns the tokens and the word of each."""
        word, at = np.flatnonzero(starts < ends), starts[starts < ends]
        found = []
        while len(word):
            token, length = np.zeros((2, len(word)), np.int64)
            live, node, depth = np.arange(len(word)), np.zeros(len(word), np.int64), 0
            while len(live):
                edge, there = _find(self.edges[0], node << 8 | data[at[live] + depth])
                live, node, depth = live[there], self.edges[1][edge[there]], depth + 1
                ending = self.node_token[node]
                token[live[ending >= 0]], length[live[ending >= 0]] = ending[ending >= 0], depth
                more = at[live] + depth < ends[word[live]]
                live, node = live[more], node[more]
            found.append((word, token))
            at = at + length
            more = at < ends[word]
            word, at = word[more], at[more]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        word, token = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(word, kind="stable")
        return token[order], word[order]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each token ``a`` before ``b`` stays apart from it while both are merged from their bytes.

        Goes back through the merges at both sides of the border, the later one
        first. Two symbols there merge if their pair was learned before those
        that took them into their own tokens.
        """
        apart = np.ones(len(a), bool)
        live, until_a, until_b = np.arange(len(a)), np.full(len(a), NONE), np.full(len(a), NONE)
        while len(live):
            at, known = _find(self.pairs, a << 32 | b)
            step = np.where(known, self.pair_step[at], NONE)
            clash = (step < until_a) & (step <= until_b)
            apart[live[clash]] = False
            made_a, made_b = self.step[a], self.step[b]
            more = ~clash & (np.maximum(made_a, made_b) >= 0)
            live, a, b, until_a, until_b, made_a, made_b = (x[more] for x in (live, a, b, until_a, until_b, made_a, made_b))
            back_a = made_a > made_b
            until_a, a = np.where(back_a, made_a, until_a), np.where(back_a, self.right[a], a)
            until_b, b = np.where(back_a, until_b, made_b), np.where(back_a, b, self.left[b])
        return apart

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids begin and the last ones end."""
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        starts = ends - [len(w) for w in words]
        long = ends - starts >= LONG_WORD
        token, word = self.guess(np.frombuffer(b"".join(words), np.uint8), starts, np.where(long, starts, ends))
        inside = np.flatnonzero(word[1:] == word[:-1])
        failed = inside[~self.compatible(token[inside], token[inside + 1])]
        wrong = long.copy()
        wrong[word[failed]] = True
        right = ~wrong[word]
        token, word = token[right], word[right]
        merged = [self.merge(words[k]) for k in np.flatnonzero(wrong).tolist()]
        counts = np.bincount(word, minlength=len(words))
        counts[wrong] = [len(m) for m in merged]
        from_merging = np.repeat(wrong, counts)
        ids = np.empty(len(from_merging), np.int64)
        ids[~from_merging] = token
        ids[from_merging] = np.array([i for m in merged for i in m], np.int64)
        return ids, np.cumsum([0, *counts.tolist()])

    def _check_characters(self, new: set[str]) -> None:
        """Ask the library for the class of new characters; some were assigned in later versions of Unicode.

        A character that ``regex`` takes for another class gets one of the right
        class to stand in for it while words are split.
        """
        from tokenizers.pre_tokenizers import ByteLevel

        splitter = ByteLevel(add_prefix_space=False, use_regex=True)
        for c in new:
            pieces = lambda text: [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]
            trial = f"a{c}1{c}!{c}"
            if pieces(trial) != WORD.findall(trial):
                self.stand_ins[ord(c)] = next(s for s in "a1!\n" if len(pieces(s + c)) == 1)
        self.checked |= new

    def words(self, text: str) -> list[str]:
        """Split a text where no token can span."""
        if text.isascii():
            return WORD.findall(text)
        characters = set(text)
        if not characters <= self.checked:
            self._check_characters(characters - self.checked)
        if self.stand_ins and not self.stand_ins.keys().isdisjoint(map(ord, characters)):
            return [text[m.start():m.end()] for m in WORD.finditer(text.translate(self.stand_ins))]
        return WORD.findall(text)

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of all tokens in a row."""
        parts = []
        for low in range(0, len(ids), DECODED_AT_ONCE):
            own = ids[low:low + DECODED_AT_ONCE]
            size = self.first[own + 1] - self.first[own]
            begin = np.cumsum(size) - size
            parts.append(self.flat[np.arange(size.sum()) + np.repeat(self.first[own] - begin, size)].tobytes())
        return b"".join(parts)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with U+FFFD for bytes that form no character."""
        return self.decode_bytes(np.array(ids, np.int64)).decode("utf-8", "replace")


class Encoder:
    """Encodes texts and remembers the words of the latest ones.

    With ``special``, the strings of special tokens in a text become their ids;
    otherwise they are ordinary text.
    """

    def __init__(self, model: ByteModel, special: bool = True):
        self.model = model
        names = sorted(model.special, key=len, reverse=True) if special else []
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.marks = {name: np.array([model.special[name]], "<u4").tobytes() for name in names}
        self.seen: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return self.model.words(text)
        parts = self.special.split(text)
        return [w for k, p in enumerate(parts) for w in ([p] if k % 2 else self.model.words(p))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self._words(t) for t in texts]
        if len(self.seen) > REMEMBERED_WORDS:
            self.seen, self.older = {}, self.seen
        seen, older, new = self.seen, self.older, []
        seen.update(self.marks)
        for w in set().union(*split).difference(seen):
            if w in older:
                seen[w] = older[w]
            else:
                new.append(w)
        ids, where = self.model.encode_words([w.encode() for w in new])
        raw, where = ids.astype("<u4").tobytes(), (4 * where).tolist()
        seen.update((w, raw[a:b]) for w, a, b in zip(new, where, where[1:], strict=False))
        return [b"".join(map(seen.__getitem__, words)) for words in split]


def encode_documents(docs: DataFrame, model: ByteModel, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = False) -> DataFrame:
    """Encode each text and decode its ids again.

    Returns the id, ``n_tokens``, the digests ``ids_sha256`` (of little-endian
    unsigned 32-bit ids) and ``decoded_sha256``, and with ``keep_ids`` also the
    array ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        encoder = Encoder(model)
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                ids = [np.frombuffer(f, "<u4").astype(np.int64) for f in found]
                columns = [part.column(0), pa.array([len(i) for i in ids], pa.int64()),
                           pa.array([hashlib.sha256(f).hexdigest() for f in found]),
                           pa.array([hashlib.sha256(model.decode_bytes(i)).hexdigest() for i in ids])]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns, names = [*columns, pa.array(ids, pa.list_(pa.int64()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<long>" * keep_ids
    return docs.select(id_col, text_col).mapInArrow(encode, schema).withColumnRenamed("id", id_col)
