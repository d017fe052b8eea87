"""Byte-pair encoding and decoding with a SentencePiece model, in vectorised merge rounds.

The distinct words of a block of texts lie in one flat symbol array. Each round
looks up all neighbouring pairs, takes the best-ranked pair of every word
(a segmented minimum), merges all its occurrences from the left at once and
compacts the array, until no word has a pair left. The ids equal those of the
sentencepiece library without begin and end ids.

Defined results: a NULL text counts as empty and has no ids; repeated rows give
repeated results; other columns are not read. Texts are encoded whole.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
NONE = np.iinfo(np.int64).max
#: Distinct words after which a worker forgets those it hasn't met since the last time; bounds its memory, not the result.
REMEMBERED_WORDS = 200_000


@dataclass
class PieceModel:
    """A vocabulary as lookup arrays. Symbols are piece ids, then characters that are no piece themselves."""

    texts: list[bytes]
    symbol_of: dict[str, int]
    byte_ids: list[int]
    pairs: np.ndarray
    merged: np.ndarray
    rank: np.ndarray
    tied: np.ndarray
    longest_run: int
    prefix: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a BPE model with identity normalisation, whose pieces have white space only in front."""
        import sentencepiece as spm
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        n = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or n.precompiled_charsmap or n.remove_extra_whitespaces:
            raise ValueError("only BPE models with identity normalisation are supported")
        processor = spm.SentencePieceProcessor(model_file=path)
        pieces = [processor.id_to_piece(i) for i in range(len(processor))]
        normal = {p: i for i, p in enumerate(pieces)
                  if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces with white space inside are not supported")
        symbol_of = dict(normal)
        for c in sorted({c for p in normal for c in p}):
            symbol_of.setdefault(c, len(pieces) + len(symbol_of) - len(normal))
        scores = {p: processor.get_score(i) for p, i in normal.items()}
        order = {s: k for k, s in enumerate(sorted(set(scores.values()), reverse=True))}
        shared = np.bincount([order[s] for s in scores.values()]) > 1
        rows = sorted((symbol_of[p[:k]] << 32 | symbol_of[p[k:]], i, order[scores[p]]) for p, i in normal.items()
                      for k in range(1, len(p)) if p[:k] in symbol_of and p[k:] in symbol_of)
        pairs, merged, rank = np.array(rows, np.int64).T
        byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        texts = [b"" if processor.is_control(i) else " ⁇ ".encode() if processor.is_unknown(i)
                 else bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(SPACE, " ").encode()
                 for i, p in enumerate(pieces)]
        longest = max((len(p) for p in normal if not p.strip(SPACE)), default=1)
        return cls(texts, symbol_of, byte_ids, pairs, merged, rank, shared, longest, n.add_dummy_prefix)

    def words(self, text: str) -> list[str]:
        """Cut a text where no piece can span: before each run of white space.

        Merges work from the left, so a long run of white space falls into its
        longest pieces; it is cut there to keep the number of rounds small.
        """
        text = text.replace(" ", SPACE)
        found = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", (SPACE if self.prefix and text else "") + text)
        step = self.longest_run
        if SPACE * 4 * step not in text:
            return found
        out = []
        for w in found:
            while w.startswith(SPACE * 4 * step):
                out.append(w[:step])
                w = w[step:]
            out.append(w)
        return out

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged piece and rank of each pair of symbols; NONE where they form no piece."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        found = self.pairs[at] == key
        return self.merged[at], np.where(found, self.rank[at], NONE)

    def _pairs_at(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged piece and rank of the pairs that begin at ``at``; none across words."""
        after = np.minimum(at + 1, len(symbols) - 1)
        merged, rank = self._look_up(symbols[at], symbols[after])
        rank[(owner[at] != owner[after]) | (at == after)] = NONE
        return merged, rank

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each word, all words merged together round by round."""
        text = "".join(words)
        unseen = len(self.texts) + len(self.symbol_of)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, inverse = np.unique(chars, return_inverse=True)
        names = [chr(c) for c in distinct]
        # A character of no piece becomes a symbol of its own that no pair holds.
        known = np.array([self.symbol_of.get(c, unseen + k) for k, c in enumerate(names)], np.int64)
        symbols, owner = known[inverse], np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        merged, rank = self._pairs_at(symbols, owner, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, starts)
            per_symbol = np.repeat(best, np.diff(np.append(starts, len(symbols))))
            keep = per_symbol != NONE
            if not keep.all():
                done.append((owner[~keep], symbols[~keep]))
                symbols, owner, rank, merged, per_symbol = (x[keep] for x in (symbols, owner, rank, merged, per_symbol))
            at = self._from_the_left(np.flatnonzero(rank == per_symbol), symbols, owner, rank, merged)
            symbols[at] = merged[at]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner, rank, merged = symbols[keep], owner[keep], rank[keep], merged[keep]
            # Only the pairs on either side of a merged symbol are new.
            at = at - np.arange(len(at))
            fresh = np.concatenate([at, at[at > 0] - 1])
            merged[fresh], rank[fresh] = self._pairs_at(symbols, owner, fresh)
        if not done:
            return [[] for _ in words]
        owner, symbols = np.concatenate([o for o, _ in done]), np.concatenate([s for _, s in done])
        order = np.argsort(owner, kind="stable")
        symbols, ends = symbols[order].tolist(), np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        n, character = len(self.texts), {int(k): c for k, c in zip(known, names, strict=True)}
        if symbols and max(symbols) >= n:
            parts = [[s] if s < n else [self.byte_ids[b] for b in character[s].encode("utf-8", "replace")] for s in symbols]
            return [[i for p in parts[a:b] for i in p] for a, b in zip([0, *ends], ends, strict=False)]
        return [symbols[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _from_the_left(self, at, symbols, owner, rank, merged) -> np.ndarray:
        """Of the best pairs' positions, those to merge now, as if merged one by one from the left."""
        if len(at) < 2:
            return at
        # Overlapping occurrences (aaa): every second one of a run.
        fresh = np.append(True, (np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]]))
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        first = np.append(True, owner[at[1:]] != owner[at[:-1]])
        if first.all():
            return at
        # A merge may bring forth a pair as good as itself, which then goes before the next occurrence.
        after = np.minimum(at + 2, len(symbols) - 1)
        _, right = self._look_up(merged[at], symbols[after])
        left_symbol = symbols[np.maximum(at - 1, 0)]
        _, left = self._look_up(left_symbol, merged[at])
        _, twice = self._look_up(merged[at], merged[at])
        better = (np.minimum(np.minimum(left, right), twice) <= rank[at]) | self.tied[rank[at]]
        word = np.cumsum(first) - 1
        one_by_one = np.bincount(word, better) > 0
        return at[first | ~one_by_one[word]]

    def encode(self, text: str) -> list[int]:
        """The ids of one text."""
        return [i for ids in self.encode_words(self.words(text)) for i in ids]

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The UTF-8 bytes of ids, still with the blank that encoding puts in front."""
        return b"".join([self.texts[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        """The text of a document's ids."""
        raw = self.decode_bytes(ids)
        return (raw[1:] if self.prefix and raw[:1] == b" " else raw).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = False) -> DataFrame:
    """Encode each text and decode its ids again.

    Returns the id, ``n_tokens``, the digests ``ids_sha256`` (decimal ids joined
    by commas) and ``decoded_sha256``, and with ``keep_ids`` also the array ``ids``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen: dict[str, tuple[int, bytes, bytes]] = {}
        older: dict[str, tuple[int, bytes, bytes]] = {}
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                texts = [model.words(t or "") for t in part.column(1).to_pylist()]
                if len(seen) > REMEMBERED_WORDS:
                    seen, older = {}, seen
                new = []
                for w in {w for words in texts for w in words if w not in seen}:
                    if w in older:
                        seen[w] = older[w]
                    else:
                        new.append(w)
                for word, ids in zip(new, model.encode_words(new), strict=True):
                    seen[word] = len(ids), ",".join(map(str, ids)).encode(), model.decode_bytes(ids)
                counts, digests, decoded, lists = [], [], [], []
                for words in texts:
                    found = [seen[w] for w in words]
                    joined = b",".join([f[1] for f in found])
                    text = b"".join([f[2] for f in found])
                    counts.append(sum([f[0] for f in found]))
                    digests.append(hashlib.sha256(joined).hexdigest())
                    decoded.append(hashlib.sha256(text[1:] if model.prefix else text).hexdigest())
                    if keep_ids:
                        lists.append(np.array(joined.split(b",") if joined else [], np.int32))
                columns = [part.column(0), pa.array(counts, pa.int64()), pa.array(digests), pa.array(decoded)]
                names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns, names = [*columns, pa.array(lists, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return docs.select(id_col, text_col).mapInArrow(encode, schema).withColumnRenamed("id", id_col)
