"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised once, into pieces no longer than a sequence. Pieces are
dealt out evenly and every partition packs its own by best-fit decreasing. Dual
feasible functions give a lower bound on the sequences a partition needs: where
it is met, the packing is certified and stays. Other partitions keep their full
sequences and exchange the documents of the rest, which are packed again, as
long as that saves sequences.

Defined results: a NULL text counts as empty and takes one token, the end id;
repeated rows are packed as documents of their own; other columns are not read;
an empty table gives no pieces.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultkit.session import fixed

SEQUENCE = 2048
#: Pieces that one task packs; bounds its memory. More pieces give more partitions.
PIECES_PER_TASK = 60_000
#: Unused tokens at which a sequence counts as full.
SLACK = 8
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"
#: Runs of white space on which the tokeniser's own search for words would give up.
LONG_SPACE = regex.compile(r"\s{10000,}")


@cache
def _encoding(ranks: bytes):
    """The tokeniser of a rank file's content, once per worker."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def _ids(encoding, text: str) -> np.ndarray:
    """The ids of a whole text; each very long run of white space is encoded as the one word that it is.

    Its last character belongs to what follows, if that is ordinary text.
    """
    parts, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        parts += [encoding.encode_to_numpy(text[at:run.start()], allowed_special="all"), encoding._encode_single_piece(text[run.start():end])]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], allowed_special="all")])


def token_pieces(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                 size: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """Tokenise each document, add ``end_id``, and cut it if it is longer than ``size``.

    Cuts leave full pieces but for the first. Returns per piece: id, ``piece``,
    ``start``, ``length`` and ``ids_crc32`` (of little-endian 32-bit ids).
    """
    with open(ranks_path, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kind = docs.schema[id_col].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for k, text in enumerate(batch.column(1)):
                ids = np.append(_ids(encoding, text.as_py() or ""), end_id).astype("<u4")
                cuts = [0, *range(len(ids) % size or size, len(ids) + 1, size)] if len(ids) > size else [0, len(ids)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    row.append(k)
                    piece.append(n)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *[pa.array(c, pa.int64()) for c in (start, length, crc)]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_col, text_col).mapInArrow(pieces, schema).withColumnRenamed("id", id_col)


def lower_bound(counts: np.ndarray) -> int:
    """The fewest sequences that can hold ``counts[n]`` pieces of each length n, by dual feasible functions.

    Such a function maps lengths so that whatever fits a sequence still fits;
    the mapped total is then a bound. One family rounds long pieces up to a whole
    sequence and short ones down to nothing, the other rounds to k-th parts.
    """
    size, best = len(counts) - 1, 0
    n = np.arange(size + 1)
    for short in range(size // 2 + 1):
        if short and not counts[short - 1] + counts[size - short + 1]:
            continue
        mapped = np.where(n > size - short, size, np.where(n < short, 0, n))
        best = max(best, -(-int(counts @ mapped) // size))
        for k in (1, 2, 3, 4, 5):
            parts = np.where((k + 1) * mapped % size == 0, k * mapped, (k + 1) * mapped // size * size)
            best = max(best, -(-int(counts @ parts) // (k * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and offset, longest pieces first into the fullest sequence with room; and the room left."""
    room_of: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    open_rooms = 0  # bit r is set while a sequence has exactly r tokens left
    sequence, offset = np.zeros((2, len(lengths)), np.int64)
    for k in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[k])
        fitting = open_rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                open_rooms ^= 1 << room
        else:
            room, s = size, len(room_of)
            room_of.append(size)
        sequence[k], offset[k] = s, size - room
        room_of[s] = room - n
        if room > n:
            with_room[room - n].append(s)
            open_rooms |= 1 << (room - n)
    return sequence, offset, np.array(room_of, np.int64)


def pack(pieces: DataFrame, size: int = SEQUENCE, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of at most ``size``."""
    pieces = fixed(pieces)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    schema += ", sequence_id long, offset long, loose boolean"

    def packed(round_: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            parts = [b for b in batches if b.num_rows]
            if not parts:
                return
            rows = pa.Table.from_batches(parts)
            lengths = rows["length"].to_numpy().astype(np.int64)
            sequence, offset, room = best_fit_decreasing(lengths, size)
            certified = len(room) == lower_bound(np.bincount(lengths, minlength=size + 1))
            first = (round_ << 56) + (TaskContext.get().partitionId() << 32)
            loose = (not certified) & (room > SLACK)[sequence]
            for name, values in (("sequence_id", first + sequence), ("offset", offset), ("loose", loose)):
                rows = rows.append_column(name, pa.array(values))
            yield from rows.combine_chunks().to_batches()

        return run

    kept: list[DataFrame] = []
    loose, arranged, used, round_ = pieces, None, 0, 0
    while n := loose.count():
        tasks = -(-n // pieces_per_task)
        result = fixed(loose.repartition(tasks).mapInArrow(packed(round_), schema))
        if arranged is not None and result.where("offset = 0").count() >= used:
            break
        kept.append(result.where("not loose"))
        arranged = result.where("loose")
        used = arranged.where("offset = 0").count()
        if tasks == 1:
            break
        loose, round_ = arranged.select(pieces.columns), round_ + 1
    if arranged is None:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return reduce(DataFrame.unionByName, [*kept, arranged]).drop("loose")
