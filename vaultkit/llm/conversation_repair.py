"""Repairing the structure of conversations with as few edits as possible.

A repaired conversation is empty, or an optional system message followed by
turns of user and assistant in pairs. Messages may be kept, given another role,
or deleted, and empty messages may be inserted. The cheapest edits are a
shortest path from (no message read, nothing written) to (all read, a complete
conversation). It is searched from both ends at once until no way of equal cost
can be left; of those, the one whose edits' initials sort first is taken.

Only marks of a few bytes per message are brought together per conversation;
texts stay spread over the cluster and are joined to their edits by digest.

Defined results: messages are read by turn, NULL first, equal turns in an order
that depends on role and text alone. A NULL role or text counts as one blank, a
NULL conversation id is a conversation of its own. A message is blank if it has
only white space, else a duplicate if role and text occurred before, else
truncated if it doesn't end with a full stop, exclamation or question mark.
Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultkit.session import fixed

WHITE = " \t\n\v\f\r"
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: What may be written after nothing (0), a system (1), a user (2) or an assistant message (3), and where it leads.
AFTER = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
BEFORE = {q: [(p, r) for p, ways in AFTER.items() for r, to in ways.items() if to == q] for q in range(4)}
COMPLETE = (0, 3)


class Repair(NamedTuple):
    """``conversations`` has one row per conversation, ``messages`` the repaired conversations' messages in order."""

    conversations: DataFrame
    messages: DataFrame


def _steps(node: int, roles: str, faults: str) -> Iterator[tuple[int, str, int]]:
    """Cost, initial and target of each edit possible at a node: 4 * messages read + what was written last."""
    read, last = divmod(node, 4)
    for role, to in AFTER[last].items():
        if role != "s":
            yield INSERT, "I", 4 * read + to
    if read < len(roles):
        yield DELETE, "D", node + 4
        if faults[read] in "-t":
            extra = TRUNCATED * (faults[read] == "t")
            for role, to in AFTER[last].items():
                if role == roles[read]:
                    yield extra, "K", 4 * read + 4 + to
                if role != "s":
                    yield extra + RELABEL, "R", 4 * read + 4 + to


def _steps_back(node: int, roles: str, faults: str) -> Iterator[tuple[int, str, int]]:
    """The same edits from the nodes that they come from."""
    read, last = divmod(node, 4)
    for before, role in BEFORE[last]:
        if role != "s":
            yield INSERT, "I", 4 * read + before
    if read:
        yield DELETE, "D", node - 4
        if faults[read - 1] in "-t":
            extra = TRUNCATED * (faults[read - 1] == "t")
            for before, role in BEFORE[last]:
                if role == roles[read - 1]:
                    yield extra, "K", 4 * read - 4 + before
                if role != "s":
                    yield extra + RELABEL, "R", 4 * read - 4 + before


def _sorts_first(labels: dict, one: tuple[int, str], other: tuple[int, str]) -> bool:
    """Whether the way over ``one`` (a node and the edit after it) sorts before that over ``other``; both from the start."""
    (a, x), (b, y) = one, other
    while a != b:
        if (labels[a][0], a) > (labels[b][0], b):
            x, a = labels[a][2] + x, labels[a][1]
        else:
            y, b = labels[b][2] + y, labels[b][1]
    return x < y


def _sorts_first_back(labels: dict, one: tuple[int, str], other: tuple[int, str]) -> bool:
    """The same for two ways to the end, each beginning with its edit."""
    (a, x), (b, y) = one, other
    while x == y and a != b:
        (_, a, x), (_, b, y) = labels[a], labels[b]
    return x < y


def _spelled(labels: dict, node: int | None) -> str:
    """The initials of all edits from a node to the end of its search."""
    letters = []
    while node is not None:
        _, node, letter = labels[node]
        letters.append(letter)
    return "".join(letters)


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost of a repair and its edits' initials.

    ``roles`` has each message's initial, ``faults`` a ``b`` (blank), ``d``
    (duplicate), ``t`` (truncated) or ``-`` for each. Both heaps order nodes of
    equal cost along the conversation, so a node's way is final once it is
    taken. A node that the other search has taken already isn't followed
    further: that search knows the best way from there.
    """
    end = 4 * len(roles)
    labels = {0: (0, None, "")}, {end + q: (0, None, "") for q in COMPLETE}
    heaps = [(0, 0)], [(0, -end - q) for q in reversed(COMPLETE)]
    taken: tuple[set[int], set[int]] = set(), set()
    least = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = int((heaps[1][0][0], len(taken[1])) < (heaps[0][0][0], len(taken[0])))
        own, other = labels[side], labels[1 - side]
        cost, node = heappop(heaps[side])
        node = abs(node)
        if node in taken[side]:
            continue
        taken[side].add(node)
        if node in other:
            least = min(least, cost + other[node][0])
        if node in taken[1 - side]:
            continue
        steps, first = ((_steps, _sorts_first), (_steps_back, _sorts_first_back))[side]
        for price, letter, to in steps(node, roles, faults):
            known = own.get(to)
            if known is None or cost + price < known[0]:
                own[to] = cost + price, node, letter
                heappush(heaps[side], (cost + price, -to if side else to))
            elif cost + price == known[0] and first(own, (node, letter), known[1:]):
                own[to] = cost + price, node, letter
    forth, back = labels
    return int(least), min(_spelled(forth, v)[::-1] + _spelled(back, v)
                           for v in forth.keys() & back.keys() if forth[v][0] + back[v][0] == least)


def _written(roles: str, audit: str) -> list[tuple[int | None, str | None]]:
    """Per message of the repaired conversation: the message it was, if any, and its new role, if it changed."""
    size = len(audit) - audit.count("D")
    out: list[tuple[int | None, str | None]] = []
    read = 0
    for letter in audit:
        if letter != "D":
            role = ROLES["ua"[(len(out) + size) % 2]]
            out.append((None if letter == "I" else read, None if letter == "K" else role))
        read += letter != "I"
    return out


def _text(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def _digest(role: str, text: str) -> Column:
    """What tells a conversation's messages apart: 16 bytes of role and text."""
    return F.unhex(F.md5(F.concat(F.length(_text(role)).cast("string"), F.lit(":"), _text(role), _text(text))))


def repair(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> Repair:
    """Repair each conversation.

    ``conversations`` has the id, ``gaps`` (turns missing between the first and
    last), the numbers of ``blank``, ``duplicate`` and ``truncated`` messages and
    of neighbours in an ``illegal`` order, the ``cost`` and the ``audit`` (K, R, D
    or I per edit). ``messages`` has id, ``position``, role and text.
    """
    kind = messages.schema[id_col].dataType.simpleString()
    end = F.rtrim(_text(text_col), F.lit(WHITE))
    state = F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    marks = F.struct(F.col(turn_col).cast("long").alias("turn"), F.substring(_text(role_col), 1, 1).alias("initial"),
                     _digest(role_col, text_col).alias("digest"), state.alias("state"))
    gathered = messages.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(marks)).alias("marks"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    edit = pa.struct([("digest", pa.binary()), ("role", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, audits, edits = [], [], []
            for marks in batch.column(1):
                marks = marks.as_py()
                seen, faults = set(), []
                for m in marks:
                    faults.append("b" if m["state"] == "b" else "d" if m["digest"] in seen else m["state"])
                    seen.add(m["digest"])
                initials = [m["initial"] for m in marks]
                turns = {m["turn"] for m in marks} - {None}
                # A message without a role must count as one all the same.
                roles, faults = "".join(i or " " for i in initials), "".join(faults)
                cost, audit = cheapest_edits(roles, faults)
                rows.append([max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in "bdt"],
                             sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost])
                audits.append(audit)
                edits.append([{"digest": None if k is None else marks[k]["digest"], "role": role} for k, role in _written(roles, audit)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[k] for r in rows], pa.int64()) for k in range(len(counts))], pa.array(audits, pa.string()),
                 pa.array(edits, pa.list_(edit))], ["id", *counts, "audit", "edits"])

    schema = f"id {kind}, " + ", ".join(f"{c} long" for c in counts) + ", audit string, edits array<struct<digest:binary,role:string>>"
    found = fixed(gathered.mapInArrow(run, schema))
    edits = found.select("id", F.posexplode("edits").alias("position", "edit")).select("id", "position", "edit.*")
    # Copies are always deleted, so a digest names one message of its conversation.
    texts = messages.select(F.col(id_col).alias("own_id"), _digest(role_col, text_col).alias("own_digest"),
                            _text(role_col).alias("own_role"), _text(text_col).alias("own_text")).dropDuplicates(["own_id", "own_digest"])
    kept = edits.where("digest is not null").join(texts, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest")))
    columns = lambda role, text: [F.col("id").alias(id_col), "position", role.alias(role_col), text.alias(text_col)]
    repaired = kept.select(*columns(F.coalesce("role", "own_role"), F.col("own_text"))).unionByName(
        edits.where("digest is null").select(*columns(F.col("role"), F.lit(""))))
    return Repair(found.drop("edits").withColumnRenamed("id", id_col), repaired)


def transcript_digests(messages: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text",
                       out: str = "repaired_sha256") -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines by ``position``.

    Each conversation passes through one task as a sorted stream; its texts are
    never held together.
    """
    kind = messages.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, digests = [], []
            for own, role, text in zip(*[batch.column(k).to_pylist() for k in range(3)], strict=True):
                if digest is None or own != current:
                    if digest is not None:
                        ids.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = own, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.string())], ["id", "digest"])
            last = batch.schema.field(0).type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], last), pa.array([digest.hexdigest()])], ["id", "digest"])

    lines = messages.repartition(id_col).sortWithinPartitions(id_col, "position").select(id_col, role_col, text_col)
    return lines.mapInArrow(run, f"id {kind}, digest string").withColumnsRenamed({"id": id_col, "digest": out})
