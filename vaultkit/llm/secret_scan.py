"""Secret scanning through a trigram inverted index, in DataFrame functions only.

Each rule is a regular expression. From its syntax tree we derive the letter
triples that any match must contain, as a Boolean query (every run of literals
has to be there, in one of its spellings). Postings (trigram, document) are
intersected per rule and only documents that satisfy the query are searched
with the expression itself. A rule that names no mandatory triple, such as a
run of hexadecimal digits, searches every document.

Defined results: a NULL text counts as empty and has no spans; NULL or repeated
ids are searched row by row like any other; other columns are left alone; an
empty table gives an empty result. Positions count code points, end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost non-overlapping matches whose group has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Maximal runs: asking for 16 digits at once finds the same spans as filtering all runs.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)

_MAX_SPELLINGS = 64


def _spellings(tokens) -> set[str] | None:
    """All strings a piece of a syntax tree matches, or None if it isn't a short list of literals."""
    found = {""}
    for op, arg in tokens:
        name = str(op)
        if name == "LITERAL":
            options = {chr(arg)}
        elif name == "SUBPATTERN":
            options = _spellings(arg[3])
        elif name == "BRANCH":
            parts = [_spellings(b) for b in arg[1]]
            options = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and arg[:2] == (0, 1):
            options = _spellings(arg[2])
            options = None if options is None else options | {""}
        else:
            options = None
        if options is None or len(found) * len(options) > _MAX_SPELLINGS:
            return None
        found = {a + b for a, b in product(found, options)}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The Boolean query of a pattern: all runs must hold, each through all triples of one spelling.

    Triples are lower case. An empty list means that nothing is mandatory.
    """
    runs, pending = [], []
    for token in [*re._parser.parse(pattern), None]:
        if token is not None and _spellings([*pending, token]) is not None:
            pending.append(token)
            continue
        runs.append(_spellings(pending))
        pending = [token] if token is not None and _spellings([token]) is not None else []
    runs.append(_spellings(pending))
    query = []
    for spellings in runs:
        triples = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in spellings}
        if all(triples):
            query.append(sorted(triples, key=sorted))
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Inverted index over the triples that rules ask for: one (trigram, document) row per occurrence in a document."""
    low = docs.select(F.col(id_col).alias("doc"), F.lower(F.col(text_col)).alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("doc", F.explode(present).alias("trigram"))


def candidates(postings: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document with postings, the kinds whose Boolean query its trigrams satisfy."""
    trigrams = sorted({t for r in rules for run in trigram_query(r.pattern) for spelling in run for t in spelling})
    bit = {t: i for i, t in enumerate(trigrams)}

    def holds(spelling: frozenset[str]) -> Column:
        return reduce(lambda a, b: a & b, [F.col(f"t{bit[t]}") for t in sorted(spelling)])

    hits = postings.groupBy("doc").agg(*[F.bool_or(F.col("trigram") == t).alias(f"t{i}") for t, i in bit.items()])
    wanted = [reduce(lambda a, b: a & b, [reduce(lambda a, b: a | b, map(holds, run)) for run in trigram_query(r.pattern)])
              for r in rules]
    kinds = F.array_compact(F.array(*[F.when(w, F.lit(r.kind)) for w, r in zip(wanted, rules, strict=True)]))
    return hits.select("doc", kinds.alias("kinds")).where(F.size("kinds") > 0)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it. The reach doubles with every pass, so long arrays take few passes."""
    def double(so_far: Column, reach: Column) -> Column:
        wider = F.transform(so_far, lambda x, i: F.when(i >= reach, combine(x, F.get(so_far, i - reach))).otherwise(x))
        return F.when(F.size(so_far) > reach, wider).otherwise(so_far)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(31)]), numbers, double)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Sorted (start, order, end, kind) of a rule's matches: lengths of the gaps and matches, summed up."""
    whole, part = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    gaps = F.split(text, rule.pattern, -1)
    # The gap after the last match has no match of its own; zipping pads it with NULL.
    pieces = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(whole, F.length).alias("len"),
                          F.transform(part, F.length).alias("part"))

    def span(piece: Column, end: Column) -> Column:
        return F.when(piece["part"] >= rule.min_length, F.struct(
            (end - piece["len"]).alias("start"), F.lit(order).alias("ord"), end.alias("end"), F.lit(rule.kind).alias("kind")))

    def spans(found: Column) -> Column:
        ends = _running(F.transform(found, lambda x: x["gap"] + F.coalesce(x["len"], F.lit(0))), lambda a, b: a + b)
        return F.array_compact(F.zip_with(found, ends, span))

    return F.when(F.rlike(text, F.lit(rule.pattern)), _bound(pieces, spans)).otherwise(
        F.array().cast("array<struct<start:int,ord:int,end:int,kind:string>>"))


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text",
         out: str = "secret_spans") -> DataFrame:
    """Add ``out``: the array of (start, ord, end, kind) of all secrets in each row's text, in order.

    A column named ``out`` is replaced; all others stay as they are.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("doc"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    if indexed:
        trigrams = sorted({t for r in indexed for run in trigram_query(r.pattern) for s in run for t in s})
        hits = candidates(trigram_postings(docs, trigrams, id_col, text_col).where(F.col("doc").isNotNull()), indexed)
        # Rows without an id can't be looked up in the index, so every rule searches them.
        rows = rows.join(hits, "doc", "left").withColumn(
            "kinds", F.when(F.col("doc").isNull(), F.array(*[F.lit(r.kind) for r in indexed])).otherwise(F.col("kinds")))
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("body"), rule, order)
        if rule in indexed:
            spans = F.when(F.array_contains("kinds", rule.kind), spans).otherwise(F.array().cast(
                "array<struct<start:int,ord:int,end:int,kind:string>>"))
        found.append(spans)
    rows = rows.select("row", F.array_sort(F.concat(*found)).alias("found"))
    return rows.select(*[F.col(f"row.`{c}`") for c in docs.columns if c != out], F.col("found").alias(out))


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace every secret in the text by its kind in brackets; rows and other columns stay."""
    mark = "secret_spans_of_this_scan"
    # Four bytes per code point, so that a part is found without reading the text up to it.
    points = F.struct(F.encode(F.col(text_col), "UTF-32").alias("text"), F.col(mark).alias("spans"),
                      _running(F.transform(mark, lambda s: s["end"]), F.greatest).alias("ends"))

    def between(text: Column, start: Column, end: Column) -> Column:
        # Decoding takes one byte order mark away: the one put in front, never the text's own.
        return F.decode(F.concat(F.lit(bytes.fromhex("0000feff")), F.substring(text, start * 4 + 1, (end - start) * 4)), "UTF-32")

    def clean(x: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            # A span that begins inside an earlier one adds nothing of its own.
            before = F.when(i > 0, F.get(x["ends"], i - 1)).otherwise(0)
            return F.when(span["start"] >= before, F.concat(between(x["text"], before, span["start"]), F.lit("["), span["kind"], F.lit("]")))

        rest = between(x["text"], F.element_at(x["ends"], -1), (F.octet_length(x["text"]) / 4).cast("int"))
        return F.concat(F.array_join(F.transform(x["spans"], part), ""), rest)

    found = scan(docs, rules, id_col, text_col, mark)
    text = F.when(F.size(mark) > 0, _bound(points, clean)).otherwise(F.col(text_col))
    return found.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
