"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model per language gives the probability of each
character after the ones before it. The n-grams of each order are one sorted
array of 64-bit hashes with a column of log-probabilities per language, so a
text is scored by binary search. The language with the lowest cross-entropy per
character wins; a text whose cross-entropy is far above what its language's own
texts show, at that length, is rejected.

Texts are compared as lower-case letters with single blanks for all else.

Defined results: a text that is NULL, empty or without letters is ``und`` with
score 0 and is rejected; repeated rows get equal results; rows without a label
are not learned from; without any labelled row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
ORDER = 4
#: Labelled texts that each language's model learns from, on average (and as many again to calibrate rejection).
SAMPLE_TEXTS = 400
#: Labelled texts below which a language is learned from all of them and calibrated by leaving out one at a time.
FEW_TEXTS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_CHARS = 1 << 19


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all texts in a row, blanks before each as context; and each code's text, -1 for that context."""
    gap = "\0" * (ORDER - 1)
    joined = gap + gap.join(t.replace("\0", " ") + " " for t in texts)
    codes = np.frombuffer(joined.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    outside = codes == 0
    blank = ~_is_letter()[codes]
    keep = outside | ~blank
    keep[1:] |= blank[1:] & ~blank[:-1]
    text = np.cumsum(outside & np.append(True, ~outside[:-1])) - 1
    codes, text, outside = np.where(blank, 32, codes)[keep], text[keep], outside[keep]
    return codes.astype(np.uint64), np.where(outside, -1, text)


def _keys(codes: np.ndarray) -> list[np.ndarray]:
    """For n = 1 to ORDER, a hash of the n codes that end at each position."""
    keys = [codes + np.uint64(1)]
    for _ in range(ORDER - 1):
        longer = keys[0].copy()
        longer[1:] += keys[-1][:-1] * _BASE
        keys.append(longer)
    return keys


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The text of each character, and a row with its ORDER codes up to it."""
    codes, text = _letters(texts)
    at = np.flatnonzero(text >= 0)
    return text[at], np.stack([codes[at - k] for k in range(ORDER - 1, -1, -1)], 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class LanguageModel:
    """Models of all languages side by side: per order sorted hashes, a log-probability or back-off weight per language."""

    languages: list[str]
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_gamma: list[np.ndarray]
    unseen: np.ndarray
    #: Per language: mean cross-entropy, its spread between texts, and the spread that shrinks with the root of the length.
    usual: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], owner: np.ndarray, grams: np.ndarray, counts: np.ndarray,
            alphabet: int | None = None) -> LanguageModel:
        """Fit from each language's distinct n-grams (rows of ORDER codes) and their counts.

        ``alphabet`` is the number of different characters to expect; by default those seen.
        """
        width = len(languages)
        levels = []
        for n in range(ORDER, 0, -1):
            key, before, after = np.zeros((3, len(grams)), np.uint64)
            for k in range(n):
                before = key
                key = key * _BASE + grams[:, k] + np.uint64(1)
                after = after * _BASE + grams[:, k] + np.uint64(1) if k else after
            levels.append((owner, key, before, after, counts))
            # Lower orders count in how many contexts a gram goes on, not how often it occurs.
            shorter = np.column_stack([owner.astype(np.uint64), grams[:, 1:]])
            distinct, counts = np.unique(shorter, axis=0, return_counts=True)
            owner, grams = distinct[:, 0].astype(np.int64), distinct[:, 1:]
        tables: list[tuple] = []
        alphabet = alphabet or max(2, len(np.unique(levels[-1][1])))
        for n, (owner, key, before, after, counts) in enumerate(reversed(levels), 1):
            seen, first, at = np.unique(key, return_index=True, return_inverse=True)
            contexts, of = np.unique(before, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), width))
            np.add.at(total, (of, owner), counts)
            np.add.at(kinds, (of, owner), 1)
            once, twice = (np.array([max(1, ((counts == k) & (owner == o)).sum()) for o in range(width)]) for k in (1, 2))
            discount = once / (once + 2 * twice)
            gamma = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            own = np.zeros((len(seen), width))
            own[at, owner] = (counts - discount[owner]) / total[of, owner]
            if n == 1:
                lower = np.full((len(seen), width), 1 / alphabet)
                unseen = np.log(gamma[0] / alphabet)
            else:
                lower = tables[-1][1][np.searchsorted(tables[-1][0], after[first])]
            tables.append((seen, own + gamma[of[first]] * lower, contexts, gamma))
        return cls(languages, [t[0] for t in tables], [np.log(t[1]).astype(np.float32) for t in tables],
                   [t[2] for t in tables], [np.log(t[3]).astype(np.float32) for t in tables], unseen.astype(np.float32),
                   np.zeros((3, width)))

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the number of characters (0 without letters)."""
        codes, text = _letters(texts)
        keys = _keys(codes)
        log_p = np.zeros((len(codes), len(self.languages)), np.float32)
        left = np.flatnonzero(text >= 0)
        for n in range(ORDER, 0, -1):
            at, hit = _find(self.grams[n - 1], keys[n - 1][left])
            log_p[left[hit]] += self.log_p[n - 1][at[hit]]
            left = left[~hit]
            if n > 1:
                at, hit = _find(self.contexts[n - 1], keys[n - 2][left - 1])
                log_p[left[hit]] += self.log_gamma[n - 1][at[hit]]
        log_p[left] += self.unseen
        inside = text >= 0
        size = np.bincount(text[inside], minlength=len(texts))
        letters = np.bincount(text[inside], codes[inside] != 32, minlength=len(texts))
        sums = np.stack([np.bincount(text[inside], column[inside], minlength=len(texts)) for column in log_p.T], 1)
        return -sums / np.maximum(size, 1)[:, None], np.where(letters > 0, size, 0)

    def judge(self, texts: list[str], strictness: float) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and rejection of each text."""
        entropy, size = self.cross_entropy(texts)
        best = entropy.argmin(1)
        least = entropy[np.arange(len(texts)), best]
        # The probability of the best language if all were equally likely; far characters count little beyond a few dozen.
        odds = np.exp(-(entropy - least[:, None]) * np.minimum(size, 50)[:, None]).sum(1)
        mean, between, within = self.usual[:, best]
        limit = mean + strictness * np.sqrt(between ** 2 + within ** 2 / np.maximum(size, 1))
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, size, strict=True)]
        return names, np.where(size > 0, 1 / odds, 0.0), (size == 0) | (least > limit)


def _text_blocks(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """The column's texts in blocks of bounded size, with the row at which each begins."""
    block, first, chars = [], 0, 0
    for k, text in enumerate(column):
        text = text.as_py() or ""
        if block and chars + len(text) > _BLOCK_CHARS:
            yield first, block
            block, first, chars = [], k, 0
        block.append(text)
        chars += len(text)
    if block:
        yield first, block


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample_texts: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Learn each language from about ``sample_texts`` of its labelled texts, whole, picked by a hash of the id.

    Only the sample's distinct n-grams, as counted by the executors, and one row
    of figures per calibration text reach the driver. None without labelled texts.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    number = F.create_map(*[F.lit(x) for k, name in enumerate(languages) for x in (name, k)])[F.col("lang")]
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, 2 * sample_texts / sizes[name]))])[F.col("lang")]
    lot = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = rows.where(lot < share).select(
        number.alias("owner"), "text", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0).alias("fits"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = np.asarray(batch.column(0))
            for first, texts in _text_blocks(batch.column(1)):
                text, grams = _grams(texts)
                owner = owners[first:first + len(texts)][text].astype(np.uint64)
                found, n = np.unique(np.column_stack([owner, grams]), axis=0, return_counts=True)
                columns = [pa.array(c.astype(np.int64)) for c in found.T]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n)], ["owner", *names, "n"])

    names = [f"c{k}" for k in range(ORDER)]
    schema = ", ".join(f"{c} long" for c in ["owner", *names, "n"])
    few = F.col("owner").isin([k for k, name in enumerate(languages) if sizes[name] < FEW_TEXTS])
    grams = sample.where(F.col("fits") | few).select("owner", "text").mapInArrow(count, schema)
    table = grams.groupBy("owner", *names).agg(F.sum("n").alias("n")).toArrow().to_pandas().sort_values(["owner", *names])
    if table.empty:
        return None
    model = LanguageModel.fit(languages, table["owner"].to_numpy(), table[names].to_numpy().astype(np.uint64), table["n"].to_numpy())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = np.asarray(batch.column(0))
            for first, texts in _text_blocks(batch.column(1)):
                entropy, size = model.cross_entropy(texts)
                owner = owners[first:first + len(texts)]
                yield pa.RecordBatch.from_arrays([pa.array(owner, pa.int64()), pa.array(entropy[np.arange(len(texts)), owner], pa.float64()),
                                                  pa.array(size, pa.int64())], ["owner", "entropy", "size"])

    alphabet = max(2, table[names[-1]].nunique())

    def leave_out(rows: pd.DataFrame) -> pd.DataFrame:
        text, grams = _grams(rows["text"].tolist())
        out = []
        for k, own in enumerate(rows["text"]):
            found, n = np.unique(grams[text != k], axis=0, return_counts=True)
            if len(found):
                others = LanguageModel.fit([UNDETERMINED], np.zeros(len(found), np.int64), found, n, alphabet)
                entropy, size = others.cross_entropy([own])
                out.append((rows["owner"].iloc[0], entropy[0, 0], size[0]))
        return pd.DataFrame(out, columns=["owner", "entropy", "size"])

    figures_of = "owner long, entropy double, size long"
    held = sample.where(~F.col("fits") & ~few).select("owner", "text").mapInArrow(measure, figures_of)
    rare = sample.where(few).select("owner", "text").groupBy("owner").applyInPandas(leave_out, figures_of)
    figures = held.unionByName(rare).where("size > 0").toArrow().to_pandas()
    for k in range(len(languages)):
        own = figures[figures.owner == k]
        if own.empty:
            model.usual[:, k] = np.inf, 0, 0
            continue
        mean = np.average(own.entropy, weights=own["size"])
        off = own.entropy - mean
        # At least a tenth of a nat between texts, so that a uniform sample doesn't reject the next odd text.
        model.usual[:, k] = mean, max(0.1, off[own["size"] >= own["size"].median()].std(ddof=0)), max(1.0, (off * np.sqrt(own["size"])).std(ddof=0))
    return model


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text", strictness: float = 6.0) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` to each row; columns of these names are replaced.

    ``strictness`` is the number of standard deviations above its language's
    usual cross-entropy at which a text is rejected.
    """
    added = ("lang_pred", "lang_score", "lang_rejected")
    kept = [c for c in docs.columns if c not in added]
    if model is None:
        return docs.select(*[F.col(f"`{c}`") for c in kept], F.lit(UNDETERMINED).alias(added[0]),
                           F.lit(0.0).alias(added[1]), F.lit(True).alias(added[2]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def judged(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            found = [shared.value.judge(block, strictness) for _, block in _text_blocks(pa.array(series, pa.string()))]
            yield pd.DataFrame({name: np.concatenate([f[k] for f in found]) if found else [] for k, name in enumerate(added)})

    judged_row = docs.select(*[F.col(f"`{c}`") for c in kept], judged(F.col(text_col)).alias("judged_by_language_model"))
    return judged_row.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"judged_by_language_model.{a}") for a in added])
