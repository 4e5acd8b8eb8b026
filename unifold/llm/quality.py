"""Quality rules as a short-circuit cascade.

Every rule rejects documents by one measure of their whole text. Rules differ in cost
and in how much they reject, so both are estimated on a sample, the rules are put in
order of rejections per second, and a document that one rule rejects never reaches the
next. The order changes only the time spent: a document stays if no rule rejects it.

Null texts count as empty. Documents without words are rejected by ``few_words``.
Repeated rows are judged alike.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unifold.llm.scan import hashed_words, run_hashes, slices, utf8, word_bounds, mixed

REPEAT_WINDOW = 8
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[[*range(65, 91), *range(97, 123), *range(192, 256)]] = True


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the flags are set within each row's bounds."""
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


class Texts:
    """A column of texts whose measures are computed when a rule first asks for them."""

    def __init__(self, column: pa.Array):
        self.column = column

    @cached_property
    def _bytes(self):
        return utf8(self.column)

    @cached_property
    def _words(self):
        return word_bounds(*self._bytes)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(np.searchsorted(self._words[0], self._bytes[1]))

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Code points in words."""
        raw, bounds = self._bytes
        return _per_row((raw & 0xC0 != 0x80) & (raw != 32) & ((raw < 9) | (raw > 13)), bounds)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        raw, bounds = self._bytes
        return _per_row(_IS_SYMBOL[raw], bounds)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """ASCII letters and characters outside ASCII."""
        raw, bounds = self._bytes
        return _per_row(_IS_LETTER[raw], bounds)

    @cached_property
    def _lines(self) -> np.ndarray:
        """Of each text: lines with a word, and those equal to an earlier one."""
        found = []
        for text in self.column.to_pylist():
            lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
            found.append((len(lines), len(lines) - len(set(lines))))
        return np.array(found, np.int64).reshape(-1, 2)

    @property
    def n_lines(self) -> np.ndarray:
        return self._lines[:, 0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        return self._lines[:, 1]

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in runs of eight that occur twice or more in the same text."""
        hashes, bounds = hashed_words(self.column)
        runs = run_hashes(hashes, REPEAT_WINDOW)
        if not len(runs):
            return np.zeros(len(self.column), np.int64)
        row = np.repeat(np.arange(len(self.column)), np.diff(bounds))
        within = row[: len(runs)] == row[REPEAT_WINDOW - 1 :]
        starts = np.flatnonzero(within)
        keys = runs[starts] ^ mixed(row[starts].astype(np.uint64))
        ordered = np.sort(keys)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        change = np.zeros(len(hashes) + 1, np.int64)
        if len(repeated):
            at = np.minimum(np.searchsorted(repeated, keys), len(repeated) - 1)
            starts = starts[repeated[at] == keys]
            change[starts] += 1
            change[starts + REPEAT_WINDOW] -= 1
        return _per_row(np.cumsum(change[:-1]) > 0, bounds)


@dataclass(frozen=True)
class Rule:
    """A name and a test that is true for each text to reject."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_runs", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
FURTHER_RULES = (
    Rule("many_symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("odd_word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 20 * t.n_words)),
    Rule("few_letters", lambda t: 2 * t.n_letters < t.word_chars),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.n_lines),
)


def ordered_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = 2000, fraction: float = 0.02) -> list[Rule]:
    """The rules by rejections per second, measured on at most ``sample_rows`` sampled rows.

    An empty sample keeps the given order.
    """
    # The share shrinks as the table grows, so that the rows sampled stay few before the limit applies.
    share = min(fraction, 2 * sample_rows / max(1, docs.count()))
    sample = docs.select(docs[text].alias("text")).sample(share, seed=11).limit(sample_rows).toArrow()
    column = sample.column("text").combine_chunks() if sample.num_rows else pa.array([], pa.string())
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    if not len(column):
        return list(rules)

    def worth(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = int(np.sum(rule.rejects(Texts(column))))
        return rejected / max(time.perf_counter() - began, 1e-6)

    return sorted(rules, key=worth, reverse=True)


def passing(column: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """Which texts no rule rejects; each rule sees only what the earlier ones left."""
    kept = np.arange(len(column))
    left = Texts(column)
    for rule in rules:
        rejected = rule.rejects(left)
        if rejected.any():
            kept = kept[~rejected]
            left = Texts(column.take(pa.array(kept)))
        if not len(kept):
            break
    found = np.zeros(len(column), bool)
    found[kept] = True
    return found


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + FURTHER_RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    order = ordered_rules(docs, rules, text)
    place = docs.columns.index(text)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], place):
                yield part.filter(pa.array(passing(part.column(place), order)))

    return docs.mapInArrow(kept, docs.schema)


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's measures and verdict.

    The two base rules use measures that are reported for every document; the further
    rules run as a cascade over those that pass.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    order = ordered_rules(source, FURTHER_RULES)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            column = part.column("text")
            texts = Texts(column)
            failed = BASE_RULES[0].rejects(texts) | BASE_RULES[1].rejects(texts)
            kept = ~failed
            kept[kept] = passing(column.filter(pa.array(kept)), order)
            yield pa.RecordBatch.from_arrays(
                [part.column("key")]
                + [pa.array(x, pa.int64()) for x in (texts.n_words, texts.word_chars, texts.n_symbols, texts.n_dup_lines, texts.n_repeat_words)]
                + [pa.array(failed), pa.array(kept)],
                names=[key, *(part.split()[0] for part in MEASURES.split(", "))],
            )

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(measured, f"`{key}` {kind}, {MEASURES}")
