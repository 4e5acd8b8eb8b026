"""Removing passages that repeat across documents, by spans of sentences.

Every run of several consecutive sentences is hashed, and equal runs are found over the
whole corpus. The first one stays: that of the lowest document id, then the earliest in
the text. The sentences that any other one covers are cut out.

A sentence ends at a full stop, question or exclamation mark before white space, and at
a line end. One of more than ten words counts as several: of any ten words in a row, the
one with the lowest hash opens a new part. The nearest words alone decide that, so equal
passages are parted alike wherever in a sentence they begin.

A run starts at each sentence and takes as many as it needs to hold three sentences and
twenty words, so short phrases that recur by chance stay. A passage that repeats in the
middle of long sentences is found if it has 58 words, and mostly from 45 on; a few words
at its edges may stay. Case is ignored. Null texts stay null. Rows with a null id stay as they are.
Different texts with one id count as documents of their own, all but one after every other
document. Rows that repeat both id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifold.llm.repeats import numbered_texts
from unifold.llm.scan import hashed_words, slices, span_hashes, utf8, word_bounds
from unifold.session import scratch_path

LONGEST_SENTENCE, RUN_SENTENCES, RUN_WORDS = 10, 3, 20
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _lowest(values: np.ndarray, length: int) -> np.ndarray:
    """Which values are the lowest, and of equal ones the last, of some ``length`` in a row."""
    chosen = np.zeros(len(values), bool)
    windows = len(values) - length + 1
    if windows > 0:
        least, at = values[:windows].copy(), np.arange(windows)
        for k in range(1, length):
            lower = values[k : k + windows] <= least
            np.copyto(least, values[k : k + windows], where=lower)
            at[lower] = np.flatnonzero(lower) + k
        chosen[at] = True
    return chosen


class _Sentences:
    """Where sentences and runs lie in a column of texts."""

    def __init__(self, texts: pa.Array):
        self.raw, self.bounds = utf8(texts)
        self.starts, ends = word_bounds(self.raw, self.bounds)
        self.hashes, words = hashed_words(texts, fold_case=True)
        n = len(self.starts)
        fresh = np.zeros(n + 1, bool)
        fresh[words] = True
        if n:
            lines = np.cumsum(self.raw == 10)
            fresh[1:n] |= _ENDS[self.raw[ends[:-1] - 1]] | (lines[self.starts[1:] - 1] > lines[ends[:-1] - 1])
        # Where a sentence begins is the lowest value, so short sentences stay whole.
        fresh |= _lowest(np.where(fresh, np.uint64(0), np.append(self.hashes, np.uint64(0))), LONGEST_SENTENCE)
        #: The first word of each sentence, and the end of the last.
        self.first = np.append(np.flatnonzero(fresh[:n]), n)
        self.rows = np.searchsorted(self.first, words)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """For every sentence, where the run from it ends, and whether its text is long enough."""
        n = len(self.first) - 1
        ends = np.maximum(np.arange(n) + RUN_SENTENCES, np.searchsorted(self.first, self.first[:-1] + RUN_WORDS))
        last = np.repeat(self.rows[1:], np.diff(self.rows))
        return np.minimum(ends, n), ends <= last


def _run_table(docs: DataFrame) -> DataFrame:
    """The hashes of each document's runs, by the sentence where they start."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _Sentences(part.column("text"))
            ends, whole = found.runs()
            starts = np.flatnonzero(whole)
            runs = span_hashes(found.hashes, found.first[starts], found.first[ends[starts]]).view(np.int64)
            own = np.searchsorted(starts, found.rows).astype(np.int32)
            sentence = (starts - np.repeat(found.rows[:-1], np.diff(own))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.ListArray.from_arrays(pa.array(own), pa.array(runs)), pa.ListArray.from_arrays(pa.array(own), pa.array(sentence))],
                names=["doc", "runs", "sentences"],
            )

    table = docs.mapInArrow(hashed, "doc long, runs array<long>, sentences array<int>")
    return table.select("doc", F.inline(F.arrays_zip("runs", "sentences"))).toDF("doc", "run", "sentence")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, n_sentences, n_removed) of every document, without the repeated passages."""
    path = scratch_path(docs.sparkSession, "sentence-runs")
    source = numbered_texts(docs, key, text).select("id", "doc", "text")
    _run_table(source.where("doc is not null")).write.parquet(path)
    runs = docs.sparkSession.read.parquet(path)
    place = F.struct("doc", "sentence")
    repeated = runs.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept <> last").drop("last")
    extra = runs.join(repeated, "run").where(place != F.col("kept")).groupBy("doc").agg(F.collect_set("sentence").alias("cut"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = _Sentences(part.column("text"))
            ends, _ = found.runs()
            texts, removed = part.column("text").to_pylist(), np.zeros(part.num_rows, np.int64)
            for row in np.flatnonzero(np.asarray(part.column("cut").is_valid())):
                first, last = found.rows[row], found.rows[row + 1]
                gone = np.zeros(last - first, bool)
                for start in part.column("cut")[int(row)].as_py():
                    gone[start : ends[first + start] - first] = True
                edges = np.append(found.starts[found.first[first:last]], found.bounds[row + 1])
                parts = [found.raw[found.bounds[row] : edges[0]]] + [found.raw[a:b] for a, b, out in zip(edges, edges[1:], gone) if not out]
                texts[row] = np.concatenate(parts).tobytes().decode()
                removed[row] = gone.sum()
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(texts, pa.string()), pa.array(np.diff(found.rows)), pa.array(removed)],
                names=[key, text, "n_sentences", "n_removed"],
            )

    return source.join(extra, "doc", "left").mapInArrow(cleaned, f"`{key}` long, `{text}` string, n_sentences long, n_removed long")
