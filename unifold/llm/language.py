"""Language identification by sparse multinomial logistic regression.

A text is the set of its character n-grams (one to three letters, words apart), hashed to
a fixed number of features and weighted by term frequency and inverse document frequency.
The document frequencies come from every labelled document. The weights are learned on a
bounded sample of distinct ones, half of it dealt evenly to all languages and half by their
number of texts, so that rare languages are learned too. This is done with the follow-the-regularised-leader rule and elastic-net
penalties, which leaves most weights at zero. A fifth of each language is held back, and one
temperature is fitted on it so that the scores are calibrated probabilities.

Texts that are null or hold no letter are ``und`` with score 0. Without any labelled text
every document is ``und``. Equal texts get equal answers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unifold.llm.scan import slices

FEATURES = 1 << 15
SAMPLE = 3_000
UNKNOWN = "und"
_LETTERS = "".join(map(chr, range(0x250)))
_FOLD = np.array([ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else 32 for c in _LETTERS], np.uint32)


def _features(text: str) -> np.ndarray:
    """The feature of every n-gram of a text, repeats included."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < len(_FOLD), _FOLD[np.minimum(codes, len(_FOLD) - 1)], codes)
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    codes = codes[(codes != 32) | np.append(True, codes[:-1] != 32)]
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
    return np.concatenate([one[codes != 32], two, three]) >> np.uint32(17)


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The features that a text has, and how often."""
    counts = np.bincount(_features(text), minlength=FEATURES)
    at = np.flatnonzero(counts)
    return at, counts[at]


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Weights per feature and language; ``idf`` per feature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def weighted(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = counts * self.idf[at]
        return values / max(np.sqrt((values**2).sum()), 1e-12)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not _has_letter(text):
            return UNKNOWN, 0.0
        at, counts = _counted(text)
        logits = self.weighted(at, counts) @ self.weights[at] + self.bias
        shares = _softmax(logits / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def fitted_model(
    texts: list[tuple[np.ndarray, np.ndarray]], languages: list[str], idf: np.ndarray,
    rate: float = 1.0, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.02, passes: int = 2,
) -> LanguageModel:
    """Learn from the feature counts of labelled texts; every fifth one of a language only sets the temperature."""
    names = sorted(set(languages))
    model = LanguageModel(names, idf, np.zeros((FEATURES, len(names))), np.zeros(len(names)))
    gathered, squares = np.zeros((FEATURES + 1, len(names))), np.zeros((FEATURES + 1, len(names)))
    rows = [(np.append(at, FEATURES), np.append(model.weighted(at, counts), 1.0), names.index(own)) for (at, counts), own in zip(texts, languages)]

    def weights(at: np.ndarray) -> np.ndarray:
        """Closed form of the regularised leader: small sums stay exactly zero."""
        z = gathered[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smoothing + np.sqrt(squares[at])) / rate + l2))

    learning, held, seen = [], [], Counter()
    for row in rows:
        seen[row[2]] += 1
        (learning if seen[row[2]] % 5 else held).append(row)
    for _ in range(passes):
        for at, values, own in learning:
            now = weights(at)
            error = _softmax(values @ now)
            error[own] -= 1
            slope = values[:, None] * error
            step = (np.sqrt(squares[at] + slope**2) - np.sqrt(squares[at])) / rate
            gathered[at] += slope - step * now
            squares[at] += slope**2
    everything = weights(np.arange(FEATURES + 1))
    model.weights, model.bias = everything[:-1], everything[-1]
    if held:
        logits = np.stack([values[:-1] @ model.weights[at[:-1]] + model.bias for at, values, _ in held])
        own = np.array([row[2] for row in held])
        tried = np.geomspace(0.25, 20, 120)
        losses = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(own)), own], 1e-12)).mean() for t in tried]
        model.temperature = float(tried[int(np.argmin(losses))])
    return model


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each feature occurs, and the number of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(FEATURES, np.int64), 0
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                found += np.bincount(_features(text), minlength=FEATURES) > 0
                n += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(np.append(found, n))], names=["feature", "n"])

    totals = np.zeros(FEATURES + 1, np.int64)
    for row in docs.select("text").mapInArrow(counted, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect():
        totals[row["feature"]] = row["n"]
    return totals[:-1], int(totals[-1])


def sampled_texts(labelled: DataFrame, sample: int) -> DataFrame:
    """(text, lang, order): about ``sample`` distinct texts, and at least one of every language."""
    order = F.xxhash64("text", "lang")
    numbers = labelled.select("lang", order.alias("order")).distinct().groupBy("lang").count().collect()
    total = sum(row["count"] for row in numbers)
    quotas = [(row["lang"], max(1, int(sample / 2 * (1 / len(numbers) + row["count"] / total))), row["count"]) for row in numbers]
    # The lowest hashes, with ample room for chance, are taken before any text is moved.
    limits = [(lang, quota, (2 * quota + 30) / count) for lang, quota, count in quotas]
    limits = labelled.sparkSession.createDataFrame(limits, "lang string, quota int, part double")
    low = labelled.select("text", "lang", order.alias("order")).join(F.broadcast(limits), "lang").where(F.col("order") / 2.0**64 + 0.5 <= F.col("part"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    return low.dropDuplicates(["lang", "order"]).withColumn("place", place).where("place <= quota").select("text", "lang", "order")


def learned_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model from (text, lang); the weights are learned on about ``sample`` whole texts."""
    labelled = labelled.where("text is not null and lang is not null")
    frequencies, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    chosen = sampled_texts(labelled, sample)

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [(*_counted(text), own, order) for text, own, order in zip(*(column.to_pylist() for column in part.columns)) if _has_letter(text)]
            kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], names=["at", "counts", "lang", "order"])

    rows = chosen.mapInArrow(featured, "at array<long>, counts array<long>, lang string, order long").toArrow().sort_by("order")
    texts = [(np.asarray(at.values), np.asarray(counts.values)) for at, counts in zip(rows.column("at"), rows.column("counts"))]
    return fitted_model(texts, rows.column("lang").to_pylist(), idf)


def with_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every document, judged on its whole text."""
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            answers = [shipped.value.predict(own) for own in part.column("text").to_pylist()]
            columns = [pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64())]
            yield pa.RecordBatch.from_arrays([part.column("key"), *columns], names=[key, "lang_pred", "score"])

    return source.mapInArrow(predicted, f"`{key}` {source.schema['key'].dataType.simpleString()}, lang_pred string, score double")
