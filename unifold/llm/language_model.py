"""How likely a language model finds each document.

The model is log-bilinear: the vectors of the last words, weighted by their distance, add up to
a guess, and each outcome is as likely as its own vector fits that guess. It is trained in numpy
with noise-contrastive estimation. Its outcomes are the most frequent words, the end of a text,
and one class for all other words of the same ending; within a class a word has the share of its
count. Batched matrix products give every outcome's score, so probabilities are normalised.

Word counts cover all texts to learn from. Every task trains on every place of its own texts, and
the tasks' models are averaged after each of a few rounds, which share the places among them.

Words are runs of characters other than ASCII white space, A-Z lower-cased and told apart by
64-bit hashes; each text ends with one more token. Null and empty texts hold that token alone.
Repeated rows are separate documents. An empty table gives no rows; with nothing to learn from,
all outcomes are equally likely.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifold.llm.scan import hashed_words, mixed, slices, utf8, word_bounds
from unifold.session import scratch_path

WORDS, ENDINGS, COMMON = 256, 128, 1 << 17
CONTEXT, WIDTH, NOISE, BATCH = 5, 32, 64, 2048
#: Each of ROUNDS rounds takes its part of the places of a slice, and some again where these are fewer than LEAST.
ROUNDS, LEAST = 2, 1 << 15
SMOOTHING = 0.1
END = np.uint64(0)
_PREPARED = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, class_log double, outcomes binary, rare array<long>, n_rare_class long"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, and each row's bounds among them; the last token of a row is the end."""
    hashes, bounds = hashed_words(texts, fold_case=True)
    raw, offsets = utf8(texts)
    starts, ends = word_bounds(raw, offsets)
    fold = lambda at: raw[at] + np.uint8(32) * ((raw[at] > 64) & (raw[at] < 91))
    last = fold(ends - 1).astype(np.uint64) << np.uint64(8) if len(ends) else np.zeros(0, np.uint64)
    last |= np.where(ends - starts > 1, fold(ends - 2), 0).astype(np.uint64) if len(ends) else last
    endings = (mixed(last) % np.uint64(ENDINGS)).astype(np.int64)
    return np.insert(hashes, bounds[1:], END), np.insert(endings, bounds[1:], 0), bounds + np.arange(len(bounds))


def word_counts(texts: DataFrame) -> DataFrame:
    """(hash, ending, n) of every distinct token of a text column."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> list[np.ndarray]:
            hashes, endings, n = map(np.concatenate, zip(*held))
            order = np.argsort(hashes)
            starts = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
            return [hashes[order][starts], endings[order][starts], np.add.reduceat(n[order], starts)]

        def found(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            whole = pa.RecordBatch.from_arrays([pa.array(columns[0].view(np.int64)), pa.array(columns[1]), pa.array(columns[2])], names=["hash", "ending", "n"])
            yield from (whole.slice(k, 100_000) for k in range(0, len(columns[0]), 100_000))

        for part in slices(batches, "text"):
            hashes, endings, _ = tokens(part.column("text"))
            held.append((hashes, endings, np.ones(len(hashes), np.int64)))
            size += len(hashes)
            if size > 4_000_000:
                held = [summed()]
                size = len(held[0][0])
                if size > 2_000_000:
                    yield from found(held[0])
                    held, size = [], 0
        if held:
            yield from found(summed())

    return texts.select("text").mapInArrow(counted, "hash long, ending long, n long").groupBy("hash").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Outcomes of the model: 0 the end, then the most frequent words, then the endings of all others.

    ``common`` holds the sorted hashes of frequent words, ``counts`` and ``outcomes`` what belongs to them.
    ``within`` is the log10 of what a count is divided by inside an outcome; 0 where there is one word.
    """

    total: int
    distinct: int
    common: np.ndarray
    counts: np.ndarray
    outcomes: np.ndarray
    shares: np.ndarray
    within: np.ndarray


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather the totals, and at most ``COMMON`` frequent words, from the counts of all words."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy("ending", level.alias("level")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    least, taken = 1 << 30, 0
    for own in sorted({row["level"] for row in levels}, reverse=True):
        taken += sum(row["words"] for row in levels if row["level"] == own)
        if taken > COMMON:
            break
        least = own
    frequent = counts.where(level >= least).toArrow().sort_by("hash")
    hashes, endings, n = (np.asarray(frequent.column(name).combine_chunks()).astype(np.int64) for name in ("hash", "ending", "n"))
    end = hashes == int(END)
    top = np.lexsort((hashes, -n))
    top = top[~end[top]][:WORDS]
    outcomes = 1 + WORDS + endings
    outcomes[top], outcomes[end] = 1 + np.arange(len(top)), 0
    sums, words = np.zeros((2, 1 + WORDS + ENDINGS), np.int64)
    for row in levels:
        sums[1 + WORDS + row["ending"]] += row["n"]
        words[1 + WORDS + row["ending"]] += row["words"]
    total, distinct = int(sums.sum()), int(words.sum())
    own = outcomes <= WORDS
    np.subtract.at(sums, 1 + WORDS + endings[own], n[own])
    np.subtract.at(words, 1 + WORDS + endings[own], 1)
    sums[outcomes[own]] = n[own]
    within = np.where(np.arange(len(sums)) > WORDS, np.log10(sums + SMOOTHING * (words + 1)), 0.0)
    shares = (sums + SMOOTHING) / (sums + SMOOTHING).sum()
    order = np.argsort(hashes.view(np.uint64))
    return Vocabulary(total, distinct, hashes.view(np.uint64)[order], n[order], outcomes[order], shares, within)


def prepared(docs: DataFrame, words: Vocabulary) -> DataFrame:
    """Every text as outcomes, with sums over its frequent words and the hashes of the rest."""
    shipped = docs.sparkSession.sparkContext.broadcast(words)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, row = shipped.value, TaskContext.get().partitionId() << 33
        for part in slices(batches, "text"):
            hashes, endings, bounds = tokens(part.column("text"))
            at = np.minimum(np.searchsorted(own.common, hashes), max(0, len(own.common) - 1))
            common = own.common[at] == hashes if len(own.common) else np.zeros(len(hashes), bool)
            outcomes = np.where(hashes == END, 0, 1 + WORDS + endings)
            outcomes[common] = own.outcomes[at[common]]
            rare = ~common & (hashes != END)
            logs = np.zeros(len(hashes))
            logs[common] = np.log10(own.counts[at[common]] + SMOOTHING)
            logs[~common & ~rare] = np.log10(SMOOTHING)
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (common.astype(np.int64), logs, np.where(outcomes > WORDS, logs, 0.0), rare.astype(np.int64))]
            coded = outcomes.astype("<u2")
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), part.column("held_out"), pa.array(np.diff(bounds)), pa.array(sums[0]), pa.array(sums[1]), pa.array(sums[2]),
                pa.array([coded[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sums[3])).astype(np.int32)), pa.array(hashes[rare].view(np.int64))), pa.array(sums[3]),
            ], names=[field.split()[0] for field in _PREPARED.split(", ")])
            row += part.num_rows

    return docs.mapInArrow(coded, _PREPARED)


def places(coded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The outcomes of some texts in a row, each text behind ``CONTEXT`` ends, and the places of its own outcomes."""
    padding = np.zeros(CONTEXT, "<u2").tobytes()
    texts = coded.to_pylist()
    whole = np.frombuffer(b"".join(part for text in texts for part in (padding, text)), "<u2")
    sizes = np.array([len(text) // 2 for text in texts])
    return whole, np.arange(sizes.sum()) + np.repeat(np.arange(1, len(texts) + 1) * CONTEXT, sizes)


def places_of_round(at: np.ndarray, step: int, random: np.random.Generator) -> np.ndarray:
    """The places to learn from in one round, in random order; all rounds together take every place."""
    own = at[step::ROUNDS]
    return np.append(random.permutation(own), np.resize(random.permutation(at), max(0, LEAST - len(own))))


def around(whole: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The outcome at each place and the ``CONTEXT`` outcomes before it, nearest first."""
    return whole[at].astype(np.int64), whole[at[:, None] - np.arange(1, CONTEXT + 1)].astype(np.int64)


def _coded_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about a million bytes of outcomes, or one longer text."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.binary_length(batch.column("outcomes"))).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + (1 << 20), side="right")))
            yield batch.slice(first, last - first)
            first = last


def _on_one_thread() -> None:
    """Keep numpy's matrix products to this thread; Spark runs a task on every core already.

    Otherwise the threads of all tasks wait for each other, which takes several times as long.
    """
    library = ctypes.CDLL(np._core._multiarray_umath.__file__)
    for name in ("scipy_openblas_set_num_threads64_", "openblas_set_num_threads64_", "openblas_set_num_threads"):
        if hasattr(library, name):
            getattr(library, name)(1)


class BilinearModel:
    """Vectors of outcomes as context and as prediction, weights by distance, and a bias for each outcome."""

    def __init__(self, shares: np.ndarray, seed: int = 1):
        random = np.random.default_rng(seed)
        self.shares = shares
        self.parts = [
            random.normal(0, 0.3, (len(shares), WIDTH)).astype(np.float32), np.zeros((len(shares), WIDTH), np.float32),
            np.full((CONTEXT, WIDTH), 1 / CONTEXT, np.float32), np.log(shares).astype(np.float32)[:, None],
        ]
        self.slopes = [np.full_like(part, 0.1) for part in self.parts]

    def guess(self, before: np.ndarray) -> np.ndarray:
        """The sum of the vectors at each distance, weighted before they are looked up."""
        total = (self.parts[0] * self.parts[2][0])[before[:, 0]]
        for k in range(1, CONTEXT):
            total += (self.parts[0] * self.parts[2][k])[before[:, k]]
        return total

    def learn(self, outcomes: np.ndarray, before: np.ndarray, random: np.random.Generator, rate: float = 0.1) -> None:
        """One step: tell the true outcomes from noise drawn by their shares."""
        vectors, fitted, weights, bias = self.parts
        noise = np.searchsorted(np.cumsum(self.shares)[:-1], random.random(NOISE))
        guess = self.guess(before)
        odds = np.log(NOISE * self.shares).astype(np.float32)
        true = (guess * fitted[outcomes]).sum(1) + bias[outcomes, 0] - odds[outcomes]
        false = guess @ fitted[noise].T + bias[noise, 0] - odds[noise]
        up = 1 / (1 + np.exp(np.clip(true, -30, 30)))
        down = -1 / (1 + np.exp(np.clip(-false, -30, 30)))
        pull = up[:, None] * fitted[outcomes] + down @ fitted[noise]
        steps = [np.zeros_like(part) for part in self.parts]
        # Sums by outcome come first, so that vectors are weighted once for each outcome and not for each place.
        for k in range(CONTEXT):
            pulled = _row_sums(before[:, k], pull, len(vectors))
            steps[0] += pulled * weights[k]
            steps[2][k] = (pulled * vectors).sum(0)
        steps[1] = _row_sums(outcomes, up[:, None] * guess, len(vectors)) + _row_sums(noise, down.T @ guess, len(vectors))
        steps[3][:, 0] = np.bincount(outcomes, up, len(vectors)) + np.bincount(noise, down.sum(0), len(vectors))
        for part, step, slope in zip(self.parts, steps, self.slopes):
            step /= len(outcomes) ** 0.5
            slope += step * step
            part += rate * step / np.sqrt(slope)

    def log_probabilities(self, whole: np.ndarray, at: np.ndarray) -> np.ndarray:
        """log10 of how likely the outcome at each place is after those before it."""
        found = np.empty(len(at))
        for k in range(0, len(at), BATCH):
            outcomes, before = around(whole, at[k : k + BATCH])
            scores = self.guess(before) @ self.parts[1].T
            scores += self.parts[3][:, 0]
            own = scores[np.arange(len(scores)), outcomes].astype(np.float64)
            most = scores.max(1, keepdims=True)
            scores -= most
            np.exp(scores, out=scores)
            found[k : k + BATCH] = own - most[:, 0] - np.log(scores.sum(1, dtype=np.float64))
        return found / np.log(10)


def _row_sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The sum of the values of each row number below ``n``."""
    total = np.zeros(n * WIDTH, np.float32)
    np.add.at(total, (rows[:, None] * WIDTH + np.arange(WIDTH)).ravel(), values.ravel())
    return total.reshape(n, WIDTH)


def trained(texts: DataFrame, words: Vocabulary) -> BilinearModel:
    """Train on a column of coded texts: tasks learn apart, and their models are averaged in each round."""
    model = BilinearModel(words.shares)
    sums = "places long, parts binary"

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in batches:
            for row in batch.to_pylist():
                n, total = n + row["places"], total + np.frombuffer(row["parts"])
        if n:
            yield pa.RecordBatch.from_pylist([{"places": n, "parts": total.tobytes()}])

    for step in range(ROUNDS):
        shipped = texts.sparkSession.sparkContext.broadcast(model)

        def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _on_one_thread()
            own, random, seen = shipped.value, np.random.default_rng((step, TaskContext.get().partitionId())), 0
            for part in _coded_slices(batches):
                whole, at = places(part.column("outcomes"))
                chosen = places_of_round(at, step, random)
                for k in range(0, len(chosen), BATCH):
                    own.learn(*around(whole, chosen[k : k + BATCH]), random)
                seen += len(at)
            if seen:
                values = np.concatenate([x.ravel() for x in (*own.parts, *own.slopes)]).astype(np.float64) * seen
                yield pa.RecordBatch.from_pylist([{"places": seen, "parts": values.tobytes()}])

        models = texts.select("outcomes").mapInArrow(learned, sums)
        # Partial sums keep what reaches the driver far below one model per task.
        few = max(1, int(texts.rdd.getNumPartitions() ** 0.5))
        rows = models.repartition(few).mapInArrow(added, sums).collect()
        if rows:
            values = sum(np.frombuffer(row["parts"]) for row in rows) / sum(row["places"] for row in rows)
            sizes = np.cumsum([x.size for x in (*model.parts, *model.slopes)])
            pieces = [x.astype(np.float32) for x in np.split(values, sizes[:-1])]
            shapes = [x.shape for x in (*model.parts, *model.slopes)]
            pieces = [piece.reshape(shape) for piece, shape in zip(pieces, shapes)]
            model.parts, model.slopes = pieces[: len(model.parts)], pieces[len(model.parts) :]
    return model


def scored_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each text by the model (score) and by word counts alone (base_score).

    Both learn from the documents that are not ``held_out``. ``n_known`` counts the tokens that
    occur there, ``train_tokens`` all tokens there. A count c gives a token the base probability
    (c + 0.1) / (train_tokens + 0.1 (distinct tokens + 1)).
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "language-model")
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    word_counts(docs.where("not held_out")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    words = vocabulary(counts)
    prepared(docs, words).write.option("compression", "zstd").parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    shipped = spark.sparkContext.broadcast((trained(texts.where("not held_out"), words), words.within))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _on_one_thread()
        model, within = shipped.value
        for part in _coded_slices(batches):
            whole, at = places(part.column("outcomes"))
            logs = model.log_probabilities(whole, at) - within[whole[at]]
            ends = np.cumsum(np.asarray(part.column("n_tokens")))
            sums = np.add.reduceat(logs, np.append(0, ends[:-1]))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sums)], names=[*part.schema.names[:-1], "logs"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "known_log", "class_log"]
    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, known_log double, class_log double, logs double"
    found = texts.select(*kept, "outcomes").mapInArrow(scored, schema)
    rare = texts.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "n"), "hash", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"), F.count("n").alias("rare_known"))
    found = found.join(rare, "row", "left").na.fill(0, ["rare_log", "rare_known"])
    base = float(np.log10(words.total + SMOOTHING * (words.distinct + 1)))
    return found.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"), F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("known_log") + F.col("rare_log") - base * F.col("n_tokens")).alias("base_score"), (F.col("logs") + F.col("class_log") + F.col("rare_log")).alias("score"),
    )
