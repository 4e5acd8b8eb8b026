"""Packing tokenised documents into sequences of fixed length.

What matters to the packing is how many pieces there are of each length, and that is a
list of at most ``capacity`` counts, whatever the size of the corpus. The plan is made on
those counts. First a dominance reduction fixes the small sets of pieces that some best
packing surely holds; the rest is packed best-fit, longest pieces first. The plan says
which ranks among the pieces of a length go where, and every piece looks up its place.

Null and empty texts are documents of the end id alone. Repeated rows are separate
documents. An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unifold.llm.scan import slices
from unifold.llm.tokens import encoder, shipped_tokenizer
from unifold.session import cut_lineage


class Share(NamedTuple):
    """Pieces of one length, by rank, dealt ``each`` to a sequence from ``sequence`` on, at ``offset``."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


class _Plan:
    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = {size: n for size, n in counts.items() if n > 0}
        self.dealt = dict.fromkeys(counts, 0)
        self.capacity, self.sequences, self.shares = capacity, 0, []

    def deal(self, length: int, sequence: int, bins: int, each: int, offset: int) -> None:
        self.shares.append(Share(length, self.dealt[length], sequence, each, offset))
        self.dealt[length] += bins * each
        self.left[length] -= bins * each
        if not self.left[length]:
            del self.left[length]

    def opened(self, bins: int) -> int:
        self.sequences += bins
        return self.sequences - bins

    def reduce(self) -> None:
        """Fix sets that dominate every other choice for their longest piece.

        The longest piece leaves room r. If nothing fits, it stays alone. Otherwise let m be
        the longest piece that fits. If m fills r, or no two pieces fit in r together, any
        packing can swap what it holds beside the longest piece for m without needing
        another sequence, so the pair is final.
        """
        for longest in sorted(self.left, reverse=True):
            while longest in self.left:
                room = self.capacity - longest
                n = self.left[longest]
                smaller = sorted(size for size in self.left if size <= room)
                if longest in smaller and n == 1:
                    smaller.remove(longest)
                if not smaller:
                    self.deal(longest, self.opened(n), n, 1, 0)
                    continue
                match = smaller[-1]
                least = smaller[0]
                have = self.left[least] - (least == longest)
                two = 2 * least if have > 1 else least + smaller[1] if len(smaller) > 1 else room + 1
                if match < room and two <= room:
                    break
                if match == longest:
                    first = self.opened(n // 2)
                    self.deal(longest, first, n // 2, 2, 0)
                    continue
                bins = min(n, self.left[match])
                first = self.opened(bins)
                self.deal(longest, first, bins, 1, 0)
                self.deal(match, first, bins, 1, longest)

    def best_fit(self) -> None:
        """Pack the rest, longest first, each piece where it leaves the least room."""
        open_bins: dict[int, list[tuple[int, int]]] = {}
        for length in sorted(self.left, reverse=True):
            for room in sorted(room for room in open_bins if room >= length):
                runs = open_bins.pop(room)
                while runs and length in self.left:
                    first, bins = runs.pop()
                    self._fill(open_bins, length, room, first, bins)
                if runs:
                    open_bins.setdefault(room, []).extend(runs)
                if length not in self.left:
                    break
            if length in self.left:
                bins = -(-self.left[length] // (self.capacity // length))
                self._fill(open_bins, length, self.capacity, self.opened(bins), bins)

    def _fill(self, open_bins: dict, length: int, room: int, first: int, bins: int) -> None:
        """Fill a run of equal sequences one after the other, each as far as the length allows."""
        each = room // length
        full, rest = divmod(self.left[length], each)
        full = min(full, bins)
        offset = self.capacity - room
        if full:
            self.deal(length, first, full, each, offset)
            open_bins.setdefault(room - each * length, []).append((first, full))
        if full < bins and rest and length in self.left:
            self.deal(length, first + full, 1, rest, offset)
            open_bins.setdefault(room - rest * length, []).append((first + full, 1))
            full += 1
        if full < bins:
            open_bins.setdefault(room, []).append((first + full, bins - full))


def packing_plan(counts: dict[int, int], capacity: int) -> list[Share]:
    """Where the pieces of each length go, for a number of pieces per length."""
    plan = _Plan(counts, capacity)
    plan.reduce()
    plan.best_fit()
    return sorted(plan.shares)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Encode (doc_id, text), close each document with ``end_id`` and cut the longer ones.

    Returns doc_id, piece, start, length and ids_crc32, and the ids if asked for. The first
    piece of a long document takes what the full ones leave.
    """
    definition = shipped_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            ids, bounds = encoder(definition).encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], np.uint32(end_id)).astype("<u4")
            sizes = np.diff(bounds) + 1
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            head = (sizes - 1) % capacity + 1
            start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, head[row], capacity)
            first = (np.cumsum(sizes) - sizes)[row] + start
            raw = memoryview(ids).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first, first + length)]
            columns = [part.column("doc_id").take(pa.array(row)), *map(pa.array, (piece.astype(np.int32), start, length)), pa.array(sums, pa.int64())]
            if with_ids:
                columns.append(pa.ListArray.from_arrays(np.append(first, len(ids)).astype(np.int32), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=names)
        encoder(definition).forget()

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def packed(pieces: DataFrame, capacity: int = 1024, cell_pieces: int = 10_000) -> DataFrame:
    """``pieces`` with sequence_id and offset. ``pieces`` is read four times, so store it first.

    Ranks among pieces of one length are counted in cells by a hash of the document, so a
    length that most pieces share is spread over many tasks. There is a cell for every
    ``cell_pieces`` pieces, and 256 at least.
    """
    cells = max(256, pieces.count() // cell_pieces)
    keyed = pieces.withColumn("cell", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(cells)).cast("int"))
    counted = cut_lineage(keyed.groupBy("length", "cell").agg(F.count("*").alias("n")))
    counts = {row["length"]: row["n"] for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shares = packing_plan(counts, capacity)
    fields = np.array(shares, np.int64).reshape(-1, 5)
    plan = pieces.sparkSession.sparkContext.broadcast((fields[:, 0] << 48) + fields[:, 1])
    places = pieces.sparkSession.sparkContext.broadcast(fields)
    earlier = Window.partitionBy("length").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "cell", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("length", "cell").orderBy("doc_id", "piece", "ids_crc32")) - 1

    names, kinds = pieces.columns, pieces.dtypes

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, at = (np.asarray(batch.column(name)) for name in ("length", "rank"))
            share = places.value[np.searchsorted(plan.value, (length << 48) + at, side="right") - 1]
            turn = at - share[:, 1]
            sequence = share[:, 2] + turn // share[:, 3]
            offset = share[:, 4] + turn % share[:, 3] * length
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    ranked = keyed.join(starts, ["length", "cell"]).withColumn("rank", rank).select(*names, "rank")
    schema = ", ".join(f"{name} {kind}" for name, kind in kinds)
    return ranked.mapInArrow(placed, f"{schema}, sequence_id long, offset long")
