"""Token ids on disk as wavelet matrices.

A shard of the corpus is one row of a Parquet file: the ids of its documents as a
wavelet matrix, that is one bit-plane per bit of an id, each with running counts of its
ones. Without unpacking a shard, ``WaveletMatrix`` reads the token at a place, counts a
token in a range and finds where it occurs.

Documents lie in ascending order of their id, null first and equal ids by text. Null
and empty texts hold the end id alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unifold.llm.scan import slices
from unifold.llm.tokens import encoder, shipped_tokenizer

SHARD_TOKENS = 2 << 20
_BLOCK_BITS = 512
SHARDS = "part int, shard int, n_tokens long, doc_ids array<long>, doc_ends array<long>, zeros array<long>, planes array<binary>, counts array<binary>"


class WaveletMatrix:
    """Bit-planes from the highest bit down; each plane orders its ids by the bits above it."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], counts: list[bytes]):
        self.size, self.zeros, self.planes, self.counts = size, zeros, planes, counts
        self._bits = [np.frombuffer(plane, np.uint8) for plane in planes]
        self._ones = [np.frombuffer(count, "<u4") for count in counts]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        zeros, planes, counts = [], [], []
        for k in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            bit = (ids & ids.dtype.type(1 << k)) != 0
            packed = np.packbits(bit, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (_BLOCK_BITS // 8)))
            ones = np.bitwise_count(packed).reshape(-1, _BLOCK_BITS // 8).sum(1)
            planes.append(packed.tobytes())
            counts.append(np.concatenate([[0], np.cumsum(ones)]).astype("<u4").tobytes())
            ids = np.concatenate([np.compress(~bit, ids), np.compress(bit, ids)])
            zeros.append(len(bit) - int(bit.sum()))
        return cls(len(ids), zeros, planes, counts)

    def _rank(self, level: int, at: int) -> int:
        """Ones before a place of a plane."""
        block, rest = divmod(at, _BLOCK_BITS)
        first = block * (_BLOCK_BITS // 8)
        full, odd = divmod(rest, 8)
        total = int(self._ones[level][block]) + int(np.bitwise_count(self._bits[level][first : first + full]).sum())
        return total + (int(self._bits[level][first + full]) & ((1 << odd) - 1)).bit_count() if odd else total

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The place of the nth (from 0) such bit of a plane."""
        ones = self._ones[level].astype(np.int64)
        before = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        block = int(np.searchsorted(before, nth, side="right")) - 1
        part = self._bits[level][block * _BLOCK_BITS // 8 : (block + 1) * _BLOCK_BITS // 8]
        return block * _BLOCK_BITS + int(np.flatnonzero(np.unpackbits(part, bitorder="little") == bit)[nth - int(before[block])])

    def token(self, at: int) -> int:
        """The id at a place."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self._bits[level][at >> 3]) >> (at & 7) & 1
            ones = self._rank(level, at)
            at = zeros + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._rank(level, start), self._rank(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs from ``start`` up to ``end``."""
        first, last = self._range(token, start, self.size if end is None else end)
        return last - first

    def places(self, token: int) -> list[int]:
        """Every place of an id, in order."""
        found = []
        for at in range(*self._range(token, 0, self.size)):
            for level in reversed(range(len(self.planes))):
                one = token >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, one, at - self.zeros[level] if one else at)
            found.append(at)
        return found

    def ids(self) -> np.ndarray:
        """All ids at once, from the lowest plane up."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, (zeros, plane) in enumerate(zip(reversed(self.zeros), reversed(self._bits))):
            bit = np.unpackbits(plane, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~bit)] = values[:zeros]
            above[np.flatnonzero(bit)] = values[zeros:] | values.dtype.type(1 << k)
            values = above
        return values.astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode (doc_id, text) and write it as shards of about ``shard_tokens`` ids under ``path``."""
    definition = shipped_tokenizer(docs.sparkSession, tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, held = TaskContext.get().partitionId(), 0, []

        def packed() -> pa.RecordBatch:
            ids = np.concatenate([x[1] for x in held])
            matrix = WaveletMatrix.of(ids.astype(np.uint16) if ids.max(initial=0) < 1 << 16 else ids)
            row = {
                "part": part, "shard": shard, "n_tokens": len(ids), "doc_ids": [key for x in held for key in x[0]],
                "doc_ends": np.cumsum(np.concatenate([x[2] for x in held])), "zeros": matrix.zeros, "planes": matrix.planes, "counts": matrix.counts,
            }
            return pa.RecordBatch.from_pylist([row], schema)

        for piece in slices(batches, "text"):
            ids, bounds = encoder(definition).encode(piece.column("text"))
            ids = np.insert(ids, bounds[1:], np.uint32(end_id))
            held.append((piece.column("doc_id").to_pylist(), ids, np.diff(bounds) + 1))
            if sum(len(x[1]) for x in held) >= shard_tokens:
                yield packed()
                shard, held = shard + 1, []
        encoder(definition).forget()
        if held:
            yield packed()

    schema = pa.schema([
        ("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
        ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("counts", pa.list_(pa.binary())),
    ])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARDS).write.option("compression", "zstd").parquet(path)


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, over all shards.
    """
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("shard_start"))
    starts = starts.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                matrix = WaveletMatrix(row["n_tokens"].as_py(), row["zeros"].as_py(), row["planes"].as_py(), row["counts"].as_py())
                raw = memoryview(matrix.ids().astype("<u4")).cast("B")
                ends = np.asarray(row["doc_ends"].values)
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins, ends)]
                place = [pa.repeat(row[name], len(ends)) for name in ("part", "shard")]
                yield pa.RecordBatch.from_arrays(
                    [*place, row["doc_ids"].values, pa.array(begins), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    names=["part", "shard", "doc_id", "begin", "n_tokens", "ids_crc32"],
                )

    found = files.mapInArrow(documents, "part int, shard int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "shard"]).select("doc_id", (F.col("start") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32")
