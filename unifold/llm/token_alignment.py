"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers cut the same bytes. Where tokens of both end together, a group ends; every
pair of tokens of a group is linked. How many documents link a pair comes from an inverted
index: each block of documents has, for every pair, a compressed bitmap of the documents that
link it and planes with the binary digits of how often they do. The bits set, summed over all
blocks, give the count of a pair; the same bitmaps then carry the counts back to the documents.

One tokenizer is a byte-level file of the ``tokenizers`` library and reads a space and the
text; the other is a ``sentencepiece`` model, which adds that space itself. Special tokens in a
text are plain text. Null and empty texts, and texts that a tokenizer does not spell back, have
no tokens. Repeated rows are separate documents; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unifold.llm.scan import slices
from unifold.llm.tokens import TextEncoder, shipped_tokenizer
from unifold.session import scratch_path

SLICE_BYTES, BLOCK_LINKS, BLOCK_ROWS = 4 << 20, 3_000_000, 1 << 19
#: No token of either kind reaches over a single space between visible characters.
_CUT = re.compile(r" (?<=\S )(?=\S)")
_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_INDEX = f"block long, place int, {_DOCUMENT}, a int, b int, n_docs long, bytes_at binary, bits binary, planes binary"


@dataclass
class Units:
    """Token pairs of some distinct stretches of text; ``links[starts[k]:starts[k + 1]]`` are those of stretch k."""

    spelled: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    links: np.ndarray
    times: np.ndarray
    groups: list[str]


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items repeated ``counts`` times: the item, and the number of the repeat."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) and of a sentencepiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        import sentencepiece

        self._encoder = TextEncoder(definition, special_tokens=False)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(k) for k in range(self._model.get_piece_size())]
        self._bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self._long_b = np.array([len(piece) for piece in self._bytes])
        self._long_a = self._encoder.token_bytes()
        most = max(len(self._long_a), len(self._long_b))
        self._written = [f"{k}{mark}" for mark in (",", "|", ";") for k in range(most)]
        self._most = most

    def _spelled(self, texts: list[str], ids: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Whether the pieces of each text spell a space and the text."""
        wanted = [b" " + text.encode() for text in texts]
        sizes = np.fromiter(map(len, wanted), np.int64, len(wanted))
        same = np.bincount(of, self._long_b[ids], len(texts)) == sizes
        found, whole = b"".join(map(self._bytes.__getitem__, ids.tolist())), b"".join(wanted)
        if found == whole and same.all():
            return same
        ends = np.cumsum(np.bincount(of, self._long_b[ids], len(texts)).astype(np.int64)).tolist()
        return np.fromiter((found[a:b] == own for a, b, own in zip([0, *ends], ends, wanted)), bool, len(texts))

    def units(self, texts: list[str]) -> Units:
        """Align each text, with a space before it, on its own."""
        a, a_bounds = self._encoder.encode(pa.array([" " + text for text in texts], pa.large_string()))
        found = self._model.encode(texts, num_threads=1)
        b_sizes = np.fromiter(map(len, found), np.int64, len(texts))
        b = np.fromiter(chain.from_iterable(found), np.int64, int(b_sizes.sum()))
        a, a_of, b_of = a.astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(a_bounds)), np.repeat(np.arange(len(texts)), b_sizes)
        spelled = self._spelled(texts, b, b_of)
        if not spelled.all():
            a, a_of, b, b_of = a[spelled[a_of]], a_of[spelled[a_of]], b[spelled[b_of]], b_of[spelled[b_of]]
        a_ends, b_ends = np.cumsum(self._long_a[a]), np.cumsum(self._long_b[b])
        a_last = b_ends[np.searchsorted(b_ends, a_ends)] == a_ends
        b_last = a_ends[np.searchsorted(a_ends, b_ends)] == b_ends
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        group_of = a_of[a_last]

        one, n_one = np.unique(a_group << 32 | a, return_counts=True)
        other, n_other = np.unique(b_group << 32 | b, return_counts=True)
        firsts = np.searchsorted(other >> 32, np.arange(len(group_of) + 1))
        own = one >> 32
        left, nth = _spread(firsts[own + 1] - firsts[own])
        right = firsts[own[left]] + nth
        times = n_one[left] * n_other[right]
        starts = np.searchsorted(group_of[own[left]], np.arange(len(texts) + 1))
        counted = [np.bincount(of, weights, len(texts)) for of, weights in ((a_of, None), (b_of, None), (group_of, None), (group_of[own[left]], times))]
        sizes = np.stack(counted, axis=1).astype(np.int64)

        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + self._most * a_last
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = b + 2 * self._most * b_last
        written = list(map(self._written.__getitem__, order.tolist()))
        ends = np.cumsum(sizes[:, 0] + sizes[:, 1]).tolist()
        groups = ["".join(written[first:last]) for first, last in zip([0, *ends], ends)]
        return Units(spelled, sizes, starts, (one[left] & 0xFFFFFFFF) << 32 | (other[right] & 0xFFFFFFFF), times, groups)

    def documents(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Sizes and digest of each text, and all its links: pair, text and how often."""
        parts = [_CUT.split(text) if text else [] for text in texts]
        for attempt in range(3):
            every = list(chain.from_iterable(parts))
            known = {part: k for k, part in enumerate(dict.fromkeys(every))}
            codes = np.fromiter(map(known.__getitem__, every), np.int64, len(every))
            rows = np.repeat(np.arange(len(texts)), [len(own) for own in parts])
            units = self.units(list(known))
            failed = np.unique(rows[~units.spelled[codes]]).tolist()
            if not failed:
                break
            # What a part does not spell may still come right in the whole text.
            for row in failed:
                parts[row] = [] if attempt else [texts[row]]
        sizes = np.stack([np.bincount(rows, column[codes], len(texts)).astype(np.int64) for column in units.sizes.T], axis=1)
        spans, named = np.searchsorted(rows, np.arange(len(texts) + 1)).tolist(), codes.tolist()
        digests = ["".join(map(units.groups.__getitem__, named[a:b]))[:-1] for a, b in zip(spans, spans[1:])]
        digests = [sha256(own.encode()).hexdigest() if own else "" for own in digests]

        pairs, number = np.unique(units.links, return_inverse=True)
        held, n = np.unique(rows * max(1, len(known)) + codes, return_counts=True)
        rows, codes = np.divmod(held, max(1, len(known)))
        item, nth = _spread(np.diff(units.starts)[codes])
        link = units.starts[codes[item]] + nth
        keys = number[link] * len(texts) + rows[item]
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat((units.times[link] * n[item])[order], starts) if len(keys) else keys
        number, rows = np.divmod(keys[starts], max(1, len(texts)))
        return sizes, digests, pairs[number], rows, times


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32) * values.itemsize
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def bitmaps(pairs: np.ndarray, rows: np.ndarray, times: np.ndarray) -> dict[str, pa.Array]:
    """The index of a block: for each pair the bytes of its bitmap that are not zero, their places, and planes.

    Plane k holds digit k of each document's number of links less one, byte for byte as the bitmap.
    """
    order = np.argsort(pairs, kind="stable")
    pairs, rows, times = pairs[order], rows[order], times[order] - 1
    new_pair = np.diff(pairs, prepend=-1) != 0
    first = np.flatnonzero(new_pair | (np.diff(rows >> 3, prepend=-1) != 0))
    bit = np.left_shift(1, rows & 7)
    bits = np.add.reduceat(bit, first).astype(np.uint8)
    digits = np.frexp(np.maximum.reduceat(times, np.flatnonzero(new_pair)))[1].astype(np.int64)
    planes = np.stack([np.add.reduceat((times >> k & 1) * bit, first) for k in range(max(1, int(digits.max())))]).astype(np.uint8)
    starts = np.flatnonzero(new_pair[first])
    sizes = np.diff(np.append(starts, len(first)))
    pair, nth = _spread(sizes * digits)
    plane, at = np.divmod(nth, sizes[pair])
    ends, own = np.cumsum(sizes), pairs[np.flatnonzero(new_pair)]
    return {
        "a": pa.array((own >> 32).astype(np.int32)), "b": pa.array((own & 0xFFFFFFFF).astype(np.int32)),
        "n_docs": pa.array(np.add.reduceat(np.bitwise_count(bits).astype(np.int64), starts)),
        "bytes_at": _binary((rows[first] >> 3).astype("<u2"), ends), "bits": _binary(bits, ends), "planes": _binary(planes[plane, starts[pair] + at], np.cumsum(sizes * digits)),
    }


def linked(index: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Back from bitmaps: the number of the pair's row, the document's place and its links."""

    def joined(name: str, kind: str) -> tuple[np.ndarray, np.ndarray]:
        raw = index.column(name).to_pylist()
        return np.frombuffer(b"".join(raw), kind), np.fromiter(map(len, raw), np.int64, len(raw))

    (bits, sizes), (at, _), (planes, plane_sizes) = joined("bits", "u1"), joined("bytes_at", "<u2"), joined("planes", "u1")
    pair, nth = _spread(sizes)
    entry, bit = np.nonzero(np.unpackbits(bits[:, None], axis=1, bitorder="little"))
    times = np.ones(len(entry), np.int64)
    digits, starts = plane_sizes // np.maximum(sizes, 1), np.cumsum(plane_sizes) - plane_sizes
    for k in range(int(digits.max(initial=0))):
        has = np.flatnonzero(digits[pair[entry]] > k)
        own = entry[has]
        times[has] += (planes[starts[pair[own]] + k * sizes[pair[own]] + nth[own]].astype(np.int64) >> bit[has] & 1) << k
    return pair[entry], at[entry].astype(np.int64) * 8 + bit, times


_aligners: dict[int, Aligner] = {}


def write_index(docs: DataFrame, path: str, tokenizer: str, model: str) -> None:
    """Write the documents of (doc_id, text), and for each block of them the bitmaps of all linked pairs."""
    spark = docs.sparkSession
    definition = shipped_tokenizer(spark, tokenizer)
    with open(model, "rb") as file:
        pieces = spark.sparkContext.broadcast(file.read())

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((definition.value, pieces.value))
        if key not in _aligners:
            _aligners[key] = Aligner(definition.value, pieces.value)
        block, size, held = TaskContext.get().partitionId() << 32, 0, []

        def filled(columns: dict) -> Iterator[pa.RecordBatch]:
            n = len(next(iter(columns.values())))
            columns["block"] = pa.repeat(pa.scalar(block, pa.int64()), n)
            whole = pa.RecordBatch.from_arrays([columns[field.name].cast(field.type) if field.name in columns else pa.nulls(n, field.type) for field in schema], schema=schema)
            yield from (whole.slice(k, 20_000) for k in range(0, n, 20_000))

        def closed() -> Iterator[pa.RecordBatch]:
            if sum(len(x[0]) for x in held):
                yield from filled(bitmaps(*(np.concatenate(x) for x in zip(*held))))

        for part in slices(batches, "text", SLICE_BYTES):
            sizes, digests, pairs, rows, times = _aligners[key].documents(part.column("text").to_pylist())
            if size and (size + part.num_rows > BLOCK_ROWS or sum(len(x[0]) for x in held) + len(pairs) > BLOCK_LINKS):
                yield from closed()
                block, size, held = block + 1, 0, []
            columns = {"place": pa.array(np.arange(size, size + part.num_rows)), "doc_id": part.column("doc_id"), "groups_sha256": pa.array(digests, pa.string())}
            yield from filled(columns | {name: pa.array(sizes[:, k]) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))})
            held.append((pairs, rows + size, times))
            size += part.num_rows
        yield from closed()

    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in _INDEX.split(", "))])
    docs.select("doc_id", "text").mapInArrow(indexed, _INDEX).write.option("compression", "zstd").parquet(path)


def pair_counts(index: DataFrame) -> DataFrame:
    """(a, b, n, best): how many documents link each pair, and whether no other pair of the A token has more."""
    counts = index.where("a is not null").groupBy("a", "b").agg(F.sum("n_docs").alias("n"))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "n", (F.col("n") == F.col("highest")).alias("best"))


def _document_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of a block: links whose pair is the best of its A token, and the counts of all links."""
    block, sums = None, np.zeros((2, 0), np.int64)

    def finished() -> Iterator[pa.RecordBatch]:
        at = np.flatnonzero(sums[1])
        for k in range(0, len(at), 20_000):
            own = at[k : k + 20_000]
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(block, pa.int64()), len(own)), pa.array(own.astype(np.int32)), pa.array(sums[0, own]), pa.array(sums[1, own])], names=["block", "place", "n_best", "count_sum"])

    for batch in batches:
        blocks = np.asarray(batch.column("block"))
        cuts = np.append(np.flatnonzero(np.diff(blocks, prepend=-1)), len(blocks)).tolist()
        for first, last in zip(cuts, cuts[1:]):
            if blocks[first] != block:
                yield from finished()
                block, sums = int(blocks[first]), np.zeros((2, BLOCK_ROWS), np.int64)
            part = batch.slice(first, last - first)
            pair, place, times = linked(part)
            best = part.column("best").to_numpy(zero_copy_only=False).astype(np.int64)
            np.add.at(sums[0], place, times * best[pair])
            np.add.at(sums[1], place, times * np.asarray(part.column("n"))[pair])
    yield from finished()


def aligned_documents(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """Sizes of each document's alignment, its links to best pairs, the sum of their counts and its groups' digest.

    ``groups_sha256`` is taken of the groups as text: ids of A, a bar, ids of B, groups apart by semicolons.
    """
    path = scratch_path(docs.sparkSession, "token-alignment")
    write_index(docs, path, tokenizer, model)
    index = docs.sparkSession.read.parquet(path)
    bitmap = index.where("a is not null").select("block", "a", "b", "bytes_at", "bits", "planes")
    scored = bitmap.join(pair_counts(index), ["a", "b"]).drop("a", "b").repartition("block").sortWithinPartitions("block")
    sums = scored.mapInArrow(_document_sums, "block long, place int, n_best long, count_sum long")
    found = index.where("place is not null").join(sums, ["block", "place"], "left").na.fill(0, ["n_best", "count_sum"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
