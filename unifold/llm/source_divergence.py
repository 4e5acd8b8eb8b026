"""How the sources of a language differ in the words they use.

Word frequencies come from a single-pass in-memory index. Each task gathers postings of its
documents until a block is full and spills it as runs sorted by term, one for each hash
shard. A shard merges its runs with a heap, so only entries around the current term are in
memory. The divergence of two sources is a sum over all terms of their language: what it
would be if no term were in both comes from how often each frequency occurs in a source, and
the terms that both use then stream by and correct it.

A term is a run of letters A-Z and characters beyond ASCII; A-Z are lower-cased. A language
keeps the terms that at least ``least_documents`` of its documents hold. Null texts,
languages and sources count as ''. Repeated rows are separate documents. A source without any
kept term is still compared; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unifold.llm.scan import hashed_words, slices, utf8
from unifold.session import scratch_path

SCALE = 1_000_000_000
BLOCK_ENTRIES, RUN_ENTRIES, OPEN_ENTRIES, PAIRS = 1_000_000, 50_000, 500_000, 1 << 20
_RUNS = "shard int, lang string, first string, terms array<string>, sources array<string>, counts array<long>, docs array<long>"
_FREQUENCIES = "term_id long, lang string, term string, source string, count long, lang_count long, n_sources int, place int"
_KEYS = ["lang", "term", "source"]
_TERM_BYTES = np.array([b if b > 127 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def postings(batch: pa.RecordBatch) -> pa.Table:
    """(lang, term, source, count, docs) of some documents, a row for each combination."""
    raw, bounds = utf8(batch.column("text"))
    text = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_TERM_BYTES[raw]))
    parts = pc.ascii_split_whitespace(text)
    coded = parts.flatten().dictionary_encode()
    codes, terms = np.asarray(coded.indices).astype(np.int64), coded.dictionary
    rows = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(parts.offsets)))
    seen = np.asarray(pc.not_equal(terms, ""))[codes]
    each, counts = np.unique(rows[seen] * len(terms) + codes[seen], return_counts=True)
    rows, codes = np.divmod(each, max(1, len(terms)))
    found = pa.table({
        "lang": batch.column("lang").take(pa.array(rows)), "term": terms.take(pa.array(codes)).cast(pa.string()),
        "source": batch.column("source").take(pa.array(rows)), "count": counts.astype(np.int64), "docs": np.ones(len(rows), np.int64),
    })
    return _summed(found)


def _summed(entries: pa.Table) -> pa.Table:
    summed = entries.group_by(_KEYS, use_threads=False).aggregate([("count", "sum"), ("docs", "sum")])
    return summed.select([*_KEYS, "count_sum", "docs_sum"]).rename_columns([*_KEYS, "count", "docs"])


def _runs(block: pa.Table, shards: int) -> Iterator[pa.RecordBatch]:
    """A full block as term-sorted runs, cut by shard and language."""
    shard = (hashed_words(block.column("term").combine_chunks())[0] % np.uint64(shards)).astype(np.int32)
    block = block.append_column("shard", pa.array(shard)).sort_by([(name, "ascending") for name in ("shard", *_KEYS)]).combine_chunks()
    shard, lang = np.asarray(block.column("shard")), np.asarray(block.column("lang").combine_chunks().dictionary_encode().indices)
    starts = np.flatnonzero(np.concatenate([[True], (shard[1:] != shard[:-1]) | (lang[1:] != lang[:-1])]))
    ends = np.append(starts[1:], len(shard))
    cuts = np.concatenate([np.arange(a, b, RUN_ENTRIES) for a, b in zip(starts, ends)])
    offsets = pa.array(np.append(cuts, len(shard)).astype(np.int32))
    one = block.take(pa.array(cuts))
    lists = [pa.ListArray.from_arrays(offsets, block.column(name).combine_chunks()) for name in ("term", "source", "count", "docs")]
    columns = [one.column(name).combine_chunks() for name in ("shard", "lang", "term")]
    names = ["shard", "lang", "first", "terms", "sources", "counts", "docs"]
    whole = pa.RecordBatch.from_arrays([*columns, *lists], names=names)
    for k in range(0, whole.num_rows, 1000):
        yield whole.slice(k, 1000)


def spilled_runs(docs: DataFrame, shards: int) -> DataFrame:
    """Term-sorted runs of every task's blocks; ``docs`` has text, lang and source without nulls."""

    def spilled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for part in slices(batches, "text"):
            block.append(postings(part))
            size += block[-1].num_rows
            if size >= BLOCK_ENTRIES:
                block = [_summed(pa.concat_tables(block))]
                size = block[0].num_rows
                if size >= BLOCK_ENTRIES // 2:
                    yield from _runs(block[0], shards)
                    block, size = [], 0
        if size:
            yield from _runs(_summed(pa.concat_tables(block)), shards)

    return docs.select("text", "lang", "source").mapInArrow(spilled, _RUNS)


class _Merge:
    """Runs of one shard and language, met in the order of their first terms."""

    def __init__(self) -> None:
        self.open: list[tuple[str, int, list[str], pa.Table]] = []
        self.size = self.met = 0

    def add(self, run: pa.Table) -> None:
        terms = run.column("term").to_pylist()
        heapq.heappush(self.open, (terms[-1], self.met, terms, run))
        self.met += 1
        self.size += len(terms)

    def before(self, term: str | None) -> pa.Table | None:
        """Take out all entries below a term that no later run can hold; all with None."""
        done, kept = [], []
        while self.open and (term is None or self.open[0][0] < term):
            done.append(heapq.heappop(self.open)[3])
        for last, number, terms, run in self.open:
            cut = bisect_left(terms, term)
            done.append(run.slice(0, cut))
            kept.append((last, number, terms[cut:], run.slice(cut)))
        heapq.heapify(kept)
        self.open, self.size = kept, sum(len(x[2]) for x in kept)
        return pa.concat_tables(done) if any(map(len, done)) else None


def _kept(entries: pa.Table, least_documents: int, first_id: int) -> pa.RecordBatch | None:
    """Frequencies of the terms with enough documents, of entries that hold whole terms."""
    entries = _summed(entries).sort_by([(name, "ascending") for name in _KEYS]).combine_chunks()
    terms = entries.column("term").combine_chunks()
    starts = np.flatnonzero(np.append(True, np.asarray(pc.not_equal(terms[1:], terms[:-1]))))
    sizes = np.diff(np.append(starts, len(terms)))
    kept = np.add.reduceat(np.asarray(entries.column("docs")), starts) >= least_documents
    per_term = {
        "term_id": first_id + np.arange(len(starts)), "n_sources": sizes.astype(np.int32),
        "lang_count": np.add.reduceat(np.asarray(entries.column("count")), starts),
    }
    for name, values in per_term.items():
        entries = entries.append_column(name, pa.array(np.repeat(values, sizes)))
    entries = entries.append_column("place", pa.array((np.arange(len(terms)) - np.repeat(starts, sizes)).astype(np.int32)))
    entries = entries.filter(pa.array(np.repeat(kept, sizes))).combine_chunks()
    entries = entries.select([field.split()[0] for field in _FREQUENCIES.split(", ")])
    return entries.to_batches()[0] if entries.num_rows else None


def merged_frequencies(runs: DataFrame, shards: int, least_documents: int) -> DataFrame:
    """How often each source uses each kept term of its language, from the runs of all tasks."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge, lang, next_id = _Merge(), None, TaskContext.get().partitionId() << 40

        def finished(entries: pa.Table | None) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            if entries is not None:
                found = _kept(entries, least_documents, next_id)
                next_id += len(entries)
                if found is not None:
                    yield found

        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.column("lang")[row].as_py()
                if own != lang:
                    yield from finished(merge.before(None))
                    lang = own
                elif merge.size >= OPEN_ENTRIES:
                    yield from finished(merge.before(batch.column("first")[row].as_py()))
                lists = {name: batch.column(of)[row].values for name, of in (("term", "terms"), ("source", "sources"), ("count", "counts"), ("docs", "docs"))}
                merge.add(pa.table({"lang": pa.repeat(own, len(lists["term"])), **lists}))
        yield from finished(merge.before(None))

    dealt = runs.repartitionById(shards, "shard").sortWithinPartitions("lang", "first")
    return dealt.mapInArrow(merged, _FREQUENCIES)


def _share(count: Column, total: Column) -> Column:
    """1 + floor(SCALE * count / total) without overflow, three digits at a time; 1 for a total of 0."""
    total = F.greatest(total, F.lit(1))
    found, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        found, rest = found * 1000 + F.call_function("div", rest * 1000, total), rest * 1000 % total
    return found + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)^2 / q); unsigned division is the faster one."""
    apart = p - q
    return ((apart * apart).view(np.uint64) // q.view(np.uint64)).view(np.int64)


def _without_shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divergence of each source from its peers, and theirs from it, as if they shared no term."""
    for batch in batches:
        for row in batch.to_pylist():
            peers, theirs = np.array(row["peers"], np.int64), np.array(row["peer_rests"], np.int64)
            own = np.full(1, row["rest"], np.int64)
            ahead, back = row["n_terms"] * _differences(own, theirs), np.zeros(len(peers), np.int64)
            for use in row["uses"] or []:
                share, n = np.full(1, use["share"], np.int64), use["n"]
                ahead += n * (_differences(share, theirs) - _differences(own, theirs))
                back += n * (_differences(theirs, share) - _differences(theirs, own))
            ours = np.full(len(peers), row["number"])
            for a, b, value in ((ours, peers, ahead), (peers, ours, back)):
                yield pa.RecordBatch.from_arrays([pa.array(x[peers != row["number"]]) for x in (a, b, value)], names=["a", "b", "value"])


def _added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(values[order], starts)


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms used by two sources change in their divergence; rows of a term arrive together."""

    def corrections(ids: np.ndarray, number: np.ndarray, share: np.ndarray, rest: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
        sizes = np.diff(np.append(starts, len(ids)))
        first, partners = np.repeat(starts, sizes), np.repeat(sizes, sizes)
        done = np.cumsum(partners)
        at = 0
        while at < len(ids):
            end = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS, side="right")))
            n = partners[at:end]
            a = np.repeat(np.arange(at, end), n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:end], n)
            a, b = a[a != b], b[a != b]
            change = _differences(share[a], share[b]) - _differences(share[a], rest[b]) - _differences(rest[a], share[b]) + _differences(rest[a], rest[b])
            if len(a):
                yield _added(number[a] << 32 | number[b], change)
            at = end

    keys, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
    held = [np.zeros(0, np.int64)] * 4

    def sums() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys >> 32), pa.array(keys & 0xFFFFFFFF), pa.array(values)], names=["a", "b", "value"])

    for batch in chain(batches, [None]):
        if batch is not None:
            held = [np.concatenate(both) for both in zip(held, map(np.asarray, batch.columns))]
        ids = held[0]
        whole = len(ids) if batch is None or not len(ids) else int(np.searchsorted(ids, ids[-1]))
        for more in corrections(*(column[:whole] for column in held)) if whole else ():
            keys, values = _added(*(np.concatenate(both) for both in zip((keys, values), more)))
            if len(keys) > PAIRS:
                yield sums()
                keys, values = keys[:0], values[:0]
        held = [column[whole:] for column in held]
    if len(keys):
        yield sums()


def _groups(docs: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Every (lang, source) with a number, its total, its language's total and number of terms."""
    own = frequencies.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = frequencies.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if(F.col("place") == 0).alias("n_terms"))
    groups = docs.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    earlier = Window.orderBy("lang").rowsBetween(Window.unboundedPreceding, -1)
    sizes = docs.select("lang", "source").distinct().groupBy("lang").count()
    offsets = sizes.select("lang", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    number = F.col("offset") + F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    vocabulary = F.col("total") + F.col("n_terms")
    return groups.join(offsets, "lang").select("lang", "source", number.alias("number"), "total", "lang_total", "n_terms", _share(F.lit(1), vocabulary).alias("rest"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of every source from every other of its language."""
    uses = shares.groupBy("number", "share").agg(F.count("*").alias("n")).groupBy("number").agg(F.collect_list(F.struct("share", "n")).alias("uses"))
    peers = groups.groupBy("lang").agg(F.collect_list(F.struct("number", "rest")).alias("peer"))
    alone = groups.join(peers, "lang").join(uses, "number", "left")
    alone = alone.select("number", "rest", "n_terms", "uses", F.col("peer.number").alias("peers"), F.col("peer.rest").alias("peer_rests"))
    shared = shares.where("n_sources > 1").select("term_id", "number", "share", "rest").repartition("term_id").sortWithinPartitions("term_id")
    parts = "a long, b long, value long"
    sums = alone.mapInArrow(_without_shared_terms, parts).union(shared.mapInArrow(_shared_terms, parts)).groupBy("a", "b").agg(F.sum("value").alias("value"))
    one = groups.select(F.col("number").alias("a"), "lang", "source")
    other = groups.select(F.col("number").alias("b"), F.col("source").alias("item"))
    return sums.join(one, "a").join(other, "b").select("lang", "source", "item", "value")


def divergence_report(docs: DataFrame, least_documents: int = 3, terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) of every source of every language.

    A term's share of a group's words is p = 1 + floor(10^9 (count + 1) / (words + terms)).
    Part ``pair`` gives, for each other source, the sum of floor((p - q)^2 / q) over all terms,
    q being the other's share. Part ``term`` lists the ``terms`` terms that stand out most
    against the whole language. Rank 1 has the highest value; ties go to the lower item.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(docs[name].cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")))
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "source-frequencies")
    merged_frequencies(spilled_runs(docs, shards), shards, least_documents).write.parquet(f"{path}/terms")
    frequencies = spark.read.parquet(f"{path}/terms")
    _groups(docs, frequencies).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    vocabulary = F.col("n_terms")
    shares = frequencies.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "term_id", "n_sources", "number", "rest",
        _share(F.col("count") + 1, F.col("total") + vocabulary).alias("share"),
        _share(F.col("lang_count") + 1, F.col("lang_total") + vocabulary).alias("lang_share"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    standing_out = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), _difference(F.col("share"), F.col("lang_share")).alias("value"))
    standing_out = standing_out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= terms)
    pairs = _pairs(groups, shares).withColumn("rank", F.row_number().over(order))
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(standing_out.withColumn("part", F.lit("term")).select(columns))
