"""Near-duplicate documents by b-bit MinHash.

Documents whose word shingles overlap by a given share are linked, and linked documents
form groups. Documents with equal shingle sets are one class and are handled once.
Candidates share a band of their signature. Of each signature only the low bits of the
minima travel with the candidates; counting the bits that agree, corrected for chance,
estimates the similarity and drops the clearly different. The rest are compared on their
full sets.

Pairs within a band are not listed. Every class is first compared with the lowest one in
each of its bands. That settles nearly every group. Where a band still holds classes of
different groups, those outside the lowest one's group are compared with the others, in blocks:
only links leave a block, never the pairs that were looked at.

Documents without words have no shingles and are linked with nothing. Rows with a null
id take no part. Rows that repeat an id are each judged by their own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unifold.llm.repeats import numbered_texts, stored
from unifold.llm.scan import WORD_PATTERN, slices
from unifold.llm.shingles import BANDS, KEPT_BITS, ROWS, band_hashes, low_bits, minima, set_digests, shingle_sets
from unifold.operators.graph import connected_components
from unifold.session import cut_lineage

_SIGNED = "id long, doc long, n_shingles long, digest array<long>, bands array<long>, bits array<long>"
_ERROR = 0.14  # four standard deviations of an estimate at a similarity of 0.8
_CHANCE = 0.5**KEPT_BITS
_LANES = BANDS * ROWS // 64
BLOCK = 512


def _lists(values: np.ndarray) -> pa.Array:
    bounds = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Shingle count, set digest, band hashes and packed low bits of (id, doc, text)."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            sets = shingle_sets(part.column("text"), words)
            sizes = np.array([len(own) for own in sets])
            some = np.flatnonzero(sizes)
            least = minima([sets[k] for k in some])
            bands = np.zeros((len(sets), BANDS), np.int64)
            bits = np.zeros((len(sets), KEPT_BITS * BANDS * ROWS // 64), np.int64)
            bands[some], bits[some] = band_hashes(least), low_bits(least)
            columns = [part.column("id"), part.column("doc"), pa.array(sizes, pa.int64()), _lists(np.stack(set_digests(sets), axis=1)), _lists(bands), _lists(bits)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "doc", "n_shingles", "digest", "bands", "bits"])

    return docs.mapInArrow(signed, _SIGNED)


def _estimate(a: Column, b: Column) -> Column:
    """Similarity from the low bits that agree; unrelated minima agree in one of 2**b cases."""
    same = F.lit(0)
    for lane in range(_LANES):
        alike = F.lit(-1).cast("long")
        for bit in range(KEPT_BITS):
            alike = alike.bitwiseAND(F.bitwise_not(a[bit * _LANES + lane].bitwiseXOR(b[bit * _LANES + lane])))
        same = same + F.bit_count(alike)
    return (same / F.lit(BANDS * ROWS) - _CHANCE) / (1 - _CHANCE)


def _may_match(percent: int) -> Column:
    """Whether the candidates a and b can reach the similarity, by size and by estimate."""
    size_a, size_b = F.col("a.n_shingles"), F.col("b.n_shingles")
    in_size = 100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b)
    return in_size & (_estimate(F.col("a.bits"), F.col("b.bits")) >= percent / 100 - _ERROR)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets are similar enough."""
    sides = pairs.join(sets.toDF("src", "first"), "src").join(sets.toDF("dst", "second"), "dst")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, bool)
            for k, (first, second) in enumerate(zip(batch.column("first"), batch.column("second"))):
                a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (first, second))
                common = len(a) + len(b) - len(np.union1d(a, b))
                linked[k] = 100 * common >= percent * (len(a) + len(b) - common)
            yield batch.select(["src", "dst"]).filter(pa.array(linked))

    return sides.select("src", "dst", "first", "second").mapInArrow(compared, "src long, dst long")


def _in_blocks(members: DataFrame, compare: Callable[[int, pa.StructArray, pa.StructArray], list], schema: str, *carried: str) -> DataFrame:
    """The pairs of numbers that ``compare`` finds for a band's classes outside its main group against all of the band."""
    one = F.struct("doc", "own", "n_shingles", "bands", "bits", *carried)
    members = members.withColumn("part", F.pmod(F.xxhash64("doc"), F.ceil(F.col("n") / BLOCK)))
    held = members.groupBy("band", "part").agg(F.collect_list(one).alias("held"))
    asked = members.where("own <> main").groupBy("band", F.col("part").alias("turn")).agg(F.collect_list(one).alias("asked"))
    names = [field.split()[0] for field in schema.split(", ")]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, asking, holding in zip(*(batch.column(name) for name in ("band", "asked", "held"))):
                found = np.array(compare(band.as_py(), asking.values, holding.values), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=names)

    blocks = asked.join(held, "band").repartition("band", "turn", "part").select("band", "asked", "held")
    return blocks.mapInArrow(compared, schema).distinct()


def _links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links from each class outside its band's main group to classes of other groups.

    Signatures are compared first. Only classes with a likely partner bring their full sets.
    """
    hopeful = _in_blocks(members, lambda *blocks: _with_partners(*blocks, percent), "band long, doc long")
    members = members.join(stored(hopeful, "likely-partners"), ["band", "doc"], "left_semi").join(sets, "doc")
    return _in_blocks(members, lambda *blocks: _linked(*blocks, percent), "src long, dst long", "shingles")


def _likely(band: int, asking: pa.StructArray, holding: pa.StructArray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of likely partners between two blocks of a band; pairs that share an earlier band are left to it."""

    def columns(rows: pa.StructArray) -> tuple[np.ndarray, ...]:
        lists = (np.asarray(rows.field(name).flatten()).reshape(len(rows), -1) for name in ("bands", "bits"))
        return np.asarray(rows.field("own")), np.asarray(rows.field("n_shingles")), *lists

    own, size, bands, bits = columns(holding)
    for k, (group, count, places, signature) in enumerate(zip(*columns(asking))):
        alike = ~(bits ^ signature).view(np.uint64).reshape(-1, KEPT_BITS, _LANES)
        same = np.bitwise_count(np.bitwise_and.reduce(alike, axis=1)).sum(1)
        likely = (same / (BANDS * ROWS) - _CHANCE) / (1 - _CHANCE) >= percent / 100 - _ERROR
        in_size = 100 * np.minimum(size, count) >= percent * np.maximum(size, count)
        others = np.flatnonzero(likely & in_size & (own != group))
        others = others[places[(bands[others] == places).argmax(1)] == band]
        if len(others):
            yield k, others


def _with_partners(band: int, asking: pa.StructArray, holding: pa.StructArray, percent: int) -> list[tuple[int, int]]:
    """(band, doc) of the classes on either side that have a likely partner on the other."""
    asked, held = np.asarray(asking.field("doc")), np.asarray(holding.field("doc"))
    found = set()
    for k, others in _likely(band, asking, holding, percent):
        found.update((int(asked[k]), *held[others].tolist()))
    return [(band, doc) for doc in found]


def _linked(band: int, asking: pa.StructArray, holding: pa.StructArray, percent: int) -> list[tuple[int, int]]:
    """The links between two blocks of a band, confirmed on full sets; the lower id comes first."""
    asked, held = np.asarray(asking.field("doc")), np.asarray(holding.field("doc"))
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in holding.field("shingles")]
    size = np.array([len(own) for own in sets])
    links = []
    for k, others in _likely(band, asking, holding, percent):
        whole = np.frombuffer(asking.field("shingles")[k].as_buffer(), np.uint64)
        theirs = np.concatenate([sets[other] for other in others])
        met = whole[np.minimum(np.searchsorted(whole, theirs), len(whole) - 1)] == theirs
        common = np.add.reduceat(met, np.cumsum(size[others]) - size[others], dtype=np.int64)
        linked = 100 * common >= percent * (size[others] + len(whole) - common)
        links += [tuple(sorted((int(asked[k]), int(other)))) for other in held[others[linked]]]
    return links


def _groups(source: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, doc, n_shingles, component) of (id, doc, text); ``component`` is the lowest doc of the group."""
    signed = stored(signatures(source, words), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("doc", "n_shingles", "bands", "bits")).alias("first"))
    classes = stored(classes.select("digest", "first.*"), "classes")

    entries = classes.select("doc", F.explode("bands").alias("band"))
    lowest = entries.groupBy("band").agg(F.min("doc").alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = stored(entries.join(lowest, "band"), "shared-bands")
    wanted = stored(shared.select("doc").distinct(), "compared-documents")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = [own.tobytes() for own in shingle_sets(part.column("text"), words)]
            yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(sets, pa.binary())], names=["doc", "shingles"])

    texts = source.where(F.col("text").rlike(WORD_PATTERN)).join(wanted, "doc", "left_semi").groupBy("doc").agg(F.min("text").alias("text"))
    sets = stored(texts.mapInArrow(full_sets, "doc long, shingles binary"), "shingle-sets")
    bits = classes.select("doc", "n_shingles", "bits")
    stars = shared.where("doc <> leader").select("leader", "doc").distinct()
    stars = stars.join(bits.alias("a"), F.col("a.doc") == F.col("leader")).join(bits.alias("b"), F.col("b.doc") == stars["doc"])
    stars = stars.where(_may_match(percent)).select(F.col("leader").alias("src"), F.col("b.doc").alias("dst"))
    links = cut_lineage(_confirmed(stars, sets, percent))
    groups = connected_components(links).select("node", "component")

    def labelled(df: DataFrame, column: str, label: str) -> DataFrame:
        found = df.join(groups.toDF(column, label), column, "left")
        return found.withColumn(label, F.coalesce(label, column))

    members = stored(labelled(labelled(shared, "doc", "own"), "leader", "main"), "band-members")
    apart = members.where("own <> main").select("band").distinct()
    members = members.join(apart, "band", "left_semi").join(classes.drop("digest"), "doc")
    more = cut_lineage(_links_between_groups(members, sets, percent))
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more)).select("node", "component")

    alone = signed.where("n_shingles = 0").select("id", "doc", "n_shingles", F.col("doc").alias("component"))
    found = signed.where("n_shingles > 0").select("id", "doc", "n_shingles", "digest").join(classes.select("digest", F.col("doc").alias("first")), "digest")
    return labelled(found, "first", "component").select("id", "doc", "n_shingles", "component").unionByName(alone)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    ``component_id`` is the lowest id among the documents that links lead to, and that
    document is the one kept. Documents are linked if the intersection of their sets of
    ``words``-word shingles is at least ``percent`` hundredths of the union.
    """
    source = numbered_texts(docs, key, text).where("doc is not null").select("id", "doc", "text")
    found = stored(_groups(source, words, percent).withColumnRenamed("component", "component_id"), "groups")
    further = found.where("doc <> id").select("component_id").distinct()
    if not further.isEmpty():
        # The lowest number of such a group need not be that of its lowest id.
        lowest = found.join(further, "component_id").groupBy("component_id").agg(F.min("id").alias("lowest"))
        found = found.join(lowest, "component_id", "left").withColumn("component_id", F.coalesce("lowest", "component_id"))
    return found.select(F.col("id").alias(key), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without the near-copies of a document with a lower id, with all columns."""
    rows = numbered_texts(docs)
    groups = _groups(rows.where("doc is not null").select("id", "doc", "text"), words, percent)
    copies = stored(groups.where("doc <> component").select("doc").distinct(), "near-copies")
    return rows.select("row", "doc").join(copies, "doc", "left_anti").select("row.*")
