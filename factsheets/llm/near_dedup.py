"""Near-duplicate documents by MinHash with circulant permutations.

A document is the set of its 5-word shingles.  One permutation scatters the
shingles, a second one, shifted a step further for every coordinate, gives all
coordinates of the signature.  Documents that agree on a band of coordinates
are compared on their full sets, and linked documents form components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factsheets.llm.text import hashed_words, in_parts, mix, perhaps_among, without_ids
from factsheets.session import materialize

SHINGLE = 5
BANDS, ROWS = 20, 5  # a pair at 0.85 shares no band once in 100,000 times
SHIFT = np.uint64(0xD1342543DE82EF95)
PERCENT = 85
PARITIES = 4  # 64-bit words


def shingle_sets(texts: list[bytes], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after another, and their number per text."""
    words, counts = hashed_words(texts)
    at, sets = 0, []
    with np.errstate(over="ignore"):
        factors = [np.uint64(pow(0xA0761D6478BD642F, i + 1, 1 << 64)) for i in range(size)]
        for n in counts.tolist():
            own = words[at : at + n]
            at += n
            span = min(n, size)
            if n:
                joined = own[: n - span + 1] * factors[0]
                for i in range(1, span):
                    joined += own[i : n - span + 1 + i] * factors[i]
                own = np.unique(mix(joined + np.uint64(span)))
            sets.append(own)
    return (np.concatenate(sets) if sets else words), np.array([len(s) for s in sets], np.int64)


def band_hashes(values: np.ndarray, sizes: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One hash per band and set (sets must not be empty): array of (sets, bands)."""
    ends = np.cumsum(sizes)
    result = np.zeros((len(sizes), bands), np.uint64)
    first = 0
    while first < len(sizes):  # a few sets at a time stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + (1 << 16))))
        begin = int(ends[first - 1]) if first else 0
        scattered = mix(values[begin : ends[last - 1]].copy())
        starts = np.concatenate(([0], ends[first : last - 1] - begin))
        for band in range(bands):
            joined = np.zeros(last - first, np.uint64)
            for _ in range(rows):
                scattered -= SHIFT
                permuted = scattered * np.uint64(0xE7037ED1A0B428DB)
                permuted ^= permuted >> np.uint64(32)
                permuted *= np.uint64(0x8EBC6AF09C88C6E3)
                joined = mix(joined + np.minimum.reduceat(permuted, starts))
            result[first:last, band] = joined
        first = last
    return result


def parities(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``PARITIES`` words per set: each bit tells whether an odd number of members falls on it.

    Two sets differ in at least as many members as their parities in bits.
    """
    bits = np.uint64(1) << (values & np.uint64(63))
    word = (values >> np.uint64(6)) % np.uint64(PARITIES)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == i, bits, np.uint64(0)), starts) for i in range(PARITIES)], axis=1)


def _lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists of signed numbers."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.view(np.int64).ravel()))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        values, sizes = shingle_sets([t or b"" for t in batch[1].to_pylist()])
        some = np.flatnonzero(sizes)
        starts = (np.cumsum(sizes) - sizes)[some]
        keys = np.zeros((len(sizes), 2), np.uint64)
        bands = np.zeros((len(sizes), BANDS), np.uint64)
        odd = np.zeros((len(sizes), PARITIES), np.uint64)
        if len(some):
            keys[some, 0] = np.add.reduceat(values, starts)
            keys[some, 1] = np.add.reduceat(mix(values + SHIFT), starts)
            bands[some] = band_hashes(values, sizes[some])
            odd[some] = parities(values, starts)
        columns = [batch[0], pa.array(sizes), *(pa.array(keys[:, i].copy().view(np.int64)) for i in (0, 1)), _lists(bands), _lists(odd)]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "n", "key", "key2", "bands", "odd"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        values, sizes = shingle_sets([t or b"" for t in batch[1].to_pylist()])
        parts = [x.tobytes() for x in np.split(values, np.cumsum(sizes)[:-1])]
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(parts, pa.binary())], ["doc", "members"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        values, sizes = shingle_sets([t or b"" for t in batch[1].to_pylist()])
        docs = np.repeat(batch[0].to_numpy(), sizes)
        yield pa.RecordBatch.from_arrays([pa.array(docs), pa.array(values.view(np.int64))], ["of", "shingle"])


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["members_a"], batch["members_b"]):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = np.concatenate((a, b))
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``a, b``: each node with the smallest node it can reach, ``node, component``.

    Alternately joins every node's larger and smaller neighbours to its
    smallest one; the number of rounds grows with the logarithm of a path.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nothing = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = materialize(small.where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == nothing:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
        nothing = state


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Every document with its group: ``doc_id, n_shingles, component_id, kept``.

    Words are separated by ASCII white space and compared with A-Z in lower
    case; a text of one to four words is a single shingle.  Documents are
    linked if their sets share ``percent`` of their union; ``component_id`` is
    the smallest id reachable over links, and that document is kept.  Null and
    blank texts have no shingles and are linked with nothing.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), F.encode(F.col(text), "UTF-8").alias("text"))
    signed = materialize(texts.mapInArrow(_signatures, "doc long, n long, key long, key2 long, bands array<long>, odd array<long>"), "signatures")
    # Equal sets are one class, however many copies there are.
    some = signed.where("n > 0")
    first = some.groupBy("key", "key2", "n").agg(F.min("doc").alias("of"), F.min_by("bands", "doc").alias("bands"), F.min_by("odd", "doc").alias("odd"))
    classes = materialize(first, "classes")
    members = materialize(classes.select("of", "n", F.posexplode("bands").alias("band", "hash")), "bands")
    shared = members.groupBy("band", "hash").agg(F.min("of").alias("low"), F.count("*").alias("size")).where("size > 1")
    # Most bands belong to one document only and play no further part.
    members = materialize(members.join(shared.drop("size"), ["band", "hash"]), "shared-bands")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` that are similar enough, by their full sets."""
        needed = materialize(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "needed")
        # A few sets too many do no harm: the joins below leave them out.
        sets = materialize(perhaps_among(texts, "doc", needed).mapInArrow(_sets, "doc long, members binary"), "sets")
        left = sets.select(F.col("doc").alias("a"), F.col("members").alias("members_a"))
        right = sets.select(F.col("doc").alias("b"), F.col("members").alias("members_b"))
        return materialize(pairs.join(left, "a").join(right, "b").select("a", "b", "members_a", "members_b").mapInArrow(_similar(percent), "a long, b long"), "similar")

    def alike(a: str, b: str) -> Column:
        """Whether sets of these sizes can be similar enough at all."""
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    # First every member of a band's group is compared with the smallest one ...
    lowest = classes.select(F.col("of").alias("low"), F.col("n").alias("n_low"))
    stars = members.where("of != low").select("low", "of", "n").distinct()
    tried = materialize(stars.join(lowest, "low").where(alike("n", "n_low")).select(F.col("low").alias("a"), F.col("of").alias("b")), "pairs")
    links = linked(tried)

    # ... then documents that share a band and are still apart.  Comparing all
    # of them would grow with the square of a group, so they must also share one
    # of their rarest shingles: of two similar sets of which one has n members,
    # the first n - 0.85 n + 1 members in any common order have one in common.
    named = members.join(components(links).withColumnRenamed("node", "of"), "of", "left").withColumn("component", F.coalesce("component", "of"))
    groups = named.groupBy("band", "hash").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    loose = named.join(groups.select("band", "hash"), ["band", "hash"]).select("of", "n", "component").distinct()
    apart = materialize(loose.join(classes.select("of", "odd"), "of"), "apart")
    members_of = perhaps_among(texts, "doc", apart.select(F.col("of").alias("doc"))).mapInArrow(_members, "of long, shingle long")
    shingles = materialize(members_of, "shingles")
    # Shingles of one document only come first in that order; they need no place, only counting.
    several = shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1"), "shingle")
    own = Window.partitionBy("of")
    ranked = several.withColumn("rank", F.row_number().over(own.orderBy("df", "shingle"))).withColumn("several", F.count("*").over(own))
    placed = ranked.join(apart, "of").withColumn("at", F.col("n") - F.col("several") + F.col("rank"))
    first = placed.where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * percent / 100) + 1)
    rare = materialize(first.select("shingle", "at", "of", "n", "odd", "component"), "rare-shingles")
    # Members of a shingle's largest component need no comparison with each other.
    main = rare.groupBy("shingle", "component").agg(F.count("*").alias("size")).groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    other = rare.join(main, "shingle").where("component != main").select("shingle", *[F.col(c).alias(f"{c}_x") for c in ("at", "of", "n", "odd", "component")])
    # At the first shingle that two sets share, in that order, only what follows can be
    # common too; and they differ in no fewer members than their parities in bits.
    total = F.col("n") + F.col("n_x")
    reachable = (F.least(F.col("n") - F.col("at"), F.col("n_x") - F.col("at_x")) + 1) * (100 + percent) >= total * percent
    differ = sum((F.bit_count(F.col("odd")[i].bitwiseXOR(F.col("odd_x")[i])) for i in range(PARITIES)), F.lit(0))
    close = differ * (100 + percent) <= total * (100 - percent)
    met = rare.join(other, "shingle").where((F.col("component") != F.col("component_x")) & alike("n", "n_x") & reachable & close)
    more = met.select(F.least("of", "of_x").alias("a"), F.greatest("of", "of_x").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    groups = components(links.unionByName(linked(materialize(more, "pairs"))))

    component = F.coalesce("component", "of")
    named = classes.join(groups.withColumnRenamed("node", "of"), "of", "left").select("key", "key2", "n", component.alias("component"))
    return (
        signed.select("doc", "n", "key", "key2")
        .join(named, ["key", "key2", "n"], "left")
        .select(
            F.col("doc").alias(doc_id),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "doc").alias("component_id"),
            (F.coalesce("component", "doc") == F.col("doc")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; all columns stay."""
    others = materialize(near_duplicates(docs, doc_id, text, percent).where("not kept").select(doc_id), "near-duplicates")
    return without_ids(docs, doc_id, others)
