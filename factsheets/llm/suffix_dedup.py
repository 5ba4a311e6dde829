"""Remove long passages that an earlier document already has, byte by byte.

Every byte inside a string of 50 bytes that also starts in a document with a
smaller id is removed.  Comparing all suffixes of a corpus in one sort would
move every byte 50 times, so suffixes are grouped first: the smallest hash of
a 20-byte part is the same in equal strings, and only groups that several
documents share go on.  Suffixes of a group are then sorted by polynomial
hashes of their first 50 bytes, which prefix sums give in one step each, and
neighbours in that order are compared byte by byte to rule out collisions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsheets.llm.text import SLICE, in_chunks, mix, power_tables

SPAN = 50
PART = 20  # bytes of the parts whose smallest hash groups the suffixes


class Runs(NamedTuple):
    """Runs of consecutive suffixes with one group key, in order of position."""

    key: np.ndarray
    start: np.ndarray  # position of the first suffix
    count: np.ndarray  # number of suffixes
    content: np.ndarray  # hash of all bytes of the run


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums, down


def suffix_runs(data: np.ndarray, ends: np.ndarray) -> Runs:
    """The runs of all suffixes of at least ``SPAN`` bytes; documents end at ``ends``."""
    found = []
    begins = np.concatenate(([0], ends[:-1])).astype(np.int64)
    for at in range(0, max(len(data) - SPAN + 1, 0), SLICE):
        part = data[at : at + SLICE + SPAN - 1]
        n = len(part) - SPAN + 1
        sums, down = _sums(part)
        least = mix((sums[PART:] - sums[:-PART]) * down[: len(part) - PART + 1])
        width = 1
        while width < SPAN - PART + 1:
            step = min(width, SPAN - PART + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        # No suffix may reach into the next document.
        edge = np.zeros(n + 1, np.int32)
        near = (ends > at) & (begins < at + n + SPAN)
        np.add.at(edge, np.clip(np.maximum(begins, ends - SPAN + 1)[near] - at, 0, n), 1)
        np.add.at(edge, np.clip(ends[near] - at, 0, n), -1)
        whole = np.cumsum(edge[:n]) == 0
        change = np.flatnonzero((least[1:n] != least[: n - 1]) | (whole[1:] != whole[:-1])) + 1
        starts = np.concatenate(([0], change))
        counts = np.diff(starts, append=n)
        kept = whole[starts]
        starts, counts = starts[kept], counts[kept]
        content = mix((sums[starts + counts + SPAN - 1] - sums[starts]) * down[starts] + counts.astype(np.uint64))
        # Minima are small numbers; mixing spreads them evenly over the buckets.
        found.append(Runs(mix(least[starts]), starts + at, counts, content))
    if not found:
        return Runs(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    return Runs(*(np.concatenate(x) for x in zip(*found)))


class Chunk:
    """The documents of one chunk, joined in order of their ids."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("doc")
        self.docs = table["doc"].to_numpy()
        texts = [t or b"" for t in table["text"].to_pylist()]
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.ends = np.cumsum(self.lengths)
        self.text = b"".join(texts)
        self.data = np.frombuffer(self.text, np.uint8)
        self.runs = suffix_runs(self.data, self.ends)
        self.owner = np.searchsorted(self.ends, self.runs.start, side="right")

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct group keys in order, whether several documents of the chunk have each, and the key of each run."""
        order = np.argsort(self.runs.key, kind="stable")
        keys, owners = self.runs.key[order], self.owner[order]
        new = np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]))
        number = np.empty(len(keys), np.int64)
        number[order] = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        if not len(first):
            return keys, new, number
        return keys[first], np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first), number

    def shared(self, bits: dict[int, bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs whose key other documents have too; the first run of each distinct content; which one each run equals."""
        keys, _, number = self.keys()
        borders = _borders(keys, buckets)
        common = np.zeros(len(keys), bool)
        for bucket, packed in bits.items():
            a, b = borders[bucket], borders[bucket + 1]
            common[a:b] = np.unpackbits(np.frombuffer(packed, np.uint8), count=b - a).astype(bool)
        chosen = np.flatnonzero(common[number])
        # By key first, so that the runs of a bucket stand together.
        order = np.lexsort((self.runs.content[chosen], self.runs.key[chosen]))
        key, content = self.runs.key[chosen][order], self.runs.content[chosen][order]
        new = np.concatenate((np.ones(min(len(key), 1), bool), (key[1:] != key[:-1]) | (content[1:] != content[:-1])))
        equal = np.empty(len(chosen), np.int64)
        equal[order] = np.cumsum(new) - 1
        return chosen, chosen[order[new]], equal


def _borders(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket, an equal range of key values, begins and ends among sorted ``keys``."""
    firsts = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.concatenate(([0], np.searchsorted(keys, firsts), [len(keys)])).astype(np.int64)


def _list_keys(buckets: int):
    def run(table: pa.Table) -> pa.Table:
        keys, several, _ = Chunk(table).keys()
        borders, chunk = _borders(keys, buckets), table["chunk"][0].as_py()
        rows = [
            {"bucket": b, "chunk": chunk, "items": keys[x:y].tobytes(), "flags": np.packbits(several[x:y]).tobytes()}
            for b, (x, y) in enumerate(zip(borders[:-1], borders[1:]))
            if y > x
        ]
        return pa.Table.from_pylist(rows, KEYS)

    return run


KEYS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("items", pa.binary()), ("flags", pa.binary())])
ANSWERS = pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), ("common", pa.binary()), ("lowest", pa.binary())])
PASSAGES = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("text", pa.binary())])


def _find_common(table: pa.Table) -> pa.Table:
    """Which keys of one bucket belong to several documents, for each chunk as one bit per key."""
    lists = [np.frombuffer(x, np.uint64) for x in table["items"].to_pylist()]
    several = [np.unpackbits(np.frombuffer(f, np.uint8), count=len(k)).astype(bool) for f, k in zip(table["flags"].to_pylist(), lists)]
    every = np.sort(np.concatenate([*lists, *(k[s] for k, s in zip(lists, several))]))
    common = np.unique(every[1:][every[1:] == every[:-1]])
    rows = [
        {"chunk": chunk, "bucket": bucket, "common": np.packbits(np.isin(keys, common, assume_unique=True)).tobytes()}
        for chunk, bucket, keys in zip(table["chunk"].to_pylist(), table["bucket"].to_pylist(), lists)
    ]
    return pa.Table.from_pylist(rows, ANSWERS)


def _list_passages(key_buckets: int, buckets: int):
    """The distinct shared runs of a chunk with their text and first document."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.Table.from_pylist([], PASSAGES)
        chunk = Chunk(docs)
        _, first, _ = chunk.shared(dict(zip(answers["bucket"].to_pylist(), answers["common"].to_pylist())), key_buckets)
        borders, rows = _borders(chunk.runs.key[first], buckets), []
        for bucket, (x, y) in enumerate(zip(borders[:-1], borders[1:])):
            if y > x:
                own = first[x:y]
                starts, counts = chunk.runs.start[own], chunk.runs.count[own]
                text = b"".join([chunk.text[a : a + n + SPAN - 1] for a, n in zip(starts.tolist(), counts.tolist())])
                ids = chunk.docs[chunk.owner[own]].astype(np.int64)
                number = docs["chunk"][0].as_py()
                rows.append({"bucket": bucket, "chunk": number, "docs": ids.tobytes(), "counts": counts.astype(np.int32).tobytes(), "text": text})
        return pa.Table.from_pylist(rows, PASSAGES)

    return run


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each run, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def lowest_owners(data: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each suffix at ``starts`` (ascending) the smallest owner of any suffix with the same first ``SPAN`` bytes."""
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(data), SLICE):
        sums, down = _sums(data[at : at + SLICE + SPAN])
        a, b = np.searchsorted(starts, (at, at + SLICE))
        own = starts[a:b] - at
        hashes[a:b] = (sums[own + SPAN] - sums[own]) * down[own]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    same = hashes[1:] == hashes[:-1]
    strings = np.lib.stride_tricks.sliding_window_view(data, SPAN)
    for at in range(0, len(same), 1 << 18):
        pairs = np.flatnonzero(same[at : at + (1 << 18)]) + at
        if (strings[starts[order[pairs]]] != strings[starts[order[pairs + 1]]]).any():
            # Different strings with one hash: sort by the bytes themselves.
            known: dict[bytes, int] = {}
            keys = [data[s : s + SPAN].tobytes() for s in starts.tolist()]
            for k, owner in zip(keys, owners.tolist()):
                known[k] = min(owner, known.get(k, owner))
            return np.array([known[k] for k in keys], np.int64)
    first = np.flatnonzero(np.concatenate(([True], ~same)))
    result = np.empty(len(starts), np.int64)
    result[order] = np.repeat(np.minimum.reduceat(owners[order], first), np.diff(first, append=len(starts)))
    return result


def _compare(table: pa.Table) -> pa.Table:
    """For every suffix in a bucket's passages, the first document that has its 50 bytes."""
    counts = [np.frombuffer(x, np.int32).astype(np.int64) for x in table["counts"].to_pylist()]
    docs = np.concatenate([np.frombuffer(x, np.int64) for x in table["docs"].to_pylist()])
    data = np.frombuffer(b"".join(table["text"].to_pylist()), np.uint8)
    every = np.concatenate(counts)
    begins = np.cumsum(every + SPAN - 1) - (every + SPAN - 1)
    lowest = lowest_owners(data, _spread(begins, every), np.repeat(docs, every))
    parts = np.split(lowest, np.cumsum([c.sum() for c in counts])[:-1])
    rows = [
        {"chunk": chunk, "bucket": bucket, "lowest": part.tobytes()} for chunk, bucket, part in zip(table["chunk"].to_pylist(), table["bucket"].to_pylist(), parts)
    ]
    return pa.Table.from_pylist(rows, ANSWERS)


def _cut(buckets: int, with_text: bool):
    """Remove what earlier documents have from the documents of a chunk."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        rows: list[dict] = []
        if docs.num_rows:
            chunk = Chunk(docs)
            answered = sorted(answers.to_pylist(), key=lambda r: r["bucket"])
            bits = {r["bucket"]: r["common"] for r in answered if r["common"] is not None}
            chosen, first, equal = chunk.shared(bits, buckets)
            lowest = np.frombuffer(b"".join(r["lowest"] for r in answered if r["lowest"] is not None), np.int64)
            counts = chunk.runs.count[chosen]
            begins = np.cumsum(chunk.runs.count[first]) - chunk.runs.count[first]
            known = lowest[_spread(begins[equal], counts)] < np.repeat(chunk.docs[chunk.owner[chosen]], counts)
            hit = _spread(chunk.runs.start[chosen], counts)[known]
            # Suffixes start once each, so plain indexing counts them right.
            edge = np.zeros(len(chunk.data) + 1, np.int32)
            edge[hit] += 1
            edge[hit + SPAN] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            for doc, end, length in zip(chunk.docs.tolist(), chunk.ends.tolist(), chunk.lengths.tolist()):
                own = gone[end - length : end]
                kept = chunk.data[end - length : end][~own].tobytes()
                spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[:1].sum())
                row = {"doc": doc, "n_bytes": length, "n_removed": length - len(kept), "n_spans": spans, "kept_sha256": hashlib.sha256(kept).hexdigest()}
                rows.append(row | {"kept": kept if with_text else None})
        kinds = [("doc", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
        return pa.Table.from_pylist(rows, pa.schema([*kinds, ("kept_sha256", pa.string()), ("kept", pa.binary())]))

    return run


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_text: bool = True) -> DataFrame:
    """Each document without the passages of earlier ones: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    Texts are UTF-8 bytes and ``kept`` is what remains (null without
    ``with_text``; a cut may fall inside a character).  Overlapping repeats
    are one span.  Everything is judged on the input: a passage counts as
    known even where the earlier document loses it too.  Repeats within one
    document stay.  Null counts as empty; ids must be unique and not null.
    """
    texts = in_chunks(docs.select(F.col(doc_id).cast("long").alias("doc"), F.encode(F.col(text), "UTF-8").alias("text")), "doc")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_buckets = max(1, buckets // 2)  # keys take much less room than passages, and each chunk lists every bucket
    answers, passages = "chunk int, bucket int, common binary, lowest binary", "bucket int, chunk int, docs binary, counts binary, text binary"
    keys = texts.groupBy("chunk").applyInArrow(_list_keys(key_buckets), "bucket int, chunk int, items binary, flags binary")
    common = keys.groupBy("bucket").applyInArrow(_find_common, answers)
    found = texts.groupBy("chunk").cogroup(common.groupBy("chunk")).applyInArrow(_list_passages(key_buckets, buckets), passages)
    lowest = found.groupBy("bucket").applyInArrow(_compare, answers)
    cut = texts.groupBy("chunk").cogroup(common.unionByName(lowest).groupBy("chunk"))
    result = cut.applyInArrow(_cut(key_buckets, with_text), "doc long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return result.withColumnRenamed("doc", doc_id)
