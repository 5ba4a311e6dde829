"""Column expressions and numpy helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, LOWER)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` reads it in a lambda."""
    return F.transform(F.array(value), lambda x: use(x))[0]


CHUNKS_PER_PARTITION = 3


def in_chunks(df: DataFrame, key: str, at_least: int = 0) -> DataFrame:
    """``df`` shuffled once by ``chunk``, a number that follows from ``key``.

    A chunk is what one Python call holds in memory; ``spark.sql.shuffle.partitions``
    sets their number, unless the caller knows that the data need more.  Grouping by ``chunk`` afterwards needs no further
    shuffle, and several uses in one query share this one.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.pmod(F.xxhash64(key), F.lit(max(CHUNKS_PER_PARTITION * n, at_least))).cast("int")
    return df.withColumn("chunk", chunk).repartition(n, "chunk")


FILTER_WORDS = 1 << 18  # of 64 bits each: 2 MB, however many ids there are


def _marked(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``df`` with ``__marked``: false where ``key`` is surely not among ``ids``, true for all others.

    A bit filter of fixed size is broadcast instead of the ids, so no row of
    ``df`` is shuffled.  The fuller the filter, the more rows are true by chance.
    """
    place = F.pmod(F.xxhash64(key), F.lit(64 * FILTER_WORDS))
    bit = F.pmod(place, F.lit(64)).cast("int")
    word = F.floor(place / 64).cast("int")
    ones = ids.select(word.alias("__word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("one"))
    words = ones.groupBy("__word").agg(F.bit_or("one").alias("__bits"))
    met = df.withColumns({"__word": word, "__bit": bit}).join(F.broadcast(words), "__word", "left")
    marked = F.coalesce(F.getbit("__bits", "__bit") == 1, F.lit(False))
    return met.withColumn("__marked", marked).drop("__word", "__bit", "__bits")


def perhaps_among(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """All rows whose ``key`` is among ``ids`` (a column of the same name), and a few others by chance."""
    return _marked(df, key, ids).where("__marked").drop("__marked")


def without_ids(df: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows whose ``key`` is not among ``ids``; only rows that a bit filter leaves in doubt are joined."""
    marked = _marked(df, key, ids)
    doubtful = marked.where("__marked").drop("__marked").join(ids, key, "left_anti")
    return marked.where("NOT __marked").drop("__marked").unionByName(doubtful)


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts in parts of a thousand, which bounds the memory of what is computed from them."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield batch.slice(at, 1000)


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


# Polynomial hashing modulo 2**64: the hash of any part of a text follows from
# the prefix sums at its ends, so all words of a text are hashed at once.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE = 1 << 20  # bytes of a long text hashed at a time; bounds the memory of one step
WORDS_SLICE = 1 << 18  # the same where words are hashed, which needs several arrays as long
_UP = np.empty(0, np.uint64)
_DOWN = np.empty(0, np.uint64)

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += 32
_FOLDED += 1


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = powers(BASE, 2 * n), powers(INVERSE, 2 * n)
    return _UP, _DOWN


def _slices(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[int]]]:
    """Texts in groups of about ``WORDS_SLICE`` bytes; longer ones are cut at blanks."""
    parts, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        at = 0
        while True:
            end = len(text)
            if end - at > WORDS_SLICE:
                end = next((i for i in range(at + WORDS_SLICE, len(text)) if _BLANK[text[i]]), len(text))
            parts.append(text[at:end])
            owners.append(owner)
            size += end - at
            at = end
            if size >= WORDS_SLICE:
                yield parts, owners
                parts, owners, size = [], [], 0
            if at >= len(text):
                break
    if parts:
        yield parts, owners


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all blank-separated words, A-Z in lower case, and the number of words per text."""
    found, counts = [], np.zeros(len(texts), np.int64)
    for parts, owners in _slices(texts):
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        blank = _BLANK[data]
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        if not blank[0]:
            edges = np.concatenate(([0], edges))
        starts, ends = edges[::2], edges[1::2]
        up, down = power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_FOLDED[data] * up[: len(data)], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * down[starts]))
        borders = np.cumsum([len(p) + 1 for p in parts])
        np.add.at(counts, np.array(owners), np.diff(np.searchsorted(starts, borders), prepend=0))
    return (np.concatenate(found) if found else np.empty(0, np.uint64)), counts
