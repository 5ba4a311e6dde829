"""Benchmark decontamination by winnowing: which documents contain passages of a benchmark.

The words of every item are compared in windows of 13.  Comparing every
window of a corpus would be wasteful, so both sides are reduced to
fingerprints first: of each run of consecutive 10-word hashes that fits in
one window, only the smallest is kept.  Two texts that share a window of 13
words share that smallest hash too, so joining fingerprints misses nothing.
Documents with a common fingerprint are then compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factsheets.llm.text import ascii_lower
from factsheets.session import materialize

WINDOW = 13
GRAM = 10
MIN_SHARE = 20  # contaminated: at least one word in this many is hit

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _windows(df: DataFrame, sizes: list[int]) -> DataFrame:
    """One row per run of consecutive words of each size: adds ``size`` and ``at``, its first position from 0.

    One row per place lets Spark compile the hashing of the words below it,
    which is many times faster than functions over arrays.
    """
    n = F.size("words")
    starts = [F.when(n >= s, F.sequence(F.lit(0), n - s)).otherwise(F.array().cast("array<int>")) for s in sizes]
    rows = [df.select("*", F.lit(s).alias("size"), F.explode(x).alias("at")) for s, x in zip(sizes, starts)]
    return reduce(DataFrame.unionByName, rows)


def _fingerprint(size: int, gram: int) -> Column:
    """The smallest hash of ``gram`` consecutive words in the window of ``size`` words at ``at``."""
    gram = min(gram, size)
    grams = [F.xxhash64(F.slice("words", F.col("at") + i + 1, gram)) for i in range(size - gram + 1)]
    return F.least(*grams) if len(grams) > 1 else grams[0]


def _fingerprints(df: DataFrame, sizes: list[int], gram: int) -> DataFrame:
    """``df`` (with ``words`` or hashes of words) once per window, with ``size`` and ``fingerprint``."""
    rows = [_windows(df, [s]).withColumn("fingerprint", _fingerprint(s, gram)) for s in sizes]
    return reduce(DataFrame.unionByName, rows)


def _word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW,
    gram: int = GRAM,
) -> DataFrame:
    """Every document with its overlap: ``doc_id, n_words, n_hit, items, contaminated``.

    ``n_hit`` counts the words inside any shared window, ``items`` lists the
    items with such windows (as sorted strings).  An item shorter than a
    window is one window; an item without words matches nothing.  Contaminated
    documents have at least a twentieth of their words inside such windows.
    Null and empty texts have no words and are clean, and so are all documents
    if the benchmark has no words.
    """
    items = materialize(
        benchmark.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0),
        "benchmark-words",
    )
    items = items.withColumn("whole", F.least(F.size("words"), F.lit(window)))
    # At most ``window`` different numbers, whatever the benchmark holds.
    sizes = sorted(r[0] for r in items.select("whole").distinct().collect()) or [window]
    texts = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))

    hashed = items.select("whole", _word_hashes(F.col("words")).alias("words"))
    marks = materialize(_fingerprints(hashed, sizes, gram).where("size = whole").select("size", "fingerprint").distinct(), "benchmark-prints")
    prints = _fingerprints(texts.select("doc", _word_hashes(words(F.col("text"))).alias("words")), sizes, gram)
    candidates = materialize(
        prints.select("doc", "size", "fingerprint").join(marks, ["size", "fingerprint"], "left_semi").select("doc").distinct(), "benchmark-candidates"
    )

    # Windows of the few documents with a common fingerprint, word by word.
    passage = F.array_join(F.slice("words", F.col("at") + 1, F.col("size")), " ")
    known = materialize(_windows(items, sizes).where("size = whole").select("item", "size", passage.alias("passage")).distinct(), "benchmark-passages")
    near = texts.join(candidates, "doc", "left_semi").select("doc", words(F.col("text")).alias("words"))
    hits = _windows(near, sizes).select("doc", "at", "size", passage.alias("passage")).join(known, ["size", "passage"])
    # Overlapping windows extend each other: every word counts once.
    found = hits.groupBy("doc").agg(F.collect_set(F.struct("at", "size")).alias("windows"), F.collect_set("item").alias("items"))
    covered = F.array_distinct(F.flatten(F.transform("windows", lambda w: F.sequence(w["at"], w["at"] + w["size"] - 1))))
    found = found.select("doc", F.size(covered).cast("long").alias("n_hit"), F.array_sort("items").alias("items"))

    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        texts.select("doc", F.size(words(F.col("text"))).cast("long").alias("n_words"))
        .join(found, "doc", "left")
        .select(
            F.col("doc").alias(doc_id),
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (n_hit * MIN_SHARE >= F.col("n_words"))).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents; all columns stay as they are."""
    found = materialize(benchmark_overlap(docs, benchmark, doc_id, text=text).where("contaminated").select(doc_id), "contaminated")
    return docs.join(found, doc_id, "left_anti")
