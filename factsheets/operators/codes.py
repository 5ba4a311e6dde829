"""Name-to-code mapping against the code book, and what it does not know.

The code book lists, per kind (``stat``, ``country``, ``currency``), the
exact names that factsheets print and their codes.  A row with an ordinal
is *registered*: its series belong to every fund's registry.  A row without
one is *mapped only*.  A name missing from the code book is *unmapped* and
gets a three-character fallback code, which can collide with another
name's code.

The code book is a small, fixed vocabulary, which Spark broadcasts by its
size, so the mapping joins do not shuffle the observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factsheets.functions import text as T

EXPOSURE_KINDS = ("country", "currency")


def map_names(names: DataFrame, code_book: DataFrame) -> DataFrame:
    """Add ``code``, ``in_map`` and ``registered`` to rows with ``kind, name``.

    ``code`` is the code book's code for exactly this kind and name, else
    the fallback code; ``in_map`` says whether the code book has the name,
    ``registered`` whether that row has an ordinal.
    """
    book = code_book.select(
        "kind", "name", F.col("code").alias("book_code"), F.col("ordinal").isNotNull().alias("book_registered")
    )
    return (
        names.join(book, ["kind", "name"], "left")
        .withColumn("code", F.coalesce(F.col("book_code"), T.fallback_code(F.col("name"))))
        .withColumn("in_map", F.col("book_code").isNotNull())
        .withColumn("registered", F.coalesce(F.col("book_registered"), F.lit(False)))
        .drop("book_code", "book_registered")
    )


def map_codes(found: DataFrame, code_book: DataFrame) -> DataFrame:
    """Codes for names of every kind: :func:`map_names`, where statistics
    labels missing from the code book get no code and are dropped."""
    mapped = map_names(found, code_book)
    return mapped.where((F.col("kind") != "stat") | F.col("in_map"))


def registered_codes(code_book: DataFrame) -> DataFrame:
    """Distinct ``kind, code`` pairs that have a registered series."""
    return code_book.where(F.col("ordinal").isNotNull()).select("kind", "code").distinct()


def map_stats(stats: DataFrame, code_book: DataFrame) -> DataFrame:
    """Statistics whose label equals a code-book stat name, with ``stat_code``.

    Other labels are dropped without a report.
    """
    book = code_book.where(F.col("kind") == "stat").select(F.col("name"), F.col("code").alias("stat_code"))
    return stats.join(book, "name", "inner")


def resolve_code_collisions(mapped: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document, kind and code when several names share a code.

    The name whose first valid row comes latest wins, with its values;
    ``n_names`` counts the names that share the code, and ``names`` lists
    them in ascending order.
    """
    return mapped.groupBy(*keep, "kind", "code").agg(
        F.max_by("name", "first_pos").alias("name"),
        F.max_by("value", "first_pos").alias("value"),
        F.max_by("bench", "first_pos").alias("bench"),
        F.count(F.lit(1)).alias("n_names"),
        F.array_sort(F.collect_list("name")).alias("names"),
    )


def unregistered(mapped: DataFrame, code_book: DataFrame) -> DataFrame:
    """Rows whose ``kind, code`` has no registered code-book row."""
    return mapped.join(registered_codes(code_book), ["kind", "code"], "left_anti")


def detect_new_measures(mapped: DataFrame, code_book: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Names whose series are not registered, as an analyst must review them.

    A name is new when no registered code-book row of its kind has its code.
    It is reported unless an unmapped name of the same document and kind
    with the same code has an earlier first position, so of two unmapped
    names sharing a fallback code only the first is reported.  Mapped-only
    names never suppress another name.

    The window's partition key starts with the document, whose names are
    few; no partition grows with the corpus.
    """
    new = unregistered(mapped, code_book)
    group = Window.partitionBy(*keep, "kind", "code")
    first_unmapped = F.min(F.when(~F.col("in_map"), F.col("first_pos"))).over(group)
    return new.withColumn("_first_unmapped", first_unmapped).where(
        F.col("_first_unmapped").isNull() | (F.col("first_pos") <= F.col("_first_unmapped"))
    ).drop("_first_unmapped")


def comparable(name: Column) -> Column:
    """A name as its spelling is compared: lower case, runs of white space as one space, ends stripped."""
    return T.strip(F.lower(F.regexp_replace(name, f"[{T.WHITE_SPACE}]+", " ")))


def _letter_counts(text: Column) -> Column:
    """How often each of 16 classes of characters occurs; one edit changes the counts by at most 2 in all."""
    classes = ["ab", "cd", "e", "fg", "hi", "jkl", "m", "n", "o", "pq", "r", "s", "t", "uvw", "xyz", " "]
    return F.array(*(F.length(text) - F.length(F.translate(text, c, "")) for c in classes))


def suggest_name_matches(names: DataFrame, code_book: DataFrame) -> DataFrame:
    """The known names closest in spelling to each unknown one, for review.

    ``kind, name, suggested_name, code, distance`` for every ``kind, name`` that
    the code book lacks: all code-book names of its kind at the least edit
    distance, ignoring case and the length of white-space runs.

    The vocabulary travels as one list per kind.  Each name runs through it,
    best bound first, and the distance is worked out only where length and
    letters allow one as small as the best so far, so pairs never become rows.
    """
    unknown = names.select("kind", "name").distinct().join(code_book.select("kind", "name"), ["kind", "name"], "left_anti")
    known = code_book.where(F.col("kind").isin(*EXPOSURE_KINDS)).select("kind", "name", "code", comparable(F.col("name")).alias("text"))
    entry = F.struct("text", "name", "code", _letter_counts(F.col("text")).alias("letters"))
    vocabulary = known.groupBy("kind").agg(F.collect_list(entry).alias("entries"))
    asked = unknown.withColumn("text", comparable(F.col("name"))).withColumn("letters", _letter_counts(F.col("text")))

    def least_possible(e: Column) -> Column:
        """No more than the true distance: from the lengths, and from letters that only one side has."""
        differ = F.aggregate(F.zip_with(e["letters"], F.col("letters"), lambda a, b: F.abs(a - b)), F.lit(0), lambda x, y: x + y)
        return F.greatest(F.abs(F.length(e["text"]) - F.length("text")), F.ceil(differ / 2).cast("int"))

    bounded = F.array_sort(F.transform("entries", lambda e: F.struct(least_possible(e).alias("bound"), e.alias("entry"))))
    nothing = F.struct(F.lit(2**31 - 1).alias("distance"), F.array().cast("array<struct<name:string,code:string>>").alias("found"))

    def nearer(best: Column, candidate: Column) -> Column:
        entry = candidate["entry"]
        this = F.array(F.struct(entry["name"].alias("name"), entry["code"].alias("code")))

        def judged(distance: Column) -> Column:
            alone = F.struct(distance.alias("distance"), this.alias("found"))
            tied = F.struct(distance.alias("distance"), F.concat(best["found"], this).alias("found"))
            return F.when(distance < best["distance"], alone).when(distance == best["distance"], tied).otherwise(best)

        # The one-element list makes the distance be computed once.
        compared = F.transform(F.array(F.levenshtein(entry["text"], F.col("text"))), judged)[0]
        return F.when(candidate["bound"] > best["distance"], best).otherwise(compared)

    met = asked.join(vocabulary, "kind").withColumn("best", F.aggregate(bounded, nothing, nearer))
    matches = met.select("kind", "name", F.col("best.distance").alias("distance"), F.inline("best.found").alias("suggested_name", "code"))
    return matches.select("kind", "name", "suggested_name", "code", "distance")
