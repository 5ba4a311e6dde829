"""Format-preserving pseudonyms for personal data, as Spark column expressions.

Every value found (card, phone and social-security numbers, IP addresses,
dates, e-mail addresses, access keys) is replaced by another value of the same
format.  The replacement is a keyed permutation, a Feistel network: equal
values get equal pseudonyms in every document, different values of a format
stay different, and nothing can be reversed without the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factsheets.llm.text import let

ROUNDS = 8  # even, so that both halves end where they began

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
CREDENTIAL = r"(?i:(?:password|passwd|token|secret|api_key)\s?[=:]\s?\"?)[A-Za-z0-9+/_-]{8,}+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|(?<!\.)\d{2}\.\d{2}\.\d{4}(?!\.\d))(?![\d/-])"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
GROUPED = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
INTERNATIONAL = r"\+\d(?:[ .-]?\d){7,14}"  # any grouping
UNGROUPED = r"[2-9]\d{2}[2-9]\d{6}"  # area code and number, as North America gives them out
PHONE = rf"(?<![\w-])(?:{GROUPED}|{INTERNATIONAL}|{UNGROUPED})(?![\w-])"
CARD = r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
ANY = "|".join((EMAIL, ACCESS_KEY, CREDENTIAL, ADDRESS, DATE, SOCIAL, PHONE, CARD))

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # the days of 1900 to 2099, as a product of two numbers
WALK = 64  # steps to a day after the 12th; two usually do, and more than 60 have a chance below 10**-24


def _number(key: str, kind: str, *parts: Column) -> Column:
    """A keyed hash as a number below 2**60."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _shift(text: Column, stream: Column) -> Column:
    """Move each digit and letter on within its class by what ``stream`` (64 hex digits) says."""
    def moved(char: Column, i: Column) -> Column:
        by = F.conv(F.substr(stream, i % 16 * 4 + 1, F.lit(4)), 16, 10).cast("int")
        code = F.ascii(char)
        at = lambda first, size: F.char(first + (code - first + by) % size)
        return (
            F.when(char.rlike("[0-9]"), at(F.lit(48), F.lit(10)))
            .when(char.rlike("[a-z]"), at(F.lit(97), F.lit(26)))
            .when(char.rlike("[A-Z]"), at(F.lit(65), F.lit(26)))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permuted_text(text: Column, key: str, kind: str) -> Column:
    """A permutation of all texts with the same class (digit, lower, upper case, other) at each place."""
    half = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))
    stream = lambda other, i: F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), other), 256)
    step = lambda s, i: F.struct(s["b"].alias("a"), _shift(s["a"], stream(s["b"], i)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, step, lambda s: F.concat(s["a"], s["b"]))


def permuted_number(number: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """A permutation of the whole numbers below the product of ``sizes``."""
    start = F.struct(
        F.floor(number / sizes[1]).cast("long").alias("a"),
        (number % sizes[1]).cast("long").alias("b"),
        F.lit(sizes[0]).cast("long").alias("m"),
        F.lit(sizes[1]).cast("long").alias("n"),
    )
    step = lambda s, i: F.struct(
        s["b"].alias("a"), ((s["a"] + _number(key, kind, i, s["b"])) % s["m"]).alias("b"), s["n"].alias("m"), s["m"].alias("n")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda s: s["a"] * sizes[1] + s["b"])


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _in_place_of(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced, in order, by ``digits``."""
    place = lambda c, i: F.when(c.rlike("[0-9]"), F.substr(digits, F.length(_digits(F.substr(text, F.lit(1), i + 1))), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(text, ""), place), "")


def _card(value: Column, key: str) -> Column:
    """First digit kept, the others permuted, with a valid check digit; no card number: unchanged."""
    digits = _digits(value)
    start = F.concat(F.substr(digits, F.lit(1), F.lit(1)), permuted_text(F.substr(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    full = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(start, d.cast("string"))), _luhn)
    return F.when(_luhn(digits), _in_place_of(value, F.get(full, F.lit(0)))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Country and area code kept, the subscriber's seven digits permuted."""
    digits = _digits(value)
    own = F.length(digits) - 7
    number = permuted_text(F.substr(digits, own + 1), key, "phone")
    return _in_place_of(value, F.concat(F.substr(digits, F.lit(1), own), number))


def _address(value: Column, key: str) -> Column:
    """A host address (1.0.0.0 to 223.255.255.255) becomes another; anything else is unchanged."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    valid = ~F.exists(parts, lambda x: x > 255) & parts[0].between(1, 223)
    moved = permuted_number(number - 2**24, (223 * 256, 65536), key, "address") + 2**24
    octets = F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.floor(moved / F.pow(F.lit(2), s)).cast("long") % 256)
    return F.when(valid, F.array_join(octets, ".")).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """A real day of 1900 to 2099 becomes another in the same notation.

    Dates with slashes are read day first if that gives a day.  The others,
    month first, have a day after the 12th and get another such day: they are
    permuted again until one comes, so no two dates share a pseudonym.
    """
    first, result = F.lit(FIRST_DAY).cast("date"), value
    move = lambda day: permuted_number(day.cast("long"), DAYS, key, "date").cast("int")
    late = lambda day: F.dayofmonth(F.date_add(first, day)) > 12
    shapes = {"MM/dd/yyyy": r"^\d{2}/", "dd/MM/yyyy": r"^\d{2}/", "dd.MM.yyyy": r"^\d{2}\.", "yyyy-MM-dd": r"^\d{4}-"}
    for form, shape in shapes.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), first)
        moved = move(day)
        if form == "MM/dd/yyyy":
            moved = F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), moved, lambda d, _: F.when(late(d), d).otherwise(move(d)))
        known = value.rlike(shape) & day.between(0, DAYS[0] * DAYS[1] - 1)
        result = F.when(known, F.date_format(F.date_add(first, moved), form)).otherwise(result)
    return result


def _after(pattern: str, value: Column, key: str, kind: str) -> Column:
    """Permute what follows the part that matches ``pattern``."""
    start = F.regexp_extract(value, pattern, 0)
    return F.concat(start, permuted_text(F.substr(value, F.length(start) + 1), key, kind))


def _email(value: Column, key: str) -> Column:
    """The name before the @ is permuted in lower case; the domain stays."""
    name = F.lower(F.substring_index(value, "@", 1))
    return F.concat(permuted_text(name, key, "email"), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value matched by ``ANY``; values that fail their check stay as they are."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(whole(EMAIL), _email(value, key))
        .when(whole(ACCESS_KEY), _after("^AKIA", value, key, "access"))
        .when(whole(CREDENTIAL), _after(r"^\w+\s?[=:]\s?\"?", value, key, "credential"))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(SOCIAL), _in_place_of(value, permuted_text(_digits(value), key, "social")))
        .when(whole(PHONE), _phone(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by pseudonyms.

    Adds ``n_replaced``, the number of values changed (replacing a column of
    that name).  Null stays null and an empty text empty, with zero values.
    Everything between the values is kept byte for byte.
    """
    content = F.col(text)

    def replaced(found: Column, new: Column) -> Column:
        between = F.split(content, ANY, -1)
        joined = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(new, i), F.lit("")))), "")
        changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
        return F.struct(joined.alias("text"), changed.cast("long").alias("n"))

    values = F.regexp_extract_all(content, F.lit(ANY), F.lit(0))
    result = let(values, lambda found: F.when(F.size(found) > 0, let(F.transform(found, lambda x: pseudonym(x, key)), lambda new: replaced(found, new))))
    done = docs.withColumn("__new", F.when(content.rlike("[0-9@=:]"), result))
    return done.withColumns(
        {text: F.coalesce(F.col("__new.text"), content), "n_replaced": F.coalesce("__new.n", F.lit(0).cast("long"))}
    ).drop("__new")
