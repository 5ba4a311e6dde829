"""Column expressions for reading factsheet cells and texts.

Every function here takes and returns a ``pyspark.sql.Column`` and is built
only from Spark's native expressions, so it runs inside whole-stage code
generation on the executors.  None of them needs a Python UDF.

The number parsing is deliberately lossy, matching the way factsheets have
always been read: every character other than ASCII digits, ``.`` and ``-`` is
deleted before parsing.  A Unicode minus or parentheses therefore lose the
sign, ``3,75`` reads as 375 and ``1e5`` as 15.  Keep that in mind before using
these values for anything but series that were produced the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property (the no-break space
# included), which Spark's plain trim() does not remove.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# What the lossy number reader keeps.
_NOT_NUMBER_CHAR = r"[^0-9.\-]"
# A date as factsheets print it: day, three-letter month, year.
_DATE_SHAPE = r"(?U)\d{1,2}\s\w{3}\s\d{4}"
_DATE_PATTERN = "d MMM yyyy"


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def clean_number(col: Column) -> Column:
    """Read a cell as a double the lossy way: keep digits, point and minus.

    What remains must be an optional minus, digits and at most one point,
    with at least one digit; anything else (and a null cell) gives null.
    Made of those three characters only, such text is exactly what a
    ``try_cast`` to double accepts.
    """
    return F.regexp_replace(col, _NOT_NUMBER_CHAR, "").try_cast("double")


def _last_word(s: Column) -> Column:
    return F.substring_index(s, " ", -1)


def split_name(col: Column) -> Column:
    """Name part of a combined ``name value`` cell (text before the last space).

    The cell is stripped first.  Null or empty cells give null.  Line breaks
    inside the name become spaces.  A cell without a space is all name.
    """
    s = strip(col)
    before = s.substr(F.lit(1), F.length(s) - F.length(_last_word(s)) - 1)
    newline, space = F.lit("\n"), F.lit(" ")
    return F.when(
        col != "",
        F.when(s.contains(" "), strip(F.replace(before, newline, space))).otherwise(F.replace(s, newline, space)),
    )


def split_value_text(col: Column) -> Column:
    """Text after the last space of a combined ``name value`` cell, as printed; null without a space."""
    s = strip(col)
    return F.when((col != "") & s.contains(" "), _last_word(s))


def split_value(col: Column) -> Column:
    """Number part of a combined ``name value`` cell (text after the last space)."""
    return clean_number(split_value_text(col))


def may_be_misread(source: Column) -> Column:
    """Whether :func:`clean_number` may have lost something of a printed number.

    Safe are, after ``%`` and footnote marks are removed: an optional sign,
    digits, plain or with a comma before each group of three, and optionally a
    point and digits.
    """
    printed = strip(F.regexp_replace(source, "[%¹]", ""))
    return ~printed.rlike(r"\A[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z")


def printed_number(source: Column) -> Column:
    """The number that a text prints, with its sign and decimal comma; null if that cannot be told.

    ``%`` and footnote marks do not count.  A minus sign of either kind and
    parentheses make a number negative.  Commas before groups of three digits
    separate thousands; any other single comma is a decimal sign.
    """
    printed = strip(F.regexp_replace(source, "[%¹]", ""))
    in_parentheses, signed = printed.rlike(r"\A\([^()]*\)\z"), printed.rlike(r"\A[+−-]")
    bare = (
        F.when(in_parentheses, F.substr(printed, F.lit(2), F.length(printed) - 2))
        .when(signed, F.substr(printed, F.lit(2)))
        .otherwise(printed)
    )
    size = (
        F.when(bare.rlike(r"\A([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"), F.translate(bare, ",", ""))
        .when(bare.rlike(r"\A[0-9]+,[0-9]+\z"), F.translate(bare, ",", "."))
        .try_cast("double")
    )
    return F.when(printed.rlike(r"\A[(−-]"), -size).otherwise(size)


def clean_label(col: Column) -> Column:
    """Statistics label without its unit and footnote marks.

    Removes every `` (%)``, then every ``¹``, then every `` 1`` anywhere in
    the text, and strips the ends.  The last rule also turns ``Top 10`` into
    ``Top0``; inner line breaks stay.
    """
    out = F.replace(col, F.lit(" (%)"), F.lit(""))
    out = F.replace(out, F.lit("¹"), F.lit(""))
    out = F.replace(out, F.lit(" 1"), F.lit(""))
    return strip(out)


def first_date(col: Column) -> Column:
    """Leftmost date-shaped text (``31 Jan 2025``) in a document text, else null."""
    return F.regexp_substr(col, F.lit(_DATE_SHAPE))


def stated_date(col: Column) -> Column:
    """The date-shaped text that follows the leftmost "as at" (any case) with a date behind it, else null."""
    return F.nullif(F.regexp_extract(col, rf"[Aa][Ss] [Aa][Tt](?U)\s*({_DATE_SHAPE})", 1), F.lit(""))


def to_period(col: Column) -> Column:
    """``YYYY-MM`` of a date text, or null when it is no real calendar date.

    Any white-space character between the fields reads as a space; the month
    abbreviation may be in any case.
    """
    spaced = F.regexp_replace(col, r"(?U)\s", " ")
    return F.date_format(F.try_to_date(spaced, _DATE_PATTERN), "yyyy-MM")


def fallback_code(col: Column) -> Column:
    """Three-character code for a name missing from the code book."""
    return F.upper(F.left(F.replace(col, F.lit(" "), F.lit("")), F.lit(3)))


def document_text(pages: Column) -> Column:
    """Page texts joined in page order with nothing between them."""
    return F.array_join(F.transform(pages, lambda p: F.coalesce(p["text"], F.lit(""))), "")


def table_head(table: Column) -> Column:
    """Lower-cased text of a table's first three rows.

    Within a row the non-empty cells are joined with a space; the rows are
    joined with nothing, so ``['Coun'], ['try duration']`` reads as
    ``country duration``.
    """
    rows = F.transform(
        F.slice(table, 1, 3),
        lambda row: F.array_join(F.filter(row, lambda c: c != ""), " "),
    )
    return F.lower(F.array_join(rows, ""))


def safe_filename(name: Column, date: Column) -> Column:
    """File name for a downloaded factsheet: ``<name>_<date>.pdf``.

    In the name ``/`` becomes ``-`` and spaces become ``_``; in the date only
    ``/`` becomes ``-``.
    """
    return F.concat(
        F.translate(name, " /", "_-"), F.lit("_"), F.replace(date, F.lit("/"), F.lit("-")), F.lit(".pdf")
    )


def link_from_attribute(html: Column) -> Column:
    """First quoted ``src``/``href``/``data`` value containing ``.pdf`` (any case).

    A scheme-relative value (``//host/...``) gets ``https:`` in front; other
    values are returned as written, entities not decoded.
    """
    found = F.regexp_extract(html, r'''(?i)(?:src|href|data)=["']([^"']*\.pdf[^"']*)["']''', 1)
    return F.regexp_replace(F.nullif(found, F.lit("")), "^//", "https://")


def link_from_json(html: Column) -> Column:
    """First JSON ``"url"`` value containing ``.pdf``, with ``\\u0026`` read as ``&``."""
    found = F.regexp_extract(html, r'(?i)"url"\s*:\s*"([^"]*\.pdf[^"]*)"', 1)
    return F.replace(F.nullif(found, F.lit("")), F.lit("\\u0026"), F.lit("&"))


def document_id(url: Column) -> Column:
    """Lower-case hex id of a ``/document/<id>.msdoc`` link, else null."""
    return F.nullif(F.regexp_extract(url, r"/document/([a-f0-9]+)\.msdoc", 1), F.lit(""))


def link_from_template(url: Column, template: Column) -> Column:
    """Download link built from a card link's document id and a URL template.

    The template holds ``{id}``; a link without an id gives null.
    """
    doc = document_id(url)
    return F.when(doc.isNotNull(), F.replace(template, F.lit("{id}"), doc))


def plain_number_text(value: Column) -> Column:
    """Shortest text of a double that reads back the same, never in exponent form.

    Spark prints doubles the way Java does, switching to ``1.0E-4`` or
    ``1.23456789E7`` outside ``[1e-3, 1e7)``.  The exponent form is rewritten
    by moving the decimal point, so ``7.45``, ``0.0``, ``-1.2`` and
    ``12345678.9`` come out as written.
    """
    s = value.cast("string")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    int_part = F.substring_index(mantissa, ".", 1)
    frac_part = F.regexp_replace(F.substring_index(mantissa, ".", -1), "0+$", "")
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exponent
    n = F.length(digits)
    big = F.when(
        point >= n,
        F.concat(F.rpad(digits, point, "0"), F.lit(".0")),
    ).otherwise(F.concat(F.substring(digits, 1, point), F.lit("."), F.substring(digits, point + 1, n)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    expanded = F.concat(sign, F.when(point <= 0, small).otherwise(big))
    plain = F.when(s.contains("E"), expanded).otherwise(s)
    return F.when(value.isNotNull(), plain)
