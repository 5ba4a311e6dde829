"""Decoding document payloads into pages of text and ruled tables.

``decode_documents`` runs a caller-supplied decoder over a table of
payloads with ``mapInArrow``: each task decodes its own Arrow batches, so
the work spreads over the cluster and no payload passes through the Spark
driver.  A decoder is a function ``bytes -> list of pages``, each page a
dict with ``text`` (str) and ``tables`` (list of tables, each a list of
rows of str-or-None cells).  Whatever it raises is recorded in ``error``
for that document alone; ``pages`` is then null.

:func:`json_pages` reads the JSON stand-in format
``{"pages": [{"text": ..., "tables": [[[cell, ...], ...], ...]}, ...]}``;
callers bring their own decoder for other formats.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from factsheets.sources.tables import PAGES_TYPE

Decoder = Callable[[bytes], list]

_PAGE_TYPE = pa.struct(
    [
        pa.field("text", pa.string()),
        pa.field("tables", pa.list_(pa.list_(pa.list_(pa.string())))),
    ]
)


class DecodeError(ValueError):
    """A payload that is not a readable document."""


def _check_cell(cell) -> None:
    if cell is not None and not isinstance(cell, str):
        raise DecodeError("table cell is neither text nor null")


def json_pages(payload: bytes) -> list:
    """Pages of a JSON stand-in document; raises :class:`DecodeError` otherwise.

    The payload must be UTF-8 JSON: an object whose ``pages`` is an array
    of objects, each with a string ``text`` and ``tables`` given as arrays
    of rows of string-or-null cells.
    """
    if payload is None or len(payload) == 0:
        raise DecodeError("empty payload")
    try:
        doc = json.loads(bytes(payload).decode("utf-8"))
    except UnicodeDecodeError as e:
        raise DecodeError(f"not UTF-8: {e}") from e
    except json.JSONDecodeError as e:
        raise DecodeError(f"not JSON: {e}") from e
    if not isinstance(doc, dict) or not isinstance(doc.get("pages"), list):
        raise DecodeError("no page list")
    pages = []
    for page in doc["pages"]:
        if not isinstance(page, dict):
            raise DecodeError("page is not an object")
        text, tables = page.get("text"), page.get("tables")
        if not isinstance(text, str) or not isinstance(tables, list):
            raise DecodeError("page without text or tables")
        for table in tables:
            if not isinstance(table, list):
                raise DecodeError("table is not a list of rows")
            for row in table:
                if not isinstance(row, list):
                    raise DecodeError("table row is not a list of cells")
                for cell in row:
                    _check_cell(cell)
        pages.append({"text": text, "tables": tables})
    return pages


def _decode_batches(decoder: Decoder, id_col: str, content_col: str, keep: tuple[str, ...]):
    pages_type = pa.list_(_PAGE_TYPE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_col)
            kept = [batch.column(c) for c in keep]
            payloads = batch.column(content_col).to_pylist()
            pages_out, errors = [], []
            for payload in payloads:
                try:
                    if payload is None:
                        raise DecodeError("no payload")
                    # Converted here, so that text which is no valid Unicode also voids only its document.
                    pages_out.append(pa.array([decoder(payload)], type=pages_type))
                    errors.append(None)
                except Exception as e:  # a bad document voids only itself
                    pages_out.append(pa.nulls(1, pages_type))
                    errors.append(f"{type(e).__name__}: {e}".encode("utf-8", "replace").decode())
            yield pa.RecordBatch.from_arrays(
                [ids, *kept, pa.concat_arrays(pages_out) if pages_out else pa.nulls(0, pages_type), pa.array(errors, type=pa.string())],
                names=[id_col, *keep, "pages", "error"],
            )

    return run


def decode_documents(
    documents: DataFrame,
    decoder: Decoder = json_pages,
    id_col: str = "doc_id",
    content_col: str = "content",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode ``content`` of every row: ``<id_col>, <keep...>, pages, error``.

    ``keep`` columns pass through unchanged.  Filters applied after this
    step do not reach the scan below it, so select and filter the documents
    first.
    """
    fields = [f"{c} {documents.schema[c].dataType.simpleString()}" for c in (id_col, *keep)]
    schema = ", ".join([*fields, f"pages {PAGES_TYPE}", "error string"])
    run = _decode_batches(decoder, id_col, content_col, keep)
    return documents.select(id_col, *keep, content_col).mapInArrow(run, schema)
