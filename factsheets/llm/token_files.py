"""Store token ids in compact binary files and read them back.

Ids are coded with a range asymmetric numeral system: one table of frequencies,
counted over the whole corpus, serves all files, so frequent ids take few bits.
A file is a row of independent blocks.  In each, many coders take turns, which
lets numpy code them together; checkpoints give every block's place, documents
and checksum, so any block can be decoded without the others.

File layout, all numbers little-endian: ``TOKANS01``, the blocks, the
checkpoints (JSON), their length (8 bytes) and their CRC-32 (4 bytes).  A block
is its coders' final states (8 bytes each) and the 32-bit words they gave out.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factsheets.session import materialize
from factsheets.sources.files import open_folder, shared_path

END = 2  # id after each document
MAGIC = b"TOKANS01"
BITS = 20  # frequencies add up to 2**BITS
LOW = np.uint64(1 << 31)  # a coder's state stays at or above it
CODERS = 2048
BLOCK_TOKENS = 1 << 20
FILE_TOKENS = 1 << 24
TEXT_SLICE = 1 << 22  # bytes of text encoded together
LONGEST_WORD = 100  # characters; longer pieces are mostly whole lines, and would fill the memory


# What a byte of UTF-8 is, for cutting texts into words.
_CODES = np.arange(256)
_VISIBLE = (_CODES > 0x20) & (_CODES < 0x7F)
_ALNUM = np.isin(_CODES, np.frombuffer((digits + ascii_letters).encode(), np.uint8))
_BLANK = (_CODES <= 0x20) | (_CODES == 0x7F)
_GAP = np.isin(_CODES, [0x0A, 0x20])
_OTHER_BLANKS = [0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x2010), *range(0x2028, 0x2030), *range(0x205F, 0x2070), 0x3000, 0xFEFF]
_OTHER_BLANKS = np.array([int.from_bytes(chr(c).encode()) for c in _OTHER_BLANKS])


class ByteTokenizer:
    """Token ids of whole texts from a byte-level ``tokenizers`` file, frequent words encoded once.

    The tokenizer must begin a new piece where white space follows a visible
    character, after a single line feed, and where punctuation follows a letter
    or digit, whatever stands around them.  So a column of texts is cut there as
    one array of bytes, equal words share one encoding, and many new words are
    encoded as the lines of one text, or one after another if each is a space
    and letters.
    """

    def __init__(self, path: str, remember: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        # A Spark task has one core; the library's own threads would take those of other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special or ["(?!)"]).encode())
        self.alone = re.compile("|".join([r"(?s:(?<=.)\s)", *special]))  # white space inside, or a special token
        self.line = self._encode("\n")
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that begin with a space
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True
        self.remember = remember
        self.known: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _encode_many(self, pieces: list[str], between: str) -> np.ndarray:
        """Ids of the joined pieces, encoded in short texts, which takes half the time of a long one."""
        texts = [between.join(pieces[at : at + 100]) + between for at in range(0, len(pieces), 100)]
        ids = array(self.code)
        for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            ids.extend(found.ids)
        return np.frombuffer(ids, self.code)

    def _learn_words(self, words: list[str]) -> None:
        """Encode words that are one space and letters; an id that begins with a space begins a word."""
        ids = self._encode_many(words, "")
        size = ids.itemsize
        begin = (np.flatnonzero(self.spaced[ids]) * size).tolist()
        data = ids.tobytes()
        self.known.update(zip(words, map(data.__getitem__, map(slice, begin, [*begin[1:], len(data)])), strict=True))

    def _learn_lines(self, pieces: list[str]) -> None:
        """Encode pieces without line feeds and special tokens as the lines of a text."""
        ids = self._encode_many(pieces, "\n")
        size = ids.itemsize
        ends = (np.flatnonzero(ids == np.frombuffer(self.line, self.code)[0]) * size).tolist()
        data = ids.tobytes()
        self.known.update(zip(pieces, map(data.__getitem__, map(slice, [0, *(e + size for e in ends[:-1])], ends)), strict=True))

    def _learn(self, pieces: list[str]) -> None:
        """Encode the pieces that are not known yet."""
        if len(self.known) > self.remember:  # frequent words were mostly met early, so the first half stays
            self.known = dict(islice(self.known.items(), self.remember // 2))
        words: list[str] = []
        lines: list[str] = []
        for piece in [p for p in pieces if p not in self.known]:
            if piece[1:].isalpha() and piece[0] == " ":
                words.append(piece)
            elif self.alone.search(piece) or piece[0] == "\n" or piece[-1].isspace():
                self.known[piece] = self._encode(piece)
            else:
                lines.append(piece)
        if words:
            self._learn_words(words)
        if lines:
            self._learn_lines(lines)

    def _cuts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces begin in the bytes of texts that begin at ``starts``; no piece follows from its neighbours."""
        before, now = data[:-1], data[1:]
        gap = _GAP[now] & ~_BLANK[before]
        at = np.flatnonzero(gap & (before > 0x7F))  # the character before has two bytes or more and may be a blank
        two = data[at - 1].astype(np.int64) << 8 | data[at]
        three = data[at - 2].astype(np.int64) << 16 | two
        gap[at] = ~(np.isin(two, _OTHER_BLANKS) | np.isin(three, _OTHER_BLANKS))
        cut = np.zeros(len(data), bool)
        cut[1:] = gap | (_ALNUM[before] & _VISIBLE[now] & ~_ALNUM[now])
        cut[2:] |= gap[:-1] & (before[1:] == 0x0A) & _VISIBLE[now[1:]]
        for token in self.special.finditer(data):
            cut[token.start() + 1 : token.end()] = False
        cut[starts[starts < len(data)]] = True
        return np.flatnonzero(cut)

    def encode_column(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """Ids of each text, then ``end``, as little-endian numbers of 16 bits if the vocabulary is small enough, else of 32."""
        texts = texts.cast(pa.string()).fill_null("")
        if not pc.max(pc.binary_length(texts)).as_py():
            return pa.array([end] * len(texts), pa.binary())
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, "<i4")[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]]
        starts = starts - starts[0]
        cuts = self._cuts(data, starts)
        borders = np.append(cuts, len(data)).astype("<i4")
        pieces = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(borders), pa.py_buffer(data)).dictionary_encode()
        different = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(different)
        ids = pa.array([*map(self.known.__getitem__, different), end], pa.binary())
        for piece in different:
            if len(piece) > LONGEST_WORD:
                del self.known[piece]
        # The end of a text is one more piece.
        first = np.searchsorted(cuts, starts)
        order = np.insert(pieces.indices.to_numpy(), first[1:], len(different))
        _, offsets, data = ids.take(pa.array(order)).buffers()
        starts = np.frombuffer(offsets, "<i4")[first + np.arange(len(first))]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(starts), data])

    def encode(self, texts: list[str]) -> list[bytes]:
        """``encode_column`` for a list."""
        return self.encode_column(pa.array(texts, pa.string())).to_pylist()


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a Python worker, kept with the words it knows for the worker's next tasks."""
    return ByteTokenizer(path)


def token_ids(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end: int = END) -> DataFrame:
    """``doc_id, ids`` of whole texts, each with the end id; ids as ``ByteTokenizer`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        last = array(encoder.code, [end]).tobytes()
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch[1]).fill_null(0).to_numpy(), dtype=np.int64)
            borders = np.flatnonzero(np.diff(sizes // TEXT_SLICE, append=-1)) + 1
            for first, after in zip([0, *borders], borders):
                part = batch.slice(first, after - first)
                yield pa.RecordBatch.from_arrays([part[0], encoder.encode_column(part[1], last)], ["doc_id", "ids"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(run, "doc_id long, ids binary")


def _count(width: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                counts = np.bincount(np.frombuffer(b"".join(batch["ids"].slice(at, 1000).to_pylist()), width))
                if len(counts) > len(total):
                    counts, total = total, counts
                total[: len(counts)] += counts
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])

    return run


def frequencies(counts: dict[int, int], bits: int = BITS) -> np.ndarray:
    """Frequencies that add up to 2**bits, at least 1 for each id that occurs."""
    size, total = 1 << bits, sum(counts.values())
    if len(counts) > size:
        raise ValueError(f"{len(counts)} different ids do not fit into {size} places")
    ids = np.array(sorted(counts), np.int64)
    n = np.array([counts[i] for i in ids.tolist()], np.float64)
    # Every id has one place; the others are shared out in proportion, the rest to the most frequent.
    shares = 1 + np.floor(n / total * (size - len(ids))).astype(np.int64)
    shares[np.argmax(n)] += size - shares.sum()
    table = np.zeros(ids[-1] + 1, np.int64)
    table[ids] = shares
    return table


class Coder:
    """Encodes and decodes blocks of ids with one table of frequencies."""

    def __init__(self, table: np.ndarray, bits: int = BITS, coders: int = CODERS) -> None:
        self.bits, self.coders = np.uint64(bits), coders
        self.share = table.astype(np.uint64)
        self.begin = np.concatenate(([0], np.cumsum(table)[:-1])).astype(np.uint64)
        self.owner = np.repeat(np.arange(len(table), dtype=np.uint32), table)  # which id has each place
        self.mask = np.uint64((1 << bits) - 1)
        # A state at or beyond its id's limit first gives out a word.
        self.limit = self.share << np.uint64(63 - bits)

    def encode(self, ids: np.ndarray) -> bytes:
        states = np.full(self.coders, LOW)
        words: list[np.ndarray] = []
        # Last id first: a decoder takes back what was put in last.
        for at in range((len(ids) - 1) // self.coders * self.coders, -1, -self.coders) if len(ids) else ():
            now = ids[at : at + self.coders]
            own, share = states[: len(now)], self.share[now]
            full = own >= self.limit[now]
            words.append(own[full].astype("<u4")[::-1])
            own = np.where(full, own >> np.uint64(32), own)
            whole = own // share
            states[: len(now)] = (whole << self.bits) + (own - whole * share) + self.begin[now]
        given = np.concatenate(words)[::-1] if words else np.empty(0, "<u4")
        return states.astype("<u8").tobytes() + given.tobytes()

    def decode(self, block: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block; ValueError if its coders do not end where they began."""
        states = np.frombuffer(block, "<u8", self.coders).copy()
        words = np.frombuffer(block, "<u4", offset=8 * self.coders).astype(np.uint64)
        ids, read = np.empty(n, np.uint32), 0
        for at in range(0, n, self.coders):
            own = states[: min(self.coders, n - at)]
            place = own & self.mask
            now = self.owner[place]
            own[:] = self.share[now] * (own >> self.bits) + place - self.begin[now]
            short = np.flatnonzero(own < LOW)
            if read + len(short) > len(words):
                raise ValueError("the block is cut short")
            own[short] = (own[short] << np.uint64(32)) | words[read : read + len(short)]
            read += len(short)
            ids[at : at + len(own)] = now
        if read != len(words) or (states != LOW).any():
            raise ValueError("the block is damaged")
        return ids


def _write(folder: str, table: np.ndarray, width: str):
    """Each task writes its documents, in order, to files under names that no other attempt uses."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        coder, part = Coder(table), TaskContext.get().partitionId()
        out, name, size = None, "", 0
        start = written = waiting = 0  # ids before this file, in it and not yet coded
        pending: list[bytes] = []
        docs: list[tuple[int, int]] = []  # ids and the tokens of documents that begin in the next block
        checkpoints: list[dict] = []
        made: list[tuple[str, int, int, int]] = []

        def block(data: bytes) -> None:
            nonlocal size, written
            coded = coder.encode(np.frombuffer(data, "<u4"))
            out.write(coded)
            numbers, lengths = zip(*docs) if docs else ((), ())
            checkpoints.append({"at": size, "length": len(coded), "tokens": len(data) // 4, "crc32": zlib.crc32(data), "docs": numbers, "lengths": lengths})
            size, written = size + len(coded), written + len(data) // 4
            docs.clear()

        def close() -> None:
            tail = json.dumps({"first": start, "table_crc32": zlib.crc32(table.tobytes()), "blocks": checkpoints}).encode()
            out.write(tail + len(tail).to_bytes(8, "little") + zlib.crc32(tail).to_bytes(4, "little"))
            out.close()
            made.append((name, part, start, written))

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                if out is None:
                    name, size, start, written, checkpoints = f"{uuid.uuid4().hex}.tokens", len(MAGIC), start + written, 0, []
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(MAGIC)
                data = np.frombuffer(ids.as_buffer(), width).astype("<u4").tobytes()
                docs.append((doc, len(data) // 4))
                pending.append(data)
                waiting += len(data) // 4
                while waiting >= BLOCK_TOKENS:
                    data = b"".join(pending)
                    block(data[: 4 * BLOCK_TOKENS])
                    pending, waiting = [data[4 * BLOCK_TOKENS :]], waiting - BLOCK_TOKENS
                if written >= FILE_TOKENS:
                    if waiting:
                        block(b"".join(pending))
                    pending, waiting = [], 0
                    close()
                    out = None
        if out is not None:
            if waiting:
                block(b"".join(pending))
            close()
        columns = zip(*made) if made else [()] * 4
        types = (pa.string(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "part", "first", "n_tokens"])

    return run


def write_token_files(ids: DataFrame, folder: str, width: str = "<u4") -> DataFrame:
    """Write ``doc_id, ids`` in ascending order of ``doc_id`` to files in ``folder``: ``file, start, n_tokens``.

    ``width`` is the numpy type of the given ids, little-endian numbers of 16 or 32 bits.
    ``start`` counts the ids of all files before.  The table of frequencies,
    one number per id of the vocabulary, is written beside them.  The returned
    list names the files that count: a repeated task may have left others.
    """
    spark, folder = ids.sparkSession, shared_path(ids.sparkSession, folder)
    store, root = open_folder(folder, create=True)
    counts = {r["id"]: r["n"] for r in ids.select("ids").mapInArrow(_count(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    table = frequencies(counts or {0: 1})
    with store.open_output_stream(f"{root}/frequencies") as out:
        out.write(table.astype("<i8").tobytes())
    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    files = materialize(ordered.mapInArrow(_write(folder, table, width), "file string, part int, first long, n_tokens long"), "token-files")
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return files.join(parts.select("part", before.alias("before")), "part").select("file", (F.col("before") + F.col("first")).alias("start"), "n_tokens")


def checkpoints(data: bytes) -> dict:
    """The checkpoints at the end of a file; ValueError if they fail a check."""
    length, crc = int.from_bytes(data[-12:-4], "little"), int.from_bytes(data[-4:], "little")
    tail = data[-12 - length : -12]
    if data[: len(MAGIC)] != MAGIC or zlib.crc32(tail) != crc:
        raise ValueError("not a whole token file")
    return json.loads(tail)


def decode_block(data: bytes, block: dict, coder: Coder) -> bytes:
    """The ids of one block of a file, on its own; ValueError if they fail its checksum."""
    ids = coder.decode(data[block["at"] : block["at"] + block["length"]], block["tokens"]).astype("<u4").tobytes()
    if zlib.crc32(ids) != block["crc32"]:
        raise ValueError("the ids of a block do not match its checksum")
    return ids


def read_documents(data: bytes, table: np.ndarray, coder: Coder) -> Iterator[tuple[int, int, bytes]]:
    """Documents of one file in order: ``doc_id``, place of the first id in the file, ids."""
    index = checkpoints(data)
    if index["table_crc32"] != zlib.crc32(table.tobytes()):
        raise ValueError("the file was written with other frequencies")
    start, buffer, used = 0, b"", 0
    waiting: list[tuple[int, int]] = []
    for block in index["blocks"]:
        buffer, used = buffer[used:] + decode_block(data, block, coder), 0
        waiting += zip(block["docs"], block["lengths"])
        done = 0
        for doc, length in waiting:
            if len(buffer) - used < 4 * length:
                break
            yield doc, start, buffer[used : used + 4 * length]
            start, used, done = start + length, used + 4 * length, done + 1
        waiting = waiting[done:]
    if waiting or used != len(buffer):
        raise ValueError("the documents do not fill the file")


def _read(table: np.ndarray, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * 6
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "doc_id", "first", "n_tokens", "ids_crc32", "ids"])

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name, rows, size = path.as_py().rpartition("/")[2], [], 0
                for doc, first, ids in read_documents(content.as_py(), table, coder):
                    rows.append((name, doc, first, len(ids) // 4, zlib.crc32(ids), ids if with_ids else None))
                    size += len(ids) * with_ids
                    if len(rows) == 10_000 or size > 4 << 20:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return run


def read_token_files(spark: SparkSession, folder: str, files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Documents of the listed files: ``doc_id, start, n_tokens, ids_crc32, ids``.

    ``start`` counts the ids of all documents before; ``ids`` is null without
    ``with_ids``.  A file that fails a check stops the job.
    """
    folder = shared_path(spark, folder)
    store, root = open_folder(folder)
    with store.open_input_stream(f"{root}/frequencies") as stored:
        table = np.frombuffer(stored.read(), "<i8").astype(np.int64)
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.tokens").load(folder)
    found = found.join(files.select("file"), F.substring_index("path", "/", -1) == F.col("file"), "left_semi")
    rows = found.select("path", "content").mapInArrow(_read(table, with_ids), "file string, doc_id long, first long, n_tokens long, ids_crc32 long, ids binary")
    return rows.join(files.select("file", F.col("start").alias("before")), "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", "ids")


def store_documents(docs: DataFrame, folder: str, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize all documents and write them to token files in ``folder`` (see ``write_token_files``).

    Null and empty texts have the end id only; rows with one id keep their own
    entries, one after another; a null id comes first and stays null.
    ``tokenizer`` is the path of a byte-level ``tokenizers`` file, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    width = "<u2" if _tokenizer(path).code == "H" else "<u4"
    return write_token_files(materialize(token_ids(docs, path, doc_id, text), "token-ids"), folder, width)
