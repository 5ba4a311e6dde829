"""Pack tokenized documents into training sequences of a fixed length, with as little padding as possible.

Pieces are packed by best-fit decreasing in independent partitions.  A lower
bound on the number of sequences (from dual feasible functions) tells which
partitions cannot be improved; the others hand the documents of their partly
filled sequences to each other and pack them again, until the whole result
meets the bound or a round gains nothing.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Collection, Iterator
from functools import lru_cache
from itertools import count, islice
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factsheets.session import materialize

CAPACITY = 4096
END = 1  # id after each document
PIECES_PER_PARTITION = 200_000
TEXT_SLICE = 1 << 20  # characters encoded together

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts from a ``tokenizers`` file, each distinct word encoded once.

    The tokenizer must treat white space as a border that leaves no trace,
    and must also part letters and digits from the punctuation after them.
    Texts are split at blanks and line feeds only, so any other white space is
    left to the tokenizer itself.
    """

    def __init__(self, path: str, remember: int = 100_000_000) -> None:
        from tokenizers import Tokenizer

        # A Spark task has one core; the library's own threads would take those of other tasks.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        ending = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.is_last = np.zeros(self.tokenizer.get_vocab_size(), bool)  # whether an id ends a word
        self.is_last[[i for token, i in self.tokenizer.get_vocab().items() if ending and token.endswith(ending)]] = True
        self.remember = remember
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0  # estimated bytes of all that is known

    def _forget(self) -> None:
        """Forget half of the words; frequent ones were mostly met early, so the first half stays."""
        self.known = dict(islice(self.known.items(), max(1, len(self.known) // 2)))
        self.size = self._estimate(self.known)

    @staticmethod
    def _estimate(words: Collection[str]) -> int:
        return sum(map(len, words)) * 5 + 150 * len(words)

    def _learn(self, words: list[str]) -> None:
        """Encode words without white space; those of letters only as one text, which is faster."""
        letters = [w for w in words if w.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * (np.flatnonzero(self.is_last[ids]) + 1)).tolist()
        # Each word has one end at least, so as many ends as words means one each.
        if len(ends) == len(letters):
            data = ids.tobytes()
            self.known.update((w, data[at:end]) for w, at, end in zip(letters, [0, *ends], ends))
            words = [w for w in words if not w.isalpha()]
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of one text."""
        return self.encode([text])[0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; new words of all texts are encoded together."""
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        while self.size > self.remember and len(self.known) > 1:
            self._forget()
        known = self.known
        new = set().union(*cut).difference(known)
        if new:
            # Most words with a full stop or the like are known without it.
            cores = {w: w if w.isalpha() else w.rstrip(punctuation) for w in new}
            cores = {w: core if core is w or (core[-1:].isalnum() and not self.special.search(w)) else w for w, core in cores.items()}
            tails = {w[len(core) :] for w, core in cores.items()}
            self._learn([w for w in tails.union(cores.values()) if w not in known])
            for word, core in cores.items():
                if core != word:
                    known[word] = known[core] + known[word[len(core) :]]
            self.size += self._estimate(new)
        return [b"".join(map(known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, kept with the words it knows for the worker's next tasks."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    A document is its ids followed by the end id, so null and empty texts
    have one token.  Only documents above the capacity are cut.
    """
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            docs, texts, size = batch[0].to_pylist(), [], 0
            for done, content in enumerate(batch[1], 1):
                texts.append(content.as_py() or "")
                size += len(texts[-1])
                if size > TEXT_SLICE or done == batch.num_rows:
                    for doc, ids in zip(docs[done - len(texts) : done], encoder.encode(texts)):
                        ids += end
                        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                            part = ids[at : at + 4 * capacity]
                            rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                    texts, size = [], 0
            columns = list(zip(*rows)) if rows else [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(run, PIECE_SCHEMA)


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Sequences that ``lengths`` need at least.

    For each threshold t up to half the capacity, lengths above capacity - t
    count as a whole sequence, those below t as nothing and the others by
    their size.  This weighting is dual feasible: no sequence can hold pieces
    of more than its own weight, so the rounded-up total bounds every packing.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number = np.concatenate(([0], np.cumsum(counts)))
    tokens = np.concatenate(([0], np.cumsum(counts * np.arange(capacity + 1))))
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t + 1]
    middle = tokens[capacity - t + 1] - tokens[t]
    return int((large - (-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each length, and how full each bin is.

    Bins are kept by free space, with one bit per amount that some bin has
    free, so the tightest bin for a piece is the lowest bit from its length on.
    """
    order = np.argsort(-lengths, kind="stable")
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    bits, filled = 0, []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = bits >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = free[room].pop()
            if not free[room]:
                bits ^= 1 << room
        else:
            at, room = len(filled), capacity
            filled.append(0)
        bins[i], offsets[i] = at, filled[at]
        filled[at] += length
        if room > length:
            free[room - length].append(at)
            bits |= 1 << (room - length)
    return bins, offsets, np.array(filled, np.int64)


def _pack(capacity: int, stage: int):
    """Pack one partition; a sequence is settled if it is full or the partition meets its bound."""

    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        # The order of arrival must not matter when a lost task is repeated.
        pieces = pieces.drop(columns="part").sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = pieces["length"].to_numpy()
        bins, offsets, filled = best_fit_decreasing(lengths, capacity)
        certified = len(filled) == lower_bound(lengths, capacity)
        pieces["sequence_id"] = (np.int64(stage) << 56) + (np.int64(key[0]) << 28) + bins
        pieces["offset"] = offsets
        # The emptiest sequence always has something to gain from other partitions.
        loose = filled < capacity if not certified else np.arange(len(filled)) == filled.argmin()
        pieces["settled"] = ~loose[bins]
        return pieces

    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """``pieces`` (``doc_id, piece, length`` and more) with ``sequence_id, offset``.

    Offsets of a sequence run gapless from 0.  Partitions hold about
    ``per_partition`` pieces; their number follows the input.
    """
    schema = f"{', '.join(f'`{n}` {t}' for n, t in pieces.dtypes)}, sequence_id long, offset long, settled boolean"
    done: list[DataFrame] = []
    open_sequences = None
    for stage in count():
        n = pieces.count()
        if not n and done:
            break
        parts = max(1, -(-n // per_partition))
        dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(stage)), F.lit(parts)))
        packed = materialize(dealt.groupBy("part").applyInPandas(_pack(capacity, stage), schema), "packed")
        left = packed.where("not settled")
        now = left.select("sequence_id").distinct().count()
        if parts == 1 or (open_sequences is not None and now >= open_sequences):
            done.append(packed)
            break
        open_sequences = now
        done.append(packed.where("settled"))
        pieces = left.drop("sequence_id", "offset", "settled")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result.drop("settled")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack all documents; one row per piece with its place.

    ``tokenizer`` is the path of a word-level ``tokenizers`` file, by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(materialize(token_pieces(docs, path, doc_id, text, capacity), "token-pieces"), capacity)
