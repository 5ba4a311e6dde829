"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text forwards and backwards and labels every
byte; a document's probabilities are the mean over all its bytes.  It is
trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factsheets.session import materialize

HIDDEN = 8
WINDOW = 96  # bytes read at a time, in training and prediction
DOCS_PER_LANGUAGE = 400  # about so many documents of each language are learned from
WINDOWS_PER_DOC = 6
STEPS, BATCH, RATE = 220, 256, 0.02
UNKNOWN = "und"
MIN_SCORE = 0.4


class Direction:
    """A gated recurrent layer over bytes; ``reverse`` reads from the end.

    Arrays are laid out (unit, window), so each step works on long rows.
    """

    def __init__(self, random: np.random.Generator, reverse: bool) -> None:
        self.reverse = reverse
        self.bytes = random.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
        self.state = random.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)

    def order(self, n: int) -> range:
        return range(n - 1, -1, -1) if self.reverse else range(n)

    def read(self, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states for ``data`` (position, window) as (position, unit, window)."""
        length, n = data.shape
        states = np.empty((length, HIDDEN, n), np.float32)
        h = np.zeros((HIDDEN, n), np.float32)
        for t in self.order(length):
            given = np.take(self.bytes, data[t], axis=1)
            both = given[: 2 * HIDDEN] + self.state[: 2 * HIDDEN] @ h
            gates = np.tanh(both * np.float32(0.5))
            gates += np.float32(1)
            gates *= np.float32(0.5)
            update, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(given[2 * HIDDEN :] + self.state[2 * HIDDEN :] @ (reset * h))
            if trace is not None:
                trace.append((t, h, update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        return states

    def learn(self, data: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Gradients of the two parameter arrays, given those of the hidden states."""
        for_bytes, for_state = np.zeros_like(self.bytes), np.zeros_like(self.state)
        later = np.zeros_like(wanted[0])
        for t, h, update, reset, new in reversed(trace):
            g = wanted[t] + later
            g_new = g * update * (1 - new * new)
            g_held = self.state[2 * HIDDEN :].T @ g_new
            g_update = g * (new - h) * update * (1 - update)
            g_reset = g_held * h * reset * (1 - reset)
            gates = np.concatenate((g_update, g_reset))
            later = g * (1 - update) + g_held * reset + self.state[: 2 * HIDDEN].T @ gates
            for_state[: 2 * HIDDEN] += gates @ h.T
            for_state[2 * HIDDEN :] += g_new @ (reset * h).T
            every = np.concatenate((gates, g_new))
            for row, values in zip(for_bytes, every):
                row += np.bincount(data[t], values, 256).astype(np.float32)
        return [for_bytes, for_state]


class ByteNetwork:
    """Labels each byte of a text with one of ``labels``."""

    def __init__(self, labels: list[str], seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        self.labels = labels
        self.layers = [Direction(random, False), Direction(random, True)]
        self.out = random.normal(0, 0.3, (len(labels), 2 * HIDDEN)).astype(np.float32)
        self.bias = np.zeros((len(labels), 1), np.float32)

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """(position, label, window) from both layers' states (position, unit, window)."""
        scores = self.out @ states + self.bias
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def train(self, texts: list[tuple[bytes, int]], steps: int = STEPS, seed: int = 2) -> ByteNetwork:
        """Fit to windows of ``WINDOW`` bytes with their label numbers, by Adam."""
        data = np.array([np.frombuffer(t.ljust(WINDOW, b" ")[:WINDOW], np.uint8) for t, _ in texts]).T
        labels = np.array([label for _, label in texts])
        by_label = [np.flatnonzero(labels == i) for i in range(len(self.labels))]
        random = np.random.default_rng(seed)
        values = [self.layers[0].bytes, self.layers[0].state, self.layers[1].bytes, self.layers[1].state, self.out, self.bias]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            drawn = random.integers(0, len(self.labels), BATCH)  # languages in equal parts
            chosen = np.array([by_label[i][random.integers(len(by_label[i]))] for i in drawn])
            x, traces = np.ascontiguousarray(data[:, chosen]), ([], [])
            states = np.concatenate([layer.read(x, trace) for layer, trace in zip(self.layers, traces)], axis=1)
            error = self.probabilities(states)
            error[:, labels[chosen], np.arange(BATCH)] -= 1
            error /= error.shape[0] * BATCH
            back = self.out.T @ error
            grads = [g for i, (layer, trace) in enumerate(zip(self.layers, traces)) for g in layer.learn(x, trace, back[:, i * HIDDEN : (i + 1) * HIDDEN])]
            grads += [np.einsum("tln,tun->lu", error, states), error.sum((0, 2))[:, None]]
            rate = RATE * min(1, 3 * (1 - step / (steps + 1)))
            for value, grad, m, v in zip(values, grads, first, second):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                value -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self

    def label_documents(self, texts: list[bytes], together: int = 2048) -> np.ndarray:
        """Mean probabilities (text, label) over all bytes of each text; zeros for an empty one."""
        sums = np.zeros((len(texts), len(self.labels)))
        sizes = np.array([len(t) for t in texts], np.int64)
        pieces = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), pieces)
        ends = np.cumsum(pieces)
        left = sizes[owner] - (np.arange(len(owner)) - np.repeat(ends - pieces, pieces)) * WINDOW
        data = np.frombuffer(b"".join(t.ljust(-(-len(t) // WINDOW) * WINDOW, b" ") for t in texts), np.uint8).reshape(-1, WINDOW)
        for at in range(0, len(data), together):
            part = np.ascontiguousarray(data[at : at + together].T)
            found = self.probabilities(np.concatenate([layer.read(part) for layer in self.layers], axis=1))
            found *= np.arange(WINDOW)[:, None, None] < left[at : at + together]
            np.add.at(sums, owner[at : at + together], found.sum(0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def train_on(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = DOCS_PER_LANGUAGE) -> ByteNetwork | None:
    """A network for the languages in ``docs``; None if no document has both text and language.

    Learns from windows at pseudo-random places of about ``per_language``
    different texts of each language, chosen by a hash, and of one at least, so
    the sample is bounded whatever the size of the corpus and its copies.
    """
    known = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("hash"))
    different = known.select("lang", "hash").distinct().groupBy("lang").agg(F.count("*").alias("n"), F.min("hash").alias("least")).collect()
    counts = {r["lang"]: r["n"] for r in different}
    if not counts:
        return None
    labels = sorted(counts)
    share = F.create_map(*[x for name in labels for x in (F.lit(name), F.lit(min(1.0, per_language / counts[name])))])
    least = F.create_map(*[x for r in different for x in (F.lit(r["lang"]), F.lit(r["least"]))])
    chance = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    sample = known.where((chance < share[F.col("lang")]) | (F.col("hash") == least[F.col("lang")]))
    place = lambda i: F.substr("text", (F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(F.length("text") - WINDOW + 1, F.lit(1))) + 1).cast("int"), F.lit(WINDOW))
    rows = sample.select("lang", F.array(*[place(i) for i in range(WINDOWS_PER_DOC)]).alias("windows")).distinct().collect()
    number = {name: i for i, name in enumerate(labels)}
    windows = sorted((w.encode(), number[r["lang"]]) for r in rows for w in r["windows"])
    seen = sorted({label for _, label in windows})
    if not seen:
        return None
    return ByteNetwork([labels[i] for i in seen]).train([(w, seen.index(label)) for w, label in windows])


def identify_languages(docs: DataFrame, network: ByteNetwork | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its most probable language: ``doc_id, lang_pred, score``.

    ``score`` is the mean probability of that language over all bytes.  Texts
    that are null or hold no letter, and all texts without a network, are
    ``und`` with a score of 0.  Ties go to the first language in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch[1].to_pylist()]
            names: list[str] = []
            scores: list[float] = []
            group: list[bytes] = []
            size = 0
            for i, content in enumerate(texts):
                group.append(content)
                size += len(content)
                if size > 1 << 20 or i == len(texts) - 1:
                    found = network.label_documents(group) if network else np.zeros((len(group), 1))
                    best = found.argmax(1)
                    score = found[np.arange(len(group)), best]
                    names += [network.labels[b] if network and s > 0 else UNKNOWN for b, s in zip(best, score)]
                    scores += np.clip(score, 0, 1).tolist()
                    group, size = [], 0
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc", "lang_pred", "score"])

    read: Column = F.when(F.col(text).rlike(r"\p{L}"), F.encode(F.col(text), "UTF-8"))
    found = docs.select(F.col(doc_id).cast("long").alias("doc"), read.alias("text")).mapInArrow(run, "doc long, lang_pred string, score double")
    return found.withColumnRenamed("doc", doc_id)


def drop_unidentified(docs: DataFrame, min_score: float = MIN_SCORE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without texts in no language: those without letters, or with no language above ``min_score``.

    Learns from the documents that name their ``lang``; if none does, only
    texts without letters go.  All columns stay as they are.
    """
    network = train_on(docs, text)
    found = identify_languages(docs, network, doc_id, text)
    if network is None:
        rejected = docs.where(~F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))).select(doc_id)
    else:
        rejected = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < min_score)).select(doc_id)
    return docs.join(materialize(rejected, "unidentified"), doc_id, "left_anti")
