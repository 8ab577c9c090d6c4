"""Language identification by a small recurrent network over bytes.

Gated recurrent units read each window of a text forwards and backwards and
label every byte with probabilities of the languages; a document's are their
mean. The network is trained here, in numpy, by backpropagation through time, on a
bounded sample of labelled documents. Every byte of every document is labelled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import ragged, slices, text_bytes

UNITS = 8  # in each direction
WINDOW = 128  # bytes read from a fresh state
LANES = 2048  # windows read side by side

#: Documents of each language to learn from, about, and windows of each.
SAMPLE_DOCUMENTS = 500
SAMPLE_WINDOWS = 4
SAMPLE_BYTES = 48
ROUNDS = 300
BATCH = 128
UNKNOWN = "und"

SCHEMA = "doc_id long, held_out boolean, lang_pred string, score double"


class Direction:
    """Gated recurrent units that read windows step by step. Gates lie side by side: keep, reset, new."""

    def __init__(self, rng: np.random.Generator, units: int):
        self.units = units
        self.input = rng.normal(0, 0.3, (256, 3 * units)).astype(np.float32)
        self.state = rng.normal(0, units**-0.5, (units, 3 * units)).astype(np.float32)

    def read(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each row of ``steps`` (bytes of all windows at one position)."""
        n = self.units
        # One array for each gate, so that every step works on whole arrays; halves make the logistic function of tanh.
        inputs, states = ([np.ascontiguousarray(w[:, k * n : (k + 1) * n]) for k in range(3)] for w in (self.input, self.state))
        for w in (*inputs[:2], *states[:2]):
            w *= 0.5
        out = np.zeros((len(steps), steps.shape[1], n), np.float32)
        h = np.zeros((steps.shape[1], n), np.float32)
        for k, own in enumerate(steps.astype(np.intp)):
            keep, reset = (np.take(inputs[i], own, axis=0) for i in range(2))
            for gate, weights in ((keep, states[0]), (reset, states[1])):
                gate += h @ weights
                np.tanh(gate, out=gate)
                gate *= 0.5
                gate += 0.5
            candidate = h @ states[2]
            new = np.take(inputs[2], own, axis=0)
            new += reset * candidate
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((h, keep, reset, new, candidate))
            h = np.subtract(h, new, out=out[k])
            h *= keep
            h += new
        return out

    def gradients(self, steps: np.ndarray, trace: list, upper: np.ndarray) -> list[np.ndarray]:
        """Back through time: gradients of ``input`` and ``state``, from those of all states."""
        n = self.units
        d_state, d_inputs = np.zeros_like(self.state), np.zeros((*steps.shape, 3 * n), np.float32)
        d_h = np.zeros_like(upper[0])
        for k in range(len(steps) - 1, -1, -1):
            h, keep, reset, new, candidate = trace[k]
            d_h = d_h + upper[k]
            d_new = d_h * (1 - keep) * (1 - new * new)
            d_keep = d_h * (h - new) * keep * (1 - keep)
            d_reset = d_new * candidate * reset * (1 - reset)
            d_inputs[k] = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_g = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_state += h.T @ d_g
            d_h = d_h * keep + d_g @ self.state.T
        d_input = np.zeros_like(self.input)
        np.add.at(d_input, steps.ravel(), d_inputs.reshape(-1, 3 * n))
        return [d_input, d_state]


class Network:
    """Both directions and the labels' layer over them."""

    def __init__(self, labels: list[str], units: int = UNITS, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.forwards, self.backwards = Direction(rng, units), Direction(rng, units)
        self.output = rng.normal(0, 0.3, (2 * units, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.forwards.input, self.forwards.state, self.backwards.input, self.backwards.state, self.output, self.bias]

    def label(self, steps: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Probabilities of all labels at every position, and the states that gave them."""
        there, back = traces or (None, None)
        ahead, behind = self.forwards.read(steps, there), self.backwards.read(steps[::-1], back)[::-1]
        n = ahead.shape[2]
        odds = ahead @ self.output[:n]
        odds += behind @ self.output[n:]
        odds += self.bias
        np.minimum(odds, 60, out=odds)  # keeps the exponential finite
        np.exp(odds, out=odds)
        odds /= (odds @ np.ones((odds.shape[2], 1), np.float32)) + np.float32(1e-30)
        return odds, (ahead, behind)

    def loss_and_gradients(self, steps: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient for each of ``weights()``."""
        traces: tuple[list, list] = ([], [])
        odds, states = self.label(steps, traces)
        lane = np.arange(len(labels))
        loss = -float(np.log(odds[:, lane, labels] + 1e-9).mean())
        odds[:, lane, labels] -= 1
        odds /= steps.size
        n = self.forwards.units
        upper = odds @ self.output.T
        flat = odds.reshape(-1, odds.shape[2])
        return loss, [
            *self.forwards.gradients(steps, traces[0], upper[:, :, :n]),
            *self.backwards.gradients(steps[::-1], traces[1], upper[::-1, :, n:]),
            np.concatenate([x.reshape(-1, n).T @ flat for x in states]),
            flat.sum(axis=0),
        ]

    def train(self, windows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, rate: float = 0.03, seed: int = 2) -> None:
        """Adam over random batches of windows (one in each row)."""
        rng = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        for k in range(1, rounds + 1):
            own = rng.integers(0, len(windows), BATCH)
            _, gradients = self.loss_and_gradients(np.ascontiguousarray(windows[own].T), labels[own])
            step = rate * min(1.0, 2 - 2 * k / (rounds + 1))
            for w, g, m, s in zip(self.weights(), gradients, mean, square, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= step * (m / (1 - 0.9**k)) / (np.sqrt(s / (1 - 0.99**k)) + 1e-8)

    def document_odds(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Mean probability of each label over all bytes of each document."""
        size = np.diff(at)
        count = -(-size // WINDOW)
        doc = np.repeat(np.arange(len(size)), count)
        start = at[:-1][doc] + (ragged(np.zeros(len(size), np.int64), count)) * WINDOW
        length = np.minimum(at[1:][doc] - start, WINDOW)
        padded = np.concatenate([raw, np.zeros(WINDOW, np.uint8)])
        total = np.zeros((len(size), len(self.labels)))
        for i in range(0, len(start), LANES):
            own = slice(i, i + LANES)
            steps = padded[start[own] + np.arange(WINDOW)[:, None]]
            inside = np.arange(WINDOW)[:, None] < length[own]
            steps[~inside] = 32  # a last window ends in spaces, which count for nothing
            odds = self.label(steps)[0]
            odds *= inside[:, :, None]
            np.add.at(total, doc[own], odds.sum(axis=0))
        return total / np.maximum(size, 1)[:, None]


def is_held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a fifth, by checksum of its id. Null ids are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_languages(docs: DataFrame, doc_id: str, text: str, lang: str) -> Network | None:
    """Train on documents with a language that aren't held out; None if there are none.

    Of each language about ``SAMPLE_DOCUMENTS`` come to the driver, chosen by a hash of
    their ids, with ``SAMPLE_WINDOWS`` short windows from all over each text.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(doc_id).isNotNull() & ~is_held_out(doc_id) & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, SAMPLE_DOCUMENTS / n)))
    chance = F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) / 1_000_000
    room = F.greatest(F.length(text) - SAMPLE_BYTES, F.lit(1))
    windows = [F.substring(F.col(text), (F.pmod(F.xxhash64(doc_id, F.lit(k)), room) + 1).cast("int"), F.lit(SAMPLE_BYTES)) for k in range(SAMPLE_WINDOWS)]
    sample = known.where(chance < F.try_element_at(share, F.col(lang))).limit(4 * SAMPLE_DOCUMENTS * len(counts))
    rows = sorted(map(tuple, sample.select(F.col(lang), *windows).collect()))
    labels = sorted({r[0] for r in rows})
    pieces = [(labels.index(r[0]), w.encode()[:SAMPLE_BYTES].ljust(SAMPLE_BYTES)) for r in rows for w in r[1:] if w]
    if not pieces:
        return None
    network = Network(labels)
    network.train(np.frombuffer(b"".join(p for _, p in pieces), np.uint8).reshape(-1, SAMPLE_BYTES), np.array([k for k, _ in pieces]))
    return network


def identify_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Predict every document's language from its text alone.

    One row per input row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, its
    probability. A null text or one without letters is ``und`` with score 0, as are all
    if no labelled document could be learned from. Repeated rows are predicted alike; a
    null ``doc_id`` is passed through. An empty table gives no rows.
    """
    network = learn_languages(docs, doc_id, text, lang)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            letters = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            if model is not None:
                raw, at = text_bytes(batch.column(3))
                for a, b in slices(at):
                    odds = model.document_odds(raw[at[a] : at[b]], at[a : b + 1] - at[a])
                    best[a:b], score[a:b] = odds.argmax(axis=1), odds.max(axis=1)
            best[~letters] = -1
            names = [UNKNOWN if k < 0 else model.labels[k] for k in best.tolist()]
            score = np.where(best < 0, 0.0, np.clip(score, 0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()), pa.array(score)], names=["doc_id", "held_out", "lang_pred", "score"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), is_held_out(doc_id).alias("held_out"), lettered.alias("lettered"), F.col(text).alias("text"))
    return rows.mapInArrow(predict, SCHEMA)
