"""Score documents for toxicity with a small bidirectional recurrent network.

A word enters the network twice: by a vector of its own and by the mean of the
vectors of its character sequences, so unseen forms of a known insult are
recognised too. Gated recurrent units read the words in both directions,
attention pools the words of a window, and the most toxic of all windows, one
from each word on, decides about the document. The network is trained here, in numpy, on a bounded
sample of labelled documents; Spark then scores every whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestack.llm.frames import map_texts
from ridestack.llm.texts import TextSlice, find_words, lower_ascii, mix, text_slices, word_hashes

#: Words in a window.
WINDOW = 24
#: Words that one reading of a text goes through, and those before and after them that it starts from.
READING, LEAD = 48, 12
#: Labelled documents of each class that are learned from, at most.
MAX_TOXIC, MAX_CLEAN = 1500, 2500
BUCKETS = 1 << 15
EMBEDDING, HIDDEN = 8, 8
GRAM = 7
EPOCHS, BATCH, RATE = 6, 512, 0.015
#: Texts of the usual mix that are added to those with a word or character sequence, to rate it before training.
PRIOR_TEXTS = 5

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


@dataclass
class WordTable:
    """Distinct words of a slice: ``index`` names each word's entry, ``grams`` lie in ``gram_first`` bounds."""

    index: np.ndarray
    first: np.ndarray
    word_buckets: np.ndarray
    grams: np.ndarray
    gram_first: np.ndarray


def word_table(part: TextSlice) -> WordTable:
    """Letters and digits of a slice as words in lower case, with hash buckets for words and character sequences."""
    data = _PLAIN[lower_ascii(part.data)]
    words = find_words(data, part.offsets)
    hashes = word_hashes(data, words)
    distinct, at, index = np.unique(hashes, return_index=True, return_inverse=True)
    # Each distinct word with a mark on both sides, one after the other.
    length = words.ends[at] - words.starts[at] + 2
    first = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(first, length)
    source = np.minimum(np.repeat(words.starts[at], length) + np.maximum(place - 1, 0), max(len(data) - 1, 0))
    marked = data[source].astype(np.uint64) if len(data) else np.zeros(0, np.uint64)
    marked[first] = marked[first + length - 1] = 1
    counts = np.maximum(length - GRAM + 1, 1)
    gram_first = np.cumsum(counts) - counts
    start = np.repeat(first - gram_first, counts) + np.arange(counts.sum())
    padded = np.append(marked, np.zeros(GRAM, np.uint64))
    grams = np.zeros(len(start), dtype=np.uint64)
    for i in range(GRAM):
        grams = (grams << np.uint64(8)) | padded[start + i]
    return WordTable(
        index,
        words.first,
        (distinct % np.uint64(BUCKETS)).astype(np.int64),
        (mix(grams) % np.uint64(BUCKETS)).astype(np.int64),
        gram_first,
    )


def window_starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start word and row of every window; a row of no more words than a window has one."""
    return _steps(first, np.where(np.diff(first) > 0, np.maximum(np.diff(first) - WINDOW, 0) + 1, 0), 1)


def _steps(first: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``counts`` places in each row, ``size`` words apart, and their rows."""
    row = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[row] + step * size, row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityNetwork:
    """Weights by name. Gates are stacked as update, reset and candidate; index 0 reads forwards, 1 backwards."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "words": draw(BUCKETS, EMBEDDING, scale=0.1),
            "grams": draw(BUCKETS, EMBEDDING, scale=0.1),
            "inputs": draw(2, 2 * EMBEDDING, 3 * HIDDEN, scale=0.3),
            "states": draw(2, HIDDEN, 3 * HIDDEN, scale=0.3),
            "bias": np.zeros((2, 3 * HIDDEN), np.float32),
            "attention": draw(2 * HIDDEN, scale=0.3),
            "output": draw(2 * HIDDEN, scale=0.3),
            "offset": np.zeros(1, np.float32),
        }

    def vectors(self, table: WordTable) -> np.ndarray:
        """Input vector of each distinct word."""
        bounds = np.append(table.gram_first, len(table.grams))
        vectors = np.empty((len(table.word_buckets), 2 * EMBEDDING), np.float32)
        vectors[:, :EMBEDDING] = self.weights["words"][table.word_buckets]
        for a in range(0, len(vectors), 1 << 15):
            own = bounds[a : a + (1 << 15) + 1]
            grams = self.weights["grams"][table.grams[own[0] : own[-1]]]
            vectors[a : a + len(own) - 1, EMBEDDING:] = np.add.reduceat(grams, own[:-1] - own[0]) / np.diff(own)[:, None]
        return vectors

    def _read(self, projected: np.ndarray, mask: np.ndarray, way: int, trace: list | None) -> np.ndarray:
        """States after each step over ``projected`` inputs (steps, windows, gates), in the given direction.

        Steps outside ``mask`` lie outside the text and leave the state at zero.
        """
        u, h2 = self.weights["states"][way], 2 * HIDDEN
        state = np.zeros((projected.shape[1], HIDDEN), np.float32)
        states = np.empty((*projected.shape[:2], HIDDEN), np.float32)
        for t in range(len(projected))[:: -1 if way else 1]:
            recurrent = state @ u
            gates = _sigmoid(projected[t, :, :h2] + recurrent[:, :h2])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = np.tanh(projected[t, :, h2:] + reset * recurrent[:, h2:])
            if trace is not None:
                trace.append((t, state, update, reset, candidate, recurrent[:, h2:]))
            state = (candidate + update * (state - candidate)) * mask[t, :, None]
            states[t] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention shares, pooled states and probability of each window."""
        share = np.exp(np.clip(states @ self.weights["attention"], -30, 30)) * mask
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        return share, pooled, _sigmoid(pooled @ self.weights["output"] + self.weights["offset"])

    def score_windows(self, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every window of being toxic, and its row.

        Readings overlap by ``LEAD`` words, so each word is read once with the
        words around it, and all windows that hold it share its state.
        """
        projected = [self.vectors(table) @ self.weights["inputs"][i] + self.weights["bias"][i] for i in (0, 1)]
        begin, row = _steps(table.first, -(-np.diff(table.first) // READING), READING)
        # Attention of each word, and what it adds to the output; the last entry only ends the last window.
        share, value = np.zeros(len(table.index) + 1), np.zeros(len(table.index) + 1)
        for a in range(0, len(begin), 2048):
            own = row[a : a + 2048]
            places = begin[a : a + 2048] + np.arange(-LEAD, READING + LEAD)[:, None]
            mask = (places >= table.first[own]) & (places < table.first[own + 1])
            words = table.index[np.where(mask, places, begin[a : a + 2048])]
            states = np.concatenate([self._read(projected[i][words], mask, i, None) for i in (0, 1)], axis=2)
            inner = slice(LEAD, LEAD + READING)
            at, states = places[inner][mask[inner]], states[inner][mask[inner]]
            share[at] = np.exp(np.clip(states @ self.weights["attention"], -30, 30))
            value[at] = share[at] * (states @ self.weights["output"])
        start, row = window_starts(table.first)
        if not len(start):
            return np.zeros(0), row
        bounds = np.stack([start, np.minimum(start + WINDOW, table.first[row + 1])], axis=1).ravel()
        pooled = np.add.reduceat(value, bounds)[::2] / np.add.reduceat(share, bounds)[::2]
        return _sigmoid(pooled + self.weights["offset"]), row

    def gradients(self, table: WordTable, start: np.ndarray, end: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over a batch of windows."""
        w, h2 = self.weights, 2 * HIDDEN
        places, mask = _places(start, end)
        used, words = np.unique(table.index[places], return_inverse=True)
        words = words.reshape(places.shape)
        counts = np.diff(np.append(table.gram_first, len(table.grams)))[used]
        gram_place = np.repeat(table.gram_first[used] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        small = WordTable(words, None, table.word_buckets[used], table.grams[gram_place], np.cumsum(counts) - counts)
        vectors = self.vectors(small)
        inputs = vectors[words]
        traces = [[], []]
        states = np.concatenate(
            [self._read(inputs @ w["inputs"][i] + w["bias"][i], mask, i, traces[i]) for i in (0, 1)], axis=2
        )
        share, pooled, score = self._pool(states, mask)

        found = {name: np.zeros_like(value) for name, value in w.items()}
        error = (score - label) / len(label)
        found["output"], found["offset"] = pooled.T @ error, np.array([error.sum()], np.float32)
        to_pooled = error[:, None] * w["output"]
        to_share = np.einsum("bh,tbh->tb", to_pooled, states)
        to_attention = share * (to_share - (share * to_share).sum(axis=0))
        found["attention"] = np.einsum("tb,tbh->h", to_attention, states)
        to_states = share[:, :, None] * to_pooled + to_attention[:, :, None] * w["attention"]

        to_inputs = np.zeros_like(inputs)
        for i in (0, 1):
            carried = np.zeros((len(label), HIDDEN), np.float32)
            for t, before, update, reset, candidate, recurrent in reversed(traces[i]):
                carried = (carried + to_states[t, :, i * HIDDEN : (i + 1) * HIDDEN]) * mask[t, :, None]
                to_candidate = carried * (1 - update) * (1 - candidate**2)
                to_update = carried * (before - candidate) * update * (1 - update)
                to_reset = to_candidate * recurrent * reset * (1 - reset)
                to_gates = np.concatenate([to_update, to_reset, to_candidate], axis=1)
                to_recurrent = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
                found["states"][i] += before.T @ to_recurrent
                found["inputs"][i] += inputs[t].T @ to_gates
                found["bias"][i] += to_gates.sum(axis=0)
                to_inputs[t] += to_gates @ w["inputs"][i].T
                carried = carried * update + to_recurrent @ w["states"][i].T
        to_vectors = _sum_rows(words.ravel(), to_inputs.reshape(-1, 2 * EMBEDDING), len(vectors))
        found["words"] = _sum_rows(small.word_buckets, to_vectors[:, :EMBEDDING], BUCKETS)
        found["grams"] = _sum_rows(small.grams, np.repeat(to_vectors[:, EMBEDDING:] / counts[:, None], counts, axis=0), BUCKETS)
        return found


def _sum_rows(index: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum of the rows with each index below ``size``."""
    return np.stack([np.bincount(index, column, size) for column in rows.T], axis=1).astype(np.float32)


def _places(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of windows (steps, windows), and which of them lie before the row's end."""
    places = start + np.arange(WINDOW)[:, None]
    mask = places < end
    return np.where(mask, places, start), mask


def train_network(texts: list[str], labels: list[int], seed: int = 1) -> ToxicityNetwork:
    """Learn from whole texts with one label each.

    Which windows of a toxic text are toxic is not known. Training starts from
    those around its words most typical of toxic texts; of clean texts it takes
    windows at random, the most suspicious ones and later the worst mistakes.
    """
    rng, network = np.random.default_rng(seed), ToxicityNetwork(seed)
    if not texts:
        network.weights["offset"][0] = -3.0
        return network
    # One slice: the sample is far smaller than SLICE_ROWS.
    (part,) = text_slices(pa.array(texts, pa.large_string()), 1 << 40)
    table, toxic = word_table(part), np.array(labels) == 1
    row = np.repeat(np.arange(len(texts)), np.diff(table.first))
    if not len(row) or toxic.all() or not toxic.any():
        network.weights["offset"][0] = -3.0
        return network

    # How many toxic and clean texts have each word and each character sequence, a few texts at a time.
    counts = np.diff(np.append(table.gram_first, len(table.grams)))
    seen = np.zeros((2, 2, BUCKETS))
    for a in range(0, len(texts), 200):
        words = slice(table.first[a], table.first[min(a + 200, len(texts))])
        own = table.index[words]
        each = counts[own]
        gram = np.repeat(table.gram_first[own] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        features = (row[words], table.word_buckets[own]), (np.repeat(row[words], each), table.grams[gram])
        for kind, (text, bucket) in enumerate(features):
            pairs = np.unique(text * BUCKETS + bucket)
            for label in (0, 1):
                seen[kind, label] += np.bincount(pairs[toxic[pairs // BUCKETS] == label] % BUCKETS, minlength=BUCKETS)
    # A bucket that few texts share tells little, so each starts with some texts of the usual mix.
    prior = PRIOR_TEXTS * np.array([(~toxic).mean(), toxic.mean()])[:, None]
    shares = np.log((seen + prior) / (np.array([(~toxic).sum(), toxic.sum()])[:, None] + prior))
    by_word, by_gram = shares[:, 1] - shares[:, 0]
    network.weights["words"][:, 0] = np.clip(by_word, -2, 6) / 4
    network.weights["grams"][:, 0] = np.clip(by_gram, -2, 6) / 4
    typical = (by_word[table.word_buckets] + np.maximum.reduceat(by_gram[table.grams], table.gram_first))[table.index]

    starts, start_row = window_starts(table.first)
    order = np.lexsort((rng.random(len(row)), -typical, row))
    filled = np.flatnonzero(np.diff(table.first))
    top = [order[np.minimum(table.first[filled] + k, table.first[filled + 1] - 1)] for k in range(3)]
    chosen = [np.concatenate([t[toxic[row[t]]] for t in top]), np.concatenate([t[~toxic[row[t]]] for t in top])]
    centred = np.concatenate(chosen) - rng.integers(0, WINDOW, sum(map(len, chosen)))
    clean_starts = starts[~toxic[start_row]]
    examples = np.concatenate([centred, rng.choice(clean_starts, min(len(clean_starts), 12_000), replace=False)])
    owner = np.concatenate([row[np.concatenate(chosen)], row[examples[len(centred) :]]])

    moments = {name: [np.zeros_like(v), np.zeros_like(v)] for name, v in network.weights.items()}
    step = 0
    for epoch in range(EPOCHS):
        if epoch in (EPOCHS // 3, 2 * EPOCHS // 3):
            scores, _ = network.score_windows(table)
            order = np.lexsort((scores, start_row))
            worst = order[np.append(np.diff(start_row[order]) > 0, True)]
            worst = worst[~toxic[start_row[worst]]]
            examples, owner = np.append(examples, starts[worst]), np.append(owner, start_row[worst])
        begin = np.maximum(np.minimum(examples, table.first[owner + 1] - WINDOW), table.first[owner])
        for batch in np.array_split(rng.permutation(len(examples)), max(1, len(examples) // BATCH)):
            step += 1
            slopes = network.gradients(table, begin[batch], table.first[owner[batch] + 1], toxic[owner[batch]].astype(np.float32))
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                rate = RATE * (1 - epoch / EPOCHS) / (1 - 0.9**step)
                network.weights[name] -= rate * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
    return network


def score_toxicity(docs: DataFrame, network: ToxicityNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; texts without words score 0."""
    weights = docs.sparkSession.sparkContext.broadcast(network.weights)

    def score(ids: pa.Array, part: TextSlice) -> dict[str, object]:
        reader = ToxicityNetwork.__new__(ToxicityNetwork)
        reader.weights = weights.value
        table = word_table(part)
        found, row = reader.score_windows(table)
        scores = np.zeros(part.rows)
        np.maximum.at(scores, row, found)
        return {"doc_id": ids, "score": scores}

    return map_texts(docs, score, "doc_id long, score double")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityNetwork:
    """Train on the labelled documents of each class with the smallest hashes of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are not used). One
    Spark task holds the sample, which ``MAX_TOXIC`` and ``MAX_CLEAN`` bound,
    and returns the weights. Without labelled documents no text counts as toxic.
    """
    chosen = [
        labels.where(F.col("toxic") == toxic).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for toxic, most in ((1, MAX_TOXIC), (0, MAX_CLEAN))
    ]
    sample = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sample = sample.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        network = train_network([text for _, text, _ in rows], [toxic for *_, toxic in rows])
        weights = [pickle.dumps(network.weights)]
        yield pa.RecordBatch.from_arrays([pa.array(weights, pa.binary())], names=["weights"])

    network = ToxicityNetwork()
    if sample.isEmpty():
        network.weights["output"][:] = 0
        network.weights["offset"][0] = -3.0
    else:
        network.weights = pickle.loads(sample.repartition(1).mapInArrow(train, "weights binary").first().weights)
    return network
