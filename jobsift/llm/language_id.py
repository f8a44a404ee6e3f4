"""Language identification with a bidirectional gated recurrent network over bytes.

Two gated recurrent layers read each 64-byte window of a text from either end;
together they give every position a probability for each language, and a
document's score is the mean over all its positions.  Everything runs in NumPy:
training by backpropagation through time on the driver, on a bounded sample,
and prediction in Spark tasks over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.frames import broadcast_if_small, map_values, read, stored

WINDOW = 64
HIDDEN = 8
#: Windows that are read at once.
BATCH = 4096
#: Training takes one excerpt of at most this many documents of each language.
SAMPLE_PER_LANGUAGE = 1500
EXCERPT = 160
STEPS = 350
UNKNOWN = "und"


@dataclass
class Layer:
    """One direction: weights of the update gate, reset gate and candidate, one above the other."""

    of_byte: np.ndarray  # 3H x 256, biases included
    of_state: np.ndarray  # 3H x H


@dataclass
class Model:
    languages: list[str]
    forward: Layer
    backward: Layer
    output: np.ndarray  # languages x 2H + 1; the last column is the bias

    def parameters(self) -> list[np.ndarray]:
        both = (self.forward, self.backward)
        return [w for layer in both for w in (layer.of_byte, layer.of_state)] + [self.output]


def new_model(languages: list[str], rng: np.random.Generator) -> Model:
    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    layers = [Layer(weights(3 * HIDDEN, 256), weights(3 * HIDDEN, HIDDEN)) for _ in range(2)]
    return Model(languages, *layers, weights(len(languages), 2 * HIDDEN + 1))


def _step(layer: Layer, symbols: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state, and what its gradient needs; all are units x windows."""
    sums = layer.of_byte.take(symbols, axis=1)
    from_state = layer.of_state @ state
    gates = sums[: 2 * HIDDEN]
    gates += from_state[: 2 * HIDDEN]
    gates *= 0.5
    np.tanh(gates, out=gates)  # the logistic function by way of tanh
    gates *= 0.5
    gates += 0.5
    update, reset, recalled = gates[:HIDDEN], gates[HIDDEN:], from_state[2 * HIDDEN :]
    candidate = np.tanh(sums[2 * HIDDEN :] + reset * recalled)
    return candidate + update * (state - candidate), update, reset, recalled, candidate


def _states(layer: Layer, windows: np.ndarray, order: range) -> np.ndarray:
    """States at each position of ``windows`` (positions x windows), read in ``order``."""
    states = np.empty((len(windows), HIDDEN, windows.shape[1]), layer.of_byte.dtype)
    state = np.zeros(states.shape[1:], states.dtype)
    for t in order:
        state = states[t] = _step(layer, windows[t], state)[0]
    return states


def _probabilities(model: Model, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    scores = model.output[:, :HIDDEN] @ ahead + model.output[:, HIDDEN:-1] @ back + model.output[:, -1:]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def position_probabilities(model: Model, windows: np.ndarray) -> np.ndarray:
    """Probability of each language at each position: positions x languages x windows.

    ``windows`` holds bytes, positions x windows.
    """
    n = len(windows)
    ahead = _states(model.forward, windows, range(n))
    return _probabilities(model, ahead, _states(model.backward, windows, range(n - 1, -1, -1)))


def _layer_gradient(layer: Layer, windows: np.ndarray, order: range, of_states: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time: gradients of the layer's weights from those of its states."""
    state = np.zeros(of_states.shape[1:], of_states.dtype)
    steps = []
    for t in order:
        step = _step(layer, windows[t], state)
        steps.append((t, state, *step[1:]))
        state = step[0]
    of_bytes = np.empty((len(windows), 3 * HIDDEN, windows.shape[1]), of_states.dtype)
    of_weights, later = np.zeros_like(layer.of_state), np.zeros_like(state)
    for t, before, update, reset, recalled, candidate in reversed(steps):
        total = of_states[t] + later
        of_candidate = total * (1 - update) * (1 - candidate**2)
        of_update = total * (before - candidate) * update * (1 - update)
        of_reset = of_candidate * recalled * reset * (1 - reset)
        of_bytes[t] = np.concatenate([of_update, of_reset, of_candidate])
        of_sums = np.concatenate([of_update, of_reset, of_candidate * reset])
        of_weights += of_sums @ before.T
        later = total * update + layer.of_state.T @ of_sums
    symbols = windows.reshape(-1)
    of_byte = [np.bincount(symbols, unit.reshape(-1), 256) for unit in of_bytes.swapaxes(0, 1)]
    return [np.array(of_byte), of_weights]


def gradient(model: Model, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean cross-entropy over all positions, in the order of ``Model.parameters``."""
    n = len(windows)
    onward, homeward = range(n), range(n - 1, -1, -1)
    ahead, back = _states(model.forward, windows, onward), _states(model.backward, windows, homeward)
    error = _probabilities(model, ahead, back)
    error[:, labels, np.arange(len(labels))] -= 1
    error /= windows.size
    inputs = np.concatenate([ahead, back, np.ones_like(ahead[:, :1])], axis=1)
    return [
        *_layer_gradient(model.forward, windows, onward, model.output[:, :HIDDEN].T @ error),
        *_layer_gradient(model.backward, windows, homeward, model.output[:, HIDDEN:-1].T @ error),
        np.einsum("tlw,tuw->lu", error, inputs, optimize=True),
    ]


def fit(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 0) -> Model | None:
    """Train on labelled excerpts with Adam; None without any."""
    names = sorted(set(languages))
    if not names:
        return None
    rng = np.random.default_rng(seed)
    model = new_model(names, rng)
    cut = [(to_windows(text, 32), names.index(name)) for text, name in zip(texts, languages)]
    windows = np.concatenate([w for w, _ in cut])
    labels = np.concatenate([np.full(len(w), label) for w, label in cut])
    weights = model.parameters()
    means, squares = [[np.zeros_like(w) for w in weights] for _ in range(2)]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(windows), 256)
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1))) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for w, g, m, s in zip(weights, gradient(model, np.ascontiguousarray(windows[chosen].T), labels[chosen]), means, squares):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return model


def to_windows(text: str, size: int = WINDOW) -> np.ndarray:
    """The text's bytes in rows of ``size``, the last filled up with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    windows = np.zeros((-(-len(data) // size), size), np.uint8)
    windows.reshape(-1)[: len(data)] = data
    return windows


def predict(model: Model | None, texts: list[str | None]) -> list[tuple[str, float]]:
    """Language and its mean probability for each text; ``und`` and 0 if it is null or has no letter."""
    known = [i for i, text in enumerate(texts) if model and text and any(map(str.isalpha, text))]
    found = [(UNKNOWN, 0.0)] * len(texts)
    if not known:
        return found
    sums = np.zeros((len(known), len(model.languages)))
    queue, owners, held = [], [], 0

    def read_queue() -> None:
        windows, owner = np.concatenate(queue), np.concatenate(owners)
        for at in range(0, len(windows), BATCH):
            part = np.ascontiguousarray(windows[at : at + BATCH].T)
            # Zeros only fill up last windows; a NUL in a text has no say either.
            pooled = (position_probabilities(model, part) * (part > 0)[:, None]).sum(axis=0)
            np.add.at(sums, owner[at : at + BATCH], pooled.T)
        queue.clear()
        owners.clear()

    for k, i in enumerate(known):
        windows = to_windows(texts[i])
        queue.append(windows)
        owners.append(np.full(len(windows), k))
        held += len(windows)
        if held >= BATCH:
            read_queue()
            held = 0
    if queue:
        read_queue()
    shares = sums / sums.sum(axis=1, keepdims=True)
    for i, share in zip(known, shares):
        best = int(share.argmax())
        found[i] = model.languages[best], float(share[best])
    return found


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model | None:
    """Fit a model to ``text`` and ``lang``: one excerpt of each sampled document.

    The sample is fixed by hashes of the texts: those with the smallest.  Only
    the expected range of hashes, four times over, is sorted, so the work does
    not grow with the corpus.  Rows without text or language are left out; of
    repeated texts one counts.
    """
    labelled = docs.where("text <> '' and lang is not null")
    draw = F.xxhash64("text")
    start = F.pmod(draw, F.greatest(F.length("text") - EXCERPT, F.lit(1))) + 1
    excerpts = labelled.select(
        "lang", draw.alias("draw"), F.substring("text", start.cast("int"), F.lit(EXCERPT)).alias("excerpt")
    )
    sizes = stored(labelled.groupBy("lang").agg(F.count_distinct(draw).alias("n")))
    place = F.col("draw") / 2.0**64 + 0.5  # evenly spread from 0 to 1
    ranked = (
        excerpts.join(broadcast_if_small(sizes), "lang")
        .where(place * F.col("n") <= 4 * per_language)
        .groupBy("lang", "draw")
        .agg(F.min("excerpt").alias("excerpt"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw")))
    )
    rows = ranked.where(F.col("rank") <= per_language).orderBy("lang", "rank").collect()
    return fit([row["excerpt"] for row in rows], [row["lang"] for row in rows])


def identify(docs: DataFrame, model: Model | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole of each text."""
    return map_values(docs, text, lambda: lambda texts: predict(model, texts), "lang_pred string, score double", keep)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``, by a model that has not seen the held-out ones."""
    docs = read(spark, tables_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return identify(rows, model, keep=["doc_id", "held_out"])
