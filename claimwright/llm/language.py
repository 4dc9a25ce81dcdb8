"""Language identification with a small byte convolutional network.

A text is read as windows of 256 bytes.  Filters of two, three and four bytes
slide over a window, each keeps its highest response, and a softmax over those
gives the window's language.  A document's score is the mean over all of its
windows, weighted by their bytes.

The network is trained on the driver, on a bounded number of labelled windows.
A filter's response to a run of bytes is a sum of one number per byte and
position, so prediction adds looked-up rows of precomputed byte-pair tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.llm.stages import documents
from claimwright.llm.words import blocks
from claimwright.session import ship_package

WINDOW = 256
# Bytes of text that are cut into windows together.
BLOCK_BYTES = 1 << 21
WIDTHS = (2, 3, 4)
FILTERS = 12
UNKNOWN = "und"
# Labelled texts per language that training uses at most, and windows taken from each.
TEXTS_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 3
# The share of labelled texts that show how sure the network is of texts it hasn't seen.
HELD_OUT_ONE_IN = 20


@dataclass
class Network:
    """Filters by width, each (position, byte, filter), and the softmax layer."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Responses to every pair of bytes, for two positions at a time."""
        tables = {}
        for width, f in self.filters.items():
            tables[width] = [
                (f[i][:, None] + (f[i + 1] if i + 1 < width else np.zeros_like(f[i]))[None]).reshape(65536, -1)
                for i in range(0, width, 2)]
        return tables

    def windows(self, data: np.ndarray, tables: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Probabilities of every language for windows (rows of bytes, zero padded)."""
        pairs = np.zeros(data.shape, np.int64)
        pairs[:] = data
        pairs *= 256
        pairs[:, :-1] += data[:, 1:]
        pooled = []
        for width, parts in tables.items():
            n = data.shape[1] - width + 1
            response = parts[0][pairs[:, :n]]
            for i, part in enumerate(parts[1:], 1):
                response += part[pairs[:, 2 * i : 2 * i + n]]
            pooled.append(response.max(axis=1))
        return softmax(np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0) @ self.out + self.out_bias)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 5, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network to labelled windows by Adam on the cross entropy.

    Only the position with a filter's highest response gets a gradient, so
    each step touches a few bytes of each window.
    """
    rng = np.random.default_rng(seed)
    width_of = np.repeat(WIDTHS, FILTERS)
    weights = {f"f{w}": rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    weights |= {"bias": np.zeros(len(width_of), np.float32), "out_bias": np.zeros(len(languages), np.float32),
                "out": rng.normal(0, 0.3, (len(width_of), len(languages))).astype(np.float32)}
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            x, y = windows[order[at : at + batch]], labels[order[at : at + batch]]
            pooled, places = [], []
            for w in WIDTHS:
                n = x.shape[1] - w + 1
                response = sum(weights[f"f{w}"][i][x[:, i : i + n]] for i in range(w))
                places.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
            hidden = np.concatenate(pooled, axis=1) + weights["bias"]
            active = np.maximum(hidden, 0)
            error = softmax(active @ weights["out"] + weights["out_bias"])
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ weights["out"].T) * (hidden > 0)
            grads = {"out": active.T @ error, "out_bias": error.sum(0), "bias": back.sum(0)}
            rows, columns = np.arange(len(y))[:, None], np.arange(FILTERS)[None]
            for k, w in enumerate(WIDTHS):
                grads[f"f{w}"] = np.zeros_like(weights[f"f{w}"])
                for i in range(w):
                    np.add.at(grads[f"f{w}"][i], (x[rows, places[k] + i], columns), back[:, k * FILTERS : (k + 1) * FILTERS])
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return Network(languages, {w: weights[f"f{w}"] for w in WIDTHS}, weights["bias"], weights["out"], weights["out_bias"])


def labelled_windows(docs: DataFrame, text: str, label: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """A bounded number of windows from distinct labelled texts, picked by a hash of the text.

    Every third window is a short one, as from a short document.
    """
    usable = docs.select(F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("label")).where(
        "label IS NOT NULL AND length(text) > 0")
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    languages = sorted(counts)
    if not languages:
        return np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64), []
    part = F.element_at(F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, TEXTS_PER_LANGUAGE / counts[k]))]), F.col("label"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    last = F.greatest(F.char_length("text") - WINDOW, F.lit(0))
    starts = [(F.lit(1) + F.pmod(F.xxhash64("text", F.lit(i)), last + 1)).cast("int") for i in range(WINDOWS_PER_TEXT)]
    picked = usable.where(share < part).select("label", F.array(*[F.substring("text", at, F.lit(WINDOW)) for at in starts]).alias("w"))
    rows = sorted(tuple(r) for r in picked.distinct().collect())
    windows = np.zeros((len(rows) * WINDOWS_PER_TEXT, WINDOW), np.uint8)
    for i, (_, pieces) in enumerate(rows):
        for j, piece in enumerate(pieces):
            data = piece.encode()[: WINDOW if j else 16 + 80 * (i % 4)]
            windows[i * WINDOWS_PER_TEXT + j, : len(data)] = np.frombuffer(data, np.uint8)
    return windows, np.repeat([languages.index(r[0]) for r in rows], WINDOWS_PER_TEXT), languages


def fit(docs: DataFrame, text: str = "text", label: str = "lang") -> Network:
    """A network for the labels of ``docs``; rows without text or label are ignored."""
    return train(*labelled_windows(docs, text, label))


def predictor(network: Network) -> object:
    """A column function from texts to (language, score, certainty).

    The whole text counts.  ``score`` is the mean probability of the language
    over all windows.  ``certainty`` is that of each window's own likeliest
    language, so a text in two learned languages has a low score but a high
    certainty.  A NULL text or one without a letter is ``und`` with 0 for both,
    and so is every text when nothing was learned.
    """
    tables: dict[int, list[np.ndarray]] = {}

    def probabilities(texts: pa.Array) -> np.ndarray:
        """Mean probability of each language by text, and in the last column the certainty."""
        total = np.zeros((len(texts), len(network.languages) + 1))
        for first, data, offsets in blocks(texts, BLOCK_BYTES):
            sizes = np.diff(offsets)
            counts = -(-sizes // WINDOW)
            owner = np.repeat(np.arange(len(sizes)), counts)
            nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = offsets[owner] + nth * WINDOW
            lengths = np.minimum(WINDOW, offsets[owner + 1] - starts)
            padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
            for a in range(0, len(owner), 256):
                s, n = starts[a : a + 256], lengths[a : a + 256]
                x = padded[s[:, None] + np.arange(WINDOW)]
                x[np.arange(WINDOW) >= n[:, None]] = 0
                found = network.windows(x, tables)
                np.add.at(total, first + owner[a : a + 256], np.column_stack([found, found.max(axis=1)]) * n[:, None])
        return total / np.maximum(total[:, :-1].sum(axis=1, keepdims=True), 1e-30)

    def predict(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.update(network.pair_tables())
        if network.languages:
            found = probabilities(texts)
            found, certainty = found[:, :-1], found[:, -1]
            best, score = [network.languages[i] for i in found.argmax(axis=1)], found.max(axis=1)
        else:
            best, score, certainty = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        return pa.StructArray.from_arrays(
            [pa.array(best, pa.string()), pa.array(np.clip(score, 0, 1)), pa.array(np.clip(certainty, 0, 1))], ["lang", "score", "certainty"])

    run = F.arrow_udf(predict, "lang string, score double, certainty double")

    def column(text: Column) -> Column:
        lettered = text.cast("string").rlike(r"\p{L}")
        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("certainty"))
        return F.when(lettered, run(F.coalesce(text.cast("string"), F.lit("")))).otherwise(nothing)

    return column


def least_certainty(held_out: DataFrame, predict: object, languages: int) -> float:
    """The certainty below which a text resembles no learned language.

    It lies a third of the way from pure chance to the least sure of the
    ``held_out`` texts, which are in a learned language but weren't learned
    from.  They may be few, so others can be less sure, short ones above all.
    """
    least = held_out.agg(F.min(predict(F.col("text")).getField("certainty"))).first()[0]
    chance = 1 / languages
    return chance + ((1.0 if least is None else least) - chance) / 3


def known_language(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """``docs`` without those whose language can't be told.

    Those are blank texts, bare numbers, and texts that resemble no learned
    language enough, such as most in another one.  What is enough is set in
    each run on a twentieth of the labelled texts, which training doesn't see.
    A text in several learned languages stays.  Without any label nothing can
    be learned, and all documents stay.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(text).cast("string").alias("text"), F.col(label).alias("label")).where("label IS NOT NULL")
    held_out = F.pmod(F.xxhash64("text", F.lit("held out")), F.lit(HELD_OUT_ONE_IN)) == 0
    network = fit(known.where(~held_out), "text", "label")
    if not network.languages:
        return docs
    predict = predictor(network)
    bound = least_certainty(known.where(held_out & F.col("text").rlike(r"\p{L}")), predict, len(network.languages))
    return docs.where(predict(F.col(text)).getField("certainty") >= bound)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, data_dir).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text", "lang")
    predict = predictor(fit(docs.where(~F.col("held_out"))))
    return docs.select("doc_id", "held_out", predict(F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
