"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over embedded bytes; the strongest response of
each filter in a window feeds a softmax over the languages.  The network is
trained in numpy on windows of labelled texts and applied to all windows of a
text, whose probabilities are averaged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
UNKNOWN = "und"
# Labelled windows that a model is fitted on, at most.
TRAINING_ROWS = 6000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Network(NamedTuple):
    embed: np.ndarray    # 256 x EMBEDDING
    kernel: np.ndarray   # widest filter x EMBEDDING, by filter
    bias: np.ndarray
    out: np.ndarray      # filter by language
    out_bias: np.ndarray


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into windows of ``WINDOW`` bytes, the last one padded with zeros;
    also the number of windows of each text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = np.maximum(1, -(-sizes // WINDOW))
    flat = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    begins = (np.cumsum(counts) - counts) * WINDOW
    for at, text in zip(begins.tolist(), texts):
        flat[at:at + len(text)] = np.frombuffer(text, np.uint8)
    return _LOWER[flat].reshape(-1, WINDOW), counts


def _patches(net: Network, data: np.ndarray) -> np.ndarray:
    """What each position's widest filter sees: windows x positions x (width * embedding)."""
    width = max(WIDTHS)
    embedded = net.embed[np.pad(data, ((0, 0), (0, width - 1)))].reshape(len(data), -1)
    seen = np.lib.stride_tricks.sliding_window_view(embedded, width * EMBEDDING, axis=1)[:, ::EMBEDDING]
    return np.ascontiguousarray(seen)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _filter_mask() -> np.ndarray:
    """Ones where a filter may have weights: a narrow filter sees only its first bytes."""
    reach = np.repeat(WIDTHS, FILTERS) * EMBEDDING
    return (np.arange(max(WIDTHS) * EMBEDDING)[:, None] < reach[None, :]).astype(np.float32)


def train(data: np.ndarray, labels: np.ndarray, classes: int, steps: int = 800, batch: int = 64,
          rate: float = 0.004, seed: int = 7) -> Network:
    """Fit a network to labelled windows by at least ``steps`` Adam steps on the cross-entropy."""
    rng = np.random.default_rng(seed)
    mask = _filter_mask()
    net = Network(*(a.astype(np.float32) for a in (
        rng.normal(0, 0.5, (256, EMBEDDING)), rng.normal(0, 0.2, mask.shape) * mask, np.zeros(mask.shape[1]),
        rng.normal(0, 0.2, (mask.shape[1], classes)), np.zeros(classes))))
    mean, square = [np.zeros_like(a) for a in net], [np.zeros_like(a) for a in net]
    step = 0
    while step < steps:
        order = rng.permutation(len(data))
        for at in range(0, len(data), batch):
            part = order[at:at + batch]
            x, n = data[part], len(part)
            seen = _patches(net, x)
            response = seen @ net.kernel
            best = response.argmax(axis=1)
            pooled = np.take_along_axis(response, best[:, None, :], 1)[:, 0] + net.bias
            hidden = np.maximum(pooled, 0)
            error = _softmax(hidden @ net.out + net.out_bias)
            error[np.arange(n), labels[part]] -= 1
            error /= n
            back = (error @ net.out.T) * (pooled > 0)
            at_best = seen[np.arange(n)[:, None], best]
            to_bytes = (back[:, :, None] * net.kernel.T[None]).reshape(n, -1, max(WIDTHS), EMBEDDING)
            padded = np.pad(x, ((0, 0), (0, max(WIDTHS) - 1)))
            used = padded[np.arange(n)[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
            embed = np.zeros_like(net.embed)
            np.add.at(embed, used.ravel(), to_bytes.reshape(-1, EMBEDDING))
            slopes = [embed, np.einsum("nf,nfk->kf", back, at_best) * mask, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for weights, slope, m, v in zip(net, slopes, mean, square):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                weights -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-7)
    return net


def probabilities(net: Network, data: np.ndarray, batch: int = 64) -> np.ndarray:
    """Language probabilities of each window."""
    parts = [np.zeros((0, len(net.out_bias)), np.float32)]
    for at in range(0, len(data), batch):
        pooled = (_patches(net, data[at:at + batch]) @ net.kernel).max(axis=1) + net.bias
        parts.append(_softmax(np.maximum(pooled, 0) @ net.out + net.out_bias))
    return np.concatenate(parts)


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", key_column: str = "doc_id",
        rows: int = TRAINING_ROWS) -> tuple[Network | None, list[str]]:
    """Train on one random window from each of at most ``rows`` labelled texts.

    The sample is the rows with the least hash of ``key_column``.  Windows are cut
    to random lengths, so that short texts are known too.  Without labelled text
    there is no network and no language."""
    size = F.char_length(text_column)
    place = F.pmod(F.xxhash64(F.lit(1), key_column), F.greatest(size - F.lit(WINDOW // 2), F.lit(0)) + 1)
    named = labelled.where(F.col(label_column).isNotNull())
    candidates = named.withColumn("__order", F.xxhash64(key_column)).where(F.col(text_column).rlike(r"\p{L}")) \
        .select(F.col("__order").alias("order"), F.substring(text_column, place + 1, F.lit(WINDOW)).alias("window"), F.col(label_column).alias("label"))
    # Only hashes below a bound that about twice the wanted rows meet leave the tasks; more if many texts have no letter.
    share = 2 * rows / max(named.count(), 1)
    while True:
        bound = min(int(share * 2 ** 64), 2 ** 64 - 1) - 2 ** 63
        sample = candidates.where(F.col("order") <= bound).orderBy("order", "window", "label").limit(rows).toPandas()
        if len(sample) == rows or share >= 1:
            break
        share *= 8
    if sample.empty:
        return None, []
    classes, labels = np.unique(sample["label"].to_numpy(str), return_inverse=True)
    rng = np.random.default_rng(11)
    texts = [t.encode()[:int(n)] for t, n in zip(sample["window"], rng.choice([24, 48, 96, WINDOW, WINDOW, WINDOW], len(sample)))]
    return train(windows(texts)[0], labels, len(classes)), classes.tolist()


def _predictor(net: Network, languages: list[str]):
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found, scores = [], []
        for at in range(0, len(texts), 256):
            data, counts = windows([(t or "").encode("utf-8", "replace") for t in texts.iloc[at:at + 256]])
            shares = np.add.reduceat(probabilities(net, data), np.cumsum(counts) - counts, axis=0) / counts[:, None]
            best = shares.argmax(axis=1)
            found += [languages[i] for i in best]
            scores += np.clip(shares[np.arange(len(best)), best], 0, 1).tolist()
        return pd.DataFrame({"lang": found, "score": scores})

    return predict


def language_column(net: Network | None, languages: list[str], text) -> Column:
    """A struct of the predicted ``lang`` and its ``score`` from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0; without a
    network all texts are."""
    text = F.col(text) if isinstance(text, str) else text
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return unknown
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), _predictor(net, languages)(text)).otherwise(unknown)


def with_known_language(docs: DataFrame, text_column: str = "text", label_column: str = "lang",
                        key_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` in which a language is found, with all their columns.

    Learns from the labels in ``docs`` itself.  Where there are none, every text
    with a letter stays."""
    net, languages = fit(docs, text_column, label_column, key_column)
    if net is None:
        return docs.where(F.col(text_column).rlike(r"\p{L}"))
    return docs.withColumn("__found", language_column(net, languages, text_column)) \
        .where(F.col("__found.lang") != UNKNOWN).drop("__found")
