"""A small byte-level convolutional network that scores the quality of texts.

Each byte is embedded in a few numbers; learned filters slide over the bytes of
overlapping chunks that cover the whole text. In each chunk a filter keeps its
highest activation. Over the chunks, the highest and the lowest of these are
kept (a filter that fires nowhere in some chunk shows a monotonous part), and
a logistic layer combines them into one probability. Everything is numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EMBEDDING = 6
WIDTH = 8
STRIDE = 2
FILTERS = 24
# Positions of a chunk, and how far the next chunk's start lies from its own.
CHUNK = 256
STEP = 192
# Chunks that are held in memory at once, however long the text is.
BLOCK = 512
# Parts of a label's texts from which the training sample is drawn.
PARTS = 256


@dataclass
class QualityNet:
    """The weights: byte embedding, filters with biases, and the logistic layer."""

    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    @classmethod
    def new(cls, seed: int = 7) -> QualityNet:
        draw = np.random.default_rng(seed)
        return cls(
            draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            draw.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            draw.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            0.0,
        )

    def pooled(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest and lowest chunk activation of each filter, the positions they come from, and the bytes."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
        if len(data) < WIDTH:
            data = np.concatenate((data, np.zeros(WIDTH - len(data), np.uint8)))
        positions = (len(data) - WIDTH) // STRIDE + 1
        # The last chunk ends with the text.
        starts = np.unique(np.append(np.arange(0, max(1, positions - CHUNK + 1), STEP), max(0, positions - CHUNK)))
        high, low = np.full(FILTERS, -np.inf, np.float32), np.full(FILTERS, np.inf, np.float32)
        high_at, low_at = np.zeros(FILTERS, np.int64), np.zeros(FILTERS, np.int64)
        each = np.arange(FILTERS)
        for k in range(0, len(starts), BLOCK):
            own = starts[k : k + BLOCK]
            end = min(positions, own[-1] + CHUNK)
            part = self.embed[data[own[0] * STRIDE : (end - 1) * STRIDE + WIDTH]]
            windows = np.lib.stride_tricks.sliding_window_view(part.reshape(-1), WIDTH * EMBEDDING)[:: STRIDE * EMBEDDING]
            activation = windows @ self.filters
            size = min(CHUNK, positions)
            chunks = np.lib.stride_tricks.sliding_window_view(activation, size, axis=0)[own - own[0]]
            best = chunks.argmax(axis=2)
            value = np.take_along_axis(chunks, best[:, :, None], axis=2)[:, :, 0]
            at = best + own[:, None]
            top, bottom = value.argmax(axis=0), value.argmin(axis=0)
            above, below = value[top, each] > high, value[bottom, each] < low
            high[above], high_at[above] = value[top, each][above], at[top, each][above]
            low[below], low_at[below] = value[bottom, each][below], at[bottom, each][below]
        return np.concatenate((high, low)) + np.tile(self.bias, 2), np.concatenate((high_at, low_at)), data

    def score(self, text: str | None) -> float:
        """Probability that the text is good; null counts as empty."""
        hidden = np.maximum(self.pooled(text)[0], 0)
        return float(1 / (1 + np.exp(-np.clip(hidden @ self.out + self.out_bias, -30, 30))))


def train(texts: list[str | None], labels: list[int], weights: list[float], epochs: int = 8, rate: float = 0.01, seed: int = 7) -> QualityNet:
    """Fit a network by stochastic gradient steps (Adam) on small groups of texts."""
    net, draw = QualityNet.new(seed), np.random.default_rng(seed)
    names = ("embed", "filters", "bias", "out")
    first = {n: np.zeros_like(getattr(net, n)) for n in names} | {"out_bias": 0.0}
    second = {n: np.zeros_like(getattr(net, n)) for n in names} | {"out_bias": 0.0}
    steps, group = 0, 16
    for epoch in range(epochs):
        order = draw.permutation(len(texts))
        for k in range(0, len(order), group):
            slope = {n: np.zeros_like(getattr(net, n)) for n in names} | {"out_bias": 0.0}
            for i in order[k : k + group]:
                value, at, data = net.pooled(texts[i])
                hidden = np.maximum(value, 0)
                error = weights[i] * (1 / (1 + np.exp(-np.clip(hidden @ net.out + net.out_bias, -30, 30))) - labels[i])
                slope["out"] += error * hidden
                slope["out_bias"] += error
                # Only the positions that were kept pass the error on.
                back = (error * net.out * (value > 0)).astype(np.float32)
                slope["bias"] += back[:FILTERS] + back[FILTERS:]
                taken = data[(at * STRIDE)[:, None] + np.arange(WIDTH)]
                seen = net.embed[taken].reshape(len(at), -1) * back[:, None]
                slope["filters"] += (seen[:FILTERS] + seen[FILTERS:]).T
                to_bytes = (np.tile(net.filters.T, (2, 1)) * back[:, None]).reshape(-1, EMBEDDING)
                np.add.at(slope["embed"], taken.reshape(-1), to_bytes)
            steps += 1
            pace = rate * (1 - epoch / epochs) * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
            for n, g in slope.items():
                g = g / group
                first[n] = 0.9 * first[n] + 0.1 * g
                second[n] = 0.999 * second[n] + 0.001 * g * g
                setattr(net, n, getattr(net, n) - pace * first[n] / (second[n] ** 0.5 + 1e-8))
    return net


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id", per_label: int = 1500, max_bytes: int = 16_384) -> QualityNet:
    """Train on a bounded sample: ``per_label`` texts of each label, each of at most ``max_bytes`` bytes.

    The texts are those with the lowest hash of their identifier, so a rerun
    trains the same network. Each is weighted by how many labelled texts its
    sample stands for, so scores keep the true share of good texts. Rows with
    a null text or a label other than 0 and 1 are left out; without any rows,
    the untrained network is returned. Of texts and labels with one identifier,
    the lowest counts.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= max_bytes)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    # The sample is drawn without the texts, which are then fetched for it alone.
    rows = known.groupBy("id").agg(F.min("label").alias("label")).join(texts.select("id"), "id", "left_semi")
    counts = dict(tuple(x) for x in rows.groupBy("label").count().collect())
    drawn = rows
    # First in parts, so that no task sorts all identifiers of a label.
    for group in (["label", F.pmod(F.xxhash64("id"), F.lit(PARTS))], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id")
        drawn = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    # At most two times per_label rows.
    found = texts.join(F.broadcast(drawn), "id").groupBy("label", "place").agg(F.min("text").alias("text"))
    sample = sorted(found.collect(), key=lambda x: (x.label, x.place))
    total = sum(counts.values())
    taken = {k: min(n, per_label) for k, n in counts.items()}
    weights = [counts[x.label] / total * len(sample) / taken[x.label] for x in sample]
    return train([x.text for x in sample], [x.label for x in sample], weights)


def score_texts(docs: DataFrame, net: QualityNet, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of being good for each whole text, null and empty ones included."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": [net.score(x) for x in batch["text"]]})

    schema = StructType().add("id", docs.schema[id_col].dataType).add("score", "double")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema).withColumnRenamed("id", id_col)
