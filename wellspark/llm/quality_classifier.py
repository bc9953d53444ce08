"""Quality score of a text from a small byte-level convolutional network in numpy.

A text is cut into overlapping chunks that cover all of it. Learned filters
slide over the embedded bytes of each chunk, each filter keeps its largest
response in the chunk, and the average over the chunks gives one probability.
The network sees nothing but the bytes of the text; a NULL or empty text is
one chunk of padding and gets a score as well.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspark.llm.common import free_name, map_text, read_table

CHUNK = 512
STEP = CHUNK - 32
WIDTH = 8
STRIDE = 2
EMBED = 4
FILTERS = 24
_GROUP = 256  # chunks per matrix product, which bounds memory for texts of any length


def chunks_of(text: bytes | None) -> np.ndarray:
    """Overlapping chunks that cover the whole text, the last padded with zero bytes."""
    data = np.frombuffer(text or b"", np.uint8)
    n = 1 + max(0, -(-(len(data) - CHUNK) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ByteConvNet:
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @staticmethod
    def fresh(rng: np.random.Generator) -> ByteConvNet:
        draw = lambda *shape: rng.normal(0, 1, shape).astype(np.float32)
        return ByteConvNet(
            draw(256, EMBED) * 0.5,
            draw(WIDTH * EMBED, FILTERS) / np.float32(np.sqrt(WIDTH * EMBED)),
            np.zeros(FILTERS, np.float32),
            draw(FILTERS) * 0.1,
            np.zeros(1, np.float32),
        )

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        embedded = self.embed[chunks].reshape(len(chunks), -1)
        view = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBED, axis=1)
        return view[:, :: STRIDE * EMBED]

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Largest response of each filter in each chunk, where it is, and the filter inputs."""
        windows = self.windows(chunks)
        responses = (windows.reshape(-1, WIDTH * EMBED) @ self.filters).reshape(*windows.shape[:2], FILTERS)
        return responses.max(axis=1) + self.bias, responses, windows

    def probabilities(self, texts: list[bytes | None]) -> np.ndarray:
        """One probability per text."""
        parts = [chunks_of(t) for t in texts]
        owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        logits = np.empty(len(owner))
        done, group, size = 0, [], 0
        for i, part in enumerate(parts):
            for start in range(0, len(part), _GROUP):
                group.append(part[start : start + _GROUP])
                size += len(group[-1])
                if size >= _GROUP or (i == len(parts) - 1 and start + _GROUP >= len(part)):
                    top = np.maximum(self.pooled(np.concatenate(group))[0], 0)
                    logits[done : done + size] = top @ self.weights
                    done, group, size = done + size, [], 0
        total = np.bincount(owner, logits, len(parts)) / np.maximum(np.bincount(owner, minlength=len(parts)), 1)
        return 1 / (1 + np.exp(-np.clip(total + self.offset[0], -30, 30)))


def train(examples: list[tuple[list[bytes], int]], epochs: int = 12, batch: int = 32, seed: int = 5) -> ByteConvNet:
    """Fit the network to (chunks of a text, label) pairs with Adam.

    Both labels weigh the same in total while it learns; the offset then takes
    up their real shares, so that a score is the chance of label 1.
    """
    rng = np.random.default_rng(seed)
    net = ByteConvNet.fresh(rng)
    labels = np.array([y for _, y in examples], np.float32)
    if len(set(labels.tolist())) < 2:  # nothing to tell apart: every text gets the share of label 1
        net.weights[:] = 0
        net.offset[:] = 6 * (2 * labels.mean() - 1) if len(labels) else 0
        return net
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    data = [np.frombuffer(b"".join(c), np.uint8).reshape(-1, CHUNK) for c, _ in examples]
    params = [net.embed, net.filters, net.bias, net.weights, net.offset]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for epoch in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(order), batch):
            ids = order[at : at + batch]
            chunks = np.concatenate([data[i] for i in ids])
            sizes = np.array([len(data[i]) for i in ids])
            owner = np.repeat(np.arange(len(ids)), sizes)
            top, responses, windows = net.pooled(chunks)
            active = np.maximum(top, 0)
            mean = np.stack([np.bincount(owner, active[:, f], len(ids)) for f in range(FILTERS)], 1) / sizes[:, None]
            p = 1 / (1 + np.exp(-np.clip(mean @ net.weights + net.offset[0], -30, 30)))
            error = ((p - labels[ids]) * weight[ids] / len(ids)).astype(np.float32)
            back = (error / sizes)[owner][:, None] * net.weights * (top > 0)
            where = responses.argmax(axis=1)
            rows = np.arange(len(chunks))[:, None]
            inputs = windows[rows, where]  # chunk, filter, window values
            to_embed = np.zeros_like(net.embed)
            reach = (where * STRIDE)[:, :, None] + np.arange(WIDTH)
            at_bytes = chunks[rows[:, :, None], reach]
            slopes = (back[:, :, None] * net.filters.T).reshape(*back.shape, WIDTH, EMBED)
            for e in range(EMBED):
                to_embed[:, e] = np.bincount(at_bytes.ravel(), slopes[..., e].ravel(), 256)
            grads = [
                to_embed,
                np.einsum("cf,cfw->wf", back, inputs),
                back.sum(0),
                (error @ mean) + 1e-4 * net.weights,
                error.sum(keepdims=True),
            ]
            step += 1
            rate = 0.01 * (1 - epoch / epochs) + 0.0005
            for p_, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p_ -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    net.offset += np.log(labels.mean() / (1 - labels.mean()))
    return net


def fit(
    docs: DataFrame, labels: DataFrame, label: str, usable, key: str = "doc_id", text: str = "text",
    max_rows: int = 3000, max_chunks: int = 24,
) -> ByteConvNet:
    """Train on labelled documents for which the condition ``usable`` holds.

    At most ``max_rows`` of them, chosen by a hash of their key, are brought
    to the driver, each as up to ``max_chunks`` chunks spread over its whole
    length; both bounds keep the training set's size fixed at any scale.
    """
    chosen = (
        labels.where(usable & F.col(label).isin(0, 1))
        .select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(max_rows)
    )
    texts = docs.select(docs[key].alias("_doc"), docs[text].alias("_text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_key")).select("_key", "_label", "_text")

    def sample():
        def run(texts: pa.Array) -> list:
            out = []
            for t in texts.to_pylist():
                parts = chunks_of(t)
                spread = np.unique(np.linspace(0, len(parts) - 1, max_chunks).astype(int))
                out.append([parts[i].tobytes() for i in spread])
            return [out]

        return run

    got = map_text(rows, "_text", ["_key", "_label"], "chunks array<binary>", sample).collect()
    got.sort(key=lambda r: (r._key, r._label, r.chunks))
    return train([([bytes(c) for c in r.chunks], r._label) for r in got])


def score(docs: DataFrame, net: ByteConvNet, keep: list[str], text: str = "text", column: str = "score") -> DataFrame:
    """Columns ``keep`` and the probability of good quality of each whole text."""
    return map_text(docs, text, keep, f"{column} double", lambda: lambda texts: [net.probabilities(texts.to_pylist())])


GOOD = 0.7


def _held_out(key: str = "doc_id"):
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """The documents that the classifier, trained on the labels, does not reject."""
    net = fit(docs, labels, "quality", ~_held_out(), text=text)
    column = free_name(docs, "_quality_score")
    return score(docs, net, docs.columns, text, column).where(F.col(column) >= GOOD).drop(column)


def quality_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and prediction of every document; a quarter of the labels is held out of the training."""
    docs = read_table(spark, folder, "documents")
    net = fit(docs, read_table(spark, folder, "labels"), "quality", ~_held_out())
    return score(docs, net, ["doc_id"]).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
