"""Text quality by attention-based multiple-instance learning.

Labels say whether a whole document is good, not which of its passages make it so. A document is
therefore a bag of passages: each is encoded by what it looks like, a gated attention layer learns
which passages matter, and the document's score comes from the weighted mean of its passages'
encodings. Passages are described by character classes, their order and the variety of their words,
so the model works across languages and never sees a document's source or language.

The network is small and learns on the driver from a bounded number of labelled documents. Scoring
reads every passage of every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docgraph.llm.tables import held_out, read_table, without_columns

PASSAGE_WORDS = 64

#: Labelled documents that the model learns from at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 4000

#: Texts that are encoded at once.
TEXTS_AT_ONCE = 400
GOOD = 0.7

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", ".", ",", "!?", ":;",
            "'\"()-", "|", "#$%&*+/<=>@[\\]^_`{}~")
#: Class of each byte: 0 for control characters, the last for parts of non-ASCII characters.
_CLASS_OF = np.zeros(256, np.int64)
for _i, _chars in enumerate(_CLASSES, 1):
    _CLASS_OF[[ord(c) for c in _chars]] = _i
_CLASS_OF[128:] = len(_CLASSES) + 1
_N = len(_CLASSES) + 2

FEATURES = _N * _N + 3


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and each text's number of passages (one at least)."""
    passages, counts, words_of = [], [], []
    for text in texts:
        words = (text or "").split()
        runs = [words[i:i + PASSAGE_WORDS] for i in range(0, len(words), PASSAGE_WORDS)] or [[]]
        if len(runs) > 1 and len(runs[-1]) < PASSAGE_WORDS // 2:
            runs[-2:] = [runs[-2] + runs[-1]]
        counts.append(len(runs))
        passages += [(" ".join(run) + " ").encode("utf-8", "surrogatepass") for run in runs]
        words_of += [(len(run), len(set(run)), sum(a == b for a, b in zip(run, run[1:]))) for run in runs]
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    classes = _CLASS_OF[np.frombuffer(b"".join(passages), np.uint8)]
    pairs = np.repeat(np.arange(len(passages)) * (_N * _N), sizes)
    # Every passage ends with a space, so one stands before each.
    pairs += np.concatenate([classes[-1:], classes[:-1]]) * _N + classes
    table = np.bincount(pairs, minlength=len(passages) * _N * _N).reshape(len(passages), -1)
    words, different, repeats = np.array(words_of, float).T.reshape(3, -1)
    some = np.maximum(words, 1)
    return np.column_stack([np.sqrt(table / sizes[:, None]), different / some, repeats / some,
                            np.log1p(sizes / some)]).astype(np.float32), np.array(counts)


class AttentionModel:
    """Gated attention over passages: learned arrays, and how to score and to learn with them."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, hidden: int = 16, gates: int = 8, seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(size=shape) / np.sqrt(shape[0])
        self.mean, self.spread = mean, spread
        self.arrays = {"encode": draw(len(mean), hidden), "shift": np.zeros(hidden), "value": draw(hidden, gates),
                       "gate": draw(hidden, gates), "attend": draw(gates), "judge": draw(hidden), "bias": np.zeros(1)}

    def _forward(self, features: np.ndarray, counts: np.ndarray):
        a, first = self.arrays, np.cumsum(counts) - counts
        doc = np.repeat(np.arange(len(counts)), counts)
        x = (features - self.mean) / self.spread
        h = np.tanh(x @ a["encode"] + a["shift"])
        t, g = np.tanh(h @ a["value"]), 1 / (1 + np.exp(-(h @ a["gate"])))
        e = (t * g) @ a["attend"]
        e = np.exp(e - np.maximum.reduceat(e, first)[doc])
        weight = e / np.add.reduceat(e, first)[doc]
        bag = np.add.reduceat(weight[:, None] * h, first)
        return x, h, t, g, weight, bag, doc, first, 1 / (1 + np.exp(-(bag @ a["judge"] + a["bias"])))

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward(features, counts)[-1]

    def gradients(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy."""
        a = self.arrays
        x, h, t, g, weight, bag, doc, first, score = self._forward(features, counts)
        error = (score - labels) / len(labels)
        to_bag = np.outer(error, a["judge"])[doc]
        pull = (h * to_bag).sum(axis=1)
        to_e = weight * (pull - np.add.reduceat(weight * pull, first)[doc])
        to_gated = np.outer(to_e, a["attend"])
        to_t, to_g = to_gated * g * (1 - t ** 2), to_gated * t * g * (1 - g)
        to_h = (weight[:, None] * to_bag + to_t @ a["value"].T + to_g @ a["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ to_h, "shift": to_h.sum(axis=0), "value": h.T @ to_t, "gate": h.T @ to_g,
                "attend": (t * g).T @ to_e, "judge": bag.T @ error, "bias": error.sum(keepdims=True)}

    def learn(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 64,
              rate: float = 0.01, decay: float = 1e-3, seed: int = 12):
        """Adam over shuffled batches of documents, with weight decay."""
        rng, step = np.random.default_rng(seed), 0
        means, squares = ({k: np.zeros_like(v) for k, v in self.arrays.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for i in range(0, len(order), batch):
                chosen, step = order[i:i + batch], step + 1
                slopes = self.gradients(np.concatenate([bags[j] for j in chosen]),
                                        np.array([len(bags[j]) for j in chosen]), labels[chosen])
                for k, slope in slopes.items():
                    means[k] = 0.9 * means[k] + 0.1 * slope
                    squares[k] = 0.999 * squares[k] + 0.001 * slope ** 2
                    move = means[k] / (1 - 0.9 ** step) / (np.sqrt(squares[k] / (1 - 0.999 ** step)) + 1e-8)
                    self.arrays[k] -= rate * (1 - epoch / epochs) * (move + decay * self.arrays[k])


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", most: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """A model of the labels (1 good, 0 bad) from at most ``most`` labelled documents.

    Null labels teach nothing; a document with several labels counts as its lowest. Without any
    labelled document, every text scores 0.5.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.min(label).cast("double").alias("label")).orderBy(F.xxhash64("key"), "key").limit(most)

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([encode_passages([t])[0].tobytes() for t in texts], dtype=object)

    # At most ``most`` pairs of numbers, so always small enough to broadcast.
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").select(
        "key", "label", encoded("text").alias("passages")).orderBy("key").collect()
    bags = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    if not bags:
        model = AttentionModel(np.zeros(FEATURES), np.ones(FEATURES))
        model.arrays["judge"][:] = 0
        return model
    every = np.concatenate(bags)
    model = AttentionModel(every.mean(axis=0), every.std(axis=0) + 0.01)
    model.learn(bags, np.array([r["label"] for r in rows]))
    return model


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """The documents with ``score``, between 0 and 1 and higher for better texts.

    A null or empty text is one passage without words and is scored as such. Repeated rows are each
    scored. An input column ``score`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [sent.value.score(*encode_passages(texts.iloc[i:i + TEXTS_AT_ONCE].tolist()))
                 for i in range(0, len(texts), TEXTS_AT_ONCE)]
        return pd.Series(np.concatenate([[], *parts]))

    return without_columns(docs, "score").withColumn("score", score(F.col(text)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from labels of three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out("doc_id", 4, 2).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 4, 2))
    scored = score_quality(docs, learn_quality(docs.where(~F.col("held_out")), labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
