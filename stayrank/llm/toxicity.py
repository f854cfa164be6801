"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on what
sets toxic text apart: words that recur in toxic examples and occur in no
ordinary one.  Every window of a text is compressed with the ordinary
dictionary alone and with both; how many bytes the toxic one saves is the
window's distance.  The counts of windows above a row of distances are turned
into a probability by a logistic calibration on examples that the dictionaries
have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 32
OVERLAP = 12  # longer than most words, so each lies whole in some window
ORDINARY_BYTES = 8192
TOXIC_BYTES = 1024
SAVED = (1, 2, 3, 4, 5, 6, 8)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too few examples to choose from: they are the dictionary
        return b" ".join(samples)[-size:]


@dataclass
class ToxicityModel:
    """The two dictionaries and the calibration; small enough to travel with a task."""

    ordinary: bytes
    toxic: bytes
    centre: np.ndarray = field(default_factory=lambda: np.zeros(len(SAVED) + 3))
    scale: np.ndarray = field(default_factory=lambda: np.ones(len(SAVED) + 3))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(SAVED) + 4))

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            settings = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=WINDOW, dict_size=ORDINARY_BYTES + TOXIC_BYTES, min_match=4,
                strategy=zstandard.STRATEGY_LAZY, write_content_size=False, write_dict_id=False)
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        return made

    def features(self, texts: list[bytes | None]) -> np.ndarray:
        plain, both = (c.compress for c in self.compressors())
        rows = []
        for text in texts:
            text = text or b""
            windows = [text[i:i + WINDOW] for i in range(0, max(1, len(text)), WINDOW - OVERLAP)]
            saved = np.array([len(plain(w)) - len(both(w)) for w in windows])
            rows.append([*np.log1p([(saved >= s).sum() for s in SAVED]), saved.max(), np.log(len(saved)), saved.mean()])
        return np.array(rows, float).reshape(-1, len(SAVED) + 3)

    def scores(self, texts: list[bytes | None]) -> np.ndarray:
        """The chance, 0 to 1, that each text is toxic."""
        scaled = (self.features(texts) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + scaled @ self.weights[1:], -30, 30)))

    def calibrate(self, texts: list[bytes], labels: np.ndarray, rarity: float) -> None:
        """Fit the logistic weights (Newton steps with a small ridge), then set the threshold.

        ``rarity``: how many ordinary texts each ordinary example stands for,
        against one toxic text per toxic example.  The weights are shifted so
        that a score of one half is where precision and recall balance best.
        """
        found = self.features(texts)
        self.centre, self.scale = found.mean(axis=0), found.std(axis=0) + 1e-9
        rows = np.column_stack((np.ones(len(found)), (found - self.centre) / self.scale))
        ridge = np.ones(rows.shape[1])
        ridge[0] = 1e-6

        def loss(weights: np.ndarray) -> float:
            return np.logaddexp(0, rows @ weights).sum() - labels @ rows @ weights + ridge @ weights ** 2 / 2

        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))
            curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.diag(ridge)
            step = np.linalg.solve(curve, rows.T @ (labels - chance) - ridge * self.weights)
            while loss(self.weights + step) > loss(self.weights) and np.abs(step).max() > 1e-9:
                step = step / 2  # a full step may overshoot
            self.weights = self.weights + step
        margin = rows @ self.weights
        order = np.argsort(-margin, kind="stable")
        caught = np.cumsum(labels[order])
        wrong = np.cumsum(1 - labels[order]) * rarity
        best = int(np.argmax(2 * caught / (caught + wrong + labels.sum())))
        self.weights[0] -= margin[order[best:best + 2]].mean()


def train(texts: list[bytes], labels: list[int], rarity: float = 1.0) -> ToxicityModel:
    """Dictionaries from the first three fifths of the examples, calibration on the rest."""
    cut = len(texts) * 3 // 5
    toxic = [t for t, y in zip(texts[:cut], labels) if y]
    ordinary = [t for t, y in zip(texts[:cut], labels) if not y]
    usual = {word for text in ordinary for word in text.lower().split()}
    common = Counter(word for text in toxic for word in set(text.lower().split()))
    telling = [b" ".join(w for w in text.split() if common[w.lower()] > 2 and w.lower() not in usual) for text in toxic]
    pieces = [text[i:i + 128] for text in ordinary for i in range(0, len(text), 128)]
    model = ToxicityModel(_dictionary(pieces, ORDINARY_BYTES), _dictionary([t for t in telling if t], TOXIC_BYTES))
    if 0 < sum(labels[cut:]) < len(labels) - cut:
        model.calibrate(texts[cut:], np.array(labels[cut:], float), rarity)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 2500, max_bytes: int = 20_000) -> ToxicityModel:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0/1), fitted on the session's own machine.

    Draws at most ``max_examples`` labels of each kind by a hash and fetches
    their texts; those that are null, empty or longer than ``max_bytes`` are
    left out, as are null labels.  Without examples every text scores one half.
    """
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = None
    for label in (0, 1):
        part = known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(max_examples)
        drawn = part if drawn is None else drawn.unionByName(part)
    size = F.octet_length("text")
    # Twice max_examples rows at most, so the texts themselves are not shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").filter((size > 0) & (size <= max_bytes)).select(
        F.xxhash64("doc_id", F.lit(2)).alias("place"), F.col("text").cast("binary").alias("text"), "toxic").collect()
    rows.sort(key=lambda r: r.place)  # mixes the labels
    taken = [sum(r.toxic == label for r in rows) for label in (0, 1)]
    rarity = total[0] / taken[0] / (total[1] / taken[1]) if all(taken) else 1.0
    return train([bytes(r.text) for r in rows], [r.toxic for r in rows], rarity)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text).

    All windows of a text count.  A null text scores like an empty one,
    repeated rows score alike, other columns are ignored, an empty table gives
    an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.scores(batch.column(1).to_pylist()))], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, f"doc_id {kind}, score double")
