"""Document quality from a conditional random field over its lines.

Every line is good or bad.  What speaks for either are shares of character kinds in
the line and its neighbours, its length, and whether the document had it before; a
linear chain links the labels of adjacent lines.  The forward-backward algorithm
gives each line's probability of being good.  A document's score is their mean
weighted by line length, set against the labels by a logistic curve so that it
reads as the probability of label 1.

Lines end at line ends; a null or empty text is one empty line.  Texts of any
length are scored whole.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b".,;:", b"!?", b"#$%&*@^~=+", b"|<>{}[]()_/\\-", b"\"'`"]
_KIND = np.full(256, len(KINDS), np.uint8)
for _i, _kind in enumerate(KINDS):
    _KIND[list(_kind)] = _i
N_FEATURES = 3 * (len(KINDS) + 4) + 1
SAMPLE_DOCS = 4000


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each line with those of its neighbours and a constant; line weights."""
    data = (text or "").encode("utf-8", "surrogatepass")
    raw = np.frombuffer(data, np.uint8)
    ends = np.r_[np.flatnonzero(raw == 10), len(raw)]
    starts = np.r_[0, ends[:-1] + 1]
    sizes = ends - starts
    kinds = _KIND[raw]
    own = np.zeros((len(ends), len(KINDS) + 4))
    line = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends + 1]))[:len(raw)]
    counts = np.bincount(line * (len(KINDS) + 1) + kinds, minlength=len(ends) * (len(KINDS) + 1)).reshape(len(ends), -1)
    own[:, :len(KINDS)] = 4 * counts[:, :len(KINDS)] / np.maximum(sizes, 1)[:, None]
    own[:, -4] = np.log1p(sizes) / 5
    own[:, -3] = np.minimum(sizes / (counts[:, 2] + 1), 30) / 10  # mean word length
    seen: set[bytes] = set()
    for i, part in enumerate(data.split(b"\n")):
        own[i, -2] = part in seen and len(part) > 0
        seen.add(part)
    own[:, -1] = sizes == 0
    edge = np.zeros((1, own.shape[1]))
    around = np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge]), np.ones((len(ends), 1))])
    return around, sizes + 1.0


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


class LineField:
    """Weights of a binary linear-chain field; ``turn`` is the score of two adjacent lines being alike."""

    def __init__(self, weights: np.ndarray | None = None, turn: float = 0.0):
        self.weights = np.zeros(N_FEATURES) if weights is None else weights
        self.turn = turn
        self.curve = np.array([1.0, 0.0])  # slope and shift of the logistic curve

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the lines of many documents in a row: P(good), and P(like the line before) (0 for first lines).

        All documents advance together, one line a step.
        """
        order = np.argsort(-lengths, kind="stable")
        first = (np.cumsum(lengths) - lengths)[order]
        size = lengths[order]
        steps = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(steps), side="left")
        alike, good = np.tanh(self.turn / 2), 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
        ahead, back = np.empty_like(good), np.full_like(good, 0.5)  # P(good) from the lines up to, and after, each
        ahead[first] = good[first]
        for t in range(1, steps):
            at = first[:active[t]] + t
            prior = 0.5 + alike * (ahead[at - 1] - 0.5)
            up = prior * good[at]
            ahead[at] = up / (up + (1 - prior) * (1 - good[at]))
        for t in range(steps - 1, 0, -1):
            at = first[:active[t]] + t
            up = back[at] * good[at]
            back[at - 1] = 0.5 + alike * (up / (up + (1 - back[at]) * (1 - good[at])) - 0.5)
        up = ahead * back
        both = up / (up + (1 - ahead) * (1 - back))
        same = np.zeros_like(good)
        inner = np.ones(len(good), bool)
        inner[first] = False
        at = np.flatnonzero(inner)
        later = back[at] * good[at], (1 - back[at]) * (1 - good[at])
        keep = (1 + alike) / 2
        stay = keep * (ahead[at - 1] * later[0] + (1 - ahead[at - 1]) * later[1])
        move = (1 - keep) * (ahead[at - 1] * later[1] + (1 - ahead[at - 1]) * later[0])
        same[at] = stay / (stay + move)
        return both, same

    def fit(self, features: list[np.ndarray], labels: np.ndarray, rounds: int = 150, shrink: float = 1e-3) -> LineField:
        """Maximise the likelihood of labelled documents, whose lines all carry their document's label."""
        lengths = np.array([len(f) for f in features])
        x, y = np.vstack(features), np.repeat(labels.astype(float), lengths)
        share = np.repeat(1 / lengths, lengths)  # every document counts alike
        inner = np.ones(len(y), bool)
        inner[np.cumsum(lengths) - lengths] = False
        theta, mean, square = np.zeros(N_FEATURES + 1), 0.0, 0.0
        for i in range(1, rounds + 1):
            self.weights, self.turn = theta[:-1], theta[-1]
            good, same = self.marginals(x @ self.weights, lengths)
            slope = np.r_[x.T @ ((y - good) * share), ((1 - same) * share)[inner].sum()] / len(lengths) - shrink * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            theta = theta + 0.2 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
        self.weights, self.turn = theta[:-1], float(theta[-1])
        # Each line's weight is its length, which the features hold as its logarithm.
        means = self._means(features, [np.exp(5 * f[:, len(KINDS)].astype(float)) for f in features])
        sides, aim = np.stack([_logit(means), np.ones(len(means))], axis=1), labels.astype(float)
        for _ in range(25):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(sides @ self.curve, -30, 30)))
            slope = sides.T @ (aim - p) - 0.1 * (self.curve - [1.0, 0.0])
            bend = (sides * (p * (1 - p))[:, None]).T @ sides + 0.1 * np.eye(2)
            self.curve = self.curve + np.clip(np.linalg.solve(bend, slope), -1, 1)
        self.curve[0] = max(self.curve[0], 0.1)
        return self

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is good."""
        if not texts:
            return np.zeros(0)
        means = self._means(*zip(*map(line_features, texts)))
        return 1 / (1 + np.exp(-np.clip(_logit(means) * self.curve[0] + self.curve[1], -30, 30)))

    def _means(self, features: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
        """Length-weighted mean of the lines' P(good) in each document."""
        lengths = np.array([len(w) for w in weights])
        good, _ = self.marginals(np.concatenate([f @ self.weights for f in features]), lengths)
        starts, weight = np.cumsum(lengths) - lengths, np.concatenate(weights)
        return np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LineField:
    """Fit on at most ``sample_docs`` of ``labels`` (doc_id, quality 0 or 1), chosen by a hash of their id.

    Without labelled documents every score is 0.5.
    """
    chosen = (labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_docs))

    def rows(batches):
        for batch in batches:
            features = [line_features(t)[0].astype(np.float32).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.binary())], ["quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(rows, "quality int, features binary").collect())
    if not rows:
        return LineField()
    rows.sort()
    return LineField().fit([np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES) for r in rows],
                           np.array([r.quality for r in rows]))


def quality_score(text: Column | str, field: LineField) -> Column:
    """Score of a text column, 0 to 1; higher is better."""

    @arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [field.scores(texts.slice(i, 500).to_pylist()) for i in range(0, len(texts), 500)]
        return pa.array(reduce(np.append, parts, np.zeros(0)), pa.float64())

    return score(text)
