"""Toxicity scores learned from document labels, located at single sentences.

Multiple-instance learning: only whole documents are labelled, but a document is toxic
because some sentence of it is.  Every sentence gets its own probability from the words
it holds, and a document's probability is their noisy-or, ``1 - prod(1 - p)``.  Fitting
that product to the document labels teaches the sentence scores, which then point at the
offending sentences.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.common import map_texts

SENTENCE = re.compile(rb"[^.!?\n]+")
# Bytes that separate words: white space and ASCII punctuation.
SEPARATORS = b" \t\r\v\f\"'(),-/:;<>[]{}|*_#="
SPACED = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
# Words also count by how they begin, which covers inflected and compound forms.
PREFIXES = (4, 5)
# Sentences less likely to be toxic than this don't add up.  Without it, the small doubts about
# thousands of clean sentences would make any long text toxic.
DOUBT = 0.3


def word_features(word: bytes) -> set[str]:
    """The features of one word: itself and its first letters."""
    text = word.decode("utf-8", "replace")
    return {text} | {text[:n] + "~" for n in PREFIXES if len(text) >= n}


def sentence_spans(text: str) -> list[tuple[int, int, list[bytes]]]:
    """Start and end byte and the lower-case words of each sentence."""
    raw = text.encode("utf-8").lower().translate(SPACED)
    found = ((m.start(), m.end(), m.group().split()) for m in SENTENCE.finditer(raw))
    return [x for x in found if x[2]]


@dataclass
class ToxicityModel:
    """Weights of the features that tell toxic sentences, and the score of a plain one."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def word_weights(self) -> dict[bytes, float]:
        """A lookup that computes each word's weight once."""
        return _Weights(self.weights)

    def score(self, text: str, lookup: dict[bytes, float]) -> tuple[float, list[tuple]]:
        """The document's probability and its sentences of probability 0.5 or more.

        The most suspicious sentence always counts, others from DOUBT on.  A text without
        words counts as one sentence without known features.
        """
        logits, found = [], []
        raw = text.encode("utf-8").lower().translate(SPACED)
        for m in SENTENCE.finditer(raw):
            words = m.group().split()
            if not words:
                continue
            z = self.bias + sum(map(lookup.__getitem__, words))
            logits.append(z)
            if z >= 0:
                found.append((m.start(), m.end()))
        z = np.array(logits or [self.bias])
        counted = z[z >= np.log(DOUBT / (1 - DOUBT))]
        total = float(np.logaddexp(0, counted if len(counted) else z.max()).sum())
        return -float(np.expm1(-total)), found


class _Weights(dict):
    LIMIT = 500_000

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.features = weights

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = sum(self.features.get(f, 0.0) for f in word_features(word))
        return value


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "toxic", max_labelled: int = 20_000, max_features: int = 500,
        rounds: int = 400) -> ToxicityModel:
    """Learns sentence scores from labelled documents.

    At most ``max_labelled`` labelled documents are used, picked by a hash of their id;
    the ``max_features`` features most associated with the label get weights; ten times as many
    find no more toxic texts.  Repeated
    labels of a document count once (toxic wins), null labels don't count.  Without both
    kinds of labels the model knows no features and scores every text near 0.
    """
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("y"))
              .dropna().groupBy("id").agg(F.max("y").alias("y"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    bags = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id"))

    def presence(texts: list[str]) -> list[list]:
        cache: dict[bytes, set[str]] = {}
        out = []
        for t in texts:
            words = {w for *_, ws in sentence_spans(t) for w in ws}
            out.append(sorted(set().union(*(cache.get(w) or cache.setdefault(w, word_features(w))
                                            for w in words))))
        return [out]

    n = {bool(r.y): r.n for r in bags.groupBy("y").agg(F.count("*").alias("n")).collect()}
    if not (n.get(True) and n.get(False)):
        return ToxicityModel(bias=-7.0)
    counts = (map_texts(bags, ["y"], "features array<string>", "text", presence)
              .select("y", F.explode("features").alias("feature"))
              .groupBy("feature").agg(F.sum("y").alias("pos"), F.count("*").alias("df"))
              .where("pos >= 2"))
    rate = F.lit(n[True] / (n[True] + n[False]))
    lift = F.log(F.col("pos") / (F.col("df") * rate)) * F.col("pos")
    best = (counts.where(F.col("pos") > 2 * rate * F.col("df"))
            .orderBy(lift.desc(), "feature").limit(max_features).collect())
    return _fit_noisy_or(bags, [r.feature for r in best], rounds)


def _fit_noisy_or(bags: DataFrame, features: list[str], rounds: int) -> ToxicityModel:
    """Gradient descent on the document log-likelihood of the noisy-or."""
    index = {f: i for i, f in enumerate(features)}

    def hits(texts: list[str]) -> list[list]:
        found, plain = [], []
        for t in texts:
            spans = sentence_spans(t)
            rows = [[index[f] for w in ws for f in word_features(w) if f in index]
                    for *_, ws in spans]
            found.append([r for r in rows if r])
            plain.append(max(1, len(rows)) - len(found[-1]))
        return [found, plain]

    data = map_texts(bags, ["y"], "found array<array<int>>, plain int", "text", hits).toArrow()
    y = data.column("y").to_numpy().astype(float)
    plain = data.column("plain").to_numpy().astype(float)
    doc, sentence, feature, sentences = [], [], [], 0
    for d, rows in enumerate(data.column("found").to_pylist()):
        for r in rows:
            doc.append(d)
            sentence += [sentences] * len(r)
            feature += r
            sentences += 1
    doc, sentence, feature = (np.array(x, dtype=np.int64) for x in (doc, sentence, feature))
    w, b = np.ones(len(features)), -5.0
    size = len(features) + 1
    m, v = np.zeros(size), np.zeros(size)
    for step in range(1, rounds + 1):
        z = b + np.bincount(sentence, w[feature], minlength=sentences)
        total = plain * np.logaddexp(0, b) + np.bincount(doc, np.logaddexp(0, z), minlength=len(y))
        # Loss: total for clean documents, -log(1 - exp(-total)) for toxic ones.
        slope = np.where(y > 0, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        per_sentence = slope[doc] / (1 + np.exp(-z))
        grad = np.append(np.bincount(feature, per_sentence[sentence], minlength=len(features))
                         + 0.05 * w,
                         per_sentence.sum() + (slope * plain).sum() / (1 + np.exp(-b))) / len(y)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        move = 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel(float(b), dict(zip(features, w.tolist(), strict=True)))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text",
          into: str = "toxicity") -> DataFrame:
    """Probability that each text is toxic, and where.

    Returns the ``keep`` columns and ``into``, with ``score`` (0 to 1) and ``sentences``:
    start and end byte, in the UTF-8 text, of each sentence that is toxic on its own.  Whole
    texts are scored; null and empty texts get the score of one sentence without known words.  Rows are
    scored one by one, so repeated rows and null ids need no care.
    """
    def compute(texts: list[str]) -> list[list]:
        lookup = _lookup(model)
        scored = (model.score(t, lookup) for t in texts)
        return [[{"score": s, "sentences": [{"start": a, "end": b} for a, b in spans]}
                 for s, spans in scored]]

    return map_texts(docs, keep, f"`{into}` struct<score:double,"
                                 "sentences:array<struct<start:int,end:int>>>", text, compute)


_LOOKUPS: dict[tuple, dict[bytes, float]] = {}


def _lookup(model: ToxicityModel) -> dict[bytes, float]:
    """The word weights of a model, kept while a worker scores with it."""
    key = (model.bias, len(model.weights), sum(model.weights.values()))
    if key not in _LOOKUPS:
        _LOOKUPS.clear()
        _LOOKUPS[key] = model.word_weights()
    return _LOOKUPS[key]
