"""A hidden Markov language model, learned from and applied to whole collections.

A text is a walk through hidden states; each word comes from the state it is written in.  A
state chooses a word class (a short word by itself, longer ones by their ending), and the
class chooses the word by its count in the corpus.  States and classes are few, so the
model's tables have a fixed size, while the word counts grow with the corpus and stay
distributed.  Baum-Welch learns the states: each task gathers expected counts over its texts,
and their sums give the next model.  The scaled forward recursion then gives each text's
exact probability, summed over all walks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.llm.common import saved
from recordflow.llm.ordered import record_batch

CLASSES = 1 << 15
# Tokens whose words are looked up together, and whose state sequences are summed together.
BLOCK, TOGETHER = 2_000_000, 1_500_000
END = b""


def word_class(word: bytes) -> int:
    """The class of a lower-case word; the end of a text has class 0."""
    if word == END:
        return 0
    return 1 + zlib.crc32(word if len(word) <= 4 else b"~" + word[-3:]) % (CLASSES - 1)


def pack(numbers: np.ndarray) -> bytes:
    """Word numbers as three runs of bytes, lowest first; the higher ones compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T[:3].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The word numbers that ``pack`` was given."""
    low, middle, high = np.frombuffer(packed, dtype=np.uint8).reshape(3, -1).astype(np.int32)
    return low | middle << 8 | high << 16


class _Index(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def tokenized(docs: DataFrame, train: Column, doc_id: str, text: str) -> DataFrame:
    """Texts as word numbers, in blocks that have their own lists of words.

    Rows with ``ids`` are texts: word numbers and classes as packed integers.  The others are
    the words of a block with their number, class and count in the texts to learn from.
    """
    light = docs.select(F.col(doc_id).alias("doc_id"), train.alias("train"),
                        F.coalesce(text, F.lit("")).alias("text"))
    schema = StructType([*StructType.fromDDL("block bigint"), *list(light.schema)[:2],
                         *StructType.fromDDL("ids binary, classes binary, word binary, "
                                             "number int, class int, n bigint")])
    for kind in schema:
        kind.nullable = True

    def block(number: int, rows: list[tuple], index: _Index) -> Iterator[pa.RecordBatch]:
        place = (TaskContext.get().partitionId() << 24) + number
        words = list(index)
        classes = np.fromiter(map(word_class, words), dtype="<u2", count=len(words))
        n = np.zeros(len(words), dtype=np.int64)
        if learned := [ids for _, learn, ids in rows if learn]:
            n += np.bincount(np.concatenate(learned), minlength=len(words))
        for a in range(0, len(rows), 1000):
            part = rows[a:a + 1000]
            k = len(part)
            yield record_batch([[place] * k, [r[0] for r in part], [r[1] for r in part],
                                [pack(r[2]) for r in part],
                                [classes[r[2]].tobytes() for r in part],
                                *[[None] * k] * 4], schema)
        for a in range(0, len(words), 20_000):
            part = words[a:a + 20_000]
            k = len(part)
            yield record_batch([[place] * k, *[[None] * k] * 4, part, np.arange(a, a + k),
                                classes[a:a + k].astype(np.int32), n[a:a + k]], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, size, index = 0, [], 0, _Index({END: 0})
        for batch in batches:
            for i, learn, t in zip(*(c.to_pylist() for c in batch.columns)):
                words = (t or "").encode().lower().split()
                ids = np.fromiter(map(index.__getitem__, words), dtype="<u4", count=len(words))
                rows.append((i, learn, np.append(ids, np.uint32(0))))
                size += len(words) + 1
                if size >= BLOCK:
                    yield from block(number, rows, index)
                    number, rows, size, index = number + 1, [], 0, _Index({END: 0})
        if rows:
            yield from block(number, rows, index)

    return light.mapInArrow(run, schema)


@dataclass
class StateModel:
    """First-state, transition and class probabilities of the hidden states."""

    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # classes by states

    def log_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """The natural log of each class sequence's probability, over all state sequences."""
        return self._forward(texts)[0]

    def _forward(self, texts: list[np.ndarray], keep: bool = False):
        order = np.argsort([-len(t) for t in texts], kind="stable")
        length = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([texts[i] for i in order]).astype(np.int64)
        begin = np.cumsum(length) - length
        total = np.zeros(len(texts))
        # Texts lie by falling length, so those that are still going are always the first ones.
        going = np.searchsorted(-length, -np.arange(1, length[0] + 1), "right")
        state, steps = self.first[None, :], []
        for t, n in enumerate(going.tolist()):
            seen = self.emits[flat[begin[:n] + t]]
            state = (state[:n] @ self.moves if t else state) * seen
            scale = state.sum(axis=1)
            state = state / scale[:, None]
            total[:n] += np.log(scale)
            if keep:
                steps.append((state, seen, scale))
        result = np.empty(len(texts))
        result[order] = total
        return result, steps, flat, begin

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected first states, moves and class emissions, and the log-likelihood."""
        total, steps, flat, begin = self._forward(texts, keep=True)
        k = len(self.first)
        moves, emits = np.zeros((k, k)), np.zeros((CLASSES, k))
        after = np.ones((len(steps[-1][0]), k))
        weights = np.empty((len(flat), k))
        for t in range(len(steps) - 1, -1, -1):
            state, seen, scale = steps[t]
            if len(after) < len(state):
                after = np.concatenate([after, np.ones((len(state) - len(after), k))])
            weights[begin[:len(state)] + t] = state * after
            if t:
                ahead = seen * after / scale[:, None]
                moves += steps[t - 1][0][:len(state)].T @ ahead
                after = ahead @ self.moves.T
            steps[t] = None
        for s in range(k):
            emits[:, s] = np.bincount(flat, weights[:, s], minlength=CLASSES)
        return weights[begin].sum(axis=0), moves * self.moves, emits, float(total.sum())


def _groups(texts: list[np.ndarray]) -> Iterator[list[int]]:
    """Positions of texts to work on together."""
    held, size = [], 0
    for i, t in enumerate(texts):
        held.append(i)
        size += len(t)
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def learn(texts: DataFrame, class_counts: np.ndarray, states: int = 6, rounds: int = 4
          ) -> StateModel:
    """Baum-Welch over all texts to learn from, ``rounds`` times.

    ``texts`` has a column of packed class sequences.  The first model gives each state the
    classes' overall shares, tilted at random, and long stays.
    """
    random = np.random.default_rng(7)
    emits = (class_counts[:, None] + 0.1) * np.exp(random.normal(0, 0.5, (CLASSES, states)))
    stay = 0.95
    model = StateModel(np.full(states, 1 / states),
                       np.full((states, states), (1 - stay) / (states - 1))
                       + np.eye(states) * (stay - (1 - stay) / (states - 1)),
                       emits / emits.sum(axis=0))
    names = [f"s{i}" for i in range(states)]
    schema = StructType.fromDDL("item int, " + ", ".join(f"{n} double" for n in names))
    for _ in range(rounds):
        def gather(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            # Items: classes, then the states moved from, then first states.
            sums = np.zeros((CLASSES + states + 1, states))
            for batch in batches:
                seen = [np.frombuffer(b, dtype="<u2") for b in batch.column(0).to_pylist()]
                for group in _groups(seen):
                    first, moves, emits, _ = model.expected([seen[i] for i in group])
                    sums += np.concatenate([emits, moves, first[None, :]])
            items = np.flatnonzero(sums.any(axis=1))
            yield record_batch([items, *sums[items].T], schema)

        rows = (texts.mapInArrow(gather, schema).groupBy("item")
                .agg(*[F.sum(n).alias(n) for n in names]).toPandas())
        sums = np.zeros((CLASSES + states + 1, states))
        sums[rows["item"].to_numpy(dtype=np.int64)] = rows[names].to_numpy()
        # Each class keeps a little of its overall share in every state.
        shares = (class_counts + 0.1) / (class_counts + 0.1).sum()
        emits = sums[:CLASSES] + 50 * shares[:, None]
        moves, first = sums[CLASSES:-1] + 0.1, sums[-1] + 0.1
        model = StateModel(first / first.sum(), moves / moves.sum(axis=1, keepdims=True),
                           emits / emits.sum(axis=0))
    return model


def score(spark: SparkSession, docs: DataFrame, train: Column, doc_id: str = "doc_id",
          text: str = "text", states: int = 6, rounds: int = 4) -> DataFrame:
    """The probability of every whole text under a model of the rows where ``train`` holds.

    Words are separated by ASCII white space, A-Z are lower-cased, and each text ends with an
    end token.  Returns doc_id, train, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability by add-one word counts alone) and score (by
    the hidden Markov model).  A null or empty text is one end token.  Without any training
    text all words are unknown.
    """
    table = saved(spark, tokenized(docs, F.coalesce(train, F.lit(False)), doc_id, text), "tokens")
    texts, words = table.where("ids is not null"), table.where("word is not null")
    # A word has one row for each block that holds it, so even common ones are few.
    same = Window.partitionBy("word").orderBy("block")
    everywhere = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = saved(spark, words.select(
        "block", "number", "class", F.sum("n").over(everywhere).alias("c"),
        (F.row_number().over(same) == 1).alias("first")), "word_counts")
    per_class = (counted.where("first and c > 0").groupBy("class")
                 .agg(F.sum("c").alias("c"), F.count("*").alias("v")).toPandas())
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[per_class["class"]], kinds[per_class["class"]] = per_class["c"], per_class["v"]
    total, vocabulary = int(tokens.sum()), int(kinds.sum())
    model = learn(texts.where("train").select("classes"), tokens, states, rounds)
    # A class gives each of its words its count plus one, and one more to all unknown ones.
    within = np.log10(tokens + kinds + 1)
    schema = StructType([*texts.select("doc_id", "train").schema, *StructType.fromDDL(
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")])

    def apply(left: pa.Table, right: pa.Table) -> pa.Table:
        count = np.zeros(right.num_rows)
        count[right["number"].to_numpy()] = right["c"].to_numpy()
        logs, known = np.log10(count + 1), count > 0
        kinds_of = np.zeros(right.num_rows, dtype=np.int64)
        kinds_of[right["number"].to_numpy()] = right["class"].to_numpy()
        ids = [unpack(b) for b in left["ids"].to_pylist()]
        classes = [kinds_of[x] for x in ids]
        sizes = np.array([len(x) for x in ids], dtype=np.int64)
        own = np.array([logs[x].sum() for x in ids])
        walks = np.empty(len(ids))
        for group in _groups(classes):
            walks[group] = model.log_likelihood([classes[i] for i in group]) / np.log(10)
        scores = walks + own - np.array([within[x].sum() for x in classes])
        return pa.Table.from_batches([record_batch(
            [left["doc_id"].to_pylist(), left["train"].to_pylist(), sizes,
             [int(known[x].sum()) for x in ids], [total] * len(ids),
             own - sizes * np.log10(total + vocabulary + 1), scores], schema)])

    return (texts.select(F.col("block").alias("place"), "doc_id", "train", "ids")
            .groupBy("place").cogroup(counted.drop("first").groupBy("block"))
            .applyInArrow(apply, schema))
