"""Masked pseudo-likelihood: how well a small bidirectional network foresees a text's words.

Each word is predicted from the two words before and the two after it. The sum of these conditional
log-probabilities is the text's score; its mean per word compares texts of any length. Fluent text of
a kind that the corpus holds much of scores high, word salad and garbled text low.

Words are hashed to a fixed vocabulary, whose frequencies are counted over all documents. The
network predicts a word's class: the most frequent words have one each, rarer ones share classes of
like frequency, within which a word is as likely as it is frequent.

The network is plain numpy and learns from every word of every document. Copies of it are trained
where the documents are, one for each million or so of windows, and averaged by the number of their
windows, for some rounds. Each task adds up its own copies; the sums of all tasks are then added in
levels, so no task reads more of them as the corpus grows. Nothing but the network itself reaches the
driver.

Null and empty texts have no words, score 0 and mean null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.textbatch import Texts, map_texts, split

WORDS = 8192
PLACES = (-2, -1, 1, 2)
CLASSES, OWN_CLASS = 64, 40
HIDDEN = 12
#: The network's numbers travel in this many pieces, so that several tasks can add them.
PIECES = 16
#: Windows that a copy of the network learns from before it is averaged with the others.
COPY_WINDOWS = 1_000_000
#: Groups of tasks whose sums are added at each level; each number divides the one before it.
LEVELS = (1024, 32, 1)


def windows(texts: Texts) -> np.ndarray:
    """For each word, its neighbours' numbers and its own; WORDS stands for a neighbour beyond the text."""
    low = texts.lowered()
    starts, ends = low.words
    word = (low.hash_spans(starts, ends) & np.uint64(WORDS - 1)).astype(np.int32)
    owner = low.owner(starts)
    out = np.full((len(word), len(PLACES) + 1), WORDS, np.int32)
    for column, place in enumerate(PLACES):
        to, of = (slice(-place, None), slice(None, place)) if place < 0 else (slice(None, -place), slice(place, None))
        out[to, column] = np.where(owner[to] == owner[of], word[of], WORDS)
    out[:, -1] = word
    return out


@dataclass
class Network:
    word_class: np.ndarray
    within: np.ndarray  # log-probability of a word within its class
    inputs: np.ndarray  # place, word, hidden unit
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> Network:
        """An untrained network, which foresees classes by their frequency."""
        counts = counts + 0.5
        order = np.argsort(-counts, kind="stable")
        rest = np.cumsum(counts[order[OWN_CLASS:]])
        word_class = np.empty(WORDS, np.int64)
        word_class[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
        word_class[order[OWN_CLASS:]] = OWN_CLASS + np.minimum((rest / rest[-1] * (CLASSES - OWN_CLASS)).astype(int), CLASSES - OWN_CLASS - 1)
        mass = np.bincount(word_class, counts, CLASSES)
        inputs = np.random.default_rng(11).normal(0, 0.1, (len(PLACES), WORDS + 1, HIDDEN))
        bias = np.log(np.maximum(mass, 1e-3) / mass.sum())
        return cls(word_class, np.log(counts / mass[word_class]), inputs.astype(np.float32), np.zeros((HIDDEN, CLASSES), np.float32), bias.astype(np.float32))

    def _forward(self, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(sum(self.inputs[place, seen[:, place]] for place in range(len(PLACES))))
        z = hidden @ self.outputs + self.bias
        z -= z.max(1, keepdims=True)
        return hidden, z - np.log(np.exp(z).sum(1, keepdims=True))

    def log_probabilities(self, seen: np.ndarray) -> np.ndarray:
        """Of each window's own word, given its neighbours."""
        out = np.empty(len(seen))
        for first in range(0, len(seen), 8192):
            part = seen[first : first + 8192]
            logs = self._forward(part)[1]
            out[first : first + len(part)] = logs[np.arange(len(part)), self.word_class[part[:, -1]]] + self.within[part[:, -1]]
        return out

    def learn(self, seen: np.ndarray, speed: float) -> None:
        """One step of gradient descent on these windows."""
        hidden, logs = self._forward(seen)
        miss = np.exp(logs)
        miss[np.arange(len(seen)), self.word_class[seen[:, -1]]] -= 1
        back = (miss @ self.outputs.T) * (1 - hidden**2)
        self.outputs -= speed * (hidden.T @ miss) / np.sqrt(len(seen))
        self.bias -= speed * miss.mean(0)
        step = (-speed / 10 * back).astype(np.float32)
        for place in range(len(PLACES)):
            np.add.at(self.inputs[place], seen[:, place], step)

    def numbers(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel(), self.bias.ravel()])

    def with_numbers(self, numbers: np.ndarray) -> Network:
        parts = np.split(numbers.astype(np.float32), np.cumsum([self.inputs.size, self.outputs.size]))
        return replace(self, inputs=parts[0].reshape(self.inputs.shape), outputs=parts[1].reshape(self.outputs.shape), bias=parts[2])


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often each word of the hashed vocabulary occurs in all documents."""

    def count(_: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        n = np.bincount(windows(texts)[:, -1], minlength=WORDS)
        return pa.record_batch([np.flatnonzero(n), n[n > 0]], ["word", "n"])

    rows = map_texts(docs, count, "word long, n long", keep=()).groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(rows.column("word").to_numpy(), rows.column("n").to_numpy(), WORDS)


def part_of_windows(texts: Texts, part: int, parts: int) -> np.ndarray:
    """The windows around every word whose place in its text falls to this part, in mixed order."""
    seen, n = windows(texts), texts.per_text(texts.words[0])
    place = np.arange(len(seen)) - np.repeat(np.cumsum(n) - n, n)
    return np.random.default_rng(len(seen)).permutation(seen[place % parts == part])


def train_round(docs: DataFrame, network: Network, speed: float, part: int = 0, parts: int = 1, batch: int = 256) -> Network:
    """Train copies of the network on one part of each document's windows; return their weighted mean."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value.numbers()
        own, n, total, learned = shared.value.with_numbers(start), 0, np.zeros(len(start)), 0
        for rows in batches:
            for _, _, texts in split(rows.column(0)):
                seen = part_of_windows(texts, part, parts)
                for first in range(0, len(seen), batch):
                    own.learn(seen[first : first + batch], speed)
                n += len(seen)
                if n >= COPY_WINDOWS:
                    total, learned = total + n * own.numbers().astype(float), learned + n
                    own, n = shared.value.with_numbers(start), 0
        total, learned = total + n * own.numbers().astype(float), learned + n
        if learned:
            task = TaskContext.get().partitionId()
            for piece, numbers in enumerate(np.array_split(total, PIECES)):
                yield sums(task, piece, learned, numbers)

    def sums(task: int, piece: int, n: float, numbers: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"task": task, "piece": piece, "n": float(n), "numbers": numbers.tobytes()}], arrow_schema)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        added: dict[tuple[int, int], list] = {}
        for rows in batches:
            for task, piece, n, numbers in zip(*(c.to_pylist() for c in rows.columns)):
                total = added.setdefault((task, piece), [0.0, 0.0])
                total[0] += n
                total[1] = total[1] + np.frombuffer(numbers)
        for (task, piece), (n, total) in added.items():
            yield sums(task, piece, n, total)

    schema = "task int, piece int, n double, numbers binary"
    arrow_schema = pa.schema({"task": pa.int32(), "piece": pa.int32(), "n": pa.float64(), "numbers": pa.binary()})
    trained = docs.select("text").mapInArrow(train, schema)
    for groups in LEVELS:
        grouped = trained.withColumn("task", F.pmod("task", F.lit(groups)))
        trained = grouped.repartition("task", "piece").mapInArrow(add, schema)
    rows = trained.toArrow().sort_by("piece")
    if not len(rows):
        return network
    return network.with_numbers(np.frombuffer(b"".join(rows.column("numbers").to_pylist())) / rows.column("n")[0].as_py())


def train(docs: DataFrame, passes: int = 1, parts: int = 2) -> Network:
    """Train on all windows of every document, as often as there are passes.

    A pass takes one part of the windows after the other; the copies are averaged after each."""
    network = Network.start(word_counts(docs))
    for done in range(passes * parts):
        network = train_round(docs, network, 1 / (2 + done), done % parts, parts)
    return network


def pseudo_likelihood(docs: DataFrame, network: Network, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns, n_words, log_likelihood (sum over the words) and mean_log_likelihood."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def judge(rows: pa.RecordBatch, texts: Texts) -> pa.RecordBatch:
        seen = windows(texts)
        n = texts.per_text(texts.words[0])
        total = np.bincount(np.repeat(np.arange(len(texts)), n), shared.value.log_probabilities(seen), len(texts)).astype(float)
        return pa.record_batch([*rows.columns[1:], pa.array(n), pa.array(total), pa.array(total / np.maximum(n, 1), mask=n == 0)], [*keep, "n_words", "log_likelihood", "mean_log_likelihood"])

    schema = docs.select(*keep).schema.add("n_words", "long").add("log_likelihood", "double").add("mean_log_likelihood", "double")
    return map_texts(docs, judge, schema, keep=keep)
