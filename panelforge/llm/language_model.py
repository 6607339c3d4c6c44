"""Score documents by how well each word can be guessed from the words on both sides.

A small network reads a window of word classes left and right of a masked
position and predicts the class there.  It is trained in numpy on masked
positions of every document: tasks train copies on their own documents and the
copies are averaged, weighted by positions, after each pass.  Frequent words have
a class of their own; the probability of any other word is that of its class times
the word's share of the class, counted over all documents.  A document's score is
its pseudo-log-likelihood, the sum of the log-probabilities of all its words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Word classes: the most frequent words have one each, the others share the rest by ending and length.
FREQUENT, CLASSES = 192, 256
#: Classes are predicted in two steps of 16 choices each instead of one of 256.
GROUP = 16
SIDE, HIDDEN = 3, 32
#: Positions scored at once.
BLOCK = 512


def _log_shares(outputs: np.ndarray) -> np.ndarray:
    """Log-probabilities of the choices in each column of network outputs."""
    outputs -= outputs.max(axis=0)
    outputs -= np.log(np.exp(outputs).sum(axis=0))
    return outputs


def _slices(group: np.ndarray) -> list[tuple[slice, slice]]:
    """For each group, the rows that ask for it and the classes in it; ``group`` is in ascending order.

    Products of one group at a time are small, so that BLAS starts no threads for them.
    """
    edges = np.searchsorted(group, np.arange(CLASSES // GROUP + 1)).tolist()
    return [(slice(a, b), slice(i * GROUP, (i + 1) * GROUP)) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]


@dataclass
class WindowNetwork:
    """Predicts first the group that a class belongs to, then the class within its group.

    ``tables[j, c]`` is what class c at window place j adds to the hidden layer;
    class 256 is "outside".
    """

    tables: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7) -> WindowNetwork:
        draw = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return draw.normal(0, 0.1, shape).astype(np.float32)

        return cls(
            small(2 * SIDE, CLASSES + 1, HIDDEN),
            small(HIDDEN, CLASSES // GROUP),
            np.zeros(CLASSES // GROUP, np.float32),
            small(HIDDEN, CLASSES),
            np.zeros((CLASSES // GROUP, GROUP), np.float32),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.tables, self.groups, self.group_bias, self.members, self.member_bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> WindowNetwork:
        like, at, parts = cls.fresh().parts(), 0, []
        for p in like:
            parts.append(values[at : at + p.size].reshape(p.shape).astype(np.float32))
            at += p.size
        return cls(*parts)

    def hidden(self, windows: np.ndarray) -> np.ndarray:
        """The hidden layer for rows of window classes."""
        total = self.tables[0].take(windows[:, 0], axis=0)
        for place in range(1, 2 * SIDE):
            total += self.tables[place].take(windows[:, place], axis=0)
        return np.tanh(total, out=total)

    def predict(self, hidden: np.ndarray, group: np.ndarray, parts: list[tuple[slice, slice]]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probabilities of all groups, and of the members of each row's ``group``: a column for each row.

        ``group`` is in ascending order and ``parts`` are its slices.
        """
        members = self.member_bias.T.take(group, axis=1)
        for rows, own in parts:
            members[:, rows] += self.members[:, own].T @ hidden[rows].T
        return _log_shares(self.groups.T @ hidden.T + self.group_bias[:, None]), _log_shares(members)

    def log_likelihoods(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log-probability of each of the ``targets`` in its window."""
        order = np.argsort(targets, kind="stable")
        group, member = np.divmod(targets[order], GROUP)
        groups, members = self.predict(self.hidden(windows.take(order, axis=0)), group, _slices(group))
        rows, result = np.arange(len(targets)), np.empty(len(targets))
        result[order] = groups[group, rows] + members[member, rows]
        return result

    def train(self, windows: np.ndarray, targets: np.ndarray, squares: list[np.ndarray], rate: float) -> None:
        """One Adagrad step; ``squares`` sums the squared gradients of each part."""
        order = np.argsort(targets, kind="stable")
        windows, targets, rows = windows.take(order, axis=0), targets[order], np.arange(len(targets))
        group, member = np.divmod(targets, GROUP)
        parts = _slices(group)
        hidden = self.hidden(windows)
        group_error, own_error = (np.exp(p) / len(targets) for p in self.predict(hidden, group, parts))
        group_error[group, rows] -= 1 / len(targets)
        own_error[member, rows] -= 1 / len(targets)
        back = group_error.T @ self.groups.T
        member_slopes = np.empty_like(self.members)
        for rows, own in parts:
            back[rows] += own_error[:, rows].T @ self.members[:, own].T
            member_slopes[:, own] = hidden[rows].T @ own_error[:, rows].T
        back *= 1 - hidden**2
        bias_slopes = np.eye(GROUP, dtype=np.float32).take(group, axis=1) @ own_error.T
        places = zip(self.tables, squares[0], _class_sums(windows, back), strict=True)
        dense = [hidden.T @ group_error.T, group_error.sum(1), member_slopes, bias_slopes]
        for part, total, slope in (*places, *zip(self.parts()[1:], squares[1:], dense, strict=True)):
            total += slope * slope
            size = np.sqrt(total)
            size += 1e-6
            slope *= rate
            slope /= size
            part -= slope


def _class_sums(windows: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each window place and class, the sum of the ``rows`` whose window has that class there."""
    sums = np.zeros((2 * SIDE, CLASSES + 1, HIDDEN), np.float32)
    # Complex numbers add two columns at once.
    pairs, unit = rows.view(np.complex64).ravel(), np.arange(HIDDEN // 2)
    for own, classes in zip(sums, windows.T.astype(np.int64) * (HIDDEN // 2), strict=True):
        np.add.at(own.view(np.complex64).ravel(), (classes[:, None] + unit).ravel(), pairs)
    return sums


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each lower-case word occurs in all documents: word, count."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))).alias("word"))
    return words.groupBy("word").count()


def most_frequent(counts: DataFrame) -> dict[str, int]:
    """Class numbers of the most frequent words in ``counts(word, count)``."""
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT)
    return {row["word"]: i for i, row in enumerate(top.collect())}


def frequent_words(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """Class numbers of the most frequent lower-case words, counted over all documents."""
    return most_frequent(word_counts(docs, text))


def _shared_class(word: bytes) -> int:
    """The class of a word that has none of its own."""
    return FREQUENT + (5 * word[-1] + len(word)) % (CLASSES - FREQUENT)


def class_sizes(counts: DataFrame, frequent: dict[str, int]) -> np.ndarray:
    """Occurrences of all words of each shared class, and one more for all unseen words; 1 for the other classes."""

    @F.pandas_udf("int")
    def shared_class(words: pd.Series) -> pd.Series:
        return words.map(lambda w: -1 if w in frequent else _shared_class(w.encode())).astype("int32")

    sizes = np.ones(CLASSES)
    for row in counts.groupBy(shared_class("word").alias("class")).agg(F.sum("count").alias("size")).collect():
        if row["class"] >= 0:
            sizes[row["class"]] += row["size"]
    return sizes


def word_classes(docs: DataFrame, frequent: dict[str, int], text: str = "text") -> DataFrame:
    """``docs(doc_id, text)`` as ``doc_id, classes, rarer, times``.

    ``classes`` has one byte per word; ``rarer`` lists the distinct words without
    a class of their own and ``times`` how often each occurs.
    """
    numbers = {word.encode(): i for word, i in frequent.items()}

    def classify(value: str | None) -> tuple[bytes, list[str], list[int]]:
        words = (value or "").encode().split()
        rarer = Counter(w for w in words if w not in numbers)
        shared = {w: _shared_class(w) for w in rarer}
        classes = bytes(numbers[w] if w in numbers else shared[w] for w in words)
        return classes, [w.decode() for w in rarer], list(rarer.values())

    @F.pandas_udf("classes binary, rarer array<string>, times array<long>")
    def classes(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([classify(t) for t in texts], columns=["classes", "rarer", "times"])

    return docs.select("doc_id", classes(F.lower(text)).alias("words")).select("doc_id", "words.*")


def _padded(documents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All classes in one row with "outside" between documents, and the places of the words."""
    gap = np.full(SIDE, CLASSES, np.int16)
    row = np.concatenate([gap, *(x for d in documents for x in (np.frombuffer(d, np.uint8).astype(np.int16), gap))])
    return row, np.flatnonzero(row < CLASSES)


AROUND = np.array([*range(-SIDE, 0), *range(1, SIDE + 1)])


def _train_pass(network: WindowNetwork, passes: int, turn: int, batch: int, rate: float):
    """A function that trains a copy of ``network`` on the documents of one task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = WindowNetwork.from_flat(network.flat())
        squares = [np.zeros_like(p) for p in own.parts()]
        trained = 0
        for frame in batches:
            row, words = _padded(frame["classes"].tolist())
            masked = np.random.default_rng(turn).permutation(words[turn::passes])
            for start in range(0, len(masked), batch):
                at = masked[start : start + batch]
                own.train(row[at[:, None] + AROUND], row[at], squares, rate)
            trained += len(masked)
        if trained:
            yield pd.DataFrame({"positions": [trained], "weights": [own.flat().tobytes()]})

    return run


def _average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One network out of many, weighted by the positions each was trained on."""
    total, positions = None, 0
    for frame in batches:
        for n, weights in zip(frame["positions"], frame["weights"], strict=True):
            part = np.frombuffer(weights, np.float32).astype(np.float64) * n
            total, positions = part if total is None else total + part, positions + n
    if positions:
        yield pd.DataFrame({"positions": [positions], "weights": [(total / positions).astype(np.float32).tobytes()]})


def train_network(
    classes: DataFrame, passes: int = 3, batch: int = 512, rate: float = 0.1
) -> WindowNetwork:
    """Train on ``classes(classes)``; each pass masks another share of the words, and all passes together every word.

    The copies of the network are averaged in two steps, so that no task
    receives more than about the square root of their number.
    """
    network, schema = WindowNetwork.fresh(), "positions long, weights binary"
    data = classes.select("classes")
    groups = math.isqrt(data.rdd.getNumPartitions()) + 1
    for turn in range(passes):
        copies = data.mapInPandas(_train_pass(network, passes, turn, batch, rate), schema)
        averaged = copies.repartition(groups).mapInPandas(_average, schema).coalesce(1).mapInPandas(_average, schema)
        found = averaged.first()
        if found is None:
            break
        network = WindowNetwork.from_flat(np.frombuffer(found["weights"], np.float32))
    return network


def document_scores(network: WindowNetwork, documents: list[bytes]) -> np.ndarray:
    """Summed log-probability of all words of each document, given by its word classes."""
    row, words = _padded(documents)
    owner = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    scores = np.zeros(len(documents))
    for start in range(0, len(words), BLOCK):
        at = words[start : start + BLOCK]
        values = network.log_likelihoods(row[at[:, None] + AROUND], row[at])
        first = owner[start]
        sums = np.bincount(owner[start : start + BLOCK] - first, values)
        scores[first : first + len(sums)] += sums
    return scores


def score_classes(classes: DataFrame, network: WindowNetwork, *keep: str) -> DataFrame:
    """``classes(doc_id, classes)`` as doc_id, n_words, log_likelihood (0 without words) and its mean per word.

    Only the classes of the words are scored.  Columns named in ``keep`` stay.
    """

    @F.pandas_udf("double")
    def log_likelihood(documents: pd.Series) -> pd.Series:
        return pd.Series(document_scores(network, documents.tolist()), dtype=float)

    scored = classes.select(
        *keep, "doc_id", F.length("classes").cast("long").alias("n_words"), log_likelihood("classes").alias("log_likelihood")
    )
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def score_words(classes: DataFrame, network: WindowNetwork, counts: DataFrame, sizes: np.ndarray) -> DataFrame:
    """Like ``score_classes``, with the share that each word has in its class.

    ``classes(row, doc_id, classes, rarer, times)`` has a different ``row`` for each
    document.  A word that occurs c times in ``counts(word, count)`` has the share
    c / size of its class; a word that doesn't occur there counts as if it did once.
    """
    logs = np.log(sizes)

    @F.pandas_udf("double")
    def log_sizes(documents: pd.Series) -> pd.Series:
        return documents.map(lambda d: logs[np.frombuffer(d, np.uint8)].sum()).astype(float)

    # Words that occur once add log 1 = 0.
    known = counts.filter("count > 1").select("word", F.log("count").alias("log_count"))
    words = classes.select("row", F.inline(F.arrays_zip("rarer", "times"))).withColumnRenamed("rarer", "word")
    log_counts = words.join(known, "word").groupBy("row").agg(F.sum(F.col("times") * F.col("log_count")).alias("log_counts"))
    own = classes.select("row", log_sizes("classes").alias("log_sizes"))
    shares = own.join(log_counts, "row", "left").select(
        "row", (F.coalesce("log_counts", F.lit(0.0)) - F.col("log_sizes")).alias("log_shares")
    )
    scored = score_classes(classes, network, "row").join(shares, "row")
    total = F.col("log_likelihood") + F.col("log_shares")
    return scored.select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.try_divide(total, "n_words").alias("mean_log_likelihood")
    )


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = table(spark, root, "documents")
    counts = stored(word_counts(docs), "word-counts")
    frequent = most_frequent(counts)
    numbered = word_classes(docs, frequent).withColumn("row", F.monotonically_increasing_id())
    classes = stored(numbered, "word-classes")
    return score_words(classes, train_network(classes), counts, class_sizes(counts, frequent))
