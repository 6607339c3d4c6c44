"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick on folded text.

Folding undoes disguises: look-alike letters of other alphabets, full-width
forms and digits or signs inside words.  The weights of matched words, without
those inside exception phrases, are summed, divided by the square root of the
text's length in words and turned into a probability.  The lexicon, the exception
phrases and the probability curve are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelforge.llm.storage import stored, table

#: Letters that look like the Latin letter in front of them.
HOMOGLYPHS = {
    "a": "аαɑ", "b": "Ьвβ", "c": "сϲ", "d": "ԁ", "e": "еєε", "g": "ɡ", "h": "һн", "i": "іıιӏ",
    "j": "јϳ", "k": "кκ", "m": "м", "n": "пη", "o": "оοσ", "p": "рρ", "q": "ԛ", "s": "ѕ",
    "t": "тτ", "u": "υ", "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "уγ", "z": "ᴢ",
}
#: Digits that stand for a letter.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
#: Signs that stand for a letter when letters surround them.
SIGNS = {"@": "a", "$": "s", "!": "i"}
#: "1" stands for both "i" and "l", so these two letters fold into one.
FOLD = str.maketrans({x: a for a, like in HOMOGLYPHS.items() for x in like} | DIGITS | {"l": "i"})
INNER_SIGN = re.compile(r"(?<=[^\W_])[@$!](?=[^\W_])")
WORD = re.compile(r"[^\W_]+")
#: The word next to a match, one blank away.
BEFORE, AFTER = re.compile(r"(?<![^\W_])[^\W_]+ \Z"), re.compile(r" [^\W_]+")


def fold(text: str | None) -> str:
    """``text`` in lower case with disguised letters replaced; empty for null."""
    if not text:
        return ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return INNER_SIGN.sub(lambda m: SIGNS[m[0]], text.lower()).translate(FOLD)


@dataclass
class Lexicon:
    """Folded words with weights, phrases in which they are harmless, and the probability curve."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    slope: float = 2.0
    intercept: float = -4.0
    _automaton: object = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"} | {"_automaton": None}

    def automaton(self):
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry in self.exceptions | self.weights.keys():
                self._automaton.add_word(entry, entry)
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def hits(self, folded: str) -> list[tuple[int, int]]:
        """Start and end of each lexicon word in ``folded`` that no exception phrase covers."""
        if not len(self.automaton()):
            return []
        words, excused = [], []
        for last, entry in self.automaton().iter(folded):
            start, end = last + 1 - len(entry), last + 1
            if folded[max(0, start - 1) : start].isalnum() or folded[end : end + 1].isalnum():
                continue
            (excused if entry in self.exceptions else words).append((start, end))
        return [w for w in words if not any(a <= w[0] and w[1] <= b for a, b in excused)]

    def strength(self, text: str | None) -> float:
        """Summed weights of the hits over the square root of the number of words."""
        folded = fold(text)
        total = sum(self.weights[folded[a:b]] for a, b in self.hits(folded))
        return total / math.sqrt(folded.count(" ") + folded.count("\n") + 1) if total else 0.0

    def probability(self, strength):
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(strength))))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Probability between 0 and 1 that ``text`` is toxic; null and empty texts get the lowest score."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(lexicon.probability(np.array([lexicon.strength(t) for t in texts], dtype=float)))

    return score(text)


def _words_in_context(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each folded word of each text with a hash of the words on both sides."""
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = WORD.findall(fold(text))
            if not words:
                continue
            around = ["", *words, ""]
            sides = [xxh3_64_intdigest(f"{a} {b}") >> 1 for a, b in zip(around, around[2:])]
            yield pd.DataFrame({"word": words, "context": sides, "toxic": toxic})


def _phrases(lexicon: Lexicon):
    """A function from texts to the two-word phrases that their lexicon words stand in."""

    def around_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                folded = fold(text)
                for start, end in lexicon.hits(folded):
                    before, after = BEFORE.search(folded, folded.rfind(" ", 0, max(start - 1, 0)) + 1, start), AFTER.match(folded, end)
                    rows += [(folded[before.start() : end], toxic)] if before else []
                    rows += [(folded[start : after.end()], toxic)] if after else []
            yield pd.DataFrame(rows, columns=["phrase", "toxic"])

    return around_hits


def learn_lexicon(labelled: DataFrame, min_contexts: int = 4, min_weight: float = 2.5) -> Lexicon:
    """Learn a lexicon from ``labelled(text, toxic)``, toxic being 0 or 1; rows with a null label don't count.

    A word's weight is the log of how much more often it occurs in toxic texts.
    Occurrences between the same two neighbours count once, so copied texts
    don't turn their own vocabulary into insults.  Two-word phrases around a
    lexicon word that occur in harmless texts only become exceptions.

    Null and empty texts have no words, and repeated rows add nothing to a word's
    weight.  An empty table gives an empty lexicon.  The driver receives the words
    and phrases seen ``min_contexts`` times and one number per labelled row: pass a
    bounded sample.
    """
    labelled = labelled.filter("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    contexts = (
        labelled.mapInPandas(_words_in_context, "word string, context long, toxic int")
        .groupBy("word", "context")
        .agg(F.max("toxic").alias("bad"), F.max(1 - F.col("toxic")).alias("good"))
    )
    counts = stored(
        contexts.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "word-counts"
    )
    bad, good = counts.agg(F.sum("bad"), F.sum("good")).first()
    usual = math.log(((bad or 0) + 1) / ((good or 0) + 1))
    chosen = (
        counts.withColumn("weight", F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) - usual)
        .filter((F.col("bad") >= min_contexts) & (F.col("weight") >= min_weight))
    )
    lexicon = Lexicon({r["word"]: r["weight"] for r in chosen.collect()})
    phrases = (
        labelled.mapInPandas(_phrases(lexicon), "phrase string, toxic int")
        .groupBy("phrase")
        .agg(F.max("toxic").alias("toxic"), F.count(F.lit(1)).alias("seen"))
        .filter((F.col("toxic") == 0) & (F.col("seen") >= min_contexts))
    )
    lexicon = Lexicon(lexicon.weights, frozenset(r["phrase"] for r in phrases.collect()))

    @F.pandas_udf("double")
    def strength(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.strength).astype(float)

    seen = labelled.select(strength("text").alias("x"), "toxic").toPandas()
    lexicon.intercept, lexicon.slope = _logistic(np.log1p(seen["x"].to_numpy(float)), seen["toxic"].to_numpy(float))
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly regularised logistic curve through (x, y), by Newton's method."""
    design = np.column_stack([np.ones_like(x), x])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (y - p) - 0.1 * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Texts and labels of up to ``max_rows`` documents outside the held-out quarter, drawn by a hash of the id.

    The drawn labels are at most ``max_rows`` small rows, so they are broadcast
    and the texts stay where they are.
    """
    drawn = (
        labels.filter(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels outside the held-out quarter."""
    docs = table(spark, root, "documents")
    lexicon = learn_lexicon(labelled_sample(docs, table(spark, root, "labels")))
    score = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), lexicon).alias("score")
    )
    return score.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
