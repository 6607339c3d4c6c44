"""Groups spelling variants: words of a corpus that differ by one letter from a far more frequent one.

The vocabulary becomes a minimal acceptor.  Composed with a machine that makes one
edit, and with itself again, it accepts exactly the pairs of words that are one
inserted, deleted or replaced letter apart.

A large vocabulary is cut by initial states: words that share their first half
enter the composition in the same state, and so do, read from the other end, words
that share their second half.  As an edit falls into one of the halves, each
pair meets in exactly one part.  Parts that hold too many words are halved again.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelforge.llm.arrow import batches_of, rows_of
from panelforge.llm.storage import stored

LETTERS = r"a-zÀ-ÿ"
#: Parts with more words are halved, until the words differ in two letters at most.
PART_WORDS = 5_000
#: Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: how often each word occurs in the whole texts of ``docs(text)``.

    Words are unbroken runs of A to Z and the letters from U+00C0 to U+00FF, with A to
    Z in lower case.  Shorter and rarer words are left out.  Null texts have no words.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def counted_words(texts: Iterator[tuple[str | None]]) -> Iterator[tuple[str, int]]:
        counts: Counter[str] = Counter()
        for (text,) in texts:
            counts.update(pattern.findall((text or "").encode().lower().decode()))
            if len(counts) > COUNTED_AT_ONCE:
                yield from counts.items()
                counts.clear()
        yield from counts.items()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"word": pa.string(), "n": pa.int64()})
        yield from batches_of(counted_words(rows_of(batches)), schema, 10_000)

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def acceptor(words: list[str]) -> list[tuple[bool, dict[str, int]]]:
    """States of the minimal acceptor of ``words`` (sorted, distinct): final, and the next state by letter.

    The last state is the initial one.
    """
    states: list[tuple[bool, dict[str, int]]] = []
    numbers: dict[tuple, int] = {}

    def number(final: bool, arcs: dict[str, int]) -> int:
        key = (final, *arcs.items())
        if key not in numbers:
            numbers[key] = len(states)
            states.append((final, arcs))
        return numbers[key]

    path: list[list] = [[False, {}]]

    def close(depth: int) -> None:
        """Number the states of the last word below ``depth``; no later word passes through them."""
        while len(path) > depth + 1:
            state = number(*path.pop())
            path[-1][1][before[len(path) - 1]] = state

    before = ""
    for word in words:
        shared = 0
        while shared < len(before) and before[shared] == word[shared : shared + 1]:
            shared += 1
        close(shared)
        path += [[False, {}] for _ in word[shared:]]
        path[-1][0] = True
        before = word
    close(0)
    states.append((path[0][0], path[0][1]))
    return states


def one_edit_pairs(words: list[str], length: int, open_end: bool = True) -> Iterator[tuple[str, str]]:
    """Pairs of ``words`` one edit apart: both of ``length`` letters, or the second with one more.

    Without ``open_end`` the last letter of the longer word must not be the one
    inserted.  Each pair comes once.
    """
    states = acceptor(sorted(words))

    def common(a: int, b: int, barred: str) -> list[str]:
        """Endings that lead from both states to the end of a word and don't begin with ``barred``."""
        endings, open_pairs = [], [(a, b, "")]
        while open_pairs:
            a, b, read = open_pairs.pop()
            (a_final, a_arcs), (b_final, b_arcs) = states[a], states[b]
            if a_final and b_final:
                endings.append(read)
            for letter in a_arcs.keys() & b_arcs.keys():
                if read or letter != barred:
                    open_pairs.append((a_arcs[letter], b_arcs[letter], read + letter))
        return endings

    def edits(state: int) -> list[tuple[str, str]]:
        """What may follow in the first and the second word if they part in this state."""
        arcs = states[state][1]
        replaced = [
            (x + end, y + end)
            for (x, a), (y, b) in itertools.combinations(arcs.items(), 2)
            for end in common(a, b, "")
        ]
        inserted = [
            (end, y + end) for y, b in arcs.items() for end in common(state, b, y) if open_end or end
        ]
        return replaced + inserted

    known: dict[int, list[tuple[str, str]]] = {}
    unread = [(len(states) - 1, "")]
    while unread:
        state, read = unread.pop()
        if state not in known:
            known[state] = edits(state)
        for a, b in known[state]:
            if len(read) + len(a) == length:
                yield read + a, read + b
        unread += [(after, read + letter) for letter, after in states[state][1].items()]


def _parts(words: DataFrame) -> DataFrame:
    """Each word in the parts of its own length and of the length below: ``head`` and ``tail`` letters are shared."""
    size = F.length("word")
    whole = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length"))
    return _halved(whole.select("*", F.lit(0).alias("head"), F.lit(0).alias("tail")))


def _halved(parts: DataFrame) -> DataFrame:
    """The same words once by the first and once by the second half of the letters that weren't shared yet."""
    free = F.col("length") - F.col("head") - F.col("tail")
    half = F.floor(free / 2).cast("int")
    sides = F.array(
        F.struct((F.col("head") + half).alias("head"), F.col("tail")),
        F.struct("head", (F.col("tail") + free - half).alias("tail")),
    )
    split = parts.select("word", "n", "length", F.explode(sides).alias("side")).select("word", "n", "length", "side.*")
    shared = F.concat_ws(
        " ", "length", "head", "tail", F.expr("left(word, head)"), F.expr("right(word, tail)")
    )
    return split.withColumn("part", F.unhex(F.md5(shared)))


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: each pair of ``words(word, n)`` that one inserted, deleted or replaced letter separates.

    Words are distinct and not empty; case counts.  Each pair comes once.  A task
    holds one part of the vocabulary at a time, of ``PART_WORDS`` words at most or
    of words that differ in two letters at most.
    """
    found = []
    parts = _parts(words)
    while True:
        crowded = stored(
            parts.filter(F.col("length") - F.col("head") - F.col("tail") > 1)
            .groupBy("part")
            .count()
            .filter(F.col("count") > PART_WORDS)
            .select("part"),
            "crowded-parts",
        )
        found.append(stored(_composed(parts.join(crowded, "part", "left_anti")), "near-words"))
        if crowded.isEmpty():
            break
        parts = stored(_halved(parts.join(crowded, "part", "left_semi")), "word-parts")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def _composed(parts: DataFrame) -> DataFrame:
    schema = pa.schema({"a": pa.string(), "a_n": pa.int64(), "b": pa.string(), "b_n": pa.int64()})

    def pairs(part: list[tuple]) -> Iterator[tuple]:
        _, word, _, length, head, tail = part[0]
        before, after = word[:head], word[len(word) - tail :]
        inner = {row[1][head : len(row[1]) - tail]: row[2] for row in part}
        for a, b in one_edit_pairs(list(inner), length - head - tail, open_end=not tail):
            yield before + a + after, inner[a], before + b + after, inner[b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (list(members) for _, members in itertools.groupby(rows_of(batches), lambda row: row[0]))
        found = itertools.chain.from_iterable(pairs(part) for part in groups if len(part) > 1)
        yield from batches_of(found, schema, 10_000)

    placed = parts.select("part", "word", "n", "length", "head", "tail").repartition("part").sortWithinPartitions("part")
    return placed.mapInArrow(run, "a string, a_n long, b string, b_n long")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """For each of ``words(word, n)`` the spelling it is probably a variant of.

    Returns word, form, root, n, n_near and form_n.  ``n_near`` counts the words one edit
    away.  ``form`` is the most frequent of them (ties: the first by code points) if it
    is at least ``times`` as frequent as the word, else null.  ``root`` is where a
    chain of forms ends, the word itself if it has no form.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    sides = F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word")).alias("near")),
    )
    best = (
        near_words(words)
        .select(F.inline(sides))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    )
    is_form = -F.col("near.n") >= times * F.col("n")
    forms = stored(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near.word")).alias("form"),
            F.when(is_form, -F.col("near.n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(steps: DataFrame) -> DataFrame:
    """Ends of the chains in ``steps(word, root)``.  Each pass doubles the length that is followed."""
    while True:
        steps = stored(steps, "word-roots")
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if steps.join(ahead, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
