import itertools
import random

import pytest

from panelforge.llm import spelling
from panelforge.llm.spelling import acceptor, near_words, one_edit_pairs, spelling_variants, word_counts
from tests.llm.rows import documents


def one_apart(a, b):
    """Whether deleting one letter of the longer word, or replacing one letter, makes them equal."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_acceptor_is_minimal_and_accepts_its_words():
    states = acceptor(["", "ban", "bar", "can", "car", "cart"])
    assert len(states) == 7

    def accepted(state, read=""):
        final, arcs = states[state]
        return [read] * final + [w for letter, then in arcs.items() for w in accepted(then, read + letter)]

    assert sorted(accepted(len(states) - 1)) == ["", "ban", "bar", "can", "car", "cart"]


@pytest.mark.parametrize("seed", range(20))
def test_pairs_equal_brute_force(seed):
    draw = random.Random(seed)
    words = sorted({"".join(draw.choices("abé", k=draw.choice((4, 5)))) for _ in range(60)})
    want = {(a, b) for a, b in itertools.permutations(words, 2) if one_apart(a, b) and len(a) == 4 and (len(b) == 5 or a < b)}
    got = list(one_edit_pairs(words, 4))
    assert len(got) == len(set(got))
    assert {tuple(sorted(p, key=lambda w: (len(w), w))) for p in got} == want


@pytest.mark.parametrize("limit", [3, 5_000])
def test_tables_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(spelling, "PART_WORDS", limit)
    draw = random.Random(9)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 8))): draw.choice((2, 3, 30, 300)) for _ in range(400)}
    words |= {"long" * 3_000: 2, "long" * 2_999 + "lon": 50}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    pairs = [frozenset((r.a, r.b)) for r in near_words(table).collect()]
    want = {frozenset(p) for p in itertools.combinations(words, 2) if one_apart(*p)}
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == want
    near = {w: [v for p in want if w in p for v in p - {w}] for w in words}

    def form(w):
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        return best if best is not None and words[best] >= 10 * words[w] else None

    def root(w):
        return w if form(w) is None else root(form(w))

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    assert got == {w: (form(w), root(w), words[w], len(near[w]), words.get(form(w))) for w in words}


def test_words_of_documents(spark):
    rows = [(1, "Letters, LETTERSÉ and lettersé"), (2, None), (2, "letters"), (3, ""), (4, "étrange " * 50_000), (4, "x1letters")]
    counts = {r.word: r.n for r in word_counts(documents(spark, rows)).collect()}
    assert counts == {"letters": 3, "étrange": 50_000}
    empty = word_counts(documents(spark, []))
    assert empty.collect() == spelling_variants(empty).collect() == []
