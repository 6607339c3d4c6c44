import pytest
from pyspark.sql import functions as F

from panelforge.llm.fingerprints import compare_versions, edited_paragraphs, likeness, merkle_tree, root
from tests.llm.rows import words

BASE = "one two three\nfour five\n\nsix seven\neight nine ten\n\nlast words here"


def compare(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    return row.select(root(a) == root(b), likeness(a, b), edited_paragraphs(a, b)).first()


def test_equal_texts(spark):
    assert compare(spark, BASE, BASE) == (True, 1.0, [])
    assert compare(spark, None, "") == (True, 1.0, [])


def test_edit_is_located(spark):
    same, near, places = compare(spark, BASE, BASE.replace("six", "SIX"))
    assert not same and 0.5 < near < 1
    assert [tuple(p) for p in places] == [(1, 0)]


def test_white_space_changes_the_root(spark):
    assert not compare(spark, "a\n\nb", "a\nb")[0]
    assert not compare(spark, "a b", "a  b")[0]


def test_half_of_a_text_is_half_alike(spark):
    own, other = " ".join(words(1, 400)), " ".join(words(2, 400))
    half = len(own) // 2
    assert compare(spark, own, own[:half] + other[:half])[1] == pytest.approx(0.5, abs=0.05)
    assert compare(spark, own, other)[1] < 0.05
    assert compare(spark, "so " * 500, "so " * 250 + other[:750])[1] == pytest.approx(0.5, abs=0.2)


@pytest.mark.parametrize("place", [0, 200, 400])
def test_an_inserted_word_hardly_matters(spark, place):
    own = words(1, 400)
    assert compare(spark, " ".join(own), " ".join([*own[:place], "new", *own[place:]]))[1] > 0.98


def test_odd_texts_have_a_likeness(spark):
    assert compare(spark, None, "some words")[1] == 0
    assert compare(spark, " \n\n ", "")[1] == 0
    long = "word " * 100_000
    assert compare(spark, long, long + "end")[1] > 0.99


def test_versions_in_columns(spark):
    rows = [(1, "a b\n\nc d", "a b\n\nc e", "x"), (1, None, "", "x"), (2, "same", "same", None)]
    texts = spark.createDataFrame(rows, "id int, text string, draft string, fingerprint string")
    found = compare_versions(texts, ["draft"])
    assert found.columns == ["id", "text", "draft", "fingerprint", "draft_fingerprint", "near_draft", "draft_edits"]
    edited, empty, same = found.orderBy("id", F.desc("text")).collect()
    assert edited["fingerprint"] != edited["draft_fingerprint"] and 0 < edited["near_draft"] < 1
    assert [tuple(place) for place in edited["draft_edits"]] == [(1, 0)]
    for row in (empty, same):
        assert row["fingerprint"] == row["draft_fingerprint"] and row["near_draft"] == 1 and row["draft_edits"] == []
    assert compare_versions(texts.limit(0), ["draft"]).count() == 0
