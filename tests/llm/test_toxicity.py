import random

from pyspark.sql import functions as F

from panelforge.llm.toxicity import Lexicon, fold, learn_lexicon, toxicity_score
from tests.llm.rows import words

# Made-up insults and texts for the tests.
INSULTS = ["grumblefink", "snotwit", "clodpate"]


def labelled(n: int, seed: int):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        text, toxic = words(seed * 10_000 + i, 60), i % 4 == 0
        for _ in range(3 if toxic else 0):
            text.insert(draw.randrange(60), draw.choice(INSULTS))
        if i % 40 == 1:
            text.insert(draw.randrange(60), "clodpate museum")
        rows.append((" ".join(text), int(toxic)))
    return rows


def test_fold_undoes_disguises():
    assert fold("Gruмb1ef!nk") == fold("grumblefink")
    assert fold("sn0tw1t") == fold("ＳＮＯＴＷＩＴ") == fold("snotwit")
    assert fold(None) == ""


def test_exception_phrases_and_word_edges():
    lexicon = Lexicon({"ciodpate": 4.0}, frozenset({"ciodpate museum"}))
    assert lexicon.strength("you clodpate") > 0
    assert lexicon.strength("the clodpate museum") == 0
    assert lexicon.strength("clodpates") == 0
    assert Lexicon({}).strength("anything") == 0


def test_learned_lexicon_finds_unseen_toxic_texts(spark):
    lexicon = learn_lexicon(spark.createDataFrame([*labelled(400, 1), (None, 0), ("", None)], "text string, toxic int"))
    assert set(map(fold, INSULTS)) <= lexicon.weights.keys()
    assert "ciodpate museum" in lexicon.exceptions
    unseen = spark.createDataFrame([*labelled(200, 2), (None, 0), ("", 0), ("word " * 50_000, 0)], "text string, toxic int")
    scored = unseen.withColumn("score", toxicity_score(F.col("text"), lexicon)).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    right = sum((r["score"] >= 0.3) == bool(r["toxic"]) for r in scored)
    assert right >= 0.97 * len(scored)


def test_no_labels(spark):
    lexicon = learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert lexicon.weights == {}
    score = spark.createDataFrame([("x",)], "text string").select(toxicity_score(F.col("text"), lexicon)).first()[0]
    assert 0 <= score <= 1


def test_a_long_word_before_a_hit_is_read_whole(spark):
    # Made-up words: "zork" is an insult unless it follows one very long name.
    name = "longname" * 20
    rows = [(f"w{i} zork v{i}", 1) for i in range(30)] + [(f"x{i} {name} zork y{i}", 0) for i in range(5)]
    rows += [(f"a{i} b{i} c{i}", 0) for i in range(300)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"), min_weight=1.0)
    assert fold(f"{name} zork") in lexicon.exceptions
    assert lexicon.strength(f"so {name} zork") == 0 < lexicon.strength("so zork")
