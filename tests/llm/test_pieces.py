import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from panelforge.llm import pieces
from panelforge.llm.pieces import MARK, Vocabulary, decoded, default_model, document_tokens, encode_texts
from tests.llm.rows import documents, words

ODD = ["", " ", "  two  blanks ", " " * 33 + "x", "tab\tline\n\nend\n", "é 漢字 🙂", "<s> </s> <0x0A> <unk>", "a" * 300, "x\x00y"]


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return Vocabulary.load(default_model())


def test_same_ids_as_merging_by_score(vocabulary):
    reference = sentencepiece.SentencePieceProcessor(model_file=default_model())
    draw = random.Random(5)
    texts = [*ODD, *("".join(draw.choices(["the", "ing", " ", "er", "ab", "\n", "  ", "É"], k=40)) for _ in range(500))]
    assert vocabulary.encode(texts).to_pylist() == reference.encode(texts)


def test_words_are_remembered_without_their_punctuation(vocabulary):
    vocabulary.memory[0].clear()
    vocabulary.encode(["so end. so end, so end! (end) end\nso"])
    assert set(vocabulary.memory[0]) == {MARK + "so", MARK + "end", MARK + "(", "end", "so", ".", ",", "!", ")", "\n"}


def test_full_memory_keeps_the_words_in_use(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3)
    encoded = []
    sorted_words = Vocabulary.encode_sorted
    monkeypatch.setattr(Vocabulary, "encode_sorted", lambda self, new: encoded.append(new) or sorted_words(self, new))
    vocabulary.memory[0].clear()
    vocabulary.encode(["one two three"])
    vocabulary.encode(["three four"])
    assert encoded[1] == [MARK + "four"]
    assert set(vocabulary.memory[0]) == {MARK + "three", MARK + "four"}


def test_borders_that_merging_leaves_alone(vocabulary):
    draw = random.Random(8)
    whole = [p for p in draw.sample(sorted(vocabulary.ids), 1_500) if vocabulary.merged(p) == [p]]
    whole += [*"abeinst", "in", "an", "the", "es", "aa", MARK, 2 * MARK, 3 * MARK]
    for before, piece in zip(draw.choices(whole, k=5_000), draw.choices(whole[-40:], k=5_000), strict=True):
        assert vocabulary.stay_apart(before, piece) == (vocabulary.merged(before + piece) == [before, piece])


def test_round_trip_of_a_table(spark, vocabulary):
    rows = list(enumerate([*ODD, None, " ".join(words(3, 30_000)), "again", "again"]))
    docs = documents(spark, rows)
    encoded = encode_texts(docs, vocabulary)
    assert set(encoded.columns) == set(docs.columns)
    back = encoded.select("text", decoded(F.col("token_ids"), vocabulary).alias("back"), "token_ids").collect()
    assert len(back) == len(rows)
    assert all(r["text"] == r["back"] for r in back)
    assert all((r["token_ids"] is None) == (r["text"] is None) for r in back)
    assert encode_texts(documents(spark, []), vocabulary).count() == 0


def test_document_tokens(spark, vocabulary, scratch_dir):
    documents(spark, [(1, "a b"), (2, "a▁b"), (3, ""), (4, None)]).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: (r.token_ids, r.round_trip) for r in document_tokens(spark, scratch_dir).collect()}
    same = vocabulary.encode(["a b"]).to_pylist()[0]
    assert rows == {1: (same, True), 2: (same, False), 3: ([], True), 4: (None, None)}
