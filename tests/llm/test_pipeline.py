"""The stages of the corpus pipeline one after the other.  All texts, insults and credentials are made up."""

import os

import pytest

import corpus_pipeline
from tests.llm.rows import documents, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")

INSULT = "snotwit"
LONG = " ".join(words(77, 60_000))


def corpus():
    """Harmless and toxic documents, a near copy, a secret, and texts without words."""
    plain = [(i, " ".join(words(i, 80)), f"s{i % 3}") for i in range(60)]
    toxic = [(100 + i, " ".join([*words(100 + i, 30), INSULT, *words(200 + i, 30), INSULT]), "s0") for i in range(40)]
    copy = (300, plain[5][1] + " end", "s1")
    secret = (301, " ".join(words(301, 60)) + " password = hunter22", "s2")
    return [*plain, *toxic, copy, secret, (302, None, "s0"), (303, "", None), (304, LONG, "s1"), (7, *plain[7][1:])]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The result of every stage, by name."""
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, corpus(), clashing=False).selectExpr("*", "'x' AS bucket", "'x' AS slice")
    labels = [(i, 1, int(100 <= i < 140)) for i, *_ in corpus() if i != 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    results = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
        docs.write.parquet(f"{root}/{len(results)}")
        docs = results[name] = spark.read.parquet(f"{root}/{len(results)}")
    return results


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_stages_decide_as_they_say(stages):
    everyone = {i for i, *_ in corpus()}
    harmless = everyone - set(range(100, 140))
    assert set(ids(stages["toxicity"])) == harmless
    assert ids(stages["near duplicates"]) == sorted(harmless - {300})
    texts = {r.doc_id: r.text for r in stages["secrets"].collect()}
    assert set(texts) == harmless - {300}
    assert texts[301].endswith(" [secret]") and texts[302] is None and texts[304] == LONG
    assert set(ids(stages["mixing"])) <= set(texts)


def test_columns_stay_until_the_last_stage(stages):
    for name in ("toxicity", "near duplicates", "secrets", "mixing"):
        assert stages[name].columns == stages["documents"].columns
    tokens = stages["tokens"]
    assert tokens.count() == stages["mixing"].count()
    assert tokens.filter("length(text) > 0 AND size(token_ids) = 0").isEmpty()


def test_no_documents(spark, tmp_path):
    documents(spark, [], clashing=False).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
