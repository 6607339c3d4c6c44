import pytest

from panelforge.llm.mixing import mix_sources, mixed_documents
from tests.llm.rows import documents, words


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, repeats=2):
    """Share out the budget by weight again and again until no source exceeds its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, target = share * sum(sizes.values()), set(order), {}
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if left * weight[s] / total > repeats * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_sources}
        target |= {s: repeats * sizes[s] for s in full}
        left -= sum(repeats * sizes[s] for s in full)
        open_sources -= full
    return target


def corpus():
    rows = [(i, " ".join(words(i, 5 + i % 23)), f"s{i % 5}") for i in range(600)]
    return [*rows, (600, None, "s1"), (601, "", "s1"), (602, " \t\n", None), (603, "a b c", None), (604, "x " * 900, "é"), (604, "x " * 900, "é")]


def test_sources_meet_their_targets(spark):
    docs = documents(spark, corpus())
    mix = mix_sources(docs).toPandas()
    assert len(mix) == len(corpus())
    assert (mix["taken"] <= 2 * mix["size"]).all()
    by_source = mix.groupby(mix["source"].fillna("null"))
    want = expected_targets({None if s == "null" else s: n for s, n in by_source["size"].sum().items()})
    left_over = by_source["size"].max().sum()
    for source, rows in by_source:
        target = want[None if source == "null" else source]
        assert rows["target"].iloc[0] == pytest.approx(target)
        assert target - rows["size"].max() <= rows["taken"].sum() <= target + left_over
    again = mix_sources(docs.repartition(7)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert sorted(mix[key].itertuples(index=False)) == sorted(again[key].itertuples(index=False))


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark, corpus())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    copies = {r["doc_id"]: r["copies"] for r in mix_sources(docs).collect()}
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(counts.get(i, 0) == copies[i] for i in range(604))


def test_tables_without_words(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    assert [r["taken"] for r in mix_sources(documents(spark, [(1, None), (2, "")])).collect()] == [0, 0]
