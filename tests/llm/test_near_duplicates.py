import random

from panelforge.llm.components import connected_components
from panelforge.llm.near_duplicates import WordHashes, _sets_of, band_hashes, near_duplicates, shingles, without_near_duplicates
from tests.llm.rows import documents, words


def shingle_set(text):
    parts = (text or "").lower().split()
    return {tuple(parts[i : i + 5]) for i in range(max(1, len(parts) - 4))} if parts else set()


def brute_force(rows, percent):
    sets = {i: shingle_set(text) for i, text in rows}
    group = {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in range(len(group)):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def corpus():
    draw, rows = random.Random(9), []
    for family in range(12):
        base = words(family, 20 + 40 * family)
        for copy in range(10):
            text = list(base)
            for _ in range(copy % 5):
                text[draw.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(text)))
    short = ["one two", "One  TWO\n", "one", None, "", " \t ", None, "a b c d e", "a b c d e f"]
    return [*rows, *enumerate(short, len(rows))]


def test_same_groups_as_brute_force(spark):
    rows = corpus()
    found = near_duplicates(documents(spark, rows), percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == brute_force(rows, 80)
    assert len(found) == len(rows)


def test_one_document_of_each_group_stays(spark):
    rows = corpus()
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (None, "no id")])
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    wanted = [i for i, (_, _, kept) in brute_force(rows, 80).items() if kept]
    assert sorted(r["doc_id"] for r in left.filter("doc_id IS NOT NULL").collect()) == wanted
    assert left.filter("doc_id IS NULL").count() == 2
    assert without_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(200, 260)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (101, 100)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]}


def test_copies_linked_only_through_their_common_original_are_one_group(spark):
    draw, rows = random.Random(4), []
    original = words(70, 300)
    for copy in range(120):
        text = list(original)
        for at in draw.sample(range(5, 295), 6):
            text[at] = f"changed{copy}x{at}"
        rows.append((copy, " ".join(text)))
    rows.append((120, " ".join(original)))
    assert {r["component_id"] for r in near_duplicates(documents(spark, rows), percent=80).collect()} == {0}


def test_near_copies_among_many_texts_of_one_template(spark):
    template, rows = words(71, 200), []
    for letter in range(200):
        own = words(1000 + letter, 50)
        rows.append((letter, " ".join(template + own)))
        if letter % 4 == 0:
            rows.append((1000 + letter, " ".join([*template, *own[:-2], "other", "ending"])))
    found = near_duplicates(documents(spark, rows), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 1000 for i, _ in rows}


def test_near_copies_among_forms_just_below_the_limit(spark):
    form, rows = words(72, 459), []
    for number in range(1500):
        own = words(5000 + number, 45)
        rows.append((number, " ".join(form + own)))
        if number % 15 == 0:
            rows.append((10_000 + number, " ".join([*form, *own[:12], *words(9000 + number, 33)])))
    found = near_duplicates(documents(spark, rows), percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 10_000 for i, _ in rows}


def test_near_copies_that_share_one_or_two_crowded_buckets(spark):
    form, rows, hashes, seed = words(73, 442), [], WordHashes(), 0
    for number in range(300):
        rows.append((number, " ".join(form + words(20_000 + number, 62))))
    while len(rows) < 316:
        seed += 1
        own = words(30_000 + seed, 62)
        pair = [" ".join(form + own), " ".join([*form, *own[:12], *words(60_000 + seed, 50)])]
        first, second = (band_hashes(shingles(text, hashes)) for text in pair)
        if 1 <= (first == second).sum() <= 2:
            rows += enumerate(pair, len(rows))
    found = near_duplicates(documents(spark, rows), percent=80).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i if i < 300 else i - i % 2 for i, _ in rows}


def test_texts_are_not_shuffled_to_find_a_few_of_them(spark, capsys):
    docs = spark.range(2_000_000).selectExpr("id AS doc_id", "'some text' AS text")
    members = spark.range(2_000_000).selectExpr("id % 10 AS doc_id")
    _sets_of(docs, members).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
