"""The notices in these texts are made up for the tests."""

import random
import re

import pytest

from panelforge.llm.licenses import BASE_NOTICES, NOTICES, WORD, Notice, document_licenses, find_notices, scan_licenses
from tests.llm.rows import documents, words


def labels(text):
    return [(label, errors) for label, _, _, _, _, errors in find_notices(text)[1]]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under the MIT License.", [("mit", 0)]),
        ("Released under-the\nMIT  licence!", [("mit", 1)]),
        ("Released under the emit license", [("mit", 1)]),
        ("Released underthe MIT license", [("mit", 1)]),
        ("Apache License, Version 2.0", [("apache-2", 0)]),
        ("Apache Licence, Version 1.1", [("apache-1", 1)]),
        ("the GNU Genral Public License, version 3", [("gpl-3", 1)]),
        ("CC BY-NC 4.0", [("cc-by-nc", 0)]),
        ("CC BY-ND 4.0", []),
        ("thunder the mit licenses", []),
        ("", []),
        (None, []),
    ],
)
def test_notices(text, expected):
    assert labels(text) == expected


def test_spans_are_places_in_the_given_text():
    text = "ÀÉ… (Under  the\tMIT—License), then\nunder the mit license"
    n, found = find_notices(text)
    # The dash lies outside ASCII, so it joins its neighbours to one word.
    assert n == len(WORD.findall(text.encode().lower().decode())) == 9
    assert [(word, text[a:b], errors) for _, _, word, a, b, errors in found] == [
        (1, "Under  the\tMIT—License", 1),
        (5, "under the mit license", 0),
    ]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_every_damaged_notice_is_found():
    draw = random.Random(3)
    notices = tuple(n for n in NOTICES if n.errors)
    for notice in notices * 12:
        letters = list(notice.phrase)
        for _ in range(notice.errors):
            at = draw.randrange(1, len(letters) - 1)
            letters[at : at + 1] = draw.choice([[], ["x"], [letters[at], "y"]])
        damaged = "".join(letters)
        text = " ".join([*words(1, 30), damaged, *words(2, 30)])
        (found,) = find_notices(text, (notice,))[1]
        assert found[2] == 30
        assert found[5] <= distance(damaged, notice.phrase) <= notice.errors


def test_places_without_errors_equal_a_word_by_word_search():
    draw = random.Random(4)
    notices = (*BASE_NOTICES, Notice("ha", "ha ha ha"))
    vocabulary = sorted({w for n in notices for w in n.phrase.split()})
    for _ in range(300):
        text = draw.choice(" ,\n").join(draw.choices(vocabulary + ["ha"] * 9, k=60))
        said = re.findall(r"\w+", text)
        want = sorted(
            (i, n.label)
            for n in notices
            for i in range(len(said))
            if said[i : i + len(n.phrase.split())] == n.phrase.split()
        )
        assert sorted((m[2], m[0]) for m in find_notices(text, notices)[1] if m[5] == 0) == want


def test_tables(spark, scratch_dir):
    long_text = "word " * 200_000 + "under the mit license"
    rows = [(1, "cc by nc, cc by nc"), (2, None), (2, None), (3, ""), (4, long_text), (5, "under the bsd license")]
    docs = documents(spark, rows).selectExpr("*", "'x' AS notices", "'x' AS n_words")
    scanned = scan_licenses(docs)
    assert set(scanned.columns) == set(docs.columns)
    assert scanned.count() == 6
    assert scan_licenses(docs.limit(0)).collect() == []
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert sorted(tuple(r)[:7] for r in document_licenses(spark, scratch_dir).collect() if r.doc_id != 2) == [
        (1, 6, 2, 0, 3, "cc-by-nc", "cc-by-nc"),
        (3, 0, 0, None, None, "", ""),
        (4, 200_004, 1, 200_000, 200_000, "mit", "mit"),
        (5, 4, 0, None, None, "", "bsd"),
    ]
