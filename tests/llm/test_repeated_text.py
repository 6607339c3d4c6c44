from collections import Counter

from panelforge.llm.repeated_text import remove_repeated_text
from tests.llm.rows import documents, words


def brute_force(rows):
    """Count every 400-byte string and mark the bytes of those seen twice."""
    texts = [(i, (text or "").encode()) for i, text in rows]
    counts = Counter(data[at : at + 400] for _, data in texts for at in range(len(data) - 399))
    result = {}
    for i, data in texts:
        gone = bytearray(len(data))
        for at in range(len(data) - 399):
            if counts[data[at : at + 400]] > 1:
                gone[at : at + 400] = b"\1" * 400
        runs = [(at, gone.find(0, at) if 0 in gone[at:] else len(data)) for at in range(len(data)) if gone[at] and not (at and gone[at - 1])]
        result[i] = (len(data), bytes(b for b, g in zip(data, gone, strict=True) if not g), runs)
    return result


def text(seed: int, n: int) -> str:
    return " ".join(words(seed, n))


def corpus():
    passage, other = text(1, 120), text(2, 75)[:400]
    return [
        (0, text(10, 200) + passage + text(11, 90)), (1, passage + text(12, 150)), (2, text(13, 30) + passage[50:]),
        (3, text(14, 400)), (4, text(14, 400)), (5, text(14, 400)[:-7] + "edited " + text(15, 80)),
        (6, other), (7, "ü" + other + "é"), (8, text(16, 90) + other[:399]), (9, "ab" * 900), (10, "x" * 399), (11, "x" * 400),
        (12, None), (13, ""), (14, "é" * 700 + text(17, 60)), (15, text(18, 100) * 3), (16, passage[:-30] + other + passage[9:]),
    ]


def test_same_bytes_as_brute_force(spark):
    rows = corpus()
    found = remove_repeated_text(documents(spark, rows)).collect()
    got = {r["doc_id"]: (r["n_bytes"], bytes(r["kept"]), [(s["start"], s["end"]) for s in r["removed"]]) for r in found}
    assert got == brute_force(rows)


def test_repeated_rows_and_long_texts(spark):
    long = text(20, 250_000)
    rows = remove_repeated_text(documents(spark, [(1, long), (2, text(21, 90)), (2, text(21, 90)), (None, "n" * 500)])).collect()
    left = sorted((r["doc_id"] or 0, len(r["kept"])) for r in rows)
    assert left == [(0, 500), (1, len(long)), (2, 0), (2, 0)]
    assert remove_repeated_text(documents(spark, [])).count() == 0
