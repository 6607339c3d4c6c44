"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
#: Columns that the operators use inside; tables that bring them along must work too.
CLASHING = ("size", "slice", "rank", "component", "bucket", "blob", "spans", "node", "copies", "path", "token_ids")


def documents(spark, rows, clashing=True):
    """``rows`` of (doc_id, text) or (doc_id, text, source) as a table like ``documents``."""
    full = [(i, text, *(more or ("web",)), "en", len(text or "")) for i, text, *more in rows]
    docs = spark.createDataFrame(full, SCHEMA)
    for name in CLASHING if clashing else ():
        docs = docs.selectExpr("*", f"'{name}' AS `{name}`")
    return docs


def words(seed: int, n: int) -> list[str]:
    """``n`` made-up words, the same for equal seeds."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeilmnorst", k=draw.randint(2, 8))) for _ in range(n)]
