import pytest

from panelforge.llm.secrets import BASE_RULES, LEDGER, Rule, find_secrets, scan_versions, without_secrets
from tests.llm.rows import documents

# All credentials here are made up for the tests.
ACCESS = "AKIA" + "TESTTESTTESTTEST"
HEX = "0123456789abcdef" * 2
TEXT = f"é password = hunter22; {ACCESS} and {HEX} end"


def kinds(text):
    return [(kind, text[a:b]) for kind, a, b in find_secrets(text, BASE_RULES)]


@pytest.mark.parametrize(
    "text, expected",
    [
        (TEXT, [("assign", "password = hunter22"), ("access", ACCESS), ("hex", HEX)]),
        (f'API_KEY: "{HEX}"', [("assign", f'API_KEY: "{HEX}'), ("hex", HEX)]),
        ("password=short", []),
        ("password=token: abcdefgh", []),
        ("AKIA" + "A" * 15, []),
        ("paſsword=hunter22", []),
        (None, []),
    ],
)
def test_base_rules(text, expected):
    assert kinds(text) == expected


def test_only_unseen_content_is_scanned(spark, scratch_dir):
    ledger = f"{scratch_dir}/ledger"

    def scan(rows, rules=BASE_RULES):
        versions = documents(spark, rows).drop("path").withColumnRenamed("doc_id", "path")
        found = scan_versions(versions, ledger, rules).collect()
        return sorted((r["path"] or 0, len(r["spans"])) for r in found), spark.read.schema(LEDGER).parquet(ledger).count()

    assert scan([(1, TEXT), (2, TEXT), (2, TEXT), (3, None), (4, ""), (None, "x")]) == ([(0, 0), (1, 3), (2, 3), (2, 3), (3, 0), (4, 0)], 3)
    assert scan([(7, TEXT), (8, "new")]) == ([(7, 3), (8, 0)], 4)
    assert scan([(7, TEXT)], (Rule("hex", "[0-9a-f]{30,}", 30),)) == ([(7, 1)], 5)
    assert scan([]) == ([], 5)


def test_secrets_are_replaced(spark, scratch_dir):
    docs = documents(spark, [(1, TEXT), (2, "clean"), (3, None), (1, TEXT)])
    clean = without_secrets(docs, f"{scratch_dir}/ledger")
    assert clean.columns == docs.columns
    texts = sorted((r["doc_id"], r["text"]) for r in clean.collect() if r["text"])
    assert texts == [(1, "é [secret]; [secret] and [secret] end")] * 2 + [(2, "clean")]
    assert clean.count() == 4
