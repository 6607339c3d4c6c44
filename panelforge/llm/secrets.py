"""Secret scans with a ledger of what was scanned before.

Every version of every file is addressed by the hash of its content.  The
ledger holds one row per content and rule set that was ever scanned, so a scan
reads only content that is new to the current rules, once however many paths
carry it, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import table
from panelforge.workspace import run_folder

SPANS = "array<struct<kind: string, start: int, end: int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    flags: int = re.ASCII


#: In the order in which findings with the same start are listed.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        group=2,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
#: Credentials with a form of their own.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----", 64),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("prefixed_token", r"\b(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]+", 20),
)
RULES = BASE_RULES + FORMAT_RULES


def rules_version(rules: tuple[Rule, ...]) -> str:
    """A name for exactly these rules: any change of a rule makes a new version."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in ``text``, by start, then in the order of the rules.

    Matches of one rule never overlap; a match that is too short still uses up
    its characters.  Positions count code points.
    """
    found = [
        (m.start(), order, rule.kind, m.end())
        for order, rule in enumerate(rules)
        for m in re.compile(rule.pattern, rule.flags).finditer(text or "")
        if m.end(rule.group) - m.start(rule.group) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _known(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none before the first scan."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``versions(path, text)`` and return path, blob (SHA-256 of the text) and spans for every row.

    Content that ``ledger`` lists under these rules isn't read again.  Rows
    appended to the ledger are complete on their own, so a scan that breaks off
    is simply started again.  Null texts count as empty, null paths and repeated
    rows are kept.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    hashed = versions.select("path", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "blob", F.sha2("text", 256)
    )
    known = _known(spark, ledger).filter(F.col("rules") == version)
    readers = (
        hashed.groupBy("blob")
        .agg(F.min("path").alias("reader"))
        .join(known.select("blob"), "blob", "left_anti")
        .withColumnRenamed("blob", "unseen")
    )
    unseen = hashed.join(
        readers, (F.col("blob") == F.col("unseen")) & F.col("path").eqNullSafe(F.col("reader"))
    )

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(
                lambda text: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text, rules)]
            )

    unseen.select("blob", F.lit(version).alias("rules"), scan("text").alias("spans")).write.mode("append").parquet(
        ledger
    )
    findings = (
        _known(spark, ledger).filter(F.col("rules") == version).groupBy("blob").agg(F.max("spans").alias("spans"))
    )
    return hashed.select("path", "blob").join(findings, "blob").select("path", "blob", "spans")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with the characters of each span replaced by one ``[secret]`` per stretch."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series, found: pd.Series) -> pd.Series:
        def one(text: str | None, spans) -> str | None:
            if text is None or spans is None or not len(spans):
                return text
            parts, at = [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                if span["start"] >= at:
                    parts += [text[at : span["start"]], "[secret]"]
                at = max(at, span["end"])
            return "".join([*parts, text[at:]])

        return pd.Series([one(t, s) for t, s in zip(texts, found, strict=True)], dtype=object)

    return redact(text, spans)


def without_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` with every secret in ``text`` replaced by ``[secret]``."""
    found = scan_versions(docs.select(F.col("doc_id").alias("path"), "text"), ledger, rules)
    secret = found.filter(F.size("spans") > 0).select(F.col("blob").alias("secret blob"), F.col("spans").alias("secret spans"))
    blob = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    joined = docs.join(secret.distinct(), blob == F.col("secret blob"), "left")
    clean = F.when(F.col("secret spans").isNull(), docs["text"]).otherwise(redacted(docs["text"], F.col("secret spans")))
    return joined.select(*[clean.alias(c) if c == "text" else docs[c] for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base findings, and all spans."""
    docs = table(spark, root, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(docs, run_folder(spark, "secret-ledger"))
    base = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("path").alias("doc_id"),
        *[count(kind) for kind in base],
        F.sha2(span_list(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
