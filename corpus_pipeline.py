"""Turn raw documents into tokens for training, in five stages.

Each stage takes the documents that its predecessor kept.  ``run`` writes every
stage's result before the next one reads it, so a lost executor or a restart
never goes back further than one stage.

Null, empty and very long texts pass through every stage; null texts stay null
until they are tokenized.  Columns beyond those of the documents stay as they are.
An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.mixing import mixed_documents
from panelforge.llm.near_duplicates import without_near_duplicates
from panelforge.llm.pieces import Vocabulary, default_model, encode_texts
from panelforge.llm.secrets import without_secrets
from panelforge.llm.storage import stored, table
from panelforge.llm.toxicity import labelled_sample, learn_lexicon, toxicity_score
from panelforge.workspace import run_folder

#: Documents that are toxic with at least this probability are dropped.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from this corpus' labels, doesn't find toxic.

    Texts without words are never toxic.  Repeated rows share one verdict.
    """
    lexicon = learn_lexicon(labelled_sample(docs, table(spark, sf_dir, "labels")))
    return docs.filter(toxicity_score(F.col("text"), lexicon) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 percent of its five-word shingles.

    The smallest doc_id stays.  Texts without words have no duplicates; of rows with equal doc_id one stays.
    """
    return without_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens in their texts replaced."""
    clean = without_secrets(docs, run_folder(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the ids of their SentencePiece tokens in ``token_ids``."""
    return encode_texts(docs, Vocabulary.load(default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
