"""Turns the ``documents`` table into token ids for training, in five stages.

Each stage works on all documents that the one before kept. Its result is written
as Parquet to the shared folder of the session and read again, so a lost executor
costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import contamination, language, secrets, simhash, tokens
from flowtally.llm.queries import RANK_FILE
from flowtally.storage import load_table, scratch_folder

#: A text is rejected if no language reaches this mean probability.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without a recognisable language; fills in missing labels. If no
    text has a label to learn from, only those without letters are dropped."""
    model = language.learn_languages(docs)
    if model is None:
        return docs.where(language.has_letters("text"))
    found = docs.select("*", language.language("text", model).alias("_language"))
    # The result column keeps its struct until the filter has run, so that each
    # text is labelled once.
    known = (F.col("_language.lang") != language.UNKNOWN) & (
        F.col("_language.score") >= LEAST_LANGUAGE_SCORE
    )
    labelled = found.where(known).withColumn("lang", F.coalesce("lang", "_language.lang"))
    return labelled.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    marked = contamination.mark_contamination(
        docs, load_table(spark, sf_dir, "benchmark"), into="_contamination"
    )
    return marked.where(~contamination.is_contaminated("_contamination")).select(docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces passwords, keys and tokens inside texts."""
    redacted = docs.withColumn("text", secrets.redact_secrets("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    ranks = tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    found = docs.select("doc_id", "lang", "source", tokens.encode_and_verify("text", ranks).alias("found"))
    return found.select(
        "doc_id",
        "lang",
        "source",
        F.col("found.ids").alias("token_ids"),
        F.size("found.ids").cast("long").alias("n_tokens"),
        "found.exact",
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact_credentials),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
