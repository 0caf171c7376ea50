"""Reports of the training-data operators over the tables of a folder.

Each function takes a session and the folder that holds ``<table>.parquet``, and
returns one row per document, page or conversation with counts and digests of
what the operator found.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm import chat, contamination, extraction, language, neighbours, passages
from flowtally.llm import prefix_tree, repetitions
from flowtally.llm import secrets as secret_scan
from flowtally.llm import simhash, token_files, tokens, urls
from flowtally.storage import load_table, scratch_folder

#: The rank file of the multilingual vocabulary, within ``$TOKENIZER_DIR``.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: The tokenizer of the token files there, and the id that ends each document.
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _spans(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document: counts of the base kinds, and all spans."""
    found = load_table(spark, tables, "documents").select(
        "doc_id", secret_scan.find_secrets("text").alias("found")
    )
    kinds = [r.kind for r in secret_scan.BASE_RULES]
    base = F.filter("found", lambda s: s["kind"].isin(kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in kinds],
        _digest(_spans(base)).alias("base_sha256"),
        _spans(F.col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    docs = load_table(spark, tables, "documents").select("doc_id", "text")
    marked = contamination.mark_contamination(docs, load_table(spark, tables, "benchmark"))
    items = F.col("contamination.items")
    return marked.select(
        "doc_id",
        F.col("contamination.words").alias("n_words"),
        contamination.hit_words().alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        _digest(F.array_join(items, ",")).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages a crawl should leave out by their address."""
    pages = load_table(spark, tables, "pages").select("page_id", urls.judge_url("url").alias("judged"))
    return pages.select("page_id", "judged.*")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each page."""
    pages = load_table(spark, tables, "pages")
    text = extraction.main_text("html", extraction.learn_layout()).alias("text")
    return pages.select("page_id", "url", text).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language. A quarter of the documents, by a checksum of the
    id, is held out from learning, so that its labels can measure accuracy."""
    docs = load_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn_languages(docs, where=~held_out & F.col("doc_id").isNotNull())
    found = docs.select(
        "doc_id", held_out.alias("held_out"), language.language("text", model).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def vector_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = load_table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts, with digests of the ids and of the bytes that they decode to."""
    ranks = tokens.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = load_table(spark, tables, "documents").select("doc_id", tokens.encode("text", ranks).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2(tokens.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of each document without passages of earlier documents."""
    return passages.remove_repeats(load_table(spark, tables, "documents")).select(
        "doc_id",
        F.col("bytes").alias("n_bytes"),
        F.col("removed").alias("n_removed"),
        F.col("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back from the result: turns, the text
    that counts for the loss, and the formatted length."""
    done = chat.format_conversations(turns).select(
        "conv_id",
        "valid",
        chat.formatted("segments").alias("formatted"),
        chat.loss_text("segments").alias("loss"),
    )
    read = done.withColumn("turns", chat.parse_turns("formatted"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _digest(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicates(load_table(spark, tables, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the token ids of all documents as files for training, and reads them
    back: each document's place in the sequence, its length and a checksum."""
    tokenizer = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    path = scratch_folder(spark, "token-files")
    token_files.write_texts(load_table(spark, tables, "documents"), path, tokenizer, END_ID)
    return token_files.read_ids(spark, path).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of words that come round again and again in each document: how many,
    the longest one, and digests of all of them and of the text without them."""
    found = docs.select("doc_id", repetitions.find_repetitions("text").alias("found"))
    runs = F.col("found.runs")
    order = F.transform(runs, lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run")))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    out = found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        F.array_max(order)["run"].alias("longest"),
        _digest(F.array_join(lines, "")).alias("runs_sha256"),
        _digest(F.col("found.collapsed")).alias("collapsed_sha256"),
    )
    return out.select(
        "doc_id",
        "n_runs",
        "longest.*",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def shared_beginnings(conversations: DataFrame) -> DataFrame:
    """The tree of the turns that conversations begin with: members, children, and the
    text that sharing spares, for each node. ``turns`` holds each one's turns."""
    rows = prefix_tree.beginnings(conversations)
    ends = prefix_tree.digest_members(rows.where("whole"))
    return prefix_tree.prefix_tree(rows).join(ends, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", _digest(F.lit(""))).alias("ends_sha256"),
    )
