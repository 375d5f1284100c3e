"""The corpus operators applied to the tables of a data folder.

Vocabulary files are looked up in the folder that ``TOKENIZER_DIR`` names, which
every executor must be able to open.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from . import bpe, byte_repeats, chat, exact_search, fertility, filter_audit, line_runs, mixing, similar_texts, toxicity, url_rules, vector_codes, vector_search
from .common import small_side, stored


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of low quality and toxic, and whether
    it is toxic, from a chain fitted to labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic").dropna()
    # the sample has a fixed size, so the long texts need no shuffle to meet it
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id")).limit(toxicity.MAX_LABELLED))
    chain = toxicity.fit_chain(docs.join(sample, "doc_id"), ["low_quality", "toxic"])
    scored = chain.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources weigh as the square root of
    their size, in random order, with the number of the copy."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs), copy="copy")


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without runs of lines, of 50 words or more, seen earlier."""
    return line_runs.remove_repeated_runs(read_table(spark, data_dir, "documents"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def encoded_documents(docs: DataFrame, path: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Token ids of every text, their digest, and the digest of the text they decode to."""
    return bpe.encode_texts(docs, path, keep=keep, decoded="decoded").select(
        *keep, F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "token_ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and digest of the decoded text."""
    return encoded_documents(read_table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json")).drop("token_ids")


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has bytes that a repeated string of 400 bytes covers,
    their number, and a digest of the others."""
    removed = byte_repeats.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return removed.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, where links join texts
    whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return similar_texts.similar_classes(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokeniser measures and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return fertility.judge_quality(docs, vocabulary("piece_bpe_32k.model"), keep=["doc_id"]).select(
        "doc_id", *fertility.COUNTS, "base_failed", "kept", *fertility.MEASURES)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of their turns and of
    the text under the loss mask."""
    path = vocabulary("byte_bpe_50k.json")
    read = chat.read_chats(chat.format_chats(turns, path), path)
    lines = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained_text").cast("long").alias("loss_chars"), F.sha2("trained_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def page_verdicts(spark: SparkSession, data_dir: str, rules: DataFrame) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and squared error of every vector, with the error summed over its
    label and a digest of the codebooks."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    codes, codebooks = vector_codes.compress_vectors(vectors)
    codes = stored(codes, "vector-codes")
    labels = small_side(stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each language, in every order of the filters."""
    return filter_audit.audit_text_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product with every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_search.largest_products(vectors, vectors.where("vec_id % 50 = 0"))
