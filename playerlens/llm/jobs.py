"""Ready-made jobs on the text and vector tables of a folder."""

from __future__ import annotations

import hashlib
import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm.alignment import align_tokenizers
from playerlens.llm.licences import scan_licences
from playerlens.llm.lines import drop_common_lines
from playerlens.llm.near_copies import near_copies
from playerlens.llm.neighbours import nearest
from playerlens.llm.packing import pack_documents
from playerlens.llm.private_data import replace_private_data
from playerlens.llm.quality import judged_by_host
from playerlens.llm.repeats import remove_repeats
from playerlens.llm.sentencepieces import encoded_digests
from playerlens.llm.tables import read
from playerlens.llm.token_counts import token_counts
from playerlens.llm.toxicity import score_toxicity, train_toxicity
from playerlens.llm.whitening import whiten

END_ID = 2
SURROGATE_KEY_VARIABLE = "PLAYERLENS_SURROGATE_KEY"


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of every document in sequences of 1024 tokens, with checksums of
    the token ids."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json").read_text(), END_ID).drop("ids")


def sentencepiece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as digests."""
    return encoded_digests(read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").read_text())


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because ten documents or more have
    them, and a digest of what is left."""
    return drop_common_lines(read(spark, folder, "documents"), min_docs=10).select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.col("text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the
    others, by a checksum of doc_id, are held out to measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, read(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, its source as its host."""
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged_by_host(read(spark, folder, "documents")).select(*columns)


def surrogate_key() -> str:
    """The key of surrogates: that of the variable, which keeps them the same from
    run to run, or a new one for this run alone."""
    return os.environ.get(SURROGATE_KEY_VARIABLE) or secrets.token_hex(16)


def documents_without_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    return replace_private_data(read(spark, folder, "documents"), surrogate_key()).select("doc_id", "text", "n_replaced")


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in classes of near copies: 85 % of their four-word shingles."""
    return near_copies(read(spark, folder, "documents"), n=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all others."""
    return nearest(read(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because an earlier one has the same
    13 words in a row, and a digest of the words left."""
    return remove_repeats(read(spark, folder, "documents"), min_words=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document, where they are, and those recognised by
    their notices."""

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    found = scan_licences(read(spark, folder, "documents")).withColumn("_named", F.filter("licences", lambda x: x["named"]))
    places = F.transform("_named", lambda x: x["word"])
    return found.select(
        "doc_id", "n_words", F.size("_named").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        labels(F.col("_named")).alias("base_labels"), labels(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda x: x["share"])), F.lit(0.0)).alias("score"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every document, and how
    common the links are in the whole corpus; groups of ids as a digest."""
    docs = read(spark, folder, "documents")
    files = tokenizer_file("byte_bpe_50k.json").read_text(), tokenizer_file("piece_bpe_32k.model").read_bytes()
    return align_tokenizers(docs, *files, show=lambda groups: hashlib.sha256(groups.encode()).hexdigest()).withColumnRenamed(
        "groups", "groups_sha256"
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened coordinates of every vector, one row for each."""
    found = whiten(read(spark, folder, "embeddings").select("vec_id", "embedding"), n_components=4)
    return found.select(
        "vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c"),
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error"
    )
