"""From raw documents to packed training sequences.

Each stage takes the session, the documents kept so far and the folder of
tables, and returns documents with the same columns, but for the last one,
which returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerlens.llm.jobs import END_ID, surrogate_key, tokenizer_file
from playerlens.llm.lines import drop_common_lines
from playerlens.llm.near_copies import near_copies
from playerlens.llm.packing import pack_documents
from playerlens.llm.private_data import replace_private_data
from playerlens.llm.tables import read, written
from playerlens.llm.toxicity import score_toxicity, train_toxicity

TOXIC = 0.5


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id and text, with the other columns in one that no operator adds to."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_own"))


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` after a stage that may have changed texts."""
    own = {c: F.col("text" if c == "text" else f"_own.`{c}`").alias(c) for c in docs.columns}
    if "n_chars" in own:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        own["n_chars"] = F.coalesce(length, F.col("_own.n_chars")).alias("n_chars")
    return changed.select(*own.values())


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Null and empty texts
    have no sign of it and stay, unless most labelled documents are toxic."""
    model = train_toxicity(docs, read(spark, sf_dir, "labels"))
    return _as_documents(score_toxicity(_apart(docs), model).where(F.col("score") < TOXIC), docs)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten documents or more have. Null texts become empty."""
    return _as_documents(drop_common_lines(_apart(docs), min_docs=10), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies. Texts without a word
    are like nothing and stay."""
    copies = near_copies(docs, n=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates. Null texts stay null."""
    return _as_documents(replace_private_data(_apart(docs), surrogate_key()), docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; a text without any is
    its end mark alone."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").read_text(), END_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_common_lines),
    ("near copies", without_near_copies),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order; each one's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
