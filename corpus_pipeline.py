"""From raw documents to encoded training text: toxic documents, near copies and documents with
benchmark items go, secrets are masked, and what is left is encoded.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``. ``run`` writes each stage's
result to the shared folder and reads it again for the next, so that a lost executor costs at most
one stage. NULL texts are kept as they are until they are encoded as empty.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import bpe, decontamination, near_dedup, secrets, toxicity
from marquee.llm._common import read_table
from marquee.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that the classifier, trained on the labelled ones, finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_network(
        docs, read_table(spark, tables_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets replaced by a mark."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, token count, digests and token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    return bpe.encode_documents(docs, bpe.read_tokenizer(path), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
