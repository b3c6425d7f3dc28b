"""Clean a document corpus for language-model training, stage by stage.

Each stage takes the documents that the one before kept, and is written as a table before the next one reads it. All
but the last return documents with the columns of the input; the last returns their token ids.

    import corpus_pipeline
    tokens = corpus_pipeline.run(spark, "/data/corpus")   # a folder with documents.parquet and benchmark.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import bpe, contamination, passages, quality, similar
from stockyard.session import new_work_dir
from stockyard.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and lines that many documents of a source share."""
    return with_length(quality.keep_good_documents(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with 80 % or more of their five-word shingles in common."""
    return similar.keep_one_of_each(spark, docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of 20 words or more that occur earlier; documents without any left go."""
    return with_length(passages.without_repeated_passages(docs))


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return contamination.leave_out_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return bpe.encode_texts(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("token ids", token_ids),
]


def with_length(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars`` as long as their text now is."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written below the session's checkpoint folder and read again."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
