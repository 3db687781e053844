"""From raw documents to training tokens, stage by stage.

Every stage works on all documents that the one before it kept. Stages are
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontaminate, language, mixing, queries, simhash, tokens
from shopstream.llm.tables import read, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in none of the corpus's languages."""
    return language.keep_identified(docs, language.train(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_each(docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, folder, "benchmark"), n=10)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents so that the sources reach their shares."""
    return mixing.take(docs, mixing.mix(docs, queries.source_weights(), total_share=1.5, max_epochs=2.0))


def write_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token files and return what they hold for each document."""
    written = tokens.write_tokens(docs, queries.tokenizer_file(), queries.END_ID)
    return tokens.read_tokens(written).select(F.col("_id").alias("doc_id"), "start", "n_tokens",
                                              F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
