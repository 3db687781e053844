"""The corpus operators with production settings, over the tables of a folder.

Each function takes a session and a folder and returns its whole result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import (decontaminate, language, lines, merkle, mixing, neighbours, pages, pii, resample, simhash,
                            substrings, suffixes, tokens)
from shopstream.llm.tables import read

END_ID = 2


def digest(items: Column) -> Column:
    """SHA-256 in lowercase hex of strings joined by commas."""
    return F.sha2(F.concat_ws(",", items), 256)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of three lines or 50 words, or whole short texts, that an earlier place already has."""
    found = lines.drop_repeated_runs(read(spark, folder, "documents"), min_lines=3, min_words=50)
    return found.select(F.col("_id").alias("doc_id"), "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of each document; groups are linked by at most 3 differing bits."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select(F.col("_id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")


def source_weights() -> Column:
    """Weights 3, 1, 2 in turn over the ranked sources."""
    return F.get(F.array(F.lit(3), F.lit(1), F.lit(2)), F.pmod("rank", F.lit(3)).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of 150 % of the corpus takes, at most two passes per source."""
    found = mixing.mix(read(spark, folder, "documents"), source_weights(), total_share=1.5, max_epochs=2.0)
    return found.select(F.col("_id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("repeats")).alias("taken"), F.col("_source").alias("source"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of each document, with their places."""
    found = pii.find_personal_data(read(spark, folder, "documents"))
    names = lambda spans: F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(F.col("_id").alias("doc_id"), *[count(k) for k in pii.KINDS],
                        digest(names(F.col("base"))).alias("base_sha256"),
                        F.concat_ws(",", names(F.col("spans"))).alias("spans"))


def _held_out(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from training."""
    docs = read(spark, folder, "documents")
    found = language.predict(docs, language.train(docs.where(~_held_out())))
    return found.select(F.col("_id").alias("doc_id"), _held_out("_id").alias("held_out"), "lang_pred", "score")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and describe what was read."""
    written = tokens.write_tokens(read(spark, folder, "documents"), tokenizer_file(), END_ID)
    return tokens.read_tokens(written).select(F.col("_id").alias("doc_id"), "start", "n_tokens",
                                              F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of ten words or more of a benchmark item."""
    found = decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"), n=10)
    return found.select(F.col("_id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        digest(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages_ = read(spark, folder, "pages")
    found = pages.extract_text(pages_.withColumn("html", F.coalesce("html", F.lit(""))).withColumn(
        "page", F.struct("page_id", "url")), id_col="page")
    return found.select("_id.page_id", "_id.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.nearest(read(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 13 words or more that an earlier document has."""
    found = substrings.drop_repeated_passages(read(spark, folder, "documents"), min_words=13)
    return found.select(F.col("_id").alias("doc_id"), "n_words", "n_removed", F.col("sha256").alias("kept_sha256"))


def like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Score of each document by the benchmark's words, and the rank of the tenth of them that is drawn."""
    found = resample.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=10,
                              min_words=20, seed=2024)
    return found.select(F.col("_id").alias("doc_id"), "n_features", "weight", "score", "rank")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 100 bytes or more that an earlier place has."""
    found = suffixes.drop_repeated_strings(read(spark, folder, "documents"), min_bytes=100)
    return found.select(F.col("_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                        F.col("sha256").alias("kept_sha256"))


def audited_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus's Merkle manifest, and whether copies of which half have lost their line ends still prove true."""
    edited = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = F.when(edited, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle.manifest(read(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                            arity=3, found={"text": copy})
    return (found.withColumn("folded_root", merkle.folded(F.col("found"), F.col("path")))
            .select(F.col("_id").alias("doc_id"), "leaf", "subroot", "root",
                    F.sha2(merkle.siblings(F.col("path")), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
