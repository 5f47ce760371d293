"""The operators of this package applied to whole tables of a folder.

Every function takes ``(spark, root)``, where ``root`` holds one Parquet table per input, and
returns a row per document unless it says otherwise.  Documents are told apart for learning and
for testing by a checksum of their id, so the split never depends on the order of a table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import bpe, fill_in_middle, fingerprint, language_id, language_model, length_histogram, packing, passage_dedup, quality_classifier, quality_rules, similarity_join, token_alignment
from dimforge.sources.tables import read_table


def tokenizer_model(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the one in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(folds: int, which: int) -> Column:
    """Whether a row belongs to part ``which`` of ``folds`` by the checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == which


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of three quarters of the ids."""
    return quality_classifier.classify(read_table(spark, root, "documents"), read_table(spark, root, "labels"), fold(4, 2))


def score_language_model(spark: SparkSession, root: str) -> DataFrame:
    """log10 probability of every document under a model of four fifths of them."""
    return language_model.score_documents(read_table(spark, root, "documents"), fold(5, 1))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens kept or lost under every context limit; a row per distinct length."""
    model = tokenizer_model("byte_bpe_50k.json")
    return length_histogram.length_histogram(length_histogram.token_counts(read_table(spark, root, "documents"), model))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that a document shares with an earlier one; a row per passage."""
    return passage_dedup.repeated_passages(read_table(spark, root, "documents"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.round_trip_digests(read_table(spark, root, "documents"), tokenizer_model("byte_bpe_50k.json"))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from the languages given for two thirds of the ids."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(3, 1), F.lit(True))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).withColumn("held_out", held_out)


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether it is within its language's and source's cutoffs."""
    return quality_rules.judge(read_table(spark, root, "documents"))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word sequences."""
    return similarity_join.similar_documents(read_table(spark, root, "documents"), size=4, percent=85)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack(read_table(spark, root, "documents"), tokenizer_model("word_bpe_49k.json"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and its edited form, and how alike they are."""
    return fingerprint.compare_with_edits(read_table(spark, root, "documents"))


def align_tokenizers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary overlap in every document, and how common its pairs of ids are."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return token_alignment.align_tokenizers(read_table(spark, root, "documents"), tokenizer_model("byte_bpe_50k.json", folder), pieces)


def rearrange_for_infilling(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))
