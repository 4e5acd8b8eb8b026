"""The operators applied to a folder of tables, one ``<table>.parquet`` each.

Every job takes the session and the folder and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unifold.llm import language, language_model, mixing, near_duplicates, packing, personal_data, quality, shared_passages, source_divergence, token_alignment, token_files, url_filter, vector_search
from unifold.llm.tokens import default_pieces, default_tokenizer
from unifold.session import scratch_path

HOST_RULES = (
    url_filter.HostRule("allow", "com", "/"),
    url_filter.HostRule("block", "example.com", "/en/"),
    url_filter.HostRule("allow", "www.example.com", "/en/"),
    url_filter.HostRule("block", "net", "/es/"),
    url_filter.HostRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judged(_table(spark, folder, "documents"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's tokens to files and report what the files hold."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark.read.parquet(path))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    copies = mixing.mixed_copies(_table(spark, folder, "documents"), ["doc_id"])
    return copies.select("document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1,024."""
    path = scratch_path(spark, "token-pieces")
    packing.token_pieces(_table(spark, folder, "documents"), default_tokenizer()).write.parquet(path)
    return packing.packed(spark.read.parquet(path))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed."""
    return url_filter.judged_urls(_table(spark, folder, "pages"), HOST_RULES)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by pairs of neighbouring words."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), words=2)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    return shared_passages.remove_repeated_passages(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_neighbours(_table(spark, folder, "embeddings"), every=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is kept out of the learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learned_languages(docs.where(~held_out).select("text", "lang"))
    return language.with_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.personal_data(_table(spark, folder, "documents"))


def source_divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each of them."""
    return source_divergence.divergence_report(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.aligned_documents(_table(spark, folder, "documents"), default_tokenizer(), default_pieces())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is; a tenth of them is kept out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return language_model.scored_documents(_table(spark, folder, "documents"), held_out)
