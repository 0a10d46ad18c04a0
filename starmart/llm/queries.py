"""The operators of this subpackage over the tables of a data folder.

Each function takes the session and the folder, reads whole tables, and returns
one result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import bpe_codec, chunk_fingerprints, decontamination, near_duplicates, page_text, quality_model, suffix_arrays, token_counts, url_filter, vocabulary, web_archives

TOKEN_LIMIT = 512


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-defined chunk fingerprints of all documents, compared with an edited text and the next document."""
    return chunk_fingerprints.fingerprint_documents(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of all documents, with those over the usual context limit marked."""
    merges, special = vocabulary.read_merges(vocabulary.vocabulary_path("byte_bpe_50k.json"))
    return token_counts.count_tokens(table(spark, data_dir, "documents"), merges, special, TOKEN_LIMIT)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' token ids and of the texts decoded from them."""
    return bpe_codec.encode_digests(table(spark, data_dir, "documents"), vocabulary.read_ranks(vocabulary.vocabulary_path("byte_bpe_50k.tiktoken")))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to indexed WARC archives and read them back."""
    return web_archives.archive_pages(table(spark, data_dir, "pages"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all page URLs by site rules and character language models."""
    return url_filter.filter_urls(table(spark, data_dir, "pages"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long strings that occur more than once from all documents."""
    return suffix_arrays.repeated_bytes(table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the quality of all documents by a language model of the trusted ones."""
    return quality_model.classify_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold benchmark items."""
    return decontamination.benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return page_text.extract_text(table(spark, data_dir, "pages"))
