"""The corpus operators applied to whole tables, one function each, taking (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.codes import compress
from cairn.llm.languages import identify, is_held_out
from cairn.llm.licenses import scan_licenses
from cairn.llm.mixing import mix
from cairn.llm.near_duplicates import near_duplicates
from cairn.llm.neighbours import nearest
from cairn.llm.packing import pack_documents
from cairn.llm.quality import judge
from cairn.llm.repeats import repeated_bytes, repeated_words
from cairn.llm.shared import new_folder
from cairn.llm.token_files import read_token_files, write_token_files
from cairn.llm.tokens import tokenizer_file
from cairn.llm.url_rules import judge_urls
from cairn.llm.whitening import whiten
from cairn.sources.tables import read_table

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 4096, 1)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    return judge(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_frequent_line_words")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest of all embeddings to every hundredth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, with its source's target."""
    return mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by given rules or by those mined from labelled pages."""
    labels = read_table(spark, base_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return judge_urls(read_table(spark, base_dir, "pages"), labels, URL_RULES)


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents' token ids written to bit-packed files, read back and listed with their checksums."""
    folder = new_folder(spark, "token-ids")
    write_token_files(read_table(spark, base_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), 50_257, 2)
    return read_token_files(spark, folder)


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels that phrases and notices give each document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it stands for its group."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses to 50-byte passages that documents with smaller ids have."""
    return repeated_bytes(read_table(spark, base_dir, "documents"))


def repeated_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document loses to runs of 20 words that stand earlier already."""
    return repeated_words(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_table(spark, base_dir, "documents")
    found = identify(documents, documents.where(~is_held_out()))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings on their first 32 principal components, each with variance 1."""
    return whiten(read_table(spark, base_dir, "embeddings"), 32)


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings compressed to four bytes, with the error of each."""
    return compress(read_table(spark, base_dir, "embeddings"))
