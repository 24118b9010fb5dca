"""Queries that run each corpus operator with standard settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.corpus import read_corpus
from milepost.llm.decontamination import find_contamination
from milepost.llm.extraction.layouts import generate_synthetic_pages
from milepost.llm.extraction.main_text import extract_main_text, fit_extractor
from milepost.llm.languages import fit_languages, identify_languages
from milepost.llm.licenses import scan_licenses
from milepost.llm.minhash import SimilarityConfig
from milepost.llm.near_duplicates import near_duplicate_groups
from milepost.llm.packing.pieces import token_pieces
from milepost.llm.packing.sequences import pack
from milepost.llm.secret_scan import SecretLedger
from milepost.llm.warc import read_warc, resolve_revisits, write_warc
from milepost.sources.scratch import materialize, create_scratch_path


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    model = fit_extractor(generate_synthetic_pages(spark))
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"), model)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each record's metadata."""
    path = f"{create_scratch_path(spark, 'warc')}/archives"
    write_warc(read_corpus(spark, data_dir, "pages"), path)
    records = materialize(
        read_warc(spark, path, split_bytes=2**22, payloads=False), "records"
    )
    return resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter from training for evaluation."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    mixture = F.to_json(F.map_from_entries("languages")).alias("mixture")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base license phrase positions and all licenses that it mentions."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter("matches", lambda match: match["phrase"])
    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = token_pieces(read_corpus(spark, data_dir, "documents"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"), similarity)
