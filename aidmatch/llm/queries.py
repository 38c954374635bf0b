"""Queries that apply each operator to all documents in a data directory and return one summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.llm import bpe
from aidmatch.llm.corpus import (
    BPE_RANKS_FILE,
    SENTENCEPIECE_MODEL_FILE,
    is_held_out,
    read_benchmark,
    read_documents,
    read_training_labels,
    resolve_tokenizer_path,
)
from aidmatch.llm.decontamination import find_overlaps
from aidmatch.llm.expressions import split_words
from aidmatch.llm.identifiers import IDENTIFIER_KINDS
from aidmatch.llm.jaccard_join import jaccard_groups
from aidmatch.llm.licenses import scan_licenses, most_restrictive_category
from aidmatch.llm.quality_classifier import fit_quality_model, score_quality
from aidmatch.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_rules, order_rules
from aidmatch.llm.sanitization import sanitize
from aidmatch.llm.substring_dedup import remove_repeated_words
from aidmatch.llm.suffix_dedup import remove_repeated_bytes
from aidmatch.llm.token_counts import count_tokens


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a line-level quality model fitted on the training labels (held-out labels excluded)."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their most restrictive category."""
    notices = F.col("notices")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.size(notices).alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct(notices["license"])), ",").alias(
            "licenses"
        ),
        most_restrictive_category(notices).alias("terms"),
        F.array_max(notices["containment"]).alias("containment"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode every document, returning the token count and digests of the ids and decoded bytes."""
    encoded = bpe.encode(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(BPE_RANKS_FILE),
        offsets=False,
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    return count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    ).select("doc_id", "n_tokens")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and longest overlap in words."""
    overlaps = F.col("overlaps")
    item_ids = F.array_distinct(overlaps["item_id"])
    return find_overlaps(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "contaminated",
        F.size(item_ids).alias("n_items"),
        F.array_join(item_ids.cast("array<string>"), ",").alias("items"),
        F.coalesce(F.array_max(overlaps["n_words"]), F.lit(0)).alias("longest_overlap"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all spans replaced during sanitization."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return sanitize(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_documents(spark, data_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_rules(docs, order_rules(docs, report=metrics), metrics)
    base_failed = TOO_SHORT.rejects(F.col) | REPETITIVE.rejects(F.col)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_groups(read_documents(spark, data_dir))


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, returning counts and a digest of the remaining text."""
    normalized_text = F.array_join(split_words(F.col("kept_text")), " ")
    deduplicated = remove_repeated_words(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, returning counts and a digest of the remaining bytes."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
