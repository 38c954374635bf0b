"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate, sanitize, encode.

Each stage takes the previous stage's output and a data directory containing the labels and the benchmark.
All stages except the last preserve their input columns. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.llm import bpe
from aidmatch.llm.buckets import materialize_and_clean_shuffle
from aidmatch.llm.corpus import (
    BPE_RANKS_FILE,
    read_benchmark,
    read_documents,
    read_training_labels,
    resolve_tokenizer_path,
)
from aidmatch.llm.decontamination import find_overlaps
from aidmatch.llm.jaccard_join import drop_near_duplicates
from aidmatch.llm.quality_classifier import fit_quality_model, score_quality
from aidmatch.llm.sanitization import sanitize
from aidmatch.session import get_session
from aidmatch.sources.scratch import release_scratch


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Keep ``text`` at the top level and nest the other columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select(F.struct("*").withField("text", F.lit("")).alias("row"), "text")


def _unpack_columns(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents rejected by the line classifier, including all those with null or blank text."""
    model = fit_quality_model(docs, read_training_labels(spark, folder))
    return _unpack_columns(
        score_quality(_pack_columns(docs), model).filter(F.col("predicted") == 1)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id per group. Identical rows are kept once."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return _unpack_columns(
        find_overlaps(_pack_columns(docs), read_benchmark(spark, folder)).filter(
            ~F.col("contaminated")
        )
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, updating ``n_chars`` for changed text. No rows are dropped."""
    masked_df = sanitize(_pack_columns(docs)).withColumn(
        "text", F.col("sanitized_text")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars"))
        masked_df = masked_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(masked_df)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. The job fails if any ids do not decode back to their text."""
    encoded_df = bpe.encode(
        docs, resolve_tokenizer_path(BPE_RANKS_FILE), offsets=False, round_trip=True
    )
    round_trip_matches = F.col("decoded") == F.make_valid_utf8(
        F.coalesce("text", F.lit(""))
    ).cast("binary")
    n_tokens = F.when(round_trip_matches, F.size("token_ids")).otherwise(
        F.raise_error("token ids do not decode to their text")
    )
    return encoded_df.withColumn("n_tokens", n_tokens.cast("long")).drop(
        "text", "decoded"
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents in ``folder``, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, folder), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="where to write the encoded documents; must not exist"
    )
    args, spark = parser.parse_args(), get_session()
    try:
        run(spark, args.folder).write.parquet(args.output)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
