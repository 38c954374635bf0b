"""Read the corpus tables from a data directory and locate the tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.sources.tables import spread

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text`` and any additional columns."""
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet").select("item_id", "text")


def is_held_out() -> Column:
    """Return true for the 25% of ids whose labels are held out for evaluation, and false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", "quality")
        .filter(~is_held_out())
    )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(tokenizer_dir, filename))
