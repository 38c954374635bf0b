"""The standard layout of a data folder: one ``<name>.parquet`` file or folder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aidmatch import schemas
from aidmatch.sources.tables import read_result, read_table, stream_result, stream_table
from aidmatch.sources.topics import Topics

INPUT_TABLES = {
    "request_messages": schemas.ENVELOPE,
    "offer_messages": schemas.ENVELOPE,
    "registrations": schemas.REGISTRATIONS,
    "feed_requests": schemas.REQUEST_CALLS,
    "feed_offers": schemas.OFFER_CALLS,
    "phone_searches": schemas.PHONE_SEARCHES,
    "cities": schemas.CITIES,
    "need_labels": schemas.NEED_LABELS,
}
RESULT_TABLES = {
    "matched_history": schemas.MATCHED,
    "unmatched_history": schemas.UNMATCHED,
    "unmatched_later": schemas.UNMATCHED,
}
TABLES = INPUT_TABLES | RESULT_TABLES


@dataclass(frozen=True)
class DataFolder:
    """Reads the tables in a data folder by name: ``DataFolder(spark, path)["cities"]``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        reader = read_result if table in RESULT_TABLES else read_table
        return reader(self.spark, self.path(table), TABLES[table])

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        reader = stream_result if table in RESULT_TABLES else stream_table
        return reader(self.spark, self.path(table), TABLES[table], files_per_batch)

    @property
    def topics(self) -> Topics:
        return Topics(self.path("request_messages"), self.path("offer_messages"))

    @property
    def deliveries(self) -> DataFrame:
        """All deliveries from both topics, tagged with their side."""
        return self.topics.read(self.spark)
