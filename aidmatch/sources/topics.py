"""The request and offer topics: directories of message envelopes that multiple producers can append to."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmatch.schemas import ENVELOPE, OFFER, REQUEST
from aidmatch.sources.tables import append_result, read_table, stream_table

_MIN_EPOCH_SECOND = int(datetime.min.replace(tzinfo=UTC).timestamp())


def require_settings(**settings: object) -> None:
    """Raise ``ValueError`` naming every setting that is missing or blank."""
    missing = [
        name
        for name, value in settings.items()
        if value is None or not str(value).strip()
    ]
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")


def tag_side(envelopes_df: DataFrame, side: str) -> DataFrame:
    """Add the ``type`` column. A message's side is determined by its topic, regardless of its payload."""
    return envelopes_df.select(F.lit(side).alias("type"), *ENVELOPE.names)


@dataclass(frozen=True)
class Topics:
    """Paths of the request and offer topics."""

    requests: str
    offers: str

    def __post_init__(self):
        require_settings(requests=self.requests, offers=self.offers)

    @classmethod
    def under(cls, base_dir: str) -> "Topics":
        """Build both topic paths under ``base_dir``, each named after its side."""
        require_settings(folder=base_dir)
        return cls(f"{base_dir}/{REQUEST}", f"{base_dir}/{OFFER}")

    @property
    def by_side(self) -> dict[str, str]:
        return {REQUEST: self.requests, OFFER: self.offers}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all deliveries from both topics, tagged with their side."""
        requests, offers = (
            tag_side(read_table(spark, path, ENVELOPE), side)
            for side, path in self.by_side.items()
        )
        return requests.unionByName(offers)

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> dict[str, DataFrame]:
        """Return one stream of tagged deliveries per side."""
        return {
            side: tag_side(stream_table(spark, path, ENVELOPE, files_per_batch), side)
            for side, path in self.by_side.items()
        }

    def holds_later(self, spark: SparkSession, side: str, epoch_second: int) -> bool:
        """Check a side's topic for messages published after ``epoch_second``. Parquet statistics usually suffice."""
        cutoff_ts = F.timestamp_seconds(F.lit(max(epoch_second + 1, _MIN_EPOCH_SECOND)))
        return (
            not read_table(spark, self.by_side[side], ENVELOPE)
            .filter(F.col("publish_ts") >= cutoff_ts)
            .isEmpty()
        )


def to_envelopes(messages_df: DataFrame, id_col: str, timestamp_col: str) -> DataFrame:
    """Convert rows with a JSON ``value`` and a ``city`` to envelopes, using the given ID and timestamp columns."""
    return messages_df.select(
        F.col(id_col).alias("message_id"),
        F.col("city").alias("routing_key"),
        F.col(timestamp_col).alias("publish_ts"),
        F.col(timestamp_col).alias("received_ts"),
        F.col("value").cast("binary"),
    )


def publish(
    envelopes_df: DataFrame, topic_path: str, idempotency_key: str | None = None
) -> None:
    """Append envelopes to a topic. If ``idempotency_key`` is set, retries do not write duplicates."""
    append_result(envelopes_df, topic_path, ENVELOPE, idempotency_key)
