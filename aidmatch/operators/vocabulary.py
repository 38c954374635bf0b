"""Map the web form's match key values to the call desk vocabulary so records from both sources can match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.operators.frames import null_safe_join

# Maps web form time slots to their call desk equivalents.
FORM_TO_DESK_SLOTS = {"manana": "morning", "tarde": "afternoon"}


def _translate_field(
    records: DataFrame, field: str, lookup: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    mapping = (
        lookup.dropna(subset=[source_col])
        .groupBy(F.col(source_col).alias(field))
        .agg(F.min(target_col).alias("_word"))
    )
    return (
        null_safe_join(records, mapping, [field], "left")
        .withColumn(field, F.coalesce("_word", field))
        .drop("_word")
    )


def to_desk_vocabulary(
    records: DataFrame, cities: DataFrame, need_labels: DataFrame
) -> DataFrame:
    """Translate each key field by exact match, leaving unmapped values unchanged."""
    records = _translate_field(records, "city", cities, "form_label", "city")
    records = _translate_field(
        records, "necessity", need_labels, "necessity_code", "feed_necessity"
    )
    return records.replace(FORM_TO_DESK_SLOTS, subset=["disponibility"])
