"""Validate web form submissions and encode the accepted ones as messages.

All steps are stateless, so ``registrations`` may be a batch or streaming DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.functions.strict_json import to_json_object
from aidmatch.functions.text import clean_message, is_blank, strip
from aidmatch.operators.frames import null_safe_join
from aidmatch.schemas import OFFER, REGISTRATIONS, REQUEST

# Values defined by the form: its two roles, its time slots and the phone field's default.
AFFECTED_ROLE = "Afectado"
VOLUNTEER_ROLE = "Voluntario"
ROLES = (AFFECTED_ROLE, VOLUNTEER_ROLE)
SLOTS = ("manana", "tarde")
DEFAULT_PHONE_PREFIX = "+34 "

MESSAGE_FIELDS = (
    "name",
    "phone",
    "category",
    "necessity",
    "city",
    "disponibility",
    "message",
)


def topic_for_role() -> Column:
    """Return the destination topic (request or offer) for a registration's role."""
    return F.when(F.col("user_type") == AFFECTED_ROLE, REQUEST).otherwise(OFFER)


def normalized_slot() -> Column:
    """Lowercase the time slot for publishing. It is the form's only case-insensitive choice."""
    return F.lower("disponibility")


def cleaned_text_columns() -> dict[str, Column]:
    """Return the three free-text fields, cleaned for publishing."""
    return {
        "name": strip("name"),
        "phone": strip("phone"),
        "message": clean_message("message"),
    }


def with_category_code(registrations: DataFrame, need_labels: DataFrame) -> DataFrame:
    """Add ``category_code`` by joining on the category label only, regardless of the selected necessity."""
    codes = need_labels.groupBy(F.col("category_label").alias("category")).agg(
        F.min("category_code").alias("category_code")
    )
    return null_safe_join(registrations, codes, ["category"], "left")


def with_need_codes(registrations: DataFrame, need_labels: DataFrame) -> DataFrame:
    """Add ``category_code`` and ``necessity_code``; both are null if the label combination is not on the form."""
    codes = need_labels.select(
        F.col("category_label").alias("category"),
        F.col("necessity_label").alias("necessity"),
        "category_code",
        "necessity_code",
    )
    return registrations.join(codes, ["category", "necessity"], "left")


def validate(
    registrations: DataFrame, cities: DataFrame, need_labels: DataFrame
) -> DataFrame:
    """Add the need codes and the first applicable ``reject_reason``, which is null for valid rows."""
    form_cities = cities.select(
        F.col("form_label").alias("city"), F.lit(True).alias("_on_form")
    ).distinct()
    reason = (
        F.when(is_blank("name"), "blank_name")
        .when(is_blank("phone"), "blank_phone")
        .when(F.col("phone") == DEFAULT_PHONE_PREFIX, "default_phone")
        .when(F.isnull("user_type") | ~F.col("user_type").isin(*ROLES), "bad_role")
        .when(F.isnull("necessity_code"), "bad_need")
        .when(F.isnull("city") | F.isnull("_on_form"), "bad_city")
        .when(F.isnull("disponibility") | ~normalized_slot().isin(*SLOTS), "bad_slot")
    )
    enriched = null_safe_join(
        with_need_codes(registrations, need_labels), form_cities, ["city"], "left"
    )
    return enriched.withColumn("reject_reason", reason).drop("_on_form")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected submissions with their original columns and the reason."""
    return validated.filter(F.isnotnull("reject_reason")).select(
        *REGISTRATIONS.names, "reject_reason"
    )


def encode(validated: DataFrame) -> DataFrame:
    """Return the accepted submissions with their ``topic``, the seven message fields and the JSON ``value``."""
    codes = {"category": F.col("category_code"), "necessity": F.col("necessity_code")}
    return (
        validated.filter(F.isnull("reject_reason"))
        .withColumns(
            {
                **cleaned_text_columns(),
                **codes,
                "disponibility": normalized_slot(),
                "topic": topic_for_role(),
            }
        )
        .select(
            "registration_id",
            "submitted_ts",
            "topic",
            *MESSAGE_FIELDS,
            to_json_object(*MESSAGE_FIELDS).alias("value")
        )
    )
