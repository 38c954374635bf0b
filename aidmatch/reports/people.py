"""Reports about people: unmet needs, volunteer workload and connected groups.

In the result tables, a person is identified by the exact phone string; null and ``''`` are treated as missing.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.functions.clock import utc_week
from aidmatch.functions.phones import national_number, usable_phone
from aidmatch.functions.text import UNICODE_WHITESPACE, is_filled, strip
from aidmatch.operators import graph, slips
from aidmatch.operators.frames import null_safe_join, union_by_name
from aidmatch.operators.messages import is_request
from aidmatch.operators.skew import find_hot_keys, look_up
from aidmatch.sources.scratch import materialize


def _has_both_phones() -> Column:
    return is_filled("affected_phone") & is_filled("volunteer_phone")


def never_helped(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Find phones with expired requests for a necessity they were never matched for, and list the request cities."""
    expired = (
        unmatched.filter(is_request() & is_filled("phone") & F.isnotnull("necessity"))
        .groupBy("phone", "necessity")
        .agg(
            F.count("*").alias("expired_requests"),
            F.sort_array(F.collect_set("city")).alias("cities"),
        )
    )
    met_needs = matched.select(
        F.col("affected_phone").alias("phone"), "necessity", F.lit(True).alias("helped")
    ).distinct()
    helped_phones = met_needs.drop("necessity").distinct()
    unmet_needs = null_safe_join(
        null_safe_join(expired, met_needs, ["phone", "necessity"], "left_anti"),
        helped_phones,
        ["phone"],
        "left",
    )
    return unmet_needs.select(
        *expired.columns, F.isnotnull("helped").alias("helped_otherwise")
    )


def volunteer_workload(matched: DataFrame) -> DataFrame:
    """Summarize each volunteer's pairs, people helped, people with no other volunteer, cities and top necessity.

    Each metric is pre-aggregated on its own finer-grained key, so a hot key such as a help desk cannot skew a task.
    """
    pairs = matched.filter(is_filled("volunteer_phone"))
    contacts = (
        matched.filter(_has_both_phones())
        .select("volunteer_phone", "affected_phone")
        .distinct()
    )
    helper_counts = contacts.groupBy("affected_phone").agg(
        F.count("*").alias("helpers"), F.min("volunteer_phone").alias("volunteer_phone")
    )
    partial_aggregates = union_by_name(
        pairs.groupBy("volunteer_phone", "necessity").agg(F.count("*").alias("rows")),
        pairs.select("volunteer_phone", "city").distinct(),
        contacts,
        helper_counts.filter(F.col("helpers") == 1).drop("affected_phone"),
    )
    necessity_sort_key = F.when(
        F.isnotnull("rows"), F.struct(-F.col("rows"), "necessity")
    )
    return partial_aggregates.groupBy("volunteer_phone").agg(
        F.sum("rows").alias("pairs"),
        F.count("affected_phone").alias("people"),
        F.count("helpers").alias("sole_helper_of"),
        F.count("city").alias("cities"),
        F.min(necessity_sort_key)["necessity"].alias("main_necessity"),
    )


def volunteer_retention(offer_calls: DataFrame) -> DataFrame:
    """Compute weekly active counts and retention for volunteer cohorts, defined by the week of their first offer."""
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_later")
    return (
        offer_calls.filter(F.isnotnull("volunteer_no"))
        .select("volunteer_no", utc_week("created_ts").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("volunteer_no"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active"))
        .withColumn(
            "retention", F.col("active") / F.first("active").over(cohort_window)
        )
    )


def duplicate_registrants(registrations: DataFrame) -> DataFrame:
    """Find pairs of identities in the same city that differ by one edit in the name or one digit in the number.

    An identity is a distinct (city, lowercased name, national number), keyed by its smallest registration id.
    """
    identities = (
        registrations.filter(F.isnotnull("city"))
        .groupBy(
            "city",
            F.lower(strip("name", UNICODE_WHITESPACE)).alias("name"),
            national_number("phone").alias("number"),
        )
        .agg(F.min("registration_id").alias("id"))
    )
    identities = materialize(identities, "identities").filter(
        is_filled("name") & F.isnotnull("number")
    )
    by_name = slips.find_one_edit_pairs(identities, ["number", "city"], "name")
    by_phone = slips.find_one_edit_pairs(
        identities, ["name", "city"], "number", equal_lengths=True
    )
    duplicates = union_by_name(
        by_name.withColumn("differs_in", F.lit("name")),
        by_phone.withColumn("differs_in", F.lit("phone")),
    )
    return duplicates.select("first_id", "second_id", "city", "differs_in")


def follow_up_sample(
    matched: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` distinct contacts per city and necessity, deterministically for a given seed.

    Contacts are ranked by their hash. Spark keeps only the top-ranked rows in each task before the shuffle.
    """
    strata_cols = ["city", "necessity"]
    phone_cols = ["affected_phone", "volunteer_phone"]
    contacts = (
        matched.filter(_has_both_phones()).select(*strata_cols, *phone_cols).distinct()
    )
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        F.xxhash64(F.lit(seed), *strata_cols, *phone_cols), *phone_cols
    )
    sampled = contacts.withColumn("pick", F.row_number().over(sample_window)).filter(
        F.col("pick") <= sample_size
    )
    populations = contacts.groupBy(*strata_cols).agg(F.count("*").alias("population"))
    return null_safe_join(sampled, populations, strata_cols).select(
        *strata_cols, "pick", "population", *phone_cols
    )


def aid_networks(matched: DataFrame) -> DataFrame:
    """Assign each person to a connected component of the match graph, labeled by its smallest phone."""
    edges = matched.select(
        usable_phone("affected_phone").alias("a"),
        usable_phone("volunteer_phone").alias("b"),
    )
    nodes = (
        edges.select(F.explode(F.array("a", "b")).alias("phone")).dropna().distinct()
    )
    aggregates = [F.min("phone").alias("network"), F.count("*").alias("members")]
    return graph.with_component_aggregates(nodes, "phone", edges, aggregates)


def households(
    request_calls: DataFrame, offer_calls: DataFrame, max_callers_per_phone: int = 10
) -> DataFrame:
    """Group callers connected through shared phones into households, labeled by the smallest ``person_no``.

    A phone with more than ``max_callers_per_phone`` callers is treated as a help desk and adds no edges. For other
    phones, each caller is linked only to the smallest ``person_no``, which gives the same components as all pairs.
    """
    calls = union_by_name(
        request_calls.select(
            F.col("affected_no").alias("person_no"),
            "phone_number",
            F.lit(1).alias("requests"),
        ),
        offer_calls.select(
            F.col("volunteer_no").alias("person_no"),
            "phone_number",
            F.lit(0).alias("requests"),
        ),
    ).filter(F.isnotnull("person_no"))
    caller_phones = calls.select("person_no", "phone_number").dropna().distinct()
    household_phones = (
        caller_phones.groupBy("phone_number")
        .agg(F.count("*").alias("callers"), F.min("person_no").alias("b"))
        .filter(F.col("callers").between(2, max_callers_per_phone))
    )
    linked_callers = look_up(
        caller_phones,
        household_phones,
        ["phone_number"],
        hot=find_hot_keys(calls, ["phone_number"]),
    )
    edges = linked_callers.select(F.col("person_no").alias("a"), "b")
    callers = calls.groupBy("person_no").agg(F.sum("requests").alias("requests"))
    aggregates = [
        F.min("person_no").alias("household"),
        F.count("*").alias("members"),
        F.sum("requests").alias("requests"),
    ]
    return graph.with_component_aggregates(callers, "person_no", edges, aggregates)


def helper_rank(matched: DataFrame) -> DataFrame:
    """Compute PageRank over edges from affected people to their volunteers, with the in-degree as ``helped``."""
    edges = matched.filter(
        _has_both_phones() & (F.col("affected_phone") != F.col("volunteer_phone"))
    )
    ranked = graph.page_rank(
        edges.withColumnsRenamed(
            {"affected_phone": "source", "volunteer_phone": "target"}
        )
    )
    return ranked.withColumnsRenamed({"node": "phone", "incoming": "helped"})
