"""Extract recurring themes from free text using n-gram collocations.

Counts every n-gram of up to a few content words within a clause, including the stop words between them. A
phrase is a theme if it is *cohesive* (for every binary split, one part mostly occurs inside the phrase) and
*complete* (it does not itself mostly occur inside a longer cohesive phrase).

Themes are classified by co-occurrence, without a predefined phrase list. A listed need is associated with
one of the form's choices. Greetings and addresses co-occur with listed needs at the baseline rate,
whereas an unlisted need tends to appear instead of them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmatch.functions.text import is_filled
from aidmatch.operators.frames import null_safe_join, sum_if
from aidmatch.operators.skew import find_hot_keys_from_counts, look_up
from aidmatch.sources.scratch import materialize

# Spanish articles, prepositions, conjunctions, pronouns and the like, which neither start nor end a theme.
STOP_WORDS = (
    "a al algo ante como con contra de del desde e el en entre es esta este hacia hasta hay la las le les lo los "
    "me mi mis muy ni no nos o os para pero por que se si sin sobre su sus te tras tu un una unas uno unos y ya"
).split()

_CLAUSE_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:\h++[\p{L}\p{M}\p{N}]++)*+"
_ALL_MESSAGES_SENTINEL = ""
_Z_SCORE_THRESHOLD = 2.5


def _extract_phrases(message_col: str, most_words: int) -> Column:
    """Return a message's distinct phrases, plus a sentinel phrase used to count all messages."""

    def extract_clause_phrases(clause: Column) -> Column:
        tokens = clause["said"]
        content_positions = clause["content"]

        def phrases_starting_at(start: Column, index: Column) -> Column:
            return F.transform(
                F.slice(content_positions, index + 1, most_words),
                lambda end: F.array_join(F.slice(tokens, start, end - start + 1), " "),
            )

        return F.flatten(F.transform(content_positions, phrases_starting_at))

    def with_content_positions(tokens: Column) -> Column:
        positions = F.array_compact(
            F.transform(
                tokens, lambda word, index: F.when(~word.isin(STOP_WORDS), index + 1)
            )
        )
        return F.struct(tokens.alias("said"), positions.alias("content"))

    clauses = F.transform(
        F.regexp_extract_all(F.lower(message_col), F.lit(_CLAUSE_PATTERN), 0),
        lambda clause: F.split(clause, r"\h+"),
    )
    phrases = F.flatten(
        F.transform(
            F.transform(clauses, with_content_positions), extract_clause_phrases
        )
    )
    return F.array_union(phrases, F.array(F.lit(_ALL_MESSAGES_SENTINEL)))


def _binary_splits(phrase_col: str, most_words: int) -> Column:
    """Return every split of a phrase between content words, each as a two-element array."""
    separator = rf" (?:(?:{'|'.join(STOP_WORDS)}) )*+"
    patterns = (
        rf"\A(\S++(?:{separator}\S++){{{extra_words}}}){separator}(.+)\z"
        for extra_words in range(most_words)
    )
    splits = F.array(
        *(
            F.array(*(F.regexp_extract(phrase_col, pattern, group) for group in (1, 2)))
            for pattern in patterns
        )
    )
    return F.filter(splits, lambda split: split[0] != "")


def _filter_standalone_phrases(
    phrases: DataFrame, most_words: int, min_containment: float
) -> DataFrame:
    """Filter the counted ``phrases`` to those that are cohesive and complete."""
    counts = phrases.select(
        F.col("theme").alias("piece"), F.col("requests").alias("piece_requests")
    )
    subphrases = phrases.select(
        "theme",
        "requests",
        F.posexplode(_binary_splits("theme", most_words)).alias("cut", "pieces"),
    )
    subphrases = null_safe_join(
        subphrases.withColumn("piece", F.explode("pieces")), counts, ["piece"]
    )
    subsumed = F.when(
        F.col("requests") >= min_containment * F.col("piece_requests"), F.col("piece")
    )
    cohesive_splits = F.collect_set(F.when(subsumed.isNotNull(), F.col("cut")))
    cohesion = subphrases.groupBy("theme").agg(
        (F.size(cohesive_splits) == F.max("cut") + 1).alias("cohesive"),
        F.collect_set(subsumed).alias("absorbs"),
    )
    excluded = F.when(F.col("cohesive"), F.col("absorbs")).otherwise(F.array("theme"))
    return null_safe_join(
        phrases,
        cohesion.select(F.explode(excluded).alias("theme")),
        ["theme"],
        "left_anti",
    )


def _count_themes(
    messages: DataFrame, min_requests: int, most_words: int, min_containment: float
) -> DataFrame:
    """Return counts and the most frequent ``necessity`` for each theme and for the all-messages sentinel."""
    necessity_counts = (
        messages.select("necessity", "count", F.explode("phrases").alias("theme"))
        .groupBy("theme", "necessity")
        .agg(F.sum("count").alias("filed"))
    )
    theme_window = Window.partitionBy("theme")
    rank_window = theme_window.orderBy(F.desc("filed"), F.asc_nulls_last("necessity"))
    frequent = necessity_counts.withColumn(
        "requests", F.sum("filed").over(theme_window)
    ).filter(F.col("requests") >= min_requests)
    ranked = materialize(
        frequent.withColumn("rank", F.row_number().over(rank_window)), "phrases"
    )
    totals = ranked.filter(F.col("theme") == _ALL_MESSAGES_SENTINEL).select(
        "necessity",
        F.col("filed").alias("all_filed"),
        F.col("requests").alias("all_requests"),
    )
    necessity_share = F.col("filed") / F.col("requests")
    lift = necessity_share * F.col("all_requests") / F.col("all_filed")
    return null_safe_join(
        _filter_standalone_phrases(
            ranked.filter("rank = 1"), most_words, min_containment
        ),
        totals,
        ["necessity"],
    ).select(
        "theme",
        "requests",
        (F.col("requests") / F.col("all_requests")).alias("share"),
        "necessity",
        necessity_share.alias("necessity_share"),
        lift.alias("lift"),
        ((necessity_share > 0.5) & (lift >= 1.5)).alias("listed"),
    )


def _count_listed_need_cooccurrences(
    messages: DataFrame, themes: DataFrame
) -> DataFrame:
    """Return ``(theme, beside)``: how many of a theme's messages mention a listed need, possibly the theme itself."""
    mentions = messages.select("wording", "count", F.explode("phrases").alias("theme"))
    theme_mentions = look_up(
        mentions,
        themes.select("theme", "listed"),
        ["theme"],
        hot=find_hot_keys_from_counts(themes, ["theme"], "requests"),
    )
    return (
        theme_mentions.groupBy("wording", "count")
        .agg(
            F.bool_or("listed").alias("listed"), F.collect_list("theme").alias("themes")
        )
        .select("count", "listed", F.explode("themes").alias("theme"))
        .groupBy("theme")
        .agg(sum_if(F.col("listed"), "count").alias("beside"))
    )


def find_themes(
    requests: DataFrame,
    min_requests: int = 5,
    most_words: int = 4,
    min_containment: float = 0.7,
) -> DataFrame:
    """Return one row per theme found in the full text of the request messages.

    ``requests`` counts the messages that mention the theme and ``share`` is their fraction of all messages.
    ``necessity`` is their most frequent form choice, ``necessity_share`` the fraction with that choice, and ``lift``
    the ratio of that fraction to the overall one. ``displacement`` is 1 if the messages never mention a listed
    need, and 0 if they do so at the baseline rate. ``kind`` is ``listed_need``, ``unlisted_need`` or ``filler``.
    A vague request, such as for "anything at all", also displaces listed needs and is classified as unlisted.
    """
    message_counts = (
        requests.filter(is_filled("message")).groupBy("message", "necessity").count()
    )
    message_hash = F.xxhash64("message", "necessity").alias("wording")
    phrases = _extract_phrases("message", most_words)
    messages = materialize(
        message_counts.select(
            message_hash, "necessity", "count", phrases.alias("phrases")
        ),
        "wordings",
    )
    themes = materialize(
        _count_themes(messages, min_requests, most_words, min_containment), "themes"
    )
    themes = materialize(
        themes.join(_count_listed_need_cooccurrences(messages, themes), "theme"),
        "themes",
    )

    is_sentinel = F.col("theme") == _ALL_MESSAGES_SENTINEL
    rate = F.col("beside") / F.col("requests")
    baseline = themes.agg(F.max(F.when(is_sentinel, rate))).first()[0] or 0.0
    displacement = 1 - F.try_divide(rate, F.lit(baseline))
    is_significant = baseline - rate > _Z_SCORE_THRESHOLD * F.sqrt(
        baseline * (1 - baseline) / F.col("requests")
    )
    kind = F.when(F.col("listed"), "listed_need").when(
        (displacement >= 0.4) & is_significant, "unlisted_need"
    )
    return themes.filter(~is_sentinel).select(
        "theme",
        kind.otherwise("filler").alias("kind"),
        *("requests", "share", "necessity", "necessity_share", "lift"),
        displacement.alias("displacement"),
    )


def find_emerging_themes(
    recent: DataFrame, earlier: DataFrame, min_growth: float = 2, most_words: int = 4
) -> DataFrame:
    """Return themes whose share of ``recent`` requests is at least ``min_growth`` times their ``earlier`` share.

    Filler and vague requests are equally common in any month, so only new or growing needs remain.
    ``growth`` applies add-one smoothing to the earlier counts, so it stays finite for previously unseen themes.
    """
    earlier_messages = earlier.filter(is_filled("message"))
    earlier_counts = (
        earlier_messages.select(
            F.explode(_extract_phrases("message", most_words)).alias("theme")
        )
        .groupBy("theme")
        .count()
    )
    joined = (
        find_themes(recent, most_words=most_words)
        .join(earlier_counts, "theme", "left")
        .fillna(0, "count")
    )
    growth = F.col("share") * (earlier_messages.count() + 1) / (F.col("count") + 1)
    columns = (
        "theme",
        "kind",
        "requests",
        F.col("count").alias("earlier_requests"),
        growth.alias("growth"),
    )
    return joined.select(*columns).filter(F.col("growth") >= min_growth)
