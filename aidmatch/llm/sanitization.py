"""Masks personal data, and terms that could re-identify it after masking, using built-in Spark functions.

Every detected identifier is a protected entity c with information content IC(c) = -log p(c). A term t discloses
PMI(c; t) = log p(c, t) / (p(c) p(t)) of it, as in "C-sanitized" (Sánchez and Batet, 2016). Probabilities are
document frequencies over the whole corpus. A term and an entity co-occur in any document that contains both, at any
distance. Only recurring terms and entities are paired, and only if the term is rare enough to reach the lower threshold.

The ratio PMI / IC is 1 for a term that occurs only with the entity. In documents that mention the entity, a term above
the upper threshold is removed and one above the lower threshold is generalized to its class, regardless of its distance
from the mention. Other documents are left unchanged and are never shuffled.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.expressions import let, prefix_scan
from aidmatch.llm.identifiers import (
    normalize_entity,
    find_identifiers,
    matches,
    empty_spans,
    replace_spans,
)
from aidmatch.llm.texts import unique_column_name, valid_utf8_text, with_struct_fields
from aidmatch.operators.frames import null_safe_merge_join, hint_sort_merge
from aidmatch.operators.skew import find_hot_keys_from_counts, look_up
from aidmatch.sources.scratch import materialize

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Configures the protected entities and the disclosure thresholds for co-occurring terms.

    ``protected_terms`` are entities to protect in addition to identifiers, such as names or diagnoses, and are
    matched case-insensitively. A term must co-occur with an entity in at least ``min_texts`` distinct texts,
    because a single chance co-occurrence is not evidence, however often that text is duplicated.
    """

    generalize_from: float = 0.8
    remove_from: float = 0.95
    min_texts: int = 3
    protected_terms: tuple[str, ...] = ()

    def mentions(self, text: Column) -> Column:
        terms = sorted(filter(None, self.protected_terms), key=len, reverse=True)
        pattern = f"(?iu)(?<!{_TERM_CHAR_PATTERN})(?:{'|'.join(map(re.escape, terms))})(?!{_TERM_CHAR_PATTERN})"
        return F.concat(
            find_identifiers(text),
            matches(text, pattern, "protected") if terms else empty_spans(),
        )


STANDARD_POLICY = DisclosurePolicy()


def _terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _with_mentions(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    return with_struct_fields(
        docs, F.struct(let(valid_utf8_text(), policy.mentions).alias("spans"))
    )


def _find_texts_with_mentions(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``(text_key, entities, terms, copies)`` for each distinct text with a mention.

    Entities and terms are hashed from here on, so their plaintext is never written to the scratch directory.
    """
    docs_with_mentions = _with_mentions(docs.select("text"), policy).filter(
        F.size("spans") > 0
    )
    return docs_with_mentions.groupBy(
        F.xxhash64("text").alias("text_key"),
        F.array_distinct(
            F.transform("spans", lambda span: F.xxhash64(normalize_entity(span)))
        ).alias("entities"),
        F.transform(_terms(valid_utf8_text()), lambda term: F.xxhash64(term)).alias(
            "terms"
        ),
    ).agg(F.count("*").alias("copies"))


def _find_frequent_entities(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``(text_key, copies, entity, with_entity)`` for each text's entities that meet ``policy.min_texts``.

    Entities that occur in exactly the same texts, as in editions of a directory, have the same disclosing terms,
    so only one representative is kept.
    """
    text_entities = texts.select(
        "text_key", "copies", F.explode("entities").alias("entity")
    )
    frequent_entities = (
        text_entities.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            F.bit_xor("text_key").alias("set_key"),
        )
        .filter(F.col("texts") >= policy.min_texts)
        .groupBy("set_key", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return look_up(
        text_entities, hint_sort_merge(frequent_entities.drop("set_key")), ["entity"]
    )


def _max_term_doc_frequency(n_docs: int, policy: DisclosurePolicy) -> Column:
    """Return an upper bound on the document frequency of a term that can reach the lower threshold.

    A more frequent term stays below the threshold even if it occurs in every document that mentions the entity.
    """
    return F.ceil(
        F.col("with_entity")
        * F.pow(n_docs / F.col("with_entity"), 1 - policy.generalize_from)
    )


def _find_candidate_terms(
    docs: DataFrame,
    texts: DataFrame,
    entities: DataFrame,
    n_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return ``(text_key, term, with_term)`` for each text's recurring terms that are rare enough to disclose its entities."""
    limits = entities.groupBy("text_key").agg(
        F.max(_max_term_doc_frequency(n_docs, policy)).alias("most")
    )
    texts_with_limits = materialize(
        null_safe_merge_join(texts.select("text_key", "terms"), limits, ["text_key"]),
        "limited",
    )
    text_terms = texts_with_limits.select(
        "text_key", "most", F.explode("terms").alias("term")
    )
    term_stats = text_terms.groupBy("term").agg(
        F.count("*").alias("texts"), F.max("most").alias("most")
    )
    doc_frequencies = (
        docs.select(F.explode(_terms(valid_utf8_text())).alias("spelling"))
        .groupBy(F.xxhash64("spelling").alias("term"))
        .agg(F.count("*").alias("with_term"))
    )
    is_rare = F.col("with_term") <= F.col("most")
    rare_terms = null_safe_merge_join(
        term_stats.filter(F.col("texts") >= policy.min_texts), doc_frequencies, ["term"]
    ).filter(is_rare)
    return (
        look_up(
            text_terms,
            hint_sort_merge(rare_terms.select("term", "with_term")),
            ["term"],
        )
        .filter(is_rare)
        .drop("most")
    )


def _compute_disclosures(
    entities: DataFrame,
    candidate_terms: DataFrame,
    n_docs: int,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return ``(entity, term, disclosure)`` for pairs whose PMI / IC is at least ``policy.generalize_from``."""
    information_content = F.log(n_docs / F.col("with_entity"))
    pmi = F.log(F.col("with_both") / F.col("with_term")) + information_content
    return (
        null_safe_merge_join(candidate_terms, entities, ["text_key"])
        .filter(F.col("with_term") <= _max_term_doc_frequency(n_docs, policy))
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .select(
            "entity", "term", F.try_divide(pmi, information_content).alias("disclosure")
        )
        .filter(F.col("disclosure") >= policy.generalize_from)
    )


def _build_term_treatments(
    entities: DataFrame,
    candidate_terms: DataFrame,
    disclosures: DataFrame,
    policy: DisclosurePolicy,
) -> DataFrame:
    """Return ``(text_key, treatments)``, a map from term to span kind, for each text with disclosing terms.

    Texts are joined to disclosures on term first and on entity second to limit fan-out. A common entity can have
    any number of disclosing terms, whereas a term only discloses entities that occur in a large fraction of its texts.
    """
    term_disclosures = look_up(
        candidate_terms.select("text_key", "term"),
        hint_sort_merge(disclosures),
        ["term"],
    )
    text_disclosures = term_disclosures.join(
        hint_sort_merge(entities), ["text_key", "entity"], "left_semi"
    )
    kind = F.when(F.max("disclosure") >= policy.remove_from, "removed").otherwise(
        "generalized"
    )
    term_kinds = text_disclosures.groupBy("text_key", "term").agg(kind.alias("kind"))
    return term_kinds.groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "kind")))
    )


def _exclude_spans_in_mentions(term_spans: Column, mentions: Column) -> Column:
    """Drop term spans contained in a mention, since masking the mention already covers them."""

    def add_sort_keys(spans: Column, is_term: bool) -> Column:
        flag = F.lit(is_term).alias("is_term")
        return F.transform(
            spans,
            lambda span: F.struct(
                span["start"].alias("start"), flag, span.alias("span")
            ),
        )

    def find_uncovered_terms(sorted_spans: Column) -> Column:
        def filter_by_end(running_max_end: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda item, i: item["is_term"]
                & (item["span"]["end"] > running_max_end[i]),
            )["span"]

        return let(prefix_scan(sorted_spans["span"]["end"], F.greatest), filter_by_end)

    return let(
        F.sort_array(
            F.concat(add_sort_keys(mentions, False), add_sort_keys(term_spans, True))
        ),
        find_uncovered_terms,
    )


def _find_term_spans(text: Column, mentions: Column, treatments: Column) -> Column:
    def assign_kind(span: Column) -> Column:
        return span.withField(
            "kind", F.try_element_at(treatments, F.xxhash64(F.lower(span["value"])))
        )

    term_spans = F.filter(
        F.transform(matches(text, _TERM_PATTERN, "term"), assign_kind),
        lambda span: span["kind"].isNotNull(),
    )
    return F.when(
        treatments.isNotNull(),
        F.sort_array(_exclude_spans_in_mentions(term_spans, mentions)),
    ).otherwise(empty_spans())


def _span_replacement(span: Column) -> Column:
    value = span["value"]
    generalized = (
        F.when(value.rlike(r"\p{N}"), "[NUMBER]")
        .when(value.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[TERM]")
    )
    masked = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
    return (
        F.when(span["kind"] == "removed", "")
        .when(span["kind"] == "generalized", generalized)
        .otherwise(masked)
    )


def sanitize(docs: DataFrame, policy: DisclosurePolicy = STANDARD_POLICY) -> DataFrame:
    """Add ``spans``, each ``(kind, start, end)`` in code points, and ``sanitized_text`` with every span replaced.

    Spans are ordered by kind and then by start: ``email``, ``ip``, ``card``, ``phone``, ``protected``, ``generalized``,
    ``removed``. A mention is replaced with its kind, such as ``[EMAIL]``, and a generalized term with ``[NAME]``,
    ``[NUMBER]`` or ``[TERM]``. Texts without a mention, including null and empty texts, have no spans and are
    unchanged. Every row counts as a document, and identical texts produce identical results.
    """
    texts = materialize(_find_texts_with_mentions(docs, policy), "exposed")
    n_docs = docs.count()
    entities = materialize(_find_frequent_entities(texts, policy), "entities")
    candidate_terms = materialize(
        _find_candidate_terms(docs, texts, entities, n_docs, policy), "suspects"
    )
    disclosures = materialize(
        _compute_disclosures(entities, candidate_terms, n_docs, policy), "disclosures"
    )
    key_col = unique_column_name(docs, "text_key")
    treatments_col = unique_column_name(docs, "treatments")
    treatments = _build_term_treatments(
        entities, candidate_terms, disclosures, policy
    ).toDF(key_col, treatments_col)
    hot_keys = find_hot_keys_from_counts(texts, ["text_key"], "copies")

    def sanitize_text(text: Column) -> Column:
        def build_result(spans: Column) -> Column:
            output_spans = F.transform(spans, lambda span: span.dropFields("value"))
            return F.struct(
                output_spans.alias("spans"),
                replace_spans(text, spans, _span_replacement).alias("sanitized_text"),
            )

        return let(
            F.concat(
                "spans", _find_term_spans(text, F.col("spans"), F.col(treatments_col))
            ),
            build_result,
        )

    annotated = _with_mentions(docs.drop("sanitized_text"), policy)
    docs_with_mentions = annotated.filter(F.size("spans") > 0).select(
        F.struct("*").alias("row"), F.xxhash64("text").alias(key_col)
    )
    docs_with_mentions = look_up(
        docs_with_mentions, treatments, [key_col], "left", hot_keys
    ).select("row.*", treatments_col)
    sanitized = with_struct_fields(
        docs_with_mentions, let(valid_utf8_text(), sanitize_text)
    ).drop(treatments_col)
    passthrough_cols = {
        "spans": F.array().cast(sanitized.schema["spans"].dataType),
        "sanitized_text": F.col("text"),
    }
    return (
        annotated.filter(F.size("spans") == 0)
        .withColumns(passthrough_cols)
        .union(sanitized)
    )
