"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping a copy count.
2. Prune sets that have too many exclusive shingles to reach the threshold.
3. Sort each remaining set's shared shingles rarest first, and group similar sets into families of bounded size.
4. Generate candidate family pairs from an inverted index over the families' prefixes, with positional filtering.
5. Within each family and each candidate pair, derive all overlaps from those of a pivot set.

A large group of near-duplicates spans many families. Those in its core cluster skip mutual comparison (see
``circles``), and the rest are compared one tile (family pair) at a time. A tile emits a count and one connecting
edge per set, so individual pairs never leave a task. Shingles and sets are identified by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import to_list_array
from aidmatch.llm.buckets import (
    BucketShuffle,
    to_keyed_docs,
    row_key,
    materialize_and_clean_shuffle,
)
from aidmatch.llm.circles import with_clusters
from aidmatch.llm.families import (
    assign_families,
    find_candidate_family_pairs,
    build_families,
    links_between,
)
from aidmatch.llm.shingles import count_exclusive_shingles, build_shingle_sets
from aidmatch.llm.texts import annotate, unique_column_name
from aidmatch.operators.frames import hint_sort_merge, union_by_name
from aidmatch.operators.graph import with_component
from aidmatch.operators.skew import find_hot_keys_from_counts, look_up

_TEXT_BYTES_PER_BUCKET = 24 * 2**20
# A token is a shingle hash with its quantized log frequency in the top byte, so rare tokens sort first.
_HASH_BITS = 56


def _min_overlap(percent: int) -> Column:
    return F.expr(f"(n_shingles * {percent} + 99) div 100")


def _find_shared_tokens(candidates: DataFrame, percent: int) -> DataFrame:
    """Keep the sets with enough shared shingles to reach the threshold, and add those shingles as sorted ``tokens``."""
    set_shingles = candidates.select("set_key", F.explode("shingles").alias("shingle"))
    shingle_counts = materialize_and_clean_shuffle(
        set_shingles.groupBy("shingle").count().filter(F.col("count") > 1),
        "frequencies",
    )
    frequency_bin = F.floor(3 * F.log2("count"))
    token = F.shiftleft(frequency_bin, _HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    shared_shingles = look_up(
        set_shingles,
        hint_sort_merge(shingle_counts),
        ["shingle"],
        hot=find_hot_keys_from_counts(shingle_counts, ["shingle"], "count"),
    )
    # Each task holds few tokens of any one set, so map-side partial aggregation would gain nothing.
    by_set = (
        shared_shingles.select("set_key", token.alias("token"))
        .repartition("set_key")
        .groupBy("set_key")
    )
    token_lists = by_set.agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    return token_lists.join(candidates.drop("shingles"), "set_key").filter(
        F.size("tokens") >= _min_overlap(percent)
    )


def _with_blocking_key(sets: DataFrame, percent: int) -> DataFrame:
    """Add the blocking key ``kin``, which similar sets tend to share. It affects only performance, not results.

    The key is the minimum hash of a set's mid-frequency tokens, which are neither its own edits nor boilerplate.
    """
    min_overlap = _min_overlap(percent).cast("int")
    middle_tokens = F.slice(
        "tokens", F.size("tokens") - min_overlap + 1, F.shiftright(min_overlap, 1) + 1
    )
    return sets.withColumn(
        "kin",
        F.array_min(F.transform(middle_tokens, lambda token: token % 2**_HASH_BITS)),
    )


def _similarity_self_join(
    docs: DataFrame, percent: int, width: int, family_size: int, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_key``, and each set's ``component``, ``first`` row and optional per-document ``n_links``."""
    if not (0 < percent <= 100 and width >= 1 and family_size >= 1):
        raise ValueError(
            "percent must be from 1 to 100, and width and family_size at least 1"
        )

    def compute_sizes_and_keys(strings: pa.Array) -> tuple[np.ndarray, ...]:
        return build_shingle_sets(strings, width)[:2]

    def extract_shingles(strings: pa.Array) -> list[pa.Array]:
        sets = build_shingle_sets(strings, width)
        return [to_list_array(sets.sizes, sets.shingles.view(np.int64))]

    keyed_docs = to_keyed_docs(docs)
    shuffle = BucketShuffle.for_texts(keyed_docs, _TEXT_BYTES_PER_BUCKET)
    rows = annotate(
        keyed_docs,
        lambda: compute_sizes_and_keys,
        "n_shingles long, set_key long",
        F.col("text"),
    ).drop("text")
    # Empty sets must not match each other, so key them by row_key.
    rows = materialize_and_clean_shuffle(
        rows.withColumn("set_key", F.expr("if(n_shingles = 0, row_key, set_key)")),
        "sets",
    )
    sets = rows.groupBy("set_key").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.count("*").alias("copies"),
        F.min("row_key").alias("row_key"),
    )
    sets_with_exclusive_counts = sets.join(
        count_exclusive_shingles(keyed_docs, width, shuffle), "set_key", "left"
    ).fillna(0, "n_private")
    candidate_sets = sets_with_exclusive_counts.filter(
        F.col("n_shingles") - F.col("n_private") >= _min_overlap(percent)
    ).drop("n_private")
    candidate_docs = keyed_docs.join(
        hint_sort_merge(materialize_and_clean_shuffle(candidate_sets, "candidates")),
        "row_key",
    ).dropDuplicates(["set_key"])
    candidates = annotate(
        candidate_docs, lambda: extract_shingles, "shingles array<long>", F.col("text")
    )
    token_sets = _find_shared_tokens(
        materialize_and_clean_shuffle(candidates.drop(*keyed_docs.columns), "shingles"),
        percent,
    )
    blocked_sets = materialize_and_clean_shuffle(
        _with_blocking_key(token_sets, percent), "tokens"
    )
    clustered_sets = materialize_and_clean_shuffle(
        with_clusters(
            blocked_sets, percent, family_size, shuffle.count, all_linked=count_links
        ),
        "circled",
    )
    families = materialize_and_clean_shuffle(
        build_families(
            assign_families(clustered_sets, family_size), percent, shuffle.count
        ),
        "families",
    )
    cross_family_links = materialize_and_clean_shuffle(
        links_between(
            families, find_candidate_family_pairs(families, shuffle.count), percent
        ),
        "links",
    )

    intra_family_links = families.select(
        F.inline(F.arrays_zip("set_key", "root", "n_links"))
    )
    same_set_links = rows.select(
        "set_key",
        (F.col("n_shingles") > 0).cast("long").alias("n_links"),
        F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key").alias(
            "first"
        ),
    )
    set_totals = (
        union_by_name(
            same_set_links,
            intra_family_links,
            cross_family_links.select("set_key", "n_links"),
        )
        .groupBy("set_key")
        .agg(
            F.greatest(F.sum("n_links") - 1, F.lit(0)).alias("n_links"),
            F.min("first").alias("first"),
            F.coalesce(F.max("root"), "set_key").alias("root"),
        )
    )
    return rows, with_component(
        set_totals if count_links else set_totals.drop("n_links"),
        "root",
        cross_family_links,
    )


def jaccard_groups(
    docs: DataFrame, percent: int = 80, width: int = 5, family_size: int = 512
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for every row, dropping all other columns.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set is its distinct shingles of ``width``
    words, or a single shingle of all its words if it has fewer. Two rows link if their Jaccard similarity is at
    least ``percent`` percent. ``component_id`` is the smallest id in the row's connected component.

    Null or blank text has an empty set and links with nothing. Duplicate rows link with each other, a shared id
    alone does not create a link, and ``component_id`` is null only if every id in the component is null.
    ``family_size`` sets the tile side length and does not affect the result.
    """
    rows, sets = _similarity_self_join(
        docs, percent, width, family_size, count_links=True
    )
    sets = materialize_and_clean_shuffle(sets, "components")
    component_ids = sets.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labeled_sets = look_up(
        sets.select("set_key", "component", "n_links"), component_ids, ["component"]
    )
    return look_up(rows, labeled_sets, ["set_key"]).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 80, width: int = 5, family_size: int = 512
) -> DataFrame:
    """Keep one row of ``docs`` per ``jaccard_groups`` component: the one with the smallest id, nulls last.

    All documents without words are kept, and exact duplicate rows are kept once.
    """
    _, sets = _similarity_self_join(
        docs, percent, width, family_size, count_links=False
    )
    key_col = unique_column_name(docs, "row_key")
    representative_keys = materialize_and_clean_shuffle(
        sets.groupBy("component")
        .agg(F.min("first")["row_key"].alias(key_col))
        .select(key_col),
        "firsts",
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        hint_sort_merge(representative_keys), key_col, "left_semi"
    ).drop(key_col)
