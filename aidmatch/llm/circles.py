"""Avoid quadratic cost in the Jaccard join for very large groups of near-duplicates.

A *cluster* (the ``circle`` column) is a group of sets, too large for one family, that need no pairwise comparison.
When only connected components are needed, the cluster just has to be connected. When links are counted, it must
be a clique. Sets outside a cluster are still compared with every member they could link with, so clustering is
purely an optimization and never changes the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.buckets import materialize_and_clean_shuffle
from aidmatch.llm.families import (
    assign_families,
    required_family_count,
    make_family_id,
    find_candidate_family_pairs,
    build_families,
    links_between,
)
from aidmatch.llm.set_relations import NO_CLUSTER
from aidmatch.operators.frames import hint_sort_merge
from aidmatch.operators.graph import with_component
from aidmatch.operators.skew import find_hot_keys, look_up

_NO_CLUSTER_DEFAULTS = {"circle": NO_CLUSTER, "circle_copies": 0}


def _find_connected_clusters(
    sets: DataFrame, percent: int, family_size: int, num_buckets: int
) -> DataFrame:
    """Return the sets whose blocking key spans several families, each with its connected cluster in ``circle``.

    Families that share a blocking key are compared along the edges of a binary tree, and only the tree roots are
    matched through the prefix index. This costs about one tile (family-pair comparison) per family.
    """
    default_cols = {
        name: F.lit(value).cast("long") for name, value in _NO_CLUSTER_DEFAULTS.items()
    }
    sharded_sets = (
        assign_families(sets, family_size)
        .filter(F.col("shards") > 1)
        .withColumns(default_cols)
    )
    families = materialize_and_clean_shuffle(
        build_families(sharded_sets, percent, num_buckets), "crowded"
    )
    parent_id = make_family_id(F.shiftright("shard", 1))
    tree_edges = materialize_and_clean_shuffle(
        sharded_sets.select(
            F.col("family").alias("one"), parent_id.alias("other")
        ).distinct(),
        "tree",
    )
    is_root = F.col("one") == F.col("other")
    roots = families.join(
        hint_sort_merge(tree_edges.filter(is_root)),
        F.col("family") == F.col("one"),
        "left_semi",
    )
    links = links_between(
        families,
        tree_edges.filter(~is_root).union(
            find_candidate_family_pairs(roots, num_buckets)
        ),
        percent,
    )
    members = families.select(
        F.inline(F.arrays_zip("set_key", "n_shingles", "copies", "root"))
    )
    return (
        with_component(members, "root", links)
        .drop("root")
        .withColumnRenamed("component", "circle")
    )


def _filter_clique_members(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep the members close enough to their cluster's pivot that any two of them are guaranteed to link.

    The pivot is the set of tokens found in a majority of members, so it is less than twice their mean size. Two
    sets containing x and y of its p tokens share at least x + y - p. A member is kept if it contributes its half
    of the overlap required for a link.
    """
    hot_keys = find_hot_keys(members, ["circle"])
    member_tokens = members.join(
        hint_sort_merge(sets.select("set_key", "tokens")), "set_key"
    )
    token_counts = (
        member_tokens.select("circle", F.explode("tokens").alias("token"))
        .groupBy("circle", "token")
        .count()
    )
    cluster_sizes = members.groupBy("circle").agg(F.count("*").alias("members"))
    majority_tokens = look_up(
        token_counts, hint_sort_merge(cluster_sizes), ["circle"], hot=hot_keys
    ).filter(2 * F.col("count") > F.col("members"))
    pivots = majority_tokens.groupBy("circle").agg(
        F.collect_list("token").alias("pivot")
    )
    overlap_lower_bound = 2 * F.size(F.array_intersect("tokens", "pivot")).cast(
        "long"
    ) - F.size("pivot")
    is_close = (100 + percent) * overlap_lower_bound >= 2 * percent * F.col(
        "n_shingles"
    )
    return (
        look_up(member_tokens, hint_sort_merge(pivots), ["circle"], hot=hot_keys)
        .filter(is_close)
        .select(members.columns)
    )


def with_clusters(
    sets: DataFrame, percent: int, family_size: int, num_buckets: int, all_linked: bool
) -> DataFrame:
    """Add ``circle`` and ``circle_copies`` to each set, and give each cluster its own blocking key (``kin``)."""
    members = materialize_and_clean_shuffle(
        _find_connected_clusters(sets, percent, family_size, num_buckets), "connected"
    )
    if all_linked:
        members = materialize_and_clean_shuffle(
            _filter_clique_members(members, sets, percent), "close"
        )
    cluster_totals = members.groupBy("circle").agg(
        F.sum("copies").alias("circle_copies"),
        required_family_count(family_size).alias("shards"),
    )
    large_cluster_members = look_up(
        members, hint_sort_merge(cluster_totals.filter(F.col("shards") > 1)), ["circle"]
    )
    labeled_sets = sets.join(
        hint_sort_merge(large_cluster_members.select("set_key", *_NO_CLUSTER_DEFAULTS)),
        "set_key",
        "left",
    )
    defaults = {
        name: F.coalesce(name, F.lit(value))
        for name, value in _NO_CLUSTER_DEFAULTS.items()
    }
    # Regular blocking keys are never negative, so setting the sign bit keeps non-members out of a cluster's families.
    return labeled_sets.withColumns(
        {"kin": F.coalesce(F.col("circle").bitwiseOR(-(2**63)), "kin"), **defaults}
    )
