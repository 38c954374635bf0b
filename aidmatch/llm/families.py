"""Build, pair and compare families (bounded-size groups of similar sets) for the Jaccard join.

A set is a row ``(set_key, n_shingles, copies, tokens, kin, circle, circle_copies)``. Sets with the same blocking key
``kin`` are likely similar. Sets in the same cluster ``circle``, which represents ``circle_copies`` documents, need no
further comparison with each other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmatch.llm.arrays import to_list_array, counts_to_offsets, find_runs
from aidmatch.llm.buckets import apply_per_bucket
from aidmatch.llm.set_relations import (
    NO_CLUSTER,
    SetFamily,
    meets_jaccard_threshold,
    label_bipartite_components,
    build_prefix_index_entries,
    probe_posting_lists,
)
from aidmatch.operators.frames import hint_sort_merge
from aidmatch.operators.skew import look_up, get_shuffle_partitions

_MAX_FAMILY_TOKENS = 2**20
_ID_COLUMNS = ("family", "circle")
_MEMBER_COLUMNS = ("set_key", "n_shingles", "copies", "root")
_ARRAY_COLUMNS = (
    *_MEMBER_COLUMNS,
    "n_links",
    *SetFamily._fields,
    "token",
    "size",
    "reach",
)
_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _ID_COLUMNS),
        *(f"{name} array<long>" for name in _ARRAY_COLUMNS),
    ]
)


def required_family_count(family_size: int) -> Column:
    """Return an aggregate expression for the number of families needed to hold a group of sets."""
    return F.ceil(
        F.greatest(F.count("*") / family_size, F.sum("n_shingles") / _MAX_FAMILY_TOKENS)
    )


def make_family_id(shard: Column) -> Column:
    return F.xxhash64("kin", shard)


def assign_families(sets: DataFrame, family_size: int) -> DataFrame:
    """Split each blocking key into ``shards`` families, and add each set's ``shard`` index and ``family`` id."""
    shard_counts = sets.groupBy("kin").agg(
        required_family_count(family_size).alias("shards")
    )
    sharded_sets = look_up(sets, hint_sort_merge(shard_counts), ["kin"]).withColumn(
        "shard", F.pmod("set_key", "shards")
    )
    return sharded_sets.withColumn("family", make_family_id(F.col("shard")))


def build_families(
    assigned_sets: DataFrame, percent: int, num_buckets: int
) -> DataFrame:
    """Return one row per family, with its intra-family (or intra-cluster) links and its prefix index entries.

    Most families have only two or three sets, so they are sent to Python in buckets.
    """

    def build_bucket_families(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("family")
        token_lists = sets["tokens"].combine_chunks()
        all_tokens = token_lists.flatten().to_numpy()
        token_counts = token_lists.value_lengths().to_numpy()
        arrays = {
            name: sets[name].to_numpy()
            for name in (*_ID_COLUMNS, *_MEMBER_COLUMNS[:-1], "circle_copies")
        }
        offsets, (starts, n_members) = counts_to_offsets(token_counts), find_runs(
            arrays["family"]
        )

        def build_family(start: int, end: int) -> tuple[np.ndarray, ...]:
            keys, sizes, copies = (
                arrays[name][start:end] for name in _MEMBER_COLUMNS[:-1]
            )
            tokens = all_tokens[offsets[start] : offsets[end]]
            family = SetFamily.of(tokens, token_counts[start:end])
            if arrays["circle"][start] == NO_CLUSTER:
                adjacency = meets_jaccard_threshold(
                    family.overlaps(family), sizes, sizes, percent
                ) | np.eye(len(keys), dtype=bool)
                roots = keys[label_bipartite_components(adjacency)[0]]
                linked_copies = adjacency @ copies
            else:
                roots = arrays["circle"][start:end]
                linked_copies = arrays["circle_copies"][start:end]
            entries = build_prefix_index_entries(
                tokens, token_counts[start:end], sizes, percent
            )
            return keys, sizes, copies, roots, linked_copies - copies, *family, *entries

        columns = zip(*map(build_family, starts, starts + n_members), strict=True)
        list_arrays = (
            to_list_array([*map(len, column)], np.concatenate(column))
            for column in columns
        )
        return pa.table(
            [*(arrays[name][starts] for name in _ID_COLUMNS), *list_arrays],
            [*_ID_COLUMNS, *_ARRAY_COLUMNS],
        )

    return apply_per_bucket(
        assigned_sets.withColumn(
            "bucket", F.pmod("family", F.lit(num_buckets)).cast("int")
        ),
        build_bucket_families,
        _SCHEMA,
    )


def find_candidate_family_pairs(families: DataFrame, num_buckets: int) -> DataFrame:
    """Return the ``(one, other)`` pairs of distinct families that may link, excluding pairs in the same cluster."""

    def probe_bucket(entries: pa.Table) -> pa.Table:
        family_ids, family_idx = np.unique(
            entries["family"].to_numpy(), return_inverse=True
        )
        pair_keys = np.zeros(0, np.int64)
        for left, right in probe_posting_lists(
            *(entries[name].to_numpy() for name in ("token", "size", "reach", "circle"))
        ):
            left, right = family_idx[left], family_idx[right]
            pair_keys = np.union1d(
                pair_keys,
                np.minimum(left, right) * len(family_ids) + np.maximum(left, right),
            )
        return pa.table(
            {
                "one": family_ids[pair_keys // len(family_ids)],
                "other": family_ids[pair_keys % len(family_ids)],
            }
        )

    entries = families.select(
        *_ID_COLUMNS, F.inline(F.arrays_zip("token", "size", "reach"))
    )
    bucketed = entries.withColumn(
        "bucket", F.pmod("token", F.lit(num_buckets)).cast("int")
    )
    return apply_per_bucket(bucketed, probe_bucket, "one long, other long").distinct()


def links_between(families: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """For each family pair, return ``n_links`` and one edge ``(a, b)`` between roots per set with cross-family links."""

    def compare_pair(
        left: dict[str, np.ndarray], right: dict[str, np.ndarray]
    ) -> Iterator[np.ndarray]:
        left_family, right_family = (
            SetFamily(*(side[name] for name in SetFamily._fields))
            for side in (left, right)
        )
        adjacency = meets_jaccard_threshold(
            left_family.overlaps(right_family),
            left["n_shingles"],
            right["n_shingles"],
            percent,
        )
        link_counts = adjacency @ right["copies"], left["copies"] @ adjacency
        for side, n_links, component_labels in zip(
            (left, right),
            link_counts,
            label_bipartite_components(adjacency),
            strict=True,
        ):
            rows = np.array(
                [
                    side["set_key"],
                    n_links,
                    side["root"],
                    left["root"].take(component_labels, mode="clip"),
                ]
            )
            yield rows[:, n_links > 0]

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.zeros((4, 0), np.int64)]
            for sides in zip(*batch.columns, strict=True):
                links += compare_pair(
                    *(
                        {name: field.values.to_numpy() for name, field in side.items()}
                        for side in sides
                    )
                )
            yield pa.record_batch(
                list(np.hstack(links)), ["set_key", "n_links", "a", "b"]
            )

    family_structs = families.select(
        "family", F.struct(*_MEMBER_COLUMNS, *SetFamily._fields)
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            hint_sort_merge(family_structs.toDF(side, f"{side}_sets")), side
        )
    # A tile (one family pair) is CPU-heavy for its size, so fix the partition count rather than let AQE coalesce it.
    tiles = pairs.repartition(get_shuffle_partitions(pairs), "one", "other").select(
        "one_sets", "other_sets"
    )
    return tiles.mapInArrow(
        compare_batches, "set_key long, n_links long, a long, b long"
    )
