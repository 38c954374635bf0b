import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from aidmatch.llm import queries
from aidmatch.llm.decontamination import (
    SEED_MASKS,
    WINDOW_WORDS,
    find_overlaps,
    min_matching_words,
)
from tests.llm.corpora import (
    create_documents_df,
    read_document_rows,
    build_rows_with_edge_cases,
    words,
)


def has_overlap_brute_force(doc_words: list[str], item_words: list[str]) -> bool:
    """Check every alignment and window for an approximate match between a document and a benchmark item."""
    size = min(len(item_words), 16)
    max_mismatches = 3 if size == 16 else 2 if size >= 12 else 1 if size >= 8 else 0
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if size >= 5 and any(
            sum(matches[i : i + size]) >= size - max_mismatches
            for i in range(len(item_words) - size + 1)
        ):
            return True
    return False


@pytest.mark.parametrize("size", range(5, WINDOW_WORDS + 1))
def test_at_least_one_seed_matches_under_allowed_substitutions(size):
    for substituted in combinations(
        range(size), size - int(min_matching_words(np.array(size)))
    ):
        seeds = (
            {start + offset for offset in mask}
            for mask in SEED_MASKS
            for start in range(size - mask[-1])
        )
        assert any(seed.isdisjoint(substituted) for seed in seeds)


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_overlaps_match_brute_force(spark, block_bytes):
    rng = random.Random(6)
    items = [words(rng, size) for size in (3, 5, 7, 8, 11, 12, 15, 16, 17, 40)] + [
        ["again"] * 20
    ]
    texts = []
    for _ in range(150):
        leaked_words = [
            word if rng.random() < 0.82 else "other" for word in rng.choice(items)
        ]
        texts.append(
            " ".join(
                words(rng, rng.choice([0, 9])) + leaked_words[rng.choice([0, 0, 2]) :]
            )
        )
    texts += [" ".join(items[7][:8]), " ".join(items[7][8:])]
    benchmark_rows = [
        *enumerate(map(" ".join, items)),
        (50, None),
        (51, ""),
        (52, " ".join(items[9])),
    ]
    benchmark_df = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    rows = find_overlaps(
        create_documents_df(spark, build_rows_with_edge_cases(texts), 1),
        benchmark_df,
        block_bytes,
    ).collect()
    for row in rows:
        expected = {
            item_id
            for item_id, item in enumerate(items)
            if has_overlap_brute_force((row.text or "").split(), item)
        }
        assert {overlap.item_id for overlap in row.overlaps} == expected
        assert row.contaminated == bool(expected)
    assert 30 < sum(row.contaminated for row in rows) < 130


def test_spans_index_original_text_regardless_of_case_and_punctuation(spark):
    item = "¿Qué río cruza la ciudad de Sevilla, y dónde nace?"
    benchmark_df = spark.createDataFrame([("q1", item)], "item_id string, text string")
    text = (
        "Él 🙂 preguntó: “QUÉ RÍO cruza la villa de Sevilla — y dónde nace”, y calló."
    )
    (overlap,) = (
        find_overlaps(create_documents_df(spark, [(1, text)]), benchmark_df)
        .first()
        .overlaps
    )
    assert (overlap.item_id, overlap.n_words) == ("q1", 10)
    assert (
        text[overlap.start : overlap.end]
        == "QUÉ RÍO cruza la villa de Sevilla — y dónde nace"
    )


def test_scripts_without_spaces_are_compared_by_character(spark):
    # The questions and surrounding text are synthetic.
    chinese = "哪条河流经塞维利亚市，它的源头在哪里"
    japanese = "𠮷田さんはどのコンピューターでPythonを学びましたか"
    thai = "แม่น้ำสายใดไหลผ่านเมืองนี้"
    items = list(
        enumerate([f"{chinese}？", f"{japanese}。", thai, "塞维利亚", "ที่นี่มี"])
    )
    edited = "哪条江流经塞维利亚城 它的源头在哪里"
    expected = {
        f"{chinese}？": [(0, chinese, 17)],
        f"🙂他问{chinese}呢。": [(0, chinese, 17)],
        f"「{edited}」": [(0, edited, 17)],
        f"では{japanese}と聞いた": [(1, japanese, 23)],
        f"ถามว่า{thai}ครับ": [(2, thai, 20)],
        "塞维利亚的夏天很热，河边的人不多。ที่นี่มีน้ำ": [],
    }
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    rows = find_overlaps(
        create_documents_df(spark, enumerate(expected), 1), benchmark_df
    ).collect()
    actual = {
        row.text: [
            (item_id, row.text[start:end], size)
            for item_id, start, end, size in row.overlaps
        ]
        for row in rows
    }
    assert actual == expected


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = {
        row["item_id"]: normalize(row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    }
    texts = {doc_id: normalize(text) for doc_id, text in read_document_rows(sample_dir)}
    rows = queries.benchmark_overlaps(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        matched_ids = {int(item) for item in row["items"].split(",") if item}
        assert matched_ids >= {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        }
        assert all(
            has_overlap_brute_force(texts[row.doc_id].split(), items[item_id].split())
            for item_id in matched_ids
        )
