import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from aidmatch.llm import queries
from aidmatch.llm.license_templates import LicenseTemplate, build_default_templates
from aidmatch.llm.licenses import (
    ROWS_PER_BAND,
    required_band_count,
    scan_licenses,
    most_restrictive_category,
    min_window_width,
)
from tests.llm.corpora import (
    apply_random_edits,
    create_documents_df,
    generate_prose,
    read_document_rows,
    build_rows_with_edge_cases,
    words,
)


def compute_max_containment(
    doc_words: list[str], template_words: list[str], width: int
) -> float:
    template_shingles = set(pairwise(template_words))
    doc_shingles = list(pairwise(doc_words))
    return max(
        len(template_shingles & set(doc_shingles[i : i + width]))
        for i in range(len(doc_shingles) + 1)
    ) / len(template_shingles)


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.9])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = required_band_count(similarity, 1e-6)
    band_miss_prob = 1 - similarity**ROWS_PER_BAND
    assert band_miss_prob**num_bands <= 1e-6 < band_miss_prob ** (num_bands - 1)


def test_detects_each_template_at_any_offset(spark):
    rng = random.Random(7)
    templates = build_default_templates()
    texts = [
        " ".join([*words(rng, n % 37), text, generate_prose(rng)])
        for n, (*_, text) in enumerate(templates)
    ]
    for row in scan_licenses(create_documents_df(spark, enumerate(texts))).collect():
        assert [(notice.license, notice.containment) for notice in row.notices] == [
            (templates[row.doc_id].license, 1)
        ]


def test_edited_notice_detection_matches_brute_force(spark):
    rng = random.Random(8)
    word_lists = [words(rng, size) for size in (4, 14, 30, 90)]
    texts = [
        " ".join(
            [
                *words(rng, n % 23),
                apply_random_edits(rng, word_lists[n % 4], n % 3 * (1 + n % 4)),
                "the end",
            ]
        )
        for n in range(160)
    ]
    templates = [
        LicenseTemplate(str(template_id), "permissive", " ".join(template_words))
        for template_id, template_words in enumerate(word_lists)
    ]
    rows = scan_licenses(
        create_documents_df(spark, build_rows_with_edge_cases(texts)), templates
    ).collect()
    for row in rows:
        doc_words = (row.text or "").split()
        scores = {int(notice.license): notice.containment for notice in row.notices}
        for template_id, template_words in enumerate(word_lists):
            if (
                compute_max_containment(
                    doc_words, template_words, len(template_words) - 1
                )
                >= 0.85
            ):
                assert template_id in scores
            if template_id in scores:
                assert (
                    0.85
                    <= scores[template_id]
                    <= compute_max_containment(
                        doc_words,
                        template_words,
                        min_window_width(len(template_words) - 1),
                    )
                )
    assert any(notice.containment < 1 for row in rows for notice in row.notices)


def test_locates_notices_at_end_of_long_document(spark):
    text = (
        generate_prose(random.Random(9), 6000)
        + "\nReleased UNDER the MIT-License; photos: CC BY-NC-SA 4.0."
    )
    row = (
        scan_licenses(create_documents_df(spark, [(1, text)]))
        .withColumn("terms", most_restrictive_category(F.col("notices")))
        .first()
    )
    assert [text[notice.start : notice.end] for notice in row.notices] == [
        "UNDER the MIT-License",
        "CC BY-NC-SA 4.0",
    ]
    assert row.terms == "noncommercial"


def test_notices_do_not_cross_document_boundaries(spark):
    result_df = scan_licenses(
        create_documents_df(
            spark,
            [(1, "all rights"), (2, "reserved"), (3, "all"), (4, "rights reserved")],
            1,
        )
    )
    assert not any(row.notices for row in result_df.collect())


def test_query_detects_license_notices_in_sample_data(spark, sample_dir):
    phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    expected = {
        doc_id: ",".join(name for name, phrase in phrases.items() if phrase in text)
        for doc_id, text in read_document_rows(sample_dir)
    }
    assert (
        dict(
            queries.license_notices(spark, sample_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
