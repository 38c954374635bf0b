"""Tests for PII sanitization. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from math import log

from aidmatch.llm import queries
from aidmatch.llm.sanitization import DisclosurePolicy, sanitize
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    read_document_rows,
    build_rows_with_edge_cases,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_identifiers(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_detected_identifiers_match_reference_regexes(spark):
    rng = random.Random(17)
    parts = [
        *"  ..@@+-_()a019🙂é\n",
        "255",
        "256",
        "007",
        "1.2",
        "b.c",
        "a@b.c",
        "4111 1111 1111 1111",
        "+34 600 000",
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "300.1.2.3.4",
        "0" * 19,
        "0" * 20,
        "x@y.z 🙂 " * 700,
    ]
    actual = sanitize(
        create_documents_df(spark, build_rows_with_edge_cases(texts))
    ).collect()
    for row in actual:
        assert [
            tuple(span) for span in row.spans if span.kind in PII_DETECTORS
        ] == find_reference_identifiers(row.text or "")
        assert row.spans or row.sanitized_text == row.text
    assert {span.kind for row in actual for span in row.spans} >= PII_DETECTORS.keys()


def test_redaction_handles_overlapping_spans_and_long_texts(spark):
    long_runs = "7" * 300_000 + " x " + "a" * 300_000
    expected = {
        "\ufeff🙂 ana@mail.example,\ufeff 10.0.0.1": "\ufeff🙂 [EMAIL],\ufeff [IP]",
        "+4222222222222 and root@10.0.0.2!": "[PHONE] and [EMAIL]!",
        f"{long_runs} b@c" + ".d" * 50_000: f"{long_runs} [EMAIL]",
        "".join(f"é u{number}@mail.example " for number in range(20_000)): "é [EMAIL] "
        * 20_000,
    }
    actual = sanitize(create_documents_df(spark, enumerate(expected))).collect()
    assert [row.sanitized_text == expected[row.text] for row in actual] == [True] * len(
        expected
    )


def test_generalizes_or_removes_terms_by_disclosure_risk(spark):
    rng = random.Random(18)
    pii_texts = [
        f"Note {n}: the luthier Zubiaurre of Oñati, z@mail.example. {'x ' * 80}Ask ZUBIAURRE."
        for n in "abc"
    ]
    duplicated_text = "the falconer Etxeberria, e@mail.example"
    background_texts = (
        ["Oñati is a town."]
        + [f"A note on the luthier {number}." for number in range(60)]
        + ["x b c"] * 60
    )
    texts = [
        *pii_texts,
        *[duplicated_text] * 5,
        *background_texts,
        *(generate_prose(rng, 1) for _ in range(300)),
    ]
    # The town name co-occurs with the email address in three of its four documents; Zubiaurre and "Ask" always do.
    assert 0.8 < 1 + log(3 / 4) / log(len(texts) / 3) < 0.95
    actual = {
        row.text: row
        for row in sanitize(create_documents_df(spark, enumerate(texts))).collect()
    }
    assert (
        actual[pii_texts[0]].sanitized_text
        == f"Note a: the luthier  of [NAME], [EMAIL]. {'x ' * 80} ."
    )
    assert [span.kind for span in actual[pii_texts[0]].spans] == [
        "email",
        "generalized",
        "removed",
        "removed",
        "removed",
    ]
    assert actual[duplicated_text].sanitized_text == "the falconer Etxeberria, [EMAIL]"
    assert all(actual[text].sanitized_text == text for text in texts[8:])


def test_redacts_quasi_identifier_far_from_entity_mention(spark):
    pii_texts = [f"x {number} Zubiaurre, z@mail.example" for number in range(9)]
    same_entity_text, other_entity_text = (
        f"Zubiaurre wrote. {'x ' * 80}{address}"
        for address in ("z@mail.example", "other@mail.example")
    )
    texts = [*pii_texts, same_entity_text, other_entity_text, *["x"] * 300]
    actual = dict(
        sanitize(create_documents_df(spark, enumerate(texts)))
        .select("text", "sanitized_text")
        .collect()
    )
    # Zubiaurre co-occurs with the email address in ten of its eleven documents.
    assert 1 + log(10 / 11) / log(len(texts) / 10) > 0.95
    assert actual[same_entity_text] == f" wrote. {'x ' * 80}[EMAIL]"
    assert actual[other_entity_text] == f"Zubiaurre wrote. {'x ' * 80}[EMAIL]"


def test_redacts_quasi_identifier_that_never_occurs_near_entity_mention(spark):
    pii_texts = [
        f"Zubiaurre {number}: {'x ' * 80}z@mail.example" for number in range(30)
    ]
    actual = dict(
        sanitize(create_documents_df(spark, enumerate([*pii_texts, *["x"] * 970])))
        .select("text", "sanitized_text")
        .collect()
    )
    assert [actual[text] for text in pii_texts] == [
        f" {number}: {'x ' * 80}[EMAIL]" for number in range(30)
    ]


def find_reference_term_spans(texts: list[str]) -> list[list[tuple[str, int, int]]]:
    """Return the term spans to redact in each text by scoring the disclosure risk of every term-entity pair."""
    mentions = [find_reference_identifiers(text) for text in texts]
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for token in [
            *re.findall(r"\w+", text),
            *(text[start:end] for _, start, end in mentions[doc_id]),
        ]:
            inverted_index[token].add(doc_id)

    def compute_disclosure_risk(entity: str, term: str) -> float:
        shared_doc_ids = inverted_index[entity] & inverted_index[term]
        risk = 1 + log(len(shared_doc_ids) / len(inverted_index[term])) / log(
            len(texts) / len(inverted_index[entity])
        )
        return risk if len({texts[doc_id] for doc_id in shared_doc_ids}) >= 3 else 0

    def iter_term_spans(text: str, entity_spans: list[tuple[str, int, int]]):
        for term in re.finditer(r"\w+", text):
            max_risk = max(
                (
                    compute_disclosure_risk(text[start:end], term[0])
                    for _, start, end in entity_spans
                ),
                default=0,
            )
            if max_risk >= 0.8 and not any(
                start <= term.start() and term.end() <= end
                for _, start, end in entity_spans
            ):
                yield "removed" if max_risk >= 0.95 else "generalized", *term.span()

    return [
        sorted(iter_term_spans(*pair)) for pair in zip(texts, mentions, strict=True)
    ]


def test_term_spans_match_reference(spark):
    rng, texts = random.Random(20), ["x"] * 200
    for _ in range(150):
        person_ids = rng.choices(
            range(40), [1 / (rank + 1) for rank in range(40)], k=rng.randrange(3)
        )
        terms = [
            f"{prefix}{person_id}"
            for person_id in person_ids
            for prefix in "tuv"
            if rng.random() < 0.8
        ]
        addresses = [
            f"{prefix}{person_id}@mail.example"
            for person_id in person_ids
            for prefix in "uw"[: 1 + person_id % 2]
        ]
        text = " ".join(
            [*terms, f"t{rng.randrange(40)}", *"x" * rng.choice([0, 80]), *addresses]
        )
        texts += [text] * rng.choice([1, 1, 3])
    rows = sorted(sanitize(create_documents_df(spark, enumerate(texts))).collect())
    actual = [
        [tuple(span) for span in row.spans if span.kind not in PII_DETECTORS]
        for row in rows
    ]
    assert actual == find_reference_term_spans(texts)
    assert {span[0] for spans in actual for span in spans} == {"generalized", "removed"}


def test_removes_all_names_and_keeps_placeholders_in_near_duplicate_directories(spark):
    entries = "".join(
        f"Name{number} u{number}@mail.example, " for number in range(3000)
    )
    texts = [f"x{version} {entries}4111111111111111" for version in range(3)] + [
        "x"
    ] * 20
    actual = dict(
        sanitize(create_documents_df(spark, enumerate(texts)))
        .select("doc_id", "sanitized_text")
        .collect()
    )
    assert [
        actual[version] == f"x{version} {' [EMAIL], ' * 3000}[CARD]"
        for version in range(3)
    ] == [True] * 3


def test_treats_protected_terms_as_entities(spark):
    texts = [
        f"{pronoun} has Lyme disease after a tick" for pronoun in ("he", "she", "it")
    ]
    texts += ["he, she or it has a cold after all, and no lyme diseases"] * 40
    policy = DisclosurePolicy(protected_terms=("lyme disease",))
    actual = dict(
        sanitize(create_documents_df(spark, enumerate(texts)), policy)
        .select("doc_id", "sanitized_text")
        .collect()
    )
    assert (actual[0], actual[3]) == ("he has [PROTECTED] after a ", texts[3])


def test_personal_data_query_matches_reference(spark, sample_dir):
    texts = dict(read_document_rows(sample_dir))
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected_spans = find_reference_identifiers(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert [row[f"n_{kind}"] for kind in PII_DETECTORS] == [
            sum(span[0] == kind for span in expected_spans) for kind in PII_DETECTORS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(
            expected_spans
        )
