"""Test PII detection against reference regular expressions, and disclosure risk against a hand-computed corpus.

All addresses, numbers and names here are synthetic.
"""

import hashlib
import math
import random
import re

import pytest

from coverline.llm import jobs, privacy
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_docs_with_ids,
    prose,
    uses_python_udf,
    table,
    add_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows

TEST_CARD_NUMBER = "4111 1111 1111 1111"


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 14 <= len(digits(value)) <= 19 and sum(luhn_digits) % 10 == 0


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mask_spans(text, spans):
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return text and "".join(parts) + text[offset:]


def places(row):
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_spans_and_masked_text_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"@.+- ()a1é😀\n",
        "b@c.de",
        "10.0.0.255",
        "256",
        "007",
        TEST_CARD_NUMBER,
        "+1 (555) 010-0199",
        "4111111111111112",
    ]
    texts = [*EDGE_CASE_TEXTS[:-1], "a@b.c_d@e.f", "4111111111111111@x.y"]
    texts += ["".join(rng.choices(parts, k=25)) for _ in range(600)]
    result_df = privacy.find_personal_data(
        add_conflicting_columns(create_docs_with_ids(spark, texts)),
        privacy.PrivacyPolicy(min_texts=1000),
    )
    rows_by_id = collect_by_doc_id(result_df)
    for doc_id, text in enumerate(texts):
        assert (places(rows_by_id[doc_id]), rows_by_id[doc_id]["sanitized_text"]) == (
            find_reference_spans(text),
            mask_spans(text, find_reference_spans(text)),
        )
    assert not uses_python_udf(result_df)


def test_sanitize_handles_long_texts_and_null_or_duplicate_ids(spark):
    clean_rows = [
        (1, "y" * 300_000 + " @"),
        (2, "1 " * 100_000),
        (3, "9" * 200_000 + ".1"),
        (4, None),
        (None, ""),
    ]
    pii_cases = {
        (5, "é 1.2.3.4, " * 40_000): "é [IP], " * 40_000,
        (5, "a@" + "b." * 50_000 + "c"): "[EMAIL]",
        (None, f"pay {TEST_CARD_NUMBER}."): "pay [CARD].",
    }
    rows = [*clean_rows, *pii_cases] * 2
    expected_df = add_conflicting_columns(
        table(
            spark,
            [(doc_id, pii_cases.get((doc_id, text), text)) for doc_id, text in rows],
        )
    )
    assert_same_rows(
        privacy.sanitize(add_conflicting_columns(table(spark, rows))), expected_df
    )


def test_terms_that_disclose_an_entity_are_generalized_or_redacted(spark):
    # The address occurs in 2 of 1,024 documents, so its information content is 9 bits. "Marlowe" and "Zyx" occur only
    # with it and disclose all 9 bits; "harbour" occurs in four documents and discloses 8 bits (89%). By the same
    # measure, "surgeon" also discloses the address, but "person" does not.
    cases = {
        "Dr Marlowe, Zyx harbour, 94110 x9: kim@example.org": "Dr person, [WORD] harbour, 9**** [REMOVED]: [EMAIL]",
        "é KIM@example.org marlowe zyx harbour 94110 X9 once": "é [EMAIL] person [WORD] harbour 9**** [REMOVED] once",
        "harbour one": "harbour one",
        "harbour two": "harbour two",
        "Blue Fever needs vortexol": "[ILLNESS] needs [WORD]",
        "vortexol cured blue fever": "[WORD] cured [ILLNESS]",
    }
    duplicates = ["copied note from lee@example.org"] * 5
    frequent_entity_texts = [
        f"help@example.org chance{'ab'[i % 2] if i < 4 else ''} {i}" for i in range(340)
    ]
    filler = ["baker chance 90000"] * (
        1024 - len(cases) - len(duplicates) - len(frequent_entity_texts)
    )
    recognizers = (
        *privacy.DEFAULT_RECOGNIZERS,
        privacy.EntityRecognizer.listed("illness", ["blue fever"]),
    )
    policy = privacy.PrivacyPolicy(
        recognizers,
        taxonomy={"marlowe": "surgeon", "surgeon": "person", "baker": "person"},
    )
    rows_by_id = collect_by_doc_id(
        privacy.find_personal_data(
            create_docs_with_ids(
                spark, [*cases, *duplicates, *frequent_entity_texts, *filler]
            ),
            policy,
        )
    )
    assert [
        rows_by_id[doc_id]["sanitized_text"] for doc_id in range(len(cases))
    ] == list(cases.values())
    term_spans = [("term", 3, 10), ("term", 12, 15), ("term", 25, 30), ("term", 31, 33)]
    assert places(rows_by_id[0]) == [*term_spans, ("email", 35, 50)]
    assert not any(
        span["kind"] == "term"
        for doc_id in range(len(cases), 1024)
        for span in rows_by_id[doc_id]["spans"]
    )


def test_near_duplicate_long_mailing_lists_do_not_associate_names_with_addresses(spark):
    mailing_list = "".join(f"name{i} <box{i}@example.org>\n" for i in range(20_000))
    sanitized_df = privacy.sanitize(
        create_docs_with_ids(
            spark, [mailing_list, mailing_list + "end", *["b2b"] * 1022]
        )
    ).filter("doc_id = 0")
    assert sanitized_df.first().text == "[CODE] <[EMAIL]>\n" * 20_000


@pytest.mark.parametrize("threshold", [0.5, 1.0])
def test_disclosing_terms_match_brute_force(spark, threshold):
    rng = random.Random(1)
    people = [
        (f"{letter}@example.org", prose(letter, 8, 300).split())
        for letter in "abcdefghijklmnopqrst"
    ]
    mentions_by_doc = [rng.sample(people, rng.randint(1, 2)) for _ in range(60)]
    texts = [
        " ".join(
            f"{address} {' '.join(rng.sample(related_terms, 5))}"
            for address, related_terms in mentions
        )
        for mentions in mentions_by_doc
    ]
    texts += texts[:9] + [prose(seed, 1, 300) for seed in range(128 - 69)]
    terms_by_doc = [set(re.findall(r"\w+", text)) for text in texts]

    def discloses_entity(term, address):
        entity_doc_ids = [
            doc_id for doc_id, text in enumerate(texts) if address in text
        ]
        cooccurrences = [
            texts[doc_id] for doc_id in entity_doc_ids if term in terms_by_doc[doc_id]
        ]
        pmi = math.log2(
            len(cooccurrences)
            / sum(term in doc_terms for doc_terms in terms_by_doc)
            * len(texts)
            / len(entity_doc_ids)
        )
        has_enough_evidence = (
            len(set(cooccurrences)) >= 2 and len(set(cooccurrences)) * pmi >= 9
        )
        return has_enough_evidence and pmi >= threshold * math.log2(
            len(texts) / len(entity_doc_ids)
        )

    policy = privacy.PrivacyPolicy(max_disclosure=threshold, min_evidence_bits=9.0)
    rows_by_id = collect_by_doc_id(
        privacy.find_personal_data(create_docs_with_ids(spark, texts), policy)
    )
    expected = [
        [
            word
            for word in words
            if "@" not in word
            and any(discloses_entity(word, other) for other in words if "@" in other)
        ]
        for words in map(str.split, texts)
    ]
    masked_terms = [
        [
            text[start:end]
            for kind, start, end in places(rows_by_id[doc_id])
            if kind == "term"
        ]
        for doc_id, text in enumerate(texts)
    ]
    assert masked_terms == expected and 0 < sum(map(len, expected)) < 450


def test_cooccurrence_row_count_scales_linearly_for_overlapping_mailing_lists(
    spark, monkeypatch
):
    row_counts = []
    find_cooccurrences = privacy._meetings
    monkeypatch.setattr(
        privacy,
        "_meetings",
        lambda *args: row_counts.append(find_cooccurrences(*args).count())
        or find_cooccurrences(*args),
    )
    for num_members in (300, 600):
        mailing_lists = [
            random.Random(seed).sample(range(num_members), num_members // 2)
            for seed in range(16)
        ]
        texts = [
            "".join(f"name{i} <box{i}@example.org>\n" for i in member_ids)
            for member_ids in mailing_lists
        ]
        privacy.sanitize(create_docs_with_ids(spark, [*texts, *["filler"] * 1000]))
    assert row_counts[0] < 16 * 300 and row_counts[1] < 2.2 * row_counts[0]


def test_personal_data_job_matches_reference_on_sample(spark, sample_dir):
    rows_by_id = collect_by_doc_id(jobs.personal_data(spark, sample_dir))
    for doc in read_rows(sample_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], find_reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PII_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in PII_DETECTORS
        ]
        assert set(serialized_spans) <= set(row["spans"].split(",")) and bool(
            spans
        ) == (row["sanitized_text"] != doc["text"])
