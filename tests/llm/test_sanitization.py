"""Test PII detection against reference regexes, and disclosure scores against hand-computed values.

All personal data here is synthetic.
"""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, size

from tallyward.llm import queries
from tallyward.llm.identifiers import (
    DIRECT_IDENTIFIERS,
    CONSECUTIVE_NUMBER_IDENTIFIERS,
    Identifier,
    find_identifier_spans,
)
from tallyward.llm.sanitization import (
    DisclosurePolicy,
    compute_disclosure_scores,
    sanitize,
)
from tests.llm.corpus import TEXT_SCHEMA, create_texts_df, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    create_df,
    physical_plan,
    collect_sorted_rows,
)


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"@.+- ()\n7a_é😀",
        "ann@example.org",
        "10.0.0.255",
        "256",
        "0000000000001",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (555) 010-2345", "x@y.z"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3000)
    ] + [None]
    rows = (
        create_texts_df(spark, texts)
        .select("text", find_identifier_spans(col("text")))
        .collect()
    )
    assert [
        text for text, spans in rows if list(map(tuple, spans)) != reference_spans(text)
    ] == []
    assert {span.kind for _, spans in rows for span in spans} == set(REFERENCE_RULES)


def test_consecutive_numbers_can_be_detected_separately(spark):
    text = lit("+1 (555) 010-2345 4111111111111111")
    result = spark.range(1).select(
        find_identifier_spans(text),
        find_identifier_spans(
            text, DIRECT_IDENTIFIERS + CONSECUTIVE_NUMBER_IDENTIFIERS
        ),
    )
    assert result.first() == ([], [("card", 18, 34), ("phone", 0, 17)])


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = [
        "rare common",
        "rare common",
        "common",
        "common",
        "other",
        "other",
        "other",
        None,
    ]
    cooccurrences = [
        (0, 7, "rare"),
        (0, 7, "rare"),
        (1, 7, "rare"),
        (0, 7, "common"),
        (2, 8, None),
    ]
    contexts_df = create_df(
        spark, "key BIGINT, entity BIGINT, term STRING", cooccurrences
    )
    scores_df = compute_disclosure_scores(
        contexts_df,
        create_texts_df(spark, texts).select("text"),
        lambda term: lit(None).cast("string"),
    )
    common_score = math.log((1 / 8) / (2 / 8 * 4 / 8)) / -math.log(2 / 8)
    assert_rows_equal(scores_df, [(7, "rare", 2, 1.0), (7, "common", 1, common_score)])


def test_risky_terms_are_generalised_or_redacted(spark, nothing_is_small):
    pii_text = "😀 the Thistlewood clinic of Qux: ann@example.org; the clinic of the clinic of thistlewood, faraway"
    clean_texts = [f"the clinic of number {n}" for n in range(30)]
    result = sanitize(create_texts_df(spark, [pii_text, *clean_texts]))
    redacted_row, *clean_rows = result.orderBy("doc_id").collect()
    assert (
        redacted_row.sanitized_text
        == "😀 the th* clinic of [REMOVED]: [EMAIL]; the clinic of the clinic of th*, [REMOVED]"
    )
    assert [(kind, pii_text[start:end]) for kind, start, end in redacted_row.spans] == [
        ("email", "ann@example.org"),
        ("term", "Thistlewood"),
        ("term", "Qux"),
        ("term", "thistlewood"),
        ("term", "faraway"),
    ]
    assert [(row.sanitized_text, row.spans) for row in clean_rows] == [
        (text, []) for text in clean_texts
    ]
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))


def test_sanitizes_terms_at_any_distance_from_entity(spark):
    filler = "the " * 5_000
    texts = [
        "zorblax ann@example.org",
        f"zorblax {filler}ann@example.org",
        f"ann@example.org 10.0.0.1 {filler}zorblax",
    ]
    result = (
        sanitize(create_texts_df(spark, texts + ["the zoo"] * 20))
        .where("doc_id < 3")
        .select("sanitized_text")
    )
    assert_rows_equal(
        result,
        [("zo* [EMAIL]",), (f"zo* {filler}[EMAIL]",), (f"[EMAIL] [IP] {filler}zo*",)],
    )


@pytest.mark.parametrize("max_disclosure, min_support", [(0.9, 1), (0.6, 2)])
def test_sanitized_texts_match_brute_force_scoring(
    spark, nothing_is_small, max_disclosure, min_support
):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=4)) for _ in range(500)]
    docs = [
        rng.choices(vocabulary, [1 / rank for rank in range(1, 501)], k=30)
        for _ in range(150)
    ]
    for doc in docs[:60]:
        for name in rng.choices(vocabulary[-30:], range(1, 31), k=rng.randint(1, 3)):
            doc += [
                f"{name}@example.org",
                f"{name}@example.net",
                *[name] * (rng.random() < 0.3),
            ]
        rng.shuffle(doc)
    inverted_index = defaultdict(set)
    for doc_id, doc in enumerate(docs):
        terms = re.findall("[a-z]+", " ".join(doc))
        for item in (*doc, *terms, *(f"{term[:2]}*" for term in terms)):
            inverted_index[item].add(doc_id)

    def is_risky(entity: str, term: str) -> bool:
        support = len(inverted_index[entity] & inverted_index[term])
        entity_prob = len(inverted_index[entity]) / len(docs)
        disclosure = math.log(
            support / len(inverted_index[term]) / entity_prob
        ) / -math.log(entity_prob)
        return support >= min_support and disclosure > max_disclosure

    def sanitize_word(word: str, doc: list[str]) -> str:
        if "@" in word:
            return "[EMAIL]"
        disclosed_entities = [
            token for token in doc if "@" in token and is_risky(token, word)
        ]
        generalised_term = f"{word[:2]}*"
        if not disclosed_entities:
            return word
        return (
            "[REMOVED]"
            if any(is_risky(entity, generalised_term) for entity in disclosed_entities)
            else generalised_term
        )

    policy = DisclosurePolicy(max_disclosure=max_disclosure, min_support=min_support)
    result = sanitize(create_texts_df(spark, [" ".join(doc) for doc in docs]), policy)
    expected = [" ".join(sanitize_word(word, doc) for word in doc) for doc in docs]
    assert dict(collect_sorted_rows(result, "doc_id", "sanitized_text")) == dict(
        enumerate(expected)
    )
    assert any("*" in text for text in expected) and any(
        "[REMOVED]" in text for text in expected
    )


def test_policy_applies_custom_identifiers_and_min_support(spark):
    texts = [
        "Ann Vale takes zorblax",
        "zorblax for Ann Vale",
        "Ann Vale likes quinces",
        *["takes for likes"] * 20,
    ]
    policy = DisclosurePolicy(
        [Identifier("name", "Ann Vale")], max_disclosure=0.8, min_support=2
    )
    result = (
        sanitize(create_texts_df(spark, texts), policy)
        .where("size(spans) > 0")
        .select("sanitized_text")
    )
    assert_rows_equal(
        result,
        [
            ("[NAME] takes [REMOVED]",),
            ("[REMOVED] for [NAME]",),
            ("[NAME] likes quinces",),
        ],
    )


def test_preserves_edge_case_rows_and_merges_overlapping_identifiers(spark):
    overlapping = "x@10.0.0.1"
    rows = [
        (1, None),
        (2, ""),
        (None, overlapping),
        (3, overlapping),
        (3, overlapping),
        (3, "+4222222222222"),
    ]
    result = sanitize(with_clashing_columns(create_df(spark, TEXT_SCHEMA, rows)))
    expected = [
        (1, None, 0),
        (2, "", 0),
        (None, "[EMAIL]", 2),
        (3, "[EMAIL]", 2),
        (3, "[EMAIL]", 2),
        (3, "[PHONE]", 2),
    ]
    assert_rows_equal(
        result.select("doc_id", "sanitized_text", size("spans")), expected
    )
    assert_rows_equal(
        result.select("key", "row", "result", "`a.b`").distinct(), [("extra",) * 4]
    )
    assert sanitize(create_texts_df(spark, [])).isEmpty()


def test_sanitizes_very_long_texts_without_truncation(spark):
    long_runs = "a" * 300_000 + " " + "1" * 300_000 + " b@" + "c." * 100_000 + "d"
    repeated_ips = "the 10.1.2.3 " * 20_000
    result = sanitize(
        create_texts_df(spark, [long_runs, repeated_ips, "the", long_runs[:-200_003]])
    ).where("doc_id < 2")
    assert collect_sorted_rows(result, "doc_id", "sanitized_text") == [
        (0, long_runs[:600_002] + "[EMAIL]"),
        (1, "the [IP] " * 20_000),
    ]


def test_query_counts_and_hashes_identifier_spans_in_sample_data(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            [s[0] for s in spans].count(kind) for kind in REFERENCE_RULES
        ]
        assert (row.changed_text is None) == (not spans) and not reference_spans(
            row.changed_text
        )
    assert any(row.n_term for row in rows)
