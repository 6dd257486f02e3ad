"""Tests for PII and secret detection, checked against Python regular expressions.

All addresses, numbers and credentials in this file are synthetic.
"""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, split, transform

from flowwarden.llm import queries
from flowwarden.llm.pii import find_personal_data
from flowwarden.llm.secrets import AllowList, find_secrets, peak_entropy
from tests.llm.support import make_documents_df, generate_words, generate_text
from tests.support import assert_same_rows, collect_rows


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    digits = extract_digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_FRAGMENTS = "a@b.c|x|@|.|.|-| |(|)|+|+49 30|1|255|256|007|1.2.3.4|4111 1111 1111 1111|555-0100|😀|é|\n".split(
    "|"
)
SECRET_FRAGMENTS = (
    "token|Api_Key|ſecret|=|=|: | |\"|'|AKIA|QW12ER34|0a1b2c3d4e5f|abcde|x|😀|\n".split(
        "|"
    )
)


def extract_span_texts(texts: list[str], spans_df) -> list[tuple]:
    return [
        (kind, texts[doc_id][start:end])
        for doc_id, kind, start, end in collect_rows(
            spans_df, "doc_id", "kind", "start", "end"
        )
    ]


@pytest.mark.parametrize(
    ("job", "rules", "pieces", "by_start"),
    [
        (queries.personal_data, PII_RULES, PII_FRAGMENTS, False),
        (queries.secret_findings, SECRET_RULES, SECRET_FRAGMENTS, True),
    ],
)
def test_rules_match_reference_regexes(spark, tmp_path, job, rules, pieces, by_start):
    rng = Random(1)
    texts = [
        "".join(rng.choices(pieces, k=length)) for length in [40] * 400 + [20_000]
    ] + [None, ""]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    reports = job(spark, str(tmp_path)).collect()
    seen_kinds = set()
    assert len(reports) == len(texts)
    for report in reports:
        text = texts[report.doc_id] or ""
        matches = {
            kind: filter(is_valid, re.finditer(regex, text))
            for kind, (regex, is_valid) in rules.items()
        }
        spans = [(kind, *match.span()) for kind in rules for match in matches[kind]]
        formatted_spans = [
            ":".join(map(str, span))
            for span in sorted(spans, key=lambda span: span[1] * by_start)
        ]
        assert [report[f"n_{kind}"] for kind in rules] == [
            sum(span[0] == kind for span in spans) for kind in rules
        ]
        assert (
            report.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(report.spans.split(","))
        seen_kinds |= {kind for kind, *_ in spans}
    assert seen_kinds == rules.keys()


def test_long_runs_do_not_cause_stack_overflow_or_excessive_backtracking(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @ a@b.c",
        "1-" * 100_000,
        "a@" + "b." * 100_000 + "c",
        "a_" * 100_000,
    ]
    texts.append("1 " * 200_000 + "1a")
    assert sorted(
        collect_rows(
            find_personal_data(make_documents_df(spark, texts)), "doc_id", "kind"
        )
    ) == [(1, "email"), (3, "email")]


def test_context_patterns_discover_identifiers_iteratively(spark, nothing_is_small):
    def make_sentence(seed: int, phrase: str) -> str:
        return (
            f"{generate_text(5, seed)} {phrase} {generate_text(5, -seed)} "
            + " the ".join(generate_words(30, seed + 500))
        )

    seed_phones = [f"+1 202 555 01{i:02d}" for i in range(12)]
    local_phones = [f"555-019{i}" for i in range(4)]
    phrases = [
        f"{context} {phone} any evening"
        for phone in seed_phones
        for context in ("ring me on", "the")
    ]
    phrases += [f"ring me on {phone} any evening" for phone in local_phones] + [
        f"Mobile: {phone}" for phone in local_phones
    ]
    phrases += [
        "Mobile: 555-0777",
        "the 555-0888",
        *(f"order number 1234567{i}" for i in range(5)),
    ]
    texts = [make_sentence(seed, phrase) for seed, phrase in enumerate(phrases, 1)]
    texts += [make_sentence(98, f"invoice {seed_phones[0]}")] * 30 + [
        make_sentence(99, "invoice 555-0999")
    ]
    discovered_df = find_personal_data(make_documents_df(spark, texts)).filter(
        "NOT by_rule"
    )
    assert_same_rows(
        extract_span_texts(texts, discovered_df),
        [("phone", phone) for phone in (*local_phones, *local_phones, "555-0777")],
    )


def test_peak_entropy_matches_brute_force_sliding_window(spark):
    def entropy(window: str) -> float:
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = Random(1)
    texts = [
        "".join(rng.choices(string.printable[:alphabet_size], k=rng.randint(20, 90)))
        for alphabet_size in range(1, 64)
    ]
    expected = [
        max(entropy(text[start : start + 20]) for start in range(len(text) - 19))
        for text in texts
    ]
    codes_df = make_documents_df(spark, texts).select(
        transform(split("text", ""), F.ascii).alias("codes")
    )
    result = collect_rows(codes_df.select(peak_entropy(col("codes"), lit(20))))
    assert [bits for (bits,) in result] == pytest.approx(expected, abs=1e-5)


def test_high_entropy_strings_are_detected_unless_allowlisted(spark):
    key = "kQ9vZ2xLm4TtR8bWc1YhP7nJ"
    secrets = [
        key,
        "7F3A9C1E5B0D8264AF19C3E7",
        "q8z1m4x7c2v9b5n0k3j6h",
        "z" * 5000 + key + "z" * 5000,
    ]
    non_secrets = [
        "123e4567-e89b-12d3-a456-426614174000",
        "TheQuickBrownFoxJumpsOverLazyDogs docs/getting-started/v2/HTTP_quick_guide",
        f"commit {secrets[1]} data:image/png;base64,{key} {key}EXAMPLE {key[::-1]}",
        "Ab1" * 20,
    ]
    texts = [f"é {text}." for text in (*secrets, *non_secrets, f"token={key}EXAMPLE")]
    findings_df = find_secrets(
        make_documents_df(spark, texts), allowed=AllowList(values=[key[::-1]])
    )
    expected = [
        *(("entropy", secret) for secret in secrets),
        ("assign", f"token={key}EXAMPLE."),
    ]
    assert_same_rows(extract_span_texts(texts, findings_df), expected)


@pytest.mark.parametrize(
    ("find", "text"), [(find_personal_data, "a@b.c"), (find_secrets, "passwd=hunter2")]
)
def test_scanners_handle_duplicate_rows_null_ids_and_empty_input(spark, find, text):
    assert collect_rows(
        find(make_documents_df(spark, [text] * 3, [1, 1, None])),
        "doc_id",
        "start",
        "end",
    ) == [(1, 0, len(text))]
    assert collect_rows(find(make_documents_df(spark, []))) == []
