"""Test the indexed secret scan against a brute-force regex scan. All credentials are fake."""

import random
import re

import pytest

from groundstop.llm import secret_scan, trigram_index
from groundstop.llm.secret_scan import SecretRule
from groundstop.llm.trigram_index import MATCH_ALL, TrigramQuery
from tests.llm.texts import documents, make_edge_case_rows, generate_prose
from tests.support import assert_same_rows, get_physical_plan

# Simplest form of each basic rule: (pattern, capture group to check, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
    **{rule.kind: (rule.pattern, 0, 0) for rule in secret_scan.FORMAT_RULES},
}
FAKE_SECRETS = [
    "PassWord = 'made-up'",
    "apikey:madeup",
    'token = "' + "0a" * 20 + '"',
    "AKIA" + "X" * 16,
    "f" * 23 + "api_key=madeup",
    "-----BEGIN FAKE PRIVATE KEY-----\nTUFERSBVUA==\n-----END FAKE PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    ".".join(["eyJxxxxxxxx"] * 3),
    "Bearer " + "x" * 24,
    "https://nobody:madeup@example.com",
]
NEAR_MISSES = [
    "token: short",
    "token: token: abcdefgh",
    "toKen=madeup",
    "AKIA" + "X" * 15,
    "a" * 23,
    "a secret",
]


def plain_secrets(text, rules=REFERENCE_RULES):
    spans = [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


def matches_query(query, text):
    matches = (
        term in text.lower() if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(matches) if query.needs_all else any(matches)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    parts = [*FAKE_SECRETS, *NEAR_MISSES, " ", "\n", "😀", "İ", "﻿"]
    boundary_texts = ["z" * (2**14 - shift) + "token=madeup" for shift in range(5)]
    mixed_texts = ["".join(rng.choices(parts, k=12)) for _ in range(80)]
    long_texts = ["é secret=madeup " * 3000, "z😀" * 30_000 + " token=madeup"]
    texts = [*FAKE_SECRETS, *NEAR_MISSES, *boundary_texts, *mixed_texts, *long_texts]
    return [
        *make_edge_case_rows(),
        *enumerate(texts),
        (0, "clean under a used id"),
        (None, FAKE_SECRETS[3]),
    ]


def test_scan_matches_brute_force_without_python_udfs(spark, rows):
    actual = secret_scan.find_secrets(documents(spark, rows))
    expected = [
        {"doc_id": doc_id, "secrets": plain_secrets(text)} for doc_id, text in rows
    ]
    assert {span["kind"] for row in expected for span in row["secrets"]} == set(
        REFERENCE_RULES
    )
    assert not any(map(plain_secrets, NEAR_MISSES))
    assert_same_rows(actual, expected)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(actual))


def test_redaction_replaces_only_secret_spans(spark, rows, as_if_large):
    def redact(text):
        masked = {
            i for span in plain_secrets(text) for i in range(span["start"], span["end"])
        }
        return text and "".join(
            "#" * (i - 1 not in masked) if i in masked else char
            for i, char in enumerate(text)
        )

    expected = documents(spark, [(doc_id, redact(text)) for doc_id, text in rows])
    assert_same_rows(
        secret_scan.redact_secrets(documents(spark, rows), replacement="#"), expected
    )


def test_full_index_supports_new_patterns_and_prunes_most_documents(spark):
    texts = [
        f"{generate_prose(seed, 30)} {'Ticket-4711' if seed % 50 == 3 else 'tick'}"
        for seed in range(150)
    ]
    docs = documents(spark, enumerate(texts))
    index = trigram_index.build_index(docs)
    rule = SecretRule("ticket", r"[Tt]icket-\d+")
    blocks = trigram_index.search(
        index, {"ticket": TrigramQuery.of(rule.pattern)}
    ).collect()
    assert {
        64 * block + bit
        for block, (bitmap,) in blocks
        for bit in range(64)
        if bitmap >> bit & 1
    } == {3, 53, 103}
    actual = dict(
        secret_scan.find_secrets(docs, [rule], index)
        .select("doc_id", "secrets.end")
        .collect()
    )
    assert actual == {
        doc_id: [len(text)] * (doc_id % 50 == 3) for doc_id, text in enumerate(texts)
    }


def test_only_patterns_without_required_trigrams_need_full_scan():
    assert [
        rule.kind
        for rule in secret_scan.RULES
        if TrigramQuery.of(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert (
        TrigramQuery.of("abc|x")
        == TrigramQuery.of("(?:abc)*")
        == TrigramQuery.of("ab.c")
        == MATCH_ALL
    )
    assert TrigramQuery.of("ab[cd]e.*xyz").trigrams() == {
        "abc",
        "bce",
        "abd",
        "bde",
        "xyz",
    }


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = [
        "a",
        "b",
        "C",
        "ab",
        "bca",
        "[ab]",
        "[^a]",
        ".",
        "(?:abc|ba)",
        "(?:a|)",
        "(b+c)",
        "(?:(?=a))",
        r"(?:\b)",
    ]
    texts = ["".join(rng.choices("abcC ", k=rng.randint(3, 30))) for _ in range(150)]
    for _ in range(400):
        quantifiers = ["", "", "", "?", "*", "+", "{2}", "{1,2}", "{4}", "{0}"]
        pattern = "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 5))
        )
        query = TrigramQuery.of(pattern)
        assert all(
            matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern


def test_empty_input_returns_no_findings(spark):
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()
