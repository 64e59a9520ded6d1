"""Tests for the indexed secret scan, compared against running every rule on every text. All credentials are fake."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from invoice_chaser.llm import queries, secret_scan
from invoice_chaser.llm.secret_scan import RULES, find_secrets, redact_secrets
from invoice_chaser.llm.trigrams import MATCH_ALL, TrigramQuery, trigram_query
from tests.comparing import to_multiset
from tests.llm.corpus import documents
from tests.plans import physical_plan

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "X" * 16
SECRET_EXAMPLES = [
    f'Api_Key" : "{ACCESS}"',
    f"token={HEX}",
    "-----BEGIN TEST PRIVATE KEY-----\nAAAA\n-----END TEST PRIVATE KEY-----",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 10,
    "AIza" + "x" * 35,
    "eyJx.eyJy.z",
    "https://nobody:made-up@example.com",
]
NEAR_MISSES = [
    "token: token: abcdef",
    "secret=short",
    "paſſword=abcdefg",
    HEX[1:],
    HEX.upper(),
    ACCESS[:-1],
    "İ🙂é",
]
NEAR_MISSES += ["-----BEGIN PUBLIC KEY-----"]


def brute_force(text):
    matches = [
        (match.start(), rule_index, match.end(), rule.kind, match.start(rule.group))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return tuple((start, *rest) for start, _, *rest in sorted(matches))


def test_trigram_query_extracts_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+") == TrigramQuery(True, ("aki", "kia"))
    assert trigram_query("ab(c|de)") == TrigramQuery(
        False, (TrigramQuery(True, ("abc",)), TrigramQuery(True, ("abd", "bde")))
    )
    assert set(
        map(trigram_query, ["[0-9a-f]{24,}", "abc|d", "(abc)*", "a[^b]c", "a[^bc]d"])
    ) == {MATCH_ALL}


@pytest.mark.parametrize(
    "pattern",
    [RULES[0].pattern, r"x(ab|c)+y?[de]{2,}z", r"(abc)?d.e{4}\bf*|[a-c][A-C][xy]z\d"],
)
@settings(deadline=None, max_examples=50)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII))).lower()
    assert trigram_query(pattern).holds(lambda trigram: trigram in text)


def test_spans_match_brute_force(spark):
    rng = random.Random(0)
    mixed_texts = [
        rng.choice([" ", "", "\n"]).join(
            rng.choices(SECRET_EXAMPLES + NEAR_MISSES, k=4)
        )
        for _ in range(200)
    ]
    texts = [
        *SECRET_EXAMPLES,
        *NEAR_MISSES,
        *mixed_texts,
        f"🙂 token={HEX} " * 20_000,
        "",
        None,
    ]
    rows = [*enumerate(texts), (None, ACCESS), (0, HEX), (0, HEX)]
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)))
        for row in find_secrets(documents(spark, rows)).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, brute_force(text)) for doc_id, text in rows
    )
    assert not any(map(brute_force, NEAR_MISSES))
    assert {kind for _, spans in actual for _, _, kind, _ in spans} == {
        rule.kind for rule in RULES
    }


@pytest.mark.parametrize("limit", [secret_scan.MAX_BROADCAST_CANDIDATES, 0])
def test_scan_avoids_shuffle_regardless_of_candidate_count(spark, monkeypatch, limit):
    monkeypatch.setattr(secret_scan, "MAX_BROADCAST_CANDIDATES", limit)
    texts = [*SECRET_EXAMPLES, *NEAR_MISSES, None]
    result_df = find_secrets(documents(spark, enumerate(texts)))
    assert [tuple(map(tuple, row.spans)) for row in result_df.collect()] == list(
        map(brute_force, texts)
    )
    assert not re.search(r"\bExchange", physical_plan(result_df)) and (
        "Broadcast" in physical_plan(result_df)
    ) == bool(limit)


def test_overlapping_secrets_get_one_placeholder(spark):
    expected_by_input = {
        f"🙂 token=x{HEX}x, {ACCESS}{HEX[10:]}{HEX}": "🙂 token=#, #",
        f"{HEX} {'é' * 3000}\n" * 300: f"# {'é' * 3000}\n" * 300,
        f"https://{HEX}:made-up@example.com": "https://#:#@example.com",
        "clean": "clean",
        "": "",
        None: None,
    }
    redacted_df = redact_secrets(
        documents(spark, enumerate(expected_by_input)), placeholder="#"
    )
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, enumerate(expected_by_input.values()))
    )


def test_digest_covers_base_rules_and_plan_has_no_python_udfs(spark, tmp_path):
    documents(spark, [(1, f"eyJx.eyJy.z token={HEX}"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.document_secrets(spark, str(tmp_path))
    base_spans = "assign:12:42,hex:18:42"
    assert to_multiset(result_df) == to_multiset(
        [
            (
                1,
                1,
                0,
                1,
                sha256(base_spans.encode()).hexdigest(),
                f"jwt:0:11,{base_spans}",
            ),
            (2, 0, 0, 0, sha256().hexdigest(), ""),
        ]
    )
    assert not re.search("Python|Arrow|RDD", physical_plan(result_df))
