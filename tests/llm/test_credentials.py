"""Test credential spans against a Python regex reference. All keys and passwords are fake."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.credentials import find_credentials, redact_credentials
from tests.builders import values
from tests.llm.builders import make_documents

HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}
ACCESS_KEY = "AKIA" + "X7" * 8
BARE_KEY = "aB3/" * 10
HEX_KEY = "0f" * 20


def find_high_confidence_spans(text, group=1):
    matches = (
        (match.start(group), rule_index, kind, match.end(1))
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            HIGH_CONFIDENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_high_confidence_spans_in_random_and_edge_case_texts(spark):
    rng = random.Random(1)
    fragments = [
        *"=: \"'\n🎁é-x",
        "ToKeN",
        "ſecret",
        "api_key",
        "passwd",
        "AKIA",
        "A" * 11,
        "a1" * 8,
        "secret=",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    texts += [
        None,
        "",
        HEX_KEY,
        "f" * 31,
        f"token={HEX_KEY} " * 3000,
        f"{'word ' * 200_000}{ACCESS_KEY}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (1, ACCESS_KEY), (None, HEX_KEY)]
    actual = [
        (
            row.doc_id,
            [(span.kind, span.start, span.end) for span in row.spans if span.strong],
        )
        for row in find_credentials(make_documents(spark, rows)).collect()
    ]
    expected = [(doc_id, find_high_confidence_spans(text)) for doc_id, text in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_low_confidence_matches_require_a_complementary_match_in_scope(spark):
    cases = {
        f"key {BARE_KEY}": [],
        f"{ACCESS_KEY} {BARE_KEY}": [ACCESS_KEY, BARE_KEY],
        "user: ann, host=db.example.org": [],
        "pwd=hunter2 password: abc": [],
        "user: ann\npassword: p@ss!": ["ann", "p@ss!"],
        "user: ann\n\npassword: p@ss!": [],
        "[one]\nuser=ann\n[two]\npwd=abc\nhost=db:5432": ["abc", "db:5432"],
        "see https://example.org/page": [],
        "postgres://bob:s3cr3t@db.example.org/app": ["bob", "s3cr3t", "db.example.org"],
        f"user=ann{' ' * 196}pwd=abc": ["ann", "abc"],
        f"user=ann{' ' * 197}pwd=abc": [],
        "🎁 https://api.example.org token=abcdefgh": ["api.example.org", "abcdefgh"],
    }
    spans_by_id = dict(
        find_credentials(make_documents(spark, enumerate(cases))).collect()
    )
    actual = {
        text: [text[x.start : x.end] for x in spans_by_id[n]]
        for n, text in enumerate(cases)
    }
    assert actual == cases
    assert [span.partner for span in spans_by_id[1]] == [21, 0]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        None: None,
        "": "",
        "plain pwd=abc": "plain pwd=abc",
        HEX_KEY: "<redacted>",
        f'🎁 token = "x{HEX_KEY}y" and {ACCESS_KEY}{HEX_KEY}.': (
            '🎁 token = "<redacted>" and <redacted>.'
        ),
    }
    rows = [*enumerate(cases), (None, HEX_KEY), (3, HEX_KEY)]
    redacted_df = redact_credentials(make_documents(spark, rows))
    assert values(redacted_df) == values(
        make_documents(spark, [(n, cases[text]) for n, text in rows])
    )


def test_redacts_long_text_with_many_spans(spark):
    rng = random.Random(1)
    lengths = [510, 0, 2000, *(rng.randrange(80) for _ in range(20_000))]
    gaps = [f" {''.join(rng.choices('xyz é🎁\r\n\x85', k=n))} " for n in lengths]
    (redacted,) = redact_credentials(
        make_documents(spark, [(1, HEX_KEY.join(gaps))])
    ).collect()
    assert redacted.text.split("<redacted>") == gaps


@pytest.mark.parametrize("operator", [find_credentials, redact_credentials])
def test_handles_empty_input(spark, operator):
    assert operator(make_documents(spark, [])).isEmpty()


def test_secret_scan_matches_reference_on_sample_data(spark, medium_data):
    expected = []
    for row in pq.read_table(f"{medium_data}/documents.parquet").to_pylist():
        spans = find_high_confidence_spans(row["text"], group=0)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in HIGH_CONFIDENCE_RULES
        )
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    assert values(queries.secret_scan(spark, medium_data)) == sorted(expected)
