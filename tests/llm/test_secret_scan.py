import hashlib
import re

from chargeyard.llm import queries
from chargeyard.llm.secret_scan import scan_secrets
from chargeyard.sources.literals import create_local_df
from tests.llm.corpus import collect_by_doc_id, random_strings

ASSIGN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, corpus_dir):
    # Fragments of fake credentials.
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "Secret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
    ]
    fragments += ["0123456789ab", "QWERTY12", "abc", "token="]
    texts = [
        None,
        "",
        *random_strings(fragments, 400, 25),
        "f" * 500_000,
        "token=abc123 é " * 5000,
    ]
    rows = collect_by_doc_id(queries.report_secrets(spark, corpus_dir(texts)))
    for text, row in zip(texts, rows, strict=True):
        expected = reference_spans(text)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row["spans"].split(","))
        for kind, *_ in RULES:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 5 for kind, *_ in RULES)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    # These credentials are fake.
    shared_secret = "Zq8Lm3Xv7Rt1Nb5Kd9Wf2Hs6"
    single_owner_secret = "Pj4Gy7Tc1Vn8Bx3Mk6Qw9Ze5"
    rows = [
        (n, f"{shared_secret} secret=k3j4h5g6f7", f"owner {n}", "r") for n in range(3)
    ]
    rows += [(n, f"use {single_owner_secret}", "ann", f"r{n}") for n in range(3, 15)]
    rows += [
        (15, "password: changeme", None, None),
        (16, "db://me:u7Tz3pQ9x@host", "bo", "r"),
    ]
    docs = create_local_df(
        spark, rows, "doc_id long, text string, account string, project string"
    )
    fields = ("kind", "verdict", "n_owners", "n_repositories")
    findings = [
        [tuple(span[name] for name in fields) for span in spans]
        for spans in collect_by_doc_id(
            scan_secrets(docs, "project", "account"), "spans"
        )
    ]
    assert findings[:3] == [[("assign", "example", 3, 3)]] * 3
    assert findings[3:15] == [[("opaque", "live", 1, 12)]] * 12
    assert findings[15:] == [
        [("assign", "placeholder", 1, 1)],
        [("issued", "live", 1, 1)],
    ]
