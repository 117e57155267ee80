"""Test PII detection and redaction. All addresses and numbers are fake."""

import hashlib
import re

from chargeyard.llm import queries
from chargeyard.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import make_documents, collect_by_doc_id, random_strings


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        16 <= len(weighted) <= 19
        and sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def test_seed_spans_match_reference_regexes(spark, corpus_dir):
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "+1",
        " ",
        "-",
        "255.",
        "256.",
        "0001.",
        "7",
        "(",
        "😀",
        "﻿",
    ]
    fragments += ["4111 1111 1111 1111", "1234", "x@y.z", "_", "\n", "1.2.3.4"]
    texts = [None, "", *random_strings(fragments, 1500, 14)]
    rows = collect_by_doc_id(queries.report_personal_data(spark, corpus_dir(texts)))
    for text, row in zip(texts, rows, strict=True):
        expected = []
        for kind, (pattern, is_valid) in RULES.items():
            matches = [
                match
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            expected += [f"{kind}:{match.start()}:{match.end()}" for match in matches]
            assert row[f"n_{kind}"] == len(matches), text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row["spans"].split(","))
    assert all(sum(row[f"n_{kind}"] for row in rows) > 20 for kind in RULES)


def test_bootstrapping_learns_new_patterns_across_passes(spark):
    seed_texts = [f"Call me on +1 202 555 01{n:02d} today" for n in range(40)]
    seed_texts += [f"Write to user{n}@example.org" for n in range(9)]
    local_phone_texts = [
        f"Call me on 555-01{n:02d} today. Fax: 555-01{n:02d}" for n in range(10)
    ]
    other_texts = [
        "Fax: 555 9999",
        "Write to ann [at] example [dot] org",
        "Order number 555-7777 left",
    ]
    docs = make_documents(spark, [*other_texts, *local_phone_texts, *seed_texts])

    def collect_learned_spans(config: BootstrapConfig) -> list[list[tuple]]:
        return [
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["learned"]
            ]
            for spans in collect_by_doc_id(find_personal_data(docs, config), "spans")[
                :4
            ]
        ]

    first_pass = [[], [("email", 9, 35)], [], [("phone", 11, 19), ("phone", 32, 40)]]
    assert (
        collect_learned_spans(BootstrapConfig(max_passes=1, min_confidence=0.6))
        == first_pass
    )
    assert collect_learned_spans(BootstrapConfig(min_confidence=0.6)) == [
        [("phone", 5, 13)],
        *first_pass[1:],
    ]


def test_redacts_adjacent_numbers_separately(spark):
    cases = {
        "4111111111111111 5555555555554444": "[CARD] [CARD]",
        "4111 1111 1111 1111 5555-5555-5555-4444.": "[CARD] [CARD].",
        "4111111111111112 5555555555554444": "4111111111111112 [CARD]",
        "+1 (202) 555-0147 4111111111111111": "[PHONE] [CARD]",
        "+1 (202) 555-0147 192.0.2.200": "[PHONE] [IP]",
        "1990 1991 1992 1993 1994 1995 1996 1997": "1990 1991 1992 1993 1994 1995 1996 1997",
    }
    assert collect_by_doc_id(
        redact_personal_data(make_documents(spark, cases)), "text"
    ) == list(cases.values())


def test_redaction_handles_overlaps_unicode_and_long_input(spark):
    cases = {
        "😀 a@b.co﻿ é 10.0.0.1.": "😀 [EMAIL]﻿ é [IP].",
        "﻿me@10.0.0.1 x": "﻿[EMAIL] x",
        "nothing here": "nothing here",
        "": "",
        None: None,
        "a" * 300_000 + " " + "1" * 300_000: "a" * 300_000 + " " + "1" * 300_000,
        "x@y" + ".z" * 50_000: "[EMAIL]",
        "é a@b.co " * 10_000: "é [EMAIL] " * 10_000,
    }
    assert collect_by_doc_id(
        redact_personal_data(make_documents(spark, cases)), "text"
    ) == list(cases.values())
