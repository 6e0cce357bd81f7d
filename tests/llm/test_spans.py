"""Spans of personal data and credentials against their plain patterns, on random strings made up for the test."""

from __future__ import annotations

import re
import time

import numpy as np

from silverbook.llm import pii, secrets

PARTS = (
    "a@b.co", "@", "x_y%z@mail-1.example.org.", "10.0.0.1", "256.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559", "+49 (30) 123-45.67",
    "+1", " ", "  ", "-", ".", "é", "\n", "0", "7", "password: hunter22", 'API_KEY = "abc/+=.-9"', "token=", "Secret:short", "AKIA" + "Q7" * 8, "AKIA0", "0123456789abcdef" * 2, "deadbeef", "Z", "passwd", "='",
)  # made up, but for published test card numbers


def random_texts(seed: int, n: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return ["".join(PARTS[i] for i in rng.integers(len(PARTS), size=rng.integers(1, 25))) for _ in range(n)]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_follows_the_patterns():
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    for text in random_texts(1, 4000):
        expected = [(kind, *m.span()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])]
        assert [s for s in pii.find_spans(text) if s[0] in rules] == expected, text


def test_secrets_follow_the_patterns(spark):
    rules = [
        ("""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    texts = [*random_texts(2, 1500), None, ""]
    rows = secrets.secret_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = sorted((m.start(), k, m.end()) for k, (pattern, holds) in enumerate(rules) for m in re.finditer(pattern, texts[r.doc_id] or "") if holds(m))
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind < 3] == expected, texts[r.doc_id]


def test_account_numbers_and_phones_do_not_overlap():
    # A published example account number, in which a local phone number could be seen.
    text = "call the bank: NO93 8601 111 7947"
    assert [(k, text[a:b]) for k, a, b in pii.find_spans(text)] == [("iban", "NO93 8601 111 7947")]


def test_many_finds_take_time_in_proportion():
    def seconds(n: int) -> float:
        text = "call 030 123 4567 or 10.0.0.1; " * n
        start = time.perf_counter()
        assert len(pii.find_spans(text)) == 2 * n
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(32_000) < 16 * max(seconds(8_000), 0.01)
