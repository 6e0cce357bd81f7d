"""Personal data: patterns propose spans, checksums confirm them, context words weigh in.

E-mail addresses, IP addresses, payment cards (Luhn) and international phone
numbers are reported wherever their pattern and checksum agree. Account
numbers (IBAN, mod 97) and national phone numbers are weaker evidence: each
starts with a score, words nearby raise or lower it, and only those that reach
``LEAST_SCORE`` are reported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.wordhash import slices
from silverbook.session import ship_package
from silverbook.sources.landed import read_table

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone")
LEAST_SCORE = 0.6
CONTEXT_CHARS = 40

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{2,4}){3,8}\b")
#: Length of an account number by country.
_IBAN_LENGTHS = {
    c[:2]: int(c[2:])
    for c in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 "
        "FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 "
        "MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 "
        "SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
    ).split()
}
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?0?[0-9]{2,4}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{3,4}(?![0-9])")
_FOR = {
    "iban": re.compile(r"iban|account|konto|cuenta|compte|bank", re.I),
    "local_phone": re.compile(r"phone|call|mobile|telefon|tel\b|teléfono|téléphone|fax", re.I),
}
_AGAINST = re.compile(r"example|invoice|order|isbn|version|serial", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def mod_97(iban: str) -> bool:
    """Whether the account number has valid check digits (ISO 7064)."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = at
        if domain:
            while start > last and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
                start -= 1
            if start < at:
                last = domain.end()
                yield start, last
        at = text.find("@", domain.end() if domain and start < at else at + 1)


def _ibans(text: str, free: Callable[[int, int], bool]) -> Iterator[tuple[int, int]]:
    """Account numbers, also where capitalised words or numbers stand next to them.

    The pattern takes in such neighbours, so every word end within a match is
    tried: first the one that gives the country's length, then the longest.
    """
    match = _IBAN.search(text)
    while match:
        start, found = match.start(), None
        ends = [(len(match[0][:n].replace(" ", "")), start + n) for n in range(15, len(match[0]) + 1) if match[0][n : n + 1] in ("", " ") and match[0][n - 1] != " "]
        for size, end in sorted(ends, key=lambda e: (e[0] != _IBAN_LENGTHS.get(match[0][:2]), -e[0])):
            if 15 <= size <= 34 and mod_97(text[start:end].replace(" ", "")) and _score(text, start, end, "iban", 0.8) >= LEAST_SCORE and free(start, end):
                found = end
                yield start, end
                break
        match = _IBAN.search(text, found or start + 1)


def _score(text: str, start: int, end: int, kind: str, score: float) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    return score + 0.4 * bool(_FOR[kind].search(near)) - 0.4 * bool(_AGAINST.search(near))


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, in code points, by kind as in ``KINDS``, then start."""
    if not text:
        return []
    spans = [("email", *s) for s in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    if "." in text:
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    taken = bytearray(len(text))  # 1 for each character of a span
    for _, start, end in spans:
        taken[start:end] = b"\1" * (end - start)
    free = lambda start, end: taken.find(1, start, end) < 0
    for start, end in _ibans(text, free):
        taken[start:end] = b"\1" * (end - start)
        spans.append(("iban", start, end))
    for m in _LOCAL_PHONE.finditer(text):
        if free(*m.span()) and _score(text, *m.span(), "local_phone", 0.3) >= LEAST_SCORE:
            spans.append(("local_phone", *m.span()))
    return spans


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` is an array of ``kind, start, end``.

    Null and empty texts have no spans. Repeated rows are each reported.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches):
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, span)], names=["doc_id", "spans"])

    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts by kind, all spans, and a digest of the certain ones."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    certain = F.filter("spans", lambda s: s.kind.isin(*KINDS[:4]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(joined(certain), 256).alias("base_sha256"), joined("spans").alias("spans")
    )
