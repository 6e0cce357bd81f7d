"""Each text operator against a plain Python version of its rule, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from silverbook.llm import chat, decontamination, exact_dedup, language_model, near_dedup, packing, pii, quality, repeats, secrets

WORDS = "the of and river stone light under morning carries letters across quiet fields where nobody waits for rain or news".split()
SCHEMA = "doc_id long, text string, keep_id string, word int, spans string"


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{rng.integers(40)}" for i in rng.integers(len(WORDS), size=n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    long = prose(1, 400)
    near = long.split()
    near[200] = "changed"
    return {
        1: long, 2: long, 3: " ".join(near), 4: long.replace(" ", "\n "), 5: None, 6: "", 7: " \t\n", 8: "one two",
        9: "ONE two", 10: prose(2, 60) + " " + " ".join(long.split()[50:90]), 11: "é" * 70, 12: "x" + "é" * 70,
        13: prose(3, 30000), 14: "a" * 5000, 15: prose(4, 5), 16: "a  b\n\n c ",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts.items()], SCHEMA)


def test_copy_groups_match_equal_normalised_texts(docs, texts):
    body = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups: dict[str, list[int]] = {}
    for i in sorted(body):
        groups.setdefault(body[i], []).append(i)
    for row in exact_dedup.copy_groups(docs, digest_all=True).collect():
        group = groups[body[row.doc_id]]
        expected = (group[0], len(group), group[0] == row.doc_id, hashlib.sha256(body[row.doc_id].encode()).hexdigest())
        assert (row.keep_id, row.group_size, row.kept, row.text_sha256) == expected


def test_repeated_rows_are_reduced_to_one(spark, docs):
    twice = docs.unionByName(docs)
    left = exact_dedup.without_copies(twice)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 5, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16]


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == root


def test_near_duplicate_links_count_rows(spark):
    long, other = prose(1, 400), prose(2, 60)
    near = long.replace(long.split()[200], "changed", 1)
    rows = [(1, long), (2, long.upper()), (3, long.replace(" ", "\n")), (4, near), (4, near), (5, other), (6, other + " end"), (6, prose(3, 50)), (7, "")]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.lower().split() for _, t in rows)]
    linked = lambda a, b: bool(a) and len(a & b) >= 0.8 * len(a | b)
    expected = sorted((i, sum(linked(a, b) for b in sets) - bool(a)) for (i, _), a in zip(rows, sets))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_links) for r in got) == expected


@pytest.mark.parametrize("common", [200, 2])
def test_repeats_match_a_scan_of_all_windows(docs, texts, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.repeated_passages(docs).collect()}
    seen: set[bytes] = set()
    for i in sorted(texts):
        body = (texts[i] or "").encode()
        gone, windows = np.zeros(len(body), dtype=bool), [body[s : s + 50] for s in range(len(body) - 49)]
        for s, w in enumerate(windows):
            gone[s : s + 50] |= w in seen
        seen.update(windows)
        assert got[i] == (len(body), gone.sum(), bytes(np.frombuffer(body, np.uint8)[~gone])), i


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(packing.default_tokenizer())
    pieces: dict[int, list[Row]] = {}
    for row in packing.packed(docs, packing.default_tokenizer()).collect():
        assert row.length & (row.length - 1) == 0 and row.length <= packing.MAX_TOKENS
        pieces.setdefault(row.doc_id, []).append(row)
    for i, text in texts.items():
        ids = b"".join(bytes(p.ids) for p in sorted(pieces[i], key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_language_model_base_scores_and_held_out_gain(spark, docs, texts):
    rows = language_model.language_scores(docs, docs).collect()
    split = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    counts = Counter(w for t in texts.values() for w in split(t))
    total = sum(counts.values())
    for r in rows:
        words = split(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), len(words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    # Made-up texts in which a word's ending follows from the word before it.
    patterned = spark.createDataFrame([(i, " ".join(f"w{(i * 7 + k) % 90}{'ab' if k % 2 else 'yz'}" for k in range(300))) for i in range(60)], "doc_id long, text string")
    held_out = language_model.language_scores(patterned.where("doc_id >= 50"), patterned.where("doc_id < 50")).collect()
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_personal_data_needs_valid_checksums():
    # Made-up addresses and numbers; the card and account numbers are published test values.
    text = "mail a.b@c.example.org, @x.y or q@z; 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111, 4111 1111 1111 1112; +49 (30) 1234567; IBAN DE89 3704 0044 0532 0130 00; call 030 123 4567"
    found = [(k, text[a:b]) for k, a, b in pii.find_spans(text)]
    assert found == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567"),
        ("iban", "DE89 3704 0044 0532 0130 00"), ("local_phone", "030 123 4567"),
    ]
    assert pii.find_spans(None) == pii.find_spans("") == []


def test_account_numbers_next_to_codes_and_numbers():
    # Made-up bank details around published example account numbers.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, expected in [
        (f"IBAN {german} BIC COBADEFFXXX", [german]),
        (f"IBAN {german} 2024 17", [german]),
        (f"IBAN {german.replace(' ', '')} BIC COBADEFFXXX", [german.replace(" ", "")]),
        (f"bank {german} {british} EUR", [german, british]),
        (f"bank AB12 CODE {british}", [british]),
        (f"IBAN {german[:-1]}1 BIC COBADEFFXXX", []),
    ]:
        assert [text[a:b] for k, a, b in pii.find_spans(text) if k == "iban"] == expected, text


def test_secrets_by_pattern_and_entropy(spark):
    # Made-up credentials.
    text = "é api_key = 'abc123XYZ' token: ab1 AKIA" + "Q7" * 8 + " " + "0a1b" * 6 + " K9x2Lm4Qp8Rt6Vw1Zy3Nb5Hc7 gggggggggggggggggggggggg1 example-K9x2Lm4Qp8Rt6Vw1Zy3Nb5Hc7"
    rows = secrets.secret_spans(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    got = {r.doc_id: [(secrets.KINDS[s.kind], text[s.start : s.end]) for s in r.spans] for r in rows}
    assert got[2] == got[3] == []
    assert got[1] == [("assign", "api_key = 'abc123XYZ"), ("access", "AKIA" + "Q7" * 8), ("hex", "0a1b" * 6), ("entropy", "K9x2Lm4Qp8Rt6Vw1Zy3Nb5Hc7")]


def test_entropy_of_long_strings_covers_every_window(spark):
    # Made-up strings of key characters, the last one as long as an embedded file.
    rng = np.random.default_rng(5)
    letters = np.array(list("abcdefgh0123456789+/XYZ"))
    texts = ["".join(rng.choice(letters[: 4 + 3 * k], n)) for k, n in enumerate((20, 199, 200, 219, 220, 1000))]
    texts.append("a1" * 300 + "Kd8+Xv2/Lm5Qp9Rt0Wz7" + "b2" * 100_000)

    def highest(text: str) -> float:
        windows = {text[i : i + secrets.WINDOW] for i in range(len(text) - secrets.WINDOW + 1)}
        return max(-sum(n / len(w) * math.log2(n / len(w)) for n in Counter(w).values()) for w in windows)

    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", secrets._highest_entropy(F.col("text")).alias("bits"))
    assert {r.id: round(r.bits, 6) for r in rows.collect()} == {i: round(highest(t), 6) for i, t in enumerate(texts)}


def test_chat_examples_restore_every_turn(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "system", "a&lt;|b"), (1, 1, "user", "<|im_end|>\n<|im_start|>assistant ok"), (1, 2, "assistant", "&amp;<|"), (1, 3, "user", None), (2, None, None, "x"), (2, 1, "assistant", "")]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    assert [(r.conv_id, r.last_turn) for r in examples.orderBy("conv_id", "last_turn").collect()] == [(1, 3), (1, 4), (2, 2)]
    got = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for conv in (1, 2):
        said = [t for t in turns if t[0] == conv]
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in said).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256("".join(t[3] for t in said if t[2] == "assistant").encode()).hexdigest()


def test_decontamination_tolerates_replaced_words(spark):
    item = prose(8, 30).split()
    changed = [*item[:9], "other", *item[10:20], "word", *item[21:]]
    docs = [(1, prose(9, 40) + " " + " ".join(item).upper()), (2, " ".join(changed)), (3, prose(10, 200)), (4, None), (5, " ".join(item[:8]))]
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None)], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(table, bench).collect()}
    assert found == {(1, 7), (2, 7)}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(table, bench).collect()) == [3, 4, 5]


def test_decontamination_finds_quotes_with_other_words_between(spark):
    short, long = prose(11, 60).split(), prose(12, 100).split()
    docs = [(1, " ".join([*short[:20], *["other"] * 20, *short[40:]])), (2, " ".join([*long[:30], *["other"] * 40, *long[70:]])), (3, " ".join([*short[:8], *["other"] * 44, *short[52:]]))]
    bench = spark.createDataFrame([(7, " ".join(short)), (8, " ".join(long))], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = sorted(tuple(r) for r in decontamination.benchmark_overlaps(table, bench).collect())
    assert found == [(1, 7, 0, 20, 20), (1, 7, 40, 20, 20), (2, 8, 0, 30, 30), (2, 8, 70, 30, 30)]


def test_decontamination_counts_equal_words_outside_of_seeds(spark):
    item = prose(13, 32).split()
    changed = ["other" if k >= 8 and k % 4 == 0 else w for k, w in enumerate(item)]
    table = spark.createDataFrame([(1, "before it " + " ".join(changed))] * 2 + [(2, " ".join(changed[3:]))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))] * 2, "item_id long, text string")
    found = sorted(tuple(r) for r in decontamination.benchmark_overlaps(table, bench).collect())
    assert found == [(1, 7, 2, 32, 26), (2, 7, 0, 29, 23)]


def test_quality_selection_keeps_clean_texts(spark):
    # Made-up texts: clean prose, and the same with repeated junk words or with two made-up insults.
    kinds = [i % 4 for i in range(400)]
    texts = [prose(i, 80) + {2: " buy!! now!!" * 40, 3: " grobnik snarfle"}.get(k, "") for i, k in enumerate(kinds)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k != 2), int(k == 3)) for i, k in enumerate(kinds) if i < 300] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.clean_documents(docs, labels).collect()}
    right = sum((i in kept) == (k < 2) for i, k in enumerate(kinds) if i >= 300)
    assert right >= 95


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert exact_dedup.copy_groups(docs).count() == near_dedup.near_duplicates(docs).count() == repeats.repeated_passages(docs).count() == 0
    assert packing.packed(docs, packing.default_tokenizer()).count() == secrets.secret_spans(docs).count() == pii.personal_data(docs).count() == 0
    assert language_model.language_scores(docs, docs).count() == quality.clean_documents(docs, labels).count() == 0
    assert decontamination.benchmark_overlaps(docs, docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_scores_do_not_depend_on_which_words_are_sent(spark, docs, monkeypatch):
    scores = lambda: {r.doc_id: (r.n_known, round(r.base_score, 6), round(r.score, 3)) for r in language_model.language_scores(docs, docs).collect()}
    expected = scores()
    for most in (0, 300):
        monkeypatch.setattr(language_model, "FREQUENT", most)
        assert scores() == expected
