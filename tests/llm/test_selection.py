"""Line labels, target resampling and hard negatives against plain Python versions, on rows made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from silverbook.llm import hard_negatives, line_quality, target_resampling
from tests.llm.test_operators import SCHEMA, prose

LINE = "A plain sentence about stones and rivers, letters and rain."


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    passage = prose(1, 12)
    return {
        1: "\n".join([LINE, prose(2, 30), LINE, "", " ", LINE]), 2: None, 3: "", 4: " \n\t\n", 5: "é" * 30 + " über", 6: prose(3, 20000).replace("river", "ri\nver"),
        7: f"{passage}\nsomething else\n{passage} and {passage}", 8: "same " * 40, 9: prose(4, 19), 10: prose(4, 20), 11: "#tag | $5 & <b> 100% *x*", 12: "\n".join(["x"] * 3000),
        13: prose(5, 60).upper(), 14: prose(5, 60), 15: "a-b_c.d 1e5\x00f",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves, and one row twice."""
    rows = [(i, t, "x", 1, "y") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_line_measures_match_a_plain_count(docs, texts):
    rows = line_quality.line_quality(docs, line_quality.ALL_CONTENT).collect()
    assert sorted(r.doc_id for r in rows) == sorted([1, *texts])
    for r in rows:
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        filled = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        measures = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures, r.doc_id
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (r.base_failed, r.kept, r.content_words, r.boilerplate) == (failed, not failed, len(words), [])


def test_decoding_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(3)
    field = line_quality.LineField(rng.normal(size=13) * 2, rng.normal(size=(2, 2)))
    texts = ["\n".join(prose(10 * n + k, int(rng.integers(9))) for k in range(n)) for n in (1, 7, 3, 5)]
    lines = line_quality.Lines(pa.array(texts))
    scores, labels = lines.features() @ field.look, field.decode(lines)
    for a, b in zip(lines.first, lines.first[1:]):
        total = lambda y: sum(s for s, v in zip(scores[a:b], y) if v) + sum(field.step[p, q] for p, q in zip(y, y[1:]))
        assert tuple(labels[a:b].astype(int)) == max(itertools.product((0, 1), repeat=b - a), key=total)


def test_line_labels_tell_junk_from_content(spark):
    # Made-up texts: sentences, and lines of shouted or marked words; half of them are labelled.
    def text(i: int) -> str:
        lines = [" ".join(prose(1000 * i + k, 12).split()).capitalize() + "." for k in range(6)]
        return "\n".join(lines if i % 2 else [" ".join(w.upper() + "!!" for w in line.split()) for line in lines])

    docs = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (3, None)], "doc_id long, quality int")
    field = line_quality.learn_field(docs, labels)
    kept = {r.doc_id: r.kept for r in line_quality.line_quality(docs, field).collect()}
    assert sum(kept[i] == bool(i % 2) for i in range(100, 200)) >= 98
    mixed = spark.createDataFrame([(1, "\n".join([text(1), text(2), text(3)]))], "doc_id long, text string")
    assert line_quality.line_quality(mixed, field).first().boilerplate == [6, 7, 8, 9, 10, 11]


def test_resampling_matches_a_plain_version(spark, docs, texts):
    targets = [prose(5, 40), None, "", prose(6, 50)]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    rows = target_resampling.resampled(docs, target, percent=40).collect()

    def words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def buckets(text: str | None) -> list[int]:
        w = words(text)
        return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    everyone = [1, *texts]
    raw, wanted = Counter(b for i in everyone for b in buckets(texts[i])), Counter(b for t in targets for b in buckets(t))
    s, t = raw.total(), wanted.total()
    expected = []
    for i in everyone:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((raw[b] + 1) * (t + 10000)))) for b in buckets(texts[i]))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected.append((i, len(buckets(texts[i])), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in expected if len(words(texts[r[0]])) >= 20), key=lambda r: (-r[3], r[0]))
    drawn = able[: 40 * len(able) // 100]
    assert sorted((r.doc_id, r.n_features, r.weight, r.score) for r in rows) == sorted(expected)
    assert [(r.doc_id, r.n_features, r.weight, r.score) for r in sorted((r for r in rows if r.rank), key=lambda r: r.rank)] == drawn


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    # Small blocks, so that anchors and rows meet in many of them; whole coordinates give many ties.
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    rng = np.random.default_rng(9)
    centres = rng.integers(-3, 4, (4, 20))
    vectors = {i: (int(rng.integers(3)), (centres[i % 4] + rng.integers(-1, 2, 20)).astype(float).tolist()) for i in range(240)}
    vectors |= {i: vectors[0] for i in range(240, 300)}
    vectors |= {300: (1, [0.0] * 20), 301: (2, [5.0, 1.0]), 302: (9, [1.0] * 20), 303: (1, [])}
    odd = [(304, None, [1.0]), (305, 1, None), (306, 1, [1.0, None]), (307, 1, [float("nan")] * 20), (308, 1, [float("-inf")] * 20), (None, 1, [1.0])]
    rows = [(i, label, v, "x", 0) for i, (label, v) in vectors.items()]
    table = spark.createDataFrame([*rows, rows[0], *((*r, "x", 0) for r in odd)], "vec_id long, label int, embedding array<float>, v string, rank int")
    got = sorted(tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect())

    full = {i: np.array((v + [0.0] * 20)[:20]) * 256 for i, (_, v) in vectors.items()}
    expected = []
    for a in range(0, 304, 5):
        score = {i: int(v @ full[a]) for i, v in full.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and vectors[i][0] == vectors[a][0]][:5]:
            band = [i for i in order if vectors[i][0] != vectors[a][0] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            expected += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(band[:3])]
    assert got == sorted(expected)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert line_quality.line_quality(docs, line_quality.learn_field(docs, labels)).count() == 0
    assert target_resampling.resampled(docs, docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0).count() == 0
