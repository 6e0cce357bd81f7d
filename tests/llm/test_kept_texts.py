"""What a pipeline must not lose: unique texts under repeated ids, and every token of a kept text."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

from silverbook.llm import exact_dedup, near_dedup, packing
from tests.llm.test_operators import prose

SCHEMA = "doc_id long, text string, of string, row int, near_copy int, text_sha256 string"


def test_unique_texts_survive_repeated_ids(spark):
    rows = [(1, "same  text"), (2, "same text"), (2, "a unique text"), (2, "a unique\ntext"), (3, None), (3, ""), (None, "same text"), (None, "nobody's"), (None, "nobody's"), (4, None)]
    docs = spark.createDataFrame([(*r, "x", 1, 2, "y") for r in rows], SCHEMA)
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    kept = sorted(((r.doc_id, " ".join((r.text or "").split())) for r in left.collect()), key=str)
    assert kept == sorted([(1, "same text"), (2, "a unique text"), (3, ""), (None, "nobody's")], key=str)


def test_one_near_copy_stays_whatever_its_id(spark):
    long, other = prose(1, 400), prose(2, 60)
    near = long.replace(long.split()[200], "changed", 1)
    rows = [(5, long), (4, near), (4, other), (6, other.upper()), (6, prose(3, 50)), (None, near), (7, None), (8, ""), (9, prose(4, 3))]
    docs = spark.createDataFrame([(*r, "x", 1, 2, "y") for r in rows], SCHEMA)
    left = near_dedup.one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in left.collect()) == sorted([(4, near), (4, other), (6, prose(3, 50)), (7, ""), (8, ""), (9, prose(4, 3))])


def test_sequences_decode_to_the_texts(spark):
    tokenizer = Tokenizer.from_str(packing.default_tokenizer())
    texts = ["a <|endoftext|> b", "<|endoftext|>", " <|endoftext|><|endoftext|>\n x", "<|endoftext", prose(7, 5000) + "  <|endoftext|>é", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = packing.written_by_length(packing.packed(docs, packing.default_tokenizer()))
    assert {"length=2048", "length=1"} <= {part for f in stored.inputFiles() for part in f.split("/")}
    pieces: dict[int, list] = {}
    for r in stored.orderBy("doc_id", "start").collect():
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    for i, text in enumerate(texts):
        assert pieces[i] == [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert tokenizer.decode(pieces[i][:-1], skip_special_tokens=False) == text
