"""The corpus pipeline's output is token ids that decode to whole texts of its input."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from silverbook.llm.packing import END_ID, default_tokenizer
from silverbook.sources.landed import read_table


def test_output_decodes_to_kept_texts(spark, small_dir):
    tokenizer = Tokenizer.from_str(default_tokenizer())
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    ids: dict[int, list[int]] = {}
    for r in corpus_pipeline.run(spark, small_dir).orderBy("doc_id", "start").collect():
        assert r.start == len(ids.setdefault(r.doc_id, [])) and len(r.ids) == 4 * r.length
        ids[r.doc_id].extend(np.frombuffer(r.ids, "<u4").tolist())
    assert 0 < len(ids) < len(texts)
    for doc_id, found in ids.items():
        assert found[-1] == END_ID and tokenizer.decode(found[:-1]) == texts[doc_id]
    kept = [" ".join(texts[i].split()) for i in ids]
    assert len(set(kept)) == len(kept)
