"""Packing tokens into training sequences by power-of-two decomposition.

A document of n tokens is cut into as many full sequences as fit and, for the
rest, one piece for each bit of its binary length. Every piece is a sequence
of its own: none crosses documents and none needs padding. Batches are built
from the pieces of one length, so ``written_by_length`` stores each length in a
folder of its own.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.storage import written
from silverbook.llm.wordhash import slices
from silverbook.session import ship_package
from silverbook.sources.landed import read_table

MAX_TOKENS = 2048
END_ID = 1
KNOWN_WORDS = 1_000_000  # words whose ids a worker remembers
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"

_UNEVEN_SPACE = re.compile(r" \s|\s ")
_EVEN_SPACE = re.compile(r"(?<=\S) (?=\S)")
_encoders: dict[str, WordEncoder] = {}


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    """Byte-level BPE of whole texts, word by word.

    The tokenizer never merges across a single space between two other
    characters, and the space belongs to the word behind it. Words repeat, so
    their ids are remembered, as little-endian 32-bit integers. The string of a
    special token is that token's single id.
    """

    def __init__(self, content: str):
        import tiktoken

        parsed, letters = json.loads(content), _byte_letters()
        special = {t["content"]: array("I", [t["id"]]).tobytes() for t in parsed.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if piece not in special}
        self._ids = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}
        self._special = special
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def encode(self, text: str) -> bytes:
        """The ids of ``text``; those of an empty text are none."""
        if self._cut is None or not self._cut.search(text):
            return self._plain(text)
        return b"".join(self._special.get(part) or self._plain(part) for part in self._cut.split(text))

    def _plain(self, text: str) -> bytes:
        first, *words = _EVEN_SPACE.split(text) if _UNEVEN_SPACE.search(text) else text.split(" ")
        known, ids = self._known, self._ids
        found = [array("I", ids(first)).tobytes()]
        for word in words:
            piece = known.get(word)
            if piece is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                piece = known[word] = array("I", ids(" " + word)).tobytes()
            found.append(piece)
        return b"".join(found)


def encoder(content: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process."""
    if content not in _encoders:
        _encoders[content] = WordEncoder(content)
    return _encoders[content]


def piece_lengths(n: int, most: int = MAX_TOKENS) -> list[int]:
    """Lengths of the pieces of ``n`` tokens: full sequences, then descending powers of two."""
    rest = n % most
    return [most] * (n // most) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def packed(docs: DataFrame, tokenizer_json: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all texts: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    ``tokenizer_json`` is the content of a tokenizer file. Each text ends with
    the id 1, so a null or empty text is one piece of one token. ``ids`` holds
    little-endian unsigned 32-bit ids. Rows that repeat an id are packed each
    on their own; equal rows give equal pieces with different sequence ids.
    """
    end = np.array([END_ID], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        for batch in slices(batches):
            rows = []
            for key, body in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids, at = encode(body or "") + end, 0
                for length in piece_lengths(len(ids) // 4):
                    rows.append((key, at, length, len(ids) // 4, ids[4 * at : 4 * (at + length)]))
                    at += length
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(pieces, PIECES).withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )


def written_by_length(pieces: DataFrame) -> DataFrame:
    """Write the sequences so that each length, a power of two, is a folder of its own; read them back."""
    return written(pieces, "sequences", partition_by="length").select(pieces.columns)


def default_tokenizer() -> str:
    """The content of ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all ``documents``: where each piece begins, how long it is, and a checksum of its ids."""
    return packed(read_table(spark, data_dir, "documents"), default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
