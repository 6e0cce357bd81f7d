"""Passages that repeat across documents, byte for byte.

A passage is removed from a document when its 50-byte windows also start in a
document with a smaller id. Sorting all suffixes of a corpus takes as many rounds
as its longest text has bytes, so only short pieces that can repeat are sorted:

1. Each window names one of its 20-byte seeds as its anchor, always the same for
   equal windows. An anchor that occurs in one document only rules its windows out.
2. Pieces of text around each shared anchor meet in one task and are lined up at
   the anchor. Their suffixes are sorted column by column: each round puts one
   symbol in front of every piece and updates the order of the collection and the
   lengths of common prefixes. Neighbours with 50 common bytes are equal windows.
3. Anchors found almost everywhere, as in a licence line, would bring too many
   pieces together. Their windows are compared by hash instead, each once per block.

Documents travel in compressed blocks of about half a megabyte. A text equal to that
of a smaller id goes as a whole, without a look at its windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.storage import written
from silverbook.llm.wordhash import TextSlice, mix, slices
from silverbook.session import ship_package
from silverbook.sources.landed import read_table

WINDOW, SEED = 50, 20
REACH = WINDOW - SEED  # bytes between the first and last place of a seed in a window
BLOCK_BYTES = 1 << 19
COMMON = 200  # blocks with an anchor from which on its windows are compared by hash
_NO_ID = np.iinfo(np.int64).max
_LOW = np.uint64(0xFFFFFFFF)


def _compressed(raw: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=7).compress(raw, asbytes=True)


def _blocks(docs: DataFrame) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=BLOCK_BYTES):
            body = TextSlice(batch.column("text"))
            raw = body.bytes.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([body.offsets], pa.list_(pa.int64())),
                    pa.array([[hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in pairwise(body.offsets)]], pa.list_(pa.binary())),
                    pa.array([_compressed(raw)], pa.binary()),
                ],
                names=["ids", "offsets", "digests", "body"],
            )

    rows = docs.mapInArrow(pack, "ids array<long>, offsets array<long>, digests array<binary>, body binary")
    return written(rows.withColumn("block", F.monotonically_increasing_id()), "blocks")


def _whole_copies(blocks: DataFrame) -> DataFrame:
    """``block, copies``: places in the block of texts that equal one with a smaller id."""
    texts = blocks.select("block", F.posexplode(F.arrays_zip("ids", "digests")).alias("place", "text")).select(
        "block", "place", F.coalesce("text.ids", F.lit(_NO_ID)).alias("id"), F.col("text.digests").alias("digest")
    )
    first = texts.groupBy("digest").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    return texts.join(first, "digest").where("id > least").groupBy("block").agg(F.collect_list("place").alias("copies"))


class Block:
    """The texts of a block, their windows and anchors."""

    def __init__(self, row: dict):
        offsets = np.array(row["offsets"], dtype=np.int64)
        raw = pa.decompress(row["body"], int(offsets[-1]), "zstd") if offsets[-1] else pa.py_buffer(b"")
        self.text = TextSlice(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), raw))
        self.offsets, self.bytes, self.shown = offsets, self.text.bytes, row["ids"]
        self.ids = np.array([_NO_ID if i is None else i for i in row["ids"]], dtype=np.int64)
        self.copied = np.zeros(len(self.ids), dtype=bool)
        self.copied[row.get("copies") or []] = True
        starts = np.arange(max(0, len(self.bytes) - WINDOW + 1))
        self.owner = np.repeat(np.arange(len(self.ids)), np.diff(offsets))[: len(starts)]
        self.starts = starts[starts + WINDOW <= offsets[1:][self.owner]] if len(starts) else starts

    def anchored(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First and last window of each run with one anchor, the place of the anchor and its hash."""
        if not len(self.starts):
            none = np.empty(0, dtype=np.int64)
            return none, none, none, none.view(np.uint64)
        places = np.arange(len(self.bytes) - SEED + 1)
        seeds = self.text.range_hashes(places, places + SEED)
        least = seeds & ~_LOW | places.astype(np.uint64)
        width = 1
        while width < REACH + 1:  # the smallest of ever wider ranges of seeds
            step = min(width, REACH + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least[self.starts] & _LOW).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        last = np.append(first[1:], len(anchor)) - 1
        return self.starts[first], self.starts[last], anchor[first], mix(seeds[anchor[first]])


def _by_part(part: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that has members, with their places in order."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(bounds)):
        yield int(k), order[bounds[k] : bounds[k + 1]]


def _equal_windows(pieces: np.ndarray, first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each piece, a bit per column where its window also starts in a piece with a smaller id.

    ``pieces`` has one row per piece, lined up at the anchor; the windows of a
    piece start in the columns ``first`` to ``last``.
    """
    n, columns = pieces.shape
    order, common = np.arange(n), np.zeros(n + 1, dtype=np.uint8)
    found = np.zeros(n, dtype=np.uint32)
    for column in range(columns - 1, -1, -1):
        symbols = pieces[order, column]
        moved = np.argsort(symbols, kind="stable")
        pairs = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        prefix = np.zeros(n + 1, dtype=np.uint8)
        if n > 1:
            same = symbols[moved[1:]] == symbols[moved[:-1]]
            prefix[1:n] = np.where(same, np.minimum.reduceat(common, pairs)[::2] + 1, 0)
        order, common = order[moved], prefix
        if column <= REACH:
            group = np.cumsum(common[:n] < WINDOW) - 1
            real = (first[order] <= column) & (column <= last[order])
            owner = np.where(real, ids[order], _NO_ID)
            least = np.minimum.reduceat(owner, np.flatnonzero(common[:n] < WINDOW))
            found[order[real & (least[group] < owner)]] |= np.uint32(1 << column)
    return found


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` is the text without repeats, as UTF-8 bytes.

    A byte is removed when a 50-byte string that covers it also starts in a
    document with a smaller id. Null texts are empty; texts of less than 50
    bytes are kept. Rows that share an id don't remove each other's passages. A
    null id counts as the largest. ``spark.sql.shuffle.partitions`` should grow
    with the corpus, since each of as many parts is sorted in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = _blocks(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")))
    part_of = lambda h: ((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = Block(row)
            first, _, _, anchor = block.anchored()
            seen = np.unique(np.stack([anchor, block.owner[first].astype(np.uint64)], axis=1), axis=0)[:, 0] if len(first) else anchor
            turn = np.concatenate([[0], np.cumsum(seen[1:] != seen[:-1])]) if len(seen) else np.empty(0)
            twice = np.arange(len(seen)) - np.searchsorted(turn, turn) < 2  # twice is enough to show that documents share it
            seen = seen[twice]
            out = [(k, row["block"], (seen[at] & _LOW).astype(np.uint32).tobytes()) for k, at in _by_part(part_of(seen), parts)]
            yield pa.RecordBatch.from_pylist([dict(zip(("part", "block", "anchors"), o)) for o in out], pa.schema([("part", pa.int32()), ("block", pa.int64()), ("anchors", pa.binary())]))

    def answer(group: pa.Table) -> pa.Table:
        asked = [np.frombuffer(a, dtype=np.uint32) for a in group.column("anchors").to_pylist()]
        _, turn, count = np.unique(np.concatenate(asked), return_inverse=True, return_counts=True)
        count = np.split(count[turn], np.cumsum([len(a) for a in asked])[:-1])
        part = np.uint64(group.column("part")[0].as_py()) << np.uint64(32)
        chosen = lambda least: pa.array([(np.unique(a[c >= least]) | part).tobytes() for a, c in zip(asked, count)], pa.binary())
        return pa.table({"block": group.column("block"), "shared": chosen(2), "common": chosen(COMMON)})

    asked = blocks.mapInArrow(ask, "part int, block long, anchors binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block long, shared binary, common binary")
    known = answers.groupBy("block").agg(F.collect_list("shared").alias("shared"), F.collect_list("common").alias("common"))
    copies = _whole_copies(blocks)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = ("at", "first", "size", "id", "bytes", "windows", "window_ids")
        schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), *((k, pa.binary()) for k in kinds)])
        for row in (r for b in batches for r in b.to_pylist()):
            block = Block(row)
            first, last, place, anchor = block.anchored()
            part = part_of(anchor)
            name = anchor & _LOW | part.astype(np.uint64) << np.uint64(32)
            fresh = ~block.copied[block.owner[first]]
            common = fresh & np.isin(name, np.frombuffer(b"".join(row["common"]), dtype=np.uint64))
            shared = fresh & np.isin(name, np.frombuffer(b"".join(row["shared"]), dtype=np.uint64)) & ~common
            out = {}
            pieces = np.flatnonzero(shared)
            for k, at in _by_part(part[pieces], parts):
                at = pieces[at]
                size = last[at] - first[at] + WINDOW
                inside = np.arange(size.sum()) + np.repeat(first[at] - np.cumsum(size) + size, size)
                out[k] = {
                    "at": first[at].astype(np.int32).tobytes(),
                    "first": (first[at] - place[at] + REACH).astype(np.uint8).tobytes(),
                    "size": size.astype(np.uint8).tobytes(),
                    "id": block.ids[block.owner[first[at]]].tobytes(),
                    "bytes": _compressed(block.bytes[inside].tobytes()),
                }
            size = (last - first + 1)[common]
            start = np.arange(size.sum()) + np.repeat(first[common] - np.cumsum(size) + size, size)
            window = block.text.range_hashes(start, start + WINDOW)
            window, turn = np.unique(window, return_inverse=True)
            least = np.full(len(window), _NO_ID)
            np.minimum.at(least, turn, block.ids[block.owner[start]])
            for k, at in _by_part(part_of(window), parts):
                out.setdefault(k, {}).update(windows=window[at].tobytes(), window_ids=least[at].tobytes())
            yield pa.RecordBatch.from_pylist([{"part": k, "block": row["block"]} | {x: v.get(x, b"") for x in kinds} for k, v in out.items()], schema)

    def compare(group: pa.Table) -> pa.Table:
        joined = lambda name, kind: np.frombuffer(b"".join(group.column(name).to_pylist()), dtype=kind)
        counts = [len(a) // 4 for a in group.column("at").to_pylist()]
        at, first, size, ids = joined("at", np.int32), joined("first", np.uint8), joined("size", np.uint8), joined("id", np.int64)
        sizes = np.split(size.astype(int), np.cumsum(counts)[:-1])
        found = np.zeros(len(at), dtype=np.uint32)
        if len(at):
            pieces, row = np.zeros((len(at), REACH + WINDOW), dtype=np.uint8), 0
            for wide, packed in zip(sizes, group.column("bytes").to_pylist()):
                if len(wide):
                    column = np.arange(wide.sum()) + np.repeat(first[row : row + len(wide)] - np.cumsum(wide) + wide, wide)
                    pieces[np.repeat(np.arange(row, row + len(wide)), wide), column] = np.frombuffer(pa.decompress(packed, len(column), "zstd"), np.uint8)
                    row += len(wide)
            found = _equal_windows(pieces, first, first.astype(int) + size - WINDOW, ids)
        window, turn = np.unique(joined("windows", np.uint64), return_inverse=True)
        least = np.full(len(window), _NO_ID)
        own = joined("window_ids", np.int64)
        np.minimum.at(least, turn, own)
        older = (least[turn] < own).astype(np.uint8)
        rows, a, b = [], 0, 0
        for n, w in zip(counts, group.column("windows").to_pylist()):
            hit = np.flatnonzero(found[a : a + n]) + a
            rows.append((at[hit].tobytes(), (found[hit] >> first[hit].astype(np.uint32)).tobytes(), w, older[b : b + len(w) // 8].tobytes()))
            a, b = a + n, b + len(w) // 8
        columns = zip(*rows)
        return pa.table({"block": group.column("block")} | {k: pa.array(c, pa.binary()) for k, c in zip(("at", "found", "windows", "older"), columns)})

    sent = blocks.join(known, "block").join(copies, "block", "left").mapInArrow(
        send, "part int, block long, at binary, first binary, size binary, id binary, bytes binary, windows binary, window_ids binary"
    )
    compared = sent.groupBy("part").applyInArrow(compare, "block long, at binary, found binary, windows binary, older binary")
    repeats = compared.groupBy("block").agg(*(F.collect_list(c).alias(c) for c in ("at", "found", "windows", "older")))
    # Lists gathered by one aggregation keep the same order, so their entries belong together.

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = Block(row)
            at, found, windows, older = (np.frombuffer(b"".join(row[c] or ()), dtype=k) for c, k in (("at", np.int32), ("found", np.uint32), ("windows", np.uint64), ("older", np.uint8)))
            edge = np.zeros(len(block.bytes) + 1, dtype=np.int32)
            for k in range(REACH + 1):
                start = at[found >> np.uint32(k) & np.uint32(1) == 1] + k
                edge[start] += 1
                edge[start + WINDOW] -= 1
            if len(windows):
                order = np.argsort(windows)
                window = block.text.range_hashes(block.starts, block.starts + WINDOW)
                place = np.minimum(np.searchsorted(windows, window, sorter=order), len(windows) - 1)
                hit = windows[order[place]] == window
                start, place = block.starts[hit], order[place[hit]]
                ids, least = block.ids[block.owner[start]], np.full(len(windows), _NO_ID)
                np.minimum.at(least, place, ids)
                start = start[(older[place] == 1) | (ids > least[place])]
                np.add.at(edge, start, 1)
                np.add.at(edge, start + WINDOW, -1)
            gone = np.cumsum(edge[:-1]) > 0
            gone |= np.repeat(block.copied & (np.diff(block.offsets) >= WINDOW), np.diff(block.offsets))
            out = []
            for key, a, b in zip(block.shown, block.offsets[:-1], block.offsets[1:]):
                cut = gone[a:b]
                spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
                out.append({"doc_id": key, "n_bytes": b - a, "n_removed": int(cut.sum()), "n_spans": spans, "kept": block.bytes[a:b][~cut].tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return blocks.join(repeats, "block", "left").join(copies, "block", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats an earlier one, with a digest of the rest."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
