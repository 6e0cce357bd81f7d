"""Near-duplicate texts: a Jaccard join on word n-grams through MinHash bands.

1. Every text gets ``BANDS`` hashes, each over ``ROWS`` MinHash values of its
   n-gram set. Two sets of similarity s share a band with probability
   1 - (1 - s**ROWS)**BANDS, which is 0.997 at the threshold of 0.8.
2. Texts that share a band are candidates. Chains of candidates are brought
   together once, instead of once for each shared band.
3. There the full n-gram sets are compared, in blocks of bounded size, and
   each pair is looked at once. A block returns one row for each text, never
   the pairs.

Texts with equal n-gram sets are compared once, through the one with the
smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.components import components
from silverbook.llm.storage import written
from silverbook.llm.wordhash import TextSlice, mix, ngrams, slices
from silverbook.session import ship_package
from silverbook.sources.landed import read_table

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6
BLOCK = 1024  # texts compared with each other in one task at most, twice
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signed(h: np.ndarray) -> np.ndarray:
    return h.view(np.int64)


def _gram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, and where those of each text begin."""
    body = TextSlice(texts, fold_case=True)
    starts, ends, before = body.words()
    grams, first = ngrams(body.range_hashes(starts, ends), before, WORDS)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.searchsorted(owner[new], np.arange(len(first)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        grams, first = _gram_sets(batch.column("text"))
        filled = np.flatnonzero(np.diff(first))
        if not len(filled):
            continue
        at = first[filled]
        whole = np.add.reduceat(mix(grams), at)
        least = np.stack([np.minimum.reduceat(grams * f, at) for f in _FACTORS])
        bands = np.zeros((BANDS, len(filled)), dtype=np.uint64)
        for r in range(ROWS):
            bands = mix(bands * np.uint64(31) + least[r::ROWS] + np.uint64(r + 1))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(filled)),
                pa.array(_signed(whole)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(filled) + 1) * BANDS, pa.int32()), pa.array(_signed(np.ascontiguousarray(bands.T)).ravel())),
            ],
            names=["doc_id", "grams", "bands"],
        )


def _shared_grams(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Number of n-grams that each pair of texts has in common, as products of 0/1 matrices."""
    n = len(first) - 1
    owner = np.repeat(np.arange(n), np.diff(first))
    _, gram, count = np.unique(grams, return_inverse=True, return_counts=True)
    several = count > 1
    rank = np.cumsum(several) - 1
    keep = several[gram]
    owner, gram = owner[keep], rank[gram[keep]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    shared = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(several.sum()), 2048):
        a, b = np.searchsorted(gram, (start, start + 2048))
        has = np.zeros((n, 2048), dtype=np.float32)
        has[owner[a:b], gram[a:b] - start] = 1
        shared += has @ has.T
    return shared


def _compared(group: pa.Table) -> pa.Table:
    """Links of each n-gram set within a block or between two blocks, and the smallest text it is connected with there.

    A link counts once for each copy of the other set. Where rows repeat an id,
    each set is paired with all their texts; the first text that has it is used.
    """
    group = group.combine_chunks()
    sets = [_gram_sets(b.column("text")) for b in slices(group.to_batches())]
    grams = np.concatenate([g for g, _ in sets])
    sizes = np.concatenate([np.diff(f) for _, f in sets])
    named, sums = group.column("grams").to_numpy(), np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    ends = np.cumsum(sizes)
    own = np.flatnonzero(_signed(sums[ends] - sums[ends - sizes]) == named)
    own = np.sort(own[np.unique(named[own], return_index=True)[1]])
    grams, sizes = grams[np.repeat(np.isin(np.arange(len(sizes)), own), sizes)], sizes[own]
    ids, block, copies, named = (group.column(c).to_numpy()[own] for c in ("id", "block", "copies", "grams"))
    shared = _shared_grams(grams, np.concatenate([[0], np.cumsum(sizes)]))
    linked = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
    np.fill_diagonal(linked, False)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
    return pa.table({"a": ids, "b": root, "grams": named, "links": linked @ copies})


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, class_id, n_links, copies`` for every row.

    Texts are linked when their sets of five-word n-grams have a Jaccard
    similarity of 0.8 or more; chains of links form a class, named by its
    smallest id. ``n_links`` counts the other rows a text is linked to,
    ``copies`` the rows with its own n-gram set, itself included. Case is ignored. A text of fewer
    than five words has one n-gram; null texts and texts without words are
    linked to nothing. Rows that repeat an id share a class. Comparing a group of many different
    near copies takes time with the square of its size, spread over tasks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = written(chosen.mapInArrow(_signatures, "doc_id long, grams long, bands array<long>"), "signatures")
    sets = written(
        signed.groupBy("grams").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.min_by("bands", "doc_id").alias("bands")), "gram-sets"
    )
    banded = sets.select("id", F.posexplode("bands").alias("band", "hash"))
    first = banded.groupBy("band", "hash").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    members = components(banded.join(first, ["band", "hash"]).select(F.col("id").alias("a"), "b"))

    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    counted = members.join(sets.select("id", "grams", "copies"), "id")
    placed = counted.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = placed.select("root", "id", "grams", "copies", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    bodies = chosen.dropna(subset=["doc_id"]).join(members.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    compared = written(
        pairs.join(bodies.withColumnRenamed("doc_id", "id"), "id")
        .groupBy("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .applyInArrow(_compared, "a long, b long, grams long, links long"),
        "compared",
    )
    links = compared.groupBy("grams").agg(F.sum("links").alias("links"))
    classes = components(compared.select("a", "b"))
    classed = (
        sets.select("grams", "copies", "id")
        .join(links, "grams", "left")
        .join(classes, "id", "left")
        .select("grams", "copies", F.coalesce("root", "id").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    known = signed.select("doc_id", "grams").join(classed, "grams").select("doc_id", "root", "links", "copies")
    wordless = chosen.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")).select("doc_id", F.col("doc_id").alias("root"), F.lit(0).alias("links"), F.lit(1).alias("copies"))
    return known.unionByName(wordless).select(
        "doc_id", F.col("root").alias("class_id"), F.col("links").cast("long").alias("n_links"), F.col("copies").cast("long").alias("copies")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates, with all its columns: the one with the smallest id.

    Different texts that share an id are judged each on their own; rows that
    repeat both id and text stay or go together. A null id comes after all others.
    """
    row = F.xxhash64("doc_id", "text")
    keyed = docs.select(row.alias("row"), "doc_id", "text")
    classes = near_duplicates(keyed.select("row", "text"), doc_id="row").select(F.col("doc_id").alias("row"), "class_id").distinct()
    members = written(keyed.select("row", "doc_id").distinct().join(classes, "row"), "near-classes")
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first"))
    dropped = members.join(first.select("first.row"), "row", "left_anti").select(F.col("row").alias("near_copy"))
    return docs.join(dropped, F.xxhash64(docs["doc_id"], docs["text"]) == dropped["near_copy"], "left_anti")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate texts in ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
