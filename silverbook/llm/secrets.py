"""Credentials in texts: known patterns, and strings that look random.

Named assignments, cloud access keys and long hexadecimal strings are found by
pattern. Other candidates are long runs of key characters; a window slides
over each of them, and the Shannon entropy of the window is kept up to date
from the counts of the character that enters and the one that leaves. A
candidate is reported when its highest entropy exceeds the threshold of its
character class and no allow-list pattern explains it.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.sources.landed import read_table

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
STRETCH = 200  # characters that the window slides over at a time, so that the work grows with the length of a candidate
#: Character classes from narrow to wide, each with the least entropy in bits per character of a window.
CLASSES = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"^[A-Za-z0-9+/_=-]+$", 3.8))
#: What explains a random-looking string: placeholders, identifiers, checksums of packages, paths and runs of the alphabet.
ALLOWED = r"(?i)example|placeholder|dummy|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^sha(1|256|384|512)-|^/?([a-z_-]+/){2}|abcdefgh|12345678"

_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _located(found: str, gaps: str, kind: int, keep: Column) -> Column:
    """Spans of the matches ``found``, whose texts in between are ``gaps``; ``keep`` is an array of flags."""
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {_SPANS})").alias("spans"))
    steps = F.arrays_zip(F.transform(found, F.length).alias("match"), F.transform(gaps, F.length).alias("gap"), keep.alias("keep"))

    def step(seen: Column, x: Column) -> Column:
        begin = seen["at"] + x["gap"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + x["match"]).alias("end"))
        return F.struct(
            (begin + x["match"]).alias("at"),
            F.when(x["keep"], F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"),
        )

    return F.aggregate(F.slice(steps, 1, F.size(found)), start, step, lambda x: x["spans"])


def _highest_entropy(text: Column) -> Column:
    """Highest Shannon entropy of a window over ``text``, in bits per character; each stretch also sees the windows that it begins."""
    stretches = F.regexp_extract_all(text, F.lit(f".{{1,{STRETCH}}}"), F.lit(0))
    begun = F.arrays_zip(stretches.alias("own"), F.slice(stretches, 2, 2**31 - 1).alias("next"))
    return F.array_max(F.transform(begun, lambda s: _stretch_entropy(F.concat(s["own"], F.substring(F.coalesce(s["next"], F.lit("")), 1, WINDOW - 1)))))


def _stretch_entropy(text: Column) -> Column:
    """Highest entropy of a window over a short ``text``; less than 0 if it is shorter than the window."""

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        start = F.greatest(i - WINDOW, F.lit(1))
        window = F.substring(text, start, i - start)
        leaving, entering = F.substring(text, start, F.lit(1)), F.substring(text, i, F.lit(1))
        full = i > WINDOW
        count = lambda c: F.length(window) - F.length(F.replace(window, c, F.lit("")))
        out, come = count(leaving), count(entering)
        come = come - F.when(full & (leaving == entering), 1).otherwise(0)
        total = (
            state["total"]
            + F.when(full, weight(out - 1) - weight(out)).otherwise(0.0)
            + weight(come + 1)
            - weight(come)
        )
        return F.struct(total.alias("total"), F.when(i >= WINDOW, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    zero = F.struct(F.lit(0.0).alias("total"), F.lit(1e9).alias("least"))
    least = F.aggregate(F.sequence(F.lit(1), F.length(text)), zero, step, lambda s: s["least"])
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def _random(text: Column) -> Column:
    """Whether a candidate has digits and letters, is not explained, and exceeds the threshold of its class."""
    needed = F.coalesce(*(F.when(text.rlike(pattern), F.lit(least)) for pattern, least in CLASSES))
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]") & ~text.rlike(ALLOWED)
    return F.when(mixed, _highest_entropy(text) >= needed).otherwise(F.lit(False))


def secret_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` is an array of ``start, kind, end`` in text order.

    ``kind`` is the position in ``KINDS``, offsets are in code points, the end
    is exclusive. A random-looking string that overlaps a span found by pattern
    is left to that span. Null and empty texts have no spans; repeated rows are
    each reported.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    patterns = (ASSIGN, ACCESS, HEX, CANDIDATE)
    found = found.select("*", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"found{k}") for k, p in enumerate(patterns)))
    gap = lambda k, p: F.when(F.size(f"found{k}") > 0, F.split("text", p, -1)).otherwise(F.array(F.lit("")))
    found = found.select("doc_id", *(f"found{k}" for k in range(4)), *(gap(k, p).alias(f"gaps{k}") for k, p in enumerate(patterns)))
    long_value = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6
    keep = (long_value, lambda m: F.lit(True), lambda m: F.lit(True), _random)
    located = found.select("doc_id", *(_located(f"found{k}", f"gaps{k}", k, F.transform(f"found{k}", keep[k])).alias(f"spans{k}") for k in range(4)))
    known = located.select("doc_id", F.concat("spans0", "spans1", "spans2").alias("known"), "spans3")
    apart = F.filter("spans3", lambda s: ~F.exists("known", lambda k: (k.start < s.end) & (s.start < k.end)))
    return known.select("doc_id", F.sort_array(F.concat("known", apart)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts by kind, all spans, and a digest of those found by pattern."""
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s.kind == k)).cast("long").alias(f"n_{KINDS[k]}")
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, range(3)), F.sha2(joined(F.filter("spans", lambda s: s.kind < 3)), 256).alias("base_sha256"), joined("spans").alias("spans")
    )
