"""Quality rules from line labels: which lines of a text are content, and is there enough of it?

A linear-chain conditional random field labels the lines of a text. A line's
own look (its words, marks, letters and repeats) speaks for content or for
boilerplate, and neighbouring lines tend to share a label. Viterbi decoding
finds the most probable labels of all lines together. A text is kept if enough
of its words stand in content lines and it passes two plain rules on length
and repetition.

The field is fitted on a bounded sample of labelled texts. Lines of texts
labelled bad count as boilerplate there, and so do lines that stand behind
many different lines, as licences and menus do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbook.llm.wordhash import TextSlice, ngrams, slices
from silverbook.session import ship_package
from silverbook.sources.landed import read_table

LEAST_WORDS = 20
WINDOW = 8  # words; a window that occurs twice in a text is a repeat
MOST_REPEATED = 30  # percent of the words that may lie in repeats
LEAST_CONTENT = 0.5  # share of the words that must stand in content lines
LABELLED_ROWS = 5_000  # labelled texts that the field is fitted on, at most
SAMPLE_LINES = 64  # consecutive lines taken from each of them, at most
SHARED = 5  # different lines before it that make a line boilerplate in the sample

#: Phrases of notices and menus, in lower case.
NOTICES = re.compile(rb"licen[cs]e|copyright|rights reserved|cookie|privacy policy|terms of|subscribe|sign up|log in|click here|read more")
_FEATURES = 13


def _of(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_SYMBOLS = _of("#*$%&|<>")
_SHOUTS = _of("!?")
_DIGITS = _of("0123456789")
_CAPITALS = _of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS | _of("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)
_STOPS = _of(".,;:!?")
_WHITE = _of(" \t\n\v\f\r")
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80  # of a character in UTF-8


class Lines:
    """The lines of consecutive texts with what the rules and the field look at."""

    def __init__(self, texts: pa.Array):
        body = TextSlice(texts)
        data, n = body.bytes, len(texts)
        breaks = np.flatnonzero(data == 10)
        owner = np.concatenate([np.arange(n), np.searchsorted(body.offsets, breaks, "right") - 1])
        starts = np.concatenate([body.offsets[:-1], breaks + 1])
        order = np.lexsort((starts, owner))
        self.owner, self.starts = owner[order], starts[order]
        self.first = np.searchsorted(self.owner, np.arange(n + 1))  # first line of each text
        last = self.first[1:] - 1
        self.ends = np.append(self.starts[1:], 0) - 1
        self.ends[last] = body.offsets[1:]
        self._data = data
        self.hashes = body.range_hashes(self.starts, self.ends)

        word_starts, word_ends, before = body.words()
        self.n_words = np.diff(before)
        self.line_words = np.searchsorted(word_starts, self.ends) - np.searchsorted(word_starts, self.starts)
        self.repeated_line = self._repeated_lines()
        repeated = self._repeated_words(body.range_hashes(word_starts, word_ends), before)
        covered = np.concatenate([[0], np.cumsum(repeated)])
        self.n_repeat_words = covered[before[1:]] - covered[before[:-1]]
        at = np.searchsorted(word_starts, self.starts)
        self.line_repeats = covered[at + self.line_words] - covered[at]

    def _repeated_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        order = np.lexsort((self.hashes, self.owner))
        same = np.zeros(len(order), dtype=bool)
        a, b = order[:-1], order[1:]
        same[b] = (self.hashes[a] == self.hashes[b]) & (self.owner[a] == self.owner[b])
        return same & (self.line_words > 0)

    def _repeated_words(self, words: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Words in a window that occurs twice or more in their text."""
        windows, first = ngrams(words, before, WINDOW)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((windows, text))
        pair = (windows[order[1:]] == windows[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
        twice = np.zeros(len(windows), dtype=bool)
        twice[order[1:][pair]] = twice[order[:-1][pair]] = True
        begins = (before[:-1][text] + np.arange(len(text)) - first[:-1][text])[twice]
        depth = np.zeros(len(words) + WINDOW + 1, dtype=np.int64)
        np.add.at(depth, begins, 1)
        np.add.at(depth, begins + WINDOW, -1)
        return np.cumsum(depth)[: len(words)] > 0

    def count(self, characters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many bytes of each range are in the table ``characters``."""
        total = np.zeros(len(self._data) + 1, dtype=np.int64)
        np.cumsum(characters[self._data], out=total[1:])
        return total[ends] - total[starts]

    def of_texts(self, characters: np.ndarray) -> np.ndarray:
        return self.count(characters, self.starts[self.first[:-1]], self.ends[self.first[1:] - 1])

    def features(self) -> np.ndarray:
        """One row of numbers for each line, most of them between 0 and 1."""
        s, e = self.starts, self.ends
        words = np.maximum(self.line_words, 1)
        solid = self.count(~_WHITE & _FIRST_BYTES, s, e)
        letters = np.maximum(self.count(_LETTERS & _FIRST_BYTES, s, e), 1)
        found = np.array([m.span() for m in NOTICES.finditer(self._data.tobytes().lower())], dtype=np.int64).reshape(-1, 2)
        line = np.searchsorted(s, found[:, 0], "right") - 1
        notices = np.bincount(line[found[:, 1] <= e[line]], minlength=len(s))  # none goes over from one text to the next
        final = np.where(e > s, self._data[np.maximum(e - 1, 0)] if len(self._data) else 0, 0)
        return np.stack(
            [
                np.ones(len(s)),
                self.line_words == 0,
                np.log1p(self.line_words) / 5,
                np.minimum(solid / words, 20) / 10,
                np.minimum(self.count(_SYMBOLS, s, e) / words, 3),
                np.minimum(self.count(_SHOUTS, s, e) / words, 3),
                np.minimum(self.count(_STOPS, s, e) / words, 1),
                self.count(_CAPITALS, s, e) / letters,
                self.count(_DIGITS, s, e) / np.maximum(solid, 1),
                self.repeated_line,
                self.line_repeats / words,
                np.minimum(notices, 3),
                _STOPS[final],
            ],
            axis=1,
        ).astype(np.float64)


@dataclass(frozen=True)
class LineField:
    """Weights of a conditional random field with two labels: 0 boilerplate, 1 content.

    ``look`` weighs a line's features for content; ``step[a, b]`` is the score of
    label b behind label a.
    """

    look: np.ndarray
    step: np.ndarray

    def decode(self, lines: Lines) -> np.ndarray:
        """The most probable labels of each text's lines (True for content), by Viterbi's algorithm.

        All texts of the slice go forward line by line together, longest first.
        """
        u = lines.features() @ self.look
        counts = np.diff(lines.first)
        longest_first = np.argsort(-counts, kind="stable")
        first, counts = lines.first[:-1][longest_first], counts[longest_first]
        best = np.zeros((len(counts), 2))
        came_from = np.zeros((len(u), 2), dtype=np.int8)
        alive = [int(n) for n in np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")]
        for t, n in enumerate(alive):
            at = first[:n] + t
            if t:
                options = best[:n, :, None] + self.step
                came_from[at] = options.argmax(axis=1)
                best[:n] = options.max(axis=1)
            best[:n, 1] += u[at]
        labels = np.zeros(len(u), dtype=np.int8)
        state = best.argmax(axis=1).astype(np.int8)
        for t in range(len(alive) - 1, -1, -1):
            n = alive[t]
            at = first[:n] + t
            labels[at] = state[:n]
            state[:n] = came_from[at, state[:n]]
        return labels == 1


#: Without labelled texts, every line is content.
ALL_CONTENT = LineField(np.eye(_FEATURES)[0], np.zeros((2, 2)))


def fit_field(features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, rounds: int = 300) -> LineField:
    """The field of greatest likelihood, with a small ridge, by gradient ascent.

    ``features`` is (texts, lines, features) and ``labels`` (texts, lines), both
    padded behind the ``lengths``.
    """
    n, longest, width = features.shape
    inside = np.arange(longest) < lengths[:, None]
    pairs = inside[:, 1:]
    total = max(inside.sum(), 1)
    seen_look = np.einsum("nlf,nl->f", features, labels * inside)
    a, b = labels[:, :-1], labels[:, 1:]
    seen_step = np.array([[(pairs & (a == i) & (b == j)).sum() for j in (0, 1)] for i in (0, 1)], dtype=float)
    theta = np.zeros(width + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for k in range(1, rounds + 1):
        look, step = theta[:width], theta[width:].reshape(2, 2)
        u = np.stack([np.zeros((n, longest)), features @ look], axis=2)
        forward, backward = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        forward[:, 0] = u[:, 0]
        for t in range(1, longest):
            forward[:, t] = u[:, t] + np.logaddexp(forward[:, t - 1, :1] + step[0], forward[:, t - 1, 1:] + step[1])
        for t in range(longest - 2, -1, -1):
            ahead = u[:, t + 1] + backward[:, t + 1]
            more = np.logaddexp(ahead[:, :1] + step[:, 0], ahead[:, 1:] + step[:, 1])
            backward[:, t] = np.where(pairs[:, t, None], more, 0)
        joint = forward + backward
        norm = np.logaddexp(joint[..., 0], joint[..., 1])
        share = np.exp(joint[..., 1] - norm) * inside
        edge = forward[:, :-1, :, None] + step + (u + backward)[:, 1:, None, :] - norm[:, 1:, None, None]
        slope = np.concatenate([seen_look - np.einsum("nlf,nl->f", features, share), (seen_step - np.exp(edge[pairs]).sum(axis=0)).ravel()])
        slope = slope / total - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.2 * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return LineField(theta[:width], theta[width:].reshape(2, 2))


def learn_field(docs: DataFrame, labels: DataFrame) -> LineField:
    """Fit the field on ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    At most ``LABELLED_ROWS`` labelled texts, drawn by a hash of the id, give up
    to ``SAMPLE_LINES`` consecutive lines each, from a place that the text's hash
    decides. Labels with nulls are ignored, and repeated ids count once.
    """

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(batch.column("text"))
            x, first = lines.features().astype(np.float32), lines.first
            counts = np.diff(first)
            place = lines.hashes[first[:-1]] % np.maximum(counts - SAMPLE_LINES + 1, 1).astype(np.uint64)
            begins = first[:-1] + place.astype(np.int64)
            rows = [slice(b, min(b + SAMPLE_LINES, f)) for b, f in zip(begins, first[1:])]
            hashes = lines.hashes.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[r].tobytes() for r in rows], pa.binary()), pa.array([hashes[r] for r in rows], pa.list_(pa.int64())), batch.column("good")],
                names=["features", "lines", "good"],
            )

    ship_package(docs.sparkSession)
    known = labels.select("doc_id", (F.col("quality") == 1).alias("good")).dropna().dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("good").alias("good"))
    found = texts.select("text", "good").mapInArrow(sample, "features binary, lines array<long>, good boolean").toPandas()
    if found["good"].nunique() < 2:
        return ALL_CONTENT
    lengths = found["lines"].map(len).to_numpy()
    x = np.zeros((len(found), lengths.max(), _FEATURES))
    line, good = np.zeros(x.shape[:2], dtype=np.int64), found["good"].to_numpy(dtype=bool)
    for i, (features, hashes) in enumerate(zip(found["features"], found["lines"])):
        x[i, : lengths[i]] = np.frombuffer(features, dtype=np.float32).reshape(-1, _FEATURES)
        line[i, : lengths[i]] = hashes
    neighbours = np.unique(np.stack([line[:, 1:].ravel(), line[:, :-1].ravel()]), axis=1)
    shared, different = np.unique(neighbours[0], return_counts=True)
    boilerplate = np.isin(line, shared[different >= SHARED])
    return fit_field(x, (good[:, None] & ~boilerplate).astype(float), lengths)


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "content_words long, boilerplate array<int>"
)


def line_quality(docs: DataFrame, field: LineField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What the rules say about each row: ``doc_id``, its measures, ``base_failed`` and ``kept``.

    * ``boilerplate``: numbers of the lines that aren't content, from 0. Lines
      without words are in neither group.
    * ``content_words``: words in content lines.
    * ``n_dup_lines``: lines with a word that equal an earlier line.
    * ``n_repeat_words``: words in windows of ``WINDOW`` that occur twice or more.

    A null or empty text has no words and fails. Rows that repeat an id are
    judged each on their own. An empty table gives an empty result.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = Lines(batch.column("text"))
            content = field.decode(lines)
            words = np.concatenate([[0], np.cumsum(lines.line_words * content)])
            other = np.flatnonzero(~content & (lines.line_words > 0))
            numbers = pa.array((other - lines.first[:-1][lines.owner[other]]).astype(np.int32))
            columns = [
                lines.n_words,
                lines.of_texts(~_WHITE & _FIRST_BYTES),
                lines.of_texts(_SYMBOLS),
                np.add.reduceat(lines.repeated_line.astype(np.int64), lines.first[:-1]),
                lines.n_repeat_words,
                words[lines.first[1:]] - words[lines.first[:-1]],
            ]
            split = pa.array(np.searchsorted(other, lines.first).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.ListArray.from_arrays(split, numbers)],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words", "boilerplate"],
            )

    ship_package(docs.sparkSession)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    measured = chosen.mapInArrow(judge, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, {MEASURES}")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_words") >= LEAST_CONTENT * F.col("n_words"))
    )


def document_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules on every text of ``documents``, with the field learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    verdicts = line_quality(docs, learn_field(docs, read_table(spark, data_dir, "labels")))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_words"
    )
