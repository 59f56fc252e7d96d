"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field weighs what a line looks like (shares of
letters, capitals and symbols, repeated words, length), what its neighbours
look like, and which labels follow each other. Forward-backward marginals give
the chance that a line is good; their mean, weighted by length, is the quality
of the document. For fitting, the lines of a labelled document carry its label.

Two labels make each step of the chain a 2 x 2 matrix, so products over
doubling distances give all forward and backward sums of many documents at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import ALNUM, WordHasher, byte_mask, chunks_by_size, mix64
from churnscope.sources.tables import read_table

THRESHOLD = 0.3  # scores from here on are predicted good
SAMPLE_PER_CLASS = 2000  # labelled documents to fit on, of each class
LINES_PER_DOCUMENT = 2.0**10  # a longer document counts as one of so many lines in the fit
STEPS = 150
RATE = 0.1
DECAY = 1e-3

SHARES = np.array([0.002, 0.01, 0.03, 0.08, 0.2, 0.4, 0.7, 0.95])
SIZES = np.array([1, 3, 5, 7, 9, 20, 60, 200])
BINS = len(SHARES) + 1
FEATURES = 9

LETTER = byte_mask(lambda b: chr(b).isalpha() if b < 0x80 else b >= 0xC0)
UPPER = byte_mask(lambda b: 65 <= b <= 90)
DIGIT = byte_mask(lambda b: 48 <= b <= 57)
MARK = byte_mask(lambda b: b in b".,;:!?'\"()-")
SYMBOL = byte_mask(lambda b: 32 < b < 0x80 and not chr(b).isalnum() and b not in b".,;:!?'\"()-")


def line_features(hasher: WordHasher, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bin for every line and feature, the bytes of every line, and where each text's lines start. An empty text has one empty line."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    begins = np.concatenate([[0], ends[:-1] + 1])
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    first = np.searchsorted(begins, np.cumsum(lengths) - lengths)

    def within(marks):
        total = np.concatenate([[0], np.cumsum(marks)])
        return (total[ends] - total[begins]).astype(np.float64)

    words, _ = hasher.hash(texts)
    edges = np.diff(ALNUM[data], prepend=np.int8(0))
    starts = np.flatnonzero(edges == 1)
    line = np.searchsorted(ends, starts)
    n_words = np.bincount(line, minlength=len(ends)).astype(np.float64)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    different = np.bincount(line[np.unique(mix64(words) + line.astype(np.uint64), return_index=True)[1]], minlength=len(ends))

    letters, seen = within(LETTER[data]), np.maximum(within((data > 32) & ((data < 0x80) | (data >= 0xC0))), 1)
    some = np.maximum(n_words, 1)
    shares = [letters / seen, within(UPPER[data]) / np.maximum(letters, 1), within(DIGIT[data]) / seen, within(MARK[data]) / seen, within(SYMBOL[data]) / seen,
              1 - different / some, np.bincount(line, again, len(ends)) / some]
    bins = [np.searchsorted(SHARES, s, side="right") for s in shares] + [np.searchsorted(SIZES, s, side="right") for s in (letters / some, n_words)]
    return np.stack(bins, axis=1).astype(np.uint8), ends - begins, first


def running_products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each line the product of the 2 x 2 ``steps`` from its document's first line on, scaled. ``place`` is the line's number in its document."""
    out, distance, longest = steps / steps.max(axis=(1, 2), keepdims=True), 1, place.max(initial=0)
    at = np.arange(len(steps))
    while distance <= longest:
        at = at[place[at] >= distance]
        before, own = out[at - distance], out[at]
        joined = before[:, :, :1] * own[:, :1] + before[:, :, 1:] * own[:, 1:]
        out[at] = joined / joined.max(axis=(1, 2), keepdims=True)
        distance *= 2
    return out


@dataclass
class LineField:
    looks: np.ndarray  # neighbour (before, own, after) x feature x bin: how much it speaks for a good line
    follows: np.ndarray  # 2 x 2: label, next label (bad, good)

    def evidence(self, bins: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What speaks for each line being good."""
        edge = np.zeros(len(bins) + 1, dtype=bool)
        edge[first] = edge[-1] = True
        own, before, after = (self.looks[k][np.arange(FEATURES), bins].sum(axis=1) for k in (1, 0, 2))
        before, after = np.append(0, before[:-1]), np.append(after[1:], 0)
        return own + np.where(edge[:-1], 0, before) + np.where(edge[1:], 0, after)

    def marginals(self, evidence: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each label for every line, and of each pair of labels for every line but the first of its document."""
        n = len(evidence)
        sizes = np.diff(np.append(first, n))
        place = np.arange(n) - np.repeat(first, sizes)
        left = np.repeat(sizes, sizes) - 1 - place
        weight = np.exp(np.stack([-np.maximum(evidence, 0), np.minimum(evidence, 0)], axis=1))
        follows = np.exp(self.follows - self.follows.max())
        step = follows[None] * weight[:, None, :]
        step[first] = weight[first][:, None, :]
        forward = running_products(step, place)[:, 0]
        # Backward sums are the same products over the reversed lines, transposed.
        turned = np.concatenate([step[1:], np.ones((1, 2, 2))])
        turned[left == 0] = 1
        backward = running_products(turned[::-1].transpose(0, 2, 1), left[::-1])[::-1, 0]
        both = forward * backward
        later = np.flatnonzero(place > 0)
        pairs = forward[later - 1][:, :, None] * step[later] * backward[later][:, None, :]
        return both / both.sum(axis=1, keepdims=True), pairs / pairs.sum(axis=(1, 2), keepdims=True)

    def quality(self, bins: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log-odds of the length-weighted mean chance of a document's lines being good."""
        chance, _ = self.marginals(self.evidence(bins, first), first)
        weight = lengths + 1.0
        good, bad = (np.add.reduceat(chance[:, k] * weight, first) / np.add.reduceat(weight, first) for k in (1, 0))
        return np.log(np.maximum(good, 1e-300)) - np.log(np.maximum(bad, 1e-300))


def fit_field(documents: Sequence[np.ndarray], labels: np.ndarray) -> LineField:
    """Maximise the likelihood of the line labels. Both classes weigh the same, whatever their number."""
    field = LineField(np.zeros((3, FEATURES, BINS)), np.zeros((2, 2)))
    if not len(documents):
        return field
    bins, sizes = np.concatenate(documents), np.array([len(d) for d in documents])
    first, truth = np.cumsum(sizes) - sizes, np.repeat(labels, sizes).astype(np.int64)
    weight = np.minimum(1, LINES_PER_DOCUMENT / sizes) / np.bincount(labels, minlength=2)[labels]
    weight = np.repeat(weight / (weight * sizes).sum(), sizes)
    later = np.ones(len(bins), dtype=bool)
    later[first] = False
    later = np.flatnonzero(later)
    last = np.append(later - 1, -1)[:-1]
    rows, moments = np.arange(FEATURES) * BINS + bins, [np.zeros((2, *p.shape)) for p in (field.looks, field.follows)]
    for t in range(1, STEPS + 1):
        chance, pairs = field.marginals(field.evidence(bins, first), first)
        error = (truth - chance[:, 1]) * weight
        # The line after one sees it as "before", the line before as "after".
        seen = [np.zeros(len(bins)), error, np.zeros(len(bins))]
        seen[0][last], seen[2][later] = error[later], error[last]
        looks = np.stack([np.bincount(rows.ravel(), np.repeat(e, FEATURES), FEATURES * BINS).reshape(FEATURES, BINS) for e in seen])
        follows = -(pairs * weight[later, None, None]).sum(axis=0)
        np.add.at(follows, (truth[last], truth[later]), weight[later])
        for p, g, m in zip((field.looks, field.follows), (looks, follows), moments, strict=True):
            g = g - DECAY * p
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            p += RATE * (m[0] / (1 - 0.9**t)) / (np.sqrt(m[1] / (1 - 0.99**t)) + 1e-8)
    return field


def fairest_cut(raw: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap that tells both classes apart best, each weighing the same; 0 if one is missing."""
    if not len(labels) or labels.min() == labels.max():
        return 0.0
    order = np.argsort(raw, kind="stable")
    values, y = raw[order], labels[order]
    right = np.cumsum(1 - y) / (1 - y).sum() + 1 - np.cumsum(y) / y.sum()
    right[:-1][np.diff(values) == 0] = -1
    best = int(right[:-1].argmax())
    return float((values[best] + values[best + 1]) / 2)


@dataclass
class QualityModel:
    field: LineField
    cut: float  # log-odds from which a document is good

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Quality from 0 to 1; ``THRESHOLD`` is where good documents begin."""
        hasher, raw = WordHasher(ALNUM), np.zeros(len(texts))
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        for a, b in chunks_by_size(data):
            raw[a:b] = self.field.quality(*line_features(hasher, data[a:b]))
        return 1 / (1 + np.exp(-np.clip(raw - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def is_held_out(id_col: str) -> Column:
    """A fixed fifth of the documents, kept from all fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_lines(docs: DataFrame, labels: DataFrame, label_col: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> tuple[list[np.ndarray], np.ndarray]:
    """Line features and labels of at most ``per_class`` documents of each class, chosen by a hash of their id.

    Held-out documents never count. Texts stay on the executors; only the
    features of their lines, a few bytes each, are collected.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & ~is_held_out("doc_id")).select("doc_id", F.col(label_col).alias("label")).distinct()
    ids = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(ids[0].union(ids[1])), "doc_id").where("text is not null")

    def run(batches):
        hasher = WordHasher(ALNUM)
        for batch in batches:
            data = [t.encode("utf-8", "replace") for t in batch.column(2).to_pylist()]
            for i, text in enumerate(data):
                yield pa.record_batch([batch.column(0)[i : i + 1], batch.column(1)[i : i + 1], pa.array([line_features(hasher, [text])[0].tobytes()], pa.binary())], ["doc_id", "label", "bins"])

    found = rows.select("doc_id", F.col("label").cast("int"), "text").mapInArrow(run, f"doc_id {rows.select('doc_id').dtypes[0][1]}, label int, bins binary").collect()
    found.sort(key=lambda r: (r["doc_id"], bytes(r["bins"])))
    return [np.frombuffer(r["bins"], dtype=np.uint8).reshape(-1, FEATURES) for r in found], np.array([r["label"] for r in found], dtype=np.int64)


def fit_quality(documents: Sequence[np.ndarray], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the field on four fifths of the documents and find the cut on the others. Without documents every score is ``THRESHOLD``."""
    order = np.random.default_rng(seed).permutation(len(documents))
    train, rest = order[: len(order) * 4 // 5], order[len(order) * 4 // 5 :]
    field = fit_field([documents[i] for i in train], labels[train])
    raw = np.array([field.quality(d, np.ones(len(d)), np.zeros(1, np.int64))[0] for d in (documents[i] for i in rest)])
    return QualityModel(field, fairest_cut(raw, labels[rest]))


def quality_scores(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` for every row. A null text counts as the empty one, which is one empty line."""

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1).to_pylist()), pa.float64())], [id_col, "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model fitted on labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(*labelled_lines(docs, read_table(spark, data_dir, "labels")))
    return quality_scores(docs, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
