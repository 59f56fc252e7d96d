"""Spelling variants: words one edit apart, found by walking tries level by level.

The words form two tries, one spelled forwards and one backwards, each a
distributed table of edges. Chains without a choice are one edge, so the walk
has few levels even among very long words. An edit leaves either the first or
the second half of a word intact. So each word starts at the node of its first
half in the forward trie, and of its second half in the backward one: below
the crowded top, where nearly everything would match.

A state is (word, node, rest of the word, edits). Every level joins all states
with the edges of their nodes. A state that ends at the end of a word after one
edit has found a neighbour.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.flags import bit_table, flagged
from churnscope.llm.text import ascii_lower, chunks_by_size, mix64, powers

LEAST_LETTERS = 7
LEAST_COUNT = 2
FACTOR = 10  # a word's form is so many times as frequent

LETTERS = "[A-Za-zÀ-ÿ]"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def letter_runs(docs: DataFrame, text_col: str = "text", least_letters: int = 1) -> DataFrame:
    """The rows of ``docs`` once for every run of Latin letters in the text, which ``run`` holds instead, with A-Z lower-cased.

    Runs of fewer than ``least_letters`` are left out. The long ones are matched
    alone, which is much faster than to split the text at everything else.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "run")]
    found = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    runs = docs.select(*kept, F.explode(found).alias("run"))
    return runs.withColumn("run", ascii_lower(F.col("run")))


def counted_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences, for the long enough and frequent enough words of a column ``word``."""
    counts = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def prefix_hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words in a row, the hash of each word up to and with each of them, and where the words start."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((points.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(points)))])
    back = np.repeat(powers(_BASE_INVERSE, len(points) + 1)[starts], lengths)
    return points, mix64((total[1:] - np.repeat(total[starts], lengths)) * back), starts


def walked_prefixes(side: int, words: list[str]):
    """Every prefix of each word that a walk can reach: its word's number, its length and node, the letter behind it (-1 at the end); and where each word's own walk starts.

    On side 1 words are spelled backwards. Walks start at half of a word, so
    the first prefixes count for nobody.
    """
    points, hashes, begins = prefix_hashes([w[::-1] for w in words] if side else words)
    lengths = np.diff(np.append(begins, len(points)))
    halves = lambda n: n - n // 2 if side else n // 2
    first = halves(lengths - 1)  # where words one letter shorter start
    count = lengths - first + 1
    owner = np.repeat(np.arange(len(words)), count)
    depth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count)
    at = begins[owner] + depth
    following = np.where(depth < lengths[owner], np.append(points, 0)[at].astype(np.int64), -1)
    return owner, depth, (hashes[at - 1] + np.uint64(side)), following, depth == halves(lengths)[owner]


def per_side(words: DataFrame, work, schema: str) -> DataFrame:
    """``work(side, words)``, a record batch, for both tries and all words, about a megabyte at a time."""

    def run(batches):
        for batch in batches:
            found = batch.column(0).to_pylist()
            for a, b in chunks_by_size(found):
                yield work(0, found[a:b])
                yield work(1, found[a:b])

    return words.select("word").mapInArrow(run, schema)


def trie_nodes(words: DataFrame) -> DataFrame:
    """``node``: the prefixes where words start their walk, end or part."""

    def work(side, words):
        _, _, node, following, start = walked_prefixes(side, words)
        return pa.record_batch([pa.array(node.view(np.int64)), pa.array(following), pa.array(start)], ["node", "next", "start"])

    places = per_side(words, work, "node long, next long, start boolean")
    nodes = places.groupBy("node").agg(F.min("next").alias("low"), F.max("next").alias("high"), F.max("start").alias("start"))
    return nodes.where("start or low = -1 or low != high").select("node")


def trie_edges(words: DataFrame, nodes) -> DataFrame:
    """``node``, ``child``, ``label`` (what the edge spells), ``ends`` (the word that ends at the child), ``nexts`` and ``lengths``.

    ``nodes`` is a broadcast bit table; a prefix that it holds by chance is one
    more node and does no harm. The last two columns mark which letters can
    follow the child, and how many.
    """
    names = ["node", "child", "label", "ends", "nexts", "lengths"]

    def work(side, words):
        owner, depth, node, following, _ = (x[flagged(nodes.value, found[2])] for found in [walked_prefixes(side, words)] for x in found)
        edge = np.flatnonzero(owner[1:] == owner[:-1])
        oriented = [w[::-1] for w in words] if side else words
        spans = list(zip(owner[edge].tolist(), depth[edge].tolist(), depth[edge + 1].tolist(), strict=True))
        labels = [oriented[i][a:b] for i, a, b in spans]
        ends = [words[i] if last else None for (i, _, _), last in zip(spans, (following[edge + 1] == -1).tolist(), strict=True)]
        left = np.array([len(words[i]) - b for i, _, b in spans], dtype=np.int64)
        marks = (np.int64(1) << (x % 63) for x in (following[edge + 1], left))
        return pa.record_batch([pa.array(node[edge].view(np.int64)), pa.array(node[edge + 1].view(np.int64)), pa.array(labels, pa.string()), pa.array(ends, pa.string()), *map(pa.array, marks)], names)

    edges = per_side(words, work, "node long, child long, label string, ends string, nexts long, lengths long")
    edges = edges.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node")
    return edges.groupBy("node", "child").agg(F.max("label").alias("label"), F.max("ends").alias("ends"), F.bit_or("nexts").alias("nexts"), F.bit_or("lengths").alias("lengths"))


def walk_starts(words: DataFrame) -> DataFrame:
    """The first states: ``word``, ``node``, ``rest`` and ``edits``."""

    def work(side, words):
        owner, depth, node, _, start = walked_prefixes(side, words)
        spans = zip(owner[start].tolist(), depth[start].tolist(), strict=True)
        rests = [(words[i][::-1] if side else words[i])[d:] for i, d in spans]
        columns = [pa.array(words, pa.string()).take(pa.array(owner[start])), pa.array(node[start].view(np.int64)), pa.array(rests, pa.string()), pa.array(np.zeros(len(rests), np.int32))]
        return pa.record_batch(columns, ["word", "node", "rest", "edits"])

    return per_side(words, work, "word string, node long, rest string, edits int")


def after_label(rest: Column, label: Column, edits: Column) -> Column:
    """What can remain of ``rest`` behind an edge, and the edits by then: nothing changed, or else a letter missing or replaced by a later one.

    The other two edits are these, seen from the other word.
    """
    size = F.char_length(label)
    begin = lambda n: F.substring(rest, F.lit(1), n)
    outcome = lambda n, e: F.struct(F.substring(rest, n + 1, F.char_length(rest)).alias("rest"), e.alias("edits"))
    one_edit = lambda n: (n <= F.char_length(rest)) & (F.levenshtein(begin(n), label, 1) == 1)
    near = F.array(F.when(one_edit(size - 1), outcome(size - 1, F.lit(1))), F.when((begin(size) < label) & one_edit(size), outcome(size, F.lit(1))))
    return F.when(F.startswith(rest, label), F.array(outcome(size, edits))).when(edits == 0, F.array_compact(near))


def leads_on(rest: Column, edits: Column, nexts: Column, lengths: Column) -> Column:
    """Whether words below a node can still match: after an edit, the next letter and the length must."""
    size = F.char_length(rest)
    has = lambda marks, number: marks.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(63)).cast("int"))) != 0
    exact = has(lengths, size) & has(nexts, F.when(size == 0, F.lit(-1)).otherwise(F.ascii(rest)))
    return F.when(edits == 1, exact).otherwise(has(lengths, size) | has(lengths, size + 1))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of different words one inserted, deleted or replaced code point apart.

    ``words`` holds distinct words of at least four letters.
    """
    spark = words.sparkSession
    nodes = trie_nodes(words).checkpoint()
    table = spark.sparkContext.broadcast(bit_table(nodes, nodes.count()))
    edges = trie_edges(words, table).persist(StorageLevel.DISK_ONLY)  # kept by node, so that each level moves its states only
    states, found = walk_starts(words), []
    while True:
        moved = states.join(edges, "node").select("word", "child", "ends", "nexts", "lengths", F.explode(after_label(F.col("rest"), F.col("label"), F.col("edits"))).alias("now"))
        moved = moved.where(leads_on(F.col("now.rest"), F.col("now.edits"), F.col("nexts"), F.col("lengths")))
        moved = moved.select("word", F.col("child").alias("node"), "ends", "now.*").checkpoint()
        found.append(moved.where("edits = 1 and rest = '' and ends is not null").select("word", F.col("ends").alias("near")))
        states = moved.where("edits = 0 or rest != ''").drop("ends")
        if states.isEmpty():
            edges.unpersist()
            pairs = reduce(DataFrame.union, found).distinct()
            return pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; the steps double, so a few joins are enough."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.toDF("root", "further")
        longer = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Every word with the likely right spelling: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has distinct words of at least four letters in ``word`` and
    their occurrences in ``n``; other columns are ignored. ``n_near`` counts
    the words one edit away. The most frequent of them (the first in code-point
    order on ties) is the ``form`` if it is at least ``factor`` times as
    frequent as the word. ``root`` follows the forms to the last one and is
    the word itself without a form. Null words are left out.
    """
    words = words.where("word is not null").select("word", "n").checkpoint()
    near = near_words(words).join(words.toDF("near", "near_n"), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form"))).alias("best")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), best)
    all_words = words.join(near, "word", "left").withColumn("form_n", -F.col("best.minus"))
    clear = F.col("form_n") >= factor * F.col("n")
    all_words = all_words.select("word", F.when(clear, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("form_n")).alias("form_n")).checkpoint()
    roots = last_forms(all_words.where("form is not null"))
    return all_words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
