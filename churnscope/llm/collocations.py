"""Collocations: the phrases of each language whose words belong together.

Counts are kept in stripes. A prefix (a language, a word, several words) has
one stripe: a counter of the words that follow it. Each task reads texts and
sums the stripes of its stretch; the stripes of all tasks are then merged
elementwise. A second reading counts what follows two words, a third what
follows three, each only where the phrases inside are frequent. One structure gives everything: an entry is how often a phrase
occurs, the entry of its beginning is the prefix total, and the largest entry
above it says whether a longer phrase explains it. Stripes are dealt to tasks
by prefix and next word, so the stripe of a frequent prefix is spread as well.

Words are 64-bit hashes until the frequent phrases are known.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.llm.flags import bit_table, flagged
from churnscope.llm.text import WordHasher, byte_mask, chunks_by_size, mix64
from churnscope.sources.tables import read_table

LONGEST = 3  # words of a phrase
MIN_COUNT = 10
SUBSUMED = 50  # percent of a phrase's occurrences that a longer one must explain
TOP = 2000  # phrases of a language in the report
NO_LANGUAGE = "und"

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase spans one
IN_WORD = byte_mask(lambda b: b not in BREAKS + b" \t")
IS_BREAK = byte_mask(lambda b: b in BREAKS)
BYTES_AT_ONCE = 1 << 21
BYTES_PER_TASK = 1 << 22  # of text whose stripes one task merges

PACKED = ["prefixes", "nexts", "counts", "words"]
_STEP = np.uint64(0xD6E8FEB86659FD93)


def extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The id of a prefix and one more word."""
    return mix64(prefix * _STEP + word)


def short_stretches(text: bytes, limit: int) -> Iterator[bytes]:
    """A text in stretches of about ``limit`` bytes, each ending at a break."""
    start = 0
    while len(text) - start > limit:
        ends = [p for b in BREAKS if (p := text.find(b, start + limit)) >= 0]
        if not ends:
            break
        yield text[start : min(ends)]
        start = min(ends)
    yield text[start:]


def summed(prefix: np.ndarray, word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct entry first stands, and its total."""
    order = np.lexsort((word, prefix))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(prefix[order]) != 0) | (np.diff(word[order]) != 0)
    starts = np.flatnonzero(new)
    return order[starts], np.add.reduceat(count[order], starts) if len(starts) else count[:0]


def stripes(hasher: WordHasher, texts: Sequence[bytes], languages: np.ndarray, length: int, frequent: np.ndarray | None):
    """The summed stripes of some lower-cased texts that hold phrases of ``length`` words: prefixes, next words, counts and spellings.

    Those of two words come with the single words, which stand first and are
    the only ones spelled. Longer phrases count where ``frequent``, a bit
    table, has all that is one word shorter.
    """
    words, first = hasher.hash(texts)
    joined = b"\n".join(texts) + b"\n"
    data = np.frombuffer(joined, dtype=np.uint8)
    edges = np.diff(IN_WORD[data], prepend=np.int8(0))
    starts = np.flatnonzero(edges == 1)
    piece = np.cumsum(IS_BREAK[data], dtype=np.int32)[starts]
    language = prefix = np.repeat(languages, np.diff(first))
    for k in range(1, length):
        prefix = extended(prefix[: len(words) - k + 1], words[k - 1 :])
    inside = piece[length - 1 :] == piece[: max(len(piece) - length + 1, 0)]
    if frequent is not None:
        known = flagged(frequent, prefix)
        inside &= known[:-1] & known[1:]
    prefix, word = prefix[:-1][inside], words[length - 1 :][inside]
    at, count = summed(prefix, word, np.ones(len(word), dtype=np.int64))
    if length > 2:
        return prefix[at], word[at], count, []
    one, ones = summed(language, words, np.ones(len(words), dtype=np.int64))
    ends = np.flatnonzero(edges == -1)
    spelled = [joined[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)]
    pairs = (language[one], prefix[at]), (words[one], word[at]), (ones, count)
    return *map(np.concatenate, pairs), spelled


def packed_stripes(docs: DataFrame, text: Column, language: Column, tasks: int, length: int, frequent) -> DataFrame:
    """The stripes of every stretch of the input, cut by ``bucket``. ``frequent`` is a broadcast bit table or None."""

    def run(batches):
        hasher, known = WordHasher(IN_WORD), frequent and frequent.value
        for batch in batches:
            texts, owners = [], []
            for t, owner in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(0).to_pylist(), strict=True):
                parts = list(short_stretches((t or b"").lower(), BYTES_AT_ONCE))
                texts += parts
                owners += [owner] * len(parts)
            owners = np.array(owners, dtype=np.int64).view(np.uint64)
            for a, b in chunks_by_size(texts, BYTES_AT_ONCE):
                yield packed(*stripes(hasher, texts[a:b], owners[a:b], length, known))

    def packed(prefix, word, count, spelled):
        bucket = (extended(prefix, word) >> np.uint64(33)).astype(np.int64) % tasks
        order = np.argsort(bucket, kind="stable")
        names, cut = bucket[order], np.searchsorted(bucket[order], np.arange(tasks + 1))
        full = np.flatnonzero(np.diff(cut))
        single = np.searchsorted(bucket[: len(spelled)][order[order < len(spelled)]], np.arange(tasks + 1))
        spelled = [spelled[i] for i in order[order < len(spelled)].tolist()]
        numbers = (prefix[order], word[order], count[order].astype(np.uint32))
        columns = [pa.array([x[cut[i] : cut[i + 1]].tobytes() for i in full], pa.binary()) for x in numbers]
        columns.append(pa.array([b"\n".join(spelled[single[i] : single[i + 1]]) for i in full], pa.binary()))
        return pa.record_batch([pa.array(names[cut[full]]), *columns], ["bucket", *PACKED])

    return docs.select(language, text).mapInArrow(run, "bucket long, " + ", ".join(f"{c} binary" for c in PACKED))


def merged_stripes(packed: DataFrame, min_count: int) -> DataFrame:
    """The entries of at least ``min_count``: ``prefix``, ``next``, ``own`` (their id as a prefix), ``n`` and, for single words, ``word``.

    Rows without ``next`` hold the words of a language that one task saw.
    """
    names = ["prefix", "next", "own", "n", "word"]

    def run(table):
        singles, rest, spelled = [], [], []
        for prefix, word, count, words in zip(*(table.column(c).to_pylist() for c in PACKED), strict=True):
            entries = np.frombuffer(prefix, np.uint64), np.frombuffer(word, np.uint64), np.frombuffer(count, np.uint32).astype(np.int64)
            here = words.split(b"\n") if words else []
            spelled += here
            singles.append([x[: len(here)] for x in entries])
            rest.append([x[len(here) :] for x in entries])
        prefix, word, count = (np.concatenate(x) for x in zip(*singles, *rest, strict=True))
        at, total = summed(prefix, word, count)
        single = at < len(spelled)
        languages, place = np.unique(prefix[at][single], return_inverse=True)
        seen = np.bincount(place, total[single], len(languages)).astype(np.int64)
        at, total = at[total >= min_count], total[total >= min_count]
        text = pa.array([spelled[i] if i < len(spelled) else None for i in at.tolist()], pa.binary()).cast(pa.string())
        ids = [x.view(np.int64) for x in (prefix[at], word[at], extended(prefix[at], word[at]))]
        found = pa.table([*map(pa.array, ids), pa.array(total), text], names)
        nothing = pa.nulls(len(languages), pa.int64())
        return pa.concat_tables([found, pa.table([pa.array(languages.view(np.int64)), nothing, nothing, pa.array(seen), pa.nulls(len(languages), pa.string())], names)])

    return packed.groupBy("bucket").applyInArrow(run, "prefix long, next long, own long, n long, word string")


def frequent_phrases(entries: DataFrame, longest: int) -> DataFrame:
    """``language`` (its id), ``words`` (an array) and ``n`` of every frequent word and phrase."""
    singles = entries.where("word is not null")
    names = singles.select(F.col("prefix").alias("language"), "next", "word")
    level = singles.select(F.col("prefix").alias("language"), "own", F.array("word").alias("words"), "n")
    longer = entries.where("word is null and next is not null").drop("word")
    out = level
    for _ in range(1, longest):
        above = longer.join(level.select("language", F.col("own").alias("prefix"), "words"), "prefix").join(names, ["language", "next"])
        level = above.select("language", "own", F.array_append("words", F.col("word")).alias("words"), "n")
        out = out.union(level)
    return out.drop("own")


def spelled(words: Column) -> Column:
    return F.array_join(words, " ")


def weakest_cuts(phrases: DataFrame) -> DataFrame:
    """Each phrase of several words with its lowest-scoring cut into two: ``score``, ``l`` and ``r``.

    The score is a million times the squared count over the product of the
    parts' counts, rounded down. On ties the earliest cut counts.
    """
    known = phrases.select("language", spelled(F.col("words")).alias("phrase"), F.col("n").cast("decimal(19,0)").alias("n"))
    cuts = phrases.where(F.size("words") > 1).select("language", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    rest = F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))
    cuts = cuts.withColumns({"left": spelled(F.slice("words", F.lit(1), F.col("k"))), "right": spelled(rest)})
    cuts = cuts.join(known.toDF("language", "left", "l"), ["language", "left"]).join(known.toDF("language", "right", "r"), ["language", "right"])
    squared = F.lit(1_000_000).cast("decimal(7,0)") * (F.col("a").cast("decimal(15,0)") * F.col("a").cast("decimal(15,0)"))
    score = F.call_function("div", squared, F.col("l") * F.col("r"))
    best = F.min(F.struct(score.alias("score"), "k", F.col("l").cast("long").alias("l"), F.col("r").cast("long").alias("r"))).alias("best")
    return cuts.groupBy("language", "words", "a").agg(best).select("language", "words", "a", "best.l", "best.r", "best.score")


def explained(phrases: DataFrame) -> DataFrame:
    """Every phrase inside a longer one, with the largest count of those: ``language``, ``phrase``, ``longer``."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))"
    )
    parts = phrases.where(F.size("words") > 2).select("language", "n", F.explode(inner).alias("phrase"))
    return parts.groupBy("language", "phrase").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = LONGEST, min_count: int = MIN_COUNT,
                 subsumed: int = SUBSUMED, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often the parts
    of its weakest cut do, ``n`` the words of the language. A phrase is left
    out if a longer frequent one holds at least ``subsumed`` percent of its
    occurrences. A-Z are lower-cased; words end at spaces, tabs, line breaks
    and ``.,;:!?``, and no phrase spans one of the latter. Null texts are
    empty, a null language is ``und``. Repeated rows count each time. Ties
    go to the more frequent phrase, then to the first in byte order. Without a
    frequent phrase there are no rows. ``longest`` is at least 2.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE))
    rows = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.col(text_col).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_TASK + 1)
    entries, frequent = None, None
    for length in range(2, longest + 1):
        packed = packed_stripes(rows, F.col("text"), F.col("language"), tasks, length, frequent)
        found = merged_stripes(packed, min_count).checkpoint()
        ids = found.where("word is null and next is not null").select("own")
        frequent = spark.sparkContext.broadcast(bit_table(ids, ids.count())) if length < longest else None
        entries = found if entries is None else entries.union(found)
    phrases = frequent_phrases(entries, longest).checkpoint()

    scored = weakest_cuts(phrases).withColumn("phrase", spelled(F.col("words"))).join(explained(phrases), ["language", "phrase"], "left")
    kept = scored.where(F.coalesce(100 * F.col("longer") < subsumed * F.col("a"), F.lit(True)))
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = entries.where("next is null").groupBy(F.col("prefix").alias("language")).agg(F.sum("n").alias("n"))
    named = totals.join(rows.select("language", "lang").distinct(), "language")
    return ranked.join(named, "language").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
