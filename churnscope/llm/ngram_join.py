"""Exact Jaccard join on word shingles, split by set size, and its groups.

Two documents link when the Jaccard similarity of their shingle sets reaches
``PERCENT``. The join is exact and never compares all pairs:

1. ``shingle_sets`` hashes every text to a set. Equal sets become one class.
2. All tokens are put in one global order, frequent ones last. Two sets that
   link must share tokens among the first few of that order (the prefix).
   *Small* sets enumerate the pairs of tokens in their prefix and meet on
   equal pairs; *large* sets are found by scanning the inverted lists of the
   single tokens in their prefix. ``size_boundary`` picks the size at which
   enumerating starts to cost more than scanning, from measured list lengths.
3. Lists of frequent tokens, where big groups of near copies meet, are not
   expanded: members are first compared with one other each. Where a list
   still holds several components, blocks of its members are compared inside
   tasks, and only the links that join components come out.
4. Most candidates share too little of their prefixes to link; the others are
   verified on the whole sets, unless other links connect them already.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.flags import bit_table, flagged
from churnscope.llm.text import NOT_SPACE, WordHasher, chunks_by_size, mix64
from churnscope.sources.tables import read_table

WIDTH = 5
PERCENT = 75
LONG_LIST = 64  # a token in at least so many sets counts as frequent
TOKENS_AT_ONCE = 1 << 22
POSTINGS_PER_TASK = 1 << 20
BLOCK = 1024  # sets with a common frequent token that are compared at once

PACKED = ["signatures", "owners", "sizes", "often"]

_PLACES = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingles(hasher: WordHasher, texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words, first = hasher.hash([t.lower() for t in texts])
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    rolled = sum((padded[i : i + len(words)] * _PLACES[i] for i in range(width)), np.zeros(len(words), dtype=np.uint64))
    rolled = mix64(rolled)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if 0 < b - a < width:
            whole = (words[a:b] * _PLACES[: b - a]).sum(dtype=np.uint64, keepdims=True)
            out.append(mix64(whole))
        else:
            out.append(np.unique(rolled[a : max(a, b - width + 1)]))
    return out


def set_key(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits that name a set: two independent sums over its tokens."""
    one, two = mix64(tokens ^ _PLACES[10]).sum(dtype=np.uint64), mix64(tokens + _PLACES[11]).sum(dtype=np.uint64)
    return int(one.view(np.int64)), int(two.view(np.int64))


def _sets_in(batches, width):
    """(ids, token sets) of the texts of Arrow batches, about a megabyte of text at a time."""
    hasher = WordHasher(NOT_SPACE)
    for batch in batches:
        ids, texts = batch.column(0), [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
        for a, b in chunks_by_size(texts):
            yield ids.slice(a, b - a), shingles(hasher, texts[a:b], width)


def shingle_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """One row per document: ``id``, ``n`` (set size), ``key1``, ``key2``; and counts of repeated tokens.

    Rows with a ``token`` hold how many distinct sets of one stretch of the
    input contain it; tokens seen once in a stretch are left out.
    """

    def run(batches):
        pending, seen, size = [], set(), 0

        def counts():
            tokens, n = np.unique(np.concatenate(pending), return_counts=True)
            keep = n > 1
            k = int(keep.sum())
            nothing = pa.nulls(k, pa.int64())
            return pa.record_batch([nothing, pa.array(n[keep]), nothing, nothing, pa.array(tokens[keep].view(np.int64))], names)

        for ids, sets in _sets_in(batches, width):
            keys = [set_key(s) for s in sets]
            yield pa.record_batch([ids, pa.array([len(s) for s in sets], pa.int64()), *(pa.array([k[i] for k in keys], pa.int64()) for i in (0, 1)), pa.nulls(len(sets), pa.int64())], names)
            for s, k in zip(sets, keys, strict=True):
                if len(s) and k not in seen:
                    seen.add(k)
                    pending.append(s)
                    size += len(s)
            if size > TOKENS_AT_ONCE:
                yield counts()
                pending, seen, size = [], set(), 0
        if pending:
            yield counts()

    names = ["id", "n", "key1", "key2", "token"]
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "id long, n long, key1 long, key2 long, token long")


def frequent_tokens(counts: DataFrame, postings: int) -> tuple[np.ndarray, float]:
    """A bit table of frequent tokens, and how many other sets a scanned posting meets on average.

    The table only orders tokens, so two tokens that share a bit do no harm.
    ``postings`` is the sum of all set sizes.
    """
    total = counts.groupBy("token").agg(F.sum("n").alias("n"))
    often = F.col("n") >= LONG_LIST
    met, frequent = total.agg(F.sum(F.when(~often, F.col("n") * (F.col("n") - 1))), F.count_if(often)).first()
    return bit_table(total.where(often).select("token"), frequent), (met or 0) / max(postings, 1)


def size_boundary(met: float, percent: int = PERCENT) -> int:
    """The largest set size for which pairs of prefix tokens cost less than scanning their lists.

    A prefix of p tokens gives p lists of about ``1 + met`` entries, or the
    pairs among p + 1 tokens.
    """
    size = 2
    while True:
        p = size + 1 - -(-percent * (size + 1) // 100) + 1
        if p * (p + 1) / 2 > p * (1 + met):
            return size
        size += 1


def postings(docs: DataFrame, flags, boundary: int, tasks: int, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """The signatures of every set, packed by range of signature: ``bucket``, ``signatures``, ``owners``, ``sizes``, ``often``.

    ``often`` is how many tokens of the owner's prefix are frequent. Signatures of frequent tokens only go to buckets from ``tasks`` on, which
    hold no complete lists.
    """

    def packed(sig, own, size, frequent, hot, turn):
        bucket = (mix64(sig) >> np.uint64(33)).astype(np.int64) % tasks
        bucket[hot] = tasks + turn % tasks
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        cut = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]])
        parts = [[x[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)] for x in (sig[order], own[order], size[order], frequent[order])]
        return pa.record_batch([pa.array(bucket[cut[:-1]], pa.int64()), *(pa.array(p, pa.binary()) for p in parts)], ["bucket", *PACKED])

    def run(batches):
        from pyspark import TaskContext

        table, turn = flags.value, TaskContext.get().partitionId()
        found, seen, held = [], set(), 0
        for _, sets in _sets_in(batches, width):
            for s in sets:
                n = len(s)
                need = -(-percent * n // 100)
                if n < 3 or (key := set_key(s)) in seen:
                    continue  # sets of one or two tokens link with equal sets only
                seen.add(key)
                often = flagged(table, s)
                rare = s[~often]
                first = np.concatenate([rare, s[often]])[: n - need + 2]
                hot = np.arange(len(first)) >= len(rare)
                frequent = int(hot[: n - need + 1].sum())
                if n <= boundary:
                    i, j = np.triu_indices(len(first), 1)
                    found.append((mix64(first[i]) + first[j], hot[i] & hot[j], key[0], n, frequent))
                if 100 * n >= percent * (boundary + 1):
                    found.append((first[: n - need + 1], hot[: n - need + 1], key[0], n, frequent))
                held += len(first)
            if held > TOKENS_AT_ONCE // 2:
                yield flush(found, turn)
                found, held, turn = [], 0, turn + 1
        if found:
            yield flush(found, turn)

    def flush(found, turn):
        lengths = [len(f[0]) for f in found]
        own, size, frequent = (np.repeat(np.array([f[i] for f in found], dtype=kind), lengths) for i, kind in ((2, np.int64), (3, np.int32), (4, np.int32)))
        return packed(np.concatenate([f[0] for f in found]), own, size, frequent, np.concatenate([f[1] for f in found]), turn)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "bucket long, " + ", ".join(f"{c} binary" for c in PACKED))


def least_shared(n: np.ndarray, m: np.ndarray, frequent: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """How many rare prefix tokens two sets of ``n`` and ``m`` tokens must share to link.

    Of their common tokens, at most ``frequent`` ones and those behind a
    prefix can be missing. Two small sets meet on pairs of tokens, where one
    is enough.
    """
    larger = np.maximum(n, m)
    needed = (percent * (n + m) + percent + 99) // (100 + percent) - percent * larger // 100 - frequent
    return np.where(larger <= boundary, 1, np.maximum(needed, 1))


def counted(pairs: np.ndarray) -> np.ndarray:
    """Equal pairs (columns a, b, shared, needed) as one, with the sum of what they share."""
    pairs = pairs[:, np.lexsort((pairs[1], pairs[0]))]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(pairs[:2]) != 0).any(axis=0)])[: pairs.shape[1]])
    out = pairs[:, new]
    if len(new):
        out[2] = np.add.reduceat(pairs[2], new)
    return out


def list_pairs(sig, own, size, often, boundary: int, percent: int) -> np.ndarray:
    """The pairs of owners that share signatures and whose sizes allow a link: a, b, shared, needed."""
    order = np.argsort(sig, kind="stable")
    same = np.diff(sig[order]) == 0
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    order = order[np.lexsort((own[order], sig[order]))]
    new = np.concatenate([[True], (np.diff(sig[order]) != 0) | (np.diff(own[order]) != 0)])[: len(order)]
    order = order[new]  # equal sets met once per stretch of the input
    sig, own, size, often = sig[order], own[order], size[order].astype(np.int64), often[order].astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(sig) != 0])[: len(sig)])
    lengths = np.diff(np.concatenate([starts, [len(sig)]]))
    step, held, found = 1, 0, [np.zeros((4, 0), dtype=np.int64)]
    while len(starts := starts[lengths > step]):  # each entry with the one `step` places on
        lengths = lengths[lengths > step]
        count = lengths - step
        left = np.repeat(starts - np.cumsum(count) + count, count) + np.arange(count.sum())
        right = left + step
        fits = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
        left, right = left[fits], right[fits]
        needed = least_shared(size[left], size[right], np.minimum(often[left], often[right]), boundary, percent)
        found.append(np.stack([own[left], own[right], np.ones(len(left), dtype=np.int64), needed]))
        held += len(left)
        if held > POSTINGS_PER_TASK:
            found, held = [counted(np.concatenate(found, axis=1))], 0
        step += 1
    return counted(np.concatenate(found, axis=1))


def scan_lists(packed: DataFrame, tasks: int, boundary: int, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``, ``shared``, ``needed``) of rare signatures, and the entries (``token``, ``a``, ``n``, ``often``) of frequent ones."""
    names = ["a", "b", "shared", "needed", "token", "n", "often"]

    def run(key, table):
        kinds = (np.uint64, np.int64, np.int32, np.int32)
        sig, own, size, often = (np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=t) for c, t in zip(PACKED, kinds, strict=True))
        if key[0].as_py() >= tasks:
            return pa.table([pa.array(own), *[pa.nulls(len(own), pa.int64())] * 3, pa.array(sig.view(np.int64)), pa.array(size.astype(np.int64)), pa.array(often.astype(np.int64))], names)
        pairs = list_pairs(sig, own, size, often, boundary, percent)
        return pa.table([*map(pa.array, pairs), *[pa.nulls(pairs.shape[1], pa.int64())] * 3], names)

    return packed.groupBy("bucket").applyInArrow(run, ", ".join(f"{c} long" for c in names))


def token_arrays(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``node`` and its whole set as an array, for the documents whose ids are in ``wanted``.

    Texts are the largest part of the input, so they aren't shuffled: the ids
    are broadcast as a bit table. A few more documents may come out.
    """
    ids = wanted.select("id").where("id is not null")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(ids, ids.count()))

    def chosen(batches):
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            yield batch.filter(pa.array(flagged(table.value, batch.column(0).to_numpy().view(np.uint64))))

    def run(batches):
        for _, sets in _sets_in(chosen(batches), width):
            keys = pa.array([set_key(s)[0] for s in sets], pa.int64())
            yield pa.record_batch([keys, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "tokens"])

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, "node long, tokens array<long>").dropDuplicates(["node"])


def verified(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    left, right = tokens.toDF("a", "left"), tokens.toDF("b", "right")
    both = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``: the smallest id reachable by links.

    Words are runs of characters other than ASCII white space, compared with
    A-Z lower-cased. A text without words, or null, has an empty set and is
    its own component. Repeated rows share a component. Rows without an id
    count for nothing and get the component of their set, which is null if no
    row of it has an id. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = shingle_sets(docs, id_col, text_col, width).checkpoint()
    sets = rows.where("token is null").drop("token")
    classes = sets.where("n > 0").groupBy("key1", "key2").agg(F.min("id").alias("id"), F.first("n").alias("n")).checkpoint()
    total = classes.agg(F.sum("n")).first()[0] or 0
    flags, met = frequent_tokens(rows.where("token is not null").select("token", "n"), total)
    boundary = size_boundary(met, percent)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total * (100 - percent) // 100 // POSTINGS_PER_TASK + 1)
    table = spark.sparkContext.broadcast(flags)
    found = scan_lists(postings(docs, table, boundary, tasks, id_col, text_col, width, percent), tasks, boundary, percent).checkpoint()

    near = found.where("token is null").groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.first("needed").alias("needed")).where("shared >= needed").select("a", "b")
    entries = found.where("token is not null").select("token", "a", "n", "often").distinct()
    named = classes.select(F.col("key1").alias("node"), "id")

    def tokens_of(nodes):
        return token_arrays(docs, named.join(nodes.distinct(), "node", "left_semi"), id_col, text_col, width)

    def links_among(pairs):
        return verified(pairs, tokens_of(pairs.select(F.explode(F.array("a", "b")).alias("node"))), percent).checkpoint()

    # Whole sets are large. So each set is compared with one other first, and then only with those of other components.
    pairs = near.union(list_heads(entries)).distinct().checkpoint()
    links = links_among(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    links = links.union(links_among(between_components(pairs, connected_components(links)).checkpoint()))
    blocks = unsettled_blocks(entries, connected_components(links)).checkpoint()
    links = links.union(links_between_components(blocks, tokens_of(blocks.select("node")), percent))
    joined = connected_components(links)
    groups = classes.join(joined.withColumnRenamed("node", "key1"), "key1", "left").withColumn("group", F.coalesce("component", "key1"))
    least = groups.groupBy("group").agg(F.min("id").alias("component_id"))
    named = groups.join(least, "group").select("key1", "key2", "component_id")
    out = sets.join(named, ["key1", "key2"], "left")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def between_components(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose ends aren't connected yet."""
    ends = [components.toDF(c, f"of_{c}") for c in ("a", "b")]
    placed = pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
    return placed.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def list_heads(entries: DataFrame) -> DataFrame:
    """Each set in a list of a frequent token with one other: the one that heads most of its lists."""
    heads = entries.groupBy("token").agg(F.min("a").alias("head"))
    shared = entries.join(heads, "token").where("a != head").groupBy("a", "head").count()
    return shared.groupBy("a").agg(F.max_by("head", F.struct("count", "head")).alias("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def unsettled_blocks(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs of blocks to compare: ``head``, ``block``, ``other``, and their members ``node`` with ``component``.

    Sets that share a frequent token are in one group, named by the head of
    its list. A group with several components is cut into blocks of about
    ``BLOCK`` members; a component larger than that has blocks of its own, and
    those aren't paired with each other.
    """
    placed = entries.join(components.withColumnRenamed("node", "a"), "a", "left").withColumn("component", F.coalesce("component", "a"))
    heads = placed.groupBy("token").agg(F.min("a").alias("head"), F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    members = placed.join(heads, "token").select("head", F.col("a").alias("node"), "component").distinct().checkpoint()
    sizes = members.groupBy("head", "component").count().withColumn("whole", F.when(F.col("count") >= BLOCK, F.col("component")))
    rest = sizes.groupBy("head").agg(F.coalesce(F.sum(F.when(F.col("whole").isNull(), F.col("count"))), F.lit(0)).alias("rest"))
    part = lambda column, count: F.pmod(F.xxhash64(column), F.greatest(F.ceil(F.col(count) / BLOCK), F.lit(1)))
    block = F.concat_ws("/", F.coalesce("whole", F.lit(0)), F.when(F.col("whole").isNull(), part("component", "rest")).otherwise(part("node", "count")))
    members = members.join(sizes.join(rest, "head"), ["head", "component"]).select("head", "node", "component", block.alias("block"), "whole").checkpoint()
    blocks = members.select("head", "block", "whole").distinct()
    pairs = blocks.join(blocks.toDF("head", "other", "whole_other"), "head").where("block <= other and coalesce(whole != whole_other, true)").select("head", "block", "other")
    left = pairs.join(members, ["head", "block"])
    right = pairs.where("block != other").join(members.withColumnRenamed("block", "other"), ["head", "other"])
    return left.select("head", "block", "other", "node", "component").unionByName(right.select("head", "block", "other", "node", "component"))


def links_between_components(blocks: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join different components, found by scanning the inverted lists of two blocks."""

    def run(table):
        nodes, components = table.column("node").to_pylist(), table.column("component").to_numpy().copy()
        sets = [np.array(t, dtype=np.int64) for t in table.column("tokens").to_pylist()]
        size = np.array([len(x) for x in sets])
        _, token = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(len(nodes)), size)[np.argsort(token, kind="stable")]
        length = np.bincount(token)
        first, begin, links = np.cumsum(length) - length, np.cumsum(size) - size, []
        for i in range(len(nodes)):
            mine = token[begin[i] : begin[i] + size[i]]
            n = length[mine]
            met = owner[np.repeat(first[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            both = np.bincount(met, minlength=len(nodes))
            for j in np.flatnonzero((100 * both >= percent * (size + size[i] - both)) & (components != components[i])):
                if components[j] != components[i]:
                    components[components == components[j]] = components[i]
                    links.append((nodes[i], nodes[j]))
        return pa.table([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return blocks.join(tokens, "node").groupBy("head", "block", "other").applyInArrow(run, "a long, b long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
