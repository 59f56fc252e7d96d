"""Corpus operators against brute force, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import oracle
import pytest
from pyspark.sql import functions as F

from churnscope.llm import components, decontaminate, flags, line_dedup, ngram_join, packing, sharding, url_trust, vector_search

WORDS = [f"w{i}" for i in range(400)]


def made_up_texts(seed=1):
    """Texts with near copies, groups of copies, short and odd ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n\t ", "one", "One", "one two three", "one  two\tTHREE", "é É", "x" * 50_000, "a\n" * 3000]
    for _ in range(12):
        base = [rng.choice(WORDS) for _ in range(rng.choice([6, 9, 30, 120]))]
        for _ in range(rng.choice([1, 3, 8])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, node string")


def low(text):
    return (text or "").encode().lower().decode()


@pytest.mark.parametrize("long_list", [ngram_join.LONG_LIST, 2])
def test_near_duplicates(docs, monkeypatch, long_list):
    monkeypatch.setattr(ngram_join, "LONG_LIST", long_list)  # 2: nearly all lists take the way of frequent tokens
    monkeypatch.setattr(ngram_join, "BLOCK", 4)
    sets = {}
    for r in docs.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", low(r["text"]))
        sets[r["doc_id"]] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r[0]: (r[1], r[2]) for r in ngram_join.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 5


def test_texts_are_not_shuffled_to_find_their_sets(spark):
    long = " ".join(random.Random(4).choices(WORDS, k=60_000))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, long), (None, long), (-3, "a b c")], "doc_id long, text string")
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: set(blocks.getAllFiles().mkString("\n").split("\n"))
    before, threshold = files(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with many ids
    try:
        ids = spark.createDataFrame([(1,), (-3,), (None,)], "id long")
        sets = ngram_join.token_arrays(docs, ids, "doc_id", "text", 5).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(len(r["tokens"]) for r in sets) == [1, 2]
    assert sum(os.path.getsize(f) for f in files() - before if os.path.isfile(f)) < len(long) / 10


def test_components_of_odd_edges(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 5), (9, 8), (7, 7), (8, 9), (None, 3), (3, 20), (20, 11)], "x long, y long")
    assert dict(map(tuple, components.connected_components(edges).collect())) == {4: 3, 5: 3, 9: 8, 20: 3, 11: 3}
    assert components.connected_components(edges.limit(0)).count() == 0


def test_repeated_lines(spark):
    common, other = "A line that stands in many documents, again", "Another line of at least forty characters"
    texts = [f"start {i}\n {common.upper() if i % 2 else common}\t\nend" for i in range(6)] + [common, f"{common}\n{common}", f"{other}\n" * 9, None, "", "\n\n"]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, keep int")
    got = {r["doc_id"]: r["text"] for r in line_dedup.apply_bitmaps(line_dedup.line_bitmaps(rows)).collect()}
    assert got == {**{i: f"start {i}\nend" for i in range(6)}, **dict(enumerate(texts[6:], 6)), 6: ""}


def test_repeated_lines_against_sql(spark, sf0001, monkeypatch):
    monkeypatch.setattr(oracle, "TABLES", ("documents",))
    oracle.assert_same(line_dedup.deduplicated_lines(spark, sf0001), sf0001, line_dedup.DEDUPLICATED_LINES_SQL)


@pytest.mark.parametrize("broadcast", [decontaminate.BROADCAST_WINDOWS, 0])
def test_benchmark_passages(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", broadcast)
    rng = random.Random(3)
    items = {1: rng.choices(WORDS, k=30), 2: rng.choices(WORDS, k=13), 3: ["only", "three", "words"], 4: [], 5: None}
    texts = [None, "", "...", "Only; THREE words", "only three", " ".join(items[1][4:17]) + " tail", " ".join(items[1][:12]), ",".join(rng.choices(WORDS, k=500) + items[2] + items[1]), "only three words " * 5]
    benchmark = spark.createDataFrame([(k, None if v is None else " ".join(v)) for k, v in items.items()], "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = {}
    for i, t in enumerate(texts):
        words, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t)), set(), set()
        for k, item in items.items():
            n = min(13, len(item or []))
            for a, b in itertools.product(range(len(words) - n + 1), range(len(item or []) - n + 1)):
                if n and words[a : a + n] == item[b : b + n]:
                    hit |= set(range(a, a + n))
                    found.add(k)
        want[i] = (len(words), len(hit), found)
    got = {r["doc_id"]: (r["n_words"], sum(s["length"] for s in r["spans"]), set(r["items"])) for r in decontaminate.contaminated_spans(docs, benchmark).collect()}
    assert got == want
    assert {r["doc_id"] for r in decontaminate.without_contaminated(docs, benchmark).collect()} == {0, 1, 2, 4, 6}
    assert {r["text"] for r in decontaminate.without_passages(docs, benchmark).where("doc_id in (4, 5)").collect()} == {"only three", "tail"}
    assert decontaminate.contaminated_spans(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_large_benchmarks_shuffle_no_copies_of_a_text(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    words = random.Random(4).choices(WORDS, k=6000)
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words[3000:3020]))], "item_id long, text string")
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: set(blocks.getAllFiles().mkString("\n").split("\n"))
    before = files()
    assert decontaminate.contaminated_spans(docs, benchmark).first()["spans"][0]["start"] == 3000
    assert sum(os.path.getsize(f) for f in files() - before if os.path.isfile(f)) < 20 * len(" ".join(words))


def test_packing_is_whole_and_near_its_bound(spark, docs, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 20)  # several tasks and rounds
    pieces = packing.token_pieces(docs, length=64)
    rows = packing.pack(pieces, capacity=64).collect()
    encode = packing.encoder().encode_ordinary
    for r in docs.collect():
        mine = sorted((x for x in rows if x["doc_id"] == r["doc_id"]), key=lambda x: x["piece"])
        assert np.frombuffer(b"".join(x["ids"] for x in mine), "<u4").tolist() == [*encode(r["text"] or ""), 0]
        assert all(x["length"] == 64 for x in mine[1:])
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 64
    assert len(sequences) <= packing.lower_bound(np.array([r["length"] for r in rows]), 64) + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_no_task_packs_all_that_hardly_fits(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 500)
    pieces = spark.range(5000).selectExpr("id", "700 + pmod(xxhash64(id), 301) AS length")  # two to a sequence, never three
    packed = packing.pack(pieces).cache()
    assert packed.count() == 5000 and packed.select("sequence_id").distinct().count() <= 2501
    assert packed.groupBy(F.shiftright("sequence_id", 32)).count().agg(F.max("count")).first()[0] < 750


@pytest.mark.parametrize("seed", range(5))
def test_packing_bound_never_exceeds_the_best(seed):
    rng = np.random.default_rng(seed)

    def fewest(lengths, free, capacity):
        if not lengths:
            return len(free)
        size, *rest = lengths
        options = [fewest(rest, (*free[:i], f - size, *free[i + 1 :]), capacity) for i, f in enumerate(free) if f >= size]
        return min([*options, fewest(rest, (*free, capacity - size), capacity)])

    for _ in range(40):
        capacity = int(rng.integers(2, 30))
        lengths = rng.integers(1, capacity + 1, rng.integers(1, 7))
        assert packing.lower_bound(lengths, capacity) <= fewest(lengths.tolist(), (), capacity)


def test_long_runs_of_white_space_are_encoded(spark):
    text = "a{}b <|endoftext|>"
    docs = spark.createDataFrame([(1, text.format(" " * 1_200_000))], "doc_id long, text string")
    start, space, *end = packing.encoder().encode_ordinary(text.format("  "))  # each space but the last is a token
    got = np.frombuffer(packing.token_pieces(docs, length=10_000_000).first()["ids"], "<u4")
    assert got.tolist() == [start, *[space] * 1_199_999, *end, 0]


def test_shards_are_even_and_keep_copies_together(spark):
    texts = ["copy"] * 40 + [None, ""] + ["x" * (i * 7 % 90) for i in range(300)]
    rows = sharding.shard(spark.createDataFrame([(i % 330, t) for i, t in enumerate(texts)], "doc_id long, text string")).toPandas()
    assert len(rows) == len(texts)
    assert rows.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])
    loads = rows.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= rows.groupby("text_crc32")["size"].sum().max()


def test_search_is_exact(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    rng = np.random.default_rng(5)
    vectors = [list(map(float, v)) for v in rng.normal(size=(180, 6))] + [[0.5] * 6] * 30 + [None, [float("nan")] * 6, [None] * 6, [], [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = sorted(map(tuple, vector_search.top_k(rows, F.col("vec_id") % 20 == 0, k=7).collect()))
    whole = np.floor(np.array(vectors[:210]) * 1024).astype(np.int64)
    want = []
    for q in range(0, 210, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(210), -scores)) if i != q][:7]
        want += [(q, k, i, scores[i]) for k, i in enumerate(best, 1)]
    assert got == want


def test_blocks_that_cannot_win_are_not_read(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    rng = np.random.default_rng(6)
    near, far = rng.integers(900, 1000, (100, 4)), rng.integers(-1000, -900, (300, 4))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([near, far]))], "id long, vector array<long>")
    exact, cells = vector_search.approximation_file(rows, str(tmp_path))
    found = vector_search.scan_cells(cells, exact.where("id < 3"), k=5).join(exact, "place")
    assert found.groupBy("query").count().where("count >= 5").count() == 3
    assert found.where("id >= 100").isEmpty() and found.count() < 3 * 50


def test_repeated_query_ids_share_their_results(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 0.0]), (2, [0.0, 2.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = vector_search.top_k(rows, F.col("vec_id") == 0, k=2, scale=1).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 3), (0, 2, 2, 2)]


def test_urls(spark):
    link = '<a href="{}">x</a>'
    pages = [
        (1, "https://WWW.Example.com/en/a?x", ""), (2, "http://a.example.com/en/", ""), (3, "http://a.example.com/de/", ""), (4, "http://example.com", ""),
        (5, "x.net/es/", ""), (6, None, None), (7, "http://spam.net/es/1#a", ""), (8, "http://friend.org/1", link.format("http://spam.net/buy")),
        (9, "http://good.com/", link.format("//Liked.org/x")), (10, "http://liked.org/y", ""), (11, "http://alone.org/", ""),
    ]
    rows = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).orderBy("page_id").collect()
    got = [(r["rule"], r["verdict"]) for r in rows]
    assert got == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), (None, "allow"),
        (None, "allow"), (None, "allow"), ("net/es/", "block"), (None, "block"), ("com/", "allow"), (None, "allow"), (None, "allow"),
    ]
    assert (rows[0]["host"], rows[0]["path"], rows[3]["path"], rows[5]["host"]) == ("www.example.com", "/en/a", "", "")


def test_the_blocked_share_of_a_host_decides(spark):
    """Of ten pages, one or seven are blocked by a rule."""
    pages = [(f"http://{host}.net/{'es' if i < n else 'de'}/{i}", "") for host, n in (("large", 1), ("spam", 7)) for i in range(10)]
    rows = url_trust.judge_urls(spark.createDataFrame(pages, "url string, html string"), id_col="url").where("rule is null").collect()
    assert {(r["host"], r["verdict"]) for r in rows} == {("large.net", "allow"), ("spam.net", "block")}


def test_trust_reaches_the_end_of_a_long_chain(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1.0) for i in range(32)], "source string, target string, share double")
    scores = dict(map(tuple, url_trust.spread(spark.createDataFrame([("h0", 1.0)], "host string, seed double"), links).collect()))
    assert scores == pytest.approx({f"h{i}": 0.15 * 0.85**i for i in range(33)})


def test_hash_of_words_is_stable():
    """Equal words hash alike wherever they stand."""
    hasher = ngram_join.WordHasher(ngram_join.NOT_SPACE)
    words, first = hasher.hash([b"a bb ccc", b"", b"ccc bb"])
    assert first.tolist() == [0, 3, 3, 5] and words[2] == words[3] and words[1] == words[4] and len(set(words.tolist())) == 3
    assert hashlib.md5(words.tobytes()).digest() == hashlib.md5(hasher.hash([b"a", b"bb", b"ccc ccc", b"bb"])[0].tobytes()).digest()


def test_a_bit_table_takes_few_jobs(spark):
    """However many shuffle partitions there are."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids = [3, 64, 70_000]
    session.sparkContext.setJobGroup("bit table", "")
    table = flags.bit_table(session.createDataFrame([(i,) for i in ids], "id long"), len(ids))
    session.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert flags.flagged(table, np.array([3, 4, 64, 70_000, 70_001], dtype=np.uint64)).tolist() == [True, False, True, True, False]
    assert len(session.sparkContext.statusTracker().getJobIdsForGroup("bit table")) < 10
