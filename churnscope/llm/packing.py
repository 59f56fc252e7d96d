"""Best-fit packing of tokenised documents into sequences of fixed length.

Texts are tokenised once and only the lengths of their pieces are packed.
Pieces are dealt to tasks by hash; each task runs best-fit decreasing and
compares its number of sequences with a lower bound from dual-feasible
functions. The sequences that keep a task above its bound, and its emptiest
one, are opened again. Their pieces meet those of other tasks in the next,
much smaller round, until one task holds all that is open or a round hardly
saves a sequence. No task ever gets many more than ``PIECES_PER_TASK``.
"""

from __future__ import annotations

import base64
import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.text import chunks_by_size
from churnscope.sources.tables import read_table

LENGTH = 2048
END_ID = 0
PIECES_PER_TASK = 50_000
PARTS = 32  # the finest division of a sequence that the lower bound tries
RANKS_FILE = "byte_bpe_50k.tiktoken"  # the vocabulary of byte_bpe_50k.json, for a faster encoder of the same ids
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TOKENIZER_FILE = "byte_bpe_50k.json"
LONG_SPACE = 100_000  # characters; the faster encoder overflows its stack on about a million

_encoders: dict = {}


def encoder(folder: str | None = None):
    """The tokenizer in ``folder`` (default: the environment's TOKENIZER_DIR), loaded once per process."""
    import tiktoken

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    if path not in _encoders:
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        _encoders[path] = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encoders[path]


def patient_encoder(folder: str | None = None):
    """The same tokenizer in a slower library that takes any text."""
    from tokenizers import Tokenizer

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    if path not in _encoders:
        _encoders[path] = Tokenizer.from_file(path)
        _encoders[path].encode_special_tokens = True
    return _encoders[path]


def token_ids(text: str, folder: str | None = None) -> list[int]:
    """The ids of a text; one with a long run of white space takes the slower encoder."""
    if len(text) >= LONG_SPACE and any(m.end() - m.start() >= LONG_SPACE for m in re.finditer(r"\s+", text)):
        return patient_encoder(folder).encode(text, add_special_tokens=False).ids
    return encoder(folder).encode_ordinary(text)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, with_ids: bool = True, folder: str | None = None) -> DataFrame:
    """``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if wanted, ``ids`` (little-endian 32-bit).

    A document is its tokens and one end token; null counts as the empty text.
    A longer one is cut into pieces of ``length``, of which the first may be shorter.
    """
    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for a, b in chunks_by_size(texts):
                owners, out = [], []
                for i in range(a, b):
                    ids = np.array([*token_ids(texts[i], folder), END_ID], dtype="<u4")
                    cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                    for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        data = ids[start:end].tobytes()
                        owners.append(i)
                        out.append((k, start, end - start, zlib.crc32(data), *[data] * with_ids))
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * with_ids]
                yield pa.record_batch([batch.column(0).take(pa.array(owners)), *(pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True))], names)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = f"`{id_col}` {rows.dtypes[0][1]}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return rows.mapInArrow(run, schema)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """No packing of these lengths needs fewer sequences.

    Two families of dual-feasible functions. For each cut up to half the
    capacity, lengths below it count nothing and those that leave less than it
    free count a whole sequence. And for each k, a length counts as many k-th
    parts of a sequence as it exceeds (k + 1)-th parts.
    """
    n = np.bincount(lengths, minlength=capacity + 1)
    count, total = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    cut = np.arange(capacity // 2 + 1)
    below = np.where(cut > 0, total[np.maximum(cut - 1, 0)], 0)
    filled = (count[-1] - count[capacity - cut]) * capacity + total[capacity - cut] - below
    least = -(-filled.max() // capacity)
    sizes = np.flatnonzero(n)
    for k in range(1, PARTS):
        parts, rest = np.divmod((k + 1) * sizes, capacity)
        least = max(least, -(-(n[sizes] * np.where(rest == 0, k * sizes, parts * capacity)).sum() // (k * capacity)))
    return int(least)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of each length, and the free room per sequence."""
    place, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has r free
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, k = capacity, len(free)
            free.append(capacity)
        place[i], offset[i] = k, capacity - room
        free[k] = room - size
        by_room[room - size].append(k)
        rooms |= 1 << (room - size)
    return place, offset, np.array(free, dtype=np.int64)


def to_reopen(free: np.ndarray, gap: int, capacity: int) -> np.ndarray:
    """Marks the emptiest sequences whose free room adds up to ``gap`` sequences and one more; full ones never."""
    order = np.argsort(-free, kind="stable")
    before = np.concatenate([[0], np.cumsum(free[order])[:-1]])
    out = np.zeros(len(free), dtype=bool)
    out[order] = (before < (gap + 1) * capacity) & (free[order] > 0)
    return out


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = LENGTH) -> DataFrame:
    """The rows with ``sequence_id`` and ``offset``.

    Every row goes to exactly one sequence, and a sequence is gapless from 0.
    Lengths are from 1 to ``capacity``. Columns named like the added ones are
    replaced. No rows: no sequences.
    """
    rows = pieces.drop("sequence_id", "offset", "_open", "_task")
    out_schema = ", ".join(f"`{n}` {t}" for n, t in rows.dtypes) + ", sequence_id long, offset long, _open boolean"
    rows = rows.checkpoint()
    keys, settled, first = rows.columns, [], 0
    count, opened = rows.count(), None

    def one_task(tasks, first):
        def run(key, table):
            lengths = table.column(length_col).to_numpy().astype(np.int64)
            place, offset, free = best_fit(lengths, capacity)
            again = to_reopen(free, len(free) - lower_bound(lengths, capacity), capacity) if tasks > 1 else np.zeros(len(free), dtype=bool)
            ids = ((first + key[0].as_py()) << 32) + place
            return table.select(keys).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset)).append_column("_open", pa.array(again[place]))

        return run

    while True:
        tasks = -(-count // PIECES_PER_TASK) or 1
        dealt = rows.withColumn("_task", F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys], F.lit(first)), F.lit(tasks)))
        packed = dealt.groupBy("_task").applyInArrow(one_task(tasks, first), out_schema).checkpoint()
        first += tasks
        starts = F.col("offset") == 0  # one row of each sequence
        made, again, count = packed.agg(F.count_if(starts), F.count_if(starts & F.col("_open")), F.count_if("_open")).first()
        if tasks == 1 or not count or (opened is not None and opened - made < tasks):
            settled.append(packed.drop("_open"))
            break
        settled.append(packed.where("not _open").drop("_open"))
        rows, opened = packed.where("_open").select(*[f"`{k}`" for k in keys]), again
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack(token_pieces(docs, with_ids=False))
