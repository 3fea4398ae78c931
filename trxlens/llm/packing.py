"""Packing documents into training sequences of a fixed number of tokens, as few as possible.

Only lengths matter for packing, and there are at most ``capacity`` of them, so
the whole corpus is planned from one count per length. Sets that provably
dominate every alternative are fixed first (the reduction of Martello and
Toth), which shrinks the instance; best fit in falling order packs the rest.
The plan says how many sequences hold which lengths; every piece then finds its
place from its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from trxlens.llm.arrow_rows import document_rows, map_batches, slices
from trxlens.llm.token_ids import END_ID, ID_TYPE, encoder
from trxlens.session import cut_lineage

# (number of sequences, ((length, copies in each), ...)), the longest length first.
Pattern = tuple[int, tuple[tuple[int, int], ...]]
_END = np.array([END_ID], ID_TYPE).tobytes()
_PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, part int, place long"


def dominating_sets(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix sets that some best packing contains, and take them out of ``counts``.

    With an item of length ``a``, a set dominates when each other choice that
    fits beside ``a`` could be exchanged for it without needing more room:
    nothing else fits; one item fills the room exactly; no two items fit
    together; or at most two fit and the chosen two are each the longest possible.
    """
    fixed: list[Pattern] = []
    lengths = sorted(counts)

    def take(*items: int) -> None:
        copies = {x: items.count(x) for x in items}
        times = min(counts[x] // k for x, k in copies.items())
        fixed.append((times, tuple(sorted(copies.items(), reverse=True))))
        for x, k in copies.items():
            counts[x] -= times * k
            if not counts[x]:
                del counts[x]
                lengths.remove(x)

    def longest(room: int, *used: int) -> int | None:
        """The longest item that fits, besides those used."""
        for x in reversed(lengths[: bisect_right(lengths, room)]):
            if counts[x] > used.count(x):
                return x
        return None

    def smallest(k: int, used: int) -> int:
        """The sum of the ``k`` smallest items besides one of length ``used``."""
        total = 0
        for x in lengths:
            n = min(k, counts[x] - (x == used))
            total, k = total + n * x, k - n
            if not k:
                return total
        return capacity + 1

    for a in sorted(counts, reverse=True):
        while a in counts:
            room = capacity - a
            b = longest(room, a)
            if b is None:
                take(a)
            elif b == room or smallest(2, a) > room:
                take(a, b)
            elif smallest(3, a) > room and (c := longest(room - b, a, b)) is not None:
                above = bisect_right(lengths, c)
                if above < len(lengths) and 2 * lengths[above] <= room:
                    break
                take(a, b, c)
            else:
                break
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best fit in falling order, for all items of a length and all sequences alike at once."""
    open_: dict[int, list[Pattern]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: Pattern) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append(pattern)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                put(capacity, (-(-left // (capacity // length)), ()))
                continue
            room = rooms[at]
            n, held = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            each = room // length
            full = min(n, left // each)
            if full:
                put(room - each * length, (full, (*held, (length, each))))
                left -= full * each
            if n > full and left:  # fewer are left than one sequence takes
                put(room - left * length, (1, (*held, (length, left))))
                left, full = 0, full + 1
            if n > full:
                put(room, (n - full, held))
    return [p for patterns in open_.values() for p in patterns if p[1]]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Sequences for ``counts`` items of each length (1 to ``capacity``)."""
    left = {k: n for k, n in counts.items() if n}
    return dominating_sets(left, capacity) + best_fit(left, capacity)


def cut_pieces(documents: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """One row per piece: its tokens' place in the document, length and checksum, and its number in its task and length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        part, encode, seen = TaskContext.get().partitionId(), encoder(tokenizer).encode, [0] * (capacity + 1)
        names = [c.split()[0] for c in _PIECES.split(", ")]
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = memoryview(encode(text) + _END)
                total = len(ids) // ID_TYPE.itemsize
                start, end = 0, total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start * 4 : end * 4]), part, seen[length]))
                    seen[length] += 1
                    start, end = end, end + capacity
            yield dict(zip(names, zip(*rows))) if rows else {n: [] for n in names}

    return cut_lineage(map_batches(document_rows(documents, "doc_id", "text"), cut, _PIECES))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Pack every document (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    A NULL text is empty: the end id alone. Documents longer than ``capacity``
    are cut into pieces of that length, of which the first may be shorter; rows
    that share an id are packed as documents of their own. Returns per piece
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    pieces = cut_pieces(documents, tokenizer, capacity)
    per_task = pieces.groupBy("part", "length").agg(F.count("*").alias("n")).transform(cut_lineage)
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # capacity rows at most

    # Runs of equal sequences: the items of one length in a run are numbered one after another.
    given, runs, sequence = dict.fromkeys(counts, 0), [], 0
    for times, items in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in items:
            runs.append((length, given[length], sequence, copies, offset))
            given[length] += times * copies
            offset += length * copies
        sequence += times
    runs.sort()
    keys = np.array([r[:2] for r in runs], np.int64).reshape(-1, 2)
    first, copies, offsets = np.array([r[2:] for r in runs], np.int64).reshape(-1, 3).T
    by_length = np.searchsorted(keys[:, 0], np.arange(capacity + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = np.empty(len(length), np.int64)
            for x in np.unique(length):
                own, (low, high) = length == x, by_length[x : x + 2]
                run[own] = low + np.searchsorted(keys[low:high, 1], number[own], side="right") - 1
            at, copy = np.divmod(number - keys[run, 1], copies[run])
            kept = {c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield kept | {"sequence_id": first[run] + at, "offset": offsets[run] + copy * length}

    before = Window.partitionBy("length").orderBy("part")
    bases = per_task.select("part", "length", (F.sum("n").over(before) - F.col("n")).alias("base"))
    numbered = pieces.join(bases, ["part", "length"]).withColumn("number", F.col("base") + F.col("place"))
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_batches(numbered.withColumn("length", F.col("length").cast("long")), place, columns)
