"""Packing documents into as few training sequences as possible.

A sequence is filled with pieces of several lengths; such a filling is a
configuration. How many sequences to fill by each configuration is a linear
program over the histogram of lengths: as few sequences as possible that hold
every piece. Multiplicative weights solve it: each length has a price, a
knapsack recursion finds the most valuable configurations at these prices, and
lengths that these cover more than their share get cheaper. The fractional
solution is rounded to whole sequences, and what rounding leaves over is packed
best-fit, longest first.

The histogram has at most one row per length up to the sequence length, so the
program's size does not depend on the corpus. The pieces themselves are only
numbered within their length and find their place from that number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveylake.llm.lineage import cut
from surveylake.llm.numbering import number_within
from surveylake.llm.tokens import word_tokenizer

#: Price updates of the linear program.
ROUNDS = 20
#: How strongly prices follow the share of a length covered so far.
LEARNING_RATE = 0.5
#: Texts encoded together, which bounds a worker's memory.
TEXTS_AT_ONCE = 1024

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``max_tokens``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Only documents
    longer than ``max_tokens`` are cut. A null or empty text is the end id
    alone. Returns ``PIECES``; ``ids`` is null unless ``keep_ids``.
    """
    step = 4 * max_tokens
    end = np.asarray([end_id], dtype="<u4").tobytes()

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), step)):
                        own = ids[start : start + step]
                        rows.append((doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own), own if keep_ids else None))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(values, kind)
                        for values, kind in zip(
                            zip(*rows, strict=True),
                            (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()),
                            strict=True,
                        )
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut_up, PIECES)


def _fillings(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack recursion: the best value within each size, and the length to take
    first there, or 0 where the size below is filled as well."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for size in range(1, capacity + 1):
        values = prices[1 : size + 1] + best[:size][::-1]
        k = int(values.argmax())
        if values[k] > best[size - 1]:
            best[size], take[size] = values[k], k + 1
        else:
            best[size] = best[size - 1]
    return best, take


def _configurations(counts: np.ndarray, capacity: int) -> Counter:
    """Fractional solution of the linear program: configuration -> number of sequences."""
    lengths = np.flatnonzero(counts)
    prices = np.zeros(capacity + 1)
    covered = np.zeros(capacity + 1)
    solution: Counter = Counter()
    for turn in range(1, ROUNDS + 1):
        # The length itself is its price to begin with: then full sequences are worth most.
        prices[lengths] = lengths * np.exp(LEARNING_RATE * (turn - 1 - covered[lengths] * ROUNDS / counts[lengths]) / ROUNDS)
        best, take = _fillings(prices, capacity)
        for length in lengths[::-1]:
            # The most valuable configuration with this length, for what is still to cover by now.
            open_share = counts[length] * turn / ROUNDS - covered[length]
            if open_share <= 0:
                continue
            filling, room = [int(length)], capacity - int(length)
            while room > 0 and best[room] > 0:
                if take[room] == 0:
                    room -= 1
                    continue
                filling.append(int(take[room]))
                room -= int(take[room])
            held = Counter(filling)
            amount = open_share / held[int(length)]
            for k, n in held.items():
                covered[k] += amount * n
            solution[tuple(sorted(filling, reverse=True))] += amount
    return solution


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit, longest first, for equal sequences at a time: (filling, number of sequences)."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def add(room: int, filling: tuple[int, ...], n: int) -> None:
        if not by_room[room]:
            insort(rooms, room)
        by_room[room].append((filling, n))

    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                n = -(-left // (capacity // length))
                add(capacity - length, (length,), n)
                left -= n
                continue
            room = rooms[at]
            filling, n = by_room[room].pop()
            if not by_room[room]:
                rooms.pop(at)
            used = min(n, left)
            if n > used:
                add(room, filling, n - used)
            add(room - length, (*filling, length), used)
            left -= used
    return [x for same in by_room.values() for x in same]


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how many sequences get each; together they hold the histogram exactly.

    ``histogram`` maps lengths from 1 to ``capacity`` to their number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    if left.any():
        # Rounded up, the configurations most used first, as long as there are pieces for them.
        for filling, amount in sorted(_configurations(left, capacity).items(), key=lambda x: (-x[1], x[0])):
            held = Counter(filling)
            n = min(int(np.ceil(amount)), *(int(left[k]) // m for k, m in held.items()))
            if n and sum(filling) == capacity:
                plan.append((filling, n))
                for k, m in held.items():
                    left[k] -= n * m
        plan += _best_fit(left, capacity)
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """The plan by length and number within the length, for a sorted search."""
    rows, taken, sequence = [], Counter(), 0
    for filling, n in plan:
        offset = 0
        for length, m in sorted(Counter(filling).items(), reverse=True):
            rows.append((length, taken[length], m, sequence, offset))
            taken[length] += n * m
            offset += length * m
        sequence += n
    columns = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
    return dict(zip(("length", "number", "each", "sequence", "offset"), columns, strict=True))


def pack(pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Every piece gets a place; the pieces of a sequence follow each other without
    gaps from 0 and take at most ``max_tokens`` together. Sequences are numbered
    from 0. Lengths must lie between 1 and ``max_tokens``. Pieces equal in all
    columns get places of their own; no pieces give no rows.
    """
    pieces = cut(pieces)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(packing_plan(histogram, max_tokens))
    numbered = number_within(pieces, "length", ["doc_id", "piece"], sum(histogram.values()), "_number")
    shared = pieces.sparkSession.sparkContext.broadcast(places)
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64())])
    at_number, at_length = numbered.columns.index("_number"), numbered.columns.index("length")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        # Lengths and numbers in one key that sorts as the plan does.
        keys = p["length"] * (1 << 48) + p["number"]
        for batch in batches:
            length, number = (np.asarray(batch.column(i), dtype=np.int64) for i in (at_length, at_number))
            k = np.searchsorted(keys, length * (1 << 48) + number, side="right") - 1
            copy, own = np.divmod(number - p["number"][k], p["each"][k])
            found = [pa.array(p["sequence"][k] + copy), pa.array(p["offset"][k] + own * length)]
            kept = [c for i, c in enumerate(batch.columns) if i != at_number]
            names = [n for n in batch.schema.names if n != "_number"]
            yield pa.RecordBatch.from_arrays([*kept, *found], names=[*names, *schema.names])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema if f.name != "_number")
    return numbered.mapInArrow(place, f"{columns}, sequence_id long, offset long")
