"""Packing of texts into token sequences of a fixed length, as few as possible.

Texts are encoded where they are read and packed there at once, in blocks of some million ids.
Only sequences that a block fills to the last id are final. What would stand in the others, a few
of each block, is gathered from all blocks and packed again together with some short pieces, so
nearly all ids stay where they are and next to no room is lost between blocks.

A packing is planned on the number of pieces of each length: a pattern of lengths is chosen for
one sequence and repeated as often as the counts allow.

A pattern is chosen by best-two-fit: fill the sequence greedily with the longest pieces that
fit, then replace its smallest piece by two unpacked ones that fit the widened gap more tightly.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.llm.ragged import slices
from possum.llm.tables import stored
from possum.llm.tokens import TokenEncoder

_ENCODERS: dict[str, TokenEncoder] = {}
BLOCK_IDS = 8_000_000
SHORT = 8  # every second piece below this part of a sequence waits for the gaps that blocks leave
ROWS_PER_BATCH = 2_000
_PIECES = "doc_id long, piece int, start long, length long, ids array<int>"


def text_pieces(docs: DataFrame, tokenizer_file: str, most: int, end_id: int = 0) -> DataFrame:
    """Pieces of each text's ids, closed by ``end_id``; texts of over ``most`` ids are cut.

    All pieces of a cut text are full but for the first.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer_file) or _ENCODERS.setdefault(tokenizer_file, TokenEncoder(tokenizer_file))
        for batch in batches:
            for part in slices(batch, "text"):
                rows, every = [], array("I")
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text")):
                    ids, stop = encoder.encode(text.as_py() or ""), 0
                    ids.append(end_id)
                    every.extend(ids)
                    for piece in range(-(-len(ids) // most)):
                        start, stop = stop, stop + ((len(ids) - 1) % most + 1 if piece == 0 else most)
                        rows.append((doc_id, piece, start, stop - start))
                doc_ids, pieces, starts, lengths = zip(*rows)
                ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(np.frombuffer(every, dtype=np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), ids],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def plan_packing(counts: np.ndarray, most: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length in sequences of ``most`` ids.

    Each row places the pieces of one length with ranks ``first`` to ``last`` - 1: ``each`` in a
    row from ``offset`` on, in sequences numbered from ``sequence``.
    """
    left, sequence, rows = counts.astype(np.int64).copy(), 0, []
    placed = np.zeros(len(left), dtype=np.int64)
    while left.any():
        used: dict[int, int] = {}
        gap = most
        while gap:  # the longest that fits, as often as it does
            fits = np.flatnonzero(left[:gap + 1])
            length = next((int(n) for n in fits[::-1] if left[n] > used.get(int(n), 0)), 0)
            if not length:
                break
            times = min(gap // length, int(left[length]) - used.get(length, 0))
            used[length] = used.get(length, 0) + times
            gap -= times * length
        if gap and len(used) > 1:
            smallest = min(used)
            pair = _best_pair(left, used, smallest, gap + smallest)
            if pair:
                used[smallest] -= 1
                for length in pair:
                    used[length] = used.get(length, 0) + 1
        used = {n: k for n, k in used.items() if k}
        times = min(int(left[n]) // k for n, k in used.items())
        offset = 0
        for length, each in sorted(used.items(), reverse=True):
            rows.append((length, placed[length], placed[length] + each * times, each, sequence, offset))
            placed[length] += each * times
            left[length] -= each * times
            offset += each * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "each", "sequence", "offset"]).astype("int64")


def _best_pair(left: np.ndarray, used: dict[int, int], smallest: int, room: int) -> tuple[int, int] | None:
    """Two unpacked lengths that together fill more of ``room`` than ``smallest`` does."""
    free = left[:room + 1].copy()
    for length, times in used.items():
        if length <= room:
            free[length] -= times
    lengths = np.flatnonzero(free > 0)
    if not len(lengths):
        return None
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    # a length of which one piece is left can't be its own partner
    at -= (lengths[at] == lengths) & (free[lengths] < 2) & (at >= 0)
    partner = np.where(at >= 0, lengths[at], 0)
    total = np.where(partner > 0, lengths + partner, 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(partner[best])) if total[best] > smallest else None


def _placed(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and the ids that each sequence holds."""
    counts = np.bincount(lengths, minlength=most + 1)
    plan = plan_packing(counts, most).sort_values(["length", "first"])
    order = np.argsort(lengths, kind="stable")
    rank = np.empty(len(lengths), dtype=np.int64)
    rank[order] = np.arange(len(lengths)) - (np.cumsum(counts) - counts)[lengths[order]]
    row = np.searchsorted((plan["length"] * 2**32 + plan["first"]).to_numpy(), lengths * 2**32 + rank, side="right") - 1
    first, each, start, offset = (plan[name].to_numpy()[row] for name in ("first", "each", "sequence", "offset"))
    sequence = start + (rank - first) // each
    return sequence, offset + (rank - first) % each * lengths, np.bincount(sequence, weights=lengths)


def _pack(pieces: DataFrame, most: int, final: bool) -> DataFrame:
    """Pieces with their places, block by block.

    Unless ``final``, pieces whose sequence has room left get no place. Final sequences have
    negative numbers, so that both kinds can stand together.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, n_ids = TaskContext.get().partitionId() * 2**32, [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal number
            table = pa.Table.from_batches(block)
            lengths = table.column("length").to_numpy()
            open_ = np.zeros(len(lengths), dtype=bool)
            if not final:
                open_[::2] = lengths[::2] < most // SHORT
            sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
            sequence[~open_], offset[~open_], filled = _placed(lengths[~open_], most)
            if not final:
                open_ |= filled[sequence] < most
            numbers = -1 - number - sequence if final else number + sequence
            number += len(filled)
            table = table.append_column("sequence_id", pa.array(numbers, pa.int64(), mask=open_)).append_column(
                "offset", pa.array(offset, pa.int64(), mask=open_))
            yield from table.combine_chunks().to_batches(max_chunksize=ROWS_PER_BATCH)

        for batch in batches:
            if batch.num_rows:
                block.append(batch)
                n_ids += len(batch.column("ids").flatten())
            if n_ids >= BLOCK_IDS:
                yield from packed()
                block, n_ids = [], 0
        if block:
            yield from packed()

    return pieces.mapInArrow(pack, _PIECES + ", sequence_id long, offset long")


def pack_texts(docs: DataFrame, tokenizer_file: str, most: int = 2048) -> DataFrame:
    """Every piece of every text of ``docs`` (``doc_id``, ``text``) with its place.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (the piece's token ids),
    ``sequence_id`` and ``offset``. A null or empty text is the end id alone.
    """
    pieces = stored(_pack(text_pieces(docs, tokenizer_file, most), most, final=False), "pieces")
    left = pieces.where("sequence_id is null").drop("sequence_id", "offset")
    blocks = ceil((left.agg(F.sum("length")).first()[0] or 1) / BLOCK_IDS)
    packed = _pack(left.repartition(blocks, "doc_id", "piece"), most, final=True)
    return pieces.where("sequence_id is not null").unionByName(packed)
