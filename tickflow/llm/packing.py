"""Packing tokenized documents into training windows of a fixed length.

Each task packs the documents of its own partition as they arrive. A document longer than a window
fills whole windows; what is left goes where it keeps the squared counts of partly filled windows
smallest (the sum-of-squares rule), which keeps every fill level available and so leaves few windows
open. The counts are kept in an array with one entry per level.

Windows still open at the end of a partition are emptied into each other by cutting documents, and
the one that remains is cut into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.bpe import BytePairCodec, codec_for, tokenizer_file

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
# Open windows a task holds at most before it empties them into each other (8 KB each at 2048 tokens).
MAX_OPEN_WINDOWS = 2048
_PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_TASK_BITS = 33


@dataclass
class Piece:
    """Consecutive ids of one document: ``start`` is the number of the document's ids before them."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[:size], self.doc_tokens),
            Piece(self.doc_id, self.start + size, self.ids[size:], self.doc_tokens),
        )


class SumOfSquaresPacker:
    """Online packing of one partition. ``add`` and ``finish`` give the windows completed so far, as lists of pieces."""

    def __init__(self, window: int = WINDOW_TOKENS, max_open: int = MAX_OPEN_WINDOWS):
        self.window, self.max_open = window, max_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window + 1)]

    def _level_for(self, size: int) -> int:
        """The level (0: a new window) whose use for ``size`` tokens leaves the smallest sum of squared counts.

        Moving a window from level h to h + size changes the sum by 2 (N[h + size] - N[h]) + 2; a level
        of 0 or of a full window is not counted. Ties go to the fullest window.
        """
        before = self.counts[: self.window - size + 1]
        after = self.counts[size:]
        change = 2 * (after - before) + 2
        change[0] -= 1
        change[-1] = 1 - 2 * before[-1]
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece.ids) >= self.window:
            full, piece = piece.cut(self.window)
            yield [full]
        size = len(piece.ids)
        if not size:
            return
        level = self._level_for(size)
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1
            if self.counts.sum() > self.max_open:
                yield from self._merge_open()

    def _merge_open(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with the pieces of the emptiest, cutting where one does not fit; one stays open."""
        windows = [w for level in self.open for w in level]
        self.counts[:] = 0
        self.open = [[] for _ in range(self.window + 1)]
        loose: list[Piece] = []
        while windows:
            target = windows.pop()
            room = self.window - sum(len(p.ids) for p in target)
            while room:
                if not loose:
                    if not windows:
                        break
                    loose = windows.pop(0)
                piece = loose.pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    loose.append(rest)
                target.append(piece)
                room -= len(piece.ids)
            if room:
                self._keep(target, self.window - room)
            else:
                yield target
        if loose:
            self._keep(loose, sum(len(p.ids) for p in loose))

    def _keep(self, pieces: list[Piece], level: int) -> None:
        self.open[level].append(pieces)
        self.counts[level] += 1

    def finish(self) -> Iterator[list[Piece]]:
        yield from self._merge_open()
        rest = [p for level in self.open for w in level for p in w]
        left = sum(len(p.ids) for p in rest)
        while left:
            size = 1 << (left.bit_length() - 1)
            left -= size
            pieces = []
            while size:
                piece = rest.pop(0)
                if len(piece.ids) > size:
                    piece, more = piece.cut(size)
                    rest.insert(0, more)
                pieces.append(piece)
                size -= len(piece.ids)
            yield pieces


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    window: int = WINDOW_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document: ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` holds the piece's token ids (little-endian unsigned 32-bit). Every document ends with the
    end-of-document id, so a null or empty text is one piece of one token. Sequences are gapless; those
    shorter than ``window`` have a power of two as their length. Rows are not moved between tasks, and
    only ``id_col`` and ``text_col`` are read; repeated rows are packed as often as they occur.
    """
    with open(tokenizer_file(tokenizer), "rb") as f:
        vocabulary = f.read()
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"`{id_col}` {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(vocabulary)
        if not hasattr(codec, "fast"):
            ranks = {b: i for i, b in codec.bytes_of.items() if i not in codec.special.values()}
            codec.fast = tiktoken.Encoding(
                "documents", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens=codec.special
            )
        packer = SumOfSquaresPacker(window)
        sequence = TaskContext.get().partitionId() << _TASK_BITS
        done: list[list[Piece]] = []
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = _ids(codec, text.as_py() or "")
                ids.append(END_OF_DOCUMENT)
                done.extend(packer.add(Piece(doc_id, 0, np.array(ids, "<u4"), len(ids))))
                if len(done) >= 256:
                    yield _rows(done, sequence, id_col, id_type)
                    sequence += len(done)
                    done = []
        done.extend(packer.finish())
        if done:
            yield _rows(done, sequence, id_col, id_type)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)


def _ids(codec: BytePairCodec, text: str) -> list[int]:
    try:
        return codec.fast.encode(text, allowed_special="all")
    except ValueError:  # a run of white space too long for the library's pattern
        return np.frombuffer(codec.encode(text), "<u4").tolist()


def _rows(windows: list[list[Piece]], first: int, id_col: str, id_type: pa.DataType) -> pa.RecordBatch:
    pieces = [p for w in windows for p in w]
    lengths = [len(p.ids) for p in pieces]
    offsets = [o for w in windows for o in np.cumsum([0] + [len(p.ids) for p in w[:-1]]).tolist()]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p.doc_id for p in pieces], id_type),
            pa.array([p.start for p in pieces], pa.int64()),
            pa.array(lengths, pa.int64()),
            pa.array([p.ids.tobytes() for p in pieces], pa.binary()),
            pa.array([p.doc_tokens for p in pieces], pa.int64()),
            pa.array([first + i for i, w in enumerate(windows) for _ in w], pa.int64()),
            pa.array(offsets, pa.int64()),
        ],
        names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
