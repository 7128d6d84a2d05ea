"""Byte-level BPE encoding and decoding as a bounded-lookahead transducer.

Text streams in, token ids stream out. A token is emitted once no later byte can change it. How many
bytes that takes is a property of the merge list, its *sufficient lookahead*: a merge at some place
can only be prevented by an earlier-ranked merge that takes its right part, which in turn can only be
prevented by one ranked earlier still, so each chain of such conflicts is finite and its greatest
length in bytes is computed once per vocabulary. The encoder therefore keeps a few hundred bytes of
an arbitrarily long run of letters, not the run. Decoding turns ids back into text through an
incremental UTF-8 machine that holds at most one unfinished character.

Ids travel as ``binary`` columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import codecs
import json
import os
import sys
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split of byte-level BPE vocabularies: contractions, words, numbers, signs, white space.
_PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_RUNS = [regex.compile(p) for p in (r"\p{L}*", r"\p{N}*", r"[^\s\p{L}\p{N}]*", r"\s*")]
# The last single blank between two characters that are not white space (searched from the end).
_LAST_GAP = regex.compile(r"(?r)(?<=\S) (?=\S)")
_NO_MERGE = 1 << 30
# From this many bytes on, keeping the pairs in a heap is faster than searching them for each merge.
_LONG_PRETOKEN = 160
_LITTLE = sys.byteorder == "little"
_CACHED_WORDS = 400_000
_CHUNK_CHARS = 1 << 16
_CHUNK_IDS = 1 << 16
_ROWS_PER_BATCH = 256


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for bytes in vocabulary files: printable ones for themselves, the others from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _is_blank(text: str) -> bool:
    """Whether the split counts all of ``text`` as white space; ``str.isspace`` also takes U+001C to U+001F."""
    return _RUNS[3].fullmatch(text) is not None


class _OddSpacing(Exception):
    """White space that a split at single blanks and line breaks would cut wrongly."""


class _WordIds(dict):
    """Ids of words by their text, each preceded by ``prefix``; bounded, and filled on first use."""

    def __init__(self, encode: Callable[[str], bytes], prefix: str):
        super().__init__()
        self._encode, self._prefix = encode, prefix

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _OddSpacing
        ids = self._encode(self._prefix + word)
        if len(self) < _CACHED_WORDS and len(word) < 64:
            self[word] = ids
        return ids


class BytePairCodec:
    """A byte-level BPE vocabulary given as the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        to_byte = _printable_bytes()
        as_bytes = lambda token: bytes(to_byte[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.bytes_of = {i: as_bytes(token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        self._byte_ids = [vocab[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self._ranks = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)}
        self._merged = [vocab[left + right] for left, right in pairs]
        self._rank_of = self._ranks.get
        self.lookahead = self._sufficient_lookahead()
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._spaced = _WordIds(self._pretokens_ids, " ")
        self._bare = _WordIds(self._pretokens_ids, "")
        self._newline = self._pretokens_ids("\n")

    def _sufficient_lookahead(self) -> int:
        """Bytes to the right of a token that can decide whether it stands.

        ``reach[t]`` is the greatest right context that decides whether a merge seen so far takes
        token ``t`` as its left part. Whether the right part of a merge is there to be taken depends on
        the tokens along its right edge not having been taken first, by merges of an earlier rank.
        """
        reach: dict[int, int] = {}
        right_part: dict[int, int] = {}
        longest = 0
        for (left, right), rank in self._ranks.items():
            context, edge = 0, right
            while edge is not None:
                context = max(context, reach.get(edge, 0))
                edge = right_part.get(edge)
            total = len(self.bytes_of[right]) + context
            reach[left] = max(reach.get(left, 0), total)
            right_part.setdefault(self._merged[rank], right)
            longest = max(longest, total)
        return longest

    def _merge(self, data: bytes) -> list[int]:
        """The ids of ``data`` as one pretoken: the earliest-ranked pair merges first, leftmost first."""
        if len(data) >= _LONG_PRETOKEN:
            return self._merge_long(data)
        ids = list(map(self._byte_ids.__getitem__, data))
        rank_of, merged = self._rank_of, self._merged
        ranks = [rank_of(pair, _NO_MERGE) for pair in pairwise(ids)]
        while ranks and (best := min(ranks)) != _NO_MERGE:
            at = ranks.index(best)
            del ranks[at], ids[at]
            ids[at] = token = merged[best]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], token), _NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of((token, ids[at + 1]), _NO_MERGE)
        return ids

    def _merge_long(self, data: bytes) -> list[int]:
        """``_merge`` with the pairs in a heap; pairs that a merge has changed since are skipped when they come up."""
        ids: list[int | None] = list(map(self._byte_ids.__getitem__, data))
        rank_of, end = self._rank_of, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank, i) for i, pair in enumerate(pairwise(ids)) if (rank := rank_of(pair)) is not None]
        heapify(heap)
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if ids[i] is None or j == end or rank_of((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j], after[i] = self._merged[rank], None, after[j]
            if after[i] < end:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end and (new := rank_of((ids[left], ids[right]))) is not None:
                    heappush(heap, (new, left))
        return [i for i in ids if i is not None]

    def _stable(self, data: bytes) -> tuple[list[int], bytes]:
        """Ids of the start of an unfinished pretoken that no later byte can change, and the bytes left over."""
        out: list[int] = []
        window = 2 * self.lookahead + 256
        at = 0
        while len(data) - at > self.lookahead:
            part = data[at : at + window]
            moved = 0
            for i in self._merge(part):
                size = len(self.bytes_of[i])
                if moved + size > len(part) - self.lookahead:
                    break
                out.append(i)
                moved += size
            if not moved:
                break
            at += moved
        return out, data[at:]

    def _pretoken_ids(self, pretoken: str) -> list[int]:
        data = pretoken.encode()
        if len(data) <= 2 * self.lookahead + 256:
            return self._merge(data)
        ids, rest = self._stable(data)
        return ids + self._merge(rest)

    def _pretokens_ids(self, text: str) -> bytes:
        if len(text) < 64 and text.lstrip(" ").isalpha() and text[:2] != "  ":
            return _packed(self._merge(text.encode()))
        return _packed([i for pretoken in _PRETOKEN.findall(text) for i in self._pretoken_ids(pretoken)])

    def _settled_ids(self, text: str) -> bytes:
        """Ids of text that starts and ends where pretokens do. Words between single blanks are looked up whole."""
        if not text:
            return b""
        try:
            lines = text.split("\n")
            first, *words = lines[0].split(" ")
            if not first and words:  # the blank belongs to the word after it
                start, lines = b"".join(map(self._spaced.__getitem__, words)), lines[1:]
                if not lines:
                    return start
                parts = [start]
            else:
                parts = []
            for line in lines:
                first, *words = line.split(" ")
                parts.append(self._bare[first] + b"".join(map(self._spaced.__getitem__, words)))
            return self._newline.join(parts)
        except _OddSpacing:
            return b"".join(map(self._cached_ids, _PRETOKEN.findall(text)))

    def _cached_ids(self, pretoken: str) -> bytes:
        word = pretoken.removeprefix(" ")
        if not word or word[0].isspace() or word[-1].isspace():
            return self._pretokens_ids(pretoken)
        return (self._bare if len(word) == len(pretoken) else self._spaced)[word]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; the strings of special tokens in it give their own ids."""
        if not text:
            return b""
        stream = lambda part: b"".join(self.encode_stream(part[i : i + _CHUNK_CHARS] for i in range(0, len(part), _CHUNK_CHARS)))
        if self._split_special is None or not any(s in text for s in self.special):
            return stream(text)
        parts = self._split_special.split(text)
        return b"".join(_packed([self.special[p]]) if p in self.special else stream(p) for p in parts if p)

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Ids of a text given in chunks, emitted once stable; special tokens are ordinary text here.

        A single blank between two words ends a pretoken whatever follows, so all before the last one is
        emitted. What is held back is the last pretoken of the text so far, and of that only the bytes
        within the sufficient lookahead.
        """
        held, run, rest = "", None, b""  # run: the kind of the unfinished pretoken whose bytes ``rest`` holds
        for chunk in chunks:
            held += chunk
            if run is not None:
                more = run.match(held).group()
                if run is _RUNS[3] and more and len(more) < len(held):
                    more = more[:-1]  # the last white space before a word belongs to what follows
                if run is _RUNS[3] and len(more) == len(held):
                    more = more[:-1]
                ids, rest = self._stable(rest + more.encode())
                yield _packed(ids)
                held = held[len(more) :]
                if not held or run is _RUNS[3] and _is_blank(held):
                    continue
                yield _packed(self._merge(rest) if rest else [])
                run, rest = None, b""
            if gap := _LAST_GAP.search(held):
                yield self._settled_ids(held[: gap.start()])
                held = held[gap.start() :]
            tokens = _PRETOKEN.findall(held)
            # White space can still join what follows, and so can a quote or the blank before a word.
            keep = 2 if len(tokens) > 1 and (_is_blank(tokens[-1]) or tokens[-2][-1] == "'") else 1
            held = "".join(tokens[-keep:])
            yield b"".join(map(self._cached_ids, tokens[:-keep]))
            if keep == 1 and len(held) > 2 * self.lookahead + 256:
                run = next(r for r in _RUNS if r.fullmatch(held, 1 if held[0] == " " and not _is_blank(held) else 0))
                body = held[:-1] if run is _RUNS[3] else held
                ids, rest = self._stable(body.encode())
                held = held[len(body) :]
                yield _packed(ids)
        if run is not None:
            rest += held.encode()
            held = ""
        yield _packed(self._merge(rest) if rest else []) + self._settled_ids(held)

    def decode_stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Text of ids given in chunks; bytes that are not UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for chunk in chunks:
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, np.frombuffer(chunk, "<u4").tolist())))
        yield machine.decode(b"", final=True)

    def decode(self, ids: bytes) -> str:
        step = 4 * _CHUNK_IDS
        return "".join(self.decode_stream(ids[i : i + step] for i in range(0, len(ids), step)))


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if _LITTLE else np.array(ids, "<u4").tobytes()


_CODECS: dict[int, BytePairCodec] = {}


def codec_for(tokenizer_json: bytes) -> BytePairCodec:
    """The codec of a vocabulary, built once per Python process."""
    key = zlib.crc32(tokenizer_json)
    if key not in _CODECS:
        _CODECS[key] = BytePairCodec(tokenizer_json)
    return _CODECS[key]


def encode_and_decode(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, ids, decoded)``: the ids of each whole text, and the text that these ids give back.

    A null or empty text has no ids and decodes to the empty text. Other columns are not read, rows
    are not moved, and repeated ids or texts give one row each.
    """
    with open(tokenizer_file(tokenizer), "rb") as f:
        vocabulary = f.read()

    def convert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                ids = [codec.encode(text or "") for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())],
                    names=[id_col, "ids", "decoded"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(convert, f"`{id_col}` {kind}, ids binary, decoded string")
