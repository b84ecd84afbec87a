"""Token sequences of fixed length, packed from whole documents with little padding.

Each task encodes its documents and packs them in windows of a fixed number of
tokens.  A document too long for one sequence is divided: full sequences leave
at once, the rest is packed like any other.  The pieces of a window are placed
in order of falling length, each into the open sequence with the least room
that still suffices (best fit decreasing); a segment tree over the amounts of
room finds that sequence in logarithmic time.

Tokens are written once, where their text is read; nothing is shuffled.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lotwise.llm.storage import text_rows

LENGTH = 2048
WINDOW_TOKENS = 2_000_000
ROWS_AT_ONCE = 256

# The split pattern that the rank files are made for.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = 100_000
# Python also counts the four separators U+001C to U+001F as white space; the pattern above does not.
_LONG_SPACE = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_SPACE},}}(?=[\S\x1c-\x1f])")

PACKED = "pack long, token_ids binary, cumulative_lengths array<int>, positions binary, doc_ids array<long>, first_tokens array<long>"
_encodings: dict[str, tiktoken.Encoding] = {}


def encoding(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, read once in each worker."""
    if rank_file not in _encodings:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encodings[rank_file] = tiktoken.Encoding(rank_file, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return _encodings[rank_file]


class Rooms:
    """Which amounts of room (1 to ``most``) open sequences have, as a segment tree."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.filled = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        at = self.leaves + room
        while at and not self.filled[at]:
            self.filled[at] = True
            at //= 2

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of at least ``needed``."""
        at = self.leaves + needed
        if not self.filled[at]:
            # Up to the first filled neighbour on the right, then down its left-most filled leaf.
            while at > 1 and (at % 2 or not self.filled[at + 1]):
                at //= 2
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.filled[2 * at] else 2 * at + 1
        room = at - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.filled[at] = False
            while at > 1 and not self.filled[at ^ 1]:
                at //= 2
                self.filled[at] = False
        return room, sequence


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """Indices of ``lengths`` (1 to ``most``) for each sequence of at most ``most`` in sum."""
    rooms, sequences = Rooms(most), []
    for k in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        room, to = rooms.take(lengths[k]) or (most, len(sequences))
        if to == len(sequences):
            sequences.append([])
        sequences[to].append(k)
        if room > lengths[k]:
            rooms.add(room - lengths[k], to)
    return sequences


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text; strings of special tokens are plain text.

    The library fails on about a million white-space characters before a word.
    Such a run, less its last character, is a pre-token of its own, and is
    handed over as one.
    """
    parts, done = [], 0
    for run in _LONG_SPACE.finditer(text) if len(text) > LONG_SPACE else ():
        parts += [encoding.encode_to_numpy(text[done : run.start()], disallowed_special=()), encoding._encode_single_piece(run[0][:-1])]
        done = run.end() - 1
    return np.concatenate([*parts, encoding.encode_to_numpy(text[done:], disallowed_special=())]).astype(np.uint16)


def pack_documents(documents: DataFrame, rank_file: str, end_id: int, length: int = LENGTH, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Packed sequences of all ``documents`` (``doc_id, text``), one in each row.

    ``token_ids`` holds ``length`` little-endian 16-bit ids, so rows stack
    into a matrix.  Segment ``k`` spans ``cumulative_lengths[k]`` to ``[k + 1]``
    and continues document ``doc_ids[k]`` from its token ``first_tokens[k]``;
    ``positions`` (16 bits each) restart at 0 with every segment.  After the
    last segment the row is padded with ``end_id``.  Every document ends with
    ``end_id``, so null and empty texts have a segment of one token.  ``pack``
    is unique.  Repeated rows are packed each.  Ids and ``length`` must fit
    16 bits.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoding(rank_file)
        made = TaskContext.get().partitionId() << 33
        full: list[list[tuple]] = []
        waiting: list[tuple] = []
        held = 0

        def rows(sequences: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
            nonlocal made
            for first in range(0, len(sequences), ROWS_AT_ONCE):
                some = sequences[first : first + ROWS_AT_ONCE]
                yield _packed(made, some, end_id, length)
                made += len(some)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(own, text.as_py() or ""), np.uint16(end_id))
                pieces = [(doc_id, k, ids[k : k + length]) for k in range(0, len(ids), length)]
                if len(pieces[-1][2]) < length:
                    waiting.append(pieces.pop())
                    held += len(waiting[-1][2])
                full += [[piece] for piece in pieces]
                if len(full) >= ROWS_AT_ONCE:
                    yield from rows(full)
                    full = []
                if held >= window_tokens:
                    yield from rows([[waiting[k] for k in s] for s in best_fit([len(p[2]) for p in waiting], length)])
                    waiting, held = [], 0
        yield from rows(full + [[waiting[k] for k in s] for s in best_fit([len(p[2]) for p in waiting], length)])

    rows = text_rows(documents)
    return rows.mapInArrow(pack, PACKED)


def _packed(first: int, sequences: list[list[tuple]], end_id: int, length: int) -> pa.RecordBatch:
    ids = np.full((len(sequences), length), end_id, "<u2")
    positions = np.zeros((len(sequences), length), "<u2")
    ends = []
    for row, pieces in enumerate(sequences):
        at = [0]
        for _, _, tokens in pieces:
            ids[row, at[-1] : at[-1] + len(tokens)] = tokens
            positions[row, at[-1] : at[-1] + len(tokens)] = np.arange(len(tokens))
            at.append(at[-1] + len(tokens))
        ends.append(at)
    return pa.record_batch(
        [
            pa.array(range(first, first + len(sequences)), pa.int64()),
            pa.array([x.tobytes() for x in ids], pa.binary()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([x.tobytes() for x in positions], pa.binary()),
            pa.array([[p[0] for p in pieces] for pieces in sequences], pa.list_(pa.int64())),
            pa.array([[p[1] for p in pieces] for pieces in sequences], pa.list_(pa.int64())),
        ],
        names=["pack", "token_ids", "cumulative_lengths", "positions", "doc_ids", "first_tokens"],
    )
