"""Near-duplicate documents: circulant MinHash, banding and exact confirmation.

Two documents are linked when the Jaccard similarity of their sets of
distinct word shingles reaches a threshold; linked documents form
components, of which the smallest ``doc_id`` is kept.

1. One pass over the texts computes every document's shingle set, a digest
   of it and a MinHash signature.  The signature needs two permutations
   only: the first scatters the shingles over a circle of positions, the
   second ranks the positions, and coordinate ``k`` uses the second one
   shifted by ``k`` places.  The ranks that one shingle gives to all
   coordinates are then neighbours in memory.
2. Documents with equal sets collapse into one class before anything is
   compared, so a group of exact copies costs no more than one document.
3. Classes that agree on all rows of a band share a bucket.  Buckets with
   the same members count once.
4. The full sets of bucket members meet in one task per bucket, where links
   are confirmed exactly.  A bucket returns only links that connect it (fewer
   than its members), never all pairs.  A bucket whose sets pass a size limit
   is divided into parts, and each two parts meet in a task of their own.

With 32 bands of 5 rows, a pair at similarity 0.8 shares no bucket with a
chance of 3 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import component_labels
from lotwise.llm.id_filter import IdBitmap
from lotwise.llm.shingles import mix, shingle_sets
from lotwise.llm.storage import stored, text_rows

CIRCLE_BITS = 20
BANDS, ROWS = 32, 5
PART_SHINGLES = 4_000_000
"""Shingles of one part of a bucket: 32 MB of sets."""

_circle: dict[int, np.ndarray] = {}


def _ranks(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and row ``p`` = the ranks a shingle at position ``p`` gives to all coordinates."""
    if coordinates not in _circle:
        draw = np.random.default_rng(20)
        scatter = draw.permutation(1 << CIRCLE_BITS).astype(np.int32)
        ranks = draw.permutation(1 << CIRCLE_BITS).astype(np.uint32)
        around = np.concatenate([ranks, ranks[:coordinates]])
        _circle[coordinates] = (scatter, np.lib.stride_tricks.sliding_window_view(around, coordinates))
    return _circle[coordinates]


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash signature of a non-empty set of 64-bit shingle hashes."""
    scatter, ranks = _ranks(coordinates)
    places = scatter[(shingles >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)]
    low = ranks[places[:1024]].min(axis=0)
    for k in range(1024, len(places), 1024):
        np.minimum(low, ranks[places[k : k + 1024]].min(axis=0), out=low)
    return low


def _signer(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests = [], []
            low = np.zeros((len(batch), BANDS * ROWS), np.uint64)
            for k, s in enumerate(shingle_sets(batch.column(1), width)):
                counts.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                if len(s):
                    low[k] = signature(s)
            keys = np.zeros((len(batch), BANDS), np.uint64)
            for r in range(ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + low[:, r::ROWS] + np.uint64(1))
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (len(batch) + 1) * BANDS, BANDS, dtype=np.int32)), pa.array(keys.view(np.int64).ravel())
            )
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), bands],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    return sign


def sets_of(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """``member, shingles`` for the documents among ``members``, and perhaps a few others; texts are not shuffled."""
    wanted = IdBitmap(members.select("member"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.holds(batch.column(2).to_numpy())))
            found = [s.tobytes() for s in shingle_sets(batch.column(1), width)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["member", "shingles"])

    rows = texts.where("doc_id is not null").select("doc_id", "text", wanted.place("doc_id"))
    return rows.mapInArrow(sets, "member long, shingles binary")


def links_within(members: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs with ``100 * intersection >= percent * union`` that connect all members so linked.

    One member after the other is compared with all others; members of the
    largest component so far need no turn of their own, since any further
    link would be found from its other end.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        if 100 * sizes.min() < percent * sizes.max():
            return []
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(members[0], members[1])] if 100 * shared >= percent * (sizes.sum() - shared) else []
    names, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(len(names), np.int64)
    label, turn_done, links = np.arange(len(sets)), np.zeros(len(sets), bool), []
    while True:
        waiting = np.flatnonzero(~turn_done & (label != np.bincount(label).argmax()))
        if not len(waiting):
            return links
        p = waiting[0]
        turn_done[p] = True
        own = places[starts[p] : starts[p] + sizes[p]]
        marked[own] = 1
        shared = np.add.reduceat(marked[places], starts)
        marked[own] = 0
        for q in np.flatnonzero(100 * shared >= percent * (sizes + sizes[p] - shared)):
            if label[q] != label[p]:
                links.append((members[p], members[q]))
                label[label == label[q]] = label[p]


def _linker(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of every bucket, from rows sorted by bucket."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, members, sets, found = None, [], [], []
        for batch in batches:
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True)
            rows = zip(keys, batch.column(3).to_pylist(), batch.column(4), strict=True)
            for key, member, shingles in rows:
                if key != bucket:
                    if len(members) > 1:
                        found += links_within(members, sets, percent)
                    bucket, members, sets = key, [], []
                members.append(member)
                sets.append(np.frombuffer(shingles.as_buffer(), np.uint64))
            yield _edges(found)
            found = []
        if len(members) > 1:
            yield _edges(links_within(members, sets, percent))

    return link


def _edges(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array([min(x) for x in found], pa.int64()), pa.array([max(x) for x in found], pa.int64())], names=["a", "b"]
    )


def near_duplicate_groups(
    documents: DataFrame, width: int = 5, percent: int = 80, part_shingles: int = PART_SHINGLES
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id, text``).

    Sets hold distinct ``width``-word shingles of the whole text (see
    :mod:`lotwise.llm.shingles`); documents are linked when ``100 *
    intersection >= percent * union``.  ``component_id`` is the smallest
    ``doc_id`` reachable over links, ``kept`` says whether it is the
    document's own.  Null, empty and blank texts have no shingles and form a
    component each.  Rows that share a ``doc_id`` count as one document.  A
    row without ``doc_id`` joins the component of documents with an equal set
    and is kept only if there is none.  Other columns are ignored.
    """
    texts = text_rows(documents)
    signed = stored(
        texts.mapInArrow(_signer(width), "doc_id long, n_shingles long, digest binary, bands array<long>"), "signatures"
    )
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("member"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n")),
        "classes",
    )
    banded = classes.select("member", "n", F.posexplode("bands").alias("band", "key"))
    name = F.xxhash64("member")
    buckets = (
        banded.groupBy("band", "key")
        .agg(F.count("*").alias("size"), F.sum("n").alias("shingles"), F.bit_xor(name).alias("x"), F.bit_xor(F.xxhash64(name)).alias("y"))
        .where("size > 1")
        .groupBy("size", "x", "y")
        .agg(F.min(F.struct("band", "key", "shingles")).alias("first"))
        .select("first.band", "first.key", F.ceil(F.col("first.shingles") / part_shingles).cast("int").alias("parts"))
    )
    # Every two parts of a divided bucket meet once; an undivided bucket has the one pair 0, 0.
    part = F.pmod(name, F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    members = stored(
        banded.join(buckets, ["band", "key"])
        .select("band", "key", "member", "parts", part.alias("part"), other.alias("other"))
        .select("band", "key", (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("meeting"), "member"),
        "members",
    )
    meetings = members.join(sets_of(texts, members, width), "member").select("band", "key", "meeting", "member", "shingles")
    edges = (
        meetings.repartition("band", "key", "meeting")
        .sortWithinPartitions("band", "key", "meeting")
        .mapInArrow(_linker(percent), "a long, b long")
    )
    labels = component_labels(edges)
    named = classes.join(labels, classes.member == labels.node, "left").select(
        "digest", F.coalesce("component", "member").alias("component")
    )
    return signed.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component", "doc_id")).alias("kept"),
    )
