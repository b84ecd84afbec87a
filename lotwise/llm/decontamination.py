"""Find benchmark items inside documents, with a few characters changed.

An item of ``L`` characters may differ from the text by ``L // 16`` edits
(6 %).  Cut into one piece more than that, at least one piece must appear
unchanged, so an exact search for pieces misses nothing.  One automaton finds
all pieces of all items in one pass over a text; around every hit, Myers'
bit-parallel algorithm then gives the least edit distance between the whole
item and the text.

Texts and items are compared in lower case with each run of characters other
than letters and digits as one space.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import text_rows

CHARS_PER_EDIT = 16
BLOCK_CHARS = 4_000_000
"""Items are searched in blocks of about this many characters, one pass over the documents each."""

_APART = re.compile(r"[\W_]+")
_searches: dict[str, ItemSearch] = {}


def plain(text: str) -> str:
    """Lower case, with runs of other characters than letters and digits as one space."""
    return _APART.sub(" ", text.lower()).strip()


def least_distance(item: str, text: str) -> tuple[int, int]:
    """Least edit distance between ``item`` and any part of ``text``, and where the first such part ends."""
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    places: dict[str, int] = {}
    for k, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << k
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for k, c in enumerate(text, start=1):
        same = places.get(c, 0)
        level = (((same & up) + up) ^ up) | same | down
        rises, falls = down | (full & ~(level | up)), up & level
        distance += bool(rises & top) - bool(falls & top)
        if distance < best[0]:
            best = (distance, k)
        rises, falls = (rises << 1) & full, (falls << 1) & full
        steady = same | down
        up, down = falls | (full & ~(steady | rises)), rises & steady
    return best


class ItemSearch:
    """Finds items of one block, given as ``(item_id, plain text)``."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.automaton = ahocorasick.Automaton()
        for k, (_, item) in enumerate(items):
            pieces = len(item) // CHARS_PER_EDIT + 1
            cuts = [len(item) * p // pieces for p in range(pieces + 1)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                known = self.automaton.get(item[a:b], (b - a, []))
                known[1].append((k, a))
                self.automaton.add_word(item[a:b], known)
        if items:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """For each item within its budget of edits: the fewest edits, and the place in the plain text."""
        text, found, tried = plain(text), {}, set()
        if not self.items:
            return found
        for end, (length, uses) in self.automaton.iter(text):
            for k, offset in uses:
                item_id, item = self.items[k]
                budget = len(item) // CHARS_PER_EDIT
                start = end + 1 - length - offset
                # Hits of one occurrence start within the budget of each other: one window serves two such spans.
                span = (k, start // (budget + 1))
                if span in tried or found.get(item_id, (1,))[0] == 0:
                    continue
                tried.add(span)
                first = max(0, span[1] * (budget + 1) - budget)
                edits, stop = least_distance(item, text[first : (span[1] + 1) * (budget + 1) + len(item) + budget])
                if edits <= budget and edits < found.get(item_id, (budget + 1,))[0]:
                    found[item_id] = (edits, first + stop)
        return found


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, item_id, edits, end_place`` for every benchmark item that a document holds.

    An item counts as held when some part of the document's whole text is
    within one edit for each 16 characters of the item (see the module's
    text).  ``edits`` is the least such distance and ``end_place`` the place
    in the plain text where that part ends.  Documents without items have no
    row; null and empty texts and items match nothing; repeated documents
    have a row each.  A benchmark of any size is searched in blocks that fit
    a task, each in a pass of its own.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    rows = text_rows(documents).where("text <> ''")
    found = []
    for block in range(blocks):
        name = uuid.uuid4().hex
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        listed = spark.sparkContext.broadcast([(r.item_id, p) for r in own if (p := plain(r.text))])

        def search(batches: Iterator[pa.RecordBatch], name=name, listed=listed) -> Iterator[pa.RecordBatch]:
            # One search at a time stays in the worker, for all its tasks of this block.
            if name not in _searches:
                _searches.clear()
                _searches[name] = ItemSearch(listed.value)
            for batch in batches:
                hits = [
                    {"doc_id": doc_id, "item_id": item, "edits": edits, "end_place": end}
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for item, (edits, end) in (_searches[name].find(text.as_py())).items()
                ]
                kinds = [("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("end_place", pa.int64())]
                yield pa.RecordBatch.from_pylist(hits, schema=pa.schema(kinds))

        found.append(rows.mapInArrow(search, "doc_id long, item_id long, edits int, end_place long"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result
