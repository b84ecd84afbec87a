"""Align the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level BPE file, tokenizer B a sentencepiece BPE model,
which puts a space before each text; A gets the text with that space.  Where a
token of A and one of B end at the same byte is a shared cut.  Shared cuts
divide a text into groups: the smallest stretches that both tokenizers cover
with whole tokens.  Tokens are linked if their bytes overlap.

* Groups are found by divide and conquer: from the middle of a stretch
  outwards, ends of A are looked up among those of B by bisection.  The first
  that both have divides the stretch, and both halves are treated alike; a
  stretch without a shared cut is a group.  Many stretches are divided at once.
* A space after a word is a shared cut in any text, since neither tokenizer
  joins a word to the space behind it.  So texts are first divided there, and
  each worker keeps the groups of the words it has met.
* How often two tokens are linked in the whole corpus is counted from the
  aligned texts, without encoding them again.  The counts of the commonest
  pairs are broadcast, in a table of fixed size; only the other pairs of each
  text are joined with the full counts.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwise.llm.frequent import commonest
from lotwise.llm.packing import WORDS
from lotwise.llm.storage import limit_batches, stored

BROADCAST_PAIRS = 500_000
KEPT_WORDS = 200_000
SLICE_BYTES = 1 << 19
PAIRS_AT_ONCE = 4_000_000
JOINED_CHARS = 50_000
LONG_WORD = 1_000

_AFTER_WORD = re.compile(r"(?<=\S) ")


def _cuts_near_middle(a: np.ndarray, b: np.ndarray, stretches: np.ndarray) -> np.ndarray:
    """For each stretch the token of A nearest its middle that ends at a shared cut inside it, or -1."""
    a_from, a_to, b_from, b_to = stretches
    cut = np.full(len(a_from), -1)
    size, middle = a_to - a_from, (a_from + a_to - 1) // 2
    left, step = np.flatnonzero((size > 1) & (b_to - b_from > 1)), 0
    while len(left):
        at = middle[left] + (step + 1) // 2 * (-1 if step % 2 else 1)
        inside = (at >= a_from[left]) & (at < a_to[left] - 1)
        end = a[np.where(inside, at, 0)]
        shared = inside & (b[np.searchsorted(b, end)] == end)
        cut[left[shared]] = at[shared]
        step += 1
        left = left[~shared & (size[left] > step)]
    return cut


def groups(a: np.ndarray, b: np.ndarray, a_to: np.ndarray, b_to: np.ndarray) -> np.ndarray:
    """All groups, in order, as columns ``a_from, a_to, b_from, b_to``.

    ``a`` and ``b`` are the ascending ends of all tokens.  Stretches to begin
    with go up to A's token ``a_to`` and B's token ``b_to``, which end at
    shared cuts.  All stretches are divided side by side.
    """
    stretches = np.stack([np.append(0, a_to[:-1]), a_to, np.append(0, b_to[:-1]), b_to])
    found = []
    while stretches.shape[1]:
        cut = _cuts_near_middle(a, b, stretches)
        found.append(stretches[:, cut < 0])
        a_from, a_to, b_from, b_to = stretches[:, cut >= 0]
        a_cut = cut[cut >= 0] + 1
        b_cut = np.searchsorted(b, a[a_cut - 1]) + 1
        stretches = np.hstack([[a_from, a_cut, b_from, b_cut], [a_cut, a_to, b_cut, b_to]])
    whole = np.hstack(found)
    return whole[:, np.argsort(whole[0])]


class PairTable:
    """Corpus counts of the commonest linked pairs, and whether a pair is the most frequent one of its B token."""

    def __init__(self, counts: pa.Table):
        pairs = counts["pair"].to_numpy()
        order = np.argsort(pairs)
        self.pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self.n = np.append(counts["n"].to_numpy()[order], 0)
        self.best = np.append(counts["best"].to_numpy(zero_copy_only=False)[order], False)

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, whether each pair is the best, and which pairs the table does not have."""
        at = np.searchsorted(self.pairs, pairs)
        missing = self.pairs[at] != pairs
        at[missing] = len(self.pairs) - 1
        return self.n[at], self.best[at], missing


class WordAligner:
    """Aligns texts word by word and keeps what it found for the words met before."""

    def __init__(self, a_file: str, b_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each worker has one core
        self.a = Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        # Byte-level entries write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_of = {chr(x): x for x in plain} | {chr(0x100 + k): x for k, x in enumerate(sorted({*range(256)} - {*plain}))}
        self.a_bytes = {k: bytes(map(byte_of.get, entry)) for entry, k in self.a.get_vocab(with_added_tokens=False).items()}
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.a_sizes = np.array([len(self.a_bytes[k]) for k in range(len(self.a_bytes))])
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        # Every id with what can follow it in a list of groups; a line break ends a word.
        self.quick = self._quick_encoder()
        self.written = [f"{k}{after}" for k in range(max(len(self.a_bytes), len(pieces))) for after in ",|;\n"]
        self.forget()

    def _quick_encoder(self) -> tiktoken.Encoding | None:
        """The same encoding in a quicker library, which needs ids in the order of merges; else none."""
        of_entry = self.a.get_vocab(with_added_tokens=False)
        merges = json.loads(self.a.to_str())["model"]["merges"]
        ids = [of_entry["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if not self.by_word or sorted(ids) != ids:
            return None
        return tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks={x: k for k, x in self.a_bytes.items()}, special_tokens={})

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.unlike: set[str] = set()
        self.texts: list[str] = []
        self.sizes = array("q")  # tokens of A and of B, groups and links of each word
        self.pairs, self.pairs_to = array("q"), array("q", [0])

    def _align(self, words: list[str], quickly: bool = False) -> bool:
        """Align ``words`` in one go, joined by spaces; false if a tokenizer does not give them back byte by byte."""
        text = " ".join(words)
        if quickly:
            a_ids = self.quick.encode_ordinary(f" {text}")
        else:
            a_ids = self.a.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids
        # A space at the end of a text leaves an empty word; the model makes one piece of it in the text, and none alone.
        b_ids = self.b.encode(text) if text else [self.b.piece_to_id("▁")]
        if not b"".join(map(self.a_bytes.get, a_ids)) == b"".join(map(self.b_bytes.__getitem__, b_ids)) == f" {text}".encode():
            return False
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        a, b = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        a_to, b_to = np.searchsorted(a, ends) + 1, np.searchsorted(b, ends) + 1
        found = groups(a, b, a_to, b_to)
        # Each stretch between neighbouring ends of any token lies in one token of A and one of B: a link.
        either = np.union1d(a, b)
        pairs = a_ids[np.searchsorted(a, either)] << 32 | b_ids[np.searchsorted(b, either)]
        to = np.stack([a_to, b_to, np.searchsorted(found[1], a_to) + 1, np.searchsorted(either, ends) + 1], 1)
        self.sizes.frombytes(np.diff(to, axis=0, prepend=0).tobytes())
        self.pairs_to.frombytes((to[:, 3] + len(self.pairs)).tobytes())
        self.pairs.frombytes(pairs.tobytes())
        after_a, after_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        after_a[found[1] - 1], after_b[found[3] - 1], after_b[b_to - 1] = 1, 2, 3
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(found[2], found[1] - found[0])] = a_ids * 4 + after_a
        order[np.arange(len(b)) + np.repeat(found[1], found[3] - found[2])] = b_ids * 4 + after_b
        self.place.update(zip(words, range(len(self.texts), len(self.texts) + len(words)), strict=True))
        self.texts += "".join(map(self.written.__getitem__, order.tolist())).split("\n")[:-1]
        return True

    def _learn(self, words: list[str]) -> None:
        """Align new words, many at once.

        Long ones go alone, and those that are not followed by a space in any text.
        """
        alone, together, chars = [], [], 0
        for last, word in enumerate(words, 1 - len(words)):
            if not self.quick or not word or len(word) > LONG_WORD or word[-1].isspace() or "▁" in word:
                alone.append(word)
            else:
                together.append(word)
                chars += len(word)
            if together and (not last or chars > JOINED_CHARS):
                alone += [] if self._align(together, quickly=True) else together
                together, chars = [], 0
        for word in alone:
            if not self._align([word]):
                self.place[word] = len(self.texts)
                self.unlike.add(word)
                self.texts.append("")
                self.sizes.extend([0] * 4)
                self.pairs_to.append(len(self.pairs))

    def words(self, texts: list[str | None]) -> tuple[list[int], np.ndarray]:
        """The places of all words of ``texts``, and where each text begins among them, with the total last.

        Texts that a tokenizer does not give back byte by byte have no words.
        """
        split = [(_AFTER_WORD.split(t) if self.by_word else [t]) if t else [] for t in texts]
        new = set().union(*split) - self.place.keys()
        self._learn(sorted(new))
        if self.unlike:
            split = [parts if self.unlike.isdisjoint(parts) else [] for parts in split]
        return list(map(self.place.__getitem__, itertools.chain.from_iterable(split))), np.cumsum([0, *map(len, split)])

    def pairs_of(self, words: np.ndarray) -> np.ndarray:
        """The linked pairs of all ``words``, one word after another."""
        to = np.frombuffer(self.pairs_to, np.int64)
        n = to[words + 1] - to[words]
        at = np.arange(n.sum()) + np.repeat(to[words] - (np.cumsum(n) - n), n)
        return np.frombuffer(self.pairs, np.int64)[at] if len(at) else np.zeros(0, np.int64)


_aligners: dict[tuple[str, str], WordAligner] = {}


def _aligner(a_file: str, b_file: str) -> WordAligner:
    """The worker's own aligner for two files; it lives as long as the worker."""
    if (a_file, b_file) not in _aligners:
        _aligners[a_file, b_file] = WordAligner(a_file, b_file)
    own = _aligners[a_file, b_file]
    if len(own.texts) > KEPT_WORDS:
        own.forget()
    return own


ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, link_a array<int>, link_b array<int>, groups string"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with texts of about ``SLICE_BYTES``."""
    for batch in batches:
        before = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(before, prepend=-1)).tolist()
        for first, last in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(first, last - first)


def align(documents: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """The aligned tokens of every text, one row for each row of ``documents`` (``doc_id, text``).

    ``groups`` lists the groups as ``a1,a2|b1;a3|b2,b3`` with token ids in
    order, ``link_a`` and ``link_b`` the ids of all links.  ``row`` tells rows
    apart.  Null and empty texts have no tokens, nor have those that one
    tokenizer does not give back byte by byte.  Both files must be readable on
    every executor.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            own = _aligner(a_file, b_file)
            places, begin = own.words(batch.column(2).to_pylist())
            words = np.array(places, np.int64)
            per_text = lambda x, begin=begin: np.diff(np.append(0, np.cumsum(x))[begin])
            sizes = np.frombuffer(own.sizes, np.int64).reshape(-1, 4)[words] if places else np.zeros((0, 4), np.int64)
            totals = [per_text(x) for x in sizes.T]
            pairs, to = own.pairs_of(words), np.append(0, np.cumsum(totals[3])).astype(np.int32)
            texts = [";".join(map(own.texts.__getitem__, places[a:b])) for a, b in itertools.pairwise(begin.tolist())]
            linked = [pa.ListArray.from_arrays(to, ids.astype(np.int32)) for ids in (pairs >> 32, pairs & 0xFFFFFFFF)]
            columns = [batch.column(0), batch.column(1), *map(pa.array, totals), *linked, pa.array(texts, pa.string())]
            yield pa.record_batch(columns, names=[part.split()[0] for part in ALIGNED.split(", ")])

    limit_batches(documents.sparkSession)
    row = F.monotonically_increasing_id().alias("row")
    texts = documents.select(row, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(aligned, ALIGNED)


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The links of a batch as pairs (A's id times 2**32 plus B's), and where each text begins among them, with the total last."""
    a, b = batch["link_a"], batch["link_b"]
    begin = np.append(0, np.cumsum(a.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
    return a.flatten().to_numpy().astype(np.int64) << 32 | b.flatten().to_numpy(), begin


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often two tokens are linked in all texts: ``pair`` (A's id times 2**32 plus B's), ``n`` and ``best``.

    ``best`` tells whether no other token of A is linked more often to the same token of B.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, waiting = [], [], 0

        def sums() -> pa.RecordBatch:
            found, at = np.unique(np.concatenate(pairs), return_inverse=True)
            total = np.bincount(at, np.concatenate(n), len(found)).astype(np.int64)
            return pa.record_batch([found, total], names=["pair", "n"])

        for batch in batches:
            found, times = np.unique(_pairs(batch)[0], return_counts=True)
            pairs.append(found)
            n.append(times)
            waiting += len(found)
            if waiting > PAIRS_AT_ONCE:
                part = sums()
                pairs, n, waiting = [part["pair"].to_numpy()], [part["n"].to_numpy()], part.num_rows
                if waiting > PAIRS_AT_ONCE // 2:
                    yield part
                    pairs, n, waiting = [], [], 0
        if pairs:
            yield sums()

    parts = aligned.select("link_a", "link_b").mapInArrow(count, "pair long, n long")
    counts = stored(parts.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b_id", F.col("pair").bitwiseAND(0xFFFFFFFF)), "links")
    highest = counts.groupBy("b_id").agg(F.max("n").alias("highest"))
    return stored(counts.join(highest, "b_id").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")), "link-counts")


def with_link_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """A stored table of aligned texts with ``n_best`` and ``count_sum`` in place of ``row`` and the links.

    ``count_sum`` adds up the corpus-wide counts of a text's links; ``n_best``
    counts those links that are the most frequent ones of their B token.
    """
    counts = link_counts(aligned)
    table = aligned.sparkSession.sparkContext.broadcast(PairTable(commonest(counts, broadcast_pairs)))
    kept = {name: kind for name, kind in aligned.dtypes if name not in ("link_a", "link_b")}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, begin = _pairs(batch)
            n, best, missing = table.value.find(pairs)
            per_text = lambda x, begin=begin: np.diff(np.append(0, np.cumsum(x))[begin])
            to = np.append(0, np.cumsum(per_text(missing.astype(np.int64)))).astype(np.int32)
            others = pa.ListArray.from_arrays(to, pairs[missing])
            added = [pa.array(per_text(best.astype(np.int64))), pa.array(per_text(n)), others]
            yield pa.record_batch([*(batch[x] for x in kept), *added], names=[*kept, "in_best", "in_sum", "others"])

    fields = ", ".join(f"{name} {kind}" for name, kind in kept.items())
    weighed = stored(aligned.mapInArrow(weigh, f"{fields}, in_best long, in_sum long, others array<long>"), "weighed-links")
    rare = (
        weighed.select("row", F.explode("others").alias("pair")).join(counts, "pair")
        .groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("n").alias("more"))
    )
    total = lambda known, more: F.col(known) + F.coalesce(more, F.lit(0))
    return weighed.join(rare, "row", "left").select(
        *(x for x in kept if x != "row"), total("in_best", "more_best").alias("n_best"), total("in_sum", "more").alias("count_sum")
    )
