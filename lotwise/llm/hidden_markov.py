"""A hidden Markov language model, trained and applied over whole corpora.

A text is the sequence of its words (runs of bytes between ASCII white space,
``A``-``Z`` in lower case) and one end token.  Every token is emitted by one
of a few latent states, which mostly come to stand for languages and kinds of
text.

* The commonest words have an emission of their own in each state.  All other
  words share one emission, which is divided among them by their counts, with
  one share for words never seen; so the probabilities of all words sum to one
  and the model's size does not grow with the corpus.
* Each pass of Baum-Welch runs over all training texts: every task sums the
  expected counts of its own texts and Spark adds these sums up by word.
* A text's likelihood comes from the forward recursion over the whole text,
  scaled at each step.

Word counts are looked up in two tiers: a broadcast table of fixed size holds
the commonest words, and only the others are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.frequent import commonest
from lotwise.llm.shingles import word_blocks
from lotwise.llm.storage import limit_batches, stored

STATES = 8
PASSES = 3
VOCABULARY = 32_766
"""Words with emissions of their own; with the shared emission and the padding their numbers fit 16 bits."""
BROADCAST_WORDS = 500_000
ANCHORS = 32
SMOOTHING = 0.1
PRIOR_TOKENS = 16.0
STAY = 0.95

END = np.uint64(0)
WORDS_AT_ONCE = 2_000_000
PIECE, PIECES_AT_ONCE = 64, 8_192
LONG = 16_384


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the tokens of a block of texts, ends included, and how many each text has."""
    for _, _, words, firsts in word_blocks(texts):
        yield np.insert(words, firsts[1:], END), np.diff(firsts) + 1


def _sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words in a task's texts; a word comes again only if the task has millions of them."""
    keys, counts, waiting = [], [], 0
    kept = 0
    for batch in batches:
        for words, _ in _tokens(batch.column(0)):
            keys.append(words)
            counts.append(np.ones(len(words), np.int64))
            waiting += len(words)
            if waiting >= WORDS_AT_ONCE:
                found, n = _sum_by_key(keys, counts)
                keys, counts, waiting, kept = [found], [n], 0, len(found)
            if kept >= WORDS_AT_ONCE:
                yield pa.record_batch([keys[0].view(np.int64), counts[0]], names=["word", "n"])
                keys, counts, kept = [], [], 0
    if keys:
        found, n = _sum_by_key(keys, counts)
        yield pa.record_batch([found.view(np.int64), n], names=["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``n`` for all words of the one column of ``texts``, end tokens included."""
    return texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordTable:
    """The commonest words of a corpus with their counts, and numbers for those with emissions of their own."""

    def __init__(self, counts: pa.Table, vocabulary: int = VOCABULARY):
        words, n = counts["word"].to_numpy().view(np.uint64), counts["n"].to_numpy()
        order = np.argsort(words)
        self.words, self.n = words[order], n[order]
        own = np.sort(np.lexsort((self.words, -self.n))[:vocabulary])
        self.shared = len(own)
        self.number = np.full(len(words) + 1, self.shared, np.uint16)
        self.number[own] = np.arange(len(own))
        self.own_counts = self.n[own]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Emission numbers and counts of ``words``, and which of them the table does not have."""
        if not len(self.words):
            return np.zeros(len(words), np.uint16), np.zeros(len(words), np.int64), np.ones(len(words), bool)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        missing = self.words[place] != words
        place[missing] = len(self.words)
        return self.number[place], np.append(self.n, 0)[place], missing


ENCODED = (
    "row long, doc_id long, held_out boolean, ids binary, n_tokens long, n_known long, n_shared long, "
    "log_counts double, log_shared double, others array<long>"
)


def encode(documents: DataFrame, held_out: Column, table: WordTable) -> DataFrame:
    """Every text as 16-bit emission numbers, with what the table knows of its counts.

    ``log_counts`` sums log10(count + 0.1) over the tokens in the table,
    ``log_shared`` over those of them that share an emission; ``others`` are
    the tokens to look up elsewhere.
    """
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            first = 0
            for words, lengths in _tokens(batch.column(3)):
                ids, n, missing = table.find(words)
                begin = np.cumsum(lengths) - lengths
                logs = np.where(missing, 0.0, np.log10(n + SMOOTHING))
                rare = ids == table.shared
                per_text = lambda x, begin=begin: np.add.reduceat(x, begin)
                offsets = np.append(begin, len(words)).astype(np.int32)
                no_more = np.concatenate(([0], np.cumsum(per_text(missing.astype(np.int32))))).astype(np.int32)
                blobs = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets * 2), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [
                        *(batch.column(k).slice(first, len(lengths)) for k in range(3)),
                        blobs, pa.array(lengths.astype(np.int64)), pa.array(per_text((n > 0).astype(np.int64))),
                        pa.array(per_text(rare.astype(np.int64))), pa.array(per_text(logs)), pa.array(per_text(logs * rare)),
                        pa.ListArray.from_arrays(no_more, words[missing].view(np.int64)),
                    ],
                    names=[part.split()[0] for part in ENCODED.split(", ")],
                )
                first += len(lengths)

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return rows.mapInArrow(encoded, ENCODED)


@dataclass
class HiddenMarkovModel:
    """``emit[w, s]``: probability of emission ``w`` in state ``s``; the last row stands for padding.

    ``start`` has the states of a text's first token, ``resume`` those at the
    start of a later piece of a text, which only training uses.
    """

    emit: np.ndarray
    move: np.ndarray
    start: np.ndarray
    resume: np.ndarray

    @classmethod
    def from_counts(cls, shares: np.ndarray, emitted: np.ndarray, moved: np.ndarray, start: np.ndarray, resume: np.ndarray) -> HiddenMarkovModel:
        """The model for expected counts; ``shares`` (the corpus as a whole) counts as a few tokens more in each state."""
        emit = (emitted + PRIOR_TOKENS * shares[:, None]) / (emitted.sum(0) + PRIOR_TOKENS)
        even = lambda x: (x + 1) / (x + 1).sum(-1, keepdims=True)
        return cls(np.vstack([emit, np.ones(emit.shape[1])]), even(moved), even(start), even(resume))

    def expected_counts(self, pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of ``pieces`` (a column for each, padded): rows for emissions, moves, start and resume.

        ``first`` tells which pieces begin a text.
        """
        emit, move = self.emit.astype(np.float32), self.move.astype(np.float32)
        steps, n = pieces.shape
        k = len(move)
        weight = emit[pieces]
        ahead = np.empty_like(weight)
        state = np.where(first[:, None], self.start, self.resume).astype(np.float32)
        for t in range(steps):
            state = (state @ move if t else state) * weight[t]
            scale = state.sum(1, keepdims=True)
            state /= scale
            weight[t] /= scale
            ahead[t] = state
        both = np.empty_like(ahead)
        back = np.ones((n, k), np.float32)
        for t in range(steps - 1, -1, -1):
            np.multiply(ahead[t], back, out=both[t])
            weight[t] *= back
            back = weight[t] @ move.T
        padding = len(emit) - 1
        weight[pieces == padding] = 0
        moved = move * (ahead[:-1].reshape(-1, k).T @ weight[1:].reshape(-1, k))
        flat = pieces.ravel()
        emitted = np.stack([np.bincount(flat, both[:, :, s].ravel(), padding + 1)[:padding] for s in range(k)], 1)
        return np.vstack([emitted, moved, both[0][first].sum(0), both[0][~first].sum(0)])

    def log10_likelihood(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The log10 probability of each sequence in ``ids``, by the scaled forward recursion.

        Sequences advance side by side.  One longer than ``LONG`` tokens is cut
        in pieces that also advance side by side, from every possible state;
        what they make of each state is then chained in order.
        """
        k = len(self.move)
        # One more state, which emits nothing, stands before the first token.
        move = np.zeros((k + 1, k + 1))
        move[:k, :k], move[k, :k] = self.move, self.start
        emit = np.hstack([self.emit, np.zeros((len(self.emit), 1))])
        begin = np.cumsum(lengths) - lengths
        result = np.zeros(len(lengths))
        short = lengths <= LONG
        before = np.zeros((short.sum(), k + 1))
        before[:, k] = 1
        result[short] = _advance(before, ids, begin[short], lengths[short], move, emit)[1]
        for text in np.flatnonzero(~short):
            cuts = np.arange(0, lengths[text], LONG)
            sizes = np.minimum(LONG, lengths[text] - cuts)
            units = np.tile(np.eye(k + 1), (len(cuts), 1))
            after, logs = _advance(units, ids, np.repeat(begin[text] + cuts, k + 1), np.repeat(sizes, k + 1), move, emit)
            state = np.eye(k + 1)[k]
            for into, log in zip(after.reshape(-1, k + 1, k + 1), logs.reshape(-1, k + 1), strict=True):
                top = log[state > 0].max()
                state = (state * np.exp(np.minimum(log - top, 0))) @ into
                result[text] += top + np.log(state.sum())
                state /= state.sum()
        return result / np.log(10)


def _advance(state: np.ndarray, ids: np.ndarray, begin: np.ndarray, lengths: np.ndarray, move: np.ndarray, emit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Carry each row of ``state`` over its own tokens; the states after them and the log of what was scaled away."""
    order = np.argsort(-lengths, kind="stable")
    state, begin, lengths = state[order], begin[order], lengths[order]
    logs = np.zeros(len(order))
    left = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    for t, n in enumerate(left.tolist()):
        moved = (state[:n] @ move) * emit[ids[begin[:n] + t]]
        scale = moved.sum(1)
        state[:n] = moved / scale[:, None]
        logs[:n] += np.log(scale)
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return state[back], logs[back]


def _pieces(blobs: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Encoded texts cut in pieces of ``PIECE`` tokens, one in each row, and which of them begin a text."""
    ids, lengths = _sequences(blobs)
    per_text = -(-lengths // PIECE)
    place = np.cumsum(per_text) - per_text
    within = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    pieces = np.full((per_text.sum(), PIECE), padding, np.uint16)
    pieces[np.repeat(place, lengths) + within // PIECE, within % PIECE] = ids
    first = np.zeros(len(pieces), bool)
    first[place] = True
    return pieces, first


def _sequences(blobs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    blobs = blobs.cast(pa.large_binary())
    offsets = np.frombuffer(blobs.buffers()[1], np.int64)[blobs.offset : blobs.offset + len(blobs) + 1]
    ids = np.frombuffer(blobs.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(np.uint16)
    return ids, np.diff(offsets) // 2


def _summed(encoded: DataFrame, counted, rows: int, width: int, padding: int) -> np.ndarray:
    """The sum over all training texts of ``counted(pieces, first)``, a matrix of ``rows`` by ``width``.

    Tasks add up their own texts and send the rows that are not zero; Spark
    sums these by row.  The result has a fixed size whatever the corpus.
    """
    names = [f"s{k}" for k in range(width)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, width))
        for batch in batches:
            pieces, first = _pieces(batch.column(0), padding)
            for a in range(0, len(pieces), PIECES_AT_ONCE):
                part = slice(a, a + PIECES_AT_ONCE)
                total += counted(np.ascontiguousarray(pieces[part].T), first[part])
        full = np.flatnonzero(total.any(1))
        yield pa.record_batch([full.astype(np.int32), *(total[full, k].astype(np.float32) for k in range(width))], names=["at", *names])

    parts = encoded.where("not held_out").select("ids").mapInArrow(sums, ", ".join(["at int", *(f"{x} float" for x in names)]))
    found = parts.groupBy("at").agg(*(F.sum(x).alias(x) for x in names)).toArrow()
    total = np.zeros((rows, width))
    total[found["at"].to_numpy()] = np.column_stack([found[x].to_numpy() for x in names]) if len(found) else 0
    return total


def _first_states(encoded: DataFrame, shares: np.ndarray, own_counts: np.ndarray, states: int) -> np.ndarray:
    """Emission counts to begin with: the words around some common words that keep very different company.

    The first such word's company differs most from the corpus as a whole,
    and each further one's from all before it.
    """
    padding = len(shares)
    anchors = np.argsort(-own_counts, kind="stable")[:ANCHORS]
    which = np.full(padding + 1, -1)
    which[anchors] = np.arange(len(anchors))

    def company(pieces: np.ndarray, first: np.ndarray) -> np.ndarray:
        there = np.zeros((len(anchors) + 1, pieces.shape[1]), bool)
        there[which[pieces], np.arange(pieces.shape[1])] = True
        return np.stack([np.bincount(pieces[:, x].ravel(), minlength=padding + 1)[:padding] for x in there[:-1]], 1)

    if not len(anchors):
        return np.tile(shares[:, None], states)
    near = _summed(encoded, company, padding, len(anchors), padding)
    near /= near.sum(0)
    distance = lambda x: ((np.sqrt(near) - np.sqrt(x)[:, None]) ** 2).sum(0)
    chosen = [int(np.argmax(distance(shares)))]
    apart = distance(near[:, chosen[0]])
    while len(chosen) < states:
        chosen.append(int(np.argmax(apart)))
        apart = np.minimum(apart, distance(near[:, chosen[-1]]))
    return near[:, chosen]


def train(encoded: DataFrame, table: WordTable, train_tokens: int, states: int = STATES, passes: int = PASSES) -> HiddenMarkovModel:
    """Fit the model to the encoded texts that are not held out, in ``passes`` passes of Baum-Welch over all of them."""
    shared = train_tokens - table.own_counts.sum()
    shares = np.append(table.own_counts, shared + 1) / (train_tokens + 1)
    near = _first_states(encoded, shares, table.own_counts, states)
    even, stay = np.zeros(states), STAY * np.eye(states) + (1 - STAY) / states
    model = HiddenMarkovModel.from_counts(shares, 9 * PRIOR_TOKENS * near, 1000 * stay, even, even)
    padding = len(shares)
    for _ in range(passes):
        counts = _summed(encoded, model.expected_counts, padding + states + 2, states, padding)
        emitted, moved, start, resume = np.split(counts, [padding, padding + states, padding + states + 1])
        model = HiddenMarkovModel.from_counts(shares, emitted, moved, start[0], resume[0])
    return model


def score_texts(
    documents: DataFrame,
    held_out: Column,
    states: int = STATES,
    passes: int = PASSES,
    vocabulary: int = VOCABULARY,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Every text's log10 probability by a hidden Markov model learnt from the rows that are not ``held_out``.

    One row for each row of ``documents`` (``doc_id, text``; other columns are
    ignored): ``doc_id, held_out, n_tokens, n_known`` (tokens that training
    texts hold), ``train_tokens, base_score`` (by word counts alone) and
    ``score``.  A null or empty text is one end token.  Where ``held_out`` is
    null the row is learnt from.  Repeated rows count each time.  Without any
    training text every token is equally unknown and both scores are 0.
    """
    limit_batches(documents.sparkSession)
    held_out = F.coalesce(held_out, F.lit(False))
    training = documents.where(~held_out).select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    table = WordTable(commonest(counts, broadcast_words), vocabulary)
    encoded = stored(encode(documents, held_out, table), "encoded-texts")
    model = documents.sparkSession.sparkContext.broadcast(train(encoded, table, total, states, passes))

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.log10_likelihood(*_sequences(batch.column(batch.schema.get_field_index("ids"))))
            yield batch.drop_columns(["ids"]).append_column("in_states", pa.array(scores))

    kept = encoded.drop("others")
    fields = ", ".join(f"{name} {kind}" for name, kind in kept.dtypes if name != "ids")
    scored = kept.mapInArrow(likelihoods, f"{fields}, in_states double")
    log_count = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    others = (
        encoded.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
        .groupBy("row").agg(F.sum(log_count).alias("log_others"), F.count("n").alias("others_known"))
    )
    log_others = F.coalesce("log_others", F.lit(0.0))
    log_total = float(np.log10(total + SMOOTHING * (distinct + 1)))
    in_shared = float(np.log10(total - table.own_counts.sum() + SMOOTHING * (distinct - table.shared + 1)))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("others_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_others - F.col("n_tokens") * log_total).alias("base_score"),
        (F.col("in_states") + F.col("log_shared") + log_others - F.col("n_shared") * in_shared).alias("score"),
    )
