"""Hidden Markov scores against counts and a forward recursion written out plainly."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotwise.llm.hidden_markov import LONG, HiddenMarkovModel, score_texts
from lotwise.llm.jobs import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lower), "<end>"]


def random_model(rng: np.random.Generator, words: int, states: int) -> HiddenMarkovModel:
    share = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape) + 0.05)
    emit = np.vstack([share(states, words).T, np.ones(states)])
    return HiddenMarkovModel(emit, share(states, states), share(states), share(states))


def test_forward_recursion_equals_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = random_model(rng, 5, 3)
    texts = [rng.integers(0, 5, n) for n in (1, 4, 6)]
    got = model.log10_likelihood(np.concatenate(texts), np.array([1, 4, 6]))
    for text, log in zip(texts, got, strict=True):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.start[path[0]] * model.emit[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
            total += p
        assert log == pytest.approx(math.log10(total))


def test_long_texts_are_chained_exactly():
    rng = np.random.default_rng(2)
    model = random_model(rng, 50, 4)
    text = rng.integers(0, 50, 2 * LONG + 77)
    state, log = model.start * model.emit[text[0]], 0.0
    for word in text[1:]:
        log += math.log10(state.sum())
        state = (state / state.sum()) @ model.move * model.emit[word]
    log += math.log10(state.sum())
    assert model.log10_likelihood(text, np.array([len(text)]))[0] == pytest.approx(log, rel=1e-12)


def test_expected_counts_equal_those_of_all_paths():
    rng = np.random.default_rng(3)
    model = random_model(rng, 4, 2)
    piece = np.array([1, 3, 0, 4, 4])  # 4 is padding
    counts = model.expected_counts(piece[:, None], np.array([True]))
    want, total = np.zeros((4 + 2 + 2, 2)), 0.0
    for path in itertools.product(range(2), repeat=3):
        p = model.start[path[0]] * np.prod([model.emit[w, s] for w, s in zip(piece, path, strict=False)])
        p *= np.prod([model.move[a, b] for a, b in itertools.pairwise(path)])
        total += p
        want[6, path[0]] += p
        for w, s in zip(piece, path, strict=False):
            want[w, s] += p
        for a, b in itertools.pairwise(path):
            want[4 + a, b] += p
    assert counts == pytest.approx(want / total, rel=1e-4)


# Texts made up for this test: two invented languages, odd white space, repeats and rows without text.
ODD = [
    (1, "ka lo ka mi lo ka", False), (2, "Ka\tLO\n mi  ka", False), (3, "zu ve zu xo ve", False), (4, "zu xo xo ve", False),
    (5, None, False), (6, "", True), (7, "ka zu never-seen ka", True), (8, "É é ka lo", True), (None, "ka lo", None), (4, "zu xo xo ve", False),
]


@pytest.mark.parametrize(("vocabulary", "broadcast_words"), [(100, 100), (3, 6), (1, 1)])
def test_counts_and_base_scores(spark, vocabulary, broadcast_words):
    rows = spark.createDataFrame([(*r, "x", 1) for r in ODD], "doc_id long, text string, held boolean, word string, n int")
    found = score_texts(rows, F.col("held"), 2, 2, vocabulary, broadcast_words).toPandas()
    counts = Counter(t for _, text, held in ODD if not held for t in tokens(text))
    total = sum(counts.values())
    key = lambda r: tuple(str(x) for x in r)
    want = []
    for doc_id, text, held in ODD:
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text))
        want.append((doc_id, bool(held), len(tokens(text)), sum(t in counts for t in tokens(text)), total, round(base, 6)))
    got = [(None if d != d else int(d), h, n, k, t, round(b, 6)) for d, h, n, k, t, b in found.drop(columns="score").itertuples(index=False)]
    assert sorted(got, key=key) == sorted(want, key=key)
    assert (found.score < 0).all()


def test_probabilities_of_all_words_sum_to_one(spark):
    """Every one-word text, and one unknown word, over all next tokens: what is left is the empty text."""
    texts = ["a b c a b", "a a d e", "b f"]
    words = sorted({t for x in texts for t in tokens(x)} - {"<end>"})
    rows = [(k, x, False) for k, x in enumerate(texts)] + [(10 + k, w, True) for k, w in enumerate([*words, "unknown"])] + [(9, "", True)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held"), 1, 2, 3, 4).toPandas()
    score = found.set_index("doc_id").score
    end = 10 ** score[9]
    # With one state, a one-word text has the probability of its word times that of the end.
    assert sum(10 ** score[10 + k] / end for k in range(len(words) + 1)) + end == pytest.approx(1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, held boolean")
    assert score_texts(none, F.col("held")).count() == 0
    untrained = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held boolean")
    row = score_texts(untrained, F.col("held")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
    assert row.score == pytest.approx(0)


def test_states_predict_held_out_texts_better_than_counts(spark, data_root):
    documents = table(spark, f"{data_root}/sf0.01", "documents")
    found = score_texts(documents, F.crc32(F.col("doc_id").cast("string")) % 10 == 0).where("held_out").toPandas()
    assert len(found) > 50
    assert found.score.sum() > 0.95 * found.base_score.sum()
