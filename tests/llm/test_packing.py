"""Packed sequences give every document back, token for token."""

import os
import random
from collections import defaultdict

import numpy as np

from lotwise.llm.packing import best_fit, encoding, pack_documents, token_ids


def plain_best_fit(lengths, most):
    """Best fit decreasing by looking at every open sequence."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        room = min(fitting) if fitting else most
        if fitting:
            rooms.remove(room)
        rooms.append(room - n)
    return sorted(rooms)


def test_segment_tree_finds_the_best_fit():
    draw = random.Random(4)
    for _ in range(300):
        most = draw.randrange(1, 40)
        lengths = [draw.randrange(1, most + 1) for _ in range(draw.randrange(60))]
        got = best_fit(lengths, most)
        assert sorted(k for s in got for k in s) == list(range(len(lengths)))
        assert sorted(most - sum(lengths[k] for k in s) for s in got) == plain_best_fit(lengths, most)


def test_round_trip(documents):
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    draw = random.Random(5)
    rows = [(k, " ".join(draw.choice(["the", "Größe", "日本", "\n", "<|endoftext|>", "a1"]) for _ in range(draw.randrange(120)))) for k in range(200)]
    rows += [(200, None), (201, ""), (202, "long text " * 20_000), (None, "no id")]
    got = pack_documents(documents(rows), rank_file, 50256, length=64, window_tokens=1000).collect()
    assert len({r.pack for r in got}) == len(got)
    parts = defaultdict(dict)
    for r in got:
        ids, positions = (np.frombuffer(x, "<u2") for x in (r.token_ids, r.positions))
        assert len(ids) == len(positions) == 64
        for doc_id, first, a, b in zip(r.doc_ids, r.first_tokens, r.cumulative_lengths[:-1], r.cumulative_lengths[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a))
            parts[doc_id][first] = ids[a:b].tolist()
        assert set(ids[r.cumulative_lengths[-1] :]) <= {50256}
    for doc_id, text in rows:
        tokens = [t for _, piece in sorted(parts[doc_id].items()) for t in piece]
        assert tokens.pop() == 50256
        assert encoding(rank_file).decode(tokens) == (text or "")
    assert pack_documents(documents([]), rank_file, 50256).collect() == []


def test_white_space_of_any_length():
    """Runs that the library can still take give the same ids in one piece; longer ones no longer fail."""
    own = encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    text = "a" + " \n" * 120_000 + "word \t" + " " * 150_000 + "b  "
    assert token_ids(own, text).tolist() == own.encode_ordinary(text)
    assert own.decode(token_ids(own, "x" + " " * 2_000_000 + "y").tolist()) == "x" + " " * 2_000_000 + "y"
