"""Alignments equal those found by comparing the ends of all tokens of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lotwise.llm.alignment import align, groups, with_link_counts


@pytest.fixture(scope="module")
def files():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def odd_texts(n: int) -> list[str]:
    """Made-up strings of words, spaces, controls and special tokens."""
    draw = random.Random(11)
    parts = ["a", "the", "straße", "it's", " ", "  ", "\n", "\t", "▁", "<s>", "<|endoftext|>", "　", "\xa0", "日本", "😀", "12", "\r", "\x1c", "Thtionnd", ",", "<0x41>"]
    return ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(n)]


def plainly(text: str | None, a, b) -> tuple[list[list[tuple]], list[tuple[int, int]]]:
    """Groups and links of one text, by comparing every token with every other."""
    if not text:
        return [], []
    whole = f" {text}".encode()
    # Byte-level entries have one character for each byte.
    a_ids = a.encode(f" {text}", add_special_tokens=False).ids
    a_sizes = [len(a.id_to_token(k)) for k in a_ids]
    b_ids = b.encode(text)
    b_bytes = [bytes.fromhex(b.id_to_piece(k)[3:5]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode() for k in b_ids]
    if sum(a_sizes) != len(whole) or b"".join(b_bytes) != whole:
        return [], []
    ranges = []
    for sizes in (a_sizes, list(map(len, b_bytes))):
        at, own = 0, []
        for size in sizes:
            own.append((at, at + size))
            at += size
        ranges.append(own)
    cuts = sorted({e for _, e in ranges[0]} & {e for _, e in ranges[1]})
    found = [[[k for k, (_, e) in zip(ids, own, strict=True) if low < e <= high] for ids, own in ((a_ids, ranges[0]), (b_ids, ranges[1]))] for low, high in zip([0, *cuts], cuts, strict=False)]
    linked = [(i, j) for i, (p, q) in zip(a_ids, ranges[0], strict=True) for j, (r, s) in zip(b_ids, ranges[1], strict=True) if p < s and r < q]
    return found, linked


@pytest.mark.parametrize("broadcast_pairs", [100_000, 40])
def test_alignments_equal_whole_texts(documents, files, broadcast_pairs):
    texts = [*odd_texts(600), None, "", " ", "a ", "ends in spaces   ", "x" * 3000, "word, " * 3000, "the the", "the the"]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    plain = [(i, *plainly(t, a, b)) for i, t in rows]
    count = Counter(x for _, _, linked in plain for x in linked)
    highest: Counter = Counter()
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    want = [
        (i, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(linked),
         sum(count[x] == highest[x[1]] for x in linked), sum(count[x] for x in linked),
         ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found))
        for i, found, linked in plain
    ]
    aligned = with_link_counts(align(documents(rows), *files), broadcast_pairs)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert sorted(map(str, map(tuple, aligned.select(columns).collect()))) == sorted(map(str, want))
    assert sum(not x for _, x, _ in plain) > 10


def test_groups_of_any_stretch():
    draw = random.Random(5)
    for _ in range(300):
        end = draw.randrange(2, 60)
        a, b = (np.array(sorted({*draw.sample(range(1, end), draw.randrange(0, end - 1)), end})) for _ in "ab")
        cuts = sorted({*a.tolist()} & {*b.tolist()})
        a_from, a_to, b_from, b_to = groups(a, b, np.array([len(a)]), np.array([len(b)]))
        assert a[a_to - 1].tolist() == b[b_to - 1].tolist() == cuts
        assert a_from.tolist() == [0, *a_to[:-1]]
        assert b_from.tolist() == [0, *b_to[:-1]]


def test_empty_table(documents, files):
    assert with_link_counts(align(documents([]), *files)).count() == 0
