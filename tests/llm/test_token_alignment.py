"""Token alignment against the public tokenizers and a plain walk over both lists."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from dailydiff.llm import token_alignment
from dailydiff.llm.packing import read_vocabulary

SPACE = "▁"


def plain(texts):
    """The same result with one loop over all tokens of each text."""
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def tokens(text):
        if not text:
            return [], []
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace(SPACE, " ").encode())
             for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))]
        whole = (" " + text).encode()
        return (a, b) if b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])

    grouped, counts = [], collections.Counter()
    for text in texts:
        a, b = tokens(text)
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        common, groups = sorted(set(ends[0]) & set(ends[1])), []
        for low, high in zip([0, *common], common):
            groups.append([[i for (i, _), end in zip(side, e) if low < end <= high] for side, e in zip((a, b), ends)])
        grouped.append((len(a), len(b), groups))
        counts.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    best = collections.defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for n_a, n_b, groups in grouped:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((n_a, n_b, len(groups), len(links), sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                    hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_equal_to_walking_over_all_tokens(spark, monkeypatch, small):
    pytest.importorskip("tokenizers")
    if small:  # everything is cut, crowded and looked up in blocks
        monkeypatch.setattr(token_alignment, "LOOKUP_ROWS", 300)
    rng = random.Random(3)
    parts = ["the", "unaligned", "Straße", "42", "don't", "\n", "  ", "é", "\U0001d11e", "=====", "\t", "aaaaaaa", ".", "数据", " ", "\r\n"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "\n", "<|endoftext|> and <s>", "a" + SPACE + "b", SPACE, "x" * 5000, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        run = lambda table: token_alignment.align_vocabularies(table, read_vocabulary(), file.read())
        got = {r.doc_id: tuple(r)[1:] for r in run(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_pieces_of_a_merge_give_the_groups_of_the_whole():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3, 7, 1000):
        for _ in range(50):
            a, b = (np.unique(np.append(rng.integers(1, 60, rng.integers(0, 40)), 60)) for _ in range(2))
            common = np.intersect1d(a, b)
            of_a, of_b, n = token_alignment.align(a, b, size)
            assert n == len(common) and (of_a == np.searchsorted(common, a)).all() and (of_b == np.searchsorted(common, b)).all()
            i, j = token_alignment.merge_path(a, b, size)
            assert set(np.diff(i + j)[:-1]) <= {size} and (i[-1], j[-1]) == (len(a), len(b))


def test_crowded_groups_give_the_same_links(monkeypatch):
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 9, 200), rng.integers(0, 9, 300)
    of_a, of_b = np.sort(np.append(rng.integers(0, 12, 188), range(12))), np.sort(np.append(rng.integers(0, 12, 288), range(12)))
    doc = np.arange(12) // 5
    want = token_alignment.linked_pairs(a, b, of_a, of_b, 12, doc, 10)
    assert want[1].sum() == (np.bincount(of_a) * np.bincount(of_b)).sum()
    monkeypatch.setattr(token_alignment, "CROWDED", 300)
    assert all((x == y).all() for x, y in zip(token_alignment.linked_pairs(a, b, of_a, of_b, 12, doc, 10), want))
