"""Token alignment against a plain version that tokenises every text by itself. All texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortkit.llm import token_alignment as alignment

TEXTS = [
    "The quick brown fox, the lazy dog: 1234 tests!",
    "the  double  spaces \n and\ttabs \r\n at the end ",
    "Überraschung für Éloïse — naïve café 日本語 \U0001F600",
    "a piece mark ▁ that cannot be spelled",
    "<|endoftext|> and <s> are plain text here",
    " ",
    "",
    None,
    "it's we'll they've x y　z ​",
    "word " * 3000,
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def plain(text, a, b):
    """Token ids of both, and the groups between places where both end."""
    if not text:
        return [], [], []
    raw = (" " + text).encode()
    offsets = a.encode(" " + text, add_special_tokens=False)
    a_ends, b_ends, at = {}, {}, 0
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    for i, token in enumerate(offsets.tokens):
        at += len(token)  # a byte-level vocabulary writes one character for each byte
        a_ends[at] = i + 1
    assert at == len(raw) and len(printable) == 188
    ids, at, spelled = b.encode(text), 0, b""
    for i, token in enumerate(ids):
        piece = bytes([int(b.id_to_piece(token)[1:-1], 16)]) if b.is_byte(token) else b.id_to_piece(token).replace("▁", " ").encode()
        spelled += piece
        b_ends[len(spelled)] = i + 1
    if spelled != raw:
        return [], [], []
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        groups.append((offsets.ids[i : a_ends[end]], ids[j : b_ends[end]]))
        i, j = a_ends[end], b_ends[end]
    return offsets.ids, ids, groups


def test_alignment_matches_texts_tokenised_alone(spark, paths, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_CHARS", 1000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x")], "doc_id long, text string, n_a string").repartition(5)
    got = {r["doc_id"]: r for r in alignment.token_alignment(docs).collect()}
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    found = [plain(text, a, b) for text in TEXTS]
    counts = Counter((x[-1], y[-1]) for _, _, groups in [*found, found[0]] for x, y in groups)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for i, (a_ids, b_ids, groups) in enumerate(found):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        digest = spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0] if text else ""
        best = sum(counts[link] == most[link[1]] for link in links)
        expected = (i, len(a_ids), len(b_ids), len(groups), len(links), best, sum(counts[link] for link in links), digest)
        assert tuple(got[i]) == expected, TEXTS[i]
    assert alignment.token_alignment(docs.limit(0)).count() == 0


def test_pair_table_counts_links(spark, paths):
    docs = spark.createDataFrame([("of the",), ("of the",), (None,)], "text string")
    index = alignment.PairIndex(alignment.vocabularies(*paths).possible_pairs())
    pairs = alignment.pair_table(spark, index, alignment.count_pairs(docs, index, *paths)).collect()
    assert sorted(r["count"] for r in pairs) == [2, 2]


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 60, 20_000))
    index = alignment.PairIndex(keys)
    assert sorted(index.slots(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        index.slots(keys[:1] + 1)
    assert len(alignment.PairIndex(keys[:0]).slots(keys[:0])) == 0


def test_vectors_are_summed_in_a_tree(spark):
    rows = [(part, part % 2, np.array([part, 1], "<i8").tobytes()) for part in range(30)]
    total = alignment.summed_vectors(spark.createDataFrame(rows, "part long, block int, counts binary"), fan_in=3).collect()
    assert {r["block"]: np.frombuffer(r["counts"], "<i8").tolist() for r in total} == {0: [210, 15], 1: [225, 15]}
