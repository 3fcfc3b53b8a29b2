"""The whole chain from documents to packed sequences. All documents are made up for the test."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
from cohortkit.llm.tables import BATCH_BYTES


def test_clean_documents_reach_the_sequences_once_per_use(spark, monkeypatch):
    rng = random.Random(11)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(300)] for lang, letters in (("xa", "abcdefgh"), ("xb", "opqrstuv"))}
    rows = [(i, " ".join(rng.choices(words[lang], k=150)), lang, f"s{i % 2}", 0) for i, lang in enumerate(["xa", "xb"] * 30)]
    edited = rows[4][1].split()
    edited[70] = "changed"
    odd = [(100, rows[2][1].replace(" ", "  "), "xa", "s0", 0), (101, " ".join(edited), "xa", None, 0), (102, None, None, "s0", 0), (103, "", "xa", "s0", 0), (104, "?! 12", None, "s1", 0), rows[6]]
    folder = tempfile.mkdtemp(prefix="cohortkit-test-")
    spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")

    kept = []
    settle = corpus_pipeline.settle
    monkeypatch.setattr(corpus_pipeline, "settle", lambda docs: kept.append(settle(docs)) or kept[-1])
    pieces = corpus_pipeline.run(spark, folder).collect()

    languages, exact, near, mix = ([r["doc_id"] for r in docs.select("doc_id").collect()] for docs in kept)
    clean = {r[0] for r in rows}
    assert sorted(languages) == sorted([*clean, 100, 101, 6])
    # Of equal texts the longest stays, of near copies the one with the smallest id, of repeated rows one.
    assert sorted(exact) == sorted((clean - {2}) | {100, 101})
    assert sorted(near) == sorted((clean - {2}) | {100})
    assert set(mix) <= set(near)
    assert {p["doc_id"] for p in pieces} == set(mix)
    filled = {}
    for p in pieces:
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def test_a_stage_on_its_own_works_in_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 1 << 26)
    docs = spark.createDataFrame([(1, "made up")], "doc_id long, text string")
    corpus_pipeline.packed_sequences(spark, docs, "")
    assert int(spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch").rstrip("b")) == BATCH_BYTES
