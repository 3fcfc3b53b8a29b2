"""Corpus operators on small made-up rows, each against a plain version or known answers.

The rows hold nulls, empty texts, ties, repeated rows and columns whose names clash with those of the operators. All texts,
addresses, numbers and credentials are invented for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import exact_copies, language, mixing, near_copies, neighbours, packing, passages, private_data, secret_scan, windows
from cohortkit.llm.tables import sifted

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, name string, size long"


def documents(spark, texts, first=0):
    """Made-up documents; ``name`` and ``size`` clash with columns that the operators use."""
    rows = [(first + i, t, "en", None if i % 5 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def prose():
    """Invented sentences with exact copies, shared passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 30, 120, 400]))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=70))
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in (3, 9, 20)]
    edited = texts[1].split() + rng.choices(vocabulary, k=300)
    texts += [" ".join(edited), " ".join(edited[:-3] + ["changed", *edited[-2:]])]
    return [*texts, texts[0], texts[0].replace(" ", "\n "), None, "", " \t", "x " * 300, "é\U0001F600 ü", "..."]


def test_exact_copies_match_comparison_of_texts(spark, prose):
    docs = documents(spark, prose)
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in prose]
    best = {}
    for i in sorted(range(len(prose)), key=lambda i: (-len(prose[i] or ""), i)):
        best.setdefault(bare[i], i)
    got = {r["doc_id"]: r for r in exact_copies.exact_copies(docs).collect()}
    assert {i: r["keep_id"] for i, r in got.items()} == {i: best[b] for i, b in enumerate(bare)}
    assert all(r["group_size"] == bare.count(bare[i]) and r["text_sha256"] == hashlib.sha256(bare[i].encode()).hexdigest() for i, r in got.items())
    names = exact_copies.document_names(docs, block_chars=16).select("row.id", "level", "name").collect()
    groups = {(r["level"], r["name"]): {bare[s["id"]] for s in names if (s["level"], s["name"]) == (r["level"], r["name"])} for r in names}
    assert all(len(g) == 1 for g in groups.values())
    kept = exact_copies.drop_exact_copies(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(best.values())


def test_one_of_repeated_rows_stays(spark):
    docs = documents(spark, ["Said twice.", "Said once.", "Said  twice."]).union(documents(spark, ["Said twice.", "Said once."]))
    got = exact_copies.exact_copies(docs).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in got) == [
        (0, 2, 3, False), (0, 2, 3, False), (1, 1, 2, False), (1, 1, 2, True), (2, 2, 3, True)
    ]
    assert sorted(r["doc_id"] for r in exact_copies.drop_exact_copies(docs).collect()) == [1, 2]


def test_sieve_never_hides_a_mark(spark):
    marks = spark.range(0, 3000, 3).select(F.xxhash64("id").alias("mark"))
    got = sifted(spark.range(3000).withColumn("mark", F.xxhash64("id")), marks).collect()
    assert len(got) == 3000 and all(r["maybe"] for r in got if r["id"] % 3 == 0) and sum(r["maybe"] for r in got) < 1010


def test_mix_meets_targets_to_the_word(spark, prose):
    docs = documents(spark, prose).union(documents(spark, prose[:4]))
    mixed = mixing.mixed_words(docs, (5, 2, 1), share=1.5).select("doc.source", "size", "source_size", "target", "taken").collect()
    total = sum(r["size"] for r in mixed)
    assert total == sum(len(WORD.findall(t or "")) for t in [*prose, *prose[:4]])
    targets = {r["source"]: r["target"] for r in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        rows = [r for r in mixed if r["source"] == source]
        # Repeated rows are taken in equal parts, which may leave a word.
        assert abs(sum(r["taken"] for r in rows) - target) <= 2 and target <= 2 * rows[0]["source_size"] + 1e-6
        assert all(r["taken"] <= 2 * r["size"] for r in rows)
    texts = mixing.mixed_documents(docs, (5, 2, 1), share=1.5)
    assert texts.columns == docs.columns
    assert texts.select(F.sum(mixing.word_count("text"))).first()[0] == sum(r["taken"] for r in mixed)


def test_shares_of_sources_follow_their_weights(spark):
    # Made-up sources of very different sizes; s0 and the rows without a source reach their limit of two epochs.
    words = {"s0": 40, "s1": 4000, "s2": 900, "s3": 3000, None: 30}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(words.items())]
    mixed = mixing.source_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    weights, targets, left = dict(zip(words, (5, 2, 1, 5, 2))), {}, 1.5 * sum(words.values())
    while over := [s for s in weights if s not in targets and left * weights[s] / sum(w for t, w in weights.items() if t not in targets) > 2 * words[s]]:
        targets |= {s: 2 * words[s] for s in over}
        left = 1.5 * sum(words.values()) - sum(targets.values())
    open_weights = sum(w for s, w in weights.items() if s not in targets)
    targets |= {s: left * w / open_weights for s, w in weights.items() if s not in targets}
    assert {rows[r["doc_id"]][2]: pytest.approx(r["target"]) for r in mixed} == targets


def test_removed_windows_match_a_scan_of_all_windows(spark, prose):
    seen, expected = set(), {}
    for i, text in enumerate(prose):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for s in range(len(words) - 19):
            window = tuple(words[s : s + 20])
            if window in seen:
                gone[s : s + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    for doublings in (0, 1, 2):
        rows = windows.without_repeats(documents(spark, prose), doublings=doublings).collect()
        assert {r["id"]: tuple(r)[1:] for r in rows} == expected


def test_shared_passages_around_a_standard_paragraph(spark):
    rng = random.Random(4)

    def some(count):
        return ["".join(rng.choices("abcdefgh", k=6)) for _ in range(count)]

    standard = some(40)
    texts = [some(60) + standard + some(60) for _ in range(150)]
    for i in range(0, 20, 2):
        texts[i + 1][40:60] = texts[i][40:60]
    # One document alone repeats a passage.
    texts.append([*some(20), *(own := some(20) + standard), *some(60), *own, *some(60), *own])
    check_shared_passages(spark, [" ".join(t) for t in texts])


def test_shared_passages_cover_all_repeated_windows(spark, prose):
    check_shared_passages(spark, prose)


def check_shared_passages(spark, texts):
    where = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        for s in range(len(words) - 49):
            where.setdefault(tuple(words[s : s + 50]), []).append((i, s))
    expected = {(i, s + k) for places in where.values() if len({i for i, _ in places}) > 1 for i, s in places for k in range(50)}
    rows = passages.shared_passages(documents(spark, texts)).collect()
    assert {(r["doc_id"], k) for r in rows for k in range(r["start_word"], r["end_word"])} == expected
    assert all(r["other_doc_id"] != r["doc_id"] for r in rows)


def test_near_copies_match_comparison_of_all_pairs(spark, prose):
    sets = {}
    for i, text in enumerate(prose):
        words = WORD.findall(text or "")
        if words:
            sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    group = {i: i for i in range(len(prose))}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    docs = documents(spark, prose)
    assert {r["doc_id"]: r["group_id"] for r in near_copies.near_copies(docs).collect()} == group
    assert {r["doc_id"] for r in near_copies.drop_near_copies(docs).collect()} == set(group.values())


def test_entries_of_shared_buckets_are_shuffled_once(spark):
    entries = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 9), (4, 9), (5, 9)], "id long, bucket long")
    shared = near_copies.in_shared_buckets(entries)
    assert shared._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert shared._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, shared.select("id", "bucket", "count").collect())) == [(1, 7, 2), (2, 7, 2), (4, 9, 3), (4, 9, 3), (5, 9, 3)]


def test_near_copies_with_odd_rows(spark):
    # Texts are made up for the test: a repeated row, an id with two texts, a missing id, and texts without words.
    text = " ".join(f"word{i}" for i in range(60))
    other = " ".join(f"term{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, f"{text} more"), (3, other), (3, f"{text} again"), (None, text), (4, None), (5, ""), (6, "alone here")]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1)]


def test_near_copies_that_differ_in_how_often_a_line_repeats(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(5):
        words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(204)]
        texts += [" ".join(words), " ".join(words[:110] + words[100:110] * 40 + words[110:])]
    groups = {r["doc_id"]: r["group_id"] for r in near_copies.near_copies(documents(spark, texts)).collect()}
    assert groups == {i: i - i % 2 for i in range(10)}


def test_signatures_agree_as_often_as_sets():
    # The sizes lie on either side of those at which more arrivals are drawn at once.
    for size in (90, 225, 450):
        sets = [np.arange(size - 8, dtype=np.uint64), np.arange(size + 8, dtype=np.uint64)]
        rng = np.random.default_rng(size)
        agree = []
        for salt in rng.integers(0, 2**63, 20, dtype=np.uint64):
            own = np.repeat([0, 1], [len(s) for s in sets])
            held = near_copies.signatures(own, near_copies.mix(np.concatenate(sets) + salt), np.ones(len(own)), 2, 450)
            agree.append((held[0] == held[1]).mean())
        assert np.mean(agree) == pytest.approx((size - 8) / (size + 8), abs=0.02)


def test_packing_is_gapless_and_keeps_the_tokenizer_s_ids(spark, prose):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*prose, "it's I'LL <|endoftext|>x Ünïcode ÀÉ×÷ ΣΑΣ ½ ٣ 日本語 \x00a İx ß 'S ''s a\u0085b ªº"]
    tokenizer = Tokenizer.from_file(path)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    rows = packing.packed_pieces(documents(spark, texts), path, capacity=64).collect()
    found, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert found == ids
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert ends[-1] <= 64 and [offset for offset, _ in sorted(places)] == [0, *ends[:-1]]


def test_best_fit_takes_the_tightest_sequence():
    rng, tree, rooms = random.Random(2), packing.OpenSequences(50), {}
    for number in range(2000):
        length = rng.randint(1, 50)
        fitting = [room for room in rooms.values() if room >= length]
        found = tree.take_tightest(length)
        assert (found[1] if found else None) == (min(fitting) if fitting else None)
        if found:
            del rooms[found[0]]
        rooms[number] = rng.randint(1, 49)
        tree.add(number, rooms[number])


def test_language_of_held_out_texts(spark):
    """Two invented languages with their own letters."""
    rng = random.Random(1)
    texts = [(i, " ".join("".join(rng.choices("aeiou" if i % 2 else "krstp", k=4)) for _ in range(20)), "vo" if i % 2 else "co") for i in range(300)]
    rows = [*texts, (900, None, "vo"), (901, "", None), (902, "12 !?", "co"), (903, "aeio" * 200_000, None)]
    found = {r["doc_id"]: r for r in language.predicted_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in texts)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "und", "vo"]
    unlabelled = spark.createDataFrame([(1, "abc", None), (2, "1", None)], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in language.predicted_languages(unlabelled).collect()} == {"und"}
    assert [r["doc_id"] for r in language.drop_unreadable(unlabelled).collect()] == [1]


def test_secrets_of_each_kind(spark):
    key, random_run = "AKIA" + "Q7" * 9, "xK9fQ2mZ7vB4nT8wLp3Rj6Yc"
    text = f"\U0001F600 Password = 'abc123' {key} {'0a1b' * 8} {random_run} 123e4567-e89b-12d3-a456-426614174000 ordinarywordsputtogether token: ab"
    rows = {r["doc_id"]: r for r in secret_scan.secrets_in_documents(documents(spark, [text, None, ""])).collect()}
    spans = [(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in rows[0]["spans"].split(",")]
    assert spans == [("assign", "Password = 'abc123"), ("access", key), ("hex", "0a1b" * 8), ("random", random_run)]
    assert rows[1]["spans"] == rows[2]["spans"] == "" and rows[1]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_random_runs_without_digits(spark):
    # Made-up keys, then ordinary names, a path and a rule.
    keys = ["xKvfQwmZrvBsnTqwLpgRjhYc", "QZXKVJWPHGTRBNMQLDFZ", "qzxkvjwphgtrbnmqldfzwv", "hT+vQzKx/RbWmJpLgYcN=="]
    clean = ["ordinarywordsputtogether", "Donaudampfschifffahrtsgesellschaft", "MAXIMUM_NUMBER_OF_RETRIES", "usr/share/doc/packages/readme", "state-of-the-art-methods", "-" * 40]
    text = " ".join([*keys, *clean])
    row = secret_scan.secrets_in_documents(documents(spark, [text])).first()
    assert row["spans"] == ",".join(f"random:{text.index(k)}:{text.index(k) + len(k)}" for k in keys)


def test_personal_data_with_exact_places(spark):
    text = "\U0001F600 a@b.c_d@e.f 1.2.3.4.5.6.7.8 300.1.1.1, 4111 1111 1111 1111, +1 (988) 555-2485, 12--34"
    rows = {r["doc_id"]: r for r in private_data.private_data(documents(spark, [text, None, "", "@" * 3000 + "a.b@c.d" + ".a" * 20_000])).collect()}
    spans = [(s.split(":")[0], text[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in rows[0]["spans"].split(",")]
    assert spans == [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")]
    assert rows[1]["spans"] == rows[2]["spans"] == "" and rows[3]["n_email"] == 1


def test_addresses_with_parts_of_zero(spark):
    # Made-up text; the last four are no addresses.
    good = ["10.0.0.1", "0.0.0.0", "1.2.3.00", "127.0.0.1", "255.255.255.0", "010.000.0.001"]
    text = " ".join([*good, "256.0.0.1", "0.0.0.0256", "10.0.0", "1.300.0.0"])
    row = private_data.private_data(documents(spark, [text])).first()
    ends = [(text.index(a), text.index(a) + len(a)) for a in good]
    assert row["n_ip"] == len(good)
    assert row["base_sha256"] == hashlib.sha256(",".join(f"ip:{s}:{e}" for s, e in ends).encode()).hexdigest()


def test_nearest_neighbours_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) * rng.uniform(0.95, 1.05, (2000, 1))
    vectors[100:160] = vectors[100]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    hits = 0
    for query in range(0, 2000, 20):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert len(mine) == 20 and [r["score"] for r in mine] == pytest.approx([score[r["vec_id"]] for r in mine])
        hits += len({r["vec_id"] for r in mine} & set(np.lexsort((np.arange(2000), -score))[:20].tolist()))
    assert hits >= 0.9 * 2000 and {r["query_id"] for r in found} == set(range(0, 2000, 20))


@pytest.mark.parametrize("count", [3, 40, 64, 120])
def test_neighbours_that_are_equally_near(spark, count):
    found = neighbours.nearest_vectors(spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(np.eye(count))], "vec_id long, embedding array<double>")).collect()
    expected = {(q, rank + 1, i, 0.0) for q in range(0, count, 20) for rank, i in enumerate([i for i in range(count) if i != q][:20])}
    assert {tuple(r) for r in found} == expected


def test_empty_tables(spark):
    docs = documents(spark, [])
    for result in (
        exact_copies.exact_copies(docs), mixing.source_mix(docs), windows.repeated_windows(docs), passages.shared_passages(docs), near_copies.near_copies(docs),
        packing.packed_documents(docs), language.predicted_languages(docs), secret_scan.secrets_in_documents(docs), private_data.private_data(docs),
        neighbours.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
    ):
        assert result.count() == 0
