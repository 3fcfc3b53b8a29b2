"""Finding credentials in texts: known forms by pattern, unknown ones because they tokenise badly.

A vocabulary made from ordinary text needs about one token for every four characters of prose or code, but one for
one or two characters of a random string. Long runs of key characters with such a low ratio are reported unless they
are of a kind that looks random and is no secret: digests, UUIDs and plain numbers. Runs without digits can be names or paths whose words
are joined by marks, each of which costs a token; there only the letters count.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the text of a vocabulary of ranks is split before its merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A run of this many key characters is judged, and reported at or below this many characters to a token.
RUN_CHARS = 20
CHARS_PER_TOKEN = 1.9

# Kinds with a known form: a pattern, the group whose length counts, and the least such length. Each run is taken
# whole first and dropped if it is too short.
KNOWN = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    # Runs shorter than the least length can't overlap longer ones, so they need not be matched.
    "hex": (re.compile("(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
}
RUN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{RUN_CHARS},}}")
LETTERS = re.compile("[A-Za-z]+")
HARMLESS = re.compile(
    r"(?:[0-9a-f]+|[0-9A-F]+)"  # digests; lower-case ones have a kind of their own
    r"|(?i:[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12})"  # UUIDs
    r"|(?:sha(?:1|256|384|512)-)[A-Za-z0-9+/]+=*"  # digests with their name
    r"|[0-9_/+=-]+"  # numbers, dates and rules
)


def load_ranks(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def secret_spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every finding by start, then kind; ends are exclusive, places count characters.

    ``random`` spans are those that only their ratio gives away; they overlap none of the known kinds.
    """
    found = [
        (kind, m.start(), m.end())
        for kind, (pattern, group, least) in KNOWN.items()
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    # Runs and known findings are walked together, so the time grows with the text alone. ``covered`` is the furthest end of
    # the findings that start before the end of the run.
    known, at, covered = sorted((start, end) for _, start, end in found), 0, 0
    for m in RUN.finditer(text):
        run = m.group()
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][1])
            at += 1
        if covered <= m.start() and not HARMLESS.fullmatch(run):
            parts = [run] if any(map(str.isdigit, run)) else LETTERS.findall(run)
            if sum(map(len, parts)) <= chars_per_token * sum(len(encoding.encode_ordinary(part)) for part in parts):
                found.append(("random", m.start(), m.end()))
    order = [*KNOWN, "random"]
    return sorted(found, key=lambda span: (span[1], order.index(span[0])))


def find_secrets(text: str | Column, ranks_path: str) -> Column:
    """An array of ``kind``, ``start`` and ``end`` for each text; empty for null texts."""

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_ranks(ranks_path)
        for texts in batches:
            spans = [[{"kind": k, "start": s, "end": e} for k, s, e in secret_spans(t or "", encoding)] for t in texts]
            yield pd.Series(spans, texts.index, object)

    return scan(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_in_documents(docs: DataFrame) -> DataFrame:
    """What every document holds of each known kind, a digest of those findings, and all findings; the vocabulary is in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = docs.select("doc_id", find_secrets("text", path).alias("found"))
    known = F.filter("found", lambda s: s.kind != "random")
    counts = [F.expr(f"size(filter(found, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KNOWN]
    return found.select("doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
