"""Scoring toxicity by weak supervision.

Words and word stems that labelled documents tie to toxicity, or to its absence, are dealt to lexicons. Each lexicon is a voter,
and so are a few patterns of abusive writing; a voter speaks up or stays silent. A generative model explains the votes by a hidden
class. It estimates how often each voter speaks up in either class and, along a tree of the strongest links, how voters depend on
each other, so that ten lexicons with the same idea don't count ten times. The document's own label is one more voter, whose
errors are allowed for. A linear classifier over words, stems and patterns then learns the hidden class and generalises it.

Only the fit uses a sample, of a set number of documents of each label. Scores cover every word of every text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.language import held_out
from cohortkit.llm.tables import settle

# Documents to learn from for each label (more or fewer by chance), and how many terms are kept of those that pass the test below.
TRAINING_DOCS = 5000
TERMS = 1000
# Least log-likelihood ratio of a term: even among millions of terms, hardly any reaches it by chance.
LEAST_RATIO = 25.0
# Letters that stems keep of longer words.
STEMS = (4, 5, 6, 7)
LEXICONS = 8
# How often a label is taken to be wrong.
LABEL_ERRORS = 0.02
THRESHOLD = 0.7

LETTERS = re.compile(r"[^\W\d_]+")
PATTERNS = {
    "shouting": re.compile(r"\b[^\W\d_a-z]{3,}(?: [^\W\d_a-z]{3,}){2}\b"),
    "piled marks": re.compile(r"[!?]{2}"),
    "masked letters": re.compile(r"[^\W\d_][*#@$]{2,}[^\W\d_]?"),
    "address": re.compile(r"(?i)\b(?:you|you're|du|tu|tú|vous|eres|bist)\b"),
}
# Words are looked up in parts of a text of about this many characters, so that a very long one is never held as a list of words.
PART_CHARS = 1 << 20
REMEMBERED = 200_000


def terms_of(word: str) -> set[str]:
    """The letter runs of a word in lower case, and their stems (``worth*``)."""
    runs = LETTERS.findall(word.lower())
    return {*runs, *(run[:n] + "*" for run in runs for n in STEMS if len(run) > n)}


class TermsByWord(dict):
    """The terms of each word, or of those in ``numbers`` their numbers, found once."""

    def __init__(self, numbers: dict[str, int] | None = None):
        self.numbers = numbers

    def __missing__(self, word: str) -> tuple:
        found = terms_of(word)
        if self.numbers is not None:
            found = [self.numbers[term] for term in found if term in self.numbers]
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = tuple(found)
        return found

    def in_text(self, text: str) -> set:
        found, start = set(), 0
        while start < len(text):
            cut = text.find(" ", start + PART_CHARS)
            end = len(text) if cut < 0 else cut
            found.update(*map(self.__getitem__, text[start:end].split()))
            start = end + 1
        return found


def _patterns_in(text: str) -> list[int]:
    return [i for i, pattern in enumerate(PATTERNS.values()) if pattern.search(text)]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label every term occurs."""
    known = TermsByWord()
    for batch in batches:
        counts: Counter = Counter()
        for text, toxic in zip(*(column.to_pylist() for column in batch.columns)):
            counts.update((term, toxic) for term in known.in_text(text))
        if counts:
            terms, toxic = zip(*counts)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(toxic, pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["term", "toxic", "n"])


def informative_terms(sample: DataFrame, sizes: dict[int, int], terms: int = TERMS) -> list[tuple[str, bool]]:
    """The terms most clearly tied to a label, strongest first, and whether they speak for toxicity."""
    counts = sample.select("text", "toxic").mapInArrow(_count_terms, "term string, toxic int, n long").groupBy("term")
    counts = counts.agg(*(F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0)).cast("double").alias(f"n{label}") for label in (0, 1)))
    total = sum(sizes.values())
    cells = []
    for label, size in sizes.items():
        with_term, share = F.col(f"n{label}"), (F.col("n0") + F.col("n1")) / total
        cells += [F.when(with_term > 0, with_term * F.log(with_term / (share * size))).otherwise(0.0)]
        cells += [F.when(with_term < size, (size - with_term) * F.log((size - with_term) / ((1 - share) * size))).otherwise(0.0)]
    ratio = 2 * sum(cells[1:], cells[0])
    toxic = F.col("n1") / max(sizes.get(1, 0), 1) > F.col("n0") / max(sizes.get(0, 0), 1)
    best = counts.select("term", ratio.alias("ratio"), toxic.alias("toxic")).where(F.col("ratio") >= LEAST_RATIO)
    return [(r["term"], r["toxic"]) for r in best.orderBy(F.desc("ratio"), "term").limit(terms).collect()]


@dataclass
class LabelModel:
    """A hidden class behind binary votes: its share, and how often each voter speaks up given the class and another voter's vote."""

    share: float
    parent: np.ndarray  # -1 for the voter that depends on the class alone
    speaks: np.ndarray  # by voter, class and the parent's vote

    @classmethod
    def fit(cls, votes: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 20) -> tuple[LabelModel, np.ndarray]:
        """Expectation-maximisation, from the labels on. Also returns the posterior of each row, its label considered."""
        told = np.where(labels == 1, 1 - LABEL_ERRORS, LABEL_ERRORS)
        posterior = told
        for _ in range(rounds):
            model = cls._estimate(votes, np.stack([1 - posterior, posterior]) * weights)
            odds = model.log_odds(votes) + np.log(told / (1 - told))
            posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        return model, posterior

    @classmethod
    def _estimate(cls, votes: np.ndarray, classes: np.ndarray) -> LabelModel:
        n = classes.sum(1) + 2
        both = np.stack([votes.T @ (votes * c[:, None]) for c in classes]) + 0.5
        one = np.stack([c @ votes for c in classes]) + 1
        # Weighted counts of the four ways in which two voters can vote, by class.
        cells = {(1, 1): both, (1, 0): one[:, :, None] - both, (0, 1): one[:, None, :] - both}
        cells[0, 0] = n[:, None, None] - sum(cells.values())
        cells = {k: np.maximum(v, 0.25) for k, v in cells.items()}
        alone = np.stack([n[:, None] - one, one])
        shared = sum(v * np.log(v * n[:, None, None] / (alone[a][:, :, None] * alone[b][:, None, :])) for (a, b), v in cells.items()).sum(0)
        parent = _strongest_tree(shared)
        speaks = np.empty((votes.shape[1], 2, 2))
        for voter, other in enumerate(parent):
            for vote in (0, 1):
                if other < 0:
                    speaks[voter, :, vote] = one[:, voter] / n
                else:
                    speaks[voter, :, vote] = cells[1, vote][:, voter, other] / (cells[1, vote] + cells[0, vote])[:, voter, other]
        return cls(float(n[1] / n.sum()), parent, speaks)

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        total = np.full(len(votes), np.log(self.share / (1 - self.share)))
        for voter, other in enumerate(self.parent):
            given = votes[:, other].astype(int) if other >= 0 else np.zeros(len(votes), int)
            speaks = self.speaks[voter][:, given]
            chance = np.where(votes[:, voter] > 0, speaks, 1 - speaks)
            total += np.log(chance[1] / chance[0])
        return total


def _strongest_tree(links: np.ndarray) -> np.ndarray:
    """The parent of each node in the spanning tree with the strongest links; the first node has none."""
    parent, best = np.full(len(links), -1), links[0].copy()
    source, waiting = np.zeros(len(links), int), np.ones(len(links), bool)
    waiting[0] = False
    while waiting.any():
        node = int(np.argmax(np.where(waiting, best, -np.inf)))
        parent[node], waiting[node] = source[node], False
        closer = links[node] > best
        source[closer], best[closer] = node, links[node][closer]
    return parent


def fit_linear(features: np.ndarray, target: np.ndarray, weights: np.ndarray, ridge: float = 0.1, rounds: int = 12) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last coefficient is the intercept, which isn't shrunk."""
    x = np.column_stack([features, np.ones(len(features))])
    shrink = np.append(np.full(features.shape[1], ridge), 1e-6)
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = np.maximum(weights * p * (1 - p), 1e-6)
        step = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(shrink), x.T @ (weights * (target - p)) - shrink * beta)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    return beta


@dataclass
class ToxicityModel:
    """Weights of terms, then of ``PATTERNS``, then the intercept; without labelled documents nothing is toxic."""

    numbers: dict[str, int]
    weights: np.ndarray

    def scores(self, texts: list[str | None], known: TermsByWord) -> np.ndarray:
        sums = [self.weights[-1] + self.weights[self.features(text or "", known)].sum() for text in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(sums, float), -500, 500)))

    def features(self, text: str, known: TermsByWord) -> list[int]:
        """Sorted, so that sums don't depend on the order in which a set is read."""
        return [*sorted(known.in_text(text)), *(len(self.numbers) + i for i in _patterns_in(text))]


def learn_toxicity(docs: DataFrame, labels: DataFrame, docs_per_label: int = TRAINING_DOCS) -> ToxicityModel:
    """A model from documents (``doc_id``, ``text``) and their labels (``doc_id``, ``toxic``: 0 or 1); documents without either are left out.

    It learns from ``docs_per_label`` documents of each label, chosen by a hash of their id. The driver gets the strongest terms and,
    for each of these documents, the numbers of the terms in it. Of repeated labels the highest counts.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    found = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if set(found) != {0, 1}:
        return ToxicityModel({}, np.array([0.0] * len(PATTERNS) + [-500.0 if 1 not in found else 500.0]))
    share = F.when(F.col("toxic") == 1, min(1.0, docs_per_label / found[1])).otherwise(min(1.0, docs_per_label / found[0]))
    # As many rows as the sample has documents, so every task can have them and no text is shuffled.
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = settle(docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    sizes = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    terms = informative_terms(sample, sizes)
    model = ToxicityModel({term: i for i, (term, _) in enumerate(terms)}, np.zeros(len(terms) + len(PATTERNS) + 1))

    @F.arrow_udf("array<int>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = TermsByWord(model.numbers)
        for texts in batches:
            yield pa.array([model.features(text, known) for text in texts.to_pylist()], pa.list_(pa.int32()))

    learned = sample.select("toxic", features("text").alias("features")).toPandas()
    x = np.zeros((len(learned), len(terms) + len(PATTERNS)))
    for row, numbers in enumerate(learned["features"]):
        x[row, numbers] = 1
    # Terms are dealt in turn, words and stems and those that speak against toxicity apart.
    kinds = [(not toxic, term.endswith("*")) for term, toxic in terms]
    turn = {kind: [i for i, k in enumerate(kinds) if k == kind] for kind in sorted(set(kinds))}
    lexicons = [members[i::LEXICONS] for members in turn.values() for i in range(min(LEXICONS, len(members)))]
    votes = np.column_stack([*(x[:, members].max(1) for members in lexicons), x[:, len(terms) :]])
    labels = learned["toxic"].to_numpy()
    weights = np.where(labels == 1, found[1] / max(sizes[1], 1), found[0] / max(sizes[0], 1))
    weights = weights * len(weights) / weights.sum()
    _, posterior = LabelModel.fit(votes, labels, weights)
    model.weights = fit_linear(x, posterior, weights)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic. Null texts count as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        known = TermsByWord(model.numbers)
        for texts in batches:
            yield pa.array(model.scores(texts.to_pylist(), known))

    return docs.withColumn("score", score(text_col))


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How toxic each document is, learned from the labels of those that are not held out."""
    model = learn_toxicity(docs.select("doc_id", "text"), labels.where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
