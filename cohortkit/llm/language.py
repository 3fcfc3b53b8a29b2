"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes. The cost of a byte is the code length that a
compressor with that tree would need: a byte never seen after a context escapes to the next shorter one, and
at last to a uniform code. The trees are frozen after training, so a text's exact code length under each
language is a sum of table lookups; the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
# Documents to learn each language from (more or fewer by chance), and how many contexts all trees keep together.
TRAINING_DOCS = 4000
CONTEXTS = 20_000
# Texts are scored in slices of this many bytes, so memory does not depend on their length.
SLICE_BYTES = 1 << 18


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes behind each other, and where each text begins (and the last one ends)."""
    texts = pc.fill_null(texts, "")
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    return np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[0].as_buffer(), np.uint8), bounds


def _with_context(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Slices of bytes with the ``ORDER`` bytes before each, oldest first; before a text stand line feeds."""
    for low in range(0, len(data), SLICE_BYTES):
        high = min(low + SLICE_BYTES, len(data))
        starts = bounds[np.searchsorted(bounds, low - ORDER) : np.searchsorted(bounds, high)]
        columns = []
        for back in range(ORDER, -1, -1):
            column = data[max(0, low - back) : high - back]
            column = np.concatenate([np.full(high - low - len(column), 10, np.uint8), column])
            for i in range(back):
                at = starts + i - low
                column[at[(at >= 0) & (at < high - low)]] = 10
            columns.append(column)
        yield low, columns


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each context (both in ``gram``, oldest byte highest) in each language."""
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        for code, language in enumerate(languages.dictionary.to_pylist()):
            data, bounds = _bytes(batch.column(1).filter(pc.equal(languages.indices, code)))
            for _, columns in _with_context(data, bounds):
                gram = np.zeros(len(columns[0]), np.uint32)
                for column in columns:
                    gram = gram << np.uint32(8) | column
                distinct, counts = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(distinct), pa.string()), pa.array(distinct.astype(np.int64)), pa.array(counts)],
                    names=["lang", "gram", "n"],
                )


@dataclass
class LanguageModel:
    """``costs[l][row, symbol]``: bits of a symbol in language ``l`` after the contexts that ``rows`` maps to ``row``."""

    languages: list[str]
    symbols: np.ndarray
    rows: np.ndarray
    costs: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray, contexts: int = CONTEXTS) -> LanguageModel:
        """The model of counted grams (see ``_count_grams``). Bytes never counted share one symbol."""
        parts = [(gram >> (8 * k)) & 255 for k in range(ORDER, -1, -1)]
        used = np.unique(np.concatenate(parts))
        width = len(used) + 1
        symbols = np.zeros(256, np.uint8 if width <= 256 else np.uint16)
        symbols[used] = np.arange(1, width)
        parts = [symbols[p].astype(np.int64) for p in parts]
        rows = np.zeros((width,) * ORDER, np.int32)
        tables = [np.full((1, len(languages), width), 1 / 256)]
        above = None
        share = max(1, contexts // ORDER)
        for order in range(ORDER + 1):
            context = np.zeros(len(gram), np.int64)
            for part in parts[ORDER - order : ORDER]:
                context = context * width + part
            kept, place = np.unique(context, return_inverse=True)
            total = np.bincount(place, n, len(kept))
            # A context is kept only if the one a byte shorter is, to which it escapes.
            common = np.sort(total)[-share:][0] if len(total) else 0
            good = total >= common if above is None else (total >= common) & np.isin(kept % width ** (order - 1), above)
            # Only grams after a kept context count here.
            mine = good[place]
            place = (np.cumsum(good) - 1)[place[mine]]
            kept = kept[good]
            counts = np.zeros((len(kept), len(languages), width))
            np.add.at(counts, (place, lang[mine], parts[-1][mine]), n[mine])
            if order == 0:
                shorter = tables[0][np.zeros(len(kept), np.int64)]
            else:
                shorter = np.concatenate(tables)[_row(rows, kept % width ** (order - 1), order - 1, width)]
            seen, kinds = counts.sum(2, keepdims=True), (counts > 0).sum(2, keepdims=True)
            whole = np.maximum(seen + kinds, 1)
            escape = np.where(seen > 0, kinds / whole, 1.0)
            tables.append(np.where(counts > 0, counts / whole, escape * shorter))
            _place(rows, kept, order, width, sum(map(len, tables[:-1])))
            above = kept
        costs = -np.log2(np.concatenate(tables)).astype(np.float32)
        return cls(languages, symbols, rows.ravel(), np.ascontiguousarray(costs.transpose(1, 0, 2)).reshape(len(languages), -1))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of each text (rows) in each language (columns)."""
        data, bounds = _bytes(texts)
        width = round(len(self.rows) ** (1 / ORDER))
        bits = np.zeros((len(texts), len(self.languages)))
        filled = np.flatnonzero(np.diff(bounds))
        for low, columns in _with_context(data, bounds):
            context = np.zeros(len(columns[0]), np.int32)
            for column in columns[:-1]:
                context = context * np.int32(width) + self.symbols[column]
            cell = self.rows[context] * np.int32(width) + self.symbols[columns[-1]]
            own = filled[np.searchsorted(bounds[filled + 1], low, "right") : np.searchsorted(bounds[filled], low + len(cell))]
            starts = np.maximum(bounds[own] - low, 0)
            for k, costs in enumerate(self.costs):
                bits[own, k] += np.add.reduceat(costs[cell], starts, dtype=np.float64)
        return bits


def _row(rows: np.ndarray, context: np.ndarray, order: int, width: int) -> np.ndarray:
    """Rows of contexts of ``order`` symbols; the symbols before them do not matter yet."""
    return rows.reshape(-1, width**order)[0][context]


def _place(rows: np.ndarray, context: np.ndarray, order: int, width: int, first: int) -> None:
    rows.reshape(-1, width**order)[:, context] = np.arange(first, first + len(context))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """A model of every language in ``labelled``; rows without a language or text are left out.

    It learns from a sample of ``docs_per_language`` documents, chosen by a hash of their text. What reaches the driver is
    one row per distinct run of four bytes in them.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not found:
        return LanguageModel([], np.zeros(256, np.uint8), np.zeros(1, np.int32), np.zeros((0, 1), np.float32))
    share = F.create_map(*(F.lit(x) for lang, n in found.items() for x in (lang, min(1.0, docs_per_language / n))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    grams = sample.mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found)
    codes = grams["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    return LanguageModel.from_counts(languages, codes, grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.float64))


def language_of(model: LanguageModel, spark, text: str | Column) -> Column:
    """A struct of ``lang``, ``score`` and ``bits`` for a text.

    ``score`` is the probability of the language if all were equally likely before; ``bits`` is the code length per byte.
    A text that is null or has no letter is ``und`` with score 0, as is every text if no language was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, bits double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for texts in batches:
            bits = model.code_lengths(texts)
            best = bits.argmin(1)
            score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            size = np.maximum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), 1)
            names = pa.array(model.languages, pa.string()).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(score), pa.array(bits.min(1) / size)], ["lang", "score", "bits"])

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits"))
    column = F.col(text) if isinstance(text, str) else text
    if not model.languages:
        return unknown
    return F.when(F.coalesce(column.rlike(r"\p{L}"), F.lit(False)), identify(column)).otherwise(unknown)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all ids, by checksum: documents that models are tested on and never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    model = learn_languages(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_of(model, docs.sparkSession, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits")


def drop_unreadable(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the texts that are in no language: those without a letter, and those that no language's
    statistics make any shorter than their plain bytes. Without labelled texts, only the former go."""
    model = learn_languages(docs.where(~held_out(id_col)), text_col, lang_col)
    found = docs.select(F.struct("*").alias("doc"), language_of(model, docs.sparkSession, F.col(text_col)).alias("found"))
    kept = found.where((F.col("doc").getField(text_col).rlike(r"\p{L}")) & (F.coalesce("found.bits", F.lit(0.0)) < 8))
    return kept.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
