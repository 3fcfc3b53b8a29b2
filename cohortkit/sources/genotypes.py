"""Genotype inputs: the sample order of the genotype files and per-variant genotype probabilities.

Variant calls arrive as one row per (variant, sample block): six descriptors plus ``probs``, which holds
``aa, ab, bb`` for every sample of the block in sample-file order (``3 * n_samples`` values; a missing
call is three NULLs). Decoding pairs element ``3j..3j+2`` with the block's j-th sample. The sample table
grows with the number of samples only, so it is broadcast after a size check; the calls are never
shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.joins import broadcast_if_small, with_global_ordinal
from cohortkit.operators.keys import require_unique

DESCRIPTORS = ["chromosome", "position", "rsid", "snpid", "allele1", "allele2"]

# Sample-file lines per bucket when numbering samples in file order.
_LINES_PER_BUCKET = 100_000


def sample_order(samples: DataFrame) -> DataFrame:
    """idx (1-based, gapless, in file order by ``line_no``) and eid (``ID_1``; negative ids kept)."""
    base = samples.select(F.col("ID_1").cast("bigint").alias("eid"), F.col("line_no").cast("bigint").alias("line_no"))
    ranked = with_global_ordinal(base, ["line_no"], F.floor(F.col("line_no") / _LINES_PER_BUCKET), name="idx")
    return ranked.select(F.col("idx").cast("bigint").alias("idx"), "eid")


def load_sample_order(samples: DataFrame, store=None) -> DataFrame:
    """Check that ids and file lines are unique, then publish the sample order."""
    require_unique(samples.select("ID_1"), ["ID_1"], "genotype samples")
    require_unique(samples.select("line_no"), ["line_no"], "genotype samples")
    order = sample_order(samples)
    if store is not None:
        return store.write(order, "sample_order", sort_by=["idx"])
    return order


def sample_slots(samples: DataFrame) -> DataFrame:
    """(sample_block, j, eid): j is the sample's 0-based position within its block by ``line_no``."""
    w = Window.partitionBy("sample_block").orderBy("line_no")
    return samples.select(
        F.col("sample_block").cast("int").alias("sample_block"),
        (F.row_number().over(w) - 1).cast("int").alias("j"),
        F.col("ID_1").cast("bigint").alias("eid"),
    )


def _length_error() -> Column:
    return F.raise_error(
        F.concat(
            F.lit("variant "), F.col("file_ordinal").cast("string"), F.lit(" block "), F.col("sample_block").cast("string"),
            F.lit(": probability list length does not match 3 x n_samples"),
        )
    )


def checked_calls(calls: DataFrame) -> DataFrame:
    """Fail when a row's probability list is not three values per sample."""
    return calls.withColumn(
        "probs", F.when(F.size("probs") == 3 * F.col("n_samples"), F.col("probs")).otherwise(_length_error())
    )


def variant_index(calls: DataFrame) -> DataFrame:
    """One row per variant (file_ordinal): descriptors, number of blocks and of samples carrying it.

    The probability lists are only measured (the length check is folded into the sample count, so it
    cannot be pruned away); descriptors and counts are all that leave the scan.
    """
    checked_n = F.when(F.size("probs") == 3 * F.col("n_samples"), F.col("n_samples")).otherwise(_length_error())
    rows = calls.select("file_ordinal", *DESCRIPTORS, checked_n.alias("n_samples"))
    return rows.groupBy("file_ordinal").agg(
        *[F.first(c).alias(c) for c in DESCRIPTORS],
        F.count(F.lit(1)).alias("n_blocks"),
        F.sum("n_samples").cast("bigint").alias("n_samples"),
    )


def load_genotype_index(calls: DataFrame, store=None) -> DataFrame:
    """Publish the variant index partitioned by chromosome and sorted by position within files."""
    index = variant_index(calls)
    if store is not None:
        return store.write(index, "variants", partition_by=["chromosome"], sort_by=["position", "file_ordinal"])
    return index


def _triples(calls: DataFrame) -> DataFrame:
    """One row per (file_ordinal, sample_block, j) with the raw aa, ab, bb; a block without samples gives one row without j.

    Only the sample numbers are expanded, and each row picks its three values from the list as it was read, so no second copy of a
    variant's values is ever built.
    """
    numbers = F.when(F.col("n_samples") > 0, F.sequence(F.lit(0), F.col("n_samples") - 1))
    samples = checked_calls(calls).select("file_ordinal", "sample_block", "probs", F.explode_outer(numbers).alias("j"))
    values = [F.col("probs")[F.col("j") * 3 + i].cast("double").alias(name) for i, name in enumerate(["aa", "ab", "bb"])]
    return samples.select("file_ordinal", "sample_block", "j", *values)


def _is_called() -> Column:
    return F.col("aa").isNotNull() & F.col("ab").isNotNull() & F.col("bb").isNotNull()


def rounded(value: Column, digits: int) -> Column:
    """``round(value, digits)`` of a double, several times faster.

    Spark rounds a double by way of its decimal text, which only matters about halfway between two results. Elsewhere the nearest
    result follows from plain arithmetic, which is exact enough for numbers of up to a billion steps.
    """
    scale = 10.0**digits
    steps = value * scale
    nearest = F.floor(steps + 0.5)
    is_clear = (value >= 0) & (steps < 1e9) & (F.abs(steps - nearest) < 0.499)
    return F.when(is_clear, nearest / scale).otherwise(F.round(value, digits))


def genotype_probabilities(calls: DataFrame, samples: DataFrame, digits: int | None = 4, members: DataFrame | None = None) -> DataFrame:
    """One row per (file_ordinal, eid) with aa, ab, bb (rounded to ``digits`` places unless None).

    ``members`` (a frame of ``eid``) restricts the output to those samples; the restriction is applied
    to the broadcast sample table, after slot numbers are assigned from the whole sample order.
    """
    slots = sample_slots(samples)
    if members is not None:
        slots = slots.join(members.select("eid").distinct(), "eid", "left_semi")
    decoded = _triples(calls).join(broadcast_if_small(slots), ["sample_block", "j"])
    r = (lambda c: rounded(c, digits)) if digits is not None else (lambda c: c)
    return decoded.select("file_ordinal", "eid", r(F.col("aa")).alias("aa"), r(F.col("ab")).alias("ab"), r(F.col("bb")).alias("bb"))


def dosage(ab: Column, bb: Column) -> Column:
    """Expected alternate-allele count ab + 2 * bb (NULL for a missing call)."""
    return ab + 2 * bb


def variant_allele_stats(calls: DataFrame) -> DataFrame:
    """Per variant over all blocks: samples, called samples, alternate allele frequency, call rate.

    Samples are added up as they are read, so a task keeps three numbers per variant.
    """
    per_variant = _triples(calls).groupBy("file_ordinal").agg(
        F.count("j").alias("n_samples"),
        F.count(F.when(_is_called(), F.lit(1))).alias("n_called"),
        F.sum(F.when(_is_called(), dosage(F.col("ab"), F.col("bb")))).alias("_dose"),
    )
    return per_variant.select(
        "file_ordinal",
        "n_samples",
        "n_called",
        F.when(F.col("n_called") > 0, F.col("_dose") / (2 * F.col("n_called"))).alias("alt_freq"),
        F.when(F.col("n_samples") > 0, F.col("n_called") / F.col("n_samples")).alias("call_rate"),
    )


def sample_call_rate(calls: DataFrame, samples: DataFrame) -> DataFrame:
    """Per genotype sample: variants of its block, variants with a call, and their ratio.

    Calls are expanded per sample slot and aggregated on (block, slot) with map-side combining, so each
    task emits at most one partial row per slot; only then are slots mapped to participant ids. A
    (variant, block) row occurs once in the input, so counting rows counts distinct variants.
    """
    per_slot = (
        _triples(calls)
        .groupBy("sample_block", "j")
        .agg(
            F.count(F.lit(1)).alias("n_variants"),
            F.count(F.when(_is_called(), F.lit(1))).alias("n_called"),
        )
    )
    slots = sample_slots(samples)
    return slots.join(per_slot, ["sample_block", "j"], "left").select(
        "eid",
        F.coalesce("n_variants", F.lit(0)).cast("bigint").alias("n_variants"),
        F.coalesce("n_called", F.lit(0)).cast("bigint").alias("n_called"),
        F.when(F.col("n_variants") > 0, F.col("n_called") / F.col("n_variants")).alias("call_rate"),
    )
