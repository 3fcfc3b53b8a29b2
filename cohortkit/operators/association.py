"""Association of one outcome with every genetic variant, by least squares with shared covariates.

A regression per variant would read the covariates once for each. Here a task takes many variants at a time and gets all
the sums that their regressions need as matrix products: of the dosages with the covariates, and of "has a dosage" with the
products of every two covariates, since the people with missing calls differ from variant to variant. The sums of the sample
blocks are added up, and the covariates are then projected out of dosage and outcome for all variants at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import checkpoint_dir
from cohortkit.sources.genotypes import checked_calls

# People whose outcome and covariates are broadcast together; larger studies take several broadcasts, by sample block.
PEOPLE_AT_ONCE = 500_000
# Genotype values that a task turns into a matrix at once.
VALUES_AT_ONCE = 1 << 22
# People whose covariates are multiplied with each other at once; there are over a hundred products for each.
PEOPLE_MULTIPLIED = 1 << 14
# Below this share of its sum of squares, what is left of a column after projection is rounding error.
TOLERANCE = 1e-12


def _moments(dosages: np.ndarray, people: np.ndarray) -> np.ndarray:
    """Sums over the people with a dosage, for each variant (row): dosage times itself and every column of ``people``,
    then every two columns' product. ``people`` begins with ones and ends with the outcome."""
    first, second = np.triu_indices(people.shape[1])
    sums = np.zeros((len(dosages), 1 + people.shape[1] + len(first)))
    for at in range(0, len(people), PEOPLE_MULTIPLIED):
        own, some = people[at : at + PEOPLE_MULTIPLIED], dosages[:, at : at + PEOPLE_MULTIPLIED]
        valid = ~np.isnan(some)
        some = np.where(valid, some, 0.0)
        sums += np.column_stack([(some**2).sum(1), some @ own, valid @ (own[:, first] * own[:, second])])
    return sums


def fit_variants(moments: np.ndarray, columns: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``n``, coefficient, standard error and two-sided p-value of the dosage, for each row of summed ``_moments``.

    The last three are NaN with too few people for the ``columns`` (covariates, ones and dosage), and where those depend on each other.
    """
    k = columns - 1
    squares, with_dosage, packed = moments[:, 0], moments[:, 1 : k + 2], moments[:, k + 2 :]
    products = np.zeros((len(moments), k + 1, k + 1))
    first, second = np.triu_indices(k + 1)
    products[:, first, second] = products[:, second, first] = packed
    n = np.rint(products[:, 0, 0]).astype(np.int64)
    covariates, outcome = products[:, :k, :k], products[:, :k, k]
    scale = np.sqrt(np.maximum(np.diagonal(covariates, axis1=1, axis2=2), 1e-300))
    scaled = covariates / (scale[:, :, None] * scale[:, None, :])
    sound = (n > columns) & (np.linalg.eigvalsh(scaled)[:, 0] > TOLERANCE)
    scaled[~sound] = np.eye(k)
    sides = np.stack([with_dosage[:, :k], outcome], 2) / scale[:, :, None]
    projected = np.linalg.solve(scaled, sides)
    left = squares - (sides[:, :, 0] * projected[:, :, 0]).sum(1)
    shared = with_dosage[:, k] - (sides[:, :, 0] * projected[:, :, 1]).sum(1)
    total = products[:, k, k] - (sides[:, :, 1] * projected[:, :, 1]).sum(1)
    sound &= left > TOLERANCE * squares
    left, degrees = np.where(sound, left, 1.0), np.where(sound, n - columns, 1)
    beta = shared / left
    error = np.sqrt(np.maximum(total - beta * shared, 0) / degrees / left)
    with np.errstate(divide="ignore", invalid="ignore"):
        p_value = student_p_value(beta / error, degrees)
    return n, *(np.where(sound, values, np.nan) for values in (beta, error, p_value))


def student_p_value(t: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Two-sided p-value under Student's t: the incomplete beta function of ``degrees / (degrees + t^2)``, by its continued fraction."""
    x = degrees / (degrees + np.square(t))
    a, b = degrees / 2, np.full(len(x), 0.5)
    # The fraction converges fast on one side of the mean; the other side follows by symmetry.
    mirrored = x > (a + 1) / (a + b + 2)
    rest = np.square(t) / (degrees + np.square(t))
    a, b, x, rest = np.where(mirrored, b, a), np.where(mirrored, a, b), np.where(mirrored, rest, x), np.where(mirrored, x, rest)
    log_beta = np.array([lgamma(p) + lgamma(q) - lgamma(p + q) for p, q in zip(a, b)])
    with np.errstate(divide="ignore"):
        front = np.exp(a * np.log(x) + b * np.log(rest) - log_beta) / a
    c, d = np.ones(len(x)), 1 / (1 - (a + b) * x / (a + 1))
    value = d.copy()
    for m in range(1, 200):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / (1 + step * d)
            c = 1 + step / c
            value *= c * d
        if np.nanmax(np.abs(c * d - 1), initial=0) < 1e-15:
            break
    tail = front * value
    return np.clip(np.where(mirrored, 1 - tail, tail), 0, 1)


def association_scan(calls: DataFrame, slots: DataFrame, people: DataFrame, outcome: str, covariates: list[str]) -> DataFrame:
    """``file_ordinal``, ``n``, ``beta``, ``se`` and ``p_value`` of the dosage of every variant of ``calls``.

    ``slots`` says where in its block a sample stands, ``people`` has ``eid``, the outcome and the covariates; who lacks one of them
    takes no part. The covariates are shifted and scaled beforehand, which changes no result but keeps large ones, such as
    years, from hiding small ones.
    """
    names = [*covariates, outcome]
    checkpoint_dir(people.sparkSession)
    present = people.select("eid", *[F.col(c).cast("double").alias(c) for c in names]).checkpoint().dropna()
    centre = present.agg(*[F.avg(c).alias(c) for c in names], *[F.stddev_pop(c).alias(f"{c}_spread") for c in names]).first()
    means = np.array([centre[c] or 0.0 for c in names])
    spreads = np.array([centre[f"{c}_spread"] or 1.0 for c in names])
    spreads[-1] = 1.0
    placed = slots.join(present, "eid").drop("eid")

    def partial(block_people: dict[int, tuple[np.ndarray, np.ndarray]]):
        shared = calls.sparkSession.sparkContext.broadcast(block_people)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks, ordinals = batch.column(1).to_numpy(), batch.column(0)
                for block in np.unique(blocks):
                    rows = np.flatnonzero(blocks == block)
                    slot, columns = shared.value[int(block)]
                    step = max(1, VALUES_AT_ONCE // max(1, len(batch.column(2)[int(rows[0])])))
                    for at in range(0, len(rows), step):
                        part = pa.array(rows[at : at + step])
                        values = batch.column(2).take(part).flatten().to_numpy(zero_copy_only=False)
                        values = values.reshape(len(part), -1, 3)[:, slot, 1:].astype(np.float64)
                        moments = _moments(values[:, :, 0] + 2 * values[:, :, 1], columns)
                        arrays = pa.ListArray.from_arrays(np.arange(len(part) + 1) * moments.shape[1], moments.ravel())
                        yield pa.RecordBatch.from_arrays([ordinals.take(part), arrays], names=["file_ordinal", "moments"])

        wanted = checked_calls(calls).where(F.col("sample_block").isin(list(block_people)) & (F.col("n_samples") > 0))
        return wanted.select("file_ordinal", "sample_block", "probs").mapInArrow(sums, "file_ordinal long, moments array<double>")

    counts = placed.groupBy("sample_block").count().orderBy("sample_block").withColumn("last", F.sum("count").over(Window.orderBy("sample_block")))
    groups: dict[int, list[int]] = {}
    for row in counts.collect():
        groups.setdefault((row["last"] - 1) // PEOPLE_AT_ONCE, []).append(row["sample_block"])
    width = len(names) + 1
    size = width + 1 + width * (width + 1) // 2
    moments = calls.select("file_ordinal").distinct().withColumn("moments", F.array_repeat(F.lit(0.0), size))
    for blocks in groups.values():
        found = placed.where(F.col("sample_block").isin(blocks)).toPandas()
        values = np.column_stack([np.ones(len(found)), (found[names].to_numpy() - means) / spreads])
        where = found.groupby("sample_block").indices
        moments = moments.union(partial({int(b): (found["j"].to_numpy()[rows], values[rows]) for b, rows in where.items()}))
    by_variant = moments.groupBy("file_ordinal").agg(F.collect_list("moments").alias("moments"))  # one row for each sample block

    @F.arrow_udf("n long, beta double, se double, p_value double")
    def fit(moments: pa.Array) -> pa.Array:
        rows = moments.flatten().flatten().to_numpy().reshape(-1, size)
        starts = np.cumsum([0, *pc.list_value_length(moments).to_pylist()])[:-1]
        results = fit_variants(np.add.reduceat(rows, starts), len(covariates) + 2) if len(moments) else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(r, from_pandas=True) for r in results], ["n", "beta", "se", "p_value"])

    return by_variant.select("file_ordinal", fit("moments").alias("fit")).select("file_ordinal", "fit.*")
