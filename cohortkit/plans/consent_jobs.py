"""Removing people who withdrew consent from the stored tables of a study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.joins import with_global_ordinal
from cohortkit.sources.store import Store, study_store
from cohortkit.sources.tables import read_table

# Tables that lose the rows of withdrawn people, and their columns that name people.
PERSON_COLUMNS = {"basket_core": ["eid"], "basket_health": ["eid"], "sample_qc": ["eid"], "kinship_pairs": ["ID1", "ID2"]}


def redacted_samples(samples: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Genotype samples with a new negative id and sex '0' for withdrawn people, and ``redacted`` to tell them.

    Genotypes are found by a sample's place in the file, so every row stays where it is.
    """
    gone = withdrawn.select(F.col("eid").alias("ID_1"), F.lit(True).alias("redacted"))
    marked = samples.join(gone, "ID_1", "left").withColumn("redacted", F.coalesce("redacted", F.lit(False)))
    used = samples.select(F.least(F.min("ID_1"), F.min("ID_2"), F.lit(0)).alias("lowest")).first()["lowest"]
    lowest = min(used, withdrawn.agg(F.min("eid")).first()[0] or 0)
    hidden = with_global_ordinal(marked.where("redacted"), ["line_no"], F.floor(F.col("line_no") / 100_000), "_n")
    new_id = (F.lit(lowest) - F.col("_n")).cast("bigint")
    hidden = hidden.withColumns({"ID_1": new_id, "ID_2": new_id, "sex": F.lit("0")})
    columns = [*samples.columns, "redacted"]
    return marked.where("not redacted").select(columns).unionByName(hidden.select(columns))


def erase_people(tables: dict[str, DataFrame], withdrawn: DataFrame, store: Store) -> DataFrame:
    """Publish new versions of the tables without withdrawn people; returns the row counts of each before and after."""
    withdrawn = withdrawn.select("eid").where("eid is not null").distinct()
    counts = []
    for name, people in PERSON_COLUMNS.items():
        kept = tables[name]
        for column in people:
            kept = kept.join(withdrawn.withColumnRenamed("eid", "_gone"), F.col(column) == F.col("_gone"), "left_anti")
        before, after = tables[name].count(), store.write(kept, name).count()
        counts.append((name, before, before - after, after))
    samples = store.write(redacted_samples(tables["genotype_samples"], withdrawn), "redacted_samples")
    cleaned = store.write(samples.drop("redacted"), "genotype_samples")
    counts.append(("genotype_samples", tables["genotype_samples"].count(), samples.where("redacted").count(), cleaned.count()))
    return withdrawn.sparkSession.createDataFrame(counts, "table_name string, n_before bigint, n_erased bigint, n_after bigint")


def erase_withdrawn(spark: SparkSession, folder: str) -> DataFrame:
    """Remove everyone on any withdrawal list from the study's tables, and report how many rows went."""
    tables = {name: read_table(spark, folder, name) for name in (*PERSON_COLUMNS, "genotype_samples")}
    return erase_people(tables, read_table(spark, folder, "consent_withdrawals"), study_store(spark, folder, "consented"))
