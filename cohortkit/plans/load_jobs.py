"""Load and catalog jobs over a study folder of raw Parquet tables.

Each job takes the session and the folder holding the study's raw tables and returns a DataFrame. Jobs
that publish tables write a new version into a store (see :mod:`cohortkit.sources.store`) and return what was
written, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.events import EVENTS_SCHEMA
from cohortkit.operators.keys import report_key_violations, require_unique
from cohortkit.plans.phenotype_jobs import EVENTS_SQL
from cohortkit.plans.study import Study
from cohortkit.sources import codings as cod
from cohortkit.sources import genotypes as geno
from cohortkit.sources import side_tables as st
from cohortkit.sources.extracts import participants as ex_participants
from cohortkit.sources.store import Store, fresh_folder, study_store
from cohortkit.sources.tables import read_table

EXTRACTS = ("basket_core", "basket_health")


def study_of(spark: SparkSession, folder: str) -> Study:
    """The study of a folder: extracts basket_core then basket_health, dictionary, QC side table."""
    return Study.from_folder(spark, folder)


def load_study(study: Study, store: Store) -> DataFrame:
    """Whole load: validate and type every extract, publish typed tables, side tables, catalog,
    participants and events.

    Every cell, also of columns that another extract owns, is checked against its declared type while the typed tables are
    written, so the first bad cell fails the load. The written copies are then checked for NULL or repeated ids (reading only
    their eid column), and nothing is published unless every check passes.
    """
    typed = {
        name: store.write(study.validated(name), name, sort_by=["eid"], publish=False) for name in study.extract_names
    }
    for name, table in typed.items():
        require_unique(table.select("eid"), ["eid"], name)
    for name in study.side_names:
        side = store.write(study.side_table(name), name, sort_by=["eid"], publish=False)
        require_unique(side.select("eid"), ["eid"], name)
    fields = store.write(study.catalog(), "fields", publish=False)
    catalog = fields.where(F.col("table_name").isin(study.extract_names))
    store.write(ex_participants(typed.values()), "all_eids", sort_by=["eid"], publish=False)
    loaded = Study(study.spark, study.raw_extracts, study.dictionary_rows, typed_tables=typed)
    loaded._catalog_rows = [r.asDict() for r in catalog.collect()]
    store.write(loaded.events(), "events", partition_by=["field_id"], sort_by=["field_id", "event", "eid"], publish=False)
    store.publish_pending()
    return catalog


def load_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Type both raw extracts by their dictionary, merge repeated columns and publish the study tables.

    Returns the published field catalog.
    """
    return load_study(study_of(spark, folder), study_store(spark, folder))


def parse_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary rows with filled type and description, coding id and cut description."""
    return study_of(spark, folder).dictionary()


def typed_core_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Typed copy of the core extract, validated cell by cell and published."""
    study = study_of(spark, folder)
    store = Store(spark, fresh_folder(spark, "typed"))
    return store.write(study.typed("basket_core"), "basket_core", sort_by=["eid"])


def field_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every queryable column with field, instance, slot, type, coding and owning table."""
    return study_of(spark, folder).catalog()


def all_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Everyone present in any main extract."""
    return study_of(spark, folder).participants()


def merge_repeated_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Height (field 25) for every participant, taken wholly from the first-loaded extract."""
    study = study_of(spark, folder)
    cols = ["c25_0_0", "c25_1_0", "c25_2_0"]
    return study.participants().join(study.typed("basket_core").select("eid", *cols), "eid", "left")


def extract_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of every multiple-choice column, published partitioned by field."""
    study = study_of(spark, folder)
    store = Store(spark, fresh_folder(spark, "events"))
    written = store.write(study.events(), "events", partition_by=["field_id"], sort_by=["field_id", "event", "eid"])
    return written.select(*[c.split()[0] for c in EVENTS_SCHEMA.split(", ")])


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key violations of every keyed input: table_name, key_name, key_text, n_rows."""
    def t(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    return report_key_violations(
        [
            ("basket_core", t("basket_core"), ["eid"]),
            ("basket_health", t("basket_health"), ["eid"]),
            ("sample_qc", t("sample_qc"), ["eid"]),
            ("coding_entries", t("coding_entries"), cod.CODING_KEY),
            ("kinship_pairs", t("kinship_pairs"), ["ID1", "ID2"]),
            ("genotype_samples", t("genotype_samples"), ["ID_1"]),
            ("genotype_samples", t("genotype_samples"), ["line_no"]),
        ]
    )


def list_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Queryable column names with their declared types, plus ``eid`` (Sequence)."""
    catalog = study_of(spark, folder).catalog().select("column_name", "type")
    return spark.createDataFrame([("eid", "Sequence")], "column_name string, type string").unionByName(catalog)


def load_codings(spark: SparkSession, folder: str) -> DataFrame:
    """All code lists and trees as one typed table, key-checked and published."""
    store = study_store(spark, folder)
    return cod.load_codings(read_table(spark, folder, "coding_entries"), store)


def load_sample_qc(spark: SparkSession, folder: str) -> DataFrame:
    """The QC side table with cleaned names; its fields are added to the published catalog."""
    study = study_of(spark, folder)
    store = study_store(spark, folder)
    table = st.load_side_table(read_table(spark, folder, "sample_qc"))
    written = store.write(table, "sample_qc", sort_by=["eid"])
    store.write(st.register_side_fields(study.extract_catalog(), written, "sample_qc"), "fields")
    return written


def load_kinship_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The kinship pairs with cleaned names, exact repeats dropped, published with their key report."""
    store = Store(spark, fresh_folder(spark, "kinship"))
    pairs, repeated = st.load_pair_table(read_table(spark, folder, "kinship_pairs"))
    store.write(repeated, "kinship_pairs_repeated_keys")
    return store.write(pairs, "kinship_pairs")


def register_side_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows of the QC side table's columns (reloading replaces them)."""
    table = st.side_table(read_table(spark, folder, "sample_qc"))
    return st.side_fields(table, "sample_qc")


def load_sample_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each genotype sample's 1-based position in the genotype files, published."""
    store = Store(spark, fresh_folder(spark, "samples"))
    return geno.load_sample_order(read_table(spark, folder, "genotype_samples"), store)


def load_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Append every received withdrawal list to an empty store; returns the stored id set."""
    from cohortkit.sources import withdrawals as wd

    store = Store(spark, fresh_folder(spark, "withdrawals"))
    wd.append_withdrawals(store, read_table(spark, folder, "consent_withdrawals"))
    return wd.stored_withdrawals(store)


def late_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawals first reported by a later list than the one issued right after the withdrawal."""
    from cohortkit.sources import withdrawals as wd

    return wd.late_withdrawals(read_table(spark, folder, "consent_withdrawals"))


# DuckDB statements of the results above, over the raw tables, as independent checks.

PARSE_DICTIONARY_SQL = r"""
WITH filled AS (
  SELECT dataset, row_no, udi,
         last_value(type IGNORE NULLS) OVER w AS type,
         last_value(description IGNORE NULLS) OVER w AS d
  FROM field_dictionary
  WINDOW w AS (PARTITION BY dataset ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT dataset, row_no, udi, type,
       regexp_replace(split_part(d, '<br>Uses data-coding', 1), '^\s+|\s+$', '', 'g') AS description,
       CAST(nullif(regexp_extract(d, 'Uses data-coding\s*(?:<a[^>]*>)?\s*([0-9]+)', 1), '') AS BIGINT) AS coding
FROM filled
"""

ALL_PARTICIPANTS_SQL = "SELECT eid FROM basket_core UNION SELECT eid FROM basket_health"

MERGE_REPEATED_COLUMNS_SQL = """
WITH people AS (SELECT eid FROM basket_core UNION SELECT eid FROM basket_health),
core AS (
  SELECT eid,
    CAST(CASE WHEN c25_0_0 IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'nan', 'n/a', '#N/A', '<NA>', 'None') THEN NULL ELSE c25_0_0 END AS DOUBLE) AS c25_0_0,
    CAST(CASE WHEN c25_1_0 IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'nan', 'n/a', '#N/A', '<NA>', 'None') THEN NULL ELSE c25_1_0 END AS DOUBLE) AS c25_1_0,
    CAST(CASE WHEN c25_2_0 IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'nan', 'n/a', '#N/A', '<NA>', 'None') THEN NULL ELSE c25_2_0 END AS DOUBLE) AS c25_2_0
  FROM basket_core)
SELECT people.eid, core.c25_0_0, core.c25_1_0, core.c25_2_0 FROM people LEFT JOIN core ON core.eid = people.eid
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'basket_core', 'eid', coalesce(CAST(eid AS VARCHAR), 'NULL'), count(*) FROM basket_core GROUP BY eid HAVING count(*) > 1 OR eid IS NULL
UNION ALL
SELECT 'basket_health', 'eid', coalesce(CAST(eid AS VARCHAR), 'NULL'), count(*) FROM basket_health GROUP BY eid HAVING count(*) > 1 OR eid IS NULL
UNION ALL
SELECT 'sample_qc', 'eid', coalesce(CAST(eid AS VARCHAR), 'NULL'), count(*) FROM sample_qc GROUP BY eid HAVING count(*) > 1 OR eid IS NULL
UNION ALL
SELECT 'coding_entries', 'data_coding|coding|meaning',
       coalesce(CAST(data_coding AS VARCHAR), 'NULL') || '|' || coalesce(coding, 'NULL') || '|' || coalesce(meaning, 'NULL'), count(*)
FROM coding_entries GROUP BY data_coding, coding, meaning
HAVING count(*) > 1 OR data_coding IS NULL OR coding IS NULL OR meaning IS NULL
UNION ALL
SELECT 'kinship_pairs', 'ID1|ID2', coalesce(CAST(ID1 AS VARCHAR), 'NULL') || '|' || coalesce(CAST(ID2 AS VARCHAR), 'NULL'), count(*)
FROM kinship_pairs GROUP BY ID1, ID2 HAVING count(*) > 1 OR ID1 IS NULL OR ID2 IS NULL
UNION ALL
SELECT 'genotype_samples', 'ID_1', coalesce(CAST(ID_1 AS VARCHAR), 'NULL'), count(*) FROM genotype_samples GROUP BY ID_1 HAVING count(*) > 1 OR ID_1 IS NULL
UNION ALL
SELECT 'genotype_samples', 'line_no', coalesce(CAST(line_no AS VARCHAR), 'NULL'), count(*) FROM genotype_samples GROUP BY line_no HAVING count(*) > 1 OR line_no IS NULL
"""

LOAD_CODINGS_SQL = """
SELECT data_coding, coding, meaning, node_id, parent_id,
       CASE selectable WHEN 'Y' THEN true WHEN 'N' THEN false END AS selectable
FROM coding_entries
"""

LOAD_KINSHIP_PAIRS_SQL = "SELECT DISTINCT ID1 AS id1, ID2 AS id2, HetHet AS hethet, IBS0 AS ibs0, Kinship AS kinship FROM kinship_pairs"

LOAD_WITHDRAWALS_SQL = "SELECT DISTINCT eid FROM consent_withdrawals"

LATE_WITHDRAWALS_SQL = """
WITH lists AS (SELECT DISTINCT list_name, issued_at FROM consent_withdrawals),
per_eid AS (
  SELECT eid, min(withdrawn_at) AS withdrawn_at, min(issued_at) AS first_seen
  FROM consent_withdrawals GROUP BY eid HAVING min(withdrawn_at) IS NOT NULL),
with_due AS (
  SELECT p.*, (SELECT min(l.issued_at) FROM lists l WHERE l.issued_at >= p.withdrawn_at) AS due FROM per_eid p)
SELECT eid, withdrawn_at, due, first_seen,
       (SELECT count(*) FROM lists l WHERE l.issued_at >= d.due AND l.issued_at < d.first_seen) AS lists_late
FROM with_due d WHERE first_seen > due
"""

LOAD_SAMPLE_ORDER_SQL = "SELECT row_number() OVER (ORDER BY line_no) AS idx, ID_1 AS eid FROM genotype_samples"

# The extract catalog: columns of both extracts (basket_core loaded first wins a repeated column) with
# their filled dictionary entries.
CATALOG_CTE = r"""
filled AS (
  SELECT dataset, 'c' || replace(replace(udi, '-', '_'), '.', '_') AS column_name,
         last_value(type IGNORE NULLS) OVER w AS type,
         last_value(description IGNORE NULLS) OVER w AS d
  FROM field_dictionary
  WINDOW w AS (PARTITION BY dataset ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
headers AS (
  SELECT 'basket_core' AS table_name, 0 AS load_rank, column_name FROM (DESCRIBE basket_core) WHERE column_name <> 'eid'
  UNION ALL
  SELECT 'basket_health', 1, column_name FROM (DESCRIBE basket_health) WHERE column_name <> 'eid'),
owned AS (
  SELECT h.*, row_number() OVER (PARTITION BY h.column_name ORDER BY h.load_rank) AS pick FROM headers h),
catalog AS (
  SELECT o.column_name, o.table_name,
         regexp_extract(o.column_name, '^c([0-9]+)_', 1) AS field_id,
         CAST(regexp_extract(o.column_name, '^c[0-9]+_([0-9]+)_', 1) AS BIGINT) AS inst,
         CAST(regexp_extract(o.column_name, '_([0-9]+)$', 1) AS BIGINT) AS arr,
         f.type,
         CAST(nullif(regexp_extract(f.d, 'Uses data-coding\s*(?:<a[^>]*>)?\s*([0-9]+)', 1), '') AS BIGINT) AS coding,
         regexp_replace(split_part(f.d, '<br>Uses data-coding', 1), '^\s+|\s+$', '', 'g') AS description
  FROM owned o LEFT JOIN filled f ON f.dataset = o.table_name AND f.column_name = o.column_name
  WHERE o.pick = 1)"""

LOAD_EXTRACTS_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

# Side-table fields of the QC table, named as loaded (lower-cased, dots to '_', wrapped as c<name>_0_0).
SIDE_FIELDS_CTE = """
side AS (
  SELECT 'c' || lower(column_name) || '_0_0' AS column_name, 'sample_qc' AS table_name,
         'c' || lower(column_name) || '_0_0' AS field_id,
         CASE WHEN column_type IN ('BIGINT', 'INTEGER') THEN 'Integer' WHEN column_type = 'DOUBLE' THEN 'Continuous' ELSE 'Text' END AS type
  FROM (DESCRIBE sample_qc) WHERE column_name <> 'eid')"""

REGISTER_SIDE_FIELDS_SQL = f"WITH {SIDE_FIELDS_CTE} SELECT * FROM side"

FIELD_CATALOG_SQL = f"""
WITH {CATALOG_CTE}, {SIDE_FIELDS_CTE}
SELECT * FROM catalog
UNION ALL
SELECT column_name, table_name, field_id, NULL, NULL, type, NULL, NULL FROM side
"""

FIELD_LIST_CTE = f"""{CATALOG_CTE}, {SIDE_FIELDS_CTE},
field_list AS (
  SELECT 'eid' AS column_name, 'Sequence' AS type
  UNION ALL SELECT column_name, type FROM catalog
  UNION ALL SELECT column_name, type FROM side)"""

LIST_FIELDS_SQL = f"WITH {FIELD_LIST_CTE} SELECT * FROM field_list"

EXTRACT_EVENTS_SQL = f"WITH {EVENTS_SQL} SELECT eid, field_id, instance, event FROM events"

LOAD_SAMPLE_QC_SQL = """
SELECT eid, genotyping_batch AS cgenotyping_batch_0_0, sample_qc_missing_rate AS csample_qc_missing_rate_0_0,
       heterozygosity_pca_corrected AS cheterozygosity_pca_corrected_0_0, het_missing_outliers AS chet_missing_outliers_0_0,
       putative_sex_chromosome_aneuploidy AS cputative_sex_chromosome_aneuploidy_0_0, excess_relatives AS cexcess_relatives_0_0,
       in_core_ancestry_subset AS cin_core_ancestry_subset_0_0, PC1 AS cpc1_0_0, PC2 AS cpc2_0_0, PC3 AS cpc3_0_0,
       PC4 AS cpc4_0_0, PC5 AS cpc5_0_0, PC6 AS cpc6_0_0, PC7 AS cpc7_0_0, PC8 AS cpc8_0_0, PC9 AS cpc9_0_0, PC10 AS cpc10_0_0
FROM sample_qc
"""
