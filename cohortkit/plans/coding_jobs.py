"""Code-tree and relatedness jobs: closures, descendant codes, roll-up counts, coded fields, pair members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import hierarchy as hier
from cohortkit.operators import relatedness as rel
from cohortkit.plans.phenotype_jobs import DIAGNOSIS_CODING, DIAGNOSIS_FIELDS, EVENTS_SQL, related_exclusions
from cohortkit.plans.study import Study
from cohortkit.sources import codings as cod
from cohortkit.sources import side_tables as st
from cohortkit.sources.store import Store, fresh_folder
from cohortkit.sources.tables import read_table


def codings_of(spark: SparkSession, folder: str) -> DataFrame:
    return cod.typed_codings(read_table(spark, folder, "coding_entries"))


def node_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Ancestor/descendant pairs of every code tree with their distance."""
    return hier.node_closure(codings_of(spark, folder))


NODE_CLOSURE_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT data_coding, node_id, parent_id FROM coding_entries WHERE node_id IS NOT NULL
), walk(data_coding, ancestor_id, descendant_id, depth) AS (
  SELECT data_coding, node_id, node_id, 0 FROM nodes
  UNION
  SELECT w.data_coding, w.ancestor_id, n.node_id, w.depth + 1
  FROM walk w JOIN nodes n ON n.data_coding = w.data_coding AND n.parent_id = w.descendant_id AND n.parent_id <> 0
  WHERE w.depth < 50
)
SELECT data_coding, ancestor_id, descendant_id, CAST(min(depth) AS INTEGER) AS depth
FROM walk GROUP BY data_coding, ancestor_id, descendant_id
"""


def coding_descendants(spark: SparkSession, folder: str) -> DataFrame:
    """For every tree root, the distinct codes of the root and all its descendants."""
    codings = codings_of(spark, folder)
    return hier.root_descendant_codes(hier.node_closure(codings), codings)


def node_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """People with a hospital diagnosis at or below every node of the diagnosis tree."""
    codings = codings_of(spark, folder).where(F.col("data_coding") == DIAGNOSIS_CODING)
    events = Study.from_folder(spark, folder).events(DIAGNOSIS_FIELDS)
    return hier.node_prevalence(events, hier.node_closure(codings), codings, DIAGNOSIS_CODING, DIAGNOSIS_FIELDS)


def join_field_codings(spark: SparkSession, folder: str) -> DataFrame:
    """Each coded field of the catalog with the entries of its coding."""
    catalog = Study.from_folder(spark, folder).extract_catalog()
    fields = catalog.where(F.col("coding").isNotNull()).select("field_id", F.col("coding").alias("data_coding")).distinct()
    entries = codings_of(spark, folder).select("data_coding", "coding", "meaning")
    return fields.join(entries, "data_coding").select("field_id", "data_coding", "coding", "meaning")


def join_pair_members(spark: SparkSession, folder: str) -> DataFrame:
    """Each close pair's members with their genotype missing rate."""
    pairs = st.pair_table(read_table(spark, folder, "kinship_pairs"))
    qc = st.side_table(read_table(spark, folder, "sample_qc"))
    return rel.pair_members(rel.close_pairs(pairs), qc, rate="csample_qc_missing_rate_0_0")


JOIN_PAIR_MEMBERS_SQL = """
WITH pairs AS (SELECT DISTINCT ID1, ID2 FROM kinship_pairs WHERE Kinship >= 0.0883),
members AS (SELECT ID1, ID2, ID1 AS eid FROM pairs UNION SELECT ID1, ID2, ID2 FROM pairs)
SELECT DISTINCT m.ID1 AS id1, m.ID2 AS id2, m.eid, q.sample_qc_missing_rate AS missing_rate
FROM members m JOIN sample_qc q ON q.eid = m.eid
"""


def prune_related(spark: SparkSession, folder: str) -> DataFrame:
    """The related-sample exclusion list, published keyed by eid."""
    store = Store(spark, fresh_folder(spark, "related"))
    return store.write(related_exclusions(spark, folder), "related_exclusions", sort_by=["eid"])


PRUNE_RELATED_SQL = """
WITH pairs AS (SELECT DISTINCT ID1, ID2 FROM kinship_pairs WHERE Kinship >= 0.0883),
members AS (SELECT ID1, ID2, ID1 AS eid FROM pairs UNION SELECT ID1, ID2, ID2 FROM pairs),
rated AS (SELECT m.ID1, m.ID2, m.eid, q.sample_qc_missing_rate AS rate FROM members m JOIN sample_qc q ON q.eid = m.eid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ID1, ID2 ORDER BY rate DESC NULLS FIRST, eid) AS r FROM rated)
SELECT DISTINCT eid FROM ranked WHERE r = 1
"""


CODING_DESCENDANTS_SQL = """
WITH RECURSIVE nodes AS (SELECT DISTINCT data_coding, node_id, parent_id, coding FROM coding_entries WHERE node_id IS NOT NULL),
walk(data_coding, root, node_id) AS (
  SELECT data_coding, node_id, node_id FROM nodes WHERE parent_id = 0
  UNION
  SELECT w.data_coding, w.root, n.node_id FROM walk w
  JOIN nodes n ON n.data_coding = w.data_coding AND n.parent_id = w.node_id)
SELECT DISTINCT w.data_coding, w.root AS root_node_id, n.coding
FROM walk w JOIN nodes n ON n.data_coding = w.data_coding AND n.node_id = w.node_id
"""

JOIN_FIELD_CODINGS_SQL = r"""
WITH filled AS (
  SELECT dataset, udi, last_value(description IGNORE NULLS) OVER (
           PARTITION BY dataset ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS d
  FROM field_dictionary),
columns AS (
  SELECT 'basket_core' AS dataset, column_name FROM (DESCRIBE basket_core)
  UNION ALL SELECT 'basket_health', column_name FROM (DESCRIBE basket_health)),
coded AS (
  SELECT DISTINCT split_part(f.udi, '-', 1) AS field_id,
         CAST(nullif(regexp_extract(f.d, 'Uses data-coding\s*(?:<a[^>]*>)?\s*([0-9]+)', 1), '') AS BIGINT) AS data_coding
  FROM filled f JOIN columns c ON c.dataset = f.dataset AND c.column_name = 'c' || replace(replace(f.udi, '-', '_'), '.', '_')
  WHERE f.udi <> 'eid')
SELECT coded.field_id, coded.data_coding, e.coding, e.meaning
FROM coded JOIN coding_entries e ON e.data_coding = coded.data_coding
"""

NODE_PREVALENCE_SQL = f"""
WITH RECURSIVE {EVENTS_SQL},
nodes AS (SELECT DISTINCT node_id, parent_id, coding FROM coding_entries WHERE data_coding = 909 AND node_id IS NOT NULL),
walk(anc, node_id) AS (
  SELECT node_id, node_id FROM nodes
  UNION
  SELECT w.anc, n.node_id FROM walk w JOIN nodes n ON n.parent_id = w.node_id),
codes AS (SELECT DISTINCT w.anc, n.coding FROM walk w JOIN nodes n ON n.node_id = w.node_id),
people AS (SELECT DISTINCT c.anc, e.eid FROM codes c JOIN events e ON e.event = c.coding WHERE e.field_id IN (230, 231))
SELECT n.node_id, n.coding, count(DISTINCT p.eid) AS n_people
FROM nodes n LEFT JOIN people p ON p.anc = n.node_id GROUP BY n.node_id, n.coding
"""


def family_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Participants with a close relative, grouped into families through chains of close relatives."""
    pairs = read_table(spark, folder, "kinship_pairs")
    return rel.families(pairs.select(F.col("ID1").alias("id1"), F.col("ID2").alias("id2"), F.col("Kinship").alias("kinship")))


# Calls of get_children_codings: unknown, foreign and null nodes among them, a flat coding, and a field without coding.
CHILDREN_CALLS = {
    1: "'210', array(1001, 1060)", 2: "'230', array(2, 3, 2)", 3: "'231', array(3, NULL)", 4: "'210', array(2)",
    5: "'230', array(0)", 6: "'212', array(1)", 7: "'25', array(2)",
}


def children_codings_function(spark: SparkSession, folder: str) -> DataFrame:
    """What the SQL function get_children_codings returns for several fields and nodes."""
    Study.from_folder(spark, folder).register_children_codings()
    return spark.sql(" UNION ALL ".join(f"SELECT {call} AS call, coding FROM get_children_codings({given})" for call, given in CHILDREN_CALLS.items()))
