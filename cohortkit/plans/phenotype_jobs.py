"""Phenotype jobs: case/control labels, categorical and derived columns, code-tree phenotypes, QC cohort.

Sections are built by :meth:`Study.section` in one pass: presence flags for every owning table, one
join per owner, one scan of events for any number of case/control columns, filters applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators import hierarchy as hier
from cohortkit.operators import relatedness as rel
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.plans.adhoc_jobs import FEV1_FVC_RATIO, LATEST_SMOKING, MISSING
from cohortkit.plans.study import Study
from cohortkit.sinks.text import as_text_columns
from cohortkit.sources import codings as cod
from cohortkit.sources import side_tables as st
from cohortkit.sources.tables import read_table

# Heart condition: self-reported illness 1201, or heart problems 1 or 2 reported by a doctor.
HEART_RULES = {210: {"coding": "1201"}, 212: {"coding": ["1", "2"]}}

# Genetic-analysis cohort: QC flags pass, not a pruned relative, not withdrawn, a real (positive) id.
QC_COHORT_FILTERS = [
    "cin_core_ancestry_subset_0_0 = 1",
    "chet_missing_outliers_0_0 = 0",
    "cputative_sex_chromosome_aneuploidy_0_0 = 0",
    "cexcess_relatives_0_0 = 0",
    "eid not in (select eid from related_exclusions)",
    "eid not in (select eid from withdrawals)",
    "eid > 0",
]

# Hospital diagnosis fields and their coding tree; chapter nodes for the hierarchy phenotype.
DIAGNOSIS_FIELDS = (230, 231)
DIAGNOSIS_CODING = 909
CASE_NODES = ("Chapter 1",)
CONTROL_EXCLUDED_NODES = ("Chapter 1", "Chapter 2")


def study_of(spark: SparkSession, folder: str) -> Study:
    return Study.from_folder(spark, folder)


def case_control(spark: SparkSession, folder: str) -> DataFrame:
    """Heart condition case (1) or control (0) for every participant."""
    return study_of(spark, folder).section({"heart_case": {"case_control": HEART_RULES}})


# Events: every multiple-choice column (by the filled dictionary) of both raw extracts, unpivoted.
EVENTS_SQL = f"""
dict_types AS (
  SELECT dataset, 'c' || replace(replace(udi, '-', '_'), '.', '_') AS col,
         last_value(type IGNORE NULLS) OVER (PARTITION BY dataset ORDER BY row_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS type
  FROM field_dictionary),
cells AS (
  SELECT 'basket_health' AS dataset, eid, col, cell
  FROM (UNPIVOT (SELECT * FROM basket_health) ON COLUMNS(* EXCLUDE eid) INTO NAME col VALUE cell)
  UNION ALL
  SELECT 'basket_core' AS dataset, eid, col, cell
  FROM (UNPIVOT (SELECT * FROM basket_core) ON COLUMNS(* EXCLUDE eid) INTO NAME col VALUE cell)),
events AS (
  SELECT DISTINCT c.eid, CAST(split_part(substr(c.col, 2), '_', 1) AS INTEGER) AS field_id,
         CAST(split_part(c.col, '_', 2) AS INTEGER) AS instance, c.cell AS event
  FROM cells c JOIN dict_types d ON d.dataset = c.dataset AND d.col = c.col
  WHERE d.type = 'Categorical (multiple)' AND c.cell IS NOT NULL AND c.cell NOT IN {MISSING}
)"""

CASE_CONTROL_SQL = f"""
WITH {EVENTS_SQL},
people AS (SELECT eid FROM basket_core UNION SELECT eid FROM basket_health),
cases AS (SELECT DISTINCT eid FROM events WHERE (field_id = 210 AND event = '1201') OR (field_id = 212 AND event IN ('1', '2')))
SELECT people.eid, CASE WHEN cases.eid IS NULL THEN 0 ELSE 1 END AS heart_case
FROM people LEFT JOIN cases ON cases.eid = people.eid
"""


def case_control_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Heart condition labels within the cohort aged 50 or more at the first visit."""
    return study_of(spark, folder).section({"heart_case": {"case_control": HEART_RULES}}, filters=["c14_0_0 >= 50"])


CASE_CONTROL_FILTERED_SQL = f"""
WITH {EVENTS_SQL},
core AS (SELECT eid, CAST(CASE WHEN c14_0_0 IN {MISSING} THEN NULL ELSE c14_0_0 END AS INTEGER) AS c14_0_0 FROM basket_core),
cases AS (SELECT DISTINCT eid FROM events WHERE (field_id = 210 AND event = '1201') OR (field_id = 212 AND event IN ('1', '2')))
SELECT core.eid, CASE WHEN cases.eid IS NULL THEN 0 ELSE 1 END AS heart_case
FROM core LEFT JOIN cases ON cases.eid = core.eid WHERE core.c14_0_0 >= 50
"""


# What cases and controls of a matched study have in common, and how many controls a case gets at most.
MATCHED_ON = {"sex": "c11_0_0", "birth_year": "c12_0_0", "site": "c18_0_0"}
CONTROLS_PER_CASE = 4


def match_controls(people: DataFrame, on: list[str], most: int = CONTROLS_PER_CASE) -> DataFrame:
    """``case_eid``, ``control_eid`` and the shared values: up to ``most`` controls for each case, nobody used twice.

    ``people`` has ``eid``, ``is_case`` (1 or 0) and the columns ``on``; who lacks one of them takes no part. Within each combination of values
    the controls are dealt to the cases in turn, both by ascending id, so reruns agree. A case without a control has one row.
    """
    whole = people.dropna(subset=["is_case", *on])
    numbered = whole.withColumn("_place", F.row_number().over(Window.partitionBy("is_case", *on).orderBy("eid")) - 1)
    cases = numbered.where("is_case = 1").select(F.col("eid").alias("case_eid"), *on, "_place")
    sizes = whole.where("is_case = 1").groupBy(*on).agg(F.count(F.lit(1)).alias("_cases"))
    dealt = numbered.where("is_case = 0").join(sizes, on).where(F.col("_place") < most * F.col("_cases"))
    controls = dealt.select(F.col("eid").alias("control_eid"), *on, (F.col("_place") % F.col("_cases")).alias("_place"))
    return cases.join(controls, [*on, "_place"], "left").select("case_eid", "control_eid", *on)


def matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Up to four controls of the same sex, birth year and site for every heart case."""
    people = study_of(spark, folder).section({"is_case": {"case_control": HEART_RULES}} | MATCHED_ON)
    return match_controls(people, list(MATCHED_ON))


MATCHED_CONTROLS_SQL = f"""
WITH {EVENTS_SQL},
cases AS (SELECT DISTINCT eid FROM events WHERE (field_id = 210 AND event = '1201') OR (field_id = 212 AND event IN ('1', '2'))),
people AS (
  SELECT eid, eid IN (SELECT eid FROM cases) AS is_case, c11_0_0 AS sex, CAST(c12_0_0 AS INTEGER) AS birth_year, c18_0_0 AS site
  FROM (SELECT eid, {", ".join(f"CASE WHEN {c} IN {MISSING} THEN NULL ELSE {c} END AS {c}" for c in MATCHED_ON.values())} FROM basket_core)
  WHERE c11_0_0 IS NOT NULL AND c12_0_0 IS NOT NULL AND c18_0_0 IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY sex, birth_year, site, is_case ORDER BY eid) - 1 AS place,
         count(*) FILTER (WHERE is_case) OVER (PARTITION BY sex, birth_year, site) AS n FROM people)
SELECT a.eid AS case_eid, b.eid AS control_eid, a.sex, a.birth_year, a.site
FROM placed a LEFT JOIN placed b
  ON NOT b.is_case AND b.sex = a.sex AND b.birth_year = a.birth_year AND b.site = a.site AND b.place < 4 * b.n AND b.place % b.n = a.place
WHERE a.is_case
"""


def medication_codes(coding_entries: DataFrame, n: int = 50) -> list[str]:
    """The ``n`` smallest medication codes in text order (the column set of the medication table)."""
    codes = coding_entries.where(F.col("data_coding") == 906).select("coding").distinct().orderBy("coding").limit(n)
    return [r["coding"] for r in codes.collect()]


def case_control_many(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty medication case/control columns at once; events are scanned once for all of them."""
    codes = medication_codes(read_table(spark, folder, "coding_entries"))
    entries = {f"cc_{k:02d}": {"case_control": {211: {"coding": code}}} for k, code in enumerate(codes, start=1)}
    return study_of(spark, folder).section(entries)


def categorical_phenotype(spark: SparkSession, folder: str) -> DataFrame:
    """Smoking category: 2 current, 0 never, 9 over 65; one row per category a person meets."""
    return study_of(spark, folder).section(
        {"smoke_cat": {"sql": {2: "c41_0_0 = '2'", 0: "c41_0_0 = '0'", 9: "c14_0_0 > 65"}}}, overlap="all"
    )


CATEGORICAL_PHENOTYPE_SQL = f"""
WITH core AS (SELECT eid, CASE WHEN c41_0_0 IN {MISSING} THEN NULL ELSE c41_0_0 END AS c41_0_0,
                         CAST(CASE WHEN c14_0_0 IN {MISSING} THEN NULL ELSE c14_0_0 END AS INTEGER) AS c14_0_0 FROM basket_core)
SELECT eid, 2 AS smoke_cat FROM core WHERE c41_0_0 = '2'
UNION ALL SELECT eid, 0 FROM core WHERE c41_0_0 = '0'
UNION ALL SELECT eid, 9 FROM core WHERE c14_0_0 > 65
"""


def mixed_category_phenotype(spark: SparkSession, folder: str) -> DataFrame:
    """Heart risk of people aged 45 or more, from smoking and from reported heart problems; one row per distinct value."""
    risk = {"sql": {1: "c41_0_0 = '2'", 5: "c42_0_0 > 20"}, "case_control": {212: {"coding": ["1", "2"]}}}
    rows = study_of(spark, folder).section({"risk": risk}, filters=["c14_0_0 >= 45"], overlap="all")
    return rows.withColumn("n_values", F.count(F.lit(1)).over(Window.partitionBy("eid")))


def derived_phenotype(spark: SparkSession, folder: str) -> DataFrame:
    """High blood pressure flag from an event subquery, for every participant."""
    return study_of(spark, folder).section(
        {"high_bp": "case when eid in (select eid from events where field_id = 212 and event = '4') then 1 else 0 end"}
    )


DERIVED_PHENOTYPE_SQL = f"""
WITH {EVENTS_SQL},
people AS (SELECT eid FROM basket_core UNION SELECT eid FROM basket_health)
SELECT eid, CASE WHEN eid IN (SELECT eid FROM events WHERE field_id = 212 AND event = '4') THEN 1 ELSE 0 END AS high_bp
FROM people
"""


def union_event_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Cases from either of two event sources inside one condition."""
    cond = (
        "eid in (select eid from events where field_id = 210 and event = '1201' "
        "union select eid from events where field_id in (230, 231) and event like 'B%')"
    )
    return study_of(spark, folder).section({"src": {"sql": {1: cond}}})


UNION_EVENT_SOURCES_SQL = f"""
WITH {EVENTS_SQL}
SELECT DISTINCT eid, 1 AS src FROM events
WHERE (field_id = 210 AND event = '1201') OR (field_id IN (230, 231) AND event LIKE 'B%')
"""


def phenotype_table(spark: SparkSession, folder: str) -> DataFrame:
    """Mixed table: sex, latest smoking status, heart case/control and current smoker, as text."""
    table = study_of(spark, folder).section(
        {
            "sex": "c11_0_0",
            "smoking": LATEST_SMOKING,
            "heart": {"case_control": HEART_RULES},
            "cur": {"sql": {1: "c41_0_0 = '2'"}},
        }
    )
    return as_text_columns(table)


PHENOTYPE_TABLE_SQL = f"""
WITH {EVENTS_SQL},
core AS (
  SELECT eid, CASE WHEN c11_0_0 IN {MISSING} THEN NULL ELSE c11_0_0 END AS sex,
         CAST(coalesce(
           CASE WHEN CAST(CASE WHEN c41_2_0 IN {MISSING} THEN NULL ELSE c41_2_0 END AS BIGINT) >= 0
                THEN CAST(CASE WHEN c41_2_0 IN {MISSING} THEN NULL ELSE c41_2_0 END AS BIGINT) END,
           CASE WHEN CAST(CASE WHEN c41_1_0 IN {MISSING} THEN NULL ELSE c41_1_0 END AS BIGINT) >= 0
                THEN CAST(CASE WHEN c41_1_0 IN {MISSING} THEN NULL ELSE c41_1_0 END AS BIGINT) END,
           CASE WHEN CAST(CASE WHEN c41_0_0 IN {MISSING} THEN NULL ELSE c41_0_0 END AS BIGINT) >= 0
                THEN CAST(CASE WHEN c41_0_0 IN {MISSING} THEN NULL ELSE c41_0_0 END AS BIGINT) END) AS INTEGER) AS smoking,
         CASE WHEN c41_0_0 IN {MISSING} THEN NULL ELSE c41_0_0 END AS smoking0
  FROM basket_core),
people AS (SELECT eid FROM basket_core UNION SELECT eid FROM basket_health),
cases AS (SELECT DISTINCT eid FROM events WHERE (field_id = 210 AND event = '1201') OR (field_id = 212 AND event IN ('1', '2')))
SELECT p.eid, c.sex, CAST(c.smoking AS VARCHAR) AS smoking,
       CASE WHEN k.eid IS NULL THEN '0' ELSE '1' END AS heart,
       CASE WHEN c.smoking0 = '2' THEN '1' END AS cur
FROM people p LEFT JOIN core c ON c.eid = p.eid LEFT JOIN cases k ON k.eid = p.eid
"""


def hierarchy_code_flags(codings: DataFrame) -> DataFrame:
    """(event, is_case): every code under the wider branch, flagged when it is under the case branch.

    One pass over the closure of the diagnosis tree: anchors are the chapter nodes, each marked as a
    case anchor or not; a code is a case code when any of its anchors is.
    """
    tree = codings.where(F.col("data_coding") == DIAGNOSIS_CODING)
    closure = hier.node_closure(tree)
    nodes = hier.tree_nodes(tree)
    anchors = nodes.where(F.col("coding").isin(list(CONTROL_EXCLUDED_NODES))).select(
        F.col("node_id").alias("ancestor_id"), F.col("coding").isin(list(CASE_NODES)).alias("_case")
    )
    below = nodes.select(F.col("node_id").alias("descendant_id"), F.col("coding").alias("event"))
    return (
        closure.join(anchors, "ancestor_id")
        .join(below, "descendant_id")
        .groupBy("event")
        .agg(F.max("_case").alias("_case"))
    )


def hierarchy_flags(study: Study, codings: DataFrame) -> DataFrame:
    """Per person with a diagnosis under the wider branch: ``in_case`` when under the case branch.

    The code flags come from the code tree (fixed size; checkpointed once, broadcast after a size
    check); events are scanned once and grouped by person.
    """
    code_flags = broadcast_if_small(hierarchy_code_flags(codings), materialize=True)
    ev = study.events(DIAGNOSIS_FIELDS).select("eid", "event")
    return ev.join(code_flags, "event").groupBy("eid").agg(F.max("_case").alias("in_case"))


def hierarchy_phenotype(spark: SparkSession, folder: str) -> DataFrame:
    """Chapter 1 diagnosis cases; controls have no diagnosis in chapters 1 or 2; others get no row."""
    study = study_of(spark, folder)
    codings = cod.typed_codings(read_table(spark, folder, "coding_entries"))
    flags = hierarchy_flags(study, codings)
    return (
        study.participants()
        .join(flags, "eid", "left")
        .where(F.col("in_case").isNull() | F.col("in_case"))
        .select("eid", F.when(F.col("in_case"), F.lit(1)).otherwise(F.lit(0)).alias("ch1"))
    )


def related_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """The related-sample exclusion list: one member of every close pair."""
    pairs = st.pair_table(read_table(spark, folder, "kinship_pairs"))
    qc = st.side_table(read_table(spark, folder, "sample_qc"))
    members = rel.pair_members(rel.close_pairs(pairs), qc, rate="csample_qc_missing_rate_0_0")
    return rel.related_exclusions(members)


def qc_study(spark: SparkSession, folder: str) -> Study:
    """A study whose fragments may name ``related_exclusions`` as well as events and withdrawals."""
    study = study_of(spark, folder)
    related_exclusions(spark, folder).createOrReplaceTempView("related_exclusions")
    return study


def qc_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The standard genetic-analysis cohort, with sex from the core extract."""
    return qc_study(spark, folder).query(["c11_0_0 as sex"], filters=QC_COHORT_FILTERS)


def release_section(spark: SparkSession, folder: str) -> DataFrame:
    """The release table: sex, smoking, lung-function ratio, heart and chapter-1 labels in the QC cohort."""
    study = qc_study(spark, folder)
    codings = cod.typed_codings(read_table(spark, folder, "coding_entries"))
    flags = hierarchy_flags(study, codings)
    flags.where("in_case").select("eid").createOrReplaceTempView("chapter1_cases")
    flags.select("eid").createOrReplaceTempView("chapter1_or_2")
    section = study.section(
        {
            "sex": "c11_0_0",
            "smoking_status": LATEST_SMOKING,
            "fev1_fvc_ratio": FEV1_FVC_RATIO,
            "heart_case": {"case_control": HEART_RULES},
            "ch1": {
                "sql": {
                    1: "eid in (select eid from chapter1_cases)",
                    0: "eid not in (select eid from chapter1_or_2)",
                }
            },
        },
        filters=QC_COHORT_FILTERS,
        overlap="error",
    )
    return section


HAS_EVENT_OR_SQL = f"""
WITH {EVENTS_SQL},
core AS (SELECT eid, CAST(CASE WHEN c14_0_0 IN {MISSING} THEN NULL ELSE c14_0_0 END AS INTEGER) AS c14_0_0 FROM basket_core)
SELECT eid, c14_0_0 AS age FROM core
WHERE c14_0_0 > 68 OR eid IN (SELECT eid FROM events WHERE field_id = 212 AND event = '3')
"""

LACKS_EVENT_SQL = f"""
WITH {EVENTS_SQL}
SELECT eid, CASE WHEN c11_0_0 IN {MISSING} THEN NULL ELSE c11_0_0 END AS sex FROM basket_core
WHERE eid NOT IN (SELECT eid FROM events WHERE field_id = 211)
"""

CASE_CONTROL_MANY_SQL = f"""
WITH {EVENTS_SQL},
codes AS (SELECT coding, row_number() OVER (ORDER BY coding) AS k
          FROM (SELECT DISTINCT coding FROM coding_entries WHERE data_coding = 906) ORDER BY coding LIMIT 50),
people AS (SELECT eid FROM basket_core UNION SELECT eid FROM basket_health),
hits AS (SELECT DISTINCT e.eid, c.k FROM events e JOIN codes c ON c.coding = e.event WHERE e.field_id = 211)
SELECT p.eid, {", ".join(f"max(CASE WHEN h.k = {k} THEN 1 ELSE 0 END) AS cc_{k:02d}" for k in range(1, 51))}
FROM people p LEFT JOIN hits h ON h.eid = p.eid GROUP BY p.eid
"""

HIERARCHY_PHENOTYPE_SQL = f"""
WITH RECURSIVE {EVENTS_SQL},
nodes AS (SELECT DISTINCT node_id, parent_id, coding FROM coding_entries WHERE data_coding = 909 AND node_id IS NOT NULL),
walk(anchor, node_id) AS (
  SELECT coding, node_id FROM nodes WHERE coding IN ('Chapter 1', 'Chapter 2')
  UNION
  SELECT w.anchor, n.node_id FROM walk w JOIN nodes n ON n.parent_id = w.node_id),
under AS (SELECT DISTINCT w.anchor, n.coding FROM walk w JOIN nodes n ON n.node_id = w.node_id),
people AS (SELECT eid FROM basket_core UNION SELECT eid FROM basket_health),
diag AS (SELECT eid, event FROM events WHERE field_id IN (230, 231)),
cases AS (SELECT DISTINCT eid FROM diag WHERE event IN (SELECT coding FROM under WHERE anchor = 'Chapter 1')),
wider AS (SELECT DISTINCT eid FROM diag WHERE event IN (SELECT coding FROM under))
SELECT eid, 1 AS ch1 FROM cases
UNION ALL
SELECT eid, 0 FROM people WHERE eid NOT IN (SELECT eid FROM wider)
"""

# The related-sample exclusion list and QC flags, as used by the cohort statements below.
QC_EXCLUSIONS_SQL = """
pairs AS (SELECT DISTINCT ID1, ID2 FROM kinship_pairs WHERE Kinship >= 0.0883),
members AS (SELECT ID1, ID2, ID1 AS eid FROM pairs UNION SELECT ID1, ID2, ID2 FROM pairs),
rated AS (SELECT m.ID1, m.ID2, m.eid, q.sample_qc_missing_rate AS rate FROM members m JOIN sample_qc q ON q.eid = m.eid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ID1, ID2 ORDER BY rate DESC NULLS FIRST, eid) AS r FROM rated),
excluded AS (SELECT DISTINCT eid FROM ranked WHERE r = 1),
cohort AS (
  SELECT q.eid FROM sample_qc q
  WHERE q.in_core_ancestry_subset = 1 AND q.het_missing_outliers = 0 AND q.putative_sex_chromosome_aneuploidy = 0
    AND q.excess_relatives = 0 AND q.eid > 0
    AND q.eid NOT IN (SELECT eid FROM excluded) AND q.eid NOT IN (SELECT eid FROM consent_withdrawals))"""

QC_COHORT_SQL = f"""
WITH {QC_EXCLUSIONS_SQL}
SELECT c.eid, CASE WHEN b.c11_0_0 IN {MISSING} THEN NULL ELSE b.c11_0_0 END AS sex
FROM cohort c LEFT JOIN basket_core b ON b.eid = c.eid
"""
