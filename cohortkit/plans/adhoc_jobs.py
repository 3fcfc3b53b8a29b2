"""Ad-hoc queries: chosen columns, expressions and filters over the typed, merged extracts.

Each job names its columns and filters as a user would pass them to :meth:`Study.query`. The SQL
constants state the same results over the raw tables for DuckDB, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.study import Study

# Missing-value tokens of raw cells, as an SQL list (same tokens as the extract loader).
MISSING = "('', 'NA', 'N/A', 'NaN', 'NULL', 'null', 'nan', 'n/a', '#N/A', '<NA>', 'None')"


def _cell(col: str, sql_type: str | None = None) -> str:
    text = f"CASE WHEN {col} IN {MISSING} THEN NULL ELSE {col} END"
    return f"CAST({text} AS {sql_type}) AS {col}" if sql_type else f"{text} AS {col}"


# Latest valid smoking status: visit 2 first, negative sentinels skipped.
LATEST_SMOKING = "coalesce(nullifneg(c41_2_0), nullifneg(c41_1_0), nullifneg(c41_0_0))"
# Mean FEV1 and FVC over the three blows of the first visit, and their ratio.
MEAN_FEV1 = "array_avg(array(c64_0_0, c64_0_1, c64_0_2))"
MEAN_FVC = "array_avg(array(c63_0_0, c63_0_1, c63_0_2))"
FEV1_FVC_RATIO = f"{MEAN_FEV1} / {MEAN_FVC}"


def study_of(spark: SparkSession, folder: str) -> Study:
    return Study.from_folder(spark, folder)


def adhoc_query(spark: SparkSession, folder: str) -> DataFrame:
    """Birth year, height and first illness code for people born 1950 or later, across both extracts."""
    return study_of(spark, folder).query(
        ["c12_0_0 as birth_year", "c25_0_0 as height", "c210_0_0"], filters=["c12_0_0 >= 1950"]
    )


ADHOC_QUERY_SQL = f"""
WITH core AS (SELECT eid, {_cell('c12_0_0', 'INTEGER')}, {_cell('c25_0_0', 'DOUBLE')} FROM basket_core),
health AS (SELECT eid, {_cell('c210_0_0')} FROM basket_health),
ids AS (SELECT eid FROM core UNION SELECT eid FROM health)
SELECT ids.eid, core.c12_0_0 AS birth_year, core.c25_0_0 AS height, health.c210_0_0
FROM ids LEFT JOIN core ON core.eid = ids.eid LEFT JOIN health ON health.eid = ids.eid
WHERE core.c12_0_0 >= 1950
"""


def select_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Columns renamed with a bare space, ``AS`` and ``as``."""
    return study_of(spark, folder).query(["c11_0_0 sex", "c26_0_0 AS weight", "c27_0_0 as waist"])


SELECT_ALIAS_SQL = f"""
SELECT eid, CASE WHEN c11_0_0 IN {MISSING} THEN NULL ELSE c11_0_0 END AS sex,
       CAST(CASE WHEN c26_0_0 IN {MISSING} THEN NULL ELSE c26_0_0 END AS DOUBLE) AS weight,
       CAST(CASE WHEN c27_0_0 IN {MISSING} THEN NULL ELSE c27_0_0 END AS DOUBLE) AS waist
FROM basket_core
"""


def select_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Body-mass index and next year's birth-year arithmetic as computed columns."""
    return study_of(spark, folder).query(["c26_0_0 / pow(c25_0_0 / 100, 2) as bmi", "c12_0_0 + 1 as next_year"])


SELECT_EXPRESSION_SQL = f"""
WITH core AS (SELECT eid, {_cell('c12_0_0', 'INTEGER')}, {_cell('c25_0_0', 'DOUBLE')}, {_cell('c26_0_0', 'DOUBLE')} FROM basket_core)
SELECT eid, c26_0_0 / pow(c25_0_0 / 100, 2) AS bmi, c12_0_0 + 1 AS next_year FROM core
"""


def select_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Sex plus every lung-function column of visit 1, matched by a name pattern."""
    return study_of(spark, folder).query(["c11_0_0"], ecolumns=["c6[34]_1_"])


def filter_conjunction(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of men over 60 who are heavy or have a small waist: three ANDed filters."""
    return study_of(spark, folder).query(
        ["c26_0_0 as weight"], filters=["c11_0_0 = '1'", "c14_0_0 > 60", "c26_0_0 > 70 or c27_0_0 < 90"]
    )


FILTER_CONJUNCTION_SQL = f"""
WITH core AS (SELECT eid, {_cell('c11_0_0')}, {_cell('c14_0_0', 'INTEGER')}, {_cell('c26_0_0', 'DOUBLE')}, {_cell('c27_0_0', 'DOUBLE')} FROM basket_core)
SELECT eid, c26_0_0 AS weight FROM core
WHERE (c11_0_0 = '1') AND (c14_0_0 > 60) AND (c26_0_0 > 70 OR c27_0_0 < 90)
"""


def filter_null(spark: SparkSession, folder: str) -> DataFrame:
    """Height of people without a first-diagnosis date; absence from the health extract counts as NULL."""
    return study_of(spark, folder).query(["c25_0_0 as height"], filters=["c232_0_0 is null"])


FILTER_NULL_SQL = f"""
WITH core AS (SELECT eid, {_cell('c25_0_0', 'DOUBLE')} FROM basket_core),
health AS (SELECT eid, {_cell('c232_0_0')} FROM basket_health),
ids AS (SELECT eid FROM core UNION SELECT eid FROM health)
SELECT ids.eid, core.c25_0_0 AS height
FROM ids LEFT JOIN core ON core.eid = ids.eid LEFT JOIN health ON health.eid = ids.eid
WHERE health.c232_0_0 IS NULL
"""


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """People assessed at either of two sites (exact codes)."""
    return study_of(spark, folder).query(["c18_0_0 as site"], filters=["c18_0_0 in ('31003', '31005')"])


FILTER_IN_LIST_SQL = f"""
WITH core AS (SELECT eid, {_cell('c18_0_0')} FROM basket_core)
SELECT eid, c18_0_0 AS site FROM core WHERE c18_0_0 IN ('31003', '31005')
"""


def filter_between(spark: SparkSession, folder: str) -> DataFrame:
    """People aged 55 to 60 at their first visit, both ends included."""
    return study_of(spark, folder).query(["c14_0_0 as age"], filters=["c14_0_0 between 55 and 60"])


FILTER_BETWEEN_SQL = f"""
WITH core AS (SELECT eid, {_cell('c14_0_0', 'INTEGER')} FROM basket_core)
SELECT eid, c14_0_0 AS age FROM core WHERE c14_0_0 BETWEEN 55 AND 60
"""


def filter_like(spark: SparkSession, folder: str) -> DataFrame:
    """People whose free-text occupation contains 'teacher' (case-sensitive)."""
    return study_of(spark, folder).query(["c73_0_0 as occupation"], filters=["c73_0_0 like '%teacher%'"])


FILTER_LIKE_SQL = f"""
WITH core AS (SELECT eid, {_cell('c73_0_0')} FROM basket_core)
SELECT eid, c73_0_0 AS occupation FROM core WHERE c73_0_0 LIKE '%teacher%'
"""


def filter_date(spark: SparkSession, folder: str) -> DataFrame:
    """People whose third visit was after 1 January 2016."""
    return study_of(spark, folder).query(["c17_2_0 as visit2"], filters=["c17_2_0 > '2016-01-01'"])


FILTER_DATE_SQL = f"""
WITH core AS (SELECT eid, {_cell('c17_2_0', 'TIMESTAMP')} FROM basket_core)
SELECT eid, c17_2_0 AS visit2 FROM core WHERE c17_2_0 > TIMESTAMP '2016-01-01 00:00:00'
"""


def nullifneg_values(spark: SparkSession, folder: str) -> DataFrame:
    """Smoking status and cigarettes per day at the first visit with negative sentinels as missing."""
    return study_of(spark, folder).query(["nullifneg(c41_0_0) as smoking0", "nullifneg(c42_0_0) as cigs0"])


NULLIFNEG_VALUES_SQL = f"""
WITH core AS (SELECT eid, {_cell('c41_0_0', 'BIGINT')}, {_cell('c42_0_0', 'INTEGER')} FROM basket_core)
SELECT eid, CAST(CASE WHEN c41_0_0 >= 0 THEN c41_0_0 END AS INTEGER) AS smoking0,
       CASE WHEN c42_0_0 >= 0 THEN c42_0_0 END AS cigs0 FROM core
"""


def array_avg_values(spark: SparkSession, folder: str) -> DataFrame:
    """Mean FEV1 and FVC over the repeated blows of the first visit, and their ratio."""
    return study_of(spark, folder).query(
        [f"{MEAN_FEV1} as fev1", f"{MEAN_FVC} as fvc", f"{FEV1_FVC_RATIO} as fev1_fvc_ratio"]
    )


def latest_valid_value(spark: SparkSession, folder: str) -> DataFrame:
    """Smoking status from the latest visit with a valid (non-missing, non-negative) answer."""
    return study_of(spark, folder).query([f"{LATEST_SMOKING} as smoking_status"])


LATEST_VALID_VALUE_SQL = f"""
WITH core AS (SELECT eid, {_cell('c41_0_0', 'BIGINT')}, {_cell('c41_1_0', 'BIGINT')}, {_cell('c41_2_0', 'BIGINT')} FROM basket_core)
SELECT eid, CAST(coalesce(CASE WHEN c41_2_0 >= 0 THEN c41_2_0 END, CASE WHEN c41_1_0 >= 0 THEN c41_1_0 END,
                          CASE WHEN c41_0_0 >= 0 THEN c41_0_0 END) AS INTEGER) AS smoking_status FROM core
"""


def string_concat(spark: SparkSession, folder: str) -> DataFrame:
    """A label joining sex code, text and the id."""
    return study_of(spark, folder).query(["c11_0_0 || ' end ' || eid as tag"])


STRING_CONCAT_SQL = f"""
WITH core AS (SELECT eid, {_cell('c11_0_0')} FROM basket_core)
SELECT eid, c11_0_0 || ' end ' || CAST(eid AS VARCHAR) AS tag FROM core
"""


def string_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text occupation in lower case."""
    return study_of(spark, folder).query(["lower(c73_0_0) as occupation_lc"])


STRING_LOWER_SQL = f"""
WITH core AS (SELECT eid, {_cell('c73_0_0')} FROM basket_core)
SELECT eid, lower(c73_0_0) AS occupation_lc FROM core
"""


def case_when_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Weight band from a conditional expression; a missing weight falls to 'middle'."""
    return study_of(spark, folder).query(
        ["case when c26_0_0 >= 100 then 'heavy' when c26_0_0 < 50 then 'light' else 'middle' end as weight_band"]
    )


CASE_WHEN_FLAG_SQL = f"""
WITH core AS (SELECT eid, {_cell('c26_0_0', 'DOUBLE')} FROM basket_core)
SELECT eid, CASE WHEN c26_0_0 >= 100 THEN 'heavy' WHEN c26_0_0 < 50 THEN 'light' ELSE 'middle' END AS weight_band FROM core
"""


def cast_values(spark: SparkSession, folder: str) -> DataFrame:
    """Assessment site code as an integer and birth year as text."""
    return study_of(spark, folder).query(["c18_0_0::int as site_code", "c12_0_0::string as birth_text"])


CAST_VALUES_SQL = f"""
WITH core AS (SELECT eid, {_cell('c18_0_0')}, {_cell('c12_0_0', 'INTEGER')} FROM basket_core)
SELECT eid, CAST(c18_0_0 AS INTEGER) AS site_code, CAST(c12_0_0 AS VARCHAR) AS birth_text FROM core
"""


def null_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Latest recorded height across the three visits."""
    return study_of(spark, folder).query(["coalesce(c25_2_0, c25_1_0, c25_0_0) as height_latest"])


NULL_COALESCE_SQL = f"""
WITH core AS (SELECT eid, {_cell('c25_0_0', 'DOUBLE')}, {_cell('c25_1_0', 'DOUBLE')}, {_cell('c25_2_0', 'DOUBLE')} FROM basket_core)
SELECT eid, coalesce(c25_2_0, c25_1_0, c25_0_0) AS height_latest FROM core
"""


def math_power(spark: SparkSession, folder: str) -> DataFrame:
    """Squares of height and age as doubles."""
    return study_of(spark, folder).query(["pow(c25_0_0, 2) as height_sq", "pow(c14_0_0, 2) as age_sq"])


MATH_POWER_SQL = f"""
WITH core AS (SELECT eid, {_cell('c25_0_0', 'DOUBLE')}, {_cell('c14_0_0', 'INTEGER')} FROM basket_core)
SELECT eid, pow(c25_0_0, 2) AS height_sq, CAST(pow(c14_0_0, 2) AS DOUBLE) AS age_sq FROM core
"""


def array_unnest(spark: SparkSession, folder: str) -> DataFrame:
    """The three FVC blows of the first visit as one row per slot, missing blows kept."""
    blows = study_of(spark, folder).query(["array(c63_0_0, c63_0_1, c63_0_2) as blows"])
    return blows.select("eid", F.posexplode("blows").alias("slot", "value")).select(
        "eid", F.col("slot").cast("int").alias("slot"), "value"
    )


ARRAY_UNNEST_SQL = f"""
WITH core AS (SELECT eid, {_cell('c63_0_0', 'DOUBLE')}, {_cell('c63_0_1', 'DOUBLE')}, {_cell('c63_0_2', 'DOUBLE')} FROM basket_core)
SELECT eid, 0 AS slot, c63_0_0 AS value FROM core
UNION ALL SELECT eid, 1, c63_0_1 FROM core
UNION ALL SELECT eid, 2, c63_0_2 FROM core
"""


def array_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any illness slot of the first visit holds code 1201 (SQL ANY semantics)."""
    slots = ", ".join(f"c210_0_{a}" for a in range(8))
    return study_of(spark, folder).query([f"array_contains(array({slots}), '1201') as has_1201"])


def exclude_withdrawn(spark: SparkSession, folder: str) -> DataFrame:
    """Birth year of everyone in the core extract who has not withdrawn consent."""
    return study_of(spark, folder).query(["c12_0_0 as birth_year"], filters=["eid not in (select eid from withdrawals)"])


EXCLUDE_WITHDRAWN_SQL = f"""
WITH core AS (SELECT eid, {_cell('c12_0_0', 'INTEGER')} FROM basket_core)
SELECT eid, c12_0_0 AS birth_year FROM core WHERE eid NOT IN (SELECT eid FROM consent_withdrawals)
"""


def has_event_or(spark: SparkSession, folder: str) -> DataFrame:
    """People over 68, or with heart problem 3 reported at any visit."""
    return study_of(spark, folder).query(
        ["c14_0_0 as age"], filters=["c14_0_0 > 68 or eid in (select eid from events where field_id = 212 and event = '3')"]
    )


def lacks_event(spark: SparkSession, folder: str) -> DataFrame:
    """People of the core extract without any medication event."""
    return study_of(spark, folder).query(["c11_0_0 as sex"], filters=["eid not in (select eid from events where field_id = 211)"])


SELECT_REGEX_SQL = f"""
SELECT eid, {_cell('c11_0_0')}, {_cell('c63_1_0', 'DOUBLE')}, {_cell('c63_1_1', 'DOUBLE')}, {_cell('c63_1_2', 'DOUBLE')},
       {_cell('c64_1_0', 'DOUBLE')}, {_cell('c64_1_1', 'DOUBLE')}, {_cell('c64_1_2', 'DOUBLE')}
FROM basket_core
"""

ARRAY_AVG_VALUES_SQL = f"""
WITH core AS (SELECT eid, {_cell('c63_0_0', 'DOUBLE')}, {_cell('c63_0_1', 'DOUBLE')}, {_cell('c63_0_2', 'DOUBLE')},
                          {_cell('c64_0_0', 'DOUBLE')}, {_cell('c64_0_1', 'DOUBLE')}, {_cell('c64_0_2', 'DOUBLE')} FROM basket_core),
means AS (SELECT eid, list_avg([c64_0_0, c64_0_1, c64_0_2]) AS fev1,
                      list_avg([c63_0_0, c63_0_1, c63_0_2]) AS fvc FROM core)
SELECT eid, fev1, fvc, fev1 / fvc AS fev1_fvc_ratio FROM means
"""

ARRAY_MEMBERSHIP_SQL = f"""
WITH health AS (SELECT eid, {", ".join(_cell(f"c210_0_{a}") for a in range(8))} FROM basket_health)
SELECT eid, CASE WHEN '1201' IN ({", ".join(f"c210_0_{a}" for a in range(8))}) THEN true
                 WHEN {" AND ".join(f"c210_0_{a} IS NOT NULL" for a in range(8))} THEN false END AS has_1201
FROM health
"""
