"""Data-review jobs: presence counts, continuous-column quantiles, catalog grouped by field and visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators import profiling as prof
from cohortkit.plans.adhoc_jobs import MISSING
from cohortkit.plans.load_jobs import CATALOG_CTE
from cohortkit.plans.study import Study


def _by_table(study: Study, wanted) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {name: [] for name in study.extract_names}
    for r in study.catalog_rows():
        if r["table_name"] in out and wanted(r):
            out[r["table_name"]].append(r["column_name"])
    return out


def field_missingness(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded column: rows of its owning table with a value, and rows of that table."""
    study = Study.from_folder(spark, folder)
    parts = [prof.column_presence(study.typed(t), cols) for t, cols in _by_table(study, lambda r: True).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_field_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles and exact count of every continuous column."""
    study = Study.from_folder(spark, folder)
    columns = _by_table(study, lambda r: r["type"] == "Continuous")
    parts = [prof.column_quantiles(study.typed(t), cols) for t, cols in columns.items() if cols]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def group_field_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded columns grouped by field and visit, ordered by slot."""
    return prof.group_field_columns(Study.from_folder(spark, folder).extract_catalog())


GROUP_FIELD_COLUMNS_SQL = f"""
WITH {CATALOG_CTE}
SELECT field_id, inst, list(column_name ORDER BY arr, column_name) AS columns,
       list(DISTINCT table_name ORDER BY table_name) AS tables
FROM catalog GROUP BY field_id, inst
"""

FIELD_MISSINGNESS_SQL = f"""
WITH {CATALOG_CTE},
cells AS (
  SELECT 'basket_core' AS table_name, col AS column_name, cell
  FROM (UNPIVOT (SELECT * FROM basket_core) ON COLUMNS(* EXCLUDE eid) INTO NAME col VALUE cell)
  UNION ALL
  SELECT 'basket_health', col, cell
  FROM (UNPIVOT (SELECT * FROM basket_health) ON COLUMNS(* EXCLUDE eid) INTO NAME col VALUE cell)),
present AS (
  SELECT table_name, column_name, count(*) AS n_present FROM cells WHERE cell NOT IN {MISSING}
  GROUP BY table_name, column_name),
sizes AS (
  SELECT 'basket_core' AS table_name, count(*) AS n_rows FROM basket_core
  UNION ALL SELECT 'basket_health', count(*) FROM basket_health)
SELECT c.column_name, coalesce(p.n_present, 0) AS n_present, s.n_rows
FROM catalog c JOIN sizes s ON s.table_name = c.table_name
LEFT JOIN present p ON p.table_name = c.table_name AND p.column_name = c.column_name
"""
