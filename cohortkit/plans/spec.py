"""YAML phenotype specifications: one shared cohort filter, any number of named output tables.

A specification has an optional ``samples_filters`` list and named sections. A section whose name starts
with ``simple_`` is a plain projection (name -> expression, evaluated like an ad-hoc query); any other
section may mix expression, categorical (``sql``) and ``case_control`` columns. Only the requested
sections are built; anchors and merge keys share definitions between sections.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.plans.study import Study
from cohortkit.sinks.text import as_text_columns

FILTERS_KEY = "samples_filters"


def load_spec(spec: str | Mapping[str, Any]) -> dict[str, Any]:
    """A specification from YAML text or an already-parsed mapping."""
    parsed = yaml.safe_load(spec) if isinstance(spec, str) else dict(spec)
    if not isinstance(parsed, Mapping):
        raise ValueError("a specification must be a mapping of sections")
    return dict(parsed)


def run_section(study: Study, spec: Mapping[str, Any], section: str, overlap: str = "error") -> DataFrame:
    """The table of one section, over the specification's shared cohort filter."""
    filters = list(spec.get(FILTERS_KEY) or [])
    if section not in spec or section == FILTERS_KEY:
        raise KeyError(f"no section {section!r} in the specification")
    entries = spec[section]
    if not isinstance(entries, Mapping):
        raise ValueError(f"section {section!r} must map column names to definitions")
    if section.startswith("simple_"):
        return study.query([f"{expr} as {name}" for name, expr in entries.items()], filters=filters)
    return study.section(entries, filters=filters, overlap=overlap)


def run_spec(study: Study, spec: str | Mapping[str, Any], sections: Sequence[str], overlap: str = "error") -> dict[str, DataFrame]:
    """The requested sections; others are ignored. ``overlap`` is for people with several categories (see ``Study.section``)."""
    parsed = load_spec(spec)
    return {name: run_section(study, parsed, name, overlap) for name in sections}


# Example specification: a QC-filtered cohort of adults with covariates and two phenotype tables.
RESPIRATORY_SPEC = """
samples_filters:
  - cin_core_ancestry_subset_0_0 = 1
  - chet_missing_outliers_0_0 = 0
  - c14_0_0 >= 40
  - eid > 0

covariates: &covariates
  sex: c11_0_0
  age: c14_0_0
  pc1: cpc1_0_0

simple_covariates: *covariates

respiratory:
  <<: *covariates
  fev1_fvc_ratio: array_avg(array(c64_0_0, c64_0_1, c64_0_2)) / array_avg(array(c63_0_0, c63_0_1, c63_0_2))
  smoker:
    sql:
      1: "coalesce(nullifneg(c41_2_0), nullifneg(c41_1_0), nullifneg(c41_0_0)) = 2"
      0: "coalesce(nullifneg(c41_2_0), nullifneg(c41_1_0), nullifneg(c41_0_0)) in (0, 1)"
  heart:
    case_control:
      210:
        coding: 1201
      212:
        coding: [1, 2]

notes:
  purpose: sections not requested are never built
"""


def multi_section_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Two tables of one specification, stacked as (section, eid, column, value text)."""
    study = Study.from_folder(spark, folder)
    tables = run_spec(study, RESPIRATORY_SPEC, ["simple_covariates", "respiratory"])
    out = None
    for name, table in tables.items():
        as_text = as_text_columns(table)
        cols = [c for c in as_text.columns if c != "eid"]
        long = as_text.select(
            F.lit(name).alias("section"),
            "eid",
            F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])),
        )
        out = long if out is None else out.unionByName(long)
    return out
