"""cohortkit: cohort and phenotype extraction for biobank-scale study data on Apache Spark.

Wide participant extracts are typed by their data dictionary, merged, unpivoted into events and
queried with Spark SQL fragments or a YAML specification. Code hierarchies, relatedness pruning,
consent withdrawals and genotype subsets are DataFrame operations, and results are written in the
text formats genetic association tools read.
"""

from cohortkit.plans.study import Study

__all__ = ["Study"]
