"""Functions usable from Python and from SQL fragments, all evaluated inside the JVM.

``nullifneg`` turns negative sentinel answers into NULL; ``array_avg`` averages the non-NULL elements of
an array. Both are registered as session SQL functions so specification fragments can call them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nullifneg(x: Column | str) -> Column:
    """NULL for a negative value, the value as an int otherwise; zero is kept.

    Text is read as an integer first, so a non-integer text fails under ANSI casting.
    """
    c = F.col(x) if isinstance(x, str) else x
    as_int = c.cast("bigint")
    return F.when(as_int >= 0, as_int.cast("int"))


def array_avg(values: Column) -> Column:
    """Mean of the non-NULL elements of a numeric array; NULL when there are none."""
    present = F.array_compact(values)
    total = F.aggregate(present, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return F.when(F.size(present) > 0, total / F.size(present))


SQL_FUNCTIONS = (
    "CREATE OR REPLACE TEMPORARY FUNCTION nullifneg(x BIGINT) RETURNS INT "
    "RETURN CASE WHEN x >= 0 THEN CAST(x AS INT) END",
    "CREATE OR REPLACE TEMPORARY FUNCTION array_avg(a ARRAY<DOUBLE>) RETURNS DOUBLE "
    "RETURN CASE WHEN size(array_compact(a)) > 0 "
    "THEN aggregate(array_compact(a), 0D, (s, x) -> s + x) / size(array_compact(a)) END",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``nullifneg`` and ``array_avg`` callable from SQL fragments in this session."""
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)


CHILDREN_CODINGS = (
    "CREATE OR REPLACE TEMPORARY FUNCTION get_children_codings(field STRING, node_ids ARRAY<BIGINT>) "
    "RETURNS TABLE (coding STRING) "
    "RETURN SELECT DISTINCT n.coding FROM cohortkit_code_closure c "
    "JOIN cohortkit_code_nodes n ON n.data_coding = c.data_coding AND n.node_id = c.descendant_id "
    "JOIN cohortkit_coded_fields f ON f.coding = c.data_coding "
    "WHERE f.field_id = get_children_codings.field AND array_contains(get_children_codings.node_ids, c.ancestor_id)"
)


def register_children_codings(closure: DataFrame, nodes: DataFrame, coded_fields: DataFrame) -> None:
    """Make ``get_children_codings(field, array(node_ids))`` callable from SQL fragments.

    It returns the distinct codes of the given nodes and all their descendants in the coding the field
    uses, for example ``event in (select * from get_children_codings('210', array(1081)))``. Node ids
    and codes are different number spaces: the arguments are node ids, the results are codes.
    ``closure`` has (data_coding, ancestor_id, descendant_id), ``nodes`` (data_coding, node_id, coding),
    ``coded_fields`` (field_id, coding).
    """
    closure.createOrReplaceTempView("cohortkit_code_closure")
    nodes.createOrReplaceTempView("cohortkit_code_nodes")
    coded_fields.createOrReplaceTempView("cohortkit_coded_fields")
    closure.sparkSession.sql(CHILDREN_CODINGS)
