"""Id lists that conditions name: each distinct ``eid in (select ...)`` is computed once and becomes a flag of the person.

A condition can be evaluated in several places (every category of a column, the filters, an error message). Left as a
subquery, its list would be scanned and joined once for each place. All lists together need one aggregation and one join on ``eid``.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Quoted text and comments are passed over; what remains are membership tests of the person's own id and parentheses.
_PART = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*"""
    r"""|(?P<member>(?<![\w.])eid\s+(?:not\s+)?in\s*(?=\(\s*select\b))|(?P<open>\()|(?P<close>\))""",
    re.I | re.S,
)
_SUBQUERY = re.compile(r"\s*(?:select|with)\b", re.I)


class Memberships:
    """Collects the id lists of conditions while it replaces them by flags.

    Null ids in a list match nobody. A subquery that names columns of the outer table, or is nested in another one,
    stays as it is.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._lists: dict[str, DataFrame | None] = {}

    def _flag(self, query: str) -> str | None:
        if query not in self._lists:
            try:
                found = self.spark.sql(query)
            except AnalysisException:
                found = None
            self._lists[query] = found if found is not None and len(found.columns) == 1 else None
        return None if self._lists[query] is None else f"_listed_{list(self._lists).index(query)}"

    def replaced(self, text: str) -> str:
        """The condition with each id list replaced by its flag."""
        out, done, depth, inside, begin, member = [], 0, 0, None, 0, None
        for part in _PART.finditer(text):
            if part.lastgroup == "open":
                depth += 1
                if inside is None and _SUBQUERY.match(text, part.end()):
                    inside, begin = depth, part.end()
            elif part.lastgroup == "close":
                if depth == inside:
                    flag = self._flag(text[begin : part.start()].strip()) if member else None
                    if flag:
                        negated = re.search(r"\bnot\b", member.group(), re.I)
                        out += [text[done : member.start()], f"({'NOT ' if negated else ''}coalesce({flag}, false))"]
                        done = part.end()
                    inside = member = None
                depth -= 1
            elif part.lastgroup == "member" and inside is None:
                member = part
        return "".join(out) + text[done:]

    def join(self, people: DataFrame) -> DataFrame:
        """``people`` with the flags of all replaced lists."""
        tagged = None
        for i, ids in enumerate(self._lists.values()):
            if ids is not None:
                part = ids.toDF("eid").select(F.col("eid").cast("bigint"), F.lit(i).alias("_list")).where("eid is not null")
                tagged = part if tagged is None else tagged.union(part)
        if tagged is None:
            return people
        flags = [F.max(F.col("_list") == i).alias(f"_listed_{i}") for i, ids in enumerate(self._lists.values()) if ids is not None]
        return people.join(tagged.groupBy("eid").agg(*flags), "eid", "left")
