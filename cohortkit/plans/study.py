"""A study: its extracts, dictionary, side tables and derived tables, queried with row-set rules.

The study holds lazy DataFrames only. The one thing it brings to the driver is the field catalog, whose
size is the number of columns (metadata), needed to type extracts and to find a fragment's owners.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any, Union

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.sql_functions import register_children_codings, register_sql_functions
from cohortkit.operators import rowsets
from cohortkit.operators.events import EVENTS_SCHEMA, MULTIPLE, extract_events
from cohortkit.operators.hierarchy import node_closure, tree_nodes
from cohortkit.operators.memberships import Memberships
from cohortkit.sources import extracts as ex
from cohortkit.sources import side_tables as st
from cohortkit.sources.codings import typed_codings
from cohortkit.sources.tables import read_table, table_path

_CATALOG_CACHE: dict[tuple, list[dict[str, Any]]] = {}

# A table given directly, or a function that opens it when first needed.
TableInput = Union[DataFrame, Callable[[], DataFrame]]


def file_stamps(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, int, int]]:
    """(path, total length, latest modification time) of each table path, from file-system metadata
    only; a folder is summarised over the files directly inside it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        status = fs.getFileStatus(hpath)
        entries = list(fs.listStatus(hpath)) if status.isDirectory() else [status]
        size = sum(int(e.getLen()) for e in entries)
        latest = max([int(status.getModificationTime())] + [int(e.getModificationTime()) for e in entries])
        out.append((p, size, latest))
    return out


CATALOG_SCHEMA = (
    "column_name string, table_name string, field_id string, inst bigint, arr bigint, "
    "type string, coding bigint, description string"
)


class Study:
    """Typed, merged access to a study's extracts plus the tables queries refer to.

    ``extracts`` are raw extracts in load order (the first loaded wins a repeated column).
    ``dictionary`` holds raw dictionary rows (dataset, row_no, udi, type, description).
    ``side_tables`` are raw eid-keyed side tables; their columns become fields ``c<name>_0_0``.
    ``withdrawals`` is any DataFrame with an ``eid`` column of people who withdrew consent.
    ``typed_tables`` and ``events`` may be given when a load has already produced them.
    """

    def __init__(
        self,
        spark: SparkSession,
        extracts: Sequence[tuple[str, TableInput]],
        dictionary: TableInput,
        side_tables: Mapping[str, TableInput] | None = None,
        withdrawals: TableInput | None = None,
        typed_tables: Mapping[str, DataFrame] | None = None,
        events: DataFrame | None = None,
        codings: TableInput | None = None,
        paths: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._raw_extracts = dict(extracts)
        self.extract_names = [name for name, _ in extracts]
        self._dictionary = dictionary
        self._raw_sides = dict(side_tables or {})
        self._withdrawals = withdrawals
        self._typed = dict(typed_tables or {})
        self._side: dict[str, DataFrame] = {}
        self._events = events
        self._codings = codings
        self._paths = dict(paths or {})
        self._catalog_rows: list[dict[str, Any]] | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        extracts: Sequence[str] = ("basket_core", "basket_health"),
        dictionary: str = "field_dictionary",
        side_tables: Sequence[str] = ("sample_qc",),
        withdrawals: str | None = "consent_withdrawals",
        codings: str | None = "coding_entries",
    ) -> Study:
        """A study over raw Parquet tables ``<folder>/<name>.parquet``, extracts in load order.

        Tables are opened when a query first needs them.
        """
        def reader(name: str) -> Callable[[], DataFrame]:
            return lambda: read_table(spark, folder, name)

        names = [*extracts, dictionary, *side_tables]
        return cls(
            spark,
            [(name, reader(name)) for name in extracts],
            reader(dictionary),
            {name: reader(name) for name in side_tables},
            reader(withdrawals) if withdrawals else None,
            codings=reader(codings) if codings else None,
            paths={name: table_path(folder, name) for name in names},
        )

    @classmethod
    def from_store(
        cls,
        spark: SparkSession,
        root: str,
        extracts: Sequence[str] = ("basket_core", "basket_health"),
        side_tables: Mapping[str, DataFrame] | None = None,
        withdrawals: DataFrame | None = None,
        codings: DataFrame | None = None,
    ) -> Study:
        """A study over a published load (see ``load_study``): typed tables, side tables, catalog and
        events are read from their newest versions, so filters reach typed Parquet columns and field
        filters on events prune partitions. Side tables given here replace published ones; withdrawals
        and codings are passed in as DataFrames."""
        from cohortkit.sources.store import Store

        store = Store(spark, root)
        typed = {name: store.read(name) for name in extracts}
        events = store.read("events").select("eid", "field_id", "instance", "event")
        fields = [r.asDict() for r in store.read("fields").collect()]
        sides = dict(side_tables or {})
        published_sides = {f["table_name"] for f in fields} - set(extracts) - set(sides)
        study = cls(
            spark,
            [(name, typed[name]) for name in extracts],
            spark.createDataFrame([], "dataset string, row_no int, udi string, type string, description string"),
            sides,
            withdrawals,
            typed_tables={**typed, **{name: store.read(name) for name in sorted(published_sides)}},
            events=events,
            codings=codings,
        )
        for name in sorted(published_sides):
            study._raw_sides[name] = study._typed[name]
            study._side[name] = study._typed[name]
        for name in sides:
            fields = [f for f in fields if f["table_name"] != name]
            for f in study.side_table(name).schema.fields:
                if f.name != "eid":
                    fields.append({
                        "column_name": f.name, "table_name": name, "field_id": f.name, "inst": None, "arr": None,
                        "type": st.declared_type_of(f.dataType), "coding": None, "description": None,
                    })
        study._catalog_rows = fields
        return study

    def _resolve(self, store: dict, name: str) -> DataFrame:
        value = store[name]
        if callable(value):
            value = store[name] = value()
        return value

    @property
    def raw_extracts(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.raw_extract(name)) for name in self.extract_names]

    def raw_extract(self, name: str) -> DataFrame:
        return self._resolve(self._raw_extracts, name)

    @property
    def dictionary_rows(self) -> DataFrame:
        if callable(self._dictionary):
            self._dictionary = self._dictionary()
        return self._dictionary

    @property
    def side_names(self) -> list[str]:
        return list(self._raw_sides)

    def raw_side(self, name: str) -> DataFrame:
        return self._resolve(self._raw_sides, name)

    @property
    def coding_entries(self) -> DataFrame | None:
        if callable(self._codings):
            self._codings = self._codings()
        return self._codings

    @coding_entries.setter
    def coding_entries(self, value: DataFrame | None) -> None:
        self._codings = value

    # ----- dictionary and catalog ---------------------------------------------------------------

    def dictionary(self) -> DataFrame:
        """Cleaned dictionary rows: filled type and description, coding id, cut description."""
        return ex.parse_dictionary(self.dictionary_rows)

    def extract_catalog(self) -> DataFrame:
        """One row per loaded extract column (winners of repeated columns only)."""
        headers = ex.header_frame(self.spark, self.raw_extracts)
        return ex.build_catalog(headers, self.dictionary())

    def side_table(self, name: str) -> DataFrame:
        if name not in self._side:
            self._side[name] = st.side_table(self.raw_side(name))
        return self._side[name]

    def catalog(self) -> DataFrame:
        """Extract columns plus side-table fields; column_name is unique."""
        out = self.extract_catalog()
        for name in self.side_names:
            out = st.register_side_fields(out, self.side_table(name), name)
        return out.select(*[c.split()[0] for c in CATALOG_SCHEMA.split(", ")])

    def catalog_rows(self) -> list[dict[str, Any]]:
        """The catalog on the driver (one row per column: metadata, not data).

        It depends only on the dictionary's content and the tables' column lists, so it is kept per
        session for inputs whose files and modification times are unchanged.
        """
        if self._catalog_rows is None:
            key = self._catalog_key()
            cached = _CATALOG_CACHE.get(key) if key is not None else None
            if cached is None:
                cached = [r.asDict() for r in self.catalog().collect()]
                if key is not None:
                    _CATALOG_CACHE[key] = cached
            self._catalog_rows = cached
        return self._catalog_rows

    def _catalog_key(self) -> tuple | None:
        """Input files with sizes and modification times (tables named by path), else None."""
        names = [*self.extract_names, *self.side_names]
        if not self._paths or any(n not in self._paths for n in names) or len(self._paths) < len(names) + 1:
            return None
        try:
            stamps = tuple(file_stamps(self.spark, [self._paths[n] for n in sorted(self._paths)]))
        except Exception:
            return None
        return (id(self.spark), tuple(self.extract_names), tuple(self.side_names), stamps)

    def _known(self) -> tuple[dict[str, str], dict[str, str]]:
        rows = self.catalog_rows()
        known = {r["column_name"].lower(): r["column_name"] for r in rows}
        table_of = {r["column_name"]: r["table_name"] for r in rows}
        return known, table_of

    # ----- typed tables -------------------------------------------------------------------------

    def typed(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The typed table of an extract (owned columns only) or of a side table.

        ``columns`` restricts it to ``eid`` and those columns, so only they are typed (and read).
        """
        if name in self._typed or name in self._raw_sides:
            df = self._typed[name] if name in self._typed else self.side_table(name)
            if columns is None:
                return df
            return df.select("eid", *[F.col(f"`{c}`") for c in columns if c != "eid"])
        raw = self.raw_extract(name)
        rows = [r for r in self.catalog_rows() if r["table_name"] == name]
        types = {r["column_name"]: r["type"] for r in rows}
        keep = [r["column_name"] for r in rows]
        if columns is not None:
            wanted = set(columns)
            keep = [c for c in keep if c in wanted]
        return ex.typed_extract(raw, name, types, keep=keep)

    def validated(self, name: str) -> DataFrame:
        """``typed(name)``, which also fails on a bad cell in a column that another extract owns."""
        rows = [r for r in self.catalog_rows() if r["table_name"] == name]
        declared = F.regexp_replace("udi", ex.UDI_PATTERN, "c$1_$2_$3").alias("column_name")
        own = self.dictionary().where(F.col("dataset") == name).select(declared, "type").collect()
        types = {r["column_name"]: r["type"] for r in own} | {r["column_name"]: r["type"] for r in rows}
        keep = [r["column_name"] for r in rows]
        raw = self.raw_extract(name)
        return ex.typed_extract(raw, name, types, keep, check=[c for c in raw.columns if c != "eid" and c not in set(keep)])

    def typed_extracts(self) -> dict[str, DataFrame]:
        return {name: self.typed(name) for name in self.extract_names}

    def participants(self) -> DataFrame:
        """Everyone in any main extract (side tables and other inputs add nobody)."""
        return ex.participants(self.raw_eids(name) for name in self.extract_names)

    def raw_eids(self, name: str) -> DataFrame:
        """The ids of a table without typing any of its cells."""
        if name in self._raw_sides:
            return self.raw_side(name).select(F.col("eid").cast("bigint").alias("eid"))
        if name in self._typed:
            return self._typed[name].select("eid")
        return self.raw_extract(name).select(F.col("eid").cast("bigint").alias("eid"))

    def events(self, fields: Sequence[int] | None = None) -> DataFrame:
        """Distinct (eid, field_id, instance, event) of every multiple-choice column.

        Multiple-choice cells are text, so events are taken from the raw cells with only the missing
        tokens mapped to NULL; no other column of the extracts is read. ``fields`` restricts the events
        to those fields, so only their columns are read (a stored events table prunes partitions).
        """
        if self._events is not None:
            if fields is None:
                return self._events
            return self._events.where(F.col("field_id").isin([int(f) for f in fields]))
        wanted = None if fields is None else {str(int(f)) for f in fields}
        rows = [r for r in self.catalog_rows() if wanted is None or r["field_id"] in wanted]
        frames = {}
        for name in self.extract_names:
            cols = [r["column_name"] for r in rows if r["table_name"] == name and r["type"] == MULTIPLE]
            if not cols:
                continue
            if name in self._typed:
                frames[name] = self._typed[name].select("eid", *cols)
            else:
                frames[name] = self.raw_extract(name).selectExpr(
                    "CAST(eid AS BIGINT) AS eid", *[f"{ex.null_cell_sql(c)} AS `{c}`" for c in cols]
                )
        events = extract_events(frames, rows) if frames else self.spark.createDataFrame([], EVENTS_SCHEMA)
        if fields is None:
            self._events = events
        return events

    def withdrawals(self) -> DataFrame:
        """Distinct ids of people who withdrew consent (empty when the study has no lists)."""
        if self._withdrawals is None:
            return self.spark.createDataFrame([], "eid bigint")
        if callable(self._withdrawals):
            self._withdrawals = self._withdrawals()
        return self._withdrawals.select(F.col("eid").cast("bigint").alias("eid")).distinct()

    def register_views(self, texts: Sequence[str] = ()) -> None:
        """Expose the tables and SQL helpers that the fragments name: ``events``, ``withdrawals``,
        ``all_eids``, ``nullifneg`` and ``array_avg``."""
        words = {w.lower() for t in texts for w in rowsets.words(t)}
        if words & {"nullifneg", "array_avg"}:
            register_sql_functions(self.spark)
        if "events" in words:
            self.events().createOrReplaceTempView("events")
        if "withdrawals" in words:
            self.withdrawals().createOrReplaceTempView("withdrawals")
        if "all_eids" in words:
            self.participants().createOrReplaceTempView("all_eids")
        if "get_children_codings" in words:
            self.register_children_codings()

    def register_children_codings(self) -> None:
        """Register ``get_children_codings(field, array(node_ids))`` over this study's code trees."""
        if self.coding_entries is None:
            raise ValueError("the study has no codings; pass codings= to use get_children_codings")
        codings = typed_codings(self.coding_entries)
        rows = [(r["field_id"], r["coding"]) for r in self.catalog_rows() if r["coding"] is not None]
        coded = self.spark.createDataFrame(sorted(set(rows)), "field_id string, coding bigint")
        nodes = tree_nodes(codings).select("data_coding", "node_id", "coding")
        register_children_codings(node_closure(codings).select("data_coding", "ancestor_id", "descendant_id"), nodes, coded)

    def columns_by_table(self, texts: Sequence[str]) -> dict[str, list[str]]:
        """Catalog columns named in the fragments, grouped by owning table (first-mention order)."""
        known, table_of = self._known()
        out: dict[str, list[str]] = {}
        for text in texts:
            for c in rowsets.referenced_columns(text, known):
                cols = out.setdefault(table_of[c], [])
                if c not in cols:
                    cols.append(c)
        return out

    # ----- ad-hoc queries -----------------------------------------------------------------------

    def owners(self, texts: Sequence[str]) -> list[str]:
        known, table_of = self._known()
        return rowsets.owners_of(texts, known, table_of)

    def field_columns(self, field: int | str, instance: int | None = None) -> list[str]:
        """A field's columns from the catalog, by instance then slot (optionally one instance only)."""
        rows = [
            r for r in self.catalog_rows()
            if r["field_id"] == str(field) and (instance is None or r["inst"] == instance)
        ]
        return [r["column_name"] for r in sorted(rows, key=lambda r: (r["inst"], r["arr"]))]

    def latest_valid(self, field: int | str, slot: int = 0) -> str:
        """Expression for a field's latest valid answer: the first non-NULL, non-negative value of the
        given slot, latest instance first (negative sentinel answers count as missing)."""
        cols = [c for c in self.field_columns(field) if c.endswith(f"_{slot}")]
        if not cols:
            raise ValueError(f"field {field} has no columns")
        return "coalesce(" + ", ".join(f"nullifneg({c})" for c in reversed(cols)) + ")"

    def mean_of_repeats(self, field: int | str, instance: int = 0) -> str:
        """Expression for the mean of a field's non-NULL repeated measurements within one instance."""
        cols = self.field_columns(field, instance)
        if not cols:
            raise ValueError(f"field {field} has no columns in instance {instance}")
        return "array_avg(array(" + ", ".join(cols) + "))"

    def pattern_columns(self, patterns: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
        """Catalog columns matching any pattern (unanchored, case-sensitive), distinct, sorted by name."""
        skip = {e.lower() for e in exclude}
        names = {r["column_name"] for r in self.catalog_rows() for p in patterns if re.search(p, r["column_name"])}
        return sorted(n for n in names if n.lower() not in skip)

    def joined(self, columns: Mapping[str, Sequence[str]]) -> DataFrame:
        """``eid`` plus the given columns of each table, over the union of the tables' people."""
        tables = list(columns)
        if not tables:
            return self.participants()
        if len(tables) == 1:
            return self.typed(tables[0], columns[tables[0]])
        ids = self.raw_eids(tables[0])
        for t in tables[1:]:
            ids = ids.unionByName(self.raw_eids(t))
        out = ids.distinct()
        for t in tables:
            out = out.join(self.typed(t, columns[t]), "eid", "left")
        return out

    def query(self, columns: Sequence[str] = (), *, ecolumns: Sequence[str] = (), filters: Sequence[str] = ()) -> DataFrame:
        """Ad-hoc query: ``eid`` plus chosen columns and pattern matches, filtered, one row per person."""
        if not columns and not ecolumns:
            raise ValueError("give columns or column patterns")
        plain = [c.strip() for c in columns]
        matched = self.pattern_columns(ecolumns, exclude=plain)
        texts = [*plain, *matched, *filters]
        rowsets.warn_on_caret(texts)
        self.register_views(texts)
        lists = Memberships(self.spark)
        cond = rowsets.conjunction([lists.replaced(f) for f in filters])
        frame = lists.join(self.joined(self.columns_by_table(texts)))
        if cond is not None:
            frame = frame.where(cond)
        out = frame.select(F.col("eid"), *[F.expr(c) for c in plain], *[F.col(m) for m in matched])
        return out.toDF(*[n.lower() for n in out.columns])

    # ----- specification sections ---------------------------------------------------------------

    def section(self, entries: Mapping[str, Any], filters: Sequence[str] = (), overlap: str = "error") -> DataFrame:
        """A phenotype table of expression, categorical and case/control columns over one cohort filter.

        ``entries`` maps output name to a SQL expression string, ``{"sql": {code: condition}}`` or
        ``{"case_control": {field: {"coding": code_or_codes}}}``. An entry with both keys gives a person the distinct
        values of both. ``overlap`` decides what a person
        meeting several categories of one column gets: ``"error"`` a failure, ``"all"`` one row per category.
        """
        if overlap not in ("all", "error"):
            raise ValueError("overlap must be 'all' or 'error'")
        filters = list(filters)
        texts: list[str] = list(filters)
        kinds: list[tuple[str, str, Any]] = []
        for name, entry in entries.items():
            if isinstance(entry, str):
                kinds.append(("expr", name, entry))
                texts.append(entry)
            elif isinstance(entry, Mapping) and set(entry) == {"sql"}:
                kinds.append(("sql", name, dict(entry["sql"])))
                texts.extend(str(c) for c in entry["sql"].values())
            elif isinstance(entry, Mapping) and set(entry) == {"sql", "case_control"}:
                kinds.append(("mixed", name, dict(entry)))
                texts.extend(str(c) for c in entry["sql"].values())
            elif isinstance(entry, Mapping) and set(entry) == {"case_control"}:
                kinds.append(("case_control", name, dict(entry["case_control"])))
            else:
                raise ValueError(f"column {name}: unknown entry {entry!r}")

        rowsets.warn_on_caret(texts)
        self.register_views(texts)
        known, table_of = self._known()
        by_table = self.columns_by_table(texts)
        tables = list(by_table)
        filter_owners = rowsets.owners_of(filters, known, table_of)

        # Presence flags in one aggregation over the ids of every extract and every owning table.
        flag_tables = list(dict.fromkeys([*self.extract_names, *tables]))
        tags = None
        for i, t in enumerate(flag_tables):
            part = self.raw_eids(t).select("eid", F.lit(i).alias("_t"))
            tags = part if tags is None else tags.unionByName(part)
        flags = [F.max(F.col("_t") == i).alias(f"_in_{i}") for i in range(len(flag_tables))]
        base = tags.groupBy("eid").agg(*flags)
        for t in tables:
            base = base.join(self.typed(t, by_table[t]), "eid", "left")

        cc = [(name, rules["case_control"] if kind == "mixed" else rules) for kind, name, rules in kinds if kind in ("case_control", "mixed")]
        if cc:
            cc_fields = sorted({int(f) for _, rules in cc for f in rules})
            base = base.join(case_control_flags(self.events(cc_fields), cc), "eid", "left")

        # Id lists become flags in conditions; which tables own a condition still follows from its text as given.
        lists = Memberships(self.spark)
        cond = rowsets.conjunction([lists.replaced(f) for f in filters])

        # Presence and values are built as SQL text: one call into the JVM per column, which matters for
        # sections with dozens of columns. Fragments are wrapped in parentheses and end with a line break
        # so a trailing comment in a fragment cannot swallow the rest of the expression.
        in_table = {t: f"`_in_{i}`" for i, t in enumerate(flag_tables)}
        in_all = rowsets.sql_any([in_table[t] for t in self.extract_names])

        def present_in(owners: Sequence[str]) -> str:
            return rowsets.sql_all([in_table[t] for t in owners])

        values, presents, explode = [], [], []
        for kind, name, entry in kinds:
            alias = rowsets.quoted(name)
            if kind == "expr":
                owners = rowsets.owners_of([entry, *filters], known, table_of)
                present = rowsets.sql_any([in_table[t] for t in owners]) if owners else in_all
                values.append(f"CASE WHEN {present} THEN ({lists.replaced(entry)}\n) END AS {alias}")
            elif kind == "case_control":
                present = f"({in_all} AND {present_in(filter_owners)})"
                values.append(f"CASE WHEN {present} THEN coalesce({rowsets.quoted('_cc_' + name)}, 0) END AS {alias}")
            else:
                labels = f"CASE WHEN {in_all} AND {present_in(filter_owners)} THEN coalesce({rowsets.quoted('_cc_' + name)}, 0) END" if kind == "mixed" else None
                entry = entry["sql"] if kind == "mixed" else entry
                codes = list(entry)
                as_text = len({type(c) for c in codes}) > 1 or not all(isinstance(c, int) for c in codes)
                hits = []
                for code, condition in entry.items():
                    owners = rowsets.owners_of([str(condition), *filters], known, table_of)
                    hit = f"({in_all} AND {present_in(owners)} AND coalesce(({lists.replaced(str(condition))}\n), false))"
                    literal = rowsets.sql_literal(str(code)) if as_text else str(int(code))
                    hits.append(f"CASE WHEN {hit} THEN {literal} END")
                if labels:
                    hits.append(f"CAST({labels} AS STRING)" if as_text else labels)
                matched = f"array_distinct(array_compact(array({', '.join(hits)})))"
                if overlap == "error":
                    message = rowsets.sql_literal(f"{name}: several categories for eid ")
                    matched = (
                        f"CASE WHEN size({matched}) > 1 THEN raise_error(concat({message}, CAST(eid AS STRING))) "
                        f"ELSE {matched} END"
                    )
                present = f"(size({matched}) > 0)"
                values.append(f"{matched} AS {alias}")
                explode.append(name)
            presents.append(present)

        base = lists.join(base)
        if cond is not None:
            base = base.where(cond)
        out = base.where(rowsets.sql_any(presents)).selectExpr("eid", *values)
        for name in explode:
            out = out.withColumn(name, F.explode_outer(F.col(rowsets.quoted(name))))
        return out


def case_control_flags(events: DataFrame, columns: Sequence[tuple[str, Mapping]]) -> DataFrame:
    """One row per person with any matching event: ``_cc_<name>`` is 1 where a rule matched.

    Every rule is a (field, codes) pair compared as exact text. Events are scanned once for any number
    of columns: the union of all rules filters them, then one grouped aggregation computes every flag.
    """
    per_column = []
    for name, fields in columns:
        parts = []
        for field, spec in fields.items():
            coding = spec["coding"] if isinstance(spec, Mapping) else spec
            codes = [str(c) for c in (coding if isinstance(coding, (list, tuple)) else [coding])]
            listed = ", ".join(rowsets.sql_literal(c) for c in codes)
            parts.append(f"(field_id = {int(field)} AND event IN ({listed}))")
        per_column.append((name, rowsets.sql_any(parts)))
    hits = events.where(rowsets.sql_any([m for _, m in per_column]))
    aggs = [F.expr(f"max(CASE WHEN {m} THEN 1 END) AS {rowsets.quoted('_cc_' + name)}") for name, m in per_column]
    return hits.groupBy("eid").agg(*aggs)
