"""Code-tree closure and relatedness pruning, against brute-force answers on small hand-built inputs."""

from __future__ import annotations

from cohortkit.operators.components import connected_components
from cohortkit.operators import hierarchy as hier
from cohortkit.operators import relatedness as rel
from cohortkit.sources.codings import typed_codings

TREE_SCHEMA = "data_coding bigint, coding string, meaning string, node_id bigint, parent_id bigint, selectable string"


def codings(spark, rows):
    return typed_codings(spark.createDataFrame(rows, TREE_SCHEMA))


def brute_closure(edges):
    """Shortest depth from every node to every node below it (edges: node -> parent)."""
    nodes = set(edges)
    out = {}
    for a in nodes:
        frontier, depth, seen = {a}, 0, {a}
        while frontier:
            for d in frontier:
                out[(a, d)] = depth
            nxt = {n for n, p in edges.items() if p in frontier and n not in seen}
            seen |= nxt
            frontier, depth = nxt, depth + 1
    return out


def test_closure_matches_brute_force_with_cycle(spark):
    # Node ids and codes overlap on purpose (node 3 has code '4', node 4 has code '3'); nodes 7 and 8
    # form a cycle that must not loop.
    edges = {1: 0, 2: 1, 3: 1, 4: 3, 5: 4, 6: 2, 7: 8, 8: 7}
    codes = {1: "-1", 2: "-1", 3: "4", 4: "3", 5: "A", 6: "B", 7: "C", 8: "D"}
    df = codings(spark, [(6, codes[n], f"m{n}", n, p, "Y") for n, p in edges.items()])
    got = {(r["ancestor_id"], r["descendant_id"]): r["depth"] for r in hier.node_closure(df).collect()}
    assert got == brute_closure(edges)
    roots = {r["coding"] for r in hier.root_descendant_codes(hier.node_closure(df), df).collect()}
    assert roots == {"-1", "4", "3", "A", "B"}
    under = {r["coding"] for r in hier.codes_under_nodes(hier.node_closure(df), df, 6, [3]).collect()}
    assert under == {"4", "3", "A"}


def test_flat_codings_keep_values(spark):
    rows = [(7, " N/A ", "N/A", None, None, None), (7, "-1", " Do not know ", None, None, None), (6, "1", "x", 1, 0, "N")]
    out = sorted(tuple(r) for r in codings(spark, rows).collect())
    assert out == [(6, "1", "x", 1, 0, False), (7, " N/A ", "N/A", None, None, None), (7, "-1", " Do not know ", None, None, None)]


def test_node_prevalence_rolls_up(spark):
    df = codings(spark, [(9, "R", "root", 1, 0, "N"), (9, "A", "a", 2, 1, "Y"), (9, "B", "b", 3, 1, "Y"), (9, "A1", "a1", 4, 2, "Y")])
    events = spark.createDataFrame(
        [(1, 230, 0, "A1"), (1, 231, 0, "A"), (2, 230, 0, "B"), (3, 999, 0, "A")], "eid bigint, field_id int, instance int, event string"
    )
    out = {r["node_id"]: r["n_people"] for r in hier.node_prevalence(events, hier.node_closure(df), df, 9, [230, 231]).collect()}
    assert out == {1: 2, 2: 1, 3: 1, 4: 1}


def test_pruning_picks_higher_missing_rate_null_first_ties_smaller(spark):
    # Kinship pairs and QC rates made up for the test.
    pairs = spark.createDataFrame(
        [(1, 2, 0.2), (1, 2, 0.2), (2, 1, 0.1), (3, 4, 0.0883), (5, 6, 0.0884), (7, 7, 0.5), (8, 9, 0.05), (10, 11, 0.3)],
        "id1 bigint, id2 bigint, kinship double",
    )
    qc = spark.createDataFrame(
        [(1, 0.01), (2, 0.02), (3, None), (4, 0.5), (5, 0.03), (6, 0.03), (7, 0.0), (8, 0.9), (10, 0.1)],
        "eid bigint, rate double",
    )
    members = rel.pair_members(rel.close_pairs(pairs), qc, rate="rate")
    # Pair (10, 11): 11 has no QC row and never competes; 10 is the only member and is listed.
    assert sorted(r["eid"] for r in rel.related_exclusions(members).collect()) == [2, 3, 5, 7, 10]
    assert members.where("id1 = 7").count() == 1


def test_closure_of_a_deep_chain_and_a_cycle(spark):
    """Made-up trees: a chain of 130 nodes, and two nodes that are each other's parent."""
    rows = [(1, str(i), str(i), i, i - 1) for i in range(1, 131)] + [(2, "a", "a", 1, 2), (2, "b", "b", 2, 1)]
    codings = spark.createDataFrame(rows, "data_coding long, coding string, meaning string, node_id long, parent_id long")
    closure = {tuple(r)[:3]: r["depth"] for r in hier.node_closure(codings).collect()}
    assert closure == {(1, a, d): d - a for a in range(1, 131) for d in range(a, 131)} | {(2, 1, 1): 0, (2, 2, 2): 0, (2, 1, 2): 1, (2, 2, 1): 1}


def test_connected_components(spark):
    """A made-up chain, a star and a pair come out as three groups."""
    links = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(100, 120)] + [(7, 8), (8, 7), (None, 1)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 5: 5, **{i: 5 for i in range(100, 120)}, 7: 7, 8: 7}


def test_families_match_a_plain_search(spark, data_dir):
    """Families of the smallest study, and a made-up one with a self-pair and a kinship that is not a number."""
    made = spark.createDataFrame([(1, 1, 0.5), (2, 3, float("nan")), (4, 5, 0.0883), (6, 5, 0.2), (7, 8, 0.01)], "id1 long, id2 long, kinship double")
    study = spark.read.parquet(f"{data_dir}/sf0.01/kinship_pairs.parquet").selectExpr("ID1 as id1", "ID2 as id2", "Kinship as kinship")
    for pairs in (made, study):
        family = {}
        for a, b, kinship in pairs.collect():
            if a != b and kinship >= 0.0883:
                joined = family.get(a, {a}) | family.get(b, {b})
                family.update(dict.fromkeys(joined, joined))
        got = {r["eid"]: (r["family_id"], r["n_members"]) for r in rel.families(pairs).collect()}
        assert got == {eid: (min(group), len(group)) for eid, group in family.items()}
