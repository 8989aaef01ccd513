"""Tests for product rename resolution and fuzzy name clustering, checked against brute-force implementations."""

import itertools
import random
import re
from collections import Counter

import pytest

from caseload.frames import create_literal_df
from caseload.operators import graphs
from caseload.operators.name_variants import company_name_variants
from caseload.queries import inputs, labels
from tests.support import make_fact_df, collect_rows, collect_values


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_variants(names):
    volumes = Counter(name for name in names if name != "Unknown")
    normalized = {name: re.sub("[^A-Za-z0-9]", "", name).upper() for name in volumes}

    def is_match(a, b):
        return (a == b != "") or (min(len(a), len(b)) >= 12 and one_edit_apart(a, b))

    edges = [
        (a, b)
        for a, b in itertools.combinations(volumes, 2)
        if is_match(normalized[a], normalized[b])
    ]
    return sorted(
        (
            name,
            volumes[name],
            min(group, key=lambda n: (-volumes[n], n)),
            len(group),
            sum(map(volumes.get, group)),
        )
        for name, group in find_connected_components(volumes, edges).items()
    )


def test_name_variants_match_brute_force_search(spark, any_tables):
    names = collect_values(inputs.fact(spark, any_tables), "company_name")
    assert collect_rows(
        labels.company_name_variants(spark, any_tables)
    ) == expected_variants(names)


def test_name_variants_handle_dense_clusters_chains_and_long_names(spark):
    rng = random.Random(11)
    dense_names = [
        "".join(rng.choices("ab", k=rng.randint(11, 13))) for _ in range(400)
    ]
    chained_names = ["x" * length for length in range(10, 90)]
    long_names = ["y" * 600 + middle + "z" * 600 for middle in ("", "1", "2", "345")]
    names = [
        *dense_names,
        *chained_names,
        *long_names,
        "!!",
        "??",
        "Caf" + chr(0xE9),
        "caf",
        "Stra" + chr(0xDF) + "e",
        "STRASSE",
    ]
    variants_df = company_name_variants(
        make_fact_df(spark, *({"company": name} for name in names))
    )
    assert collect_rows(variants_df) == expected_variants(names)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [
        *((node, node + 1) for node in range(500)),
        *((1000, node) for node in range(1001, 1500)),
        *(tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)),
    ]
    components_df = graphs.connected_components(
        create_literal_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    actual = {}
    for node, component in components_df.collect():
        actual.setdefault(component, []).append(node)
    expected = find_connected_components(itertools.chain(*edges), edges).values()
    assert {tuple(sorted(nodes)) for nodes in actual.values()} == {
        tuple(sorted(nodes)) for nodes in expected
    }


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    edges_df = spark.range(2000).selectExpr("id AS a", "id + 1 AS b")
    for df in (
        graphs.connected_components(edges_df),
        graphs.find_terminal_nodes(edges_df.toDF("node", "target")),
    ):
        estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        assert estimated_bytes < 10**100


@pytest.mark.parametrize("with_cycle", [False, True])
def test_find_terminal_nodes_resolves_long_chains_and_excludes_cycles(
    spark, with_cycle
):
    chain = [(node, node + 1) for node in range(300)]
    cycle = [(-1, -2), (-2, -3), (-3, -4), (-4, -2)] if with_cycle else []
    edges_df = create_literal_df(spark, {"node": "int", "target": "int"}, chain + cycle)
    assert collect_rows(graphs.find_terminal_nodes(edges_df)) == [
        (node, 300) for node in range(300)
    ]
