"""Test item name clustering against a brute-force pairwise comparison of synthetic misspellings."""

import random
import unicodedata
from collections import Counter

import pytest

from tests.comparing import collect_sorted_rows
from tests.made_up import create_df
from tillfold.operators.components import find_connected_components
from tillfold.operators.spellings import build_one_edit_edges, cluster_item_names


def within_one_edit(a, b):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_clusters_match_brute_force_pairwise_comparison(request, session):
    rng = random.Random(8)
    names = ["".join(rng.choices("abČ🍕:1", k=rng.randint(4, 6))) for _ in range(250)]
    names += [
        "Fish Pie",
        " fish \tPIE ",
        "ﬁsh pie",
        "Fish Pie",
        "Fsih Pie",
        " ",
        "x",
        "Čorba",
    ]
    names += ["Čorba", "z" * 3000, "z" * 1500 + "y" + "z" * 1500]
    counts = Counter(names)
    normalized = {
        name: " ".join(unicodedata.normalize("NFKC", name).lower().split())
        for name in counts
    }
    clusters = []
    for name in counts:
        connected = [
            c
            for c in clusters
            if any(within_one_edit(normalized[name], normalized[n]) for n in c)
        ]
        clusters = [c for c in clusters if c not in connected] + [
            {name}.union(*connected)
        ]
    expected = [
        (
            name,
            min(c, key=lambda n: (-counts[n], n)),
            counts[name],
            len(c),
            2 * sum(map(counts.get, c)),
        )
        for c in clusters
        for name in c
    ]

    rows = [(name, 2) for name in [*names, None]]
    schema = "item_name string, revenue bigint"
    result_df = cluster_item_names(
        create_df(request.getfixturevalue(session), rows, schema)
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_edge_count_is_linear_in_number_of_name_variants(spark):
    variants = [
        (code_point, f"dish {chr(code_point)}")
        for code_point in range(0x4E00, 0x4E00 + 2000)
    ]
    assert (
        build_one_edit_edges(
            create_df(spark, variants, "node bigint, text string")
        ).count()
        == len(variants) - 1
    )


def test_long_chain_forms_one_connected_component(cramped):
    nodes = list(range(300))
    random.Random(9).shuffle(nodes)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components_df = find_connected_components(
        create_df(cramped, edges, "node bigint, root bigint").repartition(5)
    )
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in sorted(nodes)[1:]
    ]
