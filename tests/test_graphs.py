from random import Random

from closebook.operators.graphs import connected_components, compute_subtree_totals
from closebook.operators.spelling import suggest_spellings
from tests.comparing import collect_by_key


def test_connected_components_with_long_chain_star_and_random_edges(spark, at_any_size):
    rng = Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)),
        (700, 700),
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = {
        node: min(members)
        for node, members in component_by_node.items()
        if node != min(members)
    }
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint")
    )
    assert collect_by_key(components_df, "node", "component") == expected


def test_subtree_totals_with_deep_chains_hub_and_cycles(spark, at_any_size):
    rng = Random(5)
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        **dict.fromkeys(range(70, 200), 3),
        **{node: rng.randrange(node) for node in range(200, 260)},
        260: None,
        300: 300,
        301: 303,
        **{node: node - 1 for node in range(302, 320)},
    }

    def get_path_to_root(node: int) -> list[int] | None:
        path = [node]
        while parents[path[-1]] is not None:
            if parents[path[-1]] in path:
                return None
            path.append(parents[path[-1]])
        return path

    paths = {node: get_path_to_root(node) for node in parents}
    expected = {
        node: (
            (
                path[-1],
                len(path) - 1,
                sum(
                    descendant
                    for descendant, root_path in paths.items()
                    if root_path and node in root_path[1:]
                ),
            )
            if path
            else (None, None, None)
        )
        for node, path in paths.items()
    }
    nodes_df = spark.createDataFrame(
        list(parents.items()), "id bigint, parent bigint"
    ).selectExpr("*", "id AS worth")
    assert (
        collect_by_key(
            compute_subtree_totals(nodes_df, ["worth"]), "id", "root", "depth", "worth"
        )
        == expected
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return (
            sum(left_char != right_char for left_char, right_char in zip(left, right))
            == 1
        )
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_suggestions_match_brute_force(spark):
    rng = Random(6)
    counts = {
        "".join(rng.choices("ab￮\U0001f600", k=rng.randint(1, 5))): rng.randint(1, 4)
        for _ in range(400)
    }
    expected = {}
    for text, count in counts.items():
        candidates = [
            (-other_count, other)
            for other, other_count in counts.items()
            if other_count > count and is_one_edit_apart(text, other)
        ]
        if candidates:
            expected[text] = (min(candidates)[1], -min(candidates)[0])
    suggestions_df = suggest_spellings(
        spark.createDataFrame(list(counts.items()), "text string, n bigint"),
        "text",
        "n",
    )
    assert (
        collect_by_key(suggestions_df, "text", "suggested", "suggested_count")
        == expected
    )
