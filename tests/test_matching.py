"""Compare connected components and spelling groups with brute-force Python implementations."""

from collections.abc import Callable, Collection
from random import Random

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tillroll.operators.components import find_connected_components
from tillroll.quality.matching import group_spellings


def brute_force_components(nodes: Collection, are_adjacent: Callable) -> list[list]:
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if are_adjacent(node, other)}
            unvisited -= neighbors
            component.extend(neighbors)
        components.append(component)
    return components


def one_edit_apart(one: str, other: str) -> bool:
    shorter, longer = sorted((one, other), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_connected_components_with_long_chain_hot_key_and_isolated_nodes(spark):
    rng = Random(4)
    chain = rng.sample(range(80), 80)
    edges = [
        (member, index + offset)
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, -1) for member in range(100, 300)]
    edges += [(rng.randrange(290, 400), rng.randrange(200, 260)) for _ in range(90)]
    edges += [(500, None), (501, None), (502, 900), (502, 900)]
    links_by_member = {
        member: {b for a, b in edges if a == member} - {None} for member, _ in edges
    }

    components = brute_force_components(
        links_by_member,
        lambda one, other: links_by_member[one] & links_by_member[other],
    )
    edges_df = create_df(spark, edges, {"member": "bigint", "link": "bigint"})
    expected = [
        (member, min(component)) for component in components for member in component
    ]
    assert_same_rows(find_connected_components(edges_df, "member", "link"), expected)


def test_spellings_are_linked_at_edit_distance_one(spark):
    rng = Random(5)
    words = ["".join(rng.choices("aAé1:😀", k=rng.randint(1, 5))) for _ in range(110)]
    counts = {word: rng.randint(1, 3) for word in [*words, "stone", "stnoe"]}

    expected = [
        (
            word,
            counts[word],
            min(group, key=lambda other: (-counts[other], other)),
            len(group),
        )
        for group in brute_force_components(counts, one_edit_apart)
        for word in group
    ]
    counts_df = create_df(
        spark, counts.items(), {"city": "string", "row_count": "bigint"}
    )
    assert_same_rows(group_spellings(counts_df, "city"), expected)
