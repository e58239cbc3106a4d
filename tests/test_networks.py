"""Check connected components and risk propagation against brute-force results."""

import random

import pytest

from cardloom.model import CARDS, TRANSACTIONS, USERS
from cardloom.operators.networks import (
    connected_components,
    linked_client_groups,
    merchant_exposure_scores,
)
from tests.support import columns, make_df, collect_rows


def brute_force_components(edges) -> set[frozenset]:
    components = set()
    for edge in map(frozenset, edges):
        overlapping = {component for component in components if component & edge}
        components = components - overlapping | {edge.union(*overlapping)}
    return {component for component in components if len(component) > 1}


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    randrange = random.Random(1).randrange
    chain = [(n, n + 1) for n in range(500)]
    star = [(-1, -n) for n in range(1, 300)]
    edges = (
        chain
        + star
        + chain[:5]
        + [(randrange(1000, 1500), randrange(1000, 1500)) for _ in range(250)]
    )

    components = {}
    graph = columns(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    for node, component in connected_components(graph).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, brute_force_components(edges))
    )


def test_links_users_by_location_and_card_number_ignoring_nulls_and_unknown_clients(
    spark,
):
    location = {"latitude": 1, "longitude": 1}
    partial_location = {"latitude": 1}
    users = make_df(
        spark, USERS, [location, location, {}, partial_location, partial_location]
    )
    client_cards = [
        (2, 10),
        (3, 10),
        (3, 10),
        (4, None),
        (5, None),
        (4, 11),
        (99, 11),
        (99, 12),
        (5, 12),
    ]
    cards = make_df(
        spark,
        CARDS,
        [{"client_id": client_id, "card_number": n} for client_id, n in client_cards],
    )
    assert sorted(collect_rows(linked_client_groups(users, cards))) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    ]


def test_exposure_propagates_to_merchant_through_uncompromised_card(spark):
    cards = make_df(spark, CARDS, [{"card_on_dark_web": "Yes"}, {}, {}])
    edges = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 3), (1, None), (99, 1)]
    transactions = make_df(
        spark, TRANSACTIONS, [{"card_id": c, "merchant_id": m} for c, m in edges]
    )
    # After one iteration, card 1 scores 0.15 + 0.85 / 2 and card 2 scores 0.85 / 2.
    assert sorted(
        collect_rows(merchant_exposure_scores(transactions, cards, iterations=2))
    ) == [
        (1, 2, pytest.approx(0.575 + 0.2125)),
        (2, 1, pytest.approx(0.2125)),
        (3, 1, 0),
    ]
