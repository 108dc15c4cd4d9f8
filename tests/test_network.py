"""Tests that compare the graph jobs with pure-Python and NumPy reference implementations."""

import heapq
from collections import Counter, defaultdict
from statistics import median_low

import numpy as np
import pytest

from tests.builders import make_star_schema, make_fact_row
from tests.comparison import collect_sorted_rows
from tripmart.network.catchments import zone_catchments
from tripmart.network.centrality import zone_flow_rank
from tripmart.network.travel_times import zone_travel_times
from tripmart.sources.dataset import Dataset

CHAIN_EDGES = [(zone + 1, zone) for zone in range(100, 170)] + [(100, 170), (150, 120)]
CYCLE_EDGES = [(200 + (3 * step) % 7, 200 + (3 * step + 3) % 7) for step in range(7)]
PATH_INTO_CYCLE_EDGES = [(2, 300), (300, 301), (301, 204)]
TIED_PATH_EDGES = [
    (400, 401),
    (401, 402),
    (400, 403),
    (403, 404),
    (404, 402),
    (405, 405),
]


@pytest.fixture(
    scope="module", params=["typical_data", "hostile_data_dir", "empty_data", "shapes"]
)
def star(request, spark):
    if request.param != "shapes":
        return Dataset(spark, request.getfixturevalue(request.param)).star()
    routes = CHAIN_EDGES + CYCLE_EDGES + PATH_INTO_CYCLE_EDGES + TIED_PATH_EDGES
    rows = [
        make_fact_row(*route, trip_duration_minutes=3 if 401 in route else 2)
        for route in routes
    ]
    return make_star_schema(
        spark, *rows * 5, *[make_fact_row(500, 501, trip_id="replayed")] * 5
    )


@pytest.fixture(scope="module")
def trips(star):
    """Return (origin, destination, minutes) for each distinct trip between known zones."""
    columns = (
        "trip_id",
        "pickup_location_key",
        "dropoff_location_key",
        "trip_duration_minutes",
    )
    return [
        row[1:]
        for row in set(star.fact.select(*columns).collect())
        if min(row[1:3]) > 0
    ]


def test_flow_rank_matches_reference_pagerank(star, trips):
    zones = sorted({zone for trip in trips for zone in trip[:2]})
    num_zones = len(zones)
    zone_index = {zone: i for i, zone in enumerate(zones)}
    flows = np.zeros((num_zones, num_zones))
    for origin, destination, _ in trips:
        flows[zone_index[origin], zone_index[destination]] += 1
    transitions = np.array(
        [row / row.sum() if row.any() else row + 1 / num_zones for row in flows]
    )
    damped_transitions = 0.85 * transitions + 0.15 / max(num_zones, 1)
    expected_ranks = (
        np.linalg.matrix_power(damped_transitions, 512)[0] if num_zones else []
    )

    ranks = collect_sorted_rows(zone_flow_rank(star))

    assert [row[:3] for row in ranks] == list(
        zip(zones, flows.sum(axis=1), flows.sum(axis=0))
    )
    assert (
        sum(abs(row[3] - expected) for row, expected in zip(ranks, expected_ranks))
        < 1e-9
    )


def test_travel_times_match_dijkstra_shortest_paths(star, trips):
    durations = defaultdict(list)
    graph = defaultdict(dict)
    for origin, destination, minutes in trips:
        if origin != destination and minutes > 0:
            durations[origin, destination].append(minutes)
    for (origin, destination), minutes in durations.items():
        if len(minutes) >= 5:
            graph[origin][destination] = median_low(minutes)

    expected = []
    for start in list(graph):
        visited, queue = set(), [(0, 0, start)]
        while queue:
            minutes, hops, zone = heapq.heappop(queue)
            if zone in visited:
                continue
            visited.add(zone)
            if zone != start:
                expected.append((start, zone, minutes, hops, graph[start].get(zone)))
            for neighbour, weight in graph[zone].items():
                heapq.heappush(queue, (minutes + weight, hops + 1, neighbour))

    assert collect_sorted_rows(zone_travel_times(star)) == sorted(expected)


def test_catchments_match_connected_components(star, trips):
    route_counts = Counter(trip[:2] for trip in trips if trip[0] != trip[1])
    top_destinations = {}
    for origin, destination in sorted(
        route_counts, key=lambda route: (-route_counts[route], route)
    ):
        top_destinations.setdefault(origin, destination)
    components = {zone: {zone} for route in route_counts for zone in route}
    for origin, destination in top_destinations.items():
        merged = components[origin] | components[destination]
        components.update(dict.fromkeys(merged, merged))

    assert collect_sorted_rows(zone_catchments(star)) == [
        (zone, top_destinations.get(zone), min(members), len(members))
        for zone, members in sorted(components.items())
    ]
