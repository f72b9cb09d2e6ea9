"""Tests for the generic operators against brute-force results, on multi-partition data with hot keys and ties."""

import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last, lead, posexplode

from larder.operators.as_of import as_of_join
from larder.operators.boxes import _scan, search_boxes
from larder.operators.components import connected_components
from larder.operators.edit_distance import find_closest_texts
from larder.operators.neighbours import nearest_in_space, nearest_on_line
from larder.operators.ordering import (
    group_sum,
    last_non_null,
    next_value,
    number_rows,
    running_sum,
    sliced_window,
)
from larder.operators.quantiles import exact_quantiles
from larder.operators.ranges import bottom_k_in_ranges
from larder.operators.set_similarity import find_similar_pairs
from larder.operators.substrings import find_terms
from larder.operators.wildcards import count_pattern_matches
from larder.sources.tables import literal_table
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rng():
    return random.Random(7)


def words(
    rng, alphabet: str, count: int, min_length: int, max_length: int
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
        for _ in range(count)
    ]


def make_text_df(spark, texts):
    return literal_table(spark, list(enumerate(texts)), "id bigint, text string")


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def test_rows_are_numbered_in_code_point_order(spark, rng):
    names = sorted(set(words(rng, "aZ雞ｚ𩸽", 500, 0, 5)))
    df = literal_table(
        spark, [(name,) for name in rng.sample(names, len(names))], "name string"
    )
    assert_same_rows(
        number_rows(df, ["name"]).select("id", "name"), enumerate(names, 1)
    )


def test_sliced_window_matches_native_window_functions(spark, rng):
    marks = {3: 1.0, 4: math.nan, 5: 2.0, 6: math.nan, 7: math.nan, 500: 3.0}
    hot_keys = [None, None, "hot", "hot", "hot"]
    rows = [
        (rng.choice([*hot_keys, str(ts)]), ts, rng.randint(-3, 3), marks.get(ts))
        for ts in range(600)
    ]
    df = literal_table(spark, rows, "key string, at int, amount bigint, mark double")
    ordered_window = Window.partitionBy("key").orderBy("at")
    expected_df = df.select(
        "*",
        F.sum("amount").over(ordered_window).alias("so_far"),
        F.sum("amount").over(Window.partitionBy("key")).alias("total"),
        last("mark", True).over(ordered_window).alias("known"),
        lead("at").over(ordered_window).alias("following"),
    )
    window_functions = {
        "so_far": running_sum("amount"),
        "total": group_sum("amount"),
        "known": last_non_null("mark"),
        "following": next_value("at"),
    }
    assert_same_rows(
        sliced_window(df, ["key"], ["at"], **window_functions), expected_df
    )


def test_as_of_join_handles_keys_with_few_and_many_versions(spark, rng):
    versions = {
        (rng.choice("aaaaaaaabc"), rng.randrange(5, 100)): rng.choice(
            [math.nan, rng.random()]
        )
        for _ in range(60)
    }
    rows = [
        (id_, rng.choice([*"aaabcd", None]), rng.choice([50, rng.randrange(100)]))
        for id_ in range(500)
    ]
    expected = []
    for id_, key, ts in rows:
        latest_ts = max(
            (version_ts for k, version_ts in versions if k == key and version_ts <= ts),
            default=None,
        )
        expected.append((id_, key, ts, versions.get((key, latest_ts))))
    joined_df = as_of_join(
        literal_table(spark, rows, "id int, key string, at int"),
        literal_table(
            spark,
            [(*key_ts, value) for key_ts, value in versions.items()],
            "key string, at int, value double",
        ),
        "key",
        "at",
        few_versions=15,
    )
    assert_same_rows(joined_df.select("id", "key", "at", "value"), expected)


def test_quantiles_are_exact(spark, rng):
    groups = {
        1: [4.0],
        2: [1.0, 2.0],
        3: [rng.gauss(0, 9) for _ in range(701)],
        4: [5.0] * 300 + [6.0] * 100,
    }
    probabilities = {"least": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "most": 1.0}
    df = literal_table(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key int, x double",
    )
    expected = [
        (key, *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "x", probabilities), expected)


def test_find_terms_matches_brute_force_substring_search(spark, rng):
    texts = [*words(rng, "ab𩸽 ", 80, 0, 14), "abc bcd", "雞" * 200_000 + "the end"]
    terms = {*words(rng, "ab𩸽 ", 150, 0, 7), "abcd", "雞雞雞雞", "雞the end"}
    result_df = find_terms(
        make_text_df(spark, texts),
        literal_table(spark, [(term,) for term in terms], "term string"),
    )
    expected = [
        (id_, term)
        for id_, text in enumerate(texts)
        for term in terms
        if term and term in text
    ]
    assert_same_rows(result_df.select("id", "term"), expected)


def test_wildcard_matching_agrees_with_equivalent_regex(spark, rng):
    texts = words(rng, "aab\\.$(\n𩸽%", 150, 0, 6)
    patterns = {*words(rng, "aab\\.$(\n𩸽%%%%__", 400, 0, 5), "_" * 9 + "%"}
    expected = []
    for pattern in patterns:
        regex = "".join(
            {"%": ".*", "_": "."}.get(char) or re.escape(char) for char in pattern
        )
        if ids := [
            id_
            for id_, text in enumerate(texts)
            if re.fullmatch(regex, text, re.DOTALL)
        ]:
            expected.append((pattern, len(ids), ids[0]))
    patterns_df = literal_table(
        spark, [(pattern,) for pattern in patterns], "pattern string"
    )
    assert_same_rows(
        count_pattern_matches(make_text_df(spark, [*texts, None]), patterns_df),
        expected,
    )


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    patterns_df = literal_table(spark, [("%a" * 30 + "%b",)], "pattern string")
    assert count_pattern_matches(
        make_text_df(spark, ["b" + "a" * 200]), patterns_df
    ).isEmpty()


def test_closest_texts_match_brute_force_for_short_and_long_texts(spark, rng):
    texts = [*words(rng, "ab𩸽d", 60, 0, 8), *words(rng, "ab𩸽d", 60, 11, 26)] * 2
    max_edits_by_query = {}
    for query in texts * 3:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(query))
            query = (
                query[:pos]
                + rng.choice(["", "a", "x"])
                + query[pos + rng.randint(0, 1) :]
            )
        max_edits_by_query[query] = rng.choice([0, 1, 2, 2, 2])
    expected = []
    for query, max_edits in max_edits_by_query.items():
        candidates = [
            (edit_distance(query, text), id_)
            for id_, text in enumerate(texts)
            if abs(len(text) - len(query)) < 3
        ]
        distance, id_ = min(candidates, default=(3, None))
        if distance <= max_edits:
            expected.append((query, id_, distance))
    queries_df = literal_table(
        spark, list(max_edits_by_query.items()), "query string, max_edits int"
    )
    assert_same_rows(
        find_closest_texts(queries_df, make_text_df(spark, texts)), expected
    )


def test_closest_texts_with_long_common_suffix(spark):
    suffix = " of one and the same kind"
    texts = [f"{number}{suffix}" for number in range(1000, 2000, 97)]
    queries = [f"{number}{suffix}" for number in range(1000, 2200)]
    nearest = [
        (
            query,
            *min(
                (edit_distance(query[:4], text[:4]), id_)
                for id_, text in enumerate(texts)
            ),
        )
        for query in queries
    ]
    queries_df = literal_table(
        spark, [(query, 2) for query in queries], "query string, max_edits int"
    )
    result_df = find_closest_texts(queries_df, make_text_df(spark, texts)).select(
        "query", "distance", "id"
    )
    assert_same_rows(result_df, [row for row in nearest if row[1] <= 2])


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, rng, threshold):
    sets = (
        [set(word) for word in words(rng, "abcdefghijklm", 150, 0, 25)]
        + [{"x", "y"}] * 300
        + [{"x", "y", "z"}]
    )
    expected = [
        (id_a, id_b, similarity)
        for (id_a, a), (id_b, b) in itertools.combinations(enumerate(sets), 2)
        if a and (similarity := len(a & b) / len(a | b)) >= threshold
    ]
    df = literal_table(
        spark, list(enumerate(map(list, sets))), "id bigint, tokens array<string>"
    )
    assert_same_rows(find_similar_pairs(df, threshold), expected)


def test_bottom_k_in_ranges_matches_brute_force(spark, rng):
    points = [
        (
            rng.choice("aab"),
            float(rng.randint(0, 150)),
            {"cost": rng.randint(0, 99), "id": id_},
        )
        for id_ in range(400)
    ]
    ranges = {
        (rng.choice("abc"), float(rng.randint(-5, 155)), float(rng.randint(-5, 155)))
        for _ in range(300)
    }
    expected = []
    for key, low, high in ranges:
        matches = sorted(
            (item["cost"], item["id"])
            for k, value, item in points
            if k == key and low <= value <= high
        )
        expected += [
            (key, low, high, pos, id_) for pos, (_, id_) in enumerate(matches[:3])
        ]
    result_df = bottom_k_in_ranges(
        literal_table(
            spark, points, "key string, value double, item struct<cost: int, id: int>"
        ),
        literal_table(spark, list(ranges), "key string, low double, high double"),
        "key",
        3,
    )
    assert_same_rows(
        result_df.select("key", "low", "high", posexplode("items.id")), expected
    )


@pytest.mark.parametrize("tile_size", [4, 1000])
def test_box_search_matches_brute_force_across_tile_sizes(spark, rng, tile_size):
    def random_value() -> float:
        return float(rng.choice([5, rng.randint(0, 20)]))

    def random_limit() -> dict:
        return {
            "axis": rng.randrange(5),
            "low": rng.choice([-math.inf, random_value()]),
            "high": random_value() + 5,
        }

    points = [
        {axis: random_value() for axis in rng.sample(range(4), 3)} for _ in range(200)
    ]
    boxes = [[random_limit() for _ in range(rng.randint(1, 3))] for _ in range(100)]
    expected = []
    for box_id, limits in enumerate(boxes):
        matches = sorted(
            (-point[limits[0]["axis"]], id_)
            for id_, point in enumerate(points)
            if all(
                limit["low"] < point.get(limit["axis"], math.nan) < limit["high"]
                for limit in limits
            )
        )
        expected += [
            (box_id, rank, id_, -neg_value, len(matches))
            for rank, (neg_value, id_) in enumerate(matches[:4], 1)
        ]
    coordinates = [
        (id_, 0, *coordinate)
        for id_, point in enumerate(points)
        for coordinate in point.items()
    ]
    box_schema = (
        "box bigint, limits array<struct<axis: bigint, low: double, high: double>>"
    )
    result_df = search_boxes(
        literal_table(
            spark, coordinates, "id bigint, group bigint, axis bigint, value double"
        ),
        literal_table(spark, list(enumerate(boxes)), box_schema),
        k=4,
        tile_size=tile_size,
        fan_out=8,
    )
    assert_same_rows(result_df.select("box", "place", "id", "value", "count"), expected)


def test_box_search_tile_visits_scale_subquadratically(spark, rng, monkeypatch):
    visit_counts = []

    def scan_spy(tiles_df, visits_df, *args):
        visit_counts.append(visits_df.count())
        return _scan(tiles_df, visits_df, *args)

    monkeypatch.setattr("larder.operators.boxes._scan", scan_spy)
    for size in (300, 3000):
        points = [
            (id_, 0, axis, rng.random()) for id_ in range(size) for axis in (0, 1)
        ]
        boxes = [
            (box_id, [(0, rng.random(), math.inf), (1, -math.inf, rng.random())])
            for box_id in range(size // 10)
        ]
        search_boxes(
            literal_table(
                spark, points, "id bigint, group bigint, axis bigint, value double"
            ),
            literal_table(
                spark,
                boxes,
                "box bigint, limits array<struct<axis: bigint, low: double, high: double>>",
            ),
            k=1,
            tile_size=8,
        )
    assert visit_counts[1] < 45 * visit_counts[0]


def test_nearest_on_line_includes_ties_caused_by_rounding(spark, rng):
    values = [
        *(rng.randint(0, 200) / 10 for _ in range(150)),
        *[5.0] * 60,
        *(7 + n * 1e-9 for n in range(40)),
        90.0,
    ]
    rows = [
        (id_, rng.choice("aab"), value)
        for id_, value in enumerate(rng.sample(values, len(values)))
    ]
    expected = []
    for id_, key, value in rows:
        neighbours = sorted(
            (round(abs(value - v), 6), other_id)
            for other_id, k, v in rows
            if k == key and other_id != id_
        )
        expected += [
            (id_, rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(neighbours[:5], 1)
            if dist <= 0.5
        ]
    result_df = nearest_on_line(
        literal_table(spark, rows, "id bigint, key string, value double"), "key", 5, 0.5
    )
    assert_same_rows(result_df.select("id", "place", "other_id", "distance"), expected)


@pytest.mark.parametrize("count", [1, 4, 400])
def test_nearest_in_space_is_exact_in_dense_and_sparse_regions(
    spark, rng, monkeypatch, count
):
    monkeypatch.setattr("larder.operators.neighbours._STRETCH", 16)

    def random_point() -> tuple:
        spread = rng.choice([0, 0.001, 1, 50])
        return tuple(50 + rng.uniform(-spread, spread) for _ in "xyz")

    points = [random_point() for _ in range(count)]
    expected = []
    for id_, point in enumerate(points):
        neighbours = sorted(
            (math.dist(point, other), other_id)
            for other_id, other in enumerate(points)
            if other_id != id_
        )
        expected += [
            (id_, rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(neighbours[:5], 1)
        ]
    rows = [(id_, *coords) for id_, coords in enumerate(points)]
    result_df = nearest_in_space(
        literal_table(spark, rows, "id bigint, x double, y double, z double"),
        [*"xyz"],
        5,
        100.0,
    )
    assert_same_rows(result_df.select("id", "place", "other_id", "distance"), expected)


def test_connected_components_on_long_chain_star_and_cycle_graphs(spark, rng):
    nodes = rng.sample(range(-2000, 2000), 3000)
    chain = nodes[:2000]
    star = nodes[2000:2990]
    cycle = nodes[2990:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise(cycle * 2),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(
        connected_components(literal_table(spark, edges, "a bigint, b bigint")),
        expected,
    )
