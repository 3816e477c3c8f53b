"""Test generic operators against brute-force results on inputs with skewed keys and nulls."""

import random
from collections import defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    override_broadcast_limit,
    make_df,
    sort_rows,
    get_physical_plan,
    tuples,
)
from visadocket.operators import cosine_neighbours
from visadocket.operators.components import connected_components, link_by_shared_key
from visadocket.operators.cosine_neighbours import nearest_neighbours
from visadocket.operators.joins import Lookup, merge_summaries, salted_join
from visadocket.operators.pagerank import pagerank
from visadocket.operators.quantiles import exact_median, exact_quantiles, value_ranks
from visadocket.operators.sequences import add_previous_row
from visadocket.operators.text_similarity import similar_pairs
from visadocket.schema import ID, NUMBER, TEXT


@pytest.fixture
def chance():
    return random.Random(11)


def table(spark, rows, **schema):
    return make_df(spark, schema, (dict(zip(schema, row)) for row in rows))


def test_quantiles_and_ranks_match_brute_force(spark, chance):
    samplers = [
        lambda: chance.uniform(1, 1.002),
        lambda: chance.gauss(0, 1e6),
        lambda: chance.choice([0.0, -0.0, 5.0, 1e300, -1e300, None]),
    ]
    rows = [
        (chance.choice(["hot", "hot", "b", None]), chance.choice(samplers)())
        for _ in range(900)
    ]
    rows += [("single", 3.0), ("pair", 1.0), ("pair", 1e9), ("empty", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    df = table(spark, rows, key=TEXT, x=NUMBER)

    quantiles = {"lowest": 0.0, "p10": 0.1, "p50": 0.5, "p73": 0.73, "highest": 1.0}
    assert_same_rows(
        tuples(exact_quantiles(df, ["key"], "x", **quantiles)),
        [
            (key, len(values), *np.quantile(values, list(quantiles.values())))
            for key, values in groups.items()
        ],
    )
    assert_same_rows(
        tuples(value_ranks(df, ["key"], "x")),
        [
            (key, x, values.count(x), sum(other < x for other in values), len(values))
            for key, values in groups.items()
            for x in set(values)
        ],
    )


def test_exact_median_averages_two_middle_values(spark):
    df = table(spark, [(1,), (2,), (3,), (10,), (None,)], x=NUMBER)
    assert tuples(exact_median(df, [], "x", "median")) == [(2.5,)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_and_lookup_joins_match_plain_join(spark, chance, how):
    keys = ["hot"] * 5 + ["b", "unmatched", None]
    skewed_df = table(
        spark, [(chance.choice(keys), n) for n in range(300)], key=TEXT, n=ID
    )
    lookup_df = table(
        spark, [("hot", 1), ("hot", 2), ("b", 3), (None, 4), ("c", 5)], key=TEXT, m=ID
    )
    expected = tuples(skewed_df.join(lookup_df, "key", how))
    assert (
        tuples(salted_join(skewed_df, lookup_df, ["key"], how, rows_per_slice=10))
        == expected
    )
    for limit, expect_broadcast in [(10_000, True), (10, False)]:
        with override_broadcast_limit(spark, limit):
            joined_df = Lookup(lookup_df).join(skewed_df, ["key"], how)
            assert (
                "BroadcastHashJoin" in get_physical_plan(joined_df)
            ) == expect_broadcast
            assert tuples(joined_df) == expected


def test_merge_summaries_matches_null_keys(spark):
    left_df = table(spark, [(None, 1), ("a", 2)], key=TEXT, x=ID)
    right_df = table(spark, [(None, 3), ("b", 4)], key=TEXT, y=ID)
    merged_rows = tuples(merge_summaries(["key"], left_df, right_df))
    assert merged_rows == [(None, 1, 3), ("a", 2, None), ("b", None, 4)]


@pytest.mark.parametrize("slices", [None, 13, 500])
def test_add_previous_row_crosses_partition_boundaries(spark, chance, slices):
    rows = [(chance.choice(["hot"] * 4 + ["a", "z", None]), n) for n in range(120)]
    expected = [
        (key, n, previous_n)
        for key in {key for key, _ in rows}
        for previous_n, n in pairwise(
            [None, *(n for row_key, n in rows if row_key == key)]
        )
    ]
    chance.shuffle(rows)
    lagged_df = add_previous_row(
        table(spark, rows, key=TEXT, n=ID), ["key"], ["n"], slices
    )
    assert tuples(lagged_df, "key", "n", "previous.n") == sort_rows(expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    edges = list(pairwise(chance.sample(range(100), 100)))
    edges += [(250, leaf) for leaf in range(200, 300)] + [
        (7, 7),
        (400, 401),
        (401, 400),
    ]
    edges += [
        (chance.randrange(500, 600), chance.randrange(500, 600)) for _ in range(60)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    assert tuples(connected_components(table(spark, edges, a=ID, b=ID))) == sorted(
        expected
    )


def test_link_by_shared_key_emits_one_edge_per_node(spark):
    node_keys = [(n, "shared") for n in range(50)] + [
        (60, None),
        (61, None),
        (62, "alone"),
    ]
    edges_df = link_by_shared_key(
        table(spark, node_keys, node=ID, key=TEXT), "node", "key"
    )
    assert tuples(edges_df.filter("a != b")) == [(n, 0) for n in range(1, 50)]


def test_pagerank_matches_linear_system_solution(spark, chance):
    weights = np.zeros((30, 30), dtype=int)
    for _ in range(150):
        weights[chance.randrange(20), chance.choice([0, chance.randrange(30)])] += 1
    weights[1] += 1
    weights[28, 29] = weights[29, 28] = 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    scores = np.linalg.solve(
        np.eye(30) - 0.85 * transition_matrix.T, np.full(30, 0.15 / 30)
    )

    edges = [(str(a), str(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    assert_same_rows(
        tuples(pagerank(table(spark, edges, source=TEXT, target=TEXT, weight=ID))),
        [(str(n), scores[n], weights[:, n].sum(), weights[n].sum()) for n in range(30)],
        rel=1e-8,
    )


def test_pagerank_avoids_skewed_join_key(spark):
    ring_edges = [(str(node), str((node + 1) % 200), 1) for node in range(200)]
    with patch.object(Lookup, "join", autospec=True, side_effect=Lookup.join) as spy:
        scores_df = pagerank(
            table(spark, ring_edges, source=TEXT, target=TEXT, weight=ID)
        )
    assert_same_rows(tuples(scores_df, "score"), [(1 / 200,)] * 200)
    _, left_df, join_keys = spy.call_args.args
    assert left_df.groupBy(join_keys).count().filter("count > 1").isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_pairs_matches_brute_force_jaccard(spark, chance, threshold):
    texts = {
        "",
        "ab",
        "aaa",
        "aaaa",
        "abab",
        "baba",
        "\U0001f600" * 3,
        "\U0001f600" * 5,
    }
    for length in [*range(4, 40, 3), *range(76, 104, 2), 900]:
        chars = chance.choices("abcdefghijklmnop \n\U0001f600", k=length)
        for _ in range(6):
            texts |= {"".join(chars), "".join(chars[:12]) + " CONSULTING CORPORATION"}
            chars.insert(chance.randrange(len(chars)), chance.choice("xyz"))
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts
        if text[2:]
    }
    all_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    pairs_df = similar_pairs(table(spark, zip(texts), text=TEXT), threshold)
    assert_same_rows(
        tuples(pairs_df), [pair for pair in all_pairs if pair[2] >= threshold]
    )


@pytest.mark.parametrize("quality", [1.0, 0.9])
def test_nearest_neighbours_meets_quality_bound_for_every_item(spark, chance, quality):
    counts = np.zeros((120, 81), dtype=int)
    for item in range(118):
        for feature in chance.choices(
            range(80), [1 / (1 + n) for n in range(80)], k=12
        ):
            counts[item, feature] += 1
    counts[118], counts[119, 80] = counts[0], 4
    unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, 0)

    rows = [
        (item, feature, counts[item, feature])
        for item, feature in zip(*counts.nonzero())
    ]
    features_df = table(spark, rows, item=ID, feature=ID, count=ID)
    similarities_by_item = defaultdict(list)
    for item, neighbour, similarity in tuples(
        nearest_neighbours(features_df, 3, quality)
    ):
        assert similarity == pytest.approx(cosines[item, neighbour])
        similarities_by_item[item].append(similarity)
    assert sorted(similarities_by_item) == list(range(119))
    for item, similarities in similarities_by_item.items():
        assert all(
            np.sort(similarities) >= quality * np.sort(cosines[item])[-3:] - 1e-9
        )


def test_nearest_neighbours_scales_near_linearly_when_all_items_share_a_feature(
    spark, chance
):
    scored_pair_counts = {}
    for num_items in (300, 3000):
        counts = np.zeros((num_items, 400), dtype=int)
        counts[:, 0] = 2
        for vector in counts:
            sampled_features = chance.choices(
                range(400), [1 / (5 + n) for n in range(400)], k=8
            )
            np.add.at(vector, sampled_features, 1)
        rows = [
            (item, feature, counts[item, feature])
            for item, feature in zip(*counts.nonzero())
        ]
        with patch.object(
            cosine_neighbours, "_cosines", wraps=cosine_neighbours._cosines
        ) as spy:
            neighbours = tuples(
                nearest_neighbours(table(spark, rows, item=ID, feature=ID, count=ID), 5)
            )
        candidate_dfs = (
            call.args[0].select("item", "neighbour") for call in spy.call_args_list
        )
        scored_pair_counts[num_items] = sum(
            df.distinct().count() for df in candidate_dfs
        )

        unit_vectors = counts / np.linalg.norm(counts, axis=1, keepdims=True)
        top_similarities = np.sort(unit_vectors @ unit_vectors.T - np.eye(num_items))[
            :, -5:
        ]
        assert (
            sum(similarity for *_, similarity in neighbours)
            >= 0.9 * top_similarities.sum()
        )
    assert scored_pair_counts[3000] <= 15 * scored_pair_counts[300]
