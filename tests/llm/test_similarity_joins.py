"""Tests for the Jaccard and cosine joins against brute-force results, and for their shared tiling."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    summarize_links,
    generate_text,
    with_conflicting_columns,
)
from tests.support import override_broadcast_limit, fail_first_task_attempt, tuples
from visadocket.llm import embedding_dedup, queries
from visadocket.llm.cap_filters import ProductCodes
from visadocket.llm.embedding_dedup import find_near_duplicate_vectors
from visadocket.llm.jaccard_join import JaccardJoin, compute_posterior
from visadocket.llm.tables import read_corpus_table
from visadocket.llm.tiles import seat_in_tiles


def compute_expected_clusters(rows, threshold="0.8"):
    def get_shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingles = {key: get_shingles(text) for key, text in rows}
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    links = [
        (a, b)
        for (a, b), n in overlaps.items()
        if Fraction(n, len(shingles[a]) + len(shingles[b]) - n) >= Fraction(threshold)
    ]
    summary = summarize_links(shingles, links)
    return sorted(
        (key, root, count, key == root) for key, (count, root) in summary.items()
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def assign_test_blocks(spark, buckets, core_below, **options):
    """Return the tile assignments and core links for nodes that each fill a tenth of a block."""
    rows = [
        (node, 2, 0.1, list(node_buckets)) for node, node_buckets in buckets.items()
    ]
    nodes_df = spark.createDataFrame(rows, ["node", "copies", "load", "buckets"])
    results = seat_in_tiles(
        nodes_df,
        lambda df: df,
        lambda block, _: block["node"].to_numpy() < core_below,
        **options,
    )
    return list(map(tuples, results))


def test_hot_bucket_core_is_compared_only_with_non_core_nodes(spark):
    assignments, core_links = assign_test_blocks(
        spark, dict.fromkeys(range(3003), [1, 2]), core_below=3000
    )
    assert core_links == [(node, 2 * 2999, 0) for node in range(3000)]
    assert [node for node, *_ in assignments if node < 3000] == list(range(3000))


def test_splitting_hot_bucket_block_lists_preserves_tile_assignments(spark):
    buckets = {node: [1, 2 + node % 3] for node in range(200)}
    unsplit = assign_test_blocks(spark, buckets, core_below=170)
    assert (
        assign_test_blocks(spark, buckets, core_below=170, blocks_per_list=8) == unsplit
    )
    assert len(unsplit[0]) > len(buckets)


def test_each_candidate_pair_is_compared_in_exactly_one_small_tile(spark):
    rng = random.Random(0)
    buckets = {
        n: {0 if n % 3 == 0 else -n, *rng.sample(range(1, 900), 2)} for n in range(300)
    }
    tiles = defaultdict(list)
    for node, block, *tile in assign_test_blocks(spark, buckets, core_below=0)[0]:
        tiles[tuple(tile)].append((node, block))
    pair_counts = Counter(
        (a, b)
        for (low, high), members in tiles.items()
        for (a, block_a), (b, block_b) in combinations(sorted(members), 2)
        if low == high or block_a != block_b
    )
    assert all(
        pair_counts[a, b] == 1
        for a, b in combinations(buckets, 2)
        if buckets[a] & buckets[b]
    )
    assert max(map(len, tiles.values())) <= 40


@pytest.mark.parametrize("limit", [0, 10**7])
def test_jaccard_links_and_clusters_match_brute_force(spark, limit):
    words = generate_text(1, 400).split()
    boilerplate = generate_text(2, 80)
    huge = generate_text(3, 350_000)
    texts = [
        apply_random_edits(generate_text(0, 150), seed, seed % 4) for seed in range(60)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(generate_text(4, 104).split()[:size]) for size in (104, 84, 83)]
    texts += [f"{boilerplate} {generate_text(seed, 25)}" for seed in range(10, 40)]
    texts += [None, "", " \n", "one two", "ONE\ttwo ", "two one", huge, f"{huge} more"]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    with override_broadcast_limit(spark, limit):
        clusters_df = JaccardJoin(block_docs=12).classes(
            fail_first_task_attempt(make_documents_df(spark, rows))
        )
        assert tuples(clusters_df) == compute_expected_clusters(rows)


@pytest.mark.parametrize("threshold", ["0.4", "0.9"])
def test_jaccard_join_finds_all_links_at_custom_thresholds(spark, threshold):
    texts = [
        generate_text(seed, 104).split()[:size]
        for seed in range(20)
        for size in (104, 94, 44, 43)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    clusters_df = JaccardJoin(float(threshold)).classes(make_documents_df(spark, rows))
    assert tuples(clusters_df) == compute_expected_clusters(rows, threshold)


def test_lower_thresholds_use_fewer_rows_per_band():
    assert [
        JaccardJoin(threshold).band_rows for threshold in (1, 0.9, 0.8, 0.7, 0.4)
    ] == [360, 9, 6, 4, 2]
    for invalid_threshold in (0, 0.01, 1.5):
        with pytest.raises(ValueError, match="threshold"):
            JaccardJoin(invalid_threshold)


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    text = generate_text(0, 200)
    rows = [
        (5, text),
        (5, text),
        (7, apply_random_edits(text, 0, 1)),
        (7, text),
        (8, "x"),
        (9, "a"),
        (9, "b"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, text), (None, text)])
    deduped_df = JaccardJoin().drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert tuples(deduped_df, "doc_id", "id") == [
        (key, "id") for key in (None, None, 5, 8, 9)
    ]


def test_posterior_matches_beta_distribution_tail():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**25 * (1 - similarity) ** 15
    tail = density[similarity >= 0.8].sum() / density.sum()
    assert compute_posterior(25, 40, 0.8) == pytest.approx(tail, rel=1e-3)
    for compared, min_matches in JaccardJoin().fewest_matches.items():
        assert (
            compute_posterior(min_matches - 1, compared, 0.8)
            < 1e-9
            <= compute_posterior(min_matches, compared, 0.8)
        )


def test_sample_clusters_match_brute_force(spark, tiny_dir):
    rows = tuples(read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text")
    assert tuples(queries.near_copies(spark, tiny_dir)) == compute_expected_clusters(
        rows
    )


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    return with_conflicting_columns(df)


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= unit * (unit @ orthogonal)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_list_decoding_returns_exactly_the_matching_filters():
    codes = ProductCodes(dimension=64, parts=3, words=9, threshold=0.3, codes=2, seed=0)
    codebooks = codes.codebooks()
    directions = np.array(
        [list(map(sum, product(*code))) for code in codebooks]
    ).swapaxes(0, 1)
    unit_vectors = np.linalg.qr(np.random.default_rng(0).standard_normal((64, 64))).Q
    expected = [
        np.flatnonzero(directions @ vector >= 0.3).tolist() for vector in unit_vectors
    ]
    assert (
        list(
            map(
                sorted, codes.list_decode(unit_vectors, codebooks).to_list().to_pylist()
            )
        )
        == expected
    )
    assert np.linalg.norm(directions, axis=2) == pytest.approx(1, abs=1e-5)


def test_vector_links_match_brute_force_near_threshold(spark):
    rng = np.random.default_rng(0)
    centers = rng.standard_normal((150, 64))
    points = [
        make_vector_at_cosine(rng, c, cosine)
        for c in centers
        for cosine in (1, 0.9501, 0.9499)
    ]
    points += [
        5 * make_vector_at_cosine(rng, centers[0], c) for c in [0.975, 0.997] * 60
    ]
    points += [centers[1]] * 30
    unit_vectors = np.array(points) / np.linalg.norm(points, axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    summary = summarize_links(range(len(points)), links)
    embeddings_df = make_embeddings_df(
        spark, list(enumerate(point.tolist() for point in points))
    )
    assert tuples(
        find_near_duplicate_vectors(
            fail_first_task_attempt(embeddings_df), block_vectors=25
        )
    ) == sorted(
        (key, count, root, key == root) for key, (count, root) in summary.items()
    )


def test_invalid_and_dissimilar_vectors_have_no_links(spark):
    invalid = 2 * [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    similar = [
        (20, [1e300, 2e300]),
        (21, [1e-300, 2e-300]),
        (22, [1.0, 2.1]),
        (22, [1.0, 2.1]),
    ]
    unmatched = [
        (None, [1.0, 2.1]),
        *enumerate(invalid),
        (30, [1.0, 2.0, 0.0]),
        (31, [-1.0, -2.0]),
    ]
    actual = tuples(
        find_near_duplicate_vectors(make_embeddings_df(spark, similar + unmatched))
    )
    assert [row for row in actual if row[1]] == [
        (key, 2, 20, key == 20) for key in (20, 21, 22)
    ]
    assert [row for row in actual if not row[1]] == [
        (key, 0, key, True) for key, _ in unmatched
    ]


def test_vectors_of_different_dimensions_do_not_match_within_a_bucket(
    spark, monkeypatch
):
    monkeypatch.setattr(
        embedding_dedup,
        "seat_in_tiles",
        lambda nodes_df, *args: seat_in_tiles(
            nodes_df.withColumn("buckets", F.lit([0])), *args
        ),
    )
    rows = [(key, [1.0, key / 1000, 0.0][: 2 + key % 2]) for key in range(40)]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, rows), block_vectors=8
    )
    assert tuples(result_df) == [(key, 19, key % 2, key < 2) for key in range(40)]


def test_empty_input_produces_no_clusters(spark):
    assert JaccardJoin().classes(make_documents_df(spark, [])).isEmpty()
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()
