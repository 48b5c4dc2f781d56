"""Near-duplicate vectors against all pairs."""

import numpy as np

from snapwright.llm.embeddings import MAX_ROTATIONS, fit_tables, near_duplicate_vectors


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("snapwright.llm.embeddings.BLOCK", 40)
    rng = np.random.default_rng(3)
    rows = list(rng.standard_normal((900, 32)))
    for i in range(60):  # neighbours on both sides of the threshold
        rows += list(rows[i] + rng.standard_normal((3, 32)) * rng.uniform(0, 0.5))
    rows += [rows[0]] * 100  # many copies of one vector
    data = [(i, list(map(float, r)), "x") for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] + [1.0] * 31, [float("inf")] * 32]
    data += [(5000 + i, v, "x") for i, v in enumerate(odd + odd)]
    found = near_duplicate_vectors(spark.createDataFrame(data, "vec_id bigint, embedding array<double>, n_links string")).toPandas().set_index("vec_id")
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    own = found.n_links.loc[: len(rows) - 1].sort_index().to_numpy()
    assert (own <= near.sum(axis=1)).all() and own.sum() >= 0.995 * near.sum()
    root = np.arange(len(rows))
    for _ in range(20):
        root = np.minimum(root, np.where(near, root[None], len(rows)).min(axis=1))
    assert (found.component_id.loc[: len(rows) - 1].sort_index().to_numpy() == root).mean() > 0.995
    assert (found.loc[5000:].n_links == 0).all() and found.loc[5000:].kept.all() and len(found) == len(data)


def test_tables_without_any_usable_vector(spark):
    frame = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id bigint, embedding array<double>")
    assert [r.n_links for r in near_duplicate_vectors(frame).collect()] == [0, 0]
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def links(spark, vectors):
    frame = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>")
    return sorted((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect())


def test_samples_without_spread(spark):
    assert links(spark, [(7, [1.0, 2.0])]) == [(7, 0, 7)]
    assert links(spark, [(i, [1.0, 2.0, 3.0]) for i in range(50)]) == [(i, 49, 0) for i in range(50)]


def test_vectors_of_two_lengths_and_repeated_ids(spark):
    assert links(spark, [(1, [1.0, 0.0, 0.0]), (2, [2.0]), (3, [0.0, 1.0]), (4, [])]) == [(1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 0, 4)]
    assert links(spark, [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])]) == [(1, 2, 1), (1, 2, 1), (2, 0, 2)]


def test_the_search_for_rotations_ends():
    line = np.stack([np.linspace(0.1, 1, 500), np.ones(500)], axis=1)
    for sample in (np.eye(1, 64), np.eye(2, 64), np.repeat(np.eye(1, 64), 500, axis=0), line):
        tables = fit_tables(sample / np.linalg.norm(sample, axis=1, keepdims=True), 10**7)
        assert len(tables.rotations) < MAX_ROTATIONS
