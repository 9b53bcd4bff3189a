import hashlib

import numpy as np
import pytest

from cardwise.llm.clustering import Centroids, cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, clusters, rounds):
    """Every vector against every centroid, in Python's integers."""
    points = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    start = sorted(points, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in start]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(p, c, strict=True)), k) for k, c in enumerate(centroids)) for i, p in points.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [points[i] for i, (_, at) in found.items() if at == k]
            if own:
                centroids[k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    return {i: (k, d) for i, (d, k) in assign().items()}, centroids


@pytest.mark.parametrize(("spread", "clusters"), [(0.05, 7), (1.0, 12), (0.0, 5), (1.0, 1)])
def test_equals_comparing_all(spark, spread, clusters):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 4))
    rows = [(i, (centres[i % 6] + spread * rng.standard_normal(4)).tolist()) for i in range(400)]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf"), 0.0, 0.0, 0.0]), (905, [])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], SCHEMA).repartition(5)
    assigned, centroids = cluster_vectors(frame, clusters, rounds=4, dimension=4)
    expected, last = plain_clusters(rows, clusters, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert centroids.tolist() == last


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [1.0, 0.0], "a"), (3, [1e300, -1e300], "a")], SCHEMA)
    assigned, centroids = cluster_vectors(few, 5, dimension=2)
    found = {r.vec_id: r.cluster for r in assigned.collect()}
    assert len(centroids) == 3 and found[1] == found[2] != found[3]
    assigned, centroids = cluster_vectors(few.where("false"), 5, dimension=2)
    assert assigned.columns == ["vec_id", "cluster", "distance"] and assigned.count() == 0 and not len(centroids)


def test_ties_go_to_the_smaller_number():
    centroids = Centroids(np.array([[0, 0], [4, 0], [0, 4], [4, 4]]))
    middle = np.array([[2, 2]] * 3)
    first, _, d1, d2 = centroids.two_nearest(middle, np.array([3, 1, 2]), np.array([2, 3, 1]))
    assert first.tolist() == [0, 0, 0] and d1.tolist() == d2.tolist() == [8, 8, 8]
