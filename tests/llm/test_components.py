import random

from cardwise.llm.components import connected_components


def roots_by_hand(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        x, y = find(a), find(b)
        parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in parent}


def test_paths_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(50)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    links = [x for x in links if x[0] != x[1]]
    df = spark.createDataFrame([*links, links[0], (7, 7), (None, 3)], "left long, right long")
    got = connected_components(df).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.root for r in got} == roots_by_hand(links)
    assert connected_components(df.limit(0)).count() == 0
