from marquee.operators.components import connected_components


def labels(spark, edges):
    return {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}


def test_chains_stars_loops_and_repeats(spark):
    edges = [(i, i + 1) for i in range(10, 300)] + [(500, i) for i in range(501, 600)] + [(9, 9), (700, 701), (701, 700)]
    expected = {i: 10 for i in range(10, 301)} | {i: 500 for i in range(500, 600)} | {700: 700, 701: 700}
    assert labels(spark, edges) == expected


def test_no_edges(spark):
    assert labels(spark, []) == {}
