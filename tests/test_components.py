"""Connected components of long chains, stars and loops."""

from __future__ import annotations

from failsight.operators.components import connected_components


def test_long_chain_and_star(spark):
    chain = [(i * 7919 % 2003, (i + 1) * 7919 % 2003) for i in range(2000)]
    star = [(5000, 5000 + i) for i in range(1, 50)]
    links = spark.createDataFrame([*chain, *star, (9000, 9000), (9001, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    ends = {n for pair in chain for n in pair}
    assert found == {n: min(ends) for n in ends} | {5000 + i: 5000 for i in range(50)} | {9000: 9000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
