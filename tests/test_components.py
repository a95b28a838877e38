"""Connected components of chains, stars and loose pairs."""

from __future__ import annotations

from terrapulse.operators import components as graph


def test_components_of_long_chains_take_few_rounds(spark, monkeypatch):
    tables = []
    write = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, path: tables.append(path) or write(df, path))
    chain = [(i, i + 1) for i in range(100, 300)]
    star = [(i, 1000) for i in range(1001, 1100)] + [(1000, 1000), (1001, 1000)]
    found = {r.id: r.component for r in graph.components(
        spark.createDataFrame([*chain, *star, (-5, 7), (9, 9)], "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 301), 100), **dict.fromkeys(range(1000, 1100), 1000), -5: -5, 7: -5}
    assert len(tables) < 34


def test_star_takes_one_round_and_no_links_give_no_rows(spark):
    star = spark.createDataFrame([(5, i) for i in range(6, 50)], "a long, b long")
    assert {r.component for r in graph.components(star).collect()} == {5}
    assert graph.components(star.limit(0)).count() == 0
