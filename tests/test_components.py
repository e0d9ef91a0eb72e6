"""Connected components: right groups from plans that don't repeat joins."""

from __future__ import annotations

from strata.operators import components
from strata.operators.components import connected_components


def _components(spark, monkeypatch, links):
    """Found components by node, and how many joins each stored table took."""
    joins, store = [], components.write_and_read

    def counted(spark, df, path):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return store(spark, df, path)

    monkeypatch.setattr(components, "write_and_read", counted)
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long"))
    return {row.node: row.component for row in found.collect()}, joins


def test_chains_are_shortened_without_repeated_joins(spark, monkeypatch):
    chain = [(n, n + 1) for n in range(1, 9)] + [(20, 22), (21, 22), (30, 30)]
    found, joins = _components(spark, monkeypatch, chain)
    assert found == {n: 1 for n in range(1, 10)} | {20: 20, 21: 20, 22: 20}
    assert len(joins) > 1 and max(joins) <= 3


def test_links_to_the_smallest_node_need_no_join(spark, monkeypatch):
    found, joins = _components(spark, monkeypatch, [(5, 1), (1, 7), (7, 1), (9, 8)])
    assert found == {1: 1, 5: 1, 7: 1, 8: 8, 9: 8}
    assert joins == [0]
