"""Communities of creators: planted groups, and the best of all divisions of small graphs.

All creators and users are made up for these tests.
"""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from audiscope.operators import communities
from audiscope.operators.communities import creator_communities

ROWS = "creator_name string, userid bigint"


def divisions(items: list):
    """Every way to divide ``items`` into groups, as a dict from item to group number."""
    if not items:
        yield {}
        return
    for rest in divisions(items[1:]):
        for group in range(max(rest.values(), default=-1) + 2):
            yield {items[0]: group, **rest}


def modularity(visits: dict[int, set[str]], group: dict[str, int]) -> float:
    links: dict[tuple[str, str], float] = {}
    for creators in visits.values():
        for pair in combinations(sorted(creators), 2):
            links[pair] = links.get(pair, 0) + 1 / (len(creators) - 1)
    total, result = sum(links.values()), 0.0
    for community in set(group.values()):
        inner = sum(w for (a, b), w in links.items() if group[a] == group[b] == community)
        degree = sum(w * ((group[a] == community) + (group[b] == community)) for (a, b), w in links.items())
        result += inner / total - (degree / (2 * total)) ** 2
    return result


def test_planted_groups_are_found(spark):
    draw = random.Random(3)
    rows = [(f"{topic}{draw.randrange(12)}", user) for user in range(240) for topic in [("cats", "dogs", "fish")[user % 3]]
            for _ in range(4)]
    rows += [("alone", 1000), (None, 1), ("no owner", 5000)]
    got = creator_communities(spark.createDataFrame(rows + rows[:50], ROWS),
                              spark.createDataFrame([(u,) for u in [*range(240), 1000, 1000]], "userid bigint")).collect()
    groups: dict[int, set[str]] = {}
    for r in got:
        groups.setdefault(r.community, set()).add(r.creator_name.rstrip("0123456789"))
    assert sorted(map(sorted, groups.values())) == [["alone"], ["cats"], ["dogs"], ["fish"]]
    fans = {name: len({u for c, u in rows if c == name}) for name, _ in rows if name not in (None, "no owner")}
    assert {r.creator_name: r.n_owners for r in got} == fans


@pytest.mark.parametrize("seed", [1, 2])
def test_no_division_of_a_small_graph_is_clearly_better(spark, seed):
    draw = random.Random(seed)
    names = [f"c{seed}-{i}" for i in range(7)]
    visits = {u: set(draw.sample(names[:4] if u % 2 else names[3:], draw.randint(1, 3))) for u in range(14)}
    rows = [(c, u) for u, creators in visits.items() for c in creators]
    df = spark.createDataFrame(rows, ROWS)
    got = {r.creator_name: r.community for r in creator_communities(df, df).collect()}
    assert modularity(visits, got) >= max(modularity(visits, d) for d in divisions(sorted(got))) - 0.02


def test_no_owners_give_no_rows(spark):
    empty = spark.createDataFrame([], ROWS)
    assert creator_communities(empty, empty).count() == 0


def test_moves_do_not_shuffle_names(spark, monkeypatch):
    seen, shared = set(), communities._shared

    def watched(visits, places, *by):
        seen.update(visits.columns, places.columns)
        return shared(visits, places, *by)

    monkeypatch.setattr(communities, "_shared", watched)
    df = spark.createDataFrame([(name, user) for user in range(3) for name in ("a", "b")], ROWS)
    assert len({r.community for r in creator_communities(df, df).collect()}) == 1
    assert seen and "creator_name" not in seen
