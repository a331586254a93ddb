"""Approximate neighbours against brute force, shared items and recommendations of new hosts."""

from __future__ import annotations

import numpy as np
import pytest

from visitlens import runs
from visitlens.sources import load_inputs

K = 20


def test_factor_neighbours_share_more_hosts_than_random_users(spark, sf_mid):
    near = runs.factor_neighbours(spark, sf_mid).checkpoint()
    assert near.columns == ["user_id", "neighbour_id", "rank", "similarity", "host_overlap"]
    hosts = {}
    for r in load_inputs(spark, sf_mid)["visits"].where("url_host IS NOT NULL").select("user_id", "url_host").distinct().collect():
        hosts.setdefault(r["user_id"], set()).add(r["url_host"])
    rows = near.collect()
    for r in rows[::97]:
        a, b = hosts[r["user_id"]], hosts[r["neighbour_id"]]
        assert r["host_overlap"] == pytest.approx(len(a & b) / len(a | b))
    rng, users = np.random.default_rng(1), sorted(hosts)
    random_pairs = [(hosts[users[a]], hosts[users[b]]) for a, b in rng.integers(0, len(users), (3000, 2)) if a != b]
    assert np.mean([r["host_overlap"] for r in rows]) > np.mean([len(a & b) / len(a | b) for a, b in random_pairs])
