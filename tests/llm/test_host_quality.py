"""Host verdicts against the beta prior worked out by hand. All texts are made up for the test."""

from __future__ import annotations

import pytest

from trackframe.llm.host_quality import judge_hosts

GOOD = "twelve quite different words make up this short and harmless little text"
#: Host, documents and how many of them are too short to pass.
HOSTS = [("bad.example", 40, 36), ("good.example", 60, 3), ("fair.example", 30, 9), ("tiny.example", 2, 1), (None, 5, 0)]


def test_hosts_are_judged_by_shrunken_rates(spark):
    rows = [(100 * h + i, "too short" if i < failed else GOOD, host) for h, (host, n, failed) in enumerate(HOSTS) for i in range(n)]
    found = {r.doc_id: r for r in judge_hosts(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)).collect()}

    rates = [failed / n for _, n, failed in HOSTS]
    mean = sum(f for *_, f in HOSTS) / sum(n for _, n, _ in HOSTS)
    average = sum(rates) / len(rates)
    spread = sum((r - average) ** 2 for r in rates) / len(rates)
    between = spread - mean * (1 - mean) * sum(1 / n for _, n, _ in HOSTS) / len(HOSTS)
    total = max(mean * (1 - mean) / max(between, 1e-6) - 1, 1.0)
    alpha, beta = mean * total, (1 - mean) * total
    assert len(found) == len(rows)
    for h, (_, n, failed) in enumerate(HOSTS):
        rate = (failed + alpha) / (n + alpha + beta)
        for i in range(n):
            r = found[100 * h + i]
            assert r.base_failed == r.failed == (i < failed)
            assert r.host_rate == pytest.approx(rate)
            assert r.kept == (i >= failed and rate <= 0.5)
    # A sound text goes with its bad host; one short page does not condemn a small host.
    assert not found[39].failed and not found[39].kept
    assert found[301].kept and found[301].host_rate < 0.5
