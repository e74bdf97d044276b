"""Host reputation against a plain loop, and registered domains."""

import random
from collections import defaultdict

import pytest

from covisit.llm.reputation import DEVIATIONS, host_reputation, judge_pages, registered_domains
from covisit.session import work_dir

HOSTS = {"a.co.uk": ("co.uk", "a.co.uk"), "x.y.a.co.uk": ("co.uk", "a.co.uk"), "co.uk": ("co.uk", "co.uk"), "www.a.com": ("com", "a.com"),
         "co.com": ("com", "co.com"), "com": ("com", "com"), "": ("", ""), "localhost": ("localhost", "localhost"), "a.b.blog.example": ("example", "blog.example")}


def plain_reputation(outcomes, domain_of):
    """host -> (rate, lower bound), by the definition: suffixes, domains, then hosts, each shrunk to its parent's rate."""
    n, bad = defaultdict(int), defaultdict(int)
    for host, label in outcomes:
        suffix, domain = domain_of(host)
        for key in (("all",), ("all", suffix), ("all", suffix, domain), ("all", suffix, domain, host)):
            n[key] += label is not None
            bad[key] += bool(label)
    rate = {("all",): (bad["all",] + 1) / (n["all",] + 2)}
    for depth in (2, 3, 4):
        level = [k for k in n if len(k) == depth]
        excess = scale = 0
        for parent in {k[:-1] for k in level}:
            members = [k for k in level if k[:-1] == parent and n[k]]
            if members:
                total = sum(n[k] for k in members)
                p = sum(bad[k] for k in members) / total
                excess += sum(n[k] * (bad[k] / n[k] - p) ** 2 for k in members) - (len(members) - 1) * p * (1 - p)
                scale += (total - sum(n[k] ** 2 for k in members) / total - len(members) + 1) * p * (1 - p)
        rho = min(0.5, max(0.01, excess / scale)) if abs(scale) > 1e-12 else 0.5
        strength = 1 / rho - 1
        rate |= {k: (bad[k] + strength * rate[k[:-1]]) / (n[k] + strength) for k in level}
    return {k[3]: (rate[k], max(0, rate[k] - DEVIATIONS * (rate[k] * (1 - rate[k]) / (n[k] + strength + 1)) ** 0.5)) for k in n if len(k) == 4}


def some_outcomes():
    rng = random.Random(5)
    hosts = [f"{h}{d}.{s}" for s in ("com", "org", "co.uk") for d in "abcd" for h in ("", "www.", "m.")]
    badness = {h: rng.choice([0.02, 0.1, 0.95]) for h in hosts}
    return [(h, rng.choice([None, rng.random() < badness[h], rng.random() < badness[h]])) for h in rng.choices(hosts, k=900)] + [("", None)]


def split_host(host):
    suffix = "co.uk" if host.endswith("co.uk") else host.split(".")[-1]
    return suffix, ".".join(host.split(".")[-suffix.count(".") - 2:])


def test_suffixes_and_domains(spark):
    hosts = spark.createDataFrame([(h,) for h in HOSTS], "host string")
    assert {r.host: (r.suffix, r.domain) for r in registered_domains(hosts).collect()} == HOSTS
    listed = spark.createDataFrame([("com",), ("uk",), ("co.uk",), ("co.uk",), ("blog.example",)], "suffix string")
    found = {r.host: (r.suffix, r.domain) for r in registered_domains(hosts, listed).collect()}
    assert found == HOSTS | {"a.b.blog.example": ("blog.example", "b.blog.example")}


def test_rates_equal_a_plain_loop(spark):
    outcomes = some_outcomes()
    found = {r.host: (r.rate, r.lower_bound) for r in host_reputation(spark.createDataFrame(outcomes, "host string, bad boolean")).collect()}
    expected = plain_reputation(outcomes, split_host)
    assert found.keys() == expected.keys()
    assert all(found[h] == pytest.approx(expected[h]) for h in found)


def test_names_under_a_shared_suffix_are_judged_apart(spark):
    rows = [("a.co.uk", True)] * 30 + [("b.co.uk", None)] + [(f"s{i}.co.uk", False) for i in range(30)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert found["a.co.uk"].lower_bound > 0.5 > found["b.co.uk"].lower_bound
    assert host_reputation(spark.createDataFrame([], "host string, bad boolean")).count() == 0


def test_verdicts_equal_a_plain_loop(spark):
    outcomes, root = some_outcomes(), work_dir(spark, "pages_test")
    pages = [(i, f"http://{host.upper()}/x?y") for i, (host, _) in enumerate(outcomes)] + [(None, None), (5000, "http://b.net/es/1"), (5001, "no url")]
    labels = [(i, int(bad), None) for i, (_, bad) in enumerate(outcomes) if bad is not None] + [(None, 1, 0), (0, None, None)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{root}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    first = outcomes[0][0], bool(outcomes[0][1])  # its second label, without values, is a good outcome
    known = plain_reputation([first, *outcomes[1:], ("", None), ("b.net", None), ("", None)], split_host)
    found = {r.page_id: r for r in judge_pages(spark, root).collect()}
    assert len(found) == len(pages) and found[5000].verdict == "block" and found[5000].rule == "net/es/"
    for i, (host, _) in enumerate(outcomes):
        com = host.endswith(".com")
        assert (found[i].host, found[i].path, found[i].rule) == (host, "/x", "com/" if com else None)
        assert found[i].verdict == ("block" if not com and known[host][1] > 0.5 else "allow")
    assert {"block", "allow"} == {found[i].verdict for i, (h, _) in enumerate(outcomes) if not h.endswith(".com")}
