"""Manifest, periodic runs and address filters on small made-up rows, odd ones included."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from earlysignal.llm import manifest, periodic_runs, url_filters


def runs_by_brute_force(words, repeats, least):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least, repeats * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


@pytest.mark.parametrize("repeats, least", [(2, 2), (3, 1), (4, 6)])
def test_runs_equal_brute_force(spark, repeats, least):
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(list("ab"), n)) for n in range(60)] + [" ".join(rng.choice(list("abc"), 200)) for _ in range(40)]
    for _ in range(40):
        part = list(rng.choice(list("abcdefgh"), rng.integers(1, 60)))
        texts.append(" ".join(["x", *(part * 6)[: rng.integers(1, 6 * len(part))], "\n", *part]))
    rows = [*enumerate(texts), (None, "a a a a a a a"), (7, texts[7]), (1000, None), (1001, " \n ")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("runs", F.lit("older"))
    got = periodic_runs.periodic_runs(docs, repeats=repeats, least=least).collect()
    assert len(got) == len(rows)
    own = {r.doc_id: r for r in got}
    for key, text in rows:
        words = (text or "").split()
        expected = runs_by_brute_force(words, repeats, least)
        assert [tuple(r) for r in own[key].runs] == expected
        gone = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert own[key].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def test_a_long_text_of_one_word_has_one_run(spark):
    docs = spark.createDataFrame([(1, "so " * 300_000)], "doc_id long, text string")
    found = periodic_runs.periodic_runs(docs).first()
    assert [tuple(r) for r in found.runs] == [(0, 300_000, 1)] and found.collapsed == "so"


@pytest.mark.parametrize("size", [0, 1, 2, 16, 17, 256, 257, 4096 + 3])
def test_every_row_has_a_proof(spark, size):
    """One group of each size, beside a small one and one without a name."""
    rows = spark.range(size).select(F.lit("large").alias("part"), (F.col("id") % 50_000).alias("n"))
    rows = rows.unionByName(spark.createDataFrame([("small", 1), ("small", 1), (None, None), (None, 5)] if size else [], "part string, n long"))
    rows = rows.withColumn("leaf", manifest.digest("part", "n")).withColumn("root", F.lit("older")).withColumn("order", F.lit(0))
    found = manifest.merkle_proofs(rows, "part", "n").cache()
    assert found.count() == rows.count()
    assert found.filter(manifest.root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert found.select("root").distinct().count() == (1 if size else 0)
    if size:
        nodes = [hashlib.sha256(f"5:large{len(str(k))}:{k}".encode()).hexdigest() for k in range(size)]
        while len(nodes) > 1:
            nodes = [hashlib.sha256("".join(nodes[k : k + 16]).encode()).hexdigest() for k in range(0, len(nodes), 16)]
        assert {r.subroot for r in found.filter("part = 'large'").select("subroot").distinct().collect()} == {nodes[0]}


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = spark.range(300).select(F.lit("a").alias("part"), "id").withColumn("leaf", manifest.digest("id"))
    found = manifest.merkle_proofs(rows, "part", "id")
    assert found.filter(manifest.root_from_proof(manifest.digest(F.col("id") + 1), F.col("proof")) == F.col("root")).count() == 0


def test_stated_rules_hosts_and_paths(spark):
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    # Made-up addresses with the host, path and rule each should have.
    cases = [
        ("https://WWW.Example.NET/en/A?x=1#y", "www.example.net", "/en/A", "example.net/en/"),
        ("http://example.net/de/", "example.net", "/de/", "net/"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/"),
        ("http://planet/", "planet", "/", None),
        ("http://a.net", "a.net", "", None),
        ("http://a.org?u=http://b.net/", "a.org", "", None),
        ("a.org/fr/1", "", "", None),
        ("x://a.org/fr/É\n1", "a.org", "/fr/É\n1", "org/fr/"),
        ("", "", "", None),
        (None, "", "", None),
    ]
    pages = spark.createDataFrame([(k, c[0], "x") for k, c in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in url_filters.judge_urls(pages, rules).collect()}
    for k, (_, host, path, rule) in enumerate(cases):
        assert (found[k].host, found[k].path, found[k].rule) == (host, path, rule)
        assert found[k].verdict == (rules[rule] if rule else "allow")
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


def test_rules_are_mined_from_combinations(spark):
    """Only ``win`` and ``casino`` together are bad; long addresses from one template are a third of all rows."""
    tail = "/" + "/".join(f"part{chr(97 + k)}" for k in range(26))
    rows = []
    for k in range(1200):
        words = ["win/casino", "win/cards", "news/casino", "news/cards"][k % 4]
        rows.append((k, f"http://s.example/{words}{tail if k % 3 == 0 else ''}", k % 4 == 0))
    labelled = spark.createDataFrame(rows, "id long, url string, blocked boolean").withColumn("tokens", url_filters.url_tokens(F.col("url")))
    rules = url_filters.mine_rules(labelled, "id")
    assert [str(r) for r in rules] == ["path:casino path:win"] and rules[0].confidence == 1
    found = labelled.withColumn("rule", url_filters.matching_rule(F.col("tokens"), rules))
    assert found.filter(F.col("rule").isNotNull() != F.col("blocked")).count() == 0
