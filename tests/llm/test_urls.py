from salesgeo.llm import urls


def test_rules_and_templates(spark):
    # All hosts are made up.
    pages = [f"https://good.test/blog/{i}" for i in range(60)] + [f"https://good.test/casino/{i}" for i in range(60)]
    odd = [None, "", "no host", "x://A.Example.NET/en/1?q", "x://example.net/de", "http://net", "http://net/", "http://planet/", "a://b.org/fr/x#y"]
    table = spark.createDataFrame(list(enumerate(pages + odd)), "page_id long, url string")
    labels = spark.createDataFrame([(u, "casino" in u) for u in pages[::2]] + [(None, True)], "url string, bad boolean")
    found = {r["page_id"]: r for r in urls.judge_urls(table, labels).collect()}
    assert [found[i]["verdict"] for i in range(120)] == ["allow"] * 60 + ["block"] * 60
    assert found[0]["template"] == "/blog/*"
    got = [(found[120 + i]["host"], found[120 + i]["path"], found[120 + i]["rule"]) for i in range(len(odd))]
    assert got == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de", "net/"),
        ("net", "", None), ("net", "/", "net/"), ("planet", "/", None), ("b.org", "/fr/x", "org/fr/"),
    ]
    assert urls.judge_urls(table.limit(0), labels.limit(0)).count() == 0


def test_small_and_deep_bad_sections_are_told_apart(spark):
    # All hosts are made up.
    small = [f"https://big.test/s{k}/{i}" for k in range(60) for i in range(30)]
    deep = [f"https://deep.test/a/b/c/d/{kind}/{i}" for kind in ("news", "casino") for i in range(40)]
    rare = [f"https://ids.test/{k}/{k}x{i}" for k in range(100) for i in range(12)]
    bad = [u for u in small + deep + rare if "/s7/" in u or "casino" in u or "ids.test/7/" in u]
    table = spark.createDataFrame(list(enumerate(small + deep + rare)), "page_id long, url string")
    labels = spark.createDataFrame([(u, u in bad) for u in small + deep + rare], "url string, bad boolean")
    found = urls.judge_urls(table, labels).collect()
    assert {(small + deep + rare)[r["page_id"]] for r in found if r["verdict"] == "block"} == set(bad)
    assert {r["template"] for r in found if r["host"] == "ids.test"} == {"/*/*", "/7/*"}
