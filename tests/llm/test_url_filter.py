from vaultkit.llm import url_filter


def test_rules_and_aliases(spark):
    rows = [
        (1, "http://a.example.com/en/1?x", None, ("a.example.com", "/en/1", "example.com/en/", "block")),
        (2, "HTTPS://WWW.Example.COM/en/1#top", "", ("www.example.com", "/en/1", "www.example.com/en/", "allow")),
        (3, "http://x.net/fr/", "", ("x.net", "/fr/", "net/fr/", "block")),
        (4, "http://other.com", "", ("other.com", "", None, "allow")),
        (5, "http://notexample.com/en/", "", ("notexample.com", "/en/", "com/", "allow")),
        (6, None, None, ("", "", None, "allow")),
        (7, "no scheme", "", ("", "", None, "allow")),
        # Aliases in a chain: the last one's address is blocked.
        (8, "http://a.org/1", "<link rel='canonical' href='http://b.org/1'>", ("a.org", "/1", None, "block")),
        (9, "http://b.org/1", "<meta http-equiv=\"refresh\" content=\"0; url=http://y.net/es/2\">", ("b.org", "/1", None, "block")),
        # An allowed address in the group takes precedence over a blocked one.
        (10, "http://c.org/1", "<LINK href=\"http://z.net/es/2\" rel=\"canonical\"><link rel=canonical href=http://ok.com/>", ("c.org", "/1", None, "allow")),
        (10, "http://c.org/1", "", ("c.org", "/1", None, "allow")),
        (11, "http://ü.org/é\n/x?://y", "", ("ü.org", "/é\n/x", None, "allow")),
    ]
    pages = spark.createDataFrame([(i, u, h, 5) for i, u, h, _ in rows], "page_id long, url string, html string, node int")
    got = sorted(((r.page_id, (r.host, r.path, r.rule, r.verdict)) for r in url_filter.judge(pages).collect()), key=str)
    assert got == sorted(((i, e) for i, _, _, e in rows), key=str)
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_relative_and_encoded_aliases(spark):
    rows = [
        (1, "http://x.net/1", "<meta http-equiv='refresh' content='0; url=/es/2'>", "block"),
        (2, "http://a.org/1", "<link rel=canonical href='http://b.org/?a=1&amp;region=2'>", "block"),
        (3, "http://b.org/?a=1&region=2", "<link rel=canonical href=//y.net/fr/>", "block"),
        (4, "http://c.org/d/1", "<base href='http://z.net/es/'><link rel=canonical href=3>", "block"),
        (5, "http://e.org/d/1", "<link rel=canonical href='../2?a=1&region=2'>", "block"),
        (6, "http://e.org/2?a=1&region=2", "<link rel=canonical href='http&#58;//y.net/es/5'>", "block"),
        (7, "http://f.org/1", "<link rel=canonical href='//[f'>", "allow"),
        (8, None, "<link rel=canonical href='/es/2'>", "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.judge(pages).collect()} == {r[0]: r[3] for r in rows}
