"""Url rules on addresses that pages only link to; all pages are made up for the tests."""

from paysentry.llm.url_rules import judge_urls


def test_rules_hold_for_link_targets(spark):
    pages = [("http://a.net/x", "<meta http-equiv=refresh content='0; url=http://shop.com/de/1'>", "block"),
             ("http://shop.com/en/x", "<link rel=canonical href=/de/x>", "block"),
             ("http://shop.com/a/b", "<meta http-equiv='refresh' content='0;url=../de/y'>", "block"),
             ("http://shop.com", "<link rel='canonical' href='de/z'>", "block"),
             ("http://b.net/", "<link href=\"//shop.com/de/\" rel=\"canonical\">", "block"),
             ("http://c.net/y", "<link rel=canonical href='/de/x'>", "allow"),
             ("http://d.net/y", "<link rel=canonical href='?from=http://shop.com/de/x'>", "allow"),
             ("http://e.net/y", "<link rel=canonical href='mailto:a@shop.com'>", "allow"),
             ("http://f.net/y", "<link rel=canonical href='/x/./z'>", "block"),
             ("http://f.net/x/z", "<link rel=canonical href=http://shop.com/de/q>", "block")]
    frame = spark.createDataFrame([(i, url, html) for i, (url, html, _) in enumerate(pages)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "com", "/de/")], "action string, rule_host string, rule_path string")
    found = {r.page_id: r.verdict for r in judge_urls(frame, rules).collect()}
    assert found == {i: verdict for i, (_, _, verdict) in enumerate(pages)}
