import random
import re

from estatelens.llm import url_rules

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"),
         ("com/de/", "block"), ("com/de/ok", "allow"), ("com/de/x/", "allow"), ("b.com/d", "block")]


def expected(url, rules):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [(len(rule), len(rule_host), verdict, rule) for rule, verdict in rules
            for rule_host, start in [(rule[:rule.index("/")], rule[rule.index("/"):])]
            if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(start)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts_equal_trying_every_rule(spark):
    rng = random.Random(4)
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'a.', 'X.y.'])}{rng.choice(['example.org', 'b.com', 'Org', 'com', 'xorg', ''])}"
            + "".join(rng.choice(["/es/", "/en/1", "/de/", "/fr", "ok", "/x/", "/", "d", "?q=/de/", "#://org/"]) for _ in range(rng.randint(0, 4)))
            for _ in range(600)]
    urls += [None, "", "no scheme", "://", "x://y://example.org/es/", "https://É.org/é\n/es/"] + urls[:5]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(
        pages, url_rules.rule_table(spark, RULES), urls_per_cell=7).collect()}
    assert got == {i: expected(u, RULES) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    rules = url_rules.rule_table(spark, RULES)
    pages = spark.createDataFrame([(1, "http://b.com/de/")], "page_id long, url string")
    assert [r.verdict for r in url_rules.judge(pages, rules.limit(0)).collect()] == ["allow"]
    assert url_rules.judge(pages.limit(0), rules).count() == 0
