"""URL rules against a plain reading of every rule for every URL."""

import random
import re

from pyspark.sql import functions as F

from roadlake.llm.url_filters import RULE_SCHEMA, index_rules, judge_urls


def parts(url):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def decide(url, rules):
    host, path = parts(url)
    fitting = []
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        pattern = ".*".join(map(re.escape, (slash + rule_path).split("*")))
        if (host == rule_host or host.endswith(f".{rule_host}")) and re.match(f"(?s){pattern}", path):
            fitting.append((len(rule), rule, verdict))
    return max(fitting)[1:] if fitting else (None, "allow")


def test_equals_every_rule_tried_on_every_url(spark):
    draw = random.Random(5)
    labels, folders = ["net", "example", "shop", "a-b", "org"], ["en", "de", "x.y", "ads+1", ""]
    host = lambda: ".".join(draw.choices(labels, k=draw.randint(1, 3)))
    path = lambda: "/" + "/".join(draw.choices(folders, k=draw.randint(0, 3)))
    rules = {f"{host()}{path()}": draw.choice(["allow", "block"]) for _ in range(60)}
    rules |= {"net/*/de": "block", "org/e": "block", "shop/*.html": "allow", "example/*": "block"}
    urls = [f"{draw.choice(['http', 'HTTPS'])}://{host().title()}{path()}{draw.choice(['', '?q=/en/', '#de', 'e.html'])}" for _ in range(800)]
    found = judge_urls(spark, spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame([*rules.items()], RULE_SCHEMA))
    rows = found.collect()
    assert len(rows) == len(urls) and sum(r.rule is not None for r in rows) > 100
    for r in rows:
        assert (r.host, r.path) == parts(r.url)
        assert (r.rule, r.verdict) == decide(r.url, rules.items()), r.url


def test_rules_are_filed_under_their_rarest_whole_word(spark):
    rules = spark.createDataFrame([("example.net/en/", "allow"), ("net/open", "block"), ("*/x", "block")], RULE_SCHEMA)
    sites = spark.createDataFrame([(s,) for s in ("a.example.net/en/1", "example.net/de/", "b.net/en/")], "site string")
    filed = {r.rule: r.word for r in index_rules(spark, rules, sites).collect()}
    assert filed == {"example.net/en/": "en", "net/open": "net", "*/x": ""}


def test_odd_rows(spark):
    urls = ["http://a.net/x", None, "", "a.net/x", "://net/", "http://NET", "http://a.net/x", "http://nÉt.net/é?", "x" * 200_000 + "://net/" + "y" * 200_000]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id int, url string").withColumn("rule", F.lit("other"))
    rules = spark.createDataFrame([("net/", "allow"), ("net/", "block"), (None, "block")], RULE_SCHEMA)
    found = {r.id: r for r in judge_urls(spark, pages, rules).collect()}
    assert [found[i].verdict for i in range(9)] == ["block", "allow", "allow", "allow", "block", "allow", "block", "block", "block"]
    assert (found[1].host, found[3].path, found[5].host, found[7].host) == ("", "", "net", "nÉt.net")
    assert judge_urls(spark, pages.where("false"), rules).count() == 0
    assert judge_urls(spark, pages, rules.where("false")).where("rule is null and verdict = 'allow'").count() == 9
