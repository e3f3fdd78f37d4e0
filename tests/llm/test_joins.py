"""Operators that bring documents, URLs or links together, against plain models."""

import itertools
import random
import re

import corpus_pipeline
from kassa.llm import jaccard_join, jobs, line_templates, url_rules
from kassa.llm.components import connected_components
from tests.llm.odd_rows import PROSE, no_documents, odd_documents


def components_model(links):
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {x: top(x) for x in root if top(x) != x}


def test_components_of_chains_and_stars(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    loose = [(draw.randrange(1000, 1200), draw.randrange(1000, 1200)) for _ in range(120)]
    links = chain + star + loose + star[:3] + [(5, 5)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r["node"]: r["root"] for r in got.collect()} == components_model(links)


def shingles(text, n):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()


def check_components(docs, n, percent, **options):
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    sets = {i: shingles(t, n) for i, t in texts.items()}
    links = [
        (a, b)
        for a, b in itertools.combinations(sets, 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    roots = components_model(links)
    got = jaccard_join.near_duplicate_components(docs, words=n, percent=percent, **options).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), roots.get(r["doc_id"], r["doc_id"]))
    return len(roots)


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(5)
    base = [draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randrange(1, 5) for _ in range(120)]
    rows = []
    for i in range(60):  # edits of one text, around the threshold
        own = list(base)
        for _ in range(draw.randrange(0, 6)):
            own[draw.randrange(len(own))] = f"edit{draw.randrange(9)}"
        rows.append((i, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert check_components(docs, 3, 90, orders_shared=8) > 10
    assert check_components(docs, 3, 90, orders_shared=8, block_bytes=2000) > 10
    assert check_components(odd_documents(spark), 5, 80) > 0
    assert jaccard_join.near_duplicate_components(no_documents(spark)).count() == 0


def test_near_duplicates_of_the_tables(spark, sf0001):
    check_components(spark.read.parquet(f"{sf0001}/documents.parquet"), 3, 90, orders_shared=8)


def test_recurring_lines_stay_in_the_first_document(spark):
    passage = "Subscribe to our weekly letter for more stories like this one"
    texts = {
        1: f"{PROSE}\n{passage}",
        2: f"something new is written here today\n{passage}\n{passage}",
        3: passage,
        4: "order 17 was shipped on day 3 of may",
        5: "order 99 was shipped on day 12 of may\nYes.",
        6: "Yes.",
        7: None,
        8: "own words only\n\nown words only",
        9: PROSE.replace("seven", "eight"),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").selectExpr("*", "'x' AS n_dropped")
    got = {r["doc_id"]: r for r in line_templates.without_recurring_lines(docs).collect()}
    assert {i: r["text"] for i, r in got.items()} == texts | {
        2: "something new is written here today",
        3: "",
        5: "Yes.",
        9: "",
    }
    assert {i for i, r in got.items() if r["emptied"]} == {3, 9}
    assert (got[2]["n_lines"], got[2]["n_dropped"], got[7]["n_lines"]) == (3, 2, 0)
    assert line_templates.without_recurring_lines(odd_documents(spark)).count() == 11
    assert line_templates.without_recurring_lines(no_documents(spark)).count() == 0


def test_a_leaf_holds_several_templates(spark):
    forms = ["in from the office in town", "out after one long quiet day", "some work on that old machine"]
    lines = [f"the new user has logged {form} {name}" for form in forms for name in ("ann", "bob", "cem", "dee")]
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id bigint, text string")
    for models in (1, 32):
        templates = line_templates.recurring_lines(docs, models=models)
        assert {r["doc_id"] for r in templates.collect()} == set(range(12)) - {0, 4, 8}


def test_short_lines_that_many_documents_have(spark):
    own = [f"{i} is the only number in this text" if i % 2 else f"Chapter {i}" for i in range(30)]
    texts = [f"{line}\n All rights reserved.\r" + "\nYes." * (i < 19) for i, line in enumerate(own)]
    docs = spark.createDataFrame([*enumerate(texts), (18, f"{texts[18]}\nYes.")], "doc_id bigint, text string")
    got = line_templates.without_recurring_lines(docs).collect()
    assert {r["doc_id"] for r in got if "reserved" in r["text"]} == {0}
    assert sum("Yes." in r["text"] for r in got) == 20
    assert sum("Chapter" in r["text"] for r in got) == 16


def test_documents_of_short_lines_outlive_a_shared_footer(spark):
    footer = "Subscribe to our weekly letter for more stories like this one"
    verse = "So much depends\nupon\n\na red wheel\nbarrow"
    texts = {1: f"{PROSE}\n{footer}", 2: f"{verse}\n{footer}", 3: f" \n{footer}"}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id bigint, text string, n_chars bigint")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.drop_recurring_lines(spark, docs, "").collect()}
    assert got == {1: (texts[1], len(texts[1])), 2: (verse, len(verse))}


def judge_model(url, rules):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")


def test_url_rules_match_a_plain_search(spark, sf0001):
    rules = [*jobs.URL_RULES, ("example.org", "/es/a/", "allow"), ("a.example.org", "/", "block"), ("net", "", "block")]
    hosts = ["example.org", "a.Example.ORG", "b.a.example.org", "xexample.org", "org", "x.net", "", "com", "b.com."]
    paths = ["", "/", "/es", "/es/", "/es/a", "/es/a/b", "/en/1", "/en/12?x=/es/", "/fr/#y", "?q", "#/", "/ÿ\U0010ffff"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "mailto:x@y", "a://b://c/d"]
    urls += [r["url"] for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id bigint, url string")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, frame).collect()
    assert len(got) == len(urls) + 1
    for r in got:
        assert tuple(r)[1:] == judge_model(urls[r["page_id"]], rules), urls[r["page_id"]]
    assert {r["verdict"] for r in url_rules.judge_urls(pages, frame.limit(0), default="block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), frame).count() == 0
