"""Languages, leaks, revisits and dated lists on small tables that are made up here."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from marketloom.llm import languages, leaks
from marketloom.llm.revisits import resolve_revisits
from marketloom.llm.url_lists import check_captures, validity_intervals
from marketloom.tables import read
from tests.llm.rows import ODD, documents, prose

DAY = [dt.datetime(2025, 1, d, 12) for d in range(1, 29)]


def test_language_of_held_out_documents(spark, data_dir):
    docs = read(spark, os.path.join(data_dir, "sf0.01"), "documents").withColumn("key", F.col("doc_id"))
    fitted = docs.where("doc_id % 2 = 0").select("key", "text", F.col("lang").alias("language"))
    asked = docs.where("doc_id % 2 = 1").select("key", "text", F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))
    found = languages.identify(asked, fitted).join(docs.select("key", "lang"), "key")
    right, total = found.agg(F.avg((F.col("lang") == F.col("language")).cast("int")), F.count("*")).first()
    assert total == asked.count() and right > 0.97


def test_declared_language_and_host_settle_a_short_text(spark):
    labelled = [(i, f"{word} " * 30, lang) for i, (word, lang) in enumerate([("abc", "aa"), ("xyz", "bb")] * 20)]
    labelled = spark.createDataFrame(labelled, "key long, text string, language string")
    rows = [(i, f"{w} " * 20, lang, f"www.{lang}.example") for i, (w, lang) in enumerate([("abc", "aa"), ("xyz", "bb")] * 20)]
    rows += [(90, "qqq", "aa", "www.aa.example"), (91, "qqq", "bb", "www.bb.example"), (92, None, "aa", None), (93, "12 34", None, "")]
    records = spark.createDataFrame(rows, "key long, text string, declared string, host string")
    found = {r.key: r for r in languages.identify(records, labelled).collect()}
    assert [found[k].language for k in (90, 91, 92, 93)] == ["aa", "bb", None, None]
    assert [found[k].accepted for k in (90, 91, 92, 93)] == [True, True, False, False]
    assert languages.identify(records, labelled.limit(0)).where("accepted").count() == 0


ITEM = "A train leaves the old station and Maria drives 40 km in 3 hours before she meets Maria again after 40 minutes of rest."
BENCHMARK = [(0, ITEM), (1, None), (2, "too short"), (3, prose(50, 30)), (4, "which six words are all here"), (0, ITEM)]


def test_leaks_with_new_values(spark):
    renamed = ITEM.replace("Maria", "Peter").replace("40", "65")
    mixed = renamed.replace("meets Peter", "meets Laura")
    texts = [*ODD, prose(1), f"{prose(2)}. {ITEM} {prose(3)}", f"{prose(4)}. {renamed}", f"{prose(5)}. {mixed}", prose(50, 30).upper(),
             "so: which six words are all here"]
    items = spark.createDataFrame(BENCHMARK, "item_id long, text string")
    found = {(r.doc_id - len(ODD), r.item_id): (r.share > 0.7, r.changed > 0) for r in leaks.find_leaks(documents(spark, texts), items).collect()}
    assert found == {(1, 0): (True, False), (2, 0): (True, True), (4, 3): (True, False), (5, 4): (True, False)}
    assert leaks.find_leaks(documents(spark, texts), items.limit(0)).count() == 0
    assert leaks.find_leaks(documents(spark, texts).limit(0), items).count() == 0


def test_leaks_whose_words_have_moved(spark):
    renamed = ITEM.replace("Maria", "Anna Lee").replace("40", "65")
    longer = ITEM.replace("in 3 hours", "in about 3 hours")
    shorter = ITEM.replace("before she meets", "before meets")
    mixed = renamed.replace("meets Anna Lee", "meets Laura")
    texts = [f"{prose(i)}. {text} {prose(i + 9)}" for i, text in enumerate([renamed, longer, shorter, mixed])]
    found = leaks.find_leaks(documents(spark, texts), spark.createDataFrame(BENCHMARK, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(0, 0, 2), (1, 0, 0), (2, 0, 0)}


def test_leaks_in_capitals_and_in_lower_case(spark):
    texts = [ITEM.upper(), ITEM.lower(), ITEM.title(), f"{prose(1)} {ITEM.upper()} {prose(2)}", prose(3).upper()]
    found = leaks.find_leaks(documents(spark, texts), spark.createDataFrame(BENCHMARK, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 0) for i in range(4)}


def test_every_given_item_is_found_in_any_case(spark, data_dir):
    items = read(spark, os.path.join(data_dir, "sf0.01"), "benchmark").where("size(split(text, ' ')) >= 8")
    texts = {i * 3 + k: change(r.text) for i, r in enumerate(items.orderBy("item_id").collect()) for k, change in enumerate([str, str.upper, str.lower])}
    # Some letters have no capitals of their own length in UTF-8; these items change more than their case.
    same = {i for i, text in texts.items() if len(text.encode()) == len(texts[i - i % 3].encode())}
    found = leaks.find_leaks(documents(spark, [texts[i] for i in range(len(texts))]), items)
    wanted = {(i * 3 + k, r.item_id) for i, r in enumerate(items.orderBy("item_id").collect()) for k in range(3) if i * 3 + k in same}
    assert wanted <= {(r.doc_id, r.item_id) for r in found.collect()}


def test_leaks_made_mostly_of_numbers(spark):
    items = ["What is 12 + 15 * 3 - 7 + 20 / 4 + 9?", "Compute the mean of 3, 5, 8, 13, 21, 34, 55, 89 and 14", "Which city is in France"]
    texts = ["they asked Peter What is 12 + 15 * 3 - 7 + 20 / 4 + 9? and left", "Next: what is this. What is 31 + 8 * 6 - 2 + 44 / 11 + 5?",
             "now Compute the mean of 4, 6, 9, 10, 22, 31, 50, 80 and 17", "What is 31 8 6 2 44 11 5 8 1 2", "The score is 3 - 4, 5 - 6, 7 - 8, 9 - 1",
             "The city is in Spain", "they ask Which city is in Spain"]
    found = leaks.find_leaks(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed > 0) for r in found.collect()} == {(0, 0, False), (1, 0, True), (2, 1, True), (6, 2, True)}


def test_revisits_take_the_latest_earlier_page(spark):
    rng, rows = random.Random(3), []
    for i in range(150):
        full, tag = rng.random() < 0.4, rng.choice(["a", "b", None])
        headers = None if rng.random() < 0.1 else {"ETag": tag, "Date": str(i), "X-Own": str(i)} if tag else {"Date": str(i)}
        url = rng.choice(["http://www.a.example/p/", "https://a.example/p?utm_source=x#top", "http://a.example/q", None])
        at = None if rng.random() < 0.05 else rng.choice(DAY)
        rows.append((i, url, at, 200 if full else 304, headers, f"page {i}" if full else None))
    rows += rows[:5]
    schema = "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string"
    got = {r.capture_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    page = lambda url: url and ("q" if url.endswith("q") else "p")
    assert got.keys() == {r[0] for r in rows if r[3] == 304}
    for i, url, at, status, headers, _body in rows:
        if status == 200:
            continue
        earlier = [r for r in rows if r[3] == 200 and url and at and r[2] and page(r[1]) == page(url) and r[2] < at]
        source = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        tags = [(h or {}).get("ETag") for h in (headers, source and source[4])]
        outcome = "missing" if not source else "unchecked" if None in tags else "resolved" if tags[0] == tags[1] else "changed"
        assert got[i].outcome == outcome
        if outcome == "resolved":
            assert (got[i].source_id, got[i].body) == (source[0], source[5])
            assert got[i].headers == {"etag": tags[0], "date": headers["Date"], "x-own": source[4]["X-Own"]}


def test_revisit_headers_may_differ_in_case_and_strength(spark):
    rows = [
        (1, "http://a.example/", DAY[1], 200, {"Link": "x", "link": "y", "ETag": 'W/"v"'}, "page"),
        (2, "http://a.example/", DAY[2], 304, {"Date": "d", "DATE": None, "etag": '"v"'}, None),
        (3, "http://a.example/", DAY[3], 304, {"etag": '"w"'}, None),
    ]
    schema = "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string"
    captures = spark.createDataFrame(rows, schema)
    got = {r.capture_id: r for r in resolve_revisits(captures).collect()}
    assert (got[2].outcome, got[2].body, got[3].outcome) == ("resolved", "page", "changed")
    assert got[2].headers == {"link": "x, y", "date": "d", "etag": '"v"'}
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_lists_cover_unusual_ports(spark):
    changes = spark.createDataFrame([("bad.example", True, DAY[0]), ("odd.example:8443", True, DAY[0])], "entry string, listed boolean, changed_at timestamp")
    urls = ["http://bad.example:8080/x", "https://a.bad.example:81", "http://odd.example:8443/", "http://odd.example/"]
    captures = spark.createDataFrame([(i, url, DAY[1]) for i, url in enumerate(urls)], "capture_id long, url string, fetched_at timestamp")
    assert [r.blocked for r in check_captures(captures, changes).orderBy("capture_id").collect()] == [True, True, True, False]
    assert check_captures(captures.limit(0), changes.limit(0)).count() == 0


def test_lists_count_as_of_the_fetch(spark):
    changes = [("bad.example", True, DAY[2]), ("bad.example", True, DAY[3]), ("BAD.example", False, DAY[6]), ("bad.example", True, DAY[9]),
               ("ok.example/ads", True, DAY[0]), ("sub.bad.example", True, DAY[5]), (None, True, DAY[0]), ("x.example", False, DAY[0])]
    changes = spark.createDataFrame(changes, "entry string, listed boolean, changed_at timestamp")
    spans = {(r.entry, r.valid_from, r.valid_to) for r in validity_intervals(changes).collect()}
    assert spans == {("bad.example", DAY[2], DAY[6]), ("bad.example", DAY[9], None), ("ok.example/ads", DAY[0], None), ("sub.bad.example", DAY[5], None)}
    asked = [("http://bad.example/x", 1, None), ("http://bad.example/x", 2, "bad.example"), ("http://www.bad.example", 6, None),
             ("https://sub.bad.example/x", 5, "sub.bad.example"), ("https://a.bad.example/", 20, "bad.example"), ("http://notbad.example", 3, None),
             ("http://ok.example/ads/1", 3, "ok.example/ads"), ("http://ok.example/adsense", 3, None), ("http://ok.example/ads/1", 3, "ok.example/ads")]
    rows = [(i, url, DAY[d]) for i, (url, d, _want) in enumerate(asked)] + [(90, None, DAY[1]), (91, "http://bad.example", None)]
    got = {r.capture_id: r for r in check_captures(spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp"), changes).collect()}
    assert [(got[i].entry, got[i].blocked) for i in range(len(asked))] == [(want, want is not None) for _u, _d, want in asked]
    assert got[90].blocked is None and got[91].blocked is None
