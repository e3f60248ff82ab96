"""Delimited lines, tokens, word counts, people routing and product usage."""

import datetime as dt

from footfall.operators import routing, text, usage
from footfall.sources.text import text_lines


def test_lines_split_at_any_terminator(spark):
    docs = spark.createDataFrame([(1, "a\r\nb\rc\n"), (2, ""), (3, "x\n\n"), (4, None)], "doc_id bigint, text string")
    got = [(r["doc_id"], r["line_no"], r["line"]) for r in text_lines(docs).orderBy("doc_id", "line_no").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (3, 1, "x"), (3, 2, "")]


def test_tokens_keep_leading_and_inner_empties(spark):
    lines = spark.createDataFrame([(1, 1, "a b  a "), (1, 2, "   "), (1, 3, ""), (1, 4, "x\ty")],
                                  "doc_id bigint, line_no bigint, line string")
    toks = text.explode_tokens(lines)
    got = [(r["line_no"], r["position"], r["token"]) for r in toks.orderBy("line_no", "position").collect()]
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, ""), (1, 3, "a"), (3, 0, ""), (4, 0, "x\ty")]
    counts = {r["word"]: r["n"] for r in text.word_count(toks).collect()}
    assert counts == {"a": 2, "b": 1, "": 2, "x\ty": 1}


def test_product_user_lines(spark):
    t = dt.datetime(2024, 1, 1)
    vals = ["a,u1", "a,u1,", ",u1", "a,", "a,u1,x", "", ",,", " a\t, u2 ", None]
    feed = spark.createDataFrame([(0, i, t, v) for i, v in enumerate(vals)],
                                 "partition int, offset bigint, timestamp timestamp, value string")
    got = [(r["offset"], r["product_id"], r["user_name"]) for r in usage.parse_product_users(feed).orderBy("offset").collect()]
    assert got == [(0, "a", "u1"), (1, "a", "u1"), (2, "", "u1"), (7, "a", "u2")]
    counts = [(r["offset"], r["product_key"], r["n"]) for r in usage.running_count(feed).orderBy("offset").collect()]
    assert counts == [(0, "a", 1), (1, "a", 2), (2, "", 1), (7, " a\t", 1)]


def test_people_routes(spark):
    # Made-up roster lines.
    lines = ["Anna,1 Main St,1,100", "Robin , 2 Side , 2 , 200 ", "X,a,2147483648,1", "", "Li,addr,3",
             "Zoë Ångström,far, away,4,5", "Bo,a,+7,-9,extra"]
    roster = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    good, bad = routing.parse_people(roster)
    routed = {r["name"]: r["route"] for r in routing.route(good).collect()}
    assert routed == {"Anna": "lowName", "Robin": "longName", "Bo": "lowName"}
    assert sorted(r["line_no"] for r in bad.collect()) == [2, 3, 4, 5]
    merged = routing.merge_branches(routing.branch(routing.route(good), "longName"),
                                    routing.branch(routing.route(good), "lowName"))
    assert sorted((r["name"], r["level"]) for r in merged.collect()) == [("Anna", "low"), ("Bo", "low"), ("Robin", "high")]
