"""Decoding literal-dictionary and JSON documents, and the reasons for rejecting messages."""

import ast
import json
import random

from pyspark.sql import functions as F

from conftest import make_messages
from docgraph.schema import METADATA_FEED, QUESTIONS_FEED, REVIEWS_FEED
from docgraph.sources.decode import _is_plain, decode_messages


def _decoded(spark, feed, values):
    df = decode_messages(make_messages(spark, feed.topic, values), feed)
    return {r["offset"]: r for r in df.collect()}


def test_literal_notation_quotes_and_escapes(spark):
    values = [
        r"{'asin': '01', 'title': 'Baker\'s', 'description': 'one\ntwo'}",
        r"""{'asin': '02', 'title': "Bob's caf\xe9", 'brand': 'snow ☃ and \U0001F600'}""",
        r"{'asin': '03', 'title': 'back\\slash \\x41 kept'}",
    ]
    rows = _decoded(spark, METADATA_FEED, values)
    assert rows[0]["title"] == "Baker's" and rows[0]["description"] == "one\ntwo"
    assert rows[1]["title"] == "Bob's café"
    assert rows[1]["brand"] == "snow ☃ and \U0001F600"
    assert rows[2]["title"] == "back\\slash \\x41 kept"
    assert all(r["reason"] is None for r in rows.values())


def test_reject_reasons(spark):
    values = [
        "{'asin': '0000000004', 'title':",        # cut short
        "",                                       # empty
        "{'title': 'no key'}",                    # no asin
        "{'asin': '05', 'salesRank': {'A': 1.5}}",  # rank not an integer
        "{'asin': '06', 'price': 'cheap'}",       # price not a number
        "[{'asin': '07'}]",                       # not one object
        "{'asin': '08', 'unknown': 1, 'salesRank': {}, 'categories': [[]]}",
    ]
    rows = _decoded(spark, METADATA_FEED, values)
    assert [rows[i]["reason"] for i in range(7)] == [
        "unparsable", "unparsable", "missing_key", "wrong_type", "wrong_type", "unparsable", None]
    assert rows[6]["salesRank"] == {} and rows[6]["categories"] == [[]]


def test_review_types_and_keys(spark):
    values = [
        '{"reviewerID": "A", "asin": "X", "overall": "4"}',
        '{"reviewerID": "A", "asin": "X", "overall": 4, "verified": true, "helpful": [1, 2]}',
        '{"reviewerID": null, "asin": "X"}',
        "{'reviewerID': 'A', 'asin': 'X'}",       # single quotes are not JSON
        '{"reviewerID": "A", "asin": "X", "overall": null, "reviewText": "caf\\u00e9"}',
    ]
    rows = _decoded(spark, REVIEWS_FEED, values)
    assert [rows[i]["reason"] for i in range(5)] == ["wrong_type", None, "missing_key", "unparsable", None]
    assert rows[1]["overall"] == 4.0 and rows[1]["helpful"] == [1, 2]
    assert rows[4]["overall"] is None and rows[4]["reviewText"] == "café"


def test_question_key(spark):
    rows = _decoded(spark, QUESTIONS_FEED, ['{"asin": "X", "question": "q?"}', '{"id": "Q1", "unixTime": 5}'])
    assert rows[0]["reason"] == "missing_key" and rows[1]["reason"] is None


def _random_text(rng):
    alphabet = "abc XYZ'\"\\\n\téü中☃\U0001F600\U0001F44D{}[]:,"
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))


def test_round_trip_against_python_literals(spark):
    """Random records written the way a literal-dictionary producer writes them (repr, and
    ascii() for escaped non-ASCII text) decode back to the same values."""
    rng = random.Random(11)
    records, values = [], []
    for i in range(300):
        rec = {"asin": f"{i:010d}", "title": _random_text(rng)}
        if rng.random() < 0.5:
            rec["price"] = round(rng.uniform(0, 100), 2)
        if rng.random() < 0.5:
            rec["categories"] = [[_random_text(rng) for _ in range(rng.randint(0, 3))]
                                 for _ in range(rng.randint(0, 2))]
        if rng.random() < 0.5:
            rec["salesRank"] = {_random_text(rng): rng.randint(1, 10 ** 6)}
        if rng.random() < 0.5:
            rec["related"] = {"also_bought": [f"{rng.randint(0, 99):010d}" for _ in range(3)]}
        records.append(rec)
        values.append(ascii(rec) if i % 3 == 0 else repr(rec))
    assert all(ast.literal_eval(v) == r for v, r in zip(values, records))
    rows = _decoded(spark, METADATA_FEED, values)
    for i, rec in enumerate(records):
        row = rows[i]
        assert row["reason"] is None, values[i]
        assert row["title"] == rec["title"]
        assert row["price"] == rec.get("price")
        assert row["categories"] == rec.get("categories")
        assert row["salesRank"] == rec.get("salesRank")
        if "related" in rec:
            assert row["related"]["also_bought"] == rec["related"]["also_bought"]
            assert row["related"]["also_viewed"] is None


def test_json_round_trip_of_reviews(spark):
    rng = random.Random(5)
    docs = [{"reviewerID": f"R{i}", "asin": f"{i % 7:010d}", "reviewText": _random_text(rng),
             "overall": float(rng.randint(1, 5)), "helpful": [rng.randint(0, 3), rng.randint(3, 9)],
             "unixReviewTime": 1300000000 + i} for i in range(100)]
    values = [json.dumps(d, ensure_ascii=bool(i % 2)) for i, d in enumerate(docs)]
    rows = _decoded(spark, REVIEWS_FEED, values)
    for i, d in enumerate(docs):
        assert rows[i]["reviewText"] == d["reviewText"] and rows[i]["helpful"] == d["helpful"]


def test_decoder_plan_has_no_python(spark):
    df = decode_messages(make_messages(spark, "metadata", ["{'asin': '1'}"]), METADATA_FEED)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert df.where(F.col("reason").isNull()).count() == 1


def test_clean_records_parse_back_to_the_source_records(spark):
    from docgraph.sources.decode import valid_records
    from docgraph.sources.publish import clean_metadata_messages
    values = [
        r"{'asin': '01', 'title': 'caf\xe9', 'price': 5, 'salesRank': {}, 'categories': [[]]}",
        r"{'asin': '02', 'related': {'also_bought': ['a', 'a']}, 'brand': 'It\'s'}",
        r"{'asin': '03', 'description': 'line\nbreak \U0001F44D'}",
    ]
    records = valid_records(make_messages(spark, "metadata", values), METADATA_FEED)
    got = {r["offset"]: (r["key"], json.loads(r["value"])) for r in clean_metadata_messages(records).collect()}
    for offset, value in enumerate(values):
        source = ast.literal_eval(value)
        key, back = got[offset]
        assert key == source["asin"]
        assert back == {k: (float(v) if k == "price" else v) for k, v in source.items()}


def test_other_values_in_text_fields_and_text_after_the_document_are_rejected(spark):
    metadata = {
        "{'asin': 5, 'title': 7}": "wrong_type", "{'asin': 'A', 'title': ['x']}": "wrong_type",
        "{'asin': 'A', 'related': {'also_bought': ['B', 5]}}": "wrong_type",
        "{'asin': 'A', 'categories': [['B', null], [3]]}": "wrong_type", "{'asin': 'A', 'brand': {'x': 1}}": "wrong_type",
        "{'asin': 'A'} more": "unparsable", "{'asin': 'A'}{'asin': 'B'}": "unparsable",
        "{'asin': 'A', 'title': null, 'salesRank': {'title': 5, 'a}b{': 6}} ": None,
        "{'asin': 'A', 'title': \"it's 'title': 5\", 'brand': 'a \\'brand\\': 7 {'}": None,
        "{'asin': 'A', 'description': '" + "\\x41 \\' } " * 5000 + "', 'categories': [[]], 'related': {}, 'other': {'a': {'b': [1]}}}": None,
    }
    reviews = {
        '{"reviewerID": "R", "asin": "A", "summary": 4}': "wrong_type", '{"reviewerID": "R", "asin": "A"} x': "unparsable",
        '{"reviewerID": "R", "asin": "A", "reviewText": "say \\"summary\\": 4, it\'s", "helpful": [1, 2]}': None,
    }
    for feed, cases in ((METADATA_FEED, metadata), (REVIEWS_FEED, reviews)):
        messages = make_messages(spark, feed.topic, list(cases))
        got = {r["value"]: r["reason"] for r in decode_messages(messages, feed).collect()}
        assert got == cases


def test_text_after_deeply_nested_documents_is_noticed(spark):
    deep = '{"id": "q", "x": ' + '{"a": ' * 9 + "1" + "}" * 10
    behind = ["", " \n", " x", "}", "]", ", {}", ', "b": 1', ' {"id": "z"}']
    got = decode_messages(make_messages(spark, "questions", [deep + b for b in behind]), QUESTIONS_FEED)
    assert [r["reason"] for r in got.orderBy("offset").collect()] == [None, None] + ["unparsable"] * 6


def test_plainly_typed_documents_are_told_from_those_to_be_searched(spark):
    plain = ["{'asin': 'A', 'title': \"it's\", 'price': 1.5, 'salesRank': {'x': 1}, 'categories': [['a', null], []]}",
             "{'asin': 'A\\'b', 'related': {'also_bought': ['B', 'C']}, 'other': true} ", "{}"]
    searched = ["{'asin': 5}", "{'asin': 'A'} more", "{'asin': 'A', 'categories': ['a']}", "{'asin': 'A', 'x': {}}",
                "{'asin': 'A', 'also_bought': 5}", "{'asin': 'A'", "null", "{'asin': 'A'}}", "{'asin': 'A',}", ""]
    rows = make_messages(spark, "metadata", plain + searched).withColumn("plain", _is_plain(F.col("value"), METADATA_FEED))
    assert [r["value"] for r in rows.where("plain").orderBy("offset").collect()] == plain
