"""Hand-written feed records with the cases the loads must handle: partial updates, quoting,
escapes, repeated categories and edges, stubs, a cut-short record and a record without key.
All values are made up for the tests."""

METADATA_BATCH_1 = [
    "{'asin': '0000000001', 'title': 'Green Tea', 'price': 4.5, 'brand': 'Leaf', 'salesRank': {'Food & Drink': 12}, 'categories': [['Food & Drink', 'Tea'], ['Food & Drink', 'Gifts']], 'related': {'also_viewed': ['0000000002', '0000000009'], 'also_bought': ['0000000002', '0000000002'], 'bought_together': ['0000000002']}}",
    "{'asin': '0000000002', 'title': 'Baker\\'s Cocoa', 'description': 'one\\ntwo', 'categories': [['Food & Drink']], 'related': {'also_viewed': ['0000000001', null], 'buy_after_viewing': ['0000000008']}}",
    "{'asin': '0000000003', 'title': 'Mug', 'salesRank': {}, 'categories': [[]]}",
]
METADATA_BATCH_2 = [
    "{'asin': '0000000001', 'price': 5.0}",
    "{'asin': '0000000009', 'title': 'Kettle', 'categories': [['Kitchen']]}",
    "{'asin': '0000000004', 'title':",
    "{'title': 'no key'}",
]
REVIEWS = [
    '{"reviewerID": "C1", "asin": "0000000001", "reviewerName": "Sam", "helpful": [1, 4], "reviewText": "good", "overall": 5.0, "summary": "yes", "unixReviewTime": 1385942400, "reviewTime": "12 2, 2013"}',
    '{"reviewerID": "C1", "asin": "0000000001", "reviewerName": "Sam B", "helpful": [0, 0], "reviewText": "stale", "overall": 3.0, "summary": "meh", "unixReviewTime": 1386028800, "reviewTime": "12 3, 2013"}',
    '{"reviewerID": "0000000001", "asin": "0000000002", "helpful": [2, 2], "reviewText": "rich", "overall": 4.0, "summary": "ok", "unixReviewTime": 1386028800, "reviewTime": "12 3, 2013"}',
    '{"reviewerID": "C2", "asin": "0000000007", "reviewerName": "Kim", "helpful": [0, 1], "reviewText": "late", "overall": 1.0, "summary": "no", "unixReviewTime": 1386115200, "reviewTime": "12 4, 2013"}',
]
