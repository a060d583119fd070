"""Documents with unknown fields: absent and null are told apart."""

from __future__ import annotations

import json

from issuetide.operators.raw import read_documents

# Documents made up for the test.
DOCUMENTS = [
    {"project": "A", "batch": 1, "seq": 0, "fields": {"text": "x", "level": {"value": "high"}, "own": [1], "Zeta": None}},
    {"project": "A", "batch": 1, "seq": 1, "fields": {"text": None, "level": {"value": None}}},
    {"project": "A", "batch": 1, "seq": 2, "fields": {"level": None}},
    {"project": "A", "batch": 1, "seq": 3, "fields": {"level": {}, "text": ""}},
    {"project": "A", "batch": 1, "seq": 4, "fields": None},
    {"project": "A", "batch": 1, "seq": 5},
]


def test_absent_and_null_fields_differ(spark):
    docs = spark.createDataFrame([(json.dumps(d),) for d in DOCUMENTS] + [("{no json",), (None,)], "document string")
    got = read_documents(docs, ["text", "level", "key"], {"Text": ("fields.text", "none"), "Level": ("fields.level.value", None)}).collect()
    assert [tuple(r)[2:] for r in got if r["project"]] == [
        (0, "x", "high", [], ["Zeta", "own"]),
        (1, None, None, [], []),
        (2, "none", None, ["text"], []),
        (3, "", None, [], []),
        (4, "none", None, ["level", "text"], []),
        (5, "none", None, ["level", "text"], []),
    ]
    assert [(r["Text"], r["absent"]) for r in got if not r["project"]] == [("none", ["level", "text"])] * 2
