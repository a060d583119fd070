"""Names replaced by stand-ins in issues made up for the test."""

from __future__ import annotations

import random
import re

from issuetide.operators.stand_ins import _replace, replace_names, shared_columns
from issuetide.schema import ISSUE_SCHEMA


def _issue(seq, summary=None, description=None, assignee=None, reporter=None, comments=None):
    fields = {f.name: None for f in ISSUE_SCHEMA["fields"].dataType}
    fields |= {"summary": summary, "description": description, "assignee": assignee and {"displayName": assignee}}
    fields |= {"reporter": reporter and {"displayName": reporter}, "created": "kept"}
    if comments is not None:
        fields["comment"] = {"comments": [c and {"id": "1", "author": {"displayName": c[0]}, "body": c[1], "created": None, "updated": None} for c in comments]}
    return ("K-1", "P", 1, seq, None, fields)


def test_names_in_fields_and_texts(spark):
    rows = [
        _issue(1, "Ann Lee and Ann met xAnn, Ann2, Ann_", " Ann Lee-Smith ", "Ann", " Ann Lee "),
        _issue(2, "ann; Ann  Lee; Émile!", None, "Lee-Smith", "   ", [("Émile", "(-) and Ann Lee-Smith"), None, ("(-)", None)]),
        _issue(2, "ann; Ann  Lee; Émile!", None, "Lee-Smith", "   ", [("Émile", "(-) and Ann Lee-Smith"), None, ("(-)", None)]),
        _issue(3, "no one", "", None, None, []),
        ("K-2", "P", 1, 4, None, None),
    ]
    copy = replace_names(spark.createDataFrame(rows, ISSUE_SCHEMA))
    assert copy.schema == ISSUE_SCHEMA
    # By code point: (-) 1, Ann 2, Ann Lee 3, Lee-Smith 4, Émile 5.
    got = {r["seq"]: tuple(r)[3:] for r in shared_columns(copy).collect()}
    assert got == {
        1: ("Person 2", "Person 3", "Person 3 and Person 2 met xAnn, Ann2, Person 2_", " Person 3-Smith ", None, None),
        2: ("Person 4", "", "ann; Person 2  Lee; Person 5!", None, ["Person 5", None, "Person 1"], ["Person 1 and Person 3-Smith", None, None]),
        3: (None, None, "no one", "", [], []),
        4: (None,) * 6,
    }
    assert {r[0] for r in copy.where("fields is not null").select("fields.created").collect()} == {"kept"}


def test_issues_without_names(spark):
    rows = [_issue(1, "Ann", "x")]
    assert [r["Summary"] for r in shared_columns(replace_names(spark.createDataFrame(rows, ISSUE_SCHEMA))).collect()] == ["Ann"]


def test_overlapping_names_are_replaced_as_by_a_pattern():
    rng = random.Random(1)
    for _ in range(3000):
        names = {"".join(rng.choices("ab -é", k=rng.randint(1, 5))).strip(" ") for _ in range(4)} - {""}
        text = "".join(rng.choices("ab -é_1", k=30))
        pattern = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
        stand_ins = {n: f"<{i}>" for i, n in enumerate(sorted(names))}
        assert _replace(text, stand_ins) == re.sub(rf"(?<![^\W_])(?:{pattern})(?![^\W_])", lambda m, s=stand_ins: s[m.group()], text)
