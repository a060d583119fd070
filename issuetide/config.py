"""Defaults the report jobs take as parameters."""

from __future__ import annotations

import datetime as _dt

# The fixed priority domain of the report, in rank order (rank 1 first).
PRIORITY_LABELS: tuple[str, ...] = (
    "P1 V. High",
    "P2 High",
    "P3 Medium",
    "P4 Low",
    "P5 V. Low",
)

# Report run time used when a caller does not pass one (UTC wall clock).
DEFAULT_RUN_TIME = _dt.datetime(2018, 4, 2, 10, 15, 0)

# Name prefix of a saved report folder.
REPORT_PREFIX = "Results"

# Label templates of the report views; {p} is the project code.
VIEW_LABELS: dict[str, str] = {
    "all": "All {p} Bugs",
    "open": "Open {p} Bugs",
    "by_item": "Open {p} Bugs by Item",
    "by_assignee": "Open {p} Bugs by Assignee",
}

# Views listed in a report index, in creation order per project.
INDEXED_VIEWS: tuple[str, ...] = ("all", "open", "by_item")

# Rows per ordering bucket used by the bucketed row numbering (see
# operators.ordering).  Each window partition holds at most this many rows.
ORDER_BUCKET_WIDTH = 1 << 20
