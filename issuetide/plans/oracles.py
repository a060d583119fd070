"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over the raw tables registered as views
under their names (issues, page_log, comment_refresh, projects,
open_statuses, field_map).  The SQL goes straight from the raw tables to the
result with its own formulation (for example, scan completeness is checked by
endpoint coverage rather than a running maximum), so a test comparing a job
with it checks two independent derivations.  Timestamps are returned as UTC
wall-clock values.
"""

from __future__ import annotations

# --- shared pieces -----------------------------------------------------------

_DATE_FIX = "substr({s}, 9, 2) || '/' || substr({s}, 6, 2) || '/' || substr({s}, 1, 4) || ' ' || substr({s}, 12, 8)"


def _date_fix(s: str) -> str:
    return _DATE_FIX.format(s=s)


def _truthy_date(s: str) -> str:
    return f"CASE WHEN {s} IS NULL THEN NULL WHEN {s} = '' THEN '' ELSE {_date_fix(s)} END"


_INSTANT = (
    "CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}[+-][0-9]{{4}}') "
    "THEN timezone('UTC', try_strptime({s}, '%Y-%m-%dT%H:%M:%S.%g%z')) END"
)


def _instant(s: str) -> str:
    return _INSTANT.format(s=s)


_SPRINT_FIRST = "f.customfield_10003[1]"
_SPRINT = f"""CASE
    WHEN f.customfield_10003 IS NULL THEN NULL
    WHEN len(f.customfield_10003) = 0 THEN ''
    WHEN {_SPRINT_FIRST} IS NULL OR strpos({_SPRINT_FIRST}, 'name=') = 0 THEN NULL
    WHEN strpos(substr({_SPRINT_FIRST}, strpos({_SPRINT_FIRST}, 'name=') + 5), ',') > 0
      THEN substr(substr({_SPRINT_FIRST}, strpos({_SPRINT_FIRST}, 'name=') + 5), 1,
                  strpos(substr({_SPRINT_FIRST}, strpos({_SPRINT_FIRST}, 'name=') + 5), ',') - 1)
    WHEN length(substr({_SPRINT_FIRST}, strpos({_SPRINT_FIRST}, 'name=') + 5)) = 0 THEN ''
    ELSE substr(substr({_SPRINT_FIRST}, strpos({_SPRINT_FIRST}, 'name=') + 5), 1,
                length(substr({_SPRINT_FIRST}, strpos({_SPRINT_FIRST}, 'name=') + 5)) - 1)
  END"""

_COMPONENTS = """CASE
    WHEN f.components IS NULL THEN NULL
    WHEN len(f.components) = 0 THEN ''
    ELSE coalesce(list_aggr(list_transform(f.components, lambda x: x.name), 'string_agg', ','), '')
  END"""

_LAST = "f.comment.comments[-1]"
_LATEST_COMMENT = f"""CASE
    WHEN f.comment.comments IS NULL THEN NULL
    WHEN len(f.comment.comments) = 0 THEN ''
    ELSE coalesce('[' || {_LAST}.author.displayName || ', ' || ({_date_fix(_LAST + '.updated')}) || '] ' || {_LAST}.body, '')
  END"""

# Flat report columns of the standard mapping, one row per distinct position.
FLAT_ROWS_CTE = f"""flat AS (
  SELECT DISTINCT
    i.project, i.batch, i.seq,
    i.key AS ID,
    f.summary AS Summary,
    f.status.name AS Status,
    f.issuetype.name AS Issue_Type,
    {_SPRINT} AS Sprint,
    f.customfield_11100.value AS Type,
    {_COMPONENTS} AS Components,
    f.priority.name AS Priority,
    f.assignee.displayName AS Assignee,
    f.reporter.displayName AS Reporter,
    {_truthy_date('f.created')} AS Date_Created,
    {_truthy_date('f.updated')} AS Date_Updated,
    f.resolution.name AS Resolution,
    f.description AS Description,
    f.customfield_10101.value AS Environment,
    f.customfield_10405.value AS Severity,
    {_LATEST_COMMENT} AS Latest_Comment
  FROM (SELECT *, fields AS f FROM issues) i
)"""

# Complete scans: the union of successful request ranges is exactly [0, end)
# and end equals the total reported by the request reaching it.  A union of
# ranges has no gap when 0 is covered and every range's end below the overall
# end lies inside some range.
COMPLETE_SCANS_CTE = """ok AS (
  SELECT batch, project, start_at AS s, start_at + returned AS e, total, fetched_at
  FROM page_log WHERE error IS NULL
),
scan_end AS (
  SELECT batch, project, e AS max_end, total AS end_total FROM (
    SELECT *, row_number() OVER (PARTITION BY batch, project ORDER BY e DESC, fetched_at DESC) AS rn FROM ok
  ) WHERE rn = 1
),
gaps AS (
  SELECT DISTINCT a.batch, a.project FROM ok a JOIN scan_end m USING (batch, project)
  WHERE a.e < m.max_end AND NOT EXISTS (
    SELECT 1 FROM ok b WHERE b.batch = a.batch AND b.project = a.project AND b.s <= a.e AND a.e < b.e)
),
starts AS (
  SELECT m.batch, m.project FROM scan_end m
  WHERE m.max_end = 0 OR EXISTS (
    SELECT 1 FROM ok b WHERE b.batch = m.batch AND b.project = m.project AND b.s <= 0 AND 0 < b.e)
),
complete AS (
  SELECT m.batch, m.project FROM scan_end m JOIN starts USING (batch, project)
  WHERE m.max_end = m.end_total
    AND NOT EXISTS (SELECT 1 FROM gaps g WHERE g.batch = m.batch AND g.project = m.project)
),
chosen AS (
  SELECT c.project, max(c.batch) AS batch FROM complete c
  WHERE c.project IN (SELECT project FROM projects) GROUP BY c.project
)"""

REPORT_ROWS_CTE = f"""{COMPLETE_SCANS_CTE},
{FLAT_ROWS_CTE},
report_rows AS (SELECT flat.* FROM flat JOIN chosen USING (project, batch))"""

_IS_OPEN = """CASE WHEN EXISTS (SELECT 1 FROM open_statuses o WHERE o.project = {r}.project)
     THEN EXISTS (SELECT 1 FROM open_statuses o WHERE o.project = {r}.project AND o.status = {r}.{c})
     ELSE EXISTS (SELECT 1 FROM open_statuses o WHERE o.project IS NULL AND o.status = {r}.{c}) END"""


def _is_open(alias: str, column: str = "Status") -> str:
    return _IS_OPEN.format(r=alias, c=column)


OPEN_ROWS_CTE = f"""{REPORT_ROWS_CTE},
flagged AS (SELECT r.*, {_is_open('r')} AS is_open FROM report_rows r),
open_rows AS (SELECT * FROM flagged WHERE is_open)"""

CURRENT_CTE = f"""versions AS (
  SELECT DISTINCT key, project, batch, seq, fields FROM issues WHERE fields IS NOT NULL
),
ranked AS (
  SELECT *, {_instant('fields.updated')} AS updated_at FROM versions
),
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY key ORDER BY updated_at DESC NULLS LAST, batch DESC, seq ASC, project DESC) AS rn
    FROM ranked) WHERE rn = 1
)"""

_DOMAIN = """domain(priority_rank, priority) AS (
  VALUES (1, 'P1 V. High'), (2, 'P2 High'), (3, 'P3 Medium'), (4, 'P4 Low'), (5, 'P5 V. Low')
)"""

# --- queries -----------------------------------------------------------------

EXTRACT_FIELDS_SQL = f"WITH {FLAT_ROWS_CTE} SELECT * FROM flat"

SCAN_ISSUES_SQL = f"""WITH {COMPLETE_SCANS_CTE}
SELECT DISTINCT i.project, i.batch, i.seq, i.key FROM issues i JOIN chosen USING (project, batch)"""

CURRENT_ISSUES_SQL = f"""WITH {CURRENT_CTE}
SELECT key, project, batch, seq, updated_at FROM cur"""

OPEN_ISSUES_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, batch, seq, ID, Status FROM open_rows"""

PRIORITY_COUNTS_SQL = f"""WITH {OPEN_ROWS_CTE}, {_DOMAIN}
SELECT p.project, d.priority_rank, d.priority,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project AND o.Priority = d.priority) AS BIGINT) AS issue_count
FROM projects p, domain d"""

VIEW_COUNTS_SQL = f"""WITH {OPEN_ROWS_CTE}, views(view) AS (VALUES ('all'), ('open'), ('by_item'))
SELECT p.project, v.view,
  CAST(CASE WHEN v.view = 'all' THEN (SELECT count(*) FROM report_rows r WHERE r.project = p.project)
       ELSE (SELECT count(*) FROM open_rows o WHERE o.project = p.project) END AS BIGINT) AS row_count
FROM projects p, views v"""

PROJECT_SUMMARY_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT p.project,
  CAST((SELECT count(*) FROM report_rows r WHERE r.project = p.project) AS BIGINT) AS all_rows,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project) AS BIGINT) AS open_rows,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project AND o.Priority = 'P1 V. High') AS BIGINT) AS p1,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project AND o.Priority = 'P2 High') AS BIGINT) AS p2,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project AND o.Priority = 'P3 Medium') AS BIGINT) AS p3,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project AND o.Priority = 'P4 Low') AS BIGINT) AS p4,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project AND o.Priority = 'P5 V. Low') AS BIGINT) AS p5,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project
        AND (o.Priority IS NULL OR o.Priority NOT IN ('P1 V. High', 'P2 High', 'P3 Medium', 'P4 Low', 'P5 V. Low'))) AS BIGINT) AS other_priority,
  CAST((SELECT count(DISTINCT coalesce(o.Components, chr(0) || 'null')) FROM open_rows o WHERE o.project = p.project) AS BIGINT) AS sections
FROM projects p"""

COMPONENT_SECTIONS_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, batch, seq, ID, Components,
  CAST(count(*) OVER (PARTITION BY project, Components) AS BIGINT) AS section_size
FROM open_rows"""

DISTINCT_COMPONENTS_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, Components, CAST(count(*) AS BIGINT) AS n_issues FROM open_rows GROUP BY project, Components"""

SECTION_OFFSETS_SQL = f"""WITH {OPEN_ROWS_CTE},
sizes AS (SELECT project, Components, count(*) AS n FROM open_rows GROUP BY project, Components)
SELECT a.project, a.Components, CAST(a.n AS BIGINT) AS issue_count,
  CAST(3 + coalesce((SELECT sum(b.n + 3) FROM sizes b WHERE b.project = a.project
      AND a.Components IS NOT NULL AND (b.Components IS NULL OR b.Components < a.Components)), 0) AS BIGINT) AS start_row
FROM sizes a"""

SORT_SECTIONS_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, batch, seq, Components,
  CAST(row_number() OVER (PARTITION BY project ORDER BY Components ASC NULLS FIRST, seq, batch) AS BIGINT) AS order_rank
FROM open_rows"""

NUMBER_ROWS_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT project, batch, seq, CAST(row_number() OVER (PARTITION BY project ORDER BY seq, batch) AS BIGINT) AS row_number
FROM report_rows"""

OPEN_BY_ASSIGNEE_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, Assignee, CAST(count(*) AS BIGINT) AS open_count FROM open_rows GROUP BY project, Assignee"""

OPEN_BY_STATUS_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, Status, CAST(count(*) AS BIGINT) AS n_rows, bool_or(is_open) AS is_open
FROM flagged GROUP BY project, Status"""

SPRINT_OPEN_COUNTS_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, Sprint, CAST(count(*) AS BIGINT) AS open_count FROM open_rows GROUP BY project, Sprint"""

COMPONENT_PRIORITY_MATRIX_SQL = f"""WITH {OPEN_ROWS_CTE}, {_DOMAIN}
SELECT o.project, o.Components, d.priority_rank, CAST(count(*) AS BIGINT) AS open_count
FROM open_rows o JOIN domain d ON o.Priority = d.priority
GROUP BY o.project, o.Components, d.priority_rank"""

FILTER_PROJECT_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT project, batch, seq, ID FROM report_rows WHERE project = 'PAY'"""

FILTER_STATUS_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT project, batch, seq, ID, Status FROM report_rows WHERE Status IN ('In Test', 'Failed')"""

FILTER_EQUALS_SQL = f"""WITH {REPORT_ROWS_CTE}
SELECT 'priority_null' AS which, project, batch, seq, ID FROM report_rows WHERE Priority IS NULL
UNION ALL
SELECT 'components_empty' AS which, project, batch, seq, ID FROM report_rows WHERE Components = ''"""

APPEND_ISSUES_SQL = f"""WITH {REPORT_ROWS_CTE},
req(request_no, project) AS (VALUES (1, 'PAY'), (2, 'HELP'), (3, 'PAY'))
SELECT req.request_no, r.project, r.batch, r.seq, r.ID FROM req JOIN report_rows r USING (project)"""

_FILL_TITLES = (
    "ID", "Summary", "Status", "Issue Type", "Sprint", "Type", "Components", "Priority", "Assignee",
    "Reporter", "Date Created", "Date Updated", "Resolution", "Description", "Environment", "Severity",
    "Latest Comment",
)
_FILL_CELLS = ", ".join(
    "{'title': '" + t + "', 'v': " + t.replace(" ", "_") + "}" for t in _FILL_TITLES
)

FIELD_FILL_RATES_SQL = f"""WITH {REPORT_ROWS_CTE},
long AS (SELECT project, unnest([{_FILL_CELLS}]) AS cell FROM report_rows)
SELECT project, cell.title AS title, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE cell.v IS NOT NULL AND cell.v <> '') AS BIGINT) AS filled,
  CAST(count(*) FILTER (WHERE cell.v IS NOT NULL AND cell.v <> '') AS DOUBLE) / count(*) AS fill_rate
FROM long GROUP BY project, cell.title"""

DATE_FIX_SQL = f"""SELECT DISTINCT project, batch, seq, fields.created AS created,
  {_truthy_date('fields.created')} AS date_fixed FROM issues"""

NAME_CONCAT_SQL = f"""SELECT DISTINCT project, batch, seq, {_COMPONENTS} AS Components,
  CAST(len(f.components) AS INTEGER) AS n_components FROM (SELECT *, fields AS f FROM issues)"""

LATEST_COMMENT_SQL = f"""SELECT DISTINCT project, batch, seq, {_LATEST_COMMENT} AS latest_comment
FROM (SELECT *, fields AS f FROM issues)"""

SPRINT_NAME_SQL = f"""SELECT DISTINCT project, batch, seq, {_SPRINT} AS Sprint FROM (SELECT *, fields AS f FROM issues)"""

GET_PATH_SQL = """SELECT DISTINCT project, batch, seq,
  CASE WHEN fields IS NULL OR fields.assignee IS NULL THEN 'nobody' ELSE fields.assignee.displayName END AS assignee_name,
  CAST(NULL AS VARCHAR) AS labels
FROM issues"""

SELECT_SOURCE_FIELDS_SQL = """SELECT CAST(count(*) AS INTEGER) AS n_fields, string_agg(field, ',' ORDER BY position) AS field_list
FROM field_map"""

SCAN_PROJECTS_SQL = """SELECT p.project, p.project_name,
  EXISTS (SELECT 1 FROM issues i WHERE i.project = p.project) AS has_issues
FROM projects p"""

ATTACH_PROJECT_SQL = """SELECT DISTINCT i.project, i.batch, i.seq, i.key, p.project_name
FROM issues i JOIN projects p ON i.project = p.project"""

RESUME_STOPPED_SCAN_SQL = """WITH scans AS (SELECT DISTINCT batch, project FROM page_log),
ok AS (SELECT batch, project, start_at AS s, start_at + returned AS e, total, fetched_at FROM page_log WHERE error IS NULL),
-- candidate coverage limits are 0 and every range end; the covered prefix
-- is the largest candidate c such that each point below c lies in a range.
cands AS (SELECT batch, project, 0 AS c FROM scans UNION SELECT batch, project, e FROM ok),
holes AS (
  SELECT c.batch, c.project, c.c FROM cands c
  WHERE EXISTS (
    SELECT 1 FROM (SELECT 0 AS pt UNION SELECT e FROM ok o2 WHERE o2.batch = c.batch AND o2.project = c.project) pts
    WHERE pts.pt < c.c AND NOT EXISTS (
      SELECT 1 FROM ok o WHERE o.batch = c.batch AND o.project = c.project AND o.s <= pts.pt AND pts.pt < o.e))
),
covered AS (
  SELECT batch, project, max(c) AS covered_to FROM cands
  WHERE NOT EXISTS (SELECT 1 FROM holes h WHERE h.batch = cands.batch AND h.project = cands.project AND h.c = cands.c)
  GROUP BY batch, project
),
latest_ok AS (
  SELECT batch, project, total FROM (
    SELECT *, row_number() OVER (PARTITION BY batch, project ORDER BY fetched_at DESC) AS rn FROM ok) WHERE rn = 1
),
latest_any AS (
  SELECT batch, project, max_results AS page_size FROM (
    SELECT *, row_number() OVER (PARTITION BY batch, project ORDER BY fetched_at DESC) AS rn FROM page_log) WHERE rn = 1
)
SELECT s.batch, s.project, CAST(c.covered_to AS BIGINT) AS covered_to, l.total,
  (l.total IS NOT NULL AND c.covered_to >= l.total) AS complete,
  CASE WHEN l.total IS NOT NULL AND c.covered_to >= l.total THEN NULL ELSE CAST(c.covered_to AS BIGINT) END AS next_start,
  a.page_size,
  CAST((SELECT count(*) FROM page_log p WHERE p.batch = s.batch AND p.project = s.project AND p.error IS NOT NULL) AS BIGINT) AS failed_requests
FROM scans s JOIN covered c USING (batch, project) LEFT JOIN latest_ok l USING (batch, project)
JOIN latest_any a USING (batch, project)"""

CHECK_PAGE_LOG_SQL = """WITH scans AS (SELECT DISTINCT batch, project FROM page_log),
latest_ok AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch, project, start_at ORDER BY fetched_at DESC) AS rn
    FROM page_log WHERE error IS NULL) WHERE rn = 1
),
pos AS (SELECT batch, project, seq, any_value(key) AS key, count(*) AS n FROM issues GROUP BY batch, project, seq)
SELECT s.batch, s.project,
  CAST((SELECT count(*) FROM page_log p WHERE p.batch = s.batch AND p.project = s.project) AS BIGINT) AS requests,
  CAST((SELECT count(*) FROM page_log p WHERE p.batch = s.batch AND p.project = s.project AND p.error IS NOT NULL) AS BIGINT) AS failed,
  CAST((SELECT count(DISTINCT p.start_at) FROM page_log p WHERE p.batch = s.batch AND p.project = s.project
        AND p.error IS NOT NULL AND NOT EXISTS (SELECT 1 FROM page_log q WHERE q.batch = p.batch AND q.project = p.project
        AND q.start_at = p.start_at AND q.error IS NULL)) AS BIGINT) AS unrecovered,
  coalesce((SELECT bool_or(p.returned < p.max_results AND p.start_at + p.returned < p.total) FROM page_log p
            WHERE p.batch = s.batch AND p.project = s.project AND p.error IS NULL), false) AS capped,
  CAST(coalesce((SELECT sum(l.returned) FROM latest_ok l WHERE l.batch = s.batch AND l.project = s.project), 0) AS BIGINT) AS reported,
  CAST(coalesce((SELECT sum(n) FROM pos WHERE pos.batch = s.batch AND pos.project = s.project), 0) AS BIGINT) AS landed_rows,
  CAST((SELECT count(*) FROM pos WHERE pos.batch = s.batch AND pos.project = s.project) AS BIGINT) AS landed_positions,
  CAST(coalesce((SELECT sum(n) FROM pos WHERE pos.batch = s.batch AND pos.project = s.project), 0)
       - (SELECT count(*) FROM pos WHERE pos.batch = s.batch AND pos.project = s.project) AS BIGINT) AS double_landed,
  CAST((SELECT count(*) FROM (SELECT key FROM pos WHERE pos.batch = s.batch AND pos.project = s.project
        GROUP BY key HAVING count(*) > 1)) AS BIGINT) AS keys_repeated
FROM scans s"""

DUPLICATE_POSITIONS_SQL = """SELECT batch, project, key, CAST(count(DISTINCT seq) AS BIGINT) AS n_positions,
  list_sort(list(DISTINCT seq)) AS seqs
FROM issues GROUP BY batch, project, key HAVING count(DISTINCT seq) >= 2"""

DELETED_ISSUES_SQL = f"""WITH {COMPLETE_SCANS_CTE},
latest AS (SELECT project, max(batch) AS latest_batch FROM complete GROUP BY project),
seen AS (SELECT DISTINCT i.project, i.batch, i.key FROM issues i JOIN complete USING (project, batch))
SELECT s.project, s.key, max(s.batch) AS last_seen_batch, l.latest_batch
FROM seen s JOIN latest l USING (project)
WHERE s.batch < l.latest_batch
  AND NOT EXISTS (SELECT 1 FROM seen t WHERE t.project = s.project AND t.batch = l.latest_batch AND t.key = s.key)
GROUP BY s.project, s.key, l.latest_batch"""

ISSUE_CHANGES_SQL = """WITH v AS (
  SELECT key, batch, arg_min(fields.status.name, seq) AS status, arg_min(fields.priority.name, seq) AS priority,
    min(seq) AS mseq
  FROM issues WHERE fields IS NOT NULL GROUP BY key, batch
),
vv AS (
  SELECT v.key, v.batch, i.fields.status.name AS status, i.fields.priority.name AS priority FROM v
  JOIN (SELECT DISTINCT key, batch, seq, fields FROM issues WHERE fields IS NOT NULL) i
    ON i.key = v.key AND i.batch = v.batch AND i.seq = v.mseq
),
seqd AS (
  SELECT *, lag(batch) OVER w AS from_batch, lag(status) OVER w AS old_status, lag(priority) OVER w AS old_priority
  FROM vv WINDOW w AS (PARTITION BY key ORDER BY batch)
)
SELECT key, from_batch, batch AS to_batch, old_status, status AS new_status, old_priority, priority AS new_priority
FROM seqd WHERE from_batch IS NOT NULL
  AND (old_status IS DISTINCT FROM status OR old_priority IS DISTINCT FROM priority)"""

LOOKUP_ISSUES_SQL = f"""WITH {CURRENT_CTE}
SELECT key, project, batch, fields.status.name AS Status FROM cur
WHERE key IN ('CORE-1', 'PAY-3', 'core-1', 'NOPE-1')"""

EXPLODE_COMMENTS_SQL = f"""WITH {CURRENT_CTE},
e AS (SELECT key, unnest(range(1, len(fields.comment.comments) + 1)) AS pos, fields.comment.comments AS cs FROM cur
      WHERE len(fields.comment.comments) > 0)
SELECT key, CAST(pos AS INTEGER) AS pos, cs[pos].id AS comment_id, cs[pos].author.displayName AS Author,
  cs[pos].body AS Body, {_date_fix('cs[pos].updated')} AS Updated
FROM e"""

COMMENTS_PER_AUTHOR_SQL = f"""WITH {CURRENT_CTE},
e AS (SELECT key, unnest(fields.comment.comments) AS c FROM cur)
SELECT c.author.displayName AS Author, CAST(count(*) AS BIGINT) AS n_comments, CAST(count(DISTINCT key) AS BIGINT) AS n_issues
FROM e GROUP BY c.author.displayName"""

NEWEST_COMMENT_SQL = f"""WITH {CURRENT_CTE},
e AS (SELECT key, unnest(range(1, len(fields.comment.comments) + 1)) AS pos, fields.comment.comments AS cs FROM cur
      WHERE len(fields.comment.comments) > 0),
t AS (SELECT key, pos, cs[pos].id AS comment_id, {_instant('cs[pos].updated')} AS updated_at, len(cs) AS n FROM e)
SELECT key, CAST(pos AS INTEGER) AS pos, comment_id, updated_at, pos = n AS is_last FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY updated_at DESC NULLS LAST, pos DESC) AS rn FROM t
) WHERE rn = 1"""

REFRESH_COMMENTS_SQL = f"""WITH {CURRENT_CTE},
fresh AS (
  SELECT key, comment FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) AS rn FROM comment_refresh) WHERE rn = 1
),
chosen AS (
  SELECT c.key, CASE WHEN r.key IS NULL THEN 'embedded' ELSE 'refresh' END AS source,
    CASE WHEN r.key IS NULL THEN c.fields.comment.comments ELSE r.comment.comments END AS cs
  FROM cur c LEFT JOIN fresh r USING (key)
)
SELECT key, source, CAST(len(cs) AS INTEGER) AS n_comments,
  CASE WHEN cs IS NULL THEN NULL WHEN len(cs) = 0 THEN ''
       ELSE coalesce('[' || cs[-1].author.displayName || ', ' || ({_date_fix('cs[-1].updated')}) || '] ' || cs[-1].body, '') END
    AS latest_comment
FROM chosen"""

ORPHAN_REFRESH_KEYS_SQL = """SELECT key, CAST(count(*) AS BIGINT) AS n_fetches, timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM comment_refresh WHERE key NOT IN (SELECT key FROM issues WHERE key IS NOT NULL) GROUP BY key"""

STALE_OPEN_ISSUES_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT key, project, fields.status.name AS Status, updated_at FROM cur)
SELECT key, project, Status, updated_at,
  CAST(floor(epoch(TIMESTAMP '2018-04-02 10:15:00' - updated_at) / 86400) AS BIGINT) AS days_idle
FROM c WHERE {_is_open('c')} AND updated_at IS NOT NULL
  AND updated_at < TIMESTAMP '2018-04-02 10:15:00' - INTERVAL 90 DAY"""

CREATED_PER_MONTH_SQL = f"""WITH {CURRENT_CTE}
SELECT project, CASE WHEN regexp_full_match(substr(fields.created, 1, 7), '[0-9]{{4}}-[0-9]{{2}}')
  THEN substr(fields.created, 1, 7) END AS month, CAST(count(*) AS BIGINT) AS n_issues
FROM cur GROUP BY ALL"""

RESOLUTION_COUNTS_SQL = f"""WITH {CURRENT_CTE},
c AS (SELECT project, fields.status.name AS Status, fields.resolution.name AS Resolution FROM cur)
SELECT project, {_is_open('c')} AS is_open, Resolution, CAST(count(*) AS BIGINT) AS n_issues FROM c GROUP BY ALL"""

RUN_LABELS_SQL = """SELECT batch,
  strftime(t, '%d/%m/%Y (%H:%M:%S)') AS run_stamp,
  strftime(t, '_%d_%m_%Y(%H.%M.%S)') AS file_suffix,
  'Results' || strftime(t, '_%d_%m_%Y(%H.%M.%S)') AS file_name
FROM (SELECT batch, date_trunc('second', timezone('UTC', min(fetched_at))) AS t FROM page_log GROUP BY batch)"""

CUSTOM_CONDITIONS_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, batch, seq,
  coalesce(Priority = 'P1 V. High' AND Assignee IS NULL, false) AS unassigned_urgent,
  coalesce(row_number() OVER w > 1 AND (lag(Status) OVER w IS DISTINCT FROM Status), false) AS status_changed
FROM open_rows WINDOW w AS (PARTITION BY project ORDER BY seq, batch)"""

_COND3 = "coalesce(regexp_full_match({c}, '\\s*[+-]?[0-9]+\\s*') AND TRY_CAST(trim({c}) AS DECIMAL(38,0)) > 2, false)"


def _any_condition(c: str) -> str:
    return f"(coalesce({c} = 'P1 V. High', false) OR coalesce({c} = 'S1', false) OR {_COND3.format(c=c)})"


FLAG_CELLS_SQL = f"""WITH {OPEN_ROWS_CTE}
SELECT project, batch, seq, {_any_condition('Priority')} AS flag_Priority, {_any_condition('Severity')} AS flag_Severity
FROM open_rows"""

COUNT_MATCHES_SQL = f"""WITH {OPEN_ROWS_CTE},
cells AS (SELECT Priority AS v FROM open_rows UNION ALL SELECT Severity FROM open_rows)
SELECT 1 AS condition_index, CAST(count(*) FILTER (WHERE v = 'P1 V. High') AS BIGINT) AS matches FROM cells
UNION ALL SELECT 2, CAST(count(*) FILTER (WHERE v = 'S1') AS BIGINT) FROM cells
UNION ALL SELECT 3, CAST(count(*) FILTER (WHERE {_COND3.format(c='v')}) AS BIGINT) FROM cells"""

ORDER_BY_DOMAIN_SQL = f"""WITH {OPEN_ROWS_CTE},
counts AS (SELECT project, Priority AS priority, count(*) AS issue_count FROM open_rows GROUP BY ALL),
ranked AS (
  SELECT *, coalesce(list_position(['PAY', 'CORE', 'HELP'], project), 0) AS pr,
            coalesce(list_position(['P1 V. High', 'P2 High', 'P3 Medium', 'P4 Low', 'P5 V. Low'], priority), 0) AS lr
  FROM counts
)
SELECT project, priority, CAST(issue_count AS BIGINT) AS issue_count,
  CAST(row_number() OVER (ORDER BY pr = 0, pr, project, priority IS NULL, lr = 0, lr, priority) AS BIGINT) AS sort_rank
FROM ranked"""

PRIORITY_MATRIX_SQL = f"""WITH {OPEN_ROWS_CTE}, {_DOMAIN}
SELECT d.priority_rank, d.priority,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = 'CORE' AND o.Priority = d.priority) AS BIGINT) AS CORE,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = 'PAY' AND o.Priority = d.priority) AS BIGINT) AS PAY,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = 'HELP' AND o.Priority = d.priority) AS BIGINT) AS HELP,
  CAST((SELECT count(*) FROM open_rows o WHERE o.project = 'SPARE' AND o.Priority = d.priority) AS BIGINT) AS SPARE
FROM domain d"""

REPORT_INDEX_SQL = f"""WITH {OPEN_ROWS_CTE},
views(view, vo) AS (VALUES ('all', 1), ('open', 2), ('by_item', 3)),
cnt AS (
  SELECT p.project, v.view, v.vo,
    CASE WHEN v.view = 'all' THEN (SELECT count(*) FROM report_rows r WHERE r.project = p.project)
         ELSE (SELECT count(*) FROM open_rows o WHERE o.project = p.project) END AS row_count
  FROM projects p, views v
)
SELECT CAST(row_number() OVER (ORDER BY project, vo) AS INTEGER) AS position, project, view,
  CASE view WHEN 'all' THEN 'All ' || project || ' Bugs' WHEN 'open' THEN 'Open ' || project || ' Bugs'
       ELSE 'Open ' || project || ' Bugs by Item' END AS label,
  CAST(row_count AS BIGINT) AS row_count, view || '/project=' || project AS path
FROM cnt WHERE view <> 'by_item' OR row_count > 0"""

SELECT_HEADINGS_SQL = f"""WITH {FLAT_ROWS_CTE}
SELECT project, batch, seq, ID, Priority, '' AS Nope, Status FROM flat"""

APPLY_TRANSFORMS_SQL = f"""SELECT DISTINCT project, batch, seq,
  CASE WHEN fields.summary IS NULL OR fields.summary = '' THEN fields.summary ELSE trim(fields.summary, ' ') END AS Summary,
  {_truthy_date('fields.created')} AS Date_Created
FROM issues"""

RENDER_CELLS_SQL = """SELECT DISTINCT project, batch, seq,
  coalesce(key, '') AS ID, coalesce(fields.summary, '') AS Summary, coalesce(fields.status.name, '') AS Status,
  coalesce(fields.issuetype.name, '') AS Issue_Type, '' AS Sprint, coalesce(fields.customfield_11100.value, '') AS Type,
  '' AS Components, coalesce(fields.priority.name, '') AS Priority, coalesce(fields.assignee.displayName, '') AS Assignee,
  coalesce(fields.reporter.displayName, '') AS Reporter, coalesce(fields.created, '') AS Date_Created,
  coalesce(fields.updated, '') AS Date_Updated, coalesce(fields.resolution.name, '') AS Resolution,
  coalesce(fields.description, '') AS Description, coalesce(fields.customfield_10101.value, '') AS Environment,
  coalesce(fields.customfield_10405.value, '') AS Severity, '' AS Latest_Comment
FROM issues"""

LAND_ISSUES_SQL = """WITH pos AS (SELECT DISTINCT key, project, batch, seq, fetched_at, fields FROM issues)
SELECT key, project, batch, seq, timezone('UTC', fetched_at) AS fetched_at,
  CASE WHEN fields IS NULL THEN 'no fields'
       WHEN project NOT IN (SELECT project FROM projects) THEN 'unknown project'
       WHEN key IS NULL OR NOT starts_with(key, project || '-')
            OR NOT regexp_full_match(substr(key, length(project) + 2), '[0-9]+')
         THEN 'bad key'
       WHEN fields.created IS NULL OR fields.created = '' THEN 'no created'
  END AS reason
FROM pos"""

UPSERT_ISSUE_BATCH_SQL = CURRENT_ISSUES_SQL

REOPENED_ISSUES_SQL = f"""WITH v AS (
  SELECT key, batch, min(seq) AS mseq FROM issues WHERE fields IS NOT NULL GROUP BY key, batch
),
vv AS (
  SELECT v.key, v.batch, i.project, i.fields.status.name AS status FROM v
  JOIN (SELECT DISTINCT key, project, batch, seq, fields FROM issues WHERE fields IS NOT NULL) i
    ON i.key = v.key AND i.batch = v.batch AND i.seq = v.mseq
),
pairs AS (
  SELECT key, project, batch AS to_batch, status AS new_status,
    lag(batch) OVER w AS from_batch, lag(status) OVER w AS old_status, lag(project) OVER w AS old_project
  FROM vv WINDOW w AS (PARTITION BY key ORDER BY batch)
),
p AS (SELECT * FROM pairs WHERE from_batch IS NOT NULL),
newp AS (SELECT p.*, {_is_open('p', 'new_status')} AS new_open FROM p),
oldp AS (SELECT n.*, {_IS_OPEN.format(r='n', c='old_status').replace('n.project', 'n.old_project')} AS old_open FROM newp n)
SELECT key, project, from_batch, to_batch, old_status, new_status FROM oldp WHERE new_open AND NOT old_open"""

STREAM_PAGE_MONITOR_SQL = """SELECT batch, project, start_at,
  CAST(count(*) FILTER (WHERE error IS NOT NULL) AS BIGINT) AS failures,
  arg_max(error, fetched_at) FILTER (WHERE error IS NOT NULL) AS last_error
FROM page_log GROUP BY batch, project, start_at
HAVING count(*) FILTER (WHERE error IS NOT NULL) > 0 AND count(*) FILTER (WHERE error IS NULL) = 0"""

STREAM_COMMENT_REFRESH_SQL = """SELECT key, timezone('UTC', fetched_at) AS fetched_at, comment IS NULL AS absent,
  CAST(len(comment.comments) AS INTEGER) AS n_comments, comment.comments[-1].id AS last_comment_id
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) AS rn FROM comment_refresh)
WHERE rn = 1"""

STREAM_OPEN_PRIORITY_COUNTS_SQL = f"""WITH {CURRENT_CTE}, {_DOMAIN},
c AS (SELECT key, project, fields.status.name AS Status, fields.priority.name AS Priority FROM cur),
o AS (SELECT * FROM c WHERE {_is_open('c')})
SELECT p.project, d.priority_rank, d.priority,
  CAST((SELECT count(*) FROM o WHERE o.project = p.project AND o.Priority = d.priority) AS BIGINT) AS issue_count
FROM projects p, domain d"""

EXPORT_COMMENTS_SQL = f"""WITH {CURRENT_CTE},
fresh AS (
  SELECT key, comment FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) AS rn FROM comment_refresh) WHERE rn = 1
),
chosen AS (
  SELECT c.key, c.project, CASE WHEN r.key IS NULL THEN 'embedded' ELSE 'refresh' END AS source,
    CASE WHEN r.key IS NULL THEN c.fields.comment.comments ELSE r.comment.comments END AS cs
  FROM cur c LEFT JOIN fresh r USING (key)
),
e AS (SELECT key, project, source, cs, unnest(range(1, len(cs) + 1)) AS pos FROM chosen WHERE len(cs) > 0)
SELECT key, project, source, CAST(pos AS INTEGER) AS pos, cs[pos].id AS comment_id,
  cs[pos].author.displayName AS Author, cs[pos].body AS Body, {_date_fix('cs[pos].updated')} AS Updated
FROM e"""

_STAMP = "' [02/04/2018 (10:15:00)]'"
_FLAT = ("ID, Summary, Status, Issue_Type, Sprint, Type, Components, Priority, Assignee, Reporter, "
         "Date_Created, Date_Updated, Resolution, Description, Environment, Severity, Latest_Comment")
_NULL_FLAT = ", ".join(
    f"CAST(NULL AS VARCHAR) AS {c.strip()}" if c.strip() != "Priority" else "d.priority AS Priority"
    for c in _FLAT.split(",")
)

BUG_REPORT_SQL = f"""WITH {OPEN_ROWS_CTE}, {_DOMAIN},
allv AS (
  SELECT r.project, 'all' AS view, CAST(NULL AS VARCHAR) AS section,
    row_number() OVER (PARTITION BY r.project ORDER BY r.seq) AS row_number,
    'All ' || r.project || ' Bugs ' || r.project || ' - ' || p.project_name || ' Count:'
      || CAST(count(*) OVER (PARTITION BY r.project) AS VARCHAR) || {_STAMP} AS title,
    CAST(NULL AS BIGINT) AS issue_count, {_FLAT}
  FROM report_rows r JOIN projects p USING (project)
),
openv AS (
  SELECT r.project, 'open' AS view, CAST(NULL AS VARCHAR) AS section,
    row_number() OVER (PARTITION BY r.project ORDER BY r.seq) AS row_number,
    'Open ' || r.project || ' Bugs ' || r.project || ' - ' || p.project_name || ' Count:'
      || CAST(count(*) OVER (PARTITION BY r.project) AS VARCHAR) || {_STAMP} AS title,
    CAST(NULL AS BIGINT) AS issue_count, {_FLAT}
  FROM open_rows r JOIN projects p USING (project)
),
itemv AS (
  SELECT r.project, 'by_item' AS view, r.Components AS section,
    row_number() OVER (PARTITION BY r.project, r.Components ORDER BY r.seq) AS row_number,
    'Open ' || r.project || ' Bugs by Item ' || r.project || ' - ' || p.project_name || ' Count:'
      || CAST(count(*) OVER (PARTITION BY r.project, r.Components) AS VARCHAR) || {_STAMP} AS title,
    CAST(NULL AS BIGINT) AS issue_count, {_FLAT}
  FROM open_rows r JOIN projects p USING (project)
),
prio AS (
  SELECT p.project, 'priority' AS view, CAST(NULL AS VARCHAR) AS section, d.priority_rank AS row_number,
    CAST(NULL AS VARCHAR) AS title,
    CAST((SELECT count(*) FROM open_rows o WHERE o.project = p.project AND o.Priority = d.priority) AS BIGINT) AS issue_count,
    {_NULL_FLAT}
  FROM projects p, domain d
)
SELECT project, view, section, CAST(row_number AS BIGINT) AS row_number, title, issue_count, {_FLAT} FROM allv
UNION ALL SELECT project, view, section, CAST(row_number AS BIGINT), title, issue_count, {_FLAT} FROM openv
UNION ALL SELECT project, view, section, CAST(row_number AS BIGINT), title, issue_count, {_FLAT} FROM itemv
UNION ALL SELECT project, view, section, CAST(row_number AS BIGINT), title, issue_count, {_FLAT} FROM prio"""

WRITE_REPORT_SQL = BUG_REPORT_SQL

CHOSEN_REPORT_SQL = f"""SELECT CAST(list_position(['HELP', 'CORE', 'NOPE', 'SPARE'], project) AS INTEGER) AS request_no,
  project, view, section, row_number, title, issue_count, ID, Priority, '' AS Owner, Status
FROM ({BUG_REPORT_SQL}) WHERE project IN ('HELP', 'CORE', 'NOPE', 'SPARE')"""

_INDEX_BODY = REPORT_INDEX_SQL.split(f"WITH {OPEN_ROWS_CTE},", 1)[1]

REPORT_TITLE_SQL = f"""WITH {OPEN_ROWS_CTE},
idx AS (WITH {_INDEX_BODY.strip()})
SELECT i.project, i.view, CAST(NULL AS VARCHAR) AS section, false AS is_section,
  i.label || ' ' || i.project || ' - ' || p.project_name || ' Count:' || CAST(i.row_count AS VARCHAR) || {_STAMP} AS title
FROM idx i JOIN projects p USING (project)
UNION ALL
SELECT o.project, 'by_item', o.Components, true,
  'Open ' || o.project || ' Bugs by Item ' || o.project || ' - ' || p.project_name || ' Count:'
    || CAST(count(*) AS VARCHAR) || {_STAMP}
FROM open_rows o JOIN projects p USING (project) GROUP BY o.project, o.Components, p.project_name"""

EXTEND_REPORT_SQL = f"""WITH {OPEN_ROWS_CTE},
idx AS (WITH {_INDEX_BODY.strip()}),
added AS (
  SELECT project, count(*) AS row_count FROM (SELECT DISTINCT project, Assignee FROM open_rows) GROUP BY project
)
SELECT position, project, view, label, row_count FROM idx
UNION ALL
SELECT CAST((SELECT max(position) FROM idx) + row_number() OVER (ORDER BY project) AS INTEGER), project, 'by_assignee',
  'Open ' || project || ' Bugs by Assignee', CAST(row_count AS BIGINT)
FROM added"""

# The state of every issue after every run, found anew for each run.
_STATES_CTE = f"""runs AS (
  SELECT batch AS run, lag(batch) OVER (ORDER BY batch) AS before, lead(batch) OVER (ORDER BY batch) AS after
  FROM (SELECT DISTINCT batch FROM issues)
),
delivered AS (
  SELECT DISTINCT key, project, batch, seq, {_instant('fields.updated')} AS updated_at, fields.status.name AS Status,
    fields.priority.name AS Priority, fields.assignee.displayName AS Assignee, fields.resolution.name AS Resolution
  FROM issues WHERE fields IS NOT NULL
),
states AS (
  SELECT * FROM (
    SELECT r.*, d.*, row_number() OVER (
      PARTITION BY r.run, d.key ORDER BY updated_at DESC NULLS LAST, batch DESC, seq, project DESC) AS rn
    FROM runs r JOIN delivered d ON d.batch <= r.run) WHERE rn = 1
)"""

ISSUE_HISTORY_SQL = f"""WITH {_STATES_CTE},
begun AS (
  SELECT s.* FROM states s WHERE NOT EXISTS (
    SELECT 1 FROM states b WHERE b.run = s.before AND b.key = s.key AND b.project = s.project
      AND b.Status IS NOT DISTINCT FROM s.Status AND b.Priority IS NOT DISTINCT FROM s.Priority
      AND b.Assignee IS NOT DISTINCT FROM s.Assignee AND b.Resolution IS NOT DISTINCT FROM s.Resolution)
)
SELECT key, run AS from_batch, lead(run) OVER (PARTITION BY key ORDER BY run) AS to_batch,
  project, Status, Priority, Assignee, Resolution
FROM begun"""

OPEN_ISSUE_FLOW_SQL = f"""WITH {_STATES_CTE},
opened_state AS (SELECT run, before, after, key, project FROM (SELECT s.*, {_is_open('s')} AS is_open FROM states s) WHERE is_open),
known AS (SELECT project, min(run) AS first_run FROM states GROUP BY project),
came AS (
  SELECT run, project, count(*) AS n FROM opened_state a
  WHERE NOT EXISTS (SELECT 1 FROM opened_state b WHERE b.run = a.before AND b.key = a.key AND b.project = a.project)
  GROUP BY run, project
),
went AS (
  SELECT after AS run, project, count(*) AS n FROM opened_state a
  WHERE after IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM opened_state b WHERE b.run = a.after AND b.key = a.key AND b.project = a.project)
  GROUP BY after, project
),
held AS (SELECT run, project, count(*) AS n FROM opened_state GROUP BY run, project)
SELECT r.run AS batch, k.project, coalesce(c.n, 0) AS opened, coalesce(w.n, 0) AS closed, coalesce(h.n, 0) AS open_count
FROM runs r JOIN known k ON k.first_run <= r.run
LEFT JOIN came c ON c.run = r.run AND c.project = k.project
LEFT JOIN went w ON w.run = r.run AND w.project = k.project
LEFT JOIN held h ON h.run = r.run AND h.project = k.project"""

ASSIGNEE_LOAD_TREND_SQL = f"""WITH {_STATES_CTE},
held AS (
  SELECT run, Assignee, count(*) AS n FROM (SELECT s.*, {_is_open('s')} AS is_open FROM states s) WHERE is_open GROUP BY run, Assignee
),
known AS (SELECT Assignee, min(run) AS first_run FROM held GROUP BY Assignee)
SELECT r.run AS batch, k.Assignee, coalesce(h.n, 0) AS open_count
FROM runs r JOIN known k ON k.first_run <= r.run
LEFT JOIN held h ON h.run = r.run AND h.Assignee IS NOT DISTINCT FROM k.Assignee"""

MISSPELT_LABELS_SQL = f"""WITH {REPORT_ROWS_CTE}, {_DOMAIN},
labels AS (
  SELECT DISTINCT p.project, 'Status' AS title, o.status AS label FROM projects p JOIN open_statuses o
    ON o.project IS NOT DISTINCT FROM (SELECT max(x.project) FROM open_statuses x WHERE x.project = p.project)
  UNION ALL SELECT p.project, 'Priority', d.priority FROM projects p, domain d
),
cells AS (
  SELECT project, 'Status' AS title, Status AS value FROM report_rows
  UNION ALL SELECT project, 'Priority', Priority FROM report_rows
),
counts AS (SELECT project, title, value, count(*) AS n_rows FROM cells WHERE value IS NOT NULL GROUP BY ALL)
SELECT c.project, c.title, c.value, l.label, c.n_rows FROM counts c JOIN labels l
  ON l.project = c.project AND l.title = c.title
  AND translate(trim(c.value, chr(32) || chr(9) || chr(10) || chr(13) || chr(160)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    = translate(trim(l.label, chr(32) || chr(9) || chr(10) || chr(13) || chr(160)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE NOT EXISTS (SELECT 1 FROM labels e WHERE e.project = c.project AND e.title = c.title AND e.label = c.value)"""

FINISH_STOPPED_SCANS_SQL = f"""WITH stopped AS (SELECT batch, project FROM ({RESUME_STOPPED_SCAN_SQL}) WHERE NOT complete),
{COMPLETE_SCANS_CTE},
source AS (SELECT project, max(batch) AS batch FROM complete GROUP BY project),
held AS (SELECT DISTINCT i.project, i.seq, i.key FROM issues i JOIN source USING (project, batch))
SELECT s.batch, s.project, h.seq, h.key FROM stopped s JOIN held h USING (project)
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.batch = s.batch AND ok.project = s.project AND ok.s <= h.seq AND h.seq < ok.e)"""

LIKELY_DUPLICATES_SQL = f"""WITH {CURRENT_CTE},
words AS (
  SELECT key, project, fields.status.name AS Status,
    list_sort(list_distinct(regexp_extract_all(translate(fields.summary, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+'))) AS w FROM cur
),
open_words AS (SELECT * FROM words c WHERE {_is_open('c')} AND len(w) > 0),
pairs AS (
  SELECT a.key, b.key AS other, len(list_intersect(a.w, b.w)) AS shared, len(a.w) + len(b.w) AS held
  FROM open_words a JOIN words b ON a.key <> b.key AND len(b.w) BETWEEN len(a.w) * 0.8 AND len(a.w) * 1.25
)
SELECT key, other AS similar_key, CAST(shared AS DOUBLE) / (held - shared) AS similarity FROM pairs
WHERE shared * 5 >= (held - shared) * 4
QUALIFY row_number() OVER (PARTITION BY key ORDER BY CAST(shared AS DOUBLE) / (held - shared) DESC, other) = 1"""

COMMENT_ARCHIVE_SQL = """WITH lists AS (
  SELECT DISTINCT key, fetched_at, 0 AS again, batch, seq, project, fields.comment.comments AS cs FROM issues
  UNION ALL SELECT DISTINCT key, fetched_at, 1, 0, 0, '', comment.comments FROM comment_refresh
),
aged AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY fetched_at, again, batch, seq DESC, project) AS age,
    count(*) OVER (PARTITION BY key) AS n_lists
  FROM lists WHERE cs IS NOT NULL
),
seen AS (SELECT * EXCLUDE (cs), unnest(cs) AS c, generate_subscripts(cs, 1) AS pos FROM aged)
SELECT key, c.id AS comment_id, c.author.displayName AS Author, c.body AS Body,
  min(fetched_at) OVER (PARTITION BY key, c.id) AS first_seen, fetched_at AS last_seen, age < n_lists AS deleted
FROM seen WHERE c.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key, c.id ORDER BY age DESC, pos DESC) = 1"""

_TITLES = (
    "ID", "Summary", "Status", "Issue Type", "Sprint", "Type", "Components", "Priority", "Assignee", "Reporter",
    "Date Created", "Date Updated", "Resolution", "Description", "Environment", "Severity", "Latest Comment",
)
_CELLS = ", ".join(f"{{'title': '{t}', 'o': o.{t.replace(' ', '_')}, 'n': n.{t.replace(' ', '_')}}}" for t in _TITLES)

COMPARE_REPORTS_SQL = f"""WITH {COMPLETE_SCANS_CTE}, {FLAT_ROWS_CTE},
before AS (
  SELECT c.project, max(c.batch) AS batch FROM complete c JOIN chosen l ON l.project = c.project AND c.batch < l.batch GROUP BY c.project
),
first_rows AS (SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY project, batch, ID ORDER BY seq) = 1),
o AS (SELECT f.* FROM first_rows f JOIN before USING (project, batch)),
n AS (SELECT f.* FROM first_rows f JOIN chosen USING (project, batch) WHERE project IN (SELECT project FROM before)),
cells AS (SELECT n.project, n.ID AS key, unnest([{_CELLS}]) AS c FROM o JOIN n ON o.project = n.project AND o.ID = n.ID)
SELECT project, key, 'changed' AS change, c.title AS title, c.o AS old_value, c.n AS new_value FROM cells WHERE c.o IS DISTINCT FROM c.n
UNION ALL SELECT project, ID, 'new', NULL, NULL, NULL FROM n WHERE (project, ID) NOT IN (SELECT (project, ID) FROM o)
UNION ALL SELECT project, ID, 'gone', NULL, NULL, NULL FROM o WHERE (project, ID) NOT IN (SELECT (project, ID) FROM n)"""

FIRST_RESPONSE_TIMES_SQL = f"""WITH {CURRENT_CTE},
fresh AS (SELECT key, comment FROM comment_refresh QUALIFY row_number() OVER (PARTITION BY key ORDER BY fetched_at DESC) = 1),
lists AS (
  SELECT c.key, c.project, c.fields.reporter.displayName AS reporter, {_instant('c.fields.created')} AS created,
    CASE WHEN r.key IS NULL THEN c.fields.comment.comments ELSE r.comment.comments END AS cs
  FROM cur c LEFT JOIN fresh r USING (key)
),
answers AS (SELECT key, reporter, created, c.author.displayName AS author, {_instant('c.created')} AS answered FROM (SELECT *, unnest(cs) AS c FROM lists)),
firsts AS (SELECT key, min(answered) AS answered FROM answers WHERE author IS NOT NULL AND author IS DISTINCT FROM reporter AND answered >= created GROUP BY key),
waits AS (
  SELECT project, (epoch_ms(answered) - epoch_ms(created)) / 3600000.0 AS wait FROM lists LEFT JOIN firsts USING (key) WHERE created IS NOT NULL
),
ordered AS (SELECT project, list(wait ORDER BY wait) FILTER (WHERE wait IS NOT NULL) AS w, count(*) AS n FROM waits GROUP BY project)
SELECT project, n AS n_issues, n - coalesce(len(w), 0) AS n_unanswered,
  CAST(w[(len(w) + 1) // 2] AS DOUBLE) AS median_hours, CAST(w[(len(w) * 9 + 9) // 10] AS DOUBLE) AS p90_hours
FROM ordered"""

_WORDS = "regexp_extract_all(translate({s}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')"

SEARCH_TEXT_SQL = f"""WITH {CURRENT_CTE},
texts AS (
  SELECT key, concat_ws(' ', fields.summary, fields.description, array_to_string(list_transform(fields.comment.comments, lambda c: c.body), ' ')) AS t FROM cur
),
words AS (SELECT key, unnest({_WORDS.format(s='t')}) AS word FROM texts),
lengths AS (SELECT key, count(*) AS length FROM words GROUP BY key),
counts AS (SELECT key, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS n FROM words GROUP BY key, word),
queries(query) AS (VALUES ('login timeout'), ('Invoice export crash'), ('größe'), ('login login zzzz')),
asked AS (SELECT DISTINCT query, unnest({_WORDS.format(s='query')}) AS word FROM queries),
scores AS (
  SELECT query, key, round(sum(ln(((SELECT count(*) FROM lengths) + 1) / (n + 0.5)) * 2.2 * f
    / (f + 0.3 + 0.9 * length / (SELECT avg(length) FROM lengths))), 6) AS score
  FROM asked JOIN counts USING (word) JOIN lengths USING (key) GROUP BY query, key
)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, key) AS INTEGER) AS rank, key, score
FROM scores QUALIFY rank <= 10"""

_QUERIES = {
    "extract_fields": EXTRACT_FIELDS_SQL,
    "scan_issues": SCAN_ISSUES_SQL,
    "current_issues": CURRENT_ISSUES_SQL,
    "upsert_issue_batch": UPSERT_ISSUE_BATCH_SQL,
    "open_issues": OPEN_ISSUES_SQL,
    "priority_counts": PRIORITY_COUNTS_SQL,
    "view_counts": VIEW_COUNTS_SQL,
    "project_summary": PROJECT_SUMMARY_SQL,
    "component_sections": COMPONENT_SECTIONS_SQL,
    "distinct_components": DISTINCT_COMPONENTS_SQL,
    "section_offsets": SECTION_OFFSETS_SQL,
    "sort_sections": SORT_SECTIONS_SQL,
    "number_rows": NUMBER_ROWS_SQL,
    "open_by_assignee": OPEN_BY_ASSIGNEE_SQL,
    "open_by_status": OPEN_BY_STATUS_SQL,
    "sprint_open_counts": SPRINT_OPEN_COUNTS_SQL,
    "component_priority_matrix": COMPONENT_PRIORITY_MATRIX_SQL,
    "filter_project": FILTER_PROJECT_SQL,
    "filter_status": FILTER_STATUS_SQL,
    "filter_equals": FILTER_EQUALS_SQL,
    "append_issues": APPEND_ISSUES_SQL,
    "field_fill_rates": FIELD_FILL_RATES_SQL,
    "date_fix": DATE_FIX_SQL,
    "name_concat": NAME_CONCAT_SQL,
    "latest_comment": LATEST_COMMENT_SQL,
    "sprint_name": SPRINT_NAME_SQL,
    "get_path": GET_PATH_SQL,
    "select_source_fields": SELECT_SOURCE_FIELDS_SQL,
    "scan_projects": SCAN_PROJECTS_SQL,
    "attach_project": ATTACH_PROJECT_SQL,
    "resume_stopped_scan": RESUME_STOPPED_SCAN_SQL,
    "check_page_log": CHECK_PAGE_LOG_SQL,
    "duplicate_positions": DUPLICATE_POSITIONS_SQL,
    "deleted_issues": DELETED_ISSUES_SQL,
    "issue_changes": ISSUE_CHANGES_SQL,
    "lookup_issues": LOOKUP_ISSUES_SQL,
    "explode_comments": EXPLODE_COMMENTS_SQL,
    "comments_per_author": COMMENTS_PER_AUTHOR_SQL,
    "newest_comment": NEWEST_COMMENT_SQL,
    "refresh_comments": REFRESH_COMMENTS_SQL,
    "orphan_refresh_keys": ORPHAN_REFRESH_KEYS_SQL,
    "stale_open_issues": STALE_OPEN_ISSUES_SQL,
    "created_per_month": CREATED_PER_MONTH_SQL,
    "resolution_counts": RESOLUTION_COUNTS_SQL,
    "run_labels": RUN_LABELS_SQL,
    "custom_conditions": CUSTOM_CONDITIONS_SQL,
    "flag_cells": FLAG_CELLS_SQL,
    "count_matches": COUNT_MATCHES_SQL,
    "order_by_domain": ORDER_BY_DOMAIN_SQL,
    "priority_matrix": PRIORITY_MATRIX_SQL,
    "report_index": REPORT_INDEX_SQL,
    "select_headings": SELECT_HEADINGS_SQL,
    "apply_transforms": APPLY_TRANSFORMS_SQL,
    "render_cells": RENDER_CELLS_SQL,
    "land_issues": LAND_ISSUES_SQL,
    "stream_land_issues": LAND_ISSUES_SQL,
    "stream_current_issues": CURRENT_ISSUES_SQL,
    "stream_open_priority_counts": STREAM_OPEN_PRIORITY_COUNTS_SQL,
    "stream_page_monitor": STREAM_PAGE_MONITOR_SQL,
    "stream_comment_refresh": STREAM_COMMENT_REFRESH_SQL,
    "export_comments": EXPORT_COMMENTS_SQL,
    "bug_report": BUG_REPORT_SQL,
    "chosen_report": CHOSEN_REPORT_SQL,
    "write_report": WRITE_REPORT_SQL,
    "report_title": REPORT_TITLE_SQL,
    "extend_report": EXTEND_REPORT_SQL,
    "reopened_issues": REOPENED_ISSUES_SQL,
    "issue_history": ISSUE_HISTORY_SQL,
    "open_issue_flow": OPEN_ISSUE_FLOW_SQL,
    "assignee_load_trend": ASSIGNEE_LOAD_TREND_SQL,
    "misspelt_labels": MISSPELT_LABELS_SQL,
    "finish_stopped_scans": FINISH_STOPPED_SCANS_SQL,
    "likely_duplicates": LIKELY_DUPLICATES_SQL,
    "comment_archive": COMMENT_ARCHIVE_SQL,
    "compare_reports": COMPARE_REPORTS_SQL,
    "first_response_times": FIRST_RESPONSE_TIMES_SQL,
    "search_text": SEARCH_TEXT_SQL,
}


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return dict(_QUERIES)
