"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the tests.

Each constant is one self-contained query over the stored tables registered
as views under their own names (``alert_rows``, ``workbook_files``, ...).
They are written independently of the Spark plans, row by row in SQL, so a
test that compares the two checks the plan rather than restating it.
Approximate jobs (quantiles, distinct sketches) are stated by their exact
values, which are among the values they may return; the tests also check
their error bounds.  Iterative logic (ordered rewriting, centroids) is
checked in the tests by brute force instead.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"

_TEXT = ("alert_ref", "date_alerte", "date_evenement", "region_accueil", "cercle_accueil",
         "commune_accueil", "effectifs_menages", "effectifs_individus", "type_choc",
         "source_info", "observations")


def _cell(x: str) -> str:
    return (f"(CASE WHEN trim({x}, {_WS}) IN ('', 'N/A', 'NA', 'RAS') THEN NULL "
            f"ELSE trim({x}, {_WS}) END)")


def _repair(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, 'ç', '9'), ':', '/')"


def _ymd(s: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{1,2}}([:/][0-9]{{2}}){{1,2}}([.][0-9]+)?)?') "
        f"THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({s}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}( [0-9]{{1,2}}([:/][0-9]{{2}}){{1,2}}([.][0-9]+)?)?') "
        f"THEN CAST(try_strptime(substr({s}, 1, 10), '%Y/%m/%d') AS DATE) END)"
    )


def _serial(s: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({s}, '[0-9]+([.][0-9]+)?') AND TRY_CAST({s} AS DOUBLE) > 0 "
        f"AND floor(TRY_CAST({s} AS DOUBLE)) <= 2958465 "
        f"THEN DATE '1899-12-30' + CAST(floor(TRY_CAST({s} AS DOUBLE)) AS INTEGER) END)"
    )


def _date(x: str) -> str:
    return f"coalesce({_ymd(_repair(x))}, {_serial(_repair(x))})"


def _number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({x} AS DOUBLE) END)"


def _parent(x: str) -> str:
    return f"substr({x}, 1, greatest(length({x}) - 2, 0))"


# Typed lines, canonical places and district tuples; ``clean`` keeps matches only.
_CLEAN_CTES = f"""
typed AS (
  SELECT file_id, sheet_row, {_cell('alert_ref')} AS alert_ref,
         {_date(_cell('date_evenement'))} AS event_date,
         {_cell('cercle_accueil')} AS place0,
         {_number(_cell('effectifs_menages'))} AS households,
         region_accueil, commune_accueil
  FROM alert_rows
),
lookup AS (
  SELECT alias, arg_min(canonical, position) AS canonical FROM place_aliases GROUP BY alias
),
canon AS (
  SELECT t.*, coalesce(l.canonical, t.place0) AS place
  FROM typed t LEFT JOIN lookup l ON t.place0 = l.alias
),
districts AS (SELECT DISTINCT adm1_name, adm1_code, adm2_name, adm2_code FROM gazetteer),
resolved AS (
  SELECT c.file_id, c.sheet_row, c.alert_ref, c.event_date, c.place, c.households,
         g.adm1_name, {_parent('g.adm2_code')} AS adm1_code, g.adm2_code, c.region_accueil,
         c.commune_accueil
  FROM canon c LEFT JOIN districts g ON c.place = g.adm2_name
),
clean AS (SELECT * FROM resolved WHERE adm2_code IS NOT NULL),
cur AS (
  SELECT feed, file_id FROM (
    SELECT feed, file_id, row_number() OVER (
      PARTITION BY feed ORDER BY modified_at DESC, path DESC, file_id DESC) AS rn
    FROM workbook_files) WHERE rn = 1
),
current AS (SELECT cur.feed, clean.* FROM clean JOIN cur USING (file_id)),
in_range AS (
  SELECT * FROM current
  WHERE event_date >= DATE '2018-01-01' AND event_date <= current_date
)
"""

_CLEAN_COLS = ("file_id, sheet_row, alert_ref, event_date, place, households, adm1_name, "
               "adm1_code, adm2_code")

CLEAN_ALERTS = f"WITH {_CLEAN_CTES} SELECT {_CLEAN_COLS} FROM clean"

CURRENT_ALERTS = f"WITH {_CLEAN_CTES} SELECT feed, {_CLEAN_COLS} FROM current"

JOIN_PLACE_CODES = f"WITH {_CLEAN_CTES} SELECT {_CLEAN_COLS} FROM resolved"

SUMMARY_BY_DISTRICT = f"""WITH {_CLEAN_CTES}
SELECT adm2_code, coalesce(sum(households), 0) AS total_households, count(*) AS alert_count
FROM in_range GROUP BY adm2_code"""

SUMMARY_BY_REGION = f"""WITH {_CLEAN_CTES}
SELECT adm1_code, coalesce(sum(households), 0) AS total_households, count(*) AS alert_count
FROM in_range GROUP BY adm1_code"""

DISTRICT_REPORT = f"""WITH {_CLEAN_CTES},
s AS (SELECT adm2_code, coalesce(sum(households), 0) AS total_households, count(*) AS alert_count
      FROM in_range GROUP BY adm2_code)
SELECT d.adm1_name, d.adm2_name, s.total_households, s.alert_count, d.adm1_code, s.adm2_code
FROM s JOIN districts d ON s.adm2_code = d.adm2_code"""

REGION_REPORT = f"""WITH {_CLEAN_CTES},
s AS (SELECT adm1_code, coalesce(sum(households), 0) AS total_households, count(*) AS alert_count
      FROM in_range GROUP BY adm1_code),
r AS (SELECT DISTINCT adm1_name, adm1_code FROM gazetteer)
SELECT r.adm1_name, s.total_households, s.alert_count, s.adm1_code
FROM s LEFT JOIN r ON s.adm1_code = r.adm1_code"""

SORT_REPORT = f"""WITH {_CLEAN_CTES},
s AS (SELECT adm2_code, coalesce(sum(households), 0) AS total_households, count(*) AS alert_count
      FROM in_range GROUP BY adm2_code),
rep AS (SELECT d.adm1_name, d.adm2_name, s.total_households, s.alert_count, d.adm1_code, s.adm2_code
        FROM s JOIN districts d ON s.adm2_code = d.adm2_code)
SELECT row_number() OVER (ORDER BY total_households DESC NULLS LAST, adm2_code ASC NULLS FIRST,
                          adm2_name ASC NULLS FIRST, adm1_code ASC NULLS FIRST,
                          adm1_name ASC NULLS FIRST) AS position, *
FROM rep"""

REPORT_CAPTIONS = f"""WITH {_CLEAN_CTES},
s AS (SELECT adm2_code FROM in_range GROUP BY adm2_code),
rep AS (SELECT s.adm2_code FROM s JOIN districts d ON s.adm2_code = d.adm2_code),
m AS (SELECT ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août',
              'septembre', 'octobre', 'novembre', 'décembre'] AS names)
SELECT 'Alertes - Carte par cercles: 01 janvier 2018 - '
       || strftime(current_date, '%d') || ' ' || m.names[month(current_date)] || ' '
       || strftime(current_date, '%Y') AS title,
       'Alertes_cercles_2018-01-01 - ' || strftime(current_date, '%Y-%m-%d') AS stem,
       (SELECT count(*) FROM rep) AS report_rows
FROM m"""

DISTINCT_DISTRICTS = "SELECT DISTINCT adm1_name, adm1_code, adm2_name, adm2_code FROM gazetteer"

DISTINCT_REGIONS = "SELECT DISTINCT adm1_name, adm1_code FROM gazetteer"

NULL_TOKENS = "SELECT file_id, sheet_row, " + ", ".join(
    f"{_cell(c)} AS {c}" for c in _TEXT
) + " FROM alert_rows"

PARSE_EVENT_DATES = f"""
SELECT file_id, sheet_row, date_evenement,
       {_date(_cell('date_evenement'))} AS event_date,
       CASE WHEN {_cell('date_evenement')} IS NULL THEN 'null'
            WHEN {_ymd(_cell('date_evenement'))} IS NOT NULL THEN 'iso'
            WHEN {_ymd(_repair(_cell('date_evenement')))} IS NOT NULL THEN 'repaired'
            WHEN {_serial(_repair(_cell('date_evenement')))} IS NOT NULL THEN 'serial'
            ELSE 'invalid' END AS event_form,
       {_date(_cell('date_alerte'))} AS alert_date
FROM alert_rows"""

REJECTED_ALERTS = f"""WITH
lookup AS (SELECT alias, arg_min(canonical, position) AS canonical FROM place_aliases GROUP BY alias),
names AS (SELECT DISTINCT adm2_name FROM gazetteer WHERE adm2_name IS NOT NULL),
t AS (
  SELECT a.file_id, a.sheet_row, a.cercle_accueil, a.date_evenement, a.effectifs_menages,
         coalesce(l.canonical, {_cell('a.cercle_accueil')}) AS place,
         {_cell('a.date_evenement')} AS d, {_cell('a.effectifs_menages')} AS h
  FROM alert_rows a LEFT JOIN lookup l ON {_cell('a.cercle_accueil')} = l.alias
),
r AS (
  SELECT t.*, CASE WHEN place IS NULL THEN 'no_place'
                   WHEN place NOT IN (SELECT adm2_name FROM names) THEN 'unknown_place'
                   WHEN d IS NOT NULL AND {_date('d')} IS NULL THEN 'bad_date'
                   WHEN h IS NOT NULL AND {_number('h')} IS NULL THEN 'bad_households' END AS reason
  FROM t
)
SELECT file_id, sheet_row, cercle_accueil, place, date_evenement, effectifs_menages, reason
FROM r WHERE reason IS NOT NULL"""

UNMATCHED_PLACES = f"""WITH {_CLEAN_CTES},
raw_cur AS (
  SELECT cur.feed, c.place, c.households, c.event_date
  FROM canon c JOIN cur USING (file_id)
)
SELECT place, count(*) AS lines, count(DISTINCT feed) AS feeds,
       coalesce(sum(households), 0) AS households, min(event_date) AS first_event,
       max(event_date) AS last_event
FROM raw_cur
WHERE place IS NULL OR place NOT IN (SELECT adm2_name FROM gazetteer WHERE adm2_name IS NOT NULL)
GROUP BY place"""

GAZETTEER_CONFLICTS = """WITH d AS (
  SELECT DISTINCT adm1_name, adm1_code, adm2_name, adm2_code FROM gazetteer
  WHERE adm2_name IS NOT NULL AND adm2_code IS NOT NULL)
SELECT 'name' AS kind, adm2_name AS value, count(DISTINCT adm2_code) AS variants
FROM d GROUP BY adm2_name HAVING count(DISTINCT adm2_code) > 1
UNION ALL
SELECT 'code' AS kind, adm2_code AS value, count(DISTINCT adm2_name) AS variants
FROM d GROUP BY adm2_code HAVING count(DISTINCT adm2_name) > 1"""

BOUNDARY_GAPS = """WITH
g2 AS (SELECT adm2_code AS code, min(adm2_name) AS name FROM gazetteer WHERE adm2_code IS NOT NULL GROUP BY 1),
g1 AS (SELECT adm1_code AS code, min(adm1_name) AS name FROM gazetteer WHERE adm1_code IS NOT NULL GROUP BY 1),
b2 AS (SELECT code, name FROM boundaries WHERE layer = 'adm2'),
b1 AS (SELECT code, name FROM boundaries WHERE layer = 'adm1')
SELECT 'adm2' AS level, code, 'no_polygon' AS problem, name FROM g2 WHERE code NOT IN (SELECT code FROM b2)
UNION ALL SELECT 'adm2', code, 'no_gazetteer', name FROM b2 WHERE code NOT IN (SELECT code FROM g2)
UNION ALL SELECT 'adm1', code, 'no_polygon', name FROM g1 WHERE code NOT IN (SELECT code FROM b1)
UNION ALL SELECT 'adm1', code, 'no_gazetteer', name FROM b1 WHERE code NOT IN (SELECT code FROM g1)"""

_FOLD_FROM = "éèêëàâäîïôöùûüçáíóúýÿñãõåìò"
_FOLD_TO = "eeeeaaaiioouuucaiouyynaoaio"


def _fold(x: str) -> str:
    low = f"replace(translate(lower({x}), '{_FOLD_FROM}', '{_FOLD_TO}'), 'œ', 'oe')"
    return f"trim(regexp_replace({low}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ')"


REGION_MISMATCHES = f"""WITH {_CLEAN_CTES},
t AS (SELECT adm2_code, {_cell('region_accueil')} AS typed_region, adm1_name FROM current)
SELECT adm2_code, typed_region, adm1_name, count(*) AS lines
FROM t
WHERE typed_region IS NOT NULL AND {_fold('typed_region')} IS DISTINCT FROM {_fold('adm1_name')}
GROUP BY adm2_code, typed_region, adm1_name"""

_CELLS = ", ".join(f"{_cell(c)} AS {c}" for c in _TEXT)

REPEATED_LINES = f"""WITH c AS (SELECT file_id, sheet_row, {_CELLS} FROM alert_rows)
SELECT file_id, alert_ref, date_evenement, cercle_accueil, effectifs_menages,
       count(*) AS copies, count(DISTINCT sheet_row) AS sheet_rows
FROM c GROUP BY file_id, {', '.join(_TEXT)} HAVING count(*) > 1"""

SNAPSHOT_DIFF = f"""WITH
seq AS (
  SELECT feed, file_id, lag(file_id) OVER (PARTITION BY feed ORDER BY modified_at, path, file_id)
         AS previous_file_id
  FROM workbook_files),
c AS (SELECT file_id, {_CELLS} FROM alert_rows),
n AS (SELECT file_id, {', '.join(_TEXT)}, count(*) AS k FROM c GROUP BY ALL),
pairs AS (
  SELECT s.file_id, coalesce(a.k, 0) AS k_this, coalesce(b.k, 0) AS k_prev
  FROM seq s
  JOIN (SELECT * FROM n) a ON a.file_id = s.file_id
  LEFT JOIN n b ON b.file_id = s.previous_file_id
     AND {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in _TEXT)}
  UNION ALL
  SELECT s.file_id, 0 AS k_this, b.k AS k_prev
  FROM seq s JOIN n b ON b.file_id = s.previous_file_id
  WHERE NOT EXISTS (SELECT 1 FROM n a WHERE a.file_id = s.file_id
                    AND {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in _TEXT)})
),
agg AS (
  SELECT file_id, sum(greatest(k_this - k_prev, 0)) AS added, sum(greatest(k_prev - k_this, 0)) AS removed
  FROM pairs GROUP BY file_id),
lines AS (SELECT file_id, count(*) AS lines FROM alert_rows GROUP BY file_id)
SELECT s.feed, s.file_id, s.previous_file_id, coalesce(l.lines, 0) AS lines,
       coalesce(a.added, 0) AS added, coalesce(a.removed, 0) AS removed
FROM seq s LEFT JOIN agg a USING (file_id) LEFT JOIN lines l USING (file_id)"""

FEED_STATUS = f"""WITH {_CLEAN_CTES},
lines AS (SELECT file_id, count(*) AS n FROM alert_rows GROUP BY file_id),
res_rows AS (
  SELECT c.file_id, count(*) FILTER (WHERE c.place IN (SELECT adm2_name FROM gazetteer)) AS n
  FROM canon c GROUP BY c.file_id),
f AS (
  SELECT feed, count(*) AS files, count(*) FILTER (WHERE l.n IS NULL) AS empty_files,
         min(modified_at) AS first_upload, max(modified_at) AS last_upload
  FROM workbook_files w LEFT JOIN lines l USING (file_id) GROUP BY feed)
SELECT f.feed, f.files, f.empty_files, f.first_upload, f.last_upload, cur.file_id AS current_file_id,
       coalesce(l.n, 0) AS current_lines, coalesce(r.n, 0) AS resolved_lines
FROM f JOIN cur USING (feed) LEFT JOIN lines l ON l.file_id = cur.file_id
LEFT JOIN res_rows r ON r.file_id = cur.file_id"""

LATE_ALERTS = f"""WITH {_CLEAN_CTES},
g AS (
  SELECT w.feed, c.alert_ref, min(c.event_date) AS event_date, min(w.modified_at) AS first_seen
  FROM clean c JOIN workbook_files w USING (file_id)
  WHERE c.alert_ref IS NOT NULL GROUP BY w.feed, c.alert_ref)
SELECT feed, alert_ref, event_date, first_seen,
       CAST(CAST(timezone('UTC', first_seen) AS DATE) - event_date AS INTEGER) AS delay_days
FROM g WHERE event_date IS NOT NULL
  AND CAST(timezone('UTC', first_seen) AS DATE) - event_date > 30"""

LATEST_ALERT_VERSIONS = f"""WITH {_CLEAN_CTES},
l AS (
  SELECT w.feed, w.modified_at, w.path, c.*
  FROM clean c JOIN workbook_files w USING (file_id) WHERE c.alert_ref IS NOT NULL),
best AS (
  SELECT feed, alert_ref, file_id, sheet_row FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, alert_ref
                                 ORDER BY modified_at DESC, path DESC, sheet_row ASC) AS rn FROM l)
  WHERE rn = 1)
SELECT DISTINCT ON (l.feed, l.alert_ref, l.adm2_code)
       l.feed, l.alert_ref, l.file_id, l.sheet_row, l.modified_at AS seen_at, l.event_date, l.place,
       l.households, l.adm1_code, l.adm2_code
FROM l JOIN best b ON l.feed = b.feed AND l.alert_ref = b.alert_ref AND l.file_id = b.file_id
  AND l.sheet_row = b.sheet_row"""

MONTHLY_DISTRICT_TREND = f"""WITH {_CLEAN_CTES}
SELECT adm2_code, CAST(date_trunc('month', event_date) AS DATE) AS month,
       coalesce(sum(households), 0) AS total_households, count(*) AS alert_count
FROM current WHERE event_date IS NOT NULL GROUP BY 1, 2"""

_HEAD_FROM = "éèêëàâäîïôöùûüçÉÈÊËÀÂÄÎÏÔÖÙÛÜÇ"
_HEAD_TO = "eeeeaaaiioouuucEEEEAAAIIOOUUUC"
_HEADER_NAME = (
    "trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(translate("
    "regexp_replace(replace(replace(translate(trim(raw_header, e' \\t\\n\\r\\f\\v'), '" + _HEAD_FROM + "', '" + _HEAD_TO + "'),"
    " 'œ', 'oe'), 'Œ', 'OE'), '[^\\x00-\\x7F]', '', 'g'), '() ', '___'),"
    " '__', '_', 'g'), '[0-9=:/.,?'']', '', 'g'), '_$', ''),"
    " '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ')"
)

NORMALIZE_HEADERS = f"""WITH b AS (
  SELECT file_id, position, raw_header,
         CASE WHEN {_HEADER_NAME} IS NULL OR {_HEADER_NAME} = '' THEN 'col_' || position
              ELSE {_HEADER_NAME} END AS base
  FROM workbook_headers),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id, lower(base) ORDER BY position) AS k FROM b)
SELECT file_id, position, raw_header,
       CASE WHEN k = 1 THEN base ELSE base || '_' || k END AS clean_name
FROM r"""

HEADER_INVENTORY = f"""WITH h AS ({NORMALIZE_HEADERS})
SELECT h.position, h.clean_name, count(DISTINCT h.file_id) AS files, count(DISTINCT w.feed) AS feeds,
       min(w.modified_at) AS first_seen, max(w.modified_at) AS last_seen
FROM h LEFT JOIN workbook_files w USING (file_id) GROUP BY h.position, h.clean_name"""


def _infer_one(c: str) -> str:
    v = _cell(c)
    kind = (
        "'date'" if c.lower().startswith("date") else
        f"""CASE WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND {v} NOT IN ('TRUE','FALSE','true','false')) = 0
                 THEN 'boolean'
            WHEN count(*) FILTER (WHERE {v} IS NOT NULL AND NOT (regexp_full_match({v}, '-?[0-9]+')
                 AND TRY_CAST({v} AS BIGINT) IS NOT NULL)) = 0 THEN 'bigint'
            WHEN count(*) FILTER (WHERE {v} IS NOT NULL
                 AND NOT regexp_full_match({v}, '-?[0-9]+([.][0-9]+)?')) = 0 THEN 'double'
            ELSE 'string' END"""
    )
    return f"SELECT '{c}' AS column_name, {kind} AS spark_type, count({v}) AS non_null FROM alert_rows"


INFER_COLUMN_TYPES = "\nUNION ALL\n".join(_infer_one(c) for c in _TEXT)

LEGEND_DISTRICTS = f"""WITH {_CLEAN_CTES},
e AS (SELECT * FROM (VALUES
  (1, 0.0, 1000.0, '0 – 1,000', '#FCE3E4'), (2, 1000.0, 5000.0, '1,000 – 5,000', '#F9CCCD'),
  (3, 5000.0, 10000.0, '5,000 – 10,000', '#F7B1B2'), (4, 10000.0, 20000.0, '10,000 – 20,000', '#F4999A'),
  (5, 20000.0, NULL, '20,000 – Inf', '#EE5859')) t(class, lower, upper, label, fill))
SELECT class, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper, label, fill FROM e
UNION ALL
SELECT NULL, NULL, NULL, 'NA', '#808080' WHERE EXISTS (SELECT 1 FROM current WHERE households IS NULL)"""

LEGEND_REGIONS = f"""WITH {_CLEAN_CTES},
e AS (SELECT * FROM (VALUES
  (1, 0.0, 10000.0, '0 – 10,000', '#FCE3E4'), (2, 10000.0, 30000.0, '10,000 – 30,000', '#F9CCCD'),
  (3, 30000.0, 50000.0, '30,000 – 50,000', '#F7B1B2'), (4, 50000.0, 100000.0, '50,000 – 100,000', '#F4999A'),
  (5, 100000.0, NULL, '100,000 – Inf', '#EE5859')) t(class, lower, upper, label, fill))
SELECT class, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper, label, fill FROM e
UNION ALL
SELECT NULL, NULL, NULL, 'NA', '#808080' WHERE EXISTS (SELECT 1 FROM current WHERE households IS NULL)"""

SEARCH_ROWS = "SELECT * FROM alert_rows WHERE (" + " OR ".join(
    f"coalesce(contains(lower({c}), 'hommes armés'), false)" for c in _TEXT
) + ") AND (" + " OR ".join(
    f"coalesce(contains(lower({c}), 'mare_cer'), false)" for c in _TEXT
) + ")"

ALIAS_CHECKS = """WITH a AS (SELECT position, alias, canonical FROM place_aliases),
names AS (SELECT DISTINCT adm2_name FROM gazetteer WHERE adm2_name IS NOT NULL)
SELECT position, 'unknown_target' AS problem, alias, canonical, CAST(NULL AS INTEGER) AS other
FROM a WHERE canonical NOT IN (SELECT adm2_name FROM names)
UNION ALL
SELECT a.position, 'repeated_alias', a.alias, a.canonical, min(b.position)
FROM a JOIN a b ON a.alias = b.alias AND b.position < a.position GROUP BY ALL
UNION ALL
SELECT a.position, 'conflicting_alias', a.alias, a.canonical, min(b.position)
FROM a JOIN a b ON a.alias = b.alias AND b.position <> a.position AND b.canonical <> a.canonical
GROUP BY ALL
UNION ALL
SELECT a.position, 'shadowed', a.alias, a.canonical, min(b.position)
FROM a JOIN a b ON b.position < a.position AND contains(a.alias, b.alias)
     AND length(b.alias) < length(a.alias)
GROUP BY ALL"""

_PLACE_FOLD_FROM = _FOLD_FROM


def _fold_place(x: str) -> str:
    low = f"replace(translate(lower({x}), '{_PLACE_FOLD_FROM}', '{_FOLD_TO}'), 'œ', 'oe')"
    no_cer = f"regexp_replace({low}, '_cer$', '')"
    spaced = f"translate({no_cer}, '_-', '  ')"
    return f"trim(regexp_replace({spaced}, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), ' ')"


SUGGEST_ALIASES = f"""WITH u AS ({UNMATCHED_PLACES}),
n AS (SELECT adm2_name, min(adm2_code) AS adm2_code FROM gazetteer WHERE adm2_name IS NOT NULL GROUP BY 1),
d AS (
  SELECT u.place, n.adm2_name, n.adm2_code, levenshtein({_fold_place('u.place')}, {_fold_place('n.adm2_name')}) AS distance,
         u.lines
  FROM u, n WHERE u.place IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY place ORDER BY distance, adm2_name) AS rn FROM d)
SELECT place, adm2_name, adm2_code, CAST(distance AS INTEGER) AS distance, lines FROM r
WHERE rn = 1 AND distance <= 3"""

COMMUNE_REPORT = f"""WITH {_CLEAN_CTES},
cur_lines AS (
  SELECT adm2_code, event_date, households, {_fold(_cell('commune_accueil'))} AS folded FROM current
),
communes AS (
  SELECT adm2_code, folded, min(struct_pack(c := adm3_code, n := adm3_name)) AS m FROM (
    SELECT adm2_code, adm3_code, adm3_name, {_fold('adm3_name')} AS folded FROM gazetteer
    WHERE adm3_code IS NOT NULL AND adm3_name IS NOT NULL) GROUP BY 1, 2
)
SELECT l.adm2_code, m.m.c AS adm3_code, m.m.n AS adm3_name,
       coalesce(sum(l.households), 0) AS total_households, count(*) AS alert_count
FROM cur_lines l LEFT JOIN communes m ON l.adm2_code = m.adm2_code AND l.folded = m.folded
WHERE l.event_date >= DATE '2018-01-01' AND l.event_date <= current_date
GROUP BY 1, 2, 3"""

DISTRICT_GAPS = f"""WITH {_CLEAN_CTES}
SELECT adm1_name, adm2_name, adm1_code, adm2_code FROM districts
WHERE adm2_code IS NOT NULL AND adm2_code NOT IN (SELECT adm2_code FROM in_range)"""

CROSS_FEED_DUPLICATES = f"""WITH {_CLEAN_CTES}
SELECT adm2_code, event_date, households, count(DISTINCT feed) AS feeds, count(*) AS lines
FROM current WHERE event_date IS NOT NULL AND households IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT feed) > 1"""

STORED_DISTRICT_REPORT = DISTRICT_REPORT

EXPORT_REPORT_CSV = f"""WITH r AS ({DISTRICT_REPORT})
SELECT adm1_name, adm2_name,
       CASE WHEN total_households = floor(total_households)
            THEN CAST(CAST(total_households AS HUGEINT) AS VARCHAR)
            ELSE CAST(total_households AS VARCHAR) END AS total_households,
       CAST(alert_count AS VARCHAR) AS alert_count, adm1_code, adm2_code
FROM r"""

# The exact values below are among those the approximate jobs may return; at
# these table sizes the sketches give them exactly.
HOUSEHOLD_QUANTILES = f"""WITH {_CLEAN_CTES},
v AS (SELECT adm2_code, households,
             row_number() OVER (PARTITION BY adm2_code ORDER BY households) AS rk,
             count(*) OVER (PARTITION BY adm2_code) AS n
      FROM current WHERE households IS NOT NULL)
SELECT adm2_code, any_value(n) AS n,
       min(households) FILTER (WHERE rk = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       min(households) FILTER (WHERE rk = CAST(ceil(0.9 * n) AS BIGINT)) AS p90
FROM v GROUP BY adm2_code"""

APPROX_DISTINCT_PLACES = f"""SELECT w.feed, count(*) AS lines,
       count(DISTINCT {_cell('a.cercle_accueil')}) AS distinct_places
FROM alert_rows a JOIN workbook_files w USING (file_id) GROUP BY w.feed"""

SHOCK_REPORT = f"""WITH {_CLEAN_CTES},
t AS (SELECT c.adm2_code, c.event_date, c.households, {_fold(_cell('a.type_choc'))} AS shock
      FROM current c JOIN (SELECT DISTINCT file_id, sheet_row, type_choc FROM alert_rows) a
        ON a.file_id = c.file_id AND a.sheet_row = c.sheet_row)
SELECT adm2_code, shock, coalesce(sum(households), 0) AS total_households, count(*) AS alert_count
FROM t WHERE event_date >= DATE '2018-01-01' AND event_date <= current_date
GROUP BY 1, 2"""

DISPLACEMENT_SURGES = f"""WITH {_CLEAN_CTES}, weekly AS (
  SELECT adm2_code, CAST(date_trunc('week', event_date) AS DATE) AS week,
         coalesce(sum(households), 0) AS total_households, count(*) AS alert_count
  FROM current WHERE event_date IS NOT NULL GROUP BY 1, 2),
levels AS (
  SELECT w.*, coalesce((SELECT sum(b.total_households) FROM weekly b WHERE b.adm2_code = w.adm2_code
                          AND b.week < w.week AND b.week >= w.week - 56), 0) / 8 AS baseline
  FROM weekly w)
SELECT * FROM levels WHERE total_households > 2 * baseline"""

DISPLACEMENT_PRESSURE = f"""WITH {_CLEAN_CTES}, persons AS (
  SELECT file_id, sheet_row, {_number(_cell('effectifs_individus'))} AS persons FROM alert_rows
  GROUP BY ALL),
totals AS (
  SELECT adm2_code, coalesce(sum(persons), 0.0) AS persons,
         count(*) FILTER (WHERE persons IS NULL) AS unknown
  FROM in_range JOIN persons USING (file_id, sheet_row) GROUP BY adm2_code),
rates AS (
  SELECT t.*, b.pop_2017 AS population,
         CASE WHEN b.pop_2017 > 0 THEN 1000 * t.persons / b.pop_2017 END AS per_1000
  FROM totals t LEFT JOIN boundaries b ON b.layer = 'adm2' AND b.code = t.adm2_code)
SELECT *, CASE WHEN per_1000 IS NOT NULL THEN rank() OVER (ORDER BY per_1000 DESC NULLS LAST) END AS position
FROM rates"""

ALERT_HISTORY = f"""WITH {_CLEAN_CTES}, uploads AS (
  SELECT feed, file_id, modified_at,
         row_number() OVER (PARTITION BY feed ORDER BY modified_at, path, file_id) AS turn
  FROM workbook_files),
held AS (
  SELECT DISTINCT u.feed, c.alert_ref, u.turn, u.file_id, u.modified_at, c.event_date, c.place, c.households
  FROM canon c JOIN uploads u USING (file_id)
  WHERE c.alert_ref IS NOT NULL AND NOT EXISTS (
    FROM canon o WHERE o.file_id = c.file_id AND o.alert_ref = c.alert_ref AND o.sheet_row < c.sheet_row)),
starts AS (
  SELECT h.*, lead(turn) OVER (PARTITION BY feed, alert_ref ORDER BY turn) AS next_start
  FROM held h WHERE NOT EXISTS (
    FROM held p WHERE p.feed = h.feed AND p.alert_ref = h.alert_ref AND p.turn = h.turn - 1
      AND p.event_date IS NOT DISTINCT FROM h.event_date AND p.place IS NOT DISTINCT FROM h.place
      AND p.households IS NOT DISTINCT FROM h.households)),
ends AS (
  SELECT s.feed, s.alert_ref, s.turn, max(h.turn) AS last_turn
  FROM starts s JOIN held h ON h.feed = s.feed AND h.alert_ref = s.alert_ref AND h.turn >= s.turn
    AND (s.next_start IS NULL OR h.turn < s.next_start)
  GROUP BY ALL)
SELECT s.feed, s.alert_ref, s.file_id AS from_file_id, s.modified_at AS valid_from, n.modified_at AS valid_to,
       s.event_date, s.place, s.households
FROM starts s JOIN ends e USING (feed, alert_ref, turn)
LEFT JOIN uploads n ON n.feed = s.feed AND n.turn = e.last_turn + 1"""

REPORT_VINTAGES = f"""WITH {_CLEAN_CTES}, months AS (
  SELECT CAST(unnest(range(date_trunc('month', min(modified_at)), max(modified_at) + INTERVAL 1 MONTH,
                           INTERVAL 1 MONTH)) AS DATE) AS month FROM workbook_files),
ends AS (SELECT last_day(month) AS as_of FROM months
         WHERE month <= (SELECT CAST(max(modified_at) AS DATE) FROM workbook_files)),
standing AS (
  SELECT as_of, file_id FROM (
    SELECT e.as_of, w.file_id, row_number() OVER (
      PARTITION BY e.as_of, w.feed ORDER BY modified_at DESC, path DESC, file_id DESC) AS k
    FROM ends e JOIN workbook_files w ON CAST(w.modified_at AS DATE) <= e.as_of) WHERE k = 1)
SELECT s.as_of, c.adm2_code, coalesce(sum(c.households), 0) AS total_households, count(*) AS alert_count
FROM clean c JOIN standing s USING (file_id)
WHERE c.event_date BETWEEN DATE '2018-01-01' AND s.as_of GROUP BY 1, 2"""


QUERIES = {
    "shock_report": SHOCK_REPORT,
    "household_quantiles": HOUSEHOLD_QUANTILES,
    "approx_distinct_places": APPROX_DISTINCT_PLACES,
    "stored_district_report": STORED_DISTRICT_REPORT,
    "export_report_csv": EXPORT_REPORT_CSV,
    "commune_report": COMMUNE_REPORT,
    "district_gaps": DISTRICT_GAPS,
    "cross_feed_duplicates": CROSS_FEED_DUPLICATES,
    "clean_alerts": CLEAN_ALERTS,
    "current_alerts": CURRENT_ALERTS,
    "join_place_codes": JOIN_PLACE_CODES,
    "summary_by_district": SUMMARY_BY_DISTRICT,
    "summary_by_region": SUMMARY_BY_REGION,
    "district_report": DISTRICT_REPORT,
    "region_report": REGION_REPORT,
    "sort_report": SORT_REPORT,
    "report_captions": REPORT_CAPTIONS,
    "distinct_districts": DISTINCT_DISTRICTS,
    "distinct_regions": DISTINCT_REGIONS,
    "null_tokens": NULL_TOKENS,
    "parse_event_dates": PARSE_EVENT_DATES,
    "rejected_alerts": REJECTED_ALERTS,
    "unmatched_places": UNMATCHED_PLACES,
    "gazetteer_conflicts": GAZETTEER_CONFLICTS,
    "boundary_gaps": BOUNDARY_GAPS,
    "region_mismatches": REGION_MISMATCHES,
    "repeated_lines": REPEATED_LINES,
    "snapshot_diff": SNAPSHOT_DIFF,
    "feed_status": FEED_STATUS,
    "late_alerts": LATE_ALERTS,
    "latest_alert_versions": LATEST_ALERT_VERSIONS,
    "monthly_district_trend": MONTHLY_DISTRICT_TREND,
    "normalize_headers": NORMALIZE_HEADERS,
    "header_inventory": HEADER_INVENTORY,
    "infer_column_types": INFER_COLUMN_TYPES,
    "legend_districts": LEGEND_DISTRICTS,
    "legend_regions": LEGEND_REGIONS,
    "search_rows": SEARCH_ROWS,
    "alias_checks": ALIAS_CHECKS,
    "suggest_aliases": SUGGEST_ALIASES,
    "displacement_surges": DISPLACEMENT_SURGES,
    "displacement_pressure": DISPLACEMENT_PRESSURE,
    "alert_history": ALERT_HISTORY,
    "report_vintages": REPORT_VINTAGES,
}
