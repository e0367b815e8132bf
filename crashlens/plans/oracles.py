"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant reads the feed tables registered as views under their own names
(crash_reports, person_reports, ...). The tests run them in DuckDB and compare
them with the Spark jobs; they are a second, independent statement of what
each job returns.
"""

from crashlens import schemas as _schemas
from crashlens.functions.labels import CRASH_FACTOR_GROUPS, PERSON_FACTOR_GROUPS, SAFETY_GROUPS


def _case(col: str, mapping: dict[str, str], otherwise: str) -> str:
    arms = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in sorted(mapping.items()))
    return f"(CASE {arms} ELSE {otherwise} END)"


CURRENT_CRASHES = """(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY collision_id
ORDER BY received_at DESC) AS _rn FROM crash_reports) WHERE _rn = 1)"""
CURRENT_PERSONS = """(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY unique_id
ORDER BY received_at DESC) AS _rn FROM person_reports) WHERE _rn = 1)"""


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _datetime(d: str, t: str) -> str:
    ds, ts = _strip(d), _strip(t)
    date = (
        f"(CASE WHEN regexp_full_match({ds}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({ds}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({ds}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({ds}, '%Y-%m-%d') END)"
    )
    h = f"try_cast(split_part({ts}, ':', 1) AS INTEGER)"
    m = f"try_cast(split_part({ts}, ':', 2) AS INTEGER)"
    s = f"coalesce(try_cast(nullif(split_part({ts}, ':', 3), '') AS INTEGER), 0)"
    ok = f"(regexp_full_match({ts}, '\\d{{1,2}}:\\d{{2}}(:\\d{{2}})?') AND {h} <= 23 AND {m} <= 59 AND {s} <= 59)"
    return f"(CASE WHEN {ok} THEN {date} + to_seconds(({h} * 3600 + {m} * 60 + {s})::BIGINT) END)"


PARSE_CRASH_TIMESTAMP = f"""
SELECT collision_id, CAST({_datetime('crash_date', 'crash_time')} AS TIMESTAMP) AS crash_datetime
FROM {CURRENT_CRASHES}
"""

FILL_STREET_NAMES = f"""
SELECT collision_id,
  coalesce(CASE WHEN on_street_name IS NULL AND cross_street_name IS NULL THEN off_street_name ELSE on_street_name END,
           'Unknown Street') AS on_street_name,
  coalesce(cross_street_name, 'No Cross Street') AS cross_street_name,
  coalesce(off_street_name, 'No Off Street') AS off_street_name
FROM {CURRENT_CRASHES}
"""

FILL_CASUALTY_TOTALS = f"""
SELECT collision_id,
  CAST(coalesce(number_of_persons_injured, coalesce(number_of_pedestrians_injured, 0)
     + coalesce(number_of_cyclist_injured, 0) + coalesce(number_of_motorist_injured, 0)) AS INTEGER) AS number_of_persons_injured,
  CAST(coalesce(number_of_persons_killed, coalesce(number_of_pedestrians_killed, 0)
     + coalesce(number_of_cyclist_killed, 0) + coalesce(number_of_motorist_killed, 0)) AS INTEGER) AS number_of_persons_killed
FROM {CURRENT_CRASHES}
"""

STANDARDIZE_CRASH_FACTORS = "SELECT collision_id, " + ", ".join(
    f"{_case(f'contributing_factor_vehicle_{i}', CRASH_FACTOR_GROUPS, f'contributing_factor_vehicle_{i}')} "
    f"AS contributing_factor_vehicle_{i}"
    for i in range(1, 6)
) + f" FROM {CURRENT_CRASHES}"

GROUP_SAFETY_EQUIPMENT = f"""
SELECT unique_id, {_case("coalesce(safety_equipment, 'No Equipment')", SAFETY_GROUPS, 'NULL')} AS safety_equipment
FROM {CURRENT_PERSONS}
"""

_PF1 = _case("contributing_factor_1", PERSON_FACTOR_GROUPS, "NULL")
_PF2 = _case("contributing_factor_2", PERSON_FACTOR_GROUPS, "NULL")
COMBINE_PERSON_FACTORS = f"""
SELECT unique_id,
  CASE WHEN f1 IS NULL AND f2 IS NULL THEN 'Unspecified'
       WHEN f1 IS NULL THEN f2 WHEN f2 IS NULL OR f1 = f2 THEN f1
       ELSE f1 || '& ' || f2 END AS contributing_factor
FROM (SELECT unique_id, {_PF1} AS f1, {_PF2} AS f2 FROM {CURRENT_PERSONS})
"""

DERIVE_PERSON_ROLE = f"""
SELECT unique_id,
  CASE WHEN person_type = 'Occupant' AND person_injury = 'Injured' THEN 'Driver'
       WHEN ped_role IS NOT NULL THEN ped_role
       WHEN person_type = 'Pedestrian' THEN 'Pedestrian'
       WHEN lower(person_type) = 'bicyclist' AND lower(person_injury) = 'injured' THEN 'Bicyclist'
       ELSE 'Other' END AS ped_role,
  coalesce(ped_role IS NOT NULL AND person_type = 'Occupant' AND person_injury = 'Injured' AND ped_role <> 'Driver', false)
    AS overwritten
FROM {CURRENT_PERSONS}
"""

PERSON_FACTOR_VOCABULARY = f"""
SELECT DISTINCT CASE WHEN label = 'Illnes' THEN 'Illness' ELSE label END AS label FROM (
  SELECT {_strip('f')} AS label FROM (
    SELECT contributing_factor_1 AS f FROM {CURRENT_PERSONS}
    UNION ALL SELECT contributing_factor_2 FROM {CURRENT_PERSONS}) WHERE f IS NOT NULL)
WHERE label <> '' AND label <> 'Unspecified'
"""

BOROUGH_CASUALTY_SUMS = f"""
SELECT borough, count(*) AS crashes,
  coalesce(sum(number_of_persons_injured), 0)::BIGINT AS persons_injured,
  coalesce(sum(number_of_persons_killed), 0)::BIGINT AS persons_killed,
  coalesce(sum(number_of_pedestrians_injured), 0)::BIGINT AS pedestrians_injured,
  coalesce(sum(number_of_pedestrians_killed), 0)::BIGINT AS pedestrians_killed,
  coalesce(sum(number_of_cyclist_injured), 0)::BIGINT AS cyclists_injured,
  coalesce(sum(number_of_cyclist_killed), 0)::BIGINT AS cyclists_killed,
  coalesce(sum(number_of_motorist_injured), 0)::BIGINT AS motorists_injured,
  coalesce(sum(number_of_motorist_killed), 0)::BIGINT AS motorists_killed
FROM {CURRENT_CRASHES} WHERE borough IS NOT NULL GROUP BY borough
"""

SEVERITY_FUNNEL = f"""
WITH c AS (SELECT count(*) AS a, count(*) FILTER (WHERE number_of_persons_injured > 0) AS i,
  count(*) FILTER (WHERE number_of_persons_killed > 0) AS k FROM {CURRENT_CRASHES})
SELECT 'all' AS stage, a AS crashes, 100.0 * a / a AS pct FROM c
UNION ALL SELECT 'injured', i, 100.0 * i / a FROM c
UNION ALL SELECT 'killed', k, 100.0 * k / a FROM c
"""

VEHICLES_PER_CRASH = f"""
WITH c AS (SELECT (vehicle_type_code_1 IS NOT NULL)::INT + (vehicle_type_code_2 IS NOT NULL)::INT
  + (vehicle_type_code_3 IS NOT NULL)::INT + (vehicle_type_code_4 IS NOT NULL)::INT
  + (vehicle_type_code_5 IS NOT NULL)::INT AS v FROM {CURRENT_CRASHES}),
g AS (SELECT range::INT AS vehicles FROM range(6))
SELECT g.vehicles, count(c.v) AS crashes, 100.0 * count(c.v) / (SELECT count(*) FROM c) AS pct
FROM g LEFT JOIN c ON c.v = g.vehicles GROUP BY g.vehicles
"""

STREET_NULL_PATTERNS = f"""
WITH c AS (SELECT on_street_name IS NOT NULL AS o, cross_street_name IS NOT NULL AS x,
  off_street_name IS NOT NULL AS f FROM {CURRENT_CRASHES}),
g AS (SELECT a.o, b.x, d.f FROM (VALUES (false), (true)) a(o), (VALUES (false), (true)) b(x), (VALUES (false), (true)) d(f))
SELECT g.o AS on_present, g.x AS cross_present, g.f AS off_present, count(c.o) AS crashes,
  round(100.0 * count(c.o) / (SELECT count(*) FROM c), 2) AS pct
FROM g LEFT JOIN c ON c.o = g.o AND c.x = g.x AND c.f = g.f GROUP BY g.o, g.x, g.f
"""

DUPLICATE_LOCATIONS = f"""
WITH g AS (SELECT latitude, longitude, count(*) AS n FROM {CURRENT_CRASHES}
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  GROUP BY latitude, longitude HAVING count(*) >= 2)
SELECT coalesce(sum(n), 0)::BIGINT AS shared_rows, count(*) AS shared_pairs, coalesce(max(n), 0)::BIGINT AS largest_group FROM g
"""

COORDINATE_ANOMALIES = f"""
SELECT collision_id, latitude, longitude,
  NOT (latitude BETWEEN 40.4774 AND 40.9176 AND longitude BETWEEN -74.2591 AND -73.7004) AS outside_box,
  (abs(latitude) > 90 OR abs(longitude) > 180 OR latitude = 0 OR longitude = 0) AS impossible
FROM {CURRENT_CRASHES}
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND (NOT (latitude BETWEEN 40.4774 AND 40.9176 AND longitude BETWEEN -74.2591 AND -73.7004)
       OR abs(latitude) > 90 OR abs(longitude) > 180 OR latitude = 0 OR longitude = 0)
"""

FACTOR_SPECIFIED_SHARE = " UNION ALL ".join(
    f"""SELECT 'contributing_factor_vehicle_{i}' AS column_name, count(*) AS total,
  count(*) FILTER (WHERE contributing_factor_vehicle_{i} = 'Unspecified') AS unspecified,
  count(*) - count(*) FILTER (WHERE contributing_factor_vehicle_{i} = 'Unspecified') AS specified,
  count(*) FILTER (WHERE contributing_factor_vehicle_{i} IS NULL) AS nulls,
  100.0 * count(*) FILTER (WHERE contributing_factor_vehicle_{i} = 'Unspecified') / count(*) AS unspecified_pct,
  100.0 * (count(*) - count(*) FILTER (WHERE contributing_factor_vehicle_{i} = 'Unspecified')) / count(*) AS specified_pct
FROM {CURRENT_CRASHES}"""
    for i in range(1, 6)
)

TOP_CRASH_VALUES = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
  CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) AS INTEGER) AS rank, {c} AS value, count(*) AS crashes
FROM {CURRENT_CRASHES} WHERE {c} IS NOT NULL GROUP BY {c}) WHERE rank <= {k}"""
    for c, k in [("contributing_factor_vehicle_1", 30), ("vehicle_type_code_1", 8), ("on_street_name", 15), ("zip_code", 20)]
)

CRASH_PERSON_KEY_OVERLAP = f"""
WITH c AS (SELECT DISTINCT collision_id FROM {CURRENT_CRASHES} WHERE collision_id IS NOT NULL),
p AS (SELECT DISTINCT collision_id FROM {CURRENT_PERSONS} WHERE collision_id IS NOT NULL)
SELECT (SELECT count(*) FROM {CURRENT_CRASHES} WHERE collision_id IS NULL) AS crash_null_keys,
  (SELECT count(*) FROM {CURRENT_PERSONS} WHERE collision_id IS NULL) AS person_null_keys,
  (SELECT count(*) FROM c) AS crash_keys, (SELECT count(*) FROM p) AS person_keys,
  (SELECT count(*) FROM c JOIN p USING (collision_id)) AS common,
  (SELECT count(*) FROM c ANTI JOIN p USING (collision_id)) AS crash_only,
  (SELECT count(*) FROM p ANTI JOIN c USING (collision_id)) AS person_only,
  round(100.0 * (SELECT count(*) FROM c JOIN p USING (collision_id)) / nullif((SELECT count(*) FROM c), 0), 2) AS match_rate_pct
"""

RECONCILE_CASUALTY_COUNTS = f"""
SELECT c.collision_id,
  count(*) FILTER (WHERE p.person_injury = 'Injured') AS injured_rows,
  count(*) FILTER (WHERE p.person_injury = 'Killed') AS killed_rows,
  count(p.person_injury) AS known_rows,
  any_value(c.number_of_persons_injured) AS reported_injured,
  any_value(c.number_of_persons_killed) AS reported_killed,
  coalesce(count(*) FILTER (WHERE p.person_injury = 'Injured') = any_value(c.number_of_persons_injured), false) AS injured_match,
  coalesce(count(*) FILTER (WHERE p.person_injury = 'Killed') = any_value(c.number_of_persons_killed), false) AS killed_match,
  coalesce(count(*) FILTER (WHERE p.person_injury = 'Injured') = any_value(c.number_of_persons_injured), false)
    AND coalesce(count(*) FILTER (WHERE p.person_injury = 'Killed') = any_value(c.number_of_persons_killed), false) AS both_match,
  count(*) FILTER (WHERE p.person_injury = 'Injured') - any_value(c.number_of_persons_injured) AS injured_diff,
  count(*) FILTER (WHERE p.person_injury = 'Killed') - any_value(c.number_of_persons_killed) AS killed_diff
FROM {CURRENT_CRASHES} c JOIN {CURRENT_PERSONS} p ON c.collision_id = p.collision_id
GROUP BY c.collision_id
"""

PERSON_TYPE_INJURY_SUBSETS = f"""
WITH c AS (SELECT person_type, person_injury, count(*) AS persons FROM {CURRENT_PERSONS}
  WHERE person_type IS NOT NULL AND person_injury IN ('Injured', 'Killed', 'Unspecified') GROUP BY 1, 2),
s(subset, person_injury) AS (VALUES ('Injured', 'Injured'), ('Killed', 'Killed'), ('Unspecified', 'Unspecified'),
  ('Injured+Killed', 'Injured'), ('Injured+Killed', 'Killed'), ('Injured+Unspecified', 'Injured'),
  ('Injured+Unspecified', 'Unspecified'), ('Killed+Unspecified', 'Killed'), ('Killed+Unspecified', 'Unspecified'),
  ('Injured+Killed+Unspecified', 'Injured'), ('Injured+Killed+Unspecified', 'Killed'),
  ('Injured+Killed+Unspecified', 'Unspecified'))
SELECT s.subset, c.person_type, c.person_injury, c.persons FROM c JOIN s USING (person_injury)
"""

SMALLEST_AGE_VALUES = f"""
SELECT person_age, count(*) AS persons FROM {CURRENT_PERSONS}
WHERE person_age IS NOT NULL AND NOT isnan(person_age) GROUP BY person_age ORDER BY person_age LIMIT 10
"""

YEARLY_CRASH_COUNTS = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS crashes FROM
  (SELECT {_datetime('crash_date', 'crash_time')} AS ts FROM {CURRENT_CRASHES}) WHERE ts IS NOT NULL GROUP BY 1
"""

DAILY_CRASH_COUNTS = f"""
SELECT CAST(ts AS DATE) AS crash_date, count(*) AS crashes FROM
  (SELECT {_datetime('crash_date', 'crash_time')} AS ts FROM {CURRENT_CRASHES}) WHERE ts IS NOT NULL GROUP BY 1
"""

HOURLY_SEVERITY = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS crashes, coalesce(sum(i), 0)::BIGINT AS injured,
  coalesce(sum(k), 0)::BIGINT AS killed FROM
  (SELECT {_datetime('crash_date', 'crash_time')} AS ts, number_of_persons_injured AS i, number_of_persons_killed AS k
   FROM {CURRENT_CRASHES}) WHERE ts IS NOT NULL GROUP BY 1
"""

BOROUGH_FACTOR_CROSSTAB = f"""
WITH c AS {CURRENT_CRASHES},
top AS (SELECT contributing_factor_vehicle_1 AS factor FROM c WHERE contributing_factor_vehicle_1 IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 5),
b AS (SELECT DISTINCT borough FROM c WHERE borough IS NOT NULL)
SELECT b.borough, top.factor, count(c.collision_id) AS crashes
FROM b CROSS JOIN top LEFT JOIN c ON c.borough = b.borough AND c.contributing_factor_vehicle_1 = top.factor
GROUP BY 1, 2
"""

TABLE_OVERVIEW = """
SELECT 'crash_reports' AS table_name, count(*) AS row_count, 30 AS column_count, 11 AS numeric_columns,
  18 AS text_columns, 1 AS datetime_columns FROM crash_reports
UNION ALL SELECT 'person_reports', count(*), 22, 3, 18, 1 FROM person_reports
"""

JOIN_AUDIT = f"""
WITH c AS {CURRENT_CRASHES}, p AS {CURRENT_PERSONS},
j AS (SELECT c.collision_id FROM c JOIN p ON c.collision_id = p.collision_id)
SELECT (SELECT count(*) FROM c) AS crash_rows, (SELECT count(*) FROM p) AS person_rows, (SELECT count(*) FROM j) AS joined_rows,
  (SELECT count(*) FROM j)::DOUBLE / (SELECT count(*) FROM c) AS expansion,
  (SELECT count(DISTINCT collision_id) FROM j) AS matched_crashes,
  100.0 * (SELECT count(DISTINCT collision_id) FROM j) / (SELECT count(*) FROM c) AS matched_crash_pct,
  100.0 * (SELECT count(*) FROM j) / (SELECT count(*) FROM p) AS matched_person_pct
"""

ORACLES: dict[str, str] = {
    "parse_crash_timestamp": PARSE_CRASH_TIMESTAMP,
    "fill_street_names": FILL_STREET_NAMES,
    "fill_casualty_totals": FILL_CASUALTY_TOTALS,
    "standardize_crash_factors": STANDARDIZE_CRASH_FACTORS,
    "group_safety_equipment": GROUP_SAFETY_EQUIPMENT,
    "combine_person_factors": COMBINE_PERSON_FACTORS,
    "derive_person_role": DERIVE_PERSON_ROLE,
    "person_factor_vocabulary": PERSON_FACTOR_VOCABULARY,
    "borough_casualty_sums": BOROUGH_CASUALTY_SUMS,
    "severity_funnel": SEVERITY_FUNNEL,
    "vehicles_per_crash": VEHICLES_PER_CRASH,
    "street_null_patterns": STREET_NULL_PATTERNS,
    "duplicate_locations": DUPLICATE_LOCATIONS,
    "coordinate_anomalies": COORDINATE_ANOMALIES,
    "factor_specified_share": FACTOR_SPECIFIED_SHARE,
    "top_crash_values": TOP_CRASH_VALUES,
    "crash_person_key_overlap": CRASH_PERSON_KEY_OVERLAP,
    "reconcile_casualty_counts": RECONCILE_CASUALTY_COUNTS,
    "person_type_injury_subsets": PERSON_TYPE_INJURY_SUBSETS,
    "smallest_age_values": SMALLEST_AGE_VALUES,
    "yearly_crash_counts": YEARLY_CRASH_COUNTS,
    "daily_crash_counts": DAILY_CRASH_COUNTS,
    "hourly_severity": HOURLY_SEVERITY,
    "borough_factor_crosstab": BOROUGH_FACTOR_CROSSTAB,
    "join_audit": JOIN_AUDIT,
}


# ---- geo-valid crashes and location work ----

_LOCATION_FIELDS = ["borough", "zip_code", "latitude", "longitude", "location", "on_street_name", "cross_street_name", "off_street_name"]


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if c in ("latitude", "longitude") else f"({c} IS NOT NULL)"


_IN_BOX = (
    "(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
    "AND latitude BETWEEN 40.4774 AND 40.9176 AND longitude BETWEEN -74.2591 AND -73.7004)"
)
_ZIP = f"nullif(regexp_replace({_strip('zip_code')}, '^(\\d{{5}})\\.0$', '\\1'), '')"
GEO_VALID = f"""(SELECT * REPLACE ({_ZIP} AS zip_code),
  round_even(latitude * 1e5, 0) AS lk, round_even(longitude * 1e5, 0) AS ok
FROM {CURRENT_CRASHES}
WHERE ({' OR '.join(_present(c) for c in _LOCATION_FIELDS)}) AND NOT coalesce(latitude = 0 AND longitude = 0, false) AND {_IN_BOX})"""

_LOCATED = f"""(SELECT g.*, d.db, d.dz FROM {GEO_VALID} g JOIN (
  SELECT lk, ok, arg_min(borough, collision_id) FILTER (WHERE borough IS NOT NULL) AS db,
    arg_min(zip_code, collision_id) FILTER (WHERE zip_code IS NOT NULL) AS dz FROM {GEO_VALID} GROUP BY lk, ok) d
  USING (lk, ok))"""

IMPUTE_LOCATION_LABELS = f"""
SELECT collision_id, coalesce(borough, db) AS borough, coalesce(zip_code, dz) AS zip_code,
  borough IS NULL AND db IS NOT NULL AS borough_filled, zip_code IS NULL AND dz IS NOT NULL AS zip_filled
FROM {_LOCATED}
"""

DEATHS_PER_100_CRASHES_BY_BOROUGH = f"""
SELECT borough, crashes, killed, 100.0 * killed / crashes AS deaths_per_100,
  CAST(row_number() OVER (ORDER BY 100.0 * killed / crashes DESC, borough) AS INTEGER) AS rank
FROM (SELECT coalesce(borough, db, 'Unknown') AS borough, count(collision_id) AS crashes,
  coalesce(sum(number_of_persons_killed), 0)::BIGINT AS killed FROM {_LOCATED} GROUP BY 1)
"""

LOCATION_GROUPS = f"""
SELECT lk / 1e5 AS lat5, ok / 1e5 AS lon5, count(*) AS crashes,
  coalesce(list_sort(list(DISTINCT borough) FILTER (WHERE borough IS NOT NULL)), []::VARCHAR[]) AS boroughs,
  coalesce(list_sort(list(DISTINCT zip_code) FILTER (WHERE zip_code IS NOT NULL)), []::VARCHAR[]) AS zips,
  arg_min(latitude, collision_id) AS first_latitude, arg_min(longitude, collision_id) AS first_longitude
FROM {GEO_VALID} GROUP BY lk, ok
"""

LOCATION_LABEL_CONFLICTS = f"""
WITH g AS ({LOCATION_GROUPS}),
l AS (SELECT 'borough' AS column_name, lat5, lon5, crashes, boroughs AS "values" FROM g
      UNION ALL SELECT 'zip_code', lat5, lon5, crashes, zips FROM g)
SELECT column_name, lat5, lon5, crashes, "values",
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY crashes DESC, lat5, lon5) AS INTEGER) AS rank
FROM l WHERE len("values") > 1
"""

LOCATION_HOTSPOTS = f"""
SELECT CAST(row_number() OVER (ORDER BY crashes DESC, latitude, longitude) AS INTEGER) AS rank,
  latitude, longitude, crashes, f.on_street_name, f.cross_street_name, f.borough FROM (
  SELECT latitude, longitude, count(*) AS crashes,
    arg_min(struct_pack(on_street_name, cross_street_name, borough), collision_id) AS f
  FROM {CURRENT_CRASHES} WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  GROUP BY latitude, longitude ORDER BY crashes DESC, latitude, longitude LIMIT 5)
"""


def _any(cols):
    return "(" + " OR ".join(_present(c) for c in cols) + ")"


_GROUPS = {
    "all_location": _LOCATION_FIELDS,
    "non_coordinate": ["borough", "zip_code", "on_street_name", "cross_street_name", "off_street_name"],
    "streets": ["on_street_name", "cross_street_name", "off_street_name"],
}
LOCATION_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{g}' AS field_group, count(*) FILTER (WHERE {_any(cols)}) AS with_any,
  count(*) FILTER (WHERE NOT {_any(cols)}) AS with_none,
  round(100.0 * count(*) FILTER (WHERE {_any(cols)}) / count(*), 2) AS with_any_pct,
  round(100.0 * count(*) FILTER (WHERE NOT {_any(cols)}) / count(*), 2) AS with_none_pct FROM {CURRENT_CRASHES}"""
    for g, cols in _GROUPS.items()
)

_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_PARTS = "string_split(regexp_replace(location, '[\\s()]', '', 'g'), ',')"
_OK = (
    f"(len({_PARTS}) = 2 AND regexp_matches({_PARTS}[1], {_NUM}) AND regexp_matches({_PARTS}[2], {_NUM}) "
    f"AND isfinite(TRY_CAST({_PARTS}[1] AS DOUBLE)) AND isfinite(TRY_CAST({_PARTS}[2] AS DOUBLE)))"
)
_TEXT_POINT = f"""(SELECT *, CASE WHEN {_OK} THEN TRY_CAST({_PARTS}[1] AS DOUBLE) END AS text_latitude,
  CASE WHEN {_OK} THEN TRY_CAST({_PARTS}[2] AS DOUBLE) END AS text_longitude FROM {CURRENT_CRASHES})"""

PARSE_LOCATION_TEXT = f"SELECT collision_id, text_latitude, text_longitude FROM {_TEXT_POINT}"

_ALL3 = f"({_present('latitude')} AND {_present('longitude')} AND location IS NOT NULL)"
_NONE3 = f"(NOT {_present('latitude')} AND NOT {_present('longitude')} AND location IS NULL)"
COORDINATE_CONSISTENCY = f"""
SELECT count(*) FILTER (WHERE {_ALL3}) AS all_three, count(*) FILTER (WHERE {_ALL3} OR {_NONE3}) AS all_or_none,
  count(*) FILTER (WHERE latitude = 0) AS zero_latitude, count(*) FILTER (WHERE text_latitude IS NOT NULL) AS parsable,
  count(*) FILTER (WHERE {_ALL3} AND text_latitude = latitude) AS lat_match,
  count(*) FILTER (WHERE {_ALL3} AND text_longitude = longitude) AS lon_match,
  count(*) FILTER (WHERE {_ALL3} AND text_latitude = latitude AND text_longitude = longitude) AS both_match
FROM {_TEXT_POINT}
"""

COORDINATE_TEXT_MISMATCHES = f"""
SELECT collision_id, latitude, longitude, location, text_latitude, text_longitude FROM {_TEXT_POINT}
WHERE {_ALL3} AND NOT coalesce(text_latitude = latitude AND text_longitude = longitude, false)
"""

_RULE = f"""CASE WHEN NOT {_any(_LOCATION_FIELDS)} THEN 1
  WHEN NOT {_any(['latitude', 'longitude', 'location'])} THEN 2
  WHEN coalesce(latitude = 0 AND longitude = 0, false) THEN 3 WHEN NOT {_IN_BOX} THEN 4 END"""
CRASH_RETENTION_AUDIT = f"""
WITH c AS (SELECT {_RULE} AS r FROM {CURRENT_CRASHES}),
n(rule_order, rule) AS (VALUES (1, 'no_location'), (2, 'no_coordinates'), (3, 'zero_point'), (4, 'outside_box')),
k AS (SELECT n.rule_order, n.rule, count(c.r) AS removed FROM n LEFT JOIN c ON c.r = n.rule_order GROUP BY 1, 2)
SELECT rule_order, rule, removed, CAST((SELECT count(*) FROM c) - sum(removed) OVER (ORDER BY rule_order) AS BIGINT) AS remaining,
  round(100.0 * ((SELECT count(*) FROM c) - sum(removed) OVER (ORDER BY rule_order)) / (SELECT count(*) FROM c), 2) AS retained_pct
FROM k
"""

# ---- time series ----

def _timed(src: str) -> str:
    return f"(SELECT * FROM (SELECT *, {_datetime('crash_date', 'crash_time')} AS ts FROM {src}) WHERE ts IS NOT NULL)"


MONTHLY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, CAST(last_day(m) AS DATE) AS month_end, count(t.ts) AS records
FROM (SELECT unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)), INTERVAL 1 MONTH)) AS m
      FROM {_timed(src)}) g
LEFT JOIN {_timed(src)} t ON date_trunc('month', t.ts) = g.m GROUP BY 1, 2"""
    for entity, src in (("crash", CURRENT_CRASHES), ("person", CURRENT_PERSONS))
)

MONTHLY_BOROUGH_COUNTS = f"""
WITH c AS (SELECT CAST(date_trunc('month', ts) AS DATE) AS month_start, borough FROM {_timed(CURRENT_CRASHES)} WHERE borough IS NOT NULL)
SELECT m.month_start, b.borough, count(c.borough) AS crashes
FROM (SELECT DISTINCT month_start FROM c) m CROSS JOIN (SELECT DISTINCT borough FROM c) b
LEFT JOIN c ON c.month_start = m.month_start AND c.borough = b.borough GROUP BY 1, 2
"""

WEEKDAY_HOUR_MATRIX = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, g.weekday, CAST(g.o AS INTEGER) AS weekday_order, CAST(g.h AS INTEGER) AS hour,
  {'count(t.ts)' if entity == 'crash' else 'nullif(count(t.ts), 0)'} AS records
FROM (SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
  ('Saturday', 6), ('Sunday', 7)) w(weekday, o), range(24) r(h)) g
LEFT JOIN {_timed(src)} t ON isodow(t.ts) = g.o AND hour(t.ts) = g.h GROUP BY 1, 2, 3, 4"""
    for entity, src in (("crash", CURRENT_CRASHES), ("person", CURRENT_PERSONS))
)

BOROUGH_VEHICLE_HIERARCHY = f"""
WITH c AS (SELECT borough, vehicle_type_code_1 AS vehicle_type FROM {CURRENT_CRASHES}
  WHERE borough IS NOT NULL AND vehicle_type_code_1 IS NOT NULL)
SELECT 'pair' AS level, borough, vehicle_type, count(*) AS crashes FROM c GROUP BY 2, 3
UNION ALL SELECT 'borough', borough, NULL, count(*) FROM c GROUP BY 2
"""

# ---- persons ----

PERSON_LABEL_CROSSTABS = " UNION ALL ".join(
    f"""SELECT '{name}' AS crosstab, r.v AS row_value, k.v AS col_value, count(p.{row}) AS persons
FROM (SELECT DISTINCT {row} AS v FROM {CURRENT_PERSONS} WHERE {row} IS NOT NULL AND {col} IS NOT NULL) r
CROSS JOIN (SELECT DISTINCT {col} AS v FROM {CURRENT_PERSONS} WHERE {row} IS NOT NULL AND {col} IS NOT NULL) k
LEFT JOIN {CURRENT_PERSONS} p ON p.{row} = r.v AND p.{col} = k.v GROUP BY 1, 2, 3"""
    for name, row, col in (
        ("position_by_sex", "position_in_vehicle", "person_sex"),
        ("emotional_by_injury", "emotional_status", "person_injury"),
        ("action_by_injury", "ped_action", "person_injury"),
    )
)

AGE_RANGE_OUTLIERS = f"""
WITH p AS {CURRENT_PERSONS}, a AS (SELECT CASE WHEN person_age < 1 THEN 'low' WHEN person_age > 91 THEN 'high' END AS side,
  person_age FROM p WHERE person_age IS NOT NULL AND NOT isnan(person_age))
SELECT s.side, count(a.person_age) AS offenders, round(100.0 * count(a.person_age) / (SELECT count(*) FROM p), 2) AS pct,
  coalesce((SELECT list_sort(list(v))[1:10] FROM (SELECT DISTINCT person_age AS v FROM a WHERE a.side = s.side)), []::DOUBLE[])
    AS smallest_values
FROM (VALUES ('low'), ('high')) s(side) LEFT JOIN a ON a.side = s.side GROUP BY s.side
"""

PERSONS_PER_CRASH = f"""
WITH s AS (SELECT collision_id, count(*) AS size FROM {CURRENT_PERSONS} WHERE collision_id IS NOT NULL GROUP BY 1),
f AS (SELECT size, count(*) AS crashes FROM s GROUP BY 1)
SELECT size, crashes, 100.0 * crashes / (SELECT count(*) FROM s) AS pct, (SELECT avg(size) FROM s) AS mean_size,
  (SELECT quantile_cont(size::DOUBLE, 0.5) FROM s) AS median_size, (SELECT max(size) FROM s) AS max_size
FROM f ORDER BY size LIMIT 10
"""

_RECON = f"({RECONCILE_CASUALTY_COUNTS})"
RECONCILIATION_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{m}' AS measure, count(*) AS crashes, count(*) FILTER (WHERE {m}_match) AS matches,
  count(*) - count(*) FILTER (WHERE {m}_match) AS anomalies, 100.0 * count(*) FILTER (WHERE {m}_match) / count(*) AS match_pct
FROM {_RECON}"""
    for m in ("injured", "killed", "both")
)

RECONCILIATION_DIFFS = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{m}' AS measure, {m}_diff AS diff, count(*) AS crashes,
  100.0 * count(*) / sum(count(*)) OVER () AS pct FROM {_RECON} WHERE {m}_diff IS NOT NULL GROUP BY 2 ORDER BY 2 LIMIT 10)"""
    for m in ("injured", "killed")
)

_COUNTERS = [
    "number_of_persons_injured", "number_of_persons_killed", "number_of_pedestrians_injured", "number_of_pedestrians_killed",
    "number_of_cyclist_injured", "number_of_cyclist_killed", "number_of_motorist_injured", "number_of_motorist_killed",
]
COUNTER_OUTLIER_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{c}' AS counter, count(v) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
  CASE WHEN count(v) < 3 THEN NULL WHEN var_pop(v) = 0 THEN 0.0 ELSE skewness(v) END AS skewness,
  quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
  count(*) FILTER (WHERE v < q1f OR v > q3f) AS outliers, 100.0 * count(*) FILTER (WHERE v < q1f OR v > q3f) / count(v) AS outlier_pct
FROM (SELECT {c}::DOUBLE AS v, quantile_cont({c}::DOUBLE, 0.25) OVER () - 1.5 * (quantile_cont({c}::DOUBLE, 0.75) OVER ()
  - quantile_cont({c}::DOUBLE, 0.25) OVER ()) AS q1f, quantile_cont({c}::DOUBLE, 0.75) OVER () + 1.5 *
  (quantile_cont({c}::DOUBLE, 0.75) OVER () - quantile_cont({c}::DOUBLE, 0.25) OVER ()) AS q3f
  FROM {CURRENT_CRASHES} WHERE {c} IS NOT NULL)"""
    for c in _COUNTERS
)

INJURY_BOX_STATS = f"""
WITH c AS (SELECT borough, number_of_persons_injured::DOUBLE AS v FROM {CURRENT_CRASHES}
  WHERE borough IS NOT NULL AND number_of_persons_injured IS NOT NULL),
q AS (SELECT borough, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
  quantile_cont(v, 0.75) AS q3 FROM c GROUP BY 1)
SELECT q.borough, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
  min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM c JOIN q USING (borough) GROUP BY q.borough
"""

PREVIEW_ROWS = f"""
SELECT * FROM (SELECT 'crashes' AS table_name, collision_id AS record_key, borough, NULL::VARCHAR AS person_type
  FROM {CURRENT_CRASHES} ORDER BY collision_id LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'persons', unique_id, NULL::VARCHAR, person_type FROM {CURRENT_PERSONS} ORDER BY unique_id LIMIT 5)
"""

AGE_HISTOGRAM_BY_SEX = f"""
WITH a AS (SELECT person_age, person_sex FROM {CURRENT_PERSONS} WHERE person_age IS NOT NULL AND NOT isnan(person_age)
  AND person_age > 0 AND person_age <= 91),
b AS (SELECT 'all' AS grp, least(floor((person_age - 1) * 50 / 90), 49)::INTEGER AS bin FROM a WHERE person_age >= 1
  UNION ALL SELECT person_sex, least(floor((person_age - 1) * 50 / 90), 49)::INTEGER FROM a
  WHERE person_age >= 1 AND person_sex IN ('M', 'F', 'U')),
g AS (SELECT grp, range::INTEGER AS bin FROM (VALUES ('all'), ('M'), ('F'), ('U')) v(grp), range(50))
SELECT g.grp AS "group", g.bin, 1.0::DOUBLE + g.bin * 1.8::DOUBLE AS bin_start,
  1.0::DOUBLE + (g.bin + 1) * 1.8::DOUBLE AS bin_end, count(b.bin) AS persons
FROM g LEFT JOIN b ON b.grp = g.grp AND b.bin = g.bin GROUP BY 1, 2
"""

ORACLES.update(
    {
        "impute_location_labels": IMPUTE_LOCATION_LABELS,
        "deaths_per_100_crashes_by_borough": DEATHS_PER_100_CRASHES_BY_BOROUGH,
        "location_groups": LOCATION_GROUPS,
        "location_label_conflicts": LOCATION_LABEL_CONFLICTS,
        "location_hotspots": LOCATION_HOTSPOTS,
        "location_completeness": LOCATION_COMPLETENESS,
        "parse_location_text": PARSE_LOCATION_TEXT,
        "coordinate_consistency": COORDINATE_CONSISTENCY,
        "coordinate_text_mismatches": COORDINATE_TEXT_MISMATCHES,
        "crash_retention_audit": CRASH_RETENTION_AUDIT,
        "monthly_counts": MONTHLY_COUNTS,
        "monthly_borough_counts": MONTHLY_BOROUGH_COUNTS,
        "weekday_hour_matrix": WEEKDAY_HOUR_MATRIX,
        "borough_vehicle_hierarchy": BOROUGH_VEHICLE_HIERARCHY,
        "person_label_crosstabs": PERSON_LABEL_CROSSTABS,
        "age_range_outliers": AGE_RANGE_OUTLIERS,
        "persons_per_crash": PERSONS_PER_CRASH,
        "reconciliation_summary": RECONCILIATION_SUMMARY,
        "reconciliation_diffs": RECONCILIATION_DIFFS,
        "counter_outlier_summary": COUNTER_OUTLIER_SUMMARY,
        "injury_box_stats": INJURY_BOX_STATS,
        "age_histogram_by_sex": AGE_HISTOGRAM_BY_SEX,
    }
)


# ---- profiles (SQL generated from the declared feed schemas) ----



def _missing(f) -> str:
    if f.dataType.simpleString() in ("double", "float"):
        return f"({f.name} IS NULL OR isnan({f.name}))"
    return f"({f.name} IS NULL)"


def _profile_union(build) -> str:
    parts = []
    for table, src, schema in (("crashes", CURRENT_CRASHES, _schemas.CRASH_REPORTS), ("persons", CURRENT_PERSONS, _schemas.PERSON_REPORTS)):
        parts.extend(build(table, src, f) for f in schema.fields)
    return " UNION ALL ".join(p for p in parts if p)


MISSING_VALUE_PROFILE = _profile_union(
    lambda t, src, f: f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type,
  count(*) FILTER (WHERE {_missing(f)}) AS missing, round(100.0 * count(*) FILTER (WHERE {_missing(f)}) / count(*), 2) AS missing_pct
FROM {src}"""
)

DISTINCT_VALUE_PROFILE = _profile_union(
    lambda t, src, f: f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name,
  count(DISTINCT {f.name}) FILTER (WHERE NOT {_missing(f)}) AS distinct_values FROM {src}"""
)

UNSPECIFIED_CELL_PROFILE = "SELECT * FROM (" + _profile_union(
    lambda t, src, f: (
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} = 'Unspecified') AS unspecified FROM {src}"
        if f.dataType.simpleString() == "string"
        else None
    )
) + ") WHERE unspecified > 0"

_SKIP = {"crash_date", "crash_time", "location", "person_id", "vehicle_id"}
LABEL_VALUE_COUNTS = _profile_union(
    lambda t, src, f: (
        f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, {f.name} AS value, {f.name} IS NULL AS is_null,
  count(*) AS records, 100.0 * count(*) / (SELECT count(*) FROM {src}) AS pct FROM {src} GROUP BY {f.name}"""
        if f.dataType.simpleString() == "string" and f.name not in _SKIP
        else None
    )
)

CATEGORICAL_CANDIDATES = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, count(*) AS rows,
  count(DISTINCT {c})::DOUBLE / count(*) AS ratio, count(DISTINCT {c})::DOUBLE / count(*) < 0.5 AS categorical FROM {src}"""
    for src, cols in (
        (CURRENT_CRASHES, ["borough", "zip_code", "contributing_factor_vehicle_1", "vehicle_type_code_1"]),
        (CURRENT_PERSONS, ["person_type", "person_injury", "person_sex", "safety_equipment", "ped_role", "bodily_injury"]),
    )
    for c in cols
)

COUNTER_CORRELATION = " UNION ALL ".join(
    f"""SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) >= 2
    AND var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 AND var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0
  THEN corr({y}, {x}) END AS correlation FROM {CURRENT_CRASHES}"""
    for x in _COUNTERS
    for y in _COUNTERS
)

NUMERIC_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT {c}::DOUBLE AS v FROM {src} WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"""
    for c, src in [("person_age", CURRENT_PERSONS)] + [(c, CURRENT_CRASHES) for c in _COUNTERS]
)

_FACTORS = [f"contributing_factor_vehicle_{i}" for i in range(1, 6)]
FACTOR_RECODE_IMPACT = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, b AS before, a AS after, b - a AS reduction,
  CASE WHEN b > 0 THEN 100.0 * (b - a) / b END AS reduction_pct FROM (
  SELECT count(DISTINCT {c}) + max(({c} IS NULL)::INT) AS b,
    count(DISTINCT {_case(c, CRASH_FACTOR_GROUPS, c)}) + max(({c} IS NULL)::INT) AS a FROM {CURRENT_CRASHES})"""
    for c in _FACTORS
)

ORACLES.update(
    {
        "counter_correlation": COUNTER_CORRELATION,
        "factor_recode_impact": FACTOR_RECODE_IMPACT,
    }
)


# ---- more person and crash distributions ----

PERSON_LABEL_JOINT_COUNTS = " UNION ALL ".join(
    f"""SELECT '{c}' AS label_column, person_type, person_injury, {c} AS value, {c} IS NULL AS is_null, count(*) AS persons
FROM {CURRENT_PERSONS} GROUP BY person_type, person_injury, {c}"""
    for c in ["ejection", "emotional_status", "bodily_injury", "position_in_vehicle", "complaint", "safety_equipment", "ped_role"]
)

INJURIES_BY_TOP_FACTORS = f"""
WITH c AS {CURRENT_CRASHES},
top AS (SELECT contributing_factor_vehicle_1 AS factor, CAST(row_number() OVER (ORDER BY count(*) DESC,
  contributing_factor_vehicle_1) AS INTEGER) AS rank FROM c WHERE contributing_factor_vehicle_1 IS NOT NULL GROUP BY 1),
v AS (SELECT c.contributing_factor_vehicle_1 AS factor, c.number_of_persons_injured::DOUBLE AS v FROM c
  JOIN top ON top.factor = c.contributing_factor_vehicle_1 AND top.rank <= 8 WHERE c.number_of_persons_injured IS NOT NULL),
q AS (SELECT factor, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY 1)
SELECT q.factor, any_value(top.rank) AS rank, any_value(n) AS n, any_value(q1) AS q1, any_value(median) AS median,
  any_value(q3) AS q3, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers
FROM v JOIN q USING (factor) JOIN top USING (factor) GROUP BY q.factor
"""

AGE_IQR_OUTLIERS = f"""
WITH p AS {CURRENT_PERSONS}, a AS (SELECT person_age AS v FROM p WHERE person_age IS NOT NULL AND NOT isnan(person_age)),
f AS (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM a)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM a WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
  round(100.0 * (SELECT count(*) FROM a WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) / (SELECT count(*) FROM p), 2) AS pct,
  coalesce((SELECT list_sort(list(DISTINCT v))[1:5] FROM a WHERE v < q1 - 1.5 * (q3 - q1)), []::DOUBLE[]) AS low_values,
  coalesce((SELECT list_sort(list(DISTINCT v))[1:5] FROM a WHERE v > q3 + 1.5 * (q3 - q1)), []::DOUBLE[]) AS high_values
FROM f
"""

_VALID_AGE = "CASE WHEN person_age IS NOT NULL AND NOT isnan(person_age) AND person_age > 0 AND person_age <= 91 THEN person_age END"
VALUE_SHARES = f"""
SELECT 'contributing_factor_vehicle_1' AS column_name, 'all' AS base, contributing_factor_vehicle_1 AS value, count(*) AS records,
  count(*)::DOUBLE / (SELECT count(*) FROM {CURRENT_CRASHES}) AS share
FROM {CURRENT_CRASHES} WHERE contributing_factor_vehicle_1 IS NOT NULL GROUP BY 3
UNION ALL SELECT 'person_sex', 'all', person_sex, count(*), count(*)::DOUBLE / (SELECT count(*) FROM {CURRENT_PERSONS})
FROM {CURRENT_PERSONS} WHERE person_sex IS NOT NULL GROUP BY 3
UNION ALL SELECT 'person_age', 'non_null', a, count(*), count(*)::DOUBLE / sum(count(*)) OVER ()
FROM (SELECT CAST(CAST({_VALID_AGE} AS BIGINT) AS VARCHAR) AS a FROM {CURRENT_PERSONS}) WHERE a IS NOT NULL GROUP BY 3
UNION ALL SELECT 'vehicle_type_code_1', 'top', value, records, records::DOUBLE / sum(records) OVER () FROM (
  SELECT vehicle_type_code_1 AS value, count(*) AS records FROM {CURRENT_CRASHES} WHERE vehicle_type_code_1 IS NOT NULL
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 8)
UNION ALL SELECT 'ped_location', 'top', value, records, records::DOUBLE / sum(records) OVER () FROM (
  SELECT ped_location AS value, count(*) AS records FROM {CURRENT_PERSONS} WHERE person_type = 'Pedestrian'
  AND ped_location IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5)
"""

ORACLES.update(
    {
        "person_label_joint_counts": PERSON_LABEL_JOINT_COUNTS,
        "injuries_by_top_factors": INJURIES_BY_TOP_FACTORS,
        "age_iqr_outliers": AGE_IQR_OUTLIERS,
    }
)


# ---- ingestion, merges, streams, clean crashes and joins ----

_CRASH_COLS = [f.name for f in _schemas.CRASH_REPORTS.fields]
_PERSON_COLS = [f.name for f in _schemas.PERSON_REPORTS.fields]

MERGE_CRASH_UPDATES = f"SELECT {', '.join(_CRASH_COLS)} FROM {CURRENT_CRASHES}"
STREAM_CRASH_FEED = MERGE_CRASH_UPDATES

def _date(d: str) -> str:
    ds = _strip(d)
    return (
        f"CAST((CASE WHEN regexp_full_match({ds}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime({ds}, '%m/%d/%Y') "
        f"WHEN regexp_full_match({ds}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({ds}, '%Y-%m-%d') END) AS DATE)"
    )


STREAM_DAILY_CRASH_COUNTS = f"""
SELECT d AS crash_date, count(DISTINCT collision_id) AS crashes FROM (SELECT collision_id, {_date('crash_date')} AS d
FROM {CURRENT_CRASHES}) WHERE d IS NOT NULL GROUP BY 1
"""

STREAM_RECONCILIATION_STATUS = f"""
SELECT collision_id, injured_rows, killed_rows, reported_injured, reported_killed, injured_match, killed_match
FROM ({RECONCILE_CASUALTY_COUNTS})
"""

_INGESTED = ["collision_id", "crash_datetime"] + [c for c in _CRASH_COLS if c not in ("collision_id", "crash_date", "crash_time")]
INGEST_CRASH_REPORTS = f"""
SELECT {', '.join(_INGESTED)} FROM (
  SELECT * REPLACE (CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude),
    CAST({_datetime('crash_date', 'crash_time')} AS TIMESTAMP) AS crash_datetime
  FROM {CURRENT_CRASHES}) WHERE crash_datetime IS NOT NULL
"""

_PERSON_OUT = ["unique_id", "collision_id", "crash_datetime"] + [
    c for c in _PERSON_COLS if c not in ("unique_id", "collision_id", "crash_date", "crash_time")
]
INGEST_PERSON_REPORTS = f"""
SELECT {', '.join(_PERSON_OUT)} FROM (
  SELECT * REPLACE (CASE WHEN isnan(person_age) THEN NULL ELSE person_age END AS person_age),
    CAST({_datetime('crash_date', 'crash_time')} AS TIMESTAMP) AS crash_datetime FROM {CURRENT_PERSONS})
"""

_STREETS_FILLED = """coalesce(CASE WHEN on_street_name IS NULL AND cross_street_name IS NULL THEN off_street_name ELSE on_street_name END,
  'Unknown Street') AS on_street_name, coalesce(cross_street_name, 'No Cross Street') AS cross_street_name,
  coalesce(off_street_name, 'No Off Street') AS off_street_name"""


def _total(o: str) -> str:
    return (
        f"CAST(coalesce(number_of_persons_{o}, coalesce(number_of_pedestrians_{o}, 0) + coalesce(number_of_cyclist_{o}, 0)"
        f" + coalesce(number_of_motorist_{o}, 0)) AS INTEGER) AS number_of_persons_{o}"
    )


CLEAN_CRASHES = f"""
SELECT collision_id, CAST({_datetime('crash_date', 'crash_time')} AS TIMESTAMP) AS crash_datetime,
  coalesce(borough, db, 'Unknown') AS borough, coalesce(zip_code, dz, '-1') AS zip_code, latitude, longitude, location,
  {_STREETS_FILLED}, {_total('injured')}, {_total('killed')},
  number_of_pedestrians_injured, number_of_pedestrians_killed, number_of_cyclist_injured, number_of_cyclist_killed,
  number_of_motorist_injured, number_of_motorist_killed,
  {', '.join(_case(f'contributing_factor_vehicle_{i}', CRASH_FACTOR_GROUPS, f'contributing_factor_vehicle_{i}') + f' AS contributing_factor_vehicle_{i}' for i in range(1, 6))},
  {', '.join(f"coalesce(vehicle_type_code_{i}, 'Unknown') AS vehicle_type_code_{i}" for i in range(1, 6))}
FROM {_LOCATED}
"""
STAGE_CSV_ROUND_TRIP = CLEAN_CRASHES

_JOIN_LEAD = ["collision_id", "unique_id", "crash_date", "crash_time", "borough", "number_of_persons_injured",
              "number_of_persons_killed", "person_type", "person_injury", "person_age"]
_CRASH_SIDE = [c for c in _CRASH_COLS if c != "received_at"]
_PERSON_SIDE = [c for c in _PERSON_COLS if c not in ("collision_id", "crash_date", "crash_time", "received_at")]
_JOIN_ORDER = _JOIN_LEAD + [c for c in _CRASH_SIDE + _PERSON_SIDE if c not in _JOIN_LEAD]


def _qualified(c: str) -> str:
    return f"c.{c}" if c in _CRASH_SIDE else f"p.{c}"


JOIN_CRASHES_PERSONS = f"""
SELECT {', '.join(_qualified(c) for c in _JOIN_ORDER)}
FROM {CURRENT_CRASHES} c JOIN {CURRENT_PERSONS} p ON c.collision_id = p.collision_id
"""

_DROP_LEAD = ["collision_id", "unique_id", "person_injury", "number_of_persons_injured", "number_of_persons_killed"]
_DROP_ORDER = _DROP_LEAD + [c for c in _CRASH_SIDE + _PERSON_SIDE if c not in _DROP_LEAD]
DROP_INCONSISTENT_CRASHES = f"""
SELECT {', '.join(_qualified(c) for c in _DROP_ORDER)}
FROM {CURRENT_CRASHES} c JOIN {CURRENT_PERSONS} p ON c.collision_id = p.collision_id
WHERE c.collision_id IN (SELECT collision_id FROM ({RECONCILE_CASUALTY_COUNTS}) WHERE both_match)
"""

IMPUTATION_AUDIT = f"""
WITH l AS {_LOCATED}, p AS {CURRENT_PERSONS}
SELECT 'borough' AS column_name, count(*) FILTER (WHERE borough IS NULL) AS missing_before,
  count(*) FILTER (WHERE borough IS NULL AND db IS NOT NULL) AS filled,
  count(*) FILTER (WHERE borough IS NULL AND db IS NULL) AS still_missing,
  round(100.0 * count(*) FILTER (WHERE borough IS NULL AND db IS NOT NULL) / nullif(count(*) FILTER (WHERE borough IS NULL), 0), 2) AS fill_rate,
  0::BIGINT AS overwritten FROM l
UNION ALL SELECT 'zip_code', count(*) FILTER (WHERE zip_code IS NULL), count(*) FILTER (WHERE zip_code IS NULL AND dz IS NOT NULL),
  count(*) FILTER (WHERE zip_code IS NULL AND dz IS NULL),
  round(100.0 * count(*) FILTER (WHERE zip_code IS NULL AND dz IS NOT NULL) / nullif(count(*) FILTER (WHERE zip_code IS NULL), 0), 2),
  0::BIGINT FROM l
UNION ALL SELECT 'ped_role', count(*) FILTER (WHERE ped_role IS NULL), count(*) FILTER (WHERE ped_role IS NULL), 0::BIGINT,
  CASE WHEN count(*) FILTER (WHERE ped_role IS NULL) > 0 THEN 100.0 END,
  count(*) FILTER (WHERE ped_role IS NOT NULL AND person_type = 'Occupant' AND person_injury = 'Injured' AND ped_role <> 'Driver')
FROM p
"""

ORACLES.update(
    {
        "merge_crash_updates": MERGE_CRASH_UPDATES,
        "stream_crash_feed": STREAM_CRASH_FEED,
        "stream_daily_crash_counts": STREAM_DAILY_CRASH_COUNTS,
        "stream_reconciliation_status": STREAM_RECONCILIATION_STATUS,
        "ingest_crash_reports": INGEST_CRASH_REPORTS,
        "ingest_person_reports": INGEST_PERSON_REPORTS,
        "clean_crashes": CLEAN_CRASHES,
        "stage_csv_round_trip": STAGE_CSV_ROUND_TRIP,
        "join_crashes_persons": JOIN_CRASHES_PERSONS,
        "drop_inconsistent_crashes": DROP_INCONSISTENT_CRASHES,
    }
)
