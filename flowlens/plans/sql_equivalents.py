"""Plain SQL statements of the queries, for checking the DataFrame plans.

Each constant is one self-contained ``SELECT`` over the input tables,
registered as views under their own names (``trade_flows``,
``country_codes``, ``goods_list``, ``goods_codes``, ``bloc_members``,
``alias_overrides``, ``release_dates``). The dialect is DuckDB's; the tests run every statement
in DuckDB on the same Parquet files and compare the result with the Spark
query of the same name. The statements follow the query definitions
directly and share no code with the Spark plans.
"""

from __future__ import annotations

YEAR = 2024


def _norm(x: str) -> str:
    return f"trim(regexp_replace(lower(coalesce({x}, '')), '[^a-z0-9]+', ' ', 'g'))"


def _code6(x: str) -> str:
    return f"substr(regexp_replace(coalesce({x}, ''), '[^0-9]', '', 'g'), 1, 6)"


def _flow_code(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({x}), '[0-9]{{1,5}}') THEN lpad(trim({x}), 6, '0') "
        f"ELSE {_code6(x)} END)"
    )


def _parity_code(x: str) -> str:
    return f"regexp_replace({_flow_code(x)}, '^0+', '')"


def _money(x: str) -> str:
    return f"CAST(coalesce(sum({x}), 0) AS DECIMAL(38,3))"


def _ctes(parity: bool = False, year: int = YEAR) -> str:
    code = _parity_code("k") if parity else _flow_code("k")
    eu_scope = "('EU', 'EFTA')" if parity else "('EU')"
    return f"""
WITH offered AS (
    SELECT country_code, country_iso3,
           unnest([{_norm('country_name')}, {_norm('country_iso2')}, {_norm('country_iso3')}]) AS alias
    FROM country_codes
),
aliases AS (
    SELECT alias, arg_max(country_iso3, country_code) AS country_iso3, max(country_code) AS country_code
    FROM offered WHERE alias <> '' GROUP BY alias
),
lookup AS (
    SELECT alias, country_iso3, 'country_codes' AS source FROM aliases
    WHERE alias NOT IN (SELECT alias FROM alias_overrides)
    UNION ALL
    SELECT alias, iso3 AS country_iso3, 'override' AS source FROM alias_overrides
),
flagged AS (
    SELECT * FROM goods_list WHERE Forced_Labor = 'X' OR Forced_Child_Labor = 'X'
),
resolved AS (
    SELECT f.Country, f.Good, {_norm('f.Country')} AS country_norm, l.country_iso3
    FROM flagged f LEFT JOIN lookup l ON l.alias = {_norm('f.Country')}
),
clean_map AS (
    SELECT DISTINCT {_norm('Good')} AS good_norm, {_code6('HTS_code_US')} AS hs6
    FROM goods_codes
    WHERE Good IS NOT NULL AND HTS_code_US IS NOT NULL AND {_code6('HTS_code_US')} <> ''
),
entries AS (
    SELECT r.country_iso3 AS origin_iso3, r.Good AS good, c.hs6 AS hs_code
    FROM resolved r JOIN clean_map c ON c.good_norm = {_norm('r.Good')}
    WHERE r.country_iso3 IS NOT NULL
),
watch AS (SELECT DISTINCT origin_iso3, good, hs_code FROM entries),
year_flows AS (
    SELECT t, i, j, {code} AS k, v, q FROM trade_flows WHERE t = {year} AND {code} <> ''
),
flows AS (
    SELECT f.t, f.i, f.j, f.k, f.v, f.q, e.country_iso3 AS exporter_iso3, m.country_iso3 AS importer_iso3
    FROM year_flows f
    JOIN country_codes e ON e.country_code = f.i
    JOIN country_codes m ON m.country_code = f.j
),
scope AS (SELECT DISTINCT iso3 FROM bloc_members WHERE bloc IN ('EU', 'EFTA')),
efta AS (SELECT DISTINCT iso3 FROM bloc_members WHERE bloc = 'EFTA'),
eu_scope AS (SELECT DISTINCT iso3 FROM bloc_members WHERE bloc IN {eu_scope}),
scoped AS (SELECT * FROM flows WHERE importer_iso3 IN (SELECT iso3 FROM scope)),
pm AS (
    SELECT s.*, w.good, w.hs_code
    FROM scoped s JOIN watch w ON w.origin_iso3 = s.exporter_iso3 AND starts_with(s.k, w.hs_code)
),
exposure AS (
    SELECT importer_iso3, exporter_iso3, good, hs_code,
           {_money('v * 1000')} AS value_usd, {_money('q')} AS weight_metric_tons,
           exporter_iso3 IN (SELECT iso3 FROM efta) AS exporter_is_efta
    FROM pm GROUP BY importer_iso3, exporter_iso3, good, hs_code
),
importer_goods AS (
    SELECT importer_iso3, good, {_money('value_usd')} AS value_usd, {_money('weight_metric_tons')} AS weight_metric_tons
    FROM exposure GROUP BY importer_iso3, good
),
top_goods AS (
    SELECT importer_iso3, good AS top_good, value_usd AS top_value_usd FROM (
        SELECT *, row_number() OVER (PARTITION BY importer_iso3
               ORDER BY value_usd DESC, weight_metric_tons DESC, good) AS rn
        FROM importer_goods) WHERE rn = 1
),
importer_summary AS (
    SELECT t.importer_iso3, t.total_value_usd, t.total_weight_metric_tons, g.top_good, g.top_value_usd
    FROM (SELECT importer_iso3, {_money('value_usd')} AS total_value_usd,
                 {_money('weight_metric_tons')} AS total_weight_metric_tons
          FROM exposure GROUP BY importer_iso3) t
    LEFT JOIN top_goods g USING (importer_iso3)
),
eu_bloc AS (
    SELECT 'EU' AS importer_iso3, exporter_iso3, good, hs_code,
           {_money('value_usd')} AS value_usd, {_money('weight_metric_tons')} AS weight_metric_tons
    FROM exposure WHERE importer_iso3 IN (SELECT iso3 FROM eu_scope)
    GROUP BY exporter_iso3, good, hs_code
),
eea_bloc AS (
    SELECT 'EEA' AS importer_iso3, exporter_iso3, good, hs_code,
           {_money('value_usd')} AS value_usd, {_money('weight_metric_tons')} AS weight_metric_tons
    FROM exposure GROUP BY exporter_iso3, good, hs_code
),
matched AS (
    SELECT f.t, f.i, f.j, f.k, CAST(f.v * 1000 AS DECIMAL(38,3)) AS value_usd,
           CAST(f.q AS DECIMAL(38,3)) AS weight_metric_tons, f.exporter_iso3, f.importer_iso3,
           'exporter' AS match_side, e.origin_iso3 AS matched_country_iso3, e.good, e.hs_code
    FROM flows f JOIN entries e ON e.origin_iso3 = f.exporter_iso3 AND starts_with(f.k, e.hs_code)
),
cells AS (
    SELECT importer_iso3, exporter_iso3, k, {_money('v * 1000')} AS value_usd, {_money('q')} AS weight_metric_tons,
           count(*) AS flow_rows,
           (SELECT count(*) FROM watch w WHERE w.origin_iso3 = s.exporter_iso3 AND starts_with(s.k, w.hs_code)) AS entries
    FROM scoped s GROUP BY importer_iso3, exporter_iso3, k
)
"""


def _bloc_summary(source: str, label: str) -> str:
    return f"""
SELECT '{label}' AS importer_iso3,
       CAST(trunc(coalesce(sum(value_usd), 0)) AS BIGINT) AS total_value_usd,
       {_money('weight_metric_tons')} AS total_weight_metric_tons,
       coalesce(arg_min(good, (-value_usd, -weight_metric_tons, good)), '') AS top_good,
       coalesce(CAST(trunc(arg_min(value_usd, (-value_usd, -weight_metric_tons, good))) AS BIGINT), 0) AS top_value_usd,
       coalesce(arg_min(weight_metric_tons, (-value_usd, -weight_metric_tons, good)), 0)::DECIMAL(38,3)
           AS top_weight_metric_tons
FROM (SELECT good, sum(value_usd) AS value_usd, sum(weight_metric_tons) AS weight_metric_tons
      FROM {source} GROUP BY good)
"""


def _top_products(source: str, n: int = 20) -> str:
    return f"""
SELECT good, {_money('value_usd')} AS value_usd, {_money('weight_metric_tons')} AS weight_metric_tons
FROM {source} GROUP BY good
ORDER BY value_usd DESC, weight_metric_tons DESC, good LIMIT {n}
"""


BASE = _ctes()
PARITY_BASE = _ctes(parity=True)

COUNTRY_ALIASES_SQL = BASE + "SELECT alias, country_iso3, country_code FROM aliases"
COUNTRY_ALIAS_LOOKUP_SQL = BASE + "SELECT alias, country_iso3, source FROM lookup"
ALIAS_CLASHES_SQL = BASE + """
SELECT alias, list_sort(list(DISTINCT country_iso3)) AS iso3_codes,
       arg_max(country_iso3, country_code) AS winner_iso3
FROM offered WHERE alias <> '' GROUP BY alias HAVING count(DISTINCT country_iso3) >= 2
"""
ISO3_CONFLICTS_SQL = """
SELECT country_iso3, list(country_code ORDER BY country_code) AS codes,
       list(country_name ORDER BY country_code) AS names
FROM country_codes GROUP BY country_iso3 HAVING count(*) >= 2
"""
FLAGGED_LISTINGS_SQL = BASE + "SELECT Country, Good, Child_Labor, Forced_Labor, Forced_Child_Labor FROM flagged"
RESOLVED_LISTINGS_SQL = BASE + "SELECT Country, Good, country_norm, country_iso3 FROM resolved"
UNRESOLVED_COUNTRIES_SQL = BASE + "SELECT DISTINCT Country FROM resolved WHERE country_iso3 IS NULL"
CLEAN_CODE_MAP_SQL = BASE + "SELECT good_norm, hs6 FROM clean_map"
CODES_PER_GOOD_SQL = BASE + "SELECT good_norm, list_sort(list(hs6)) AS hs_codes FROM clean_map GROUP BY good_norm"
CODE_MAP_ANOMALIES_SQL = """
SELECT Good, HTS_code_US, problem, rows FROM (
    SELECT Good, HTS_code_US, count(*) AS rows,
           CASE WHEN Good IS NULL THEN 'null_good'
                WHEN HTS_code_US IS NULL THEN 'null_code'
                WHEN regexp_replace(HTS_code_US, '[^0-9]', '', 'g') = '' THEN 'no_digits'
                WHEN contains(HTS_code_US, '-') THEN 'range'
                WHEN length(regexp_replace(HTS_code_US, '[^0-9]', '', 'g')) > 6 THEN 'truncated'
           END AS problem
    FROM goods_codes GROUP BY Good, HTS_code_US
) WHERE problem IS NOT NULL
"""
WATCHLIST_ENTRIES_SQL = BASE + "SELECT origin_iso3, good, hs_code FROM entries"
WATCHLIST_SQL = BASE + "SELECT origin_iso3, good, hs_code FROM watch"
UNMAPPED_FLAGGED_GOODS_SQL = BASE + f"""
SELECT DISTINCT Country, Good, country_iso3 FROM resolved
WHERE country_iso3 IS NOT NULL AND {_norm('Good')} NOT IN (SELECT good_norm FROM clean_map)
"""
OVERLAPPING_PREFIXES_SQL = BASE + """
SELECT a.origin_iso3, a.good AS good_a, a.hs_code AS hs_code_a, b.good AS good_b, b.hs_code AS hs_code_b
FROM watch a JOIN watch b ON a.origin_iso3 = b.origin_iso3 AND starts_with(b.hs_code, a.hs_code)
WHERE length(a.hs_code) < length(b.hs_code) OR (a.hs_code = b.hs_code AND a.good < b.good)
"""
IMPORTER_SCOPE_SQL = """
SELECT iso3, bool_or(bloc = 'EU') AS in_eu, bool_or(bloc = 'EFTA') AS in_efta
FROM bloc_members WHERE bloc IN ('EU', 'EFTA') GROUP BY iso3
"""
TRADE_YEAR_FLOWS_SQL = BASE + "SELECT t, i, j, k, v, q FROM year_flows"
FLOWS_WITH_PARTIES_SQL = BASE + "SELECT * FROM flows"
FLOWS_TOUCHING_LISTED_SQL = BASE + """
SELECT * FROM flows
WHERE exporter_iso3 IN (SELECT country_iso3 FROM resolved WHERE country_iso3 IS NOT NULL)
   OR importer_iso3 IN (SELECT country_iso3 FROM resolved WHERE country_iso3 IS NOT NULL)
"""
SCOPED_FLOWS_SQL = BASE + "SELECT * FROM scoped"
PREFIX_MATCHES_SQL = BASE + "SELECT * FROM pm"

MATCHED_FLOWS_SQL = BASE + """
SELECT * FROM matched ORDER BY matched_country_iso3, match_side, good, hs_code, t, i, j, k
"""
EXPOSURE_BY_ORIGIN_SQL = BASE + """
SELECT * FROM exposure
ORDER BY importer_iso3, value_usd DESC, weight_metric_tons DESC, good, exporter_iso3, hs_code
"""
IMPORTER_SUMMARY_SQL = BASE + "SELECT * FROM importer_summary ORDER BY importer_iso3"
EU_BLOC_EXPOSURE_SQL = BASE + """
SELECT * FROM eu_bloc ORDER BY value_usd DESC, weight_metric_tons DESC, good, exporter_iso3, hs_code
"""
EU_BLOC_SUMMARY_SQL = BASE + _bloc_summary("eu_bloc", "EU")
EU_BLOC_TOP_PRODUCTS_SQL = BASE + _top_products("eu_bloc")
EEA_BLOC_EXPOSURE_SQL = BASE + """
SELECT * FROM eea_bloc ORDER BY value_usd DESC, weight_metric_tons DESC, good, exporter_iso3, hs_code
"""
EEA_BLOC_SUMMARY_SQL = BASE + _bloc_summary("eea_bloc", "EEA")
EEA_BLOC_TOP_PRODUCTS_SQL = BASE + _top_products("eea_bloc")

MATCHED_FLOWS_PARITY_SQL = PARITY_BASE + """
SELECT * FROM matched ORDER BY matched_country_iso3, match_side, good, hs_code, t, i, j, k
"""
EXPOSURE_BY_ORIGIN_PARITY_SQL = PARITY_BASE + """
SELECT * FROM exposure
ORDER BY importer_iso3, value_usd DESC, weight_metric_tons DESC, good, exporter_iso3, hs_code
"""
IMPORTER_SUMMARY_PARITY_SQL = PARITY_BASE + "SELECT * FROM importer_summary ORDER BY importer_iso3"
EU_BLOC_EXPOSURE_PARITY_SQL = PARITY_BASE + """
SELECT * FROM eu_bloc ORDER BY value_usd DESC, weight_metric_tons DESC, good, exporter_iso3, hs_code
"""
EU_BLOC_SUMMARY_PARITY_SQL = PARITY_BASE + _bloc_summary("eu_bloc", "EU")
EU_BLOC_TOP_PRODUCTS_PARITY_SQL = PARITY_BASE + _top_products("eu_bloc")

IMPORTER_TOTALS_SQL = BASE + """
SELECT importer_iso3, total_value_usd, total_weight_metric_tons FROM importer_summary
"""
IMPORTER_GOOD_TOTALS_SQL = BASE + "SELECT * FROM importer_goods"
TOP_GOOD_PER_IMPORTER_SQL = BASE + "SELECT * FROM top_goods"
TOP_GOODS_PER_IMPORTER_SQL = BASE + """
SELECT importer_iso3, CAST(rn AS INTEGER) AS rank, good, value_usd, weight_metric_tons FROM (
    SELECT *, row_number() OVER (PARTITION BY importer_iso3
           ORDER BY value_usd DESC, weight_metric_tons DESC, good) AS rn
    FROM importer_goods) WHERE rn <= 5
"""
EXPOSURE_BY_EXPORTER_SQL = BASE + f"""
SELECT importer_iso3, exporter_iso3, {_money('value_usd')} AS value_usd,
       {_money('weight_metric_tons')} AS weight_metric_tons, bool_or(exporter_is_efta) AS exporter_is_efta
FROM exposure GROUP BY importer_iso3, exporter_iso3
"""
TOP_ORIGINS_PER_IMPORTER_SQL = BASE + f"""
SELECT importer_iso3, CAST(rn AS INTEGER) AS rank, exporter_iso3, value_usd, weight_metric_tons FROM (
    SELECT *, row_number() OVER (PARTITION BY importer_iso3
           ORDER BY value_usd DESC, weight_metric_tons DESC, exporter_iso3) AS rn
    FROM (SELECT importer_iso3, exporter_iso3, {_money('value_usd')} AS value_usd,
                 {_money('weight_metric_tons')} AS weight_metric_tons
          FROM exposure GROUP BY importer_iso3, exporter_iso3)) WHERE rn <= 3
"""
BLOC_GOOD_TOTALS_SQL = BASE + f"""
SELECT importer_iso3 AS bloc, good, {_money('value_usd')} AS value_usd,
       {_money('weight_metric_tons')} AS weight_metric_tons
FROM (SELECT * FROM eu_bloc UNION ALL SELECT * FROM eea_bloc) GROUP BY importer_iso3, good
"""
BLOC_EXPOSURE_BY_ORIGIN_SQL = BASE + f"""
SELECT bloc, exporter_iso3, value_usd, weight_metric_tons,
       CASE WHEN sum(value_usd) OVER (PARTITION BY bloc) <> 0
            THEN CAST(value_usd AS DOUBLE) / CAST(sum(value_usd) OVER (PARTITION BY bloc) AS DOUBLE) END
           AS share_of_bloc
FROM (SELECT importer_iso3 AS bloc, exporter_iso3, {_money('value_usd')} AS value_usd,
             {_money('weight_metric_tons')} AS weight_metric_tons
      FROM (SELECT * FROM eu_bloc UNION ALL SELECT * FROM eea_bloc) GROUP BY importer_iso3, exporter_iso3)
"""
GLOBAL_IMPORTER_EXPOSURE_SQL = BASE + f"""
SELECT f.importer_iso3, {_money('f.v * 1000')} AS value_usd, {_money('f.q')} AS weight_metric_tons,
       f.importer_iso3 IN (SELECT iso3 FROM scope) AS in_scope
FROM flows f JOIN watch w ON w.origin_iso3 = f.exporter_iso3 AND starts_with(f.k, w.hs_code)
GROUP BY f.importer_iso3
"""
UNIT_VALUE_BY_GOOD_SQL = BASE + f"""
SELECT good, {_money('v * 1000')} AS value_usd, {_money('q')} AS weight_metric_tons,
       CAST(sum(v * 1000) AS DOUBLE) / CAST(sum(q) AS DOUBLE) AS usd_per_ton
FROM pm WHERE v IS NOT NULL AND q > 0 GROUP BY good
"""
EXPOSURE_COUNTED_ONCE_SQL = BASE + f"""
SELECT importer_iso3, {_money('value_usd')} AS value_usd, {_money('weight_metric_tons')} AS weight_metric_tons,
       sum(flow_rows) AS flow_rows
FROM cells WHERE entries > 0 GROUP BY importer_iso3
"""
EXPOSURE_SHARE_OF_IMPORTS_SQL = BASE + f"""
SELECT importer_iso3, {_money('value_usd')} AS total_import_value_usd,
       {_money('CASE WHEN entries > 0 THEN value_usd END')} AS exposed_value_usd,
       CASE WHEN sum(value_usd) <> 0 THEN
           CAST(coalesce(sum(CASE WHEN entries > 0 THEN value_usd END), 0) AS DOUBLE)
           / CAST(sum(value_usd) AS DOUBLE) END AS exposed_share
FROM cells GROUP BY importer_iso3
"""
EXPOSURE_BY_CHAPTER_SQL = BASE + f"""
SELECT importer_iso3, substr(k, 1, 2) AS chapter, {_money('value_usd')} AS value_usd,
       {_money('weight_metric_tons')} AS weight_metric_tons
FROM cells WHERE entries > 0 GROUP BY importer_iso3, substr(k, 1, 2)
"""
EXPOSURE_HS_ROLLUP_SQL = BASE + f"""
SELECT importer_iso3, level, substr(k, 1, level) AS code_prefix, {_money('value_usd')} AS value_usd,
       {_money('weight_metric_tons')} AS weight_metric_tons
FROM cells, (SELECT unnest([2, 4, 6]) AS level) WHERE entries > 0
GROUP BY importer_iso3, level, substr(k, 1, level)
"""
DOUBLE_COUNTED_FLOWS_SQL = BASE + """
SELECT importer_iso3, exporter_iso3, k, entries, flow_rows, value_usd,
       CAST(value_usd * (entries - 1) AS DECIMAL(38,3)) AS extra_value_usd
FROM cells WHERE entries >= 2
"""
UNMATCHED_WATCHLIST_SQL = BASE + """
SELECT origin_iso3, good, hs_code FROM watch
EXCEPT
SELECT exporter_iso3, good, hs_code FROM pm
"""
EXPOSURE_LONGEST_PREFIX_SQL = BASE + f"""
SELECT importer_iso3, good, {_money('value_usd')} AS value_usd,
       {_money('weight_metric_tons')} AS weight_metric_tons, sum(flow_rows) AS flow_rows
FROM (
    SELECT c.importer_iso3, c.exporter_iso3, c.k, c.value_usd, c.weight_metric_tons, c.flow_rows,
           arg_min(w.good, (-length(w.hs_code), w.good)) AS good
    FROM cells c JOIN watch w ON w.origin_iso3 = c.exporter_iso3 AND starts_with(c.k, w.hs_code)
    GROUP BY ALL
)
GROUP BY importer_iso3, good
"""
ORIGIN_CONCENTRATION_SQL = BASE.rstrip() + f""",
per_origin AS (
    SELECT importer_iso3, good, exporter_iso3, {_money('value_usd')} AS value_usd
    FROM (SELECT DISTINCT c.importer_iso3, c.exporter_iso3, c.k, c.value_usd, w.good
          FROM cells c JOIN watch w ON w.origin_iso3 = c.exporter_iso3 AND starts_with(c.k, w.hs_code))
    GROUP BY importer_iso3, good, exporter_iso3
)
SELECT importer_iso3, good, count(*) AS origins, {_money('value_usd')} AS value_usd,
       CASE WHEN sum(value_usd::DOUBLE) <> 0
            THEN sum(value_usd::DOUBLE * value_usd::DOUBLE) / (sum(value_usd::DOUBLE) * sum(value_usd::DOUBLE)) END AS hhi,
       arg_min(exporter_iso3, (-value_usd, exporter_iso3)) AS top_origin_iso3,
       CASE WHEN sum(value_usd::DOUBLE) <> 0
            THEN max(value_usd)::DOUBLE / sum(value_usd::DOUBLE) END AS top_origin_share
FROM per_origin GROUP BY importer_iso3, good
"""
WATCHLIST_COVERAGE_BY_ORIGIN_SQL = BASE + f"""
SELECT o.origin_iso3,
       (SELECT count(DISTINCT Good) FROM resolved r WHERE r.country_iso3 = o.origin_iso3) AS listed_goods,
       (SELECT count(DISTINCT Good) FROM resolved r WHERE r.country_iso3 = o.origin_iso3
            AND {_norm('r.Good')} IN (SELECT good_norm FROM clean_map)) AS mapped_goods,
       (SELECT count(*) FROM watch w WHERE w.origin_iso3 = o.origin_iso3) AS entries,
       (SELECT count(*) FROM (SELECT DISTINCT good, hs_code FROM pm WHERE pm.exporter_iso3 = o.origin_iso3))
           AS matched_entries,
       (SELECT {_money('v * 1000')} FROM pm WHERE pm.exporter_iso3 = o.origin_iso3) AS matched_value_usd
FROM (SELECT DISTINCT country_iso3 AS origin_iso3 FROM resolved WHERE country_iso3 IS NOT NULL) o
"""

NONEMPTY_CHECKS_SQL = BASE + f"""
SELECT 'resolved_listing' AS "check", EXISTS (SELECT 1 FROM resolved WHERE country_iso3 IS NOT NULL) AS passed
UNION ALL
SELECT 'coded_good', EXISTS (SELECT 1 FROM flagged WHERE {_norm('Good')} IN (SELECT good_norm FROM clean_map))
UNION ALL
SELECT 'matched_flow', EXISTS (SELECT 1 FROM matched)
UNION ALL
SELECT 'scoped_match', EXISTS (SELECT 1 FROM pm)
"""

_TRADE_COLUMNS = "t, i, j, k, v, q, release, loaded_at"

TRADE_QUARANTINE_SQL = f"""
SELECT {_TRADE_COLUMNS}, 'no_code' AS reason FROM trade_flows WHERE {_flow_code('k')} = ''
"""
INGEST_TRADE_FLOWS_SQL = f"""
SELECT t, i, j, {_flow_code('k')} AS k, v, q, release, loaded_at FROM trade_flows WHERE {_flow_code('k')} <> ''
"""
DUPLICATE_TRADE_ROWS_SQL = f"""
SELECT {_TRADE_COLUMNS}, count(*) AS copies FROM trade_flows GROUP BY ALL HAVING count(*) >= 2
"""
MERGE_TRADE_RELEASES_SQL = f"""
SELECT t, i, j, k, v, q, release, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY t, i, j, k
           ORDER BY release DESC, loaded_at DESC, v DESC NULLS LAST, q DESC NULLS LAST) AS rn
    FROM ({INGEST_TRADE_FLOWS_SQL})) WHERE rn = 1
"""
RELEASE_RESTATEMENTS_SQL = f"""
WITH per_release AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY t, i, j, k, release
               ORDER BY loaded_at DESC, v DESC NULLS LAST, q DESC NULLS LAST) AS rn
        FROM ({INGEST_TRADE_FLOWS_SQL})) WHERE rn = 1
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY t, i, j, k ORDER BY release DESC) AS r FROM per_release
)
SELECT n.t, n.i, n.j, n.k, o.release AS old_release, n.release AS new_release,
       o.v AS old_v, n.v AS new_v, o.q AS old_q, n.q AS new_q
FROM ranked n JOIN ranked o ON n.t = o.t AND n.i = o.i AND n.j = o.j AND n.k = o.k AND n.r = 1 AND o.r = 2
WHERE o.v IS DISTINCT FROM n.v OR o.q IS DISTINCT FROM n.q
"""
TRADE_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT {_TRADE_COLUMNS}, count(*) AS n FROM trade_flows GROUP BY ALL),
c AS (
    SELECT release,
           sum(n) AS "rows",
           coalesce(sum(n) FILTER (WHERE {_flow_code('k')} = ''), 0) AS no_code,
           coalesce(sum(n) FILTER (WHERE regexp_full_match(trim(k), '[0-9]{{1,5}}')), 0) AS short_code,
           coalesce(sum(n) FILTER (WHERE i NOT IN (SELECT country_code FROM country_codes)), 0) AS unknown_exporter,
           coalesce(sum(n) FILTER (WHERE j NOT IN (SELECT country_code FROM country_codes)), 0) AS unknown_importer,
           coalesce(sum(n) FILTER (WHERE v IS NULL), 0) AS null_value,
           coalesce(sum(n) FILTER (WHERE q IS NULL), 0) AS null_weight,
           sum(n - 1) AS repeated_row
    FROM g GROUP BY release
)
SELECT release, "check", CAST("rows" AS BIGINT) AS "rows" FROM (
    UNPIVOT c ON "rows", no_code, short_code, unknown_exporter, unknown_importer, null_value,
                 null_weight, repeated_row
    INTO NAME "check" VALUE "rows")
"""


def _latest_exposure_by_year() -> str:
    return f"""
WITH {BASE.strip()[len('WITH'):]},
latest AS ({MERGE_TRADE_RELEASES_SQL}),
latest_flows AS (
    SELECT f.t, f.k, f.v, f.q, e.country_iso3 AS exporter_iso3, m.country_iso3 AS importer_iso3
    FROM latest f JOIN country_codes e ON e.country_code = f.i JOIN country_codes m ON m.country_code = f.j
    WHERE m.country_iso3 IN (SELECT iso3 FROM scope)
),
by_year AS (
    SELECT f.t, f.importer_iso3, {_money('f.v * 1000')} AS value_usd, {_money('f.q')} AS weight_metric_tons
    FROM latest_flows f JOIN watch w ON w.origin_iso3 = f.exporter_iso3 AND starts_with(f.k, w.hs_code)
    GROUP BY f.t, f.importer_iso3
)
"""


EXPOSURE_BY_YEAR_SQL = _latest_exposure_by_year() + "SELECT * FROM by_year"
EXPOSURE_YEAR_CHANGE_SQL = _latest_exposure_by_year() + f"""
SELECT importer_iso3, {_money('CASE WHEN t = 2023 THEN value_usd END')} AS value_2023_usd,
       {_money('CASE WHEN t = 2024 THEN value_usd END')} AS value_2024_usd,
       CAST({_money('CASE WHEN t = 2024 THEN value_usd END')} - {_money('CASE WHEN t = 2023 THEN value_usd END')}
            AS DECIMAL(38,3)) AS change_usd
FROM by_year WHERE t IN (2023, 2024) GROUP BY importer_iso3
"""

EXPOSURE_BY_RELEASE_SQL = BASE.rstrip() + f""",
per_release AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY t, i, j, k, release
               ORDER BY loaded_at DESC, v DESC NULLS LAST, q DESC NULLS LAST) AS rn
        FROM ({INGEST_TRADE_FLOWS_SQL})) WHERE rn = 1
),
release_flows AS (
    SELECT f.release, f.t, f.k, f.v, f.q, e.country_iso3 AS exporter_iso3, m.country_iso3 AS importer_iso3
    FROM per_release f JOIN country_codes e ON e.country_code = f.i JOIN country_codes m ON m.country_code = f.j
    WHERE m.country_iso3 IN (SELECT iso3 FROM scope)
)
SELECT f.release, f.t, f.importer_iso3, {_money('f.v * 1000')} AS value_usd, {_money('f.q')} AS weight_metric_tons
FROM release_flows f JOIN watch w ON w.origin_iso3 = f.exporter_iso3 AND starts_with(f.k, w.hs_code)
GROUP BY f.release, f.t, f.importer_iso3
"""
READ_COUNTRY_CODES_SQL = "SELECT country_code, country_name, country_iso2, country_iso3 FROM country_codes"
READ_GOODS_LIST_SQL = "SELECT Country, Good, Child_Labor, Forced_Labor, Forced_Child_Labor FROM goods_list"
READ_CODE_MAP_SQL = "SELECT Good, HTS_code_US FROM goods_codes"


def _format(x: str) -> str:
    # Half-to-even to whole units, then thousands commas; null gives ''.
    return f"coalesce(format('{{:,}}', CAST(round_even({x}, 0) AS HUGEINT)), '')"


FORMATTED_MATCHED_FLOWS_SQL = BASE + f"""
SELECT t, i, j, k, {_format('value_usd')} AS value_usd, {_format('weight_metric_tons')} AS weight_metric_tons,
       exporter_iso3, importer_iso3, match_side, matched_country_iso3, good, hs_code
FROM matched ORDER BY matched_country_iso3, match_side, good, hs_code, t, i, j, k
"""
FORMATTED_IMPORTER_SUMMARY_SQL = BASE + f"""
SELECT importer_iso3, {_format('total_value_usd')} AS total_value_usd,
       {_format('total_weight_metric_tons')} AS total_weight_metric_tons, top_good,
       {_format('top_value_usd')} AS top_value_usd
FROM importer_summary ORDER BY importer_iso3
"""


def _report_rows(base: str, names: list[tuple[str, str]]) -> str:
    parts = [f"SELECT '{report}' AS report, (SELECT count(*) FROM ({body})) AS rows" for report, body in names]
    return base + "\nUNION ALL\n".join(parts)


_REPORT_BODIES = [
    ("matched_flows", "SELECT * FROM matched"),
    ("exposure_by_origin", "SELECT * FROM exposure"),
    ("importer_summary", "SELECT * FROM importer_summary"),
    ("eu_bloc_exposure", "SELECT * FROM eu_bloc"),
    ("eu_bloc_summary", "SELECT 1"),
    ("eu_bloc_top_products", "SELECT good FROM eu_bloc GROUP BY good LIMIT 20"),
    ("eea_bloc_exposure", "SELECT * FROM eea_bloc"),
    ("eea_bloc_summary", "SELECT 1"),
    ("eea_bloc_top_products", "SELECT good FROM eea_bloc GROUP BY good LIMIT 20"),
]
EXPOSURE_REPORT_RUN_SQL = _report_rows(BASE, _REPORT_BODIES)
PARITY_REPORT_RUN_SQL = _report_rows(PARITY_BASE, _REPORT_BODIES)

# Where flagged goods come from ---------------------------------------------------

_LISTED = "EXISTS (SELECT 1 FROM watch w WHERE w.origin_iso3 = exporter_iso3 AND starts_with(k, w.hs_code))"

LATE_ROWS_EXPOSURE_SQL = BASE.rstrip() + f""",
late AS (
    SELECT d.release, e.country_iso3 AS exporter_iso3, m.country_iso3 AS importer_iso3,
           {_flow_code('d.k')} AS k, d.v, d.q
    FROM trade_flows d
    JOIN (SELECT release, min(published_at) AS first FROM release_dates GROUP BY release) r
      ON r.release = d.release AND d.loaded_at > r.first
    JOIN country_codes e ON e.country_code = d.i
    JOIN country_codes m ON m.country_code = d.j
)
SELECT release, importer_iso3, count(*) AS late_rows, {_money('v * 1000')} AS value_usd,
       {_money('q')} AS weight_metric_tons
FROM late WHERE importer_iso3 IN (SELECT iso3 FROM scope) AND {_LISTED}
GROUP BY release, importer_iso3
"""

_LATEST = BASE.rstrip() + f""",
latest AS (
    SELECT f.*, e.country_iso3 AS exporter_iso3, m.country_iso3 AS importer_iso3
    FROM ({MERGE_TRADE_RELEASES_SQL}) f
    JOIN country_codes e ON e.country_code = f.i
    JOIN country_codes m ON m.country_code = f.j
    WHERE m.country_iso3 IN (SELECT iso3 FROM scope)
)"""

FLAGGED_SOURCING_SHARE_SQL = _LATEST + f""",
origins AS (SELECT DISTINCT {_norm('good')} AS good_norm, origin_iso3 FROM watch),
fits AS (
    SELECT DISTINCT l.k, c.good_norm
    FROM (SELECT DISTINCT k FROM latest) l JOIN clean_map c ON starts_with(l.k, c.hs6)
    WHERE c.good_norm IN (SELECT good_norm FROM origins)
),
imports AS (
    SELECT l.t, l.v, l.importer_iso3, l.exporter_iso3, f.good_norm, o.good_norm IS NOT NULL AS flagged
    FROM latest l JOIN fits f ON f.k = l.k
    LEFT JOIN origins o ON o.good_norm = f.good_norm AND o.origin_iso3 = l.exporter_iso3
)
SELECT t, importer_iso3, good_norm, {_money('v * 1000')} AS import_value_usd,
       {_money('CASE WHEN flagged THEN v * 1000 END')} AS flagged_value_usd,
       CASE WHEN {_money('v')} <> 0 THEN CAST({_money('CASE WHEN flagged THEN v END')} AS DOUBLE)
            / CAST({_money('v')} AS DOUBLE) END AS flagged_share,
       count(DISTINCT CASE WHEN NOT flagged THEN exporter_iso3 END) AS other_origins
FROM imports GROUP BY t, importer_iso3, good_norm
"""

MAPPING_BREADTH_BY_GOOD_SQL = BASE.rstrip() + f""",
numbered AS (SELECT *, row_number() OVER () AS id FROM scoped),
pairs AS (
    SELECT id, s.k, s.v, {_norm('w.good')} AS good_norm, max(length(w.hs_code)) AS digits
    FROM numbered s JOIN watch w ON w.origin_iso3 = s.exporter_iso3 AND starts_with(s.k, w.hs_code)
    GROUP BY ALL
),
shared AS (SELECT id FROM pairs GROUP BY id HAVING count(*) > 1)
SELECT good_norm, count(DISTINCT k) AS products, {_money('v * 1000')} AS value_usd,
       {_money('CASE WHEN id IN (SELECT id FROM shared) THEN v * 1000 END')} AS shared_value_usd,
       {_money('CASE WHEN digits <= 2 THEN v * 1000 END')} AS chapter_value_usd
FROM pairs GROUP BY good_norm
"""

RANGE_LISTING_EXPOSURE_SQL = BASE.rstrip() + f""",
written AS (
    SELECT {_norm('Good')} AS good_norm, replace(replace(HTS_code_US, '.', ''), ' ', '') AS code_range
    FROM goods_codes WHERE Good IS NOT NULL
),
ranges AS (
    SELECT DISTINCT good_norm, code_range, split_part(code_range, '-', 1) AS low, split_part(code_range, '-', 2) AS high
    FROM written WHERE regexp_full_match(code_range, '[0-9]{{1,6}}-[0-9]{{1,6}}')
),
listed AS (
    SELECT DISTINCT r.country_iso3, r.Good AS good, g.code_range, g.low, g.high
    FROM resolved r JOIN ranges g ON g.good_norm = {_norm('r.Good')}
    WHERE r.country_iso3 IS NOT NULL AND length(g.low) = length(g.high) AND g.low <= g.high
)
SELECT importer_iso3, exporter_iso3, l.good, l.code_range, {_money('v * 1000')} AS value_usd,
       {_money('q')} AS weight_metric_tons,
       {_money(f'CASE WHEN NOT {_LISTED} THEN v * 1000 END')} AS missed_value_usd
FROM scoped s JOIN listed l ON l.country_iso3 = s.exporter_iso3
 AND length(k) >= length(l.low) AND left(k, length(l.low)) BETWEEN l.low AND l.high
GROUP BY importer_iso3, exporter_iso3, l.good, l.code_range
"""

INDIRECT_EXPOSURE_SQL = BASE.rstrip() + f""",
traded AS (
    SELECT exporter_iso3, importer_iso3, k, v, {_LISTED} AS flagged
    FROM flows WHERE v > 0 AND exporter_iso3 <> importer_iso3
),
inflow AS (SELECT importer_iso3 AS via, k, sum(v) AS v FROM traded WHERE flagged GROUP BY ALL),
outflow AS (SELECT exporter_iso3 AS via, k, sum(v) AS v FROM traded GROUP BY ALL)
SELECT importer_iso3, exporter_iso3 AS via_iso3,
       sum(CAST(f.v AS DOUBLE) * 1000 * least(CAST(i.v AS DOUBLE) / CAST(o.v AS DOUBLE), 1)) AS indirect_value_usd,
       count(DISTINCT f.k) AS products
FROM traded f
JOIN inflow i ON i.via = f.exporter_iso3 AND i.k = f.k
JOIN outflow o ON o.via = f.exporter_iso3 AND o.k = f.k
WHERE NOT flagged AND importer_iso3 IN (SELECT iso3 FROM scope)
GROUP BY importer_iso3, exporter_iso3
"""

EXPOSURE_CHANGE_CAUSES_SQL = _LATEST + f""",
listed_flows AS (SELECT * FROM latest WHERE {_LISTED}),
pairs AS (
    SELECT coalesce(o.importer_iso3, n.importer_iso3) AS importer_iso3, o.t AS t0, n.t AS t1,
           coalesce(o.v, 0) * 1000 AS v0, coalesce(n.v, 0) * 1000 AS v1,
           CAST(o.q AS DOUBLE) AS q0, CAST(n.q AS DOUBLE) AS q1,
           coalesce(o.v IS NOT NULL AND n.v IS NOT NULL AND o.q > 0 AND n.q > 0, false) AS split
    FROM (SELECT * FROM listed_flows WHERE t = 2023) o
    FULL JOIN (SELECT * FROM listed_flows WHERE t = 2024) n ON n.i = o.i AND n.j = o.j AND n.k = o.k
)
SELECT importer_iso3, {_money('CASE WHEN t0 IS NULL THEN v1 END')} AS new_usd,
       {_money('CASE WHEN t1 IS NULL THEN -v0 END')} AS ended_usd,
       coalesce(sum(CASE WHEN split THEN (q1 - q0) * (v0 / q0 + v1 / q1) / 2 END), 0) AS quantity_effect_usd,
       coalesce(sum(CASE WHEN split THEN (v1 / q1 - v0 / q0) * (q0 + q1) / 2 END), 0) AS price_effect_usd,
       {_money('CASE WHEN NOT split AND t0 IS NOT NULL AND t1 IS NOT NULL THEN v1 - v0 END')} AS unsplit_usd,
       {_money('v1 - v0')} AS change_usd
FROM pairs GROUP BY importer_iso3
"""

RELEASE_REFRESH_RUN_SQL = _LATEST + f""",
goods AS (
    SELECT t, importer_iso3, good, {_money('v * 1000')} AS value_usd, {_money('q')} AS weight
    FROM latest l JOIN watch w ON w.origin_iso3 = l.exporter_iso3 AND starts_with(l.k, w.hs_code)
    GROUP BY t, importer_iso3, good
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY t, importer_iso3 ORDER BY value_usd DESC, weight DESC, good) AS rn
    FROM goods
),
delivered AS (SELECT t, max(release) AS release FROM ({INGEST_TRADE_FLOWS_SQL}) GROUP BY t)
SELECT t, importer_iso3, {_money('value_usd')} AS total_value_usd, {_money('weight')} AS total_weight_metric_tons,
       max(CASE WHEN rn = 1 THEN good END) AS top_good, max(CASE WHEN rn = 1 THEN value_usd END) AS top_value_usd,
       any_value(release) AS published_release
FROM best JOIN delivered USING (t) GROUP BY t, importer_iso3
"""
