"""Plain SQL statements of the queries on suppliers, unit values, suggestions and revisions.

They are written and used like those of :mod:`flowlens.plans.sql_equivalents`.
"""

from __future__ import annotations

from flowlens.plans.sql_equivalents import BASE, MERGE_TRADE_RELEASES_SQL, _flow_code, _money, _norm

_NEWEST = BASE.rstrip() + f""",
newest AS ({MERGE_TRADE_RELEASES_SQL}),
pairs AS (
    SELECT f.t, f.k, f.v * 1000 AS value, e.country_iso3 AS x, m.country_iso3 AS m,
           EXISTS (SELECT 1 FROM watch w WHERE w.origin_iso3 = e.country_iso3 AND starts_with(f.k, w.hs_code)) AS flagged
    FROM newest f JOIN country_codes e ON e.country_code = f.i JOIN country_codes m ON m.country_code = f.j
    WHERE f.v > 0 AND e.country_iso3 <> m.country_iso3
)
"""

REROUTING_SUSPECTS_SQL = _NEWEST.rstrip() + f""",
changes AS (
    SELECT x, m, k, flagged, sum(CASE t WHEN 2024 THEN value WHEN 2023 THEN -value ELSE 0 END) AS rise FROM pairs GROUP BY ALL
),
fed AS (SELECT m, k, sum(rise) AS rise FROM changes WHERE flagged GROUP BY m, k)
SELECT c.m AS importer_iso3, c.x AS via_iso3, c.k, CAST(-d.rise AS DECIMAL(38,3)) AS direct_fall_usd,
       CAST(c.rise AS DECIMAL(38,3)) AS via_rise_usd, CAST(f.rise AS DECIMAL(38,3)) AS feed_rise_usd,
       CAST(least(-d.rise, c.rise, f.rise) AS DECIMAL(38,3)) AS suspect_usd
FROM changes c JOIN fed d ON d.m = c.m AND d.k = c.k JOIN fed f ON f.m = c.x AND f.k = c.k
WHERE NOT c.flagged AND c.rise > 0 AND d.rise < 0 AND f.rise > 0 AND c.m IN (SELECT iso3 FROM scope)
"""

ALTERNATIVE_SUPPLIERS_SQL = _NEWEST.rstrip() + f""",
now AS (SELECT * FROM pairs WHERE t = 2024),
needs AS (SELECT m, k, sum(value) AS value FROM now WHERE flagged AND m IN (SELECT iso3 FROM scope) GROUP BY m, k),
offers AS (
    SELECT n.m, n.k, o.x, sum(o.value) AS value FROM needs n JOIN now o ON o.k = n.k AND NOT o.flagged AND o.x <> n.m AND o.m <> n.m
    GROUP BY n.m, n.k, o.x
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY m, k ORDER BY value DESC, x) AS r FROM offers)
SELECT n.m AS importer_iso3, n.k, CAST(coalesce(r.r, 0) AS INT) AS supplier_rank, CAST(n.value AS DECIMAL(38,3)) AS flagged_value_usd,
       r.x AS supplier_iso3, CAST(coalesce(r.value, 0) AS DECIMAL(38,3)) AS available_value_usd,
       EXISTS (SELECT 1 FROM now o WHERE o.k = n.k AND o.x = r.x AND o.m = n.m) AS already_supplies
FROM needs n LEFT JOIN ranked r ON r.m = n.m AND r.k = n.k AND r.r <= 3
"""

EXPOSURE_ESTIMATED_WEIGHT_SQL = BASE.rstrip() + f""",
known AS (SELECT k, v, q FROM flows WHERE v > 0 AND q > 0),
matched_once AS (
    SELECT s.* FROM scoped s WHERE EXISTS (SELECT 1 FROM watch w WHERE w.origin_iso3 = s.exporter_iso3 AND starts_with(s.k, w.hs_code))
),
rates AS (
    SELECT k, coalesce(
        (SELECT sum(v)::DOUBLE / sum(q)::DOUBLE FROM known u WHERE u.k = c.k),
        (SELECT sum(v)::DOUBLE / sum(q)::DOUBLE FROM known u WHERE substr(u.k, 1, 4) = substr(c.k, 1, 4)),
        (SELECT sum(v)::DOUBLE / sum(q)::DOUBLE FROM known u WHERE substr(u.k, 1, 2) = substr(c.k, 1, 2)),
        (SELECT sum(v)::DOUBLE / sum(q)::DOUBLE FROM known)) AS per_ton
    FROM (SELECT DISTINCT k FROM matched_once WHERE q IS NULL AND v > 0) c
)
SELECT importer_iso3, {_money('q')} AS reported_tons,
       coalesce(sum(v::DOUBLE / per_ton) FILTER (WHERE q IS NULL AND v > 0), 0) AS estimated_tons,
       count(per_ton) FILTER (WHERE q IS NULL AND v > 0) AS estimated_rows
FROM matched_once LEFT JOIN rates USING (k) GROUP BY importer_iso3
"""

SUSPECT_UNIT_VALUES_SQL = f"""
WITH flows AS (
    SELECT t, i, j, k, (v * 1000)::DOUBLE / q::DOUBLE AS u FROM ({MERGE_TRADE_RELEASES_SQL}) WHERE v > 0 AND q > 0
),
centred AS (
    SELECT *, ln(u) AS x, median(ln(u)) OVER (PARTITION BY t, k) AS c, count(*) OVER (PARTITION BY t, k) AS n FROM flows
),
spread AS (SELECT *, median(abs(x - c)) OVER (PARTITION BY t, k) AS s FROM centred WHERE n >= 10)
SELECT t, i, j, k, u AS usd_per_ton, exp(c) AS typical_usd_per_ton FROM spread WHERE s > 0.000001 AND abs(x - c) > 5 * s
"""

SUGGESTED_GOOD_CODES_SQL = BASE.rstrip() + f""",
goods AS (SELECT DISTINCT {_norm('Good')} AS g FROM flagged),
mapped AS (SELECT good_norm AS g, list_sort(list(hs6)) AS codes FROM clean_map GROUP BY good_norm),
texts AS (SELECT g FROM goods UNION SELECT g FROM mapped),
words AS (SELECT DISTINCT g, unnest(string_split(g, ' ')) AS w FROM texts),
weights AS (SELECT w, ln(1 + (SELECT count(*) FROM texts) / count(*)) AS weight FROM words WHERE w <> '' GROUP BY w),
whole AS (SELECT g, sum(weight) AS weight FROM words JOIN weights USING (w) GROUP BY g),
near AS (
    SELECT a.g, b.g AS c, round(sum(w.weight) / (any_value(x.weight) + any_value(y.weight) - sum(w.weight)), 6) AS similarity
    FROM words a JOIN words b ON a.w = b.w AND a.g <> b.g JOIN weights w ON w.w = a.w
    JOIN whole x ON x.g = a.g JOIN whole y ON y.g = b.g
    WHERE a.g IN (SELECT g FROM goods) AND b.g IN (SELECT g FROM mapped) GROUP BY a.g, b.g
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY similarity DESC, c) AS r FROM near)
SELECT r.g AS good_norm, CAST(r.r AS INT) AS suggestion_rank, r.c AS candidate, r.similarity, m.codes AS hs_codes,
       r.g IN (SELECT g FROM mapped) AS mapped
FROM ranked r JOIN mapped m ON m.g = r.c WHERE r.r <= 3
"""

EXPOSURE_REVISION_RUN_SQL = BASE.rstrip() + f""",
usable AS (SELECT t, i, j, {_flow_code('k')} AS k, v, q, release, loaded_at FROM trade_flows WHERE {_flow_code('k')} <> ''),
releases AS (SELECT DISTINCT release AS r FROM trade_flows),
first_held AS (SELECT t, i, j, k, min(release) AS first FROM usable GROUP BY ALL),
states AS (
    SELECT r, u.*, row_number() OVER (PARTITION BY r, t, i, j, k
           ORDER BY release DESC, loaded_at DESC, v DESC NULLS LAST, q DESC NULLS LAST) AS rn
    FROM releases JOIN usable u ON u.release <= r
),
exposed AS (
    SELECT s.r, s.t, m.country_iso3 AS importer_iso3, {_money('s.v * 1000')} AS value,
           {_money('CASE WHEN h.first = s.r THEN s.v * 1000 END')} AS new
    FROM states s JOIN first_held h ON h.t = s.t AND h.i = s.i AND h.j = s.j AND h.k = s.k
    JOIN country_codes e ON e.country_code = s.i JOIN country_codes m ON m.country_code = s.j
    JOIN watch w ON w.origin_iso3 = e.country_iso3 AND starts_with(s.k, w.hs_code)
    WHERE s.rn = 1 AND m.country_iso3 IN (SELECT iso3 FROM scope) GROUP BY ALL
)
SELECT CAST(r AS INT) AS release, t, importer_iso3, value AS exposure_usd, new AS new_usd,
       CAST(value - new - coalesce(lag(value) OVER (PARTITION BY t, importer_iso3 ORDER BY r), 0) AS DECIMAL(38,3)) AS restated_usd
FROM exposed
"""
