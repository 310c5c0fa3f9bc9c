"""Reference SQL (DuckDB dialect) for the warehouse queries.

Each constant states in plain SQL what one query returns, over views named
after the feed tables (``daily_production``, ``chem_rate_changes``, ...). The
tests run these statements in DuckDB next to the Spark jobs and compare the
results row for row, so every constant is an independent second statement of
the same rules. Shared steps are written once as common table expressions
and combined below; each constant is one self-contained SELECT.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    """Trimmed text, empty as null."""
    return f"nullif(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '')"


def _num(x: str) -> str:
    """NaN as null."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def _norm(x: str) -> str:
    """Normalized product name: upper case, separators to one blank, others deleted."""
    s = f"upper({x})"
    s = f"regexp_replace({s}, '[\\s\\pZ\\x{{0B}}\\x{{85}}/-]+', ' ', 'g')"
    s = f"regexp_replace({s}, '[^A-Z0-9 ]', '', 'g')"
    s = f"regexp_replace({s}, ' {{2,}}', ' ', 'g')"
    return f"nullif(trim({s}), '')"


def _truthy(x: str) -> str:
    return f"coalesce(lower({_trim(x)}) IN ('true', '1', 'yes', 'y'), false)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# ---------------------------------------------------------------- shared steps

PROD_ROWS = f"""prod_rows AS (
  SELECT {_trim('well_id')} AS well_id, date, {_trim('well_name')} AS well_name,
         {_trim('asset')} AS asset, {_trim('route')} AS route,
         {_num('bopd')} AS oil_bbl, {_num('mcfd')} AS gas_mcf, {_num('bwpd')} AS water_bbl,
         {_num('gfflap')} AS gfflap, load_seq
  FROM daily_production)"""

FACT_PRODUCTION = """fact_production AS (
  SELECT well_id, date, oil_bbl, gas_mcf, water_bbl, gfflap,
         coalesce(oil_bbl, 0) + coalesce(water_bbl, 0) AS total_fluid_bbl,
         coalesce(oil_bbl, 0) + coalesce(gas_mcf, 0) / 6.0 AS boe,
         'MEASURED' AS production_status, load_seq
  FROM (SELECT *, row_number() OVER (PARTITION BY well_id, date ORDER BY
          (oil_bbl IS NOT NULL)::int + (gas_mcf IS NOT NULL)::int + (water_bbl IS NOT NULL)::int DESC,
          coalesce(oil_bbl, 0) + coalesce(gas_mcf, 0) + coalesce(water_bbl, 0) DESC,
          load_seq) AS rn
        FROM prod_rows WHERE date IS NOT NULL) WHERE rn = 1)"""

MAP_BEST = """map_best AS (
  SELECT chem_name AS map_name, chemical_key AS map_key, chem_type AS map_chem_type,
         CASE WHEN lower(trim(dose_basis)) = 'tbd' THEN NULL ELSE trim(dose_basis) END AS map_dose_basis
  FROM (SELECT *, row_number() OVER (PARTITION BY chem_name ORDER BY chemical_key) AS rn
        FROM chem_name_map) WHERE rn = 1)"""

KEY_BASIS = """key_basis AS (
  SELECT chemical_key, min(CASE WHEN lower(trim(default_basis)) = 'tbd' THEN NULL
                               ELSE trim(default_basis) END) AS key_default_basis
  FROM chem_name_map GROUP BY chemical_key)"""

DIM_CHEMICAL = f"""chem_cand AS (
  SELECT {_norm('chem_name')} AS normalized_name, chem_name, {_trim('chem_type')} AS chem_type
  FROM (SELECT chem_name, chem_type FROM chem_rate_changes
        UNION ALL SELECT chem_name, chem_type FROM chem_invoice_lines)),
chem_kept AS (
  SELECT normalized_name, chem_name, chem_type AS kept_type FROM (
    SELECT *, row_number() OVER (PARTITION BY normalized_name
                                 ORDER BY chem_type NULLS LAST, chem_name NULLS LAST) AS rn
    FROM chem_cand WHERE normalized_name IS NOT NULL) WHERE rn = 1),
dim_chemical AS (
  SELECT k.normalized_name, coalesce(m.map_key, replace(k.normalized_name, ' ', '_')) AS chemical_key,
         k.chem_name, coalesce(m.map_chem_type, k.kept_type) AS chem_type,
         m.map_dose_basis AS dose_basis, m.map_key IS NOT NULL AS mapped_flag
  FROM chem_kept k LEFT JOIN map_best m ON {_trim('k.chem_name')} = m.map_name)"""

STAGED_RATES = f"""staged_rates AS (
  SELECT load_seq, {_trim('well_id')} AS well_id, date, {_trim('chem_name')} AS chem_name,
         {_trim('chem_type')} AS chem_type, {_num('target_gpd')} AS target_gpd,
         coalesce({_num('target_gpd')} < 0, false) AS negative_rate_flag
  FROM chem_rate_changes)"""

RESOLVED_RATES = f"""resolved_rates AS (
  SELECT r.*, m.map_key, m.map_chem_type, m.map_dose_basis, d.chemical_key AS dim_key,
         coalesce(m.map_key, d.chemical_key) AS resolved_key
  FROM staged_rates r
  LEFT JOIN map_best m ON r.chem_name = m.map_name
  LEFT JOIN dim_chemical d ON {_norm('r.chem_name')} = d.normalized_name)"""

RATE_CHANGES = """rate_changes AS (
  SELECT well_id, date, resolved_key AS chemical_key, target_gpd, map_dose_basis, load_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY well_id, date, resolved_key ORDER BY load_seq DESC) AS rn
    FROM resolved_rates WHERE date IS NOT NULL AND resolved_key IS NOT NULL) WHERE rn = 1)"""

TARGETS_V1 = """targets_v1 AS (
  SELECT c.well_id, c.date, c.chemical_key, c.target_gpd AS target_rate,
         coalesce(c.map_dose_basis, b.key_default_basis) AS target_basis,
         'GPD' AS target_uom, 3 AS target_priority, 'HIGH' AS target_confidence, 'ACTIVE' AS target_status
  FROM rate_changes c LEFT JOIN key_basis b USING (chemical_key))"""

TARGET_ASOF = """target_asof AS (
  SELECT s.well_id, s.date, s.chemical_key, c.target_gpd, c.date AS target_change_date,
         datediff('day', c.date, s.date)::int AS target_age_days,
         datediff('day', c.date, s.date) > 30 AS stale_flag,
         coalesce(CASE WHEN coalesce(s.oil_bbl, 0) + coalesce(s.water_bbl, 0) > 0
                       THEN c.target_gpd / ((coalesce(s.oil_bbl, 0) + coalesce(s.water_bbl, 0)) * 42.0) * 1000000.0
                  END, 0.0) AS target_ppm,
         s.oil_bbl, s.water_bbl
  FROM (SELECT p.well_id, p.date, p.oil_bbl, p.water_bbl, k.chemical_key
        FROM fact_production p JOIN (SELECT DISTINCT well_id, chemical_key FROM rate_changes) k
        USING (well_id)) s
  ASOF JOIN rate_changes c
    ON s.well_id = c.well_id AND s.chemical_key = c.chemical_key AND s.date >= c.date)"""

PROGRAM_DAYS = f"""program_days AS (
  SELECT well_id, chemical_key, d::date AS date, bool_or(req) AS required_flag
  FROM (SELECT {_trim('well_id')} AS well_id, chemical_key, {_truthy('required_flag')} AS req,
               greatest(program_start_date, DATE '2023-01-01') AS s,
               least(program_end_date, DATE '2024-12-31') AS e
        FROM chem_programs
        WHERE program_start_date IS NOT NULL AND program_end_date IS NOT NULL
          AND program_end_date >= program_start_date) p,
       generate_series(p.s, p.e, INTERVAL 1 DAY) AS g(d)
  WHERE p.s <= p.e
  GROUP BY well_id, chemical_key, d)"""

EXPECTED = """expected_primary AS (
  SELECT well_id, date, chemical_key, target_gpd AS gpd, stale_flag AS stale, oil_bbl, water_bbl
  FROM target_asof),
expected_src AS (
  SELECT * FROM expected_primary
  UNION ALL
  SELECT g.well_id, g.date, g.chemical_key, NULL::double, false, p.oil_bbl, p.water_bbl
  FROM program_days g LEFT JOIN fact_production p USING (well_id, date)
  WHERE NOT EXISTS (SELECT 1 FROM expected_primary)),
expected AS (
  SELECT well_id, date, chemical_key, gpd AS expected_gpd,
         CASE WHEN liq > 0 THEN gpd / (liq * 42.0) * 1000000.0 END AS expected_ppm,
         liq AS liquid_bbl, mp AS missing_production_flag, np AS no_production_flag,
         mt AS missing_target_flag, stale AS stale_target_flag,
         NOT (mp OR np OR mt OR stale) AS valid_flag
  FROM (SELECT *, coalesce(oil_bbl, 0) + coalesce(water_bbl, 0) AS liq,
               oil_bbl IS NULL AND water_bbl IS NULL AS mp,
               NOT (oil_bbl IS NULL AND water_bbl IS NULL)
                 AND coalesce(oil_bbl, 0) + coalesce(water_bbl, 0) <= 0 AS np,
               gpd IS NULL AS mt
        FROM expected_src))"""

STAGED_COST = f"""staged_cost AS (
  SELECT load_seq, date, {_trim('well_id')} AS well_id, {_trim('vendor')} AS vendor,
         {_trim('line_category')} AS line_category,
         CASE upper({_trim('line_category')})
           WHEN 'CHEM' THEN 'CHEMICAL' WHEN 'EQUIP' THEN 'EQUIPMENT' WHEN 'RENTAL' THEN 'EQUIPMENT'
           WHEN 'SERVICE' THEN 'EQUIPMENT' WHEN 'CREDIT' THEN 'DISCOUNT' WHEN 'REBATE' THEN 'DISCOUNT'
           ELSE upper({_trim('line_category')}) END AS line_category_std,
         {_num('qty')} AS qty, {_num('unit_cost')} AS unit_cost, {_num('actual_cost')} AS actual_cost,
         {_trim('chem_name')} AS chem_name, {_trim('chem_type')} AS chem_type,
         {_trim('equipment')} AS equipment, {_trim('truck_treat')} AS truck_treat, {_trim('uom')} AS uom
  FROM chem_invoice_lines)"""

KEYED_LINES = f"""keyed_lines AS (
  SELECT l.*, coalesce(m.map_key, d.chemical_key) AS resolved_key
  FROM staged_cost l
  LEFT JOIN map_best m ON l.chem_name = m.map_name
  LEFT JOIN dim_chemical d ON {_norm('l.chem_name')} = d.normalized_name
  WHERE l.date IS NOT NULL)"""

ACTUAL = """actual AS (
  SELECT a.well_id, a.date, a.chemical_key, a.actual_gpd, a.actual_cost,
         CASE WHEN coalesce(p.oil_bbl, 0) + coalesce(p.water_bbl, 0) > 0 AND p.well_id IS NOT NULL
              THEN a.actual_gpd / ((coalesce(p.oil_bbl, 0) + coalesce(p.water_bbl, 0)) * 42.0) * 1000000.0
         END AS actual_ppm,
         a.line_count, a.actual_gpd IS NOT NULL AS has_data_flag, a.actual_gpd IS NULL AS missing_actual_flag,
         coalesce(a.actual_gpd <= 0, false) AS no_chemical_flag, coalesce(a.actual_gpd > 0, false) AS valid_flag
  FROM (SELECT well_id, date, resolved_key AS chemical_key, round(sum(qty), 9) AS actual_gpd,
               round(sum(actual_cost), 9) AS actual_cost, count(*) AS line_count
        FROM (SELECT DISTINCT ON (load_seq) * FROM keyed_lines
              WHERE line_category_std = 'CHEMICAL' AND resolved_key IS NOT NULL)
        GROUP BY ALL) a
  LEFT JOIN fact_production p USING (well_id, date))"""

CHEM_TYPES = """chem_types AS (SELECT chemical_key, min(chem_type) AS chem_type FROM dim_chemical GROUP BY chemical_key)"""

RECON = """recon_detail AS (
  SELECT k.well_id, k.date, k.chemical_key, t.chem_type,
         e.expected_gpd, a.actual_gpd, a.actual_cost,
         e.well_id IS NOT NULL AS has_expected, a.well_id IS NOT NULL AS has_actual,
         e.missing_target_flag, e.missing_production_flag, e.no_production_flag, e.stale_target_flag,
         a.missing_actual_flag, a.no_chemical_flag,
         coalesce((SELECT tolerance_pct FROM chem_tolerance c
                   WHERE lower(trim(c.chem_type)) = lower(trim(t.chem_type)) LIMIT 1),
                  (SELECT tolerance_pct FROM chem_tolerance c WHERE lower(trim(c.chem_type)) = 'default' LIMIT 1))
           AS tol_fraction
  FROM (SELECT well_id, date, chemical_key FROM expected UNION SELECT well_id, date, chemical_key FROM actual) k
  LEFT JOIN expected e USING (well_id, date, chemical_key)
  LEFT JOIN actual a USING (well_id, date, chemical_key)
  LEFT JOIN chem_types t USING (chemical_key)),
recon_var AS (
  SELECT *, actual_gpd - base AS variance_gpd, (actual_gpd - base) / base AS variance_pct,
         (NOT has_expected OR missing_target_flag) AS gap_target,
         (NOT has_actual OR missing_actual_flag) AS gap_actual,
         coalesce(missing_production_flag OR no_production_flag, false) AS gap_production,
         coalesce(no_chemical_flag, false) AS gap_chemical,
         coalesce(stale_target_flag, false) AS gap_stale
  FROM (SELECT *, CASE WHEN expected_gpd IS NULL OR expected_gpd = 0 THEN NULL ELSE expected_gpd END AS base
        FROM recon_detail)),
recon AS (
  SELECT *, CASE
      WHEN gap_target THEN 'MISSING_TARGET' WHEN gap_actual THEN 'MISSING_ACTUAL'
      WHEN gap_production THEN 'NO_PRODUCTION' WHEN gap_chemical THEN 'NO_CHEMICAL'
      WHEN gap_stale THEN 'STALE_TARGET' WHEN variance_pct IS NULL THEN 'UNKNOWN'
      WHEN variance_pct < -tol_fraction THEN 'UNDERFEED' WHEN variance_pct > tol_fraction THEN 'OVERFEED'
      ELSE 'ON_TARGET' END AS feed_status
  FROM recon_var),
recon_coded AS (
  SELECT *, CASE
      WHEN feed_status IN ('MISSING_TARGET', 'MISSING_ACTUAL', 'NO_PRODUCTION', 'NO_CHEMICAL', 'STALE_TARGET')
        THEN 'CHEM_' || feed_status
      WHEN feed_status IN ('UNDERFEED', 'OVERFEED') THEN feed_status
      WHEN financial_status IN ('TARGET_NO_SPEND', 'SPEND_NO_TARGET') THEN financial_status
      WHEN feed_status = 'ON_TARGET' THEN 'OK' ELSE 'REVIEW' END AS exception_code,
    (gap_target::int + gap_actual::int + gap_production::int + gap_chemical::int + gap_stale::int) AS flag_count
  FROM (SELECT *, CASE
      WHEN t_exists AND act THEN 'ALIGNED' WHEN t_exists THEN 'TARGET_NO_SPEND'
      WHEN act THEN 'SPEND_NO_TARGET' ELSE 'NO_TARGET_NO_SPEND' END AS financial_status
    FROM (SELECT *, (has_expected AND expected_gpd IS NOT NULL) AS t_exists,
                 coalesce(actual_cost IS NOT NULL AND actual_cost <> 0, false) OR coalesce(actual_gpd > 0, false) AS act
          FROM recon)))"""

DIM_WELL = f"""dim_well AS (
  SELECT DISTINCT well_id, coalesce(well_name, 'UNKNOWN') AS well_name, coalesce(asset, 'UNKNOWN') AS asset,
         coalesce(route, 'UNKNOWN') AS route, coalesce(lift_type, 'UNKNOWN') AS lift_type,
         'UNKNOWN' AS well_status, 'EQP_UNKNOWN' AS equipment_profile_id, true AS is_active_flag
  FROM (SELECT {_trim('well_id')} AS well_id, {_trim('well_name')} AS well_name, {_trim('asset')} AS asset,
               {_trim('route')} AS route,
               regexp_replace(upper({_trim('lift_type')}), '\\s+', '_', 'g') AS lift_type
        FROM well_master))"""

WELL_ATTRS = """well_attrs AS (
  SELECT well_id, well_name, asset, route, lift_type FROM (
    SELECT *, row_number() OVER (PARTITION BY well_id ORDER BY well_name, asset, route, lift_type) AS rn
    FROM dim_well) WHERE rn = 1)"""

LIFT_TYPES = f"""lift_types AS (
  SELECT {_trim('well_id')} AS well_id,
         min(regexp_replace(upper({_trim('lift_type')}), '\\s+', '_', 'g')) AS lift_type
  FROM well_master GROUP BY 1)"""

_TS_OK = "regexp_matches(t, '^\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}$')"

STAGED_SCADA = f"""scada_parsed AS (
  SELECT load_seq, {_trim('well_id')} AS well_id,
         CASE WHEN {_TS_OK} THEN try_strptime(replace(t, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts,
         {_trim('tag_name')} AS tag_name, tag_value AS value_raw,
         CASE WHEN regexp_matches({_trim('tag_value')}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
              THEN TRY_CAST({_trim('tag_value')} AS DOUBLE) END AS value_num,
         {_trim('tag_value')} AS value_text, ingest_ts::timestamp AS ingest_ts
  FROM (SELECT *, {_trim('"timestamp"')} AS t FROM scada_readings)),
staged_scada AS (
  SELECT load_seq, well_id, ts, ts::date AS date, tag_name, value_raw, value_num, value_text, ingest_ts
  FROM (SELECT DISTINCT ON (load_seq) * FROM scada_parsed WHERE ts IS NOT NULL))"""

_NUMERIC_TAGS = ["runtime_hr", "shutdown_count", "restart_count", "fillage_pct", "spm",
                 "polished_rod_load", "amps", "trip_count", "intake_pressure",
                 "discharge_pressure", "frequency_hz", "motor_temp"]
_TEXT_TAGS = ["dyno_condition", "fault_family"]

_SCADA_AGGS = ",\n         ".join(
    [f"round(avg(value_num) FILTER (WHERE tag_name = '{t}'), 9) AS {t}" for t in _NUMERIC_TAGS]
    + [f"arg_max(value_text, (ts, load_seq)) FILTER (WHERE tag_name = '{t}' AND value_text IS NOT NULL) AS {t}"
       for t in _TEXT_TAGS])

_SCORE = ("round_even((coalesce(0.8 * shutdown_count, 0) + coalesce(1.2 * trip_count, 0)"
          " + coalesce(greatest(100 - fillage_pct, 0) / 25, 0) + coalesce(greatest(motor_temp - 180, 0) / 20, 0))::DECIMAL(38, 9), 3)::DOUBLE")


def _scada_daily(source: str) -> str:
    return f"""scada_daily AS (
  SELECT well_id, date, {', '.join(_NUMERIC_TAGS + _TEXT_TAGS)}, score AS deterioration_score,
         score >= 3 AS pre_failure_flag
  FROM (SELECT *, {_SCORE} AS score FROM (
    SELECT well_id, date,
         {_SCADA_AGGS}
    FROM {source} WHERE tag_name IN ({', '.join(f"'{t}'" for t in _NUMERIC_TAGS + _TEXT_TAGS)})
    GROUP BY well_id, date)))"""


TAG_MAPPING = """tag_mapping AS (
  SELECT s.load_seq, s.well_id, s.ts, s.date, s.tag_name, l.lift_type, c.metric_name,
         s.value_num, s.value_text, c.low_threshold, c.high_threshold
  FROM staged_scada s LEFT JOIN lift_types l USING (well_id)
  LEFT JOIN tag_catalog c ON trim(c.tag_name) = s.tag_name AND c.lift_type = l.lift_type)"""

FACT_FAILURES = f"""fact_failures AS (
  SELECT {_trim('well_id')} || '_' || coalesce(strftime(install_date, '%Y%m%d'), 'NA') || '_'
           || coalesce(strftime(fail_date, '%Y%m%d'), 'NA') AS failure_event_id,
         {_trim('well_id')} AS well_id, install_date, fail_date,
         {_trim('equipment_type')} AS equipment_type, {_trim('failure_type')} AS failure_type,
         {_trim('failure_cause')} AS failure_cause, {_trim('failure_location')} AS failure_location,
         {_num('depth')} AS depth, {_num('failure_cost')} AS failure_cost, {_trim('vendor')} AS vendor, comment,
         datediff('day', install_date, fail_date)::int AS run_life_days, 'failures_file' AS failure_source
  FROM failure_events)"""

_EVENT_DATE = (f"coalesce(CASE WHEN regexp_matches(ed, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime(ed, '%Y-%m-%d')::date END,"
               f" CASE WHEN regexp_matches(ed, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN try_strptime(ed, '%m/%d/%Y')::date END)")

STAGED_WORKOVERS = f"""staged_workovers AS (
  SELECT load_seq, {_trim('well_id')} AS well_id, event_date::varchar AS event_date_raw, {_EVENT_DATE} AS event_date,
         CASE WHEN {_EVENT_DATE} IS NOT NULL THEN 'VALID' ELSE 'INVALID_DATE' END AS date_status,
         {_trim('work_type')} AS work_type, {_trim('repair_detail')} AS repair_detail,
         {_trim('parts_replaced')} AS parts_replaced, {_trim('vendor')} AS vendor, {_num('cost')} AS cost, comment
  FROM (SELECT *, {_trim('event_date')} AS ed FROM workover_jobs))"""

FACT_WORKOVERS = """fact_workovers AS (
  SELECT well_id || '_' || coalesce(strftime(event_date, '%Y%m%d'), 'NA') || '_'
           || (row_number() OVER (ORDER BY load_seq) - 1)::varchar AS workover_event_id,
         well_id, event_date, work_type, repair_detail, parts_replaced, vendor, cost, comment, load_seq
  FROM staged_workovers)"""


# ---------------------------------------------------------------- staging

STAGE_WELL_MASTER_SQL = f"""
SELECT well_id, well_name, asset, route, lift_type, spud_date,
       count(*) OVER (PARTITION BY well_id) AS dup_count, 'manual' AS batch_id, 'MASTER_WELL' AS source_system
FROM (SELECT {_trim('well_id')} AS well_id, {_trim('well_name')} AS well_name, {_trim('asset')} AS asset,
             {_trim('route')} AS route, {_trim('lift_type')} AS lift_type, spud_date FROM well_master)
"""

STAGE_PRODUCTION_SQL = _with(PROD_ROWS, """ranked AS (
  SELECT *, row_number() OVER (PARTITION BY well_id, date ORDER BY
      (oil_bbl IS NOT NULL)::int + (gas_mcf IS NOT NULL)::int + (water_bbl IS NOT NULL)::int DESC,
      coalesce(oil_bbl, 0) + coalesce(gas_mcf, 0) + coalesce(water_bbl, 0) DESC,
      (gfflap IS NOT NULL) DESC, load_seq) AS rk
  FROM (SELECT DISTINCT * FROM prod_rows WHERE date IS NOT NULL))""") + """
SELECT well_id, date,
       min_by(well_name, rk) FILTER (WHERE well_name IS NOT NULL) AS well_name,
       min_by(asset, rk) FILTER (WHERE asset IS NOT NULL) AS asset,
       min_by(route, rk) FILTER (WHERE route IS NOT NULL) AS route,
       min_by(oil_bbl, rk) FILTER (WHERE oil_bbl IS NOT NULL) AS oil_bbl,
       min_by(gas_mcf, rk) FILTER (WHERE gas_mcf IS NOT NULL) AS gas_mcf,
       min_by(water_bbl, rk) FILTER (WHERE water_bbl IS NOT NULL) AS water_bbl,
       min_by(gfflap, rk) FILTER (WHERE gfflap IS NOT NULL) AS gfflap,
       count(DISTINCT load_seq) AS source_rows
FROM ranked GROUP BY well_id, date
"""

STAGE_CHEMICAL_RATES_SQL = _with(STAGED_RATES) + "SELECT * FROM staged_rates"

STAGE_CHEMICAL_COST_SQL = _with(STAGED_COST) + "SELECT * FROM staged_cost"

CHEM_COST_CATEGORY_COUNTS_SQL = _with(STAGED_COST) + """
SELECT coalesce(line_category_std, 'UNSPECIFIED') AS line_category_std, count(*) AS line_count
FROM staged_cost GROUP BY 1
"""

STAGE_FAILURES_SQL = f"""
SELECT {_trim('well_id')} AS well_id, install_date, fail_date,
       {_trim('equipment_type')} AS equipment_type, {_trim('failure_type')} AS failure_type,
       {_trim('failure_cause')} AS failure_cause, {_trim('failure_location')} AS failure_location,
       {_num('depth')} AS depth, {_num('failure_cost')} AS failure_cost, {_trim('vendor')} AS vendor, comment
FROM failure_events
"""

STAGE_WORKOVERS_SQL = _with(STAGED_WORKOVERS) + "SELECT * FROM staged_workovers"

STAGE_SCADA_SQL = _with(STAGED_SCADA) + "SELECT * FROM staged_scada"

LATEST_PRODUCTION_FEED_SQL = """
SELECT * FROM daily_production WHERE source_file = (SELECT max(source_file) FROM daily_production)
"""

PRODUCTION_FILE_INVENTORY_SQL = f"""
SELECT source_file, count(*) AS row_count, count(DISTINCT {_trim('well_id')}) AS well_count,
       min(date) AS min_date, max(date) AS max_date,
       count(*) FILTER (WHERE datediff('day', date,
           try_strptime(regexp_extract(source_file, '(\\d{{8}})', 1), '%Y%m%d')::date) > 2) AS late_rows,
       source_file = (SELECT max(source_file) FROM daily_production) AS is_latest
FROM daily_production GROUP BY source_file
"""

# ---------------------------------------------------------------- dimensions and facts

DIM_DATE_SQL = """
WITH bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT date AS d FROM daily_production UNION ALL SELECT date FROM chem_rate_changes
    UNION ALL SELECT install_date FROM failure_events UNION ALL SELECT fail_date FROM failure_events))
SELECT d::date AS date, year(d)::int AS year, month(d)::int AS month, strftime(d, '%b') AS month_name,
       strftime(d, '%Y-%m') AS month_key, quarter(d)::int AS quarter, day(d)::int AS day,
       strftime(d, '%A') AS weekday_name, weekofyear(d)::int AS iso_week,
       d::date = last_day(d::date) AS is_month_end, day(last_day(d::date))::int AS days_in_month
FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
"""

DIM_WELL_SQL = _with(DIM_WELL) + "SELECT * FROM dim_well"

CHEM_NAME_NORMALIZATION_SQL = f"""
SELECT chem_name, {_norm('chem_name')} AS normalized_name,
       replace({_norm('chem_name')}, ' ', '_') AS fallback_key
FROM (SELECT chem_name FROM chem_rate_changes UNION SELECT chem_name FROM chem_invoice_lines)
WHERE chem_name IS NOT NULL
"""

DIM_CHEMICAL_SQL = _with(MAP_BEST, DIM_CHEMICAL) + "SELECT * FROM dim_chemical"

FACT_PRODUCTION_DAILY_SQL = _with(PROD_ROWS, FACT_PRODUCTION) + "SELECT * FROM fact_production"

FACT_FAILURE_EVENT_SQL = _with(FACT_FAILURES) + "SELECT * FROM fact_failures"

FACT_WORKOVER_EVENT_SQL = _with(STAGED_WORKOVERS, FACT_WORKOVERS) + "SELECT * FROM fact_workovers"

MONTH_CLOSE_STATUS_SQL = _with(PROD_ROWS, FACT_PRODUCTION, STAGED_SCADA, STAGED_COST, """ops AS (
  SELECT date, false AS fin FROM fact_production
  UNION ALL SELECT fail_date, false FROM failure_events WHERE fail_date IS NOT NULL
  UNION ALL SELECT date, false FROM (SELECT DISTINCT well_id, date FROM staged_scada)
  UNION ALL SELECT date, actual_cost IS NOT NULL FROM staged_cost WHERE date IS NOT NULL)""",
  """per_month AS (
  SELECT strftime(date, '%Y-%m') AS month_key, max(date) AS operational_through,
         count(*) AS operational_records, count(*) FILTER (WHERE fin) AS financial_records
  FROM ops GROUP BY 1)""") + f"""
SELECT p.month_key, p.operational_through,
       CASE WHEN p.financial_records > 0 THEN p.operational_through END AS financial_through,
       p.operational_records, p.financial_records,
       coalesce({_truthy('l.lock_flag')}, false) AS lock_flag, l.lock_reason,
       CASE WHEN coalesce({_truthy('l.lock_flag')}, false) THEN 'FINAL'
            WHEN p.month_key = '2024-12' THEN 'OPEN'
            WHEN p.month_key = '2024-11' AND p.financial_records = 0 THEN 'PRELIMINARY'
            ELSE 'FINAL' END AS month_status
FROM per_month p LEFT JOIN month_locks l ON l.month_key = p.month_key
"""

# ---------------------------------------------------------------- chemistry

_CHEM_BASE = (PROD_ROWS, FACT_PRODUCTION, MAP_BEST, DIM_CHEMICAL, STAGED_RATES, RESOLVED_RATES, RATE_CHANGES)

MAP_CHEMICAL_NAMES_SQL = _with(MAP_BEST, STAGED_RATES) + """
SELECT r.load_seq, r.well_id, r.date, r.chem_name, m.map_key AS chemical_key,
       coalesce(r.chem_type, m.map_chem_type) AS chem_type, m.map_dose_basis AS dose_basis, r.target_gpd,
       m.map_key IS NOT NULL AS mapped_flag
FROM staged_rates r LEFT JOIN map_best m ON r.chem_name = m.map_name
"""

UNMAPPED_CHEMICAL_REJECTS_SQL = _with(MAP_BEST, DIM_CHEMICAL, STAGED_RATES, RESOLVED_RATES) + """
SELECT load_seq, well_id, date, chem_name, chem_type, target_gpd, dim_key AS fallback_key,
       CASE WHEN dim_key IS NOT NULL THEN 'FALLBACK_KEY' ELSE 'NO_CHEMICAL_KEY' END AS reason
FROM resolved_rates WHERE map_key IS NULL
"""

CHEM_TARGET_DAILY_V1_SQL = _with(*_CHEM_BASE, KEY_BASIS, TARGETS_V1) + "SELECT * FROM targets_v1"

SAME_DAY_TARGET_PPM_SQL = _with(*_CHEM_BASE, KEY_BASIS, TARGETS_V1) + """
SELECT t.well_id, t.date, t.chemical_key, t.target_rate, l.liquid_bbl,
       coalesce(CASE WHEN l.liquid_bbl > 0 THEN t.target_rate / (l.liquid_bbl * 42.0) * 1000000.0 END, 0.0)
         AS target_ppm
FROM targets_v1 t LEFT JOIN (SELECT well_id, date, coalesce(oil_bbl, 0) + coalesce(water_bbl, 0) AS liquid_bbl
                             FROM fact_production) l USING (well_id, date)
"""

CHEM_TARGET_ASOF_DAILY_SQL = _with(*_CHEM_BASE, TARGET_ASOF) + """
SELECT well_id, date, chemical_key, target_gpd, target_change_date, target_age_days, stale_flag, target_ppm
FROM target_asof
"""

CHEM_PROGRAM_DAILY_SQL = _with(PROGRAM_DAYS) + "SELECT well_id, chemical_key, date, required_flag FROM program_days"

EXPECTED_CHEM_DAILY_V1_SQL = _with(*_CHEM_BASE, KEY_BASIS, TARGETS_V1, PROGRAM_DAYS) + """
SELECT well_id, date, chemical_key, target_rate AS expected_rate, target_basis AS expected_basis,
       'TARGET' AS expected_source, 'HIGH' AS confidence FROM targets_v1
UNION ALL
SELECT well_id, date, chemical_key, NULL::double, NULL::varchar, 'PROGRAM', 'MEDIUM' FROM program_days
WHERE NOT EXISTS (SELECT 1 FROM targets_v1)
"""

_EXPECTED_BASE = (*_CHEM_BASE, TARGET_ASOF, PROGRAM_DAYS, EXPECTED)
_ACTUAL_BASE = (STAGED_COST, KEYED_LINES, ACTUAL)

EXPECTED_CHEM_DAILY_SQL = _with(*_EXPECTED_BASE) + "SELECT * FROM expected"

CHEM_ACTUAL_DAILY_SQL = _with(*_CHEM_BASE, *_ACTUAL_BASE) + "SELECT * FROM actual"

CHEM_ACTUAL_DAILY_V1_SQL = _with(*_CHEM_BASE, STAGED_COST, KEYED_LINES) + """
SELECT well_id, date, chemical_key, cost_category, actual_qty, actual_cost, load_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY well_id, date, chemical_key, cost_category
                               ORDER BY load_seq DESC) AS rn
  FROM (SELECT well_id, date, CASE WHEN line_category_std = 'CHEMICAL' THEN resolved_key END AS chemical_key,
               line_category_std AS cost_category,
               CASE WHEN line_category_std = 'CHEMICAL' THEN qty END AS actual_qty, actual_cost, load_seq
        FROM keyed_lines WHERE line_category_std IN ('CHEMICAL', 'EQUIPMENT', 'DISCOUNT')))
WHERE rn = 1
"""

_RECON_BASE = (*_EXPECTED_BASE, *_ACTUAL_BASE, CHEM_TYPES, RECON)

CHEM_RECON_DAILY_SQL = _with(*_RECON_BASE) + """
SELECT well_id, date, chemical_key, chem_type, expected_gpd, actual_gpd, actual_cost, variance_gpd,
       variance_pct, tol_fraction, feed_status FROM recon
"""

CHEM_RECON_CODES_SQL = _with(*_RECON_BASE) + """
SELECT well_id, date, chemical_key, feed_status, financial_status, exception_code, flag_count FROM recon_coded
"""

CHEM_PRIORITY_REPORT_SQL = _with(*_RECON_BASE, DIM_WELL, WELL_ATTRS) + """
SELECT r.date, r.well_id, r.chemical_key, coalesce(w.well_name, 'UNKNOWN') AS well_name,
       coalesce(w.asset, 'UNKNOWN') AS asset, coalesce(w.route, 'UNKNOWN') AS route,
       r.feed_status, r.exception_code, r.variance_pct, r.flag_count,
       CASE r.feed_status WHEN 'MISSING_TARGET' THEN 1 WHEN 'MISSING_ACTUAL' THEN 2 WHEN 'NO_PRODUCTION' THEN 3
         WHEN 'NO_CHEMICAL' THEN 4 WHEN 'STALE_TARGET' THEN 5 WHEN 'UNDERFEED' THEN 6 WHEN 'OVERFEED' THEN 7
         WHEN 'UNKNOWN' THEN 8 WHEN 'ON_TARGET' THEN 9 ELSE 99 END AS status_rank,
       (100 * gap_target::int + 90 * gap_actual::int + 80 * gap_chemical::int + 70 * gap_production::int
        + 60 * gap_stale::int
        + CASE r.feed_status WHEN 'UNDERFEED' THEN 50 WHEN 'OVERFEED' THEN 40 WHEN 'UNKNOWN' THEN 20 ELSE 0 END
        + CASE WHEN r.variance_pct IS NOT NULL THEN least(floor(abs(r.variance_pct) * 100), 25) ELSE 0 END
       )::int AS priority_score
FROM recon_coded r LEFT JOIN well_attrs w USING (well_id)
"""

CHEM_ROLLING_FEED_GAP_SQL = _with(*_RECON_BASE) + """
SELECT well_id, chemical_key, date, a7 AS actual_7, e7 AS expected_7,
       CASE WHEN e7 IS NOT NULL AND e7 <> 0 AND a7 IS NOT NULL THEN (a7 - e7) / e7 END AS gap_7,
       a30 AS actual_30, e30 AS expected_30,
       CASE WHEN e30 IS NOT NULL AND e30 <> 0 AND a30 IS NOT NULL THEN (a30 - e30) / e30 END AS gap_30
FROM (SELECT *,
        round(sum(actual_gpd) OVER (PARTITION BY well_id, chemical_key ORDER BY date ROWS 6 PRECEDING), 9) AS a7,
        round(sum(expected_gpd) OVER (PARTITION BY well_id, chemical_key ORDER BY date ROWS 6 PRECEDING), 9) AS e7,
        round(sum(actual_gpd) OVER (PARTITION BY well_id, chemical_key ORDER BY date ROWS 29 PRECEDING), 9) AS a30,
        round(sum(expected_gpd) OVER (PARTITION BY well_id, chemical_key ORDER BY date ROWS 29 PRECEDING), 9) AS e30
      FROM recon)
"""

MISSING_ACTUAL_STREAK_SQL = _with(*_RECON_BASE) + """
SELECT well_id, chemical_key, date,
       CASE WHEN feed_status = 'MISSING_ACTUAL'
            THEN (rn - coalesce(last_reset, 0))::int ELSE 0 END AS missing_streak
FROM (SELECT *, max(CASE WHEN feed_status <> 'MISSING_ACTUAL' THEN rn END)
                  OVER (PARTITION BY well_id, chemical_key ORDER BY date ROWS UNBOUNDED PRECEDING) AS last_reset
      FROM (SELECT *, row_number() OVER (PARTITION BY well_id, chemical_key ORDER BY date) AS rn FROM recon))
"""

KEEP_LAST_CHEM_TARGETS_SQL = _with(STAGED_RATES) + """
SELECT well_id, date, chem_name, chem_type, target_gpd, load_seq, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY well_id, date, chem_name ORDER BY load_seq DESC) AS rn,
         count(*) OVER (PARTITION BY well_id, date, chem_name) AS versions
  FROM staged_rates WHERE date IS NOT NULL AND chem_name IS NOT NULL) WHERE rn = 1
"""

CHEMICAL_ALIAS_RESOLUTION_SQL = f"""
WITH names AS (
  SELECT chem_name, {_norm('chem_name')} AS normalized_name
  FROM (SELECT chem_name FROM chem_rate_changes UNION SELECT chem_name FROM chem_invoice_lines)
  WHERE chem_name IS NOT NULL),
cand AS (
  SELECT {_norm('chem_name')} AS n, min(chemical_key) AS k, count(DISTINCT chemical_key) AS c,
         arg_min(chem_type, chemical_key) AS t
  FROM chem_name_map GROUP BY 1)
SELECT s.chem_name, s.normalized_name, c.k AS resolved_key, c.t AS chem_type,
       coalesce(c.c, 0)::int AS candidate_count,
       EXISTS (SELECT 1 FROM chem_name_map m WHERE m.chem_name = {_trim('s.chem_name')}) AS exact_match
FROM names s LEFT JOIN cand c ON c.n = s.normalized_name
"""

# ---------------------------------------------------------------- telemetry

SCADA_DAILY_SQL = _with(STAGED_SCADA, _scada_daily("staged_scada")) + "SELECT * FROM scada_daily"

SCADA_TAG_MAPPING_SQL = _with(STAGED_SCADA, LIFT_TYPES, TAG_MAPPING) + """
SELECT load_seq, well_id, ts, tag_name, lift_type, metric_name, value_num, value_text FROM tag_mapping
"""

ESP_DAILY_SUMMARY_SQL = _with(STAGED_SCADA, LIFT_TYPES, TAG_MAPPING) + """
SELECT well_id, date,
       round(sum(value_num) FILTER (WHERE metric_name = 'runtime_hr'), 9) AS runtime_hr,
       round(sum(value_num) FILTER (WHERE metric_name = 'shutdown_count'), 9) AS shutdown_count,
       round(sum(value_num) FILTER (WHERE metric_name = 'restart_count'), 9) AS restart_count,
       round(sum(value_num) FILTER (WHERE metric_name = 'trip_count'), 9) AS trip_count,
       round(avg(value_num) FILTER (WHERE metric_name = 'amps'), 9) AS amps_mean,
       round(stddev_samp(value_num) FILTER (WHERE metric_name = 'amps'), 9) AS amps_std,
       round(avg(value_num) FILTER (WHERE metric_name = 'intake_pressure'), 9) AS intake_pressure,
       round(avg(value_num) FILTER (WHERE metric_name = 'discharge_pressure'), 9) AS discharge_pressure,
       round(avg(value_num) FILTER (WHERE metric_name = 'frequency_hz'), 9) AS frequency_hz,
       max(value_num) FILTER (WHERE metric_name = 'motor_temp') AS motor_temp_max,
       count(*) FILTER (WHERE metric_name = 'fault_family' AND value_text IS NOT NULL) AS fault_count,
       (SELECT v FROM (SELECT coalesce(t2.value_text, 'UNKNOWN') AS v, count(*) AS c FROM tag_mapping t2
         WHERE t2.well_id = t.well_id AND t2.date = t.date AND t2.metric_name = 'fault_family'
           AND t2.lift_type = 'ESP'
         GROUP BY 1 ORDER BY c DESC, v LIMIT 1)) AS top_fault
FROM tag_mapping t WHERE lift_type = 'ESP' AND metric_name IS NOT NULL
GROUP BY well_id, date
"""

ROD_PUMP_DAILY_SUMMARY_SQL = _with(STAGED_SCADA, LIFT_TYPES, TAG_MAPPING) + """
SELECT *, ((fillage_mean < 55) IS TRUE)::int + ((shutdown_count > 3) IS TRUE)::int AS severity FROM (
SELECT well_id, date,
       round(sum(value_num) FILTER (WHERE metric_name = 'runtime_hr'), 9) AS runtime_hr,
       round(sum(value_num) FILTER (WHERE metric_name = 'shutdown_count'), 9) AS shutdown_count,
       round(sum(value_num) FILTER (WHERE metric_name = 'restart_count'), 9) AS restart_count,
       round(avg(value_num) FILTER (WHERE metric_name = 'fillage_pct'), 9) AS fillage_mean,
       min(value_num) FILTER (WHERE metric_name = 'fillage_pct') AS fillage_min,
       count(*) FILTER (WHERE metric_name = 'fillage_pct' AND value_num < 55) AS low_fillage_readings,
       round(avg(value_num) FILTER (WHERE metric_name = 'spm'), 9) AS spm,
       round(avg(value_num) FILTER (WHERE metric_name = 'polished_rod_load'), 9) AS polished_rod_load,
       count(*) FILTER (WHERE metric_name = 'dyno_condition' AND value_text IS NOT NULL) AS dyno_cards,
       (SELECT v FROM (SELECT coalesce(t2.value_text, 'UNKNOWN') AS v, count(*) AS c FROM tag_mapping t2
         WHERE t2.well_id = t.well_id AND t2.date = t.date AND t2.metric_name = 'dyno_condition'
           AND t2.lift_type = 'ROD_PUMP'
         GROUP BY 1 ORDER BY c DESC, v LIMIT 1)) AS top_dyno
FROM tag_mapping t WHERE lift_type = 'ROD_PUMP' AND metric_name IS NOT NULL
GROUP BY well_id, date)
"""

SURVEILLANCE_FLAGS_SQL = _with(STAGED_SCADA, _scada_daily("staged_scada"), LIFT_TYPES) + """
SELECT well_id, date, lift_type, score AS surveillance_score, score >= 2 AS surveillance_flag FROM (
  SELECT s.well_id, s.date, coalesce(l.lift_type, 'UNKNOWN') AS lift_type,
         ((s.shutdown_count > 3) IS TRUE)::int + ((s.runtime_hr < 12) IS TRUE)::int
         + (coalesce(l.lift_type, 'UNKNOWN') = 'ROD_PUMP' AND (s.fillage_pct < 55) IS TRUE)::int
         + (coalesce(l.lift_type, 'UNKNOWN') = 'ESP' AND (s.trip_count > 2) IS TRUE)::int
         + (coalesce(l.lift_type, 'UNKNOWN') = 'ESP' AND (s.motor_temp > 220) IS TRUE)::int AS score
  FROM scada_daily s LEFT JOIN lift_types l USING (well_id))
"""

THRESHOLD_BREACHES_SQL = _with(STAGED_SCADA, LIFT_TYPES, TAG_MAPPING) + """
SELECT load_seq, well_id, ts, lift_type, metric_name, value_num AS value, low_threshold, high_threshold,
       CASE WHEN value_num < low_threshold THEN 'LOW' ELSE 'HIGH' END AS breach_side
FROM tag_mapping
WHERE metric_name IS NOT NULL AND value_num IS NOT NULL
  AND (value_num < low_threshold OR value_num > high_threshold)
"""

SCADA_REPORT_SQL = _with(STAGED_SCADA, _scada_daily("staged_scada"), DIM_WELL, WELL_ATTRS) + """
SELECT s.well_id, s.date, coalesce(w.well_name, 'UNKNOWN') AS well_name, coalesce(w.asset, 'UNKNOWN') AS asset,
       coalesce(w.route, 'UNKNOWN') AS route, coalesce(w.lift_type, 'UNKNOWN') AS lift_type,
       s.runtime_hr, s.fillage_pct, s.trip_count, s.shutdown_count, s.motor_temp, s.deterioration_score,
       s.pre_failure_flag
FROM scada_daily s LEFT JOIN well_attrs w USING (well_id)
"""

# ---------------------------------------------------------------- features and labels

_SPINE = (PROD_ROWS, FACT_PRODUCTION)

PRODUCTION_TREND_FEATURES_SQL = _with(*_SPINE) + """
SELECT well_id, date, boe,
       CASE WHEN coalesce(oil_bbl, 0) + coalesce(water_bbl, 0) <> 0
            THEN coalesce(water_bbl, 0) / (coalesce(oil_bbl, 0) + coalesce(water_bbl, 0)) END AS water_cut,
       boe - lag(boe, 7) OVER (PARTITION BY well_id ORDER BY date) AS boe_change_7,
       round(avg(boe) OVER (PARTITION BY well_id ORDER BY date ROWS 6 PRECEDING), 9) AS boe_mean_7
FROM fact_production
"""

SPARSE_TEST_FEATURES_SQL = _with(*_SPINE) + """
SELECT well_id, date, gl AS gfflap_last, datediff('day', gd, date)::int AS days_since_gfflap,
       gl - lag(gl) OVER (PARTITION BY well_id ORDER BY date) AS gfflap_change
FROM (SELECT *,
        last_value(gfflap IGNORE NULLS) OVER (PARTITION BY well_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS gl,
        last_value(CASE WHEN gfflap IS NOT NULL THEN date END IGNORE NULLS)
          OVER (PARTITION BY well_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS gd
      FROM fact_production)
"""

FAILURE_SET = """failure_set AS (
  SELECT DISTINCT failure_event_id, well_id, fail_date, failure_type FROM fact_failures WHERE fail_date IS NOT NULL)"""

FAILURE_RECENCY_FEATURES_SQL = _with(*_SPINE, FACT_FAILURES, FAILURE_SET) + """
SELECT p.well_id, p.date,
       (SELECT min(datediff('day', f.fail_date, p.date)) FROM failure_set f
        WHERE f.well_id = p.well_id AND f.fail_date <= p.date)::int AS days_since_failure,
       round(sum(coalesce(c.n, 0)) OVER (PARTITION BY p.well_id ORDER BY p.date ROWS 89 PRECEDING), 9)::bigint AS failures_90
FROM fact_production p
LEFT JOIN (SELECT well_id, fail_date AS date, count(*) AS n FROM failure_set GROUP BY ALL) c USING (well_id, date)
"""

WORKOVER_HISTORY_FEATURES_SQL = _with(*_SPINE, STAGED_WORKOVERS, FACT_WORKOVERS) + """
SELECT p.well_id, p.date,
       round(sum(coalesce(w.n, 0)) OVER (PARTITION BY p.well_id ORDER BY p.date ROWS 89 PRECEDING), 9)::bigint AS workovers_90,
       round(sum(coalesce(w.c, 0)) OVER (PARTITION BY p.well_id ORDER BY p.date ROWS 89 PRECEDING), 9) AS workover_cost_90
FROM fact_production p
LEFT JOIN (SELECT well_id, event_date AS date, count(*) AS n, coalesce(sum(cost), 0) AS c
           FROM fact_workovers WHERE event_date IS NOT NULL GROUP BY ALL) w USING (well_id, date)
"""

TELEMETRY_FEATURES = """telemetry_features AS (
  SELECT p.well_id, p.date,
         round(avg(coalesce(s.runtime_hr, 0)) OVER w7, 9) AS runtime_7_mean,
         round(avg(coalesce(s.fillage_pct, 0)) OVER w7, 9) AS fillage_7_mean,
         round(sum(coalesce(s.trip_count, 0)) OVER w7, 9) AS trip_count_7,
         round(sum(coalesce(s.shutdown_count, 0)) OVER w7, 9) AS shutdown_count_7,
         s.fillage_pct - lag(s.fillage_pct, 7) OVER (PARTITION BY p.well_id ORDER BY p.date) AS fillage_change_7,
         coalesce(s.deterioration_score, 0.0) AS deterioration_score,
         coalesce(s.pre_failure_flag, false) AS pre_failure_flag
  FROM fact_production p LEFT JOIN scada_daily s USING (well_id, date)
  WINDOW w7 AS (PARTITION BY p.well_id ORDER BY p.date ROWS 6 PRECEDING))"""

TELEMETRY_HISTORY_FEATURES_SQL = _with(*_SPINE, STAGED_SCADA, _scada_daily("staged_scada"),
                                       TELEMETRY_FEATURES) + "SELECT * FROM telemetry_features"

CHEM_FEATURES = """chem_features AS (
  SELECT p.well_id, p.date,
         round(sum(coalesce(c.ex, 0)) OVER w7, 9) AS chem_exception_7,
         round(sum(coalesce(c.nc, 0)) OVER w7, 9) AS chem_non_compliant_7,
         round(sum(coalesce(c.am, 0)) OVER w7, 9) AS chem_any_missing_7,
         round(sum(coalesce(c.tm, 0)) OVER w7, 9) AS chem_target_missing_7,
         round(sum(coalesce(c.acm, 0)) OVER w7, 9) AS chem_actual_missing_7,
         round(sum(coalesce(c.sp, 0)) OVER (PARTITION BY p.well_id ORDER BY p.date ROWS 29 PRECEDING), 9) AS chem_spend_30
  FROM fact_production p
  LEFT JOIN (SELECT well_id, date,
                    count(*) FILTER (WHERE exception_code <> 'OK') AS ex,
                    count(*) FILTER (WHERE feed_status IN ('UNDERFEED', 'OVERFEED')) AS nc,
                    count(*) FILTER (WHERE feed_status IN ('MISSING_TARGET', 'MISSING_ACTUAL')) AS am,
                    count(*) FILTER (WHERE feed_status = 'MISSING_TARGET') AS tm,
                    count(*) FILTER (WHERE feed_status = 'MISSING_ACTUAL') AS acm,
                    coalesce(sum(actual_cost), 0) AS sp
             FROM recon_coded GROUP BY ALL) c USING (well_id, date)
  WINDOW w7 AS (PARTITION BY p.well_id ORDER BY p.date ROWS 6 PRECEDING))"""

CHEMISTRY_HISTORY_FEATURES_SQL = _with(*_RECON_BASE, CHEM_FEATURES) + """
SELECT well_id, date, chem_exception_7::bigint AS chem_exception_7, chem_non_compliant_7::bigint AS chem_non_compliant_7,
       chem_any_missing_7::bigint AS chem_any_missing_7, chem_target_missing_7::bigint AS chem_target_missing_7,
       chem_actual_missing_7::bigint AS chem_actual_missing_7, chem_spend_30
FROM chem_features
"""

LABELS = """labels AS (
  SELECT p.well_id, p.date,
    EXISTS (SELECT 1 FROM failure_set f WHERE f.well_id = p.well_id AND f.fail_date > p.date
            AND f.fail_date <= p.date + INTERVAL 7 DAY) AS failure_within_7d,
    EXISTS (SELECT 1 FROM failure_set f WHERE f.well_id = p.well_id AND f.fail_date > p.date
            AND f.fail_date <= p.date + INTERVAL 14 DAY) AS failure_within_14d,
    EXISTS (SELECT 1 FROM failure_set f WHERE f.well_id = p.well_id AND f.fail_date > p.date
            AND f.fail_date <= p.date + INTERVAL 30 DAY) AS failure_within_30d,
    (SELECT f.failure_type FROM failure_set f WHERE f.well_id = p.well_id AND f.fail_date > p.date
     ORDER BY f.fail_date, f.failure_type NULLS LAST LIMIT 1) AS failure_type_future
  FROM (SELECT DISTINCT well_id, date FROM fact_production) p)"""

FAILURE_LABELS_SQL = _with(*_SPINE, FACT_FAILURES, FAILURE_SET, LABELS) + """
SELECT well_id, date, failure_within_7d, failure_within_14d, failure_within_30d,
       failure_within_30d::int AS failure_next_30d_flag, failure_type_future FROM labels
"""

SPLIT = """split AS (
  SELECT well_id, date, rn AS row_number,
         CASE WHEN rn <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
  FROM (SELECT well_id, date, row_number() OVER (ORDER BY date, well_id) AS rn, count(*) OVER () AS n
        FROM (SELECT DISTINCT well_id, date FROM fact_production)))"""

TIME_SPLIT_TRAIN_TEST_SQL = _with(*_SPINE, SPLIT) + "SELECT * FROM split"

PROXY = """recency AS (
  SELECT p.well_id, p.date,
         round(sum(coalesce(c.n, 0)) OVER (PARTITION BY p.well_id ORDER BY p.date ROWS 89 PRECEDING), 9) AS failures_90
  FROM fact_production p
  LEFT JOIN (SELECT well_id, fail_date AS date, count(*) AS n FROM failure_set GROUP BY ALL) c USING (well_id, date)),
proxy AS (
  SELECT *, CASE WHEN proxy_risk <= 0.2 THEN 'LOW' WHEN proxy_risk <= 0.5 THEN 'MODERATE'
                 WHEN proxy_risk <= 0.75 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_bucket,
         proxy_risk > 0.5 AS high_risk_flag,
         dense_rank() OVER (PARTITION BY date ORDER BY proxy_risk DESC)::int AS risk_rank
  FROM (SELECT p.well_id, p.date,
               round_even((least(1.0, 0.1 * coalesce(t.deterioration_score, 0)
                                     + 0.2 * coalesce(r.failures_90, 0)))::DECIMAL(38, 9), 3)::DOUBLE AS proxy_risk
        FROM fact_production p LEFT JOIN telemetry_features t USING (well_id, date)
        LEFT JOIN recency r USING (well_id, date)))"""

_PROXY_BASE = (*_SPINE, STAGED_SCADA, _scada_daily("staged_scada"), TELEMETRY_FEATURES, FACT_FAILURES,
               FAILURE_SET, PROXY)

PROXY_RISK_SCORE_SQL = _with(*_PROXY_BASE) + "SELECT * FROM proxy"

METRICS = """test_rows AS (
  SELECT l.failure_within_30d AS y, x.proxy_risk AS s
  FROM split t JOIN labels l USING (well_id, date) JOIN proxy x USING (well_id, date) WHERE t.split = 'test'),
tot AS (SELECT count(*) FILTER (WHERE y) AS P, count(*) FILTER (WHERE NOT y) AS N FROM test_rows),
per_score AS (
  SELECT s, count(*) FILTER (WHERE y) AS pos, count(*) FILTER (WHERE NOT y) AS neg FROM test_rows GROUP BY s),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
         sum(pos) OVER (ORDER BY s DESC) AS tp_at, sum(pos + neg) OVER (ORDER BY s DESC) AS n_at
  FROM per_score),
rank_metrics AS (
  SELECT CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0
              THEN sum(pos * (neg_below + 0.5 * neg)) / ((SELECT P FROM tot) * (SELECT N FROM tot)) END AS roc_auc,
         CASE WHEN (SELECT P FROM tot) > 0 AND (SELECT N FROM tot) > 0
              THEN sum(pos / (SELECT P FROM tot) * tp_at / n_at) END AS average_precision
  FROM cum),
thr AS (
  SELECT count(*) FILTER (WHERE y AND s >= 0.5)::double AS tp, count(*) FILTER (WHERE NOT y AND s >= 0.5)::double AS fp,
         count(*) FILTER (WHERE NOT y AND NOT s >= 0.5)::double AS tn, count(*) FILTER (WHERE y AND NOT s >= 0.5)::double AS fn
  FROM test_rows),
thr2 AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
         CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM thr),
metrics AS (
  SELECT * FROM (SELECT r.roc_auc, r.average_precision, t.tp, t.fp, t.tn, t.fn, t.precision, t.recall,
                        CASE WHEN t.precision + t.recall > 0
                             THEN 2 * t.precision * t.recall / (t.precision + t.recall) ELSE 0 END AS f1
                 FROM rank_metrics r, thr2 t)
  UNPIVOT INCLUDE NULLS (value FOR metric IN (roc_auc, average_precision, tp, fp, tn, fn, precision, recall, f1)))"""

_EVAL_BASE = (*_PROXY_BASE, SPLIT, LABELS, METRICS)

EVALUATE_FAILURE_MODEL_SQL = _with(*_EVAL_BASE) + "SELECT metric, value::double AS value FROM metrics"

PREDICTION_SUMMARY_SQL = _with(*_EVAL_BASE) + """
SELECT 'rows_scored' AS metric, count(*)::double AS value FROM proxy
UNION ALL SELECT 'critical_rows', (count(*) FILTER (WHERE risk_bucket = 'CRITICAL'))::double FROM proxy
UNION ALL SELECT 'high_rows', (count(*) FILTER (WHERE risk_bucket = 'HIGH'))::double FROM proxy
UNION ALL SELECT 'mean_risk', avg(proxy_risk) FROM proxy
UNION ALL SELECT 'model_' || metric, value::double FROM metrics
"""

TOP_RISK_WELLS_SQL = _with(*_PROXY_BASE, *_RECON_BASE[2:], CHEM_FEATURES) + """
SELECT well_id, date, proxy_risk, f1 AS flag_low_runtime, f2 AS flag_high_trips, f3 AS flag_high_shutdowns,
       f4 AS flag_chem_exceptions, f5 AS flag_recent_failures, f6 AS flag_deterioration,
       (f1 + f2 + f3 + f4 + f5 + f6) AS risk_driver_count
FROM (SELECT x.well_id, x.date, x.proxy_risk,
             ((t.runtime_7_mean < 12) IS TRUE)::int AS f1, ((t.trip_count_7 > 5) IS TRUE)::int AS f2,
             ((t.shutdown_count_7 > 3) IS TRUE)::int AS f3, ((c.chem_exception_7 > 0) IS TRUE)::int AS f4,
             ((r.failures_90 > 0) IS TRUE)::int AS f5, ((t.deterioration_score > 0) IS TRUE)::int AS f6
      FROM proxy x LEFT JOIN telemetry_features t USING (well_id, date)
      LEFT JOIN chem_features c USING (well_id, date) LEFT JOIN recency r USING (well_id, date)
      WHERE x.date = (SELECT max(date) FROM fact_production)
      ORDER BY x.proxy_risk DESC, x.well_id LIMIT 25)
"""

ML_READINESS_SQL = _with(*_SPINE, FACT_FAILURES, FAILURE_SET, LABELS) + """
SELECT 'ml_feature_well_daily' AS dataset, count(*) AS row_count, count(DISTINCT well_id) AS well_count,
       min(date) AS min_date, max(date) AS max_date, NULL::bigint AS positive_30d FROM labels
UNION ALL
SELECT 'ml_label_failure', count(*), count(DISTINCT well_id), min(date), max(date),
       count(*) FILTER (WHERE failure_within_30d) FROM labels
"""

# ---------------------------------------------------------------- reports

BAD_ACTOR_WELLS_SQL = _with(*_RECON_BASE, STAGED_SCADA, _scada_daily("staged_scada"), FACT_FAILURES,
                            STAGED_WORKOVERS, FACT_WORKOVERS, DIM_WELL) + """,
f AS (SELECT well_id, count(*) AS failures, round(sum(failure_cost), 9) AS failure_cost,
             round(avg(run_life_days), 9) AS avg_run_life
      FROM fact_failures GROUP BY 1),
c AS (SELECT well_id, count(*) FILTER (WHERE exception_code <> 'OK') AS chem_exception_days FROM recon_coded GROUP BY 1),
s AS (SELECT well_id, count(*) FILTER (WHERE pre_failure_flag) AS alert_days,
             round(avg(deterioration_score), 9) AS avg_deterioration FROM scada_daily GROUP BY 1),
w AS (SELECT well_id, count(*) AS workover_count, round(sum(cost), 9) AS workover_cost FROM fact_workovers GROUP BY 1),
ids AS (SELECT well_id FROM f UNION SELECT well_id FROM c UNION SELECT well_id FROM s UNION SELECT well_id FROM w),
attrs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY well_id
                                   ORDER BY well_name, asset, route, lift_type) AS rn FROM dim_well) WHERE rn = 1)
SELECT i.well_id, coalesce(f.failures, 0) AS failures, coalesce(f.failure_cost, 0) AS failure_cost,
       coalesce(f.avg_run_life, 0) AS avg_run_life, coalesce(c.chem_exception_days, 0) AS chem_exception_days,
       coalesce(s.alert_days, 0) AS alert_days, coalesce(s.avg_deterioration, 0) AS avg_deterioration,
       coalesce(w.workover_count, 0) AS workover_count, coalesce(w.workover_cost, 0) AS workover_cost,
       round(3 * coalesce(f.failures, 0) + 0.1 * coalesce(c.chem_exception_days, 0) + 1.5 * coalesce(s.alert_days, 0)
         + 2 * coalesce(s.avg_deterioration, 0) + 1.25 * coalesce(w.workover_count, 0), 9) AS risk_score,
       a.well_name, a.asset, a.route, a.lift_type
FROM ids i LEFT JOIN f USING (well_id) LEFT JOIN c USING (well_id) LEFT JOIN s USING (well_id)
LEFT JOIN w USING (well_id) LEFT JOIN attrs a USING (well_id)
"""

WORKOVER_REPORT_SQL = _with(STAGED_WORKOVERS, FACT_WORKOVERS, DIM_WELL, WELL_ATTRS) + """
SELECT o.workover_event_id, o.well_id, o.event_date, o.work_type, o.cost,
       coalesce(a.well_name, 'UNKNOWN') AS well_name, coalesce(a.asset, 'UNKNOWN') AS asset,
       coalesce(a.route, 'UNKNOWN') AS route, coalesce(a.lift_type, 'UNKNOWN') AS lift_type, o.load_seq
FROM fact_workovers o LEFT JOIN well_attrs a USING (well_id)
"""

FAILURE_CLASSIFICATION_SQL = _with(FACT_FAILURES) + """
SELECT failure_category, count(*) AS event_count, coalesce(sum(failure_cost), 0) AS total_cost,
       count(DISTINCT well_id) AS well_count
FROM (SELECT *, CASE failure_type WHEN 'Rod Part' THEN 'Rod' WHEN 'Pump Failure' THEN 'Pump'
        WHEN 'Tubing Leak' THEN 'Tubing' WHEN 'Scale Blockage' THEN 'Scale' WHEN 'Paraffin Buildup' THEN 'Paraffin'
        WHEN 'Electrical Failure' THEN 'ESP' WHEN 'Corrosion' THEN 'Corrosion' ELSE 'UNCLASSIFIED' END
        AS failure_category FROM fact_failures)
GROUP BY 1
"""

MAINTENANCE_RECOMMENDATIONS_SQL = _with(STAGED_SCADA, _scada_daily("staged_scada"), FACT_FAILURES) + """,
rules AS (SELECT * FROM (VALUES ('Rod Part', 'Pull rod string'), ('Pump Failure', 'Schedule pump replacement'),
                                ('ESP Failure', 'Inspect motor and cable')) AS r(rule_failure_type, recommendation)),
hits AS (
  SELECT s.well_id, s.date, r.rule_failure_type, r.recommendation FROM scada_daily s, rules r
  WHERE (r.rule_failure_type = 'Rod Part' AND s.fillage_pct < 40)
     OR (r.rule_failure_type = 'Pump Failure' AND s.fillage_pct < 30)
     OR (r.rule_failure_type = 'ESP Failure' AND s.runtime_hr < 6))
SELECT h.*, (SELECT f.failure_type FROM fact_failures f WHERE f.well_id = h.well_id AND f.fail_date <= h.date
             ORDER BY f.fail_date DESC, f.failure_type LIMIT 1) AS recent_failure_type,
       coalesce((SELECT f.failure_type FROM fact_failures f WHERE f.well_id = h.well_id AND f.fail_date <= h.date
                 ORDER BY f.fail_date DESC, f.failure_type LIMIT 1) = h.rule_failure_type, false) AS matches_history
FROM hits h
"""

TREATMENT_ALERTS_SQL = _with(*_RECON_BASE, STAGED_SCADA, _scada_daily("staged_scada")) + """
SELECT well_id, date, chemical_key, 'UNDER_TREATMENT' AS alert_type, actual_gpd / expected_gpd AS value,
       0.6 AS threshold
FROM recon WHERE actual_gpd IS NOT NULL AND expected_gpd > 0 AND actual_gpd / expected_gpd < 0.6
UNION ALL
SELECT well_id, date, chemical_key, 'OVER_TREATMENT', actual_gpd / expected_gpd, 1.5
FROM recon WHERE actual_gpd IS NOT NULL AND expected_gpd > 0 AND actual_gpd / expected_gpd > 1.5
UNION ALL
SELECT well_id, date, NULL, 'DETERIORATION', deterioration_score, 2.5 FROM scada_daily
WHERE deterioration_score >= 2.5
"""

FEED_COVERAGE_BY_WELL_SQL = _with(STAGED_SCADA) + f""",
p AS (SELECT {_trim('well_id')} AS well_id, count(*) AS n, min(date) AS lo, max(date) AS hi
      FROM daily_production GROUP BY 1),
r AS (SELECT {_trim('well_id')} AS well_id, count(*) AS n FROM chem_rate_changes GROUP BY 1),
i AS (SELECT {_trim('well_id')} AS well_id, count(*) AS n FROM chem_invoice_lines GROUP BY 1),
s AS (SELECT well_id, min(date) AS lo, max(date) AS hi FROM staged_scada GROUP BY 1),
f AS (SELECT {_trim('well_id')} AS well_id, count(*) AS n FROM failure_events GROUP BY 1),
w AS (SELECT {_trim('well_id')} AS well_id, count(*) AS n FROM workover_jobs GROUP BY 1),
m AS (SELECT DISTINCT {_trim('well_id')} AS well_id FROM well_master),
sr AS (SELECT {_trim('well_id')} AS well_id, count(*) AS n FROM scada_readings GROUP BY 1),
ids AS (SELECT well_id FROM m UNION SELECT well_id FROM p UNION SELECT well_id FROM r UNION SELECT well_id FROM i
        UNION SELECT well_id FROM sr UNION SELECT well_id FROM f UNION SELECT well_id FROM w)
SELECT ids.well_id, m.well_id IS NOT NULL AS in_master, coalesce(p.n, 0) AS production_rows,
       p.lo AS production_first, p.hi AS production_last, coalesce(r.n, 0) AS rate_rows,
       coalesce(i.n, 0) AS invoice_rows, coalesce(sr.n, 0) AS scada_rows, s.lo AS scada_first, s.hi AS scada_last,
       coalesce(f.n, 0) AS failure_count, coalesce(w.n, 0) AS workover_count
FROM ids LEFT JOIN m USING (well_id) LEFT JOIN p USING (well_id) LEFT JOIN r USING (well_id)
LEFT JOIN i USING (well_id) LEFT JOIN sr USING (well_id) LEFT JOIN s USING (well_id)
LEFT JOIN f USING (well_id) LEFT JOIN w USING (well_id)
"""

# ---------------------------------------------------------------- validation

NULL_REQUIRED_FIELD_EXCEPTIONS_SQL = f"""
SELECT t AS table_name, c AS column_name, k AS record_key, s AS load_seq, 'FIELD' AS exception_category,
       'NULL_REQUIRED_FIELD' AS exception_code, 'WARNING' AS severity FROM (
  SELECT 'daily_production' AS t, 'date' AS c, {_trim('well_id')} AS k, load_seq AS s FROM daily_production
    WHERE date IS NULL
  UNION ALL SELECT 'chem_rate_changes', 'date', {_trim('well_id')}, load_seq FROM chem_rate_changes WHERE date IS NULL
  UNION ALL SELECT 'chem_rate_changes', 'chem_name', {_trim('well_id')}, load_seq FROM chem_rate_changes
    WHERE chem_name IS NULL
  UNION ALL SELECT 'chem_rate_changes', 'target_gpd', {_trim('well_id')}, load_seq FROM chem_rate_changes
    WHERE target_gpd IS NULL OR isnan(target_gpd)
  UNION ALL SELECT 'chem_invoice_lines', 'date', {_trim('well_id')}, load_seq FROM chem_invoice_lines WHERE date IS NULL
  UNION ALL SELECT 'failure_events', 'fail_date', {_trim('well_id')}, NULL::bigint FROM failure_events
    WHERE fail_date IS NULL)
"""


def _neg(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS t, '{column}' AS c, {_trim('well_id')} AS k, {column}::double AS v "
            f"FROM {table} WHERE {column} < 0 AND NOT isnan({column})")


NEGATIVE_VALUE_EXCEPTIONS_SQL = f"""
SELECT t AS table_name, c AS column_name, k AS record_key, v AS value, 'FIELD' AS exception_category,
       'NEGATIVE_VALUE' AS exception_code, 'WARNING' AS severity FROM (
  {' UNION ALL '.join(_neg(t, c) for t, c in [
      ('daily_production', 'bopd'), ('daily_production', 'mcfd'), ('daily_production', 'bwpd'),
      ('daily_production', 'gfflap'), ('chem_rate_changes', 'target_gpd'), ('failure_events', 'depth'),
      ('failure_events', 'failure_cost'), ('workover_jobs', 'cost')])})
"""

DUPLICATE_KEY_EXCEPTIONS_SQL = f"""
SELECT t AS table_name, k AS record_key, n AS member_count, 'DUPLICATE' AS exception_category,
       'DUPLICATE_BUSINESS_KEY' AS exception_code, 'WARNING' AS severity FROM (
  SELECT 'well_master' AS t, k, count(*) OVER (PARTITION BY k) AS n
  FROM (SELECT {_trim('well_id')} AS k FROM well_master)
  UNION ALL
  SELECT 'daily_production', k, count(*) OVER (PARTITION BY k)
  FROM (SELECT coalesce({_trim('well_id')}, '') || '|' || coalesce(strftime(date, '%Y-%m-%d'), '') AS k
        FROM daily_production))
WHERE n > 1
"""

UNIQUE_KEY_GUARD_SQL = _with(PROD_ROWS) + """
SELECT well_id, date, count(*) AS row_count
FROM (SELECT DISTINCT * FROM prod_rows WHERE date IS NOT NULL)
GROUP BY well_id, date HAVING count(*) > 1
"""

# ---------------------------------------------------------------- run-level, incremental and streaming

EXCEPTION_SUMMARY_SQL = _with(STAGED_WORKOVERS) + f"""
SELECT exception_type, severity, count(*) AS exception_count FROM (
  SELECT exception_code AS exception_type, severity FROM ({NULL_REQUIRED_FIELD_EXCEPTIONS_SQL})
  UNION ALL SELECT exception_code, severity FROM ({NEGATIVE_VALUE_EXCEPTIONS_SQL})
  UNION ALL SELECT exception_code, severity FROM ({DUPLICATE_KEY_EXCEPTIONS_SQL})
  UNION ALL SELECT 'INVALID_DATE', 'WARNING' FROM staged_workovers WHERE date_status = 'INVALID_DATE')
GROUP BY exception_type, severity
"""

TABLE_AUDIT_SQL = _with(PROD_ROWS, STAGED_SCADA, _scada_daily("staged_scada")) + """
SELECT 'manual' AS batch_id, table_name, row_count FROM (
  SELECT 'well_master' AS table_name, count(*) AS row_count FROM well_master
  UNION ALL SELECT 'daily_production', count(*) FROM daily_production
  UNION ALL SELECT 'chem_rate_changes', count(*) FROM chem_rate_changes
  UNION ALL SELECT 'chem_invoice_lines', count(*) FROM chem_invoice_lines
  UNION ALL SELECT 'failure_events', count(*) FROM failure_events
  UNION ALL SELECT 'workover_jobs', count(*) FROM workover_jobs
  UNION ALL SELECT 'scada_readings', count(*) FROM scada_readings
  UNION ALL SELECT 'chem_programs', count(*) FROM chem_programs
  UNION ALL SELECT 'stage_production', count(*) FROM (SELECT DISTINCT well_id, date FROM prod_rows WHERE date IS NOT NULL)
  UNION ALL SELECT 'stage_scada', count(*) FROM staged_scada
  UNION ALL SELECT 'fact_production_daily', count(*) FROM (SELECT DISTINCT well_id, date FROM prod_rows
                                                           WHERE date IS NOT NULL)
  UNION ALL SELECT 'scada_daily', count(*) FROM scada_daily)
"""

# The incremental fact, once every file is applied, is the batch fact.
PRODUCTION_FACT_INCREMENTAL_SQL = FACT_PRODUCTION_DAILY_SQL

# The streamed telemetry fact is the batch fact over readings that arrived
# within 48 hours of their own time.
SCADA_DAILY_STREAM_SQL = _with(STAGED_SCADA, """on_time AS (
  SELECT * FROM staged_scada WHERE NOT (ingest_ts > ts + INTERVAL 48 HOUR))""",
                               _scada_daily("on_time")) + "SELECT * FROM scada_daily"

# Required columns per feed (after header cleanup), one pair per line.
_REQUIRED = {
    "well_master": "well_id well_name asset route",
    "daily_production": "asset route well_id well_name date bopd mcfd bwpd",
    "chem_rate_changes": "date asset route well_id well_name chem_name chem_type target_gpd",
    "chem_invoice_lines": "date asset route well_id well_name vendor line_category qty unit_cost actual_cost",
    "failure_events": ("asset route well_id well_name install_date fail_date equipment_type failure_type "
                       "failure_cause failure_location depth failure_cost vendor comment"),
    "workover_jobs": "well_id event_date work_type repair_detail parts_replaced vendor cost comment",
    "scada_readings": "well_id timestamp tag_name tag_value",
}

REQUIRED_COLUMN_CHECK_SQL = f"""
SELECT r.t AS table_name, r.c AS record_key, 'SCHEMA' AS exception_category,
       'MISSING_REQUIRED_COLUMN' AS exception_code, 'CRITICAL' AS severity
FROM (VALUES {', '.join(f"('{t}', '{c}')" for t, cols in _REQUIRED.items() for c in cols.split())}) AS r(t, c)
WHERE NOT EXISTS (SELECT 1 FROM information_schema.columns i
                  WHERE i.table_name = r.t
                    AND regexp_replace(replace(lower(trim(i.column_name)), ' ', '_'), '[^a-z0-9_]', '', 'g') = r.c)
"""

_WAREHOUSE_COUNTS = [
    ("stage_well_master", STAGE_WELL_MASTER_SQL), ("stage_production", STAGE_PRODUCTION_SQL),
    ("stage_chemical_rates", STAGE_CHEMICAL_RATES_SQL), ("stage_chemical_cost", STAGE_CHEMICAL_COST_SQL),
    ("stage_failures", STAGE_FAILURES_SQL), ("stage_workovers", STAGE_WORKOVERS_SQL),
    ("stage_scada", STAGE_SCADA_SQL), ("dim_date", DIM_DATE_SQL), ("dim_well", DIM_WELL_SQL),
    ("dim_chemical", DIM_CHEMICAL_SQL), ("fact_production_daily", FACT_PRODUCTION_DAILY_SQL),
    ("fact_failure_event", FACT_FAILURE_EVENT_SQL), ("fact_workover_event", FACT_WORKOVER_EVENT_SQL),
    ("chem_target_daily_v1", CHEM_TARGET_DAILY_V1_SQL), ("expected_chem_daily_v1", EXPECTED_CHEM_DAILY_V1_SQL),
    ("chem_actual_daily_v1", CHEM_ACTUAL_DAILY_V1_SQL), ("scada_daily", SCADA_DAILY_SQL),
    ("month_close_status", MONTH_CLOSE_STATUS_SQL),
    # The feature table has one row per production well-day, as the labels do.
    ("ml_feature_well_daily", FAILURE_LABELS_SQL), ("failure_labels", FAILURE_LABELS_SQL),
    ("scada_report", SCADA_REPORT_SQL), ("bad_actor_wells", BAD_ACTOR_WELLS_SQL),
    ("workover_report", WORKOVER_REPORT_SQL), ("ml_readiness", ML_READINESS_SQL),
]

WAREHOUSE_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT 'manual' AS batch_id, '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count, "
    f"'SUCCESS' AS status" for name, sql in _WAREHOUSE_COUNTS)

PRODUCTION_SUMMARY_SQL = _with(PROD_ROWS, FACT_PRODUCTION, DIM_WELL, WELL_ATTRS) + """,
placed AS (
  SELECT strftime(p.date, '%Y-%m') AS month_key, coalesce(a.asset, 'UNKNOWN') AS asset, coalesce(a.route, 'UNKNOWN') AS route, p.*
  FROM fact_production p LEFT JOIN well_attrs a USING (well_id) WHERE p.date IS NOT NULL),
levels AS (
  SELECT month_key, 'ROUTE' AS row_level, asset, route, * EXCLUDE (month_key, asset, route) FROM placed
  UNION ALL SELECT month_key, 'ASSET', asset, NULL, * EXCLUDE (month_key, asset, route) FROM placed
  UNION ALL SELECT month_key, 'FIELD', NULL, NULL, * EXCLUDE (month_key, asset, route) FROM placed),
sums AS (
  SELECT month_key, row_level, asset, route, count(DISTINCT well_id) AS well_count, count(*) AS reported_days,
         count(*) FILTER (boe = 0 AND (oil_bbl IS NOT NULL OR gas_mcf IS NOT NULL)) AS down_days,
         round(coalesce(sum(oil_bbl), 0), 9) AS oil_bbl, round(coalesce(sum(gas_mcf), 0), 9) AS gas_mcf,
         round(coalesce(sum(water_bbl), 0), 9) AS water_bbl, round(coalesce(sum(boe), 0), 9) AS boe
  FROM levels GROUP BY ALL)
SELECT s.*, s.boe / s.reported_days AS boe_per_well_day, round(s.boe - b.boe, 9) AS boe_change
FROM sums s LEFT JOIN sums b ON b.row_level = s.row_level AND b.asset IS NOT DISTINCT FROM s.asset
  AND b.route IS NOT DISTINCT FROM s.route
  AND strptime(b.month_key || '-01', '%Y-%m-%d') = strptime(s.month_key || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH
"""

PRODUCTION_DECLINE_FORECAST_SQL = _with(PROD_ROWS, FACT_PRODUCTION) + """,
days AS (
  SELECT well_id, date, oil_bbl, date - min(date) OVER (PARTITION BY well_id) AS t, ln(oil_bbl) AS y
  FROM fact_production WHERE oil_bbl > 0 AND date IS NOT NULL),
means AS (SELECT well_id, avg(t) AS mt, avg(y) AS my FROM days GROUP BY well_id),
fits AS (
  SELECT well_id, min(date) AS first_date, max(date) AS last_date, count(*) AS producing_days, max(t) AS last_t, any_value(my) AS my,
         any_value(mt) AS mt, sum((t - mt) * (y - my)) AS sty, sum((t - mt) * (t - mt)) AS stt,
         CASE WHEN min(oil_bbl) < max(oil_bbl) THEN sum((y - my) * (y - my)) END AS syy
  FROM days JOIN means USING (well_id) GROUP BY well_id),
line AS (SELECT *, CASE WHEN producing_days >= 30 THEN sty / stt END AS b, my - sty / stt * mt AS a FROM fits)
SELECT well_id, first_date, last_date, producing_days, CASE WHEN b IS NOT NULL THEN exp(a) END AS initial_rate, -b AS decline_per_day,
       b * sty / syy AS r_squared, list_sum(list_transform(range(1, 366), lambda k: exp(a + b * (last_t + k)))) AS forecast_oil_365
FROM line
"""

WORKOVER_UPLIFT_SQL = _with(PROD_ROWS, FACT_PRODUCTION, STAGED_WORKOVERS, FACT_WORKOVERS) + """,
events AS (SELECT load_seq, workover_event_id, well_id, event_date, work_type, cost FROM fact_workovers WHERE event_date IS NOT NULL),
sides AS (
  SELECT e.load_seq, round(avg(p.boe) FILTER (p.date < e.event_date), 9) AS boe_before,
         round(avg(p.boe) FILTER (p.date > e.event_date), 9) AS boe_after,
         count(p.date) FILTER (p.date < e.event_date) AS days_before, count(p.date) FILTER (p.date > e.event_date) AS days_after
  FROM events e LEFT JOIN fact_production p ON p.well_id = e.well_id AND abs(p.date - e.event_date) <= 30 GROUP BY e.load_seq),
others AS (
  SELECT e.load_seq, count(*) - 1 AS other_workovers
  FROM events e JOIN events o ON o.well_id = e.well_id AND abs(o.event_date - e.event_date) <= 30 GROUP BY e.load_seq),
gains AS (SELECT *, CASE WHEN abs(boe_after - boe_before) < 0.000001 THEN 0 ELSE boe_after - boe_before END AS uplift_boe FROM sides)
SELECT e.*, g.boe_before, g.boe_after, g.days_before, g.days_after, g.uplift_boe,
       CASE WHEN g.uplift_boe > 0 THEN e.cost / g.uplift_boe END AS cost_per_boe, o.other_workovers
FROM events e JOIN gains g USING (load_seq) JOIN others o USING (load_seq)
"""

CHEMISTRY_REPORT_V2_SQL = f"""
SELECT r.date, r.well_id, r.chemical_key, p.well_name, p.asset, p.route, n.chemical_name, r.chem_type, r.feed_status,
       c.financial_status, c.exception_code, p.status_rank, p.priority_score, c.flag_count, r.expected_gpd, r.actual_gpd,
       r.variance_gpd, r.variance_pct, t.target_ppm, a.actual_ppm,
       CASE WHEN t.target_ppm <> 0 THEN (a.actual_ppm - t.target_ppm) / t.target_ppm END AS variance_ppm_pct, t.target_age_days,
       r.actual_cost, g.gap_7, g.gap_30, s.missing_streak
FROM ({CHEM_RECON_DAILY_SQL}) r
LEFT JOIN ({CHEM_RECON_CODES_SQL}) c USING (well_id, date, chemical_key)
LEFT JOIN ({CHEM_PRIORITY_REPORT_SQL}) p USING (well_id, date, chemical_key)
LEFT JOIN ({CHEM_TARGET_ASOF_DAILY_SQL}) t USING (well_id, date, chemical_key)
LEFT JOIN ({CHEM_ACTUAL_DAILY_SQL}) a USING (well_id, date, chemical_key)
LEFT JOIN ({CHEM_ROLLING_FEED_GAP_SQL}) g USING (well_id, date, chemical_key)
LEFT JOIN ({MISSING_ACTUAL_STREAK_SQL}) s USING (well_id, date, chemical_key)
LEFT JOIN (SELECT chemical_key, min(chem_name) AS chemical_name FROM ({DIM_CHEMICAL_SQL}) GROUP BY chemical_key) n USING (chemical_key)
"""

REFERENCE_SQL = {
    "chemistry_report_v2": CHEMISTRY_REPORT_V2_SQL,
    "production_summary": PRODUCTION_SUMMARY_SQL,
    "production_decline_forecast": PRODUCTION_DECLINE_FORECAST_SQL,
    "workover_uplift": WORKOVER_UPLIFT_SQL,
    "stage_well_master": STAGE_WELL_MASTER_SQL,
    "stage_production": STAGE_PRODUCTION_SQL,
    "stage_chemical_rates": STAGE_CHEMICAL_RATES_SQL,
    "stage_chemical_cost": STAGE_CHEMICAL_COST_SQL,
    "chem_cost_category_counts": CHEM_COST_CATEGORY_COUNTS_SQL,
    "stage_failures": STAGE_FAILURES_SQL,
    "stage_workovers": STAGE_WORKOVERS_SQL,
    "stage_scada": STAGE_SCADA_SQL,
    "latest_production_feed": LATEST_PRODUCTION_FEED_SQL,
    "production_file_inventory": PRODUCTION_FILE_INVENTORY_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_well": DIM_WELL_SQL,
    "chem_name_normalization": CHEM_NAME_NORMALIZATION_SQL,
    "dim_chemical": DIM_CHEMICAL_SQL,
    "fact_production_daily": FACT_PRODUCTION_DAILY_SQL,
    "fact_failure_event": FACT_FAILURE_EVENT_SQL,
    "fact_workover_event": FACT_WORKOVER_EVENT_SQL,
    "month_close_status": MONTH_CLOSE_STATUS_SQL,
    "map_chemical_names": MAP_CHEMICAL_NAMES_SQL,
    "unmapped_chemical_rejects": UNMAPPED_CHEMICAL_REJECTS_SQL,
    "chem_target_daily_v1": CHEM_TARGET_DAILY_V1_SQL,
    "same_day_target_ppm": SAME_DAY_TARGET_PPM_SQL,
    "chem_target_asof_daily": CHEM_TARGET_ASOF_DAILY_SQL,
    "chem_program_daily": CHEM_PROGRAM_DAILY_SQL,
    "expected_chem_daily_v1": EXPECTED_CHEM_DAILY_V1_SQL,
    "expected_chem_daily": EXPECTED_CHEM_DAILY_SQL,
    "chem_actual_daily": CHEM_ACTUAL_DAILY_SQL,
    "chem_actual_daily_v1": CHEM_ACTUAL_DAILY_V1_SQL,
    "chem_recon_daily": CHEM_RECON_DAILY_SQL,
    "chem_recon_codes": CHEM_RECON_CODES_SQL,
    "chem_priority_report": CHEM_PRIORITY_REPORT_SQL,
    "chem_rolling_feed_gap": CHEM_ROLLING_FEED_GAP_SQL,
    "missing_actual_streak": MISSING_ACTUAL_STREAK_SQL,
    "keep_last_chem_targets": KEEP_LAST_CHEM_TARGETS_SQL,
    "chemical_alias_resolution": CHEMICAL_ALIAS_RESOLUTION_SQL,
    "scada_daily": SCADA_DAILY_SQL,
    "scada_tag_mapping": SCADA_TAG_MAPPING_SQL,
    "esp_daily_summary": ESP_DAILY_SUMMARY_SQL,
    "rod_pump_daily_summary": ROD_PUMP_DAILY_SUMMARY_SQL,
    "surveillance_flags": SURVEILLANCE_FLAGS_SQL,
    "threshold_breaches": THRESHOLD_BREACHES_SQL,
    "scada_report": SCADA_REPORT_SQL,
    "production_trend_features": PRODUCTION_TREND_FEATURES_SQL,
    "sparse_test_features": SPARSE_TEST_FEATURES_SQL,
    "failure_recency_features": FAILURE_RECENCY_FEATURES_SQL,
    "workover_history_features": WORKOVER_HISTORY_FEATURES_SQL,
    "telemetry_history_features": TELEMETRY_HISTORY_FEATURES_SQL,
    "chemistry_history_features": CHEMISTRY_HISTORY_FEATURES_SQL,
    "failure_labels": FAILURE_LABELS_SQL,
    "time_split_train_test": TIME_SPLIT_TRAIN_TEST_SQL,
    "proxy_risk_score": PROXY_RISK_SCORE_SQL,
    "evaluate_failure_model": EVALUATE_FAILURE_MODEL_SQL,
    "prediction_summary": PREDICTION_SUMMARY_SQL,
    "top_risk_wells": TOP_RISK_WELLS_SQL,
    "ml_readiness": ML_READINESS_SQL,
    "bad_actor_wells": BAD_ACTOR_WELLS_SQL,
    "workover_report": WORKOVER_REPORT_SQL,
    "failure_classification": FAILURE_CLASSIFICATION_SQL,
    "maintenance_recommendations": MAINTENANCE_RECOMMENDATIONS_SQL,
    "treatment_alerts": TREATMENT_ALERTS_SQL,
    "feed_coverage_by_well": FEED_COVERAGE_BY_WELL_SQL,
    "null_required_field_exceptions": NULL_REQUIRED_FIELD_EXCEPTIONS_SQL,
    "negative_value_exceptions": NEGATIVE_VALUE_EXCEPTIONS_SQL,
    "duplicate_key_exceptions": DUPLICATE_KEY_EXCEPTIONS_SQL,
    "unique_key_guard": UNIQUE_KEY_GUARD_SQL,
    "exception_summary": EXCEPTION_SUMMARY_SQL,
    "table_audit": TABLE_AUDIT_SQL,
    "production_fact_incremental": PRODUCTION_FACT_INCREMENTAL_SQL,
    "scada_daily_stream": SCADA_DAILY_STREAM_SQL,
    "required_column_check": REQUIRED_COLUMN_CHECK_SQL,
    "warehouse_build": WAREHOUSE_BUILD_SQL,
}
