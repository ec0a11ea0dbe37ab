"""Shared pieces of the DuckDB reference SQL that the tests check the jobs against.

They state the cleaning rules a second time, independently of the DataFrame code:
header checks with list functions, as-of labels with ASOF JOIN, regularity with
LAG over raw readings.  Tables are read as views named after them.
"""

from __future__ import annotations

from tankline.functions.parse import NUMBER_FORM, TIMESTAMP_FORM
from tankline.functions.text import EDGE_WHITE_SPACE
from tankline.spec import DEFAULT_SPEC, MISSING_TOKENS

_SPEC = DEFAULT_SPEC
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_REQUIRED = "[" + ", ".join(f"'{c}'" for c in _SPEC.required) + "]"


def sql_present(col: str) -> str:
    """The cell unless it is null or a missing-value token."""
    return f"CASE WHEN {col} NOT IN ({_TOKENS}) THEN {col} END"


def sql_timestamp(col: str) -> str:
    """Strictly parsed timestamp (hour 24 is not a clock time)."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{TIMESTAMP_FORM}') AND substr({col}, 1, 4) <> '0000' "
        f"AND CAST(substr({col}, 12, 2) AS INTEGER) < 24 THEN try_cast({col} AS TIMESTAMP) END"
    )


def sql_number(col: str) -> str:
    """Strictly parsed double."""
    return (
        f"CASE WHEN regexp_full_match({col}, '{NUMBER_FORM}') "
        f"THEN try_cast({col} AS DOUBLE) END"
    )


def sql_strip(col: str) -> str:
    return f"regexp_replace({col}, '{EDGE_WHITE_SPACE}', '', 'g')"


def sql_label(col: str) -> str:
    return f"upper({sql_strip(col)})"


FILE_CHECK_CTES = f"""
files AS (
    SELECT upload_id, any_value(header_text) AS header_text FROM csv_uploads GROUP BY upload_id
),
file_names AS (
    SELECT upload_id, list_transform(string_split(header_text, ','), lambda x: {sql_strip('x')}) AS names
    FROM files
),
file_check AS (
    SELECT upload_id, list_filter({_REQUIRED}, lambda c: NOT list_contains(names, c)) AS missing
    FROM file_names
)"""

ASSESSED_CTES = f"""{FILE_CHECK_CTES},
typed AS (
    SELECT r.src_seq, r.upload_id, r.line_no,
           {sql_timestamp('r.timestamp')} AS ts,
           {sql_present('r.tank_id')} AS tank_id,
           {sql_number('r.ph')} AS ph,
           {sql_number('r.temp_c')} AS temp_c,
           {sql_number('r.turb_ntu')} AS turb_ntu,
           {sql_number('r.ec')} AS ec,
           {sql_present('r.water_status_label')} AS water_status_label,
           {sql_present('r.algae_label')} AS algae_label,
           {sql_present('r.probe_fw')} AS probe_fw,
           {sql_present('r.note')} AS note,
           coalesce(len(f.missing) > 0, false) AS rejected
    FROM tank_readings r LEFT JOIN file_check f USING (upload_id)
),
assessed AS (
    SELECT *,
           CASE WHEN rejected THEN 'rejected_file'
                WHEN ts IS NULL THEN 'bad_timestamp'
                WHEN tank_id IS NULL THEN 'missing_tank_id'
                WHEN ph IS NULL OR temp_c IS NULL OR turb_ntu IS NULL OR ec IS NULL THEN 'bad_sensor'
                WHEN water_status_label IS NULL OR algae_label IS NULL THEN 'missing_label'
           END AS reason
    FROM typed
),
valid AS (
    SELECT * FROM assessed WHERE reason IS NULL
)"""

CLEAN_CTES = f"""{ASSESSED_CTES},
clean AS (
    SELECT ts AS timestamp, tank_id, ph, temp_c, turb_ntu, ec,
           {sql_label('water_status_label')} AS water_status_label,
           {sql_label('algae_label')} AS algae_label,
           probe_fw, note, src_seq
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY tank_id, ts ORDER BY src_seq DESC) = 1
)"""


def _series_ctes(width_minutes: int, regular_rule: bool, source: str = "clean") -> str:
    """Resampled series of `source` on the clock grid: as-of labels via ASOF JOIN and
    the regular-series exception via LAG over the readings."""
    w = f"INTERVAL {width_minutes} MINUTE"
    regular = f"""
reg AS (
    SELECT tank_id, count(*) >= 3 AND min(gap) = {w} AND max(gap) = {w} AS is_regular
    FROM (SELECT tank_id, timestamp - lag(timestamp) OVER (PARTITION BY tank_id ORDER BY timestamp) AS gap
          FROM {source})
    GROUP BY tank_id
),"""
    means = f"""
means AS (
    SELECT tank_id, time_bucket({w}, timestamp) AS bucket_start,
           avg(ph) AS ph, avg(temp_c) AS temp_c, avg(turb_ntu) AS turb_ntu, avg(ec) AS ec,
           count(*) AS readings
    FROM {source} GROUP BY ALL
),
aligned AS (
    SELECT m.tank_id, m.bucket_start,
           CASE WHEN isnan(m.ph) THEN NULL ELSE m.ph END AS ph,
           CASE WHEN isnan(m.temp_c) THEN NULL ELSE m.temp_c END AS temp_c,
           CASE WHEN isnan(m.turb_ntu) THEN NULL ELSE m.turb_ntu END AS turb_ntu,
           CASE WHEN isnan(m.ec) THEN NULL ELSE m.ec END AS ec,
           m.readings, c.water_status_label, c.algae_label
    FROM means m ASOF LEFT JOIN {source} c
      ON m.tank_id = c.tank_id AND m.bucket_start >= c.timestamp
),"""
    if regular_rule:
        series = f"""
series AS (
    SELECT a.bucket_start AS timestamp, a.tank_id, a.ph, a.temp_c, a.turb_ntu, a.ec,
           a.water_status_label, a.algae_label
    FROM aligned a JOIN reg USING (tank_id)
    WHERE NOT reg.is_regular
      AND a.ph IS NOT NULL AND a.temp_c IS NOT NULL AND a.turb_ntu IS NOT NULL AND a.ec IS NOT NULL
      AND a.water_status_label IS NOT NULL AND a.algae_label IS NOT NULL
    UNION ALL
    SELECT time_bucket({w}, c.timestamp), c.tank_id, c.ph, c.temp_c, c.turb_ntu, c.ec,
           c.water_status_label, c.algae_label
    FROM {source} c JOIN reg USING (tank_id)
    WHERE reg.is_regular
)"""
    else:
        series = """
series AS (
    SELECT bucket_start AS timestamp, tank_id, ph, temp_c, turb_ntu, ec, water_status_label, algae_label
    FROM aligned
    WHERE ph IS NOT NULL AND temp_c IS NOT NULL AND turb_ntu IS NOT NULL AND ec IS NOT NULL
      AND water_status_label IS NOT NULL AND algae_label IS NOT NULL
)"""
    return regular + means + series


def _feature_sql(x: str) -> str:
    w = "OVER (PARTITION BY tank_id ORDER BY timestamp)"
    l1, l2, l3 = (f"lag({x}, {k}) {w}" for k in (1, 2, 3))
    ok2 = f"isfinite({x}) AND isfinite({l1})"
    ok4 = f"{ok2} AND isfinite({l2}) AND isfinite({l3})"
    return (
        f"CASE WHEN {ok2} THEN ({l1} + {x}) / 2.0 END AS {x}_rm2,\n"
        f"           CASE WHEN {ok4} THEN ({l3} + {l2} + {l1} + {x}) / 4.0 END AS {x}_rm4,\n"
        f"           CASE WHEN {ok2} THEN abs({x} - {l1}) / sqrt(2.0) END AS {x}_rs2,\n"
        f"           CASE WHEN isnan({x} - {l2}) THEN NULL ELSE {x} - {l2} END AS {x}_d2"
    )


FEATURE_SELECT = ",\n           ".join(_feature_sql(s) for s in _SPEC.sensors)
FEATURE_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in (*_SPEC.feature_columns, *_SPEC.labels))


def series_ctes(
    width_minutes: int = 15, regular_rule: bool = True, source: str = "clean", source_ctes: str = CLEAN_CTES
) -> str:
    """`source_ctes` (by default the clean readings) followed by the resampled `series`
    CTE, its feature tables and the time split."""
    return f"""{source_ctes},{_series_ctes(width_minutes, regular_rule, source)},
featured AS (
    SELECT timestamp, tank_id, ph, temp_c, turb_ntu, ec, water_status_label, algae_label,
           {FEATURE_SELECT}
    FROM series
),
ml AS (
    SELECT * FROM featured WHERE {FEATURE_NOT_NULL}
),
split AS (
    SELECT *, row_number() OVER (PARTITION BY tank_id ORDER BY timestamp) AS row_in_tank,
           count(*) OVER (PARTITION BY tank_id) AS rows_in_tank
    FROM ml
),
split_flag AS (
    SELECT *, row_in_tank <= greatest(floor(rows_in_tank * CAST(0.8 AS DOUBLE)), 1) AS is_train FROM split
)"""


ML_COLUMNS = ", ".join([_SPEC.time, _SPEC.key, *_SPEC.sensors, *_SPEC.labels, *_SPEC.derived_columns])
