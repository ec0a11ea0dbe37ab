"""Cleaning jobs over the landed tables (`tank_readings`, `csv_uploads`).

Each `*_from_tables(spark, base_dir)` function reads the tables under `base_dir` and
returns one stage of cleaning as a DataFrame; the `*_SQL` constants state the same
result in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tankline.operators.dedup import keep_latest, keep_latest_counted, rank_arrivals
from tankline.operators.ranking import dense_rank_values, position_in_key
from tankline.operators.sizing import join_checked
from tankline.operators.validate import RAW_PREFIX, REASONS, SUPERSEDED, assess_lines, normalize_labels, typed_lines, valid_lines
from tankline.plans import sqlparts
from tankline.plans.pipeline import clean_readings
from tankline.plans.storage import write_and_read
from tankline.sources.landed import file_headers, read_landed, required_column_check
from tankline.spec import DEFAULT_SPEC

_SPEC = DEFAULT_SPEC
_RAW_CELLS = [_SPEC.time, _SPEC.key, *_SPEC.sensors, *_SPEC.labels]


def clean_readings_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings, written to the work folder and read back from there."""
    t = read_landed(spark, base_dir)
    return write_and_read(spark, clean_readings(t.readings, t.uploads), "clean_readings")


CLEAN_READINGS_SQL = f"""WITH {sqlparts.CLEAN_CTES}
SELECT * FROM clean"""


def trim_headers_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file, its header names stripped of surrounding white space."""
    uploads = read_landed(spark, base_dir).uploads
    return file_headers(uploads).select("upload_id", "columns", F.col("n_columns").cast("int"))


TRIM_HEADERS_SQL = f"""WITH {sqlparts.FILE_CHECK_CTES}
SELECT upload_id, names AS columns, CAST(len(names) AS INTEGER) AS n_columns FROM file_names"""


def require_columns_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file, the required columns its header lacks and whether it is accepted."""
    return required_column_check(read_landed(spark, base_dir).uploads)


REQUIRE_COLUMNS_SQL = f"""WITH {sqlparts.FILE_CHECK_CTES}
SELECT upload_id, missing, len(missing) = 0 AS accepted FROM file_check"""


def coerce_timestamp_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line's reading time parsed strictly (null when invalid)."""
    readings = read_landed(spark, base_dir).readings
    return typed_lines(readings).select(_SPEC.order, F.col(_SPEC.time).alias("ts"))


COERCE_TIMESTAMP_SQL = f"""SELECT src_seq, {sqlparts.sql_timestamp('timestamp')} AS ts FROM tank_readings"""


def coerce_sensors_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line's four sensor values parsed strictly (null when invalid)."""
    readings = read_landed(spark, base_dir).readings
    return typed_lines(readings).select(_SPEC.order, *_SPEC.sensors)


COERCE_SENSORS_SQL = "SELECT src_seq, " + ", ".join(
    f"{sqlparts.sql_number(s)} AS {s}" for s in _SPEC.sensors
) + " FROM tank_readings"


def drop_invalid_rows_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines of accepted files, typed, labels still raw, duplicates kept."""
    t = read_landed(spark, base_dir)
    return valid_lines(t.readings, t.uploads).select(
        _SPEC.order, _SPEC.time, _SPEC.key, *_SPEC.sensors, *_SPEC.labels
    )


DROP_INVALID_ROWS_SQL = f"""WITH {sqlparts.ASSESSED_CTES}
SELECT src_seq, ts AS timestamp, tank_id, ph, temp_c, turb_ntu, ec, water_status_label, algae_label FROM valid"""


def normalize_labels_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both labels of every valid line, stripped and upper-cased."""
    t = read_landed(spark, base_dir)
    return normalize_labels(valid_lines(t.readings, t.uploads)).select(_SPEC.order, *_SPEC.labels)


NORMALIZE_LABELS_SQL = f"""WITH {sqlparts.ASSESSED_CTES}
SELECT src_seq, {sqlparts.sql_label('water_status_label')} AS water_status_label,
       {sqlparts.sql_label('algae_label')} AS algae_label
FROM valid"""


def dedup_keep_last_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (tank, time) the latest valid arrival and how many copies it replaced."""
    t = read_landed(spark, base_dir)
    kept = keep_latest_counted(valid_lines(t.readings, t.uploads))
    return kept.select(_SPEC.key, _SPEC.time, _SPEC.order, F.col("replaced").cast("long"))


DEDUP_KEEP_LAST_SQL = f"""WITH {sqlparts.ASSESSED_CTES}
SELECT tank_id, ts AS timestamp, max(src_seq) AS src_seq, count(*) - 1 AS replaced
FROM valid GROUP BY tank_id, ts"""


def sort_series_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean reading's time position within its tank and its tank's key rank."""
    t = read_landed(spark, base_dir)
    clean = clean_readings(t.readings, t.uploads).select(_SPEC.key, _SPEC.time)
    clean = clean.checkpoint(eager=True)
    ranks = dense_rank_values(clean, _SPEC.key, "tank_rank")
    positioned = position_in_key(clean, _SPEC.key, _SPEC.time, "row_in_tank")
    # One row per distinct tank, broadcast after a size check so the readings are not
    # shuffled by tank (which would gather a hot tank in one task).
    joined = join_checked(positioned, ranks, _SPEC.key)
    return joined.select(_SPEC.key, _SPEC.time, "tank_rank", "row_in_tank")


SORT_SERIES_SQL = f"""WITH {sqlparts.CLEAN_CTES}
SELECT tank_id, timestamp,
       dense_rank() OVER (ORDER BY tank_id COLLATE "binary") AS tank_rank,
       row_number() OVER (PARTITION BY tank_id ORDER BY timestamp) AS row_in_tank
FROM clean"""


def _outcomes(readings: DataFrame, uploads: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every raw line with `reason`: its first failing rule, `superseded` when a later
    valid copy of the same reading wins, or null when it reaches the clean readings.

    Invalid lines are windowed each on its own (their key includes `src_seq`), so
    nulls in tank or time never pile into one window group.
    """
    assessed = assess_lines(readings, uploads, keep_raw=keep_raw)
    ranked = rank_arrivals(
        assessed.withColumn("_solo", F.when(F.col("reason").isNotNull(), F.col(_SPEC.order))),
        cluster=["_solo"],
    )
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("arrival_rank") > 1, F.lit(SUPERSEDED))
    return ranked.withColumn("reason", reason)


def quarantine_rows(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """The quarantine table: raw cells of each set-aside line with its reason.

    Raw cells travel with the line through validation and the keep-latest window, so
    no join back to the raw table is needed.
    """
    out = _outcomes(readings, uploads, keep_raw=True).where(F.col("reason").isNotNull())
    return out.select(
        _SPEC.order, "upload_id", "line_no", "reason", *[F.col(RAW_PREFIX + c).alias(c) for c in _RAW_CELLS]
    )


def quarantine_rows_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table, written to the work folder and read back."""
    t = read_landed(spark, base_dir)
    return write_and_read(spark, quarantine_rows(t.readings, t.uploads), "quarantine_rows")


_OUTCOME_SQL = f"""WITH {sqlparts.ASSESSED_CTES},
outcomes AS (
    SELECT src_seq, upload_id, line_no,
           coalesce(reason, CASE WHEN row_number() OVER (
                PARTITION BY CASE WHEN reason IS NULL THEN tank_id END,
                             CASE WHEN reason IS NULL THEN ts END,
                             CASE WHEN reason IS NOT NULL THEN src_seq END
                ORDER BY src_seq DESC) > 1 THEN 'superseded' END) AS reason
    FROM assessed
)"""

QUARANTINE_ROWS_SQL = f"""{_OUTCOME_SQL}
SELECT r.src_seq, r.upload_id, r.line_no, o.reason, r.timestamp, r.tank_id, r.ph, r.temp_c, r.turb_ntu,
       r.ec, r.water_status_label, r.algae_label
FROM outcomes o JOIN tank_readings r USING (src_seq)
WHERE o.reason IS NOT NULL"""


def cleaning_audit(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Raw lines counted by outcome (`kept` or the first failing reason), all seven listed."""
    spark = readings.sparkSession
    outcome = F.coalesce(F.col("reason"), F.lit("kept"))
    counts = _outcomes(readings, uploads).groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))
    names = spark.createDataFrame([(o,) for o in ("kept", *REASONS)], "outcome string")
    # Seven outcome names against at most seven counted groups: both sides are fixed-size.
    full = names.join(F.broadcast(counts), "outcome", "left").fillna(0, ["lines"])
    total = F.sum("lines").over(Window.partitionBy())
    return full.select("outcome", F.col("lines").cast("long"), (F.col("lines") / F.when(total > 0, total)).alias("share"))


def cleaning_audit_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many raw lines each cleaning rule keeps or removes."""
    t = read_landed(spark, base_dir)
    return cleaning_audit(t.readings, t.uploads)


CLEANING_AUDIT_SQL = f"""{_OUTCOME_SQL},
names(outcome) AS (VALUES ('kept'), ('rejected_file'), ('bad_timestamp'), ('missing_tank_id'),
                          ('bad_sensor'), ('missing_label'), ('superseded')),
counted AS (SELECT coalesce(reason, 'kept') AS outcome, count(*) AS lines FROM outcomes GROUP BY 1)
SELECT n.outcome, coalesce(c.lines, 0) AS lines,
       coalesce(c.lines, 0) / nullif((SELECT count(*) FROM tank_readings), 0)::DOUBLE AS share
FROM names n LEFT JOIN counted c USING (outcome)"""


def label_vocabulary(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per target and normalised label: clean readings carrying it and raw spellings folded in."""
    valid = valid_lines(readings, uploads)
    raw = valid.withColumns({f"_raw_{lab}": F.col(lab) for lab in _SPEC.labels})
    clean = keep_latest(normalize_labels(raw))
    targets = F.array(*[
        F.struct(F.lit(lab).alias("target"), F.col(lab).alias("label"), F.col(f"_raw_{lab}").alias("_raw"))
        for lab in _SPEC.labels
    ])
    return clean.select(F.inline(targets)).groupBy("target", "label").agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("_raw").alias("raw_spellings")
    )


def label_vocabulary_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    t = read_landed(spark, base_dir)
    return label_vocabulary(t.readings, t.uploads)


LABEL_VOCABULARY_SQL = f"""WITH {sqlparts.ASSESSED_CTES},
kept AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY tank_id, ts ORDER BY src_seq DESC) = 1
)
SELECT 'water_status_label' AS target, {sqlparts.sql_label('water_status_label')} AS label,
       count(*) AS readings, count(DISTINCT water_status_label) AS raw_spellings
FROM kept GROUP BY 1, 2
UNION ALL
SELECT 'algae_label', {sqlparts.sql_label('algae_label')}, count(*), count(DISTINCT algae_label)
FROM kept GROUP BY 1, 2"""
