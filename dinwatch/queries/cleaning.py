"""Queries for the cleaning pipeline and its stages: parsing, screening and grid alignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.jobs.intake import ingest_logger_files, ingest_text_rows
from dinwatch.operators import grid, parsing, screening
from dinwatch.plans.lineage import scratch_folder
from dinwatch.queries import inputs
from dinwatch.sources.tables import read_repartitioned, read_table

# SQL templates that parse column {0} as a timestamp, a number or a nullable string.
TIME_FROM_TEXT_SQL = r"""
CASE WHEN regexp_full_match(
        {0}, ' *\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{{1,6}})?)? *')
    AND trim({0}, ' ') NOT LIKE '0000%'
THEN try_cast(trim({0}, ' ') AS TIMESTAMP) END
"""
NUMBER_FROM_TEXT_SQL = r"""
CASE WHEN regexp_full_match({0}, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity)) *')
THEN try_cast(trim({0}, ' ') AS DOUBLE) END
"""
TEXT_OR_NULL_SQL = """
CASE WHEN {0} NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN {0} END
"""

TYPED_FIELDS_SQL = f"""
{TIME_FROM_TEXT_SQL.format("ts")} AS ts,
{TEXT_OR_NULL_SQL.format("site")} AS site,
{NUMBER_FROM_TEXT_SQL.format("laeq_db")} AS laeq_db,
{NUMBER_FROM_TEXT_SQL.format("lamax_db")} AS lamax_db,
{TEXT_OR_NULL_SQL.format("quality_flag")} AS quality_flag
"""
REJECT_REASON_SQL = (
    "CASE WHEN ts IS NULL THEN 'BAD_TIME' WHEN site IS NULL THEN 'NO_SITE' END"
)
FLAGGED_SQL = "coalesce(upper(quality_flag) = 'MISSING', false)"
OUT_OF_RANGE_SQL = """
coalesce(laeq_db NOT BETWEEN 20 AND 110 OR lamax_db NOT BETWEEN 20 AND 120, false)
"""
BLANKED_LEVELS_SQL = f"""
if({FLAGGED_SQL} OR {OUT_OF_RANGE_SQL}, NULL, laeq_db) AS laeq_db,
if({FLAGGED_SQL} OR {OUT_OF_RANGE_SQL}, NULL, lamax_db) AS lamax_db
"""
CLAMPED_LEVELS_SQL = """
CASE WHEN laeq_db < 20 THEN 20 WHEN laeq_db > 110 THEN 110 ELSE laeq_db END AS laeq_db,
CASE WHEN lamax_db < 20 THEN 20 WHEN lamax_db > 120 THEN 120 ELSE lamax_db END AS lamax_db
"""
DATA_QUALITY_SQL = "if(laeq_db IS NULL, 'MISSING_OR_OUTLIER', 'OK') AS data_quality"

WITHOUT_NAN_SQL = """
SELECT * REPLACE (nullif(laeq_db, 'NaN') AS laeq_db, nullif(lamax_db, 'NaN') AS lamax_db)
FROM readings
"""
LATEST_READINGS_SQL = f"""
SELECT * FROM ({WITHOUT_NAN_SQL}) WHERE site IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, ts ORDER BY reading_id DESC) = 1
"""
CURRENT_READINGS_SQL = (
    f"SELECT * REPLACE ({BLANKED_LEVELS_SQL}) FROM ({LATEST_READINGS_SQL})"
)
USABLE_READINGS_SQL = (
    f"SELECT * FROM ({CURRENT_READINGS_SQL}) WHERE laeq_db IS NOT NULL"
)

# SQL template that aligns the subquery {rows} to a time grid with a {minutes}-minute step.
ON_GRID_SQL = """
WITH unaligned AS ({rows}), steps AS (
    SELECT site, unnest(generate_series(min(ts), max(ts), INTERVAL {minutes} MINUTE)) AS ts
    FROM unaligned GROUP BY site)
SELECT * FROM steps LEFT JOIN unaligned USING (site, ts)
"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamps in the CSV export, dropping rows that fail to parse."""
    return parsing.parse_timestamps(read_table(spark, data_dir, "csv_rows"))


PARSE_TIMESTAMPS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({TIME_FROM_TEXT_SQL.format("ts")} AS ts) FROM csv_rows)
WHERE ts IS NOT NULL
"""


def coerce_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the levels in the CSV export to numbers, replacing invalid values with null."""
    return parsing.coerce_levels(read_table(spark, data_dir, "csv_rows"))


COERCE_LEVELS_SQL = f"""
SELECT * REPLACE ({NUMBER_FROM_TEXT_SQL.format("laeq_db")} AS laeq_db,
                  {NUMBER_FROM_TEXT_SQL.format("lamax_db")} AS lamax_db)
FROM csv_rows
"""


def parse_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV export rows. Invalid rows get a reject reason and are also quarantined."""
    raw_df = read_table(spark, data_dir, "csv_rows")
    return ingest_text_rows(raw_df, scratch_folder(spark, "quarantine"))


PARSE_CSV_ROWS_SQL = f"""
SELECT *, {REJECT_REASON_SQL} AS reject_reason
FROM (SELECT row_id, {TYPED_FIELDS_SQL} FROM csv_rows)
"""


def quarantined_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected CSV export rows with their raw values and reject reason."""
    validated_df = parsing.validate_text_rows(read_table(spark, data_dir, "csv_rows"))
    return parsing.quarantined_rows(validated_df)


QUARANTINED_CSV_ROWS_SQL = f"""
SELECT csv_rows.*, reject_reason FROM csv_rows JOIN ({PARSE_CSV_ROWS_SQL}) USING (row_id)
WHERE reject_reason IS NOT NULL
"""


def read_logger_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded logger files into one typed table. Rejected lines are also quarantined."""
    files_df = read_repartitioned(spark, data_dir, "logger_files")
    return ingest_logger_files(files_df, scratch_folder(spark, "quarantine"))


READ_LOGGER_FILES_SQL = rf"""
WITH split AS (
    SELECT file_id, regexp_split_to_array(
        regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', ''), '\r?\n') AS lines
    FROM logger_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM split
), fields AS (
    SELECT file_id, line_no, line, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
        lambda f: if(f LIKE '"%',
                     replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                         || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
                     f)) AS field
    FROM lines
), headers AS (
    SELECT file_id, field AS names,
           list_has_all(field, ['timestamp', 'site', 'LAeq_dB', 'LAmax_dB']) AS complete
    FROM fields WHERE line_no = 1
), body AS (
    SELECT file_id, line_no, names,
           CASE WHEN NOT complete THEN 'BAD_HEADER'
                WHEN len(field) > len(names) THEN 'EXTRA_FIELDS' END AS malformed,
           if(malformed IS NULL, field, NULL) AS value
    FROM fields JOIN headers USING (file_id)
    WHERE if(complete, line_no > 1 AND line <> '', line_no = 1)
), named AS (
    SELECT file_id, line_no, malformed,
           value[list_position(names, 'timestamp')] AS ts,
           value[list_position(names, 'site')] AS site,
           value[list_position(names, 'LAeq_dB')] AS laeq_db,
           value[list_position(names, 'LAmax_dB')] AS lamax_db,
           value[list_position(names, 'quality_flag')] AS quality_flag
    FROM body)
SELECT * EXCLUDE (malformed), coalesce(malformed, {REJECT_REASON_SQL}) AS reject_reason
FROM (SELECT file_id, line_no, malformed, {TYPED_FIELDS_SQL} FROM named)
"""


def mask_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set both levels to null in readings that the meter flagged as missing."""
    return screening.mask_flagged(parsing.coerce_levels(inputs.raw(spark, data_dir)))


MASK_FLAGGED_SQL = f"""
SELECT * REPLACE (if({FLAGGED_SQL}, NULL, laeq_db) AS laeq_db,
                  if({FLAGGED_SQL}, NULL, lamax_db) AS lamax_db)
FROM ({WITHOUT_NAN_SQL})
"""


def flag_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that have a level outside its valid range."""
    return screening.flag_out_of_range(
        parsing.coerce_levels(inputs.raw(spark, data_dir))
    )


FLAG_OUT_OF_RANGE_SQL = (
    f"SELECT *, {OUT_OF_RANGE_SQL} AS out_of_range FROM ({WITHOUT_NAN_SQL})"
)


def null_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set both levels to null in readings where either is out of range."""
    return screening.null_outliers(parsing.coerce_levels(inputs.raw(spark, data_dir)))


NULL_OUTLIERS_SQL = f"""
SELECT * REPLACE (if({OUT_OF_RANGE_SQL}, NULL, laeq_db) AS laeq_db,
                  if({OUT_OF_RANGE_SQL}, NULL, lamax_db) AS lamax_db)
FROM ({WITHOUT_NAN_SQL})
"""


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each level in the raw readings to its valid range."""
    return screening.clip_outliers(parsing.coerce_levels(inputs.raw(spark, data_dir)))


CLIP_OUTLIERS_SQL = f"SELECT * REPLACE ({CLAMPED_LEVELS_SQL}) FROM ({WITHOUT_NAN_SQL})"


def label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the flag and range rules, then label each reading by whether its level is null."""
    screened_df = screening.apply_level_rules(
        parsing.coerce_levels(inputs.raw(spark, data_dir))
    )
    return screening.label_quality(screened_df)


LABEL_QUALITY_SQL = f"""
SELECT *, {DATA_QUALITY_SQL} FROM (SELECT * REPLACE ({BLANKED_LEVELS_SQL}) FROM ({WITHOUT_NAN_SQL}))
"""


def screen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per site and timestamp, with its flag and range check result."""
    return screening.screen_readings(inputs.raw(spark, data_dir)).select(
        "site", "ts", "reading_id", "laeq_db", "lamax_db", "quality_flag", "verdict"
    )


SCREEN_READINGS_SQL = f"""
SELECT site, ts, reading_id, {BLANKED_LEVELS_SQL}, quality_flag,
       CASE WHEN {FLAGGED_SQL} THEN 'FLAGGED_MISSING' WHEN {OUT_OF_RANGE_SQL} THEN 'OUT_OF_RANGE'
            WHEN laeq_db IS NULL THEN 'NO_LEVEL' ELSE 'OK' END AS verdict
FROM ({LATEST_READINGS_SQL})
"""


def regularize_grid(
    spark: SparkSession, data_dir: str, step: str = "1min"
) -> DataFrame:
    """Align the deduplicated, unscreened readings to each site's time grid and flag gaps."""
    parsed_df = screening.parse_readings(inputs.raw(spark, data_dir))
    return grid.regularize_grid(parsed_df, step).select(
        "site",
        "ts",
        "reading_id",
        "laeq_db",
        "lamax_db",
        "quality_flag",
        "received_at",
        "is_gap",
    )


REGULARIZE_GRID_SQL = f"""
SELECT *, reading_id IS NULL AS is_gap
FROM ({ON_GRID_SQL.format(rows=LATEST_READINGS_SQL, minutes=1)})
"""


def regularize_grid_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the deduplicated, unscreened readings to a five-minute grid."""
    return regularize_grid(spark, data_dir, "5min")


REGULARIZE_GRID_5MIN_SQL = f"""
SELECT *, reading_id IS NULL AS is_gap
FROM ({ON_GRID_SQL.format(rows=LATEST_READINGS_SQL, minutes=5)})
"""


def clean_readings(
    spark: SparkSession, data_dir: str, ordered: bool = False
) -> DataFrame:
    """Clean the readings with the default rules and align them to each site's one-minute grid."""
    clean_df = grid.clean_readings(inputs.raw(spark, data_dir), ordered=ordered)
    return clean_df.drop("reading_id", "received_at")


CLEAN_READINGS_SQL = f"""
SELECT ts, site, laeq_db, lamax_db, quality_flag, {DATA_QUALITY_SQL}
FROM ({ON_GRID_SQL.format(rows=CURRENT_READINGS_SQL, minutes=1)})
"""


def clean_readings_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the readings on the one-minute grid, clipping outliers instead of nulling them."""
    return grid.clean_and_mark_clipped(inputs.raw(spark, data_dir)).select(
        "ts", "site", "laeq_db", "lamax_db", "clipped", "data_quality"
    )


CLEAN_READINGS_CLIPPED_SQL = f"""
SELECT ts, site, {CLAMPED_LEVELS_SQL}, {OUT_OF_RANGE_SQL} AS clipped, {DATA_QUALITY_SQL}
FROM (SELECT ts, site, if({FLAGGED_SQL}, NULL, laeq_db) AS laeq_db,
             if({FLAGGED_SQL}, NULL, lamax_db) AS lamax_db
      FROM ({REGULARIZE_GRID_SQL}))
"""
