"""Jobs over staged records: null normalisation, cleaning, ids, dates, screening.

Each job takes (spark, tables_dir) and returns a lazy DataFrame.  They share
one chain, built by `staged_stages`, so every job is a view of the same plan:

  staged -> distinct positions + site info -> fact ids -> cleaning by layout
         -> TBA removal -> date parse -> accepted | rejected
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagestar.functions.text import PLACEHOLDERS, WHITESPACE
from pagestar.operators import clean, star
from pagestar.sources import staged as staged_src
from pagestar.sources.tables import (STAGED_RECORDS, date_formats, materialize, new_run_folder, read_table,
                                     site_catalog)

RECORD_COLUMNS = staged_src.RECORD_COLUMNS


class StagedStages(NamedTuple):
    normalized: DataFrame   # one row per position, null tokens as NULL, with site info and id
    cleaned: DataFrame      # after cleaning by layout
    kept: DataFrame         # after TBA removal
    dated: DataFrame        # kept rows with parsed_date
    screened: DataFrame     # dated rows with the reason to reject them, NULL if accepted
    accepted: DataFrame     # accepted records (site info, id, labels, parsed_date)
    rejected: DataFrame     # rejected records with reason


def staged_stages(staged: DataFrame, catalog: DataFrame, formats: list[str]) -> StagedStages:
    """The full staged-record chain as lazy DataFrames."""
    normalized = staged_src.normalize_staged_nulls(staged, catalog, keep_site_info=True)
    return record_stages(normalized, formats)


def record_stages(normalized: DataFrame, formats: list[str]) -> StagedStages:
    """The chain from normalised records (with site info) on: ids and cleaning in one scan."""
    cleaned = clean.clean_by_layout(normalized, id_col="character_id")
    kept = clean.drop_tba_rows(cleaned)
    dated = star.parse_release_dates(kept, formats)
    screened = dated.withColumn("reason", star.reject_reason())
    return StagedStages(normalized, cleaned, kept, dated, screened, *star.split_screened(screened))


def load_stages(spark: SparkSession, tables_dir: str) -> StagedStages:
    catalog = site_catalog(spark, tables_dir)
    staged = read_table(spark, tables_dir, STAGED_RECORDS)
    return staged_stages(staged, catalog, date_formats(catalog))


def accepted_table(spark: SparkSession, tables_dir: str, stages: StagedStages | None = None) -> DataFrame:
    """Accepted records written once to the run's shared folder and read back.

    The star outputs use accepted records several times (labels, ids, the
    fact join); reading the written copy keeps the chain from running once
    per use.
    """
    stages = stages or load_stages(spark, tables_dir)
    return materialize(spark, stages.accepted, new_run_folder(spark, "accepted"))


def written_records(spark: SparkSession, stages: StagedStages) -> star.Screened:
    """Accepted and rejected records, written together in one pass of the chain."""
    return star.split_screened(materialize(spark, stages.screened, new_run_folder(spark, "screened")))


def written_star(spark: SparkSession, accepted: DataFrame) -> star.Star:
    """The star of accepted records, its dimensions written first.

    Spark then knows their size and broadcasts small ones, so facts aren't shuffled by their few labels.
    """
    dims = star.build_dimensions(star.distinct_dimension_members(accepted))
    return star.build_star(accepted, materialize(spark, dims, new_run_folder(spark, "dimensions")))


def _records(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_COLUMNS)


def normalize_staged_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged values with null tokens as NULL, one row per (file_name, row_pos)."""
    staged = read_table(spark, tables_dir, STAGED_RECORDS)
    return staged_src.normalize_staged_nulls(staged, site_catalog(spark, tables_dir))


def clean_list_detail_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List-detail records cut to the top faction and the bare release date."""
    n = load_stages(spark, tables_dir).normalized
    return _records(clean.clean_list_detail(n.where(F.col("layout") == clean.LIST_DETAIL)))


def _ragged(spark: SparkSession, tables_dir: str) -> DataFrame:
    n = load_stages(spark, tables_dir).normalized
    return n.where(F.col("layout") == clean.RAGGED_TABLE)


def fill_release_from_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ragged-list rows with the launch roster's dates filled from the anchor row."""
    filled = clean.fill_release_from_anchor(_ragged(spark, tables_dir))
    return filled.select("site", "file_name", "row_pos", "name", "release_date")


def apply_name_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ragged-list rows after the anchored fill and the ordered patch rules."""
    return _records(clean.apply_corrections(clean.fill_release_from_anchor(_ragged(spark, tables_dir))))


def clean_ragged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ragged-list rows after fill, corrections and removal of date notes."""
    return _records(clean.clean_ragged(_ragged(spark, tables_dir)))


def clean_staged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged record after null normalisation and cleaning by layout."""
    return _records(load_stages(spark, tables_dir).cleaned)


def drop_tba_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records without the not-yet-released rows of ragged lists."""
    return _records(load_stages(spark, tables_dir).kept)


def parse_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release-date text of kept records parsed with the site's date format."""
    dated = load_stages(spark, tables_dir).dated.where(F.col("release_date").isNotNull())
    return dated.select("site", "file_name", "row_pos", F.col("release_date").alias("release_text"),
                        F.col("parsed_date").alias("release_date"))


def record_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and column: rows, nulls, placeholder values and distinct values."""
    cleaned = load_stages(spark, tables_dir).cleaned
    cols = ("name", "gender", "member", "release_date")
    stacked = cleaned.select("site", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols
    ])).alias("kv")).select("site", "kv.column_name", "kv.value")
    v = F.col("value")
    return (stacked.groupBy("site", "column_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(v.isNull()).alias("nulls"),
                 F.count_if(v.isin(*PLACEHOLDERS)).alias("placeholders"),
                 F.count_distinct(v).alias("distinct_values")))


def repeated_staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging positions delivered more than once."""
    return staged_src.repeated_staged_rows(read_table(spark, tables_dir, STAGED_RECORDS))


def assign_character_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact id of every distinct staged position, per site, before any drop."""
    staged = read_table(spark, tables_dir, STAGED_RECORDS).select("site", "file_name", "row_pos")
    positions = staged.dropDuplicates(["file_name", "row_pos"])
    return star.assign_character_ids(positions).select("site", "file_name", "row_pos",
                                                       "character_id")


def accepted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, dated records that the star keeps, with their fact ids."""
    return star.accepted_view(load_stages(spark, tables_dir).accepted)


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the star build rejects, with the first failing test."""
    return load_stages(spark, tables_dir).rejected.select(*RECORD_COLUMNS, "reason")


def distinct_dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels of each dimension of each site's star."""
    return star.distinct_dimension_members(accepted_table(spark, tables_dir))


def build_star_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender and second dimensions of every site, numbered in code-point order."""
    return star.build_star(accepted_table(spark, tables_dir)).dims


def substitute_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records with labels replaced by dimension ids."""
    accepted = accepted_table(spark, tables_dir)
    return star.substitute_keys(accepted, written_star(spark, accepted).dims).select("site", "character_id", "gender_id",
                                                       "second_id")


def build_star_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character fact table of every site with surrogate keys into both dimensions."""
    return written_star(spark, accepted_table(spark, tables_dir)).facts


# DuckDB SQL stating what the jobs above return, over the input tables as views.
NULL_TOKEN_LIST = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', "
                   "'1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', "
                   "'nan', 'null'")

NORMALIZED_STAGED_SQL = f"""
WITH d AS (SELECT DISTINCT ON (file_name, row_pos) * FROM staged_records)
SELECT d.site, d.file_name, d.row_pos,
  CASE WHEN name IN ({NULL_TOKEN_LIST}) THEN NULL ELSE name END AS name,
  CASE WHEN gender IN ({NULL_TOKEN_LIST}) THEN NULL ELSE gender END AS gender,
  CASE WHEN m IN ({NULL_TOKEN_LIST}) THEN NULL ELSE m END AS member,
  CASE WHEN release_date IN ({NULL_TOKEN_LIST}) THEN NULL ELSE release_date END AS release_date
FROM (SELECT d.*, CASE WHEN c.second_dim = 'region' THEN d.region ELSE d.faction END AS m
      FROM d JOIN site_catalog c USING (site)) d
"""

REPEATED_STAGED_ROWS_SQL = """
SELECT min(site) AS site, file_name, row_pos, count(*) AS copies,
       count(DISTINCT (site, name, gender, region, faction, release_date)) = 1 AS same
FROM staged_records GROUP BY file_name, row_pos HAVING count(*) > 1
"""

ASSIGN_CHARACTER_IDS_SQL = """
SELECT site, file_name, row_pos,
       row_number() OVER (PARTITION BY site ORDER BY file_name, row_pos) AS character_id
FROM (SELECT DISTINCT site, file_name, row_pos FROM staged_records)
"""

CLEAN_LIST_DETAIL_RECORDS_SQL = f"""
WITH n AS ({NORMALIZED_STAGED_SQL})
SELECT n.site, file_name, row_pos, name, gender,
       CASE WHEN strpos(member, '(') > 0 THEN substr(member, 1, strpos(member, '(') - 1)
            ELSE member END AS member,
       CASE WHEN strpos(release_date, ',') > 0
            THEN substr(release_date, 1, strpos(release_date, ',') + 5) END AS release_date
FROM n JOIN site_catalog c ON n.site = c.site WHERE c.layout = 'list_detail'
"""

FILL_RELEASE_FROM_ANCHOR_SQL = f"""
WITH n AS ({NORMALIZED_STAGED_SQL}),
r AS (SELECT n.* FROM n JOIN site_catalog c ON n.site = c.site WHERE c.layout = 'ragged_table'),
s AS (SELECT file_name, min(CASE WHEN name = 'Ana' THEN row_pos END) AS stop FROM r GROUP BY file_name)
SELECT r.site, r.file_name, r.row_pos, r.name,
  CASE WHEN s.stop IS NULL OR r.row_pos < s.stop THEN
    (SELECT t.release_date FROM r t WHERE t.file_name = r.file_name AND t.name = 'Tracer'
       AND t.row_pos <= r.row_pos ORDER BY t.row_pos DESC LIMIT 1)
  ELSE r.release_date END AS release_date
FROM r JOIN s ON r.file_name = s.file_name
"""

# The whole staged chain in DuckDB, written from the definitions above: the
# anchored fill as a correlated look-back, corrections as successive CASEs,
# strptime-style parsing as anchored regular expressions.
_WS = "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE)
_WS_CHARS = "chr(" + "), chr(".join(str(ord(c)) for c in WHITESPACE) + ")"
_MONTHS = "['january','february','march','april','may','june','july','august','september'," \
          "'october','november','december']"


def _date_sql(text: str, fmt: str) -> str:
    """DuckDB expression parsing text with one strptime format of the catalog."""
    ws = f"[{_WS}]+"
    if fmt == "%B %d, %Y":
        rx, d, m, y = f"(?i)^([a-z]+){ws}([0-9]{{1,2}}),{ws}([0-9]{{4}})$", 2, 1, 3
    elif fmt == "%d %B %Y":
        rx, d, m, y = f"(?i)^([0-9]{{1,2}}){ws}([a-z]+){ws}([0-9]{{4}})$", 1, 2, 3
    else:
        rx, d, m, y = f"(?i)^([0-9]{{1,2}})-([a-z]{{3}})-([0-9]{{2}})$", 1, 2, 3
    month = (f"list_position({_MONTHS}, lower(regexp_extract({text}, '{rx}', {m})))" if fmt != "%d-%b-%y"
             else f"list_position(list_transform({_MONTHS}, lambda x: x[1:3]), lower(regexp_extract({text}, '{rx}', {m})))")
    year = f"CAST(regexp_extract({text}, '{rx}', {y}) AS INTEGER)"
    if fmt == "%d-%b-%y":
        year = f"(CASE WHEN {year} >= 69 THEN {year} + 1900 ELSE {year} + 2000 END)"
    day = f"CAST(regexp_extract({text}, '{rx}', {d}) AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({text}, '{rx}') AND {month} > 0 THEN "
            f"CAST(try_strptime(printf('%04d-%02d-%02d', {year}, {month}, {day}), '%Y-%m-%d') AS DATE) END")


STAGED_CHAIN_SQL = f"""
WITH n0 AS ({NORMALIZED_STAGED_SQL}),
n AS (SELECT n0.*, c.layout, c.second_dim, c.date_format,
             row_number() OVER (PARTITION BY n0.site ORDER BY n0.file_name, n0.row_pos) AS character_id
      FROM n0 JOIN site_catalog c ON n0.site = c.site),
s AS (SELECT file_name, min(CASE WHEN name = 'Ana' THEN row_pos END) AS stop FROM n GROUP BY file_name),
f AS (SELECT n.* REPLACE (
        CASE WHEN layout = 'ragged_table' AND (s.stop IS NULL OR n.row_pos < s.stop) THEN
          (SELECT t.release_date FROM n t WHERE t.file_name = n.file_name AND t.name = 'Tracer'
             AND t.row_pos <= n.row_pos ORDER BY t.row_pos DESC LIMIT 1)
        ELSE n.release_date END AS release_date)
      FROM n JOIN s ON n.file_name = s.file_name),
r AS (SELECT f.* REPLACE (CASE WHEN layout = 'ragged_table' AND contains(release_date, '2016')
                                    AND member = 'Brazil' THEN 'Lucio' ELSE name END AS name) FROM f),
r2 AS (SELECT r.* REPLACE (CASE WHEN layout = 'ragged_table' AND contains(release_date, '2016')
                                     AND member = 'Sweden' THEN 'Torbjorn' ELSE name END AS name) FROM r),
r3 AS (SELECT r2.* REPLACE (CASE WHEN layout = 'ragged_table' AND name = 'Wrecking Ball' THEN 'The Moon'
                                 WHEN layout = 'ragged_table' AND name = 'Juno' THEN 'Mars'
                                 ELSE member END AS member) FROM r2),
r4 AS (SELECT r3.* REPLACE (CASE WHEN layout = 'ragged_table' AND name = 'Bastion' THEN 'Genderless'
                                 ELSE gender END AS gender) FROM r3),
cleaned AS (SELECT r4.* REPLACE (
    CASE WHEN layout = 'list_detail' AND strpos(member, '(') > 0
         THEN substr(member, 1, strpos(member, '(') - 1) ELSE member END AS member,
    CASE WHEN layout = 'list_detail' THEN
           CASE WHEN strpos(release_date, ',') > 0 THEN substr(release_date, 1, strpos(release_date, ',') + 5) END
         WHEN layout = 'ragged_table' THEN
           trim(CASE WHEN strpos(release_date, '(') > 0 THEN substr(release_date, 1, strpos(release_date, '(') - 1)
                     ELSE release_date END, concat({_WS_CHARS}))
         ELSE release_date END AS release_date) FROM r4),
kept AS (SELECT * FROM cleaned WHERE NOT (layout = 'ragged_table' AND release_date IS NOT DISTINCT FROM 'TBA')),
dated AS (SELECT kept.*, CASE date_format
            WHEN '%B %d, %Y' THEN {_date_sql('release_date', '%B %d, %Y')}
            WHEN '%d %B %Y' THEN {_date_sql('release_date', '%d %B %Y')}
            WHEN '%d-%b-%y' THEN {_date_sql('release_date', '%d-%b-%y')} END AS parsed_date FROM kept),
screened AS (SELECT dated.*, CASE WHEN name IS NULL THEN 'null_name' WHEN gender IS NULL THEN 'null_gender'
                                  WHEN member IS NULL THEN 'null_member' WHEN release_date IS NULL THEN 'null_date'
                                  WHEN parsed_date IS NULL THEN 'bad_date' END AS reason FROM dated),
accepted AS (SELECT * FROM screened WHERE reason IS NULL),
members AS (SELECT DISTINCT site, 'gender' AS dim, gender AS member FROM accepted
            UNION SELECT DISTINCT site, second_dim AS dim, member FROM accepted),
dims AS (SELECT site, dim, CAST(row_number() OVER (PARTITION BY site, dim ORDER BY member) AS INTEGER)
                AS member_id, member FROM members),
facts AS (SELECT a.site, a.character_id, a.name, g.member_id AS gender_id,
                 CASE WHEN a.second_dim = 'region' THEN m.member_id END AS region_id,
                 CASE WHEN a.second_dim = 'faction' THEN m.member_id END AS faction_id,
                 a.parsed_date AS release_date, m.member_id AS second_id
          FROM accepted a
          LEFT JOIN dims g ON g.site = a.site AND g.dim = 'gender' AND g.member = a.gender
          LEFT JOIN dims m ON m.site = a.site AND m.dim = a.second_dim AND m.member = a.member)
"""

CLEAN_STAGED_RECORDS_SQL = STAGED_CHAIN_SQL + "SELECT site, file_name, row_pos, name, gender, member, release_date FROM cleaned"
DROP_TBA_ROWS_SQL = STAGED_CHAIN_SQL + "SELECT site, file_name, row_pos, name, gender, member, release_date FROM kept"
PARSE_RELEASE_DATES_SQL = STAGED_CHAIN_SQL + (
    "SELECT site, file_name, row_pos, release_date AS release_text, parsed_date AS release_date "
    "FROM dated WHERE release_date IS NOT NULL")
ACCEPTED_RECORDS_SQL = STAGED_CHAIN_SQL + (
    "SELECT site, character_id, name, gender, member, parsed_date AS release_date FROM accepted")
QUARANTINE_BAD_RECORDS_SQL = STAGED_CHAIN_SQL + (
    "SELECT site, file_name, row_pos, name, gender, member, release_date, reason FROM screened "
    "WHERE reason IS NOT NULL")
DISTINCT_DIMENSION_MEMBERS_SQL = STAGED_CHAIN_SQL + "SELECT site, dim, member FROM members"
BUILD_STAR_DIMENSIONS_SQL = STAGED_CHAIN_SQL + "SELECT site, dim, member_id, member FROM dims"
SUBSTITUTE_DIMENSION_KEYS_SQL = STAGED_CHAIN_SQL + "SELECT site, character_id, gender_id, second_id FROM facts"
BUILD_STAR_FACTS_SQL = STAGED_CHAIN_SQL + (
    "SELECT site, character_id, name, gender_id, region_id, faction_id, release_date FROM facts")
APPLY_NAME_CORRECTIONS_SQL = STAGED_CHAIN_SQL + (
    "SELECT site, file_name, row_pos, name, gender, member, release_date FROM r4 WHERE layout = 'ragged_table'")
CLEAN_RAGGED_RECORDS_SQL = STAGED_CHAIN_SQL + (
    "SELECT site, file_name, row_pos, name, gender, member, release_date FROM cleaned "
    "WHERE layout = 'ragged_table'")
RECORD_QUALITY_REPORT_SQL = STAGED_CHAIN_SQL + """
SELECT site, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IN ('Any', 'Unknown', 'TBA')) AS placeholders,
       count(DISTINCT value) AS distinct_values
FROM (SELECT site, 'name' AS column_name, name AS value FROM cleaned
      UNION ALL SELECT site, 'gender', gender FROM cleaned
      UNION ALL SELECT site, 'member', member FROM cleaned
      UNION ALL SELECT site, 'release_date', release_date FROM cleaned)
GROUP BY site, column_name
"""
