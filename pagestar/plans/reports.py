"""Jobs over the loaded star tables: canned queries, reports and checks.

The loaded star of all sites is read as two tables: facts
(site, character_id, name, gender_id, region_id, faction_id, release_date)
and dimension members (site, dim, member_id, member).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagestar.operators import analytics, constraints, star
from pagestar.plans import staging
from pagestar.sources.tables import LOADED_CHARACTER_INFO, LOADED_DIMS, read_table, site_catalog


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOADED_CHARACTER_INFO)


def _dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOADED_DIMS)


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.star_join_labels(_facts(spark, tables_dir), _dims(spark, tables_dir),
                                      site_catalog(spark, tables_dir))


def star_join_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded facts with readable gender and region or faction labels."""
    return analytics.labelled(_joined(spark, tables_dir))


def count_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters per gender in each site's loaded star."""
    return analytics.count_by_gender(_joined(spark, tables_dir))


def count_by_second_dim_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters per region or faction in each site, ranked by count."""
    return analytics.count_by_second_dim_ranked(_joined(spark, tables_dir))


def count_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total characters in each catalog site's loaded star."""
    return analytics.count_characters(_facts(spark, tables_dir), site_catalog(spark, tables_dir))


def releases_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character releases per site and year with the running total."""
    return analytics.releases_per_year(_facts(spark, tables_dir))


def gender_by_second_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters by gender and region or faction within each site."""
    return analytics.gender_by_second_dim(_joined(spark, tables_dir))


def top_members_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three regions or factions with the most characters per site."""
    return analytics.top_members(analytics.count_by_second_dim_ranked(_joined(spark, tables_dir)))


def approx_release_date_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartile and median release dates per site."""
    return analytics.release_date_quartiles(_facts(spark, tables_dir))


def release_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the longest stretch between two consecutive release dates."""
    return analytics.longest_release_gaps(_facts(spark, tables_dir))


def new_characters_since_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted staged records whose name the site's loaded star lacks."""
    accepted = star.accepted_view(staging.load_stages(spark, tables_dir).accepted)
    return analytics.new_characters(accepted, _facts(spark, tables_dir))


def changed_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters whose labels or release date differ between the star and new records."""
    accepted = star.accepted_view(staging.accepted_table(spark, tables_dir))
    return analytics.changed_characters(accepted, analytics.labelled(_joined(spark, tables_dir)))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New fact keys that are repeated or clash with loaded facts."""
    facts = star.build_star(staging.accepted_table(spark, tables_dir)).facts
    return constraints.primary_key_violations(facts, _facts(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the required fact columns per site."""
    return constraints.not_null_counts(_facts(spark, tables_dir))


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose dimension ids have no member."""
    return constraints.foreign_key_violations(_facts(spark, tables_dir), _dims(spark, tables_dir))


def validate_star_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every primary-key, not-null and foreign-key violation of the loaded stars."""
    return constraints.star_violations(_facts(spark, tables_dir), _dims(spark, tables_dir))


# DuckDB SQL stating what the jobs above return (compared with them by the tests).
STAR_JOIN_LABELS_SQL = """
SELECT f.site, f.character_id, f.name, g.member AS gender, m.member AS member, f.release_date
FROM loaded_character_info f
JOIN site_catalog c ON f.site = c.site
JOIN loaded_dims g ON g.site = f.site AND g.dim = 'gender' AND g.member_id = f.gender_id
JOIN loaded_dims m ON m.site = f.site AND m.dim = c.second_dim
 AND m.member_id = CASE WHEN c.second_dim = 'region' THEN f.region_id ELSE f.faction_id END
"""

_JOINED = """
SELECT f.site, f.character_id, f.gender_id, g.member AS gender, c.second_dim AS dim,
       m.member_id, m.member
FROM loaded_character_info f
JOIN site_catalog c ON f.site = c.site
JOIN loaded_dims g ON g.site = f.site AND g.dim = 'gender' AND g.member_id = f.gender_id
JOIN loaded_dims m ON m.site = f.site AND m.dim = c.second_dim
 AND m.member_id = CASE WHEN c.second_dim = 'region' THEN f.region_id ELSE f.faction_id END
"""

COUNT_BY_GENDER_SQL = f"""
SELECT site, gender_id, gender, count(*) AS gender_count FROM ({_JOINED}) GROUP BY site, gender_id, gender
"""

COUNT_BY_SECOND_DIM_RANKED_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY site ORDER BY member_count DESC) AS INTEGER) AS count_rank
FROM (SELECT site, dim, member_id, member, count(*) AS member_count FROM ({_JOINED})
      GROUP BY site, dim, member_id, member)
"""

COUNT_CHARACTERS_SQL = """
SELECT c.site, count(f.character_id) AS character_number
FROM site_catalog c LEFT JOIN loaded_character_info f ON f.site = c.site GROUP BY c.site
"""

RELEASES_PER_YEAR_SQL = """
SELECT site, release_year, releases,
       sum(releases) OVER (PARTITION BY site ORDER BY release_year) AS cumulative
FROM (SELECT site, CAST(year(release_date) AS INTEGER) AS release_year, count(*) AS releases
      FROM loaded_character_info GROUP BY ALL)
"""

GENDER_BY_SECOND_DIM_SQL = f"""
SELECT site, gender_id, gender, member_id, member, count(*) AS characters,
       count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM ({_JOINED}) GROUP BY site, gender_id, gender, member_id, member
"""

TOP_MEMBERS_PER_SITE_SQL = f"""
SELECT site, position, member_id, member, member_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY site ORDER BY member_count DESC,
                 member ASC NULLS LAST, member_id) AS INTEGER) AS position
  FROM (SELECT site, member_id, member, count(*) AS member_count FROM ({_JOINED})
        GROUP BY site, member_id, member))
WHERE position <= 3
"""

CHECK_NOT_NULL_SQL = """
SELECT site, column_name, nulls FROM (
  SELECT site, count(*) FILTER (WHERE character_id IS NULL) AS character_id,
         count(*) FILTER (WHERE name IS NULL) AS name,
         count(*) FILTER (WHERE gender_id IS NULL) AS gender_id,
         count(*) FILTER (WHERE coalesce(region_id, faction_id) IS NULL) AS second_id,
         count(*) FILTER (WHERE release_date IS NULL) AS release_date
  FROM loaded_character_info GROUP BY site)
UNPIVOT (nulls FOR column_name IN (character_id, name, gender_id, second_id, release_date))
"""

CHECK_FOREIGN_KEY_SQL = """
SELECT f.site, f.character_id, k.column_name, k.id AS missing_id
FROM loaded_character_info f,
  LATERAL (VALUES ('gender_id', 'gender', f.gender_id), ('region_id', 'region', f.region_id),
                  ('faction_id', 'faction', f.faction_id)) k(column_name, dim, id)
WHERE k.id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM loaded_dims d WHERE d.site = f.site AND d.dim = k.dim AND d.member_id = k.id)
"""

RELEASE_GAPS_SQL = """
SELECT site, gap_start, gap_end, gap_days FROM (
  SELECT site, previous_release AS gap_start, release_date AS gap_end,
         CAST(release_date - previous_release AS INTEGER) AS gap_days,
         row_number() OVER (PARTITION BY site ORDER BY release_date - previous_release DESC,
                            previous_release) AS r
  FROM (SELECT site, release_date, lag(release_date) OVER (PARTITION BY site ORDER BY release_date)
               AS previous_release
        FROM (SELECT DISTINCT site, release_date FROM loaded_character_info WHERE release_date IS NOT NULL))
  WHERE previous_release IS NOT NULL)
WHERE r = 1
"""

NEW_CHARACTERS_SINCE_LOAD_SQL = staging.STAGED_CHAIN_SQL + """
SELECT a.site, a.character_id, a.name, a.gender, a.member, a.parsed_date AS release_date FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM loaded_character_info f WHERE f.site = a.site AND f.name = a.name)
"""

CHECK_PRIMARY_KEY_SQL = staging.STAGED_CHAIN_SQL + """
SELECT n.site, n.character_id, n.new_count, (l.character_id IS NOT NULL) AS existing
FROM (SELECT site, character_id, count(*) AS new_count FROM facts GROUP BY site, character_id) n
LEFT JOIN (SELECT DISTINCT site, character_id FROM loaded_character_info) l
  ON l.site = n.site AND l.character_id = n.character_id
WHERE n.character_id IS NULL OR n.new_count > 1 OR l.character_id IS NOT NULL
"""

CHANGED_CHARACTERS_SQL = staging.STAGED_CHAIN_SQL + f"""
, old AS (SELECT site, name, min(gender) AS old_gender, min(member) AS old_member,
                 min(release_date) AS old_release_date
          FROM ({STAR_JOIN_LABELS_SQL}) GROUP BY site, name HAVING count(*) = 1),
new AS (SELECT site, name, min(gender) AS new_gender, min(member) AS new_member,
               min(parsed_date) AS new_release_date
        FROM accepted GROUP BY site, name HAVING count(*) = 1)
SELECT site, name, old_gender, new_gender, old_member, new_member, old_release_date, new_release_date
FROM old JOIN new USING (site, name)
WHERE old_gender IS DISTINCT FROM new_gender OR old_member IS DISTINCT FROM new_member
   OR old_release_date IS DISTINCT FROM new_release_date
"""
