import pytest

from pagestar.plans import sql
from pagestar.sources.tables import LOADED_CHARACTER_INFO, read_table

ACCEPTED = [
    "SELECT 1",
    "  -- note\n WITH t AS (SELECT 1) SELECT * FROM t;",
    "SELECT 'drop table x' AS s",
    "SELECT name AS load FROM t",
    "SHOW TABLES",
    "SELECT a, count(*), upper(max(b)) FROM t JOIN u USING (a) WHERE b IN (SELECT b FROM v) GROUP BY ROLLUP (a) HAVING count(*) > 1 ORDER BY 2 LIMIT 3",
    "SELECT row_number() OVER w, e FROM t LATERAL VIEW explode(split(x, ',')) y AS e WINDOW w AS (PARTITION BY a ORDER BY b)",
    "SELECT * FROM (VALUES (1, 'a'), (2, 'b')) AS v(n, s) UNION ALL SELECT id, 'c' FROM range(3) EXCEPT SELECT 1, 'a'",
    "SELECT CASE WHEN a > 1 THEN year(d) ELSE coalesce(b, 0) END FROM t PIVOT (sum(c) FOR k IN (1, 2))",
    "TABLE t",
]
REFUSED = [
    "",
    "DROP TABLE x",
    "WITH t AS (SELECT 1) INSERT INTO x SELECT * FROM t",
    "SELECT 1; DROP TABLE x",
    "WITH t AS (SELECT '/*') INSERT INTO x SELECT '*/' FROM t",
    "SET spark.sql.shuffle.partitions = 1",
    "EXPLAIN SELECT 1",
    "SELECT TRANSFORM(1) USING 'cat' AS (x)",
    "WITH t AS (SELECT TRANSFORM(1) USING 'cat' AS (x)) SELECT * FROM t",
    "SELECT * FROM u WHERE a IN (SELECT x FROM (SELECT TRANSFORM(1) USING 'cat' AS (x)))",
    "SELECT reflect('java.lang.System', 'lineSeparator')",
    "SELECT java_method('java.lang.System', 'lineSeparator')",
    "SELECT `try_reflect`('java.lang.System', 'lineSeparator')",
    "WITH t AS (SELECT 1 AS a) SELECT * FROM t WHERE EXISTS (SELECT reflect('java.lang.System', 'lineSeparator'))",
    "SELECT sum(1) OVER w FROM t WINDOW w AS (ORDER BY reflect('java.lang.System', 'lineSeparator'))",
    "SELECT * FROM VALUES (reflect('java.lang.System', 'lineSeparator'))",
    "SELECT * FROM text.`/etc/hostname`",
    "SELECT own_function(1)",
]


@pytest.mark.parametrize("query", ACCEPTED)
def test_reading_queries_are_accepted(spark, query):
    assert sql.is_read_only(spark, query)


@pytest.mark.parametrize("query", REFUSED)
def test_other_queries_are_refused(spark, query):
    spark.udf.register("own_function", lambda x: x)
    assert not sql.is_read_only(spark, query)
    assert sql.run_sql(spark, query).result is None


def test_errors_are_returned(spark):
    outcome = sql.run_sql(spark, "SELECT * FROM no_such_schema.no_such_table")
    assert outcome.result is None and outcome.error


def test_user_queries_see_the_loaded_star_only(spark, tables_dir):
    facts = read_table(spark, tables_dir, LOADED_CHARACTER_INFO)
    want = {r["site"]: r["count"] for r in facts.groupBy("site").count().collect()}
    assert {r[0]: r[1] for r in sql.run_user_sql(spark, tables_dir).collect()} == want
    schema = read_table(spark, tables_dir, "site_catalog").where("site = 'w00'").first()["schema_name"]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    spark.sql(f"CREATE OR REPLACE VIEW {schema}.character_info AS SELECT 1 AS own")
    query = f"SELECT gender, count(*) AS n FROM loaded_{schema}.character_info JOIN loaded_{schema}.gender_dim USING (gender_id) GROUP BY gender"
    assert sum(r["n"] for r in sql.run_user_sql(spark, tables_dir, query).collect()) == want["w00"]
    # A star that the session holds under the site's own names stays as it is.
    assert spark.table(f"{schema}.character_info").columns == ["own"]
    with pytest.raises(ValueError):
        sql.run_user_sql(spark, tables_dir, "DROP TABLE x")
