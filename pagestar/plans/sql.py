"""Read-only SQL over the loaded stars.

Each site's star is exposed in the session catalog as <schema>.gender_dim, <schema>.<region|faction>_dim
and <schema>.character_info. Where the stars are held as two all-site tables (facts and dimension members),
the per-site tables are views of them under schema names of their own, so a star that was loaded in the
same session keeps its names, and nothing is copied.

SQL text is judged by what Spark parses it to. Every part of the query must be of a known harmless kind, so
what isn't known is refused: commands, scripts run by TRANSFORM, files named as tables, functions that call
Java or that users registered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pagestar.plans.storage import run_concurrently
from pagestar.sources.tables import LOADED_CHARACTER_INFO, LOADED_DIMS, site_catalog

# Kinds of plan nodes that only read.
READING_NODES = frozenset({
    "Aggregate", "Distinct", "Except", "Filter", "Generate", "GlobalLimit", "Intersect", "Join", "LateralJoin",
    "LocalLimit", "LocalRelation", "Offset", "OneRowRelation", "PipeOperator", "Pivot", "Project", "Sample", "Sort",
    "SubqueryAlias", "Tail", "Union", "Unpivot", "UnresolvedHaving", "UnresolvedHint", "UnresolvedInlineTable",
    "UnresolvedRelation", "UnresolvedSubqueryColumnAliases", "UnresolvedTableValuedFunction", "UnresolvedWith",
    "WithWindowDefinition",
})
# Commands that only report.
REPORTS = frozenset({"DescribeRelation", "ShowColumns", "ShowNamespaces", "ShowTables"})
# Groups of built-in functions whose members only compute; those that call Java or read files are in others.
COMPUTING_GROUPS = frozenset({
    "agg_funcs", "array_funcs", "bitwise_funcs", "collection_funcs", "conditional_funcs", "conversion_funcs",
    "csv_funcs", "datetime_funcs", "generator_funcs", "hash_funcs", "json_funcs", "lambda_funcs", "map_funcs",
    "math_funcs", "predicate_funcs", "string_funcs", "struct_funcs", "table_funcs", "url_funcs", "window_funcs",
})
_CATALYST = "org.apache.spark.sql.catalyst"
# Schemas of the all-site loaded star begin with this.
LOADED_PREFIX = "loaded_"
ALL_SITES = "loaded_stars"


class SqlOutcome(NamedTuple):
    result: DataFrame | None
    error: str | None


def _items(seq: JavaObject) -> Iterator[JavaObject]:
    return (seq.apply(k) for k in range(seq.size()))


class _Judge:
    """Looks through a parsed query for parts that may do more than read star tables."""

    def __init__(self, spark: SparkSession):
        self.spark, self.jvm = spark, spark._jvm
        self.state = spark._jsparkSession.sessionState()
        find = self.jvm.java.lang.Class.forName
        self.plan = find(f"{_CATALYST}.plans.logical.LogicalPlan")
        self.expression = find(f"{_CATALYST}.expressions.Expression")
        self.subquery = find(f"{_CATALYST}.expressions.PlanExpression")

    def objection(self, query: str) -> str | None:
        """Why a query isn't accepted, None if it is."""
        try:
            todo = [self.state.sqlParser().parsePlan(query)]
        except PySparkException as exc:
            return str(exc).strip().splitlines()[0]
        if todo[0].getClass().getSimpleName() in REPORTS:
            return None
        while todo:
            node = todo.pop()
            if problem := self._problem(node):
                return f"only read-only queries are accepted: {problem}"
            todo += self._parts(node)
        return None

    def _parts(self, node: JavaObject) -> Iterator[JavaObject]:
        """The plans and expressions directly in a node, those of subqueries and named windows included."""
        yield from _items(node.children())
        if self.plan.isInstance(node):
            yield from _items(node.expressions())
            yield from (x for x in _items(node.innerChildren()) if self.plan.isInstance(x))
            if node.getClass().getSimpleName() == "WithWindowDefinition":
                yield from _items(node.windowDefinitions().values().toSeq())
        elif self.subquery.isInstance(node):
            yield node.plan()

    def _problem(self, node: JavaObject) -> str | None:
        kind = node.getClass().getSimpleName().rstrip("$")
        if self.plan.isInstance(node) and kind not in READING_NODES:
            return kind
        if kind == "UnresolvedRelation":
            return self._file(list(_items(node.multipartIdentifier())))
        if kind in ("UnresolvedFunction", "UnresolvedTableValuedFunction", "UnresolvedGenerator"):
            name = node.name() if kind != "UnresolvedFunction" else node.nameParts()
            parts = [name.funcName()] if kind == "UnresolvedGenerator" else list(_items(name))
            return None if self._computes(parts) else f"function {'.'.join(parts)}"
        return None

    def _file(self, parts: list[str]) -> str | None:
        """A relation with two names is a table of a schema, or else a file named by its format."""
        known = len(parts) == 1 or (len(parts) == 2 and self.spark.catalog.databaseExists(parts[0]))
        return None if known else f"no schema has {'.'.join(parts)}"

    def _computes(self, parts: list[str]) -> bool:
        none = self.jvm.scala.Option.empty()
        try:
            info = self.state.catalog().lookupFunctionInfo(
                getattr(self.jvm, f"{_CATALYST}.FunctionIdentifier")(parts[-1], none))
        except PySparkException:
            return False
        return len(parts) == 1 and info.getSource() == "built-in" and info.getGroup() in COMPUTING_GROUPS


def is_read_only(spark: SparkSession, query: str) -> bool:
    """True when Spark parses the text to one query that only reads tables and computes."""
    return _Judge(spark).objection(_single(query)) is None


def _single(query: str) -> str:
    return query.strip().rstrip(";")


def run_sql(spark: SparkSession, query: str) -> SqlOutcome:
    """Run a read-only query; return its result, or the error text instead of raising."""
    query = _single(query)
    if problem := _Judge(spark).objection(query):
        return SqlOutcome(None, problem)
    try:
        df = spark.sql(query)
        df.schema  # analysis errors surface here, before any job runs
        return SqlOutcome(df, None)
    except PySparkException as exc:
        return SqlOutcome(None, str(exc).strip().splitlines()[0])


def register_star_views(spark: SparkSession, tables_dir: str, query: str | None = None) -> None:
    """Expose the all-site loaded star as views: loaded_stars.character_info and .dims hold all sites,
    loaded_<schema>.<table> one site's part. With a query, only schemas that it names are made."""
    base = tables_dir.rstrip("/")
    sources = {"character_info": f"parquet.`{base}/{LOADED_CHARACTER_INFO}.parquet`",
               "dims": f"parquet.`{base}/{LOADED_DIMS}.parquet`"}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ALL_SITES}")
    for name, source in sources.items():
        spark.sql(f"CREATE OR REPLACE VIEW {ALL_SITES}.{name} AS SELECT * FROM {source}")

    def register(r) -> None:
        schema, site, second = f"{LOADED_PREFIX}{r['schema_name']}", r["site"], r["second_dim"]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
        for dim in ("gender", second):
            spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{dim}_dim` AS "
                      f"SELECT CAST(member_id AS INT) AS {dim}_id, member AS {dim} FROM {ALL_SITES}.dims "
                      f"WHERE site = '{site}' AND dim = '{dim}'")
        spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`character_info` AS "
                  f"SELECT character_id, name, gender_id, {second}_id, release_date FROM {ALL_SITES}.character_info "
                  f"WHERE site = '{site}'")

    rows = site_catalog(spark, tables_dir).select("site", "schema_name", "second_dim").collect()
    run_concurrently([lambda r=r: register(r) for r in rows if query is None or r["schema_name"].lower() in query.lower()])


# The canned total: characters of every site in one scan.
CHARACTERS_PER_SITE_SQL = f"SELECT site, COUNT(*) AS character_number FROM {ALL_SITES}.character_info GROUP BY site"


def run_user_sql(spark: SparkSession, tables_dir: str, query: str = CHARACTERS_PER_SITE_SQL) -> DataFrame:
    """Run SQL over the loaded stars (by default the canned total per site); errors raise."""
    register_star_views(spark, tables_dir, query)
    outcome = run_sql(spark, query)
    if outcome.error is not None:
        raise ValueError(outcome.error)
    return outcome.result
