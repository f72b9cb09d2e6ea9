"""Ad-hoc, read-only Spark SQL queries over a release."""

import re
from collections.abc import Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from larder.search.index import FOOD_INDEX, NUTRIENT_INDEX
from larder.search.table_functions import register_search_function
from larder.sources.release import Release

FOOD_PREVIEW = "SELECT * FROM foods ORDER BY id LIMIT 10"
VITAMINS_IN_CHICKEN = """
    SELECT food_id, name_zh, nutrient_id, nutrients.name AS nutrient_name, value_per_100g, unit
    FROM search_foods('Chicken') JOIN foods USING (id)
    JOIN food_nutrients ON food_id = foods.id
    JOIN nutrients ON nutrient_id = nutrients.id
    WHERE nutrient_id IN (SELECT id FROM search_nutrients('維生素'))
"""
SEARCH_FUNCTIONS = {"search_foods": FOOD_INDEX, "search_nutrients": NUTRIENT_INDEX}

_REFLECTION = {"reflect", "try_reflect", "java_method"}
_FINAL_SEMICOLON = re.compile(
    r";(?=(?:[\s;]|--[^\n]*(?:\n|\Z)|/\*(?:(?!\*/).)*\*/)*\Z)", re.DOTALL
)


class ForbiddenQueryError(ValueError):
    """Raised when a query could execute code or access files outside the release."""


def run_sql(
    release: Release,
    sql: str,
    parameters: Mapping[str, object] | None = None,
    indexes: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run one query against the five tables, which are registered as temporary views under their own names.

    With ``indexes``, the query may also call the table-valued functions ``search_foods(phrase)`` and
    ``search_nutrients(phrase)``, which return the ``id`` of each match. ``parameters`` binds ``:name`` markers.

    A blank query raises ``ValueError``. An invalid query, or any statement that is not a query, raises Spark's
    ``AnalysisException``. Scripts, reflection, file paths and dynamic identifiers raise ``ForbiddenQueryError``.
    All of these are raised before execution.
    """
    if not sql.replace(";", "").strip():
        raise ValueError("the query is blank")
    spark = release.spark
    query, plan = _parse(spark, sql.strip())
    called_functions = set()
    for node_type, node in _walk_plan(spark, plan):
        _raise_if_unsafe(node_type, node)
        if node_type == "UnresolvedTableValuedFunction":
            called_functions.add(node.name().last().lower())
    for function in called_functions & SEARCH_FUNCTIONS.keys():
        if SEARCH_FUNCTIONS[function] not in (indexes or {}):
            raise ValueError(
                f"{function} needs the index {SEARCH_FUNCTIONS[function]}, which is missing or stale"
            )
        register_search_function(function, indexes[SEARCH_FUNCTIONS[function]])
    for name, table in release.tables().items():
        table.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))


def _parse(spark: SparkSession, sql: str) -> tuple[str, JavaObject]:
    """Return the query without its trailing semicolon, and its parsed plan.

    Only Spark's parser can distinguish a trailing semicolon from one inside a literal.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    for semicolon in _FINAL_SEMICOLON.finditer(sql):
        try:
            return sql[: semicolon.start()], parser.parseQuery(sql[: semicolon.start()])
        except ParseException:
            continue
    return sql, parser.parseQuery(sql)


def _walk_plan(
    spark: SparkSession, plan: JavaObject
) -> Iterator[tuple[str, JavaObject]]:
    """Yield each plan and expression node with its type, traversing all fields to cover subqueries and named windows."""
    product_class, iterable_class = map(
        spark._jvm.java.lang.Class.forName,
        ("scala.Product", "scala.collection.Iterable"),
    )
    stack = [plan]
    while stack:
        node = stack.pop()
        if iterable_class.isInstance(node):
            children = node.iterator()
        elif product_class.isInstance(node):
            yield node.productPrefix(), node
            children = node.productIterator()
        else:
            continue
        while children.hasNext():
            if isinstance(child := children.next(), JavaObject):
                stack.append(child)


def _raise_if_unsafe(node_type: str, node: JavaObject) -> None:
    if node_type == "ScriptTransformation":
        raise ForbiddenQueryError("a query may not run scripts")
    if (
        node_type == "UnresolvedFunction"
        and node.nameParts().last().lower() in _REFLECTION
    ):
        raise ForbiddenQueryError("a query may not call Java methods")
    if node_type == "UnresolvedRelation" and node.multipartIdentifier().size() > 1:
        raise ForbiddenQueryError(f"{node.name()} is not a table of the release")
    if node_type.endswith("WithUnresolvedIdentifier"):
        raise ForbiddenQueryError("a query may not compute names with IDENTIFIER")
