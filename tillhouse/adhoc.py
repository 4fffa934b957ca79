"""Run ad hoc SQL against a workspace's tables, using qualified or unqualified table names."""

import math
import re
from collections.abc import Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import ALL_DAYS, DAY_US, Period
from tillhouse.schemas import TableSpec
from tillhouse.workspace import Workspace

_STRING_OR_COMMENT = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/"""
_TODAY = r"\b(?:current_date\b(?:\s*\(\s*\))?|curdate\s*\(\s*\))"
_NOW = r"\b(?:current_timestamp|now|localtimestamp|unix_timestamp)\b"

# Inclusive lower and upper bounds on the epoch days that a predicate can match.
_Bounds = tuple[float, float]
_UNBOUNDED = (-math.inf, math.inf)


def run_sql(
    spark: SparkSession,
    workspace: Workspace,
    query: str,
    parameters: Mapping[str, object] | None = None,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Run a SQL query with its tables filtered to `period` and `as_of` as the current date.

    Parquet tables use a hidden partition column, so Spark can't prune partitions from a predicate
    on the event time. The query is therefore optimised once to extract each scan's time bounds,
    then planned again over views restricted to those days.
    """
    query = _replace_in_code(_TODAY, f"DATE'{workspace.as_of}'", query)
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    tables = [
        spec
        for spec in workspace.readable_tables
        if _occurs_in_code(rf"\b{spec.name}\b", query)
    ]
    for spec in tables:
        qualified_pattern = rf"(?<![\w.`])`?{spec.namespace}`?\s*\.\s*`?{spec.name}\b`?"
        query = _replace_in_code(
            qualified_pattern, f"{global_temp_db}.{spec.name}", query
        )

    def run_with_views(periods: Mapping[TableSpec, Period]) -> DataFrame:
        for spec, days in periods.items():
            df = workspace.read(spec, days)
            df.createOrReplaceTempView(spec.name)
            df.createOrReplaceGlobalTempView(spec.name)
        return spark.sql(query, args=dict(parameters or {}))

    result_df = run_with_views(dict.fromkeys(tables, period))
    pruned_periods = {}
    for spec in filter(workspace.hides_its_days, tables):
        scan_bounds = list(
            _extract_scan_bounds(result_df._jdf.queryExecution().optimizedPlan(), spec)
        )
        lower, upper = _union_bounds(scan_bounds) if scan_bounds else _UNBOUNDED
        # The query may run long after planning, so drop the upper bound if it uses the current time.
        days = period.within_day_numbers(
            lower, math.inf if _occurs_in_code(_NOW, query) else upper
        )
        if days != period:
            pruned_periods[spec] = days
    return run_with_views(pruned_periods) if pruned_periods else result_df


def _replace_in_code(pattern: str, replacement: str, query: str) -> str:
    regex = re.compile(f"({_STRING_OR_COMMENT})|{pattern}", re.IGNORECASE | re.DOTALL)
    return regex.sub(lambda match: match[1] or replacement, query)


def _occurs_in_code(pattern: str, query: str) -> bool:
    return _replace_in_code(pattern, "", query) != query


def _extract_scan_bounds(
    plan: JavaObject, spec: TableSpec, predicate: JavaObject | None = None
) -> Iterator[_Bounds]:
    """Yield the day bounds of the filter on each scan of the table in an optimised plan."""
    node_name = plan.nodeName()
    if node_name == "LogicalRelation":
        table = plan.catalogTable()
        if table.isDefined() and table.get().identifier().table() == spec.name:
            yield (
                _extract_predicate_bounds(predicate, spec.day_column)
                if predicate
                else _UNBOUNDED
            )
    elif node_name == "InMemoryRelation":
        yield _UNBOUNDED
    for child in _seq_to_list(plan.children()):
        yield from _extract_scan_bounds(
            child, spec, plan.condition() if node_name == "Filter" else None
        )
    for subquery in _seq_to_list(plan.subqueries()):
        yield from _extract_scan_bounds(subquery, spec)


def _extract_predicate_bounds(predicate: JavaObject, column: str) -> _Bounds:
    """Extract day bounds from column-to-literal comparisons. Other predicates are unbounded."""
    node_name = predicate.nodeName()
    operands = _seq_to_list(predicate.children())
    if node_name in ("And", "Or"):
        operand_bounds = [
            _extract_predicate_bounds(operand, column) for operand in operands
        ]
        lowers, uppers = zip(*operand_bounds)
        return (
            (max(lowers), min(uppers))
            if node_name == "And"
            else _union_bounds(operand_bounds)
        )
    if node_name == "EqualTo" or node_name.startswith(("GreaterThan", "LessThan")):
        lesser, greater = (
            reversed(operands) if node_name.startswith("GreaterThan") else operands
        )
        lower = _literal_to_day(greater, column, lesser)
        upper = _literal_to_day(lesser, column, greater)
        if node_name == "EqualTo":
            lower = upper = upper if lower is None else lower
        return (
            -math.inf if lower is None else lower,
            math.inf if upper is None else upper,
        )
    return _UNBOUNDED


def _literal_to_day(
    attribute: JavaObject, column: str, literal: JavaObject
) -> int | None:
    is_column = (
        attribute.nodeName() == "AttributeReference"
        and attribute.name().lower() == column
    )
    micros = literal.value() if is_column and literal.nodeName() == "Literal" else None
    return None if micros is None else micros // DAY_US


def _union_bounds(bounds: list[_Bounds]) -> _Bounds:
    lowers, uppers = zip(*bounds)
    return min(lowers), max(uppers)


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
