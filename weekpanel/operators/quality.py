"""Declarative quality rules and the all-or-nothing load gate.

A rule is (column, check, predicate of failure). Every rule is evaluated in the same
pass: failure cases come from one ``explode`` of a per-row array, and the gate's
counts from one aggregation, so the work does not grow with the number of rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekpanel.functions import as_text, missing
from weekpanel.schemas import STATES, STATION_PRODUCTS, UNITS


@dataclass(frozen=True)
class Rule:
    column: str
    check: str  # 'not_null', 'in_set' or 'greater_than_0'
    values: tuple[str, ...] = ()

    def fails(self, dtype: T.DataType) -> Column:
        """True where the row breaks the rule. A missing value fails only not_null."""
        c = F.col(self.column)
        gone = missing(c, dtype)
        if self.check == "not_null":
            return gone
        if self.check == "in_set":
            return ~gone & ~c.isin(list(self.values))
        if self.check == "greater_than_0":
            return ~gone & ~(c > F.lit(0))
        raise ValueError(f"unknown check {self.check!r}")


def price_rules(states: Sequence[str] = STATES) -> list[Rule]:
    """The nine rules of the weekly load gate, in report order."""
    return [
        Rule("unidade_de_medida", "not_null"),
        Rule("produto", "not_null"),
        Rule("estado", "not_null"),
        Rule("data_inicial", "not_null"),
        Rule("preco_medio_revenda", "not_null"),
        Rule("unidade_de_medida", "in_set", tuple(UNITS)),
        Rule("produto", "in_set", tuple(STATION_PRODUCTS)),
        Rule("estado", "in_set", tuple(states)),
        Rule("preco_medio_revenda", "greater_than_0"),
    ]


# Columns and Spark types the gate requires; other columns are allowed.
REQUIRED_TYPES: Mapping[str, str] = {
    "unidade_de_medida": "string",
    "produto": "string",
    "estado": "string",
    "data_inicial": "timestamp_ntz",
    "preco_medio_revenda": "double",
}


def _dtypes(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def schema_check(spark: SparkSession, df: DataFrame, required: Mapping[str, str] = REQUIRED_TYPES) -> DataFrame:
    """One row per required column: expected type, found type (NULL if absent), ok.

    Inspects the schema only and starts no job. Names match exactly; no coercion.
    """
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(c, t, found.get(c), found.get(c) == t) for c, t in required.items()]
    schema = "coluna string, esperado string, encontrado string, ok boolean"
    return spark.createDataFrame(rows, schema)


def schema_ok(df: DataFrame, required: Mapping[str, str] = REQUIRED_TYPES) -> bool:
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return all(found.get(c) == t for c, t in required.items())


def failure_cases(df: DataFrame, rules: Sequence[Rule], ids: Sequence[str] = ("file_id", "sheet_row")) -> DataFrame:
    """Every (row, failed rule) pair: ids, coluna, regra, valor (the value as text, NULL if missing).

    Narrow: each row builds an array of its failures and explodes it, so there is no
    shuffle and a hot key costs no more than any other.
    """
    types = _dtypes(df)
    cases = [
        F.when(
            r.fails(types[r.column]),
            F.struct(
                F.lit(r.column).alias("coluna"),
                F.lit(r.check).alias("regra"),
                F.when(~missing(r.column, types[r.column]), as_text(r.column)).alias("valor"),
            ),
        )
        for r in rules
    ]
    return df.select(*ids, F.explode(F.array_compact(F.array(*cases))).alias("f")).select(
        *ids, "f.coluna", "f.regra", "f.valor"
    )


def any_failure(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """True where a row breaks at least one rule."""
    types = _dtypes(df)
    return reduce(lambda a, b: a | b, [r.fails(types[r.column]) for r in rules])


def failure_count(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Number of rules a row breaks, as a per-row expression."""
    types = _dtypes(df)
    return sum((r.fails(types[r.column]).cast("bigint") for r in rules), F.lit(0).cast("bigint"))


def validation_summary(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, zero counts included: coluna, regra, falhas, linhas, passa.

    A single aggregation computes every count.
    """
    types = _dtypes(df)
    counts = df.agg(
        F.count(F.lit(1)).alias("linhas"),
        *[F.count_if(r.fails(types[r.column])).alias(f"r{i}") for i, r in enumerate(rules)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r.column).alias("coluna"),
                F.lit(r.check).alias("regra"),
                F.col(f"r{i}").alias("falhas"),
                F.col("linhas"),
                (F.col(f"r{i}") == 0).alias("passa"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(rows))


class ValidationError(Exception):
    """The gate rejected a batch; ``summary`` holds the failing rule counts."""

    def __init__(self, summary: list[tuple[str, str, int]]):
        self.summary = summary
        text = ", ".join(f"{c} {r}: {n}" for c, r, n in summary)
        super().__init__(f"batch rejected by the quality gate ({text})")


def validate(df: DataFrame, rules: Sequence[Rule], required: Mapping[str, str] = REQUIRED_TYPES) -> DataFrame:
    """All-or-nothing gate: raises ValidationError on any failure, else returns ``df`` unchanged.

    The schema is checked without a job; the rules with one aggregation.
    """
    if not schema_ok(df, required):
        found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        bad = [(c, "schema", 1) for c, t in required.items() if found.get(c) != t]
        raise ValidationError(bad)
    failing = [(r.coluna, r.regra, r.falhas) for r in validation_summary(df, rules).collect() if r.falhas]
    if failing:
        raise ValidationError(failing)
    return df


def failures_by_file(failures: DataFrame, files: DataFrame) -> DataFrame:
    """Failures grouped per (file_id, coluna, regra) with the file's name and the smallest value.

    Partial aggregation combines per map task; the register of files is joined last,
    after the rows have shrunk to one per file and rule.
    """
    grouped = failures.groupBy("file_id", "coluna", "regra").agg(
        F.count(F.lit(1)).alias("falhas"), F.min("valor").alias("exemplo")
    )
    return grouped.join(files.select("file_id", "file_name"), "file_id", "left").select(
        "file_id", "file_name", "coluna", "regra", "falhas", "exemplo"
    )


def gate_each_file(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """The gate applied to each file on its own: (lines of passing files, failures of rejected ones).

    The set of failing files is a small aggregate; an anti join removes their lines.
    A whole file is never gathered in one task.
    """
    failures = failure_cases(df, rules)
    rejected = failures.select("file_id").distinct()
    # One number for each rejected file. Without the hint, Spark judges it by the size of all lines.
    passed = df.join(F.broadcast(rejected), "file_id", "left_anti").select(*df.columns)
    return passed, failures
