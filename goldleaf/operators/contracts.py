"""Row-level checks of a table against a declared contract.

A contract is a JSON-Schema-like dict, loaded from configuration:
``required`` (field names), ``properties`` (per field: ``type``, ``minimum``,
``maximum``, ``pattern``, ``format``, ``enum``, ``items``), optional
``additionalProperties`` (False closes the record), and ``dependent``
(field -> condition under which it must be non-blank) and ``cross`` rules
(name -> (field, condition that must hold)).  Every check becomes a Spark
expression; one pass emits one row per failing (row, field, keyword).  A
null value fails only ``required``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.parse import ISO_DATE_TEXT

# Shapes of string formats the contracts use.
FORMAT_PATTERNS = {
    "date": ISO_DATE_TEXT,
    "ipv4": r"^(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(\.(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}$",
    "email": r"^[^@\s]+@[^@\s]+\.[^@\s]+$",
}


def _format_ok(c: Column, fmt: str) -> Column:
    ok = c.rlike(FORMAT_PATTERNS[fmt])
    if fmt == "date":
        ok = ok & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return ok


def failure_checks(df: DataFrame, contract: dict) -> list[tuple[str, str, Column]]:
    """(field, keyword, failed) triples; ``failed`` is true only on a breach."""
    checks: list[tuple[str, str, Column]] = []
    props = contract.get("properties", {})
    for name in contract.get("required", []):
        checks.append((name, "required", F.col(name).isNull() if name in df.columns else F.lit(True)))
    for name, spec in props.items():
        if name not in df.columns:
            continue
        c = F.col(name)
        if "pattern" in spec:
            checks.append((name, "pattern", c.isNotNull() & ~c.rlike(spec["pattern"])))
        if "format" in spec:
            checks.append((name, "format", c.isNotNull() & ~_format_ok(c, spec["format"])))
        if "enum" in spec:
            checks.append((name, "enum", c.isNotNull() & ~c.isin(spec["enum"])))
        if "minimum" in spec:
            checks.append((name, "minimum", c.isNotNull() & (c < spec["minimum"])))
        if "maximum" in spec:
            checks.append((name, "maximum", c.isNotNull() & (c > spec["maximum"])))
        if spec.get("items") == "non_empty_text":
            checks.append((name, "items", c.isNotNull() & F.exists(c, lambda x: x.isNull() | (x == ""))))
    if contract.get("additionalProperties") is False:
        for extra in [n for n in df.columns if n not in props and n not in contract.get("ignore", [])]:
            checks.append((extra, "additionalProperties", F.lit(True)))
    for name, when in contract.get("dependent", {}).items():
        c = F.col(name)
        checks.append((name, "dependent", when & (c.isNull() | (F.trim(c) == ""))))
    for field, cond in contract.get("cross", {}).values():
        checks.append((field, "cross", F.coalesce(~cond, F.lit(False))))
    return checks


def contract_violations(df: DataFrame, contract: dict, id_columns: list[str]) -> DataFrame:
    """One row per failing (row ids, field, keyword), from a single pass."""
    checks = failure_checks(df, contract)
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(field).alias("field"), F.lit(kw).alias("keyword")))
        for field, kw, cond in checks]))
    return df.select(*id_columns, F.explode(failed).alias("f")).select(*id_columns, "f.field", "f.keyword")


def conform_to_contract(df: DataFrame, contract: dict) -> DataFrame:
    """Exactly the contract's fields, in its order: numbers as double, dates
    (``format: date``) as ``yyyy-MM-dd`` text, other strings as text."""
    cols = []
    for name, spec in contract["properties"].items():
        c = F.col(name)
        if spec.get("type") == "number":
            c = c.cast("double")
        elif spec.get("format") == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif spec.get("type") == "string":
            c = c.cast("string")
        cols.append(c.alias(name))
    return df.select(*cols)
