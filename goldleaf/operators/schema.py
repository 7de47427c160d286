"""Schema evolution and casting rules for appended and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaRefused(ValueError):
    """A batch removes or retypes a column of the table it is added to."""


def check_evolution(old: T.StructType, new: T.StructType) -> None:
    """An added nullable column is compatible; a removed or retyped one is refused."""
    new_fields = {f.name: f for f in new.fields}
    old_fields = {f.name: f for f in old.fields}
    for f in old.fields:
        if f.name not in new_fields:
            raise SchemaRefused(f"column {f.name} is missing from the new batch")
        if new_fields[f.name].dataType != f.dataType:
            raise SchemaRefused(f"column {f.name} changes type from {f.dataType.simpleString()} "
                                f"to {new_fields[f.name].dataType.simpleString()}")
    for f in new.fields:
        if f.name not in old_fields and not f.nullable:
            raise SchemaRefused(f"added column {f.name} must be nullable")


def evolve_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine batches across an added optional column; old rows get null."""
    check_evolution(old.schema, new.schema)
    return old.unionByName(new, allowMissingColumns=True)


def cast_columns(df: DataFrame, types: dict[str, str], rename: dict[str, str] | None = None,
                 keep_rest: bool = False) -> DataFrame:
    """Select (or keep) columns cast with ``try_cast``; optionally renamed."""
    rename = rename or {}
    cast = [F.col(c).try_cast(t).alias(rename.get(c, c)) for c, t in types.items()]
    rest = [F.col(c) for c in df.columns if c not in types] if keep_rest else []
    return df.select(*cast, *rest)
