"""Typed scans of the forum tables.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files).  Reads use the declared schema from :mod:`agora.schemas`; a file
whose columns are missing or typed differently is refused instead of being read
as nulls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agora.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Compare the stored schema (file footers only) with the declared one."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(
    spark: SparkSession, root: str, name: str, *, verify: bool = False
) -> DataFrame:
    """Scan one forum table with its declared schema."""
    schema = TABLES[name]
    path = table_path(root, name)
    if verify:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def load_report(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """Read each table with its declared schema (refusing mismatches) and report
    ``table_name, rows``; repeated rows are counted."""
    counts = [
        read_table(spark, root, name, verify=True)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)
