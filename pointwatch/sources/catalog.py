"""Views over files: registration by file stem, listing and description."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pointwatch.sources.files import CSV_OPTIONS, JSON_OPTIONS, detect_format, file_stem, path_exists, read_path

REPORT_SCHEMA = "table_name string, path string, status string, table_type string"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_views(
    spark: SparkSession,
    paths: list[str],
    names: list[str] | None = None,
    schemas: dict[str, StructType] | StructType | None = None,
) -> DataFrame:
    """Create or replace one temporary view per path, named by its file stem.

    The reader is chosen by the final suffix.  Missing paths and unknown
    suffixes are reported with status 'missing' or 'unknown_format' and create
    no view.  `schemas` may map view names to declared schemas.  Returns the
    report (table_name, path, status, table_type).
    """
    if names is not None and len(names) != len(paths):
        raise ValueError(f"{len(paths)} paths but {len(names)} names")
    report = []
    for i, path in enumerate(paths):
        name = names[i] if names is not None else file_stem(path)
        fmt = detect_format(path)
        if fmt is None:
            report.append(Row(table_name=name, path=path, status="unknown_format", table_type=None))
            continue
        if not path_exists(spark, path):
            report.append(Row(table_name=name, path=path, status="missing", table_type=None))
            continue
        schema = schemas.get(name) if isinstance(schemas, dict) else schemas
        read_path(spark, path, schema, fmt).createOrReplaceTempView(quote_name(name))
        report.append(Row(table_name=name, path=path, status="registered", table_type="VIEW"))
    return spark.createDataFrame(report, REPORT_SCHEMA)


PATTERN_OPTIONS = {
    "parquet": {},
    "csv": CSV_OPTIONS | {"multiLine": "true", "enforceSchema": "false"},
    "json": JSON_OPTIONS,
}


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_patterns(
    spark: SparkSession, patterns: dict[str, str], schemas: dict[str, StructType] | None = None
) -> DataFrame:
    """Name every file pattern in the catalog, for all sessions and for files still to come.

    Each name becomes a catalog view that lists its files again on every use.  It lives as
    long as the catalog: beyond the application with a metastore, else until it ends.
    Registering a name again replaces its earlier meaning; a pattern that matches no file
    gives no table and is reported as 'no_files'.  A table of that name, which holds data
    of its own, is never replaced: Spark raises an error, as it does for names with other
    characters than letters, digits and _.  `schemas` gives columns their
    types; without it, CSV columns are text.  Returns (table_name, pattern, status).
    """
    report = []
    for name, pattern in patterns.items():
        fmt = detect_format(pattern)
        if fmt is None:
            raise ValueError(f"{pattern} does not end in the suffix of a known format")
        if not path_exists(spark, pattern):
            spark.sql(f"DROP VIEW IF EXISTS {quote_name(name)}")
            report.append(Row(table_name=name, pattern=pattern, status="no_files"))
            continue
        schema = (schemas or {}).get(name)
        columns = "*" if schema is None else ", ".join(
            f"CAST({quote_name(f.name)} AS {f.dataType.simpleString()}) AS {quote_name(f.name)}" for f in schema.fields
        )
        options = ", ".join(f"{_sql_text(k)} = {_sql_text(v)}" for k, v in PATTERN_OPTIONS[fmt].items())
        source = f"{fmt}.{quote_name(pattern)}" + (f" WITH ({options})" if options else "")
        spark.sql(f"CREATE OR REPLACE VIEW {quote_name(name)} AS SELECT {columns} FROM {source}")
        report.append(Row(table_name=name, pattern=pattern, status="registered"))
    return spark.createDataFrame(report, "table_name string, pattern string, status string")


def list_tables(spark: SparkSession, names: list[str] | None = None) -> DataFrame:
    """(table_name, table_type) of the session's tables, optionally only those named.

    Temporary views are reported as 'VIEW'.
    """
    rows = []
    wanted = None if names is None else set(names)
    for t in spark.catalog.listTables():
        if wanted is not None and t.name not in wanted:
            continue
        kind = "VIEW" if t.tableType in ("TEMPORARY", "VIEW") else t.tableType
        rows.append(Row(table_name=t.name, table_type=kind))
    return spark.createDataFrame(rows, "table_name string, table_type string")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """(position, column_name, data_type) in table order, with Spark's simple type names."""
    fields = spark.table(quote_name(name)).schema.fields
    rows = [Row(position=i + 1, column_name=f.name, data_type=f.dataType.simpleString())
            for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a SQL statement over the registered views (Spark SQL dialect)."""
    return spark.sql(text, args=args) if args else spark.sql(text)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def preview(df: DataFrame, n: int = 200) -> DataFrame:
    """Any n rows with all columns."""
    return df.limit(n)
