"""Tables in the SQL catalog: namespaces, outside tables, overwrites, staging, partitions and listings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Tables and namespaces created through these helpers in this process, per application; only
# these may be dropped here, so the helpers never remove data they did not make.
_CREATED: set[tuple[str, str]] = set()


def _remember(spark: SparkSession, name: str) -> None:
    _CREATED.add((spark.sparkContext.applicationId, name.lower()))


def _made_here(spark: SparkSession, name: str) -> bool:
    return (spark.sparkContext.applicationId, name.lower()) in _CREATED


def _q(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def _lit(v) -> str:
    return "NULL" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a namespace (database), optionally at a location on shared storage."""
    loc = f" LOCATION {_lit(location)}" if location else ""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE NAMESPACE {_q(name)}{loc}")
        _remember(spark, name)
    return name


def fresh_namespace(spark: SparkSession, prefix: str, location_root: str) -> str:
    """A new namespace with a unique name, stored under ``location_root``."""
    name = f"{prefix}_{uuid.uuid4().hex[:10]}"
    return create_namespace(spark, name, f"{location_root.rstrip('/')}/{name}")


def drop_namespace(spark: SparkSession, name: str, cascade: bool = True) -> None:
    """Drop a namespace created by ``create_namespace`` in this application (with its tables)."""
    if not _made_here(spark, name):
        raise ValueError(f"namespace {name} was not created here; not dropping it")
    spark.sql(f"DROP NAMESPACE IF EXISTS {_q(name)}{' CASCADE' if cascade else ''}")


def external_table(spark: SparkSession, name: str, provider: str, path: str,
                   options: dict | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Register an outside table, replacing any older mapping of ``name``, and return it.

    Only an outside (external) mapping is replaced: dropping it leaves its data
    in place. A managed table or view of that name is an error, so its data is
    never removed.
    """
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if existing.tableType != "EXTERNAL":
            raise ValueError(f"{name} exists as a {existing.tableType.lower()} table; not replacing it")
        spark.sql(f"DROP TABLE {_q(name)}")
    spark.catalog.createTable(name, path=path, source=provider, schema=schema, **(options or {}))
    return spark.table(name)


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str, args: dict | None = None) -> DataFrame:
    """Name ``df`` as a temporary view and run ``query`` (with bound ``args``) over it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query, args=args) if args else spark.sql(query)


def create_table(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None,
                 provider: str = "parquet") -> None:
    """Create a managed table from ``df`` (error if it exists)."""
    w = df.write.format(provider).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    _remember(spark, name)


def table_insert_values(spark: SparkSession, name: str, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a managed Parquet table ``name`` (if missing) and append literal rows in one insert."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {_q(name)} ({schema}) USING parquet")
        _remember(spark, name)
    target = spark.table(name).schema
    spark.createDataFrame(rows, target).write.insertInto(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows a table or view of this (optionally qualified) name."""
    return spark.catalog.tableExists(name)


def table_overwrite(spark: SparkSession, df: DataFrame, name: str, files: int | None = None) -> DataFrame:
    """Replace every row of an existing table with ``df`` (by position) and read it back.

    ``files`` spreads the write over that many files so the read back runs in parallel.
    """
    out = df.repartition(files) if files else df
    out.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_table_as(spark: SparkSession, stage: str, query: str, target: str) -> DataFrame:
    """Stage a query result as a table, overwrite ``target`` from it, drop the stage, return the target.

    Parquet tables cannot be overwritten from a query that reads them, hence the
    stage. The stage must not exist yet; only the stage made here is dropped.
    """
    spark.sql(f"CREATE TABLE {_q(stage)} USING parquet AS {query}")
    spark.sql(f"INSERT OVERWRITE TABLE {_q(target)} SELECT * FROM {_q(stage)}")
    spark.sql(f"DROP TABLE {_q(stage)}")
    spark.catalog.refreshTable(target)
    return spark.table(target)


def partition_exists(spark: SparkSession, table: str, spec: dict) -> bool:
    """Whether the named partition exists (the catalog lists only that partition)."""
    part = ", ".join(f"{_q(k)} = {_lit(v)}" for k, v in spec.items())
    return bool(spark.sql(f"SHOW PARTITIONS {_q(table)} PARTITION ({part})").take(1))


def partition_overwrite(spark: SparkSession, df: DataFrame, table: str, spec: dict, create: bool = True) -> DataFrame:
    """Replace one named (static) partition with ``df``'s rows, by position; other partitions stay.

    Empty input leaves the partition empty. With ``create`` false a missing
    partition is an error.
    """
    if not create and not partition_exists(spark, table, spec):
        raise ValueError(f"partition {spec} of {table} does not exist")
    view = f"_rows_{uuid.uuid4().hex[:10]}"
    df.createOrReplaceTempView(view)
    part = ", ".join(f"{_q(k)} = {_lit(v)}" for k, v in spec.items())
    spark.sql(f"INSERT OVERWRITE TABLE {_q(table)} PARTITION ({part}) SELECT * FROM {_q(view)}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def partition_scan(spark: SparkSession, table: str, spec: dict | None, ordinals: list[int],
                   bytes_ordinals: list[int] | None = None, names: dict[int, str] | None = None) -> DataFrame:
    """Read one partition (or the whole table), choosing columns by position, some as raw bytes."""
    df = spark.table(table)
    if spec:
        for k, v in spec.items():
            df = df.where(F.col(k) == F.lit(v))
    cols = df.columns
    out = []
    for i in ordinals:
        c = F.col(cols[i])
        if bytes_ordinals and i in bytes_ordinals:
            c = c.cast("binary")
        out.append(c.alias((names or {}).get(i, cols[i])))
    return df.select(*out)


def truncate_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"TRUNCATE TABLE {_q(name)}")


def add_columns(spark: SparkSession, name: str, columns: dict[str, str]) -> None:
    cols = ", ".join(f"{_q(c)} {t}" for c, t in columns.items())
    spark.sql(f"ALTER TABLE {_q(name)} ADD COLUMNS ({cols})")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table created through these helpers in this application, or any outside mapping
    (which leaves its data in place); other tables are refused."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL" and not _made_here(spark, name):
        raise ValueError(f"{name} was not created here; not dropping it")
    spark.sql(f"DROP TABLE {_q(name)}")


def catalog_columns(spark: SparkSession, namespace: str, pattern: str = "*") -> DataFrame:
    """One row per column of the namespace's tables: table_name, column_name, ordinal, data_type.

    Temporary views are left out. This reads catalog metadata only.
    """
    rows = []
    for t in spark.catalog.listTables(namespace, pattern):
        if t.isTemporary or t.tableType == "TEMPORARY":
            continue
        schema = spark.table(f"{_q(namespace)}.{_q(t.name)}").schema
        for i, f in enumerate(schema.fields):
            if f.name is not None:
                rows.append((t.name, f.name, i, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, data_type string")
