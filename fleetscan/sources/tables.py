"""Reading and writing warehouse tables.

Tables are Parquet. A warehouse folder either holds one ``<name>.parquet`` entry
per table, or it has a ``versions`` folder. The newest file there lists the
Parquet folders that make up each table. A job writes its rows to new folders and
publishes such a list last. So a write that stops halfway is never read, all
tables of one job change together, and rows are added to a large table without
writing it again.

Readers always apply the declared schema and refuse files whose column types
differ, so a drifted writer fails loudly instead of being cast.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscan.sources import schemas


class SchemaMismatchError(TypeError):
    """A stored file's columns do not match the declared schema."""


def table_path(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name}: missing")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name}: stored {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError(f"{where}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the footer types.

    The footers of all files are read for the check, by Spark tasks, so one
    drifted file among many is found; the scan itself applies the declared schema,
    so column pruning and filter pushdown work as usual.
    """
    try:
        found = spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatchError(f"{path}: its files store a column with different types") from error
    check_schema(found, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def published_parts(spark: SparkSession, warehouse_dir: str) -> dict[str, list[str]]:
    """The folders of each table in the newest version; empty if none was ever published."""
    try:
        versions = (spark.read.schema("version long, tables map<string, array<string>>")
                    .json(f"{warehouse_dir.rstrip('/')}/versions"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    newest = versions.orderBy(F.desc("version")).first()
    return newest["tables"] if newest else {}


def table_parts(spark: SparkSession, warehouse_dir: str) -> dict[str, list[str]]:
    """The folders of every table that the warehouse may hold, published or not."""
    plain = {name: [table_path(warehouse_dir, name)] for name in schemas.TABLES}
    return plain | published_parts(spark, warehouse_dir)


def publish(spark: SparkSession, warehouse_dir: str, parts: dict[str, list[str]]) -> None:
    """Make ``parts`` the newest version of the warehouse, in one file that appears at once.

    Versions are numbered by time. One job at a time may publish to a warehouse.
    """
    listing = spark.createDataFrame([(parts,)], "tables map<string, array<string>>").coalesce(1)
    listing.write.json(f"{warehouse_dir.rstrip('/')}/versions/version={time.time_ns()}")


def new_part(warehouse_dir: str, name: str) -> str:
    """A folder, not used before, for rows of table ``name``."""
    return f"{warehouse_dir.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def read_parts(spark: SparkSession, paths: list[str], name: str) -> DataFrame:
    """Read the folders of table ``name`` with its declared schema.

    Those made by ``new_part`` were written with it, so only files from elsewhere
    are checked.
    """
    schema = schemas.TABLES[name]
    own = [path for path in paths if not path.endswith(".parquet")]
    frames = [read_parquet(spark, path, schema) for path in paths if path not in own]
    if own:
        frames.append(spark.read.schema(schema).parquet(*own))
    return reduce(DataFrame.unionByName, frames)


def read_tables(spark: SparkSession, warehouse_dir: str, *names: str) -> list[DataFrame]:
    """Read stored tables, all in the same version."""
    parts = table_parts(spark, warehouse_dir)
    return [read_parts(spark, parts[name], name) for name in names]


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` to a new location and return the rows read back from it.

    An existing location is refused, so a job can't overwrite what it still reads.
    """
    schema = schema or df.schema
    df.select(*schema.fieldNames()).write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def replace_table(df: DataFrame, source_dir: str, warehouse_dir: str, name: str) -> DataFrame:
    """Publish ``df`` as table ``name`` in ``warehouse_dir``, beside the other tables of ``source_dir``.

    Returns the rows as read back. The two folders may be the same.
    """
    spark, path = df.sparkSession, new_part(warehouse_dir, name)
    write_table(df, path, schemas.TABLES[name])
    publish(spark, warehouse_dir, table_parts(spark, source_dir) | {name: [path]})
    return read_tables(spark, warehouse_dir, name)[0]
