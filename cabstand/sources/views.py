"""Catalog views that expose only a table's active data directories to Spark SQL."""

import re
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def resolve_view_name(spark: SparkSession, name: str, location: str) -> str:
    """Return the database-qualified name. Raise if it is used by anything other than the table at `location`."""
    if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
        raise ValueError(f"{name!r} is neither a table name nor a path")
    parts = name.split(".") if "." in name else [spark.catalog.currentDatabase(), name]
    _require_name_available(spark, ".".join(parts), location)
    return ".".join(parts)


def create_or_replace_view(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    folders: Sequence[str],
) -> None:
    """Create or replace the view `name` over the given data directories of the table at `location`."""
    _require_name_available(spark, name, location)
    if folders:
        path_glob = (
            re.sub(r"[][{}*?\\]", r"\\\g<0>", location) + "/{" + ",".join(folders) + "}"
        )
        query = f"SELECT {', '.join(map(_quote_identifier, schema.names))} FROM parquet.{_quote_identifier(path_glob)}"
    else:
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
            for field in schema
        )
        query = f"SELECT {', '.join(null_columns)} WHERE false"
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT '{_description(location)}' AS {query}"
    )


def _require_name_available(spark: SparkSession, name: str, location: str) -> None:
    if spark.catalog.tableExists(name) and spark.catalog.getTable(
        name
    ).description != _description(location):
        raise FileExistsError(
            f"the catalog already has a {name} that is not the table at {location}"
        )


def _description(location: str) -> str:
    return f"The live rows of {quote(location, safe=':/')}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
