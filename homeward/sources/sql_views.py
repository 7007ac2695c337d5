"""SQL access to the warehouse: each published table is exposed as a view with the same name."""

from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from homeward.errors import InputError
from homeward.sources.warehouse import Version, Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Create or replace session catalog views, such as ``mart.dim_breed``, over the currently published tables."""
    spark = warehouse.spark
    for name, version in warehouse.published().items():
        if version.format == "parquet":
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.partition('.')[0]}")
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {_build_select_sql(version)}")


def run_sql(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a query over the published tables. Pass the result to ``Warehouse.replace`` to save it as a table."""
    register_views(warehouse)
    try:
        return warehouse.spark.sql(query)
    except AnalysisException as error:
        raise InputError(str(error).strip().splitlines()[0]) from error


def _build_select_sql(version: Version) -> str:
    fields = StructType.fromJson(version.schema).fields
    if not version.paths or version.row_count == 0:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in fields
        )
        return f"SELECT {null_columns} WHERE false"

    paths_by_root: dict[str, list[str]] = {}
    for uri in map(urlsplit, version.paths):
        paths_by_root.setdefault(f"{uri.scheme}://{uri.netloc}/", []).append(
            uri.path.lstrip("/")
        )
    locations = (
        root + (f"{{{','.join(paths)}}}" if paths[1:] else paths[0])
        for root, paths in paths_by_root.items()
    )
    columns = ", ".join(f"`{field.name}`" for field in fields)
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.`{location}` WITH (recursiveFileLookup = 'true')"
        for location in locations
    )
