"""DataFrame size metrics, used to choose between a cheap plan for small data and one that scales to any size."""

from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from homeward.runtime import materialize

MAX_BROADCAST_BYTES_SETTING = "spark.homeward.maxBroadcastBytes"
MAX_SINGLE_TASK_ROWS_SETTING = "spark.homeward.maxSingleTaskRows"
DEFAULT_LIMITS = {
    MAX_BROADCAST_BYTES_SETTING: 32 * 2**20,
    MAX_SINGLE_TASK_ROWS_SETTING: 100_000,
}

_BYTES_PER_VALUE = 16
# A broadcast table is collected, hashed and serialized on the driver, and that memory is not freed immediately.
_HEAP_PER_BROADCAST_BYTE = 64


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated in-memory size."""

    rows: DataFrame
    count: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        return can_broadcast(self.rows.sparkSession, self.size_bytes)

    @property
    def fits_one_task(self) -> bool:
        return self.count <= _limit(
            self.rows.sparkSession, MAX_SINGLE_TASK_ROWS_SETTING
        )

    def renamed(self, *columns: str) -> "Measured":
        """Return a copy with the columns renamed."""
        return Measured(self.rows.toDF(*columns), self.count, self.size_bytes)

    def join_side(self, *columns: str) -> DataFrame:
        """Select ``columns`` with a broadcast hint, or shuffle hash if too large, to avoid sorting the other side."""
        build_side = self.rows.select(*columns)
        return (
            broadcast(build_side)
            if self.fits_broadcast
            else build_side.hint("shuffle_hash")
        )


def materialize_with_size(df: DataFrame | Measured) -> Measured:
    """Materialize a DataFrame with a flat schema and measure its size in the same pass."""
    if isinstance(df, Measured):
        return df
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = " + ".join([f"{_BYTES_PER_VALUE * len(df.columns)}L", *length_exprs])
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, expr("count(*) AS count"), expr(f"sum({row_bytes}) AS bytes")
        )
    )
    metrics = observation.get
    return Measured(materialized_df, metrics["count"], metrics["bytes"] or 0)


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this in-memory size is within the broadcast threshold."""
    return size_bytes <= _limit(spark, MAX_BROADCAST_BYTES_SETTING)


def _limit(spark: SparkSession, config_key: str) -> int:
    default = DEFAULT_LIMITS[config_key]
    if config_key == MAX_BROADCAST_BYTES_SETTING:
        default = min(default, _get_max_heap_bytes(spark) // _HEAP_PER_BROADCAST_BYTE)
    return int(spark.conf.get(config_key, str(default)))


@lru_cache(maxsize=1)
def _get_max_heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.Runtime.getRuntime().maxMemory()
