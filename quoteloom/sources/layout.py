"""Table partitioning, so that an update rewrites only the affected partitions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from quoteloom.functions.times import utc_day, format_utc_hour


@dataclass(frozen=True, eq=False)
class PartitionSpec:
    """Hive-style partitioning into ``<name>=<value>`` folders. Nulls get their own partition."""

    name: str
    value: Column

    @property
    def _label(self) -> Column:
        return F.coalesce(self.value.cast("string"), F.lit("null"))

    def folders(self, df: DataFrame) -> list[str]:
        """Return the partition folder names for the rows in ``df``."""
        partition_values = df.select(self._label).distinct().collect()
        return [f"{self.name}={value}" for (value,) in partition_values]

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer, rebalanced to compact small partitions and split large ones."""
        output_df = df.withColumn(self.name, self._label)
        return output_df.hint("rebalance", self.name).write.partitionBy(self.name)


def partition_by_day(time_column: str) -> PartitionSpec:
    return PartitionSpec("day", utc_day(time_column))


def partition_by_hour(time_column: str) -> PartitionSpec:
    return PartitionSpec("hour", format_utc_hour(time_column))
