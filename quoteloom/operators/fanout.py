"""Many-to-many joins on an id, salted according to output size.

Adaptive query execution (AQE) splits skewed keys by a join's input size. When each row matches many
versions of its id, the output dominates the cost, so this join is salted by output size instead.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import join_lookup
from quoteloom.operators.lineage import checkpoint
from quoteloom.session import get_shuffle_partitions

_SPLITS_PER_PARTITION = 4


def _find_skewed_ids(
    left_ids: DataFrame, right_ids: DataFrame, num_partitions: int
) -> DataFrame:
    """Return ``_id`` and its split count, ``_pieces``, for ids whose join output exceeds one split.

    The result size is bounded by the total number of splits, a fixed multiple of ``num_partitions``.
    """
    left_counts, right_counts = (
        ids.toDF("_id").groupBy("_id").count() for ids in (left_ids, right_ids)
    )
    output_rows = (
        left_counts["count"].cast("double")
        * F.coalesce(right_counts["count"], F.lit(1))
    ).alias("rows")
    output_sizes = checkpoint(
        left_counts.join(right_counts, "_id", "left").select("_id", output_rows),
        total=F.sum("rows"),
    )
    split_size = (output_sizes.figures["total"] or 1) / (
        num_partitions * _SPLITS_PER_PARTITION
    )
    skewed_ids = output_sizes.frame.filter(F.col("rows") > split_size)
    return checkpoint(
        skewed_ids.select("_id", F.ceil(F.col("rows") / split_size).alias("_pieces"))
    ).join_side


def _num_splits() -> Column:
    return F.coalesce("_pieces", F.lit(1))


@dataclass(frozen=True)
class FanOut:
    """A reusable join to ``versions`` on ``key``, with size and skew measured once.

    ``tasks`` sets the partition count of a shuffle join. By default Spark uses at most the
    session's shuffle partitions, so each task's sort grows with the input until it spills.
    """

    key: str
    versions: DataFrame
    id_column: str
    hot_ids: DataFrame | None
    tasks: int | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: str,
        versions: DataFrame,
        id_column: str,
        min_tasks: int | None = None,
    ) -> "FanOut":
        """Broadcast ``versions`` if it is small enough; otherwise find the skewed ids in ``df``."""
        checkpointed = checkpoint(versions)
        if checkpointed.is_small:
            return cls(key, checkpointed.join_side, id_column, None)
        num_partitions = max(get_shuffle_partitions(df), min_tasks or 1)
        skewed_ids = _find_skewed_ids(
            df.select(key), checkpointed.frame.select(id_column), num_partitions
        )
        return cls(
            key,
            checkpointed.join_side,
            id_column,
            skewed_ids,
            num_partitions if min_tasks else None,
        )

    @property
    def is_broadcast(self) -> bool:
        return self.hot_ids is None

    def only(self, condition: Column) -> "FanOut":
        return replace(self, versions=self.versions.filter(condition))

    def spread(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for a shuffle join, adding a salt column that ``join`` later drops.

        Duplicate rows are co-located, so deduplicating before the join needs no extra shuffle.
        """
        row_salt = F.pmod(F.xxhash64("*"), _num_splits())
        return self._salted(df, self.key, row_salt).withColumnRenamed(
            "_salt", "_row_salt"
        )

    def join(
        self, df: DataFrame, condition: Column | bool = True, how: str = "inner"
    ) -> DataFrame:
        """Join each row to all versions of its id that satisfy ``condition``. Null ids never match."""
        join_condition = (F.col(self.key) == F.col(self.id_column)) & condition
        if self.hot_ids is None:
            return df.join(self.versions, join_condition, how)

        all_salts = F.explode(F.sequence(F.lit(0), _num_splits() - 1))
        left_df = df if "_row_salt" in df.columns else self.spread(df)
        right_df = self._salted(self.versions, self.id_column, all_salts)
        joined_df = left_df.join(
            right_df, join_condition & (F.col("_row_salt") == F.col("_salt")), how
        )
        return joined_df.drop("_row_salt", "_salt")

    def _salted(self, df: DataFrame, id_column: str, salt: Column) -> DataFrame:
        with_splits_df = join_lookup(
            df, self.hot_ids.toDF(id_column, "_pieces"), [id_column], "left"
        )
        df = with_splits_df.withColumn("_salt", salt).drop("_pieces")
        return df.repartition(self.tasks, id_column, "_salt") if self.tasks else df
