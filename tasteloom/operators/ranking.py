"""Per-group and global ranking without collecting a whole group or table in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from tasteloom.runtime import (
    materialize_lookup_table,
    materialize,
    checkpoint_to_parquet,
)

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    The filter directly follows the window, so Spark limits each group to `k` rows per input
    partition before the shuffle. A skewed group therefore costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(output_col, row_number).where(col(output_col) <= k)


def number_rows(
    df: DataFrame, order: SortOrder, output_col: str, weight: Column | int = 1
) -> DataFrame:
    """Number rows from 1 in an `order` without ties. Each row advances the count by `weight`.

    Rows are numbered within range partitions, then offset by the weight of preceding partitions.
    """
    temp_cols = {"_range": spark_partition_id(), "_weight": lit(weight)}
    partitioned = materialize(df.repartitionByRange(*order).withColumns(temp_cols))
    totals = dict(partitioned.groupBy("_range").sum("_weight").collect())
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    running_weight = F.sum("_weight").over(Window.partitionBy("_range").orderBy(*order))
    row_number = get(lit(list(offsets)), "_range") + running_weight - col("_weight") + 1
    return partitioned.withColumn(output_col, row_number.cast("int")).drop(*temp_cols)


def add_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of `value_col` over the preceding rows of each group, in an `order` without ties.

    Groups are range-partitioned, so a skewed group is summed by many tasks, and each partition is
    offset by the totals of those before it. `keys` may be empty, but key values must not be null.
    """

    def sum_preceding(window):
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value_col).over(preceding_rows), lit(0))

    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = checkpoint_to_parquet(partitioned)
    partition_keys = [*keys, "_range"]
    totals = partitioned.groupBy(partition_keys).agg(F.sum(value_col).alias(value_col))
    offset = sum_preceding(Window.partitionBy(*keys).orderBy("_range"))
    offsets = totals.select(*partition_keys, offset.alias("_shift"))
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        partitioned.repartitionById(n_partitions, col("_range"))
        .withColumn(
            output_col,
            sum_preceding(Window.partitionBy(partition_keys).orderBy(*order)),
        )
        .join(materialize_lookup_table(offsets), partition_keys)
        .select(*df.columns, (col(output_col) + col("_shift")).alias(output_col))
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank from 1, with gaps after ties. Null values get a null rank.

    Only the distinct values are sorted, so heavily repeated values do not skew the sort.
    """
    value_counts = df.dropna(subset=[value_col]).groupBy(value_col).count()
    ranks = number_rows(value_counts, [desc(value_col)], output_col, col("count"))
    return df.join(ranks, value_col, "left").select(*df.columns, output_col)


def get_first_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows, with `place` numbered from 1."""
    return _add_row_numbers(df.orderBy(*order).limit(n), order)


def get_last_rows(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last `n` rows, with `place` numbered from 1 in ascending order."""
    return _add_row_numbers(df.orderBy(*map(desc, order)).limit(n), order)


def _add_row_numbers(limited_df: DataFrame, order: Sequence[str]) -> DataFrame:
    sorted_rows = sort_array(collect_list(struct(*order, struct("*").alias("row"))))[
        "row"
    ]
    numbered = limited_df.agg(sorted_rows.alias("rows")).select(
        posexplode("rows").alias("index", "row")
    )
    return numbered.select((col("index") + 1).alias("place"), "row.*")
