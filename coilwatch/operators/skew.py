"""Skew-aware windows and joins for groups of unbounded size, such as a list, a day or a chat.

A standard window or join processes each group in a single task. These helpers detect oversized
groups first and split only those across tasks. Results are identical to the standard operation.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from coilwatch.functions.literals import long_array
from coilwatch.operators.series import before, cumulative_window, whole
from coilwatch.session import materialize

MAX_GROUP_ROWS_CONF_KEY = "spark.coilwatch.groupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 1_000
_MAX_FILTER_WORDS = 1 << 20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group should be split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


class WindowMeasure(NamedTuple):
    """A window function decomposed into three steps so it can span the slices of a group.

    ``summary`` is a slice's partial aggregate. ``carry`` combines the summaries into the state a
    slice needs from the others. ``value`` computes the result within a slice; the carry is null
    for an unsliced group.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum, including the current row."""
    return _additive_measure(
        F.sum(value), lambda rows: F.sum(value).over(cumulative_window(rows))
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative maximum, including the current row and ignoring nulls."""
    return WindowMeasure(
        F.max(value),
        lambda slice_max, slices: F.max(slice_max).over(before(slices)),
        lambda carry, rows: F.greatest(
            F.max(value).over(cumulative_window(rows)), carry
        ),
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return _additive_measure(F.count("*"), F.row_number().over)


def rank() -> WindowMeasure:
    """Return a measure for the 1-based rank within the group, with gaps after ties."""
    return _additive_measure(F.count("*"), F.rank().over)


def running_count_with_ties() -> WindowMeasure:
    """Return a measure for the cumulative row count, including the current row and its ties."""
    return _additive_measure(F.count("*"), F.count("*").over)


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in the group."""
    return WindowMeasure(
        F.count("*"),
        lambda rows, slices: F.sum(rows).over(whole(slices)) - rows,
        lambda carry, rows: F.count("*").over(whole(rows)) + _coalesce_zero(carry),
    )


def previous(value: Column) -> WindowMeasure:
    """Return a measure for the one-row lag of ``value``, which must not be null."""
    return WindowMeasure(
        F.max_by(value, "_place"),
        lambda last, slices: F.lag(last).over(slices),
        lambda carry, rows: F.coalesce(F.lag(value).over(rows), carry),
    )


def following(value: Column) -> WindowMeasure:
    """Return a measure for the one-row lead of ``value``, which must not be null."""
    return WindowMeasure(
        F.min_by(value, "_place"),
        lambda first, slices: F.lead(first).over(slices),
        lambda carry, rows: F.coalesce(F.lead(value).over(rows), carry),
    )


def _additive_measure(
    summary: Column, window_func: Callable[[WindowSpec], Column]
) -> WindowMeasure:
    return WindowMeasure(
        summary,
        lambda slice_total, slices: F.sum(slice_total).over(before(slices)),
        lambda offset, rows: window_func(rows) + _coalesce_zero(offset),
    )


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0).cast("bigint"))


@dataclass(frozen=True)
class SlicedGroups:
    """Ordered groups of rows, with oversized groups range-partitioned into slices."""

    rows: DataFrame
    group: list[str]
    order: list[Column | str]
    has_cuts: bool

    @classmethod
    def of(
        cls, rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
    ) -> "SlicedGroups":
        """Slice ``rows`` in ascending ``order``.

        The input is read several times, so it should be materialized.
        """
        boundaries = _sample_slice_boundaries(rows, group, order)
        max_boundaries = (
            boundaries.agg(F.max(F.size("_cuts"))).first()[0]
            if boundaries is not None
            else None
        )
        if max_boundaries:
            with_sort_key = rows.withColumn("_place", _place(order))
            rows = _with_slice_index(
                with_sort_key.join(F.broadcast(boundaries), list(group), "left"),
                max_boundaries,
            )
        return cls(rows, list(group), list(order), bool(max_boundaries))

    def add(self, **measures: WindowMeasure) -> "SlicedGroups":
        """Add one column per measure."""
        if not self.has_cuts:
            group_window = Window.partitionBy(*self.group).orderBy(*self.order)
            values = {
                name: measure.value(F.lit(None), group_window)
                for name, measure in measures.items()
            }
            return replace(self, rows=self.rows.withColumns(values))

        key = [*self.group, "_slice"]
        across_slices = Window.partitionBy(*self.group).orderBy("_slice")
        within_slice = Window.partitionBy(*key).orderBy(*self.order)
        carry_measures = {
            _carry_column_name(name): measure for name, measure in measures.items()
        }
        # One row per slice of a sliced group, so at most twice the number of boundaries.
        carries = materialize(
            self.rows.where(F.col("_slice").isNotNull())
            .groupBy(*key)
            .agg(
                *(
                    measure.summary.alias(name)
                    for name, measure in carry_measures.items()
                )
            )
            .withColumns(
                {
                    name: measure.carry(F.col(name), across_slices)
                    for name, measure in carry_measures.items()
                }
            )
        )
        values = {
            name: measure.value(F.col(_carry_column_name(name)), within_slice)
            for name, measure in measures.items()
        }
        rows = self.rows.repartition(*key).join(F.broadcast(carries), key, "left")
        return replace(self, rows=rows.withColumns(values).drop(*carry_measures))

    def where(self, condition: Column) -> "SlicedGroups":
        """Filter the rows. Measures added afterwards are computed on the filtered rows."""
        return replace(self, rows=self.rows.where(condition))

    def result(self) -> DataFrame:
        """Return the rows with their measures, dropping internal columns."""
        return self.rows.drop("_place", "_slice")


def with_window_measures(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures over groups of any size, in ascending ``order``."""
    return SlicedGroups.of(materialize(rows), group, order).add(**measures).result()


def with_median_flag(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add ``is_middle``, true for the one or two non-null values whose mean is the exact median.

    Spark's ``median`` would collect all of a group's values in one task's memory. Here a hash
    tiebreaker lets even equal values be distributed across tasks.
    """
    flagged = rows.withColumn("_known", F.col(value).isNotNull())
    order = [value, F.xxhash64(*rows.columns)]
    numbered = with_window_measures(
        flagged, [*group, "_known"], order, _no=row_number(), _size=group_size()
    )
    is_middle = F.col("_known") & (2 * F.col("_no") - F.col("_size")).between(0, 2)
    return numbered.select(*rows.columns, is_middle.alias("is_middle"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fan_out: int = 1,
) -> DataFrame:
    """Run an inner or left join, salting hot keys in ``left`` and replicating them in ``right``.

    ``left`` is read twice and should have no duplicate rows, as they would get the same salt.
    ``fan_out`` is the typical number of output rows per left row. Only the most frequent keys are
    salted, which bounds the broadcast; every other key has under 0.1% of the rows.
    """
    key = list(on)
    rows_per_salt = max(1, get_max_group_rows(left.sparkSession) // fan_out)
    hot_keys = materialize(
        left.groupBy(*key)
        .count()
        .where(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *key)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *key, f"least(ceil(count / {rows_per_salt}), {_MAX_SALTS}) as _salts"
        )
    )
    if not hot_keys.isEmpty():
        num_salts = F.coalesce("_salts", F.lit(1))
        row_salt = F.pmod(F.xxhash64(*left.columns), num_salts).alias("_salt")
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
        left = left.join(F.broadcast(hot_keys), key, "left").select(
            *left.columns, row_salt
        )
        right = right.join(F.broadcast(hot_keys), key, "left").select(
            *right.columns, all_salts
        )
        key.append("_salt")
    if fan_out > 1:
        left = spread(left, *key)
    return left.join(right, key, how).drop("_salt")


def sift(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys`` and non-matches.

    ``key_count`` is the approximate number of keys. They are broadcast as a Bloom filter of bounded
    size, so there can be any number of them. The first result contains every match plus a few
    false positives, more if there are millions of keys.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in on)
    )
    word_index = F.pmod(key_hash, F.lit(min(key_count + 1, _MAX_FILTER_WORDS))).alias(
        "_word"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_code, {shift}) & 63))" for shift in (40, 46, 52)
    )
    keys_by_word = keys.select(word_index, key_hash.alias("_code")).groupBy("_word")
    bloom_filter = F.broadcast(
        keys_by_word.agg(F.bit_or(F.expr(bitmask)).alias("_bits"))
    )
    probed = rows.select("*", word_index, key_hash.alias("_code")).join(
        bloom_filter, "_word", "left"
    )
    may_match = F.expr(f"((({bitmask}) & ~_bits) = 0) is true")
    return probed.where(may_match).select(rows.columns), probed.where(
        ~may_match
    ).select(rows.columns)


def spread(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` for work that is expensive relative to its input size.

    Spark would otherwise coalesce the partitions by size and run the work in only a few tasks.
    """
    return rows.repartition(get_target_parallelism(rows.sparkSession), *key)


def ensure_parallelism(table: DataFrame, *key: str) -> DataFrame:
    """Repartition a table of large rows with ``spread`` if it has fewer partitions than cores."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else spread(table, *key)


def with_bucket_index(
    rows: DataFrame, name: str, value: Column, boundaries: Sequence[int]
) -> DataFrame:
    """Add column ``name``, the count of ascending ``boundaries`` <= ``value``, by binary search."""
    with_boundaries = rows.withColumns(
        {"_place": value, "_cuts": long_array(boundaries)}
    )
    return (
        _with_slice_index(with_boundaries, len(boundaries))
        .drop("_place")
        .withColumnRenamed("_slice", name)
    )


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(int(shuffle_partitions or 0), spark.sparkContext.defaultParallelism)


def _carry_column_name(measure_name: str) -> str:
    return f"_carried_{measure_name}"


def _place(order: Sequence[Column | str]) -> Column:
    sort_cols = (
        F.col(column) if isinstance(column, str) else column for column in order
    )
    return F.struct(
        *(column.alias(f"part_{index}") for index, column in enumerate(sort_cols))
    )


def _sample_slice_boundaries(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame | None:
    """Return sorted slice boundaries for each oversized group, or None if the input is small.

    Slice size grows with the input, so the sample size and boundary count are bounded by the
    number of shuffle partitions rather than the data volume.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    max_boundaries = _SLICES_PER_PARTITION * get_target_parallelism(spark)
    rows_per_slice = max(get_max_group_rows(spark), row_count // max_boundaries)
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample_no = F.row_number().over(Window.partitionBy(*group).orderBy("_place"))
    return materialize(
        rows.select(*group, _place(order).alias("_place"))
        .sample(fraction=samples_per_slice / rows_per_slice, seed=0)
        .withColumn("_is_cut", sample_no % samples_per_slice == 0)
        .where("_is_cut")
        .groupBy(*group)
        .agg(F.sort_array(F.collect_set("_place")).alias("_cuts"))
    )


def _with_slice_index(rows: DataFrame, max_boundaries: int) -> DataFrame:
    """Replace sorted ``_cuts`` with the count of boundaries <= ``_place``, by binary search."""
    rows = rows.withColumn("_slice", F.expr("if(_cuts is null, null, 0)"))
    for power in reversed(range(max_boundaries.bit_length())):
        next_index = f"_slice + {2**power}"
        should_advance = f"try_element_at(_cuts, {next_index}) <= _place"
        rows = rows.withColumn(
            "_slice", F.expr(f"if({should_advance}, {next_index}, _slice)")
        )
    return rows.drop("_cuts")
