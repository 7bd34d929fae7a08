"""Long series made short: charts that keep peaks, percentiles for any dates,
shifts of level, and days that went alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwatch.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_us, floor_us, from_epoch_us, micros_to_seconds, utc_date
from millwatch.model import DEFAULT_THRESHOLDS, RUNNING, Thresholds
from millwatch.operators.availability import classified_spans
from millwatch.operators.calendar import cut_by_period
from millwatch.operators.sequence import DEFAULT_CHUNK_SECONDS
from millwatch.operators.thresholds import join_small
from millwatch.operators.totals import with_running_totals
from millwatch.session import new_run_dir


def chart_series(readings: DataFrame, columns: int = 1000) -> DataFrame:
    """The first, last, lowest and highest reading of each tag in each of ``columns`` equal parts of its time.

    A line through these four points of every part looks like the line through
    all readings on a chart that is ``columns`` pixels wide.
    """
    rows = readings.select("tag", epoch_us("time").alias("us"), "value")
    ends = rows.groupBy("tag").agg(F.min("us").alias("_from"), F.max("us").alias("_to"))
    placed = join_small(rows, ends, "tag", "inner")
    part = F.expr(f"{columns} * (us - _from) div (_to - _from)")
    column = F.when(F.col("_to") == F.col("_from"), 0).otherwise(F.least(part, F.lit(columns - 1))).cast("int")
    by_time, low, high = F.struct("us", "value"), F.struct("value", "us"), F.struct("value", (-F.col("us")).alias("us"))
    found = placed.groupBy("tag", column.alias("chart_column")).agg(
        F.min(by_time).alias("first"), F.max(by_time).alias("last"), F.min(low).alias("low"), F.max(high).alias("high")
    )
    return found.select(
        "tag", "chart_column",
        from_epoch_us("first.us").alias("first_time"), F.col("first.value").alias("first_value"),
        from_epoch_us("last.us").alias("last_time"), F.col("last.value").alias("last_value"),
        from_epoch_us("low.us").alias("min_time"), F.col("low.value").alias("min_value"),
        from_epoch_us(-F.col("high.us")).alias("max_time"), F.col("high.value").alias("max_value"),
    )


#: Size of a day's sketch; ranks read from it are off by less than half a percent.
SKETCH_SIZE = 1000


def daily_summaries(readings: DataFrame) -> DataFrame:
    """``tag, date, readings, sketch``: a summary of bounded size of each tag's values on each UTC date."""
    return readings.groupBy("tag", utc_date("time").alias("date")).agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    )


def range_percentiles(summaries: DataFrame, ranges: list[tuple[str, str]], shares: dict[str, float]) -> DataFrame:
    """Approximate percentiles of each tag's values in date ranges, both ends included, from ``daily_summaries`` alone."""
    inside = [F.when(F.col("date").between(F.lit(a).cast("date"), F.lit(b).cast("date")), F.struct(F.lit(a).cast("date").alias("from_date"), F.lit(b).cast("date").alias("to_date"))) for a, b in ranges]
    rows = summaries.select("*", F.explode(F.array_compact(F.array(*inside))).alias("r"))
    merged = rows.groupBy("tag", "r.from_date", "r.to_date").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("tag", "from_date", "to_date", "readings", *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items()])


def level_shifts(readings: DataFrame) -> DataFrame:
    """The time at which each tag's values moved to another level most clearly, by the ranks of all its readings.

    A split scores the pairs of an earlier and a later reading: 1 where the later
    is higher, -1 where it is lower.  When a reading passes from the later to the
    earlier part, the score changes by how many of the tag's readings are higher
    less how many are lower, whatever their time.  So scores are running totals
    over time of a figure that comes from running totals over values.

    The readings are dealt out twice, by stretches of value and by days.  What
    one stretch or day must know of the others is a row for each of them, and the
    best split is stored, so that the medians do not search for it again.
    """
    spark = readings.sparkSession
    rows = readings.select("tag", epoch_us("time").alias("us"), "value", F.floor("value").alias("_stretch"))
    found = _best_splits(_rank_weights(rows))
    folder = new_run_dir(spark, "level-shifts")
    found.write.parquet(folder)
    best = spark.read.schema(found.schema).parquet(folder)
    medians = _levels(rows, best).groupBy("tag").agg(
        F.min(F.when(~F.col("later"), F.col("level"))).alias("level_before"), F.min(F.when(F.col("later"), F.col("level"))).alias("level_after")
    )
    strength = F.col("score") / (F.col("before").cast("double") * F.col("after"))
    return best.join(medians, "tag").select("tag", from_epoch_us("shift_us").alias("shift_time"), "score", strength.alias("strength"), "level_before", "level_after")


def _rank_weights(rows: DataFrame) -> DataFrame:
    """``tag, us, weight``: how many of its tag's readings are higher than each reading, less how many are lower."""
    whole = Window.partitionBy("tag")
    held = rows.groupBy("tag", "_stretch").agg(F.count(F.lit(1)).alias("_held"))
    held = held.select("tag", "_stretch", (F.sum("_held").over(whole.orderBy("_stretch")) - F.col("_held")).alias("_below"), F.sum("_held").over(whole).alias("_size"))
    # Hashing the few stretches spares a sort of the readings; the window needs no other shuffle.
    placed = rows.join(held.hint("shuffle_hash"), ["tag", "_stretch"])
    by_value = Window.partitionBy("tag", "_stretch").orderBy("value")
    lower, up_to = F.rank().over(by_value) - 1, F.count(F.lit(1)).over(by_value)
    return placed.select("tag", "us", (F.col("_size") - 2 * F.col("_below") - lower - up_to).alias("weight"))


def _best_splits(weights: DataFrame) -> DataFrame:
    """``tag, shift_us, score, before, after``: each tag's split with the score furthest from 0, the earliest of equals.

    Scores of earlier days shift all scores of a day alike, so only a day's
    highest and lowest can be the one.
    """
    days = weights.withColumn("_day", floor_us("us", MICROS_PER_DAY))
    earlier = Window.partitionBy("tag", "_day").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    splits = days.select("tag", "_day", "us", "weight", F.coalesce(F.sum("weight").over(earlier), F.lit(0)).alias("score"), F.count(F.lit(1)).over(earlier).alias("before"))
    ends = splits.groupBy("tag", "_day").agg(
        F.sum("weight").alias("weight"),
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("score", (-F.col("us")).alias("_us"), "before")).alias("high"),
        F.min(F.struct("score", "us", "before")).alias("low"),
    )
    whole = Window.partitionBy("tag")
    so_far = whole.orderBy("_day")
    ends = ends.select(
        "tag", "high", "low",
        (F.sum("weight").over(so_far) - F.col("weight")).alias("_score"),
        (F.sum("n").over(so_far) - F.col("n")).alias("_before"),
        F.sum("n").over(whole).alias("size"),
    )
    either = [F.struct(us.alias("us"), F.col(f"{end}.score").alias("score"), F.col(f"{end}.before").alias("before")) for end, us in (("high", -F.col("high._us")), ("low", F.col("low.us")))]
    # Exploded after the sums above: in one select with them, each day would count twice.
    ends = ends.select("tag", "size", "_score", "_before", F.explode(F.array(*either)).alias("s"))
    splits = ends.select("tag", "size", "s.us", (F.col("_score") + F.col("s.score")).alias("score"), (F.col("_before") + F.col("s.before")).alias("before"))
    best = splits.where("score != 0").groupBy("tag", "size").agg(F.max(F.struct(F.abs("score").alias("most"), (-F.col("us")).alias("us"), "score", "before")).alias("b"))
    return best.select("tag", (-F.col("b.us")).alias("shift_us"), "b.score", "b.before", (F.col("size") - F.col("b.before")).alias("after"))


def _levels(rows: DataFrame, best: DataFrame) -> DataFrame:
    """``tag, later, level``: the median of the readings before and from each tag's split on.

    Counts by stretches of value tell which stretch holds it; only the readings
    of that stretch are dealt out.
    """
    part = ["tag", "later"]
    parted = join_small(rows, best.select("tag", "shift_us"), "tag", "inner").withColumn("later", F.col("us") >= F.col("shift_us"))
    held = parted.groupBy(*part, "_stretch").agg(F.count(F.lit(1)).alias("_held"))
    whole = Window.partitionBy(*part)
    held = held.select(*part, "_stretch", "_held", F.sum("_held").over(whole.orderBy("_stretch")).alias("_up_to"), F.sum("_held").over(whole).alias("_size"))
    middle = held.where("2 * _up_to >= _size and 2 * (_up_to - _held) < _size").select(*part, "_stretch", (F.col("_up_to") - F.col("_held")).alias("_below"), "_size")
    values = join_small(parted, middle, [*part, "_stretch"], "inner").groupBy(*part, "_below", "_size", "value").agg(F.count(F.lit(1)).alias("n"))
    reached = with_running_totals(values, part, "value", F.floor(F.col("value") * 1000), {"up_to": "n"}).where("2 * (_below + up_to) >= _size")
    return reached.groupBy(*part).agg(F.min("value").alias("level"))


HOURS = 24


def machine_days(readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, chunk_seconds: float = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """``tag, date, hours``: the running microseconds in each hour of every UTC day with running time."""
    spans = classified_spans(readings, thresholds.running_above_value, thresholds.gap_seconds, chunk_seconds=chunk_seconds)
    pieces = cut_by_period(spans, MICROS_PER_HOUR).where(F.col("state") == RUNNING)
    hour = F.floor(F.pmod("period_us", F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR)
    hours = [F.sum(F.when(hour == h, F.col("piece_us")).otherwise(0)).alias(f"h{h}") for h in range(HOURS)]
    days = pieces.groupBy("tag", F.date_from_unix_date(F.floor(F.col("period_us") / MICROS_PER_DAY).cast("int")).alias("date")).agg(*hours)
    return days.select("tag", "date", F.array(*[f"h{h}" for h in range(HOURS)]).alias("hours"))


def similar_days(days: DataFrame, folder: str, orders: int = 12, reach: int = 40, tests: int = 48, seed: int = 7) -> DataFrame:
    """For each of ``days`` (stored in ``folder``) the other one whose hours differ least, found by hashing.

    A hash asks ``tests`` random questions, such as whether a machine ran for
    more than 20 minutes in the third hour; days that are alike share most
    answers.  Days are sorted by their answers, ``orders`` times with other
    questions, and each is compared with the ``reach`` days before and after it.
    Days with the same hours are told apart first, so however many there are,
    they are one entry in each order.
    """
    spark = days.sparkSession
    days.groupBy("hours").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("tag", "date")).alias("one"), F.max(F.struct("tag", "date")).alias("other")).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles").withColumn("id", F.struct("one.tag", "one.date"))
    random = np.random.default_rng(seed)
    hour, limit = random.integers(0, HOURS, (orders, tests)).tolist(), random.uniform(0, MICROS_PER_HOUR, (orders, tests)).astype(int).tolist()
    answers = [F.concat(*[F.when(F.col("hours")[h] > at, "1").otherwise("0") for h, at in zip(*asked)]) for asked in zip(hour, limit)]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        if rows.num_rows < 2:
            return
        x = rows["hours"].combine_chunks().flatten().to_numpy().reshape(-1, HOURS)
        least, nearest = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
        for step in range(1, min(reach, len(x) - 1) + 1):
            apart = np.abs(x[step:] - x[:-step]).sum(1)
            for mine, other in ((slice(None, -step), step), (slice(step, None), -step)):
                at = np.arange(len(x))[mine]
                closer = apart < least[mine]
                least[at[closer]], nearest[at[closer]] = apart[closer], at[closer] + other
        ids = rows["id"].combine_chunks()
        yield pa.RecordBatch.from_pydict({"id": ids, "similar": ids.take(pa.array(nearest)), "apart": least})

    schema = "id struct<tag: string, date: date>, similar struct<tag: string, date: date>, apart bigint"
    found = None
    for answer in answers:
        ordered = profiles.select("id", "hours", answer.alias("answers")).repartitionByRange("answers").sortWithinPartitions("answers", "hours")
        part = ordered.select("id", "hours").mapInArrow(compared, schema)
        found = part if found is None else found.unionByName(part)
    best = found.groupBy("id").agg(F.min(F.struct("apart", "similar")).alias("best"))
    known = profiles.join(best, "id", "left")
    rows = days.join(known.select("hours", "n", "one", "other", "best"), "hours")
    me = F.struct("tag", "date")
    # Of days with the same hours, each names another one of them.
    twin = F.when(F.col("n") > 1, F.when(me == F.col("one"), F.col("other")).otherwise(F.col("one")))
    similar, apart = F.coalesce(twin, F.col("best.similar")), F.when(F.col("n") > 1, F.lit(0).cast("long")).otherwise(F.col("best.apart"))
    total = F.aggregate("hours", F.lit(0).cast("long"), lambda s, h: s + h)
    return rows.select("tag", "date", micros_to_seconds(total).alias("running_seconds"), similar["tag"].alias("similar_tag"), similar["date"].alias("similar_date"), micros_to_seconds(apart).alias("difference_seconds"))
