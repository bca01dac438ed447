"""Structured Streaming versions of the loads, restartable without loss or
double counting.

Each stream reads newly landed files (reviews or API responses) and handles
every micro-batch in ``foreachBatch`` with ordinary batch operators:

* **first loads** - Spark's keyed stream state holds, per review, the batch
  that first saw it, so a batch only looks up its own ids, however many came
  before.  Within a batch each review's earliest row is used;
* **upserts** - per-key totals live in a table partitioned by month.  A batch
  rewrites only the months it touches, and each row records the last batch
  that changed it, so a replayed batch does not add its counts twice;
* **case values** merge with the winner rule (latest fetch, ties to the larger
  feed id), a max, which a replay cannot change.

Progress (offsets and commits) is kept by Spark in the checkpoint location;
a restarted stream continues with the next unprocessed files.  Streams
cannot run ``lag`` or expanding frames, so the weekly correlation runs as a
batch job on the tables these streams keep.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendcorr.functions.dates import DEFAULT_MARK, iso_date, week_start
from trendcorr.functions.text import DEFAULT_KEYWORDS
from trendcorr.operators.feeds import feed_entries, feed_quarantine
from trendcorr.operators.reviews import daily_review_counts, text_flags
from trendcorr.session import checkpoint_root
from trendcorr.sources import catalog

_MICROS_PER_DAY = 86_400_000_000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamTables:
    """Tables one stream keeps, inside one database."""

    database: str
    label: str

    @property
    def totals(self) -> str:
        return f"{self.database}.{self.label}_totals"

    @property
    def side(self) -> str:
        return f"{self.database}.{self.label}_side"


def new_reviews(stream: DataFrame, keywords: str = DEFAULT_KEYWORDS) -> DataFrame:
    """The earliest row per review in each micro-batch, for reviews that no earlier batch held.

    Columns: review_id, loaded_at, product_id, date (NULL if it names no day), has_text and matches.  All rows of
    a batch share one ``current_timestamp``, which a replay repeats; a review is new if its first and last are the
    same.  The state keeps no text.  It lies on the executors' disks and in the checkpoint, unless the session
    names another state store.  Start the result in update mode.
    """
    spark = stream.sparkSession
    if not spark.conf.get(_STATE_STORE, None):
        spark.conf.set(_STATE_STORE, _ON_DISK)
    rows = text_flags(stream.select("review_id", "product_id", "review", "loaded_at",
                                    iso_date("review_date").alias("date")), keywords)
    return (rows.withColumn("batch", F.current_timestamp()).groupBy("review_id")
            .agg(F.min(F.struct("loaded_at", "product_id", "date", "has_text", "matches")).alias("r"),
                 F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
            .where("first_batch = last_batch").select("review_id", "r.*"))


def _upsert_totals(deltas: DataFrame, batch_id: int, table: str, keys: list[str],
                   measures: list[str], month_of: str) -> None:
    """Add this batch's per-key deltas to the totals, rewriting touched months only."""
    spark = deltas.sparkSession
    d = deltas.withColumn("month", F.trunc(month_of, "month"))
    touched = d.select("month").distinct()
    current = spark.table(table).join(touched, "month")
    cur = current.select(*keys, "month", *[F.col(m).alias(f"_cur_{m}") for m in measures],
                         "last_batch")
    merged = cur.join(d, [*keys, "month"], "full_outer")
    replayed = F.coalesce(F.col("last_batch") >= F.lit(batch_id), F.lit(False))
    has_delta = F.col(measures[0]).isNotNull()
    cols = [*keys]
    for m in measures:
        total = F.coalesce(F.col(f"_cur_{m}"), F.lit(0)) + F.coalesce(F.col(m), F.lit(0))
        cols.append(F.when(replayed, F.col(f"_cur_{m}")).otherwise(total).cast("bigint").alias(m))
    cols.append(F.when(replayed | ~has_delta, F.col("last_batch"))
                .otherwise(F.lit(batch_id)).cast("bigint").alias("last_batch"))
    cols.append("month")
    out = merged.select(*cols)
    catalog.overwrite_partitions(out.checkpoint(eager=True), table)


def _ensure_review_tables(spark: SparkSession, tables: StreamTables, key_col: str,
                          measures: tuple[str, str], side_schema: str | None) -> None:
    checkpoint_root(spark)
    catalog.create_partitioned_table(
        spark, tables.totals,
        f"product_id BIGINT, {key_col} DATE, {measures[0]} BIGINT, {measures[1]} BIGINT, "
        "last_batch BIGINT, month DATE", "month")
    if side_schema:
        catalog.create_partitioned_table(spark, tables.side, side_schema, "batch_id")


def review_counts_stream(stream: DataFrame, tables: StreamTables, checkpoint: str,
                         keywords: str = DEFAULT_KEYWORDS, mark: str = DEFAULT_MARK,
                         available_now: bool = True) -> StreamingQuery:
    """Keep per-product daily review and match counts of a stream of landed reviews.

    The totals table ends equal to the batch daily counts over all rows
    streamed, late rows included.  Returns the started query.
    """
    spark = stream.sparkSession
    measures = ("num_negative_reviews", "num_no_scent_reviews")
    _ensure_review_tables(spark, tables, "date", measures, None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = daily_review_counts(batch, mark).persist()
        _upsert_totals(deltas, batch_id, tables.totals, ["product_id", "date"],
                       list(measures), "date")
        deltas.unpersist()

    return _start(new_reviews(stream, keywords), handle, checkpoint, available_now)


def review_counts_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return spark.table(tables.totals).select(
        "product_id", "date", "num_negative_reviews", "num_no_scent_reviews")


def weekly_review_counts_stream(stream: DataFrame, tables: StreamTables, checkpoint: str,
                                keywords: str = DEFAULT_KEYWORDS, allowed_days: int = 21,
                                available_now: bool = True) -> StreamingQuery:
    """Keep per-product Monday-week review and match counts of a stream of reviews.

    A review counts only when its first load is before its week's Monday plus
    ``allowed_days`` (00:00 UTC); later ones go to the side table instead.
    """
    spark = stream.sparkSession
    _ensure_review_tables(spark, tables, "week", ("reviews", "matches"),
                          "review_id BIGINT, product_id BIGINT, week DATE, "
                          "loaded_at TIMESTAMP, batch_id BIGINT")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("date").isNotNull()).withColumn("week", week_start("date")).persist()
        deadline = (F.unix_date("week") + F.lit(allowed_days)).cast("long") * F.lit(_MICROS_PER_DAY)
        on_time = F.unix_micros("loaded_at") < deadline
        late = rows.where(~on_time).select("review_id", "product_id", "week", "loaded_at",
                                           F.lit(batch_id).cast("bigint").alias("batch_id"))
        catalog.overwrite_partitions(late, tables.side)
        deltas = (rows.where(on_time).groupBy("product_id", "week")
                  .agg(F.count_if("has_text").alias("reviews"), F.count_if("matches").alias("matches")))
        _upsert_totals(deltas, batch_id, tables.totals, ["product_id", "week"],
                       ["reviews", "matches"], "week")
        rows.unpersist()

    return _start(new_reviews(stream, keywords), handle, checkpoint, available_now)


def weekly_review_counts_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return spark.table(tables.totals).select("product_id", "week", "reviews", "matches")


def case_feeds_stream(stream: DataFrame, tables: StreamTables, checkpoint: str,
                      mark: str = DEFAULT_MARK, available_now: bool = True) -> StreamingQuery:
    """Keep the current daily case series of a stream of API responses.

    Unusable responses go to the side table with their reason; usable entries
    after ``mark`` are merged into the series by the winner rule.
    """
    spark = stream.sparkSession
    checkpoint_root(spark)
    catalog.create_partitioned_table(
        spark, tables.totals,
        "area_code STRING, obs_date DATE, number_of_cases BIGINT, fetched_at TIMESTAMP, "
        "feed_id BIGINT, month DATE", "month")
    catalog.create_partitioned_table(
        spark, tables.side, "feed_id BIGINT, area_code STRING, http_status INT, reason STRING, "
                            "batch_id BIGINT", "batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = feed_quarantine(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        catalog.overwrite_partitions(bad, tables.side)
        win = F.max(F.struct("fetched_at", "feed_id", "number_of_cases"))
        incoming = (feed_entries(batch, mark).groupBy("area_code", "obs_date").agg(win.alias("w"))
                    .select("area_code", "obs_date", "w.*")
                    .withColumn("month", F.trunc("obs_date", "month")))
        touched = incoming.select("month").distinct()
        current = spark.table(tables.totals).join(touched, "month").select(
            "area_code", "obs_date", "fetched_at", "feed_id", "number_of_cases", "month")
        merged = (current.unionByName(incoming.select(current.columns))
                  .groupBy("area_code", "obs_date", "month").agg(win.alias("w"))
                  .select("area_code", "obs_date", "w.number_of_cases", "w.fetched_at",
                          "w.feed_id", "month"))
        catalog.overwrite_partitions(merged.checkpoint(eager=True), tables.totals)
        batch.unpersist()

    return _start(stream, handle, checkpoint, available_now)


def case_series_table(spark: SparkSession, tables: StreamTables) -> DataFrame:
    return spark.table(tables.totals).select("area_code", "obs_date", "number_of_cases")


def _start(stream: DataFrame, handle, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
