"""Reports on the item table: what gets posted, by whom and when, and how it scores.

Scores have a long tail, so every summary gives both the mean and the mean base-10 logarithm. Calendar fields are in UTC.
"""

import hashlib
import math
import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    date_format,
    dayname,
    dayofweek,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log10,
    lpad,
    percentile_approx,
    struct,
    trunc,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from linktally.functions.columns import (
    SCORE_MEANS_SQL,
    UTC_TIME_SQL,
    VALID_STORIES_SQL,
    is_valid_story,
    to_utc_ntz,
)
from linktally.operators.links import WITH_DOMAIN_SQL, with_domain
from linktally.operators.partitioning import lookup_join
from linktally.sources import schemas
from linktally.sources.schemas import CSV_READ, CSV_WRITE
from linktally.sources.storage import ensure_checkpoint_dir, scratch_dir

START_OF_2024 = datetime(2024, 1, 1, tzinfo=UTC)
START_OF_2025 = datetime(2025, 1, 1, tzinfo=UTC)

MAX_HISTORY_PERIODS = 1024
MICROSECONDS_PER_DAY = 86_400_000_000


def data_quality_matrix(
    spark: SparkSession, data_dir: str, since: datetime = START_OF_2024
) -> DataFrame:
    """Count recent items by type and populated fields, to show how many rows a filter on those fields would drop."""
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    return (
        items.filter(col("time") > since)
        .groupBy(
            "type",
            (zeroifnull("score") > 0).alias("has_score"),
            *(
                isnotnull(field).alias(f"has_{field}")
                for field in ("title", "url", "text", "author")
            ),
            col("dead").alias("is_dead"),
        )
        .count()
    )


def source_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the time and id ranges of all items and of valid stories, for sizing a load."""
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    time_and_id = struct("time", "id")
    scopes = items.select(
        time_and_id.alias("all"), when(is_valid_story(), time_and_id).alias("valid")
    )

    # A single global aggregation covers both scopes and returns a row for each, even if the scope is empty.
    bounds = [
        struct(
            lit(scope).alias("scope"),
            count(scope).alias("row_count"),
            F.min(f"{scope}.time").alias("min_time"),
            F.max(f"{scope}.time").alias("max_time"),
            F.min(f"{scope}.id").alias("min_id"),
            F.max(f"{scope}.id").alias("max_id"),
        )
        for scope in scopes.columns
    ]
    return scopes.agg(array(*bounds).alias("bounds")).select(inline("bounds"))


def stories_missing_content(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the first ``n`` stories, by id, that have neither title nor text; most of them were deleted."""
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    return (
        items.filter((col("type") == "story") & isnull("title") & isnull("text"))
        .orderBy("id")
        .limit(n)
    )


def stories_in_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = START_OF_2024,
    end: datetime = START_OF_2025,
    literal_precedence: bool = False,
) -> DataFrame:
    """Extract the live stories in ``[start, end)`` with a non-null title, URL and score, oldest first.

    ``literal_precedence`` reproduces extracts whose SQL left ``dead IS NULL OR dead = false`` without parentheses:
    complete stories of any date where ``dead`` is null, plus all items in the period where ``dead`` is false.
    """
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    is_complete = (
        (col("type") == "story")
        & isnotnull("title")
        & isnotnull("url")
        & isnotnull("score")
    )
    in_period = (col("time") >= start) & (col("time") < end)
    if literal_precedence:
        predicate = (is_complete & isnull("dead")) | (~col("dead") & in_period)
    else:
        predicate = is_complete & (isnull("dead") | ~col("dead")) & in_period
    return (
        items.filter(predicate)
        .select("id", "title", "author", "url", "time", "score")
        .orderBy("time", "id")
    )


def score_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count valid stories per score and export ``score_counts.csv``, which the distribution reports read."""
    path = f"{output_dir or scratch_dir(spark, 'reports')}/score_counts.csv"
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )

    counts = items.filter(is_valid_story()).groupBy("score").count().orderBy("score")

    counts.write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return spark.read.schema(schemas.SCORE_COUNTS).options(**CSV_READ).csv(path)


def author_score_distribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks: Sequence[int] = (1, 2, 1212),
    authors: Sequence[str] = (),
) -> DataFrame:
    """Count valid stories per score for selected authors, to compare the most prolific with a typical one.

    Authors are selected by their ``ranks`` in story count, or by name. The counts are written as CSV under
    ``author_score_counts``, partitioned by author. ``author_rank`` is null for an author selected only by name.
    """
    output_dir = output_dir or scratch_dir(spark, "reports")
    ensure_checkpoint_dir(spark)
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    stories = items.filter(is_valid_story() & isnotnull("author"))

    top_authors = (
        stories.groupBy("author")
        .count()
        .orderBy(desc("count"), "author")
        .take(max(ranks, default=0))
    )
    selected = dict.fromkeys(authors) | {
        row.author: rank for rank, row in enumerate(top_authors, 1) if rank in ranks
    }

    rank, partition_value = lit(None).cast("int"), lit("")
    for author, author_rank in selected.items():
        # Usernames may contain any character or differ only in case; the hash prevents partition path collisions.
        safe_name = f"{re.sub('[^A-Za-z0-9]', '_', author)[:40]}-{hashlib.sha256(author.encode()).hexdigest()[:8]}"
        is_author = col("author") == author
        rank = when(is_author, author_rank).otherwise(rank)
        partition_value = when(is_author, safe_name).otherwise(partition_value)

    counts = (
        stories.filter(col("author").isin(list(selected)))
        .groupBy("author", "score")
        .count()
        .checkpoint()
    )

    output = counts.select(
        partition_value.alias("author"), "score", "count"
    ).repartition("author")
    writer = (
        output.sortWithinPartitions("author", "score")
        .write.mode("overwrite")
        .partitionBy("author")
    )
    writer.options(**CSV_WRITE).csv(f"{output_dir}/author_score_counts")
    return counts.select("author", rank.alias("author_rank"), "score", "count")


def author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return story count and mean scores per author, most prolific first. Null authors form one group."""
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    return (
        items.filter(is_valid_story())
        .groupBy("author")
        .agg(
            count("*").alias("total_count"),
            avg("score").alias("avg_score"),
            avg(log10("score")).alias("avg_log_10_score"),
        )
        .orderBy(desc("total_count"), "author")
    )


def day_hour_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clock: int = 12
) -> DataFrame:
    """Export story count and mean scores by weekday and hour, Sunday first.

    With the 12-hour ``clock``, AM and PM hours are aggregated together; pass 24 to separate them.
    """
    if clock not in (12, 24):
        raise ValueError(f"The clock has 12 or 24 hours, not {clock}")
    path = f"{output_dir or scratch_dir(spark, 'reports')}/day_hour_summary.csv"
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )

    hour = F.hour("posted") if clock == 24 else (F.hour("posted") + 11) % 12 + 1
    summary = (
        items.filter(is_valid_story())
        .withColumn("posted", to_utc_ntz("time"))
        .groupBy(dayofweek("posted").alias("day"), hour.alias("hour"))
        .agg(
            dayname(F.min("posted")).alias("day_of_week"),
            count("*").alias("total_count"),
            avg("score").alias("avg_score"),
            avg(log10("score")).alias("avg_log_10_score"),
        )
        .withColumn("hour_of_day", lpad(col("hour").cast("string"), 2, "0"))
    )

    # A week has only 168 hours, so coalesce the result into one small file.
    report = (
        summary.coalesce(1)
        .sortWithinPartitions(asc_nulls_last("day"), "hour")
        .select(
            "day_of_week", "hour_of_day", "total_count", "avg_score", "avg_log_10_score"
        )
    )
    report.write.mode("overwrite").options(**CSV_WRITE).csv(path)
    return spark.read.schema(report.schema).options(**CSV_READ).csv(path)


def monthly_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export story count and mean scores per calendar month, which show how the site has grown."""
    path = f"{output_dir or scratch_dir(spark, 'reports')}/monthly_summary.csv"
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )

    summary = (
        items.filter(is_valid_story())
        .groupBy(trunc(to_utc_ntz("time"), "month").alias("month"))
        .agg(
            count("*").alias("count"),
            avg("score").alias("avg_score"),
            avg(log10("score")).alias("avg_log_10_score"),
        )
        .withColumn("month", date_format("month", "yyyy-MM"))
    )

    summary.coalesce(1).sortWithinPartitions("month").write.mode("overwrite").options(
        **CSV_WRITE
    ).csv(path)
    return spark.read.schema(summary.schema).options(**CSV_READ).csv(path)


def store_items_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    only_month: str | None = None,
) -> DataFrame:
    """Write a copy of the item table partitioned by month, so that reports on a period can use partition pruning.

    ``only_month`` (e.g. ``2024-03``) overwrites that partition and leaves the others untouched.
    """
    path = f"{output_dir or scratch_dir(spark, 'monthly')}/items_by_month.parquet"
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    items_with_month = items.withColumn(
        "month", date_format(to_utc_ntz("time"), "yyyy-MM")
    )

    # Rebalancing gives small months one file each and splits a large month over many tasks.
    if only_month:
        start = datetime.strptime(only_month, "%Y-%m").replace(tzinfo=UTC)
        end = (start + timedelta(days=31)).replace(day=1)
        # Overwrite the partition directory directly, so stale rows are removed even if the month is now empty.
        month_items = items.filter((col("time") >= start) & (col("time") < end))
        month_items.hint("rebalance").write.mode("overwrite").parquet(
            f"{path}/month={start:%Y-%m}"
        )
    else:
        writer = (
            items_with_month.hint("rebalance", "month")
            .write.mode("overwrite")
            .partitionBy("month")
        )
        writer.option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(items_with_month.schema).parquet(path)


def read_stored_period(
    spark: SparkSession, store_dir: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the items in ``[start, end)`` from the month-partitioned copy, pruning partitions outside that period."""
    items = spark.read.schema(f"{schemas.SITE_ITEMS}, month string").parquet(
        f"{store_dir}/items_by_month.parquet"
    )
    first = start.astimezone(UTC)
    last = end.astimezone(UTC) - timedelta(microseconds=1)
    return items.filter(
        col("month").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
        & col("time").between(first, last)
    )


def author_domain_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time score features for each story from earlier stories by its author and on its domain.

    Stories with the same timestamp are excluded from each other's history, and a null author or domain has no history.

    A plain window would sort all stories of a hot key in one task. To mitigate this skew, time is bucketed into
    quantile periods, and each hot key is windowed per period and combined with the running totals of earlier periods.
    """
    ensure_checkpoint_dir(spark)
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    stories = (
        with_domain(items.filter(is_valid_story() & isnotnull("time")), rules)
        .select("id", "author", "domain", "score", unix_micros("time").alias("micros"))
        .checkpoint()
    )

    # Each boundary timestamp gets its own bucket. A heavily repeated timestamp is always a boundary, so it cannot
    # skew a wider bucket.
    period_count = min(
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_HISTORY_PERIODS
    )
    percentiles = [i / period_count for i in range(1, period_count)]
    total, quantiles = stories.agg(
        count("*"), percentile_approx("micros", percentiles, 10 * period_count)
    ).first()
    boundaries = {float(micros) for micros in quantiles or [0]}
    splits = sorted(
        {
            -math.inf,
            *boundaries,
            *(math.nextafter(bound, math.inf) for bound in boundaries),
            math.inf,
        }
    )
    stories = Bucketizer(
        splits=splits, inputCol="micros", outputCol="period"
    ).transform(stories)
    is_on_boundary = col("micros").cast("double").isin(boundaries)

    score_aggs = {"count": count("score"), "sum": F.sum("score"), "max": F.max("score")}
    result = stories
    for key in ("author", "domain"):
        # Fewer than period_count keys can exceed this threshold, so the hot keys are safe to broadcast.
        hot_keys = (
            stories.groupBy(key).count().filter(col("count") > total / period_count)
        )
        prior_periods = (
            Window.partitionBy(key)
            .orderBy("period")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_totals = (
            stories.join(broadcast(hot_keys), key, "left_semi")
            .groupBy(key, "period")
            .agg(*(agg_expr.alias(name) for name, agg_expr in score_aggs.items()))
            .select(
                key,
                "period",
                col("period").alias("hot_period"),
                F.sum("count").over(prior_periods).alias("carried_count"),
                F.sum("sum").over(prior_periods).alias("carried_sum"),
                F.max("max").over(prior_periods).alias("carried_max"),
            )
        )

        # Rows with a null key, or a hot key in a single-timestamp bucket, are independent, so salt them by id.
        salt = when(isnull(key) | (isnotnull("hot_period") & is_on_boundary), col("id"))
        prior_rows = (
            Window.partitionBy(key, "hot_period", "alone")
            .orderBy("micros")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        prior_count = zeroifnull("carried_count") + score_aggs["count"].over(prior_rows)
        prior_sum = zeroifnull("carried_sum") + zeroifnull(
            score_aggs["sum"].over(prior_rows)
        )
        result = (
            result.join(broadcast(running_totals), [key, "period"], "left")
            .withColumn("alone", salt)
            .select(
                *result.columns,
                prior_count.alias(f"{key}_prior_count"),
                try_divide(prior_sum, prior_count).alias(f"{key}_prior_avg_score"),
                greatest("carried_max", score_aggs["max"].over(prior_rows)).alias(
                    f"{key}_prior_max_score"
                ),
            )
        )
    return result.drop("score", "micros", "period")


def author_karma_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every valid story with its author's karma and account age.

    The site exports no user table, so karma is the sum of the scores of all the author's items, and the account
    creation time is approximated by the time of their first item.
    """
    ensure_checkpoint_dir(spark)
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    users = (
        items.filter(isnotnull("author"))
        .groupBy("author")
        .agg(zeroifnull(F.sum("score")).alias("karma"), F.min("time").alias("created"))
        .checkpoint()
    )
    age_days = (unix_micros("time") - unix_micros("created")) / MICROSECONDS_PER_DAY
    stories = lookup_join(items.filter(is_valid_story()), users, "author")
    return stories.select(
        "id",
        "author",
        "karma",
        "created",
        age_days.cast("int").alias("account_age_days"),
    )


# Equivalent queries in DuckDB SQL.

DATA_QUALITY_MATRIX_SQL = f"""
SELECT type, (score > 0) IS TRUE AS has_score, title IS NOT NULL AS has_title, url IS NOT NULL AS has_url,
       text IS NOT NULL AS has_text, author IS NOT NULL AS has_author, dead AS is_dead, count(*) AS count
FROM site_items WHERE {UTC_TIME_SQL} > TIMESTAMP '2024-01-01' GROUP BY ALL"""

SOURCE_BOUNDS_SQL = f"""
SELECT 'all' AS scope, count(*) AS row_count, min(time) AS min_time, max(time) AS max_time,
       min(id) AS min_id, max(id) AS max_id FROM site_items
UNION ALL SELECT 'valid', count(*), min(time), max(time), min(id), max(id) FROM {VALID_STORIES_SQL}"""

STORIES_MISSING_CONTENT_SQL = """
SELECT * FROM site_items WHERE type = 'story' AND coalesce(title, text) IS NULL ORDER BY id LIMIT 10"""

STORIES_IN_PERIOD_SQL = f"""
SELECT id, title, author, url, time, score FROM site_items
WHERE type = 'story' AND title IS NOT NULL AND url IS NOT NULL AND score IS NOT NULL AND dead IS NOT TRUE
  AND year({UTC_TIME_SQL}) = 2024"""

SCORE_DISTRIBUTION_SQL = (
    f"SELECT score, count(*) AS count FROM {VALID_STORIES_SQL} GROUP BY score"
)

AUTHOR_SCORE_DISTRIBUTION_SQL = f"""
WITH ranks AS (
    SELECT author, row_number() OVER (ORDER BY count(*) DESC, author)::INT AS author_rank
    FROM {VALID_STORIES_SQL} WHERE author IS NOT NULL GROUP BY author)
SELECT author, author_rank, score, count(*) AS count
FROM {VALID_STORIES_SQL} JOIN ranks USING (author) WHERE author_rank IN (1, 2, 1212) GROUP BY ALL"""

AUTHOR_SUMMARY_SQL = f"SELECT author, count(*) AS total_count, {SCORE_MEANS_SQL} FROM {VALID_STORIES_SQL} GROUP BY ALL"

DAY_HOUR_SUMMARY_SQL = f"""
SELECT strftime({UTC_TIME_SQL}, '%a') AS day_of_week, strftime({UTC_TIME_SQL}, '%I') AS hour_of_day,
       count(*) AS total_count, {SCORE_MEANS_SQL}
FROM {VALID_STORIES_SQL} GROUP BY ALL"""

MONTHLY_SUMMARY_SQL = f"""
SELECT strftime({UTC_TIME_SQL}, '%Y-%m') AS month, count(*) AS count, {SCORE_MEANS_SQL}
FROM {VALID_STORIES_SQL} GROUP BY ALL"""

ITEMS_BY_MONTH_SQL = (
    f"SELECT *, strftime({UTC_TIME_SQL}, '%Y-%m') AS month FROM site_items"
)

AUTHOR_DOMAIN_HISTORY_SQL = f"""
SELECT id, author, domain,
       count(by_author) OVER authors AS author_prior_count, avg(by_author) OVER authors AS author_prior_avg_score,
       max(by_author) OVER authors AS author_prior_max_score,
       count(on_domain) OVER domains AS domain_prior_count, avg(on_domain) OVER domains AS domain_prior_avg_score,
       max(on_domain) OVER domains AS domain_prior_max_score
FROM (SELECT *, if(author IS NULL, NULL, score) AS by_author, if(domain IS NULL, NULL, score) AS on_domain
      FROM {WITH_DOMAIN_SQL.format(links=VALID_STORIES_SQL)} WHERE time IS NOT NULL)
WINDOW authors AS (PARTITION BY author ORDER BY time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP),
       domains AS (PARTITION BY domain ORDER BY time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)"""

AUTHOR_KARMA_AND_AGE_SQL = f"""
SELECT id, author, karma, created, ((epoch_us(time) - epoch_us(created)) // 86400000000)::INT AS account_age_days
FROM {VALID_STORIES_SQL} LEFT JOIN (
    SELECT author, coalesce(sum(score), 0)::BIGINT AS karma, min(time) AS created FROM site_items GROUP BY author
) USING (author)"""
