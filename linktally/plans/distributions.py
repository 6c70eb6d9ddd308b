"""Score distribution reports: totals, histograms, exact quartiles and single-pass approximations using sketches.

The score count reports read the CSV exported by :func:`linktally.plans.reports.score_distribution`. They take its
path as ``counts_csv``, and run the export first if none is given. Each score is weighted by its count rather than
exploded into one row per story, so the number of input rows is bounded by the maximum score.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    date_format,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    log10,
    map_from_arrays,
    percentile,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    stddev_samp,
    trunc,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from linktally.functions.columns import VALID_STORIES_SQL, is_valid_story, to_utc_ntz
from linktally.operators.links import with_domain
from linktally.plans.reports import SCORE_DISTRIBUTION_SQL, score_distribution
from linktally.sources import schemas
from linktally.sources.schemas import CSV_READ
from linktally.sources.storage import ensure_checkpoint_dir

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
UPPER_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Number of low-order bits dropped when bucketing values into bands to locate quartiles.
BAND_BITS = 16
# 2**15 HyperLogLog registers give a standard error of about 0.6%.
REGISTER_BITS = 15


def score_distribution_report(
    spark: SparkSession,
    data_dir: str,
    counts_csv: str | None = None,
    threshold: int = 100,
) -> DataFrame:
    """Return the story count, the min, max, mean and exact median score, and the share at or below ``threshold``."""
    if counts_csv:
        counts = (
            spark.read.schema(schemas.SCORE_COUNTS)
            .options(**CSV_READ)
            .csv(counts_csv, mode="FAILFAST")
        )
    else:
        counts = score_distribution(spark, data_dir)

    score, count = col("score"), col("count")
    total = zeroifnull(F.sum(count))
    count_up_to_threshold = zeroifnull(F.sum(when(score <= threshold, count)))
    return counts.agg(
        total.alias("total_posts"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        try_divide(F.sum(score * count), total).alias("mean_score"),
        percentile(score, 0.5, count).alias("median_score"),
        count_up_to_threshold.alias(f"posts_up_to_{threshold}"),
        try_divide(100 * count_up_to_threshold, total).alias(
            f"percent_up_to_{threshold}"
        ),
    )


def log_score_distribution(
    spark: SparkSession, data_dir: str, counts_csv: str | None = None
) -> DataFrame:
    """Return each score with its base-10 logarithm and frequency, for scatter plots."""
    if counts_csv:
        counts = (
            spark.read.schema(schemas.SCORE_COUNTS)
            .options(**CSV_READ)
            .csv(counts_csv, mode="FAILFAST")
        )
    else:
        counts = score_distribution(spark, data_dir)
    return counts.select("score", log10("score").alias("log_score"), "count")


def score_histograms(
    spark: SparkSession,
    data_dir: str,
    counts_csv: str | None = None,
    bins: int = 50,
    threshold: int = 100,
) -> DataFrame:
    """Compute three score histograms: all stories, all stories with twice the bins, and scores up to ``threshold``.

    Each uses equal-width bins between its minimum and maximum score. Only the last bin includes its upper edge, and
    empty bins are included in the output.
    """
    if counts_csv:
        counts = (
            spark.read.schema(schemas.SCORE_COUNTS)
            .options(**CSV_READ)
            .csv(counts_csv, mode="FAILFAST")
        )
    else:
        counts = score_distribution(spark, data_dir)

    zoom_name = f"up_to_{threshold}"
    bin_counts = map_from_arrays(
        lit([f"all_{bins}", f"all_{2 * bins}", zoom_name]), lit([bins, 2 * bins, bins])
    )
    scores = counts.select(
        "score", "count", explode(bin_counts).alias("histogram", "bins")
    ).filter((col("histogram") != zoom_name) | (col("score") <= threshold))

    histogram_window = Window.partitionBy("histogram")
    min_score = F.min("score").over(histogram_window)
    max_score = F.max("score").over(histogram_window)
    padding = when(min_score == max_score, 0.5).otherwise(0.0)
    scores = scores.withColumns(
        {"low": min_score - padding, "span": max_score - min_score + 2 * padding}
    )

    low = col("low")
    span = col("span")
    bin_count = col("bins")
    group_cols = ["histogram", "bins", "low", "span"]
    binned = scores.withColumn(
        "bin",
        least(((col("score") - low) * bin_count / span).cast("int"), bin_count - 1),
    )
    all_bins = (
        scores.select(*group_cols)
        .distinct()
        .withColumn("bin", explode(sequence(lit(0), bin_count - 1)))
    )
    return (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .groupBy(*group_cols, "bin")
        .agg(zeroifnull(F.sum("count")).alias("count"))
        .select(
            "histogram",
            "bin",
            (low + col("bin") * span / bin_count).alias("lower_edge"),
            (low + (col("bin") + 1) * span / bin_count).alias("upper_edge"),
            "count",
        )
    )


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for the numeric columns of score counts and posts.

    Spark's exact ``percentile`` collects all distinct values of a column in one task, and post timestamps are nearly
    unique. To avoid that, values are first counted in coarse bands, and only bands containing a quartile are searched.
    """
    ensure_checkpoint_dir(spark)
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    posts = (
        spark.read.schema(schemas.POSTS)
        .parquet(f"{data_dir}/posts.parquet")
        .select("score", "time", "comments")
    )
    score_counts = items.filter(is_valid_story()).groupBy("score").count().checkpoint()

    # An all-null row keeps the columns of an empty table in the output without affecting any statistic.
    null_row = spark.range(1, numPartitions=1).drop("id")
    unpivoted_counts, unpivoted_posts = (
        df.unionByName(null_row, allowMissingColumns=True)
        .withColumn("source", lit(source))
        .unpivot("source", df.columns, "column_name", "value")
        for source, df in (("score_counts", score_counts), ("posts", posts))
    )
    values = unpivoted_counts.unionByName(unpivoted_posts)
    keys = ["source", "column_name"]
    stats = values.groupBy(*keys).agg(
        F.count("value").alias("count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("std"),
        F.min("value").cast("double").alias("min"),
        F.max("value").cast("double").alias("max"),
    )

    # A quartile's zero-based rank may fall between two values, so interpolating it needs at most two bands.
    banded = values.filter(isnotnull("value")).withColumn(
        "band", shiftright("value", BAND_BITS)
    )
    col_window = Window.partitionBy(*keys)
    quartile_fractions = map_from_arrays(
        lit(list(QUARTILES)), lit(list(QUARTILES.values()))
    )
    quartile_bands = (
        banded.groupBy(*keys, "band")
        .count()
        .withColumns(
            {
                "end": F.sum("count").over(col_window.orderBy("band")),
                "total": F.sum("count").over(col_window),
            }
        )
        .select("*", explode(quartile_fractions).alias("quartile", "share"))
        .withColumns(
            {
                "start": col("end") - col("count"),
                "place": col("share") * (col("total") - 1),
            }
        )
        .filter((ceil("place") >= col("start")) & (floor("place") < col("end")))
        .select(*keys, "band", "quartile", "start", "place")
    )

    band_window = Window.partitionBy(*keys, "quartile", "start").orderBy("value")
    lower_value = F.min(when(col("end") > floor("place"), col("value")))
    upper_value = F.min(when(col("end") > ceil("place"), col("value")))
    quartiles = (
        banded.join(broadcast(quartile_bands), [*keys, "band"])
        .groupBy(*keys, "quartile", "start", "place", "value")
        .count()
        .withColumn("end", col("start") + F.sum("count").over(band_window))
        .groupBy(*keys, "quartile", "place")
        .agg(
            (lower_value + (upper_value - lower_value) * pmod("place", 1)).alias(
                "value"
            )
        )
        .groupBy(*keys)
        .pivot("quartile", list(QUARTILES))
        .max("value")
    )
    return stats.join(quartiles, keys, "left").select(
        *keys, "count", "mean", "std", "min", *QUARTILES, "max"
    )


def approx_monthly_score_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile score per month, with a relative rank error of ``1 / accuracy``."""
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    return (
        items.filter(is_valid_story())
        .groupBy(trunc(to_utc_ntz("time"), "month").alias("month"))
        .agg(
            F.count("*").alias("story_count"),
            percentile_approx("score", list(UPPER_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .select(
            date_format("month", "yyyy-MM").alias("month"),
            "story_count",
            *(
                get("quantiles", index).alias(name)
                for index, name in enumerate(UPPER_QUANTILES)
            ),
        )
    )


def approx_distinct_authors_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct authors and domains per year and overall (period ``all``).

    Yearly HyperLogLog sketches are merged for the overall estimate, so stories are scanned once and never shuffled.
    """
    items = spark.read.schema(schemas.SITE_ITEMS).parquet(
        f"{data_dir}/site_items.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    # Hash the values first because HLL sketches ignore empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(name), xxhash64(name)), REGISTER_BITS).alias(name)
        for name in ("author", "domain")
    ]
    yearly_sketches = (
        with_domain(items.filter(is_valid_story()), suffix_rules)
        .groupBy(year(to_utc_ntz("time")).alias("year"))
        .agg(F.count("*").alias("stories"), *sketches)
    )

    periods = yearly_sketches.withColumn(
        "period", explode(array(col("year").cast("string"), lit("all")))
    )
    default_total_row = spark.createDataFrame(
        pa.table({"period": ["all"], "stories": [0]})
    )
    return (
        periods.filter(isnotnull("period"))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("stories").alias("story_count"),
            hll_sketch_estimate(hll_union_agg("author")).alias("distinct_authors"),
            hll_sketch_estimate(hll_union_agg("domain")).alias("distinct_domains"),
        )
    )


# Equivalent DuckDB SQL queries.

SCORE_DISTRIBUTION_REPORT_SQL = f"""
SELECT count(*) AS total_posts, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       median(score) AS median_score, count(*) FILTER (score <= 100) AS posts_up_to_100,
       100 * avg((score <= 100)::INT) AS percent_up_to_100
FROM {VALID_STORIES_SQL}"""

LOG_SCORE_DISTRIBUTION_SQL = (
    f"SELECT score, log10(score) AS log_score, count FROM ({SCORE_DISTRIBUTION_SQL})"
)

SCORE_HISTOGRAMS_SQL = f"""
WITH members AS (
    SELECT histogram, bins, score::DOUBLE AS score
    FROM {VALID_STORIES_SQL}
    JOIN (VALUES ('all_50', 50), ('all_100', 100), ('up_to_100', 50)) h(histogram, bins)
      ON histogram <> 'up_to_100' OR score <= 100),
spans AS (
    SELECT histogram, bins, min(score) - (min(score) = max(score))::INT / 2 AS lo,
           max(score) + (min(score) = max(score))::INT / 2 AS hi
    FROM members GROUP BY ALL),
cells AS (SELECT *, unnest(range(bins))::INT AS bin FROM spans)
SELECT c.histogram, bin, lo + bin * (hi - lo) / c.bins AS lower_edge, lo + (bin + 1) * (hi - lo) / c.bins AS upper_edge,
       count(score) AS count
FROM cells c LEFT JOIN members m
  ON c.histogram = m.histogram AND bin = least(c.bins - 1, floor((score - lo) * c.bins / (hi - lo)))
GROUP BY ALL"""

DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, '{column}' AS column_name, count(x) AS count, avg(x) AS mean,
               stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max
        FROM (SELECT "{column}"::DOUBLE AS x FROM {relation})"""
    for source, relation, columns in (
        ("score_counts", f"({SCORE_DISTRIBUTION_SQL})", ("score", "count")),
        ("posts", "posts", ("score", "time", "comments")),
    )
    for column in columns
)
