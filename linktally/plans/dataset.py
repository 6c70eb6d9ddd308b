"""Prepare the score model's training data from the post archive: clean posts, id mappings, splits and minibatches.

A *clean* post has a non-negative score, a title, and a URL with a valid domain. Its author and time may be null.
"""

import logging
import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log1p,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linktally.functions.columns import (
    TIME_FEATURE_COUNT,
    TIME_FEATURES_SQL,
    TITLE_WORDS_SQL,
    time_features,
)
from linktally.operators.concurrency import JobPool, run_concurrently
from linktally.operators.links import WITH_DOMAIN_SQL, with_domain
from linktally.operators.partitioning import (
    lookup_join,
    number_rows,
    ensure_min_partitions,
)
from linktally.operators.titles import (
    TITLE_SLOTS,
    TITLE_SLOTS_SQL,
    TitleEncoder,
    measure_word_vectors,
)
from linktally.sources import schemas
from linktally.sources.schemas import CSV_READ, CSV_WRITE
from linktally.sources.storage import ensure_checkpoint_dir, scratch_dir

log = logging.getLogger(__name__)

# Minimum number of clean posts for an author or domain to get its own id, and therefore its own embedding.
MIN_POSTS = {"author": 3, "domain": 4}
SPLIT_NAMES = ("train", "validation", "test")


def clean_posts(posts: DataFrame, suffix_rules: DataFrame) -> DataFrame:
    """Filter to clean posts and add their ``domain``."""
    valid_posts = posts.where(
        (col("score") >= 0) & isnotnull("title") & isnotnull("url")
    )
    return with_domain(valid_posts, suffix_rules).where(isnotnull("domain"))


def count_entities(posts: DataFrame) -> DataFrame:
    """Count posts per author and per domain in one pass, including nulls. Returns ``(kind, value, count)``."""
    return (
        posts.unpivot([], list(MIN_POSTS), "kind", "value")
        .groupBy("kind", "value")
        .count()
    )


def assign_entity_ids(counts: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Assign a zero-based ``value_id`` to the frequent values of each kind, ordered by descending count, then name.

    Also returns the number of ids per kind, which serves as the out-of-vocabulary id for rare and null values.
    """
    is_author = col("kind") == "author"
    min_posts = when(is_author, MIN_POSTS["author"]).otherwise(MIN_POSTS["domain"])
    frequent = counts.where(isnotnull("value") & (col("count") >= min_posts))

    # Index both kinds with a single sort; authors come first.
    indexed, total = number_rows(frequent, ["kind", desc("count"), "value"], "place")
    author_count = indexed.where(is_author).count()
    value_id = col("place") - when(is_author, 0).otherwise(author_count)
    id_maps = indexed.select(
        "kind", "value", "count", value_id.cast("int").alias("value_id")
    )
    return id_maps, {"author": author_count, "domain": total - author_count}


def with_entity_ids(
    posts: DataFrame, id_maps: DataFrame, id_counts: Mapping[str, int]
) -> DataFrame:
    """Add ``author_id`` and ``domain_id`` from the result of :func:`assign_entity_ids`."""
    for kind, unknown_id in id_counts.items():
        id_lookup = (
            id_maps.where(col("kind") == kind)
            .select("value", "value_id")
            .toDF(kind, f"{kind}_id")
        )
        posts = lookup_join(posts, id_lookup, kind).fillna({f"{kind}_id": unknown_id})
    return posts


def with_random_split(
    posts: DataFrame, shares: Mapping[str, float], seed: int, with_index: bool = False
) -> DataFrame:
    """Add a ``split`` column holding a key of ``shares``. Each split is within one row of its target size.

    Posts are ordered by a hash of the seed and their id, so the result is independent of partitioning and row order.
    ``with_index`` also adds ``place``, the row index in that order. Each split covers a contiguous index range.
    """
    if any(share < 0 for share in shares.values()) or not math.isclose(
        sum(shares.values()), 1
    ):
        raise ValueError(
            f"Shares must not be negative and must sum to 1: {dict(shares)}"
        )
    shuffled, total = number_rows(
        posts, [xxhash64(lit(f"split:{seed}"), "id"), "id"], "place"
    )
    cumulative_shares = list(
        accumulate(Fraction(str(share)) for share in shares.values())
    )
    split_ends = [
        round(total * share / cumulative_shares[-1]) for share in cumulative_shares
    ]
    split = coalesce(
        *(when(col("place") < end, name) for name, end in zip(shares, split_ends))
    )
    return shuffled.select(
        *(shuffled if with_index else posts).columns, split.alias("split")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw archive in one pass, counting null, empty and populated scores, titles and URLs."""
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    score = col("score")
    title = col("title")
    url = col("url")
    return posts.agg(
        count_if(score.isNull()).alias("missing_score"),
        count_if(score < 0).alias("negative_score"),
        count_if(score == 0).alias("zero_score"),
        count_if(score > 0).alias("positive_score"),
        count_if(title.isNull()).alias("null_title"),
        count_if(title == "").alias("empty_title"),
        count_if(title != "").alias("has_title"),
        count_if(url.isNull()).alias("null_url"),
        count_if(url == "").alias("empty_url"),
        count_if(url != "").alias("has_url"),
    )


def resolve_domains(
    spark: SparkSession, data_dir: str, include_private: bool = False
) -> DataFrame:
    """Resolve each archived post's URL to its registrable domain, or null if it has none."""
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    return with_domain(posts.select("id", "url"), suffix_rules, include_private)


def save_dataset(cleaned: DataFrame, output_dir: str) -> DataFrame:
    """Write clean posts and their author and domain counts, and return the posts read back from storage."""
    cleaned.write.mode("overwrite").parquet(f"{output_dir}/clean_posts.parquet")
    dataset = cleaned.sparkSession.read.schema(schemas.CLEAN_POSTS).parquet(
        f"{output_dir}/clean_posts.parquet"
    )

    def save_counts(kind: str) -> None:
        counts = dataset.groupBy(kind).count().orderBy(desc("count"), kind)
        counts.write.mode("overwrite").options(**CSV_WRITE).csv(
            f"{output_dir}/{kind}_counts.csv"
        )

    with JobPool(cleaned.sparkSession, len(MIN_POSTS)) as pool:
        list(pool.map(save_counts, MIN_POSTS))
    return dataset


def prepare_training_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_path: str | None = None,
) -> DataFrame:
    """Write the training dataset: clean posts and their author and domain counts.

    Reads the ``posts`` table unless ``archive_path`` is given. Rerunning overwrites the dataset.
    """
    output_dir = output_dir or scratch_dir(spark, "dataset")
    posts = spark.read.schema(schemas.POSTS).parquet(
        archive_path or f"{data_dir}/posts.parquet"
    )
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    dataset = save_dataset(clean_posts(posts, suffix_rules), output_dir)
    log.info(
        "Cleaning kept %d of %d posts",
        *run_concurrently(spark, dataset.count, posts.count),
    )
    return dataset


def author_domain_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count clean posts per author and per domain, and export both frequency tables, most frequent first."""
    output_dir = output_dir or scratch_dir(spark, "dataset")
    ensure_checkpoint_dir(spark)
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    # Checkpoint so that both exports reuse a single scan and sort.
    counts = (
        count_entities(clean_posts(posts, suffix_rules))
        .orderBy("kind", desc("count"), "value")
        .checkpoint()
    )

    saved = {}
    for kind in MIN_POSTS:
        path = f"{output_dir}/{kind}_counts.csv"
        kind_df = counts.where(col("kind") == kind).select(
            col("value").alias(kind), "count"
        )
        kind_df.write.mode("overwrite").options(**CSV_WRITE).csv(path)
        saved[kind] = (
            spark.read.schema(kind_df.schema)
            .options(**CSV_READ)
            .csv(path)
            .select(lit(kind), kind, "count")
        )
    return saved["author"].union(saved["domain"]).toDF("kind", "value", "count")


def frequency_coverage(
    spark: SparkSession, data_dir: str, keep: float = 0.8
) -> DataFrame:
    """Report the post coverage of the top ``keep`` fraction of authors and of domains by frequency.

    The cutoff is the count at index ``ceil((1 - keep) * (n - 1))`` of the ``n`` counts in ascending order. All values
    at or above it are kept. The windows run over distinct counts, of which there are at most ``sqrt(2N)`` for N posts.
    """
    if not 0 <= keep <= 1:
        raise ValueError(f"keep must lie between 0 and 1, not {keep}")
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    hist = (
        count_entities(clean_posts(posts, suffix_rules))
        .groupBy("kind", "count")
        .agg(F.count("*").alias("keys"))
    )

    kind_window = Window.partitionBy("kind")
    drop_fraction = 1 - Fraction(str(keep))
    bin_last_index = F.sum("keys").over(kind_window.orderBy("count")) - 1
    last_index = F.sum("keys").over(kind_window) - 1
    hist = hist.withColumn(
        "kept",
        bin_last_index * drop_fraction.denominator
        >= last_index * drop_fraction.numerator,
    )

    key_count = col("keys")
    count = col("count")
    is_kept = col("kept")
    coverage = hist.groupBy("kind").agg(
        F.sum(key_count).alias("original_keys"),
        F.sum(key_count * count).alias("original_count"),
        F.min(when(is_kept, count)).alias("cut_off"),
        F.sum(when(is_kept, key_count)).alias("kept_keys"),
        F.sum(when(is_kept, key_count * count)).alias("kept_count"),
    )
    return coverage.withColumn("kept_share", try_divide("kept_count", "original_count"))


def build_id_maps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the author and domain counts, then assign dense ids to the frequent values in those files."""
    id_maps, _ = assign_entity_ids(author_domain_counts(spark, data_dir, output_dir))
    return id_maps


def feature_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score model's input dimensions. Each vocabulary has one extra id for padding or unknown values."""
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )

    vocab_size, embedding_dim, _ = measure_word_vectors(vectors)
    counts = count_entities(clean_posts(posts, suffix_rules)).where(isnotnull("value"))
    return counts.agg(
        lit(vocab_size + 1).cast("bigint").alias("title_token_ids"),
        lit(embedding_dim).alias("title_embedding_size"),
        lit(TITLE_SLOTS).alias("title_token_length"),
        *(
            (count_if((col("kind") == kind) & (col("count") >= min_posts)) + 1).alias(
                f"{kind}_token_ids"
            )
            for kind, min_posts in MIN_POSTS.items()
        ),
        lit(TIME_FEATURE_COUNT).alias("time_features"),
    )


def encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each clean post as the model's token ids, author id, domain id, time features and label."""
    ensure_checkpoint_dir(spark)
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )

    cleaned = clean_posts(posts, suffix_rules).drop("url", "comments").checkpoint()
    id_maps, id_counts = assign_entity_ids(count_entities(cleaned))

    return with_entity_ids(
        TitleEncoder(vectors).with_token_ids(cleaned), id_maps, id_counts
    ).select(
        "id",
        log1p("score").alias("log_score"),
        "tokenized_title",
        "author_id",
        "domain_id",
        time_features(timestamp_seconds("time")).alias("time_features"),
    )


def split_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shares: Sequence[float] = (0.8, 0.1, 0.1),
    seed: int = 42,
) -> DataFrame:
    """Randomly split the clean posts into training, validation and test sets, and write them partitioned by split."""
    path = f"{output_dir or scratch_dir(spark, 'dataset')}/post_splits.parquet"
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    cleaned = clean_posts(posts, suffix_rules).select(
        "id", "author", "title", "domain", "time", "score"
    )
    splits = with_random_split(
        cleaned, dict(zip(SPLIT_NAMES, shares, strict=True)), seed
    )

    splits.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("split").parquet(path)
    return (
        spark.read.schema(splits.schema)
        .parquet(path)
        .select("id", "domain", "score", "split")
    )


def shuffle_minibatches(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 128,
    epochs: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Shuffle the clean posts for each epoch and assign them to minibatches, keeping any final partial batch.

    All epochs share one distributed sort on a hash of the seed, epoch and post id.
    """
    if batch_size < 1 or epochs < 1:
        raise ValueError("batch_size and epochs must be positive")
    ensure_checkpoint_dir(spark)
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    suffix_rules = spark.read.schema(schemas.SUFFIX_RULES).parquet(
        f"{data_dir}/suffix_rules.parquet"
    )

    post_ids = clean_posts(posts, suffix_rules).select("id").checkpoint()
    epoch_posts = post_ids.select(
        explode(sequence(lit(1), lit(epochs))).alias("epoch"), "id"
    ).withColumn("draw", xxhash64(lit(f"minibatch:{seed}"), "epoch", "id"))
    shuffled, total = number_rows(epoch_posts, ["epoch", "draw", "id"], "place")

    index_in_epoch = pmod("place", max(total // epochs, 1))
    batch = floor(index_in_epoch / batch_size)
    index_in_batch = pmod(index_in_epoch, batch_size).cast("int")
    return shuffled.select(
        "epoch", "id", batch.alias("batch"), index_in_batch.alias("slot")
    )


def label_and_words(post: dict[str, Any]) -> dict[str, Any] | None:
    """Return a post's label and title tokens, or None if it is invalid. Example mapper for :func:`filter_map_posts`."""
    if None in (post["score"], post["title"], post["url"]) or post["score"] < 0:
        return None
    tokens = re.sub("[^a-z0-9 ]", "", post["title"].lower()).split()
    return {
        "id": post["id"],
        "author": post["author"],
        "log_score": math.log1p(post["score"]),
        "title_words": tokens,
    }


def filter_map_posts(
    spark: SparkSession,
    data_dir: str,
    function: Callable[[dict[str, Any]], Mapping[str, Any] | None] = label_and_words,
    schema: str = "id bigint, author string, log_score double, title_words array<string>",
) -> DataFrame:
    """Apply a Python function to each post as a dict and drop None results. The rest must match ``schema``.

    Posts are passed as Arrow batches without converting to pandas, so nulls become None and large integers keep their
    precision. Prefer native column expressions where possible.
    """
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                result
                for result in map(function, batch.to_pylist())
                if result is not None
            ]
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return ensure_min_partitions(posts).mapInArrow(map_batches, schema)


# Equivalent DuckDB SQL queries.

FIELD_COMPLETENESS_SQL = """
SELECT count(*) - count(score) AS missing_score, count(*) FILTER (score < 0) AS negative_score,
       count(*) FILTER (score = 0) AS zero_score, count(*) FILTER (score > 0) AS positive_score,
       count(*) - count(title) AS null_title, count(*) FILTER (title = '') AS empty_title,
       count(nullif(title, '')) AS has_title, count(*) - count(url) AS null_url,
       count(*) FILTER (url = '') AS empty_url, count(nullif(url, '')) AS has_url
FROM posts"""

POST_DOMAINS_SQL = (
    f"SELECT id, url, domain FROM {WITH_DOMAIN_SQL.format(links='posts')}"
)

CLEAN_POSTS_SQL = f"""
SELECT * FROM {WITH_DOMAIN_SQL.format(links="posts")} WHERE score >= 0 AND title IS NOT NULL AND domain IS NOT NULL"""

AUTHOR_DOMAIN_COUNTS_SQL = f"""
SELECT kind, value, count(*) AS count
FROM (SELECT unnest(['author', 'domain']) AS kind, unnest([author, domain]) AS value FROM ({CLEAN_POSTS_SQL}))
GROUP BY ALL"""

FREQUENCY_COVERAGE_SQL = f"""
SELECT kind, len(counts) AS original_keys, list_sum(counts)::BIGINT AS original_count, cut_off,
       len(kept) AS kept_keys, list_sum(kept)::BIGINT AS kept_count, kept_count / original_count AS kept_share
FROM (SELECT *, list_filter(counts, lambda c: c >= cut_off) AS kept
      FROM (SELECT *, counts[(len(counts) + 3) // 5 + 1] AS cut_off
            FROM (SELECT kind, list(count ORDER BY count) AS counts FROM ({AUTHOR_DOMAIN_COUNTS_SQL}) GROUP BY 1)))"""

ID_MAPS_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY count DESC, value) - 1)::INT AS value_id
FROM ({AUTHOR_DOMAIN_COUNTS_SQL}) WHERE value IS NOT NULL AND count >= CASE kind WHEN 'author' THEN 3 ELSE 4 END"""

FEATURE_CARDINALITIES_SQL = f"""
SELECT (SELECT count(*) + 1 FROM word_vectors) AS title_token_ids,
       (SELECT max(len(vector))::INT FROM word_vectors) AS title_embedding_size, 20 AS title_token_length,
       count(*) FILTER (kind = 'author') + 1 AS author_token_ids,
       count(*) FILTER (kind = 'domain') + 1 AS domain_token_ids, 5 AS time_features
FROM ({ID_MAPS_SQL})"""

ENCODED_POSTS_SQL = f"""
WITH clean AS (SELECT *, make_timestamp(time * 1000000::BIGINT) AS utc_time FROM ({CLEAN_POSTS_SQL})),
ids AS ({ID_MAPS_SQL}),
titles AS (
    SELECT id, list(token_index ORDER BY pos) AS tokens FROM {TITLE_SLOTS_SQL.format(titles="clean")} GROUP BY id)
SELECT id, ln(score + 1::DOUBLE) AS log_score,
       list_resize(coalesce(tokens, []), 20, (SELECT count(*) FROM word_vectors))::INT[] AS tokenized_title,
       coalesce(a.value_id, (SELECT count(*) FROM ids WHERE kind = 'author'))::INT AS author_id,
       coalesce(d.value_id, (SELECT count(*) FROM ids WHERE kind = 'domain'))::INT AS domain_id,
       CASE WHEN time IS NOT NULL THEN {TIME_FEATURES_SQL.format(time="utc_time")} END AS time_features
FROM clean LEFT JOIN titles USING (id)
LEFT JOIN ids a ON a.kind = 'author' AND a.value = author LEFT JOIN ids d ON d.kind = 'domain' AND d.value = domain"""

LABELS_AND_WORDS_SQL = f"""
SELECT id, author, ln(score + 1::DOUBLE) AS log_score, {TITLE_WORDS_SQL} AS title_words
FROM posts WHERE score >= 0 AND title IS NOT NULL AND url IS NOT NULL"""
