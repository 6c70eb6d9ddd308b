"""Word vector jobs: nearest-neighbour search, title embeddings, similarity to top titles, and topic clustering.

All similarities are cosine similarities. These are undefined for zero vectors, which therefore match nothing.
"""

import logging
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from linktally.functions.columns import TITLE_WORDS_SQL, tokenize_title, to_utc_ntz
from linktally.functions.matrices import (
    pack_rows,
    sum_over_batches,
    to_lists,
    to_matrix,
    normalize_rows,
    unpack_rows,
)
from linktally.operators.partitioning import lookup_join, ensure_min_partitions
from linktally.operators.titles import (
    TITLE_SLOTS,
    WITH_TITLE_VECTOR_SQL,
    TitleEncoder,
    measure_word_vectors,
)
from linktally.sources import schemas
from linktally.sources.storage import ensure_checkpoint_dir

log = logging.getLogger(__name__)

# Words whose neighbours provide a quick sanity check of trained vectors.
PROBE_WORDS = ("computer", "programming", "data", "ai")

PAIRS = "word string, neighbour string, similarity double"
# Round similarities to this many decimals, so that vectors with the same direction tie exactly and sort by word.
SIMILARITY_DECIMALS = 12

SEED_WORDS_PER_CELL = 40
SEED_TITLES_PER_TOPIC = 256
CALIBRATION_WORDS = 512
# Approximate per-task limit on candidates (and likewise on queries), and the number of words compared per chunk.
TILE_ROWS, WORDS_PER_STEP = 32_768, 256


def _is_nonzero_vector(vector: str) -> Column:
    return (array_min(vector) != 0) | (array_max(vector) != 0)


def _top_k_pairs(
    words: pa.Array,
    points: np.ndarray,
    candidates: pa.Array,
    candidate_points: np.ndarray,
    k: int,
) -> pa.Table:
    """Return each word's ``k`` most similar candidates, excluding itself. Ties go to the earlier candidate."""
    similarities = (points @ candidate_points.T).round(SIMILARITY_DECIMALS)
    self_idx = pc.index_in(words, value_set=candidates).fill_null(-1).to_numpy()
    similarities[self_idx >= 0, self_idx[self_idx >= 0]] = -np.inf
    row_idx, matches = np.arange(len(points)), []
    for _ in range(k):
        best_idx = similarities.argmax(axis=1)
        matches.append((row_idx, best_idx, similarities[row_idx, best_idx]))
        similarities[row_idx, best_idx] = -np.inf
    rows, cols, values = map(np.concatenate, zip(*matches))
    pairs = pa.table(
        {
            "word": words.take(rows),
            "neighbour": candidates.take(cols),
            "similarity": values,
        }
    )
    return pairs.filter(values > -np.inf)


def _exact_neighbours(vectors: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a few probes in one full scan. Each batch emits only its top ``k`` per probe."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates, dim = batch.sort_by("word"), len(batch["vector"][0])
            points, candidate_points = (
                normalize_rows(to_matrix(side["vector"], dim))
                for side in (probes, candidates)
            )
            yield from _top_k_pairs(
                probes["word"], points, candidates["word"], candidate_points, k
            ).to_batches()

    rank = row_number().over(
        Window.partitionBy("word").orderBy(desc("similarity"), "neighbour")
    )
    return (
        vectors.mapInArrow(search_batches, PAIRS)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )


def _init_centroids(
    sample: DataFrame, dim: int, k: int, seed: int, init_mode: str
) -> np.ndarray:
    """Fit up to ``k`` centroids to ``point`` with MLlib; return one zero centroid if under two clusters are possible."""
    points = (
        sample.checkpoint()
        .filter(_is_nonzero_vector("point"))
        .select(array_to_vector("point").alias("features"))
    )
    if min(k, points.count()) < 2:
        return np.zeros((1, dim))
    return np.array(
        KMeans(k=k, seed=seed, maxIter=3, initMode=init_mode)
        .fit(points)
        .clusterCenters()
    )


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each point against each centroid; a higher score means a smaller Euclidean distance."""
    return points @ centroids.T - np.square(centroids).sum(axis=1) / 2


def nearest_words(
    spark: SparkSession, data_dir: str, probes: Sequence[str] = PROBE_WORDS, k: int = 3
) -> DataFrame:
    """Find the ``k`` words most similar to each probe word. Out-of-vocabulary probes return no rows."""
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    vectors = vectors.filter(_is_nonzero_vector("vector")).select("word", "vector")

    known_probes = vectors.filter(col("word").isin(list(probes))).toArrow()
    neighbours = _exact_neighbours(vectors, known_probes, k)
    return neighbours.select("word", "rank", "neighbour", "similarity").toDF(
        "probe", "rank", "word", "similarity"
    )


def approx_word_neighbours(
    spark: SparkSession, data_dir: str, k: int = 3, recall: float = 0.97, seed: int = 42
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours for every word, with exact cosine similarities.

    To avoid comparing all pairs, words are assigned to k-means cells and search only their nearest cells (an inverted
    file index; Jegou et al., *Product Quantization for Nearest Neighbor Search*, 2011). The number of cells searched
    is calibrated on a random sample to reach roughly the target ``recall`` for any distribution of vectors.

    Cells are grouped into blocks of many thousands of words, and each query is replicated to every block containing a
    cell it searches. Poorly clustered vectors have to search most cells, but are still shuffled only once per block.
    """
    ensure_checkpoint_dir(spark)
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )
    word_count, dim, _ = measure_word_vectors(vectors)
    vectors = vectors.filter(_is_nonzero_vector("vector")).select("word", "vector")
    sample_hash = xxhash64(lit(seed), "word")

    @arrow_udf("array<double>")
    def normalize(batch: pa.Array) -> pa.Array:
        return to_lists(normalize_rows(to_matrix(batch, dim)))

    # Train the centroids on about 40 sampled words per cell. All words are then indexed and queried.
    cell_count = math.isqrt(word_count)
    sample = vectors.filter(
        pmod(sample_hash, max(word_count, 1)) < cell_count * SEED_WORDS_PER_CELL
    )
    centroids = _init_centroids(
        sample.select(normalize("vector").alias("point")),
        dim,
        cell_count,
        seed,
        "random",
    )

    probes = vectors.orderBy(sample_hash).limit(CALIBRATION_WORDS).toArrow()
    exact_pairs = broadcast(_exact_neighbours(vectors, probes, k))
    ground_truth = (
        vectors.withColumnRenamed("word", "neighbour")
        .join(exact_pairs, "neighbour")
        .toArrow()
    )
    probe_idx = pc.index_in(ground_truth["word"], value_set=probes["word"]).to_numpy()
    cell_scores = _centroid_scores(
        normalize_rows(to_matrix(probes["vector"], dim)), centroids
    )[probe_idx]
    neighbour_cells = _centroid_scores(
        normalize_rows(to_matrix(ground_truth["vector"], dim)), centroids
    ).argmax(axis=1)
    cells_needed = (
        cell_scores
        >= cell_scores[np.arange(len(neighbour_cells)), neighbour_cells, None]
    ).sum(axis=1)
    nprobe = (
        int(np.quantile(cells_needed, recall, method="higher"))
        if len(ground_truth)
        else 1
    )
    log.info("Each word searches %d of %d cells", nprobe, len(centroids))

    block_count = math.ceil(2 * word_count / TILE_ROWS)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each word its nearest cell, a bitmap of the cells to search, and the blocks containing them."""
        for batch in batches:
            for chunk in pa.table(batch).to_batches(WORDS_PER_STEP):
                matrix = to_matrix(chunk["vector"], dim)
                nearest = np.argsort(
                    -_centroid_scores(normalize_rows(matrix), centroids),
                    axis=1,
                    kind="stable",
                )[:, :nprobe]
                is_searched = np.zeros((len(chunk), len(centroids)), bool)
                np.put_along_axis(is_searched, nearest, True, axis=1)
                yield pa.record_batch(
                    {
                        "word": chunk["word"],
                        "vector": pack_rows(matrix),
                        "cell": nearest[:, 0],
                        "searched": list(map(bytes, np.packbits(is_searched, axis=1))),
                        "blocks": list(map(np.unique, nearest % block_count)),
                    }
                )

    schema = (
        "word string, vector binary, cell bigint, searched binary, blocks array<bigint>"
    )
    indexed = (
        ensure_min_partitions(vectors).mapInArrow(assign_cells, schema).checkpoint()
    )

    # Among words with identical vectors, only the first k + 1 can appear in any top-k result.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("word"))
    candidates = indexed.withColumn("copy", duplicate_rank).filter(col("copy") <= k + 1)
    cols = ["word", "vector", "cell", "searched"]
    block_rows = candidates.select(
        *cols,
        pmod("cell", block_count or 1).alias("block"),
        lit("member").alias("side"),
    ).union(indexed.select(*cols, explode("blocks"), lit("searcher")))

    # Split each block's candidates ("member") and queries ("searcher") into bounded parts, one tile per pair of parts.
    sides = ("member", "searcher")
    block_sizes = block_rows.groupBy("block").agg(
        *(count_if(col("side") == side).alias(f"{side}s") for side in sides)
    )
    part_counts = block_sizes.withColumns(
        {f"{side}_parts": floor(col(f"{side}s") / TILE_ROWS) + 1 for side in sides}
    ).checkpoint()
    shuffle_rows = col("members") * col("searcher_parts") + col("searchers") * col(
        "member_parts"
    )
    log.info(
        "Shuffling %d copies of %d vectors",
        *part_counts.agg(zeroifnull(F.sum(shuffle_rows))).first(),
        word_count,
    )
    tiled = block_rows.join(
        broadcast(part_counts.drop("members", "searchers")), "block"
    )
    for side in sides:
        hashed_part = array(pmod(xxhash64("word"), f"{side}_parts"))
        all_parts = sequence(lit(0), col(f"{side}_parts") - 1)
        parts = when(col("side") == side, hashed_part).otherwise(all_parts)
        tiled = tiled.withColumn(f"{side}_part", explode(parts))

    def search_tile(tile: pa.Table) -> pa.Table:
        candidates, queries = (
            tile.filter(pc.equal(tile["side"], side)).sort_by("word") for side in sides
        )
        candidate_points = normalize_rows(unpack_rows(candidates["vector"], dim))
        cells = candidates["cell"].to_numpy()
        matches = [
            pa.schema(
                {
                    "word": pa.string(),
                    "neighbour": pa.string(),
                    "similarity": pa.float64(),
                }
            ).empty_table()
        ]
        # Queries in one cell search mostly the same cells, so sort by cell and search the union of each chunk's cells.
        for chunk in queries.sort_by("cell").to_batches(WORDS_PER_STEP):
            bitmaps = np.frombuffer(
                b"".join(chunk["searched"].to_pylist()), np.uint8
            ).reshape(len(chunk), -1)
            indices = np.flatnonzero(
                np.unpackbits(np.bitwise_or.reduce(bitmaps))[cells]
            )
            if len(indices):
                points = normalize_rows(unpack_rows(chunk["vector"], dim))
                matches.append(
                    _top_k_pairs(
                        chunk["word"],
                        points,
                        candidates["word"].take(indices),
                        candidate_points[indices],
                        k,
                    )
                )
        return pa.concat_tables(matches)

    pairs = tiled.groupBy("block", "member_part", "searcher_part").applyInArrow(
        search_tile, PAIRS
    )
    rank = row_number().over(
        Window.partitionBy("word").orderBy(desc("similarity"), "neighbour")
    )
    return pairs.select("word", rank.alias("rank"), "neighbour", "similarity").filter(
        col("rank") <= k
    )


def title_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary coverage of titles per year, to show when the word vectors need retraining."""
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    vectors = spark.read.schema(schemas.WORD_VECTORS).parquet(
        f"{data_dir}/word_vectors.parquet"
    )

    year = F.year(to_utc_ntz(timestamp_seconds("time")))
    titled_posts = posts.filter(isnotnull("title")).withColumn("year", year)
    words = titled_posts.select(
        "id", "year", explode_outer(tokenize_title("title")).alias("word")
    )
    titles = (
        lookup_join(words, vectors.select("word", "token_index"), "word")
        .groupBy("id", "year")
        .agg(count("word").alias("words"), count("token_index").alias("known"))
    )
    return titles.groupBy("year").agg(
        count("*").alias("title_count"),
        F.sum("words").alias("word_count"),
        F.sum("known").alias("known_word_count"),
        try_divide(F.sum("known"), F.sum("words")).alias("known_share"),
        count_if(col("known") == 0).alias("titles_without_known_words"),
        count_if(col("known") > TITLE_SLOTS).alias("truncated_titles"),
    )


def with_title_vector(
    df: DataFrame, titles: TitleEncoder, key: str = "id"
) -> DataFrame:
    """Add ``title_vector``, the mean of word vectors zero-padded to 20 slots, and ``known_words``, the slots filled."""
    prepared, pool = titles.prepare_pooling(df, key)

    @arrow_udf("known_words int, title_vector array<double>")
    def pool_titles(title_inputs: pa.Array) -> pa.Array:
        counts, vectors = pool(title_inputs)
        return pa.StructArray.from_arrays(
            [counts.astype(np.int32), to_lists(vectors)],
            ["known_words", "title_vector"],
        )

    return prepared.withColumn("pooled", pool_titles("title_input")).select(
        *df.columns, "pooled.*"
    )


def pool_title_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each post's title as the mean of its word vectors, using the same pooling as the score model."""
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    titles = TitleEncoder(
        spark.read.schema(schemas.WORD_VECTORS).parquet(
            f"{data_dir}/word_vectors.parquet"
        )
    )
    return with_title_vector(
        ensure_min_partitions(posts.filter(isnotnull("title")).select("id", "title")),
        titles,
    ).drop("title")


def similarity_to_top_titles(
    spark: SparkSession, data_dir: str, n: int = 100
) -> DataFrame:
    """Return each draft's highest title similarity to the ``n`` top-scoring posts, and the id of the nearest post."""
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    requests = spark.read.schema(schemas.PREDICTION_REQUESTS).parquet(
        f"{data_dir}/prediction_requests.parquet"
    )
    titles = TitleEncoder(
        spark.read.schema(schemas.WORD_VECTORS).parquet(
            f"{data_dir}/word_vectors.parquet"
        )
    )

    # The top n titles with nonzero vectors are nearly always in the top 10n posts. If not, fall back to all posts.
    sort_order = [desc("score"), "id"]
    scored_posts = posts.filter(isnotnull("score") & isnotnull("title")).select(
        "id", "score", "title"
    )
    for candidates in (scored_posts.orderBy(*sort_order).limit(10 * n), scored_posts):
        embedded = with_title_vector(candidates, titles).filter(
            _is_nonzero_vector("title_vector")
        )
        top_posts = embedded.orderBy(*sort_order).limit(n).toArrow()
        if len(top_posts) == n:
            break
    top_ids = top_posts["id"].to_numpy()
    top_points = normalize_rows(to_matrix(top_posts["title_vector"], titles.width))

    drafts, pool = titles.prepare_pooling(
        requests.select("request_id", "title").distinct(), "request_id"
    )

    @arrow_udf("best_similarity double, nearest_post_id bigint")
    def find_nearest_post(title_inputs: pa.Array) -> pa.Array:
        points = normalize_rows(pool(title_inputs)[1])
        similarities = points @ top_points.T
        best = [similarities.max(axis=1), top_ids[similarities.argmax(axis=1)]]
        return pa.StructArray.from_arrays(
            best, ["best_similarity", "nearest_post_id"], mask=pa.array(~points.any(1))
        )

    match = (
        find_nearest_post("title_input")
        if len(top_posts)
        else lit(None).cast(find_nearest_post.returnType)
    )
    return drafts.withColumn("match", match).select("request_id", "match.*")


def title_topics(
    spark: SparkSession,
    data_dir: str,
    topics: int = 20,
    misplaced_share: float = 0.01,
    max_passes: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Cluster posts by k-means on normalized title vectors, returning each post's topic and distance to its centroid.

    MLlib initializes the centroids from a bounded sample. Lloyd's algorithm then iterates over all posts until at most
    ``misplaced_share`` of them would be reassigned to another topic. Each iteration recomputes the title vectors
    rather than caching them as MLlib would, since they take forty times as much space as the words. Raises
    ``ArithmeticError`` if the clustering has not converged after ``max_passes`` iterations.
    """
    ensure_checkpoint_dir(spark)
    posts = spark.read.schema(schemas.POSTS).parquet(f"{data_dir}/posts.parquet")
    titles = TitleEncoder(
        spark.read.schema(schemas.WORD_VECTORS).parquet(
            f"{data_dir}/word_vectors.parquet"
        )
    )
    prepared, pool = titles.prepare_pooling(
        ensure_min_partitions(posts.filter(isnotnull("title")).select("id", "title"))
    )
    prepared = prepared.drop("title").checkpoint()

    @arrow_udf("array<double>")
    def embed(title_inputs: pa.Array) -> pa.Array:
        return to_lists(normalize_rows(pool(title_inputs)[1]))

    sample_hash = pmod(xxhash64(lit(seed), "id"), max(prepared.count(), 1))
    sample = prepared.filter(sample_hash < topics * SEED_TITLES_PER_TOPIC).select(
        embed("title_input").alias("point")
    )
    means = _init_centroids(sample, titles.width, topics, seed, "k-means||")

    # Posts are assigned to the nearest of "centroids"; "means" holds the means of the resulting clusters.
    centroids = means

    def compute_cluster_stats(title_inputs: pa.Array) -> np.ndarray:
        """Assign points to the nearest mean and return each cluster's vector sum, size and reassignment count."""
        points = normalize_rows(pool(title_inputs)[1])
        new_labels, labels = (
            _centroid_scores(points, candidates).argmax(axis=1)
            for candidates in (means, centroids)
        )
        membership = (new_labels == np.arange(len(means))[:, None]) & points.any(axis=1)
        is_reassigned = membership & (new_labels != labels)
        return np.column_stack(
            [
                membership.astype(float) @ points,
                membership.sum(axis=1),
                is_reassigned.sum(axis=1),
            ]
        )

    for iteration in range(max_passes):
        stats = sum_over_batches(
            prepared.select("title_input"),
            compute_cluster_stats,
            (len(means), titles.width + 2),
        )
        sums, sizes, reassignments = np.split(stats, [-2, -1], axis=1)
        if iteration and reassignments.sum() <= misplaced_share * sizes.sum():
            break
        centroids, means = means, np.where(
            sizes > 0, sums / np.maximum(sizes, 1), means
        )
    else:
        raise ArithmeticError(
            f"The topics have not converged after {max_passes} passes"
        )

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = normalize_rows(pool(batch["title_input"])[1])
            topic = _centroid_scores(points, centroids).argmax(axis=1).astype(np.int32)
            distance = np.linalg.norm(points - means[topic], axis=1)
            yield pa.record_batch(
                {"id": batch["id"], "topic": topic, "distance": distance}
            ).filter(points.any(axis=1))

    return prepared.mapInArrow(assign_topics, "id bigint, topic int, distance double")


# Equivalent queries in DuckDB SQL.

NEAREST_WORDS_SQL = """
WITH directed AS (SELECT word, vector::DOUBLE[] AS v FROM word_vectors WHERE list_inner_product(v, v) > 0)
SELECT probe, row_number() OVER (PARTITION BY probe ORDER BY round(similarity, 12) DESC, word)::INT AS rank, word,
       similarity
FROM (SELECT p.word AS probe, w.word, list_cosine_similarity(p.v, w.v) AS similarity
      FROM directed p JOIN directed w ON p.word <> w.word WHERE p.word IN ('computer', 'programming', 'data', 'ai'))
QUALIFY rank <= 3"""

TITLE_VOCABULARY_COVERAGE_SQL = f"""
WITH titled AS (SELECT id, year(make_timestamp(time * 1000000::BIGINT))::INT AS year, {TITLE_WORDS_SQL} AS words
                FROM posts WHERE title IS NOT NULL),
hits AS (SELECT id, count(*) AS known FROM (SELECT id, unnest(words) AS word FROM titled)
         SEMI JOIN word_vectors USING (word) GROUP BY id)
SELECT year, count(*) AS title_count, sum(len(words))::BIGINT AS word_count,
       coalesce(sum(known), 0)::BIGINT AS known_word_count, known_word_count / nullif(word_count, 0) AS known_share,
       count(*) - count(known) AS titles_without_known_words, count(*) FILTER (known > 20) AS truncated_titles
FROM titled LEFT JOIN hits USING (id) GROUP BY year"""

TITLE_VECTORS_SQL = f"""
SELECT id, known_words, title_vector FROM {WITH_TITLE_VECTOR_SQL.format(titles="posts")} WHERE title IS NOT NULL"""
