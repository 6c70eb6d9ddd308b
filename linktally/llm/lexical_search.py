"""Rank documents for text queries by BM25, using the hybrid query evaluation of Fontoura et al. (2011).

The first corpus scan computes each query term's document frequency. In the second, every task builds posting lists for
its own documents, one segment at a time, and evaluates all queries against them:

1. A query's short posting lists are summed term-at-a-time into accumulators. The k-th highest sum is the initial
   threshold.
2. The accumulators are then treated as one more posting list with an upper bound, and evaluated document-at-a-time with
   the long lists. Lists whose combined upper bounds are below the threshold are non-essential: they generate no
   candidates and are only probed for candidates from the other lists that can still reach the threshold (MaxScore).

Only each task's top ``k`` documents per query are shuffled, never document texts or postings. Scores are integers, so
they do not depend on summation order.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    octet_length,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from linktally.functions.matrices import sum_over_batches
from linktally.llm.text_arrays import (
    binary_column,
    flatten_bytes,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from linktally.operators.partitioning import BYTES_PER_FIELD, ensure_min_partitions
from linktally.sources.storage import ensure_checkpoint_dir

# Terms are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
IS_TERM_BYTE = bytes(byte not in SEPARATORS for byte in range(256))

QUERY_BLOCK_BYTES = 4 << 20
SLICE_BYTES = 2 << 20
# A posting list is short if it contains at most this fraction of its segment's documents.
SHORT_LIST_SHARE = 0.05
# Number of documents evaluated between threshold updates. Batching lets NumPy vectorize the lookups.
STRIDE = 256
TASKS_PER_MERGE = 1024
WINNERS = "query_id bigint, text_hash bigint, doc_id bigint, score bigint"

# Equivalent DuckDB query that ranks by exhaustively scoring every document.
RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, row_number() OVER () AS row, doc_id AS id, text FROM documents
    UNION ALL SELECT true, row_number() OVER (), * FROM (SELECT DISTINCT item_id, text FROM benchmark)
), terms AS MATERIALIZED (
    SELECT is_item, row, id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
           count(*) AS tf
    FROM (SELECT *, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY row) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT row) OVER () AS docs, sum(tf) OVER () AS total
    FROM terms WHERE NOT is_item
), scored AS (
    SELECT q.row AS item, q.id AS item_id, p.row, p.id AS doc_id,
           sum(q.tf * floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * p.tf // (1000 * p.tf + 12 * (75 + 25 * n * docs // total))))::BIGINT AS score
    FROM terms q JOIN postings p USING (term) WHERE q.is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters for term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must lie between 0 and 100 percent: {self}"
            )


class Statistics(NamedTuple):
    """Corpus-level statistics for BM25 scoring. Documents with no terms are excluded."""

    documents: int
    terms: int
    weights: np.ndarray  # IDF weight of each term in the query vocabulary.

    @classmethod
    def of(
        cls, num_docs: int, total_terms: int, holders: Iterable[int]
    ) -> "Statistics":
        """Build the statistics, computing IDF weights from the document frequencies in ``holders``."""
        idf_weights = [
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
            for doc_freq in holders
        ]
        return cls(int(num_docs), int(total_terms), np.array(idf_weights, np.int64))


class PostingList(NamedTuple):
    """Ascending document indices and their impact scores.

    ``repeats`` is the query term frequency, which multiplies each impact. ``bound`` is the maximum score contribution.
    """

    docs: np.ndarray
    impacts: np.ndarray
    repeats: int
    bound: int

    def seek(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return this list's score contribution for each given document, skipping the postings in between."""
        positions = self.docs[:-1].searchsorted(doc_indices)
        return (
            self.impacts[positions]
            * (self.docs[positions] == doc_indices)
            * self.repeats
        )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts and return a flat array of terms and the term count per text."""
    data, offsets = flatten_bytes(texts)
    delimited = np.insert(data, offsets, SEPARATORS[0]).tobytes()
    is_term = np.frombuffer(delimited.translate(IS_TERM_BYTE), bool)
    starts, ends = np.flatnonzero(is_term[1:] != is_term[:-1]).reshape(-1, 2).T
    term_bytes = np.frombuffer(
        delimited.translate(bytes(range(256)).lower(), SEPARATORS), np.uint8
    )
    first_term_indices = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    return binary_column(term_bytes, lengths_to_offsets(ends - starts)), np.diff(
        first_term_indices
    )


def invert(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build postings for the terms in ``vocabulary``, sorted by term index and document index.

    Returns each term's document frequency, each posting's document index and term frequency, and each document's length
    in terms.
    """
    keys = []
    term_freqs = []
    doc_lengths = []
    doc_offset = 0
    for batch in slice_batches(
        [pa.record_batch({"text": texts})], max_bytes=SLICE_BYTES
    ):
        terms, term_counts = split_terms(batch["text"])
        term_ids = pc.index_in(terms, vocabulary)
        batch_doc_indices = np.repeat(
            np.arange(doc_offset, doc_offset + len(batch)), term_counts
        )[np.asarray(term_ids.is_valid())]
        batch_keys, batch_freqs = np.unique(
            term_ids.drop_null().to_numpy() * np.int64(len(texts)) + batch_doc_indices,
            return_counts=True,
        )
        keys.append(batch_keys)
        term_freqs.append(batch_freqs)
        doc_lengths.append(term_counts)
        doc_offset += len(batch)
    keys, term_freqs, doc_lengths = map(np.concatenate, (keys, term_freqs, doc_lengths))
    order = np.argsort(keys, kind="stable")
    posting_term_ids, doc_indices = np.divmod(keys[order], len(texts))
    return (
        np.bincount(posting_term_ids, minlength=len(vocabulary)),
        doc_indices,
        term_freqs[order],
        doc_lengths,
    )


class Segment:
    """An in-memory inverted index for one batch of documents, built from the output of :func:`invert`."""

    def __init__(
        self,
        doc_ids: pa.Array,
        postings: tuple[np.ndarray, ...],
        corpus_stats: Statistics,
        bm25: Bm25,
    ) -> None:
        self.sizes, self.docs, term_freqs, doc_lengths = postings
        self.offsets = lengths_to_offsets(self.sizes)
        # Tie-break key: when scores are equal, the document with the larger key ranks first.
        self.precedence = [
            (doc_id is not None, -(doc_id or 0)) for doc_id in doc_ids.to_pylist()
        ]

        # Use Python integers to avoid overflow with long documents or a large corpus.
        relative_lengths = (
            bm25.b_percent
            * doc_lengths.astype(object)
            * corpus_stats.documents
            // max(corpus_stats.terms, 1)
        )
        length_norms = bm25.k1_tenths * (
            100 - bm25.b_percent + relative_lengths.astype(np.int64)
        )
        saturation = 10**9 * term_freqs // (1000 * term_freqs + length_norms[self.docs])
        self.impacts = np.repeat(corpus_stats.weights, self.sizes) * saturation
        self.bounds = np.zeros(len(self.sizes), np.int64)
        self.bounds[self.sizes > 0] = np.maximum.reduceat(
            self.impacts, self.offsets[:-1][self.sizes > 0]
        )

    def accumulate(self, term_ids: np.ndarray, repeats: np.ndarray) -> PostingList:
        """Merge the full posting lists of the given terms into one, summing scores per document."""
        posting_indices = concat_ranges(self.offsets[term_ids], self.sizes[term_ids])
        doc_indices, inverse_indices = np.unique(
            self.docs[posting_indices], return_inverse=True
        )
        scores = np.zeros(len(doc_indices), np.int64)
        np.add.at(
            scores,
            inverse_indices,
            self.impacts[posting_indices] * np.repeat(repeats, self.sizes[term_ids]),
        )
        return PostingList(doc_indices, scores, 1, int(scores.max(initial=0)))

    def posting_list(self, term: int, repeats: int) -> PostingList:
        """Return a view of one term's posting list without scanning it."""
        term_slice = slice(self.offsets[term], self.offsets[term + 1])
        return PostingList(
            self.docs[term_slice],
            self.impacts[term_slice],
            repeats,
            int(self.bounds[term] * repeats),
        )

    def search(
        self,
        term_ids: np.ndarray,
        repeats: np.ndarray,
        k: int,
        heap: list[tuple],
        short_share: float,
    ) -> None:
        """Search this segment and update ``heap``, the query's top ``k`` ``(score, *precedence)`` tuples, in place."""
        is_long = self.sizes[term_ids] > short_share * len(self.precedence)
        accumulators = self.accumulate(term_ids[~is_long], repeats[~is_long])
        posting_lists = [
            accumulators,
            *map(self.posting_list, term_ids[is_long], repeats[is_long]),
        ]
        posting_lists = sorted(
            (postings for postings in posting_lists if postings.bound),
            key=lambda postings: postings.bound,
        )
        cumulative_bounds = list(
            accumulate((postings.bound for postings in posting_lists), initial=0)
        )

        threshold = (
            max(np.partition(accumulators.impacts, -k)[-k], 1)
            if len(accumulators.docs) >= k
            else 1
        )
        next_doc_idx = 0
        while True:
            threshold = max(threshold, heap[0][0]) if len(heap) == k else threshold
            essential_lists = posting_lists[
                bisect_left(cumulative_bounds, threshold) - 1 :
            ]
            candidates_per_list = [
                postings.docs[postings.docs.searchsorted(next_doc_idx) :][:STRIDE]
                for postings in essential_lists
            ]
            if not any(map(len, candidates_per_list)):
                return
            candidates = np.unique(np.concatenate(candidates_per_list))[:STRIDE]
            next_doc_idx, scores = candidates[-1] + 1, 0

            # Keep candidates that can at best equal the threshold, since they may win the tie-break on id.
            for list_idx in reversed(range(len(posting_lists))):
                scores = scores + posting_lists[list_idx].seek(candidates)
                can_qualify = scores >= threshold - cumulative_bounds[list_idx]
                candidates = candidates[can_qualify]
                scores = scores[can_qualify]
                if not len(candidates):
                    break
            for doc_idx, score in zip(candidates.tolist(), scores.tolist()):
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(
                    heap, (score, *self.precedence[doc_idx])
                )


def best_of_segments(
    queries: pa.Table, segments: Iterable[Segment], k: int, short_share: float
) -> pa.Table:
    """Return each query's top ``k`` documents across the segments, using the :data:`WINNERS` schema."""
    query_term_counts = [
        np.unique(query.values.to_numpy(), return_counts=True)
        for query in queries["terms"]
    ]
    # Reuse the heaps across segments so that thresholds keep rising and prune more candidates.
    heaps = [[] for _ in query_term_counts]
    for segment in segments:
        for term_counts, heap in zip(query_term_counts, heaps):
            segment.search(*term_counts, k, heap, short_share)
    hits = [hit for heap in heaps for hit in heap]
    return (
        queries.drop_columns("terms")
        .take(np.repeat(np.arange(len(heaps)), list(map(len, heaps))))
        .append_column(
            "doc_id",
            pa.array(
                [-negated_id if has_id else None for _, has_id, negated_id in hits],
                pa.int64(),
            ),
        )
        .append_column("score", pa.array([score for score, _, _ in hits], pa.int64()))
    )


def rank_in_blocks(
    queries_df: DataFrame,
    k: int,
    block_bytes: int,
    search_block: Callable[[Broadcast], DataFrame],
) -> DataFrame:
    """Broadcast the queries one block at a time and rank the :data:`WINNERS` rows returned by ``search_block``.

    Each broadcast contains the block's vocabulary and a table of its queries, with ``terms`` as vocabulary indices.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries_df.sparkSession
    text_col = col("text").cast("binary")
    ensure_checkpoint_dir(spark)
    queries_df = queries_df.select(
        col("query_id").cast("bigint"), xxhash64("text").alias("text_hash"), text_col
    ).distinct()

    def broadcast_and_search(block: pa.Table) -> DataFrame:
        all_terms, term_counts = split_terms(block["text"])
        encoded_terms = all_terms.dictionary_encode()
        term_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(term_counts), encoded_terms.indices
        )
        encoded_queries = block.drop_columns("text").append_column("terms", term_ids)
        query_broadcast = spark.sparkContext.broadcast(
            (encoded_terms.dictionary, encoded_queries)
        )
        # Checkpoint the results so that the broadcast can be unpersisted.
        block_hits_df = (
            search_block(query_broadcast)
            .withColumn("merge", floor(spark_partition_id() / TASKS_PER_MERGE))
            .checkpoint()
        )
        query_broadcast.unpersist()
        return block_hits_df

    (total_bytes,) = queries_df.agg(
        F.sum(zeroifnull(octet_length("text")) + k * BYTES_PER_FIELD)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id_col = pmod(xxhash64("query_id", "text_hash"), num_blocks)
    hits_df = reduce(
        DataFrame.union,
        (
            broadcast_and_search(queries_df.filter(block_id_col == block_id).toArrow())
            for block_id in range(num_blocks)
        ),
    )

    # Merge the top k in two stages to avoid sending every task's results to a single task.
    for extra_partition_cols in (["merge"], []):
        window = Window.partitionBy("query_id", "text_hash", *extra_partition_cols)
        rank_col = row_number().over(
            window.orderBy(desc("score"), asc_nulls_last("doc_id"))
        )
        hits_df = hits_df.withColumn("rank", rank_col).filter(col("rank") <= k)
    return hits_df.select("query_id", "text_hash", "rank", "doc_id", "score")


def search_documents(
    docs_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    bm25: Bm25 = Bm25(),
    short_share: float = SHORT_LIST_SHARE,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``k`` top documents with a positive score for each query in ``queries_df`` (``query_id``, ``text``).

    The output columns are ``query_id``, ``text_hash`` (distinguishes queries that share an id), ``rank`` (1-based),
    ``doc_id`` and ``score``. Terms are weighted by their frequency in the query. Ties are broken by ascending document
    id, nulls last.

    Null and empty texts have no terms, so they never match as queries or documents. Long texts are not truncated.
    Duplicate documents count separately in the statistics and may occupy several ranks, whereas queries are
    deduplicated. Extra columns are ignored, and empty input returns no rows. Queries are split by estimated size and
    broadcast in blocks of about ``block_bytes``, and each block requires two corpus scans.
    """
    texts_df = docs_df.select(col("doc_id").cast("bigint"), col("text").cast("binary"))

    def search_block(query_broadcast: Broadcast) -> DataFrame:
        def compute_batch_stats(batch_texts: pa.Array) -> np.ndarray:
            batch_doc_freqs, _, _, doc_lengths = invert(
                batch_texts, query_broadcast.value[0]
            )
            return np.append(
                [np.count_nonzero(doc_lengths), doc_lengths.sum()], batch_doc_freqs
            )

        num_docs, total_terms, *doc_freqs = sum_over_batches(
            texts_df.select("text"),
            compute_batch_stats,
            (2 + len(query_broadcast.value[0]),),
        )
        corpus_stats = Statistics.of(num_docs, total_terms, doc_freqs)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, encoded_queries = query_broadcast.value
            segments = (
                Segment(
                    batch["doc_id"],
                    invert(batch["text"], vocabulary),
                    corpus_stats,
                    bm25,
                )
                for batch in batches
            )
            yield from best_of_segments(
                encoded_queries, segments, k, short_share
            ).to_batches()

        return texts_df.mapInArrow(search_partition, WINNERS)

    return rank_in_blocks(queries_df, k, block_bytes, search_block)


def rank_for_benchmark(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` documents by BM25 score for each benchmark item."""
    docs_df = ensure_min_partitions(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    queries_df = spark.read.parquet(f"{data_dir}/benchmark.parquet").select(
        col("item_id").alias("query_id"), "text"
    )
    return search_documents(docs_df, queries_df, k).select(
        col("query_id").alias("item_id"), "rank", "doc_id", "score"
    )
