"""Persist :mod:`linktally.llm.lexical_search` segments as an inverted index for repeated searches of a corpus.

The index is a Parquet table with one row per segment and term. Each task builds posting lists for its own documents and
writes them sorted by term, so indexing needs no shuffle and a search for a few terms can skip unrelated Parquet pages.
It stores term frequencies rather than scores, so documents can be appended and BM25 parameters can vary per search.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from linktally.llm.lexical_search import (
    QUERY_BLOCK_BYTES,
    SHORT_LIST_SHARE,
    SLICE_BYTES,
    WINNERS,
    Bm25,
    Segment,
    Statistics,
    best_of_segments,
    invert,
    rank_in_blocks,
    split_terms,
)
from linktally.llm.text_arrays import (
    binary_column,
    flatten_bytes,
    slice_batches,
    lengths_to_offsets,
)
from linktally.operators.partitioning import ensure_min_partitions
from linktally.sources.storage import escape_glob

LISTS = (
    "term binary, holders bigint, entries binary, total_length bigint, segment string"
)
POSTING = np.dtype([("doc", "<u4"), ("frequency", "<u4")])
# Terms are never empty, so the empty term is a sentinel for the row that stores a segment's document metadata.
# In that row, `holders` is the number of documents with at least one term.
DOCUMENTS = b""
DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_no_id", "?"), ("length", "<u4")])

SEGMENT_BYTES = 16 << 20
# Use an IN filter for up to this many terms, so predicate pushdown can skip Parquet pages.
MAX_LISTED_TERMS = 1000


def _build_posting_lists(batch: pa.RecordBatch, segment: str) -> pa.RecordBatch:
    """Build the index rows for one segment's documents."""
    slice_terms = [
        pc.unique(split_terms(chunk["text"])[0])
        for chunk in slice_batches([batch], max_bytes=SLICE_BYTES)
    ]
    vocabulary = pc.unique(pa.concat_arrays(slice_terms))
    doc_ids = batch["doc_id"]
    doc_freqs, doc_indices, term_freqs, doc_lengths = invert(batch["text"], vocabulary)
    doc_metadata = np.rec.fromarrays(
        [np.asarray(doc_ids.fill_null(0)), np.asarray(doc_ids.is_null()), doc_lengths],
        DOCUMENT,
    )
    postings = binary_column(
        np.rec.fromarrays([doc_indices, term_freqs], POSTING),
        lengths_to_offsets(doc_freqs),
    )
    return pa.record_batch(
        {
            "term": pa.concat_arrays([pa.array([DOCUMENTS]), vocabulary]),
            "holders": np.append(np.count_nonzero(doc_lengths), doc_freqs),
            "entries": pa.concat_arrays([pa.array([doc_metadata.tobytes()]), postings]),
            "total_length": np.append(doc_lengths.sum(), np.zeros_like(doc_freqs)),
            "segment": pa.repeat(segment, len(doc_freqs) + 1),
        }
    )


def _segment_from_posting_lists(
    index_rows: pa.Table, vocabulary: pa.Array, corpus_stats: Statistics, bm25: Bm25
) -> Segment:
    """Deserialize the output of :func:`_build_posting_lists` into a segment restricted to ``vocabulary``."""
    doc_metadata = flatten_bytes(
        index_rows.filter(pc.field("term") == DOCUMENTS)["entries"]
    )[0].view(DOCUMENT)
    entries, offsets = flatten_bytes(
        index_rows["entries"].take(
            pc.index_in(vocabulary, index_rows["term"].combine_chunks())
        )
    )
    postings = entries.view(POSTING)
    doc_freqs = np.diff(offsets) // POSTING.itemsize
    int_arrays = (
        values.astype(np.int64)
        for values in (postings["doc"], postings["frequency"], doc_metadata["length"])
    )
    doc_ids = pa.array(
        doc_metadata["doc_id"].copy(), mask=doc_metadata["has_no_id"].copy()
    )
    return Segment(doc_ids, (doc_freqs, *int_arrays), corpus_stats, bm25)


def add_to_index(
    docs_df: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Append full documents to the index at ``path``, creating it if needed. Concurrent writers are not supported.

    Every row is indexed as a document, including duplicates, rows with null ids and previously indexed rows. Null and
    empty texts have no terms, extra columns are ignored, and empty input adds nothing.
    """
    job_id = uuid.uuid4().hex

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_idx, batch in enumerate(
            slice_batches(batches, max_bytes=segment_bytes)
        ):
            yield _build_posting_lists(
                batch, f"{job_id}-{TaskContext.get().partitionId()}-{segment_idx}"
            )

    postings_df = docs_df.select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    ).mapInArrow(index_partition, LISTS)
    postings_df.sortWithinPartitions("term").write.mode("append").parquet(
        path, compression="zstd"
    )


def read_posting_lists(
    spark: SparkSession, path: str, vocabulary: pa.Array
) -> DataFrame:
    """Read the document metadata rows and the posting lists for ``vocabulary``, which must fit in memory."""
    postings_df = spark.read.schema(LISTS).parquet(escape_glob(path))
    lookup_terms = [DOCUMENTS, *vocabulary.to_pylist()]
    if len(lookup_terms) <= MAX_LISTED_TERMS:
        return postings_df.filter(col("term").isin(lookup_terms))
    return postings_df.join(
        broadcast(spark.createDataFrame(pa.table({"term": lookup_terms}))),
        "term",
        "left_semi",
    )


def search_index(
    path: str,
    queries_df: DataFrame,
    k: int = 20,
    bm25: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search all indexed documents, with the same results as :func:`linktally.llm.lexical_search.search_documents`.

    No document text is read. Only the query terms' posting lists are shuffled, and they are partitioned by segment so
    that frequent terms do not cause skew.
    """

    def search_block(query_broadcast: Broadcast) -> DataFrame:
        postings_df = read_posting_lists(
            queries_df.sparkSession, path, query_broadcast.value[0]
        )
        # Safe to collect: at most one row per term in the query block.
        term_stats = (
            postings_df.groupBy("term").sum("holders", "total_length").toArrow()
        )
        terms, doc_freqs, total_lengths = (
            column.to_pylist() for column in term_stats.columns
        )
        doc_freqs = dict(zip(terms, doc_freqs))
        vocab_doc_freqs = (
            doc_freqs.get(term, 0) for term in query_broadcast.value[0].to_pylist()
        )
        corpus_stats = Statistics.of(
            doc_freqs.get(DOCUMENTS, 0), sum(total_lengths), vocab_doc_freqs
        )

        def search_segment(segment_rows: pa.Table) -> pa.Table:
            vocabulary, encoded_queries = query_broadcast.value
            return best_of_segments(
                encoded_queries,
                [
                    _segment_from_posting_lists(
                        segment_rows, vocabulary, corpus_stats, bm25
                    )
                ],
                k,
                SHORT_LIST_SHARE,
            )

        return (
            postings_df.select("segment", "term", "entries")
            .groupBy("segment")
            .applyInArrow(search_segment, WINNERS)
        )

    return rank_in_blocks(queries_df, k, block_bytes, search_block)


def index_documents(spark: SparkSession, data_dir: str, index_dir: str) -> DataFrame:
    """Index all documents and return the index's counts of segments, documents with terms, and term occurrences."""
    add_to_index(
        ensure_min_partitions(
            spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
        ),
        index_dir,
    )
    sum_exprs = (
        F.sum("holders").alias("documents"),
        F.sum("total_length").alias("terms"),
    )
    return read_posting_lists(spark, index_dir, pa.array([], pa.binary())).agg(
        count("*").alias("segments"), *sum_exprs
    )


def query_index(
    spark: SparkSession, index_dir: str, query: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` indexed documents for a single query."""
    query_df = spark.createDataFrame(pa.table({"query_id": [0], "text": [query]}))
    return (
        search_index(index_dir, query_df, k)
        .select("rank", "doc_id", "score")
        .orderBy("rank")
    )
