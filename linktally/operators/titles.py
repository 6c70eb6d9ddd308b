"""Encode titles as token IDs or mean-pooled word vectors, the title features used by all models."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from linktally.functions.columns import TITLE_WORDS_SQL, tokenize_title
from linktally.functions.matrices import to_lists, to_matrix
from linktally.operators.partitioning import (
    broadcast_limit,
    fits_broadcast,
    lookup_join,
)

TITLE_SLOTS = 20
DEFAULT_WIDTH = 300

# Maps a batch of titles to their in-vocabulary token counts and mean-pooled vectors.
PoolingFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def measure_word_vectors(vectors: DataFrame) -> tuple[int, int, int]:
    """Return the vocabulary size, vector width and table size in bytes.

    Raises ``ValueError`` on missing vectors, inconsistent widths or gaps in ``token_index``.
    """
    width = zeroifnull(array_size("vector"))
    word_count, min_width, max_width, min_index, max_index, word_bytes = vectors.agg(
        count("*"),
        F.min(width),
        F.max(width),
        F.min("token_index"),
        F.max("token_index"),
        F.sum(octet_length("word")),
    ).first()
    if word_count == 0:
        return 0, DEFAULT_WIDTH, 0
    if min_width == 0:
        raise ValueError("Some words have no vector")
    if min_width != max_width:
        raise ValueError(f"Vector widths are unequal: from {min_width} to {max_width}")
    if (min_index, max_index) != (0, word_count - 1):
        raise ValueError("token_index must run from 0 without gaps")
    return word_count, max_width, word_bytes + 4 * max_width * word_count


def _first_known_words(
    titles: pa.Array, vocab: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts and flattened indices of each title's first ``TITLE_SLOTS`` in-vocabulary words."""
    indices = pc.index_in(titles.flatten(), value_set=vocab).fill_null(-1).to_numpy()
    title_indices = np.repeat(
        np.arange(len(titles)), titles.value_lengths().fill_null(0).to_numpy()
    )[indices >= 0]
    lengths = np.bincount(title_indices, minlength=len(titles))
    positions = (
        np.arange(len(title_indices)) - (np.cumsum(lengths) - lengths)[title_indices]
    )
    return (
        np.minimum(lengths, TITLE_SLOTS),
        indices[indices >= 0][positions < TITLE_SLOTS],
    )


def _mean_pool(
    embeddings: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sum each title's word vectors and divide by ``TITLE_SLOTS``, vectorizing over titles of equal length."""
    offsets = np.cumsum(lengths) - lengths
    pooled = np.zeros((len(lengths), embeddings.shape[1]))
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        pooled[rows] = embeddings[
            indices[np.arange(length)[:, None] + offsets[rows]]
        ].sum(axis=0, dtype=np.float64)
    pooled /= TITLE_SLOTS
    return pooled


class TitleEncoder:
    """Encodes the first 20 in-vocabulary words of each title using a ``(word, token_index, vector)`` table.

    If the table fits the broadcast limit, it is broadcast as one matrix and titles are encoded without a shuffle.
    Otherwise it is joined to the exploded title words, which requires a unique ``key`` column on the titles.

    A joined vector is shuffled once per word occurrence. Pooling therefore broadcasts the largest vocabulary prefix
    that fits and joins only the rest. In a frequency-ordered vocabulary, that prefix covers nearly all occurrences.
    """

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors
        self.word_count, self.width, size_in_bytes = measure_word_vectors(vectors)
        self._shared = (
            self._broadcast(vectors)
            if fits_broadcast(vectors.sparkSession, size_in_bytes)
            else None
        )
        self._leading_count = (
            self.word_count
            * broadcast_limit(vectors.sparkSession)
            // max(size_in_bytes, 1)
        )

    def _broadcast(self, vectors: DataFrame) -> Broadcast:
        """Broadcast the vocabulary and its embedding matrix."""
        table = vectors.toArrow().sort_by("token_index")
        vocab_and_embeddings = table["word"].combine_chunks(), to_matrix(
            table["vector"], self.width
        )
        return vectors.sparkSession.sparkContext.broadcast(vocab_and_embeddings)

    @cached_property
    def _leading(self) -> Broadcast:
        return self._broadcast(
            self.vectors.filter(col("token_index") < self._leading_count)
        )

    def with_token_ids(self, df: DataFrame, key: str = "id") -> DataFrame:
        """Add ``tokenized_title``, the token IDs padded to length 20. The padding ID is the vocabulary size."""
        broadcast_vectors = self._shared
        padding_id = self.word_count
        if broadcast_vectors is None:
            padded = concat(
                coalesce("slots", array()), array_repeat(lit(padding_id), TITLE_SLOTS)
            )
            token_ids = F.slice(padded, 1, TITLE_SLOTS).cast("array<int>")
            joined_df = self._join_slots(df, key, col("token_index"))
            return joined_df.withColumn("tokenized_title", token_ids).drop("slots")

        @arrow_udf("array<int>")
        def tokenize(titles: pa.Array) -> pa.Array:
            lengths, indices = _first_known_words(titles, broadcast_vectors.value[0])
            padded_ids = np.full((len(titles), TITLE_SLOTS), padding_id, np.int32)
            padded_ids[np.arange(TITLE_SLOTS) < lengths[:, None]] = indices
            return to_lists(padded_ids)

        return df.withColumn("tokenized_title", tokenize(tokenize_title("title")))

    def prepare_pooling(
        self, df: DataFrame, key: str = "id"
    ) -> tuple[DataFrame, PoolingFn]:
        """Return ``df`` with a ``title_input`` column, and a function that mean-pools batches of it inside a UDF.

        The mean is taken over all 20 positions, with padding counted as zero. Callers pool and consume the vectors in
        the same UDF to avoid serializing 300 values per title between Python and the JVM.
        """
        broadcast_vectors = self._shared or self._leading
        width = self.width

        def pool_broadcast_vectors(titles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            vocab, embeddings = broadcast_vectors.value
            lengths, indices = _first_known_words(titles, vocab)
            return lengths, _mean_pool(embeddings, lengths, indices)

        def pool_joined_vectors(titles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            vocab, embeddings = broadcast_vectors.value
            entries = titles.field("slots").flatten()
            lengths, indices = _first_known_words(
                titles.field("words"), pa.concat_arrays([vocab, entries.field("word")])
            )
            unique_ids, inverse_indices = np.unique(indices, return_inverse=True)
            broadcast_ids, joined_ids = np.split(
                unique_ids, [np.searchsorted(unique_ids, len(vocab))]
            )
            batch_embeddings = np.vstack(
                [
                    embeddings[broadcast_ids],
                    to_matrix(entries.field("vector"), width)[joined_ids - len(vocab)],
                ]
            )
            return lengths, _mean_pool(batch_embeddings, lengths, inverse_indices)

        if self._shared is not None:
            return (
                df.withColumn("title_input", tokenize_title("title")),
                pool_broadcast_vectors,
            )
        joined_df = self._join_slots(
            df, key, struct("word", "vector"), self._leading_count
        )
        title_input = struct(tokenize_title("title").alias("words"), "slots")
        return (
            joined_df.withColumn("title_input", title_input).drop("slots"),
            pool_joined_vectors,
        )

    def _join_slots(
        self, df: DataFrame, key: str, entry: Column, min_index: int = 0
    ) -> DataFrame:
        """Add ``slots``, the ordered ``entry`` values of each title's first 20 in-vocabulary words, or null if none.

        Words with a ``token_index`` below ``min_index`` are treated as out of vocabulary.
        """
        words = df.select(key, posexplode(tokenize_title("title")).alias("pos", "word"))
        lookup_df = self.vectors
        if min_index > 0:
            is_skipped = col("token_index") < min_index
            words = words.join(
                broadcast(lookup_df.filter(is_skipped).select("word")),
                "word",
                "left_anti",
            )
            lookup_df = lookup_df.filter(~is_skipped)
        title_entries = (
            lookup_join(words, lookup_df.select("word", entry.alias("entry")), "word")
            .filter(isnotnull("entry"))
            .withColumn(
                "slot", row_number().over(Window.partitionBy(key).orderBy("pos"))
            )
            .filter(col("slot") <= TITLE_SLOTS)
            .groupBy(key)
            .agg(
                sort_array(collect_list(struct("slot", "entry")))["entry"].alias(
                    "slots"
                )
            )
        )
        return df.join(title_entries, key, "left")


# DuckDB SQL that selects the first 20 in-vocabulary words of each title in the {titles} relation.
TITLE_SLOTS_SQL = f"""(
    SELECT id, pos, token_index, vector
    FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
          FROM (SELECT id, {TITLE_WORDS_SQL} AS words FROM {{titles}})) JOIN word_vectors USING (word)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pos) <= 20)"""

WITH_TITLE_VECTOR_SQL = f"""(
    SELECT t.*, coalesce(known, 0)::INT AS known_words,
           coalesce(pooled, list_transform(range(300), lambda i: 0::DOUBLE)) AS title_vector
    FROM {{titles}} t LEFT JOIN (
        SELECT id, max(known) AS known, list(total / 20 ORDER BY dimension) AS pooled
        FROM (SELECT id, dimension, count(*) AS known, sum(value::DOUBLE) AS total
              FROM (SELECT id, unnest(vector) AS value, generate_subscripts(vector, 1) AS dimension
                    FROM {TITLE_SLOTS_SQL}) GROUP BY ALL)
        GROUP BY id) USING (id))"""
