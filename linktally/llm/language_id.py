"""Train a language identifier on labelled documents and label each span of possibly multilingual text.

Each word's script restricts its candidate languages, which are scored by Naive Bayes over character n-grams. Viterbi
decoding then finds the best label sequence for the text's words, with a penalty for each language switch.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    make_valid_utf8,
    size,
    struct,
)

from linktally.functions.matrices import sum_over_batches
from linktally.llm.text_arrays import (
    binary_column,
    flatten_bytes,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
)
from linktally.operators.partitioning import ensure_min_partitions

UNDETERMINED = "und"
LABEL = "struct<lang_pred:string,score:double,spans:array<struct<start:bigint,end:bigint,lang:string>>>"

# Unicode blocks by script. Letters outside these ranges are grouped under OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, MARK, OTHER_SCRIPT = 0, 1, 2
SCRIPT_CODES = len(SCRIPT_RANGES) + 3
MIN_SCRIPT_SHARE = 0.01

# The model stores one weight per language and hashed n-gram: 0.5 MB per language, regardless of corpus size.
FEATURE_BITS = 17
MAX_LANGUAGES = 256
NGRAM_REACH = 2
SMOOTHING = 0.02

SWITCH_PENALTY = 12.0
RULED_OUT = -1e4
# Size limit (characters x languages) for one scoring pass. Longer texts are processed in chunks.
SCORED_CELLS = 8 << 20
MIN_SCORE = 0.25
FOLDS = 5


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script. Non-letters map to :data:`MARK` or :data:`NO_LETTER`."""
    categories = np.array(
        [unicodedata.category(chr(code)) for code in range(sys.maxunicode + 1)], "U1"
    )
    scripts = np.full(len(categories), OTHER_SCRIPT, np.uint8)
    for code, blocks in enumerate(SCRIPT_RANGES.values(), start=OTHER_SCRIPT + 1):
        for first, last in blocks:
            scripts[first : last + 1] = code
    scripts[categories != "L"] = NO_LETTER
    scripts[categories == "M"] = MARK
    return scripts


class _TokenizedTexts(NamedTuple):
    """Texts split into words (single-script letter runs), dictionary-encoded so each distinct word is scored once."""

    firsts: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count.
    starts: np.ndarray  # Character offset of each word within its text.
    spelling_of: np.ndarray
    letters: np.ndarray  # Concatenated code points of the distinct words.
    offsets: np.ndarray  # Offset of each distinct word in ``letters``.


def _tokenize_by_script(texts: pa.Array, script_table: np.ndarray) -> _TokenizedTexts:
    lowered = pc.utf8_lower(texts.fill_null(""))
    text_offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
    code_points = np.frombuffer(
        (" ".join(lowered.to_pylist()) + " ").encode("utf-32-le"), "<u4"
    )
    scripts = script_table[code_points]

    # Combining marks inherit the script of their base character.
    marks = np.flatnonzero(scripts == MARK)
    scripts[marks] = scripts[
        np.maximum.accumulate(np.where(scripts[marks - 1] == MARK, -1, marks - 1))
    ]

    boundaries = np.flatnonzero(scripts != np.roll(scripts, 1))
    is_word = scripts[boundaries[:-1]] != NO_LETTER
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]
    encoded = binary_column(
        code_points[scripts != NO_LETTER], lengths_to_offsets(lengths)
    ).dictionary_encode()
    letters, offsets = flatten_bytes(encoded.dictionary)
    doc_offsets = np.searchsorted(starts, text_offsets)
    starts -= np.repeat(text_offsets[:-1], np.diff(doc_offsets))
    return _TokenizedTexts(
        doc_offsets,
        starts,
        encoded.indices.to_numpy(),
        letters.view("<u4"),
        offsets // 4,
    )


def _ngram_features(words: _TokenizedTexts) -> list[np.ndarray]:
    """Hash the character 1-, 3- and 5-grams centred on each letter, zero-padded at word boundaries."""
    lengths = np.diff(words.offsets)
    chars_before = concat_ranges(np.zeros_like(lengths), lengths)
    chars_after = np.repeat(lengths - 1, lengths) - chars_before
    multiplier = np.uint32(0x9E3779B1)
    hashes = words.letters * multiplier
    features = [hashes >> (32 - FEATURE_BITS)]
    for radius in range(1, NGRAM_REACH + 1):
        for shift, available in ((radius, chars_before), (-radius, chars_after)):
            hashes = (
                (hashes ^ hashes >> 15)
                + np.roll(words.letters, shift) * (available >= radius)
            ) * multiplier
        features.append(hashes >> (32 - FEATURE_BITS))
    return features


def _chunk_text(
    text: str, script_table: np.ndarray, length: int
) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(start, chunk)`` pairs of at most ``length`` characters, splitting a word only if it exceeds that."""
    start = 0
    while start < len(text):
        chunk = text[start : start + length]
        separators = np.flatnonzero(
            script_table[np.frombuffer(chunk.encode("utf-32-le"), "<u4")] == NO_LETTER
        )
        if len(separators) and start + length < len(text):
            chunk = chunk[: separators[-1] + 1]
        yield start, pa.array([chunk])
        start += len(chunk)


def _viterbi_forward(
    scores: np.ndarray, doc_offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return the trellis of best path scores (languages x words), each word's column and each step's column range.

    Texts are processed as a batch, sorted longest first, so the step count equals the longest text's word count.
    """
    counts = np.diff(doc_offsets)
    positions = concat_ranges(np.zeros_like(counts), counts)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    length_ranks = np.argsort(np.argsort(-counts, kind="stable"))
    word_columns = step_offsets[positions] + np.repeat(length_ranks, counts)
    steps = list(pairwise(step_offsets.tolist()))

    # Scores are relative to the best path, so switching from that path costs exactly the penalty.
    trellis = np.empty(scores.shape[::-1], np.float32)
    trellis[:, word_columns] = scores.T
    previous = np.zeros((scores.shape[1], len(counts)), np.float32)
    for start, end in steps:
        current = trellis[:, start:end]
        current += np.maximum(previous[:, : end - start], -penalty)
        current -= np.maximum.reduce(current)
        previous = current
    return trellis, word_columns, steps


def viterbi(scores: np.ndarray, doc_offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return each word's language on the best path for its text. ``scores`` has shape ``(n_words, n_languages)``."""
    trellis, word_columns, steps = _viterbi_forward(scores, doc_offsets, penalty)
    labels = trellis.argmax(axis=0)
    columns = np.arange(len(labels))
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        next_labels = labels[start:end]
        prev_slice = slice(prev_start, prev_start + end - start)
        np.copyto(
            labels[prev_slice],
            next_labels,
            where=trellis[next_labels, columns[prev_slice]] >= -penalty,
        )
    return labels[word_columns]


class _Spans(NamedTuple):
    """Single-language spans, in text order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    language: np.ndarray
    letters: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model trained by :func:`fit_languages`."""

    languages: list[str]
    weights: (
        np.ndarray
    )  # Log-probabilities (features x languages), averaged over the n-gram lengths.
    is_written_in: np.ndarray  # Boolean mask (scripts x languages).
    script_of: np.ndarray

    def _score(self, texts: pa.Array) -> tuple[_TokenizedTexts, np.ndarray, np.ndarray]:
        """Return the tokenized texts, each word's language scores, and a mask of words in a known script."""
        words = _tokenize_by_script(texts, self.script_of)
        letter_scores = sum(
            self.weights.take(features, axis=0) for features in _ngram_features(words)
        )
        candidates = self.is_written_in[
            self.script_of[words.letters[words.offsets[:-1]]]
        ]
        is_known_script = candidates.any(axis=1)
        vocab_scores = np.where(
            candidates, np.add.reduceat(letter_scores, words.offsets[:-1]), -np.inf
        )
        vocab_scores[~is_known_script] = 0
        vocab_scores = np.maximum(
            vocab_scores - vocab_scores.max(axis=1, keepdims=True), RULED_OUT
        )
        return (
            words,
            vocab_scores.take(words.spelling_of, axis=0),
            is_known_script[words.spelling_of],
        )

    def _spans(
        self,
        words: _TokenizedTexts,
        scores: np.ndarray,
        is_known_script: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[_Spans, np.ndarray]:
        """Merge consecutive words with the same label into spans, and return the spans and their summed scores."""
        # Words in an unknown script do not affect the Viterbi path and form separate spans.
        labels = np.where(is_known_script, labels, len(self.languages))
        lengths = np.diff(words.offsets)[words.spelling_of]
        span_offsets = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.firsts)
        first = span_offsets[:-1]
        last = span_offsets[1:] - 1
        text_ids = np.searchsorted(words.firsts, first, side="right") - 1
        ends = words.starts[last] + lengths[last]
        spans = _Spans(
            text_ids,
            words.starts[first],
            ends,
            labels[first],
            np.add.reduceat(lengths, first),
        )
        return spans, np.add.reduceat(scores, first)

    def _sum_up(
        self, count: int, spans: _Spans, sum_scores: Callable[[np.ndarray], np.ndarray]
    ) -> pa.StructArray:
        """Build the labels for ``count`` texts. ``sum_scores`` sums each text's scores over one language's spans."""
        names = pa.array([*self.languages, UNDETERMINED])
        rows = np.arange(count)
        letters = np.zeros((count, len(names)))
        np.add.at(letters, (spans.text, spans.language), spans.letters)
        dominant = letters[:, :-1].argmax(axis=1)
        logits = sum_scores(dominant)
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        score = (
            letters[rows, dominant]
            / np.maximum(letters.sum(axis=1), 1)
            * odds[rows, dominant]
            / odds.sum(axis=1)
        )
        span_structs = pa.StructArray.from_arrays(
            [spans.start, spans.end, names.take(spans.language)],
            ["start", "end", "lang"],
        )
        return pa.StructArray.from_arrays(
            [
                names.take(
                    np.where(letters.any(axis=1), dominant, len(self.languages))
                ),
                score,
                pa.ListArray.from_arrays(
                    np.searchsorted(spans.text, np.arange(count + 1)), span_structs
                ),
            ],
            ["lang_pred", "score", "spans"],
        )

    def label(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        """Predict a :data:`LABEL` struct for each text."""
        words, scores, is_known_script = self._score(texts)
        spans, span_scores = self._spans(
            words, scores, is_known_script, viterbi(scores, words.firsts, penalty)
        )

        def sum_scores(dominant: np.ndarray) -> np.ndarray:
            logits = np.zeros((len(texts), len(self.languages)))
            is_dominant = spans.language == dominant[spans.text]
            np.add.at(logits, spans.text[is_dominant], span_scores[is_dominant])
            return logits

        return self._sum_up(len(texts), spans, sum_scores)

    def label_in_stretches(
        self, text: str, penalty: float, length: int
    ) -> pa.StructArray:
        """Label one text like :meth:`label`, holding scores for only ``length`` characters in memory at a time.

        A forward pass checkpoints the path scores at the start of each chunk. A backward pass decodes each chunk from
        its checkpoint and the language of the following word.
        """
        chunks = list(_chunk_text(text, self.script_of, length))
        checkpoints = [0]
        for _, chunk in chunks[:-1]:
            words, scores, _ = self._score(chunk)
            scores[:1] += checkpoints[-1]
            trellis, *_ = _viterbi_forward(scores, words.firsts, penalty)
            checkpoints.append(
                np.maximum(trellis[:, -1], -penalty) if len(scores) else checkpoints[-1]
            )

        n_languages = len(self.languages)
        chunk_spans = []
        logits = np.zeros((n_languages + 1, n_languages))
        transition_cost = 0
        for (start, chunk), checkpoint in zip(reversed(chunks), reversed(checkpoints)):
            words, scores, is_known_script = self._score(chunk)
            adjusted_scores = scores.copy()
            adjusted_scores[:1] += checkpoint
            adjusted_scores[-1:] -= transition_cost
            labels = viterbi(adjusted_scores, words.firsts, penalty)
            transition_cost = (
                penalty * (np.arange(n_languages) != labels[0])
                if len(labels)
                else transition_cost
            )
            spans, span_scores = self._spans(words, scores, is_known_script, labels)
            np.add.at(logits, spans.language, span_scores)
            chunk_spans.append(
                spans._replace(start=spans.start + start, end=spans.end + start)
            )

        text_ids, starts, ends, languages, letters = map(
            np.concatenate, zip(*reversed(chunk_spans))
        )
        first, last = (
            np.flatnonzero(np.diff(languages, **{side: -1}))
            for side in ("prepend", "append")
        )
        spans = _Spans(
            text_ids[first],
            starts[first],
            ends[last],
            languages[first],
            np.add.reduceat(letters, first),
        )
        return self._sum_up(1, spans, lambda dominant: logits[dominant])


def _batch_texts_by_size(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array | str]:
    """Yield the texts in order, in batches of about ``max_bytes``. Larger texts are yielded individually as strings."""
    for batch in slice_batches([pa.record_batch({"text": texts})], max_bytes=max_bytes):
        is_first_oversized = (
            pc.binary_length(batch["text"][0]).as_py() or 0
        ) > max_bytes
        if is_first_oversized:
            yield batch["text"][0].as_py()
        if len(batch) > is_first_oversized:
            yield batch["text"][int(is_first_oversized) :]


def fit_languages(
    docs_df: DataFrame, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train a model from n-gram and script counts over the full ``text`` of every row with a non-null ``lang``.

    Every distinct label becomes a class; more than ``max_languages`` raises ``ValueError``. Rows are not deduplicated.
    With no labelled rows (e.g. an empty table), the model predicts undetermined for every text.
    """
    labelled_df = docs_df.filter(col("lang").isNotNull()).select(
        make_valid_utf8("text").alias("text"), "lang"
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"A model holds at most {max_languages} languages; set the stray labels to null"
        )
    languages = languages or [UNDETERMINED]
    script_table = build_script_table()
    shape = (len(languages), 2**FEATURE_BITS + SCRIPT_CODES)
    chunk_size = SCORED_CELLS // 4

    def count_features(texts: pa.Array, labels: pa.Array) -> np.ndarray:
        counts = np.zeros(shape)
        for language in pc.unique(labels):
            lang_counts = counts[languages.index(language.as_py())]
            for batch in _batch_texts_by_size(
                texts.filter(pc.equal(labels, language)), chunk_size
            ):
                for _, chunk in (
                    _chunk_text(batch, script_table, chunk_size)
                    if isinstance(batch, str)
                    else [(0, batch)]
                ):
                    words = _tokenize_by_script(chunk, script_table)
                    frequencies = np.repeat(
                        np.bincount(words.spelling_of), np.diff(words.offsets)
                    ).astype(float)
                    for features in _ngram_features(words):
                        lang_counts[:-SCRIPT_CODES] += np.bincount(
                            features, frequencies, 2**FEATURE_BITS
                        )
                    lang_counts[-SCRIPT_CODES:] += np.bincount(
                        script_table[words.letters], frequencies, SCRIPT_CODES
                    )
        return counts

    ngrams, scripts = np.split(
        sum_over_batches(labelled_df, count_features, shape).T, [2**FEATURE_BITS]
    )
    # Smooth towards the mean distribution of all languages so that rare and common languages are treated equally.
    ngram_probs = ngrams / np.maximum(ngrams.sum(axis=0), 1)
    background = ngram_probs.mean(axis=1, keepdims=True) + 1 / 2**FEATURE_BITS
    weights = np.log(ngram_probs + SMOOTHING * background) / (NGRAM_REACH + 1)
    script_mask = scripts / np.maximum(scripts.sum(axis=0), 1) >= MIN_SCRIPT_SHARE
    return LanguageModel(
        languages, np.ascontiguousarray(weights, np.float32), script_mask, script_table
    )


def make_language_labeller(
    model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Callable[[Column | str], Column]:
    """Return a function mapping a text column to a ``(lang_pred, score, spans)`` struct, based on the full text alone.

    ``spans`` lists single-language ranges as code point offsets, end exclusive. ``lang_pred`` is the language with the
    most letters, with ties broken alphabetically. ``score`` is its fraction of the letters times its posterior
    probability over those letters. Null texts and texts without letters are undetermined, with score 0. Texts entirely
    in scripts unknown to the model get the first language, also with score 0. Memory for scores is bounded regardless
    of text length, duplicate rows get identical labels, and empty input produces empty output.
    """
    chunk_size = SCORED_CELLS // max(len(model.languages), 4)

    @arrow_udf(LABEL)
    def label_languages(texts: pa.Array) -> pa.Array:
        labels = []
        for batch in _batch_texts_by_size(texts, chunk_size):
            if isinstance(batch, str):
                labels.append(
                    model.label_in_stretches(batch, switch_penalty, chunk_size)
                )
            else:
                labels.append(model.label(batch, switch_penalty))
        return pa.concat_arrays(labels)

    return lambda text: label_languages(make_valid_utf8(text))


def drop_unidentified(
    docs_df: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose dominant language scores at least ``min_score``, preserving all columns.

    The default threshold keeps short and multilingual texts, and drops those with no letters or mostly in an unknown
    script. Nulls in the ``lang`` column are filled with the dominant language.
    """
    # Wrap the UDF in a generator (explode) so Spark evaluates it once for both the filter and the projection.
    label = explode(array(make_language_labeller(model)("text"))).alias("label")
    identified_df = docs_df.select(struct("*").alias("row"), label).filter(
        col("label.score") >= min_score
    )
    row = col("row").withField("lang", coalesce("row.lang", "label.lang_pred"))
    return identified_df.select(
        (row if "lang" in docs_df.columns else col("row")).alias("row")
    ).select("row.*")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on an 80% split and predict the language of every document. Rows with a null id are held out."""
    docs_df = ensure_min_partitions(
        spark.read.parquet(f"{data_dir}/documents.parquet").select(
            "doc_id", "text", "lang"
        )
    )
    held_out = coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))
    labeller = make_language_labeller(fit_languages(docs_df.filter(~held_out)))
    return docs_df.select(
        "doc_id", held_out.alias("held_out"), labeller("text").alias("label")
    ).select(
        "doc_id",
        "held_out",
        "label.lang_pred",
        "label.score",
        size("label.spans").alias("n_spans"),
    )
