"""Fill-in-the-middle (FIM) transform for training autoregressive models to infill (Bavarian et al., 2022).

Each text is split at two random points into prefix, middle and suffix, and the middle is moved to the end. The
transform is vectorized with Arrow kernels: texts are split into lists of units and flattened, units are assigned to
segments by position, and each segment's units are selected, regrouped and concatenated. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    substring_index,
    when,
)

from linktally.llm.text_arrays import (
    binary_column,
    flatten_bytes,
    slice_batches,
    is_separator,
    lengths_to_offsets,
)
from linktally.operators.partitioning import ensure_min_partitions

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
EXAMPLE = (
    "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
)

# Predicates that detect a unit boundary between two adjacent bytes. Words include their leading whitespace.
UNIT_STARTS = {
    "word": lambda before, after: is_separator(after) & ~is_separator(before),
    "line": lambda before, after: before == ord("\n"),
    "character": lambda before, after: after & 0xC0 != 0x80,
}

# DuckDB SQL equivalent of verify_infilling_examples.
INFILLING_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
           [('0x' || sha256(concat('42:', doc_id))[first:first + 7])::BIGINT FOR first IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
                WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), pieces AS (
    SELECT *, concat(array_to_string(units[1:low], '')) AS prefix,
           concat(array_to_string(units[low + 1:high], '')) AS middle,
           concat(array_to_string(units[high + 1:n], '')) AS suffix
    FROM cut
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'plain' THEN whole WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        ELSE '<S>' || suffix || '<P>' || prefix || '<M>' || middle END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM pieces
"""


@dataclass(frozen=True)
class InfillSettings:
    """Settings for the fill-in-the-middle transform.

    Attributes:
        unit: Split granularity: ``word``, ``line`` or ``character``.
        percent: Percentage of texts to transform.
        suffix_first_percent: Percentage of transformed texts in which the suffix precedes the prefix.
        prefix_mark: Sentinel that precedes the prefix in the output. The suffix and middle marks work the same way.
    """

    unit: str = "word"
    percent: int = 50
    suffix_first_percent: int = 80
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    seed: int = 42

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark

    def __post_init__(self) -> None:
        if self.unit not in UNIT_STARTS:
            raise ValueError(f"The unit must be one of {list(UNIT_STARTS)}")
        overlaps = (
            b.startswith(a[i:])
            for a, b in product(self.marks, repeat=2)
            for i in range(1, len(a))
        )
        if any(overlaps) or any(a in b for a, b in permutations(self.marks, 2)):
            raise ValueError(
                f"Outputs could not be restored, because the marks {self.marks} overlap"
            )


def split_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Split each text into a list of units, as zero-copy views of the original bytes."""
    data, offsets = flatten_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = UNIT_STARTS[unit](data[:-1], data[1:])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), binary_column(data, starts)
    )


def build_fim_segments(
    units: pa.ListArray, prefix_ends: pa.Array, middle_ends: pa.Array
) -> list[pa.Array]:
    """Return each text's prefix, middle and suffix, given the exclusive end offsets (in units) of the first two."""
    flat_units = pc.list_flatten(units)
    parents = pc.list_parent_indices(units)
    positions = pc.subtract(np.arange(len(flat_units)), units.offsets.take(parents))
    in_prefix = pc.less(positions, prefix_ends.take(parents))
    in_suffix = pc.greater_equal(positions, middle_ends.take(parents))
    segments = [
        (in_prefix, prefix_ends),
        (
            pc.invert(pc.or_(in_prefix, in_suffix)),
            pc.subtract(middle_ends, prefix_ends),
        ),
        (in_suffix, pc.subtract(pc.list_value_length(units), middle_ends)),
    ]
    lists = (
        pa.ListArray.from_arrays(lengths_to_offsets(sizes), flat_units.filter(mask))
        for mask, sizes in segments
    )
    return [
        pc.binary_join(segment_units, b"").cast(pa.string()) for segment_units in lists
    ]


def _apply_fim_transform(
    batch: pa.RecordBatch, settings: InfillSettings
) -> pa.StructArray:
    """Build an :data:`EXAMPLE` struct from each row's text, form and two random draws."""
    texts, forms, *draws = batch.columns
    units = split_units(texts, settings.unit)
    counts = pc.list_value_length(units).cast(pa.int64())
    num_boundaries = pc.add(counts, 1)
    splits = [
        pc.subtract(draw, pc.multiply(pc.divide(draw, num_boundaries), num_boundaries))
        for draw in draws
    ]
    prefix, middle, suffix = build_fim_segments(
        units, pc.min_element_wise(*splits), pc.max_element_wise(*splits)
    )

    marked_prefix, marked_suffix, marked_middle = zip(
        settings.marks, (prefix, suffix, middle)
    )
    outputs = {
        PLAIN: texts,
        PREFIX_FIRST: pc.binary_join_element_wise(
            *marked_prefix, *marked_suffix, *marked_middle, ""
        ),
        SUFFIX_FIRST: pc.binary_join_element_wise(
            *marked_suffix, *marked_prefix, *marked_middle, ""
        ),
    }
    output = pc.choose(pc.index_in(forms, pa.array(list(outputs))), *outputs.values())
    lengths = (pc.utf8_length(segment).cast(pa.int64()) for segment in (prefix, middle))
    masked_lengths = [
        pc.if_else(pc.equal(forms, PLAIN), None, length) for length in lengths
    ]
    return pc.make_struct(
        counts,
        forms,
        *masked_lengths,
        output,
        field_names=["n", "form", "prefix_chars", "middle_chars", "output"],
    )


def build_infilling_example(
    doc_id: Column, text: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Convert a text to a training example struct: ``(n, form, prefix_chars, middle_chars, output)``.

    ``n`` is the number of units in the text. ``form`` is ``psm`` or ``spm`` for the order of prefix, suffix and middle
    in ``output``, or ``plain`` for untransformed text. Both lengths are in code points and are null for plain examples.
    Any segment may be empty; for example, the middle is empty when the split points coincide.

    Sampling depends only on the seed and id, so results are identical across runs and duplicate rows. A null id is
    treated as an empty string. Null and empty texts produce an empty plain output. Texts containing a sentinel also
    stay plain, since they could not be restored. Long texts are not truncated, and invalid UTF-8 is replaced.
    Returning a single struct avoids column name collisions. Empty input produces empty output.
    """

    @arrow_udf(EXAMPLE)
    def fim_udf(
        texts: pa.Array, forms: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "form": forms, "first": first_draws, "second": second_draws}
        )
        return pa.concat_arrays(
            [
                _apply_fim_transform(chunk, settings)
                for chunk in slice_batches([batch], max_bytes=1 << 20)
            ]
        )

    text = make_valid_utf8(coalesce(text, lit("")))
    digest = sha2(concat_ws("", lit(f"{settings.seed}:"), doc_id.cast("string")), 256)
    *draws, fim_draw, order_draw = (
        conv(substring(digest, pos, 8), 16, 10).cast("bigint") for pos in (1, 9, 17, 25)
    )
    is_plain = (text == "") | (fim_draw % 100 >= settings.percent)
    for mark in settings.marks:
        is_plain |= text.contains(mark)
    fim_form = when(
        order_draw % 100 < settings.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    return fim_udf(text, when(is_plain, PLAIN).otherwise(fim_form), *draws)


def restore_text(
    output: Column, form: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Reconstruct the original text from a training example."""
    prefix_mark, suffix_mark, middle_mark = settings.marks
    context, middle = (substring_index(output, middle_mark, side) for side in (1, -1))
    prefix = substring_index(substring_index(context, prefix_mark, -1), suffix_mark, 1)
    suffix = substring_index(substring_index(context, suffix_mark, -1), prefix_mark, 1)
    return when(form == PLAIN, output).otherwise(concat(prefix, middle, suffix))


def make_infilling_examples(
    spark: SparkSession, data_dir: str, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Build a training example per document, applying fill-in-the-middle to about half of them by default."""
    docs = ensure_min_partitions(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    example = build_infilling_example(col("doc_id"), col("text"), settings)
    return docs.select("doc_id", example.alias("example")).select("doc_id", "example.*")


def verify_infilling_examples(
    spark: SparkSession, data_dir: str, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Return each example's metadata with SHA-256 digests of its output and restored text."""
    restored = restore_text(col("output"), col("form"), settings)
    digests = {
        "output_sha256": sha2("output", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return (
        make_infilling_examples(spark, data_dir, settings)
        .withColumns(digests)
        .drop("output")
    )
