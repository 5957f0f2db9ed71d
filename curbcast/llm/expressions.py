"""String and array column expressions that scale to very long values."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRIDE = 256
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def text_of(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often loops in ``body`` reference it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def running_totals(sizes: Column) -> Column:
    """Return the prefix sums of ``sizes``, starting with 0.

    Appending to an array copies it, so the sums are computed and appended in chunks.
    """

    def append_chunk(totals: Column, chunk: Column) -> Column:
        chunk_totals = F.aggregate(
            chunk,
            F.slice(totals, -1, 1),
            lambda acc, size: F.concat(acc, F.array(F.element_at(acc, -1) + size)),
        )
        return F.concat(totals, F.slice(chunk_totals, 2, _STRIDE))

    return let(
        sizes,
        lambda values: F.aggregate(
            F.sequence(F.lit(1), F.size(values) + 1, F.lit(_STRIDE)),
            F.array(F.lit(0)).cast("array<bigint>"),
            lambda acc, start: append_chunk(acc, F.slice(values, start, _STRIDE)),
        ),
    )


def substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the substrings between pairs of code-point offsets.

    Slices a fixed-width encoding (UTF-32), because each offset lookup in UTF-8 rescans the text.
    """

    def decode_slice(encoded: Column, start: Column, end: Column) -> Column:
        byte_slice = F.substring(
            encoded, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.zip_with(
            starts, ends, lambda start, end: decode_slice(encoded, start, end)
        ),
    )
