"""Apply Python functions to full document texts in size-bounded Arrow batches."""

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.llm.documents import text_or_empty
from barwright.session import pickle_module_by_value

pickle_module_by_value(__name__)

SLICE_BYTES = 1 << 20
SLICE_ROWS = 512

_WHITE_SPACE = re.compile(rb"\s")


def map_texts(
    docs: DataFrame,
    passthrough_cols: Sequence[Column | str],
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    added_ddl: str,
    slice_bytes: int = SLICE_BYTES,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return one row per document: ``passthrough_cols``, then the columns in ``added_ddl``.

    ``batch_fn`` receives a batch slice with the passthrough columns and ``text``, and returns one
    sequence per added column. Null text becomes an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    df = docs.select(*passthrough_cols, make_valid_utf8(text_or_empty()).alias("text"))
    added_schema = StructType.fromDDL(added_ddl)
    arrow_schema = to_arrow_schema(added_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _iter_slices(batch, slice_bytes, slice_rows):
                result = batch_slice.drop_columns("text")
                for field, values in zip(
                    arrow_schema, batch_fn(batch_slice), strict=True
                ):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    return df.mapInArrow(
        process_partition, StructType(df.schema.fields[:-1] + added_schema.fields)
    )


def get_utf8_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return the batch's texts as raw UTF-8 bytes."""
    return batch["text"].cast(pa.large_binary()).to_pylist()


def iter_word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Yield all words in ``text``, in blocks of about ``SLICE_BYTES`` split at whitespace."""
    start = 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + SLICE_BYTES)
        end = separator.end() if separator else len(text)
        yield text[start:end].split()
        start = end


def _iter_slices(
    batch: pa.RecordBatch, size: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    start = num_bytes = 0
    for end, length in enumerate(pc.binary_length(batch["text"]).to_pylist(), 1):
        num_bytes += length
        if num_bytes >= size or end - start == max_rows or end == batch.num_rows:
            yield batch.slice(start, end - start)
            start, num_bytes = end, 0
