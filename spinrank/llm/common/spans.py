"""Remove byte spans from texts. A span is packed into a long: start in the high 32 bits, end in the low."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, shiftleft, struct, when

from spinrank.llm.common.arrays import merge_spans

_CUT_SCHEMA = "spans array<struct<start: int, end: int>>, kept binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def encode_span(start: Column, end: Column) -> Column:
    return shiftleft(start.cast("long"), 32) + end


def remove_spans(text: Column, spans: Column) -> Column:
    """Return a struct of the merged ``spans`` that were removed and the remaining ``kept`` bytes.

    Input spans may overlap and be unsorted. Texts with null spans are not sent to Python workers.
    """
    content = text.cast("binary")
    result = arrow_udf(_remove_spans_arrow, _CUT_SCHEMA)(
        when(spans.isNotNull(), content), spans
    )
    return struct(
        result["spans"].alias("spans"), coalesce(result["kept"], content).alias("kept")
    )


def _remove_spans_arrow(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed_spans, cleaned_texts = [], []
    for text, packed_spans in zip(texts.to_pylist(), spans):
        if text is None:
            removed_spans.append([])
            cleaned_texts.append(None)
            continue
        sorted_spans = np.sort(packed_spans.values.to_numpy())
        starts, ends = (
            positions.tolist()
            for positions in merge_spans(*np.divmod(sorted_spans, 2**32))
        )
        removed_spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
    columns = [
        pa.array(removed_spans, _SPAN_LIST_TYPE),
        pa.array(cleaned_texts, pa.binary()),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])
