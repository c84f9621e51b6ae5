"""Mix sources to target weights by upsampling and downsampling their documents.

A document's size is its word count, split on ASCII whitespace; a null text has size 0. A null
source is treated as a source of its own. The per-source table is never collected to the driver, so
sources can have high cardinality, such as one per host. Sampling depends only on the seed, id and
text, so reruns are reproducible and duplicate rows get the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
)

from spinrank.functions.columns import DEFAULT_SEED, random_key
from spinrank.llm.common.frames import (
    skew_safe_join,
    text_or_empty,
    stored,
    unwrap_documents,
    wrap_documents,
)
from spinrank.operators.numbering import number_rows
from spinrank.runtime import scratch_scope

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def _source_join_key(source_col: str) -> Column:
    """Build a null-safe join key, so that a null source matches only other null sources."""
    return coalesce(concat(lit("="), col(source_col).cast("string")), lit(""))


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Materialize (source, source_size), the total word count per source."""
    source = col("source").cast("string").alias("source")
    return stored(
        docs.groupBy(source).agg(
            F.sum(word_count(text_or_empty())).alias("source_size")
        )
    )


def plan_mix(
    sources: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Add the ``target`` word count and sampling ``rate`` to (source, source_size, weight).

    The budget, ``share`` of the total word count, is allocated in proportion to weight. Each target
    is capped at ``max_repeats`` times its source size, and the excess is redistributed among the
    other sources until none exceeds its cap. A source with no words or no positive weight gets a
    target of 0.
    """
    if share < 0 or max_repeats < 0:
        raise ValueError("share and max_repeats must not be negative")
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_repeats)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_scale = (
            (share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    target = least(cap, weight * scale)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    rate = least(rate, lit(float(max_repeats)))
    return stored(sources.withColumns({"target": target, "rate": rate}))


def plan_cyclic_mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    share: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Plan a mix that assigns weights round-robin to sources in code point order, nulls last."""
    weight_array = array(*(lit(float(weight)) for weight in weights))
    weight = weight_array[(col("place") % len(weights)).cast("int")].alias("weight")
    with scratch_scope() as scope:
        numbered, _ = number_rows(
            compute_source_sizes(docs), [asc_nulls_last("source")], "place"
        )
        sources = numbered.select("source", "source_size", weight)
        return scope.keep(plan_mix(sources, share, max_repeats))


def _with_copy_counts(docs: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    rates = plan.select(
        _source_join_key("source").alias("source"), "source_size", "target", "rate"
    )
    rows = skew_safe_join(
        wrap_documents(docs).withColumn("source", _source_join_key("row.source")),
        rates,
        "source",
    )
    sample_key = random_key(seed, "mix", col("doc_id"), col("text"))
    uniform = shiftrightunsigned(sample_key, 11) / 2.0**53
    rate = coalesce("rate", lit(0.0))
    return rows.withColumn("copies", floor(rate) + (uniform < rate % 1).cast("long"))


def sample_copy_counts(
    docs: DataFrame, plan: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled) to each row.

    ``copies`` is the stochastically rounded rate: its integer part, plus one with probability equal
    to its fractional part. Sources missing from the plan get zero copies.
    """
    rows = _with_copy_counts(docs, plan, seed).withColumn(
        "size", word_count(col("text"))
    )
    output_cols = {
        name: col(name) for name in ("size", "source_size", "target", "copies")
    }
    return unwrap_documents(rows, **output_cols, taken=col("size") * col("copies"))


def mix(docs: DataFrame, plan: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Repeat each row according to ``sample_copy_counts``, adding a zero-based ``copy`` index."""
    copies = posexplode(array_repeat(lit(True), col("copies").cast("int")))
    repeated = _with_copy_counts(docs, plan, seed).select(
        "row", copies.alias("copy", "filler")
    )
    return unwrap_documents(repeated, copy=col("copy"))
