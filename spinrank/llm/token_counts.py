"""Token totals by source, language and tokenizer version, updated incrementally with signed deltas.

Each batch tokenizes only its own texts. Deletes and revisions retract the stored counts, so they do
not need the old texts, and reading the totals never scans the documents. If no change log is
available, changes are detected by comparing the corpus against the stored hashes.
"""

import base64
import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from spinrank.llm.common.frames import skew_safe_join, text_or_empty, stored, union_all
from spinrank.runtime import scratch_scope
from spinrank.sources.upserts import TableSpec, UpsertStore

# Pre-tokenization pattern for byte-level BPE vocabularies. Rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# On very long whitespace runs, SPLIT_PATTERN overflows the stack of tiktoken's regex engine.
_LONG_WHITESPACE_RUN = re.compile(
    r"((?<!{0}){0}{{10000,}}(?={0}|\Z))".format(r"[^\S\x1c-\x1f]")
)

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_GROUP_SCHEMA = "source string, lang string, tokenizer string"
_TABLE_SPECS = {
    "counts": TableSpec(
        f"doc_id long, {_GROUP_SCHEMA}, n_tokens long, n_bytes long, text_hash long, copies long",
        ["doc_id", *_GROUP_COLUMNS, "n_tokens", "n_bytes", "text_hash"],
        {"copies": F.sum},
    ),
    "totals": TableSpec(
        f"{_GROUP_SCHEMA}, n_documents long, n_tokens long, n_bytes long",
        _GROUP_COLUMNS,
        dict.fromkeys(["n_documents", "n_tokens", "n_bytes"], F.sum),
    ),
}


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    # Long whitespace runs are encoded separately, so ``\s++$`` matches them without backtracking.
    pattern = rf"\s++$|{SPLIT_PATTERN}"
    encoding = tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def count(text: str) -> int:
        parts = _LONG_WHITESPACE_RUN.split(text) if len(text) > 100_000 else [text]
        return sum(len(encoding.encode_ordinary(part)) for part in parts)

    return count


def _load_json_counter(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Each loader imports its library lazily, so only the one in use has to be installed.
_COUNTER_LOADERS = {
    ".tiktoken": _load_tiktoken_counter,
    ".json": _load_json_counter,
    ".model": _load_sentencepiece_counter,
}


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary file. Its content is serialized with tasks, so executors need no local copy."""

    name: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        path = Path(path)
        if path.suffix not in _COUNTER_LOADERS:
            raise ValueError(
                f"{path.name}: expected a file ending in one of {list(_COUNTER_LOADERS)}"
            )
        return cls(path.name, path.read_bytes())

    @property
    def version(self) -> str:
        """The file name and content hash, so counts from different versions are never summed."""
        return f"{self.name}@{hashlib.sha256(self.content).hexdigest()[:12]}"


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return (doc_id, source, lang, tokenizer, n_tokens, n_bytes, text_hash) for each row.

    A null text has zero tokens. No special tokens are added, and special token strings within a
    text are tokenized as ordinary text.
    """
    load_counter = _COUNTER_LOADERS[Path(tokenizer.name).suffix]
    content = tokenizer.content

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = load_counter(content)
        for texts in batches:
            yield pa.array([counter(text.as_py()) for text in texts], pa.int64())

    return docs.select(
        *_metadata_columns(),
        lit(tokenizer.version).alias("tokenizer"),
        arrow_udf(count, "long")(make_valid_utf8(text_or_empty())).alias("n_tokens"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        _text_hash(),
    )


def _metadata_columns() -> list[Column]:
    types = {"doc_id": "long", "source": "string", "lang": "string"}
    return [col(name).cast(data_type).alias(name) for name, data_type in types.items()]


def _id_join_key() -> Column:
    """Return a null-safe join key for ``doc_id``, so that null ids match each other."""
    return text_or_empty("doc_id").alias("id_key")


def _text_hash() -> Column:
    """Hash the text. 64 bits are enough because only texts with the same id are compared."""
    return xxhash64(text_or_empty()).alias("text_hash")


class TokenRollup:
    """Per-document token counts and their totals, stored under ``root`` and updated atomically.

    A null source or language forms its own group. Duplicate rows are each counted. Rows that share
    an id, including a null id, are deleted and revised together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._store = UpsertStore(spark, root, _TABLE_SPECS)

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return self._store.properties().get("batches", [])

    def commit(
        self,
        batch: str,
        tokenizers: Sequence[Tokenizer] = (),
        *,
        inserts: DataFrame | None = None,
        revisions: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply one batch idempotently. Returns False, and does nothing, if already committed.

        ``deletes`` needs only ``doc_id``. First, the stored counts for the ids in ``deletes`` and
        ``revisions`` are retracted for every tokenizer; unknown ids are ignored. Then the rows of
        ``inserts`` and ``revisions`` are counted with each of ``tokenizers``.
        """
        committed = self.batches()
        if batch in committed:
            return False
        additions = [docs for docs in (inserts, revisions) if docs is not None]
        removals = [docs for docs in (deletes, revisions) if docs is not None]
        if not (tokenizers if additions else removals):
            raise ValueError("a batch needs deletes, or else documents and a tokenizer")
        with scratch_scope():
            deltas = [
                count_tokens(docs, tokenizer).withColumn("copies", lit(1).cast("long"))
                for docs in additions
                for tokenizer in tokenizers
            ]
            if removals:
                deltas.append(self._taken_back(removals))
            counts = stored(union_all(deltas))
            totals = counts.select(
                *_GROUP_COLUMNS,
                col("copies").alias("n_documents"),
                *(
                    (col("copies") * col(name)).alias(name)
                    for name in ("n_tokens", "n_bytes")
                ),
            )
            tables = {"counts": counts, "totals": totals}
            self._store.upsert(tables, {"batches": [*committed, batch]})
        return True

    def sync(
        self, batch: str, tokenizers: Sequence[Tokenizer], docs: DataFrame
    ) -> bool:
        """Commit the inserts, deletes and revisions that make the stored counts match ``docs``.

        Only new and changed documents are tokenized, unless ``tokenizers`` differ from the stored
        ones, in which case all are. Returns False, and does nothing, if there are no changes or the
        batch was already committed.
        """
        if not (committed := self.batches()) or not tokenizers:
            return self.commit(batch, tokenizers, inserts=docs)
        if batch in committed:
            return False
        with scratch_scope():
            changed_ids = stored(
                self._changed_ids(tokenizers, docs).select("*", _id_join_key())
            )
            if changed_ids.isEmpty():
                return False
            keyed_docs = docs.select(*_metadata_columns(), "text").select(
                "*", _id_join_key()
            )
            changed_docs = skew_safe_join(
                keyed_docs, changed_ids.select("id_key"), "id_key", "semi"
            )
            return self.commit(
                batch, tokenizers, inserts=changed_docs, deletes=changed_ids
            )

    def counts(self) -> DataFrame:
        """Return the stored ``count_tokens`` rows, with the number of ``copies`` of each."""
        return self._store.read("counts").filter(col("copies") != 0)

    def totals(self) -> DataFrame:
        """Return (source, lang, tokenizer, n_documents, n_tokens, n_bytes) per non-empty group."""
        return self._store.read("totals").filter(col("n_documents") != 0)

    def _changed_ids(
        self, tokenizers: Sequence[Tokenizer], docs: DataFrame
    ) -> DataFrame:
        """Return the ids whose rows in ``docs`` differ from their stored rows."""
        versions = explode(lit([tokenizer.version for tokenizer in tokenizers]))
        current = docs.select(*_metadata_columns(), _text_hash()).withColumn(
            "tokenizer", versions
        )
        retractions = self.counts().select(
            *current.columns, (-col("copies")).alias("copies")
        )
        deltas = current.withColumn("copies", lit(1)).unionByName(retractions)
        net_deltas = deltas.groupBy(current.columns).agg(
            F.sum("copies").alias("copies")
        )
        return net_deltas.filter(col("copies") != 0).select("doc_id").distinct()

    def _taken_back(self, removals: Sequence[DataFrame]) -> DataFrame:
        join_key = _id_join_key()
        ids = stored(union_all(docs.select(join_key) for docs in removals).distinct())
        existing_counts = skew_safe_join(
            self.counts().select("*", join_key), ids, "id_key", "semi"
        )
        return existing_counts.drop("id_key").withColumn("copies", -col("copies"))
