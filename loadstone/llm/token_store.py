"""A compressed store of token ids, in ascending order of ``doc_id``.

Each block holds whole documents and can be decoded independently. Its little-endian layout is:

    magic "LTB1" | crc32 of the remaining bytes | document count | vocabulary size | index size | crc32 of the ids
    index: delta-encoded doc_ids followed by token counts, as 64-bit integers, zlib-compressed
    token ids, compressed by ``range_coder``

Blocks are written as Parquet, with one file per ``doc_id`` range (a shard) and one row per block.
This lets Spark commit the files safely on any file system and split them across readers.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, spark_partition_id, xxhash64

from loadstone.errors import LoadstoneError
from loadstone.llm import range_coder
from loadstone.llm.tasks import map_batches, lengths_to_offsets, iter_text_slices
from loadstone.llm.tokenizing import EncodedBatch, text_encoder
from loadstone.storage.filesystem import escape_glob

_MAGIC = b"LTB1"
_FRAME = struct.Struct("<4sI")
_HEADER = struct.Struct("<4I")

_BLOCK_SCHEMA = (
    "first_doc_id long, last_doc_id long, start long, n_tokens long, block binary"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# By default, Parquet would buffer 100 token blocks before checking the row group size.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


class CorruptBlockError(LoadstoneError):
    """A block of token ids does not match its checksums."""


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    block_tokens: int = 2_000_000,
) -> None:
    """Tokenize each ``text`` with a ``tokenizers`` file, append ``end_id`` and write the ids to a new folder.

    Null and empty texts are stored as just the end id. Rows with a null ``doc_id`` cannot be ordered
    and are dropped. Rows with the same ``doc_id`` are all stored, ordered by a hash of their text.
    A block is closed at the first document boundary at or after ``block_tokens`` tokens.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text"
    )
    sort_cols = [col("doc_id"), xxhash64("text")]
    # Use the input partition id as the last range key, so even duplicate rows are spread across partitions.
    partitioned = (
        valid_docs.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .drop("origin")
    )
    write_shard = partial(_write_shard, tokenizer, end_id, block_tokens)
    blocks = map_batches(
        partitioned.sortWithinPartitions(*sort_cols), write_shard, _BLOCK_SCHEMA
    )
    blocks.withColumn("shard", spark_partition_id()).write.options(
        **_SMALL_ROW_GROUP_OPTIONS
    ).parquet(folder, compression="none")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Reading a corrupt block fails the job.
    """
    blocks = spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(
        escape_glob(folder)
    )
    shard_sizes = dict(blocks.groupBy("shard").sum("n_tokens").collect())
    shard_offsets = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))),
        initial=0,
    )
    shard_start = from_json(lit(json.dumps(list(shard_offsets))), "array<bigint>")[
        col("shard")
    ]
    return map_batches(
        blocks.select((shard_start + col("start")).alias("start"), "block"),
        _read_blocks,
        _DOCUMENT_SCHEMA,
    )


def pack_block(doc_ids: np.ndarray, tokens: EncodedBatch) -> bytes:
    vocab_size = int(tokens.ids.max()) + 1
    index = zlib.compress(
        np.concatenate([np.diff(doc_ids, prepend=0), tokens.counts])
        .astype("<i8")
        .tobytes()
    )
    header = _HEADER.pack(len(doc_ids), vocab_size, len(index), zlib.crc32(tokens.ids))
    body = header + index + range_coder.encode(tokens.ids, vocab_size)
    return _FRAME.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> tuple[np.ndarray, EncodedBatch]:
    body = block[_FRAME.size :]
    if len(body) < _HEADER.size or _FRAME.unpack_from(block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "the stored bytes of a block do not match their checksum"
        )
    n_docs, vocab_size, index_size, checksum = _HEADER.unpack_from(body)
    index_end = _HEADER.size + index_size
    doc_id_deltas, counts = np.frombuffer(
        zlib.decompress(body[_HEADER.size : index_end]), "<i8"
    ).reshape(2, n_docs)
    ids = range_coder.decode(body[index_end:], int(counts.sum()), vocab_size)
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError(
            "the decoded ids of a block do not match their checksum"
        )
    return np.cumsum(doc_id_deltas), EncodedBatch(ids, counts)


def _write_shard(
    tokenizer: str, end_id: int, block_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start = 0
    for doc_ids, tokens in _group_into_blocks(
        _tokenize(batches, tokenizer, end_id), block_tokens
    ):
        metadata = {
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "start": start,
            "n_tokens": len(tokens.ids),
        }
        yield pa.RecordBatch.from_pylist(
            [{**metadata, "block": pack_block(doc_ids, tokens)}]
        )
        start += len(tokens.ids)


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in iter_text_slices(batch["text"]):
            ids, counts = text_encoder(tokenizer).encode(texts).ending_with(end_id)
            for doc_token_ids in np.split(ids, np.cumsum(counts[:-1])):
                yield next(doc_ids), doc_token_ids


def _group_into_blocks(
    docs: Iterator[tuple[int, np.ndarray]], block_tokens: int
) -> Iterator[tuple[np.ndarray, EncodedBatch]]:
    for first_doc in docs:
        block_docs = [first_doc]
        n_tokens = len(first_doc[1])
        while n_tokens < block_tokens and (doc := next(docs, None)):
            block_docs.append(doc)
            n_tokens += len(doc[1])
        doc_ids, ids = zip(*block_docs)
        yield np.array(doc_ids), EncodedBatch(
            np.concatenate(ids), np.array(list(map(len, ids)))
        )


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, block in zip(batch["start"].to_pylist(), batch["block"]):
            doc_ids, tokens = unpack_block(block.as_py())
            doc_starts = block_start + lengths_to_offsets(tokens.counts)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": doc_starts,
                    "n_tokens": tokens.counts,
                    "ids": tokens.as_binary(),
                }
            )
