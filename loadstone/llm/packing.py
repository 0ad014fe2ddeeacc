"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split into chunks no longer than a sequence. Packing depends only on chunk lengths, so
the plan is built from a length histogram, whose size is bounded by the sequence length regardless of
corpus size. Chunks are then assigned to slots in the plan by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from loadstone.llm.tasks import (
    make_arrow_udf,
    map_batches,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    iter_text_slices,
)
from loadstone.llm.tokenizing import TOKEN_ID_DTYPE, EncodedBatch, text_encoder
from loadstone.operators.sequence import number_rows
from loadstone.storage.scratch import materialize

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class Slots(NamedTuple):
    """Slots for ``count`` equal-length chunks across consecutive sequences, ``in_a_row`` per sequence.

    ``position`` is the first slot's global token offset in the concatenation of all sequences.
    """

    length: int
    position: int
    in_a_row: int
    count: int


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int, max_slack: int = 16
) -> DataFrame:
    """Tokenize each ``text`` with a ``tokenizers`` file, append ``end_id``, and pack the ids into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.
    The last two are 0-based and contiguous. Every sequence but the last has at most ``max_slack`` unused
    positions: chunks that cannot be packed that tightly are concatenated and split at sequence boundaries.
    If ``max_slack`` equals ``capacity``, documents that fit in a sequence are never split.

    A null or empty text encodes to just the end id. Every row is a document, including duplicates and
    rows with a null id. The result is independent of row order as long as distinct texts have distinct ids.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    raw_chunks = map_batches(
        texts, partial(_chunk_documents, tokenizer, end_id, capacity), _CHUNK_SCHEMA
    )
    chunks = materialize(
        raw_chunks.withColumn("chunk", monotonically_increasing_id()),
        compression="zstd",
    )
    plan = sorted(
        plan_slots(
            dict(chunks.groupBy("length").count().collect()), capacity, max_slack
        )
    )
    position_udf = make_arrow_udf(
        docs.sparkSession, partial(_assign_positions, np.array(plan), capacity), "long"
    )
    ranked = number_rows(chunks.drop("ids"), "rank", ["length"], after=-1)
    positions = ranked.select("chunk", position_udf("rank").alias("position"))
    return _split_at_sequence_boundaries(chunks.join(positions, "chunk"), capacity)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Aggregate pieces into ``sequence_id``, ``n_tokens``, ``piece_offsets`` (for attention masks) and ``ids``.

    ``ids`` is padded to ``capacity``, unless ``n_tokens`` is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def plan_slots(
    length_counts: Mapping[int, int], capacity: int, max_slack: int
) -> Iterator[Slots]:
    """Start each sequence with the longest remaining chunk, minimize its slack, and reuse the pattern while possible."""
    remaining = Counter(dict(sorted(length_counts.items(), reverse=True)))
    unpacked = {}
    position = 0
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        if capacity - sum(length * n for length, n in pattern.items()) > max_slack:
            unpacked[longest] = remaining.pop(longest)
            continue
        n_sequences = min(remaining[length] // n for length, n in pattern.items())
        offset = 0
        for length, n in pattern.items():
            yield Slots(length, position + offset, n, n * n_sequences)
            offset += length * n
            remaining[length] -= n * n_sequences
            if not remaining[length]:
                del remaining[length]
        position += n_sequences * capacity
    for length, count in unpacked.items():
        yield Slots(length, position, count, count)
        position += length * count


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the chunk counts per length that maximize the total length without exceeding ``capacity``.

    Bit s of ``reachable`` is set if some subset sums to s. Chunks of each length are added in groups of
    1, 2, 4 and so on (binary splitting), which can form any count. Earlier lengths in ``length_counts`` are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            history.append((reachable, length, group_size))
            reachable |= reachable << length * group_size & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)

    chosen = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> total & 1:
            chosen[length] += group_size
            total -= length * group_size
    return chosen


def _chunk_documents(
    tokenizer: str, end_id: int, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_slices(batch["text"]):
            ids, doc_tokens = text_encoder(tokenizer).encode(texts).ending_with(end_id)
            n_chunks = -(-doc_tokens // capacity)
            rows = lengths_to_segment_ids(n_chunks)
            starts = ranges(0, n_chunks) * capacity
            lengths = np.minimum(doc_tokens[rows] - starts, capacity)
            spans = {
                "doc_id": doc_ids.take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[rows],
            }
            yield pa.record_batch(
                {**spans, "ids": EncodedBatch(ids, lengths).as_binary()}
            )
            doc_ids = doc_ids[len(texts) :]


def _assign_positions(plan: np.ndarray, capacity: int, ranks: pa.Array) -> pa.Array:
    """Map chunk ranks to global positions. Plan and ranks are both ordered by length, so chunk n gets slot n.

    Duplicates of a document have adjacent ranks. Assigning chunks to sequences round-robin separates
    them whenever a pattern is used often enough, so a model cannot simply copy from a duplicate.
    """
    ranks = ranks.to_numpy()
    first_ranks = lengths_to_offsets(Slots(*plan.T).count)
    plan_indices = np.searchsorted(first_ranks, ranks, side="right") - 1
    slots = Slots(*plan[plan_indices].T)
    slot_offsets, sequence_offsets = np.divmod(
        ranks - first_ranks[plan_indices], slots.count // slots.in_a_row
    )
    return pa.array(
        slots.position + sequence_offsets * capacity + slot_offsets * slots.length
    )


def _split_at_sequence_boundaries(chunks: DataFrame, capacity: int) -> DataFrame:
    position = col("position")
    sequence_start = col("sequence_id") * capacity
    sequence_ids = sequence(
        expr(f"position DIV {capacity}"),
        expr(f"(position + length - 1) DIV {capacity}"),
    )
    begin = greatest(position, sequence_start)
    end = least(position + col("length"), sequence_start + capacity)
    first_byte = (begin - position) * TOKEN_ID_DTYPE.itemsize + 1
    n_bytes = (end - begin) * TOKEN_ID_DTYPE.itemsize
    return chunks.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (col("start") + begin - position).alias("start"),
        (end - begin).alias("length"),
        "doc_tokens",
        substring("ids", first_byte.cast("int"), n_bytes.cast("int")).alias("ids"),
        "sequence_id",
        (begin - sequence_start).alias("offset"),
    )
