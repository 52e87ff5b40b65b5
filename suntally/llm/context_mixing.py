"""A byte-level language model that mixes hashed-context bit predictors (Mahoney, 2005).

Each byte is predicted as eight bits. For each bit, the previous 1 to 5 bytes select a counter pair in one hash table
per order. Their log-odds are summed with weights gated on the bit position, the position in the word and the counts of
the longest contexts. An adaptive probability map (APM) then refines the sum. The weights and the APM are trained online
by mini-batch gradient descent.

A prediction depends only on an n-gram: a byte and the five before it. The corpus is therefore first aggregated into
n-gram counts, and each distinct n-gram in a batch of texts is predicted once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
)
from suntally.llm.frames import materialize, text_or_empty
from suntally.llm.texts import (
    ROW_OVERHEAD_BYTES,
    Texts,
    pack,
    sliding_view,
    text_chunks,
    unpack,
)

ORDERS = 5
# This byte never occurs in UTF-8. It pads the start of every text and follows it once as the end-of-text marker.
BOUNDARY = 0xFF
OWNER_BITS = 64 - 8 * (ORDERS + 1)
CHUNK_BYTES = ROW_OVERHEAD_BYTES << OWNER_BITS
GRAMS_PER_TASK = 1_000_000
GRAMS_PER_STEP = 1024
CELLS_PER_SLICE = 2**17
MIN_TABLE_BITS = 21

# Counters are 16-bit codes: exact for small counts, and accurate to within 0.04% for counts up to 2 ** 47.
EXACT_COUNTS = 2**15
CODES_PER_DOUBLING = 1024
COUNT_OF_CODE = np.append(
    np.arange(EXACT_COUNTS),
    EXACT_COUNTS * np.exp2(np.arange(2**16 - EXACT_COUNTS) / CODES_PER_DOUBLING),
).astype(np.float32)

COUNT_PRIOR = np.float32(0.2)
CONFIDENCE_LEVELS = 5
N_GATES = 8 * (ORDERS + 1) * CONFIDENCE_LEVELS**2
MAP_BUCKETS = 25
LEARNING_RATE = 0.08


@dataclass(frozen=True)
class Mixer:
    """Mixing ``weights[order, gate]`` and APM ``corrections``, indexed by bit prefix and mixed log-odds bucket."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        return cls(
            np.full((ORDERS, N_GATES), 1 / ORDERS, np.float32),
            np.zeros(256 * MAP_BUCKETS, np.float32),
        )

    def cost_in_bits(
        self, counters: np.ndarray, table_bits: int, ngrams: np.ndarray
    ) -> np.ndarray:
        costs = np.empty(len(ngrams))
        for start in range(0, len(ngrams), GRAMS_PER_STEP):
            preds = _BitPredictions(
                self,
                counters,
                table_bits,
                ngrams[start : start + GRAMS_PER_STEP],
                seen=0,
            )
            error_logits = np.clip(preds.refined * (1 - 2 * preds.bits), -30, 30)
            costs[start : start + GRAMS_PER_STEP] = np.log1p(np.exp(error_logits)).sum(
                axis=0
            )
        return costs / np.log(2)


@dataclass(frozen=True)
class ContextMixingModel:
    """A fitted model. Counters are broadcast as ``encode_counts`` codes, up to ``2 ** table_bits`` pairs per order."""

    counters: Broadcast
    table_bits: int
    mixer: Mixer

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``bits``, the negative log2 probability of the text and its end marker, and ``bits_per_byte``.

        The end marker counts as a byte, so both scores are defined for null or empty text. A-Z are lowercased. Scoring
        does not update the model, so identical texts get the same score.
        """
        counters = self.counters
        table_bits = self.table_bits
        mixer = self.mixer

        @F.arrow_udf("DOUBLE")
        def cost_in_bits(column: pa.Array) -> pa.Array:
            costs = np.empty(len(column))
            for chunk in text_chunks(column, CHUNK_BYTES):
                ngrams, counts, doc_indices = _sorted_grams(Texts.of(column[chunk]))
                ngram_costs = mixer.cost_in_bits(counters.value, table_bits, ngrams)
                costs[chunk] = np.bincount(doc_indices, np.repeat(ngram_costs, counts))
            return pa.array(costs)

        scored = docs.withColumn("bits", cost_in_bits(text_or_empty()))
        return scored.withColumn(
            "bits_per_byte", F.col("bits") / (F.octet_length(text_or_empty()) + 1)
        )


def fit_context_mixing(
    docs: DataFrame, *, table_bits: int | None = None, max_table_bytes: int = 64 * 2**20
) -> ContextMixingModel:
    """Fit a model on every byte of every row, treating null text as empty. With no rows, each byte costs 8 bits.

    N-grams are hash-partitioned into shards by context. Each shard contributes to the counters and then trains its own
    mixer, and the mixers are averaged (McDonald, Hall and Mann, 2010). The model is independent of input partitioning.

    Each order has up to ``2 ** table_bits`` counter pairs. By default, ``table_bits`` grows until the highest order has
    a pair for each bit of each distinct n-gram, or until the counters, which are broadcast to every worker, would
    exceed ``max_table_bytes``. Beyond that limit, hash collisions between contexts increase.
    """
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_grams, "gram BIGINT, count BIGINT"
    )
    ngram_counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    )
    n_distinct = ngram_counts.count()
    if table_bits is None:
        table_bits = _table_bits_for(n_distinct, max_table_bytes)
    n_shards = n_distinct // GRAMS_PER_TASK + 1
    shard_id = F.pmod(F.xxhash64(F.shiftright("gram", 8)), F.lit(n_shards)).cast("int")
    shards = (
        ngram_counts.withColumn("share", shard_id)
        .repartitionById(n_shards, "share")
        .groupBy("share")
    )

    bit_counts = shards.applyInArrow(
        lambda shard: _count_bits(table_bits, shard),
        "slice INT, cells BINARY, counts BINARY",
    )
    slices = bit_counts.groupBy("slice").applyInArrow(
        _sum_slice, "slice INT, counts BINARY"
    )
    n_cells = 2 * _table_offsets(table_bits)[-1]
    cells = np.zeros((-(-n_cells // CELLS_PER_SLICE), CELLS_PER_SLICE), np.uint16)
    for slice_id, counts in materialize(slices).toLocalIterator():
        cells[slice_id] = np.frombuffer(counts, np.uint16)
    counters = docs.sparkSession.sparkContext.broadcast(cells.reshape(-1, 2))

    shard_params = shards.applyInArrow(
        lambda shard: _train_mixer(counters.value, table_bits, shard),
        "position BIGINT, value DOUBLE, use DOUBLE",
    )
    decimal_type = "DECIMAL(38, 9)"
    weighted_mean = F.sum((F.col("value") * F.col("use")).cast(decimal_type)).cast(
        "double"
    ) / F.sum(F.col("use").cast(decimal_type))
    initial = Mixer.untrained()
    params = np.append(initial.weights, initial.corrections)
    for position, value in (
        shard_params.groupBy("position").agg(weighted_mean).collect()
    ):
        params[position] = value
    weights, corrections = np.split(params, [initial.weights.size])
    return ContextMixingModel(
        counters, table_bits, Mixer(weights.reshape(initial.weights.shape), corrections)
    )


def encode_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to the index of its nearest value in ``COUNT_OF_CODE``."""
    log_steps = np.rint(
        CODES_PER_DOUBLING * np.log2(np.maximum(counts / EXACT_COUNTS, 1))
    )
    return np.minimum(
        np.minimum(counts, EXACT_COUNTS) + log_steps, len(COUNT_OF_CODE) - 1
    ).astype(np.uint16)


class _BitPredictions:
    """Bit predictions for a batch of n-grams, as arrays of shape [bit, ngram] or [order, bit, ngram].

    ``seen`` is subtracted from the counter of each observed bit. Training passes 1 to get leave-one-out predictions.
    """

    def __init__(
        self,
        mixer: Mixer,
        counters: np.ndarray,
        table_bits: int,
        ngrams: np.ndarray,
        seen: int,
    ):
        prefixes, bits = _bit_paths(ngrams)
        self.bits = bits.astype(np.float32)
        count_pairs = COUNT_OF_CODE.take(
            counters.take(_counter_indices(ngrams, table_bits), axis=0)
        )
        zero_counts = count_pairs[..., 0] + (COUNT_PRIOR - seen * (1 - self.bits))
        one_counts = count_pairs[..., 1] + (COUNT_PRIOR - seen * self.bits)
        self.inputs = np.log(one_counts / zero_counts)

        in_word = np.ones(len(ngrams), bool)
        word_offset = np.zeros(len(ngrams), np.int64)
        for lag in range(1, ORDERS + 1):
            in_word &= ngrams >> 8 * lag & 0xFF > ord(" ")
            word_offset += in_word
        self.gates = word_offset * 8 + np.arange(8)[:, None]
        for order in (-1, -2):
            confidence = np.minimum(
                np.log2(zero_counts[order] + one_counts[order] + 1.5) * 0.6,
                CONFIDENCE_LEVELS - 1,
            )
            self.gates = self.gates * CONFIDENCE_LEVELS + confidence.astype(np.int64)

        self.mixed = (mixer.weights.take(self.gates, axis=1) * self.inputs).sum(axis=0)
        buckets = np.clip(
            self.mixed * 1.5 + MAP_BUCKETS / 2, 0, MAP_BUCKETS - 1
        ).astype(np.int64)
        self.map_cells = prefixes * MAP_BUCKETS + buckets
        self.refined = self.mixed + mixer.corrections[self.map_cells]


def _sorted_grams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams, their counts, and the document index of each occurrence in that order."""
    stream = np.insert(
        texts.lower_ascii().data, np.repeat(texts.offsets, ORDERS), BOUNDARY
    )
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint16), texts.lengths + ORDERS
    )
    keys = sliding_view(stream, ">u8")[: len(doc_indices)].astype("<u8")
    keys.view("<u2")[::4] = doc_indices
    # Give n-grams that start past the end of a text the maximum key, so they sort last and can be truncated.
    invalid_indices = concat_ranges(
        lengths_to_offsets(texts.lengths + ORDERS)[1:] - ORDERS + 1,
        np.full(len(texts), ORDERS - 1),
    )
    keys[invalid_indices] = np.iinfo(np.uint64).max
    keys.sort()
    keys = keys[: len(keys) - len(invalid_indices)]
    doc_indices = keys.astype(np.uint16)
    keys >>= OWNER_BITS
    run_starts, counts = runs(keys)
    return keys[run_starts].view(np.int64), counts, doc_indices


def _bit_paths(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (a leading 1 followed by the preceding bits) and the value of each bit in the last byte."""
    path = (ngrams & 0xFF | 0x100) >> np.arange(7, -1, -1)[:, None]
    return path >> 1, path & 1


def _table_offsets(table_bits: int) -> np.ndarray:
    order_bits = max(14, table_bits - 2 * ORDERS) + 2 * np.arange(1, ORDERS + 1)
    return lengths_to_offsets(1 << np.minimum(order_bits, table_bits))


def _table_bits_for(n_distinct: int, max_bytes: int) -> int:
    target_bits = max(MIN_TABLE_BITS, (8 * n_distinct - 1).bit_length())
    for table_bits in range(target_bits, 3, -1):
        if (
            2 * _table_offsets(table_bits)[-1] * np.dtype(np.uint16).itemsize
            <= max_bytes
        ):
            return table_bits
    raise ValueError(f"{max_bytes} bytes cannot hold the counters")


def _counter_indices(ngrams: np.ndarray, table_bits: int) -> np.ndarray:
    """Return counter pair indices as [order, bit, ngram]. A nibble's bits stay within 16 slots for cache locality."""
    offsets = _table_offsets(table_bits)
    orders = np.arange(1, ORDERS + 1)[:, None]
    slots = np.empty((ORDERS, 8, len(ngrams)), np.int64)
    for nibble, unknown_bits in enumerate((8, 4)):
        contexts = (
            ngrams & (1 << 8 * orders + 8) - 1
        ) >> unknown_bits << 2 | nibble + 1
        bases = (
            mix64(contexts).view(np.int64) & np.diff(offsets)[:, None] - 1
        ) + offsets[:-1, None]
        nodes = (ngrams >> unknown_bits - 4 & 0xF | 0x10) >> np.arange(4, 0, -1)[
            :, None
        ]
        np.bitwise_xor(bases[:, None], nodes, out=slots[:, 4 * nibble : 4 * nibble + 4])
    return slots


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunks(batch["text"], CHUNK_BYTES):
            ngrams, counts, _ = _sorted_grams(Texts.of(batch["text"][chunk]))
            yield pa.record_batch([ngrams, counts], ["gram", "count"])


def _count_bits(table_bits: int, shard: pa.Table) -> pa.Table:
    """Compute the partial bit counts for one shard of n-grams, with one row per slice of the counter table."""
    dtype = np.uint32 if 8 * shard["count"].to_numpy().sum() < 2**32 else np.int64
    bit_counts = np.zeros(2 * _table_offsets(table_bits)[-1], dtype)
    for batch in shard.to_batches(GRAMS_PER_STEP):
        ngrams = batch["gram"].to_numpy()
        cells = 2 * _counter_indices(ngrams, table_bits) + _bit_paths(ngrams)[1]
        np.add.at(
            bit_counts,
            cells.ravel(),
            np.tile(batch["count"].to_numpy().astype(dtype), 8 * ORDERS),
        )
    slices = np.split(
        bit_counts, np.arange(CELLS_PER_SLICE, len(bit_counts), CELLS_PER_SLICE)
    )
    return pa.table(
        {
            "slice": np.arange(len(slices), dtype=np.int32),
            "cells": [
                np.flatnonzero(counts).astype(np.int32).tobytes() for counts in slices
            ],
            "counts": [
                counts[counts > 0].astype(np.int64).tobytes() for counts in slices
            ],
        }
    )


def _sum_slice(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CELLS_PER_SLICE, np.int64)
    for batch in batches:
        np.add.at(
            total,
            unpack(batch["cells"], np.int32)[0],
            unpack(batch["counts"], np.int64)[0],
        )
    yield pa.record_batch(
        [pa.repeat(key[0], 1), pack(encode_counts(total), np.array([0, len(total)]))],
        ["slice", "counts"],
    )


def _train_mixer(counters: np.ndarray, table_bits: int, shard: pa.Table) -> pa.Table:
    """Run one AdaGrad epoch over a shard in random order; return the updated parameters and their averaging weights.

    A frequent n-gram's count is split across several samples so that it cannot dominate a single step.
    """
    shard = shard.sort_by("gram")
    ngrams = shard["gram"].to_numpy()
    counts = shard["count"].to_numpy()
    n_repeats = np.ceil(counts / (2 * counts.mean())).astype(np.int64)
    sample_indices = np.random.default_rng(0).permutation(
        lengths_to_row_indices(n_repeats)
    )
    initial = Mixer.untrained()
    params = np.append(initial.weights, initial.corrections)
    mixer = Mixer(
        params[: initial.weights.size].reshape(ORDERS, -1),
        params[initial.weights.size :],
    )
    grad_sq_sum = np.zeros(len(params))
    for batch_indices in np.array_split(
        sample_indices, len(sample_indices) // GRAMS_PER_STEP + 1
    ):
        preds = _BitPredictions(
            mixer, counters, table_bits, ngrams[batch_indices], seen=1
        )
        sample_weights = (counts[batch_indices] / n_repeats[batch_indices]).astype(
            np.float32
        )
        mix_error, map_error = (
            sample_weights * (preds.bits - 0.5 - 0.5 * np.tanh(z / 2))
            for z in (preds.mixed, preds.refined)
        )
        gradient = np.concatenate(
            [
                np.bincount(preds.gates.ravel(), order_grad.ravel(), N_GATES)
                for order_grad in mix_error * preds.inputs
            ]
            + [
                np.bincount(
                    preds.map_cells.ravel(), map_error.ravel(), len(mixer.corrections)
                )
            ]
        )
        grad_sq_sum += gradient**2
        params += (
            LEARNING_RATE
            * gradient
            / np.sqrt(grad_sq_sum + (4 * sample_weights.mean()) ** 2)
        )
    updated = np.flatnonzero(grad_sq_sum > 1e-6)
    return pa.table(
        {
            "position": updated,
            "value": params[updated].astype(float),
            "use": np.sqrt(grad_sq_sum[updated]),
        }
    )
