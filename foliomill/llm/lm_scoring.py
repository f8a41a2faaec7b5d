"""Score texts by their likelihood under language models trained on the rest of the corpus.

The main model is the context mixer from ``context_mixing``. Spark counts the n-grams of all training
texts, aggregates them into the predictors' counters, and trains the gated weights online on each
n-gram shard, averaging the weights across shards after each epoch. The counters are exact and grow
with the corpus, so they are broadcast only if they fit the size limit. A word unigram model provides
a simple baseline. Its vocabulary also grows with the corpus and is never collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from foliomill.llm.arrays import (
    MB,
    to_binary_column,
    flat_bytes,
    flatten_binary_column,
    lowercase_ascii,
    offsets_to_row_indices,
    run_offsets,
    slices,
    hash_words,
)
from foliomill.llm.blocks import (
    Blocks,
    unpack_responses,
    checkpoint_and_release_shuffles,
    replicate_rows,
)
from foliomill.llm.columns import doc_id, text_or_empty
from foliomill.llm.context_mixing import (
    CONTEXT_ORDERS,
    NUM_TERMS,
    Counters,
    Mixer,
    compute_code_lengths,
    count_grams,
    build_context_keys,
    terms_of,
    train_mixer,
)
from foliomill.sources.scratch import MAX_BROADCAST_BYTES

BLOCK_BYTES = 4 * MB
BLOCKS_PER_SHARD = 1
NGRAMS_PER_SHARD = 100_000
EPOCHS = 2
BYTES_PER_KEY = 16
ROWS_PER_STRIPE = 200_000
# An n-gram's contexts of this order and above share a suffix, so partitioning by that suffix
# co-locates them in one stripe.
STRIPED_ORDER = 2


@dataclass(frozen=True)
class ContextModel:
    """The predictors' counters and the trained mixer.

    If the counters are too large to broadcast, ``counters`` holds only orders 0 and 1, which take at
    most about 1 MB. Higher orders stay distributed, in the ``key`` and ``count`` columns of ``striped``.
    """

    counters: Broadcast
    striped: DataFrame | None
    mixer: Mixer


def fit_context_model(docs: DataFrame) -> ContextModel:
    """Fit the model on every byte of ``text``. With no training data, all bits are equally likely."""
    ngrams = checkpoint_and_release_shuffles(_count_keys(docs, "gram", count_grams))
    counters, striped = _build_counters(ngrams)
    mixer = Mixer.untrained()
    if ngram_count := ngrams.count():
        if striped is not None:
            ngrams = checkpoint_and_release_shuffles(
                _lookup_counters(ngrams, counters, striped, Counters.seen)
            )
        shard = pmod(xxhash64("gram"), ngram_count // NGRAMS_PER_SHARD + 1)
        for epoch in range(EPOCHS):
            sort_key = xxhash64("gram", lit(epoch))
            mixer = _train_epoch(
                ngrams.withColumns({"shard": shard, "turn": sort_key}), counters, mixer
            )
    return ContextModel(counters, striped, mixer)


def score_documents(
    docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score every row with models trained on the rows where ``held_out`` is false or null.

    Returns ``doc_id``, ``held_out``, the context mixer's log10 probability of the text as ``score``,
    and ``bits_per_byte``, which counts the end-of-text marker as a byte. The baseline tokenizes a
    text into its words plus an end token. ``n_tokens`` is the token count, ``n_known`` the number of
    those seen in training, and ``train_tokens`` the total training token count. ``base_score`` is
    the baseline's log10 probability with add-one smoothing. Both models lowercase A to Z, and words
    are identified by a 64-bit hash.

    A null text is treated as empty, so only its end marker is scored. Texts are never truncated and
    are scored independently, regardless of id. Duplicate rows each count in training and are each
    returned. Other columns are ignored, and empty input returns no rows.
    """
    rows = docs.select(
        doc_id(), text_or_empty(), coalesce(held_out, lit(False)).alias("held_out")
    )
    train_docs = rows.where(~col("held_out"))
    model = fit_context_model(train_docs)
    counters = model.counters
    mixer = model.mixer
    is_striped = model.striped is not None
    n_texts, n_words, n_distinct = _compute_vocabulary_totals(train_docs)
    train_tokens = n_words + n_texts
    log_total = log10(train_tokens + n_distinct + (n_texts > 0) + 1)

    def count_training_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words, word_indices, row_indices = _index_words(block)
        row_weights = block["copies"].to_numpy() * ~block["held_out"].to_numpy()
        return words, np.bincount(word_indices, row_weights[row_indices], len(words))

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        words, word_indices, row_indices = _index_words(block)
        counts = unpack_responses(responses, len(words))
        n_tokens = np.bincount(row_indices, minlength=len(block)) + 1
        n_known = np.bincount(
            row_indices[counts[word_indices] > 0], minlength=len(block)
        ) + (n_texts > 0)
        log_count_sums = np.bincount(
            row_indices, np.log10(counts + 1)[word_indices], len(block)
        ) + log10(n_texts + 1)
        if is_striped:
            bits = compute_code_lengths(block["text"], _make_terms_lookup(responses))
        else:
            bits = compute_code_lengths(
                block["text"], partial(terms_of, counters.value, mixer=mixer)
            )
        scores = {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": n_tokens,
            "n_known": n_known,
            "train_tokens": np.full(len(block), train_tokens),
            "base_score": log_count_sums - n_tokens * log_total,
            "score": -bits * log10(2),
            "bits_per_byte": bits / (np.diff(flat_bytes(block["text"])[1]) + 1),
            "copies": block["copies"],
        }
        return pa.table(scores)

    blocks = Blocks.of(rows, block_bytes)
    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double, copies long"
    )
    responses = blocks.totals(count_training_words, BLOCKS_PER_SHARD)
    if is_striped:
        responses = responses.unionByName(
            _join_terms(rows, blocks, model), allowMissingColumns=True
        )
    return replicate_rows(blocks.map(score_block, schema, responses))


def _index_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct word hashes, and the word index and row index of each occurrence."""
    hashes, offsets = hash_words(*lowercase_ascii(block["text"]))
    return *np.unique(hashes, return_inverse=True), offsets_to_row_indices(offsets)


def _count_keys(docs: DataFrame, name: str, count: Callable) -> DataFrame:
    """Apply ``count`` to batches of texts and sum the counts per 64-bit key across the corpus."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            partial_counts = [count(texts) for texts in slices(batch["text"], 2 * MB)]
            keys, totals = _sum_by_key(*map(np.concatenate, zip(*partial_counts)))
            yield pa.record_batch({name: keys.view(np.int64), "count": totals})

    counts = docs.select(text_or_empty()).mapInArrow(
        count_batches, f"{name} long, count long"
    )
    return counts.repartition(name).groupBy(name).agg(F.sum("count").alias("count"))


def _compute_vocabulary_totals(docs: DataFrame) -> tuple[int, int, int]:
    """Return the number of texts, words and distinct words."""

    def count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(hash_words(*lowercase_ascii(texts))[0], return_counts=True)

    totals = _count_keys(docs, "word", count_words).agg(
        zeroifnull(F.sum("count")), F.count("*")
    )
    return docs.count(), *checkpoint_and_release_shuffles(totals).first()


def _build_counters(ngrams: DataFrame) -> tuple[Broadcast, DataFrame | None]:
    """Sum n-gram counts by context key. Return the broadcast counters and any striped remainder."""
    keys = ngrams.select(
        explode(array(build_context_keys(col("gram")))).alias("key"), "count"
    )
    to_broadcast = checkpoint_and_release_shuffles(
        keys.groupBy("key").agg(F.sum("count").alias("count"))
    )
    striped = None
    if to_broadcast.count() * BYTES_PER_KEY > MAX_BROADCAST_BYTES:
        is_low_order = col("key") < 256 ** (STRIPED_ORDER + 1)
        to_broadcast, striped = to_broadcast.where(is_low_order), to_broadcast.where(
            ~is_low_order
        )
    counters = Counters.of(*_to_keys_and_counts(to_broadcast.toArrow(), "key"))
    return ngrams.sparkSession.sparkContext.broadcast(counters), striped


def _lookup_counters(
    ngrams: DataFrame,
    broadcast_counters: Broadcast,
    striped: DataFrame,
    lookup_fn: Callable,
) -> DataFrame:
    """Add a ``found`` column with each n-gram's result from applying ``lookup_fn`` to the counters."""

    def lookup_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        counters = broadcast_counters.value.plus(
            *_to_keys_and_counts(rows.filter(rows["key"].is_valid()), "key")
        )
        ngram_rows = (
            rows.filter(rows["gram"].is_valid())
            .select(["gram", "count"])
            .combine_chunks()
        )
        for batch in filter(len, ngram_rows.to_batches(NGRAMS_PER_SHARD)):
            results = lookup_fn(counters, _to_keys_and_counts(batch, "gram")[0])
            yield batch.append_column(
                "found", to_binary_column(results, np.arange(len(batch) + 1))
            )

    combined = striped.unionByName(ngrams, allowMissingColumns=True)
    context_suffix = shiftright(coalesce("key", "gram"), 8) % 256**STRIPED_ORDER
    stripe = pmod(xxhash64(context_suffix), combined.count() // ROWS_PER_STRIPE + 1)
    stripes = combined.withColumn("stripe", stripe).groupBy("stripe")
    return stripes.applyInArrow(lookup_stripe, "gram long, count long, found binary")


def _join_terms(docs: DataFrame, blocks: Blocks, model: ContextModel) -> DataFrame:
    """Join each ``block``'s distinct n-grams to their terms, which are computed once per n-gram."""
    mixer = model.mixer

    def compute_terms(counters: Counters, ngrams: np.ndarray) -> np.ndarray:
        return terms_of(counters, ngrams, mixer).swapaxes(0, 1)

    def extract_ngrams(block: pa.Table) -> pa.Table:
        ngrams = count_grams(block["text"])[0].view(np.int64)
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(ngrams)), "gram": ngrams}
        )

    ngrams = checkpoint_and_release_shuffles(_count_keys(docs, "gram", count_grams))
    terms = checkpoint_and_release_shuffles(
        _lookup_counters(ngrams, model.counters, model.striped, compute_terms).drop(
            "count"
        )
    )
    return blocks.map(extract_ngrams, "block int, gram long").join(
        terms.hint("merge"), "gram"
    )


def _make_terms_lookup(responses: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Return a replacement for ``terms_of`` that looks terms up in a block's ``_join_terms`` rows."""
    ngram_index = pd.Index(responses["gram"].drop_null().to_numpy().view(np.uint64))
    terms = flatten_binary_column(responses["found"], np.float32).reshape(
        -1, NUM_TERMS, 8
    )
    return lambda ngrams: terms[ngram_index.get_indexer(ngrams)].swapaxes(0, 1).copy()


def _train_epoch(ngrams: DataFrame, counters: Broadcast, start: Mixer) -> Mixer:
    """Train from the ``start`` weights on each ``shard``, sorted by ``turn``, and average the results."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        keys, counts = _to_keys_and_counts(shard, "gram")
        if "found" in shard.column_names:
            context_counts = flatten_binary_column(shard["found"], np.float32).reshape(
                -1, len(CONTEXT_ORDERS), 2, 8
            )
        else:
            context_counts = counters.value.seen(keys)
        weights = train_mixer(context_counts, keys, counts, start).to_vector()
        return pa.table({"index": np.arange(len(weights)), "value": weights})

    shard_weights = ngrams.groupBy("shard").applyInArrow(
        train_shard, "index long, value float"
    )
    mean_weights = (
        shard_weights.groupBy("index").agg(avg("value").alias("value")).toArrow()
    )
    return Mixer.from_vector(mean_weights.sort_by("index")["value"].to_numpy())


def _to_keys_and_counts(
    rows: pa.Table | pa.RecordBatch, name: str
) -> tuple[np.ndarray, np.ndarray]:
    return rows[name].to_numpy().view(np.uint64), rows["count"].to_numpy()


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = keys.argsort()
    keys = keys[order]
    run_starts = run_offsets(keys)[:-1]
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)
