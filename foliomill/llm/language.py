"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is modelled by a suffix automaton built from a sample of labelled text. A text is
parsed greedily into the longest phrases that the automaton matches. Its cross-entropy is estimated
as ``phrases * log2(sample length) / text length``, and the language with the lowest is predicted.

Texts are normalized to lowercase letters with single spaces between words, and compared as bytes.
"""

import zlib
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    lit,
    when,
    xxhash64,
)

from foliomill.llm.arrays import MB, SPACE, TextArray, normalize_letters, concat_ranges
from foliomill.llm.columns import valid_utf8_text, sliced_udf, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 250
PASSAGE_BYTES = 128
# Texts are split into lanes of this size so a batch can be parsed in lockstep. A lane boundary
# also ends a phrase.
LANE_BYTES = 1024

# An automaton's transitions as (state, byte, next state) rows, and its training sample's length.
Automaton = tuple[np.ndarray, int]


def fit_language_models(
    labelled_docs: DataFrame, max_documents: int = 1000, sample_bytes: int = 2**15
) -> dict[str, Automaton]:
    """Build a suffix automaton for each ``lang`` from its ``text``, on the executors.

    Training uses a bounded sample: up to ``max_documents`` distinct texts per language are sampled
    by hash, then distinct passages totalling up to ``sample_bytes`` are sampled from anywhere in
    them. Model size is bounded because an automaton has at most three transitions per byte and more
    than ``MAX_LANGUAGES`` languages raises an error. Rows with no language or no letters are ignored.
    """

    def fit_language(rows: pa.Table) -> pa.Table:
        sample = _sample_passages(rows["text"], sample_bytes)
        transitions = build_suffix_automaton(sample).tobytes()
        return pa.table(
            {"lang": rows["lang"][:1], "moves": [transitions], "size": [len(sample)]}
        )

    valid_docs = (
        labelled_docs.select("lang", valid_utf8_text())
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    by_language = _sample_per_language(valid_docs, max_documents).groupBy("lang")
    rows = by_language.applyInArrow(
        fit_language, "lang string, moves binary, size long"
    ).collect()
    return {
        row.lang: (np.frombuffer(row.moves, np.int32).reshape(-1, 3), row.size)
        for row in rows
    }


def identify_languages(docs: DataFrame, automata: Mapping[str, Automaton]) -> DataFrame:
    """Add ``lang_pred``, its ``bits_per_byte`` and a ``score`` from 0 to 1, using only the text.

    The score is the relative margin between the lowest and second-lowest cross-entropy. It is 0 for
    a tie, which is broken by language name, and 1 if the model has only one language. Null texts
    and texts without letters get ``und``, a score of 0 and null ``bits_per_byte``, as do all texts
    if ``automata`` is empty. Texts are never truncated. Each row is classified independently,
    including duplicates. Existing columns with the names above are overwritten and all others are
    preserved. Empty input returns no rows.
    """
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(automata.items()))
    )
    schema = "lang_pred string, score double, bits_per_byte double"
    predict = sliced_udf(
        lambda texts: _predict_languages(texts, broadcast_automata.value),
        schema,
        8 * MB,
    )
    return with_struct_fields(
        docs, predict(valid_utf8_text()), "lang_pred", "score", "bits_per_byte"
    )


def build_suffix_automaton(text: bytes) -> np.ndarray:
    """Return the transitions of an automaton matching exactly the substrings of ``text`` from state 0."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in text:
        state, last = last, add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, edges in enumerate(transitions)
        for edge in edges.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: list[np.ndarray]
) -> np.ndarray:
    """Count the greedy longest-match phrases for each text (row) and automaton (column)."""
    n_lanes = -(-np.diff(offsets) // LANE_BYTES)
    text_indices = np.repeat(np.arange(len(n_lanes)), n_lanes)
    starts = offsets[text_indices] + LANE_BYTES * concat_ranges(0, n_lanes)
    lengths = np.minimum(offsets[text_indices + 1] - starts, LANE_BYTES)
    # Sort lanes by descending length so that the active lanes at any step form a leading slice.
    order = np.argsort(-lengths, kind="stable")
    text_indices, starts = text_indices[order], starts[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    bytes_by_step = [data[starts[:count] + step] for step, count in enumerate(n_active)]

    phrase_counts = np.zeros((len(n_lanes), len(automata)))
    for column, transitions in enumerate(automata):
        table, symbols, dead_state = _build_transition_table(transitions)
        states = np.full(len(text_indices), dead_state, np.int32)
        lane_counts = np.zeros(len(text_indices), np.int32)
        for step_bytes in bytes_by_step:
            entries = table.take(states[: len(step_bytes)] + symbols.take(step_bytes))
            lane_counts[: len(step_bytes)] += entries & 1
            states = entries >> 1
        phrase_counts[:, column] = np.bincount(text_indices, lane_counts, len(n_lanes))
    return phrase_counts


def _sample_per_language(texts: DataFrame, max_documents: int) -> DataFrame:
    """Sample texts per language, filtering at the scan so little more than the sample is shuffled."""
    text_hash = xxhash64("text")
    counts = (
        texts.groupBy("lang")
        .agg(approx_count_distinct(text_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    fractions = [
        when(col("lang") == lang, max_documents / count) for lang, count in counts
    ]
    sampled = texts.filter(
        text_hash / 2.0**64 + 0.5 <= coalesce(*fractions, lit(0.0))
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(text_hash))
    return sampled.withColumn("place", row_number).filter(col("place") <= max_documents)


def _build_transition_table(
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return a flat transition table, the byte-to-column mapping and the dead state's row offset.

    Each entry is twice the next state's row offset, plus one if a new phrase starts. A byte that
    never occurs in the language's sample counts as its own phrase.
    """
    sources, labels, targets = transitions.T
    used = np.bincount(labels, minlength=256) > 0
    symbols = np.cumsum(used) * used
    width = int(used.sum()) + 1
    n_states = int(targets.max(initial=0)) + 1
    restart_offsets = np.full(width, n_states * width, np.int32)
    restart_offsets[symbols[labels[sources == 0]]] = targets[sources == 0] * width
    table = np.tile(2 * restart_offsets + 1, n_states + 1)
    table[sources * width + symbols[labels]] = 2 * targets * width
    return table, symbols, n_states * width


def _normalize_words(texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of each text's letters, with one space before and after each word."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = normalize_letters(
        pc.binary_join_element_wise(space, texts, space, separator)
    )
    is_extra_space = np.zeros(len(data), bool)
    is_extra_space[1:] = (data[1:] == SPACE) & (data[:-1] == SPACE)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _sample_passages(texts: TextArray, sample_bytes: int) -> bytes:
    passages: list[bytes] = []
    for row in range(len(texts)):
        text = _normalize_words(texts[row : row + 1])[0].tobytes()
        text_passages = {
            text[start : start + PASSAGE_BYTES]
            for start in range(0, len(text), PASSAGE_BYTES)
        }
        candidates = sorted(
            text_passages.union(passages),
            key=lambda passage: (zlib.crc32(passage), passage),
        )
        passages = candidates[: 2 * sample_bytes // PASSAGE_BYTES + 1]
    return b"".join(passages)[:sample_bytes]


def _predict_languages(texts: pa.Array, automata: Mapping[str, Automaton]) -> pa.Array:
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    is_scorable = has_letters & bool(automata)
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.zeros(len(texts))
    if is_scorable.any():
        data, offsets = _normalize_words(texts.filter(is_scorable))
        transitions, sample_sizes = zip(*automata.values(), strict=True)
        phrase_counts = count_phrases(data, offsets, list(transitions))
        entropies = phrase_counts * np.log2(sample_sizes) / np.diff(offsets)[:, None]
        ranked = np.sort(entropies, axis=1)
        predictions[is_scorable] = np.array(list(automata), object)[
            entropies.argmin(axis=1)
        ]
        bits_per_byte[is_scorable] = ranked[:, 0]
        scores[is_scorable] = (
            1 - ranked[:, 0] / ranked[:, 1] if len(automata) > 1 else 1
        )
    fields = [
        pa.array(predictions, pa.string()),
        scores,
        pa.array(bits_per_byte, mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "bits_per_byte"])
