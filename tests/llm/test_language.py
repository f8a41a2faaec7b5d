"""Tests for language identification by cross-parsing."""

from random import Random
from zlib import crc32

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foliomill.llm import language, queries
from foliomill.llm.arrays import flat_bytes
from tests.compare import as_pandas
from tests.llm.corpora import documents, random_text, write_corpus

SYLLABLES = {"one": "ka lo mi ne", "two": "ßo tü lo en", "три": "да не то ли"}
BYTE_STRINGS = st.lists(st.sampled_from(b"abcd\xff"), max_size=60).map(bytes)


def count_greedy_phrases(text: bytes, sample: bytes) -> int:
    count, phrase = 0, b""
    for offset, byte in enumerate(text):
        phrase += bytes([byte])
        if offset % language.LANE_BYTES == 0 or phrase not in sample:
            count, phrase = count + 1, phrase[-1:]
    return count


@settings(deadline=None, max_examples=60)
@given(
    st.lists(BYTE_STRINGS, min_size=1, max_size=3),
    st.lists(BYTE_STRINGS, min_size=1, max_size=5),
)
def test_phrase_counts_match_greedy_longest_match_parsing(samples, texts):
    texts = [*texts, texts[0] * 40]
    automata = [language.build_suffix_automaton(sample) for sample in samples]
    counts = language.count_phrases(*flat_bytes(pa.array(texts)), automata)
    assert counts.tolist() == [
        [count_greedy_phrases(text, sample) for sample in samples] for text in texts
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = queries.read_documents(spark, sample_dir).select("doc_id", "lang")
    predictions = as_pandas(
        queries.language_id(spark, sample_dir).join(labels_df, "doc_id")
    )
    assert (
        0.15 < predictions.held_out.mean() < 0.25
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98


def test_handles_edge_case_rows(spark):
    rng = Random(0)
    training_rows = [
        (1, random_text(rng, 300, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    invalid_rows = [
        (2, None, "no text"),
        (3, "12 ...", "no letter"),
        (4, "no language", None),
    ]
    duplicate_text_row = (5, training_rows[0][1], "one's twin")
    automata = language.fit_language_models(
        documents(spark, [*training_rows, *invalid_rows, duplicate_text_row])
    )
    assert set(automata) == {*SYLLABLES, "one's twin"}

    mixed_text = random_text(rng, 20_000, SYLLABLES["one"]) + random_text(
        rng, 90_000, SYLLABLES["two"]
    )
    rows = [(0, None), (1, ""), (2, "12 – 34"), (3, "kalo mine"), (4, mixed_text)]
    rows += [(None, "ДАНЕ ТОЛИ", "one")] * 2
    predictions = language.identify_languages(
        documents(spark, rows), automata
    ).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + [
        "one",
        "two",
        "три",
        "три",
    ]
    assert [row.score for row in predictions[:4]] == [0] * 4 and predictions[
        5
    ].score > 0.5
    assert {row.row for row in predictions} == {"row"}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, "some words", "leak") for n in range(50) if crc32(str(n).encode()) % 5 == 0
    ]
    result_df = queries.language_id(spark, write_corpus(tmp_path, rows))
    assert set(result_df.select("held_out", "lang_pred", "score").collect()) == {
        (True, "und", 0)
    }
