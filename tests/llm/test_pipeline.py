"""End-to-end test of the corpus pipeline, and a fixture for running reports on an empty corpus."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from foliomill.llm import queries
from tests.compare import started_ahead
from tests.llm.corpora import (
    make_documents_table,
    apply_random_edits,
    random_text,
    write_corpus,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = Random(0)
    clean = {n: random_text(rng, 100) for n in range(60)}
    # "grobble" is a made-up word that stands in for a toxic term.
    toxic = {n: f"{random_text(rng, 100)} grobble" for n in range(100, 130)}
    duplicates = {
        200: clean[0],
        201: apply_random_edits(rng, clean[1], 1) + " more",
        202: None,
        203: "",
    }
    texts = clean | toxic | duplicates | {None: "no id"}
    rows = [
        (n, text, None, (None, "web", "books")[(n or 0) % 3])
        for n, text in texts.items()
    ]
    labels = {n: int(n in toxic) for n in [*range(40), *range(100, 120)]}
    corpus_dir = write_corpus(tmp_path, [*rows, rows[5]], labels)
    tokens = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "out")).toArrow()

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    outputs = [
        pq.read_table(tmp_path / f"out/{name}.parquet") for name in stage_names[:-1]
    ]
    assert {tuple(table.column_names) for table in outputs} == {
        tuple(make_documents_table([]).column_names)
    }
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        table["doc_id"].to_pylist() for table in outputs
    )
    assert set(non_toxic_ids) == texts.keys() - toxic.keys()
    assert sorted(exact_dedup_ids, key=str) == sorted(
        set(non_toxic_ids) - {0, 202}, key=str
    )
    assert set(near_dedup_ids) == set(exact_dedup_ids) - {201}
    assert set(mixed_ids) <= set(near_dedup_ids) and len(mixed_ids) == pytest.approx(
        1.5 * 62, rel=0.1
    )
    assert sorted(tokens["doc_id"].to_pylist(), key=str) == sorted(mixed_ids, key=str)
    assert all(tokens["lossless"].to_pylist())


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    corpus_dir = write_corpus(tmp_path_factory.mktemp("no-documents"), [])
    with started_ahead(
        request, "job", lambda job: job(spark, corpus_dir).collect()
    ) as futures:
        yield futures
