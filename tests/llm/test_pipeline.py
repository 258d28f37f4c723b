"""Tests that each corpus pipeline stage handles its synthetic test cases and retains clean documents."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    read_sample_rows,
    table,
    with_clashing_columns,
)
from tests.support.rows import values

DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long"


@pytest.mark.usefixtures("as_if_large")
def test_each_stage_removes_expected_documents(spark, data_root):
    data_dir, rng = data_root / "sf0.01", Random(1)
    clean_words = generate_random_words(rng, 200)
    shared_passage = generate_random_words(rng, 60)
    # Synthetic documents. The insults are those labelled toxic in the sample data.
    texts = {
        1: clean_words,
        2: [
            *generate_random_words(rng, 30),
            *["idiot", "moron", "stupid", "loser", "scum"] * 2,
        ],
        3: [*clean_words[:-1], "changed"],
        4: shared_passage + generate_random_words(rng, 100),
        5: shared_passage + ["own"] * 40,
        6: clean_words[20:90],
        7: [
            *generate_random_words(rng, 30),
            read_sample_rows(data_dir, "benchmark")[0]["text"],
        ],
    }
    rows = [(doc_id, " ".join(words), -1) for doc_id, words in texts.items()]
    rows += [
        rows[0],
        (None, "nameless", None),
        *((doc_id, text, -1) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)),
    ]
    docs_df = with_clashing_columns(
        table(spark, DOCUMENTS_SCHEMA, rows),
        "n_words",
        "score",
        "class_id",
        "matches",
        "length",
    )

    expected_ids = {row[0] for row in rows}
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{2}, {3, 11, 12}, {6}, {7}]
    ):
        filtered_df = stage(spark, docs_df, str(data_dir)).checkpoint()
        expected_ids = expected_ids - removed_ids
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and set(values(filtered_df, "doc_id")) == expected_ids
        )
        docs_df = filtered_df
    assert values(docs_df.filter("n_chars > 0"), "doc_id", "text", "n_chars") == [
        (5, " ".join(["own"] * 40), 159)
    ]

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(data_dir))
    assert values(pieces_df.filter("piece = 0"), "doc_id") == [
        None,
        1,
        4,
        5,
        10,
        13,
        14,
        15,
    ]


@pytest.mark.parametrize("rows", [0, 200])
def test_pipeline_runs_end_to_end_from_parquet(spark, data_root, tmp_path, rows):
    for name in ("documents", "labels", "benchmark"):
        source_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(source_table.slice(0, rows), tmp_path / f"{name}.parquet")
    packed_doc_ids = set(values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id"))
    assert 0.6 * rows <= len(packed_doc_ids) <= 0.95 * rows
