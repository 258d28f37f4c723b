"""End-to-end tests for the corpus CLI commands. The URLs and token files are synthetic."""

import shlex

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tallyhouse.llm.commands import COMMANDS, main
from tallyhouse.sources.tables import Table
from tests.llm.support import read_sample_rows
from tests.support.rows import values, write_parquet


@pytest.fixture
def sample(data_root):
    return data_root / "sf0.001"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command, saves the result in a directory named after it, and reads it back."""

    def run_command(command_line: str) -> DataFrame:
        args = shlex.split(command_line)
        assert main([*args, "--save-to", str(tmp_path / args[0])]) == 0
        return Table(spark, str(tmp_path / args[0])).read()

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_missing_input_reports_error(spark, tmp_path, capsys):
    assert main(["cut-repeats", "--documents", str(tmp_path / "absent")]) == 1
    assert "No table at" in capsys.readouterr().err


def test_chained_commands_turn_documents_into_sequences(run, sample, tmp_path):
    stage_outputs = [
        run(
            f"drop-toxic --documents {sample}/documents.parquet --labels {sample}/labels.parquet"
        ),
        run(f"drop-near-duplicates --documents {tmp_path}/drop-toxic"),
        run(
            f"decontaminate --documents {tmp_path}/drop-near-duplicates --benchmark {sample}/benchmark.parquet"
        ),
        run(f"cut-repeats --documents {tmp_path}/decontaminate"),
    ]
    sequences = run(
        f"pack --documents {tmp_path}/cut-repeats --end-id 50256 --capacity 512"
    ).collect()

    non_toxic_ids, deduplicated_ids, decontaminated_ids, final_ids = (
        set(values(df, "doc_id")) for df in stage_outputs
    )
    assert (
        {row["doc_id"] for row in read_sample_rows(sample, "documents")}
        > non_toxic_ids
        > deduplicated_ids
        > decontaminated_ids
        == final_ids
    )
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == final_ids
    token_ids = [np.frombuffer(row.ids, "<u4") for row in sequences]
    assert max(map(len, token_ids)) == 512 and np.count_nonzero(
        np.concatenate(token_ids) == 50256
    ) == len(final_ids)


def test_count_tokens_returns_document_offsets_and_lengths(run, tmp_path):
    np.array([70_000, 5, 0, 0, 6], "<u4").tofile(tmp_path / "tokens.bin")
    counts = run(f"count-tokens --files {tmp_path}/*.bin --separator 0 --token-bytes 4")
    assert values(counts, "start", "n_tokens") == [(0, 2), (3, 0), (4, 1)]


def test_find_neighbours_returns_top_match_per_query(run, tmp_path):
    rows = [
        {"vec_id": vec_id, "embedding": [1.0, float(vec_id)]} for vec_id in range(1, 4)
    ]
    vectors_path = write_parquet(
        tmp_path / "vectors.parquet", "vec_id long, embedding array<double>", rows
    )
    neighbours = run(
        f"find-neighbours --vectors {vectors_path} --queries {vectors_path} --count 1 --relaxation 1"
    )
    assert values(neighbours, "query_id", "vec_id", "score") == [
        (1, 3, 4),
        (2, 3, 7),
        (3, 2, 7),
    ]


def test_format_chats_includes_every_turn(run, sample):
    formatted = run(f"format-chats --turns {sample}/conversations.parquet")
    assert sum(values(formatted, "n_turns")) == len(
        read_sample_rows(sample, "conversations")
    )


def test_extract_text_processes_every_page(run, sample):
    extracted = run(f"extract-text --pages {sample}/pages.parquet")
    assert extracted.filter("n_kept between 1 and n_blocks - 1").count() == len(
        read_sample_rows(sample, "pages")
    )


def test_judge_urls_applies_block_and_allow_options(run, tmp_path):
    urls = [
        "https://a.example.com",
        "https://example.com/open/1",
        "https://example.org/",
    ]
    rows = [{"url": url, "blocked": False} for url in urls]
    pages_path = write_parquet(
        tmp_path / "pages.parquet", "url string, blocked boolean", rows
    )
    result = run(
        f"judge-urls --pages {pages_path} --labels {pages_path} --block Example.com --allow example.com/open/"
    )
    expected = [
        ("example.com", "block"),
        ("example.com/open/", "allow"),
        (None, "allow"),
    ]
    assert [row[1:] for row in values(result, "url", "rule", "verdict")] == expected
