"""Tests that the separator scan recovers the original documents regardless of block boundaries."""

from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest

from tallyhouse.llm.token_counts import count_tokens, list_token_files
from tests.llm.support import table, with_clashing_columns
from tests.support.faults import inject_task_failures
from tests.support.rows import values


@pytest.mark.parametrize(
    "token_bytes, separator, block_tokens", [(2, 257, 7), (2, 0, 1), (4, 70_000, 10**6)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, token_bytes, separator, block_tokens
):
    doc_lengths_by_file = {
        "a.bin": [0, 0, 4, 6, 7, 100, 0, 1],
        "b c%20é.bin": [30, 5],
        "one.bin": [0],
        "open.bin": [50],
        "none.bin": [],
    }
    unterminated_files = {"b c%20é.bin", "open.bin"}
    expected = []
    for name, counts in doc_lengths_by_file.items():
        # A read misaligned by one byte would decode token IDs 256 and 1 as the separator 257.
        tokens = [
            token
            for count in counts
            for token in [*np.resize([256, 1], count), separator]
        ]
        data = np.array(tokens, f"<u{token_bytes}").tobytes()
        (tmp_path / name).write_bytes(data[:-1] if name in unterminated_files else data)
        for doc_index, count in enumerate(counts):
            is_unterminated = (
                name in unterminated_files and doc_index == len(counts) - 1
            )
            expected.append(
                (
                    name,
                    doc_index,
                    sum(counts[:doc_index]) + doc_index,
                    count,
                    not is_unterminated,
                )
            )

    files_df = inject_task_failures(list_token_files(spark, str(tmp_path)))
    actual = count_tokens(files_df, separator, token_bytes, block_tokens).collect()
    assert sorted((unquote(Path(row.path).name), *row[1:]) for row in actual) == sorted(
        expected
    )


def test_handles_file_list_edge_cases(spark, tmp_path):
    (tmp_path / "a.bin").write_bytes(np.array([1, 9, 1, 1, 9], "<u2").tobytes())
    uri = (tmp_path / "a.bin").as_uri()
    files_df = table(
        spark,
        "path string, length long",
        [(uri, 10), (uri, 10), (None, 4), ("file:/nowhere", None)],
    )
    assert values(
        count_tokens(with_clashing_columns(files_df, "size", "first"), 9),
        "document",
        "n_tokens",
    ) == [(0, 1), (1, 2)]
    assert count_tokens(files_df.limit(0), 9).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        count_tokens(files_df, 70_000)
