"""End-to-end tests for the corpus CLI commands, from input tables to written output."""

import pytest
from pyspark.errors import AnalysisException

from starmart.llm import cli
from starmart.llm.token_files import read_token_files
from starmart.llm.tokenizer import tokenizer_path
from tests.llm.corpus import prose
from tests.support import row_multiset, table

SCHEMA = (
    "doc_id long, text string, lang string, source string, path string, quality int"
)
ROWS = [
    (0, prose(0, 60), "en", "a", "x/first.txt", 1),
    (1, prose(0, 60), "en", "a", "y/copy.txt", 1),
    (2, "Released under the MIT License.", "en", "a", "x/LICENSE", 0),
]


@pytest.fixture
def docs(spark, tmp_path) -> str:
    table(spark, SCHEMA, ROWS).write.parquet(str(tmp_path / "docs"))
    return str(tmp_path / "docs")


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a CLI command and returns its output folder."""
    monkeypatch.setattr(cli, "create_session", lambda: spark)

    def run_command(name: str, *inputs, options: str = "") -> str:
        cli.main([name, *map(str, inputs), str(tmp_path / name), *options.split()])
        return str(tmp_path / name)

    return run_command


def test_count_pack_and_encode_agree_on_token_counts(spark, run, docs):
    counts_path = run("count", docs, tokenizer_path())
    packed = spark.read.parquet(run("pack", counts_path, options="--lengths 16 1000"))
    encoded = read_token_files(
        spark, run("encode", docs, tokenizer_path(), options="--end-id 7")
    )
    assert row_multiset(packed, "doc_id", "n_tokens") == row_multiset(
        encoded, "doc_id", "n_tokens"
    )
    assert row_multiset(packed, "capacity") == row_multiset([(1000,)] * 3)


@pytest.mark.parametrize(
    "name, tables, options, column, expected",
    [
        ("cut-repeats", 1, "--min-words 60", "n_removed", [0, 60, 0]),
        ("near-duplicates", 1, "", "component_id", [0, 0, 2]),
        ("licenses", 1, "--min-similarity 0.9", "license", ["MIT", None, "MIT"]),
        ("judge", 2, "--stratum source", "kept", [True, True, False]),
        ("score", 2, "", "score > 0.5", [True, True, False]),
        ("mix", 1, "", "slot", [0, 0, 0]),
    ],
)
def test_command_writes_expected_result_per_document(
    spark, run, docs, name, tables, options, column, expected
):
    result = spark.read.parquet(run(name, *[docs] * tables, options=options))
    assert row_multiset(result.selectExpr("doc_id", column)) == row_multiset(
        enumerate(expected)
    )


def test_search_does_not_overwrite_existing_output(spark, run, tmp_path):
    vectors_path = str(tmp_path / "vectors")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.5])]
    table(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        vectors_path
    )
    output_path = run("search", vectors_path, vectors_path, options="--k 1 --scale 2")
    with pytest.raises(AnalysisException, match="already exists"):
        run("search", vectors_path, vectors_path)
    assert row_multiset(spark.read.parquet(output_path)) == row_multiset(
        [(0, 1, 1, 8), (1, 1, 1, 17)]
    )
