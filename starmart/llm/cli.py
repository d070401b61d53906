"""Run a corpus operator on Parquet tables and write the full result to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.llm.classifier import score_quality, train_quality_model
from starmart.llm.license_templates import read_templates
from starmart.llm.licenses import scan_licenses
from starmart.llm.mixing import document_sizes, mix_sources, temperature_targets
from starmart.llm.packing import pack_sequences, transformer_costs
from starmart.llm.quality_rules import QualityPolicy, judge_quality
from starmart.llm.queries import SEQUENCE_LENGTHS
from starmart.llm.simhash import simhash_components
from starmart.llm.substrings import remove_duplicate_substrings
from starmart.llm.token_counts import count_tokens
from starmart.llm.token_files import write_token_files
from starmart.llm.top_k import quantize_embedding, top_k
from starmart.session import create_session


def search(queries: str, candidates: str, output: str, k=10, scale=1024) -> None:
    """Find the top-k candidates for each query by the inner product of their embeddings."""
    vector = quantize_embedding(col("embedding"), scale)
    inputs = (
        _read(path).withColumn("vector", vector) for path in (queries, candidates)
    )
    top_k(*inputs, k).write.parquet(output)


def encode(documents: str, tokenizer: str, output: str, end_id=2) -> None:
    """Tokenize documents and write them as seekable files of token ids."""
    write_token_files(_read(documents), output, tokenizer, end_id)


def count(documents: str, tokenizer: str, output: str) -> None:
    """Count each document's tokens."""
    count_tokens(_read(documents), tokenizer).select(
        "doc_id", "n_tokens"
    ).write.parquet(output)


def pack(counts: str, output: str, lengths=SEQUENCE_LENGTHS, end_tokens=1) -> None:
    """Pack documents by token count into training sequences of the allowed lengths."""
    total_counts = _read(counts).withColumn("n_tokens", col("n_tokens") + end_tokens)
    pack_sequences(total_counts, transformer_costs(lengths)).write.parquet(output)


def licenses(files: str, output: str, templates="", min_similarity=0.8) -> None:
    """Detect each file's licence using the built-in templates or a local template folder."""
    custom_templates = read_templates(templates) if templates else None
    scan_licenses(_read(files), custom_templates, min_similarity).write.parquet(output)


def cut_repeats(documents: str, output: str, min_words=20) -> None:
    """Remove duplicate substrings, keeping the first occurrence."""
    remove_duplicate_substrings(_read(documents), min_words).write.parquet(output)


def near_duplicates(
    documents: str, output: str, shingle_words=4, max_distance=4
) -> None:
    """Cluster near-duplicate documents by the distance between their SimHash fingerprints."""
    simhash_components(_read(documents), shingle_words, max_distance).write.parquet(
        output
    )


def judge(
    documents: str, labels: str, output: str, stratum="lang", max_rejection=0.03
) -> None:
    """Apply quality rules with a maximum false rejection rate per stratum."""
    policy = QualityPolicy(max_false_rejection=max_rejection)
    judge_quality(_read(documents), _read(labels), stratum, policy).write.parquet(
        output
    )


def score(documents: str, labels: str, output: str, max_examples=20_000) -> None:
    """Train a quality classifier on the labelled documents, then score all documents."""
    model = train_quality_model(_read(documents), _read(labels), max_examples)
    score_quality(_read(documents), model).select("doc_id", "score").write.parquet(
        output
    )


def mix(documents: str, output: str, exponent=0.5, block_size=8192) -> None:
    """Interleave the sources, each weighted by a power of its size."""
    sizes = document_sizes(_read(documents))
    mix_sources(sizes, temperature_targets(sizes, exponent), block_size).write.parquet(
        output
    )


_COMMANDS = (
    search,
    encode,
    count,
    pack,
    licenses,
    cut_repeats,
    near_duplicates,
    judge,
    score,
    mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Required parameters are positional arguments; the rest are options."""
    parser = argparse.ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            _add_argument(subparser, parameter)
    options = vars(parser.parse_args(argv))
    options.pop("command")(**options)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    type_, nargs = (
        (type(default[0]), "+") if isinstance(default, tuple) else (type(default), None)
    )
    parser.add_argument(
        option, type=type_, nargs=nargs, default=default, help="default %(default)r"
    )


def _read(path: str) -> DataFrame:
    return create_session().read.parquet(path)
