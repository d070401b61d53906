"""Test quality measures against a Python reference, and the cutoffs' false rejection bound."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, concat_ws, lit

from starmart.llm.quality_rules import (
    MEASURES,
    QualityPolicy,
    apply_cutoffs,
    binomial_cdf,
    calibrate,
    filter_by_quality,
    judge_quality,
    measure_quality,
)
from starmart.llm.words import WORD_PATTERN
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import row_multiset, executed_plan, table

LABELS_SCHEMA = "doc_id long, quality int"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def reference_measures(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def make_measures_and_labels(spark, cases: list[tuple[str | None, int, int]]):
    """Build measures and labels for 1,000-word documents from (stratum, n_symbols, quality)."""
    schema = "doc_id long, stratum string, n_symbols long, quality int"
    df = table(spark, schema, [(i, *case) for i, case in enumerate(cases)])
    defaults = {"n_words": 1000, "word_chars": 5000, "n_lines": 10, "n_dup_lines": 0}
    defaults |= {"n_repeat_words": 0, "base_failed": False}
    return df.drop("quality").withColumns({k: lit(v) for k, v in defaults.items()}), df


def test_measures_match_reference(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b c a b c", prose(0, 100_000, 60)]
    texts += [
        prose(seed, seed, vocab_size)
        for seed in range(45, 70)
        for vocab_size in (2, 5, 999)
    ]
    texts.append(" ".join([*map(str, range(50)), *"x" * 50]))
    measures_df = measure_quality(documents(spark, texts).withColumn("lang", lit("en")))
    expected = [(i, *reference_measures(text)) for i, text in enumerate(texts)]
    assert row_multiset(
        measures_df, "doc_id", *MEASURES, "base_failed"
    ) == row_multiset(expected)


def test_binomial_cdf_is_accurate_even_when_terms_underflow(spark):
    def log_pmf(count: int, trials: int) -> float:
        log_comb = (
            math.lgamma(trials + 1)
            - math.lgamma(count + 1)
            - math.lgamma(trials - count + 1)
        )
        return log_comb + count * math.log(0.03) + (trials - count) * math.log(0.97)

    cases_df = table(
        spark, "k long, n long", [(0, 1), (0, 99), (3, 200), (5, 5), (2900, 100_000)]
    )
    for k, n, cdf in cases_df.select(
        "*", binomial_cdf(col("k"), col("n"), 0.03)
    ).collect():
        assert cdf == pytest.approx(sum(math.exp(log_pmf(i, n)) for i in range(k + 1)))


@pytest.mark.parametrize("strata, needed", [(1, 99), (4, 144)])
def test_more_strata_require_more_labels_per_stratum(spark, strata, needed):
    assert 0.97**needed <= 0.05 / strata < 0.97 ** (needed - 1)
    for n_good, expected_count in ((needed, 1), (needed - 1, 0)):
        cases = [("0", 0, 1)] * n_good + [
            (str(stratum), 0, 1) for stratum in range(1, strata)
        ]
        assert (
            calibrate(*make_measures_and_labels(spark, cases)).count() == expected_count
        )


def test_per_stratum_cutoffs_bound_false_rejections_on_holdout(spark):
    rng = random.Random(0)
    widths = {"prose": 100, "code": 900, None: 400}
    # Bad documents outnumber and overlap the good ones, which favours a much stricter cutoff.
    cases = [
        (stratum, int(width * (rng.random() + 0.5 * (1 - quality))), quality)
        for stratum, width in widths.items()
        for quality in [1, 0, 0] * 3000
    ]
    measures_df, labels_df = make_measures_and_labels(spark, cases)
    cutoffs_df = calibrate(measures_df, labels_df.where("doc_id % 2 = 0"))
    holdout_df = apply_cutoffs(measures_df, cutoffs_df).where("doc_id % 2 = 1")
    labelled_df = holdout_df.join(labels_df.select("doc_id", "quality"), "doc_id")
    grouped = labelled_df.groupBy("stratum", "quality")
    rejection_rates = grouped.agg(avg((~col("kept")).cast("int"))).collect()
    assert len(rejection_rates) == 6
    assert all(
        rate <= 0.03 if quality else rate > 0.3 for _, quality, rate in rejection_rates
    )


def test_handles_nulls_duplicates_ambiguous_labels_and_conflicting_columns(spark):
    noisy_text = " | ".join(prose(0, 60, 999).split())
    rows = [(i, prose(i, 60, 999), None) for i in range(1, 30)] + [
        (0, noisy_text, None)
    ] * 2
    rows += [
        (None, prose(0, 60, 999), None),
        (40, None, "en"),
        (41, noisy_text, "unlabelled"),
    ]
    labels = [(i, 1) for i in range(1, 30)] + [
        (0, 0),
        (0, 0),
        (0, None),
        (1, 0),
        (None, 1),
    ]
    conflicting_columns = "kept", "quality", "stratum", "words"
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), *conflicting_columns
    )
    policy = QualityPolicy(max_false_rejection=0.2)
    verdicts_df = judge_quality(
        docs_df, table(spark, LABELS_SCHEMA, labels), policy=policy
    )
    assert verdicts_df.count() == len(rows)
    rejected_df = verdicts_df.where("NOT kept").select(
        "doc_id", concat_ws(",", "failed_rules")
    )
    assert row_multiset(rejected_df) == row_multiset(
        [(0, "symbols"), (0, "symbols"), (40, "")]
    )
    filtered_df = filter_by_quality(
        docs_df, table(spark, LABELS_SCHEMA, labels), policy=policy
    )
    assert row_multiset(filtered_df) == row_multiset(
        docs_df.where("doc_id IS NULL OR doc_id NOT IN (0, 40)")
    )
    assert "Exchange hashpartitioning" not in executed_plan(filtered_df)


def test_handles_empty_inputs(spark):
    empty_labels_df = table(spark, LABELS_SCHEMA, [])
    assert (
        judge_quality(table(spark, DOCUMENTS_SCHEMA, []), empty_labels_df).collect()
        == []
    )
    assert (
        judge_quality(
            table(spark, DOCUMENTS_SCHEMA, [(1, prose(1, 60), "en")]), empty_labels_df
        )
        .first()
        .kept
    )


def test_measure_quality_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = executed_plan(
        measure_quality(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    # One extraction for words and one for symbols; words must not be re-extracted at each use.
    assert plan.count("regexp_extract_all") == 2
