"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Implements Learn then Test (Angelopoulos et al., 2021) using only DataFrame functions. Each rule has
a fixed grid of cutoffs from loose to strict, indexed by level (``rung``). For each stratum:

1. At each level, count the good holdout documents that any rule would reject. An exact binomial
   test certifies the level if so few are unlikely at a rejection rate of ``max_false_rejection``.
2. Stop at the first level that fails. Fixed-sequence testing needs no multiple-testing correction
   within a stratum, and a Bonferroni correction is applied across strata.
3. For each rule, select the certified level that best separates bad documents from good ones, or
   disable the rule. Loosening a rule adds no rejections, so the guarantee holds for any such choice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from starmart.functions.columns import named
from starmart.llm.expressions import let
from starmart.llm.labels import get_consistent_labels
from starmart.llm.words import WORD_PATTERN, words_of
from starmart.operators.joins import null_safe_join
from starmart.workspace import spill

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """A rule that rejects documents in which the ratio of two metrics exceeds a cutoff.

    Candidate cutoffs decrease geometrically from ``loose`` to ``strict``.
    """

    name: str
    numerator: str
    denominator: str
    loose: float
    strict: float

    def __post_init__(self):
        if not 0 < self.strict <= self.loose:
            raise ValueError(f"the cutoffs of {self.name} must be positive and fall")

    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)

    def ladder(self, n_levels: int) -> list[float]:
        ratio = self.strict / self.loose
        return [
            self.loose * ratio ** (level / max(n_levels - 1, 1))
            for level in range(n_levels)
        ]


RULES = (
    Rule("symbols", "n_symbols", "n_words", loose=2.0, strict=0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", loose=0.9, strict=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", loose=0.5, strict=0.25),
    Rule("long_words", "word_chars", "n_words", loose=20.0, strict=7.0),
    Rule("short_words", "n_words", "word_chars", loose=1 / 1.5, strict=1 / 3.5),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for the fixed base rules, the calibrated rules and their false rejection bound.

    With probability ``confidence``, simultaneously across all strata, the calibrated rules reject
    at most ``max_false_rejection`` of the good documents that pass the base rules. This assumes
    that the labelled documents are a random sample of their stratum.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    rules: tuple[Rule, ...] = RULES
    rungs: int = 24
    max_false_rejection: float = 0.03
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the rate must lie between 0 and 1, the confidence between 0.5 and 1"
            )


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Compute metrics, calibrate the rules on labelled documents, and apply them to all documents.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good and 0 for bad. Returns one row per input
    row, with the columns of :func:`measure_quality`, ``failed_rules`` and ``kept``.

    Null and empty texts have no words and fail the base rules. Null is a separate stratum. Only the
    base rules apply to a stratum with too few good labels for the guarantee. Null or conflicting
    labels are ignored, duplicate rows count once in the holdout, and a value equal to its cutoff
    passes. Extra columns are ignored. Empty input produces empty output.
    """
    metrics = spill(measure_quality(documents, stratum, policy))
    return apply_cutoffs(metrics, spill(calibrate(metrics, labels, policy)), policy)


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return the rows that pass :func:`judge_quality`, with exactly their original columns.

    Each row is stored with its metrics to avoid recomputing them. Texts are not shuffled as long
    as the cutoffs, one row per stratum, are small enough for Spark to broadcast.
    """
    row = struct("*").alias("row")
    with_payload = documents.select(
        "doc_id", "text", named(stratum).alias("stratum"), row
    )
    metrics = spill(measure_quality(with_payload, "stratum", policy, carry=["row"]))
    evaluated = apply_cutoffs(
        metrics, spill(calibrate(metrics, labels, policy)), policy
    )
    return evaluated.filter("kept").select("row.*")


def measure_quality(
    documents: DataFrame,
    stratum: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``stratum``, the ``carry`` columns, ``base_failed`` and these metrics:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``n_symbols``: the number of characters from ``#*$%&|<>``;
    - ``n_lines`` and ``n_dup_lines``: lines containing a word, and those repeating an earlier line;
    - ``n_repeat_words``: the number of words covered by trigrams that repeat within the text.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    tokenized = documents.select(
        "doc_id",
        named(stratum).alias("stratum"),
        *carry,
        words_of(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(_SYMBOL_PATTERN)).alias("symbols"),
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    metric_cols = (expr.cast("long").alias(name) for name, expr in metric_exprs.items())
    metrics = tokenized.select("doc_id", "stratum", *carry, *metric_cols)
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * n_words
    return metrics.withColumn(
        "base_failed", (n_words < policy.min_words) | is_repetitive
    )


def calibrate(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Calibrate the cutoffs, returning one row for each ``stratum`` with a certified level.

    ``cutoffs`` maps each enabled rule's name to its cutoff. ``n_good``, ``n_rejected`` and
    ``p_value`` are the test results for ``rung``, the strictest certified level.
    """
    counts = spill(_holdout_counts(metrics, labels, policy))
    certified = spill(_select_strictest_certified_level(counts, policy))
    rule_names = lit([rule.name for rule in policy.rules])
    cutoff_grids = array(*(lit(rule.ladder(policy.rungs)) for rule in policy.rules))
    gains = (
        null_safe_join(counts, certified.select("stratum", "rung"), ["stratum"])
        .select("*", posexplode("first_rungs").alias("rule", "first"))
        .filter(col("first") <= col("rung"))
        .withColumn("rung", explode(sequence("first", "rung")))
        .groupBy("stratum", "rule", "rung")
        .agg(F.sum(col("bad") - col("good")).alias("gain"))
        .withColumn("best", F.max("gain").over(Window.partitionBy("stratum", "rule")))
    )
    # Break ties with the median level, which leaves the widest margin to both classes.
    best_levels = (
        gains.filter((col("gain") == col("best")) & (col("gain") > 0))
        .groupBy("stratum", "rule")
        .agg(sort_array(collect_list("rung")).alias("rungs"))
        .withColumn("rung", get("rungs", shiftright(size("rungs") - 1, 1)))
    )
    entry = struct(rule_names[col("rule")], cutoff_grids[col("rule")][col("rung")])
    cutoffs = best_levels.groupBy("stratum").agg(
        map_from_entries(sort_array(collect_list(entry))).alias("cutoffs")
    )
    return null_safe_join(certified, cutoffs, ["stratum"], "left")


def apply_cutoffs(
    metrics: DataFrame, cutoffs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Spark splits a stratum that is too large for one task."""
    failures = (
        when(rule.value() > col("cutoffs")[rule.name], rule.name)
        for rule in policy.rules
    )
    return (
        null_safe_join(
            metrics, cutoffs.select("stratum", "cutoffs"), ["stratum"], "left"
        )
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )


def binomial_cdf(successes: Column, trials: Column, rate: float) -> Column:
    """Return the exact probability of at most ``successes``, in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + log((trials - k + 1) / k) + math.log(rate / (1 - rate))
        total = greatest(term, acc["total"]) + log1p(exp(-F.abs(term - acc["total"])))
        return struct(term.alias("term"), total.alias("total"))

    log_prob_zero = trials * math.log1p(-rate)
    counts = F.filter(sequence(lit(0), successes), lambda k: k > 0)
    initial = struct(log_prob_zero.alias("term"), log_prob_zero.alias("total"))
    return aggregate(counts, initial, add_term, lambda acc: exp(acc["total"]))


def _holdout_counts(
    metrics: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Count ``good`` and ``bad`` documents by stratum and each rule's first failing level."""

    def first_failing_level(rule: Rule) -> Column:
        cutoffs = lit(rule.ladder(policy.rungs))
        return policy.rungs - size(
            F.filter(cutoffs, lambda cutoff: rule.value() > cutoff)
        )

    first_failing_levels = array(*map(first_failing_level, policy.rules)).alias(
        "first_rungs"
    )
    return (
        metrics.filter(~col("base_failed"))
        .join(get_consistent_labels(labels), "doc_id")
        .select("doc_id", "stratum", "quality", first_failing_levels)
        .distinct()
        .groupBy("stratum", "first_rungs")
        .agg(F.sum("quality").alias("good"), F.sum(1 - col("quality")).alias("bad"))
    )


def _select_strictest_certified_level(
    counts: DataFrame, policy: QualityPolicy
) -> DataFrame:
    good_counts = counts.filter(col("good") > 0)
    alpha = (1 - policy.confidence) / max(
        good_counts.select("stratum").distinct().count(), 1
    )
    is_rejected = array_min("first_rungs") <= col("rung")
    rejected = col("n_rejected")
    trials = col("n_good")
    rate = policy.max_false_rejection
    # At or above the expected count, the p-value is at least 0.5 and can never be significant.
    p_value = when(
        rejected < trials * rate, binomial_cdf(rejected, trials, rate)
    ).otherwise(1.0)
    cumulative_window = Window.partitionBy("stratum").orderBy("rung")
    return (
        good_counts.withColumn("rung", explode(sequence(lit(0), lit(policy.rungs - 1))))
        .groupBy("stratum", "rung")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(when(is_rejected, col("good")).otherwise(0)).alias("n_rejected"),
        )
        .withColumn("p_value", p_value)
        .withColumn("is_certified", F.max("p_value").over(cumulative_window) <= alpha)
        .filter("is_certified")
        .groupBy("stratum")
        .agg(
            F.max(struct("rung", "n_good", "n_rejected", "p_value")).alias("strictest")
        )
        .select("stratum", "strictest.*")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the same text.

    Sorting makes duplicates adjacent. Integers sort much faster than strings, so a first sort on
    32-bit hashes finds candidates, and a second sort compares only those by their text.
    """
    offsets = range(_WINDOW_WORDS)
    start_mask = (1 << 32) - 1

    def count_covered(words: Column) -> Column:
        def ngram_at(start: Column) -> list[Column]:
            return [get(words, start + offset) for offset in offsets]

        def hash_and_start(_: Column, start: Column) -> Column:
            return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(
                start.cast("long")
            )

        def text_and_start(packed: Column) -> Column:
            start = packed.bitwiseAND(start_mask).cast("int")
            return struct(
                concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
            )

        def word_positions(ngram: Column) -> Column:
            return array(*(ngram["start"] + offset for offset in offsets))

        starts = F.slice(words, 1, greatest(size(words) - _WINDOW_WORDS + 1, lit(0)))
        candidates = _find_duplicates_by_key(
            transform(starts, hash_and_start), lambda item: shiftright(item, 32)
        )
        duplicates = _find_duplicates_by_key(
            transform(candidates, text_and_start), lambda item: item["text"]
        )
        return size(array_distinct(flatten(transform(duplicates, word_positions))))

    return let(words, count_covered)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. Sorting the items must also order them by that key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)
