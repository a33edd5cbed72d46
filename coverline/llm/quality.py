"""Quality rules with risk-controlled cutoffs, using only DataFrame functions.

Two base rules are fixed. Every other rule rejects a document whose signal exceeds a cutoff. Cutoffs are calibrated per
stratum on held-out labelled documents that were not used to design the rules ("Learn then Test", Angelopoulos et
al., 2021). A cutoff is *certified* if an exact binomial test shows that its false rejection rate is low enough.

The significance level is split equally across strata and rules (Bonferroni). A rule's cutoffs need no further
correction: they reject nested sets, so their p-values are monotone and testing them all is a fixed-sequence test.
Strata with too few labels to certify any cutoff are excluded from the correction (Tarone, 1990).

Each stratum is calibrated on its own labels only. Its risk budget is split equally across its rules, so a stratum with
few labels uses only as many rules as it could certify at that per-rule budget, which may be none.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from coverline.functions.sql import (
    aggregate,
    array,
    with_columns,
    let,
    literal,
    quote,
    struct,
)
from coverline.llm.tables import (
    pack_rows,
    to_valid_utf8,
    unpack_rows,
    with_struct_fields,
)
from coverline.operators.relational import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
)
from coverline.workspace import stored

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Quality signals derived from the count columns; higher is worse.
RULES = {
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_word_share": "try_divide(n_repeat_words, n_words)",
}

_BASE_FAILED = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
_BISECTION_STEPS = 30


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings: the false rejection guarantee and the candidate cutoffs.

    With probability ``confidence``, in all strata simultaneously, the combined rules reject at most a fraction
    ``max_false_rejection`` of the good documents that pass the base rules. This assumes the labelled documents are a
    random sample.

    ``stratum``         The column to stratify by. Each value, including null, is calibrated separately.
    ``rejection_cost``  The number of correctly rejected bad documents needed to offset one false rejection.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.9
    stratum: str = "lang"
    rejection_cost: float = 10.0
    cutoffs: Sequence[float] = (
        0.01,
        0.02,
        0.03,
        0.05,
        0.07,
        0.1,
        0.15,
        0.2,
        0.25,
        0.3,
        0.4,
        0.5,
        0.7,
        1.0,
        2.0,
    )
    rules: Mapping[str, str] = field(default_factory=RULES.copy)

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1
            and 0.5 < self.confidence < 1
            and self.cutoffs
            and self.rules
        ):
            raise ValueError(
                "risk control needs a risk in (0, 1), a confidence in (0.5, 1), cutoffs and rules"
            )


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl | None = None
) -> DataFrame:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, ``failed_rules`` and the ``kept`` flag to every row of ``docs``.

    A null or empty text has no words and fails the base rules. Texts are not truncated. Each row is evaluated
    independently, even if its ID is null or duplicated, and a signal equal to its cutoff passes. Existing columns with
    the output names are overwritten. Empty input produces empty output. Only the base rules apply in a stratum with no
    certified cutoff.
    """
    output_columns = (*COUNT_COLUMNS, "base_failed", "kept", "failed_rules")
    return unpack_rows(
        _apply_quality_rules(docs, labels, control or RiskControl()),
        {name: name for name in output_columns},
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl | None = None
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns unchanged."""
    return unpack_rows(
        _apply_quality_rules(docs, labels, control or RiskControl()).filter("kept")
    )


def calibrate_cutoffs(
    docs: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    """Return the cutoff and supporting statistics for each rule in each labelled stratum.

    ``labels`` has ``doc_id`` and ``quality``. Null labels are ignored, and conflicting labels resolve to good. The
    certified cutoff with the highest gain is selected, taking the middle one on ties. ``cutoff`` is null if no
    certified cutoff has a positive gain, and for the lowest-gain rules of a stratum with too few labels for all rules.
    ``risk_bound`` is the Clopper-Pearson upper bound on a cutoff's false rejection rate.
    """
    return _select_cutoffs(_compute_metrics(docs, labels, control)[1], control)


def _compute_metrics(
    docs: DataFrame, labels: DataFrame, control: RiskControl
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their counts, and the counts of labelled rows that pass the base rules. No text is shuffled.

    Labels small enough to broadcast are joined first, so calibration only processes the labelled documents. Otherwise
    the counts for all rows are materialised once.
    """
    doc_labels = aggregate(
        labels.filter("quality IS NOT NULL"),
        ["doc_id"],
        {"good": "max(int(quality)) > 0"},
    )
    rows = pack_rows(
        docs,
        "doc_id",
        f"{to_valid_utf8()} AS text",
        f"string({quote(control.stratum)}) AS stratum",
    )
    metrics = with_struct_fields(rows, _build_counts_struct()).drop("text")
    if fits_broadcast(doc_labels):
        labelled = with_struct_fields(
            rows.drop("_row").join(doc_labels.hint("broadcast"), "doc_id"),
            _build_counts_struct(),
        )
    else:
        metrics = stored(metrics)
        labelled = metrics.drop("_row").join(doc_labels, "doc_id")
    return metrics, labelled.filter(f"NOT ({_BASE_FAILED})").drop("text").distinct()


def _select_cutoffs(examples: DataFrame, control: RiskControl) -> DataFrame:
    cutoff_stats = stored(_evaluate_cutoffs(examples, control))
    n_rules = len(control.rules)
    alpha = 1 - control.confidence
    total_risk = literal(control.max_false_rejection)
    testable = cutoff_stats.filter(
        f"n_good * log1p(-{total_risk}) <= {literal(math.log(alpha / n_rules))}"
    )
    log_alpha = literal(
        math.log(
            alpha / max(n_rules, testable.select("stratum", "rule").distinct().count())
        )
    )
    # The number of rules depends only on the label count, so choosing it needs no extra multiple-testing correction.
    max_rules = f"size(filter(sequence(1, {n_rules}), k -> n_good * log1p(-{total_risk} / k) <= {log_alpha}))"
    rule_risk = f"({total_risk} / greatest(n_affordable, 1))"
    is_certified = f"IF(n_rejected < n_good * {rule_risk}, {_log_binomial_tail(rule_risk)} <= {log_alpha}, false)"
    gain = f"IF({is_certified}, n_caught - {literal(control.rejection_cost)} * n_rejected, 0)"
    aggregations = {
        "options": f"sort_array(collect_list(struct(cutoff, n_rejected, n_caught, {gain} AS gain)))"
    }
    with_rule_limit = with_columns(cutoff_stats, {"n_affordable": max_rules})
    per_rule = aggregate(
        with_rule_limit, ["stratum", "rule", "n_good", "n_affordable"], aggregations
    )
    best_options = "filter(options, option -> option.gain > 0 AND option.gain = array_max(options.gain))"
    best_cutoffs = with_columns(
        per_rule,
        {
            "chosen": let(
                best_options, lambda ties: f"get({ties}, int(size({ties}) / 2))"
            )
        },
    )
    rank = "row_number() OVER (PARTITION BY stratum ORDER BY chosen.gain DESC, rule)"
    selected = with_columns(
        best_cutoffs, {"chosen": f"IF({rank} <= n_affordable, chosen, NULL)"}
    ).select("*", "chosen.*")
    risk_bound = (
        f"IF(cutoff IS NULL, NULL, {_binomial_upper_bound(log_alpha)}) AS risk_bound"
    )
    return selected.selectExpr(
        "stratum", "rule", "cutoff", "n_good", "n_rejected", "n_caught", risk_bound
    )


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, control: RiskControl
) -> DataFrame:
    metrics, examples = _compute_metrics(docs, labels, control)
    cutoffs = _select_cutoffs(examples, control).filter("cutoff IS NOT NULL")
    stratum_cutoffs = stored(
        aggregate(
            cutoffs,
            ["stratum"],
            {"limits": "map_from_entries(collect_list(struct(rule, cutoff)))"},
        )
    )
    failed_rules = array(
        f"IF(({signal}) > limits[{literal(rule)}], {literal(rule)}, NULL)"
        for rule, signal in control.rules.items()
    )
    with_cutoffs = lookup_join(
        metrics, broadcast_if_small(stratum_cutoffs), ["stratum"], "left"
    )
    failure_columns = {
        "base_failed": _BASE_FAILED,
        "failed_rules": f"array_compact({failed_rules})",
    }
    return with_columns(
        with_columns(with_cutoffs, failure_columns),
        {"kept": "NOT base_failed AND size(failed_rules) = 0"},
    )


def _evaluate_cutoffs(examples: DataFrame, control: RiskControl) -> DataFrame:
    """Count good examples, false rejections and correct rejections for each stratum, rule and cutoff."""
    grid = array(literal(float(cutoff)) for cutoff in sorted(set(control.cutoffs)))
    exceeded_counts = array(
        struct(
            {
                "rule": literal(rule),
                "exceeded": f"size(filter({grid}, cutoff -> ({signal}) > cutoff))",
            }
        )
        for rule, signal in control.rules.items()
    )
    by_rule = examples.selectExpr("stratum", "good", f"inline({exceeded_counts})")
    histogram = aggregate(by_rule, by_rule.columns, {"n": "count(*)"})
    aggregations = {
        "n_good": "sum(IF(good, n, 0))",
        "n_rejected": "sum(IF(good AND exceeded > step, n, 0))",
        "n_caught": "sum(IF(NOT good AND exceeded > step, n, 0))",
    }
    by_cutoff = histogram.selectExpr("*", f"posexplode({grid}) AS (step, cutoff)")
    return aggregate(by_cutoff, ["stratum", "rule", "cutoff"], aggregations)


def _log_binomial_tail(rate: str) -> str:
    """Return SQL for ln P(X <= n_rejected), where X ~ Binomial(n_good, rate) and n_rejected is at most the mean.

    The terms are increasing, so the sum is tracked as a multiple of the latest term to avoid underflow.
    """
    ratio = f"((n_good - k + 1) / k * {rate} / (1 - {rate}))"
    return f"""aggregate(
        sequence(0L, n_rejected),
        named_struct('log_term', n_good * log1p(-{rate}), 'multiple', 1D),
        (tail, k) -> IF(k = 0, tail,
            named_struct('log_term', tail.log_term + ln({ratio}), 'multiple', 1 + tail.multiple / {ratio})),
        tail -> tail.log_term + ln(tail.multiple))"""


def _binomial_upper_bound(log_alpha: str) -> str:
    """Return SQL that bisects down from 1 to the smallest rate whose log binomial tail is at most ``log_alpha``."""
    midpoint = "(bound - pow(0.5D, halving))"
    is_significant = f"IF({midpoint} * n_good > n_rejected, {_log_binomial_tail(midpoint)} <= {log_alpha}, false)"
    return f"aggregate(sequence(1, {_BISECTION_STEPS}), 1D, (bound, halving) -> IF({is_significant}, {midpoint}, bound))"


def _build_counts_struct() -> str:
    """Return SQL for a struct of the ``COUNT_COLUMNS``, computed from the ``text`` column."""

    def build_counts(words: str, lines: str) -> str:
        count_exprs = {
            "n_words": f"size({words})",
            "word_chars": f"length(array_join({words}, ''))",
            "n_symbols": "octet_length(text) - octet_length(regexp_replace(text, '[#*$%&|<>]', ''))",
            "n_dup_lines": f"size({lines}) - size(array_distinct({lines}))",
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": f"size({lines})",
            "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        }
        return struct({name: f"bigint({expr})" for name, expr in count_exprs.items()})

    all_words = (
        r"array_remove(split(regexp_replace(text, r'[\x09-\x0D]', ' '), ' '), '')"
    )
    non_blank_lines = (
        r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: str) -> str:
    """Return SQL for the number of words covered by duplicate n-grams. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_ngrams: str) -> str:
        is_duplicate = f"this.window IN (get({sorted_ngrams}, i - 1).window, get({sorted_ngrams}, i + 1).window)"
        return f"sort_array(filter({sorted_ngrams}, (this, i) -> {is_duplicate}).start)"

    def count_covered_words(starts: str) -> str:
        increments = f"transform({starts}, (start, i) -> least({REPEAT_WINDOW}, get({starts}, i + 1) - start))"
        return f"aggregate({increments}, 0, (total, gain) -> total + gain)"

    def count_repeats(ngrams: str) -> str:
        sorted_ngrams = f"sort_array(transform({ngrams}, (window, i) -> named_struct('window', window, 'start', i)))"
        n_repeated = let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
        return f"IF(size(array_distinct({ngrams})) = size({ngrams}), 0, {n_repeated})"

    ngram_hash = f"xxhash64({', '.join(f'{words}[i + {offset}]' for offset in range(REPEAT_WINDOW))})"
    ngram_hashes = (
        f"transform(sequence(0, size({words}) - {REPEAT_WINDOW}), i -> {ngram_hash})"
    )
    return f"IF(size({words}) > {REPEAT_WINDOW}, {let(ngram_hashes, count_repeats)}, 0)"
