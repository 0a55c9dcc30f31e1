"""Quality rules with thresholds calibrated to bound the false rejection rate.

Each rule has a grid of thresholds from lenient to strict. A *policy* applies the same grid step to
all rules, or to all but one in case that rule does not suit a stratum. On each stratum's labelled
holdout set, a policy is tested step by step with the exact binomial test until a step fails. This
fixed-sequence testing needs no multiplicity correction, and a Bonferroni correction covers the
policies and strata. The guarantee therefore holds for all certified steps simultaneously, so the
most accurate one can be selected (Angelopoulos et al., "Learn then Test", 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.functions.strict_json import evaluate_once
from codeweft.llm import binomial
from codeweft.llm.columns import null_safe_key, unwrap_row, wrap_row
from codeweft.llm.signals import COUNT_COLUMNS, compute_text_counts
from codeweft.operators.joins import skewed_join
from codeweft.storage.scratch import materialize, materialize_with_count

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
THRESHOLD_STEPS = 16


@dataclass(frozen=True)
class Rule:
    """A threshold on the ratio of two counts, ``count / per``.

    Rejects ratios above the threshold if ``lenient > strict``, and below it otherwise.
    """

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    @property
    def ladder(self) -> list[float]:
        return (
            np.geomspace(self.lenient, self.strict, THRESHOLD_STEPS).round(4).tolist()
        )

    def rejects(self, threshold: Column) -> Column:
        ratio = F.try_divide(F.col("counts")[self.count], F.col("counts")[self.per])
        return ratio > threshold if self.lenient > self.strict else ratio < threshold


RULES = (
    Rule("symbols", "n_symbols", "n_words", lenient=1.0, strict=0.05),
    Rule("capitals", "n_upper", "word_chars", lenient=0.9, strict=0.2),
    Rule("digits", "n_digits", "word_chars", lenient=0.9, strict=0.3),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", lenient=0.9, strict=0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", lenient=0.5, strict=0.25),
    Rule("long_words", "word_chars", "n_words", lenient=30.0, strict=10.0),
    Rule("short_words", "word_chars", "n_words", lenient=1.5, strict=3.0),
)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Evaluate every row, adding ``COUNT_COLUMNS``, a pass/fail flag and the failure reasons.

    ``base_failed`` flags texts with fewer than 50 words, including null or empty ones, or with over
    half of their words in repeated trigrams. ``failed_rules`` lists the calibrated rules that
    reject the text. ``kept`` is true if neither applies.

    With the given ``confidence``, and for all strata simultaneously, the rules together reject at
    most a fraction ``risk_bound`` of the good documents that pass the base rules. ``risk_bound``
    never exceeds ``max_false_rejection``. A stratum with too few labels to certify this gets no
    calibrated rules and a null bound. Null is treated as its own stratum.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null and conflicting labels
    are ignored, and duplicate texts count once. Calibration and evaluation each scan the corpus
    once, and neither shuffles the texts. Each text must fit in a Python worker's memory.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    thresholds = calibrate(
        _build_holdout(docs, labels, stratum), rules, max_false_rejection, confidence
    )
    counts = evaluate_once(compute_text_counts(F.col("text")))
    with_counts = wrap_row(docs, stratum=null_safe_key(stratum), counts=counts)
    failures = (
        F.when(rule.rejects(F.col("cutoffs")[rule.name]), rule.name) for rule in rules
    )
    failed_rules = F.array_compact(F.array(*failures))
    return unwrap_row(
        skewed_join(with_counts, thresholds, ["stratum"], "left"),
        **{name: F.col("counts")[name] for name in COUNT_COLUMNS},
        base_failed=_fails_base_rules(),
        kept=~_fails_base_rules() & (F.size(failed_rules) == 0),
        failed_rules=failed_rules,
        risk_bound=F.col("risk_bound"),
    )


def _fails_base_rules() -> Column:
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _build_holdout(docs: DataFrame, labels: DataFrame, stratum: str) -> DataFrame:
    """Return the labelled texts that pass the base rules.

    Texts are deduplicated within each stratum because the bounds assume independent samples.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    # Compute counts before the join so texts are never shuffled, however many labels there are.
    with_counts = docs.select(
        "doc_id",
        null_safe_key(stratum).alias("stratum"),
        F.xxhash64("text").alias("text_hash"),
        evaluate_once(compute_text_counts(F.col("text"))).alias("counts"),
    )
    return (
        skewed_join(with_counts.where(~_fails_base_rules()), valid_labels, ["doc_id"])
        .groupBy("stratum", "text_hash", "counts")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .where("quality = best")
    )


def calibrate(
    holdout: DataFrame,
    rules: Sequence[Rule],
    max_false_rejection: float,
    confidence: float,
) -> DataFrame:
    """Select ``cutoffs`` by rule name, with their ``risk_bound``, for each certifiable stratum.

    ``holdout`` has ``stratum``, ``counts`` and ``quality``. It is aggregated into one small
    histogram per stratum, counting the texts that each policy first rejects at each step.
    """
    policies = [list(rules)] + [
        [rule for rule in rules if rule != excluded] for excluded in rules
    ]
    policies = [policy for policy in policies if policy]
    steps = F.struct(*(_first_rejecting_step(rule).alias(rule.name) for rule in rules))
    first_steps = (
        F.array_min(F.array(*(F.col("steps")[rule.name] for rule in policy)))
        for policy in policies
    )
    histograms, num_strata = materialize_with_count(
        holdout.withColumn("steps", steps)
        .select(
            "stratum",
            "quality",
            F.posexplode(F.array(*first_steps)).alias("policy", "step"),
        )
        .groupBy("stratum", "quality", "policy", "step")
        .count()
        .groupBy("stratum")
        .agg(
            F.collect_list(F.array("quality", "policy", "step", "count")).alias("tally")
        )
    )
    alpha = (1 - confidence) / (max(num_strata, 1) * len(policies))

    @F.pandas_udf("cutoffs map<string,double>, risk_bound double")
    def select_thresholds_udf(batch: pd.Series) -> pd.DataFrame:
        results = [
            _select_thresholds(histogram, policies, max_false_rejection, alpha)
            for histogram in batch
        ]
        return pd.DataFrame(results, columns=["cutoffs", "risk_bound"])

    thresholds = histograms.select(
        "stratum", select_thresholds_udf("tally").alias("choice")
    )
    return materialize(thresholds.select("stratum", "choice.*")).where(
        "cutoffs IS NOT NULL"
    )


def _first_rejecting_step(rule: Rule) -> Column:
    return F.size(
        F.filter(F.lit(rule.ladder), lambda threshold: ~rule.rejects(threshold))
    )


def _select_thresholds(
    histogram: np.ndarray,
    policies: list[list[Rule]],
    max_false_rejection: float,
    alpha: float,
) -> tuple[dict[str, float] | None, float | None]:
    """Select the certified step with the fewest misclassifications, taking the middle of any ties."""
    counts = np.zeros((2, len(policies), THRESHOLD_STEPS + 1), np.int64)
    for quality, policy, step, count in histogram:
        counts[int(quality), int(policy), int(step)] = count
    bad_rejected, good_rejected = counts.cumsum(axis=2)
    num_good = int(good_rejected[0, -1])

    errors = np.full((len(policies), THRESHOLD_STEPS), np.inf)
    for policy in range(len(policies)):
        for step in range(THRESHOLD_STEPS):
            if (
                binomial.binomial_cdf(
                    int(good_rejected[policy, step]), num_good, max_false_rejection
                )
                > alpha
            ):
                break
            errors[policy, step] = (
                good_rejected[policy, step]
                + bad_rejected[policy, -1]
                - bad_rejected[policy, step]
            )
    if np.isinf(errors).all():
        return None, None
    policy = int(errors.min(axis=1).argmin())
    best_steps = np.flatnonzero(errors[policy] == errors.min())
    step = best_steps[len(best_steps) // 2]
    thresholds = {rule.name: rule.ladder[step] for rule in policies[policy]}
    return thresholds, binomial.clopper_pearson_upper_bound(
        int(good_rejected[policy, step]), num_good, alpha
    )
