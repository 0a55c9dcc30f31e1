import math
import random
import re
from collections import Counter

import pytest

from codeweft.llm import binomial, queries
from codeweft.llm.quality_rules import RULES, apply_quality_rules, calibrate
from tests.llm import corpus
from tests.llm.corpus import document, documents
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
BASE_COLUMNS = ("doc_id", *COUNT_COLUMNS, "base_failed")


def reference_base_counts(doc_id, text):
    words = corpus.words_of(text)
    lines = [line for line in (text or "").split("\n") if corpus.words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_dup_lines = len(lines) - len(set(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def run_quality_rules(spark, rows, labels, **options):
    docs = corpus.with_clashing_columns(documents(spark, rows))
    return apply_quality_rules(
        docs, make_df(spark, labels, corpus.LABELS_SCHEMA), **options
    )


def test_query_matches_reference_counts_and_keeps_good_documents(
    spark, provided_tables
):
    rows = corpus.read_input_rows(provided_tables, "documents")
    result = queries.quality_verdicts(spark, provided_tables.folder)
    expected = [reference_base_counts(row["doc_id"], row["text"]) for row in rows]
    assert_same_rows(result.select(*BASE_COLUMNS), expected)
    assert result.where("base_failed AND kept").isEmpty()
    rejected_ids = {
        row.doc_id for row in result.where("NOT base_failed AND NOT kept").collect()
    }
    labels = corpus.read_input_rows(provided_tables, "labels")
    rejected_by_label = Counter(
        row["quality"] for row in labels if row["doc_id"] in rejected_ids
    )
    assert rejected_by_label[0] > 10 * rejected_by_label[1]


def test_counts_match_reference_for_edge_case_rows_and_boundary_trigrams(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "#", " ", " ", "\n", "\r\n"]
    rows = [
        document(n, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for n in range(500)
    ]
    rows += corpus.make_edge_case_documents()
    result = run_quality_rules(
        spark, rows, [(None, 1), (9001, None), (9005, 1), (9005, 0)]
    )
    corpus.assert_clashing_columns_preserved(result)
    assert_same_rows(
        result.select(*BASE_COLUMNS), [reference_base_counts(*row[:2]) for row in rows]
    )
    assert result.where("kept = base_failed OR risk_bound IS NOT NULL").isEmpty()


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_each_stratum_applies_only_rules_supported_by_its_labels(
    as_if_large, broadcast
):
    as_if_large.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    rng = random.Random(2)
    styles = {
        "plain": str,
        "shouting": str.upper,
        "symbols": lambda text: text.replace(" ", "<> "),
    }
    good_styles = {"en": "plain", None: "plain", "code": "symbols", "rare": "plain"}
    rows, labels = [], []
    for lang, good_style in good_styles.items():
        for style in [good_style] * (20 if lang == "rare" else 200) + list(styles) * 5:
            labels.append((len(rows), int(style in (good_style, "plain"))))
            rows.append(
                document(
                    len(rows), styles[style](corpus.generate_text(rng, 70)), lang, style
                )
            )
    result = run_quality_rules(as_if_large, rows, labels)
    assert get_physical_plan(result.where("kept")).count("ArrowEvalPython") == 1
    assert set(
        collect_tuples(
            result.where("NOT kept").select("lang", "source", "failed_rules")
        )
    ) == {
        ("en", "shouting", ("capitals",)),
        ("en", "symbols", ("symbols",)),
        (None, "shouting", ("capitals",)),
        (None, "symbols", ("symbols",)),
        ("code", "shouting", ("capitals",)),
    }
    risk_bounds = dict(collect_tuples(result.select("lang", "risk_bound")))
    assert risk_bounds["rare"] is None
    assert risk_bounds["en"] == pytest.approx(1 - (0.05 / (4 * 8)) ** (1 / 205))


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    text = corpus.generate_text(random.Random(3), 70)
    rows = [document(n, text) for n in range(500)] + [document(500, text.upper())]
    result = run_quality_rules(spark, rows, [(n, int(n < 500)) for n in range(501)])
    assert result.where("NOT kept OR risk_bound IS NOT NULL").isEmpty()


def test_false_rejection_rate_stays_within_limit_when_classes_overlap(spark):
    rng = random.Random(4)
    rows = [
        (
            str(stratum),
            {"n_symbols": round(rng.expovariate(1 / mean)), "n_words": 10_000},
            quality,
        )
        for stratum in range(30)
        for quality, mean in [(1, 1000), (0, 4000)] * 600
    ]
    schema = "stratum string, counts struct<n_symbols:long,n_words:long>, quality int"
    calibrations = calibrate(
        make_df(spark, rows, schema), RULES[:1], 0.05, 0.95
    ).collect()
    true_rates = [math.exp(-10 * row.cutoffs["symbols"]) for row in calibrations]
    assert len(calibrations) == 30 and all(
        row.risk_bound <= 0.05 for row in calibrations
    )
    assert 0.001 < min(true_rates) and max(true_rates) <= 0.05


def test_empty_input_returns_no_rows(spark):
    assert run_quality_rules(spark, [], []).isEmpty()


def test_binomial_cdf_and_clopper_pearson_bound_are_exact():
    expected_cdf = sum(math.comb(40, n) * 0.2**n * 0.8 ** (40 - n) for n in range(6))
    assert binomial.binomial_cdf(5, 40, 0.2) == pytest.approx(expected_cdf)
    assert binomial.clopper_pearson_upper_bound(5, 40, expected_cdf) == pytest.approx(
        0.2
    )
    assert binomial.binomial_cdf(50_000, 1_000_000, 0.05) == pytest.approx(
        0.5, abs=0.01
    )
    assert (
        binomial.binomial_cdf(0, 0, 0.05)
        == binomial.clopper_pearson_upper_bound(3, 3, 0.05)
        == 1
    )
