import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest
from pyspark.sql import functions as F

from codeweft.llm import queries
from codeweft.llm.filter_audit import audit_filters, compute_document_signals
from codeweft.llm.term_matrix import build_term_matrix
from tests.llm import corpus
from tests.llm.corpus import document, documents, words_of
from tests.support import assert_same_rows, make_df, collect_tuples


def brute_force_filter_audit(rows, labels):
    """Compute the expected audit rows by applying the filters sequentially in every order."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    ids_by_text = defaultdict(set)
    docs_by_lang = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""] |= {doc_id} - {None}
    for doc_id, text, lang, *_ in rows:
        text, words = text or "", words_of(text)
        is_rejected = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": doc_id is not None and min(ids_by_text[text]) < doc_id,
        }
        docs_by_lang[lang or ""].append(
            (doc_id, {name for name in is_rejected if is_rejected[name]})
        )

    for partition, docs in docs_by_lang.items():
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id
                    for doc_id, failed_filters in remaining
                    if name in failed_filters
                ]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant = sum(
                    name in failed_filters for _, failed_filters in docs
                ) - len(removed_ids)
                unique = sum(failed_filters == {name} for _, failed_filters in docs)
                removed_by_label = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                )
                steps.append(
                    (
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant,
                        unique,
                        *removed_by_label,
                    )
                )
                shapley[name] += len(removed_ids)
        yield from ((partition, *row, shapley[row[0][row[1] - 1]]) for row in steps)


def test_query_matches_brute_force(spark, provided_tables):
    rows, labels = (
        [tuple(row.values()) for row in corpus.read_input_rows(provided_tables, name)]
        for name in ("documents", "labels")
    )
    result = queries.filter_interactions(spark, provided_tables.folder)
    assert [dtype for _, dtype in result.dtypes] == ["string", "string", "int"] + [
        "bigint"
    ] * 7
    assert_same_rows(result, brute_force_filter_audit(rows, labels))


def test_edge_case_rows_and_threshold_boundaries(spark):
    def make_text(num_words, num_distinct):
        return " ".join(f"w{n % num_distinct}" for n in range(num_words))

    texts = [
        make_text(199, 199),
        make_text(200, 100),
        make_text(200, 99),
        "a A " * 2,
        "a A a A a",
    ]
    texts += ["ABC" + "😀" * 97, "ABC" + "😀" * 96, "ÄÖÜ", "a|b", "a b\x1cc", "One"]
    rows = corpus.make_edge_case_documents() + [
        document(n, text, "") for n, text in enumerate(texts)
    ]
    labels = [
        (9001, 1, None),
        (9001, 0, 1),
        (None, 1, 1),
        (2, 1, 1),
        (2, 1, 1),
        (77, 1, 1),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows)).withColumn(
        "part", F.lit(1)
    )
    result = audit_filters(
        compute_document_signals(docs), make_df(spark, labels, corpus.LABELS_SCHEMA)
    )
    assert_same_rows(result, brute_force_filter_audit(rows, labels))


@pytest.mark.parametrize("rows", [[], [document(1, None), document(2, " ")]])
def test_empty_table_and_blank_texts(spark, tmp_path, rows):
    data_dir = corpus.write_data_folder(tmp_path, documents=rows, labels=[])
    assert_same_rows(
        queries.filter_interactions(spark, data_dir), brute_force_filter_audit(rows, [])
    )


def test_term_matrix_counts_and_dictionary_are_independent_of_partitioning(spark):
    rng = random.Random(3)
    texts = [row[1] for row in corpus.make_edge_case_documents()]
    texts += [corpus.generate_text(rng, 80) for _ in range(200)]
    rows = [document(*id_and_text) for id_and_text in enumerate(texts)]
    dictionaries = []
    for num_partitions, batch_bytes in ((1, 1 << 24), (4, 3000)):
        matrix = build_term_matrix(
            documents(spark, rows, num_partitions), F.col("doc_id"), batch_bytes
        )
        terms_by_id = dict(collect_tuples(matrix.dictionary))
        counts_by_doc = {}
        assert (
            sorted(terms_by_id)
            == list(range(matrix.terms))
            == list(range(len(set(terms_by_id.values()))))
        )
        for indptr, indices, data, doc_ids in collect_tuples(matrix.shards):
            for doc_id, (start, end) in zip(doc_ids, pairwise(indptr), strict=True):
                assert list(indices[start:end]) == sorted(set(indices[start:end]))
                counts_by_doc[doc_id] = dict(
                    zip(map(terms_by_id.get, indices[start:end]), data[start:end])
                )
        assert counts_by_doc == {
            n: Counter(words_of(text)) for n, text in enumerate(texts)
        }
        dictionaries.append(terms_by_id)
    assert dictionaries[0] == dictionaries[1]


def test_custom_filters(spark):
    rows = [(1, "p", 1), (2, "p", 5), (3, "p", None)]
    signals = make_df(spark, rows, "doc_id int, part string, n int")
    labels = make_df(spark, [], corpus.LABELS_SCHEMA)
    result = audit_filters(signals, labels, {"X": F.col("n") > 0, "Y": F.col("n") > 2})
    expected = [("XY", 1, 2, 3), ("XY", 2, 0, 1), ("YX", 1, 1, 1), ("YX", 2, 1, 3)]
    assert_same_rows(
        result.select("filter_order", "step", "removed", "shapley"), expected
    )
    with pytest.raises(ValueError, match="filters"):
        audit_filters(signals, labels, {})
