import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from codeweft.llm import queries
from codeweft.llm.classifier import (
    TrainingConfig,
    train_classifier,
    sample_training_data,
)
from codeweft.llm.subwords import SubwordHasher
from tests.llm import corpus
from tests.llm.corpus import document, documents
from tests.support import make_df, collect_tuples


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_labelled_corpus(count=300):
    """Return documents and labels. Low-quality texts differ only by a suffix on rarely repeated words."""
    rng = random.Random(1)
    labels = [(n, int(n % 3 > 0)) for n in range(count)]
    texts = (
        corpus.generate_text(rng, 60).replace(" ", " " if quality else "zq ")
        for _, quality in labels
    )
    return [document(n, text) for n, text in enumerate(texts)], labels


def test_held_out_accuracy_on_provided_documents(spark, provided_tables):
    label_rows = corpus.read_input_rows(provided_tables, "labels")
    labels = {row["doc_id"]: row["quality"] for row in label_rows}
    rows = collect_tuples(queries.quality_scores(spark, provided_tables.folder))
    assert len(rows) == len(corpus.read_input_rows(provided_tables, "documents"))
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in rows:
        assert (held_out, predicted) == (is_held_out(doc_id), int(score >= 0.3))
        if held_out and doc_id in labels:
            confusion_matrix[labels[doc_id], predicted] += 1
    assert (
        confusion_matrix[0, 0]
        >= 0.8 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.97 * (confusion_matrix[1, 0] + confusion_matrix[1, 1])
        > 0
    )


def test_scores_are_independent_of_held_out_labels_and_other_columns(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    flipped_labels = [
        (n, 1 - quality if is_held_out(n) else quality) for n, quality in labels
    ]
    modified_rows = [
        document(row[0], row[1], "xx", "elsewhere") for row in reversed(rows)
    ]
    data_dirs = (
        corpus.write_data_folder(tmp_path / "a", documents=rows, labels=labels),
        corpus.write_data_folder(
            tmp_path / "b", documents=modified_rows, labels=flipped_labels
        ),
    )
    first, second = (
        sorted(collect_tuples(queries.quality_scores(spark, data_dir)))
        for data_dir in data_dirs
    )
    assert first == second
    assert [row[3] for row in first] == [quality for _, quality in labels]


def test_edge_case_rows_are_scored_on_full_text(spark):
    rows, labels = make_labelled_corpus(90)
    good_text, bad_text = rows[1][1], rows[0][1]
    rows += [
        *corpus.make_edge_case_documents(),
        document(500, good_text),
        document(501, good_text + f" {bad_text}" * 30),
    ]
    labels += [
        (None, 1),
        (9002, 1),
        (9003, None),
        (9005, 7),
        (9001, 0),
        (9001, 1),
        (1, 1),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    scored_df = train_classifier(
        docs, make_df(spark, labels, corpus.LABELS_SCHEMA)
    ).score(docs)
    corpus.assert_clashing_columns_preserved(scored_df)
    score_rows = collect_tuples(scored_df.select("doc_id", "score"))
    scores = dict(score_rows)
    assert len(score_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in score_rows
    )
    assert scores[9002] == scores[9003] == scores[9004]
    assert scores[500] == scores[1] > 0.5 > scores[501]


def test_score_is_softmax_over_mean_embedding(spark):
    rows, labels = make_labelled_corpus(30)
    docs = documents(spark, rows)
    config = TrainingConfig(epochs=1)
    model = train_classifier(
        docs, make_df(spark, labels, corpus.LABELS_SCHEMA), training=config
    )
    for text, score in collect_tuples(model.score(docs).select("text", "score")):
        buckets = [
            bucket
            for group, _ in model.subwords.features(pa.array([text]))
            for bucket in group
        ]
        mean_embedding = sum(
            model.embeddings[bucket].astype(float) for bucket in buckets
        ) / len(buckets)
        exp_logits = np.exp(mean_embedding @ model.output + model.bias)
        assert np.isclose(score, exp_logits[1] / exp_logits.sum(), atol=1e-5)


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    rows, labels = make_labelled_corpus(60)
    docs = documents(spark, [document(n % 5, text) for n, text, *_ in rows])
    labels_df = make_df(spark, labels, corpus.LABELS_SCHEMA)
    assert (
        sample_training_data(
            docs, labels_df, "quality", TrainingConfig(max_examples=4)
        ).count()
        == 4
    )
    sample_df = sample_training_data(
        docs, labels_df, "quality", TrainingConfig(max_bytes=3000)
    )
    texts = [row.text for row in sample_df.collect()]
    assert 2000 < sum(len(text.encode()) for text in texts) <= 3000
    assert set(texts) <= {row[1] for row in rows}


def test_predicts_uniform_probabilities_without_labels(spark):
    docs = documents(spark, [document(1, "Some text")])
    model = train_classifier(
        documents(spark, []), make_df(spark, [], corpus.LABELS_SCHEMA)
    )
    assert model.score(docs).first().score == 0.5
    assert model.score(documents(spark, [])).isEmpty()


def test_features_are_words_bigrams_repeated_bigrams_and_char_ngrams():
    texts = ["a  bé\ta bé 😀xyz", None, "", "bé", "a bé"]
    feature_groups = list(SubwordHasher(bucket_bits=30).features(pa.array(texts)))
    expected_groups = [[] for _ in feature_groups]
    for words in map(corpus.words_of, texts):
        bigrams = list(zip(words, words[1:]))
        repeats = ["again"] * (len(bigrams) - len(set(bigrams)))
        char_ngrams = [
            [
                f" {word} "[i : i + width]
                for word in words
                for i in range(len(word) + 3 - width)
            ]
            for width in (2, 3, 4)
        ]
        for group, doc_features in zip(
            expected_groups, [words, bigrams, repeats, *char_ngrams]
        ):
            group.append(doc_features)
    for (buckets, counts), group in zip(feature_groups, expected_groups):
        features = [feature for doc_features in group for feature in doc_features]
        assert counts.tolist() == [len(doc_features) for doc_features in group] and len(
            buckets
        ) == len(features)
        assert (
            len(set(zip(features, buckets)))
            == len(set(features))
            == len(np.unique(buckets))
        )
