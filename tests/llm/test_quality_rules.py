"""Text statistics are exact, and learned decision lists generalise to held-out documents."""

import numpy as np

from coilwatch.llm.quality_rules import (
    Condition,
    Rule,
    apply_rules,
    cover_sequentially,
    learn_rules,
)
from coilwatch.llm.text_statistics import MEASURES, with_statistics
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    create_df,
    generate_quality_labeled_texts,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, quality int"


def test_statistics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\na b\n \n \na b \n#<é>|\r\n#<é>|\r\n \n ",
        "x " * 5,
        "x " * 6,
        "a b c d e f 1 a b c d e 2 b c d e f",
        generate_text(1, 150_000) + " a b c d e" * 2,
    ] * 2
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = (
        with_statistics(create_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select(columns)
        .collect()
    )
    assert rows == [plain.reference_text_statistics(text) for text in texts]


def test_learned_rules_classify_held_out_documents(spark):
    train_df = create_df(
        spark,
        [
            *generate_quality_labeled_texts(240),
            *generate_quality_labeled_texts(9),
            (900, None, None),
        ],
        SCHEMA,
    )
    rules = learn_rules(train_df, train_df, sample_size=200)
    assert rules == learn_rules(train_df.repartition(5), train_df, sample_size=200)
    predictions = apply_rules(
        create_df(spark, generate_quality_labeled_texts(150, 1_000), SCHEMA), rules
    ).collect()
    assert sum((row.broken_rule is None) == row.quality for row in predictions) >= 148


def test_recovers_conjunction_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = rng.random((6_000, len(MEASURES)))
    is_low_quality = ((features[:, 0] > 0.6) & (features[:, 3] <= 0.4)) | (
        features[:, 5] > 0.9
    )
    noisy_labels = is_low_quality ^ (rng.random(len(is_low_quality)) < 0.02)
    rules = cover_sequentially(
        features[:4_000], noisy_labels[:4_000], min_precision=0.9, min_support=10
    )
    is_rejected = np.any([rule.covers(features[4_000:]) for rule in rules], axis=0)
    assert (is_rejected == is_low_quality[4_000:]).mean() > 0.98
    assert len(rules) <= 4


def test_applies_base_rules_first_and_reports_first_violated_rule(spark):
    rules = [
        Rule(
            (
                Condition("symbols_per_word", True, 0.5),
                Condition("digit_share", False, 0),
            )
        ),
        Rule((Condition("capital_share", True, 0.0),)),
    ]
    ten_words = "a b c d e f g h i j"
    repeated_ngram = "k l m n o 1 k l m n o"
    texts = [
        None,
        ten_words[2:],
        ten_words,
        f"{repeated_ngram} {generate_text(1, 39)}",
        f"{repeated_ngram} {generate_text(1, 38)}",
    ]
    texts += [f"{ten_words}#####", f"{ten_words}X######", f"{ten_words}X1######"]
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "kept", "n_words"
    )
    result_df = apply_rules(docs_df, rules)
    rows = result_df.collect()
    assert_columns_preserved(result_df, rows)
    assert [n for n, row in enumerate(rows) if row.base_failed] == [0, 1, 4]
    assert [n for n, row in enumerate(rows) if row.kept] == [2, 3, 5]
    assert [row.broken_rule for row in rows[6:]] == [
        "symbols_per_word > 0.5 and digit_share <= 0",
        "capital_share > 0",
    ]


def test_learns_no_rules_without_both_classes(spark):
    empty_df = create_df(spark, [], SCHEMA)
    low_quality_df = create_df(spark, generate_quality_labeled_texts(30)[::3], SCHEMA)
    assert (
        learn_rules(empty_df, empty_df)
        == learn_rules(low_quality_df, low_quality_df)
        == []
    )
    assert apply_rules(empty_df, []).collect() == []
