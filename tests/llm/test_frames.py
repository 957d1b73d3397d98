"""Tests that distinct texts remain separate documents despite null ids and hash collisions."""

import pytest
from pyspark.sql import functions as F

from coilwatch.llm.jaccard import drop_near_duplicates
from coilwatch.llm.mixing import mix_sources, cyclic_weights
from coilwatch.llm.substrings import remove_repeats
from tests.llm.corpora import create_df

# These texts collide under Spark's 32-bit hash.
HASH_COLLISION_TEXTS = ["note 23066 of 161462", "note 5499 of 38493"]


@pytest.fixture
def docs(spark):
    return create_df(spark, [(None, text) for text in HASH_COLLISION_TEXTS])


def test_deduplication_keeps_both_colliding_texts(docs):
    assert docs.select(F.hash("text")).distinct().count() == 1
    assert (
        sorted(row.text for row in drop_near_duplicates(docs).collect())
        == HASH_COLLISION_TEXTS
    )


def test_source_mixing_keeps_both_colliding_texts(docs):
    docs = docs.withColumn("source", F.lit("notes"))
    mixed = mix_sources(docs, cyclic_weights(1)).documents(docs)
    assert sorted(row.text for row in mixed.collect()) == HASH_COLLISION_TEXTS


def test_repeat_removal_does_not_affect_colliding_text(spark, docs):
    cleaned = remove_repeats(
        docs.union(create_df(spark, {1: HASH_COLLISION_TEXTS[0]})), min_words=4
    )
    actual = {
        row.text: row.kept_text for row in cleaned.where("doc_id is null").collect()
    }
    assert actual == {
        HASH_COLLISION_TEXTS[0]: "",
        HASH_COLLISION_TEXTS[1]: HASH_COLLISION_TEXTS[1],
    }
