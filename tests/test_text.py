"""Caption cleaning and tokenization, the vocabulary, and count vectors."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import CountVectorizerModel, Tokenizer

from postlens.functions import text
from postlens.functions.vectors import FEATURES
from postlens.operators.sample import build_active_sample
from postlens.operators.vocabulary import Vocabulary, rank_terms
from postlens.operators.words import count_words
from tests import brute_force
from tests.tables import EDGE_CASE_CAPTIONS, make_captions_df, make_posts_df

CAPTIONS = st.lists(
    st.text("abZ9,-İé🔥\xa0\x1c\x85" + text.WHITESPACE, max_size=12), min_size=60
)

POSTS = [
    (1, "ann", "1 person, smiling"),
    (2, "ann", "Sky and  cloud"),
    (3, "ann", "   "),
    (4, "ann", None),
    (5, "bob", "food\ndrink"),
    (6, "bob", "Café food"),
    (7, "bob", "123 !!"),
    (8, "bob", "\t"),
    (9, "cy", "sky"),
    (10, "cy", "tree"),
    (11, "cy", None),
    *[(post_id, None, "ghost") for post_id in (12, 13, 14)],
]


@settings(max_examples=10, deadline=None, database=None)
@given(CAPTIONS)
def test_text_expressions_match_python_reference(spark, captions):
    text_fns = [text.clean, text.words, text.pieces, text.tokens]
    result = make_captions_df(spark, captions).select(
        "desc_image", *[fn("desc_image") for fn in text_fns]
    )
    for caption, clean, words, pieces, tokens in result.collect():
        assert clean == brute_force.clean(caption)
        assert words == brute_force.words(caption)
        assert pieces == clean.split(" ")
        assert tokens == brute_force.tokens(caption)


def test_tokens_and_vectors_match_mllib(spark):
    posts = make_captions_df(spark, EDGE_CASE_CAPTIONS).filter("desc_image <> ''")
    vocabulary = Vocabulary.of_sample(posts)
    cv_model = CountVectorizerModel.from_vocabulary(
        vocabulary.terms.to_pylist(), "cut", "counted"
    )
    expected = cv_model.transform(
        Tokenizer(inputCol="desc_image", outputCol="cut").transform(posts)
    )
    comparison_df = vocabulary.vectorize(expected).withColumn(
        "own", text.tokens("desc_image")
    )
    for row in comparison_df.collect():
        assert row.own == row.cut
        assert row[FEATURES] == row.counted


def test_active_sample_counts_blank_captions_and_excludes_null_usernames(spark):
    sample = build_active_sample(make_posts_df(spark, POSTS), min_captions=3)
    counts = {row.id: row.image_count for row in sample.collect()}
    assert counts == {1: 3, 2: 3, 5: 4, 6: 4, 7: 4, 8: 4}


def test_vectors_count_raw_tokens_against_cleaned_terms(spark):
    sample = build_active_sample(make_posts_df(spark, POSTS), min_captions=3)
    vocabulary = Vocabulary.of_sample(sample)
    assert "food\ndrink" in dict(count_words(sample).collect())
    assert (
        vocabulary.terms.to_pylist()
        == "food and caf cloud drink person sky smiling".split()
    )
    post_terms = {
        1: ["smiling"],
        2: ["and", "cloud", "sky"],
        5: ["drink", "food"],
        6: ["food"],
    }
    expected = {
        (post_id, term, 1) for post_id, terms in post_terms.items() for term in terms
    }
    counts = vocabulary.term_counts(vocabulary.vectorize(sample), "id")
    assert set(counts.collect()) == expected | {(7, None, 0), (8, None, 0)}


def test_rank_terms_keeps_most_frequent_and_breaks_ties_by_term(spark):
    counts = count_words(make_captions_df(spark, ["z z z y y b b a a c", "b\n\nq"]))
    assert rank_terms(counts, size=3).collect() == [
        (0, "b", 3),
        (1, "z", 3),
        (2, "a", 2),
    ]
    assert [row.term for row in rank_terms(counts, size=5).collect()][-2:] == ["y", ""]


def test_vocabulary_rejects_terms_containing_spaces(spark):
    with pytest.raises(ValueError, match="space"):
        Vocabulary(spark.sql("SELECT 'sea side' AS term"))


def test_null_caption_produces_zero_vector(spark):
    posts = make_captions_df(spark, ["sky", None])
    vectors = Vocabulary.of_sample(posts).vectorize(posts).orderBy("id").collect()
    assert [row[FEATURES].numNonzeros() for row in vectors] == [1, 0]
