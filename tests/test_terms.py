"""Tests for phrase and collocation extraction on synthetic texts."""

from __future__ import annotations

import math

from tests.builders import make_df, make_lexicon
from tests.compare import assert_rows_equal
from threadlake.operators import terms

TEXTS = ["alpha beta gamma"] * 100 + ["beta"] * 80


def test_term_in_overlapping_phrases_keeps_standalone_count(spark):
    cloud_df = terms.phrase_cloud(
        make_df(spark, "text string", zip(TEXTS)), make_lexicon(spark)
    )
    assert_rows_equal(
        cloud_df,
        [
            ("alpha beta", 100, 1.0, 1),
            ("beta gamma", 100, 1.0, 2),
            ("beta", 80, 0.8, 3),
        ],
    )


def test_terms_that_always_cooccur_get_max_collocation_score(spark):
    collocations_df = terms.find_collocations(
        make_df(spark, "text string", zip(TEXTS)), make_lexicon(spark)
    )
    expected_score = 400 * math.log(2)
    assert_rows_equal(
        collocations_df,
        [
            ("alpha", "beta", 100, expected_score),
            ("beta", "gamma", 100, expected_score),
        ],
    )
