"""Cleaning markup and finding terms. All texts are made up, many of them garbled on purpose."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql.functions import explode

from tests.builders import make_df, make_lexicon
from tests.compare import assert_rows_equal
from threadlake.functions.text import clean_text, extract_mentioned_users, words

CLEANING_CASES = [
    ("hi <@U1> see <http://a.b|lab> ok", "hi  see  ok"),
    ("<http://a> foo <http://b|lab> bar", "bar"),
    ("a\n\n\nb • it's `x`", "a  b - its x"),
    ("\t tab\xa0", "tab"),
    ("<@U\r1> x", "x"),
    ("<@> x> y", "y"),
    (" <http://a b> z\x85", "z"),
    ("\x1cfs\x1f", "fs"),
    ("<#C1|gen> <!here> <mailto:a@b|a@b>", "<#C1|gen> <!here> <mailto:a@b|a@b>"),
    ("<@U1 costs $1 \\", "<@U1 costs $1 \\"),
    ("", ""),
    (None, None),
]


def _evaluate_expression(spark, expression, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(expression).collect()]


def _reference_clean_text(text: str, tag_patterns: tuple[str, ...]) -> str:
    text = text.replace("\n\n", "\n").translate(str.maketrans("\xa0•\n", " - ", "'`"))
    for pattern in tag_patterns:
        text = re.sub(pattern, "", text, flags=re.DOTALL)
    return text.strip()


def test_clean_text_handles_known_cases(spark):
    raw_texts, expected = zip(*CLEANING_CASES, strict=True)
    assert _evaluate_expression(spark, clean_text("text"), raw_texts) == list(expected)


@pytest.mark.parametrize(
    ("strict", "tags"),
    [
        (False, ("<@.+?>", r"<http.+?\|.+?>", "<http.+?>")),
        (True, ("<@.+?>", "<http[^>]+>")),
    ],
)
def test_clean_text_matches_reference_regexes_on_random_markup(spark, strict, tags):
    fragments = ["<@", "<http", "http", *"<>|@\n\r'`•\xa0a😀"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(5_000)]
    cleaned = _evaluate_expression(
        spark, clean_text("text", strict_links=strict), texts
    )
    assert cleaned == [_reference_clean_text(text, tags) for text in texts]


def test_clean_text_preserves_large_unclosed_markup_in_subquadratic_time(spark):
    text = "<@<http" * 150_000
    start_time = time.monotonic()
    assert _evaluate_expression(spark, clean_text("text"), [text]) == [text]
    assert time.monotonic() - start_time < 20


def test_words_lowercases_and_tokenizes_unicode_text(spark):
    tokens = _evaluate_expression(
        spark, words("text"), ["Don't x_1, ÉCOLE-東京 4.5", None, "?!"]
    )
    assert tokens == [["don", "t", "x_1", "école", "東京", "4", "5"], [], []]


def test_mentions_allow_labels_and_require_closing_bracket(spark):
    mentions = _evaluate_expression(
        spark, extract_mentioned_users("text"), ["<@U1><@U1|ana> <@u2> <@U3|a<b> <@U4"]
    )
    assert mentions == [["U1", "U1"]]


@pytest.mark.parametrize("max_inline_entries", [1_000, 0], ids=["inlined", "joined"])
def test_terms_are_lemmatized_once_then_filtered(spark, max_inline_entries):
    lemmas = {
        "geese": "goose",
        "goose": "bird",
        "was": "the",
        "and": "plus",
        "oxen": "ox",
    }
    lexicon = make_lexicon(
        spark, "the and", lemmas, max_inline_entries=max_inline_entries
    )
    text = "Geese was THE goose and oxen 2021 s3x hello geese"
    texts_df = make_df(
        spark, "number int, text string", [(1, text), (2, None), (3, "the"), (3, "the")]
    )
    expected = [
        (1, ["goose", "bird", "plus", "s3x", "goose"]),
        (2, []),
        (3, []),
        (3, []),
    ]
    assert_rows_equal(lexicon.with_terms(texts_df), expected)
    exploded_df = lexicon.with_terms(texts_df).select(explode("terms").alias("term"))
    assert_rows_equal(
        lexicon.count_terms(texts_df), exploded_df.groupBy("term").count()
    )
