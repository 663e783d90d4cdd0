"""Test which word contexts the lemmatiser scores. All texts are synthetic."""

from __future__ import annotations

from tests.builders import make_df
from tests.compare import assert_rows_equal
from threadlake.models import lemmas


def test_uninformative_contexts_are_not_scored(spark, monkeypatch):
    texts = [f"a{n} {word} b{n}" for n in range(200) for word in ("table", "tables")]
    words_df = make_df(
        spark, "_row long, words array<string>", enumerate(map(str.split, texts))
    )
    original_stage, context_counts = lemmas.stage, []

    def stage_spy(df):
        df = original_stage(df)
        if {"before", "word", "after"} <= set(df.columns):
            context_counts.append(df.count())
        return df

    monkeypatch.setattr(lemmas, "stage", stage_spy)
    lemmas_df = lemmas.lemmatise_in_context(
        words_df, make_df(spark, "term string", [("the",)])
    )
    assert_rows_equal(
        lemmas_df.filter("place = 1").select("lemma"), [("table",)] * len(texts)
    )
    assert context_counts and not any(context_counts)
