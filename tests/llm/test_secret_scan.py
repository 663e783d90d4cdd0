"""Test the automata against Python's backtracking regex engine. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from threadlake.llm.automata import Pattern, compile_matcher, compile_start_finder

FRAGMENTS = (
    *"token Secret PASSWD api_key apiKey paſſword toKen = : = \" ' é 🙂 . / @ :// x".split(),
    *"AKIA MADEUP00 0123456789abcdef deadbeefdeadbeef ghp_ eyJx.eyJx. ://a:b@".split(),
    *(" ", "\n", "Authorization: Bearer ", "-----BEGIN MADE UP PRIVATE KEY-----"),
)


def test_start_finder_reports_all_match_starts_for_each_pattern():
    expressions = ["a(b|cd)*e?", "[^a]{2,3}a", "(ab?){2}", "e.{3,}"]
    text = "".join(random.Random(1).choices("abcde\n", k=3000))
    finder = compile_start_finder(list(map(Pattern, expressions)))
    accept_masks = finder.accepts[
        finder.run(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    ]
    for bit, expression in enumerate(expressions):
        starts = [match.start() for match in re.finditer(f"(?={expression})", text)]
        assert np.flatnonzero(accept_masks >> bit & 1).tolist() == starts


def test_automata_are_minimal():
    assert len(compile_matcher(Pattern("(a|b)*abb")).moves) == 5
    assert len(compile_matcher(Pattern("a*a*(aa)*|a+")).moves) == 2


@pytest.mark.parametrize("expression", [r"\bword", "^a", "a+?", r"(a)\1", "(?=a)b"])
def test_rejects_unsupported_regex_features(expression):
    with pytest.raises(ValueError, match="cannot express"):
        compile_matcher(Pattern(expression))
