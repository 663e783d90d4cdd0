"""Heuristic quality filters: line-level cleaning followed by document-level checks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from threadlake.llm.blocks import map_texts
from threadlake.llm.documents import expand_struct

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\v\f\r"
_REPEAT_NGRAM_SIZE = 3

# Separators used in navigation menus and breadcrumbs.
_MENU_SEPARATORS = frozenset("| / > >> » › · • ::".encode().split())

# Sentence-ending punctuation, and the closing quotes and brackets that may follow it.
_SENTENCE_TERMINATORS = tuple(".!?…。！？؟।")
_CLOSING_PUNCTUATION = "\"')]”’»」"

# Phrases typical of site-wide boilerplate notices.
_NOTICE_PATTERN = re.compile(
    "all rights reserved|privacy policy|terms of (use|service)|cookie (policy|settings)"
    "|(uses?|accept( all)?) cookies|enable javascript|javascript is (disabled|required)"
    "|skip to (main )?content|our newsletter|click here|lorem ipsum"
)
_MAX_NOTICE_WORDS = 30

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, lost_share double, removed_lines map<string, int>,
    clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `apply_quality_rules`."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_separator_share: float = 0.25
    max_noise_share: float = 0.1
    max_lost_share: float = 0.4

    def line_fault(self, line: bytes, words: list[bytes]) -> str | None:
        """Return the name of the first rule a non-blank line violates, or None if it passes."""
        if sum(
            map(_MENU_SEPARATORS.__contains__, words)
        ) > self.max_separator_share * len(words):
            return "navigation"
        text = line.decode(errors="replace")
        if len(words) <= _MAX_NOTICE_WORDS and _NOTICE_PATTERN.search(text.lower()):
            return "boilerplate"
        noise_chars = _count_chars(line, _SYMBOLS) + 2 * (
            line.count(b"!!") + line.count(b"??")
        )
        if noise_chars > self.max_noise_share * len(text) or not _has_sentence(text):
            return "punctuation"
        return None


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Remove low-quality lines from each document and flag documents that lose too much text.

    A line is removed as `navigation` (many words are menu separators), `boilerplate` (a short
    notice), `punctuation` (no sentence terminator, or too many symbols and doubled marks) or
    `repeated` (duplicates an earlier line). Blank lines are kept. Adds these columns:

    - `clean_text`, `removed_lines` (count per rule) and `lost_share` (fraction of bytes removed);
    - counts on the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and
      `n_repeat_words`, the number of words covered by trigrams that occur more than once;
    - `base_failed`: the text has too few words or too many repeated words;
    - `kept`: `base_failed` is false and `lost_share` is at most `max_lost_share`.

    Words are split on ASCII whitespace. Null or empty text has no words and is rejected. Each row
    is evaluated independently and in full, so duplicate rows get the same result. Empty input
    yields empty output, and existing columns with the same names as the added ones are overwritten.
    """
    results = map_texts(
        lambda texts: [_evaluate_document(raw, rules) for raw in texts],
        _RESULT_SCHEMA,
        text,
    )
    return expand_struct(docs, results)


def _evaluate_document(raw: bytes, rules: QualityRules) -> dict:
    words = []
    kept_lines = []
    seen_lines = set()
    removed_by_rule = Counter()
    n_dup_lines = removed_bytes = 0
    for line in raw.split(b"\n"):
        violation = None
        if line_words := line.split():
            words += line_words
            n_dup_lines += line in seen_lines
            violation = rules.line_fault(line, line_words) or (
                "repeated" if line in seen_lines else None
            )
            seen_lines.add(line)
        if violation:
            removed_by_rule[violation] += 1
            removed_bytes += len(line)
        else:
            kept_lines.append(line)

    n_repeat_words = _count_repeated_words(words)
    lost_share = removed_bytes / max(len(raw), 1)
    base_failed = len(
        words
    ) < rules.min_words or 100 * n_repeat_words > rules.max_repeat_percent * len(words)
    return {
        "n_words": len(words),
        "word_chars": len(raw.translate(None, _WHITE_SPACE).decode(errors="replace")),
        "n_symbols": _count_chars(raw, _SYMBOLS),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed and lost_share <= rules.max_lost_share,
        "lost_share": lost_share,
        "removed_lines": sorted(removed_by_rule.items()),
        "clean_text": b"\n".join(kept_lines).decode(errors="replace"),
    }


def _count_chars(raw: bytes, characters: bytes) -> int:
    return len(raw) - len(raw.translate(None, characters))


def _has_sentence(line: str) -> bool:
    ends_with_terminator = (
        line.rstrip().rstrip(_CLOSING_PUNCTUATION).endswith(_SENTENCE_TERMINATORS)
    )
    return ends_with_terminator or any(
        f"{terminator} " in line for terminator in _SENTENCE_TERMINATORS
    )


def _count_repeated_words(words: list[bytes]) -> int:
    repeat_mask = bytearray(len(words))
    first_start_by_ngram = {}
    ngram_mask = b"\1" * _REPEAT_NGRAM_SIZE
    for start, ngram in enumerate(
        zip(*(words[offset:] for offset in range(_REPEAT_NGRAM_SIZE)))
    ):
        first_start = first_start_by_ngram.setdefault(ngram, start)
        if first_start != start:
            repeat_mask[first_start : first_start + _REPEAT_NGRAM_SIZE] = repeat_mask[
                start : start + _REPEAT_NGRAM_SIZE
            ] = ngram_mask
    return repeat_mask.count(1)
