"""Column functions for cleaning message markup, tokenizing text and extracting mentions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from threadlake.functions.columns import ColumnOrName, as_column

# (old, new) replacements for formatting characters, applied in order.
_CHAR_REPLACEMENTS = (
    ("\N{NO-BREAK SPACE}", " "),
    ("\N{BULLET}", "-"),
    ("\n\n", "\n"),
    ("'", ""),
    ("`", ""),
    ("\n", " "),
)

# All Unicode whitespace characters. Spark's default `trim` only strips U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Markup tags as (prefix, remainder) regex pairs. `.[^>]*+>` is equivalent to the lazy `.+?>` but
# never backtracks. If a tag is unclosed, every later tag of the same type is unclosed too.
_MENTION = ("<@", r".[^>]*+>")
_LABELLED_LINK = ("<http", r".[^|]*+\|.[^>]*+>")
_BARE_LINK = ("<http", r".[^>]*+>")
_SINGLE_LINK = ("<http(?!>)", r"[^>]++>")

_DEFAULT_TAGS = (_MENTION, _LABELLED_LINK, _BARE_LINK)
_STRICT_TAGS = (_MENTION, _SINGLE_LINK)

_MENTIONED_USER_PATTERN = r"<@([A-Z0-9]++)(?:\|[^<>]*+)?>"
_WORD_PATTERN = r"[\p{L}\p{N}_]+"


def clean_text(text: ColumnOrName, strict_links: bool = False) -> Column:
    """Normalize message text to one line and strip mentions, links, apostrophes and backticks.

    By default a labelled link matches from any `<http` to the end of the next label, which also
    removes the text between a bare link and a later labelled one. This matches how existing
    datasets were cleaned. With `strict_links`, every link ends at its own `>`.
    """
    text = as_column(text)
    normalized = text
    for old, new in _CHAR_REPLACEMENTS:
        normalized = replace(normalized, lit(old), lit(new))
    stripped = _strip_tags(normalized, _STRICT_TAGS if strict_links else _DEFAULT_TAGS)
    return btrim(
        when(text.contains("<"), stripped).otherwise(normalized), lit(WHITE_SPACE)
    )


def _strip_tags(text: Column, tags: Sequence[tuple[str, str]]) -> Column:
    """Remove markup tags, using one regex pass per tag type.

    An unclosed tag matches the rest of the text and is substituted back unchanged, which keeps the
    runtime linear on long text with many unclosed tags. The pattern starts with the bare prefix so
    that the regex engine can skip ahead to it.
    """
    for prefix, remainder in tags:
        text = regexp_replace(
            text, f"{prefix}(?s:{remainder}|(?<=({prefix}))(.*))", "$1$2"
        )
    return text


def words(text: ColumnOrName) -> Column:
    """Tokenize into lowercase runs of letters, numbers and underscores; null gives an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)


def extract_mentioned_users(raw_text: ColumnOrName) -> Column:
    """Extract the user ids mentioned in raw text, including duplicates."""
    return regexp_extract_all(raw_text, lit(_MENTIONED_USER_PATTERN), 1)
