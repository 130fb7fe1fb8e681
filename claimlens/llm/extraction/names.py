"""Parse page-region cues from an element's class names, role and id. In a list of names, ids are prefixed with `#`."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

# Keywords found in class names, ids and roles, grouped by the page region they indicate.
NAME_CUES = {
    "content": "article body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip tabs toc toolbar topnav",
    "heading": "banner header masthead topbar",
    "closing": "colophon contentinfo copyright foot footer legal",
    "side": "aside complementary popular rail recommended related share side sidebar social tags trending widget",
    "notice": "alert consent cookie cookies gdpr login modal newsletter notice paywall popup signup subscribe",
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored",
    "comments": "comment comments discussion feedback replies reply respond responses",
}
BOILERPLATE_CUES = frozenset(
    ("navigation", "closing", "side", "notice", "advert", "comments")
)
# Ambiguous keywords that could also be an article's topic.
TOPIC_WORDS = frozenset(
    """advertising alert banner consent cookie cookies copyright discussion feedback foot gdpr legal menu navigation
    notice popular rail recommended related replies reply respond responses share side skip social sponsor tags
    trending""".split()
)
# Generic words that describe only position or layout.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box button buttons container div gpt icons inner item items left link links list
    page panel posts primary right secondary section site slot stories thread top wrap wrapper""".split()
)
# Stem patterns for matching concatenated and non-English names.
_STEM_PATTERNS = {
    "navigation": re.compile("breadcrumb|navbar|(?:main|sub|top)(?:menu|nav)"),
    "closing": re.compile("footer"),
    "side": re.compile("sidebar"),
    "notice": re.compile("newsletter"),
    "advert": re.compile(
        "^ad(?:box|sense|slot|unit)|advert|anzeige|publicidad|publicite|reklam|werbung"
    ),
    "comments": re.compile("[ck]omm?ent(?!ary|ator)|disqus"),
}
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ParsedNames(NamedTuple):
    """An element's unambiguous `cues`, whether it also has an ambiguous cue (`doubtful`), and all name `tokens`."""

    cues: frozenset[str]
    doubtful: bool
    tokens: tuple[str, ...]


_CUE_BY_WORD = {word: cue for cue, words in NAME_CUES.items() for word in words.split()}


def _find_cue(token: str) -> str | None:
    return _CUE_BY_WORD.get(token) or next(
        (cue for cue, pattern in _STEM_PATTERNS.items() if pattern.search(token)), None
    )


@lru_cache(1 << 12)
def read_names(names: str) -> ParsedNames:
    """Tokenize whitespace-separated names and extract their cues.

    A class is unambiguous if it has a strong cue (neither a content nor a topic word) or only known tokens. Ids are
    often generated from headings, so all their tokens must be known, with either a strong cue or multiple tokens.
    """
    cues = set()
    has_ambiguous_cue = False
    all_tokens = []
    for name in names.split():
        tokens = [token.lower() for token in _TOKEN_PATTERN.findall(name)]
        cue_by_token = {token: cue for token in tokens if (cue := _find_cue(token))}
        has_strong_cue = any(
            cue != "content" and token not in TOPIC_WORDS
            for token, cue in cue_by_token.items()
        )
        all_known = all(
            token in cue_by_token or token in LAYOUT_WORDS for token in tokens
        )
        is_unambiguous = (
            all_known and (has_strong_cue or len(tokens) > 1)
            if name.startswith("#")
            else all_known or has_strong_cue
        )
        matched_cues = set(cue_by_token.values())
        cues |= matched_cues if is_unambiguous else matched_cues & {"content"}
        has_ambiguous_cue |= not is_unambiguous and bool(matched_cues - {"content"})
        all_tokens += tokens
    return ParsedNames(frozenset(cues), has_ambiguous_cue, tuple(all_tokens))
