"""Heuristics that classify an HTML element by its tag and its class, id and role names.

Boilerplate names are matched as a whole. ``related-posts`` contains only keywords and neutral
words, so it matches; ``related-work`` and ``no-sidebar`` contain other words, so they do not.
"""

import re

# The word tokens of each class, id and role of an element, excluding numbers.
Names = tuple[tuple[str, ...], ...]

# Tags and keywords that conventionally mark boilerplate, and neutral words ignored when matching.
_BOILERPLATE_TAGS = frozenset("aside footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies copyright footer masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup related replies reply share sidebar social subscribe".split()
)
_NEUTRAL_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form global"
    " icons inline item left links list main page post posts primary reader right secondary section"
    " site slot stories top unit user widget wrap wrapper".split()
)
_ARTICLE_WORDS = frozenset("article entry main post story".split())

_HEADING = re.compile("h[1-6]")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def tokenize_names(attribute_values: str) -> Names:
    """Split each whitespace-separated name into lowercase words."""
    names = (
        tuple(map(str.lower, _WORD.findall(name))) for name in attribute_values.split()
    )
    return tuple(filter(None, names))


def is_advert(names: Names) -> bool:
    """Return whether any of the names indicates an advert."""
    return _matches_keywords(names, _ADVERT_WORDS)


def is_boilerplate(tag: str, names: Names, in_article: bool) -> bool:
    """Return whether an element looks like boilerplate, such as a menu, notice or comment section.

    A heading's names are ignored because they often repeat its text rather than describe its role.
    """
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return True
    if not names or _HEADING.fullmatch(tag):
        return False
    is_page_header = not in_article and _matches_keywords(names, frozenset(["header"]))
    return is_page_header or _matches_keywords(names, _BOILERPLATE_WORDS)


def is_article(tag: str, names: Names) -> bool:
    """Return whether an element looks like an article, whose header is not the page header."""
    return tag in _ARTICLE_WORDS or any(
        not _ARTICLE_WORDS.isdisjoint(words) for words in names
    )


def _matches_keywords(names: Names, keywords: frozenset[str]) -> bool:
    return any(set() < set(words) - _NEUTRAL_WORDS <= keywords for words in names)
