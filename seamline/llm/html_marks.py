"""Boilerplate heuristics based on tags and attributes. A marker is only a weight; the text ratios can override it."""

import re

FURNITURE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}

# Keywords that indicate boilerplate in a class, role, id or custom tag.
FURNITURE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

# Ambiguous boilerplate keywords that could also be an article's subject.
EVERYDAY_WORDS = set(
    "alert complementary foot notice recommended related replies reply search share side social".split()
)

# Generic layout words that describe only a container's type or position.
BOX_WORDS = set(
    """area article articles bar block body bottom box button buttons col column container content entry form global
    icons inline inner item items left link links list main media page panel post posts primary reader right secondary
    section site slot stories text thread top unit user wrap wrapper""".split()
)

# A name starting with a qualifier describes page state or taxonomy. A header with an article word is the article's own.
QUALIFIERS = set("category has is no tag topic with without".split())
ARTICLE_WORDS = set("article entry post section story".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def has_boilerplate_marker(tag: str, attrs: dict, in_article: bool) -> bool:
    """Return whether the element's tag, class, role or id marks it as boilerplate.

    Ids are often generated from heading text, so an id must contain only boilerplate keywords and layout words. The
    same applies to a class whose keyword is ambiguous: ``related-posts`` is boilerplate, but ``related-work`` is not.
    """
    markers = FURNITURE_TAGS & {tag}
    classes = f"{attrs.get('class') or ''} {attrs.get('role') or ''} {tag if '-' in tag else ''}".split()
    for name in [*classes, attrs.get("id") or ""]:
        words = [word.lower() for word in _WORD.findall(name)]
        if (matches := FURNITURE_WORDS.intersection(words)) and words[
            0
        ] not in QUALIFIERS:
            if (
                set(words) <= matches | BOX_WORDS
                or name in classes
                and matches - EVERYDAY_WORDS
            ):
                markers |= matches
                in_article = in_article or not ARTICLE_WORDS.isdisjoint(words)
    return bool(markers) and not (markers == {"header"} and in_article)


def is_hidden(attrs: dict) -> bool:
    hidden_by_style = bool(_HIDING_STYLE.search(attrs.get("style") or ""))
    return hidden_by_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
