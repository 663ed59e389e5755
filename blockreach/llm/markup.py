"""Strip the markup from a web page in linear time, tolerating malformed and truncated HTML."""

import html
import re
import zlib
from collections import Counter
from itertools import takewhile
from typing import NamedTuple

# Matches a comment, an element whose content is never page text, a tag, a declaration, or a run of text.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?
      | (?P<text>[^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by their effect on layout.
_CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav td".split()
)
_LINE_BREAK_TAGS = _CONTAINER_TAGS | frozenset(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "section summary table th tr ul".split()
)
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)

# Keywords in a class, id or role that indicate boilerplate. Names like "has-sidebar" describe a wrapper instead.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|copyright|dialog|disqus|foot(?:er)?|gdpr|masthead|menu(?:bar)?|modal"
    r"|nav(?:bar|igation)?|newsletter|notice|pager|pagination|popup|promo(?:tion)?|related|repl(?:y|ies)|share"
    r"|side(?:bar)?|signup|social|sponsor(?:ed)?|subscribe|toolbar|topbar|widget)(?![a-z])"
)
_HEADER_NAME = re.compile(r"(?<![a-z-])(?:site-|page-|main-|top-)?header(?![a-z])")
_ARTICLE_NAME = re.compile(
    r"(?<![a-z])(?:article|entry|post|story)[-_]*(?:body|content|text)(?![a-z])"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

# Less text than this under a headline may be just a site's name and tagline.
_WRAPPED_CHARS = 240

# How strongly the markup indicates that a line belongs to the article, from weakest to strongest.
ANYWHERE, IN_MAIN, IN_ARTICLE = range(3)


class Home(NamedTuple):
    """A line's container: its token index, and a checksum of the tags and names (excluding ids) on its DOM path."""

    number: int = 0
    kind: int = 0


class Line(NamedTuple):
    """A block of visible text. ``left`` and ``entered`` count container boundaries crossed since the previous line."""

    text: str
    unlinked_chars: int
    left: int
    entered: int
    home: Home
    region: int
    headline: bool
    subheading: bool


class _Element(NamedTuple):
    name: str = ""
    number: int = -1
    depth: int = 0
    home: Home = Home()
    region: int = ANYWHERE
    furniture: bool = False
    form: bool = False
    link: bool = False
    headline: bool = False
    subheading: bool = False


def _create_child_element(
    parent: _Element, tag: str, attribute_text: str, token_index: int, is_wrapper: bool
) -> _Element:
    """Create the element for an opening tag. An article counts as two boundaries, other containers inside it as none."""
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(attribute_text)
    }
    names = " ".join(
        attributes[key]
        for key in ("class", "id", "role", "itemprop")
        if key in attributes
    )
    names = (
        ""
        if tag in ("html", "body", "main")
        else _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
    )
    if tag == "article" or _ARTICLE_NAME.search(names):
        region = IN_ARTICLE
    else:
        region = IN_MAIN if "main" in (tag, attributes.get("role")) else ANYWHERE
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", "").lower())
        or (
            tag in _LINE_BREAK_TAGS
            and not is_wrapper
            and _BOILERPLATE_NAME.search(names)
        )
        or (
            parent.region == ANYWHERE
            and (tag == "header" or _HEADER_NAME.search(names))
        )
    )
    boundary_count = (
        2
        if tag == "article"
        else tag in _CONTAINER_TAGS and parent.region != IN_ARTICLE
    )
    signature = " ".join(
        [
            tag,
            *(
                attributes[key]
                for key in ("class", "role", "itemprop")
                if names and key in attributes
            ),
        ]
    )
    return _Element(
        tag,
        token_index,
        parent.depth + boundary_count,
        (
            Home(token_index, zlib.crc32(signature.lower().encode(), parent.home.kind))
            if boundary_count
            else parent.home
        ),
        max(parent.region, region),
        bool(is_boilerplate) or (parent.furniture and tag != "main"),
        (tag == "form" and not is_wrapper) or (parent.form and region == ANYWHERE),
        (tag == "a" and "href" in attributes) or parent.link,
        tag == "h1" or (parent.headline and tag not in _LINE_BREAK_TAGS),
        tag in _SUBHEADING_TAGS or (parent.subheading and tag not in _LINE_BREAK_TAGS),
    )


def _scan(page: str, wrapper_indices: set[int]) -> tuple[list[Line], set[int]]:
    """Parse the page, treating the elements at ``wrapper_indices`` as page wrappers.

    Returns the visible lines, and the token indices of filtered-out headlines and their ancestors.
    """
    lines, fragments, unlinked_chars = [], [], 0
    stack, open_tag_counts, wrapper_candidates = [_Element()], Counter(), set()
    previous_depth = min_depth = 0

    def flush_line() -> None:
        nonlocal unlinked_chars, previous_depth, min_depth
        if text := " ".join("".join(fragments).split()):
            current = stack[-1]
            boundaries_crossed = previous_depth - min_depth, current.depth - min_depth
            lines.append(
                Line(
                    text,
                    unlinked_chars,
                    *boundaries_crossed,
                    current.home,
                    current.region,
                    current.headline,
                    current.subheading,
                )
            )
            previous_depth = min_depth = current.depth
        fragments.clear()
        unlinked_chars = 0

    for token_index, (_, closing, tag, attributes, text) in enumerate(
        _TOKEN.findall(page)
    ):
        if text and not (stack[-1].furniture or stack[-1].form):
            fragments.append(html.unescape(text))
            unlinked_chars += 0 if stack[-1].link else len(fragments[-1].strip())
        elif tag:
            tag = tag.lower()
            if tag in _LINE_BREAK_TAGS and fragments:
                flush_line()
            if closing:
                remaining = open_tag_counts[tag] - 1
                while 0 <= remaining < open_tag_counts[tag]:
                    open_tag_counts[stack.pop().name] -= 1
                min_depth = min(min_depth, stack[-1].depth)
            elif tag not in _VOID_TAGS and not (
                tag == "svg" and attributes.endswith("/")
            ):
                stack.append(
                    _create_child_element(
                        stack[-1],
                        tag,
                        attributes,
                        token_index,
                        token_index in wrapper_indices,
                    )
                )
                open_tag_counts[tag] += 1
                if tag == "h1" and (stack[-1].furniture or stack[-1].form):
                    ancestor_indices = (element.number for element in reversed(stack))
                    wrapper_candidates.update(
                        takewhile(
                            lambda index: index not in wrapper_candidates,
                            ancestor_indices,
                        )
                    )
    flush_line()
    return lines, wrapper_candidates


def extract_visible_lines(page: str) -> list[Line]:
    """Return the text blocks in page order, excluding scripts, forms, hidden elements and boilerplate.

    A form, or an element with a name like "content-sidebar-wrap", that contains a headline and most of
    the page's text is treated as a wrapper rather than boilerplate.
    """
    lines, wrapper_candidates = _scan(page, set())
    if not wrapper_candidates:
        return lines
    unwrapped_lines, _ = _scan(page, wrapper_candidates)
    chars_before, chars_after = (
        sum(line.unlinked_chars for line in result)
        for result in (lines, unwrapped_lines)
    )
    return (
        unwrapped_lines
        if chars_after - chars_before > max(chars_before, _WRAPPED_CHARS)
        else lines
    )
