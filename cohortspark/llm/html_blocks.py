"""Split a web page into blocks of visible text with a lenient, single-pass HTML parser."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Zone flags derived from the markup. They apply to an element and its descendants.
CHROME, FORM, HIDDEN, ARTICLE, MAIN, HEADER, HEADING = (1 << bit for bit in range(7))

# Zone flags derived from a class, id or role: boilerplate, an article nested in boilerplate, and possible boilerplate.
NAMED, NAMED_AROUND, DOUBTFUL = (1 << bit for bit in range(7, 10))

# Standard HTML tag names, grouped by role.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_ZONE_BY_TAG = {
    **dict.fromkeys("aside button dialog footer menu nav select".split(), CHROME),
    **dict.fromkeys("h1 h2 h3 h4 h5 h6".split(), HEADING),
    "article": ARTICLE,
    "form": FORM,
    "header": HEADER,
    "main": MAIN,
}

# Some sites wrap the whole page in a form or an element named after its sidebar. Content must not inherit those flags.
_NON_INHERITED_ZONES = {
    "article": FORM | NAMED | DOUBTFUL,
    "main": FORM | CHROME | NAMED | NAMED_AROUND | DOUBTFUL,
}

# Keywords in a class, id or role: those that indicate boilerplate, those for a component or position within it, and
# those showing that the label describes a layout or topic instead.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_CHROME_WORDS = _ADVERT_WORDS.union(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies footer masthead
    menu modal nav navbar navigation newsletter notice pagination popup related replies share sidebar social subscribe
    widget""".split()
)
_PART_WORDS = frozenset(
    """area articles author bar block body bottom box button buttons container content form icons inline inner item
    left link links list main panel posts primary right section signup slot stories text thread top unit wrap
    wrapper""".split()
)
_LAYOUT_WORDS = frozenset("category has layout no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^>]*+(?<=/)>).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?"""
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*+:\s*+none", re.IGNORECASE)


class Block(NamedTuple):
    """A block of visible text and its position in the element tree.

    Elements are numbered in document order. `parent` is the parent of the block's element, `article` is the nearest
    enclosing article or 0, and `shared` is the lowest common ancestor of this block and the previous one.
    `link_share` is the link density: the fraction of the block's characters that are inside links.
    """

    text: str
    element: str
    parent: int
    article: int
    shared: int
    zones: int
    link_share: float


class _OpenElement(NamedTuple):
    name: str
    number: int
    article: int
    zones: int


def _zones_from_label(label: str, boilerplate_words: frozenset[str]) -> int:
    """Return the zone flags for a class, id or role.

    A label marks boilerplate if its last word, ignoring `_PART_WORDS`, is in `boilerplate_words`. For example,
    "top-ad" and "comment-list" do, but "related-work" does not.
    """
    zones = MAIN * (label.lower() == "main")
    for variant in {label, label.lower()}:
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(variant)]
        if not _LAYOUT_WORDS.isdisjoint(words):
            return 0
        if not boilerplate_words.isdisjoint(words):
            head_word = [word for word in words if word not in _PART_WORDS][-1]
            zones |= (
                NAMED
                if head_word in boilerplate_words and words[0] != "content"
                else DOUBTFUL
            )
        zones |= HEADER * ("header" in words)
    return zones


def _zones_from_attributes(name: str, attributes: str) -> int:
    """Return the zone flags for an element's attributes.

    Heading ids are ignored because they only repeat the text. For inline elements, only adverts count as boilerplate.
    """
    if name in ("html", "body", "main"):
        return 0
    values = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = values.get("hidden") not in (
        None,
        "until-found",
    ) or _DISPLAY_NONE_PATTERN.search(values.get("style", ""))
    zones = HIDDEN if is_hidden else 0
    boilerplate_words = _ADVERT_WORDS if name in _INLINE_TAGS else _CHROME_WORDS
    keys = (
        ("class", "role")
        if _ZONE_BY_TAG.get(name) == HEADING
        else ("class", "id", "role")
    )
    for label in " ".join(values.get(key, "") for key in keys).split():
        zones |= _zones_from_label(label, boilerplate_words)
    return zones


def _opened(
    name: str, attributes: str, number: int, parent: _OpenElement
) -> _OpenElement:
    element_zones = _ZONE_BY_TAG.get(name, 0) | (
        _zones_from_attributes(name, attributes) if attributes else 0
    )
    zones = parent.zones & ~_NON_INHERITED_ZONES.get(name, 0) | element_zones
    if name == "article":
        return _OpenElement(
            name, number, number, zones | NAMED_AROUND * bool(parent.zones & NAMED)
        )
    return _OpenElement(name, number, parent.article, zones)


def parse_page_blocks(page: str) -> list[Block]:
    """Return the non-blank text blocks in document order, with HTML entities decoded and whitespace collapsed.

    Unclosed elements end with their parent, and unmatched end tags are ignored. Inline adverts and hidden inline
    elements are excluded from the block's text.
    """
    blocks: list[Block] = []
    stack, open_counts = [_OpenElement("", 0, 0, 0)] * 2, Counter()
    parts: list[str] = []
    in_link, link_chars, offset, common_ancestor = False, 0, 0, 0
    # The inline tag being skipped, with one entry per open tag of that name, and the stack depth where it opened.
    skipped_tags: list[str] = []
    skip_depth = 0

    def flush_block() -> None:
        nonlocal link_chars, common_ancestor
        raw = "".join(parts)
        if text := " ".join(raw.split()):
            parent, node = stack[-2:]
            blocks.append(
                Block(
                    text,
                    node.name,
                    parent.number,
                    node.article,
                    common_ancestor,
                    node.zones,
                    link_chars / len(raw),
                )
            )
            common_ancestor = node.number
        parts.clear()
        link_chars = 0

    def close_element(name: str) -> None:
        nonlocal in_link, common_ancestor
        in_link = False
        while open_counts[name]:
            closed_name = stack.pop().name
            open_counts[closed_name] -= 1
            if closed_name == name:
                break
        common_ancestor = min(common_ancestor, stack[-1].number)
        if len(stack) < skip_depth:
            skipped_tags.clear()

    for tag in _MARKUP_PATTERN.finditer(page):
        if tag.start() > offset and not skipped_tags:
            parts.append(html.unescape(page[offset : tag.start()]))
            link_chars += in_link * len(parts[-1])
        offset = tag.end()
        _, closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in _INLINE_TAGS:
            in_link = not closing if name == "a" else in_link
            if skipped_tags:
                if name == skipped_tags[0] and closing:
                    skipped_tags.pop()
                elif name == skipped_tags[0]:
                    skipped_tags.append(name)
            elif (
                attributes
                and not closing
                and name not in _VOID_TAGS
                and _zones_from_attributes(name, attributes) & (HIDDEN | NAMED)
            ):
                skipped_tags.append(name)
                skip_depth = len(stack)
        elif name == "br":
            parts.append(" ")
        else:
            if parts:
                flush_block()
            if closing:
                close_element(name)
                continue
            if stack[-1].name == "p" or stack[-1].name == name in _SIBLING_CLOSED_TAGS:
                close_element(stack[-1].name)
            if name not in _VOID_TAGS:
                stack.append(_opened(name, attributes, offset, stack[-1]))
                open_counts[name] += 1
    parts.append("" if skipped_tags else html.unescape(page[offset:]))
    flush_block()
    return blocks
