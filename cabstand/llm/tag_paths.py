"""Parse a page into text nodes and their root-to-leaf tag paths, tolerating common forms of malformed HTML."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

# HTML elements grouped by how they are parsed and displayed.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary table tbody tfoot "
    "thead tr ul".split()
)
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav section td th".split()
)
_BLOCKS = PROSE_BLOCKS | CONTAINERS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Open elements that each start tag implicitly closes. Any block element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Keywords that also appear on layout wrappers containing both the article and boilerplate.
_LAYOUT_WORDS = frozenset(
    "footer header menu nav navbar navigation sidebar widget".split()
)
# Modifiers indicating that a class name does not describe the element itself, as in "has-sidebar" or "category-social".
_MODIFIER_WORDS = frozenset(
    "allowed category closed enabled has layout no tag with without".split()
)

_MARKUP = re.compile(
    r"""<(?:!(?=--).*?(?:--!?>|\Z)"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"""|[!?/][^>]*(?:>|\Z))""",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_ElementAttributes = tuple[frozenset[str], str, bool]


@dataclass(slots=True, eq=False)
class TagPath:
    """The elements of a page that share the same sequence of tags and class names from the root."""

    tag: str = "html"
    parent: "TagPath | None" = None
    furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    marks: _ElementAttributes = (frozenset(), "", False)
    block: "TagPath" = field(init=False)

    def __post_init__(self) -> None:
        self.block = self if self.tag in _BLOCKS else self.parent.block


@dataclass
class Page:
    """A parsed page: its tag paths (parents before children) and its blocks of text nodes in document order."""

    paths: list[TagPath]
    blocks: list[list[tuple[TagPath, str]]]


def parse_page(markup: str) -> Page:
    """Parse HTML in one pass without recursion. Unmatched end tags are ignored; unclosed elements end with their parent."""
    root = current = TagPath()
    paths, blocks, open_tags = {}, [[]], Counter()

    def close_element(tag: str) -> TagPath:
        path = current
        while path.tag != tag:
            open_tags[path.tag] -= 1
            path = path.parent
        open_tags[tag] -= 1
        return path.parent

    for text, closing, tag, attributes in _tokens(markup):
        if text:
            blocks[-1].append(
                (
                    current,
                    (
                        html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                )
            )
        if blocks[-1] and (tag in _BLOCKS or tag == "br"):
            blocks.append([])
        if closing:
            current = close_element(tag) if open_tags[tag] else current
            continue
        while tag in _BLOCKS and (
            current.block.tag == "p"
            or current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            current = close_element(current.block.tag)
        if (
            tag
            and tag not in _VOID_TAGS
            and (tag in _BLOCKS or tag == "a" or not attributes.endswith("/"))
        ):
            path_key = (current, tag, *_parse_attributes(attributes))
            if path_key not in paths:
                paths[path_key] = _build_child_path(*path_key)
            current = paths[path_key]
            open_tags[tag] += 1
    return Page([root, *paths.values()], blocks)


def unwrap_article(page: Page) -> bool:
    """Reclassify boilerplate in place, ignoring forms and layout class names that wrap the first <h1> in an article.

    Some sites wrap the whole page in a single form, or in a container with a name such as "content-sidebar".
    Return whether such a heading was found.
    """
    path = next(
        (path for path in page.paths if path.tag == "h1" and path.in_article), None
    )
    wrappers = set()
    while path:
        wrappers.add(path)
        path = path.parent
    for path in page.paths[1:] if wrappers else ():
        tag, (words, role, hidden) = path.tag, path.marks
        if path in wrappers:
            tag = "div" if tag == "form" else tag
            words = words - _LAYOUT_WORDS
        path.furniture = _build_child_path(
            path.parent, tag, words, role, hidden
        ).furniture
    return bool(wrappers)


def _tokens(markup: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each tag with its preceding text. Comments have an empty tag, and raw text such as scripts is skipped."""
    position = 0
    while match := _MARKUP.search(markup, position):
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        yield markup[position : match.start()], closing, tag, attributes
        position = match.end()
        if tag in _RAW_TEXT_ENDS and not closing and not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(markup, position).start()
    yield markup[position:], "", "", ""


@lru_cache(maxsize=1024)
def _parse_attributes(attributes: str) -> _ElementAttributes:
    """Return the words in an element's class names and id, its role, and whether it is hidden."""
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    words = set()
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        parts = [part.lower() for part in _NAME_WORD.findall(name)]
        if _MODIFIER_WORDS.isdisjoint(parts):
            words.update(parts)
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return frozenset(words), values.get("role", "").lower(), bool(hidden)


def _build_child_path(
    parent: TagPath, tag: str, words: frozenset[str], role: str, hidden: bool
) -> TagPath:
    is_main = "main" in (tag, role)
    in_article = parent.in_article or is_main or "article" in (tag, role)
    # Ignore class names and ids on these elements: they describe the whole page or repeat a heading's text.
    words = (
        frozenset() if is_main or tag in HEADINGS or tag in ("html", "body") else words
    )
    is_boilerplate = (
        hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not _BOILERPLATE_WORDS.isdisjoint(words)
        or (not in_article and (tag == "header" or "header" in words))
        or (parent.furniture and not is_main)
    )
    return TagPath(
        tag,
        parent,
        is_boilerplate,
        in_article,
        parent.in_link or tag == "a",
        (words, role, hidden),
    )
