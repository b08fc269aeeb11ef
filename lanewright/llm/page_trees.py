"""Parse a web page into a tree of text blocks. Malformed HTML is parsed on a best-effort basis."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from string import digits

# Elements nested deeper than this are flattened into their ancestor, as in browsers.
MAX_DEPTH = 100
TEXT_TAG = "#text"

# HTML tags grouped by their role in text extraction. All other tags are treated as inline.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer menu nav select svg template".split()
)
_BLOCK_TAGS = {
    *_HEADING_TAGS,
    *_BOILERPLATE_TAGS,
    *"""address article blockquote caption center dd details div dl dt fieldset figcaption figure
    form header hgroup li main ol p pre section summary table td th tr ul""".split(),
}
_BREAK_TAGS = {"br", "hr"}
_TAGS_ALLOWED_IN_PARAGRAPH = {"button", "select", "svg", "template"}
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th")) | dict.fromkeys(
    _HEADING_TAGS, tuple(_HEADING_TAGS)
)

# Keywords in a class, id or role attribute that suggest the element is boilerplate.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe widget""".split()
)

_MARKUP_RE = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s>/]) .*? (?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | =)*+) >?
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LABEL_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
# Suffixes to strip from names such as "page-with-sidebar" and "post-20417".
_MODIFIER_RE = re.compile(r"(?:^|[-_])(?:has|no|with|without)[-_].*")
_NUMERIC_SUFFIX_RE = re.compile(r"[-_]\d{3,}$")
_HIDDEN_RE = re.compile(
    r"""^(?:[^"']|"[^"]*")*?\shidden\b|display\s*:\s*none""", re.IGNORECASE
)
# No code point needs this many digits, and very long ones exceed Python's int conversion limit.
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{100,};?")


class Block:
    """An element node with ``children``, or a text node with ``text`` and the tag ``TEXT_TAG``.

    Attributes:
        label: the tag plus its class, id and role names. Only blocks with equal labels are aligned.
        suspect: whether the markup suggests the block is boilerplate. A text node is suspect if it
            contains only links and its parent is not a paragraph or heading.
    """

    def __init__(
        self, tag: str, label: str, text: str = "", suspect: bool = False
    ) -> None:
        self.tag = tag
        self.label = label
        self.text = text
        self.suspect = suspect
        self.children: list[Block] = []

    @property
    def is_paragraph(self) -> bool:
        """Whether all children are text nodes."""
        return all(child.tag == TEXT_TAG for child in self.children)

    def walk(self) -> Iterator["Block"]:
        """Yield this block and its descendants in document order."""
        stack = [self]
        while stack:
            block = stack.pop()
            yield block
            stack += reversed(block.children)


def parse_page(markup: str) -> Block:
    """Parse HTML into a block tree, dropping empty blocks, scripts, styles and marked boilerplate.

    Character references are decoded and whitespace within each text node is collapsed.
    """
    root = Block("body", "body")
    stack = [root]
    open_tags = Counter()
    fragments = []
    in_link = False

    def flush_text() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            parent = stack[-1]
            is_menu = (
                parent.tag != "p"
                and parent.tag not in _HEADING_TAGS
                and _has_only_links(fragments)
            )
            parent.children.append(Block(TEXT_TAG, TEXT_TAG, text, suspect=is_menu))
        fragments.clear()

    def close_element() -> str:
        block = stack.pop()
        open_tags[block.tag] -= 1
        if block.children and not _is_boilerplate(
            block, open_tags["article"] + open_tags["main"]
        ):
            stack[-1].children.append(block)
        return block.tag

    fields = iter([*_MARKUP_RE.split(markup), None, None, None, None])
    for text, _, closing, name, attributes in zip(*[fields] * 5):
        if text:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHARREF_RE.sub("\ufffd", text))
            fragments.append((text, in_link))
        tag = name and name.lower()
        if tag == "a" or closing and tag in _BLOCK_TAGS:
            in_link = not closing and "href" in attributes.lower()
        if fragments and (tag in _BLOCK_TAGS or tag in _BREAK_TAGS):
            flush_text()
        if tag not in _BLOCK_TAGS:
            continue
        if closing:
            while open_tags[tag] and close_element() != tag:
                pass
            continue
        while stack[-1].tag in _IMPLIED_END_TAGS.get(tag, ()) or (
            stack[-1].tag == "p" and tag not in _TAGS_ALLOWED_IN_PARAGRAPH
        ):
            close_element()
        if len(stack) < MAX_DEPTH and not (tag == "svg" and attributes.endswith("/")):
            stack.append(_parse_element(tag, attributes))
            open_tags[tag] += 1
    flush_text()
    while len(stack) > 1:
        close_element()
    return root


def _has_only_links(fragments: list[tuple[str, bool]]) -> bool:
    non_link_texts = [text for text, in_link in fragments if not in_link]
    return len(non_link_texts) < len(fragments) and not any(
        re.search(r"\w", text) for text in non_link_texts
    )


def _parse_element(tag: str, attributes: str) -> Block:
    if not attributes:
        return Block(tag, tag, suspect=tag == "form")
    names = re.findall(
        r"[\w-]+", " ".join(_LABEL_ATTRIBUTE_RE.findall(attributes)).lower()
    )
    keywords = {
        word.rstrip(digits)
        for name in names
        for word in re.split("[-_]", _MODIFIER_RE.sub("", name))
    }
    suspect = tag == "form" or bool(
        keywords & _BOILERPLATE_KEYWORDS or _HIDDEN_RE.search(attributes)
    )
    label = " ".join(
        [tag, *sorted({_NUMERIC_SUFFIX_RE.sub("", name) for name in names})]
    )
    return Block(tag, label[:100], suspect=suspect)


def _is_boilerplate(block: Block, article_depth: int) -> bool:
    if block.tag in _BOILERPLATE_TAGS or (block.tag == "header" and not article_depth):
        return True
    # A suspect form or layout container may wrap the article itself, in which case it is kept.
    return block.suspect and not any(
        b.tag in ("article", "main", "h1") and b is not block for b in block.walk()
    )
