"""Parse an HTML page into a well-nested tree of block elements and text.

Inline markup is merged into the surrounding text, hidden content is dropped, and elements with
optional end tags are closed implicitly.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

# Tag names from the HTML standard, grouped by behaviour.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset("audio button canvas object select svg template video".split())
RAW_TAGS = "iframe|noscript|script|style|textarea|title"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Maps a start tag to the open tags it implicitly closes. Every block tag also closes a paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that usually indicate boilerplate, a page header, or main content.
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
    byline comment comments complementary consent contentinfo cookie cookies copyright dialog
    disqus foot footer gdpr menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply respond share sharing sidebar signup social sponsor sponsored
    subscribe toolbar widget""".split()
)
HEADER_WORDS = frozenset("header masthead topbar".split())
CONTENT_WORDS = frozenset("article entry post story".split())
# Modifiers such as `has-sidebar` or `tag-social` describe an element's contents, not its role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*"
)
# Captions that mark the start of a comment section or an advert.
COMMENTS_CAPTION_PATTERN = re.compile(
    r"(?i)(?:[0-9]+ |no |reader )?comments(?: \([0-9]+\))?|1 comment|[0-9]+ replies"
    "|leave a (?:comment|reply)"
)
ADVERT_CAPTION_PATTERN = re.compile(
    "(?i)advertisement|sponsored|anzeige|publicidad|publicité"
)
MAX_ADVERT_CHARS = 300

MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({RAW_TAGS})(?=[\s>]).*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    |<[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# The page-specific number in a name such as `post-4711`.
RECORD_NUMBER_PATTERN = re.compile("[-_][0-9]{3,}")
OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")
# Blocks nested deeper than this still split text, but do not create elements.
MAX_NESTING_DEPTH = 60


class Text(NamedTuple):
    """A text block and the number of its characters that are inside links."""

    text: str
    linked: int


class Label(NamedTuple):
    """Identifies an element's role in the layout. Elements with equal labels are aligned."""

    tag: str
    name: str = ""
    is_furniture: bool = False


@dataclass(slots=True)
class Element:
    label: Label
    children: list["Element | Text"] = field(default_factory=list)


def parse_page(source: str, names: frozenset[str] | None = None) -> Element:
    """Parse possibly malformed HTML into a tree of blocks, omitting elements without text.

    If `names` is given, an element whose name is not in it is labelled by its first class only.
    """
    builder, position = _TreeBuilder(names), 0
    for match in MARKUP_PATTERN.finditer(source):
        if match.start() > position:
            builder.add_text(source[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(source[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self, names: frozenset[str] | None) -> None:
        self.names = names
        self.blocks = [Element(Label("body"))]
        # Per open tag: its name, whether it has an entry in `blocks`, and whether to skip its text.
        self.stack: list[tuple[str, bool, bool]] = [("", False, False)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0

    def add_text(self, source: str) -> None:
        if not self.stack[-1][2]:
            if "&" in source:
                source = html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("�", source))
            self.pieces.append(source)
            self.linked += len(source) if self.open_tags.get("a") else 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag in ("br", "hr"):
            self._end_text()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if (
            not is_block
            and attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        while is_block and (open_tag := self.blocks[-1].label.tag) in (
            "p",
            *IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self.close(open_tag)

        in_content = bool(self.open_tags.get("article") or self.open_tags.get("main"))
        is_plain_link = tag == "a" and "class" not in attributes
        label, first_class, is_hidden = _classify_tag(
            tag, "" if is_plain_link else attributes, in_content
        )
        if self.names is not None and label.name not in self.names:
            label = label._replace(name=first_class)
        in_code = self.open_tags.get("pre") or self.open_tags.get("code")
        skip_text = (
            self.stack[-1][2]
            or is_hidden
            or (label.is_furniture and not (is_block or in_code))
        )
        is_element = is_block and len(self.blocks) < MAX_NESTING_DEPTH
        if is_element:
            self.blocks.append(Element(label))
        self.stack.append((tag, is_element, skip_text))
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_text()
        if self.open_tags.get(tag):
            while self._pop() != tag:
                pass

    def finish(self) -> Element:
        while len(self.stack) > 1:
            self._pop()
        self._end_text()
        return self.blocks[0]

    def _pop(self) -> str:
        tag, is_element, _ = self.stack.pop()
        self.open_tags[tag] -= 1
        if is_element:
            self._end_text()
            element = self.blocks.pop()
            if element.children:
                first_child = element.children[0]
                # Label an unnamed container by its first child.
                if (
                    tag in ("div", "td")
                    and not element.label.name
                    and isinstance(first_child, Element)
                ):
                    name = f">{first_child.label.tag}{first_child.label.name}"[:40]
                    element.label = element.label._replace(name=name)
                if _is_captioned_boilerplate(element):
                    element.label = element.label._replace(is_furniture=True)
                self.blocks[-1].children.append(element)
        return tag

    def _end_text(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks[-1].children.append(Text(text, min(self.linked, len(text))))
            self.pieces, self.linked = [], 0


def _is_captioned_boilerplate(element: Element) -> bool:
    """Return whether a container with no `h1` is captioned as a comment section or short advert."""
    if element.label.tag not in ("div", "section"):
        return False
    first_child = element.children[0]
    is_heading = isinstance(first_child, Element) and first_child.label.tag in HEADINGS
    caption = (
        first_child.children[0] if isinstance(first_child, Element) else first_child
    )
    if not isinstance(caption, Text):
        return False
    is_comments = is_heading and COMMENTS_CAPTION_PATTERN.fullmatch(caption.text)
    if not (is_comments or ADVERT_CAPTION_PATTERN.fullmatch(caption.text)):
        return False
    tags, texts = zip(*_iter_text_blocks(element))
    return "h1" not in tags and bool(
        is_comments or sum(map(len, texts)) <= MAX_ADVERT_CHARS
    )


def _iter_text_blocks(element: Element) -> Iterator[tuple[str, str]]:
    """Yield (parent tag, text) for each descendant text block."""
    for child in element.children:
        yield from (
            [(element.label.tag, child.text)]
            if isinstance(child, Text)
            else _iter_text_blocks(child)
        )


@lru_cache(maxsize=1024)
def _classify_tag(tag: str, source: str, in_content: bool) -> tuple[Label, str, bool]:
    """Return a tag's label, a fallback name from its first class, and whether it is hidden."""
    attributes = {
        name.lower(): "".join(values)
        for name, *values in ATTRIBUTE_PATTERN.findall(source)
    }
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    semantic_names = _strip_generated_names(MODIFIER_CLASS_PATTERN.sub("", names))
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", semantic_names)}
    is_header = (tag == "header" or words & HEADER_WORDS) and not (
        in_content or words & CONTENT_WORDS
    )
    is_boilerplate = bool(
        tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS or is_header
    )
    parts = [
        f".{RECORD_NUMBER_PATTERN.sub('', token)[:40]}" for token in names.split()[:2]
    ]
    first_class = parts[0] if attributes.get("class", "").strip() else ""
    is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return (
        Label(tag, "".join(parts), is_boilerplate),
        first_class,
        bool(is_hidden or tag in SKIPPED_TAGS),
    )


def _strip_generated_names(names: str) -> str:
    """Remove generated names such as `c3ad9f`, which could match a keyword by chance."""
    parts = re.findall("[A-Za-z0-9]+", names)
    return " ".join(part for part in parts if not re.search("[0-9][A-Za-z]", part))
