"""Main content extraction: identify the slots of a site's wrapper that contain a page's article."""

from copy import copy
from dataclasses import dataclass

from linemill.llm.html_tokens import HEADINGS, Element, Text
from linemill.llm.wrappers import TEXT, Wrapper, label_of

# Tags that hold body text, as opposed to layout containers.
FLOW_TAGS = HEADINGS | {TEXT.tag, *"blockquote dl figure ol p pre ul".split()}
# A slot with at least this link density is treated as a menu.
MENU_LINK_SHARE = 0.8
# A node marked as boilerplate is kept as an article container if it holds the headline and at least
# this fraction of all text.
FRAME_SHARE = 0.6
HEADLINE_BONUS = 3
# Without a known site template, boilerplate looks like content, so text length is a weaker signal.
LONE_HEADLINE_BONUS = 10
# Maximum length of a site name and tagline, which also appear under a heading.
TAGLINE_CHARS = 60


@dataclass(slots=True)
class _Match:
    """A page element's matching wrapper node and the range of text blocks it spans."""

    node: Wrapper
    parent: "_Match | None"
    start: int
    stop: int = 0


class ArticleReader:
    """Extracts the article from pages that match `wrapper`.

    Boilerplate covers elements flagged by tag, class, id, role or caption, slots with high link
    density, and static text. In the remaining content, the article is the `<article>` element, or
    else the container with the most variable body text across the site, plus its headline.
    If the wrapper was built from a single page, the text after the top-level heading is preferred.
    """

    def __init__(self, wrapper: Wrapper):
        self._wrapper = wrapper
        self._all_chars = sum(node.chars for node in wrapper.nodes())
        self._children: dict[int, dict] = {}
        self._ranks: dict[int, tuple] = {}
        self._mostly_varies: dict[int, bool] = {}
        self._flows: dict[int, float] = {}
        self._varying_prose: dict[int, int] = {}
        self._rate(wrapper)
        if wrapper.pages == 1:
            self._favour_headed_text()

    def read(self, page: Element) -> str:
        """Return the article's text blocks in document order, one per line."""
        blocks: list[tuple[str, Wrapper, str]] = []
        matches: list[_Match] = []
        self._match(page, _Match(self._wrapper, None, 0), blocks, matches)
        if not blocks:
            return ""
        best = max(
            matches,
            key=lambda match: (self._ranks[id(match.node)], match.stop - match.start),
        )

        def lacks_headline(match: _Match) -> bool:
            return all(tag != "h1" for _, _, tag in blocks[match.start : match.stop])

        # Expand a repeated section to its parent so that its siblings are included.
        while (
            _repeats(best.node)
            and best.node.label.tag != "article"
            and lacks_headline(best)
        ):
            best = best.parent
        selected = blocks[best.start : best.stop]
        if lacks_headline(best):
            selected = _find_headline(blocks, best) + selected
        # A mostly static article indicates duplicate pages rather than template text.
        if self._mostly_varies[id(best.node)] or self._has_own_article(
            best.node, selected
        ):
            selected = [block for block in selected if not _is_template_text(*block)]
        return "\n".join(text for text, _, _ in selected)

    def including(self, page_wrapper: Wrapper) -> "ArticleReader":
        """Return a reader for one page, adding `page_wrapper` nodes that the site wrapper lacks."""
        reader = copy(self)
        tables = {
            name: dict(value)
            for name, value in vars(self).items()
            if type(value) is dict
        }
        vars(reader).update(tables)
        reader._all_chars = sum(node.chars for node in page_wrapper.nodes())
        reader._graft(self._wrapper, page_wrapper)
        return reader

    def _graft(self, site_node: Wrapper, page_node: Wrapper) -> None:
        site_labels = {child.label for child in site_node.children}
        children = self._children[id(site_node)] = dict(self._children[id(site_node)])
        for child in page_node.children:
            if child.label in children:
                self._graft(children[child.label], child)
            elif child.label not in site_labels and not self._is_furniture(
                child, page_node
            ):
                self._rate(child)
                children[child.label] = child

    def _has_own_article(self, node: Wrapper, blocks: list) -> bool:
        """Return whether the variable blocks form an article, even if a static notice is longer.

        They must be longer than a dateline, and include the first heading or at least half of the
        blocks.
        """
        if self._varying_prose[id(node)] <= TAGLINE_CHARS * node.pages:
            return False
        is_variable = [not slot.always_holds(text) for text, slot, _ in blocks]
        heading_flags = (
            flag for flag, (_, _, tag) in zip(is_variable, blocks) if tag in HEADINGS
        )
        return next(heading_flags, False) or 2 * sum(is_variable) >= len(is_variable)

    def _match(
        self, element: Element, match: _Match, blocks: list, matches: list
    ) -> None:
        nodes = self._children[id(match.node)]
        for child in element.children:
            if node := nodes.get(label_of(child)):
                if isinstance(child, Text):
                    blocks.append((child.text, node, element.label.tag))
                else:
                    self._match(
                        child, _Match(node, match, len(blocks)), blocks, matches
                    )
        match.stop = len(blocks)
        if match.stop > match.start and element.label.tag not in FLOW_TAGS:
            matches.append(match)

    def _rate(self, node: Wrapper) -> tuple[int, int, bool]:
        """Score a subtree and return `(variable_chars, static_chars, has_headline)`."""
        static_chars = node.pages * node.fixed_chars()
        variable_chars = max(node.chars - max(static_chars, node.linked), 0)
        flow_chars = 0
        prose_chars = variable_chars
        has_headline = has_direct_headline = node.label.tag == "h1"
        children = [
            child for child in node.children if not self._is_furniture(child, node)
        ]
        for child in children:
            child_variable, child_static, child_has_headline = self._rate(child)
            variable_chars = variable_chars + child_variable
            static_chars = static_chars + child_static
            prose_chars += self._varying_prose[id(child)]
            has_headline |= child_has_headline
            has_direct_headline |= (
                child.label.tag in ("h1", "header", "hgroup") and child_has_headline
            )
            is_paragraph = _repeats(child) and all(
                grandchild.label == TEXT for grandchild in child.children
            )
            flow_chars += (
                child_variable if child.label.tag in FLOW_TAGS or is_paragraph else 0
            )

        is_article = node.label.tag == "article" and (
            has_headline or not _repeats(node)
        )
        score = (variable_chars if is_article else flow_chars) / node.matches
        self._flows[id(node)] = score
        self._children[id(node)] = {child.label: child for child in children}
        self._ranks[id(node)] = (
            is_article and has_headline,
            score * (HEADLINE_BONUS if has_direct_headline or is_article else 1),
        )
        self._mostly_varies[id(node)] = variable_chars > static_chars
        self._varying_prose[id(node)] = 0 if node.label.tag in HEADINGS else prose_chars
        return variable_chars, static_chars, has_headline

    def _favour_headed_text(self) -> None:
        """Boost containers that start with the page's top-level heading or directly follow it."""
        ranked_nodes = [
            node for node in self._wrapper.nodes() if id(node) in self._ranks
        ]
        top_heading = min(
            {"h1", "h2"}.intersection(node.label.tag for node in ranked_nodes),
            default=None,
        )
        for parent in ranked_nodes:
            first_children = list(self._children[id(parent)].values())[:2]
            if (
                first_children
                and first_children[0].label.tag == top_heading
                and not _repeats(parent)
            ):
                for node in (parent, *first_children[1:]):
                    score, (is_titled_article, _) = (
                        self._flows[id(node)],
                        self._ranks[id(node)],
                    )
                    if score > TAGLINE_CHARS and not _may_be_lead(node):
                        self._ranks[id(node)] = (
                            is_titled_article,
                            score * LONE_HEADLINE_BONUS,
                        )

    def _is_furniture(self, node: Wrapper, parent: Wrapper) -> bool:
        if node.label == TEXT:
            is_prose = parent.label.tag == "p" or parent.label.tag in HEADINGS
            return not is_prose and node.linked >= MENU_LINK_SHARE * node.chars
        if not node.label.is_furniture:
            return False
        subtree = list(node.nodes())
        has_headline = any(
            descendant.label.tag in ("h1", "main") for descendant in subtree
        )
        is_large = (
            sum(descendant.chars for descendant in subtree)
            >= FRAME_SHARE * self._all_chars
        )
        return not (has_headline and is_large and node.label.tag != "header")


def _repeats(node: Wrapper) -> bool:
    return node.matches > node.pages


def _may_be_lead(node: Wrapper) -> bool:
    """Return whether `node` may be just an article intro: a heading and at most one text block."""
    num_blocks = sum(
        descendant.matches for descendant in node.nodes() if descendant.label == TEXT
    )
    starts_with_heading = any(
        child.label.tag in HEADINGS for child in node.children[:1]
    )
    return (
        starts_with_heading
        and num_blocks <= 2
        and node.label.tag not in ("article", "main")
    )


def _is_template_text(text: str, slot: Wrapper, tag: str) -> bool:
    return slot.always_holds(text) and tag != "h1"


def _find_headline(blocks: list, body: _Match) -> list:
    """Return the nearest variable headline before `body`, plus the lead if the two are siblings.

    Without an `<h1>`, fall back to a lower-level heading if it is the only block before `body` in
    their container.
    """
    for index in reversed(range(body.start)):
        text, slot, tag = blocks[index]
        if tag == "h1" and not slot.always_holds(text):
            return blocks[
                index : body.start if index >= body.parent.start else index + 1
            ]
    if (
        body.parent
        and body.parent.start == body.start - 1
        and body.node.label.tag != "article"
    ):
        text, slot, tag = blocks[body.start - 1]
        if tag in HEADINGS and not slot.always_holds(text):
            return [(text, slot, tag)]
    return []
