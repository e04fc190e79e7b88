"""Fold elements that occur on few of a site's pages to keep its wrapper small.

A *path* is a hash of the labels from the page root down to an element.
"""

from collections.abc import Iterator

import xxhash

from linemill.llm.html_tokens import Element, Label, Text

# No real element has this name, so a folded group only contributes to its ancestors' counts.
FOLDED_TAG = "*"


def names_of(element: Element) -> Iterator[str]:
    """Yield the names of an element and its descendants."""
    yield element.label.name
    for child in element.children:
        if isinstance(child, Element):
            yield from names_of(child)


def paths_of(element: Element, above: str = "") -> Iterator[str]:
    """Yield the paths of an element and its descendants. Parent paths sort before child paths."""
    yield (path := _path_key(above, element.label))
    for child in element.children:
        if isinstance(child, Element):
            yield from paths_of(child, path)


def fold_rare_elements(
    node: Element | Text, common_paths: frozenset[str], above: str = ""
) -> Element | Text:
    """Flatten and relabel the elements not in `common_paths` so that they align as one group."""
    if isinstance(node, Text):
        return node
    if (path := _path_key(above, node.label)) in common_paths:
        return Element(
            node.label,
            [fold_rare_elements(child, common_paths, path) for child in node.children],
        )
    return Element(
        node.label._replace(name=FOLDED_TAG), list(_flatten_text_blocks(node))
    )


def _path_key(above: str, label: Label) -> str:
    depth = int(above[:2] or 0) + 1
    return f"{depth:02}{xxhash.xxh3_64_hexdigest(ascii((above, *label)).encode())}"


def _flatten_text_blocks(
    element: Element, in_boilerplate: bool = False
) -> Iterator[Element]:
    """Yield each descendant text block wrapped in an `h1` or `p` element."""
    label = Label("h1" if element.label.tag == "h1" else "p", "", in_boilerplate)
    for child in element.children:
        if isinstance(child, Text):
            yield Element(label, [child])
        else:
            yield from _flatten_text_blocks(
                child, in_boilerplate or child.label.is_furniture
            )
