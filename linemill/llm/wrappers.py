"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), a wrapper is initialized from one page and
aligned with successive token streams. Text mismatches become slots, and elements present on only
one side become optional. When a stream returns to an element that is already aligned, the range
in between becomes a repeated group.

Labels are unique among a node's children, so alignment never backtracks. Two wrappers are aligned
the same way as a wrapper and a page, and slot statistics do not depend on the alignment order.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import xxhash

from linemill.llm.html_tokens import Element, Label, Text

TEXT = Label("#text")
# Texts up to this length are stored verbatim, since hashing them would not save space.
DIGEST_CHARS = 32


@dataclass(slots=True)
class Wrapper:
    """An element or text slot in the expression tree, with its match statistics.

    `loops` holds the repeated groups as inclusive index ranges into `children`. `fixed` holds the
    fingerprints of the texts that appeared in a slot on every one of its `pages`.
    """

    label: Label
    children: list["Wrapper"] = field(default_factory=list)
    loops: list[tuple[int, int]] = field(default_factory=list)
    optional: bool = False
    pages: int = 1
    matches: int = 1
    chars: int = 0
    linked: int = 0
    fixed: set[str] = field(default_factory=set)

    @staticmethod
    def of_page(page: Element) -> "Wrapper":
        """Build a wrapper from a single page, collapsing repeated elements into groups."""
        return _generalize(page.label, [page])

    def align(self, sample: "Wrapper") -> None:
        """Generalize this wrapper to also match all pages of `sample`, which must not be reused."""
        self.pages += sample.pages
        self.matches += sample.matches
        self.chars += sample.chars
        self.linked += sample.linked
        self.optional |= sample.optional
        self.fixed &= sample.fixed

        base_labels = _get_child_labels(self)
        sample_labels = _get_child_labels(sample)
        children_by_label = dict(zip(base_labels, self.children))
        for child in sample.children:
            if child.label in children_by_label:
                children_by_label[child.label].align(child)
            else:
                children_by_label[child.label] = child
        if base_labels != sample_labels or self.loops != sample.loops:
            merged_labels, self.loops = _align_labels(
                base_labels, self.loops, sample_labels, sample.loops
            )
            self.children = [children_by_label[label] for label in merged_labels]
            for label in set(base_labels) ^ set(sample_labels):
                children_by_label[label].optional = True

    def nodes(self) -> Iterator["Wrapper"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.nodes()

    def always_holds(self, text: str) -> bool:
        """Return whether `text` is one of this slot's fixed texts."""
        return bool(self.fixed) and _fingerprint(text) in self.fixed

    def fixed_chars(self) -> int:
        """Return the total length of this slot's fixed texts."""
        return sum(
            int(fingerprint[DIGEST_CHARS:] or len(fingerprint))
            for fingerprint in self.fixed
        )

    def shares_slot(self, other: "Wrapper") -> bool:
        """Return whether both wrappers have a text slot at the same path."""
        children_by_label = {child.label: child for child in self.children}
        return self.label == TEXT or any(
            children_by_label[child.label].shares_slot(child)
            for child in other.children
            if child.label in children_by_label
        )

    def expression(self) -> str:
        """Render the wrapper as a regular expression over tags, with `#text` for each slot."""
        if self.label == TEXT:
            return TEXT.tag
        grouped_indices = {
            i
            for first, last in self.loops
            if first < last
            for i in range(first, last + 1)
        }
        parts = [
            (
                f"({child.expression()})?"
                if child.optional or i in grouped_indices
                else child.expression()
            )
            for i, child in enumerate(self.children)
        ]
        for first, last in self.loops:
            parts[first] = f"({parts[first]}"
            parts[last] += ")+"
        return f"<{self.label.tag}{self.label.name}>{''.join(parts)}</{self.label.tag}>"

    def to_json(self) -> str:
        return json.dumps(self._as_lists(), ensure_ascii=False, separators=(",", ":"))

    @staticmethod
    def from_json(source: str) -> "Wrapper":
        return Wrapper._from_lists(*json.loads(source))

    def _as_lists(self) -> list:
        children = [child._as_lists() for child in self.children]
        stats = [self.optional, self.pages, self.matches, self.chars, self.linked]
        return [self.label, children, self.loops, stats, sorted(self.fixed)]

    @staticmethod
    def _from_lists(label, children, loops, stats, fixed) -> "Wrapper":
        children = [Wrapper._from_lists(*child) for child in children]
        return Wrapper(
            Label(*label), children, list(map(tuple, loops)), *stats, set(fixed)
        )


def label_of(token: Element | Text) -> Label:
    return TEXT if isinstance(token, Text) else token.label


def _fingerprint(text: str) -> str:
    """Return a short text unchanged, or a long text's digest followed by its length."""
    if len(text) <= DIGEST_CHARS:
        return text
    return f"{xxhash.xxh3_128_hexdigest(text.encode())}{len(text)}"


def _get_child_labels(wrapper: Wrapper) -> list[Label]:
    return [child.label for child in wrapper.children]


def _generalize(label: Label, instances: list) -> Wrapper:
    """Align all occurrences of one element or text within a page."""
    node = Wrapper(label, matches=len(instances))
    if label == TEXT:
        texts, linked = zip(*instances)
        node.chars, node.linked = sum(map(len, texts)), sum(linked)
        node.fixed = set(map(_fingerprint, texts))
        return node

    children_by_label: dict[Label, list] = {}
    streams: dict[tuple, None] = {}
    for element in instances:
        stream = tuple(map(label_of, element.children))
        streams[stream] = None
        for child_label, child in zip(stream, element.children):
            children_by_label.setdefault(child_label, []).append(child)
    positions = {child_label: i for i, child_label in enumerate(children_by_label)}
    node.loops = _merge_loops(
        [
            loop
            for stream in streams
            for loop in _find_backward_ranges(stream, positions)
        ]
    )
    required_labels = set(children_by_label).intersection(*streams)
    for child_label, children in children_by_label.items():
        node.children.append(child := _generalize(child_label, children))
        child.optional = child_label not in required_labels
    return node


def _align_labels(
    base_labels: list[Label],
    base_loops: list,
    sample_labels: list[Label],
    sample_loops: list,
):
    """Return the merged label sequence and the repeated groups needed to match both inputs."""
    known_labels = set(base_labels)
    insertions = {}
    anchor = None
    for label in sample_labels:
        if label in known_labels:
            anchor = label
        else:
            insertions.setdefault(anchor, []).append(label)
    merged_labels = insertions.get(None, []) + [
        label
        for base_label in base_labels
        for label in (base_label, *insertions.get(base_label, ()))
    ]
    positions = {label: i for i, label in enumerate(merged_labels)}
    loops = _find_backward_ranges(sample_labels, positions)
    for labels, groups in ((base_labels, base_loops), (sample_labels, sample_loops)):
        for first, last in groups:
            group_positions = [positions[label] for label in labels[first : last + 1]]
            loops.append((min(group_positions), max(group_positions)))
    return merged_labels, _merge_loops(loops)


def _find_backward_ranges(stream, positions: dict[Label, int]) -> list[tuple[int, int]]:
    """Return the index ranges where a stream repeats a label or jumps back to an earlier one."""
    transitions = pairwise(map(positions.get, stream))
    return [
        (current, previous) for previous, current in transitions if current <= previous
    ]


def _merge_loops(loops: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for first, last in sorted(set(loops)):
        if merged and first <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(last, merged[-1][1])
        else:
            merged.append((first, last))
    return merged
