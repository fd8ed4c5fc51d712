"""Extract articles by wrapper induction: infer the template shared by a few dozen pages of a host."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import islice
from math import isqrt

import numpy as np

from tickbell.llm.page_tree import HEADLINE, TEXT, Node, parse_page

# A page contributes to text frequencies only if more than this fraction of its text is new, so that
# duplicates of an article do not make it look like boilerplate. A block with the same prefix or
# suffix as an earlier block is treated as a near-duplicate.
_LEAST_NEW_SHARE, _BLOCK_END_CHARS = 0.1, 24
# A slot is boilerplate if more than this fraction of its texts recur. In a variable slot, or inside
# <article>, a text is boilerplate only if it appears on nearly all pages, and on at least five.
_CONSTANT_SLOT_SHARE = 0.95
_CONSTANT_TEXT_SHARE = 0.8
_CONSTANT_TEXT_PAGES = 5
# The minimum fraction of an element's variable text that a child needs to be selected as the
# article, and the lower threshold for a child that contains the headline.
_DOMINANT_SHARE, _HEADLINED_SHARE = 0.6, 0.25
# This only limits memory use: evicted scores are recomputed.
_MAX_CACHED_SCORES = 1 << 18
_REPEATABLE_TAGS = {TEXT, "li", "tr", "section", "blockquote"}
_LANDMARK_TAGS = {"article", "main"}

# The structure of a subtree without its text: tag, class names and child shape ids.
_Shape = tuple[str, frozenset[str], tuple[int, ...]]


@dataclass(eq=False)
class _TemplateSlot:
    """A template node that tracks the texts seen at its position and the page count of each."""

    tag: str
    names: frozenset[str]
    in_article: bool = False
    shape: int = -1
    children: list[_TemplateSlot] = field(default_factory=list)
    texts: Counter[str] = field(default_factory=Counter)
    chars: int = 0
    link_chars: int = 0


def extract_articles(pages: Sequence[str]) -> list[str]:
    """Extract the main text of each page, with one block per line."""
    parsed = [parse_page(html) for html in pages]
    wrapper = _Wrapper([tree for tree, _ in parsed])
    return [
        "\n".join(block.text for block in wrapper.article(*page)) for page in parsed
    ]


class _Wrapper:
    """A template merged from a group of pages, used to separate content from boilerplate."""

    def __init__(self, trees: Sequence[Node]) -> None:
        self._slot_of: dict[Node, _TemplateSlot] = {}
        template = _TemplateSlot("body", frozenset())
        matcher = _TreeMatcher()
        for tree in trees:
            self._merge(template, tree, matcher)
        self._n_witnesses = self._count_texts(trees)
        self._varying = self._varying_blocks()
        shares: dict[_TemplateSlot, list[float]] = defaultdict(list)
        for tree in trees:
            chars_by_slot: Counter[_TemplateSlot] = Counter()
            total = self._weigh(tree, chars_by_slot)
            for slot, count in chars_by_slot.items():
                shares[slot].append(count / max(total, 1))
        self._weight = {
            slot: sum(values) / len(values) for slot, values in shares.items()
        }

    def article(self, tree: Node, title: str) -> list[Node]:
        """Return the content blocks of the element that holds most of this template's content."""
        container = tree
        while container.tag != "article" and (
            child := self._dominant_child(container, container is tree)
        ):
            container = child
        blocks = [block for block in container.blocks() if block in self._varying]
        if blocks and all(block.tag != HEADLINE for block in blocks):
            all_blocks = tree.blocks()
            for block in reversed(all_blocks[: all_blocks.index(blocks[0])]):
                is_reliable = self._n_witnesses > 1 or title.startswith(block.text)
                if block.tag == HEADLINE and block in self._varying and is_reliable:
                    return [block, *blocks]
        return blocks

    def _merge(self, slot: _TemplateSlot, node: Node, matcher: _TreeMatcher) -> None:
        """Map ``node`` and its descendants to template slots, adding slots for unmatched nodes."""
        self._slot_of[node] = slot
        runs = _group_repeated_siblings(node.children)
        slot_shapes = [child.shape for child in slot.children]
        matches = (
            matcher.align(slot_shapes, list(map(matcher.run_shape, runs)))
            if runs
            else []
        )
        position = 0
        for run, match in zip(runs, matches):
            if match is None:
                new_slot = _TemplateSlot(
                    run[0].tag, run[0].names, slot.in_article or slot.tag == "article"
                )
                slot.children.insert(position, new_slot)
            else:
                position = match + len(slot.children) - len(slot_shapes)
            for child in run:
                self._merge(slot.children[position], child, matcher)
            position += 1
        slot.shape = matcher.shape(
            slot.tag, slot.names, (child.shape for child in slot.children)
        )

    def _count_texts(self, trees: Sequence[Node]) -> int:
        """Record text frequencies from non-duplicate pages and return the number of such pages."""
        seen: set[str] = set()
        n_distinct_pages = 0
        for tree in trees:
            blocks = tree.blocks()
            non_link_chars = {
                block.text: len(block.text) - block.link_chars for block in blocks
            }
            affixes = {
                text: (text[:_BLOCK_END_CHARS], text[-_BLOCK_END_CHARS:])
                for text in non_link_chars
            }
            new_chars = sum(
                chars
                for text, chars in non_link_chars.items()
                if seen.isdisjoint(affixes[text])
            )
            seen.update(*affixes.values())
            for block in blocks:
                self._slot_of[block].chars += len(block.text)
                self._slot_of[block].link_chars += block.link_chars
            if new_chars > _LEAST_NEW_SHARE * sum(non_link_chars.values()):
                n_distinct_pages += 1
                for slot, text in {
                    (self._slot_of[block], block.text) for block in blocks
                }:
                    slot.texts[text] += 1
        return n_distinct_pages

    def _varying_blocks(self) -> set[Node]:
        """Return the blocks that are neither boilerplate nor in a slot with high link density."""

        def is_boilerplate(slot: _TemplateSlot) -> bool:
            if slot.link_chars > (0.9 if slot.in_article else 0.5) * slot.chars:
                return slot.tag != HEADLINE or slot.texts.total() > len(slot.texts)
            n_recurring = sum(count for count in slot.texts.values() if count > 1)
            return (
                not slot.in_article
                and n_recurring > _CONSTANT_SLOT_SHARE * slot.texts.total()
            )

        boilerplate_slots = set(filter(is_boilerplate, set(self._slot_of.values())))
        page_threshold = max(
            _CONSTANT_TEXT_PAGES, _CONSTANT_TEXT_SHARE * self._n_witnesses
        )
        return {
            node
            for node, slot in self._slot_of.items()
            if node.text
            and slot not in boilerplate_slots
            and slot.texts[node.text] < page_threshold
        }

    def _weigh(self, node: Node, chars_by_slot: Counter[_TemplateSlot]) -> int:
        """Add each subtree's variable text length to its slot and return the total for ``node``."""
        node_chars = len(node.text) if node in self._varying else 0
        total = node_chars + sum(
            self._weigh(child, chars_by_slot) for child in node.children
        )
        chars_by_slot[self._slot_of[node]] += total
        return total

    def _dominant_child(self, node: Node, is_root: bool) -> Node | None:
        """Return the child containing the whole article, or None if ``node`` is the article."""
        slot_counts = Counter(self._slot_of[child] for child in node.children)
        total = sum(self._weight[slot] for slot in slot_counts)
        shares = {
            child: self._weight[slot] / total
            for child in node.children
            if self._weight[slot := self._slot_of[child]]
            and child.children
            and slot_counts[slot] == 1
        }
        ranked = sorted(shares, key=shares.get, reverse=True)
        for child in ranked:
            has_landmark = any(
                descendant.tag in _LANDMARK_TAGS for descendant in child.walk()
            )
            if has_landmark and (
                shares[child] >= _HEADLINED_SHARE or self._has_headline(child)
            ):
                return child
        for child in ranked:
            if shares[child] >= _HEADLINED_SHARE and child.tag != "section":
                if self._has_headline(child) and len(child.blocks()) > 1:
                    return child
        has_direct_content = any(
            child in self._varying or child.tag == "section" for child in node.children
        )
        if ranked and shares[ranked[0]] >= (
            _DOMINANT_SHARE if is_root or not has_direct_content else 1
        ):
            return ranked[0]
        return None

    def _has_headline(self, node: Node) -> bool:
        return any(
            block.tag == HEADLINE and block in self._varying for block in node.blocks()
        )


def _group_repeated_siblings(children: list[Node]) -> list[list[Node]]:
    """Group adjacent siblings that are items of the same list into runs that share a slot."""
    runs: list[list[Node]] = []
    for child in children:
        matches_previous = runs and (runs[-1][0].tag, runs[-1][0].names) == (
            child.tag,
            child.names,
        )
        if matches_previous and (child.names or child.tag in _REPEATABLE_TAGS):
            runs[-1].append(child)
        else:
            runs.append([child])
    return runs


class _TreeMatcher:
    """Simple tree matching (Yang, 1991). Subtrees with equal shapes share an id and a score."""

    def __init__(self) -> None:
        self._shapes: list[_Shape] = []
        self._numbers: dict[_Shape, int] = {}
        self._of_node: dict[Node, int] = {}
        self._scores: dict[tuple[int, int], int] = {}

    def shape(
        self, tag: str, classes: frozenset[str], child_shapes: Iterable[int]
    ) -> int:
        """Return the shape id of an element, assigning a new id if the shape is unseen."""
        shape = (tag, classes, tuple(child_shapes))
        if shape not in self._numbers:
            self._numbers[shape] = len(self._shapes)
            self._shapes.append(shape)
        return self._numbers[shape]

    def run_shape(self, run: list[Node]) -> int:
        """Return the shape id of a run, which is that of its first node."""
        if (node := run[0]) not in self._of_node:
            child_shapes = [
                self.run_shape(child_run)
                for child_run in _group_repeated_siblings(node.children)
            ]
            self._of_node[node] = self.shape(node.tag, node.names, child_shapes)
        return self._of_node[node]

    def align(self, slots: Sequence[int], runs: Sequence[int]) -> list[int | None]:
        """Return each run's slot index in the best order-preserving alignment (None if unmatched).

        Only the first row of each strip of the dynamic programming (DP) table is checkpointed.
        Strips are recomputed during traceback, so memory grows with the square root of the number
        of slots.
        """
        strip_height = isqrt(len(slots)) + 1
        checkpoints = list(islice(self._rows(slots, runs), 0, len(slots), strip_height))
        matches: list[int | None] = [None] * len(runs)
        i, j = len(slots), len(runs)
        while i and j:
            start = (len(checkpoints) - 1) * strip_height
            table = dict(
                enumerate(self._rows(slots[start:i], runs, checkpoints.pop()), start)
            )
            while i > start and j:
                if table[i][j] == table[i - 1][j]:
                    i -= 1
                elif table[i][j] == table[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    matches[j] = i
        return matches

    def _rows(
        self,
        slots: Sequence[int],
        runs: Sequence[int],
        initial_row: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Yield DP rows: the best score of each ``slots`` prefix against each ``runs`` prefix."""
        shape_to_code: dict[int, int] = {}
        codes = np.array(
            [shape_to_code.setdefault(run, len(shape_to_code)) for run in runs], np.intp
        )
        yield (
            row := (
                np.zeros(len(runs) + 1, np.int32)
                if initial_row is None
                else initial_row
            )
        )
        for slot in slots:
            scores = np.array(
                [self._score(slot, shape) for shape in shape_to_code], np.int32
            )
            prev_row, row = row, row.copy()
            np.maximum.accumulate(
                np.maximum(prev_row[1:], prev_row[:-1] + scores[codes]), out=row[1:]
            )
            yield row

    def _score(self, slot: int, run: int) -> int:
        """Score two subtrees by their matching node count, with a bonus for equal class names."""
        (slot_tag, slot_classes, slots), (run_tag, run_classes, runs) = (
            self._shapes[slot],
            self._shapes[run],
        )
        if slot_tag != run_tag:
            return 0
        child_score = self._scores.get((slot, run)) if slots and runs else 0
        if child_score is None:
            if len(self._scores) >= _MAX_CACHED_SCORES:
                self._scores.clear()
            child_score = self._scores[slot, run] = int(
                max(row[-1] for row in self._rows(slots, runs))
            )
        return (
            1 + child_score + (slot_classes == run_classes) * (8 if run_classes else 1)
        )
