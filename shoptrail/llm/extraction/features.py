"""Compute markup, text density, sibling and position features for each block of a page."""

import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from shoptrail.llm.extraction.dom import HEADINGS, TEXT_RUN, Block

# Keywords commonly found in the tags, classes, ids and roles of each region type.
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert aside banner bottom breadcrumb "
    "breadcrumbs byline colophon complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer foot footer form gdpr header legal login masthead menu meta modal nav navbar "
    "navigation newsletter notice overlay pager pagination popular popup promo rail recommended "
    "related search share sharing side sidebar signup social sponsor sponsored subscribe tags "
    "teaser toolbar topbar trending widget".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus feedback replies reply respond "
    "responses".split()
)
_TAG_GROUPS = (
    {"article"},
    {"main"},
    {"section"},
    {"header"},
    {"form", "fieldset"},
    {"h1"},
    HEADINGS,
    {"p"},
    {"ul", "ol", "dl", "li", "dd", "dt"},
    {"table", "tr", "td", "th", "caption"},
    {"blockquote", "pre", "figure", "figcaption"},
    {TEXT_RUN},
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar describe a block's state or topic, not its role.
_MODIFIER = re.compile(
    r"(?<![\w-])(?:(?:category|has|is|no|tag|with)[-_]\S*|[\w-]*[-_](?:closed|enabled|open)\b)"
)


class MarkupFeatures(NamedTuple):
    """Features derived from a block's tag and attribute tokens."""

    is_content: bool
    is_furniture: bool
    is_comment: bool
    kind: frozenset[str]
    tag_groups: tuple[bool, ...]


@lru_cache(maxsize=2**14)
def _extract_markup_features(tag: str, names: str) -> MarkupFeatures:
    parts = _NAME_PART.findall(f"{tag} {_MODIFIER.sub('', names)}")
    tokens = frozenset(part.lower() for part in parts)
    flags = [
        bool(tokens & keywords)
        for keywords in (_CONTENT_WORDS, _BOILERPLATE_WORDS, _COMMENT_WORDS)
    ]
    return MarkupFeatures(*flags, tokens, tuple(tag in group for group in _TAG_GROUPS))


class BlockTree:
    """The blocks of one page, with statistics aggregated over their subtrees and ancestors."""

    def __init__(self, blocks: list[Block]):
        self.blocks = blocks
        self.markup = [
            _extract_markup_features(block.tag, block.names) for block in blocks
        ]
        self._mark_nested_articles()
        self._sum_subtrees()
        self._sum_ancestors()

    def _mark_nested_articles(self) -> None:
        # Following the HTML standard, treat a nested <article> as a comment on the outer one.
        self.articles = [0]
        for idx, block in enumerate(self.blocks[1:], start=1):
            self.articles.append(self.articles[block.parent] + (block.tag == "article"))
            if block.tag == "article" and self.articles[idx] > 1:
                self.markup[idx] = self.markup[idx]._replace(is_comment=True)

    def _sum_subtrees(self) -> None:
        blocks = self.blocks
        self.chars = [len(block.text) for block in blocks]
        self.link_chars = [block.link_chars for block in blocks]
        self.stops = [block.text.count(".") + block.text.count(",") for block in blocks]
        self.tags = [block.inline_tags + 1 for block in blocks]
        self.leaves = [int(bool(block.text)) for block in blocks]
        self.children = [0] * len(blocks)
        # Prose score: non-link characters in a block's children, plus half those in grandchildren.
        self.prose = [0.0] * len(blocks)
        for idx in range(len(blocks) - 1, 0, -1):
            parent = blocks[idx].parent
            for totals in (
                self.chars,
                self.link_chars,
                self.stops,
                self.tags,
                self.leaves,
            ):
                totals[parent] += totals[idx]
            self.children[parent] += 1
            non_link_chars = len(blocks[idx].text) - blocks[idx].link_chars
            if non_link_chars and not self.is_marked(idx):
                self.prose[parent] += non_link_chars
                self.prose[blocks[parent].parent] += (
                    non_link_chars / 2 if self._passes_up(parent) else 0
                )

    def _passes_up(self, idx: int) -> bool:
        return idx > 0 and not self.is_marked(idx)

    def _sum_ancestors(self) -> None:
        self.depth, self.marks, self.comment_marks, self.content_marks = (
            [0],
            [0],
            [0],
            [0],
        )
        for idx in range(1, len(self.blocks)):
            parent = self.blocks[idx].parent
            markup = self.markup[idx]
            # A wrapper around a single block adds no depth.
            self.depth.append(self.depth[parent] + (self.children[parent] > 1))
            self.marks.append(self.marks[parent] + self.is_marked(idx))
            self.comment_marks.append(self.comment_marks[parent] + markup.is_comment)
            self.content_marks.append(self.content_marks[parent] + markup.is_content)

    def is_marked(self, idx: int) -> bool:
        """Return whether the block's markup identifies it as boilerplate or a comment."""
        return self.markup[idx].is_furniture or self.markup[idx].is_comment

    def title(self) -> int:
        """Return the index of the heading most likely to be the article title, or 0 if none."""

        def rank_heading(idx: int) -> tuple:
            block = self.blocks[idx]
            has_non_link_text = block.link_chars < len(block.text)
            in_content = self.content_marks[idx] > 0
            is_main_h1 = block.tag == "h1" and (in_content or not self.marks[idx])
            return (
                is_main_h1,
                -self.marks[idx],
                in_content,
                has_non_link_text,
                self.prose[block.parent],
            )

        headings = [
            idx for idx, block in enumerate(self.blocks) if block.tag in ("h1", "h2")
        ]
        return max(headings, key=rank_heading, default=0)

    def story(self, title: int) -> int:
        """Return the index of the article container, or 0 if none is found.

        This is the title's nearest ancestor that is an ``<article>``, or that has substantial
        other text and is not marked as boilerplate (such as a header) or a comment.
        """
        idx = self.blocks[title].parent
        while idx and self.blocks[idx].tag != "article":
            if self.chars[idx] > 2 * self.chars[title] + 60 and not self.is_marked(idx):
                break
            idx = self.blocks[idx].parent
        return idx

    def core(self, container: int) -> int:
        """Return the index of the core content block, which has the highest weighted prose score.

        The weights favour blocks inside the article container or content markup, and penalise
        boilerplate and comments.
        """
        container_lcas = self.meeting_points(container)

        def score_block(idx: int) -> float:
            boost = 2 * (self.content_marks[idx] > 0) + (
                container > 0 and container_lcas[idx] == container
            )
            return self.prose[idx] * 3.0 ** (boost - 4 * self.marks[idx])

        return max(range(len(self.blocks)), key=score_block)

    def meeting_points(self, target: int) -> list[int]:
        """Return the lowest common ancestor (LCA) of each block and ``target``."""
        ancestors = {target}
        while target:
            target = self.blocks[target].parent
            ancestors.add(target)
        lcas = []
        for idx, block in enumerate(self.blocks):
            lcas.append(idx if idx in ancestors else lcas[block.parent])
        return lcas


def block_features(blocks: list[Block]) -> np.ndarray:
    """Return a feature matrix with one row per block."""
    tree = BlockTree(blocks)
    title = tree.title()
    container = tree.story(title)
    core = tree.core(container)
    container_lcas = tree.meeting_points(container)
    core_lcas = tree.meeting_points(core)
    markup_counts = Counter(
        (block.parent, markup.kind) for block, markup in zip(blocks, tree.markup)
    )
    chars = tree.chars
    link_chars = tree.link_chars
    depth = tree.depth
    max_prose = max(tree.prose) + 1

    # Comments and teasers are repeated records: siblings with the same markup and several children.
    group_sizes = [
        markup_counts[block.parent, markup.kind]
        for block, markup in zip(blocks, tree.markup)
    ]
    is_record = [
        size > 1 and num_children > 1
        for size, num_children in zip(group_sizes, tree.children)
    ]
    descendant_records = [0] * len(blocks)
    height = [0] * len(blocks)
    for idx in range(len(blocks) - 1, 0, -1):
        parent = blocks[idx].parent
        descendant_records[parent] += descendant_records[idx] + is_record[idx]
        height[parent] = max(height[parent], height[idx] + depth[idx] - depth[parent])

    rows, branches, record_depth = [], [], []
    for idx, (block, markup) in enumerate(zip(blocks, tree.markup)):
        parent, lca = block.parent, core_lcas[idx]
        # The branch is the highest ancestor that does not contain the core content block.
        branch = idx if idx == lca or parent == lca else branches[parent]
        branches.append(branch)
        record_depth.append(0 if idx == lca else record_depth[parent] + is_record[idx])
        markup_features = (
            *markup[:3],
            *markup.tag_groups,
            len(markup.kind),
            tree.marks[idx],
            tree.marks[idx] - tree.marks[lca],
            tree.comment_marks[idx] - tree.comment_marks[lca],
            tree.content_marks[idx],
            tree.articles[idx],
        )
        density_features = (
            chars[idx],
            tree.leaves[idx],
            chars[idx] / tree.tags[idx],
            link_chars[idx] / (chars[idx] + 1),
            tree.stops[idx] / (chars[idx] + 1),
            chars[idx] / (chars[0] + 1),
            max(tree.prose[idx], tree.prose[parent]) / max_prose,
            link_chars[branch] / (chars[branch] + 1),
            chars[branch] / (tree.leaves[branch] + 1),
        )
        sibling_features = (
            tree.children[parent],
            group_sizes[idx],
            record_depth[idx],
            descendant_records[branch],
            height[branch],
            tree.markup[branch].kind == tree.markup[core].kind,
            chars[idx] / (chars[parent] + 1),
            chars[parent] / (tree.children[parent] + 1),
            link_chars[parent] / (chars[parent] + 1),
        )
        position_features = (
            depth[idx],
            idx == lca,
            depth[core] - depth[lca],
            depth[idx] - depth[lca],
            idx > core,
            blocks[branch].tag == "div",
            blocks[parent].tag == "div",
            depth[container] - depth[container_lcas[idx]],
            idx in (title, blocks[title].parent),
            idx > title,
            blocks[title].tag == "h1",
        )
        rows.append(
            markup_features + density_features + sibling_features + position_features
        )
    return np.array(rows, np.float64)
