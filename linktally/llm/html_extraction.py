"""Extract the main text of web pages, removing boilerplate such as menus, adverts and comments.

Each page is parsed into a tree of block elements, with text runs as leaves. Gradient-boosted trees predict the log-odds
that each node contains main text, from its subtree's text density, tag and attribute tokens, depth and siblings.
Decoding then selects the most likely set of nodes, subject to every selected node having a selected parent.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, make_valid_utf8, xxhash64

from linktally.llm.page_layouts import LABEL_ATTRIBUTE, generate_labelled_pages
from linktally.llm.text_arrays import slice_batches, lengths_to_offsets
from linktally.operators.partitioning import ensure_min_partitions

TRAINING_PAGES = 1200
TREES = 120
TREE_DEPTH = 6
BINS = 32
LEARNING_RATE = 0.25
LEAF_PENALTY = 3.0
ROWS_PER_TREE = 6000

# HTML tag groups: void elements, elements whose content is not rendered as prose, and block-level elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SILENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
# Open blocks that a start tag implicitly closes, in addition to <p>, because their end tags are optional.
IMPLIED_ENDS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Cues by category, boilerplate first. A cue is a tag name or a token in an element's id, class, role or label.
FURNITURE_CUES = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip topnav",
    "header": "header masthead topbar logo hdr",
    "footer": "footer foot contentinfo copyright colophon legal ftr",
    "sidebar": "aside sidebar side complementary widget widgets rail related recommended popular trending teaser",
    "notice": "notice notification cookie cookies consent gdpr alert popup modal dialog overlay disclaimer paywall",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner promo promoted sponsor sponsored",
    "sharing": "share sharing social tags",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
}
OTHER_CUES = {
    "article": "article post story entry",
    "content": "content main body text",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl li dt dd",
    "table": "table tr td th",
    "insert": "blockquote pre figure figcaption",
}
CUE_BITS = {category: 1 << i for i, category in enumerate(FURNITURE_CUES | OTHER_CUES)}
BIT_OF_CUE = {
    cue: CUE_BITS[category]
    for category, cues in (FURNITURE_CUES | OTHER_CUES).items()
    for cue in cues.split()
}
FURNITURE = sum(CUE_BITS[category] for category in FURNITURE_CUES)
CONTENT = CUE_BITS["article"] | CUE_BITS["content"]
# Additional cue bits: a partial boilerplate name match, the <article> tag itself, and a comment section heading.
HINT, ARTICLE_TAG, COMMENTS_HEADING = (1 << len(CUE_BITS) + i for i in range(3))

# Names containing one of these tokens describe an element's state or topic, e.g. "has-comments" or "tag-search".
PROPERTY_WORDS = frozenset(
    "has no with without is enabled disabled category tag topic format type".split()
)
# Tokens that can accompany a cue without changing its meaning, e.g. "bar" in "cookie-bar".
LAYOUT_WORDS = frozenset(
    "area bar block bottom box buttons col column container content inner item items left links list main outer page "
    "panel post posts primary right secondary section site slot text thread top unit wrap wrapper".split()
)
COMMENTS_TITLE = re.compile(
    r"(\w+ )?(comments?|repl(y|ies)|responses)( ?\(?\d+\)?)?:?|leave a (comment|reply)"
    r"|\d+ (thoughts? on|responses? to) .*",
    re.IGNORECASE,
)

NAMING_ATTRIBUTES = ("id", "class", "role", "aria-label", "itemprop")
NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python refuses to parse integers with thousands of digits, and no valid code point has more than seven.
LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_name_cues(name: str) -> tuple[int, int]:
    """Return the cue bitmasks for a class name or id as ``(full matches, partial matches)``."""
    tokens = [token.lower() for token in NAME_TOKEN.findall(name)]
    cues = 0
    if PROPERTY_WORDS.isdisjoint(tokens):
        for token in tokens:
            cues |= BIT_OF_CUE.get(token, 0) & (FURNITURE | CONTENT)
    is_full_match = all(
        token in BIT_OF_CUE or token in LAYOUT_WORDS for token in tokens
    )
    return (cues, 0) if is_full_match else (cues & CONTENT, cues & FURNITURE)


class _OpenElement(NamedTuple):
    tag: str
    node: int  # Node index of the nearest block at or above this element.
    block_place: int  # Index of that block in the stack of open elements.
    inline_cues: (
        int  # Cue bitmask of the inline elements between that block and this element.
    )
    is_silent: bool
    is_main: bool


class PageForest(HTMLParser):
    """Block trees for a batch of pages. Nodes are indexed in document order, so each subtree is a contiguous range."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        super().__init__()
        # Per node: parent, cues, counts (characters, link characters, punctuation, inline tags, controls), label.
        self.nodes: list[list[int]] = []
        # Text segments per leaf, each with the node that controls its inclusion: the leaf or an inline child of it.
        self.texts: dict[int, list[tuple[int, str]]] = {}
        self.known_names: dict[str, tuple[int, int]] = {}
        self.roots: list[int] = []
        for page in pages:
            root = len(self.nodes)
            self.roots.append(root)
            self.nodes.append([root, 0, 0, 0, 0, 0, 0, 0])
            self.open = [_OpenElement("", root, 0, 0, False, False)]
            self.places = defaultdict(list)
            self.run = []
            self.link_characters = 0
            self.in_link = False
            # Append an empty comment to terminate any unclosed tag or comment, which would make parsing quadratic.
            self.feed(LONG_REFERENCE.sub(r"&#\1", page or "") + "<!---->")
            self.close()
            self._end_run()
            self.reset()

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused and accounts for a significant share of parsing time."""
        return end

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a browser does. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(start)

    def _add_text(
        self, parent: int, cues: int, text: str, link_characters: int, is_main: bool
    ) -> int:
        self.nodes.append(
            [
                parent,
                cues,
                len(text),
                link_characters,
                text.count(".") + text.count(","),
                0,
                0,
                is_main,
            ]
        )
        return len(self.nodes) - 1

    def _end_run(self) -> None:
        """Flush the text since the last block boundary to a leaf, with a child per segment with boilerplate cues."""
        if text_elements := [element for data, element in self.run if data.strip()]:
            block, cues = self.open[self.open[-1].block_place], -1
            for element in text_elements:
                cues &= element.inline_cues
            parts = groupby(
                self.run,
                lambda chunk: (
                    chunk[1].inline_cues & ~cues & FURNITURE,
                    chunk[1].is_main,
                ),
            )
            parts = [
                (*key, "".join(data for data, _ in chunks)) for key, chunks in parts
            ]
            text = " ".join(
                "".join(data for part_cues, _, data in parts if not part_cues).split()
            )
            cues |= BIT_OF_CUE.get(block.tag, 0) & ~(FURNITURE | CONTENT)
            if cues & CUE_BITS["heading"] and COMMENTS_TITLE.fullmatch(text):
                cues |= COMMENTS_HEADING
            leaf = self._add_text(
                block.node, cues, text, self.link_characters, block.is_main
            )
            self.texts[leaf] = [
                (
                    (
                        self._add_text(leaf, part_cues, data.strip(), 0, is_main)
                        if part_cues
                        else leaf
                    ),
                    data,
                )
                for part_cues, is_main, data in parts
            ]
        self.run, self.link_characters = [], 0

    def _cues_of(self, tag: str, attributes: list[tuple[str, str | None]]) -> int:
        """Return the cue bitmask for an element's tag and attributes."""
        cues = BIT_OF_CUE.get(tag, 0) if tag in BLOCK_TAGS else 0
        class_hints = 0
        all_hints = 0
        # In code, names like "comment" are only syntax highlighting. A heading's id is an anchor repeating its text.
        if tag not in BLOCK_TAGS and (self.places["pre"] or self.places["code"]):
            return 0
        is_heading = cues & (CUE_BITS["headline"] | CUE_BITS["heading"])
        for attribute, value in attributes:
            if (
                attribute in NAMING_ATTRIBUTES
                and value
                and not (is_heading and attribute == "id")
            ):
                for name in value.split() if attribute == "class" else [value]:
                    full, partial = self.known_names.get(
                        name
                    ) or self.known_names.setdefault(name, extract_name_cues(name))
                    cues |= full
                    class_hints = class_hints | partial * (attribute == "class")
                    all_hints = all_hints | partial
        # Treat partial class name matches as full matches unless the element has a content cue.
        cues |= class_hints * (not cues & CONTENT)
        return cues | HINT * bool(all_hints) | ARTICLE_TAG * (tag == "article")

    def _close_from(self, place: int) -> None:
        if self.run and place <= self.open[-1].block_place:
            self._end_run()
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]
        self.in_link = self.in_link and bool(self.places["a"])

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        cues = self._cues_of(tag, attributes)
        is_hidden = tag in SILENT_TAGS
        label = None
        for name, value in attributes:
            if name == "hidden" or name == "style" and HIDING_STYLE.search(value or ""):
                is_hidden = True
            elif name == LABEL_ATTRIBUTE:
                label = value == "yes"
            elif name == "href" and tag == "a":
                self.in_link = True
        if tag in ("html", "head", "body"):
            self.open[0] = self.open[0]._replace(is_main=bool(label))
            return

        if tag in BLOCK_TAGS:
            tags_to_close = ["p", *IMPLIED_ENDS.get(tag, "").split()]
            while (
                self.open[
                    idx := -1 if self.open[-1].is_silent else self.open[-1].block_place
                ].tag
                in tags_to_close
            ):
                self._close_from(idx % len(self.open))
        parent = self.open[-1]
        is_silent = parent.is_silent or is_hidden
        is_main = parent.is_main if label is None else label
        if tag in BLOCK_TAGS and not is_silent:
            if self.run:
                self._end_run()
            element = _OpenElement(
                tag, len(self.nodes), len(self.open), 0, False, is_main
            )
            self.nodes.append([parent.node, cues, 0, 0, 0, 0, 0, 0])
        else:
            element = _OpenElement(
                tag,
                parent.node,
                parent.block_place,
                parent.inline_cues | cues,
                is_silent,
                is_main,
            )
            self.nodes[parent.node][
                6 if tag in ("input", "button", "select", "textarea") else 5
            ] += 1
            if tag == "br":
                self.handle_data(" ")
        if tag not in VOID_TAGS:
            self.places[tag].append(len(self.open))
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a"
        if stack_indices := self.places.get(tag):
            # An inline end tag does not close blocks that were opened inside the element.
            if tag in BLOCK_TAGS or stack_indices[-1] > self.open[-1].block_place:
                self._close_from(stack_indices[-1])
        elif tag == "p" and not self.open[-1].is_silent:
            self._end_run()

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.is_silent:
            self.run.append((data, element))
            if self.in_link:
                self.link_characters += len(data.strip())

    def describe(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``(n_features, n_nodes)`` feature matrix and a mask of nodes containing labelled main text."""
        (
            parent,
            cues,
            characters,
            link_chars,
            punctuation,
            inline_tags,
            controls,
            is_main,
        ) = np.array(self.nodes).T
        node_ids = np.arange(len(parent))
        root = np.repeat(self.roots, np.diff([*self.roots, len(parent)]))

        parents, depth, inherited, ends = (
            parent.tolist(),
            [0] * len(parent),
            cues.tolist(),
            (node_ids + 1).tolist(),
        )
        for node, parent_id in enumerate(parents):
            depth[node], inherited[node] = (
                depth[parent_id] + 1,
                inherited[parent_id] | inherited[node],
            )
        for node, parent_id in zip(reversed(range(len(parents))), reversed(parents)):
            ends[parent_id] = max(ends[parent_id], ends[node])
        depth, inherited, ends = np.array(depth), np.array(inherited), np.array(ends)

        def sum_subtree(values: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(values)
            return prefix_sums[ends] - prefix_sums[:-1]

        def sum_preceding(values: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(values)
            return prefix_sums[:-1] - prefix_sums[root]

        def sum_children(values: np.ndarray) -> np.ndarray:
            return np.bincount(parent, values * (parent != node_ids), len(parent))

        def find_ancestor(mask: np.ndarray) -> np.ndarray:
            """Return each node's nearest ancestor (or itself) matching ``mask``, falling back to the page root."""
            ancestors = np.where(mask, node_ids, parent)
            while (ancestors != ancestors[ancestors]).any():
                ancestors = ancestors[ancestors]
            return ancestors

        def safe_divide(values: np.ndarray, totals: np.ndarray) -> np.ndarray:
            return values / np.maximum(totals, 1)

        def has_cue(category: str) -> np.ndarray:
            return cues & CUE_BITS[category] > 0

        text_length = sum_subtree(characters)
        runs = sum_subtree(characters > 0)
        non_link_chars = np.maximum(characters - link_chars, 0)
        prose = sum_subtree(non_link_chars)
        clean_prose = sum_subtree(non_link_chars * (inherited & FURNITURE == 0))
        headlines = sum_subtree(has_cue("headline"))
        articles = sum_subtree(has_cue("article") & (cues & FURNITURE == 0))
        clean_articles = sum_subtree(has_cue("article") & (inherited & FURNITURE == 0))
        subtree_features = [
            text_length,
            runs,
            safe_divide(text_length, runs),
            safe_divide(text_length, sum_subtree(inline_tags + 1)),
            safe_divide(text_length - prose, text_length),
            safe_divide(prose, prose[root]),
            safe_divide(clean_prose, clean_prose[root]),
            sum_subtree(controls),
            headlines,
        ]

        # The densest node has the most prose in its direct child paragraphs. It is usually the article body.
        direct_prose = sum_children(
            np.where(runs == 1, np.where(clean_prose[root] > 0, clean_prose, prose), 0)
        )
        max_prose = np.maximum.reduceat(direct_prose, self.roots)[
            np.searchsorted(self.roots, root)
        ]
        is_densest = direct_prose == max_prose
        boilerplate = find_ancestor(cues & FURNITURE > 0)
        content = find_ancestor((cues & CONTENT > 0) & (cues & FURNITURE == 0))
        container = find_ancestor(runs > 1)[parent]
        child_counts = sum_children(text_length > 0)
        hinted = find_ancestor(cues & HINT > 0)
        article_node = find_ancestor(cues & ARTICLE_TAG > 0)
        is_comments_heading = cues & COMMENTS_HEADING > 0
        in_comments = sum_preceding(is_comments_heading) + is_comments_heading > 0
        features = [
            *subtree_features,
            *(values[container] for values in subtree_features),
            *(has_cue(category) for category in OTHER_CUES),
            *(
                inherited & CUE_BITS[category] > 0
                for category in ("article", "content", "header", "comments", "table")
            ),
            inherited & FURNITURE > 0,
            cues[boilerplate]
            & FURNITURE
            & ~(CUE_BITS["header"] | CUE_BITS["sidebar"] | CUE_BITS["form"])
            > 0,
            (boilerplate != root)
            & (headlines[boilerplate] + articles[boilerplate] == 0),
            np.sign(content - boilerplate),
            safe_divide(prose[boilerplate], prose[root]),
            runs[boilerplate],
            safe_divide(clean_prose[content], clean_prose[root]),
            (clean_articles[root] > 0)
            & (clean_articles == 0)
            & (inherited & CUE_BITS["article"] == 0),
            articles,
            characters > 0,
            safe_divide(sum_subtree(punctuation), text_length),
            depth,
            runs[root],
            depth[find_ancestor(runs > 1)] - depth[find_ancestor(headlines > 0)],
            is_densest[find_ancestor(is_densest)],
            depth[find_ancestor(runs > 1)]
            - depth[find_ancestor(sum_subtree(is_densest) > 0)],
            sum_preceding(is_densest),
            sum_preceding(has_cue("headline") & (inherited & FURNITURE == 0)),
            safe_divide(sum_preceding(characters), text_length[root]),
            child_counts[container],
            safe_divide(sum_children(has_cue("paragraph")), child_counts)[container],
            safe_divide(text_length * child_counts[container], text_length[container]),
            safe_divide(direct_prose[container], max_prose),
            container == root,
            safe_divide(sum_subtree(characters * in_comments), text_length) > 0.9,
            inherited[parent[article_node]] & ARTICLE_TAG > 0,
            (hinted != root)
            & (headlines[hinted] + articles[hinted] == 0)
            & (sum_subtree(has_cue("heading"))[hinted] == 0),
            (hinted != root)
            & (inherited[hinted] & CONTENT == 0)
            & (headlines[hinted] + articles[hinted] == 0),
        ]
        return np.array(features, np.float32), sum_subtree(is_main) > 0

    def main_texts(self, log_odds: np.ndarray) -> list[str]:
        """Return each page's text from the highest-scoring node set in which every selected node's parent is selected.

        A bottom-up pass computes each node's gain as its log-odds plus its children's positive gains. A top-down pass
        selects a node if its gain is positive and its parent is selected.
        """
        parents = [node[0] for node in self.nodes]
        gains = log_odds.tolist()
        for node in reversed(range(len(parents))):
            if gains[node] > 0 and parents[node] != node:
                gains[parents[node]] += gains[node]
        is_selected = [gain > 0 for gain in gains]
        for node, parent in enumerate(parents):
            is_selected[node] = is_selected[node] and is_selected[parent]

        def get_text(leaf: int) -> str:
            return " ".join(
                "".join(
                    data if is_selected[node] else " "
                    for node, data in self.texts[leaf]
                ).split()
            )

        pages = (
            range(root, end) for root, end in pairwise([*self.roots, len(parents)])
        )
        blocks = (
            (
                get_text(node)
                for node in nodes
                if is_selected[node] and node in self.texts
            )
            for nodes in pages
        )
        return ["\n\n".join(filter(None, page_blocks)) for page_blocks in blocks]


@dataclass(frozen=True)
class BoostedTrees:
    """Oblivious (symmetric) trees: all nodes on a level share one split, so the outcomes form the leaf index bits."""

    questions: list[
        list[tuple[int, float]]
    ]  # The (feature, threshold) split for each tree and level.
    leaves: list[np.ndarray]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds for each column of ``features`` by summing the leaf values of all trees."""
        total = np.zeros(features.shape[1])
        for splits, values in zip(self.questions, self.leaves):
            leaf = np.zeros(features.shape[1], np.uint8)
            for feature, threshold in splits:
                leaf = 2 * leaf + (features[feature] > threshold)
            total += values.take(leaf)
        return total

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Fit by histogram-based Newton boosting on log loss. Each tree samples rows and half the features."""
        rng = np.random.default_rng(0)
        thresholds = np.quantile(
            features, np.arange(BINS - 1) / (BINS - 1), axis=1, method="lower"
        ).T
        bins = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(thresholds, features)
            ],
            np.uint8,
        )
        model = cls([], [])
        log_odds = np.zeros(len(labels))
        for _ in range(TREES):
            probability = 1 / (1 + np.exp(-log_odds))
            residual, hessian = labels - probability, probability * (1 - probability)
            # Sample rows in proportion to their absolute residual. Inverse probability weights keep the sums unbiased.
            sample_prob = np.minimum(
                ROWS_PER_TREE * np.abs(residual) / np.abs(residual).sum(), 1
            )
            rows = np.flatnonzero(rng.random(len(labels)) < sample_prob)
            feature_ids = rng.permutation(len(features))[: len(features) // 2]
            bin_ids = (
                bins[feature_ids][:, rows] + BINS * np.arange(len(feature_ids))[:, None]
            )
            weights = [
                np.tile(values[rows] / sample_prob[rows], len(feature_ids))
                for values in (residual, hessian)
            ]

            leaf, splits = np.zeros(len(labels), np.intp), []
            for level in range(TREE_DEPTH):
                shape = (2**level, len(feature_ids), BINS)
                hist_indices = (bin_ids + leaf[rows] * len(feature_ids) * BINS).ravel()
                left = np.array(
                    [
                        np.bincount(hist_indices, values, np.prod(shape))
                        for values in weights
                    ]
                )
                left = left.reshape(2, *shape).cumsum(axis=3)
                gain = sum(
                    side[0] ** 2 / (side[1] + LEAF_PENALTY)
                    for side in (left, left[..., -1:] - left)
                )
                best_idx, best_bin = divmod(gain.sum(axis=0)[:, :-1].argmax(), BINS - 1)
                splits.append(
                    (feature_ids[best_idx], thresholds[feature_ids[best_idx], best_bin])
                )
                leaf = 2 * leaf + (bins[feature_ids[best_idx]] > best_bin)

            residual_sums, hessian_sums = (
                np.bincount(leaf, values, 2**TREE_DEPTH)
                for values in (residual, hessian)
            )
            model.questions.append(splits)
            model.leaves.append(
                LEARNING_RATE * residual_sums / (hessian_sums + LEAF_PENALTY)
            )
            log_odds += model.leaves[-1][leaf]
        return model


def fit_extractor(
    labelled_df: DataFrame, max_pages: int = TRAINING_PAGES
) -> BoostedTrees:
    """Train the extractor on at most ``max_pages`` rows of labelled ``html``, sampled by hash.

    A block element with ``data-main-text="yes"`` is labelled as main text, except for descendants marked ``"no"``.
    """
    sample = (
        labelled_df.select("html").orderBy(xxhash64("html")).limit(max_pages).toArrow()
    )
    if not len(sample):
        raise ValueError("There are no labelled pages to learn from")
    return BoostedTrees.fit(*PageForest(sample["html"].to_pylist()).describe())


def extract_main_text(pages_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of the full ``html`` for each input row, without a shuffle.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks are
    separated by a blank line. Unclosed and unmatched tags are tolerated at any depth.

    Pages that are null, empty or have no main text yield an empty string. Null ids, null URLs and duplicate rows pass
    through, other columns are ignored, and empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html", max_bytes=1 << 20):
            forest = PageForest(batch["html"].to_pylist())
            features, _ = forest.describe()
            texts = pa.array(forest.main_texts(model.log_odds(features)), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages_df.select(
        col("page_id").cast("bigint"), "url", make_valid_utf8("html").alias("html")
    )
    return html_df.mapInArrow(
        extract_batches, "page_id bigint, url string, text string"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the built-in layouts and return each page's main text and its length."""
    model = fit_extractor(generate_labelled_pages(spark, TRAINING_PAGES))
    pages_df = ensure_min_partitions(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return extract_main_text(pages_df, model).withColumn(
        "n_chars", length("text").cast("bigint")
    )
