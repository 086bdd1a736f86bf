"""Per-node markup, text and position features for the content extraction model."""

import re
import zlib
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from skytally.llm.arrays import sizes_to_offsets
from skytally.llm.html_tree import BLOCK_TAGS, TEXT, Page
from skytally.llm.tree_field import BOILERPLATE, CONTENT, WRAPPER, Forest

# Keywords commonly used in classes, ids and roles to identify the parts of a page.
PART_NAMES = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising promo promoted "
    "promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall "
    "popup",
    "form": "form login newsletter search signup subscribe subscription",
    "links": "more popular recommended related share sharing social tags teaser trending",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip toc "
    "toolbar topnav",
    "sidebar": "aside complementary rail side sidebar widget",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "byline": "author bio byline date dateline meta timestamp",
    "header": "banner brand head header logo masthead top topbar",
}
ARTICLE_NAMES = "article body content entry main post prose story text".split()

_PART_INDEX_BY_WORD = {
    word: part
    for part, words in enumerate(PART_NAMES.values(), start=1)
    for word in words.split()
}
_MENU = _PART_INDEX_BY_WORD["menu"]
_HEADER = _PART_INDEX_BY_WORD["header"]
_TAG_INDEX = {tag: index for index, tag in enumerate([TEXT, "body", *BLOCK_TAGS])}
_ASIDE_TAGS = "aside button dialog footer form menu nav".split()
_HEADINGS = "h1 h2 h3 h4 h5 h6".split()
_PROSE_TAGS = _HEADINGS + "blockquote dd dl dt li ol p pre ul".split()
_SLUG_WORD = re.compile(r"[^\W_]+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Keywords that identify a page part even inside a compound name, such as usercomments.
_JOINED_WORD = re.compile(
    r"advert|breadcrumb|comment(?!ar)|cookie|footer|newsletter|sponsor|\bad(?=box|unit|wrap|space)"
)
# Modifier classes such as has-sidebar or margin-bottom do not identify an element's role.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)#?(?:align|border|category|has|is|margin|no|padding|rounded|tag|with)[-_]\S*"
)
# Phrases typical of short boilerplate blocks.
_BOILERPLATE_PHRASE = re.compile(
    r"©|cookie|advertis|sponsored|subscribe|newsletter|sign (?:in|up)|log ?in|rights reserved|"
    r"comments?\b|reply|(?:says|wrote):|posted (?:by|on)|share (?:this|on)|related|read more"
)
_SHORT_BLOCK = 160
_SENTENCE_ENDS = tuple('.!?…。"”’»)')
_SLOT_VALUES = 512
_SLOTS = 25
_NAME_CELLS = 1 << 14

N_FEATURES = _SLOT_VALUES * _SLOTS + _NAME_CELLS

# Position of a node relative to a reference node on the same page.
_NOWHERE, _BEFORE, _AROUND, _AT, _INSIDE, _AFTER = _PLACES = range(6)


class NodeBatch:
    """The nodes of a batch of pages, concatenated in document order."""

    def __init__(self, pages: Sequence[Page]) -> None:
        def concat_field(name: str) -> list:
            return list(chain.from_iterable(getattr(page, name) for page in pages))

        self.bounds = sizes_to_offsets([len(page.tags) for page in pages])
        self.texts = concat_field("texts")
        self._names = concat_field("names")
        self._titles = [page.title for page in pages]
        self._numbers = np.arange(self.bounds[-1])
        self._page = np.repeat(np.arange(len(pages)), np.diff(self.bounds))
        self._root = self.bounds[self._page]
        self._parent = self._root + np.maximum(concat_field("parents"), 0)
        self._depth = np.array(concat_field("depths"))
        self._tag = np.array(
            [_TAG_INDEX.get(tag, _TAG_INDEX["div"]) for tag in concat_field("tags")]
        )
        self._length = np.array([len(text) for text in self.texts])
        self._plain = self._length - concat_field("link_lengths")
        self._end = self._numbers + 1
        for level in Forest(self._parent, self._depth, np.empty(0)).levels()[:0:-1]:
            np.maximum.at(self._end, self._parent[level], self._end[level])

    def forest(self) -> Forest:
        """Build the forest of page trees, with one feature index per node and slot."""
        part, has_article_name, name_hash = np.array(
            list(map(_extract_name_features, self._part_names()))
        ).T
        is_text = self._has_tag(TEXT)
        kind = np.select([is_text, self._has_tag(*_PROSE_TAGS)], [0, 1], 2)
        length = self._total(self._length)
        n_blocks = self._total(is_text)
        in_aside = self._under(self._sets_aside(part))
        prose_length = self._plain * ~in_aside
        is_landmark = self._has_tag("article", "main") | (has_article_name > 0)
        landmark_pos = self._place(self._best(self._total(prose_length) * is_landmark))
        is_site_menu = (self._has_tag("nav") | (part == _MENU)) & (
            landmark_pos == _BEFORE
        )
        headline = self._headline(in_aside, is_site_menu & ~self._under(is_landmark))
        headline_pos = self._place(headline)
        story_pos = self._place(self._story(headline, prose_length))
        densest = self._densest(prose_length, kind)
        densest_pos = self._place(densest)
        in_similar_container = self._in_box_like(densest, name_hash)
        ends_sentence, is_boilerplate = np.array(
            [_extract_text_features(text) for text in self.texts]
        ).T
        # In a headline, a boilerplate phrase is just the article's subject.
        is_boilerplate &= headline_pos != _INSIDE
        # An element's first text block is the next one in document order.
        starts_with_boilerplate = np.append(is_boilerplate[is_text], False)[
            sizes_to_offsets(is_text)[:-1]
        ] & (n_blocks > 0)
        n_matching_siblings, sibling_length = self._twins(name_hash, length)
        link_density_bucket = _bucketize_ratio(
            length - self._total(self._plain), length
        )
        slots = [
            self._tag,
            self._tag[self._parent] * 3 + kind,
            self._tag * len(_PLACES) + headline_pos,
            (part * 2 + has_article_name) * len(_PLACES) + headline_pos,
            (in_aside * 2 + (part > 0)) * 3 + kind,
            in_aside,
            _bucketize_count(length) * 3 + kind,
            _bucketize_count(length // np.maximum(n_blocks, 1)) * 3 + kind,
            (_bucketize_count(n_blocks) * 6 + link_density_bucket) * 3 + kind,
            link_density_bucket * 3 + kind,
            _bucketize_ratio(
                self._total(prose_length), self._total(prose_length)[self._root]
            )
            * 3
            + kind,
            _bucketize_ratio(self._total(ends_sentence), n_blocks) * 3 + kind,
            _bucketize_ratio(self._total(is_boilerplate), n_blocks) * 3 + kind,
            (np.minimum(n_matching_siblings, 3) * 4 + np.minimum(n_blocks, 3)) * 3
            + kind,
            (
                _bucketize_ratio(sibling_length, length[self._parent]) * 2
                + (name_hash > 0)
            )
            * 3
            + kind,
            headline_pos * 3 + kind,
            story_pos * 3 + kind,
            densest_pos * 3 + kind,
            landmark_pos * 3 + kind,
            (story_pos * len(_PLACES) + densest_pos) * len(_PLACES) + landmark_pos,
            (densest_pos[self._parent] * len(_PLACES) + story_pos[self._parent]) * 3
            + kind,
            ((in_similar_container * 2 + in_aside) * len(_PLACES) + densest_pos) * 3
            + kind,
            (headline_pos * len(_PLACES) + densest_pos) * 2 + in_aside,
            (
                (starts_with_boilerplate * 2 + (n_blocks > 1)) * len(_PLACES)
                + densest_pos
            )
            * 3
            + kind,
            (
                in_similar_container
                & ~in_aside
                & ~starts_with_boilerplate
                & (link_density_bucket < 3)
            )
            * len(_PLACES)
            + story_pos,
            name_hash % _NAME_CELLS,
        ]
        features = np.column_stack(slots) + _SLOT_VALUES * np.arange(_SLOTS + 1)
        return Forest(self._parent, self._depth, features)

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Derive each node's state from the content labels of the text blocks."""
        content_count = self._total(is_content)
        has_all_content = (content_count > 0) & (
            content_count == content_count[self._root]
        )
        is_wrapper = (
            self._place(self._best(has_all_content * (self._depth + 1))) == _AROUND
        )
        return np.select(
            [content_count == 0, is_wrapper], [BOILERPLATE, WRAPPER], CONTENT
        )

    def _part_names(self) -> list[str]:
        """Return each node's names, excluding ids that are heading slugs, like ``side-effects``."""
        names = list(self._names)
        for heading in np.flatnonzero(self._has_tag(*_HEADINGS)[:-1]).tolist():
            words = _slug_words(self.texts[heading + 1])
            if len(words) > 1 and not _BOILERPLATE_PHRASE.search(" ".join(words)):
                for node in (heading - 1, heading):
                    node_names = names[node].split()
                    names[node] = " ".join(
                        x for x in node_names if x[0] != "#" or _slug_words(x) != words
                    )
        return names

    def _sets_aside(self, part: np.ndarray) -> np.ndarray:
        """Flag elements whose tag or names mark them as peripheral content.

        Wrappers containing the headline and most of the text are exempt. So are siblings of the
        same page part that together contain both, as page builder containers do.
        """
        group_id = np.where(
            part > 0, self._parent * (len(PART_NAMES) + 1) + part, -self._numbers
        )
        _, group_id = np.unique(group_id, return_inverse=True)
        non_link_length = self._total(self._plain)
        h1_count = self._total(self._has_tag("h1"))
        has_most_text = (
            2 * np.bincount(group_id, non_link_length)[group_id]
            > non_link_length[self._root]
        )
        may_contain_headline = (part == _HEADER) | self._has_tag("article", "main")
        is_wrapper = may_contain_headline & (h1_count > 0) | has_most_text & (
            np.bincount(group_id, h1_count)[group_id] > 0
        )
        return ((part > 0) | self._has_tag(*_ASIDE_TAGS)) & ~is_wrapper

    def _headline(self, in_aside: np.ndarray, is_site_menu: np.ndarray) -> np.ndarray:
        """Find each page's most likely headline: an h1 or h2, preferably repeated in the title.

        Headings that contain only link text or precede the site menu are penalized, since they
        are more likely to be the site name.
        """
        scores = (2.0 * self._has_tag("h1") + self._has_tag("h2")) * ~in_aside
        scores *= self._total(self._length) > 0
        for node in np.flatnonzero(scores).tolist():
            text = self.texts[node + 1]
            title = self._titles[self._page[node]]
            if text and text in title:
                scores[node] += 1 + 2 * len(text) / len(title)
        precedes_menu = self._place(self._best(is_site_menu, first=True)) == _BEFORE
        is_site_name = precedes_menu | (self._total(self._plain) == 0)
        return self._best(scores * np.where(is_site_name, 0.3, 1), first=True)

    def _story(self, headline: np.ndarray, prose_length: np.ndarray) -> np.ndarray:
        """Find each headline's nearest ancestor with at least a sentence's worth of other prose."""
        body_length = self._total(prose_length * (self._place(headline) != _INSIDE))
        has_enough_prose = body_length >= np.minimum(80, body_length[self._root])
        return self._best(
            (self._place(headline) == _AROUND) * has_enough_prose * (self._depth + 1)
        )

    def _densest(self, prose_length: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Find the container on each page whose own paragraphs and lists have the most prose."""
        container = self._parent
        for _ in range(3):
            container = np.where(
                kind[container] == 1, self._parent[container], container
            )
        return self._best(np.bincount(container, prose_length, len(prose_length)))

    def _in_box_like(self, ref_nodes: np.ndarray, name_hash: np.ndarray) -> np.ndarray:
        """Flag nodes in a named element whose tag and names match the page's reference node."""
        ref = ref_nodes[self._page]
        matches_ref = (name_hash == name_hash[ref]) & (self._tag == self._tag[ref])
        return self._under(matches_ref & (name_hash > 0) & (ref >= 0))

    def _twins(
        self, name_hash: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group siblings by tag and names, and return each node's group size and text length."""
        signature = (self._parent << 32) + (name_hash >> 8 << 8) + self._tag
        _, group_id, sizes = np.unique(
            signature, return_inverse=True, return_counts=True
        )
        return sizes[group_id], np.bincount(group_id, length)[group_id]

    def _has_tag(self, *tags: str) -> np.ndarray:
        return np.isin(self._tag, [_TAG_INDEX[tag] for tag in tags])

    def _total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self._end] - prefix_sums[:-1]

    def _under(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        return np.maximum.accumulate(self._end * mask) > self._numbers

    def _best(self, scores: np.ndarray, first: bool = False) -> np.ndarray:
        """Return each page's highest-scoring node, or -1 if no score is positive.

        Ties resolve to the last node unless ``first`` is set.
        """
        order = np.lexsort(
            (-self._numbers if first else self._numbers, scores, self._page)
        )
        best = order[self.bounds[1:] - 1]
        return np.where(scores[best] > 0, best, -1)

    def _place(self, ref_nodes: np.ndarray) -> np.ndarray:
        ref = ref_nodes[self._page]
        node = self._numbers
        end = self._end
        conditions = [ref < 0, end <= ref, node < ref, node == ref, node < end[ref]]
        return np.select(conditions, [_NOWHERE, _BEFORE, _AROUND, _AT, _INSIDE], _AFTER)


@lru_cache(maxsize=1 << 14)
def _extract_name_features(names: str) -> tuple[int, bool, int]:
    """Return the page part index, article keyword flag and hash for an element's names."""
    words = [
        word.lower() for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
    ]
    words += _JOINED_WORD.findall(" ".join(words))
    part = min(
        (_PART_INDEX_BY_WORD[word] for word in words if word in _PART_INDEX_BY_WORD),
        default=0,
    )
    return (
        part,
        any(word in ARTICLE_NAMES for word in words),
        zlib.crc32(names.encode()),
    )


def _slug_words(text: str) -> list[str]:
    return _SLUG_WORD.findall(text.lower())


def _extract_text_features(text: str) -> tuple[bool, bool]:
    """Return whether a block ends like a sentence and whether it looks like short boilerplate."""
    is_boilerplate = 0 < len(text) < _SHORT_BLOCK and bool(
        _BOILERPLATE_PHRASE.search(text.lower())
    )
    return text.endswith(_SENTENCE_ENDS), is_boilerplate


def _bucketize_count(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.frexp(counts)[1], 12)


def _bucketize_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Map ratios to five equal-width buckets, with a separate bucket 0 for a ratio of zero."""
    return np.ceil(5 * numerators / np.maximum(denominators, 1)).astype(np.int64)
