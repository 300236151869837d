"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with decaying weights.
Container scores are discounted by link density. The best container is kept, along with siblings that continue the
article. Only boilerplate identified by tag or role is removed up front. Class names and forms are weaker signals:
they apply a score penalty, and never cause an ancestor of the top candidate to be removed.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from grantloom.llm.batches import text_udf
from grantloom.llm.html_tree import HEADING_TAGS, Element, Page, parse_page

# Tags, ARIA roles and class/ID keywords that indicate boilerplate, followed by keywords that indicate content.
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
ADVERT_WORDS = set(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
COMMENT_THREAD_WORDS = set(
    "comment commentlist comments disqus replies reply respond".split()
)
BOILERPLATE_WORDS = (ADVERT_WORDS | COMMENT_THREAD_WORDS).union(
    """banner breadcrumb breadcrumbs consent cookie cookies foot footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup related share sharing sidebar signup social subscribe toolbar
    topbar widget""".split()
)
ARTICLE_WORDS = {"article", "entry", "post", "story"}
CONTENT_WORDS = ARTICLE_WORDS | {"body", "content", "main", "text"}
# Class names that describe the page's layout or topic rather than the element's role.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*"
)
# Paragraph-level blocks, and containers that can be part of an article but never its root.
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption li p pre summary".split()
)
INNER_TAGS = PARAGRAPH_TAGS | set("blockquote details dl figure hgroup ol ul".split())
TABLE_TAGS = set("table tbody td tfoot th thead tr".split())
# Display blocks, set apart from the prose. They often start with a short line that must not be mistaken for a byline.
DISPLAY_TAGS = set("blockquote details dl figure pre table".split())
SENTENCE_ENDS = tuple(".!?。")
CLOSING_MARKS = "\"'’”»)"
COMMENT_HEADING_PATTERN = re.compile(
    r"(?i)(?=\d|reader|user|comments|.*\()(\d+ )?(reader |user )?(comments|responses|replies)( \(\d+\))?:?"
)
# Matches a year, a day and month, a time of day, a relative time ("ago"), or an attribution verb such as "wrote".
MONTH_PATTERN = r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)(r?uary|ch|il|e|y|ust|t|t?ember|ober)?\b"
COMMENT_BYLINE_PATTERN = re.compile(
    rf"\b(19|20)\d\d\b|\d {MONTH_PATTERN}|\b{MONTH_PATTERN} \d|\d:\d\d\b|\b(ago|said|says|wrote):?$"
)
ATTRIBUTION_PATTERN = re.compile(r"(?i)(by|from|posted|published|updated|written)\b")

# Fraction of a paragraph's score propagated to its container, that container's parent, and so on.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CHARS_PER_POINT = 100
SHORT_PARAGRAPH = 25
LONG_PARAGRAPH = 80
# Score multiplier for a container's direct paragraphs when it is marked as content or holds the headline.
CONTENT_WEIGHT = 3
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
SIBLING_LINK_DENSITY = 0.3
# Penalty weights for suspected boilerplate: slight if it wraps an article or headline, otherwise strong. Ads get zero.
SLIGHT_DOUBT, STRONG_DOUBT = 0.5, 0.01
# Minimum score for a strongly penalized container to qualify as the article: about two paragraphs' worth.
PENALIZED_SCORE = 6 * STRONG_DOUBT

Penalties = dict[Element, float]


class Paragraph(NamedTuple):
    """A block of non-boilerplate text and its enclosing block element."""

    element: Element
    text: str
    link_chars: int
    is_all_links: bool


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add or replace ``text_col`` with the result of ``parse_main_text`` on each full page.

    Null, empty and boilerplate-only pages produce an empty string. Malformed markup is parsed on a best-effort basis.
    Rows are processed independently, preserving duplicates and other columns. Empty input produces empty output.
    """

    def extract_batch(batch: pa.StringArray) -> pa.StringArray:
        return pa.array(
            [parse_main_text(page) for page in batch.to_pylist()], pa.string()
        )

    return pages_df.withColumn(
        text_col, text_udf(extract_batch, "string")(col(html_col))
    )


def parse_main_text(html: str) -> str:
    """Return the article's blocks in order, joined by blank lines, with entities decoded and whitespace collapsed."""
    page = parse_page(html)
    boilerplate, headers, penalties = _classify_elements(page)
    if penalties and (
        paragraphs := _drop_comment_threads(
            page.elements, _paragraphs(page, boilerplate, headers)
        )
    ):
        protected = set(
            _iter_self_and_ancestors(
                _ScoredTree(page.elements, paragraphs, penalties).winner()
            )
        )
        boilerplate |= _with_descendants(page.elements, penalties.keys() - protected)
    if not (
        paragraphs := _drop_comment_threads(
            page.elements, _paragraphs(page, boilerplate, headers)
        )
    ):
        return ""
    article_elements = _ScoredTree(page.elements, paragraphs).article_elements()
    return "\n\n".join(
        paragraph.text
        for paragraph in paragraphs
        if paragraph.element in article_elements
    )


class _ScoredTree:
    """Per-element character, link character and link counts, plus the content ``scores`` of the containers."""

    def __init__(
        self,
        elements: list[Element],
        paragraphs: list[Paragraph],
        penalties: Penalties | None = None,
    ):
        self._elements = elements
        self._chars = Counter()
        self._link_chars = Counter()
        self._links = Counter(element for element in elements if element.tag == "a")
        self._sentences = {
            element for element, text, *_ in paragraphs if _ends_sentence(text)
        }
        self._prose = Counter(
            p.element
            for p in paragraphs
            if not p.is_all_links or p.element in self._sentences
        )
        self._prose.update(
            element for element in elements if element.tag in DISPLAY_TAGS
        )
        self._headlined = {
            element.parent.block for element, *_ in paragraphs if element.tag == "h1"
        }
        self._titles = {
            element.parent: element.tag
            for element, *_ in paragraphs[::-1]
            if element.tag in HEADING_TAGS
        }
        self._weights = {None: 1}
        for element in elements:
            self._weights[element] = min(
                self._weights[element.parent], (penalties or {}).get(element, 1)
            )
        self._own_points = Counter()
        raw_scores = Counter()
        for element, text, link_chars, _ in paragraphs:
            self._chars[element] += len(text)
            self._link_chars[element] += link_chars
            clause_count = (1 + sum(map(text.count, ",،、，"))) * (
                len(text) >= SHORT_PARAGRAPH
            )
            container = (
                element.parent.block if element.tag in PARAGRAPH_TAGS else element
            )
            self._own_points[container] += (
                len(text) / CHARS_PER_POINT + clause_count
            ) * self._weights[element]
        for container, score in self._own_points.items():
            if self._is_marked(container):
                raw_scores[container] += (CONTENT_WEIGHT - 1) * score
            for ancestor, weight in zip(
                _iter_block_ancestors(container), ANCESTOR_WEIGHTS, strict=False
            ):
                raw_scores[ancestor] += weight * score
        for totals in (self._chars, self._link_chars, self._links, self._prose):
            for element in elements[:0:-1]:
                if element in totals:
                    totals[element.parent] += totals[element]
        self.scores = {
            element: score * (1 - self._link_density(element))
            for element, score in raw_scores.items()
        }

    def winner(self) -> Element | None:
        """Return the top candidate, preferring the page's only ``article`` over a penalized or unmarked one."""
        scores, weights = self.scores, self._weights
        articles = [
            e
            for e in scores
            if e.tag == "article" and scores[e] and weights[e] > STRONG_DOUBT
        ]
        candidates = (
            e
            for e in scores
            if weights[e] > STRONG_DOUBT
            or (scores[e] >= PENALIZED_SCORE and not articles)
        )
        best = max(candidates, key=scores.get, default=None)
        if len(articles) != 1 or articles[0] in _iter_self_and_ancestors(best):
            return best
        article_path = set(_iter_self_and_ancestors(articles[0]))
        if best in article_path:
            return (
                best
                if self._own_points[best] > scores[articles[0]]
                or best in self._headlined
                else articles[0]
            )
        return (
            best
            if any(
                self._is_marked(e)
                for e in _iter_self_and_ancestors(best)
                if e not in article_path
            )
            else articles[0]
        )

    def article_elements(self) -> set[Element]:
        """Return the best container, siblings that continue it, and their descendants, excluding unmarked menus."""
        best = outermost = self._best_container()
        while (
            outermost.parent is not None
            and self._chars[outermost.parent] == self._chars[best]
        ):
            outermost = outermost.parent
        display_blocks = {
            element for element in self._prose if element.tag in DISPLAY_TAGS
        } - set(_iter_self_and_ancestors(best))
        selected = {outermost}
        in_display_block = _with_descendants(self._elements, display_blocks)
        for element in self._elements:
            is_continuation = element.parent is outermost.parent and self._continues(
                element, outermost, best
            )
            if is_continuation or (
                element.parent in selected
                and (element in in_display_block or not self._is_menu(element))
            ):
                selected.add(element)
        return selected

    def _link_density(self, element: Element) -> float:
        return min(1.0, self._link_chars[element] / max(1, self._chars[element]))

    def _is_marked(self, element: Element) -> bool:
        return element in self._headlined or _is_content(element)

    def _is_menu(self, element: Element) -> bool:
        """Return whether a container has multiple links and no unlinked words, sentences or display blocks."""
        is_container = element.block is element and element.tag not in PARAGRAPH_TAGS
        return is_container and self._links[element] > 1 and not self._prose[element]

    def _best_container(self) -> Element:
        """Return the nearest ``article`` at or above the top candidate, else the nearest non-``INNER_TAGS`` block."""
        ancestors = list(_iter_block_ancestors(self.winner()))
        articles = [element for element in ancestors if element.tag == "article"]
        return [
            *articles,
            *(element for element in ancestors if element.tag not in INNER_TAGS),
        ][0]

    def _continues(self, sibling: Element, outermost: Element, best: Element) -> bool:
        """Return whether a sibling continues the article, based on tag and class, prose, a shared headline or score."""
        if (
            not self._chars[sibling]
            or self._link_density(sibling) > SIBLING_LINK_DENSITY
        ):
            return False
        is_section = outermost.tag == "section" or self._titles.get(
            outermost, ""
        ) == self._titles.get(sibling)
        if sibling.tag == "h1" or (
            _get_tag_and_class(sibling) == _get_tag_and_class(outermost)
            and (is_section or _get_tag_and_class(outermost)[1])
        ):
            return True
        if _is_landmark(best):
            return False
        if sibling.tag == "p":
            return self._chars[sibling] >= LONG_PARAGRAPH or sibling in self._sentences
        if outermost.parent in self._headlined and outermost.parent.tag not in (
            "",
            "html",
            "body",
        ):
            return True
        min_score = max(SIBLING_POINTS, SIBLING_SHARE * self.scores.get(best, 0))
        return sibling.tag in INNER_TAGS or self.scores.get(sibling, 0) >= min_score


class _Outline:
    """Element positions relative to the prose. ``first_indices`` maps each element to its first paragraph's index."""

    def __init__(
        self,
        elements: list[Element],
        paragraphs: list[Paragraph],
        first_indices: dict[Element, int],
    ):
        self._paragraphs = paragraphs
        self._firsts = first_indices
        self._prose = {}
        for index, (element, text, *_) in enumerate(paragraphs):
            if element.tag == "h1" or (element.tag == "p" and _ends_sentence(text)):
                self._prose.setdefault(element.parent, []).append(index)
        # Map each element to the nearest ancestor whose own prose starts before it.
        self._hosts = {elements[0]: None}
        for element in filter(first_indices.__contains__, elements[1:]):
            follows_prose = (
                element.parent in self._prose
                and self._prose[element.parent][0] < first_indices[element]
            )
            self._hosts[element] = (
                element.parent if follows_prose else self._hosts[element.parent]
            )
        self._in_articles = _with_descendants(
            elements, (element for element in first_indices if element.tag == "article")
        )
        self._displays = {
            element for element in first_indices if element.tag in DISPLAY_TAGS
        }
        for element in elements[:0:-1]:
            if (
                element in self._displays
                and first_indices[element] == first_indices[element.parent]
            ):
                self._displays.add(element.parent)

    def is_thread(self, siblings: list[Element]) -> bool:
        """Return whether siblings with the same tag and class form a comment thread.

        Siblings surrounded by prose never do. Inside an article, each byline needs a link, timestamp or attribution.
        """
        prose_ancestor = self._hosts[siblings[-1]]
        bylines = [self._paragraphs[self._firsts[post]] for post in siblings]
        if not all(map(self._has_byline, siblings)) or (
            prose_ancestor
            and self._prose[prose_ancestor][-1] > self._firsts[siblings[0]]
        ):
            return False
        is_standalone = prose_ancestor is None and siblings[0] not in self._in_articles
        return all(
            link_chars
            or COMMENT_BYLINE_PATTERN.search(text)
            or (is_standalone and element.tag not in HEADING_TAGS)
            for element, text, link_chars, _ in bylines
        )

    def _has_byline(self, post: Element) -> bool:
        element, text, *_ = self._paragraphs[self._firsts[post]]
        is_title = element.tag in (
            HEADING_TAGS if post.tag == "section" else ("h1", "h2", "h3")
        )
        is_display = element.tag in ("li", "dt") or post in self._displays
        return len(text) < LONG_PARAGRAPH and not (
            is_title or is_display or _ends_sentence(text)
        )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _with_descendants(
    elements: list[Element], roots: Iterable[Element]
) -> set[Element]:
    result = set(roots)
    for element in elements if result else ():
        if element.parent in result:
            result.add(element)
    return result


def _iter_block_ancestors(element: Element) -> Iterator[Element]:
    yield element
    while element.parent is not None:
        element = element.parent.block
        yield element


def _get_tag_and_class(element: Element) -> tuple[str, str | None]:
    return element.tag, element.attributes.get("class")


def _ends_sentence(text: str) -> bool:
    return text.rstrip(CLOSING_MARKS).endswith(SENTENCE_ENDS)


def _extract_attribute_words(
    element: Element, attributes: tuple[str, ...] = ("class", "id", "itemprop")
) -> set[str]:
    if not (
        attribute_text := " ".join(
            filter(None, map(element.attributes.get, attributes))
        )
    ):
        return set()
    kebab_case = re.sub("(?<=[a-z])(?=[A-Z])", "-", attribute_text).lower()
    return set(re.findall("[a-z]+", MODIFIER_CLASS_PATTERN.sub("", kebab_case)))


def _is_landmark(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _is_content(element: Element) -> bool:
    return _is_landmark(element) or not CONTENT_WORDS.isdisjoint(
        _extract_attribute_words(element)
    )


def _is_hidden(element: Element) -> bool:
    style = element.attributes.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        hidden_by_style
        or "hidden" in element.attributes
        or element.attributes.get("aria-hidden") == "true"
    )


def _find_heading_anchors(page: Page) -> set[Element]:
    """Find headings and their sections whose ID is just the slug of a multi-word heading, e.g. ``social-impact``."""
    anchors = set()
    for block in filter(None, page.blocks):
        if (heading := block[0][0].block).tag in HEADING_TAGS:
            words = set(
                re.findall("[a-z]+", "".join(text for _, text in block).lower())
            )
            if len(words) > 1 and not words <= BOILERPLATE_WORDS:
                candidates = (
                    [heading, heading.parent]
                    if heading.parent.tag == "section"
                    else [heading]
                )
                anchors.update(
                    element
                    for element in candidates
                    if _extract_attribute_words(element, ("id",)) == words
                )
    return anchors


def _has_boilerplate_name(element: Element, words: set[str]) -> bool:
    """Check for boilerplate keywords. Inline, only ad keywords count in ``p``, and none in ``pre`` (highlighting)."""
    if element.block is element or element.block.tag not in ("p", "pre"):
        return not BOILERPLATE_WORDS.isdisjoint(words)
    return element.block.tag == "p" and not ADVERT_WORDS.isdisjoint(words)


def _compute_penalty(element: Element, words: set[str], wraps_content: bool) -> float:
    """Return the penalty weight for suspected boilerplate.

    An article inside a comment thread is treated as a comment, unless the thread also has a content class name.
    """
    if not wraps_content:
        return STRONG_DOUBT * ADVERT_WORDS.isdisjoint(words)
    class_names = element.attributes.get("class", "").lower().split()
    return (
        SLIGHT_DOUBT
        if COMMENT_THREAD_WORDS.isdisjoint(words)
        or not CONTENT_WORDS.isdisjoint(class_names)
        else STRONG_DOUBT
    )


def _classify_elements(page: Page) -> tuple[set[Element], set[Element], Penalties]:
    """Return the explicit boilerplate, the article header elements, and the penalties for suspected boilerplate.

    Table headers and blockquote footers count as content.
    """
    elements = page.elements
    heading_anchors = _find_heading_anchors(page)
    in_content = _with_descendants(elements, filter(_is_content, elements))
    content_wrappers = {
        element for element in elements if element.tag == "h1" or _is_landmark(element)
    }
    for element in reversed(elements):
        if element in content_wrappers:
            content_wrappers.add(element.parent)

    boilerplate = set()
    headers = set()
    in_landmark = set()
    penalties = {}
    for element in elements:
        words = (
            _extract_attribute_words(element)
            if element.tag not in ("html", "body")
            else set()
        )
        if element in heading_anchors:
            words = _extract_attribute_words(element, ("class", "itemprop"))
        if (
            element.tag in ("tfoot", "th", "thead", "tr")
            and element.parent in in_content
        ):
            words -= {"foot", "footer", "header"}
        is_content_header = (
            element.tag == "header"
            and element.parent.tag != "body"
            and _is_content(element.parent)
        )
        if (
            element.parent in in_landmark
            or _is_landmark(element)
            or words & ARTICLE_WORDS
            or is_content_header
        ):
            in_landmark.add(element)
        is_header = element.tag == "header" or (
            "header" in words and element.tag not in HEADING_TAGS
        )
        if (
            element.parent in boilerplate
            or (
                element.tag in BOILERPLATE_TAGS
                and (element.parent.tag, element.tag) != ("blockquote", "footer")
            )
            or (element.tag == "header" and element not in in_landmark)
            or (
                element.attributes
                and (
                    element.attributes.get("role") in BOILERPLATE_ROLES
                    or _is_hidden(element)
                )
            )
        ):
            boilerplate.add(element)
        elif (
            element.tag == "form"
            or _has_boilerplate_name(element, words)
            or (is_header and element not in in_landmark)
        ):
            penalties[element] = _compute_penalty(
                element, words, element in content_wrappers
            )
        elif (
            is_header or element.parent in headers
        ) and element.tag not in HEADING_TAGS:
            headers.add(element)
    return boilerplate, headers, penalties


def _paragraphs(
    page: Page, boilerplate: set[Element], headers: set[Element]
) -> list[Paragraph]:
    """Return the non-boilerplate text blocks, excluding bylines, dates and links in article headers."""
    paragraphs = []
    for block in page.blocks:
        runs = [
            (element, text) for element, text in block if element not in boilerplate
        ]
        if normalized := " ".join("".join(text for _, text in runs).split()):
            block_element = runs[0][0].block
            link_chars = sum(
                len(text.strip()) for element, text in runs if element.in_link
            )
            is_all_links = link_chars > 0 and not any(
                re.search(r"\w", text) for e, text in runs if not e.in_link
            )
            is_label = block_element in headers and not _ends_sentence(normalized)
            if not (
                is_label
                and (
                    is_all_links
                    or ATTRIBUTION_PATTERN.match(normalized)
                    or COMMENT_BYLINE_PATTERN.search(normalized)
                )
            ):
                paragraphs.append(
                    Paragraph(block_element, normalized, link_chars, is_all_links)
                )
    return paragraphs


def _drop_comment_threads(
    elements: list[Element], paragraphs: list[Paragraph]
) -> list[Paragraph]:
    """Drop comment threads with no identifying class or ID, detected by their heading or by repeated bylines."""
    first_indices = {}
    counts = Counter(paragraph.element for paragraph in paragraphs)
    for index, paragraph in reversed(list(enumerate(paragraphs))):
        first_indices[paragraph.element] = index
    sibling_groups, threads = defaultdict(list), set()
    for element in elements[:0:-1]:
        if element in first_indices:
            counts[element.parent] += counts[element]
            first_indices[element.parent] = min(
                first_indices[element],
                first_indices.get(element.parent, len(paragraphs)),
            )
            if element.tag not in TABLE_TAGS:
                sibling_groups[element.parent, _get_tag_and_class(element)].append(
                    element
                )
            if COMMENT_HEADING_PATTERN.fullmatch(
                paragraphs[first_indices[element]].text
            ) and 1 < counts[element] < len(paragraphs):
                threads.add(element)

    candidates = [
        group[::-1]
        for group in sibling_groups.values()
        if len(group) > 1 and all(counts[post] > 1 for post in group)
    ]
    outline = _Outline(elements, paragraphs, first_indices) if candidates else None
    for group in candidates:
        if sum(counts[post] for post in group) < len(
            paragraphs
        ) - 1 and outline.is_thread(group):
            threads.update(group)
    threads = _with_descendants(elements, threads)
    return [paragraph for paragraph in paragraphs if paragraph.element not in threads]
