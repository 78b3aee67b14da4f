"""The main text of web pages, found by composite text density.

Every block element of a page gets a density: characters per tag, lowered by
the share that stands in links.  The element whose children have the highest
densities in sum holds the article.  The thinnest element between the body and
that element sets a threshold.  Every part of the page that reaches it adds its own
densest part.  Inside an ``article`` or ``main``, thin text is kept too, such as
short paragraphs, but lists of links below the threshold are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.tables import read_table

# Elements whose content is not read as text.
RAW = frozenset("iframe noembed noframes noscript script style template textarea "
                "title".split())
# Elements that never belong to an article.
ASIDE = frozenset("aside button dialog footer form head menu nav object select svg"
                  .split())
# Words in a class, id or role that mark what surrounds an article.
SURROUNDING = frozenset(
    "ad ads advert advertisement adverts advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
    "label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr"
                  .split())
# An opening tag ends an open element of its sort, within the given container.
CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
          "tr": ("tr td th", "table"), "td": ("td th", "tr table"),
          "th": ("td th", "tr table"), "option": ("option", "select")}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(/?)([A-Za-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)", re.S)
_MARKS = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))",
                    re.I)


def _is_marked(attributes: str) -> bool:
    """Whether a class, id or role is made up of words for surroundings only:
    ``cookie-notice`` is, ``has-sidebar`` describes the layout."""
    return any(SURROUNDING.issuperset(re.findall("[a-z]+", name) or [""])
               for m in _MARKS.finditer(attributes)
               for name in (m[2] or m[3] or m[4] or "").lower().split())


class Page:
    """The block elements of a page as parallel lists; a parent comes before
    its children."""

    def __init__(self, source: str):
        self.tag, self.parent, self.whole = ["body"], [-1], [False]
        self.marked = [False]
        self.chars, self.link_chars = [0], [0]
        self.tags, self.link_tags = [1], [0]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self._read(source)
        self._drop_marked()

    def _read(self, source: str) -> None:
        # Open elements: tag, block element, whether it is surroundings.
        stack = [("body", 0, False)]
        block = at = links = 0
        while at < len(source):
            found = _TOKEN.search(source, at)
            end = found.start() if found else len(source)
            _, element, hidden = stack[-1]
            if end > at and not hidden:
                text = html.unescape(source[at:end])
                self.texts.append((element, block, text))
                n = len("".join(text.split()))
                self.chars[element] += n
                self.link_chars[element] += n if links else 0
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            block += tag not in INLINE
            if found[1]:
                if tag in ("body", "html"):
                    continue
                depth = next((i for i in range(len(stack) - 1, 0, -1)
                              if stack[i][0] == tag), 0)
                # An inline end tag can't close the block around it.
                if depth and (tag not in INLINE or all(
                        open_[0] in INLINE for open_ in stack[depth:])):
                    links -= sum(open_[0] == "a" for open_ in stack[depth:])
                    del stack[depth:]
                continue
            if tag in RAW:
                close = re.compile(rf"</{tag}[\s/>]", re.I).search(source, at)
                at = close.start() if close else len(source)
                if close:
                    at = source.find(">", at) + 1 or len(source)
                continue
            if tag in ("html", "body"):
                if tag == "body":  # also ends a head that was left open
                    del stack[1:]
                    links = 0
                continue
            links -= self._close_implied(stack, tag)
            _, element, hidden = stack[-1]
            if not hidden:
                self.tags[element] += 1
                self.link_tags[element] += tag == "a"
            if tag == "br" and not hidden:   # a line break parts words
                self.texts.append((element, block, " "))
            if tag in EMPTY:
                continue
            hidden = (hidden or tag in ASIDE
                      or tag == "header" and not self.whole[element])
            marked = not hidden and _is_marked(found[3])
            if marked or tag not in INLINE and not hidden:
                element = self._add(tag, element, marked)
            stack.append((tag, element, hidden))
            links += tag == "a"

    def _add(self, tag: str, parent: int, marked: bool) -> int:
        self.tag.append(tag)
        self.parent.append(parent)
        self.marked.append(marked)
        self.whole.append(self.whole[parent] or tag in ("article", "main"))
        for counts in (self.chars, self.link_chars, self.tags, self.link_tags):
            counts.append(0)
        return len(self.tag) - 1

    def _drop_marked(self) -> None:
        """Empty the elements marked as surroundings, with all they hold.

        One that holds an article or most of the page's text stays: its name
        must mean something else.  An article that is marked itself, such as a
        reader's comment, is no reason to keep what surrounds it.  Beside or
        inside an article, an advertisement can be longer than a short text, so
        there only an element with nearly all text stays.
        """
        if not any(self.marked):
            return
        n = len(self.tag)
        chars = list(self.chars)
        holds = [tag == "main" or tag == "article" and not marked
                 for tag, marked in zip(self.tag, self.marked)]
        for i in range(n - 1, 0, -1):
            chars[self.parent[i]] += chars[i]
            holds[self.parent[i]] |= holds[i]
        most = (0.9 if holds[0] else 0.5) * chars[0]
        gone = [False] * n
        for i in range(1, n):
            gone[i] = gone[self.parent[i]] or (
                self.marked[i] and not holds[i] and chars[i] <= most)
            if gone[i]:
                self.chars[i] = self.link_chars[i] = self.tags[i] = self.link_tags[i] = 0
        self.texts = [t for t in self.texts if not gone[t[0]]]

    @staticmethod
    def _close_implied(stack: list[tuple], tag: str) -> int:
        """End elements that the tag ends implicitly; returns links ended."""
        ends, within = CLOSES.get(tag, ("", ""))
        if tag not in INLINE and tag not in CLOSES:
            ends, within = "p", "td th li button"
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ends.split():
                closed = sum(open_[0] == "a" for open_ in stack[i:])
                del stack[i:]
                return closed
            if stack[i][0] in within.split():
                break
        return 0

    def densities(self) -> list[float]:
        """Composite text density of every element, with all it holds."""
        counts = (self.chars, self.link_chars, self.tags, self.link_tags)
        for i in range(len(self.tag) - 1, 0, -1):
            for c in counts:
                c[self.parent[i]] += c[i]
        body_share = self.link_chars[0] / max(self.chars[0], 1)
        out = []
        for chars, link_chars, tags, link_tags in zip(*counts):
            tags = max(tags, 1)
            base = math.log(chars / max(chars - link_chars, 1) * link_chars
                            + body_share * chars + math.e)
            value = chars / max(link_chars, 1) * tags / max(link_tags, 1)
            # The base is at least 1; just above it, links hardly count.
            out.append(chars / tags * math.log(max(value, 1)) / max(math.log(base), 1))
        return out

    def _take_dense(self, taken: list[bool], best: int, density: list[float],
                    sums: list[float], threshold: float) -> None:
        """Mark the densest part of each branch that reaches the threshold, and
        dense neighbours of the best element as a whole."""
        densest = list(range(len(density)))
        for i in range(len(density) - 1, 0, -1):
            above = self.parent[i]
            if sums[densest[i]] > sums[densest[above]]:
                densest[above] = densest[i]
        reached = [density[0] >= threshold] + [False] * (len(density) - 1)
        for i in range(1, len(density)):
            above = self.parent[i]
            reached[i] = reached[above] and density[i] >= threshold
            if reached[i]:
                taken[i if above == self.parent[best] else densest[i]] = True

    def _take_articles(self, taken: list[bool], density: list[float],
                       threshold: float) -> None:
        """Mark further articles that reach the threshold."""
        for i in range(1, len(density)):
            if (self.whole[i] and not self.whole[self.parent[i]]
                    and density[i] >= threshold):
                taken[i] = True

    def _link_lists(self, density: list[float], threshold: float) -> set[int]:
        """Elements below the threshold that hold several links and little else,
        and the headings right before them."""
        lists: set[int] = set()
        before: dict[int, int] = {}   # parent -> its previous child
        for i in range(1, len(density)):
            above = self.parent[i]
            if (density[i] < threshold and self.link_tags[i] > 1
                    and self.link_chars[i] > 0.5 * self.chars[i]):
                lists.add(i)
                if re.fullmatch("h[1-6]", self.tag[before.get(above, 0)]):
                    lists.add(before[above])
            before[above] = i
        return lists

    def main_text(self) -> str:
        """Blocks of the article, one per line."""
        density = self.densities()
        sums = [0.0] * len(density)
        for i in range(1, len(density)):
            sums[self.parent[i]] += density[i]
        best = max(range(len(sums)), key=sums.__getitem__)
        threshold, i = density[best], best
        while i >= 0:
            threshold = min(threshold, density[i])
            if self.whole[i]:
                best = i
            i = self.parent[i]
        taken = [False] * len(density)
        taken[best] = True
        lists: set[int] = set()
        if self.whole[best]:
            self._take_articles(taken, density, threshold)
            lists = self._link_lists(density, threshold)
        elif threshold > 0:
            self._take_dense(taken, best, density, sums, threshold)
        for i in range(1, len(density)):
            taken[i] = (taken[i] or taken[self.parent[i]]) and i not in lists
        blocks: dict[int, list[str]] = {}
        for element, block, text in self.texts:
            if taken[element]:
                blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(b).split()) for b in blocks.values())
        return "\n".join(line for line in lines if line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(source.as_py()).main_text() if source.is_valid else ""
                 for source in batch.column(2)]
        yield pa.record_batch([batch.column(0), batch.column(1),
                               pa.array(texts, pa.string())],
                              names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page (``html``), in one pass.

    Character references are decoded and white space inside a block becomes
    one space.  A page without text, or null, has an empty text.  Repeated rows
    each give a row.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string")).mapInArrow(
        _extract, "page_id long, url string, text string")


def page_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_texts(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
