"""Main text of web pages from flat text blocks and a decision tree.

A page is read as a flat row of text blocks. Each block is described by its number of words and the
share of them inside links, by the same two figures of the blocks before and after it, and by where
the markup places it. A decision tree, trained on the small labelled table below, tells the blocks of
the article from menus, adverts, notices and the like. Pages are independent, so a cluster handles
them in any number of tasks without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("audio button canvas datalist head iframe math noscript object script select style svg template textarea title video".split())
ARTICLE = frozenset("article main".split())
FURNITURE = frozenset("aside dialog footer form menu nav".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that a new one of their kind closes, up to the nearest element that holds them.
CLOSED_BY_NEXT = {"p": BLOCKS - {"p"}, "li": frozenset(["ul", "ol", "menu"]), "dt": frozenset(["dl"]), "dd": frozenset(["dl"]),
                  "td": frozenset(["tr", "table"]), "th": frozenset(["tr", "table"]), "tr": frozenset(["table"])}
#: Words of class, id and role attributes that mark page furniture.
FURNITURE_NAMES = frozenset("""ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disclaimer discussion disqus footer form gdpr login masthead menu modal nav navbar
navigation newsletter notice notification pagination popup promo recommended related replies reply search share sharing
sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
ARTICLE_NAMES = frozenset(["articlebody", "main"])
#: Of these, the ones that mark furniture even as the id of a section.
PANEL_NAMES = frozenset("comment comments disqus newsletter replies reply signup subscribe".split())
MARKED, MAYBE_TOPIC = 2, 1

#: Labelled blocks: words, link share, words before, link share before, words after, link share after,
#: place (1 in an article, 0 on a page without one, -1 outside the page's article), mark (2 furniture,
#: 1 an id that may also name the section's topic), content.
LABELLED = """
   6 1.00   0 0.00   8 1.00   0 2   0
   1 1.00   1 1.00   1 1.00  -1 2   0
   9 0.00   1 1.00  12 0.00  -1 2   0
  14 0.00  60 0.00   0 0.00  -1 2   0
  40 0.00  55 0.00  70 0.00  -1 2   0
  25 0.10  80 0.00  90 0.00   1 2   0
 120 0.00   3 0.00   0 0.00   0 2   0
   2 0.00   4 0.00  50 0.00   1 2   0
  30 0.00  40 0.00  45 0.00   1 2   0
   8 0.00   6 0.00   9 0.00   0 2   0
  60 0.00  30 0.00  20 0.00   0 2   0
   7 0.00   2 1.00  50 0.00  -1 0   0
  30 0.00   3 0.00   8 0.00  -1 0   0
  60 0.00   2 1.00  70 0.00  -1 0   0
   4 0.00  90 0.00   3 1.00  -1 0   0
   2 1.00   3 1.00   2 1.00  -1 0   0
  12 0.00   9 0.00  80 0.00   1 0   1
   1 0.00  90 0.00   2 0.00   1 0   1
   2 0.00   1 0.00  60 0.00   1 0   1
  75 0.02  12 0.00   4 0.00   1 0   1
 300 0.00   2 0.00 150 0.00   1 0   1
   5 0.00   7 0.00   6 0.00   1 0   1
   3 1.00  60 0.00  80 0.00   1 0   1
   4 1.00   4 1.00   5 1.00   1 0   1
  15 0.60  50 0.00   3 1.00   1 0   1
   4 0.00   0 0.00   0 0.00   1 0   1
   1 0.00   2 1.00   3 1.00   1 0   1
   2 0.00   1 1.00   4 0.00   1 0   1
   6 0.00   8 0.90   2 1.00   1 0   1
  80 0.00   1 1.00   5 1.00   1 0   1
   3 0.00   3 0.00   1 1.00   1 0   1
   2 1.00   1 1.00   1 1.00   1 0   1
   2 0.00  60 0.00   4 1.00   1 0   1
   1 0.00  50 0.00   5 1.00   1 0   1
   4 0.00  30 0.00   1 1.00   1 0   1
   2 0.00  17 0.00   3 0.90   1 0   1
  45 0.00   6 0.00  50 0.00   0 0   1
  90 0.05  45 0.00  70 0.00   0 0   1
  30 0.10  60 0.00  12 0.00   0 0   1
  22 0.00   3 1.00  35 0.00   0 0   1
 150 0.00   1 1.00   4 1.00   0 0   1
  50 0.00   2 0.00   2 0.00   0 0   1
  20 0.00  50 0.00   3 1.00   0 0   1
  35 0.00  30 0.00   0 0.00   0 0   1
  28 0.05  40 0.00   5 0.50   0 0   1
   5 0.00  40 0.00  45 0.00   0 0   1
   2 0.00  50 0.00  30 0.00   0 0   1
   2 0.00   1 1.00  50 0.00   0 0   1
   6 0.00   2 1.00  60 0.00   0 0   1
   4 0.00   2 1.00   3 1.00   0 0   0
   3 0.00   3 0.00   2 1.00   0 0   0
   5 0.00   4 0.00   3 0.00   0 0   0
   4 0.00  50 0.00   0 0.00   0 0   0
   1 1.00   2 1.00   3 1.00   0 0   0
   1 1.00   1 1.00   2 0.00   0 0   0
   1 1.00  60 0.00   3 0.00   0 0   0
   2 1.00   0 0.00  60 0.00   0 0   0
   5 1.00  60 0.00  30 0.00   0 0   0
  25 0.90   3 1.00   4 1.00   0 0   0
  30 0.80  20 0.90  60 0.00   0 0   0
   1 0.00  60 0.00  40 0.00   1 1   1
   2 0.00  80 0.00   6 0.00   1 1   1
   1 0.00   4 0.00  12 0.00   1 1   1
  70 0.00   1 0.00  90 0.00   1 1   1
  35 0.10   2 0.00   3 0.00   1 1   1
   5 0.00  40 0.00  30 0.00   1 1   1
   4 0.00   8 0.00   0 0.00   1 1   1
  20 0.05   2 0.00   4 1.00   1 1   1
   1 0.00  60 0.00   5 1.00   1 1   0
   2 0.00  30 0.00   1 1.00   1 1   0
   5 1.00   1 0.00   6 1.00   1 1   0
   6 1.00   5 1.00  40 0.00   1 1   0
   3 1.00   2 0.00   0 0.00   1 1   0
  20 0.90   2 0.00  18 0.90   1 1   0
  40 0.00   1 0.00  50 0.00  -1 1   0
   2 0.00  40 0.00  30 0.00  -1 1   0
  45 0.00   1 0.00  60 0.00   0 1   1
   1 0.00  50 0.00  45 0.00   0 1   1
   1 0.00  50 0.00   4 1.00   0 1   0
   4 1.00   1 0.00   5 1.00   0 1   0
"""


#: A comment, a declaration, or a tag: its slash, name and attributes.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.DOTALL)
NAMED = re.compile(r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
LETTERS = re.compile(r"[^\W\d_]+")
#: Attributes that say that an element is the page's article, whatever its tag.
ROLE = re.compile(r"""\b(?:role\s*=\s*["']?main|itemprop\s*=\s*["']?articlebody)(?=["'\s]|\Z)""", re.IGNORECASE)
#: Elements whose content is text up to their own end tag, whatever it looks like.
RAW = {tag: re.compile(rf"</{tag}\b", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}


class BlockReader:
    """Collects (text, words, linked words, in an article, mark) of each block of a page.

    A mark holds for everything inside its element. But forms and names like "has-sidebar" also surround
    whole articles, so marks around the page's article don't count; see ``page_wide``. Many sites derive
    ids from headings: "search" or "related-work" may be a chapter of the article. Ids of headings are
    no marks, and those of sections, or of elements that begin with a heading of the same words, leave
    the decision to the words and links of the blocks.
    """

    def __init__(self) -> None:
        #: Text, words, linked words, in an article, innermost mark and outermost article of each block.
        self.blocks: list[tuple[str, int, int, bool, int, int]] = []
        #: Tag, in an article, innermost mark, hidden, linked and outermost article of each open element.
        self.open: list[tuple[str, bool, int, bool, bool, int]] = [("", False, 0, False, False, 0)]
        #: The mark around each mark, and its name; 0 is no mark.
        self.marks: list[tuple[int, int | frozenset[str]]] = [(0, 0)]
        self.levels = [0]
        #: Words of the ids that are marks only if no heading with these words begins their element.
        self.topics: dict[int, list[str]] = {}
        #: The innermost mark of each outermost article; 0 is no article.
        self.articles = [0]
        self.parts: list[str] = []
        self.linked = 0

    def read(self, page: str) -> list[tuple[str, int, int, bool, int]]:
        at = 0
        while found := MARKUP.search(page, at):
            self.add_text(page[at:found.start()])
            at = found.end()
            if tag := (found[2] or "").lower():
                if found[1]:
                    self.end_tag(tag)
                elif tag in RAW:
                    end = RAW[tag].search(page, at)
                    at = end.start() if end else len(page)
                else:
                    self.start_tag(tag, found[3])
        self.add_text(page[at:])
        self.end_block()
        ignored, strongest = self.page_wide(), [0]
        for (around, name), level in zip(self.marks[1:], self.levels[1:], strict=True):
            strongest.append(max(strongest[around], 0 if name in ignored else level))
        return [(*block[:4], strongest[block[4]]) for block in self.blocks]

    def page_wide(self) -> set[int | frozenset[str]]:
        """Names of the marks on and around the page's article: of the outermost ones, that with most words outside links.

        On a page without one, these are the marks around all of its text, if there are others inside.
        """
        size, held = [0] * len(self.articles), [0] * len(self.marks)
        for _, words, linked, _, mark, article in self.blocks:
            size[article] += words - linked
            held[mark] += 1
        if len(size) > 1:
            names, mark = set(), self.articles[max(range(1, len(size)), key=size.__getitem__)]
            while mark:
                mark, name = self.marks[mark]
                names.add(name)
            return names
        for mark in range(len(held) - 1, 0, -1):
            held[self.marks[mark][0]] += held[mark]
        around = {self.marks[mark][1] for mark in range(1, len(held)) if held[mark] == len(self.blocks)}
        inside = {self.marks[block[4]][1] in around for block in self.blocks}
        return around if len(inside) == 2 else set()

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                text, (tag, article, mark, _, _, outermost) = " ".join(words), self.open[-1]
                self.blocks.append((text, len(words), min(self.linked, len(words)), article, mark, outermost))
                if (topic := self.topics.pop(mark, None)) and tag in HEADINGS and LETTERS.findall(text.lower()) == topic:
                    self.levels[mark] = MAYBE_TOPIC
            self.parts, self.linked = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_block()
            self.close_implied("p")
        if tag in CLOSED_BY_NEXT:
            self.close_implied(tag)
        if tag in VOID:
            return
        _, article, mark, hidden, link, outermost = self.open[-1]
        names, own_id = set(), ""
        for found in NAMED.finditer(attributes) if "=" in attributes else ():
            value = (found[2] or found[3] or found[4] or "").lower()
            if found[1].lower() == "id":
                own_id = value
            else:
                names.update(re.split(r"[\s_-]+", value))
        id_names = set(re.split(r"[\s_-]+", own_id)) if own_id and tag not in HEADINGS else set()
        article |= tag in ARTICLE or bool((names | id_names) & ARTICLE_NAMES)
        found = names & FURNITURE_NAMES | {tag} & FURNITURE | id_names & PANEL_NAMES | (set() if article else (names | id_names | {tag}) & {"header"})
        sure = bool(found)
        found |= id_names & FURNITURE_NAMES
        begins = not outermost and (tag in ARTICLE or "=" in attributes and ROLE.search(attributes) is not None)
        if tag in ("html", "body"):
            mark = 0
        elif found:
            # Articles side by side with the same mark, as in a list of posts, share its name.
            self.marks.append((mark, frozenset(found) if begins else len(self.marks)))
            self.levels.append(MARKED if sure or tag != "section" else MAYBE_TOPIC)
            mark = len(self.marks) - 1
            if not sure and tag != "section":
                self.topics[mark] = LETTERS.findall(own_id)
        if begins:
            self.articles.append(mark)
            outermost = len(self.articles) - 1
        self.open.append((tag, article, mark, hidden or tag in HIDDEN, link or tag == "a", outermost))

    def close_implied(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if self.open[at][0] in CLOSED_BY_NEXT[tag]:
                return

    def end_tag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag not in BLOCKS and self.open[at][0] in BLOCKS:
                return

    def add_text(self, text: str) -> None:
        if text and not self.open[-1][3]:
            self.parts.append(unescape(text) if "&" in text else text)
            if self.open[-1][4]:
                self.linked += len(text.split())


def describe(blocks: list[tuple[str, int, int, bool, int]]) -> np.ndarray:
    """The eight figures of each block, in the order of the labelled table."""
    words, linked, article, mark = (np.array([b[k] for b in blocks], float) for k in range(1, 5))
    own = np.stack([words, linked / words], axis=1)
    around = np.pad(own, ((1, 1), (0, 0)))
    place = article if not article.any() else 2 * article - 1
    return np.concatenate([own, around[:-2], around[2:], place[:, None], mark[:, None]], axis=1)


def grow(x: np.ndarray, y: np.ndarray) -> tuple | bool:
    """A binary decision tree by Gini impurity: (feature, limit, at most, more), or a leaf's class."""
    if y.min() == y.max():
        return bool(y[0])
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit
    if best is None:
        return bool(y.mean() >= 0.5)
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], grow(x[low], y[low]), grow(x[~low], y[~low])


@cache
def trained_tree() -> tuple | bool:
    table = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return grow(table[:, :-1], table[:, -1])


def classify(tree: tuple | bool, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(x), tree)
    feature, limit, at_most, more = tree
    return np.where(x[:, feature] <= limit, classify(at_most, x), classify(more, x))


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, one to a line; empty if there is none."""
    blocks = BlockReader().read(page or "")
    if not blocks:
        return ""
    return "\n".join(b[0] for b, kept in zip(blocks, classify(trained_tree(), describe(blocks)), strict=True) if kept)


def extract_text(pages: DataFrame, source: str = "html", column: str = "text") -> DataFrame:
    """Replaces the markup column of ``pages`` by the page's main text.

    Character references are decoded, white space inside a block becomes one space and blocks are
    joined by line breaks. A null, empty or textless page gives an empty text. All other columns and
    repeated rows are kept; one already named like ``column`` is replaced.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [k for k in batch.schema.names if k not in (source, column)]
            text = pa.array((main_text(page.as_py()) for page in batch[source]), pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[k] for k in kept), text], [*kept, column])

    fields = [f for f in pages.schema.fields if f.name not in (source, column)]
    return pages.mapInArrow(extract, T.StructType([*fields, T.StructField(column, T.StringType())]))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
