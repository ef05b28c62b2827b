"""Extracting the main text of web pages.

A page is read as a sequence of text blocks, the leaves of its elements. A
recurrent network labels every block from the names of the elements around it,
its words and all other blocks of the page. Blocks labelled as main text are
kept.

The network learns from a bounded sample of the pages themselves. Pages that
mark their article by its element give labelled blocks. As other pages name
their parts differently or not at all, the same texts are also laid out anew,
between menus, notices, adverts, forms and comments under usual names.

Scripts, styles, comments in the markup and form controls are no text. White
space in a block becomes one space. NULL and empty pages have an empty text, as
have pages without a main text. Repeated rows are treated alike. An empty table
gives no rows.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import block_labeller
from starmart.llm.block_labeller import BUCKETS, Sequences
from starmart.llm.task_groups import byte_slices
from starmart.llm.text_arrays import find_words, text_slices, word_hashes

SAMPLE_PAGES = 300
"""Pages that the network learns from."""
PART_BYTES = 2 << 20

# Elements whose text is its own block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html label legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements without an end.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
UNREAD = frozenset("button canvas datalist iframe math noscript object option script select style svg template textarea title".split())
# An open element that ends where one of these starts, unless another list or table has begun in it.
ENDS_BEFORE = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}

_NAME = re.compile("[a-z]+")


@cache
def feature(text: str) -> int:
    """The number of a named feature."""
    return zlib.crc32(text.encode()) % BUCKETS


@cache
def element_features(tag: str, names: str) -> tuple[int, ...]:
    """An element by its tag and by the words in its class, id and role."""
    return (feature(f"<{tag}>"), *(feature(word) for word in _NAME.findall(names.lower())))


def block_features(elements: list[tuple[int, ...]], tag: str, words: int, linked: float) -> list[int]:
    """What the network is told of a block besides its words: elements around it, the innermost tag, its length and its share of links."""
    known = [number for element in elements for number in element]
    return [*known, feature(f"in {tag}"), feature(f"words {min(8, words.bit_length())}"), feature(f"links {round(4 * linked)}")]


class BlockReader(HTMLParser):
    """Collects the text blocks of a page with their features."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.features: list[list[int]] = []
        self.articles: list[bool] = []
        """Whether each block lies in an element for the page's article, outside of other parts."""
        self._open: list[tuple[str, tuple[int, ...]]] = []
        self._unread: list[str] = []
        self._words: list[str] = []
        self._linked = 0

    def end_block(self) -> None:
        text = "".join(self._words)
        words = text.split()
        if words:
            blocks = [(tag, known) for tag, known in self._open if tag in BLOCKS]
            tags = [tag for tag, _ in blocks]
            self.texts.append(" ".join(words))
            self.features.append(block_features([known for _, known in blocks], tags[-1] if tags else "", len(words), min(1.0, self._linked / len(text))))
            self.articles.append(("article" in tags or "main" in tags) and not {"nav", "aside", "footer", "form"} & set(tags))
        self._words.clear()
        self._linked = 0

    def _close(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of the tags, unless one of ``within`` is nearer."""
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] in tags:
                del self._open[k:]
                return
            if self._open[k][0] in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unread:
            if tag == self._unread[-1]:
                self._unread.append(tag)
            return
        if tag in UNREAD:
            self._unread.append(tag)
            return
        if tag in BLOCKS:
            self.end_block()
            self._close({"p"}, set())
            if tag in ENDS_BEFORE:
                ended, within = ENDS_BEFORE[tag]
                self._close(set(ended.split()), set(within.split()))
        if tag in VOID:
            self._words.append(" ")
        else:
            self._open.append((tag, element_features(tag, " ".join(v for k, v in attrs if v and k in ("class", "id", "role")))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNREAD:
            return
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._unread:
            if tag == self._unread[-1]:
                self._unread.pop()
            return
        if tag in BLOCKS:
            self.end_block()
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._unread:
            self._words.append(data)
            if any(tag == "a" for tag, _ in self._open):
                self._linked += len(data)


def read_blocks(html: str | None) -> BlockReader:
    """The text blocks of a page."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader


def as_sequences(lengths: list[int], features: list[list[int]], texts: list[str]) -> Sequences:
    """Blocks of all pages as the network reads them; words are hashed with A-Z in lower case."""
    sizes, numbers = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in text_slices(pa.array(texts, pa.large_string())):
        words = find_words(part)
        sizes.append(words.per_text)
        numbers.append((word_hashes(part, words) % np.uint64(BUCKETS)).astype(np.int64))
    known = np.fromiter((n for f in features for n in f), np.int64)
    return Sequences(np.array(lengths, np.int64), (known, np.concatenate(numbers)), (np.array([len(f) for f in features], np.int64), np.concatenate(sizes)))


# ---- learning ----------------------------------------------------------------

# Usual names of the parts of a page in class and id, with the elements used for them. Only training layouts use them.
ARTICLE_NAMES = "article content main post entry story text body blog news page single copy prose".split()
OTHER_PARTS = {
    "nav": "nav menu navigation navbar breadcrumb breadcrumbs links toc pagination pager tabs",
    "header": "header masthead top topbar logo brand site hero",
    "footer": "footer bottom copyright legal colophon imprint credits",
    "aside": "sidebar side aside widget related recommended popular trending more tags archive rail",
    "div": "ad ads advert advertisement sponsored sponsor promo banner cookie cookies consent notice popup modal overlay alert gdpr privacy "
           "warning message newsletter share social follow",
    "form": "form search login subscribe signup register contact newsletter",
    "section": "comments comment reply replies respond discussion responses feedback thread disqus",
}
# Sentences that such parts often hold, made up for the training layouts.
OTHER_TEXTS = (
    "Home", "About us", "Contact", "Log in", "Sign up", "Search", "Read more", "Next page", "Share this article", "Follow us", "Advertisement", "Sponsored",
    "We use cookies to improve your experience. By using this site you accept our cookie policy.", "Accept all cookies", "Subscribe to our newsletter",
    "Enter your e-mail address", "All rights reserved.", "© 2024 Terms of use Privacy policy", "Related articles", "Most read", "Leave a comment", "Reply",
    "Your browser is out of date. Please update it to view this site.", "3 comments", "Posted by a reader", "Great article, thanks for sharing!", "Name", "E-mail",
)


class Layouts:
    """Lays out texts of real pages anew: an article among other parts, under names that vary or are missing."""

    def __init__(self, articles: list[str], others: list[str], seed: int = 7):
        self.rng = np.random.default_rng(seed)
        self.articles, self.others = articles or ["text"], others or ["text"]
        self.texts: list[str] = []
        self.features: list[list[int]] = []
        self.labels: list[bool] = []
        self.lengths: list[int] = []

    def _pick(self, values):
        return values[self.rng.integers(len(values))]

    def any_texts(self, n: int) -> list[str]:
        """Texts of articles and other parts, or the same one all over."""
        different = n if self.rng.random() < 0.6 else 1
        return [self._pick(self._pick([self.articles, self.others, OTHER_TEXTS])) for _ in range(different)] * (n // different)

    def _element(self, tag: str, names: list[str], named: bool) -> tuple[int, ...]:
        plain = tag if self.rng.random() < 0.6 else self._pick(["div", "div", "section"])
        words = " ".join(self._pick(names) for _ in range(self.rng.integers(1, 3))) if named or plain != tag else ""
        return element_features(plain, words)

    def _add(self, elements: list[tuple[int, ...]], tag: str, text: str, linked: float, wanted: bool) -> None:
        self.texts.append(text)
        self.features.append(block_features([*elements, element_features(tag, "")], tag, len(text.split()), linked))
        self.labels.append(wanted)

    def _other(self, around: list[tuple[int, ...]]) -> None:
        kind = self._pick(list(OTHER_PARTS))
        part = [*around, self._element(kind, OTHER_PARTS[kind].split(), self.rng.random() < 0.8)]
        links = kind in ("nav", "aside", "header") and self.rng.random() < 0.6
        for _ in range(self.rng.integers(1, 7)):
            # Comments, and at times other parts, read like articles; only their place tells.
            source = self.articles if kind == "section" or self.rng.random() < 0.15 else self._pick([self.others, OTHER_TEXTS])
            self._add(part, self._pick(["li", "a", "div", "span"]) if links else self._pick(["p", "p", "div", "li", "h1", "h2", "h3", "label"]), self._pick(source), float(links), False)

    def add_page(self) -> None:
        """One more page, as block features, texts and labels."""
        before = len(self.texts)
        around = [element_features("html", ""), element_features("body", "")]
        if self.rng.random() < 0.4:
            around.append(element_features("div", self._pick(["container", "wrapper", "page", "site", "layout"])))
        for _ in range(self.rng.integers(0, 4)):
            self._other(around)
        article = [*around, self._element(self._pick(["article", "main"]), ARTICLE_NAMES, self.rng.random() < 0.6)]
        if self.rng.random() < 0.3:
            article.append(self._element("div", ARTICLE_NAMES, True))
        if self.rng.random() < 0.8:
            self._add(article, self._pick(["h1", "h1", "h2"]), " ".join(self._pick(self.articles).split()[:10]), 0.0, True)
        # Few pages have very many blocks.
        for _ in range(min(200, int(self.rng.lognormal(1.8, 0.9)) + 1)):
            if self.rng.random() < 0.1:
                self._other(article)
            tag = self._pick(["p"] * 8 + ["li", "h2", "h3", "blockquote", "pre", "td"])
            # An article may also say what menus and notices do.
            text = self._pick(self.articles if self.rng.random() < 0.93 else self._pick([self.others, OTHER_TEXTS]))
            self._add(article, tag, " ".join(text.split()[:6]) if tag in ("h2", "h3") else text, 0.0, True)
        for _ in range(self.rng.integers(0, 4)):
            self._other(around)
        self.lengths.append(len(self.texts) - before)


def train_on_pages(pages: list[str]) -> dict[str, np.ndarray]:
    """A network fitted to a few pages and to new layouts of their texts."""
    read = [page for page in map(read_blocks, pages) if page.texts]
    articles = [t for page in read for t, main in zip(page.texts, page.articles, strict=True) if main]
    others = [t for page in read for t, main in zip(page.texts, page.articles, strict=True) if not main]
    layouts = Layouts(articles, others)
    for _ in range(3 * SAMPLE_PAGES):
        layouts.add_page()
    for page in read:
        if any(page.articles):
            # Once as it is, and twice with texts from anywhere: where elements tell the article, words must not overrule them.
            for texts in (page.texts, layouts.any_texts(len(page.texts)), layouts.any_texts(len(page.texts))):
                layouts.texts += texts
                layouts.features += page.features
                layouts.labels += page.articles
                layouts.lengths.append(len(page.texts))
    return block_labeller.train(as_sequences(layouts.lengths, layouts.features, layouts.texts), np.array(layouts.labels, np.float32))


# ---- extraction --------------------------------------------------------------


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` with a line per block, and ``n_chars``."""
    filled = pages.select("html").where("html <> ''")
    sample = filled.orderBy(F.xxhash64("html"), "html").limit(SAMPLE_PAGES).toArrow().column("html").to_pylist()
    shared = pages.sparkSession.sparkContext.broadcast(train_on_pages(sample))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in (some for rows in batches for some in byte_slices(rows, "html", PART_BYTES)):
            read = [read_blocks(html) for html in batch.column("html").to_pylist()]
            texts = [text for page in read for text in page.texts]
            lengths = [len(page.texts) for page in read]
            wanted = block_labeller.label(as_sequences(lengths, [f for page in read for f in page.features], texts), weights) > 0.5
            edges = np.concatenate(([0], np.cumsum(lengths))).tolist()
            kept = ["\n".join(t for t, w in zip(texts[a:b], wanted[a:b], strict=True) if w) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(kept, pa.string()),
                "n_chars": pa.array([len(text) for text in kept], pa.int64()),
            })

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
