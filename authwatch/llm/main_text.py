"""Main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each with the path of tags from the root to
it. Blocks of an article share few paths with much text and punctuation on each;
menus and notices put little text on theirs. Per path, the mean text length and
the mean number of punctuation marks are taken, smoothed over the paths in page
order and multiplied. Paths above a share of the page's strongest one mark
content. The article is the innermost element that holds nearly all marked text;
its other blocks, such as short headings, belong to it too, and so do a title and
lead that stand around it.

Elements whose tag or class declares them as something else (menus, footers,
adverts, forms, comments) are skipped with all that they hold. Forms and labelled
elements that wrap the page's content are not: there the ratios decide.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authwatch.config import ship_code

SKIPPED = frozenset(
    "head title script style noscript template nav header footer aside button select textarea iframe svg "
    "object canvas dialog menu".split()
)
#: Words of a class, id or role that declare an element as something other than the article.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer disqus footer header masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promotion related replies respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of readers' remarks, which can be longer than the article.
REMARKS = frozenset("comment comments disqus replies respond".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open element of the listed ones, as browsers do.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements of running text. Within an article, one is declared as something else by a whole class name only.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 li dd blockquote pre table figure figcaption".split())
#: Open elements from which on further ones replace the last, as browsers do; bounds the work on broken pages.
DEEPEST = 128
SCOPES = frozenset("ul ol dl table article section main body html div".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
SPACE = re.compile(r"\s+")
HEADING = re.compile(r"(^|/)h[1-6]$")
#: Share of the strongest path's value from which a path is content.
THRESHOLD = 0.25
#: Share of the marked text that the article's element holds.
COVERED = 0.9


class _Blocks(HTMLParser):
    """Collects ``[path, ancestors, parts]`` for each text block outside skipped tags.

    A part is ``(doubtful, linked, text)``: the forms and labelled elements around
    it, which ``wrongly_labelled`` judges once the page is read, and whether it is
    a link's.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, element number, skipped, doubtful, linked, inside an article.
        self.open: list[tuple[str, int, bool, tuple, bool, bool]] = []
        self.elements, self.blocks, self.fresh = 0, [], True
        self.remarks, self.titled, self.articles = set(), set(), []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            elif tag not in INLINE:
                self.fresh = True
            return
        if tag not in INLINE:
            self.fresh = True
            self._close_before({"p"} | ENDS.get(tag, set()))
        _, _, skipped, doubtful, linked, inside = self.open[-1] if self.open else ("", 0, False, (), False, False)
        apart = r"\s+" if inside and tag in TEXTUAL else r"[^a-z]+"
        labels = {w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(apart, v.lower())}
        self.elements += 1
        own_header = tag == "header" and inside  # holds the article's title, or else is one of the page's
        skipped = skipped or tag in SKIPPED and not own_header
        if tag == "form" or own_header or tag not in ("html", "body", "article", "main") and labels & LABELS:
            doubtful = (*doubtful, self.elements)
            if labels & REMARKS:
                self.remarks.add(self.elements)
        if tag in ("main", "h1") and not skipped:
            self.titled.update(e for e in doubtful if e != self.elements)
        if tag in ("main", "article") and not skipped:
            self.articles.append(doubtful)
        del self.open[DEEPEST - 1 :]
        self.open.append((tag, self.elements, skipped, doubtful, linked or tag == "a", inside or tag in ("article", "main")))

    def wrongly_labelled(self) -> set[int]:
        """Doubtful elements that hold the main element, the title, most of the text or the page's only articles.

        One block of text, such as an advert longer than the article, is no wrapper if there is an article.
        """
        held: dict[int, list[int]] = defaultdict(lambda: [0, 0])
        total = 0
        for _, _, parts in self.blocks:
            for doubtful, _, text in parts:
                total += len(text.strip())
                for element in doubtful:
                    held[element][0] += len(text.strip())
            for element in {e for doubtful, _, _ in parts for e in doubtful}:
                held[element][1] += 1
        most = {e: n for e, (size, n) in held.items() if 2 * size > total and e not in self.remarks}
        kept = self.titled | {e for e, n in most.items() if n > 1}
        if not any(kept.issuperset(doubtful) for doubtful in self.articles):
            kept |= set(most) | {e for doubtful in self.articles for e in doubtful if e not in self.remarks}
        return kept

    def _close_before(self, tags: set[str]) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                del self.open[i:]
            elif self.open[i][0] in SCOPES:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break
            if tag in INLINE and self.open[i][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            return
        if self.fresh:
            if not data.strip():
                return
            outer = [(t, n) for t, n, *_ in self.open if t not in INLINE]
            self.blocks.append(("/".join(t for t, _ in outer), [n for _, n in outer], []))
            self.fresh = False
        self.blocks[-1][2].append((*(self.open[-1][3:5] if self.open else ((), False)), data))


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, parted by empty lines; empty if there is none."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    kept, blocks, links = parser.wrongly_labelled(), [], []
    for path, inside, parts in parser.blocks:
        parts = [(linked, text) for doubtful, linked, text in parts if kept.issuperset(doubtful)]
        if text := SPACE.sub(" ", "".join(text for _, text in parts)).strip():
            blocks.append((path, inside, text))
            links.append(2 * sum(len(text.strip()) for linked, text in parts if linked) > len(text))
    if not blocks:
        return ""

    paths: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, _, text in blocks:
        for i, n in enumerate((1, len(text), len(PUNCTUATION.findall(text)))):
            paths[path][i] += n
    ratios = [(chars / n, (marks + 1) / n) for n, chars, marks in paths.values()]
    smooth = [
        [(2 * ratios[i][k] + ratios[max(i - 1, 0)][k] + ratios[min(i + 1, len(ratios) - 1)][k]) / 4 for k in (0, 1)]
        for i in range(len(ratios))
    ]
    fused = [length * marks for length, marks in smooth]
    content = {path for path, value in zip(paths, fused, strict=True) if value >= THRESHOLD * max(fused)}

    held: dict[int, int] = defaultdict(int)
    for path, inside, text in blocks:
        if path in content:
            for element in inside:
                held[element] += len(text)
    total = sum(len(text) for path, _, text in blocks if path in content)
    # An element that is one block's own is no article, unless the page has one block only.
    spanning = held if len(blocks) == 1 else {e for _, inside, _ in blocks for e in inside[:-1]}
    article = max((e for e, n in held.items() if n >= COVERED * total and e in spanning), default=None)
    chosen = [article is None or article in inside for _, inside, _ in blocks]
    if article is not None:
        chosen = _widened(article, chosen, blocks, links, content)
    return "\n\n".join(text for (_, _, text), own in zip(blocks, chosen, strict=True) if own)


def _widened(article: int, chosen: list[bool], blocks: list, links: list[bool], content: set[str]) -> list[bool]:
    """The chosen blocks with those, such as title and lead, that stand around the article's element.

    Inside an article or main element that is all but link lists. Elsewhere it is
    what the outermost element holds that adds only headings and content.
    """
    path, inside, _ = blocks[chosen.index(True)]
    outer = list(zip(path.split("/"), inside, strict=True))[: inside.index(article) + 1]
    if declared := [element for tag, element in outer if tag in ("article", "main")]:
        return [own or declared[-1] in b[1] and not link for own, b, link in zip(chosen, blocks, links, strict=True)]
    chosen, rest = chosen.copy(), [i for i, own in enumerate(chosen) if not own]
    for depth in range(len(outer) - 2, -1, -1):
        new = [i for i in rest if blocks[i][1][depth : depth + 1] == [outer[depth][1]]]
        if any(links[i] or blocks[i][0] not in content and not HEADING.search(blocks[i][0]) for i in new):
            break
        for i in new:
            chosen[i] = True
        rest = [i for i in rest if not chosen[i]]
    return chosen


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: ``page_id, url, text, n_chars``.

    A null page counts as empty, and an empty one has an empty text. Repeated rows
    give repeated results. Other columns are ignored.
    """
    ship_code()
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [main_text(h.as_py() or "") for h in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
