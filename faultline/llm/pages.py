"""Main text of web pages by wrapper induction.

Pages of a host share a template. Their block elements are aligned by path, the
labels from the root down. Text that most pages have at the same path is
template; what varies there is content, unless the element lies in a region
that is never part of an article, such as a menu.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator, Set
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import run_dir

#: Elements that stand as blocks of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
#: Elements whose text is never that of an article.
SKIPPED = frozenset("aside button canvas datalist dialog footer form iframe menu nav noscript object select svg template".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening element closes, and the elements that this does not reach over.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
}
#: Words in class, id and role that name regions outside the article.
OUTSIDE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disqus footer gdpr hidden login menu modal nav navbar navigation newsletter notice notices "
    "outbrain pagination popup promo promoted recommended related replies reply search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe taboola toolbar widget".split())
HEADS = frozenset("header masthead topbar".split())
#: Words that may stand beside those without changing what a name says, as in site-footer.
BESIDE = frozenset("area bar block body bottom box container content form group id inner item left line link links list main "
                   "page panel post primary right secondary section site text top wrap wrapper".split())
MAX_DEPTH = 60

_ATTRIBUTE = r"""[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)?+)?+"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/=]++|{_ATTRIBUTE})*+)>")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CLASS = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open block element. Siblings of one label have one path."""

    tag: str
    path: int
    region: str


class Block(NamedTuple):
    """A text, where it stands and whether it is a list item of links only."""

    path: int
    region: str
    text: str
    link_item: bool


def _key(path: int, text: str) -> int:
    """A number for ``text`` at ``path``, the same in every process."""
    data = path.to_bytes(8, "big", signed=True) + text.encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


_path = lru_cache(10_000)(_key)


def _label(tag: str, attributes: str) -> str:
    """What elements of one role share on all pages: the tag and the classes
    without digits. Ids and numbered classes often name a single page."""
    match = _CLASS.search(attributes)
    return " ".join([tag, *sorted({c for c in match[match.lastindex].split() if not re.search(r"\d", c)})]) if match else tag


def _says(names: list[str], words: Set[str]) -> bool:
    """Whether one of the names is one of the words, perhaps with ``BESIDE``
    words; no-sidebar and comments-closed are other names."""
    parts = ({w.lower() for w in _WORDS.findall(name)} for name in names)
    return any(not p.isdisjoint(words) and p <= words | BESIDE for p in parts)


def _region(parent: str, tag: str, names: list[str]) -> str:
    """Where an element stands: ``skip`` outside articles, ``article`` or
    ``main`` inside one, both for an article in the main part, else empty.

    Names hide neither the whole page nor articles for good: an article or main
    part that a name would leave out is ``hidden``.
    """
    if tag in SKIPPED or parent == "skip tag":
        return "skip tag"
    outside = tag not in ("html", "body") and _says(names, OUTSIDE)
    if tag in ("article", "main") and (outside or parent == "skip"):
        return "hidden"
    if outside or parent == "skip":
        return "skip"
    if not parent and (tag == "header" or tag not in ("html", "body") and _says(names, HEADS)):
        return "skip tag" if tag == "header" else "skip"
    if parent == "hidden" or "article" in parent:
        return parent
    if tag == "article":
        return f"{parent} article".strip()
    return "main" if tag == "main" or "main" in names else parent


def parse(page: str | None) -> tuple[set[int], list[Block]]:
    """The paths of the elements of a page, without skipped regions, and its
    blocks of text in order.

    Markup may be cut off or nested wrongly. Elements deeper than
    ``MAX_DEPTH`` have the path of the one there, but regions of their own.
    """
    root = Element("html", 0, "")
    stack, paths, blocks, run, linked, link, at = [root], {root.path}, [], [], 0, 0, 0
    page = page or ""

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            blocks.append(Block(stack[-1].path, stack[-1].region, text, stack[-1].tag == "li" and linked >= len("".join(run).strip())))
        run.clear()
        linked = 0

    def close(tags: set[str], limit: set[str]) -> None:
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in tags:
                flush()
                del stack[k:]
                return
            if stack[k].tag in limit:
                return

    while at < len(page):
        start = page.find("<", at)
        text = page[at:start] if start >= 0 else page[at:]
        run.append(text)
        linked += len(text) if link else 0
        if start < 0:
            break
        if page.startswith("<!--", start):
            end = page.find("-->", start + 4)
            at = end + 3 if end >= 0 else len(page)
            continue
        match = _TAG.match(page, start)
        if not match:
            if re.match(r"</?[a-zA-Z!?]|<[!?]", page[start:start + 3]):
                end = page.find(">", start)
                at = end + 1 if end >= 0 else len(page)
            else:
                run.append("<")
                at = start + 1
            continue
        at, closing, tag = match.end(), bool(match[1]), match[2].lower()
        if tag == "br":
            run.append(" ")
        elif tag == "a":
            link = 0 if closing else 1
        elif tag in RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in BLOCKS or tag in SKIPPED:
            if closing:
                close({tag}, set())
                continue
            flush()
            if tag in BLOCKS:
                close({"p"}, {"td", "th", "table", "button"})
            if tag in CLOSES:
                close(*CLOSES[tag])
            if tag in VOID:
                continue
            parent, names = stack[-1], [m.strip("\"'") for m in _NAMES.findall(match[3])]
            region = _region(parent.region, tag, [name for n in names for name in n.split()])
            path = _path(parent.path, _label(tag, match[3])) if len(stack) < MAX_DEPTH else parent.path
            stack.append(Element(tag, path, region))
            if region[:4] != "skip":
                paths.add(path)
    flush()
    return paths, blocks


def _size(blocks: list[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def main_text(page: str | None, template: Set[int] = frozenset()) -> str:
    """The article of a page: its blocks in order, one on each line.

    Blocks of the article element count, or those of the main part if most of
    it is outside its articles. Without either, all blocks outside skipped
    regions count but list items that are only links, or those of an article
    that only its name hides, if they are more. Texts of the host's
    ``template`` are left out unless nothing else is there, as on copies of
    one page.
    """
    _, blocks = parse(page)
    article, main = ([b for b in blocks if kind in b.region] for kind in ("article", "main"))
    chosen = article if 2 * _size(article) >= _size(main) else main
    if not chosen:
        free, hidden = ([b for b in blocks if b.region == kind and not b.link_item] for kind in ("", "hidden"))
        chosen = free if _size(free) >= _size(hidden) else hidden
    own = [b for b in chosen if _key(b.path, b.text) not in template]
    return "\n".join(b.text for b in own or chosen)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of a batch have each path, with a null text, and each
    text at a path."""
    for batch in batches:
        found: Counter[tuple[str, int, int | None]] = Counter()
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
            paths, blocks = parse(page.as_py())
            found.update((host, path, None) for path in paths)
            found.update({(host, b.path, _key(b.path, b.text)) for b in blocks if b.region[:4] != "skip"})
        hosts, paths, texts = zip(*found, strict=True) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(paths, pa.int64()), pa.array(texts, pa.int64()), pa.array(found.values(), pa.int64())],
            names=["host", "path", "text", "pages"])


def host_templates(pages: DataFrame) -> DataFrame:
    """The template of each host from columns host and html: the keys of the
    texts that at least 70% of its pages with a path have there, given three
    such pages.

    Every page counts. Of the texts, only those on three pages or more, the
    fewest that can be template, are compared with the pages of their path.
    """
    spark, schema = pages.sparkSession, "host string, path long, text long, pages long"
    stored = run_dir(spark, "page_counts")
    pages.mapInArrow(_counts, schema).groupBy("host", "path", "text").agg(F.sum("pages").alias("pages")).where("pages >= 3").write.parquet(stored)
    counts = spark.read.schema(schema).parquet(stored)
    paths = counts.where("text IS NULL").select("host", "path", F.col("pages").alias("all_pages"))
    return (counts.where("text IS NOT NULL").join(paths, ["host", "path"]).where("10 * pages >= 7 * all_pages")
            .groupBy("host").agg(F.collect_list("text").alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    A null or empty page has an empty text. Pages without a url share one
    template. Rows that repeat a page are extracted each. Columns other than
    page_id, url and html are not read.

    Templates are stored, and Spark joins them to the pages by broadcast or
    shuffle as their size allows.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    own = pages.select("page_id", "url", "html", host.alias("host"))
    stored = run_dir(pages.sparkSession, "page_templates")
    host_templates(own.where("html IS NOT NULL").select("host", "html")).write.parquet(stored)
    templates = pages.sparkSession.read.schema("host string, template array<long>").parquet(stored)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, frozenset[int]] = {}
        for batch in batches:
            texts = []
            for name, page, template in zip(batch.column("host").to_pylist(), batch.column("html"), batch.column("template"), strict=True):
                if name not in known:
                    if len(known) >= 1000:
                        known.clear()
                    known[name] = frozenset(template.as_py() or ())
                texts.append(main_text(page.as_py(), known[name]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)
    return own.join(templates, "host", "left").select("page_id", "url", "html", "host", "template").mapInArrow(
        extract, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long")
