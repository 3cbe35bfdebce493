"""Main-text extraction with page templates deduced from each host's pages.

The tokens of a page are its elements and its blocks of text. Tokens that
occur equally often on each page of a host have one occurrence vector and
form a class. A class that holds markup is a layer of the template: all pages
have the outermost one, some pages have further ones. Text in such a class is
the template's own; what differs between pages fills the slots. The article is
the innermost element of the outermost layer that holds most of the host's
text outside menus, notices and the like.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

MAIN_SHARE = 0.9
ALL_SHARE = 0.9  # of a host's pages count as all, so a few deviating pages change nothing
LAYER_SHARE = 0.1  # of a host's pages, at least, have each layer of its template
LAYER_PAGES = 3  # that share a text, at least, show a pattern; two may just be copies
DEEPEST = 512  # elements inside one another; further ones count as siblings, as in browsers
# A quote opens a value only after "=", and what is never closed ends with the page. No branch reads a page's rest
# in vain, so time grows with the page's length, however broken it is.
PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]+)""", re.I)
# Elements, and whole names in class, id or role, that mark everything but the article.
ASIDE_TAGS = frozenset("nav header footer aside button select menu dialog head label legend".split())
ASIDE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|nav|navbar|navigation|newsletter"
    r"|notices?|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe)")
PLAIN_WORD = r"(?:site|user|reader|global|top|bottom|left|right|list|slot|box|item|unit|block|area|section|wrap|wrapper|container|widget|\d+)"
ASIDE_NAMES = re.compile(rf"(?:^|\s)(?:{PLAIN_WORD}[_-])*{ASIDE_WORD}(?:[_-](?:{ASIDE_WORD}|{PLAIN_WORD}))*(?:$|\s)", re.I)
# Elements that hold an article or more, whatever their names say.
WHOLE_TAGS = frozenset("html body main article".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong"
                   " sub sup time u var wbr".split())
# Elements that hold one block of an article, never a whole one.
BLOCKS = INLINE | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr td th caption figcaption hr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text names what follows. It belongs to the article even if all pages have it.
CAPTIONS = HEADINGS | {"dt", "th", "caption"}
IN_ARTICLE_HEADER = -1  # the mark of an article's own header, of which only the headings are kept
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def walk(page: str) -> Iterator[tuple[tuple[str, ...], tuple[int, ...] | None, bool, str]]:
    """(open elements, numbers of those whose names mark an aside or None
    inside an aside's tag, whether a new block starts, text) for every tag and
    run of text, in page order."""
    stack: list[tuple[str, str, tuple[int, ...] | None]] = []
    names: tuple[str, ...] = ()
    for piece in PIECES.finditer(page):
        if tag := piece[3]:
            tag = tag.lower()
            if piece[2]:
                at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
                if at is not None:
                    del stack[at:]
            elif tag not in VOID:
                if stack and tag in ("p", "li", "tr", "td", "th", "option") and stack[-1][0] == tag:
                    stack.pop()
                labels = " ".join(NAMED.findall(piece[4])) if piece[4] else ""
                marks = stack[-1][2] if stack else ()
                if tag == "header" and marks is not None and any(s[0] == "article" for s in stack):
                    marks = (*marks, IN_ARTICLE_HEADER)
                elif tag in ASIDE_TAGS:
                    marks = None
                elif marks and tag in HEADINGS:
                    marks = tuple(mark for mark in marks if mark != IN_ARTICLE_HEADER)
                elif marks is not None and (tag == "form" or labels and tag not in WHOLE_TAGS and ASIDE_NAMES.search(labels)):
                    marks = (*marks, piece.start())
                if len(stack) == DEEPEST:
                    stack.pop()
                stack.append((tag, f"{tag}.{labels}" if labels else tag, marks))
            names = tuple(s[1] for s in stack)
            yield names, stack[-1][2] if stack else (), tag not in INLINE, " " if tag == "br" else ""
        elif piece[0][0] != "<" or piece[0] == "<":
            yield names, stack[-1][2] if stack else (), False, piece[0]


def asides(letters: Counter) -> set[tuple[int, ...]]:
    """The marks, of those with so many letters each, that stand for an aside.
    An element that holds most of the page's text is none, whatever its name,
    and nor is a form around the whole page."""
    held = Counter()
    for marks, n in letters.items():
        for mark in marks:
            held[mark] += n
    least = MAIN_SHARE * letters.total()
    return {marks for marks in letters if any(mark == IN_ARTICLE_HEADER or held[mark] < least or not least for mark in marks)}


def element_counts(steps: Iterable[tuple]) -> tuple[Counter, Counter, dict[str, int]]:
    """(times each element opens, letters of article-like text inside it, its
    depth) for the elements that can hold an article, from the steps of ``walk``."""
    opened, depth, before = Counter(), {}, ()
    inside: dict[tuple[int, ...], Counter] = defaultdict(Counter)
    sizes = Counter()
    for names, marks, _, text in steps:
        if not text and len(names) and (len(names) > len(before) or names != before[:len(names)]):
            if names[-1].split(".")[0] not in BLOCKS:
                opened[names[-1]] += 1
                depth.setdefault(names[-1], len(names))
        before = names
        if text and marks is not None:
            size = len(text.strip())
            sizes[marks] += size
            for name in set(names):
                inside[marks][name] += size
    dropped, letters = asides(sizes), Counter()
    for marks, counts in inside.items():
        if marks not in dropped:
            letters.update(counts)
    return opened, letters, depth


def text_blocks(steps: Iterable[tuple], main: str | None) -> list[tuple[str, str]]:
    """(path, text) of the blocks in the element ``main``, without asides; of
    the whole page if it has no such element."""
    blocks, found, sizes = [[]], False, Counter()
    for names, marks, new_block, text in steps:
        inside = main in names
        if inside and not found and main:
            blocks, found = [[]], True
        if new_block:
            blocks.append([])
        if text and marks is not None:
            sizes[marks] += len(text.strip())
            if inside or not found:
                blocks[-1].append((marks, text, names))
    dropped, lines = asides(sizes), []
    for block in blocks:
        if line := " ".join(html.unescape("".join(text for marks, text, _ in block if marks not in dropped)).split()):
            lines.append(("/".join(name.split(".")[0] for name in block[0][2]), line))
    return lines


def block_key(path: str, line: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{path} {line}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_text(page: str, main: str | None, constant: Collection[int] = ()) -> str:
    """The blocks of ``text_blocks``, one a line, without those whose keys are
    ``constant``. A page that they fill by half or more keeps them: it is one of
    several copies, and what they share is no template."""
    blocks = text_blocks(walk(page), main)
    own = [line for path, line in blocks if block_key(path, line) not in constant] if constant else []
    whole = [line for _, line in blocks]
    return "\n".join(own if 2 * sum(map(len, own)) > sum(map(len, whole)) else whole)


def page_tokens(page: str) -> Iterator[tuple[str | None, int | None, int, int, int]]:
    """(element, key of a block of text, times on the page, letters, depth); one of the first two is None."""
    steps = list(walk(page))
    opened, letters, depth = element_counts(steps)
    for name, n in opened.items():
        yield name, None, n, letters[name], depth[name]
    blocks = Counter(block_key(path, line) for path, line in text_blocks(steps, None) if CAPTIONS.isdisjoint(path.split("/")))
    for block, n in blocks.items():
        yield None, block, n, 0, 0


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["site", "page_key", "element", "block", "n", "letters", "depth"]
    types = [pa.string(), pa.int64(), pa.string(), *[pa.int64()] * 4]
    for batch in batches:
        rows = [(site, key, *token) for site, key, page in zip(*(batch.column(c).to_pylist() for c in names[:2] + ["html"]))
                for token in page_tokens(page or "")]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 7, types)], names)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page or "", main, frozenset(constant or ())) for page, main, constant in
                 zip(*(batch.column(c).to_pylist() for c in ("html", "main", "constant")))]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def site_templates(pages: DataFrame) -> DataFrame:
    """``site, main, constant``: the element that holds each site's articles,
    and the keys of the template's own blocks of text.

    ``pages`` has columns site, page_key and html. Rows with one page_key are
    versions of one page and count once. A token's occurrence vector is kept as
    one number, the combined hashes of its pages and counts there.
    """
    counts = pages.mapInArrow(_count_batches, "site string, page_key long, element string, block long, n long, letters long, depth long")
    once = counts.groupBy("site", "element", "block", "page_key").agg(*(F.max(c).alias(c) for c in ("n", "letters", "depth")))
    tokens = materialize(once.groupBy("site", "element", "block").agg(
        F.count("*").alias("pages"), F.count_if(F.col("n") == 1).alias("single"), F.sum("letters").alias("letters"),
        F.max("depth").alias("depth"), F.bit_xor(F.xxhash64("page_key", "n")).alias("vector"),
    ).where(F.col("element").isNotNull() | (F.col("pages") >= LAYER_PAGES)))
    sites = tokens.groupBy("site").agg(F.max("pages").alias("of"), F.max("letters").alias("all"))
    tokens = tokens.join(sites, "site").where(F.col("pages") >= LAYER_SHARE * F.col("of"))
    everywhere = F.col("pages") >= ALL_SHARE * F.col("of")
    layers = tokens.groupBy("site", F.when(~everywhere, F.col("vector")).alias("vector")).agg(
        F.max_by("element", F.when(
            everywhere & (F.col("single") >= ALL_SHARE * F.col("of")) & (F.col("letters") >= MAIN_SHARE * F.col("all")),
            F.struct("depth", "element"))).alias("main"),
        F.count("element").alias("elements"), F.collect_list("block").alias("constant"))
    return layers.where("elements > 0").groupBy("site").agg(
        F.max("main").alias("main"), F.flatten(F.collect_list("constant")).alias("constant"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages``.

    ``text`` is the page's article, one block a line, character references
    decoded and white space collapsed; empty if there is none or html is
    null. Text of the host's template is left out, but for headings. Pages without
    a url share one template. Repeated rows are each extracted. Other columns are ignored.
    Templates are saved first, so that Spark knows their size before it joins them to the pages.
    """
    keyed = pages.select(
        "page_id", "url", "html",
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)).alias("site"))
    templates = materialize(site_templates(keyed.select(
        "site", F.xxhash64(F.coalesce("url", F.col("page_id").cast("string"))).alias("page_key"), "html")))
    return keyed.join(templates, "site", "left").select("page_id", "url", "html", "main", "constant").mapInArrow(
        _text_batches, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
