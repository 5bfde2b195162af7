"""Main text of web pages by tag-path ratios."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.llm.tables import whole_text
from daybrief.sources.tables import read_table

THRESHOLD = 0.1
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_UNFINISHED = re.compile(r"<[a-zA-Z/!?]")
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_MARKS = re.compile(r"[.,;:!?…。，、！？]")
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style noscript template textarea title svg annotation annotation-xml iframe object select button".split())
_BLOCK = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements and name parts that mark menus, adverts, notices, forms and comments.
_ASIDE = set("aside dialog footer form head header menu nav".split())
_ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: What such names are joined with. Inside an article, "related-posts" marks an aside, but "related-work" none.
_ASIDE_KINDS = set(
    "area articles bar block body box button buttons container count form group icons inner item items link links list "
    "news posts section slot stories text thread title top bottom unit wrap wrapper".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Name parts of an article's own elements, and names that only tell what stands beside an element.
_ARTICLE_NAMES = set("article entry post story".split())
_LAYOUT = re.compile(r"\b(?:has|with|no)[-_]+[a-z0-9]+")


class TagPath:
    """A path of block elements from the page down, with what it says about the text in it.

    Elements of one name and the same hints side by side share their path. Depths count elements
    from the outside; each path is worked out once, from the path around it.
    """

    def __init__(self, around: TagPath | None = None, name: str = "", hints: str = ""):
        self.around, self.name, self.within = around, name, {}
        self.depth = self.named_aside = 0
        self.article: TagPath | None = None
        self.aside = self.in_article = False
        if around is None:
            return
        self.depth, inside = around.depth + 1, around.article is not None
        self.aside = around.aside or name in _ASIDE and not (inside and name == "header")
        # The page, its main part and an outermost article are no asides, whatever they are called.
        trusted = name in ("html", "body", "main") or name == "article" and not around.in_article
        self.named_aside = self.depth if not trusted and _named_aside(name, hints, inside) else around.named_aside
        self.in_article = around.in_article or name == "article"
        # The outermost article, or else the main part.
        outermost = name == "article" and not around.in_article or name == "main" and not inside
        self.article = self if outermost else around.article

    def inner(self, name: str, hints: str) -> TagPath:
        """The path one element further in."""
        if (name, hints) not in self.within:
            self.within[name, hints] = TagPath(self, name, hints)
        return self.within[name, hints]


def all_around(paths: Iterable[TagPath]) -> list[TagPath]:
    """These paths and all paths around them, each once, innermost first."""
    found: set[TagPath] = set()
    for path in paths:
        while path and path not in found:
            found.add(path)
            path = path.around
    return sorted(found, key=lambda path: -path.depth)


class _OpenElements:
    """The elements open at a place of the page, innermost last, and the path of the blocks among them."""

    def __init__(self):
        self.names: list[str] = []
        self.count: Counter = Counter()
        self.path = TagPath()

    def push(self, name: str, hints: str) -> None:
        self.names.append(name)
        self.count[name] += 1
        if name in _BLOCK:
            self.path = self.path.inner(name, hints)

    def close(self, name: str) -> None:
        """End the innermost element of this name and all that it holds; without one, nothing."""
        while self.count[name]:
            last = self.names.pop()
            self.count[last] -= 1
            if last in _BLOCK:
                self.path = self.path.around
            if last == name:
                return


def text_blocks(page: str) -> Iterator[tuple[TagPath, str, int]]:
    """(path of block elements, text, characters inside links) of every block with visible text, in page order."""
    opened = _OpenElements()
    parts: list[str] = []
    at, linked, place = 0, 0, None

    def taken() -> Iterator[tuple[TagPath, str, int]]:
        nonlocal linked, place
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield place or opened.path, text, min(linked, len(text))
        parts.clear()
        linked, place = 0, None

    def add(text: str) -> None:
        nonlocal linked, place
        if text.strip():
            place = place or opened.path
            linked += len(text.strip()) if opened.count["a"] else 0
        parts.append(text)

    last = page.rfind(">") + 1
    while tag := _TAG.search(page, at, max(at, last)):
        add(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _BLOCK:
            yield from taken()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            opened.close(name)
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not tag[3].endswith("/"):
            if name in _BLOCK:
                opened.close("p")
            if name == "li" and opened.names[-1:] == ["li"]:
                opened.close("li")
            opened.push(name, " ".join(h.strip("\"'").lower() for h in _HINT.findall(tag[3])))
    rest = page[at:]
    unfinished = _UNFINISHED.search(rest)
    add(rest[: unfinished.start()] if unfinished else rest)
    yield from taken()


def _named_aside(name: str, hints: str, inside: bool) -> bool:
    """Whether an element's classes, id or role mark it as an aside.

    Inside an article, headings are often given ids made from their words, and so are sections. So
    headings are never judged there, and a name must say nothing else.
    """
    if inside and name in _HEADINGS:
        return False
    names = [set(re.split(r"[^a-z0-9]+", hint)) - {""} for hint in _LAYOUT.sub(" ", hints).split()]
    own = inside or any(words & _ARTICLE_NAMES for words in names)
    marks = _ASIDE_NAMES - {"header"} if own else _ASIDE_NAMES
    return any(words & marks and (not inside or words <= marks | _ASIDE_KINDS) for words in names)


def _without_asides(blocks: list[tuple[TagPath, str, int]]) -> list[tuple[TagPath, str, int]]:
    """The blocks outside asides; if that leaves no article, elements around one are not judged by name."""
    plain = [block for block in blocks if not block[0].aside]
    kept = [block for block in plain if not block[0].named_aside]
    if any(path.article for path, _, _ in blocks) and not any(path.article for path, _, _ in kept):
        kept = [block for block in plain if block[0].named_aside < (block[0].article.depth if block[0].article else 1)]
    return kept


def _container(paths: Iterable[TagPath], strong: list[TagPath]) -> TagPath:
    """The nearest element around all strong paths that also holds a heading, if there is one.

    Elements of one name side by side share a path, so the element around them is taken, except the body.
    """
    holders = {path.around or path for path in strong}
    held = Counter(holders)
    headed = set(all_around(path for path in paths if path.name in ("h1", "h2")))
    common = []
    for path in all_around(holders):
        if held[path] == len(holders):
            common.append(path)
        held[path.around] += held[path]
    found = next((path for path in common if path in headed and path.depth), common[0])
    return found.around if found.depth > 1 and found.around.name not in ("html", "body") else found


def _held_by(path: TagPath) -> set[TagPath]:
    """The path and all paths further in."""
    found, waiting = set(), [path]
    while waiting:
        path = waiting.pop()
        found.add(path)
        waiting.extend(path.within.values())
    return found


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """The article's blocks, joined by line feeds.

    Text length and punctuation are added up for each tag path and divided by its blocks. Each
    path is smoothed with its siblings. Both ratios are fused, less the share of link text. Paths
    that are not far below the page's average show where the article is: all blocks of an article
    element that holds one are kept, however short; without such an element, all blocks with more
    than links in the nearest container around these paths and a heading.
    """
    blocks = _without_asides(list(text_blocks(page)))
    own, around = defaultdict(lambda: [0, 0, 0, 0]), defaultdict(lambda: [0, 0, 0, 0])
    for path, text, linked in blocks:
        for sums in (own[path], around[path.around]):
            for i, amount in enumerate((1, len(text), len(_MARKS.findall(text)), linked)):
                sums[i] += amount
    fused = {}
    for path, (count, length, marks, linked) in own.items():
        near, near_length, near_marks, _ = around[path.around]
        ratio = (length / count + near_length / near) / 2
        fused[path] = ratio * (1 + (marks / count + near_marks / near) / 2) * (1 - linked / length)
    total = sum(length for _, length, _, _ in own.values())
    mean = sum(fused[path] * own[path][1] for path in own) / total if total else 0
    strong = [path for path in own if fused[path] > 0 and fused[path] >= threshold * mean]
    articles = {path.article for path in strong if path.article}
    kept = set(strong)
    if articles:
        kept.update(path for path in own if path.article in articles)
    elif strong:
        held = _held_by(_container(own, strong))
        kept.update(path for path in own if fused[path] > 0 and path in held)
    return "\n".join(text for path, text, _ in blocks if path in kept)


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page and its length in characters.

    Each page is read whole and by itself. A null or empty page gives an empty text; broken or
    unclosed tags are read as browsers do in simple cases; repeated rows stay; other columns are
    ignored.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), whole_text(html_col).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(extracted, f"id {kind}, url string, text string, n_chars bigint").withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts, forms and comments."""
    return extract_main_text(read_table(spark, folder, "pages"))
