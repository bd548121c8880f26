"""Main text of web pages, by a template learned for each host.

Pages of one host share a template. A template here is a regular expression without unions over page
elements: every element is required or optional, single or repeated, and holds other elements or a text
slot. It starts as one page and is aligned with the next; elements that only one side has become
optional, runs that differ in length become repeated, and texts that differ become open slots. Partial
templates of many tasks are merged in the same way. The finished template tells which elements can hold
the article and which parts inside them belong to the site. Each page is read by the best of these elements
that it has, and a page without any by a template of its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellcast.session import materialize

#: Hosts whose templates a task holds before it hands them on and starts anew.
HELD_HOSTS = 5000
#: Elements in one sequence of a template; a longer one becomes a repeated group with each kind once.
LONGEST_SEQUENCE = 60
LONGEST_PERIOD = 4
#: Text that is the same on at least this many pages, where most other text differs, belongs to the site.
SITE_TEXT_PAGES = 5

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>"""
    r"|<[a-z/!?][^>]*(?:>|\Z)"
    r"|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""(?<![\w:.-])(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

VOID = set("area base col embed img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var".split()
)
#: An open element of the first kind ends where one of the second kind starts.
ENDS_AT = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option"},
}
#: Elements that mean nothing by themselves: one that holds blocks is another kind than one that holds only text.
GENERIC = {"div", "section", "span"}
SITE_TAGS = set("nav footer aside form button menu dialog head audio video canvas".split())
#: Words in an element's class, id or role that mark parts of the site rather than of the article.
SITE_WORDS = set(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar rail footer masthead cookie cookies consent gdpr notice notification alert popup "
    "modal overlay newsletter subscribe subscription signup login share sharing social related recommended comment "
    "comments respond reply replies disqus discussion pagination pager widget toolbar search copyright disclaimer "
    "complementary contentinfo".split()
)
ARTICLE_WORDS = set("article articlebody main story post entry content".split())
#: Those that also count inside an article, and the elements that they count on there. Headings, paragraphs and
#: marked-up words of an article are its text, whatever they are called.
INNER_SITE_WORDS = SITE_WORDS - set("discussion copyright search social notice notification alert disclaimer rail reply replies".split())
CONTAINERS = set("div section ul ol dl table nav".split())
#: Words of an id that say nothing about what the element is for.
PLAIN_ID_WORDS = set("area body box container form inner list outer section thread wrap wrapper".split())
#: Blocks in blocks that a page is read with. Deeper ones count as part of the block around them, unless their tag
#: sets them apart.
DEEPEST = 60
SET_APART = {"article", "main", "header"}
HEADINGS = {"h1", "h2"}


@dataclass
class Part:
    """An element of a template, or of a page before it is merged into one; ``#group`` is a repeated sequence."""

    key: str
    parts: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    text: str | None = ""  # the text outside inner blocks; null: an open slot
    size: int = 0  # characters of that text over all pages, and those of them inside links
    linked: int = 0

    @property
    def tag(self) -> str:
        return self.key.partition(" ")[0]

    @property
    def words(self) -> set[str]:
        return set(self.key.split(" ")[1:])

    def dump(self) -> list:
        return [self.key, [p.dump() for p in self.parts], self.optional, self.repeated, self.pages, self.text, self.size, self.linked]

    @classmethod
    def load(cls, row: list) -> Part:
        return cls(row[0], [cls.load(p) for p in row[1]], *row[2:])


@dataclass
class Block:
    """A block element of a page: texts and inner blocks in page order."""

    key: str
    content: list[str | Block] = field(default_factory=list)
    linked: int = 0
    depth: int = 0

    @property
    def kind(self) -> str:
        """The key by which templates know the element."""
        holds_blocks = self.key.partition(" ")[0] in GENERIC and any(isinstance(c, Block) for c in self.content)
        return f"{self.key} #" if holds_blocks else self.key


@lru_cache(maxsize=50_000)
def element_key(tag: str, attributes: str) -> str:
    """The tag and the words of its class, id, role and itemprop that tell what it is for.

    Other words, such as those of a page's title in an id, would make a new kind of element of every page. An id
    only counts if it says nothing else: ``related-work`` isn't ``related``.
    """
    known = set()
    for m in ATTRIBUTE.finditer(attributes):
        value = re.sub(r"([a-z])([A-Z])", r"\1 \2", m[2] or m[3] or m[4] or "").lower()
        words = set(re.findall(r"[a-z]+", value))
        if m[1].lower() != "id" or words <= SITE_WORDS | ARTICLE_WORDS | PLAIN_ID_WORDS:
            known |= words & (SITE_WORDS | ARTICLE_WORDS)
    return " ".join([tag, *sorted(known)])


def parse_page(html: str) -> Block:
    """Blocks of a page. Inline elements leave only their text, unless their class marks them as the site's."""
    root = Block("body")
    open_blocks: list[tuple[str, Block]] = [("", root)]
    links = 0
    for token in TOKEN.finditer(html):
        text = token[5]
        if text is not None:
            text = unescape(text)
            open_blocks[-1][1].content.append(text)
            if links:
                open_blocks[-1][1].linked += len(text.strip())
            continue
        tag = (token[3] or "").lower()
        if not tag or tag in VOID:
            continue
        if tag in ("br", "hr"):
            open_blocks[-1][1].content.append("\n")
        elif tag in INLINE:
            links = max(0, links + (-1 if token[2] else 1)) if tag == "a" else links
            if token[2]:
                if open_blocks[-1][0] == tag:
                    open_blocks.pop()
            elif not SITE_WORDS.isdisjoint((key := element_key(tag, token[4])).split(" ")[1:]) and open_blocks[-1][1].depth < DEEPEST:
                block = Block(key, depth=open_blocks[-1][1].depth + 1)
                open_blocks[-1][1].content.append(block)
                open_blocks.append((tag, block))
        elif token[2]:
            for depth in range(len(open_blocks) - 1, 0, -1):
                if open_blocks[depth][0] == tag:
                    open_blocks[depth][1].content.append("\n")
                    del open_blocks[depth:]
                    break
            links = 0
        elif tag not in ("html", "body"):
            while len(open_blocks) > 1 and (
                open_blocks[-1][0] in ("p", *INLINE) or tag in ENDS_AT.get(open_blocks[-1][0], ())
            ):
                open_blocks.pop()
            block = open_blocks[-1][1]
            if block.depth < DEEPEST or (tag in SITE_TAGS | SET_APART and block.depth < 2 * DEEPEST):
                block = Block(element_key(tag, token[4]), depth=block.depth + 1)
                open_blocks[-1][1].content.append(block)
            else:
                block.content.append("\n")
            open_blocks.append((tag, block))
            links = 0
    return root


def as_template(block: Block) -> Part:
    """The template that fits this one page."""
    text = " ".join("".join(c for c in block.content if isinstance(c, str)).split())
    parts = fold_repeats([as_template(c) for c in block.content if isinstance(c, Block)])
    return Part(block.kind, parts, text=text if len(text) <= 200 else None, size=len(text), linked=block.linked)


def merge_parts(a: Part, b: Part, same_page: bool = False) -> Part:
    """The narrowest template that fits what either fits."""
    return Part(
        a.key,
        align(a.parts, b.parts, same_page),
        a.optional or b.optional,
        a.repeated or b.repeated or same_page,
        max(a.pages, b.pages) if same_page else a.pages + b.pages,
        a.text if a.text == b.text else None,
        a.size + b.size,
        a.linked + b.linked,
    )


def align(a: list[Part], b: list[Part], same_page: bool = False) -> list[Part]:
    """Both sequences in one: elements of equal keys along a longest common subsequence merge, others are optional."""
    if [p.key for p in a] == [p.key for p in b]:
        return [merge_parts(x, y, same_page) for x, y in zip(a, b, strict=True)]
    common = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            common[i][j] = common[i + 1][j + 1] + 1 if a[i].key == b[j].key else max(common[i + 1][j], common[i][j + 1])
    merged, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].key == b[j].key:
            merged.append(merge_parts(a[i], b[j], same_page))
            i, j = i + 1, j + 1
        else:
            from_a = j == len(b) or (i < len(a) and common[i + 1][j] >= common[i][j + 1])
            merged.append(a[i] if from_a else b[j])
            merged[-1].optional = True
            i, j = i + from_a, j + (not from_a)
    return fold_repeats(merged)


def fold_repeats(parts: list[Part]) -> list[Part]:
    """Turn runs of one element into a repeated element and repeated sequences of several into a group."""
    single: list[Part] = []
    for part in parts:
        if single and single[-1].key == part.key:
            single[-1] = merge_parts(single[-1], part, same_page=True)
        else:
            single.append(part)
    for period in range(2, LONGEST_PERIOD + 1):
        at = 0
        while at + 2 * period <= len(single):
            unit, end = [p.key for p in single[at : at + period]], at + period
            while [p.key for p in single[end : end + period]] == unit:
                end += period
            if end > at + period:
                inner = single[at : at + period]
                for start in range(at + period, end, period):
                    inner = [merge_parts(x, y, True) for x, y in zip(inner, single[start : start + period], strict=True)]
                pages = max(p.pages for p in inner)
                single[at:end] = [Part(f"#group {' '.join(unit)}", inner, repeated=True, pages=pages)]
            at += 1
    if len(single) > LONGEST_SEQUENCE:
        kinds: dict[str, Part] = {}
        for part in single:
            kinds[part.key] = merge_parts(kinds[part.key], part, True) if part.key in kinds else part
            kinds[part.key].optional = True
        single = list(kinds.values())
    return single


def total(part: Part, name: str) -> int:
    return getattr(part, name) + sum(total(p, name) for p in part.parts)


def open_size(part: Part) -> int:
    """Characters in open slots."""
    return (part.size if part.text is None else 0) + sum(map(open_size, part.parts))


def holds(part: Part, tags: set[str]) -> bool:
    return part.tag in tags or any(holds(p, tags) for p in part.parts)


def is_site(part: Part, whole: int, pages: int) -> bool:
    """Whether an element is part of the site: by its tag or its words, unless most of the text is in it.

    An element that also has an article's word need only hold most of a page where it occurs.
    """
    size = total(part, "size")
    if part.tag in SITE_TAGS:
        return part.tag != "form" or size * 2 < whole
    if part.tag == "header":
        return not holds(part, HEADINGS)
    if SITE_WORDS.isdisjoint(part.words) or part.tag == "#group" or holds(part, {"article", "main"} - {part.tag}):
        return False
    named = part.tag in ("article", "main") or not ARTICLE_WORDS.isdisjoint(part.words)
    return size * 2 < whole and not (named and size * 2 * pages >= whole * part.pages)


def is_site_inside(part: Part) -> bool:
    """Whether an element within an article is part of the site."""
    if part.tag in SITE_TAGS:
        return True
    if part.tag == "header":
        return not holds(part, HEADINGS)
    return part.tag in CONTAINERS and not INNER_SITE_WORDS.isdisjoint(part.words)


def find_articles(root: Part) -> list[Part]:
    """The elements that can hold the article, the best first: named ones, else the smallest with nearly all text."""
    whole = total(root, "size")
    named: list[tuple[int, int, Part]] = []

    def look(part: Part) -> None:
        for inner in part.parts:
            if not is_site(inner, whole, root.pages):
                if inner.tag in ("article", "main") or "main" in inner.words or "articlebody" in "".join(sorted(inner.words)):
                    named.append((inner.tag == "article", total(inner, "size"), inner))
                look(inner)

    look(root)
    if named:
        return [n[2] for n in sorted(named, key=lambda n: n[:2], reverse=True)]
    here = root
    while True:
        inner = [p for p in here.parts if not is_site(p, whole, root.pages)]
        if here.size or any(p.tag in HEADINGS for p in inner):
            return [here]
        sizes = [total(p, "size") - total(p, "linked") for p in inner]
        if not inner or max(sizes) < 0.8 * sum(sizes) or not inner[sizes.index(max(sizes))].parts:
            return [here]
        here = inner[sizes.index(max(sizes))]


def reading_rules(root: Part) -> list:
    """The template as [key, verdict, inner rules].

    A verdict from 1 on starts the article if the page has none with a smaller one, 0 leaves it, null goes on as above.
    """
    ranks = {id(part): rank for rank, part in enumerate(find_articles(root), 1)}

    def rules(part: Part, article: Part | None, varied: bool) -> list:
        verdict = ranks.get(id(part))
        if verdict:
            article, varied = part, open_size(part) * 2 > total(part, "size") and part.pages >= SITE_TEXT_PAGES
        elif article and part is not root:
            fixed = varied and total(part, "size") > 0 and not part.optional and part.pages == article.pages and open_size(part) == 0
            if is_site_inside(part) or fixed:
                verdict = 0
        return [part.key, verdict, [rules(p, article, varied) for p in part.parts]]

    return rules(root, None, False)


def flat_rules(rules: list) -> list:
    """Inner rules with those of groups in place of the groups."""
    return [r for inner in rules[2] for r in (flat_rules(inner) if inner[0].startswith("#group") else [inner])]


def with_rules(block: Block, rules: list) -> Iterator[tuple[str | Block, list]]:
    """The content of a block, each inner block with its rules."""
    inner, at = flat_rules(rules), 0
    for part in block.content:
        if isinstance(part, str):
            yield part, []
            continue
        kind = part.kind
        ahead = next((i for i in (*range(at, len(inner)), *range(at)) if inner[i][0] == kind), None)
        at = at if ahead is None else ahead
        yield part, inner[ahead] if ahead is not None else [kind, None, []]


def best_article(block: Block, rules: list) -> float:
    """The smallest verdict that starts an article on this page; infinite without one."""
    inner = (best_article(part, found) for part, found in with_rules(block, rules) if isinstance(part, Block))
    return min(rules[1] or float("inf"), min(inner, default=float("inf")))


def read_article(block: Block, rules: list, article: float, inside: bool, out: list[str]) -> None:
    """Append the text of the elements with verdict ``article``; blocks and line breaks are set apart by white space."""
    inside = rules[1] != 0 and (inside or rules[1] == article)
    for part, found in with_rules(block, rules):
        if isinstance(part, Block):
            out.append("\n")
            read_article(part, found, article, inside, out)
            out.append("\n")
        elif inside:
            out.append(part)


def read_page(html: str, rules: list) -> str:
    """The article of a page by its host's rules, or by its own structure if it has none of their articles."""
    page, out = parse_page(html), []
    article = best_article(page, rules)
    if article == float("inf"):
        rules = reading_rules(as_template(page))
        article = best_article(page, rules)
    read_article(page, rules, article, False, out)
    return " ".join("".join(out).split())


def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One template for each host of a task's pages."""
    held: dict[str, Part] = {}

    def hand_on() -> pd.DataFrame:
        rows = [(host, json.dumps(part.dump())) for host, part in held.items()]
        held.clear()
        return pd.DataFrame(rows, columns=["host", "template"])

    for rows in batches:
        for host, html in zip(rows["host"], rows["html"], strict=True):
            page = as_template(parse_page(html))
            held[host] = merge_parts(held[host], page) if host in held else page
            if len(held) > HELD_HOSTS:
                yield hand_on()
    yield hand_on()


def merge_templates(rows: pd.DataFrame) -> pd.DataFrame:
    """Rules of one host from its partial templates, merged pairwise."""
    parts = [Part.load(json.loads(t)) for t in sorted(rows["template"])]
    while len(parts) > 1:
        parts = [merge_parts(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    return pd.DataFrame({"host": rows["host"].iloc[:1], "rules": [json.dumps(reading_rules(parts[0]))]})


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with a column ``main_text``: the article of each page, white space as single spaces.

    The text is empty if a page has none; null or empty html gives an empty text. Pages without a url
    share one template. Every page of a host takes part in its template, repeated rows included. An
    input column named ``main_text`` or ``host`` is replaced or dropped.
    """
    hosts = F.lower(F.coalesce(F.regexp_extract(F.col(url), "://([^/?#]*)", 1), F.lit("")))
    pages = pages.withColumn("host", hosts)
    partial = pages.where(F.length(html) > 0).select("host", F.col(html).alias("html")).mapInPandas(learn, "host string, template string")
    rules = materialize(partial.groupBy("host").applyInPandas(merge_templates, "host string, rules string"), "page-rules")

    @F.arrow_udf("string")
    def read(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        parsed = lru_cache(maxsize=1000)(json.loads)
        for texts, host_rules in batches:
            found = [
                read_page(text.as_py(), parsed(rule.as_py())) if rule.is_valid and text.is_valid else ""
                for text, rule in zip(texts, host_rules, strict=True)
            ]
            yield pa.array(found, pa.string())

    return pages.join(rules, "host", "left").withColumn("main_text", read(F.col(html), F.col("rules"))).drop("host", "rules")
