"""Main text of web pages, by deducing each site's template.

Pages of one host are made from one template. Its tokens are found by their
occurrence vectors: tokens that occur equally often on each of the host's pages
form an equivalence class. Tokens are the containers of a page, named by their
place among the enclosing ones, and whole runs of text. Runs of text in a class
that is on many of the host's pages are the template's, and what remains are the
slots that the template was filled with. Pages with the same content count once,
so an article that a site holds many times is not taken for its template.

The main text is all slots but menus and other furniture. Furniture is known by
its tags, or proposed by its names and then judged by how much of the page's slot
text it holds. Vectors are compared by a hash that adds up over pages, so no
host's pages are gathered in one place, however many it has.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import stored
from crashlens.llm.words import chunks

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|iframe|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    # widgets go with their text, but one that is never closed ends before the text around it
    |<(?P<widget>svg|select|button|object)\b[^>]*+(?<!/)>(?:(?!<(?P=widget)\b|</(?:p|article|section|main|form|body)\b).)*?</(?P=widget)\s*>
    |<(?P<end>/?)(?P<tag>[a-z][^\s/><]*)(?P<attrs>(?:[^<>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-z!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = frozenset(
    "html body div section article main nav header footer aside form table ul ol dl figure details dialog fieldset menu".split()
)
#: Other tags that end a block of text; all the rest run on inside one.
BREAKS = frozenset(
    "address blockquote br caption center dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tbody td tfoot th thead tr".split()
)
#: Containers that never hold a page's main text.
FURNITURE_TAGS = frozenset("nav footer aside menu dialog".split())
#: Words in class, id and role attributes that propose a container as page furniture.
FURNITURE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
COMMENT_WORDS = frozenset("comment comments disqus".split())
#: Words that only say where or in what shape a container stands; with others, a name means something else.
_PLACE_WORDS = frozenset(
    """area bar block body bottom box button buttons container content div form global icons inner items left links list
    main media outer page panel primary right row secondary section site slot thread top unit wrap wrapper""".split()
)
_PART_WORDS = frozenset("article articles entry post posts stories".split())

#: A run of text is the template's if it is on this share of the host's pages, and on this many.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.5, 5


def _code(*parts: str | int) -> int:
    """A signed 64-bit code of all of ``parts``."""
    return int.from_bytes(blake2b("\0".join(map(str, parts)).encode(), digest_size=8).digest(), "little", signed=True)


def _means(name: frozenset[str], words: frozenset[str]) -> bool:
    """Whether a name says one of ``words`` and nothing else but a place."""
    return bool(name & words) and name <= words | FURNITURE_WORDS | _PLACE_WORDS | _PART_WORDS


class Container:
    """A container, coded by its place among the enclosing ones, and what its tags and names say of it."""

    __slots__ = ("tag", "code", "parent", "declared", "article", "main", "comment", "fixture", "proposed", "sole", "wraps", "words", "authored", "dropped")

    def __init__(self, tag: str, attrs: str, parent: Container | None):
        found = [(m[0].lower(), next(filter(None, m[1:]), "")) for m in _ATTRIBUTE.findall(attrs)] if attrs else []
        path = re.sub(r"\d+", "0", ".".join([tag, *(value for _, value in found)]).lower())
        self.tag, self.parent, self.words, self.authored = tag, parent, 0, 0
        # an even code; those of text are odd
        self.code = _code(parent.code if parent else "", path) & ~1
        names = {(key, frozenset(re.findall("[a-z]+", name))) for key, value in found for name in value.lower().split()}
        inside = parent is not None and (parent.article or parent.main)
        own_comment = any(_means(name, COMMENT_WORDS) for _, name in names)
        self.comment = own_comment or (parent is not None and parent.comment)
        is_main = tag == "main" or any(name in ({"main"}, {"main", "content"}) for _, name in names)
        self.declared = (tag == "article" or is_main) and not self.comment
        self.article = (tag == "article" and not self.comment) or (parent is not None and parent.article)
        self.main = (is_main and not self.comment) or (parent is not None and parent.main)
        self.fixture = tag in FURNITURE_TAGS or (parent is not None and parent.fixture)
        if inside and tag == "section":
            # the id of an article's section is the anchor of its heading
            names = {(key, name) for key, name in names if key != "id"}
        self.proposed = tag not in ("html", "body", "article") and not is_main and (
            tag == "form"
            or any(_means(name, FURNITURE_WORDS) for _, name in names)
            or (not inside and (tag == "header" or any("header" in name and name <= _PLACE_WORDS | {"header"} for _, name in names)))
        )
        # a compound name that only contains such a word says less than the word alone
        self.sole = tag in ("form", "header") or any(len(name) == 1 and name <= FURNITURE_WORDS for _, name in names)
        self.wraps = self.dropped = False
        if self.declared:
            while parent and not parent.wraps:
                parent.wraps = True
                parent = parent.parent


class Block(NamedTuple):
    text: str
    container: Container


def page_blocks(source: str) -> tuple[list[Block], list[Container]]:
    """Blocks of text in page order, white space collapsed, and all containers."""
    here = Container("html", "", None)
    blocks, containers, held, at = [], [here], [], 0

    def close():
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append(Block(text, here))

    for m in _MARKUP.finditer(source):
        held.append(source[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in BREAKS:
            close()
        elif tag in CONTAINERS and tag != "html":
            close()
            if not m["end"]:
                here = Container(tag, m["attrs"], here)
                containers.append(here)
            else:
                up = here
                while up.parent and up.tag != tag:
                    up = up.parent
                here = up.parent or here
    held.append(source[at:])
    close()
    return blocks, containers


def _text_code(block: Block) -> int:
    return _code(block.container.code, block.text) | 1


def slot_text(blocks: list[Block], containers: list[Container], fixed: set[int]) -> str:
    """Text of all slots that are no furniture, in page order.

    In an article that the page itself declares, repeated text is the author's and
    stays; elsewhere the template's runs, ``fixed``, are left out. Comments go if
    the page has an article or holds as much other text. A container that holds most
    of the slot text does not go by its name, unless that is a plain one such as
    "ad" and the page's article stands elsewhere; nor does one that wraps an
    article, unless another one is the page's main text.
    """
    articles = any(c.article and not c.fixture for c in containers)

    def authored(c: Container) -> bool:
        return c.article or (c.main and not articles)

    slots = [b for b in blocks if not b.container.fixture and (authored(b.container) or not fixed or _text_code(b) not in fixed)]
    sizes = [b.text.count(" ") + 1 for b in slots]
    remarks = sum(n for b, n in zip(slots, sizes, strict=True) if b.container.comment)
    if remarks and (remarks * 2 <= sum(sizes) or any(authored(b.container) and not b.container.comment for b in slots)):
        slots = [b for b in slots if not b.container.comment]
        remarks = 0
    for b in slots:
        size = b.text.count(" ") + 1
        b.container.words += size
        b.container.authored += size * authored(b.container)
    for c in reversed(containers):
        if c.parent:
            c.parent.words += c.words
            c.parent.authored += c.authored
    page = containers[0]
    led = any(c.declared and c.words * 2 > page.words for c in containers)
    for c in containers:
        most = c.words * 2 > page.words and not (c.sole and page.authored) or c.authored * 2 > page.authored
        by_name = c.proposed and not most and (led or not c.wraps) and not (remarks and c.comment)
        c.dropped = by_name or (c.parent is not None and c.parent.dropped)
    return " ".join(b.text for b in slots if not b.container.dropped)


_TOKENS_DDL = "host string, content long, tokens array<struct<token: long, times: int>>"


def _tokens(batches):
    """The content of each page as a code, and its containers and text runs with how often they occur."""
    kind = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32())]))
    for batch in batches:
        for part in chunks(batch, "html"):
            contents, tokens = [], []
            for source in part.column("html").to_pylist():
                blocks, containers = page_blocks(source)
                found = Counter(c.code for c in containers if not c.fixture)
                # text in a declared article is never the template's
                found.update(_text_code(b) for b in blocks if not b.container.fixture and not b.container.article)
                contents.append(_code(slot_text(blocks, containers, set())))
                tokens.append([{"token": t, "times": n} for t, n in sorted(found.items())])
            yield pa.RecordBatch.from_arrays(
                [part.column("host"), pa.array(contents, pa.int64()), pa.array(tokens, kind)], names=["host", "content", "tokens"]
            )


def site_templates(pages: DataFrame) -> DataFrame:
    """One row per host with a template: ``fixed``, the codes of its runs of text.

    ``pages`` has ``host`` and ``html``. As a run is fixed only if it is on half of
    the host's distinct pages, there are at most twice as many as a page has on
    average.
    """
    distinct = pages.mapInArrow(_tokens, _TOKENS_DDL).groupBy("host", "content").agg(F.min("tokens").alias("tokens"))
    vectors = (
        distinct.select("host", "content", F.inline("tokens"))
        .groupBy("host", "token")
        .agg(F.bit_xor(F.xxhash64("content", "times")).alias("vector"), F.count("*").alias("pages"))
        .filter(F.col("pages") >= TEMPLATE_PAGES)
    )
    # the outermost container is on every page
    hosts = vectors.filter(F.col("token") == Container("html", "", None).code).select("host", F.col("pages").alias("all_pages"))
    common = vectors.join(hosts, "host").filter(F.col("pages") >= F.col("all_pages") * TEMPLATE_SHARE)
    # text is the template's if a whole class of tokens shares its vector
    text = F.when(F.col("token").bitwiseAND(1) == 1, F.col("token"))
    classes = common.groupBy("host", "vector").agg(F.count("*").alias("size"), F.collect_list(text).alias("texts"))
    return classes.filter("size > 1").groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("fixed"))


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", output: str = "main_text"
) -> DataFrame:
    """``pages`` with the main text of each page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space. A null or empty page has an empty
    text. Pages without a host share one template; a host with a single page is
    its own. Pages are told apart by their content, whatever ``id_col`` holds. Repeated rows get equal texts, an empty table gives an empty one,
    and a column named ``output`` is replaced.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    source = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    keyed = pages.select(host.alias("host"), source.alias("html"))
    templates = stored(site_templates(keyed.filter("html <> ''")), "site_templates").withColumnRenamed("host", "_host")
    names = [c for c in pages.columns if c != output]
    joined = pages.select(*names, host.alias("_host")).join(templates.select("_host", F.col("fixed").alias("_fixed")), "_host", "left")

    def extract(batches):
        for batch in batches:
            for part in chunks(batch, html_col):
                texts = []
                for source, fixed in zip(part.column(html_col).to_pylist(), part.column("_fixed").to_pylist(), strict=True):
                    texts.append(slot_text(*page_blocks(source or ""), set(fixed or ())))
                columns = [*(part.column(c) for c in names), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, output])

    return joined.mapInArrow(extract, joined.select(*names, F.lit("").alias(output)).schema)
