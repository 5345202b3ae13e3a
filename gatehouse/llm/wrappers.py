"""Main text of web pages by inferring each host's page template.

A page is a stream of tags and texts. Streams of one host are aligned by the
elements around each text: a slot that only some pages have is optional, one
that a page fills several times is repeated, and texts that differ make it a
text slot. Texts that never differ are fixed parts of the template. Together
they are a regular expression without alternatives, the host's wrapper. Every
page is matched against it, and what its slots in the article hold is the text.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from hashlib import blake2b
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.texts import annotate, for_workers, frugal

# Comments, elements whose content is no text, declarations, and tags. No part ever goes back, and what
# is not closed ends with the page, so reading takes time in proportion to the page. A quote that has no
# partner within some thousand characters is an ordinary character.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:[^\"'>]++|\"[^\"<>]*+\"|'[^'<>]*+'|\"[^\"]{0,4000}+\"|'[^']{0,4000}+'|[\"'])*+)(?:>|\Z)",
    re.S | re.I)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|[\"']?([^\s>\"']+))", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag of the key ends an open element of these kinds.
CLOSES = {"li": {"li", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
          "dd": {"dd", "dt", "p"}, "dt": {"dd", "dt", "p"}, "option": {"option"}}
KEEPS_PARAGRAPH = INLINE | {"html", "head", "body", "link", "meta", "base"}

ARTICLE = frozenset({"article", "main"})
OUTSIDE = frozenset("head nav footer aside form button menu dialog".split())
OUTSIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|nav\w*|menu|"
    r"breadcrumbs?|sidebar|side|footer|header|masthead|comments?|repl(?:y|ies)|discussion|disqus|related|share|sharing|"
    r"social|subscribe|newsletter|login|search|pagination|pager|widget|toolbar|skip)(?=$|[\s_-]|\d)", re.I)
# A text belongs to the template if all pages that have its slot hold it, and so many of these pages differ.
LEAST_PAGES = 5
# Elements nested deeper than this share the slot of those around them.
DEEPEST = 40
# Tasks that the pages of one host are dealt to, at most.
SHARES = 256


class Element(NamedTuple):
    """An open element: its tag, the slot of texts in it, and whether these are content, in a marked article."""

    tag: str
    slot: str
    content: bool
    marked: bool


def open_element(around: Element, depth: int, tag: str, attributes: str) -> Element:
    """Elements within an article share its slot, as articles are free in their layout."""
    named = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in NAMES.finditer(attributes)]
    marked = around.marked or tag in ARTICLE
    outside = tag in OUTSIDE or tag == "header" and not marked or (
        tag not in ("html", "body") and any(OUTSIDE_NAMES.search(value) for _, value in named))
    slot = around.slot
    if not around.marked and depth < DEEPEST:
        # Ids and numbers may be those of a single page.
        classes = " ".join(re.sub(r"\d+", "", value) for name, value in named if name == "class")
        slot += f">{tag}.{classes}" if classes else f">{tag}"
    return Element(tag, slot, around.content and not outside, marked)


def read_page(page: str) -> list[tuple[str, bool, str]]:
    """The page's texts outside of menus, notices, forms and the like, in page order: slot, marked article or not, text."""
    blocks, path, pending, at = [], [Element("", "", True, False)], [], 0
    is_open: Counter[str] = Counter()

    def flush() -> None:
        if path[-1].content and (text := " ".join(entities.unescape("".join(pending)).split())):
            blocks.append((path[-1].slot, path[-1].marked, text))
        pending.clear()

    for found in MARKUP.finditer(page):
        pending.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag in INLINE:
            if tag == "br":
                pending.append(" ")
            continue
        if not tag:
            continue
        flush()
        if found[2]:
            while is_open[tag]:
                closed = path.pop().tag
                is_open[closed] -= 1
                if closed == tag:
                    break
            continue
        ends = CLOSES.get(tag, () if tag in KEEPS_PARAGRAPH else {"p"})
        while path[-1].tag in ends:
            is_open[path.pop().tag] -= 1
        if tag not in VOID and not found[4].endswith("/"):
            path.append(open_element(path[-1], len(path), tag, found[4]))
            is_open[tag] += 1
    pending.append(page[at:])
    flush()
    return blocks


def text_key(slot: str, text: str) -> int:
    return int.from_bytes(blake2b(f"{slot}\0{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def host_of(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


class Slot:
    """What the pages seen so far have in one slot."""

    def __init__(self, texts: set[int]):
        self.pages, self.most, self.fixed, self.copies = 0, 0, texts, set()

    def align(self, texts: list[int], copy: int) -> None:
        self.pages += 1
        self.most = max(self.most, len(texts))
        self.fixed = self.fixed.intersection(texts)
        if len(self.copies) < LEAST_PAGES:
            self.copies.add(copy)


def infer_wrappers(df: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """The wrappers of all hosts, a row per ``host`` and ``slot``.

    ``optional``: some pages lack the slot; ``repeated``: some page fills it more
    than once; ``fixed``: keys of the texts in it that belong to the template.
    The slot named '' stands for the whole page. Tasks align their own pages; what they
    found is then merged by slot, so no task sees a whole host.
    """
    for_workers(df.sparkSession)
    schema = pa.schema([("host", pa.string()), ("slot", pa.string()), ("text", pa.int64()), ("pages", pa.int64()),
                        ("most", pa.int32()), ("copies", pa.list_(pa.int64()))])

    @frugal
    def align(batches):
        slots: dict[tuple[str, str], Slot] = {}

        def rows():
            found = []
            for (host, name), slot in slots.items():
                found.append((host, name, None, slot.pages, slot.most, sorted(slot.copies)))
                found += [(host, name, text, slot.pages, 0, []) for text in slot.fixed]
            slots.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

        for batch in batches:
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts: dict[str, list[int]] = {"": []}
                for slot, _, text in read_page(page or ""):
                    texts.setdefault(slot, []).append(text_key(slot, text))
                copy = crc32((page or "").encode("utf-8", "replace"))
                for slot, keys in texts.items():
                    slots.setdefault((host, slot), Slot(set(keys))).align(keys, copy)
                if len(slots) > 50_000:
                    yield rows()
        if slots:
            yield rows()

    seen = (df.select(host_of(url).alias("host"), html)
            .mapInArrow(align, "host string, slot string, text long, pages long, most int, copies array<long>")
            .groupBy("host", "slot", "text")
            .agg(F.sum("pages").alias("pages"), F.max("most").alias("most"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("copies")))).alias("copies")))
    slot, whole = Window.partitionBy("host", "slot"), Window.partitionBy("host")
    everywhere = (F.col("pages") == F.max("pages").over(slot)) & (F.max("copies").over(slot) >= LEAST_PAGES)
    return (seen.withColumn("everywhere", everywhere).filter(F.col("text").isNull() | F.col("everywhere"))
            .groupBy("host", "slot").agg(F.max("pages").alias("pages"), F.max("most").alias("most"),
                                         F.collect_list("text").alias("fixed"))
            .select("host", "slot", (F.col("pages") < F.max("pages").over(whole)).alias("optional"),
                    (F.col("most") > 1).alias("repeated"), "fixed"))


def extract_text(df: DataFrame, html: str = "html", url: str = "url", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of every whole page, and ``n_chars``, its code points.

    Blocks stand on a line each, in page order, with white space turned into
    single spaces and character references decoded. If a page marks an article,
    only that counts. Fixed texts of the host's wrapper are left out. A null or
    empty page, or one without main text, gives an empty text. Pages with a null
    url share a wrapper. Equal pages of a host get equal texts; input columns
    named like a result are replaced.
    """
    fixed = (infer_wrappers(df, html, url).filter(F.size("fixed") > 0).groupBy(F.col("host").alias("__host"))
             .agg(F.array_join(F.flatten(F.collect_list("fixed")), " ").alias("__fixed"))
             .withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    kept = [c for c in (df.columns if keep is None else keep) if c not in ("text", "n_chars")]
    # The fixed texts are few, so each host has them once for every share of its pages, and busy hosts are spread over tasks.
    pages = (df.select(*kept, df[html].alias("__html"), host_of(url).alias("__host"),
                       F.pmod(F.monotonically_increasing_id(), F.lit(SHARES)).cast("int").alias("__share"))
             .join(fixed, ["__host", "__share"], "left")
             .withColumn("__page", F.concat(F.coalesce("__fixed", F.lit("")), F.lit("\0"), F.coalesce("__html", F.lit("")))))

    def prepare():
        def text_of(page: str) -> str:
            keys, _, source = page.partition("\0")
            template = set(map(int, keys.split()))
            blocks = read_page(source)
            article = any(marked for _, marked, _ in blocks)
            return "\n".join(text for slot, marked, text in blocks
                             if marked == article and text_key(slot, text) not in template)

        def work(texts: pa.Array):
            out = [text_of(t) for t in texts.to_pylist()]
            return out, [len(t) for t in out]
        return work

    return annotate(pages, "__page", [("text", T.StringType()), ("n_chars", T.LongType())], prepare, kept)
