"""Main text of web pages by the maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score positive and tags negative
or nothing, and the contiguous part with the highest sum, found in one linear
scan, is the article.  Scores are log odds learned from pages that mark their
article themselves, with an ``article`` or ``main`` element: what is as common
inside as outside costs nothing, what only surrounds articles costs most.

Parts that HTML, their class or their id name as something else, such as menus,
adverts or reader comments, take no part in the scan and are left out of the
text even where they stand within the article.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerscore.llm.common import small_batches

#: Elements whose content isn't text of the page.
RAW = "script style noscript template textarea iframe object svg math title"
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand within a line of text; all others begin and end a block.
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br button cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp select small span strike
    strong sub sup td th time tt u var wbr""".split()
)
#: Elements within a line that part words.
SPACED = frozenset("br td th".split())
#: Elements that aren't part of an article.
OTHER_PARTS = frozenset("head nav aside footer form button select dialog menu".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu toolbar".split())
#: Words in the class or id of such parts.
OTHER_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted promotion recommended related respond share
    sharing sidebar signup skyscraper social sponsor sponsored subscribe toolbar widget""".split()
)
#: Elements that mark the article, and those that hold a page or an article whatever their class says.
MARKS = frozenset("main article".split())
HOLDERS = MARKS | frozenset("html body".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({RAW.replace(' ', '|')})(?=[\s/>])[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>)|[^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _other_part(name: str, attributes: str, within: list[str]) -> bool:
    """Whether an element is a part of the page other than its article."""
    if name in HOLDERS:
        return False
    if name in OTHER_PARTS or name == "header" and MARKS.isdisjoint(within):
        return True
    for kind, *values in _NAMES.findall(attributes) if "=" in attributes else ():
        value = "".join(values).lower()
        if kind.lower() == "role":
            if value in OTHER_ROLES:
                return True
            continue
        for word in value.split():
            parts = re.split(r"[^a-z0-9]+", word)
            if parts[0] not in ("has", "no", "with", "without") and not OTHER_NAMES.isdisjoint(parts):
                return True
    return False


def read_page(page: str) -> list[tuple[str, str]]:
    """Tags and texts of a page in order: ("p", "") or ("/p", ""), and ("", text).

    Of a part that isn't the article only a break is left, as ("part", ""), or
    a space if it stood within a line.
    """
    found, opened, left_out, at = [], [], 0, 0  # left_out: how many elements were open when the part that is left out began
    for token in _TOKEN.finditer(page):
        if token.start() > at and not left_out:
            found.append(("", page[at : token.start()]))
        at = token.end()
        if not token[3]:
            continue
        name, ends = token[3].lower(), bool(token[2])
        if ends:
            if name not in opened:
                continue
            while opened.pop() != name:
                pass
        elif opened and opened[-1] == "p" and name not in INLINE:
            opened.pop()  # a paragraph ends where a block begins
        if left_out:
            if len(opened) >= left_out:
                if not ends and name not in VOID:
                    opened.append(name)
                continue
            left_out = 0
            if ends and name not in HOLDERS:
                continue
        if not ends and name not in VOID:
            opened.append(name)
            if _other_part(name, token[4], opened[:-1]):
                left_out = len(opened)
                found.append(("", " ") if name in INLINE else ("part", ""))
                continue
        found.append(("/" * ends + name, ""))
    if at < len(page) and not left_out:
        found.append(("", page[at:]))
    return found


@dataclass
class Scores:
    """What a word adds to a part of a page, and what each tag in it adds, 0 at most."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    other_tag: float = -1.0

    def of(self, tag: str, text: str) -> float:
        if tag:
            return 0.0 if tag == "part" else self.tags.get(tag, 0.0 if tag.lstrip("/") in INLINE else self.other_tag)
        return self.word * len(text.split())


def marked_article(tokens: list[tuple[str, str]]) -> tuple[int, int] | None:
    """Where the only ``article`` of a page, or else its only ``main``, begins and ends."""
    for mark in ("article", "main"):
        begins = [i for i, (tag, _) in enumerate(tokens) if tag == mark]
        if len(begins) == 1:
            return begins[0] + 1, next((i for i, (tag, _) in enumerate(tokens) if tag == "/" + mark), len(tokens))
    return None


def best_part(tokens: list[tuple[str, str]], scores: Scores) -> tuple[int, int]:
    """The contiguous part with the highest sum of scores, the first one of equals."""
    best, sum_, begin, found = 0.0, 0.0, 0, (0, 0)
    for i, token in enumerate(tokens):
        if sum_ <= 0:
            sum_, begin = 0.0, i
        sum_ += scores.of(*token)
        if sum_ > best:
            best, found = sum_, (begin, i + 1)
    return found


def article_text(page: str | None, scores: Scores) -> str:
    """Text of a page's best part: blocks with an empty line between them, white space within them as one space."""
    tokens = read_page(page or "")
    begin, end = best_part(tokens, scores)
    blocks, line = [], []
    for tag, text in [*tokens[begin:end], ("part", "")]:
        name = tag.lstrip("/")
        if not tag:
            line.append(text)
        elif name in SPACED:
            line.append(" ")
        elif name not in INLINE:
            words = html.unescape("".join(line)).split()
            if words:
                blocks.append(" ".join(words))
            line.clear()
    return "\n\n".join(blocks)


def learn_scores(pages: DataFrame, training_pages: int = 2_000, html_col: str = "html") -> Scores:
    """Log odds of words and tags to be in an article, from pages that mark theirs.

    At most ``training_pages`` different pages with an ``article`` or ``main``
    element, those with the smallest hashes, are read.  Without any, each word
    counts 1 and each tag of a block -1.
    """
    page = F.col(f"`{html_col}`").cast("string")
    marked = pages.select(page.alias("page"), F.xxhash64(page).alias("hash")).where(page.rlike("(?i)<(article|main)[\\s>]"))
    last = marked.select("hash").distinct().orderBy("hash").limit(training_pages).agg(F.max("hash")).first()[0]
    marked = marked.where(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("page").alias("page")).select("page")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for value in batch.column("page"):
                tokens = read_page(value.as_py())
                article = marked_article(tokens)
                for i, (tag, text) in enumerate(tokens if article else ()):
                    (inside if article[0] <= i < article[1] else outside)[tag] += 1 if tag else len(text.split())
        tags = list(inside | outside)
        yield pa.RecordBatch.from_arrays([pa.array(tags, pa.string()), *(pa.array([c[t] for t in tags], pa.int64()) for c in (inside, outside))], ["tag", "inside", "outside"])

    counts = marked.mapInArrow(count, "tag string, inside long, outside long").groupBy("tag").agg(F.sum("inside"), F.sum("outside")).collect()
    odds = {tag: math.log((inside + 1) / (outside + 1)) for tag, inside, outside in counts}
    return Scores(max(odds.pop("", 1.0), 1.0), {tag: min(value, 0.0) for tag, value in odds.items()})


def extract_articles(pages: DataFrame, scores: Scores, keep: Sequence[str] = ("page_id",), html_col: str = "html") -> DataFrame:
    """The ``keep`` columns of every row, and ``text``, the main text of its page.

    A null or empty page, or one without any words, has an empty text.
    Repeated rows are read each; an empty table gives no rows.
    """
    source = pages.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{html_col}`").cast("string").alias("_page"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([article_text(p.as_py(), scores) for p in batch.column("_page")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*keep, "text"])

    return source.mapInArrow(read, StructType([*source.schema.fields[:-1], StructField("text", StringType())]))
