"""Main text of web pages.

The pages of a host share their boilerplate. Their token streams are searched
for long runs that recur, by suffix arrays, and runs that stand on pages with
different texts are taken out. Markup then settles what it names: menus,
adverts, forms and the like are dropped even if no other page has them, and an
article's paragraphs stay even if another article quotes them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.repeated_text import repeated_spans
from ledgerflow.llm.storage import land, text_key
from ledgerflow.llm.url_filter import split_url

#: Tokens of a run that must recur on a host to be boilerplate, and bytes that stand for a token.
RUN, CODE = 12, 8
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)""", re.S)
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: Elements that never hold main text, and words in a class, id or role that say the same.
_ASIDE = {"head", "nav", "header", "footer", "aside", "form", "noscript", "template", "svg", "menu", "dialog", "button", "select", "object", "canvas", "audio", "video"} | _RAW
_ROLE = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*["']?[^"'>]*(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|side-?bar|menu|nav\w*|breadcrumbs?|cookies?|consent|notice|banner|popup|modal|newsletter|subscribe|comments?|replies|disqus|share|social|related|recommended|footer|header|masthead|complementary|contentinfo|search)(?![a-z])""", re.I)
_MAIN = {"article", "main"}
_BLOCK = {"address", "article", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"} | _ASIDE
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose text in an article is the article's. Other text there may be boilerplate.
_PROSE = {"p", "blockquote", "pre", "li", "dt", "dd", "td", "th", "caption", "figcaption", "summary"} | _HEADINGS
#: Elements around the text of a host's pages. Unlike asides and lists of related pages they don't quote other pages.
_FRAME = {"nav", "header", "footer", "menu", "form", "dialog"}
#: Elements that hide those around them from the tags inside.
_SCOPE = {"table", "td", "th", "caption", "button", "object", "template"}
#: What the start of an element ends, though no end tag stands there, and the elements beyond which it ends nothing.
_ENDED_BY = (
    {"li": ({"li"}, _BLOCK - {"li", "address", "div", "p"}), "a": ({"a"}, _SCOPE), "button": ({"button"}, _SCOPE - {"button"})}
    | dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _BLOCK - {"dd", "dt", "address", "div", "p"}))
    | dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"table"}))
    | {"tr": ({"tr", "caption"}, {"table"})}
    | dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "caption"}, {"table"}))
    | dict.fromkeys(("option", "optgroup"), ({"option"}, {"select", "datalist"}))
    | dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, {"ruby"}))
    | dict.fromkeys(_HEADINGS, (_HEADINGS, _BLOCK - _HEADINGS))
)
_ENDS_P = _BLOCK - {"body", "button", "caption", "head", "html", "tbody", "td", "tfoot", "th", "thead", "tr", "noscript", "template", "svg", "select", "object", "canvas", "audio", "video"} - _RAW | {"xmp"}
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}


def _innermost(opened: list[str], names: set[str], beyond: set[str] = frozenset()) -> int:
    """Place of the innermost open element of these names; the number of open elements if there is none, or none before one of ``beyond``."""
    for i in range(len(opened) - 1, -1, -1):
        if opened[i] in names:
            return i
        if opened[i] in beyond:
            break
    return len(opened)


def _start(opened: list[str], name: str) -> None:
    """Close the elements that the start of this one ends."""
    if opened and opened[-1] == "head" and name not in _IN_HEAD:
        opened.pop()
    if name in _ENDED_BY:
        del opened[_innermost(opened, *_ENDED_BY[name]) :]
    if name in _ENDS_P:
        del opened[_innermost(opened, {"p"}, _SCOPE) :]


def _end(opened: list[str], name: str, skipped: int) -> int:
    """Close an element and what is open inside it. Returns the new place of the skipped element; nothing stands there if it was closed too."""
    at = _innermost(opened, _HEADINGS if name in _HEADINGS else {name})
    inner = next((i for i in range(at + 1, len(opened)) if opened[i] in _BLOCK), len(opened))
    if name in _BLOCK or at == skipped or inner == len(opened):
        del opened[at:]
        return skipped
    del opened[at:inner]  # the end of a phrase doesn't end the blocks in it
    return skipped if skipped < at else skipped - (inner - at) if skipped >= inner else len(opened)


def blocks(html: str) -> tuple[list[str], list[bool], bool, list[str]]:
    """The page's blocks of text, which of them may be boilerplate, whether the markup names an article, and the text of menus, footers and the like.

    With an article, only its blocks are listed.
    """
    marked: list[tuple[str, bool]] = []
    other: list[tuple[str, bool]] = []
    frame: list[list[str]] = []
    piece: list[str] = []
    prose = False
    opened: list[str] = []
    main, skipped, at, n = 0, -1, 0, len(html)  # ``skipped``: place of the element that is left out

    def close():
        nonlocal prose
        text = " ".join(unescape("".join(piece)).split())
        piece.clear()
        if text:
            (marked if main else other).append((text, not (main and prose)))
        prose = False

    found = False
    while at < n:
        m = _TAG.search(html, at)
        stop = m.start() if m else n
        if opened and opened[-1] == "head" and html[at:stop].strip():  # text stands in the body
            opened.pop()
            skipped = -1 if skipped >= len(opened) else skipped
        if skipped < 0:
            piece.append(html[at:stop])
            prose = prose or not (_PROSE.isdisjoint(opened) or html[at:stop].isspace() or at == stop)
        elif opened[skipped] in _FRAME:
            frame[-1].append(html[at:stop])
        if not m:
            break
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        ends = m[1] == "/"
        if ends:
            skipped = _end(opened, name, skipped)
        else:
            _start(opened, name)
        if skipped >= len(opened):
            skipped = -1
        drawn = m[3].endswith("/") and (name == "svg" or "svg" in opened)  # only there a slash closes an element
        stays = not (ends or drawn or name in _EMPTY or name == "form" and "form" in opened)
        if stays:
            opened.append(name)
            if name in _RAW:  # its text is no markup
                end = re.compile(rf"</{re.escape(name)}", re.I).search(html, at)
                at = end.start() if end else n
        if skipped >= 0:
            if opened[skipped] in _FRAME and (name in _BLOCK or name == "br"):
                frame[-1].append(" ")
            continue
        if name in _BLOCK:
            close()
        elif name == "br":
            piece.append(" ")
        if name in _MAIN:
            main = max(0, main - 1) if ends else main + 1
            found = True
        elif stays and (name in _ASIDE or name not in ("html", "body") and _ROLE.search(m[3])):
            close()
            skipped = len(opened) - 1
            if name in _FRAME:
                frame.append([])
    close()
    listed = marked if found else other
    return [t for t, _ in listed], [o for _, o in listed], found, [unescape("".join(f)) for f in frame]


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Codes for the tokens of each page that may be boilerplate, which the host's name goes into.

    The page's own key stands before each stretch of text, so that no run
    reaches from one into the next. ``work`` stands for the page's text: copies
    of an article begin alike, and other copies have the same blocks. From
    token ``stop`` on come menus, footers and the like, which only tell what is
    boilerplate elsewhere.
    """
    for batch in batches:
        works, streams, stops = [], [], []
        for html, host, key in zip(batch["_html"].to_pylist(), batch["_host"].to_pylist(), batch["_key"].to_pylist(), strict=True):
            texts, doubtful, article, frame = blocks(html)
            stretches, joined = [], False
            for text, d in zip(texts, doubtful, strict=True):
                if d:
                    stretches += text.split(" ") if joined else [None, *text.split(" ")]
                joined = d
            stops.append(len(stretches))
            for text in frame:
                stretches += [None, *text.split()]
            works.append(hashlib.blake2b("\n".join(texts[:1] if article else texts).encode(), digest_size=16).digest())
            streams.append(b"".join(key[:CODE] if w is None else hashlib.blake2b(f"{host}\n{w}".encode(), digest_size=CODE).digest() for w in stretches))
        yield pa.RecordBatch.from_arrays([batch["_key"], pa.array(works, pa.binary()), pa.array(streams, pa.binary()), pa.array(stops, pa.int32())], ["page", "work", "stream", "stop"])


def _shared_runs(streams: DataFrame, spans: DataFrame) -> DataFrame:
    """The repeated runs that stand on pages with different texts: ``page`` and ``starts``, in tokens before ``stop``."""
    starts = spans.selectExpr("key", f"cast(ceil(first / {CODE}) AS int) AS a", f"cast(floor(last / {CODE}) AS int) AS b").where("a <= b")
    starts = starts.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("a", "b")))).alias("starts"))
    runs = streams.withColumn("key", text_key("stream")).join(starts, "key")
    runs = runs.selectExpr("page", "work", "stop", f"inline(transform(starts, s -> struct(s AS start, unhex(md5(substring(stream, s * {CODE} + 1, {RUN * CODE}))) AS run)))")
    runs = land(runs, "page-runs")
    shared = runs.groupBy("run").agg(F.min("work").alias("one"), F.max("work").alias("other")).where("one != other")
    return runs.where("start < stop").join(shared, "run", "left_semi").groupBy("page").agg(F.collect_list("start").alias("starts"))


def _without_runs(texts: list[str], doubtful: list[bool], article: bool, starts: list[int]) -> list[str]:
    """A page's blocks without the tokens that lie in shared runs. An article that would lose over half of its tokens is a copy and stays whole."""
    gone = {t for s in starts for t in range(s, s + RUN)}
    kept, at, joined, lost, n = [], 0, False, 0, 0
    for text, d in zip(texts, doubtful, strict=True):
        tokens = text.split(" ")
        n += len(tokens)
        if d:
            at += not joined
            left = [t for i, t in enumerate(tokens, at) if i not in gone]
            at += len(tokens)
            lost += len(tokens) - len(left)
            text = " ".join(left)
        joined = d
        kept.append(text)
    return texts if article and 2 * lost > n else [t for t in kept if t]


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, starts in zip(batch["_html"].to_pylist(), batch["_starts"].to_pylist(), strict=True):
            found, doubtful, article, _ = blocks(html)
            texts.append("\n".join(_without_runs(found, doubtful, article, starts) if starts else found))
        names = [c for c in batch.schema.names if c not in ("_html", "_starts")]
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(texts, pa.string())], [*names, "text"])


def main_texts(pages: DataFrame, html: str = "html", url: str = "url", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Extract every page's main text.

    Returns the ``keep`` columns, ``text`` (one line per block; empty if there
    is none) and ``n_chars``. Null pages are empty. Pages with the same text
    count as one when a host's repeats are sought, so copies keep their
    text. Pages without a host form one host. An empty table gives no rows.
    """
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.select(*keep).schema)
    host, _ = split_url(url)
    rows = pages.select(*keep, F.coalesce(F.col(html), F.lit("")).alias("_html"), host.alias("_host"))
    rows = rows.withColumn("_key", F.unhex(F.md5(F.concat_ws("\n", "_host", "_html").cast("binary"))))
    streams = rows.select("_html", "_host", "_key").mapInArrow(_streams, "page binary, work binary, stream binary, stop int")
    streams = land(streams.where(f"octet_length(stream) > {RUN * CODE}").dropDuplicates(["page"]), "page-streams")
    shared = land(_shared_runs(streams, repeated_spans(streams, "stream", RUN * CODE, RUN * CODE // 2)), "boilerplate")  # its size decides how pages are joined
    judged = rows.join(shared, rows["_key"] == shared["page"], "left").select(*keep, "_html", F.col("starts").alias("_starts"))
    return judged.mapInArrow(_main_text, f"{fields}text string").withColumn("n_chars", F.char_length("text").cast("long"))
