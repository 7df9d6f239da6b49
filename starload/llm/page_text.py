"""Main text of web pages, by comparison with neighbouring pages.

Pages are sorted by host, path and query, so that a page lies next to the pages whose
addresses resemble its own most. Their text lines are aligned by longest common
subsequence. A line that a neighbour has too belongs to the site, not to the
page, and goes. Markup corrects this where it is explicit: lines inside an
article are text even if another page repeats them, and menus, footers, adverts,
forms and comments are not, even if no other page does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import chain, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|svg|textarea|select|title|iframe|object)\b.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"'=]|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+)|[\"'])*+)>|<[!?][^>]*>", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
             "samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
TEXT_AREAS = {"article", "main"}
SITE_AREAS = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
SITE_ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|header|footer|"
    r"sidebar|aside|complementary|contentinfo|cookies?|consent|notice|popup|modal|newsletter|subscribe|social|share|"
    r"related|comments?|respond|disqus|search|login)(?:$|[\s_-])", re.I)
#: Names that mark a heading, not a part of the site, within an article.
HEADING_ROLES = re.compile(r"(?:^|[\s_-])header(?=$|[\s_-])", re.I)
#: How a line's surroundings mark it.
TEXT, SITE, OPEN = 1, -1, 0
#: Elements that end where another begins or their parent closes.
LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def page_lines(html: str) -> list[tuple[str, int]]:
    """A page's blocks of text in order, each with what its markup says of it.

    White space inside a block becomes one space; empty blocks are left out. The
    names of an element that holds the page's first article say nothing of that.
    """
    lines, buffer, stack = [], [], []
    state, at = OPEN, 0
    named, begun = False, False  # whether only a name marks this part as the site's; whether an article began

    def roles_of(attributes: str) -> str:
        roles = " ".join(r.strip("\"'") for r in ROLE.findall(attributes))
        return HEADING_ROLES.sub(" ", roles) if state == TEXT else roles

    def close() -> None:
        if text := " ".join(unescape("".join(buffer)).split()):
            lines.append((text, state))
        buffer.clear()

    for found in MARKUP.finditer(html):
        buffer.append(html[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if found[1]:
            buffer.append(" ")
        if not name:
            continue
        if name in INLINE and not SITE_ROLES.search(roles_of(found[4])):
            if name == "br":
                buffer.append(" ")
            if not found[2] or all(s[0] != name for s in stack[-3:]):
                continue
        close()
        if found[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    state, named = stack[i][1:]
                    del stack[i:]
                    break
        elif name not in VOID and not found[4].endswith("/"):
            if name in LOOSE and stack and stack[-1][0] == name:
                state, named = stack.pop()[1:]
            stack.append((name, state, named))
            by_name = name not in ("html", "body") and SITE_ROLES.search(roles_of(found[4]))
            if name in SITE_AREAS and not (name == "header" and state == TEXT):
                state, named = SITE, False
            elif by_name and not (name in TEXT_AREAS and not begun):
                state, named = SITE, named or state != SITE
            elif name in TEXT_AREAS and (state != SITE or named and not begun):
                state, named, begun = TEXT, False, True
    buffer.append(html[at:])
    close()
    return lines


def shared(lines: list[str], others: list[str]) -> set[int]:
    """Which lines lie on a longest common subsequence with another page.

    Each row of the length table is one integer with a bit for each of the
    other page's lines, clear where the length grows. Only some rows are kept;
    the way back computes those between them anew.
    """
    here, places = set(lines), {}
    others = [line for line in others if line in here]
    for j, line in enumerate(others):
        places.setdefault(line, []).append(j)
    masks = {line: sum(1 << j for j in at) for line, at in places.items()}
    mine = [i for i, line in enumerate(lines) if line in masks]
    full = (1 << len(others)) - 1

    def below(row: int, i: int) -> int:
        hit = row & masks[lines[i]]
        return (row + hit | row - hit) & full

    step, row, kept = isqrt(len(mine)) + 1, full, []
    for k, i in enumerate(mine):
        if k % step == 0:
            kept.append(row)
        row = below(row, i)
    found, width = set(), len(others)
    for block in range(len(kept) - 1, -1, -1):
        part, rows = mine[block * step : (block + 1) * step], [kept[block]]
        for i in part:
            rows.append(below(rows[-1], i))
        for k in range(len(part) - 1, -1, -1):
            width = (~rows[k + 1] & ((1 << width) - 1)).bit_length()
            if width and rows[k] >> (width - 1) & 1:
                found.add(part[k])
                width -= 1
    return found


def main_text(lines: list[tuple[str, int]], neighbours: list[list[tuple[str, int]]]) -> str:
    """The page's lines without those of the site.

    The alignment sorts the lines into the page's own and shared ones; then
    markup puts right what it says explicitly. A page without neighbours has
    only its markup to go by: if it has an article, the open lines are the site's.
    """
    texts = [text for text, _ in lines]
    common = set().union(*(shared(texts, [text for text, _ in other]) for other in neighbours))
    if not neighbours and any(mark == TEXT for _, mark in lines):
        common = set(range(len(lines)))
    return "\n".join(text for i, (text, mark) in enumerate(lines) if mark == TEXT or mark == OPEN and i not in common)


def sort_key(pages: DataFrame, url_column: str) -> Column:
    """Host, rest of the address and a hash of the row, in this order. The query
    string counts, a fragment does not."""
    address = F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"^(?i)[a-z]+://(?:www\.)?|#.*$", "")
    host = F.lower(F.regexp_extract(address, r"^[^/?]*", 0))
    rest = F.substring(address, F.length(host) + 1, F.length(address))
    return F.concat_ws("\u0001", host, rest, F.lpad(F.hex(F.xxhash64(*pages.columns)), 16, "0"))


def address_of(key: str) -> str:
    return key.rpartition("\u0001")[0]


def task_edges(keys: DataFrame, tasks: int) -> tuple[list[str], dict[str, list[int]]]:
    """Where each task's share of the sorted pages begins, and the pages that
    tasks need from outside their share.

    A task needs the first page of the addresses at both ends of its share and
    of the addresses next to those. Only a few keys of each task are collected.
    """
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = [], []
        for batch in batches:
            for key in batch.column(0).to_pylist():
                if not last or address_of(last[-1]) != address_of(key):
                    first = first if len(first) == 2 else [*first, key]
                    last = [*last[-1:], key]
        if first:
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([last])], names=["first", "last"])

    shares = sorted(keys.repartitionByRange(tasks, "_key").sortWithinPartitions("_key")
                    .mapInArrow(ends, "first array<string>, last array<string>").collect())
    pages = {}
    for key in sorted({key for share in shares for key in [*share["first"], *share["last"]]}):
        pages.setdefault(address_of(key), key)
    order = {address: i for i, address in enumerate(pages)}
    known, guests = list(pages.values()), {}
    for task, share in enumerate(shares):
        low, high = order[address_of(share["first"][0])], order[address_of(share["last"][-1])]
        for i in {low - 1, low, high, high + 1} & set(range(len(known))):
            guests.setdefault(known[i], []).append(task)
    return [share["first"][0] for share in shares], guests


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The pages with ``text`` and ``n_chars`` in place of their html.

    A page is compared with one page of the nearest other address on each side,
    in the order of host, path and query string, if that is of the same host.
    Repeated captures of an address all have the same partners. The pages are
    spread evenly over tasks, however many a host or an address has, and each
    task also gets the partners that lie outside its share. Pages without html
    have an empty text.
    """
    pages = pages.drop("text", "n_chars")
    keyed = pages.withColumn("_key", sort_key(pages, url_column))
    others = [c for c in pages.columns if c != html_column]
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts, guests = task_edges(keyed.select("_key"), tasks)
    own = F.size(F.filter(F.lit(starts[1:]) if starts[1:] else F.array().cast("array<string>"), lambda s: s <= F.col("_key")))
    places = F.array(F.struct(own.alias("task"), F.lit(False).alias("guest")))
    if guests:
        called = F.create_map(*[F.lit(x) for item in guests.items() for x in item])
        places = F.concat(places, F.transform(
            F.filter(F.coalesce(F.element_at(called, F.col("_key")), F.array().cast("array<int>")), lambda t: t != own),
            lambda t: F.struct(t.alias("task"), F.lit(True).alias("guest"))))
    placed = keyed.select("*", F.explode(places).alias("_place")).select(
        *pages.columns, "_key", F.col("_place.guest").alias("_guest"), F.col("_place.task").alias("_task"))
    ordered = placed.repartitionById(tasks, F.col("_task")).sortWithinPartitions("_key")
    schema = pages.select(*others).schema.add("text", "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def captures() -> Iterator[tuple]:
            for batch in batches:
                kept = batch.select(others)
                for i, (key, guest, html) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("_key", "_guest", html_column)))):
                    yield address_of(key), page_lines(html or ""), None if guest else kept.slice(i, 1)

        def near(one: str, two: str) -> bool:
            host = one.split("\u0001")[0]
            return bool(host) and host == two.split("\u0001")[0]

        def texts() -> Iterator[tuple]:
            before, group = None, []
            for page in chain(captures(), [None]):
                if group and (page is None or page[0] != group[0][0]):
                    partners = [p[1] for p in (before, page) if p and near(p[0], group[0][0])]
                    yield from ((row, main_text(lines, partners)) for _, lines, row in group if row)
                    before, group = group[0], []
                if page:
                    group.append(page)

        results = texts()
        while done := list(islice(results, 500)):
            table = pa.Table.from_batches([row for row, _ in done]).combine_chunks().to_batches()[0]
            found = [text for _, text in done]
            yield pa.RecordBatch.from_arrays(
                [*table.columns, pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
                names=schema.names)

    return ordered.mapInArrow(run, schema)
