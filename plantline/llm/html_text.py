"""Main text of web pages by wrappers, inferred from how the pages of one host are built.

A wrapper is a union-free regular expression over tags and text, kept as a tree: every element has a
sequence of parts, and a part may be optional or repeated.  Text parts are slots.  Pages are aligned
one after the other with the wrapper so far; a part that one side lacks becomes optional, and one that
follows itself becomes a repeated group.  Beside the tree stands which texts all pages share, place by
place: they belong to the template, and what varies fills the slots.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.url_filter import host_of

#: Comments and declarations, elements whose content is no markup, and tags.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>"
    r".*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that stand in the flow of text and part no blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements whose end tag may be missing; the next one of the same group ends them.
LOOSE = {"p": "p", "li": "li", "dt": "d", "dd": "d", "tr": "tr", "td": "t", "th": "t", "option": "option"}
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that never hold main text.
ASIDE = frozenset("head nav header footer aside form menu button select dialog fieldset".split())
#: Words in class, id or role that mark other matter than main text.
ASIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|contentinfo|cookies?|consent|disclaimer|disqus|"
    r"footer|form|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|alert|pagination|popup|promo\w*|"
    r"related|repl(?:y|ies)|search|share|sharing|sidebar|social|sponsor\w*|subscribe|tags|toolbar|widget)(?:$|[\s_-])", re.I)
MAIN = frozenset(("article", "main"))
MAIN_NAME = re.compile(r"(?:^|[\s_-])(?:article|article-body|entry-content|main|post|post-body|post-content|story)(?:$|\s)", re.I)
TEXT = "#text"
HEADING = re.compile(r"h[1-6](?: |$)")
#: Elements that running text is made of; lists and tables of links beside them belong to it.
RUNNING = re.compile(r"(?:#text|p|pre|blockquote|h[1-6])(?: |$)")
#: Pages that must share a text before it counts as template wherever it stands; fewer may agree by chance.
ENOUGH_PAGES = 4
#: Elements around a text that a wrapper tells apart; of deeper ones only what marks an aside or the main part counts.
DEEPEST = 150

Path = tuple[str, ...]


@dataclass
class Part:
    """An element or text slot of a page or wrapper; ``chars`` and ``link_chars`` count the text seen in it."""

    name: str
    parts: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    chars: int = 0
    link_chars: int = 0

    def packed(self) -> list:
        return [self.name, int(self.optional), int(self.repeated), self.chars, self.link_chars,
                [p.packed() for p in self.parts]]

    @staticmethod
    def unpacked(data: list) -> Part:
        return Part(data[0], [Part.unpacked(p) for p in data[5]], bool(data[1]), bool(data[2]), data[3], data[4])


def element_name(tag: str, attributes: str) -> str:
    """A tag with its class, id and role, without digits, which tend to number things."""
    marks = sorted((m[1].lower(), next(filter(None, m.groups()[1:]), "")) for m in ATTRIBUTE.finditer(attributes))
    return " ".join([tag, *(re.sub(r"\d+", "0", value) for _, value in marks if value)])


def read_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int, int]]:
    """The blocks of text of a page in order.

    Each has the names of the elements around it, its text, how much of it stands in links, and how
    many of the elements were already open around the block before.
    White space is one space, character references are decoded, and markup that is missing or left
    open does no harm.
    """
    path: list[str] = []
    said: list[str] = []
    linked, in_link, at, same = 0, 0, 0, 0

    def block() -> Iterator[tuple[tuple[str, ...], str, int, int]]:
        nonlocal linked, same
        text = " ".join(html.unescape("".join(said)).split())
        if text:
            yield short_path(path), text, min(linked, len(text)), min(same, DEEPEST)
            same = len(path)
        said.clear()
        linked = 0

    def heard(text: str) -> None:
        nonlocal linked
        said.append(text)
        linked += len(text) if in_link else 0

    for token in TOKEN.finditer(page):
        heard(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            in_link = int(not token[2]) if tag == "a" else in_link
            if tag in ("br", "img"):
                said.append(" ")
            continue
        yield from block()
        tags = [p.partition(" ")[0] for p in path]
        if token[2]:
            if tag in tags:
                del path[len(tags) - 1 - tags[::-1].index(tag):]
                same = min(same, len(path))
        elif tag not in EMPTY and not token[4].endswith("/"):
            group = LOOSE.get(tag)
            if group and tags and LOOSE.get(tags[-1]) == group:
                path.pop()
            elif tag in ("h1", "h2", "h3", "h4", "h5", "h6", "div", "ul", "ol", "table", "section") and tags[-1:] == ["p"]:
                path.pop()
            same = min(same, len(path))
            path.append(element_name(tag, token[4]))
        in_link = 0
    heard(page[at:])
    yield from block()


def page_tree(page: str) -> Part:
    """A page as a wrapper of its own: elements around text, with what follows itself as a repeated group."""
    return tree_of(read_blocks(page))


def tree_of(blocks: Iterable[tuple[Path, str, int, int]]) -> Part:
    root = Part("")
    open_ = [root]
    for path, text, linked, same in blocks:
        del open_[same + 1:]
        for name in path[same:]:
            open_[-1].parts.append(Part(name))
            open_.append(open_[-1].parts[-1])
        open_[-1].parts.append(Part(TEXT, chars=len(text), link_chars=linked))
    return folded(root)


def folded(part: Part) -> Part:
    """Join neighbours of one name, which repeat, into one part."""
    kept: list[Part] = []
    for child in map(folded, part.parts):
        if kept and kept[-1].name == child.name:
            kept[-1] = aligned(kept[-1], child)
            kept[-1].repeated = True
        else:
            kept.append(child)
    part.parts = kept
    return part


def aligned(one: Part, two: Part) -> Part:
    """The narrowest wrapper of both parts: shared parts in order, all others optional."""
    first, second = one.parts, two.parts
    if [p.name for p in first] == [p.name for p in second]:
        parts = [aligned(a, b) for a, b in zip(first, second, strict=True)]
    else:
        parts = []
        length = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
        for i in range(len(first) - 1, -1, -1):
            for j in range(len(second) - 1, -1, -1):
                length[i][j] = (length[i + 1][j + 1] + 1 if first[i].name == second[j].name
                                else max(length[i + 1][j], length[i][j + 1]))
        i = j = 0
        while i < len(first) or j < len(second):
            if i < len(first) and j < len(second) and first[i].name == second[j].name:
                parts.append(aligned(first[i], second[j]))
                i, j = i + 1, j + 1
                continue
            if j == len(second) or i < len(first) and length[i + 1][j] >= length[i][j + 1]:
                lone, i = first[i], i + 1
            else:
                lone, j = second[j], j + 1
            lone.optional = True
            if parts and parts[-1].name == lone.name:
                lone = aligned(parts[-1], lone)
                lone.repeated = True
                parts[-1] = lone
            else:
                parts.append(lone)
    return Part(one.name, parts, one.optional or two.optional, one.repeated or two.repeated,
                one.chars + two.chars, one.link_chars + two.link_chars)


@lru_cache(10000)
def is_aside(name: str) -> bool:
    tag, _, marks = name.partition(" ")
    return tag in ASIDE or bool(marks and tag not in ("html", "body") and ASIDE_NAME.search(marks))


@lru_cache(10000)
def is_main(name: str) -> bool:
    tag, _, marks = name.partition(" ")
    return tag in MAIN or bool(marks and tag != "body" and MAIN_NAME.search(marks))


def short_path(path: list[str]) -> Path:
    """The names in ``path``, with one for all below DEEPEST: an aside, else a main part, else the innermost."""
    deep = path[DEEPEST:]
    return (*path[:DEEPEST], *(next(filter(is_aside, deep), None) or next(filter(is_main, deep), deep[-1]) for _ in deep[:1]))


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=6).digest())


@dataclass
class Shared:
    """The texts (digests) that stand at one path on all of ``pages``, and whether others stand there too."""

    pages: int
    texts: set[int]
    varies: bool = False

    def met(self, other: Shared) -> Shared:
        return Shared(self.pages + other.pages, self.texts & other.texts,
                      self.varies or other.varies or self.texts != other.texts)


@dataclass
class Wrapper:
    """The tree of one or more pages of a host, and by path the texts that they share."""

    tree: Part
    shared: dict[Path, Shared]

    @staticmethod
    def of(page: str) -> Wrapper:
        blocks = list(read_blocks(page))
        shared: dict[Path, Shared] = {}
        for path, text, *_ in blocks:
            if not any(map(is_aside, path)):
                shared.setdefault(path, Shared(1, set())).texts.add(digest(text))
        return Wrapper(tree_of(blocks), shared)

    def met(self, other: Wrapper) -> Wrapper:
        shared = self.shared | other.shared
        for path in self.shared.keys() & other.shared.keys():
            shared[path] = self.shared[path].met(other.shared[path])
        return Wrapper(aligned(self.tree, other.tree), shared)

    def packed(self) -> str:
        return json.dumps([self.tree.packed(), [[path, s.pages, sorted(s.texts), s.varies] for path, s in self.shared.items()]])

    @staticmethod
    def unpacked(data: str) -> Wrapper:
        tree, shared = json.loads(data)
        return Wrapper(Part.unpacked(tree), {tuple(path): Shared(n, set(texts), varies) for path, n, texts, varies in shared})


@dataclass
class Slot:
    """A path that may hold main text: the texts that pages share there, and whether they are template."""

    shared: frozenset[int]
    template: bool


def main_slots(wrapper: Wrapper) -> dict[Path, Slot]:
    """The paths whose text may be main text.

    Asides and menus are left out: a menu is an element with most of its text in links, unless it is a
    list or table beside running text.  Headings are never template, as many pages of a kind may have the
    same ones.  Another text that enough pages share is template.  On fewer pages it is when nothing else
    ever stands in its place, outside elements that name themselves the article or main part.
    """
    found: dict[Path, Slot] = {}

    def size(part: Part) -> tuple[int, int]:
        below = [size(p) for p in part.parts]
        return part.chars + sum(c for c, _ in below), part.link_chars + sum(k for _, k in below)

    def visit(part: Part, path: Path) -> None:
        running = any(RUNNING.match(p.name) for p in part.parts)
        for child in part.parts:
            if child.name == TEXT:
                shared = wrapper.shared[path]
                heading = bool(HEADING.match(path[-1] if path else ""))
                alone = not (shared.varies or any(map(is_main, path)))
                found[path] = Slot(frozenset(shared.texts if shared.pages > 1 else ()),
                                   not heading and (shared.pages >= ENOUGH_PAGES or alone))
            elif not is_aside(child.name):
                chars, linked = size(child)
                listed = child.name.partition(" ")[0] in ("ul", "ol", "dl", "table") or RUNNING.match(child.name)
                if 2 * linked < chars or running and listed or any(map(is_main, (*path, child.name))):
                    visit(child, (*path, child.name))

    visit(wrapper.tree, ())
    return found


def main_text(page: str, slots: dict[Path, Slot]) -> list[str]:
    """The blocks of main text of a page, given the slots of its host.

    If the page has an element that names itself the article or main part, its blocks count, and a title
    beside it; otherwise all slots do.  Template text is left out, unless it is most of the page: then
    the pages are copies of each other, and what they share is no template.
    """
    blocks = [b for b in read_blocks(page) if not any(map(is_aside, b[0]))]
    kept = [b for b in blocks if b[0] in slots] or blocks
    named = {path: next((i for i, name in enumerate(path) if is_main(name)), None) for path, *_ in kept}
    if any(named[path] is not None and len(text) > 2 * linked for path, text, linked, _ in kept):
        around = {path[:i] for path, i in named.items() if i is not None}
        kept = [b for b in kept if named[b[0]] is not None
                or b[0] and b[0][-1].partition(" ")[0] == "h1" and b[0][:-1] in around]
    own, template, chars = [], 0, 0
    for path, text, *_ in kept:
        slot = slots.get(path)
        shared = bool(slot and slot.shared) and digest(text) in slot.shared
        template += len(text) if shared else 0
        chars += len(text)
        if not (shared and slot.template):
            own.append(text)
    return own if own and 4 * template <= 3 * chars else [text for _, text, *_ in kept]


def _merged(wrappers: Iterator[str]) -> str:
    whole = None
    for packed in wrappers:
        part = Wrapper.unpacked(packed)
        whole = part if whole is None else whole.met(part)
    return whole.packed()


def infer_wrappers(pages: DataFrame, salts: int = 32) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) over all ``pages`` (``url``, ``html``).

    Each task aligns the pages that it reads, host by host; the few wrappers per host that result
    meet in two steps, first by host and salt.  A wrapper's size follows the layout, not the number
    of pages.
    """
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Wrapper] = {}
            for host, page in zip(batch["host"].to_pylist(), batch["html"], strict=True):
                part = Wrapper.of(page.as_py() or "")
                found[host] = found[host].met(part) if host in found else part
            yield pa.record_batch({"host": pa.array(list(found), pa.string()),
                                   "wrapper": pa.array([p.packed() for p in found.values()], pa.string())})

    def join(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [_merged(iter(group["wrapper"]))]})

    partial = pages.select(F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"), "html").mapInArrow(
        own, "host string, wrapper string")
    salted = partial.withColumn("salt", F.pmod(F.xxhash64("wrapper"), F.lit(salts))).groupBy("host", "salt")
    return salted.applyInPandas(join, "host string, wrapper string").groupBy("host").applyInPandas(
        join, "host string, wrapper string")


def extract_text(pages: DataFrame, salts: int = 32) -> DataFrame:
    """Every row of ``pages`` (``page_id``, ``url``, ``html``) with ``text``, its main text, and ``n_chars``.

    Blocks stand in page order, parted by line feeds.  Null pages, and pages without main text, have
    an empty text.  A page that has nothing but menus keeps their text.
    """
    chosen = infer_wrappers(pages, salts).mapInPandas(
        lambda groups: (pd.DataFrame({"host": g["host"], "slots": [
            json.dumps([[path, sorted(s.shared), s.template] for path, s in main_slots(Wrapper.unpacked(w)).items()])
            for w in g["wrapper"]]}) for g in groups),
        "host string, slots string").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[Path, Slot]] = {}
        for batch in batches:
            texts = []
            for page, slots in zip(batch["html"], batch["slots"].to_pylist(), strict=True):
                if slots not in known:
                    if len(known) > 1000:
                        known.clear()
                    known[slots] = {tuple(path): Slot(frozenset(shared), template)
                                    for path, shared, template in json.loads(slots)}
                texts.append("\n".join(main_text(page.as_py() or "", known[slots])))
            yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(map(len, texts), pa.int64())})

    rows = pages.select("page_id", "url", "html", F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).cast("int").alias("salt"))
    return rows.join(chosen, ["host", "salt"]).select("page_id", "url", "html", "slots").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")
