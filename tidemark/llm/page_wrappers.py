"""Main text of web pages by wrapper induction.

Pages of one host share a template. Each page is reduced to a tree of its block elements, equal siblings in one slot, and the trees
of a host are aligned by simple tree matching into a wrapper. Slots that read the same on every page, or
that their markup names as navigation, adverts, forms or comments, are template. Of the rest, the element that holds most
text is the article.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator, Set
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import attach

_TAG = re.compile(r"<!--(?:.*?-->|.*)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that start a block of text of their own.
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
#: Elements that hold text and no other blocks to choose from.
LEAVES = set("address blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
#: Elements without readable text, and what a new element of a kind closes.
HIDDEN = set("button canvas head iframe math noscript object script select style svg template textarea title".split())
RAW = {"script", "style", "textarea", "title", "iframe", "noscript"}
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
#: Elements and names in class, id or role that mark a part of a page as template.
TEMPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "search"}
TEMPLATE_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
                     "disclaimer discussion footer header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
                     "promoted recommended related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())

#: Elements nested deeper than this share the slot of the last one that isn't, so that unclosed tags can't grow a tree without end.
DEEPEST = 64

# A node is [label, pages, characters, characters in links, least and greatest text hash, children].
LABEL, PAGES, CHARS, LINKS, LOW, HIGH, CHILDREN = range(7)


def _label(tag: str, attributes: str) -> str:
    """Tag and names of an element. Ids often name one page's section, so only those of their words count that can mark template."""
    names = [(kind.lower(), word) for kind, *value in _NAMES.findall(attributes) for word in re.findall(r"[a-z]+", "".join(value).lower())]
    return " ".join([tag, *dict.fromkeys(word for kind, word in names if kind != "id" or word in TEMPLATE_NAMES)])


def is_template(label: str, layout: Set[str] = frozenset()) -> bool:
    """Whether an element's tag or names mark it as template; the names of ``layout`` labels don't."""
    tag, *names = label.split(" ")
    return tag in TEMPLATE_TAGS or label not in layout and tag not in ("body", "html", "article", "main") and not TEMPLATE_NAMES.isdisjoint(names)


class Page:
    """Text blocks of a page and the tree of slots they stand in."""

    def __init__(self, source: str):
        self.slots: list[list] = []
        self.parent: list[int] = []
        self.blocks: list[tuple[int, str]] = []
        # The slot and tag of every open element.
        stack, tags = [self._slot(-1, "html")], ["html"]
        text: list[str] = []
        linked = hidden = 0
        hidden_tag, at = "", 0

        def flush() -> None:
            nonlocal linked
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                slot = self.slots[stack[-1]]
                slot[CHARS] += len(words)
                slot[LINKS] += min(linked, len(words))
                slot[LOW] = slot[HIGH] = crc32(words.encode("utf-8", "surrogatepass"), slot[LOW])
                self.blocks.append((stack[-1], words))
            text.clear()
            linked = 0

        in_link, end = False, len(source)
        while at < end:
            tag = _TAG.search(source, at)
            until = tag.start() if tag else end
            if not hidden and until > at:
                text.append(source[at:until])
                linked += (until - at) * in_link
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or tag[5] or "").lower()
            if not name:
                continue
            closing, attributes = tag[1] or tag[4], tag[3] or tag[6] or ""
            if hidden:
                if name == hidden_tag:
                    hidden += -1 if closing else 1
                elif name == "body" and hidden_tag == "head":
                    hidden = 0
                if hidden:
                    continue
            if name in HIDDEN:
                if closing or attributes.endswith("/") and name not in RAW:
                    continue
                if name in RAW:  # up to its end tag, all is text
                    close = re.compile(rf"</{name}\b[^>]*>", re.I).search(source, at)
                    at = close.end() if close else end
                else:
                    hidden, hidden_tag = 1, name
            elif name == "a":
                in_link = not closing
            elif name == "br":
                text.append(" ")
            elif name in BLOCKS and not (name == "html"):
                flush()
                if not closing:
                    while len(stack) > 1 and tags[-1] in CLOSES.get(name, {"p"}):
                        stack.pop()
                        tags.pop()
                    if name != "hr":
                        stack.append(self._inner(stack[-1], len(stack), _label(name, attributes)))
                        tags.append(name)
                elif name in tags:
                    while tags.pop() != name:
                        stack.pop()
                    stack.pop()
        flush()

    def _inner(self, parent: int, depth: int, label: str) -> int:
        """The slot of an element; a deep one has its own only where template begins."""
        if depth < DEEPEST or is_template(label) and not is_template(self.slots[parent][LABEL]):
            return self._slot(parent, label)
        return parent

    def _slot(self, parent: int, label: str) -> int:
        if parent >= 0:
            for child in self.slots[parent][CHILDREN]:
                if self.slots[child][LABEL] == label:
                    return child
            self.slots[parent][CHILDREN].append(len(self.slots))
        self.slots.append([label, 1, 0, 0, 0, 0, []])
        self.parent.append(parent)
        return len(self.slots) - 1

    def text_hash(self) -> int:
        """64 bits of a hash of all text blocks; copies of a page share it."""
        text = "\n".join(words for _, words in self.blocks)
        return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)

    def shape(self) -> str:
        """The tree without its text: label and parent of every slot."""
        return json.dumps([[s[LABEL], p] for s, p in zip(self.slots, self.parent)], ensure_ascii=False, separators=(",", ":"))


def matched_children(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: how many nodes of two trees align in order, and which children do."""
    if a[LABEL] != b[LABEL]:
        return 0, []
    left, right = a[CHILDREN], b[CHILDREN]
    inner = [[matched_children(x, y)[0] for y in right] for x in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left)):
        for j in range(len(right)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + inner[i][j])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if inner[i - 1][j - 1] and best[i][j] == best[i - 1][j - 1] + inner[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((i, j))
        elif best[i][j] == best[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return best[-1][-1] + 1, pairs[::-1]


def merge_trees(a: list, b: list) -> list:
    """One tree that holds both, aligned nodes once."""
    children, i, j = [], 0, 0
    for x, y in [*matched_children(a, b)[1], (len(a[CHILDREN]), len(b[CHILDREN]))]:
        children += a[CHILDREN][i:x] + b[CHILDREN][j:y]
        if x < len(a[CHILDREN]):
            children.append(merge_trees(a[CHILDREN][x], b[CHILDREN][y]))
        i, j = x + 1, y + 1
    texts = [n for n in (a, b) if n[CHARS]]
    return [a[LABEL], a[PAGES] + b[PAGES], a[CHARS] + b[CHARS], a[LINKS] + b[LINKS], min((n[LOW] for n in texts), default=0),
            max((n[HIGH] for n in texts), default=0), children]


def _mass(node: list, layout: Set[str] = frozenset()) -> int:
    """Readable characters outside links and template."""
    return 0 if is_template(node[LABEL], layout) else node[CHARS] - node[LINKS] + sum(_mass(c, layout) for c in node[CHILDREN])


class Evidence:
    """Whether a slot is template because all pages that have it agree on its text.

    Two pages suffice for a slot that every page of the host has, ``rare`` ones for one that few have; what lies between needs a number
    between.
    """

    def __init__(self, wrapper: list, rare: int):
        self.rare, self.most, open_ = rare, 1, [wrapper]
        while open_:
            node = open_.pop()
            self.most = max(self.most, node[PAGES])
            open_ += node[CHILDREN]

    def fixes(self, node: list) -> bool:
        needed = 2 + (self.rare - 2) * (1 - node[PAGES] / self.most)
        return bool(node[CHARS]) and node[LOW] == node[HIGH] and node[PAGES] >= max(2, needed)


def _varying(node: list, evidence: Evidence) -> list:
    """The tree without the text of slots that read the same on every page, and without elements whose tag marks them as template."""
    chars, links = (0, 0) if evidence.fixes(node) else (node[CHARS], node[LINKS])
    children = [_varying(c, evidence) for c in node[CHILDREN] if c[LABEL].split(" ")[0] not in TEMPLATE_TAGS]
    return [node[LABEL], node[PAGES], chars, links, node[LOW], node[HIGH], children]


def layout_labels(tree: list, evidence: Evidence) -> set[str]:
    """Labels of containers that hold the article although a name such as ``has-sidebar`` would mark them as template.

    They hold most of the varying text outside links, and hardly any is left without them; long comments below an article stay template.
    """
    def unlinked(node: list) -> int:
        return node[CHARS] - node[LINKS] + sum(map(unlinked, node[CHILDREN]))

    layout: set[str] = set()
    tree = node = _varying(tree, evidence)
    whole = unlinked(tree)
    while True:
        node = max(node[CHILDREN], key=unlinked, default=None)
        if node is None or 2 * unlinked(node) <= whole:
            return layout
        if is_template(node[LABEL], layout):
            if 4 * _mass(tree, layout) >= unlinked(node):
                return layout
            layout.add(node[LABEL])


def article_path(tree: list, layout: Set[str] = frozenset(), share: float = 0.6) -> list[str]:
    """Labels from the root to the element that holds the article: the deepest container with most of the text."""
    path, node = [tree[LABEL]], tree
    while True:
        inner = max(node[CHILDREN], key=lambda c: _mass(c, layout), default=None)
        if inner is None or inner[LABEL].split(" ")[0] in LEAVES or _mass(inner, layout) <= share * _mass(node, layout):
            return path
        node = inner
        path.append(node[LABEL])


def content_slots(page: list, wrapper: list, evidence: Evidence) -> list[int]:
    """Slots of a page shape (a tree whose nodes end with their slot number) that hold article text, by its host's wrapper."""
    found: list[int] = []

    def collect(node: list, model: list | None, layout: Set[str]) -> None:
        if is_template(node[LABEL], layout):
            return
        if model is None or not evidence.fixes(model):
            found.append(node[-1])
        pairs = dict(matched_children(node, model)[1]) if model else {}
        for i, child in enumerate(node[CHILDREN]):
            collect(child, model[CHILDREN][pairs[i]] if i in pairs else None, layout)

    def follow(tree: list, layout: Set[str]) -> int:
        node, model = page, wrapper
        for label in article_path(tree, layout)[1:]:
            node = next((c for c in node[CHILDREN] if c[LABEL] == label), None)
            model = next((c for c in model[CHILDREN] if c[LABEL] == label), None) if model else None
            if node is None:
                return 0
        found.clear()
        collect(node, model, layout)
        return _mass(node, layout)

    # A page laid out unlike most of its host is read by its own tree.
    shared = layout_labels(wrapper, evidence)
    held = follow(wrapper, shared)
    if held * 5 < _mass(page, shared) or not found or not held:
        own = shared | layout_labels(page, evidence)
        if held or not found or own > shared:
            follow(page, own)
    return found


def _tree(shape: str, stats: dict[int, tuple]) -> list:
    nodes: list[list] = []
    for slot, (label, parent) in enumerate(json.loads(shape)):
        nodes.append([label, *stats.get(slot, (0, 0, 0, 0, 0)), [], slot])
        if parent >= 0:
            nodes[parent][CHILDREN].append(nodes[-1])
    return nodes[0]


def _trees(group: pd.DataFrame) -> Iterator[list]:
    for shape, slots in zip(group["shape"], group["slots"]):
        yield _tree(shape, {s["slot"]: (s["pages"], s["chars"], s["links"], s["low"], s["high"]) for s in slots})


def _merge_shapes(group: pd.DataFrame) -> pd.DataFrame:
    """The wrapper of some of a host's page shapes."""
    merged = None
    for tree in _trees(group.sort_values("shape")):
        merged = merge_trees(merged, tree) if merged else tree
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(merged)]})


def _merge_wrappers(group: pd.DataFrame) -> pd.DataFrame:
    merged = None
    for tree in map(json.loads, sorted(group["wrapper"])):
        merged = merge_trees(merged, tree) if merged else tree
    return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(merged)]})


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, url, host, source in zip(batch["page_id"], batch["url"], batch["host"], batch["html"]):
            page = Page(source if isinstance(source, str) else "")
            slots = [(i, s[CHARS], s[LINKS], s[LOW]) for i, s in enumerate(page.slots) if s[CHARS]]
            rows.append((page_id, url, host, page.shape(), page.text_hash(), slots, page.blocks))
        yield pd.DataFrame(rows, columns=["page_id", "url", "host", "shape", "text_hash", "slots", "blocks"])


def extract_articles(pages: DataFrame, rare_pages: int = 20) -> DataFrame:
    """``page_id, url, text`` and ``n_chars`` (code points) for every row of ``pages`` (``page_id, url, html``).

    ``text`` holds the article's blocks in page order, one per line, with character references decoded and white space inside a block turned into
    one space. It is empty if a page has none. A slot is template if all pages that have it agree on its text: two are enough if the
    whole host has it, ``rare_pages`` if few pages have it. Copies of a page count once. Pages without a host share one wrapper. Repeated rows give repeated results; other columns are ignored.
    """
    attach(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    parsed = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), host.alias("host"), "html")
              .mapInPandas(_parse, "page_id long, url string, host string, shape string, text_hash long, "
                                   "slots array<struct<slot: int, chars: long, links: long, hash: long>>, "
                                   "blocks array<struct<slot: int, text: string>>"))
    # Pages of one shape differ only in their counts, so a host's trees are as many as its shapes. Copies of a page count once.
    shapes = (parsed.select("host", "shape", "text_hash", "slots").distinct().select("host", "shape", F.explode("slots").alias("s")).groupBy("host", "shape", "s.slot")
              .agg(F.count("*").alias("pages"), F.sum("s.chars").alias("chars"), F.sum("s.links").alias("links"),
                   F.min("s.hash").alias("low"), F.max("s.hash").alias("high"))
              .groupBy("host", "shape").agg(F.collect_list(F.struct("slot", "pages", "chars", "links", "low", "high")).alias("slots")))
    some = shapes.withColumn("part", F.pmod(F.xxhash64("shape"), F.lit(64)))
    wrappers = (some.groupBy("host", "part").applyInPandas(_merge_shapes, "host string, wrapper string")
                .groupBy("host").applyInPandas(_merge_wrappers, "host string, wrapper string"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            models = {w: (json.loads(w), Evidence(json.loads(w), rare_pages)) for w in batch["wrapper"].unique()}
            kept = [content_slots(tree, *models[w]) for tree, w in zip(_trees(batch), batch["wrapper"])]
            yield pd.DataFrame({"host": batch["host"], "shape": batch["shape"], "kept": kept})

    chosen = shapes.join(wrappers, "host").mapInPandas(choose, "host string, shape string, kept array<int>")
    blocks = F.filter("blocks", lambda b: F.array_contains("kept", b["slot"]))
    return (parsed.select("page_id", "url", "host", "shape", "blocks").join(chosen, ["host", "shape"], "left")
            .select("page_id", "url", F.coalesce(F.array_join(F.transform(blocks, lambda b: b["text"]), "\n"), F.lit("")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article of every page."""
    return extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet"))
