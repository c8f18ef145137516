"""HTML field extraction as one Arrow-batched pass over a table of pages.

Shop pages are not valid XML (unclosed ``<p>``, ``<li>`` and ``<div>``, ``</p>`` inside script
strings), so Spark's XPath functions cannot read them. This module builds a forgiving element
tree with the standard-library ``html.parser`` (implied end tags, void elements, raw script
text), matches a small selector language and returns typed columns.

Selectors support tag, ``*``, ``.class``, ``#id``, ``[attr]``, ``[attr=v]``, ``[attr^=v]``,
``[attr*=v]``, ``[attr$=v]``, ``[attr~=v]`` and the descendant and child combinators, which is
what shop profiles use. A selector relative to a matched element also considers that element
itself. Text nodes are kept raw (white space included); "first text" is the first text node at
or under the first match that has one.

Field kinds (see :class:`Field`):

* ``text``       first text node                       -> string
* ``texts``      all text nodes, document order         -> array<string>
* ``each_text``  first text node of every match         -> array<string> (null entries)
* ``attr:x``     attribute ``x`` of the first match having it -> string
* ``each_attr:x`` attribute ``x`` of every match        -> array<string>
* ``count``      number of matches                      -> int
* ``nested``     one struct of sub-fields per match     -> array<struct>
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.session import PARSE_TASKS_CONF, ship_package

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
# Start tags that close an open <p>.
P_CLOSERS = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section summary table ul".split()
)
SCOPE_TAGS = frozenset("button td th table caption html marquee object applet template".split())
LIST_SCOPE = frozenset("ul ol".split()) | SCOPE_TAGS
TABLE_SCOPE = frozenset("table html template".split())
# Elements whose content is not read as ordinary markup.
RAW_TAGS = frozenset("script style title textarea iframe noembed noframes noscript plaintext xmp".split())
# Tags in their usual form: attributes in double quotes, without escapes. Others take the longer way.
_PLAIN_START = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?: [a-zA-Z][a-zA-Z0-9-]*="[^"&]*")*)>')
_PLAIN_ATTR = re.compile(r' ([^=]+)="([^"]*)"')
_PLAIN_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")
#: Pages whose fields are held as Python objects at a time.
PAGES_AT_ONCE = 100


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]
        self.elements: list = []  # in document order

    def updatepos(self, i, j):
        """Line numbers are not needed."""
        return j

    def parse_starttag(self, i):
        m = _PLAIN_START.match(self.rawdata, i)
        if m is None or (tag := m[1].lower()) in RAW_TAGS:
            return super().parse_starttag(i)
        self.handle_starttag(tag, [(k.lower(), v) for k, v in _PLAIN_ATTR.findall(m[2])] if m[2] else ())
        return m.end()

    def parse_endtag(self, i):
        m = _PLAIN_END.match(self.rawdata, i) if self.cdata_elem is None else None
        if m is None:
            return super().parse_endtag(i)
        self.handle_endtag(m[1].lower())
        return m.end()

    def _close_to(self, tag: str, scope: frozenset) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in scope:
                return

    def _close_any(self, tags: frozenset, scope: frozenset) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                del self.stack[i:]
                return
            if t in scope:
                return

    def handle_starttag(self, tag, attrs):
        if tag in P_CLOSERS:
            self._close_to("p", SCOPE_TAGS)
        if tag == "li":
            self._close_to("li", LIST_SCOPE)
        elif tag in ("dt", "dd"):
            self._close_any(frozenset(("dt", "dd")), SCOPE_TAGS)
        elif tag == "tr":
            self._close_to("tr", TABLE_SCOPE)
        elif tag in ("td", "th"):
            self._close_any(frozenset(("td", "th")), frozenset(("tr",)) | TABLE_SCOPE)
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_any(frozenset(("tbody", "thead", "tfoot")), TABLE_SCOPE)
        elif tag == "option":
            self._close_to("option", SCOPE_TAGS)
        elif tag == "a":
            self._close_to("a", SCOPE_TAGS)
        a: dict = {}
        for k, v in attrs:
            if k not in a:
                a[k] = "" if v is None else v
        node = Node(tag, a, self.stack[-1])
        self.stack[-1].children.append(node)
        self.elements.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in VOID_TAGS:
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def parse_html_declaration(self, i):
        """``<![...>`` is a comment up to the next ``>``, as browsers read it."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def _parse(text: str) -> tuple[Node, list]:
    """The root and all elements in document order."""
    b = _TreeBuilder()
    b.feed(text)
    b.close()
    return b.root, b.elements


def parse_html(text: str) -> Node:
    return _parse(text)[0]


# ---------------------------------------------------------------- selectors

_TOKEN = re.compile(
    r"""\s*(>)\s*|(\s+)|([a-zA-Z][\w-]*|\*)|\.([\w-]+)|\#([\w-]+)"""
    r"""|\[\s*([\w-]+)\s*(?:([\^*$~]?=)\s*(?:"([^"]*)"|'([^']*)'|([^\]\s]*)))?\s*\]"""
)


@dataclass(frozen=True)
class _Compound:
    tag: str | None
    tests: tuple  # (attr, op, value)


def _parse_selector(sel: str) -> list:
    """Parse into [compound, combinator, compound, ...] with combinators ' ' or '>'."""
    out: list = []
    tag = None
    tests: list = []
    pending = None
    pos = 0
    sel = sel.strip()

    def flush():
        nonlocal tag, tests
        if tag is not None or tests:
            out.append(_Compound(tag, tuple(tests)))
        tag, tests = None, []

    while pos < len(sel):
        m = _TOKEN.match(sel, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported selector: {sel!r}")
        pos = m.end()
        if m.group(1) or m.group(2):
            flush()
            comb = ">" if m.group(1) else " "
            if pending == " " and comb == ">":
                pending = ">"
            elif pending is None:
                pending = comb
            continue
        if pending is not None:
            if out:
                out.append(pending)
            pending = None
        if m.group(3):
            tag = None if m.group(3) == "*" else m.group(3).lower()
        elif m.group(4):
            tests.append(("class", "~=", m.group(4)))
        elif m.group(5):
            tests.append(("id", "=", m.group(5)))
        else:
            val = next((g for g in (m.group(8), m.group(9), m.group(10)) if g is not None), None)
            tests.append((m.group(6).lower(), m.group(7) or "", val))
    flush()
    return out


def _test(node: Node, t: tuple) -> bool:
    attr, op, val = t
    v = node.attrs.get(attr)
    if v is None:
        return False
    if op == "":
        return True
    if op == "=":
        return v == val
    if op == "^=":
        return bool(val) and v.startswith(val)
    if op == "*=":
        return bool(val) and val in v
    if op == "$=":
        return bool(val) and v.endswith(val)
    return val in v.split()


def _match_compound(node: Node, c: _Compound) -> bool:
    if c.tag is not None and node.tag != c.tag:
        return False
    for t in c.tests:
        if not _test(node, t):
            return False
    return True


def _match_chain(node: Node, chain: list, i: int, stop: Node | None) -> bool:
    if not _match_compound(node, chain[i]):
        return False
    if i == 0:
        return True
    comb = chain[i - 1]
    if node is stop:
        return False
    anc = node.parent
    if comb == ">":
        return anc is not None and anc.tag != "#root" and _match_chain(anc, chain, i - 2, stop)
    while anc is not None and anc.tag != "#root":
        if _match_chain(anc, chain, i - 2, stop):
            return True
        if anc is stop:
            break
        anc = anc.parent
    return False


def _iter_elements(node: Node, include_self: bool) -> Iterator[Node]:
    if include_self and node.tag != "#root":
        yield node
    stack = [iter(node.children)]
    while stack:
        for ch in stack[-1]:
            if isinstance(ch, Node):
                yield ch
                stack.append(iter(ch.children))
                break
        else:
            stack.pop()


def _by_tag(elements: Iterable[Node]) -> dict:
    """The elements of each tag, and under None all of them, in the given order."""
    groups: dict = {None: list(elements)}
    for n in groups[None]:
        groups.setdefault(n.tag, []).append(n)
    return groups


def select(ctx: Node, chain: list, elements: dict) -> list:
    """Elements at or under ``ctx`` matching the chain, in document order.

    ``elements`` holds the elements at or under ``ctx`` by tag (computed once and shared by all
    selectors). Candidates are tested on the last compound first, so the walk up the ancestors
    only happens for elements that can match.
    """
    last = len(chain) - 1
    return [n for n in elements.get(chain[last].tag, ()) if _match_chain(n, chain, last, ctx)]


def texts_under(node: Node) -> list:
    out = []
    stack = [iter(node.children)]
    while stack:
        for ch in stack[-1]:
            if isinstance(ch, Node):
                stack.append(iter(ch.children))
                break
            out.append(ch)
        else:
            stack.pop()
    return out


def first_text_under(node: Node) -> str | None:
    stack = [iter(node.children)]
    while stack:
        for ch in stack[-1]:
            if isinstance(ch, Node):
                stack.append(iter(ch.children))
                break
            return ch
        else:
            stack.pop()
    return None


# ---------------------------------------------------------------- field specs


@dataclass(frozen=True)
class Field:
    """One output column: ``selector`` (None = the context element itself) and a ``kind``."""

    name: str
    selector: str | None
    kind: str = "text"
    fields: tuple = field(default=())

    def spark_type(self) -> T.DataType:
        k = self.kind
        if k in ("text",) or k.startswith("attr:"):
            return T.StringType()
        if k in ("texts", "each_text") or k.startswith("each_attr:"):
            return T.ArrayType(T.StringType())
        if k == "count":
            return T.IntegerType()
        if k == "nested":
            return T.ArrayType(T.StructType([T.StructField(f.name, f.spark_type()) for f in self.fields]))
        raise ValueError(k)


def spec_schema(spec: tuple) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.spark_type()) for f in spec])


_CHAIN_CACHE: dict = {}


def _chain(sel: str) -> list:
    c = _CHAIN_CACHE.get(sel)
    if c is None:
        c = _CHAIN_CACHE[sel] = _parse_selector(sel)
    return c


def _eval(ctx: Node, f: Field, elements: dict):
    matches = [ctx] if f.selector is None else select(ctx, _chain(f.selector), elements)
    k = f.kind
    if k == "text":
        for m in matches:
            t = first_text_under(m)
            if t is not None:
                return t
        return None
    if k == "texts":
        out: list = []
        for m in matches:
            out.extend(texts_under(m))
        return out
    if k == "each_text":
        return [first_text_under(m) for m in matches]
    if k == "count":
        return len(matches)
    if k.startswith("attr:"):
        a = k[5:]
        for m in matches:
            if a in m.attrs:
                return m.attrs[a]
        return None
    if k.startswith("each_attr:"):
        a = k[10:]
        return [m.attrs.get(a) for m in matches]
    if k == "nested":
        under = [_by_tag(_iter_elements(m, True)) for m in matches]
        return [{sf.name: _eval(m, sf, e) for sf in f.fields} for m, e in zip(matches, under)]
    raise ValueError(k)


def extract_fields(text: str | None, spec: tuple) -> dict:
    if text is None:
        return {f.name: None for f in spec}
    root, elements = _parse(text)
    groups = _by_tag(elements)
    fields = {f.name: _eval(root, f, groups) for f in spec}
    for n in elements:  # without these cycles the tree is freed here, not at some later garbage collection
        n.parent = None
    return fields


def dealt_out(pages: DataFrame) -> DataFrame:
    """The pages in as many partitions as the session asks for, or as they are if it does not.

    Parsing needs far more processor time than reading. The setting is for tables of fewer splits than
    cores, such as one landed file, where shuffling the pages costs less than leaving cores idle.
    """
    tasks = pages.sparkSession.conf.get(PARSE_TASKS_CONF, None)
    return pages.repartition(int(tasks)) if tasks else pages


def read_batches(batches: Iterable, spec: tuple, text_col: str, passed: list, schema) -> Iterator:
    """Arrow batches of pages -> batches of the ``passed`` columns and the fields of ``spec``.

    Each batch is read a few pages at a time, so that memory does not grow with the number of pages.
    The passed columns stay in Arrow.
    """
    import pyarrow as pa

    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            rows = [extract_fields(text, spec) for text in part.column(text_col).to_pylist()]
            columns = [part.column(c).cast(schema.field(c).type) for c in passed]
            columns += [pa.array([r[f.name] for r in rows], schema.field(f.name).type) for f in spec]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def extract_html(
    pages: DataFrame, spec: tuple, text_col: str = "text", keep: list | None = None, keep_text: bool = False
) -> DataFrame:
    """Add one column per field of ``spec`` to a table of pages, in one Arrow pass.

    Only ``keep`` columns and the text are sent to Python; select and filter before calling,
    because column pruning does not pass through ``mapInArrow``. The page text is dropped
    unless ``keep_text``.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    keep = list(keep or [c for c in pages.columns if c != text_col])
    src = dealt_out(pages.select(*keep, text_col))
    in_schema = src.schema
    passed = keep + ([text_col] if keep_text else [])
    out_schema = T.StructType([in_schema[c] for c in passed] + list(spec_schema(spec).fields))
    ship_package(pages.sparkSession)
    arrow_schema = to_arrow_schema(out_schema)

    return src.mapInArrow(lambda batches: read_batches(batches, spec, text_col, passed, arrow_schema), out_schema)
