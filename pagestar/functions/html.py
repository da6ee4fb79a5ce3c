"""One-pass parsing of fetched HTML pages into the parts the extractors need.

Spark has no lenient HTML parser, so this is the one Python stage of the
library.  Each page is parsed once, inside the task that read it, with the
standard library's html.parser, and reduced to a compact struct:

  h1_text     text of the first h1 element
  title_text  text of the first span whose class list has mw-page-title-main
  fields      one entry per distinct data-source value on a div: the first
              such div's first descendant div (the value) as its full text
              and as its first text line
  tables      for every tbody in document order, its rows except the first,
              each row the texts of its td cells

Texts are unstripped; the caller strips with Spark functions.  Tree rules
follow lenient HTML reading: an end tag closes the most recent open element
of that name (and everything opened inside it), a stray end tag is ignored,
void elements never contain anything, script and style content is raw text
that is not part of any element's text, comments are not text, and a tbody
is never invented.

The module imports nothing from the rest of the package so that it can be
shipped to Python workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split())
# Elements whose text does not count as text of their ancestors.
HIDDEN_TEXT_ELEMENTS = frozenset(("script", "style", "template", "rt", "rp"))

TITLE_CLASS = "mw-page-title-main"

# Parsed pages take far more memory as Python objects than as text, so few are held at a time.
PAGES_AT_ONCE = 64

PARSED_FIELDS = [
    pa.field("h1_text", pa.string()),
    pa.field("title_text", pa.string()),
    pa.field("fields", pa.list_(pa.struct([
        pa.field("field_key", pa.string()),
        pa.field("value_text", pa.string()),
        pa.field("first_line", pa.string()),
    ]))),
    pa.field("tables", pa.list_(pa.list_(pa.list_(pa.string())))),
]
PARSED_DDL = ("h1_text string, title_text string, "
              "fields array<struct<field_key:string,value_text:string,first_line:string>>, "
              "tables array<array<array<string>>>")

_BOUNDARY = None  # a comment or hidden text between two text nodes


class _Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("#document", {})
        self.stack = [self.root]
        self.elements = []       # every element in document (start-tag) order
        self.hidden = 0          # depth inside elements whose text is hidden

    def _append_text(self, text):
        children = self.stack[-1].children
        if self.hidden:
            if not children or children[-1] is not _BOUNDARY:
                children.append(_BOUNDARY)
            return
        if children and isinstance(children[-1], str):
            children[-1] += text
        else:
            children.append(text)

    def handle_starttag(self, tag, attrs):
        el = _Element(tag, dict(attrs))
        self.stack[-1].children.append(el)
        self.elements.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)
            if tag in HIDDEN_TEXT_ELEMENTS:
                self.hidden += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                for el in self.stack[i:]:
                    if el.tag in HIDDEN_TEXT_ELEMENTS:
                        self.hidden -= 1
                del self.stack[i:]
                return

    def handle_data(self, data):
        if data:
            self._append_text(data)

    def handle_comment(self, data):
        self.stack[-1].children.append(_BOUNDARY)

    def handle_decl(self, decl):
        self.stack[-1].children.append(_BOUNDARY)

    def handle_pi(self, data):
        self.stack[-1].children.append(_BOUNDARY)

    def unknown_decl(self, data):
        self.stack[-1].children.append(_BOUNDARY)


def _text_nodes(el: _Element) -> list[str]:
    out, todo = [], [iter(el.children)]
    while todo:
        for node in todo[-1]:
            if isinstance(node, str):
                out.append(node)
            elif isinstance(node, _Element):
                todo.append(iter(node.children))
                break
        else:
            todo.pop()
    return out


def _descendants(el: _Element) -> Iterator[_Element]:
    todo = [iter(el.children)]
    while todo:
        for node in todo[-1]:
            if isinstance(node, _Element):
                yield node
                todo.append(iter(node.children))
                break
        else:
            todo.pop()


def _first_descendant(el: _Element, tag: str) -> _Element | None:
    return next((d for d in _descendants(el) if d.tag == tag), None)


def parse_page(html: str | None) -> dict:
    """Parse one page into h1_text, title_text, fields and tables."""
    if html is None:
        return {"h1_text": None, "title_text": None, "fields": [], "tables": []}
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    h1 = title = None
    fields, seen, tables = [], set(), []
    for el in builder.elements:
        tag = el.tag
        if tag == "h1" and h1 is None:
            h1 = "".join(_text_nodes(el))
        elif tag == "span" and title is None and TITLE_CLASS in (el.attrs.get("class") or "").split():
            title = "".join(_text_nodes(el))
        elif tag == "div":
            key = el.attrs.get("data-source")
            if key is not None and key not in seen:
                seen.add(key)
                value = _first_descendant(el, "div")
                if value is None:
                    fields.append({"field_key": key, "value_text": None, "first_line": None})
                else:
                    nodes = _text_nodes(value)
                    fields.append({"field_key": key, "value_text": "".join(nodes),
                                   "first_line": "\n".join(nodes).split("\n", 1)[0]})
        elif tag == "tbody":
            rows = [r for r in _descendants(el) if r.tag == "tr"][1:]
            tables.append([["".join(_text_nodes(td)) for td in r.children
                            if isinstance(td, _Element) and td.tag == "td"] for r in rows])
    return {"h1_text": h1, "title_text": title, "fields": fields, "tables": tables}


def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: pass every input column through and add the parsed parts, a few pages at a time."""
    for batch in batches:
        keep = [name for name in batch.schema.names if name != "html"]
        schema = pa.schema([batch.schema.field(n) for n in keep] + PARSED_FIELDS)
        for begin in range(0, batch.num_rows, PAGES_AT_ONCE):
            pages = batch.slice(begin, PAGES_AT_ONCE)
            parsed = [parse_page(h.as_py()) for h in pages.column("html")]
            arrays = [pages.column(name) for name in keep]
            arrays += [pa.array([p[f.name] for p in parsed], type=f.type) for f in PARSED_FIELDS]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)
