"""Link extraction from stored HTML pages.

Pages are parsed on the executors with the standard library's
``html.parser`` inside an Arrow UDF, which hands links back after every few
pages, so a worker's memory doesn't grow with the number of pages; everything
after the parse (skipping, grouping links into records, paging) is done with
Spark array functions.  The parser builds a small element tree the way a lenient
browser-less parser does: void elements such as ``<br>`` never open a scope,
an end tag closes the nearest open element of that name, and a stray end tag
is ignored.  Character references are decoded in text and attribute values.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# The parser travels to the Python workers inside the UDF itself, so executors
# need no copy of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split())

# Characters of HTML whose links are held as Python objects before they are handed back.
BLOCK_CHARS = 1 << 19

# The text of the member table's next-page link.
NEXT_PAGE_TEXT = "下一页"


@dataclass
class Element:
    tag: str
    attrs: dict[str, str | None]
    children: list = field(default_factory=list)

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order (pre-order)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.open[-1].children.append(Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def matches(node: Element, tag: str, attr: str, value: str) -> bool:
    """Tag and attribute test.  For ``class`` a value containing a space must
    equal the whole attribute and a single word matches any class token;
    other attributes must be equal."""
    if node.tag != tag:
        return False
    actual = node.attrs.get(attr)
    if actual is None:
        return False
    if attr == "class" and " " not in value:
        return value in actual.split()
    return actual == value


def find_first(node: Element, path: list[tuple[str, str | None, str | None]]) -> Element | None:
    """First element along a path of (tag, attribute, value) steps, each inside the previous."""
    current = node
    for tag, attr, value in path:
        found = None
        for el in current.iter():
            if (attr is None and el.tag == tag) or (attr is not None and matches(el, tag, attr, value)):
                found = el
                break
        if found is None:
            return None
        current = found
    return current


def links_of(container: Element) -> list[dict]:
    return [{"href": a.attrs.get("href"), "title": a.attrs.get("title"), "text": a.text(),
             "cls": a.attrs.get("class")}
            for a in container.iter() if a.tag == "a"]


def next_page_link(root: Element) -> dict:
    """Whether the page has a next-page link (first ``a`` whose trimmed text is
    the next-page text) and that link's class attribute."""
    for el in root.iter():
        if el.tag == "a" and el.text().strip() == NEXT_PAGE_TEXT:
            return {"present": True, "cls": el.attrs.get("class")}
    return {"present": False, "cls": None}


LINK = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("cls", T.StringType()),
])
CONTAINER = T.StructType([
    T.StructField("found", T.BooleanType()),
    T.StructField("links", T.ArrayType(LINK)),
])
PAGER = T.StructType([
    T.StructField("present", T.BooleanType()),
    T.StructField("cls", T.StringType()),
])


def extracted_blocks(batches: Iterator[pa.Array], extract: Callable[[str | None], dict],
                     result: pa.DataType) -> Iterator[pa.Array]:
    """``extract`` of every page in order, as an array of type ``result`` for each BLOCK_CHARS of HTML."""
    for pages in batches:
        rows, chars = [], 0
        for page in pages:
            html = page.as_py()
            rows.append(extract(html))
            chars += len(html or "")
            if chars >= BLOCK_CHARS:
                yield pa.array(rows, result)
                rows, chars = [], 0
        if rows:
            yield pa.array(rows, result)


def page_links(html: Column, containers: list[list[tuple[str, str | None, str | None]]],
               with_pager: bool = False) -> Column:
    """Parse each page once and return, per container path, whether it was found
    and its links in document order; optionally also the next-page link."""
    fields = [T.StructField(f"c{i}", CONTAINER) for i in range(len(containers))]
    if with_pager:
        fields.append(T.StructField("pager", PAGER))
    schema = T.StructType(fields)
    paths = [list(p) for p in containers]

    def extract(one: str | None) -> dict:
        root = parse(one)
        out = {}
        for i, path in enumerate(paths):
            el = find_first(root, path)
            out[f"c{i}"] = {"found": el is not None, "links": links_of(el) if el is not None else []}
        if with_pager:
            out["pager"] = next_page_link(root)
        return out

    result = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return extracted_blocks(batches, extract, result)

    return parse_pages(html)
