"""Visible text of HTML pages, laid out in blocks, lists and aligned tables.

A tokenizer and a small tree builder apply HTML's implied tags; a renderer
walks the tree, leaves out what a browser hides, and writes text.  Pages are
independent, so the work is one pass over the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.slices import text_slices
from loanscope.sources import read_table

#: Comment; tag with its attributes; other declaration.  An unfinished tag runs to the end, as in browsers.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)"
    r"(?P<attributes>(?:[^>\"'=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?|[\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(
    r"([^\s/][^\s/=]*+)(?:\s*+=\s*+(?:\"([^\"]*+)(?:\"|\Z)|'([^']*+)(?:'|\Z)|([^\s\"'][^\s]*+)))?")
#: Parts of a style in which a colon or semicolon separates nothing.
STYLE_TEXT = re.compile(r"/\*.*?(?:\*/|\Z)|\"[^\"]*+\"|'[^']*+'", re.S)
SPAN = re.compile(r"\s*(\d{1,5})")
BLANKS = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("iframe noembed noframes script style textarea title xmp".split())
UNSEEN = set("area base col datalist embed head iframe img link meta noembed noframes noscript object param "
             "script source style template title track video audio canvas annotation annotation-xml".split())
#: Elements in which a tag may close itself.
FOREIGN = {"svg", "math"}
#: Parts of a drawing that are only shown where others refer to them, or never.
UNDRAWN = set("defs desc metadata symbol clippath mask marker pattern lineargradient radialgradient filter".split())
#: Parts of a formula whose children stand apart.
APART = set("mfrac mtable mtr munder mover munderover".split())
PARAGRAPHS = set("blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
BLOCKS = PARAGRAPHS | set("address article aside body caption dd details dialog div dt fieldset figcaption footer form "
                          "header hgroup hr html legend li main menu nav search section summary tr".split())
CELLS = {"td", "th"}
ROW_GROUPS = {"tbody", "thead", "tfoot"}

#: Start tags that end an open element: (elements ended, elements that shield outer ones).
IMPLIED_ENDS = (
    {name: ({"p"}, {"table", "td", "th", "button", "caption"}) for name in BLOCKS - {"html", "body", "caption", "tr"}}
    | {"li": ({"li", "p"}, {"ul", "ol", "menu", "table", "td", "th"})}
    | {name: ({"dt", "dd", "p"}, {"dl", "table", "td", "th"}) for name in ("dt", "dd")}
    | {name: (CELLS, {"table"}) for name in CELLS}
    | {"tr": ({"tr"}, {"table"})}
    | {name: (ROW_GROUPS | {"tr", "caption"}, {"table"}) for name in ROW_GROUPS}
    | {"option": ({"option"}, {"select"}), "optgroup": ({"option", "optgroup"}, {"select"}), "body": ({"head"}, set())})

#: Deeper elements become siblings, so their text is kept and recursion stays shallow.
MAX_DEPTH = 200
#: A column is as wide as its longest cell, unless that takes this many times more blanks than the column has text.
PADDING = 8
#: Input fields that show their value or, without one, a hint; buttons show their label.
TEXT_FIELDS = set("date datetime-local email month number search tel text time url week".split())
BUTTONS = {"submit": "Submit", "reset": "Reset", "button": ""}


def read_attributes(source: str) -> dict[str, str]:
    """Attributes by lower-case name; the first of a name counts."""
    found: dict[str, str] = {}
    for name, double, single, bare in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape(double or single or bare))
    return found


def read_style(source: str) -> dict[str, str]:
    """Values by property; the last one counts, and an important one before others."""
    parts = sorted(STYLE_TEXT.sub("", source).lower().split(";"), key=lambda x: "!" in x)
    pairs = (x.partition("!")[0].partition(":") for x in parts)
    return {name.strip(): value.strip() for name, _, value in pairs}


def build_tree(html: str) -> list:
    """The page as nested elements ``[name, attributes, children]``; children are elements and strings."""
    root = ["html", {}, []]
    stack, at = [root], 0
    end_of_text = len(html)
    while at < end_of_text:
        found = MARKUP.search(html, at)
        start = found.start() if found else end_of_text
        if start > at:
            stack[-1][2].append(unescape(html[at:start]))
        if not found:
            break
        at = found.end()
        if not (name := found["name"]):
            continue
        name = name.lower()
        if found["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
                if stack[depth][0] == "table" or stack[depth][0] in CELLS and name not in ("table", "tr", *ROW_GROUPS):
                    break
            continue
        ended, shields = IMPLIED_ENDS.get(name, ((), ()))
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in shields:
                break
            if stack[depth][0] in ended:
                del stack[depth:]
                if name not in ("li", "dt", "dd", "optgroup", *ROW_GROUPS):
                    break
                if depth < len(stack):
                    break
        element = [name, read_attributes(found["attributes"]) if found["attributes"] else {}, []]
        stack[-1][2].append(element)
        if found["attributes"].endswith("/") and (name in FOREIGN or any(x[0] in FOREIGN for x in stack)):
            continue
        if name in RAW:
            close = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*+>?", re.I).search(html, at)
            element[2].append(html[at:close.start() if close else end_of_text])
            at = close.end() if close else end_of_text
        elif name not in VOID and len(stack) < MAX_DEPTH:
            stack.append(element)
    return root


class Layout:
    """Collects inline text into lines, with spacing between blocks and indents for lists."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.indent, self.bullet, self.gap = 0, "", 0
        self.shown, self.preformatted = True, 0

    def text(self, text: str) -> None:
        if self.shown:
            self.inline.append(text)

    def end_line(self) -> None:
        text = "".join(self.inline)
        self.inline.clear()
        if self.preformatted:
            lines = text.strip("\n").split("\n") if text.strip() else []
            for line in lines:
                self.write(line.rstrip())
        elif text := BLANKS.sub(" ", text).strip(" "):
            self.write(text)

    def write(self, line: str) -> None:
        if self.gap > 1 and self.lines:
            self.lines.append("")
        lead = " " * (self.indent - len(self.bullet)) + self.bullet
        self.lines.append(lead + line)
        self.bullet, self.gap = "", 0

    def block(self, gap: int) -> None:
        self.end_line()
        self.gap = max(self.gap, gap)


def is_hidden(name: str, attributes: dict[str, str]) -> bool:
    """Whether an element is not laid out, with all that is in it."""
    if name in UNSEEN or "hidden" in attributes or name == "dialog" and "open" not in attributes:
        return True
    return "style" in attributes and read_style(attributes["style"]).get("display") == "none"


def is_shown(attributes: dict[str, str], inherited: bool) -> bool:
    """Whether an element's own text can be seen; elements inside may say otherwise."""
    value = read_style(attributes["style"]).get("visibility") if "style" in attributes else None
    return inherited if value in (None, "inherit") else value not in ("hidden", "collapse")


def render(element: list, out: Layout) -> None:
    """Write the visible text of an element."""
    if is_hidden(*element[:2]):
        return
    before, out.shown = out.shown, is_shown(element[1], out.shown)
    render_shown(element, out)
    out.shown = before


def input_text(attributes: dict[str, str]) -> str:
    kind = attributes.get("type", "text").lower()
    if kind in BUTTONS:
        return attributes.get("value", BUTTONS[kind])
    return attributes.get("value") or attributes.get("placeholder", "") if kind in TEXT_FIELDS else ""


def render_shown(element: list, out: Layout) -> None:
    name, attributes, children = element
    if name == "br":
        if out.preformatted:
            out.inline.append("\n")
        elif out.inline:
            out.end_line()
        return
    if name == "input":
        if text := input_text(attributes):
            out.text(f" {text} ")
        return
    if name == "svg":
        render_drawing(element, out)
        return
    if name == "select":
        render_choice(element, out)
        return
    if name == "tspan" and attributes.keys() & {"x", "y", "dy"}:  # placed on its own
        out.inline.append(" ")
    if name == "table":
        out.block(2)
        render_table(element, out)
        out.block(2)
        return
    gap = 2 if name in PARAGRAPHS and not (name in ("ul", "ol") and out.indent) else 1 if name in BLOCKS else 0
    if gap:
        out.block(gap)
    out.preformatted += name == "pre"
    closed = name == "details" and "open" not in attributes
    number = 0
    for child in children:
        if isinstance(child, str):
            if not closed:
                out.text(child)
        elif child[0] == "li" and not is_hidden(*child[:2]):
            number += 1
            out.block(1)
            bullet = f"{number}. " if name == "ol" else "- "
            indent, out.indent = out.indent, out.indent + len(bullet)
            out.bullet = bullet
            render(child, out)
            out.end_line()
            out.indent, out.bullet = indent, ""
        elif not closed or child[0] == "summary":
            if name in APART:
                out.inline.append(" ")
            render(child, out)
    if gap:
        out.block(gap)
    out.preformatted -= name == "pre"


def column_width(sizes: list[int]) -> int:
    """Width of a column with cells of these sizes."""
    sizes, total = sorted(sizes), sum(sizes)
    below = total
    for count in range(len(sizes), 0, -1):
        width = sizes[count - 1]
        if width * count - below <= PADDING * total:
            return width
        below -= width
    return 0


def render_drawing(element: list, out: Layout) -> None:
    """The labels of a drawing; other text in it is not shown."""
    for child in element[2]:
        if isinstance(child, str) or child[0] in UNDRAWN or is_hidden(*child[:2]) or child[1].get("display") == "none":
            continue
        if child[0] in ("text", "foreignobject"):
            out.inline.append(" ")
            render(child, out)
            out.inline.append(" ")
        else:
            render_drawing(child, out)


def render_choice(select: list, out: Layout) -> None:
    """The option that a closed list shows, or all options of an open one."""
    options: list[tuple[list, bool]] = []
    waiting = [(x, False) for x in reversed(select[2])]
    is_open = "multiple" in select[1] or select[1].get("size", "").strip() not in ("", "0", "1")
    while waiting:
        part, disabled = waiting.pop()
        if isinstance(part, str) or is_open and is_hidden(*part[:2]):
            continue
        disabled = disabled or "disabled" in part[1]
        if part[0] == "option":
            options.append((part, disabled))
            continue
        if is_open and part[0] == "optgroup" and part[1].get("label"):
            options.append((part, disabled))
        waiting.extend((x, disabled) for x in reversed(part[2]))
    if not is_open:
        selected = [x for x in options if "selected" in x[0][1]][-1:]
        options = selected or [x for x in options if not x[1]][:1]
    for option, _ in options:
        if is_open:
            out.block(1)
        # A placeholder may be hidden in the list and still be what the closed list shows.
        out.inline.append(" ")
        render(["span", {}, [option[1]["label"]] if option[1].get("label") else option[2]], out)
        out.inline.append(" ")
    if is_open:
        out.block(1)


def render_table(table: list, out: Layout) -> None:
    """Rows as lines, cells padded so that columns align."""
    rows: list[list[tuple[int, str]]] = []
    below: dict[int, int] = {}  # rows that a cell from above still takes in a column
    waiting = list(reversed(table[2]))
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            if part.strip():
                out.text(part)
        elif is_hidden(*part[:2]):
            continue
        elif part[0] in ROW_GROUPS:
            waiting.extend(reversed(part[2]))
        elif part[0] == "tr" or part[0] in CELLS:
            row, column = [], 0
            taken, below = below, {c: n - 1 for c, n in below.items() if n > 1}
            shown = is_shown(part[1], out.shown) if part[0] == "tr" else out.shown
            for cell in part[2] if part[0] == "tr" else [part]:
                if isinstance(cell, str):
                    if not cell.strip():
                        continue
                    cell = ["td", {}, [cell]]
                if is_hidden(*cell[:2]):
                    continue
                inner = Layout()
                inner.shown = is_shown(cell[1], shown)
                render(["div", {}, cell[2]] if cell[0] in CELLS else cell, inner)
                inner.end_line()
                while column in taken:
                    column += 1
                row.append((column, " / ".join(x for x in inner.lines if x)))
                wide, high = (SPAN.match(cell[1].get(x, "")) for x in ("colspan", "rowspan"))
                wide, high = max(1, min(1000, int(wide[1]))) if wide else 1, int(high[1]) if high else 1
                if high != 1:  # 0 reaches to the end
                    below |= dict.fromkeys(range(column, column + wide), high - 1 if high else 1 << 30)
                column += wide
            rows.append(row)
        else:
            render(part, out)
            out.end_line()
    out.end_line()
    sizes: dict[int, list[int]] = {}
    for row in rows:
        for column, text in row:
            sizes.setdefault(column, []).append(len(text))
    offsets, offset = {}, 0
    for column in sorted(sizes):
        offsets[column] = offset
        if width := column_width(sizes[column]):
            offset += width + 2
    for row in rows:
        line = ""
        for column, text in row:
            if text:
                line = (line + "  " * bool(line)).ljust(offsets[column]) + text
        if line := line.rstrip():
            out.write(line)


def visible_text(html: str | None) -> str:
    """All text a reader sees on the page; empty for null or blank pages."""
    out = Layout()
    render(build_tree(html or ""), out)
    out.end_line()
    return "\n".join(out.lines)


def extract_pages(df: DataFrame, key: str, html: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per page: ``key``, the columns to ``keep``, and ``text``.

    Null and blank pages have an empty text; repeated rows keep their rows."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            texts = pa.array([visible_text(x) for x in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*batch.schema.names[1:], "text"])

    pages = df.select(F.col(html).cast("string").alias("html"), F.col(key).alias("page"), *[F.col(c).alias(f"kept_{c}") for c in keep])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema.fields[1:])
    found = pages.mapInArrow(extract, f"{fields}, text string")
    return found.withColumnsRenamed({"page": key} | {f"kept_{c}": c for c in keep})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return extract_pages(read_table(spark, folder, "pages"), "page_id")
