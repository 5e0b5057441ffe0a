"""Extract HTML tables from stored web pages.

Parsing nested tables requires a stack, so it runs in Python on Arrow batches of pages. All downstream
processing of the cells stays in the JVM.
"""

from __future__ import annotations

import html
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from staymart.operators.parallel import ensure_min_parallelism

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELL_TYPE = pa.struct({"tag": pa.string(), "text": pa.string()})
_TABLE_TYPE = pa.struct(
    {
        "table_idx": pa.int32(),
        "table_class": pa.string(),
        "rows": pa.list_(pa.list_(_CELL_TYPE)),
    }
)
_CHARACTERS_PER_BATCH = 500_000

_TAG_REST_PATTERN = r"""(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Matches a run of text followed by one of: a text-only data cell, a table structure tag, an element whose content
# isn't parsed as markup, any other tag, a comment, a declaration, or the end of the page.
_TOKEN_RE = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![a-z!?/]))*+)
    (?: <td(?:>|{_TAG_REST_PATTERN}>)(?P<plain_cell>[^<&]++)</td>
      | <(?P<tag>/?(?:t[dhr]|table|tbody|thead|tfoot|caption|colgroup|col))(?P<attributes>{_TAG_REST_PATTERN})>
      | <(?P<opaque>script|style|textarea|title|template|xmp|iframe|noembed|noframes){_TAG_REST_PATTERN}>
        (?P<content>.*?)(?=</(?P=opaque)[\s/>]|\Z)
      | </?[a-z][^\s/>]*+(?:{_TAG_REST_PATTERN}>?|\Z)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[^>]*+>?
      | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def extract_page_tables(pages: DataFrame) -> DataFrame:
    """Return one row per HTML table, with ``page_id``, ``table_idx``, ``table_class`` and its ``rows`` of cells."""
    pages_with_tables = ensure_min_parallelism(pages.select("page_id", "html")).where(
        "html RLIKE '(?i)<table'"
    )
    return pages_with_tables.mapInArrow(
        _parse_pages,
        from_arrow_schema(pa.schema(_TABLE_TYPE)).add(pages.schema["page_id"]),
    )


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per ``th`` or ``td`` cell, with zero-based table, row and cell indexes."""
    return (
        extract_page_tables(pages)
        .selectExpr(
            "page_id",
            "table_idx",
            "table_class",
            "posexplode(rows) AS (row_idx, cells)",
        )
        .selectExpr("* EXCEPT (cells)", "posexplode(cells) AS (cell_idx, cell)")
        .selectExpr(
            "page_id",
            "table_idx",
            "row_idx",
            "cell_idx",
            "cell.tag AS cell_tag",
            "table_class",
            "cell.text AS cell_text",
        )
    )


class _TableBuilder:
    """Parser state for one table. Infers omitted tags the way a browser does.

    All tables on a page share the ``texts`` buffer. A cell that contains nested tables is stored as a slice of that
    buffer and resolved lazily, so deep nesting doesn't duplicate text in memory.
    """

    def __init__(self, attributes: str, texts: list[str]):
        classes = (
            "".join(value)
            for name, *value in _ATTRIBUTE_RE.findall(attributes)
            if name.lower() == "class"
        )
        self.css_class = next(map(_unescape_html, classes), None)
        self.rows: list[list[tuple[str, str | slice]]] = []
        self.texts = texts
        self.strays = []
        self.place_before = len(texts)
        texts.append("")
        self.section = self.row = self.cell = None
        self.cell_start, self.has_nested = 0, False

    def takes_content(self) -> bool:
        return bool(self.cell) or self.section == "caption"

    def meet(self, tag: str) -> None:
        """Handle a cell, row or section tag. Unmatched end tags are ignored."""
        if tag == "td" or tag == "th":
            self.end_cell()
            if self.row is None:
                self.meet("tr")
            self.cell, self.cell_start = tag, len(self.texts)
        elif tag[1:] == self.cell:
            self.end_cell()
        elif tag == "tr":
            self.end_cell()
            self.row = []
            self.rows.append(self.row)
            self.section = (
                self.section if self.section in ("thead", "tfoot") else "tbody"
            )
        elif tag == "/tr":
            self.end_cell()
            self.row = None
        elif tag[0] != "/" or tag[1:] == self.section:
            self.end_cell()
            self.row, self.section = None, tag

    def add_plain_cell(self, text: str) -> None:
        """Add a closed, text-only ``td``. This is the fast path for the common case."""
        if self.cell or self.row is None:
            self.meet("td")
            self.cell = None
        self.texts.append(text)
        self.row.append(("td", text.strip()))

    def end_cell(self) -> None:
        if self.cell:
            content = slice(self.cell_start, len(self.texts))
            self.row.append(
                (self.cell, content if self.has_nested else self._text(content))
            )
            self.cell = None

    def finished_rows(self) -> list[list[tuple[str, str]]]:
        if not self.has_nested:
            return self.rows
        return [
            [(tag, self._text(content)) for tag, content in row] for row in self.rows
        ]

    def _text(self, content: str | slice) -> str:
        return (
            content
            if isinstance(content, str)
            else "".join(self.texts[content]).strip()
        )


def _parse_page(page: str) -> list[_TableBuilder]:
    """Parse a page and return its tables in document order."""
    tables: list[_TableBuilder] = []
    stack: list[_TableBuilder] = []
    texts: list[str] = []

    def close_table() -> None:
        table = stack.pop()
        table.end_cell()
        texts[table.place_before] = "".join(table.strays)

    page = page.replace("\r\n", "\n").replace("\r", "\n")
    for text, plain_cell, tag, attributes, raw_text_tag, content in _TOKEN_RE.findall(
        page
    ):
        if text and stack:
            # Browsers move text found between cells to just before its table (foster parenting).
            is_misplaced = (
                len(stack) > 1 and not stack[-1].takes_content() and not text.isspace()
            )
            (stack[-1].strays if is_misplaced else texts).append(
                _unescape_html(text) if "&" in text else text
            )
        if tag and (tag := tag.lower()) == "table":
            if stack and not stack[-1].takes_content():
                close_table()
            if stack:
                stack[-1].has_nested = True
            tables.append(_TableBuilder(attributes, texts))
            stack.append(tables[-1])
        elif not stack:
            continue
        elif plain_cell:
            stack[-1].add_plain_cell(plain_cell)
        elif tag == "/table":
            close_table()
        elif tag:
            stack[-1].meet(tag)
        elif content and (raw_text_tag := raw_text_tag.lower()) != "template":
            texts.append(
                _unescape_html(content)
                if raw_text_tag in ("textarea", "title")
                else content
            )
    while stack:
        close_table()
    return tables


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's int conversion limit.
        return html.unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse batches of pages into batches of tables.

    Output is flushed by character count, even mid-page, because a nested table's text repeats in every enclosing cell.
    """
    for batch in batches:
        tables, page_indices, char_count = [], [], 0
        for page_idx, html_scalar in enumerate(batch["html"]):
            page = html_scalar.as_buffer().to_pybytes().decode(errors="replace")
            char_count += len(page)
            for table_idx, table in enumerate(_parse_page(page)):
                rows = table.finished_rows()
                tables.append((table_idx, table.css_class, rows))
                page_indices.append(page_idx)
                char_count += (
                    sum(len(text) for row in rows for _, text in row)
                    if table.has_nested
                    else 0
                )
                if char_count >= _CHARACTERS_PER_BATCH:
                    yield _to_record_batch(tables, batch["page_id"].take(page_indices))
                    tables, page_indices, char_count = [], [], 0
        if tables:
            yield _to_record_batch(tables, batch["page_id"].take(page_indices))


def _to_record_batch(tables: list[tuple], page_ids: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(tables, _TABLE_TYPE)
    ).append_column("page_id", page_ids)
