"""Report page operations that require an HTML tokenizer.

These locate the data insertion point, allowing for nested elements, comments and scripts, and read
embedded data back. Both process one page at a time; Spark handles routing, escaping and assembly.
"""

import io
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.sinks.text_files import repartition_by_path
from landledger.storage.locations import Location

DATA_DIV_ID = "data_csv"
CONTENT_CLASS = "content"
FILE_ATTRIBUTE = "data-file-id"

BLOCK_SCHEMA = "site_id bigint, page_id bigint, data_file_id bigint, block_id string, block_text string"
CHUNK_CHARACTERS = 1024 * 1024


def split_page(text: str | None) -> tuple[str | None, str | None]:
    """Remove previously embedded data and split the page at the end of its content div.

    Return ``(None, None)`` if there is no content div. The text is sliced rather than parsed and
    reserialized, so the rest of the page is preserved exactly.
    """
    if text is None:
        return None, None
    for start, end, _ in reversed(_DivFinder(text, "id", DATA_DIV_ID).spans):
        text = text[:start] + text[end:]
    content_spans = _DivFinder(text, "class", CONTENT_CLASS).spans
    if not content_spans:
        return None, None
    _, end, missing_end_tags = content_spans[0]
    return text[:end] + missing_end_tags, text[end:]


def split_page_column(text: str) -> Column:
    """Apply :func:`split_page` to a column, returning a struct of ``head`` and ``tail``."""

    @F.arrow_udf("head string, tail string")
    def split_page_udf(texts: pa.Array) -> pa.Array:
        result_type = pa.struct([("head", pa.string()), ("tail", pa.string())])
        return pa.array([split_page(page) for page in texts.to_pylist()], result_type)

    return split_page_udf(text)


def read_blocks(pages: DataFrame, root: Location) -> DataFrame:
    """Read the data blocks from each ``path`` under ``root``, streaming each page in chunks."""
    partitioned = repartition_by_path(pages.select("site_id", "page_id", "path"))
    return partitioned.mapInArrow(partial(_read_blocks, root.arrow_uri()), BLOCK_SCHEMA)


class _Tokenizer(HTMLParser):
    """Parses ``<![...>`` as a comment, as browsers do; the standard parser may raise on it."""

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)


class _DivFinder(_Tokenizer):
    """Finds the outermost divs with an attribute value, as (start, end, missing end tags) spans."""

    def __init__(self, text: str, attribute: str, value: str) -> None:
        super().__init__()
        self.spans: list[tuple[int, int, str]] = []
        self._text = text
        self._attribute = attribute
        self._value = value
        self._line_starts = [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
        self._start = self._depth = 0
        self.feed(text)
        self._close_open_divs()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "div" and self._depth:
            self._depth += 1
        elif tag == "div" and dict(reversed(attrs)).get(self._attribute) == self._value:
            self._start = self._offset()
            self._depth = 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("body", "html"):
            self._close_open_divs()
        elif tag == "div" and self._depth:
            self._depth -= 1
            if not self._depth:
                self.spans.append(
                    (self._start, self._text.index(">", self._offset()) + 1, "")
                )

    def _close_open_divs(self) -> None:
        end_tags = "</div>" * self._depth
        if end_tags and self.cdata_elem:
            self.spans.append(
                (self._start, len(self._text), f"</{self.cdata_elem}>{end_tags}")
            )
        elif end_tags:
            self.spans.append((self._start, self._offset(), end_tags))
        self._depth = 0

    def _offset(self) -> int:
        line, column = self.getpos()
        return self._line_starts[line - 1] + column


class _BlockReader(_Tokenizer):
    """Appends a row to ``blocks`` as each ``<pre>`` element in the data div is closed."""

    def __init__(self, page: dict, blocks: list[dict]) -> None:
        super().__init__()
        self._page = page
        self._blocks = blocks
        self._in_data_div = False
        self._attributes: dict[str, str | None] = {}
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._attributes = dict(reversed(attrs))
        self._pieces = []
        if tag == "div":
            self._in_data_div = self._attributes.get("id") == DATA_DIV_ID

    def handle_data(self, data: str) -> None:
        self._pieces.append(data)

    def handle_endtag(self, tag: str) -> None:
        if tag == "div":
            self._in_data_div = False
        elif tag == "pre" and self._in_data_div:
            block = {
                "data_file_id": int(self._attributes[FILE_ATTRIBUTE]),
                "block_id": self._attributes["id"],
                "block_text": "".join(self._pieces),
            }
            self._blocks.append(self._page | block)


def _read_blocks(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(uri)
    blocks = []
    chars_since_flush = 0
    for page in (row for batch in batches for row in batch.to_pylist()):
        stream = file_system.open_input_stream(
            f"{root}/{page.pop('path')}", compression=None
        )
        reader = _BlockReader(page, blocks)
        with io.TextIOWrapper(stream, "utf-8", newline="") as text:
            while chunk := text.read(CHUNK_CHARACTERS):
                reader.feed(chunk)
                chars_since_flush += len(chunk)
                if blocks and chars_since_flush >= CHUNK_CHARACTERS:
                    yield pa.RecordBatch.from_pylist(blocks)
                    blocks.clear()
                    chars_since_flush = 0
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)
