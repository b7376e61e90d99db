"""Decode XML documents of any size and split them into chunks between the root element's children.

A block runs from one `<` to another. Since that character cannot appear inside a tag or in text, a block begins
either between two tags or inside a comment, a CDATA section or a processing instruction. For each of these
start states, a lightweight scan computes the block's end state and depth change without parsing it. A single
pass over a file's scan results then resolves the actual state and depth of every block.

A chunk is a sequence of the root's children, plus the `opening` and `closing` that make it a standalone
document. A document is well-formed if and only if all its chunks are, and concatenating their `file_text`
values in order reproduces its text.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections.abc import Iterator
from typing import IO
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgervane.sources.landed_bytes import (
    FILE_ADDRESS_COLUMNS,
    explode_file_blocks,
    flat_map_rows,
    find,
    opened,
    read_range,
    repartition_for_parallelism,
    group_summaries_by_file,
)

CHUNK_SCHEMA = (
    "piece_no bigint, opening string, file_text string, closing string, error string"
)

# The opening delimiter of any unclosed markup, and the number of open elements.
ScanState = tuple[str, int]

_INITIAL_STATE: ScanState = "", 0
_OPENING_DELIMITERS = ("", "<!--", "<![CDATA[", "<?")
_NON_TAG_PATTERN = r"<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|(<!--|<!\[CDATA\[|<\?).*"
_TAG_START_PATTERN = r"""<[^/](?:[^<>"'/]++|"[^"<]*+"|'[^'<]*+')*+"""
_ENCODING_DECLARATION_PATTERN = rb"""<\?xml\s[^>]*?\bencoding\s*=\s*["']([\w.-]+)["']"""
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_PARSE_ERRORS = (UnicodeError, LookupError, expat.ExpatError)

_STATES_TYPE = "array<struct<left_open string, depth bigint>>"


def read_chunks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Read files as `CHUNK_SCHEMA` rows. A file with a decoding error or unbalanced tags yields one `error` row."""

    def scan_block(location: str, block: int, **_: object) -> list[tuple]:
        try:
            with opened(location) as file:
                text = _Document(file, _encoding(file), block_bytes).block(block)
        except _PARSE_ERRORS as error:
            return [(None, _format_error(error))]
        return [
            (
                [
                    _advance_state((delimiter, 0), text)
                    for delimiter in _OPENING_DELIMITERS
                ],
                None,
            )
        ]

    def read_chunk(
        location: str,
        block: int,
        states: list[dict] | None,
        error: str | None,
        **_: object,
    ) -> list[tuple]:
        try:
            with opened(location) as file:
                if states:
                    document = _Document(file, _encoding(file), block_bytes)
                    return document.pieces_from(
                        block, *[tuple(state.values()) for state in states]
                    )
                if not error:
                    return [
                        (
                            0,
                            "",
                            _decode(read_range(file, 0, file.size()), _encoding(file)),
                            "",
                            None,
                        )
                    ]
        except _PARSE_ERRORS as parse_error:
            error = _format_error(parse_error)
        return [(block, "", "", "", error)]

    is_single_block = F.col("size_bytes") <= block_bytes
    blocks = explode_file_blocks(files.filter(~is_single_block), block_bytes)
    scan_results = group_summaries_by_file(
        flat_map_rows(
            blocks,
            scan_block,
            f"changes {_STATES_TYPE}, error string",
            [*FILE_ADDRESS_COLUMNS, "block"],
        )
    )
    resolved_blocks = flat_map_rows(
        scan_results,
        _resolve_block_states,
        f"block bigint, states {_STATES_TYPE}, error string",
        FILE_ADDRESS_COLUMNS,
    )
    small_files = files.filter(is_single_block).select(
        *FILE_ADDRESS_COLUMNS, F.lit(0).alias("block")
    )
    return flat_map_rows(
        repartition_for_parallelism(
            resolved_blocks.unionByName(small_files, allowMissingColumns=True)
        ),
        read_chunk,
        CHUNK_SCHEMA,
    )


def can_split_evenly(stream: IO[bytes], block_bytes: int) -> bool:
    """Return whether every block but the last has a split point, so `split_text` yields no oversized chunks."""
    file = pa.PythonFile(stream, "r")
    blocks = range((file.size() - 1) // block_bytes)
    if not all(
        b"<" in read_range(file, block * block_bytes, (block + 1) * block_bytes)
        for block in blocks
    ):
        return False
    document = _Document(file, "utf-8", block_bytes)
    state = _INITIAL_STATE
    for block_text in map(document.block, blocks):
        if _find_first_split_point(state, block_text) is None:
            return False
        state = _advance_state(state, block_text)
    return True


def split_text(stream: IO[bytes], block_bytes: int) -> Iterator[tuple]:
    """Split a well-formed document, given as an open UTF-8 file, into `CHUNK_SCHEMA` rows."""
    file = pa.PythonFile(stream, "r")
    document = _Document(file, "utf-8", block_bytes)
    state = _INITIAL_STATE
    for block in range((file.size() - 1) // block_bytes + 1):
        start_state = state
        state = _advance_state(state, document.block(block))
        yield from document.pieces_from(block, start_state, state)


class _Document:
    """A block reader for an XML document. The first block begins at the root's start tag."""

    def __init__(self, file: pa.NativeFile, encoding: str, block_bytes: int):
        self._file = file
        self._encoding = encoding
        self._block_bytes = block_bytes
        self._prolog, self._root_tag, self._root = _read_prolog_and_root(file, encoding)
        self._body = len(self._prolog.encode(encoding))

    def block(self, block_no: int) -> str:
        bracket = "<".encode(self._encoding)
        start, end = (
            find(self._file, bracket, max(index * self._block_bytes, self._body))
            for index in (block_no, block_no + 1)
        )
        return _decode(read_range(self._file, start, end), self._encoding)

    def pieces_from(
        self, block_no: int, state: ScanState, next_state: ScanState
    ) -> list[tuple]:
        """Return the chunk that starts in this block, if any. It ends where the next chunk starts."""
        text = self.block(block_no)
        start = _find_first_split_point(state, text) if block_no else 0
        if start is None:
            return []
        parts = [text[start:] if block_no else self._prolog + text]
        closing = ""
        for next_block_no in range(
            block_no + 1, (self._file.size() - 1) // self._block_bytes + 1
        ):
            text = self.block(next_block_no)
            end = _find_first_split_point(next_state, text)
            parts.append(text[:end])
            if end is not None:
                closing = f"</{self._root}>"
                break
            next_state = _advance_state(next_state, text)
        return [
            (
                block_no,
                self._prolog + self._root_tag if block_no else "",
                "".join(parts),
                closing,
                None,
            )
        ]


def _encoding(file: pa.NativeFile) -> str:
    """Detect the encoding from the byte-order mark or the XML declaration, defaulting to UTF-8."""
    head = read_range(file, 0, 1_024)
    if head.startswith(b"<?xml") and b">" not in head:
        head = read_range(file, 0, find(file, b">", 0))
    if not (declaration := re.match(_ENCODING_DECLARATION_PATTERN, head)):
        return next(
            (
                encoding
                for bom, encoding in _BYTE_ORDER_MARKS.items()
                if head.startswith(bom)
            ),
            "utf-8",
        )
    encoding = declaration[1].decode()
    if declaration[0].decode(encoding) != declaration[0].decode():
        raise UnicodeError(f"not written in the declared {encoding}")
    return encoding


def _decode(data: bytes, encoding: str) -> str:
    text = data.decode(encoding)
    # Some encodings can represent lone surrogates. Encoding to UTF-8 rejects them.
    text.encode()
    return text


def _format_error(error: Exception) -> str:
    return (
        f"not valid {error.encoding}: {error.reason}"
        if isinstance(error, UnicodeDecodeError)
        else str(error)
    )


def _read_prolog_and_root(file: pa.NativeFile, encoding: str) -> tuple[str, str, str]:
    """Return the prolog, the root's start tag and the root's name."""
    parser = expat.ParserCreate("utf-8")
    decoder = codecs.getincrementaldecoder(encoding)()
    offset, buffer, tags = 0, b"", []
    parser.StartElementHandler = lambda name, _: tags.append(
        (parser.CurrentByteIndex, name)
    )
    while not tags:
        data = read_range(file, offset, 2 * offset + 512)
        utf8_data = decoder.decode(data, final=not data).encode()
        parser.Parse(utf8_data, not data)
        offset = offset + len(data)
        buffer = buffer + utf8_data
    start, root_name = tags[0]
    return (
        buffer[:start].decode(),
        re.match(f"{_TAG_START_PATTERN}/?>", buffer[start:].decode())[0],
        root_name,
    )


def _advance_state(state: ScanState, text: str) -> ScanState:
    open_delimiter, depth = state
    parts = re.split(_NON_TAG_PATTERN, open_delimiter + text, flags=re.DOTALL)
    tags = "".join(parts[::2])
    self_closing_count = (
        len(re.findall(f"{_TAG_START_PATTERN}/>", tags)) if "/>" in tags else 0
    )
    next_open_delimiter = parts[-2] if len(parts) > 1 else None
    return (
        next_open_delimiter or "",
        depth + tags.count("<") - 2 * tags.count("</") - self_closing_count,
    )


def _find_first_split_point(state: ScanState, text: str) -> int | None:
    """Return the offset of the block's first markup directly under the root, or None if there is none."""
    open_delimiter, depth = state
    for markup in re.finditer(
        f"{_NON_TAG_PATTERN}|<[^<]*", open_delimiter + text, re.DOTALL
    ):
        if depth == 1 and markup.start() >= len(open_delimiter):
            return markup.start() - len(open_delimiter)
        _, depth = _advance_state(("", depth), markup[0])
    return None


def _resolve_block_states(summaries: list[dict], **_: object) -> list[tuple]:
    """Return each block of a file with its start and end states."""
    states = [_INITIAL_STATE]
    for summary in summaries:
        if summary["error"]:
            return [(0, None, summary["error"])]
        transition = summary["changes"][_OPENING_DELIMITERS.index(states[-1][0])]
        states.append((transition["left_open"], states[-1][1] + transition["depth"]))
    if states[-1] != _INITIAL_STATE:
        return [(0, None, "the tags do not balance")]
    return [
        (block, list(pair), None)
        for block, pair in enumerate(itertools.pairwise(states))
    ]
