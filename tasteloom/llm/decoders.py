"""Decoders that each remove one layer of encoding and map decoded spans back to the source text.

Decoded bytes are read as Latin-1. Secrets are ASCII, and one character per byte keeps maps simple.
"""

import binascii
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote_plus

import zstandard

Span = tuple[int, int]


class DecodedText(NamedTuple):
    """A decoded text with a function that maps its spans back to the encoded source."""

    encoding: str
    text: str
    locate: Callable[[int, int], Span]


# A plus may be part of a secret, so it is decoded as a space only next to an escaped `:` or `=`.
PERCENT_ESCAPE = re.compile(r"%3[ADad]\+*|%[0-9A-Fa-f]{2}|\+(?<!\+\+)\+*+(?=%3[ADad])")
# Backslash escapes, HTML references, and full-width forms and invisible characters, also as UTF-8.
# NUL counts as invisible, which exposes UTF-16 text. A backslash before `token` is not read as a tab.
UNICODE_ESCAPE = re.compile(
    r"""\\(?:u[0-9A-Fa-f]{4}|x[0-9A-Fa-f]{2}|U000[0-9A-Fa-f]{5}|["'/\\nr]|t(?!(?i:oken)))"""
    r"|&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]{2,8});"
    r"|[\uff01-\uff5e\x00\u00ad\u200b-\u200d\u2060\ufeff]"
    r"|\xef(?:[\xbc\xbd][\x80-\xbf]|\xbb\xbf)|\xc2\xad|\xe2(?:\x80[\x8b-\x8d]|\x81\xa0)"
)
WHITESPACE_ESCAPES = {"n": "\n", "r": "\r", "t": "\t"}
# The shortest secret is 12 bytes long.
MIN_BASE64_CHARS = 16
LINE_BREAK = re.compile(r"[ \t]*+[\r\n][ \t\r\n]*+")
BASE64_LINE = re.compile(rf"(?<![\w+/-])[\w+/-]{{{MIN_BASE64_CHARS},}}", re.ASCII)
BASE64_LINES = re.compile(
    rf"(?<![\w+/-])[\w+/-]++(?:{LINE_BREAK.pattern}[\w+/-]++)++", re.ASCII
)
URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")
# Magic bytes and decompressor factory for each format. One zlib header reads `x^`, which is
# common in prose, so it matches only at the start of a layer or before control characters.
ZLIB_HEADER = (
    r"x(?:[\x01\x9c\xda]|(?<=\A.)\x5e|\x5e(?=.{0,127}?[\0-\x08\x0e-\x1f\x7f-\x9f]))"
)
COMPRESSION_FORMATS = {
    "gzip": (re.compile(r"\x1f\x8b\x08"), partial(zlib.decompressobj, 31)),
    "zlib": (re.compile(ZLIB_HEADER, re.DOTALL), zlib.decompressobj),
    "bzip2": (re.compile("BZh"), bz2.BZ2Decompressor),
    "xz": (re.compile(r"\xfd7zXZ\x00"), lzma.LZMADecompressor),
    "zstd": (re.compile(r"\x28\xb5\x2f\xfd"), lambda: _ZstdDecompressor()),
}
DECOMPRESSION_ERRORS = (
    zlib.error,
    OSError,
    EOFError,
    lzma.LZMAError,
    zstandard.ZstdError,
)
# Input chunk size for decompression. zstd can expand one chunk to at most about 8 MiB.
DECOMPRESSION_CHUNK_BYTES = 256


class _ZstdDecompressor:
    def __init__(self):
        self._frame = zstandard.ZstdDecompressor().decompressobj()

    def __getattr__(self, name: str):
        return getattr(self._frame, name)

    def decompress(self, data: bytes, _max_length: int) -> bytes:
        return self._frame.decompress(data)


def iter_decodings(text: str, max_length: int) -> Iterator[DecodedText]:
    """Yield all single-layer decodings in `text`. Decompression stops near `max_length` bytes."""
    if "%" in text:
        unquote = partial(unquote_plus, encoding="latin-1")
        yield from _decode_escaped_lines("url", PERCENT_ESCAPE, unquote, text)
    yield from _decode_escaped_lines(
        "unicode", UNICODE_ESCAPE, _decode_unicode_escape, text
    )
    yield from _decode_base64_runs(text)
    yield from _decompress_streams(text, max_length)


def _decode_unicode_escape(escape: str) -> str:
    if escape[0] == "\\":
        letter, hex_digits = escape[1], escape[2:]
        return (
            chr(int(hex_digits, 16))
            if hex_digits
            else WHITESPACE_ESCAPES.get(letter, letter)
        )
    if escape[0] == "&":
        return html.unescape(escape)
    character = escape if len(escape) == 1 else escape.encode("latin-1").decode()
    return unicodedata.normalize("NFKC", character) if character.isprintable() else ""


def _decode_escaped_lines(
    encoding: str, pattern: re.Pattern, replace: Callable[[str], str], text: str
) -> Iterator[DecodedText]:
    """Decode each run of consecutive lines containing escapes as a single unit.

    A secret may be only partly escaped, and its base64 may continue on the next line.
    """

    def find_line_end(position: int) -> int:
        newline_pos = text.find("\n", position)
        return len(text) if newline_pos < 0 else newline_pos

    end = 0
    while escape := pattern.search(text, end):
        start = text.rfind("\n", 0, escape.start()) + 1
        end = find_line_end(escape.end())
        while pattern.search(text, end, next_end := find_line_end(end + 1)):
            end = next_end
        yield DecodedText(
            encoding, *_replace_with_span_map(pattern, replace, text, start, end)
        )


def _replace_with_span_map(
    pattern: re.Pattern, replace: Callable[[str], str], text: str, start: int, end: int
) -> tuple[str, Callable[[int, int], Span]]:
    """Replace matches in `text[start:end]` and return the result with a map to source spans.

    Unchanged and replaced segments alternate.
    """
    segments, source_starts, output_starts = [], [start], [0]
    for match in pattern.finditer(text, start, end):
        unchanged = text[source_starts[-1] : match.start()]
        replacement = replace(match[0])
        segments += [unchanged, replacement]
        source_starts += match.span()
        output_starts += [
            output_starts[-1] + len(unchanged),
            output_starts[-1] + len(unchanged) + len(replacement),
        ]

    def get_source_span(position: int) -> Span:
        segment_idx = bisect_right(output_starts, position) - 1
        if segment_idx % 2:
            return source_starts[segment_idx], source_starts[segment_idx + 1]
        source_pos = source_starts[segment_idx] + position - output_starts[segment_idx]
        return source_pos, source_pos + 1

    replaced = "".join([*segments, text[source_starts[-1] : end]])
    return replaced, lambda span_start, span_end: (
        get_source_span(span_start)[0],
        get_source_span(span_end - 1)[1],
    )


def _decode_base64_runs(text: str) -> Iterator[DecodedText]:
    """Decode each base64 run at all four alignments, since a path or name may be prefixed to it.

    Lines of any width and indentation are decoded both joined, as one wrapped value, and
    individually, as a list of values.
    """

    def locate(span_map: Callable, offset: int, span_start: int, span_end: int) -> Span:
        return span_map(offset + span_start * 4 // 3, offset + (span_end * 4 + 2) // 3)

    for run in chain(BASE64_LINES.finditer(text), BASE64_LINE.finditer(text)):
        encoded, span_map = _replace_with_span_map(
            LINE_BREAK, lambda _: "", text, *run.span()
        )
        if len(encoded) < MIN_BASE64_CHARS:
            continue
        encoded = encoded.translate(URL_SAFE_TO_STANDARD)
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            decoded = binascii.a2b_base64(aligned + "==").decode("latin-1")
            yield DecodedText("base64", decoded, partial(locate, span_map, offset))


def _decompress_streams(text: str, max_length: int) -> Iterator[DecodedText]:
    """Decompress each compressed stream in `text`. Decoded spans map to the whole stream."""
    for encoding, (magic, decompressor_factory) in COMPRESSION_FORMATS.items():
        end = 0
        while match := magic.search(text, end):
            content, end = bytearray(), match.start()
            while magic.match(text, end) and len(content) < max_length:
                member, end = _decompress_member(
                    decompressor_factory, text, end, max_length - len(content)
                )
                content += member
            span = match.start(), end
            yield DecodedText(
                encoding, content.decode("latin-1"), lambda *_, span=span: span
            )


def _decompress_member(
    decompressor_factory: Callable,
    text: str,
    start: int,
    max_length: int,
    chunk_size: int = DECOMPRESSION_CHUNK_BYTES,
) -> tuple[bytearray, int]:
    """Decompress the stream member at `start` and return its content and end offset.

    A corrupt member is retried byte by byte to recover everything before the corruption. If the
    output reaches `max_length`, the member's end is unknown, so it spans the rest of the text.
    """
    decompressor = decompressor_factory()
    content = bytearray()
    end = start
    while end < len(text) and not decompressor.eof:
        chunk = text[end : end + chunk_size].encode("latin-1", "replace")
        end += len(chunk)
        try:
            content += decompressor.decompress(chunk, max_length - len(content))
        except DECOMPRESSION_ERRORS:
            return (
                _decompress_member(decompressor_factory, text, start, max_length, 1)
                if chunk_size > 1
                else (content, end)
            )
        if len(content) >= max_length:
            return content, len(text)
    return content, end - len(decompressor.unused_data)
