"""The text of simple PDFs: one content stream per page, plain or deflated, with literal strings in Windows-1252."""

from __future__ import annotations

import re
import zlib

_OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj\b")
_STREAM = re.compile(rb"stream\r?\n")
_LENGTH = re.compile(rb"/Length\s+(\d+)")
_KIDS = re.compile(rb"/Kids\s*\[([^\]]*)\]")
_CONTENTS = re.compile(rb"/Contents\s+(\d+)\s+\d+\s+R")
_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")
_ROOT = re.compile(rb"/Pages\s+(\d+)\s+\d+\s+R")
_SHOWN = re.compile(rb"\(((?:[^()\\]|\\.)*)\)\s*Tj", re.S)
_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.S)
_CONTROL = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


class UnreadablePdf(ValueError):
    """A file that is no PDF, or one that is incomplete, encrypted or damaged."""


def _unescaped(match: re.Match) -> bytes:
    code = match[1]
    if code[0] in b"01234567":
        return bytes([int(code, 8) & 255])
    return _CONTROL.get(code, code)


def _objects(data: bytes) -> dict[int, tuple[bytes, bytes]]:
    """Dictionary and raw stream of each object.  A stream is skipped by its length, as it may hold anything."""
    found = {}
    at = 0
    while header := _OBJECT.search(data, at):
        end = data.find(b"endobj", header.end())
        begun = _STREAM.search(data, header.end(), end if end >= 0 else len(data))
        if begun:
            words = data[header.end() : begun.start()]
            length = _LENGTH.search(words)
            if not length:
                raise UnreadablePdf("stream without a length")
            at = begun.end() + int(length[1])
            found[int(header[1])] = words, data[begun.end() : at]
        else:
            at = end if end >= 0 else len(data)
            found[int(header[1])] = data[header.end() : at], b""
    return found


def pdf_pages(data: bytes) -> list[str]:
    """The text of every page: its shown strings in order, one per line."""
    if not data.startswith(b"%PDF-"):
        raise UnreadablePdf("not a PDF")
    if not data.rstrip().endswith(b"%%EOF"):
        raise UnreadablePdf("the end of the PDF is missing")
    if b"/Encrypt" in data[data.rfind(b"trailer") :]:
        raise UnreadablePdf("the PDF is encrypted")
    objects = _objects(data)
    root = next((m for words, _ in objects.values() if (m := _ROOT.search(words))), None)
    if not root or int(root[1]) not in objects:
        raise UnreadablePdf("the PDF has no page tree")
    pages, left, seen = [], [int(root[1])], set()
    while left:
        number = left.pop()
        if number in seen or number not in objects:
            raise UnreadablePdf("the page tree is damaged")
        seen.add(number)
        words = objects[number][0]
        if kids := _KIDS.search(words):
            left += [int(k) for k in reversed(_REFERENCE.findall(kids[1]))]
        else:
            pages.append(_page_text(words, objects))
    return pages


def _page_text(words: bytes, objects: dict[int, tuple[bytes, bytes]]) -> str:
    contents = _CONTENTS.search(words)
    if not contents:
        return ""
    if int(contents[1]) not in objects:
        raise UnreadablePdf("a page has lost its contents")
    kind, stream = objects[int(contents[1])]
    if b"/FlateDecode" in kind:
        try:
            stream = zlib.decompress(stream)
        except zlib.error as error:
            raise UnreadablePdf(f"a page cannot be unpacked: {error}") from error
    return "\n".join(_ESCAPE.sub(_unescaped, s).decode("cp1252", "replace") for s in _SHOWN.findall(stream))
