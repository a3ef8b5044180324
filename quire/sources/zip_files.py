"""PDFs inside ZIP archives that are given as bytes.

Reading runs in two steps, so that the members of one very large archive are shared out.  The first cuts each archive into
its PDF members without unpacking them; the second, dealt by member, unpacks and reads them.  Every member has a time limit, and whatever
goes wrong becomes its outcome instead of ending the run.
"""

from __future__ import annotations

import io
import signal
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.text import DEFAULT_MAX_CHARS, DEFAULT_MAX_PAGES, extracted_text
from quire.session import ship_package
from quire.sources.extraction import DEFAULT_TIMEOUT_SECONDS, TIMEOUT_PREFIX
from quire.sources.pdf_pages import pdf_pages

_MEMBERS = "zip_path string, member_name string, file_size long, method int, crc long, packed binary, error string"
_PAGES = "zip_path string, member_name string, file_size long, pages array<string>, pages_count int, error string"
_HEADER = 30


@contextmanager
def deadline(seconds: float):
    """Raise ``TimeoutError`` in the block when it takes longer.  Works in the main thread, where Python workers run their functions."""
    def stop(*_):
        raise TimeoutError(f"{TIMEOUT_PREFIX}reading exceeded {seconds:g} s")

    before = signal.signal(signal.SIGALRM, stop)
    signal.setitimer(signal.ITIMER_REAL, seconds)
    try:
        yield
    finally:
        signal.setitimer(signal.ITIMER_REAL, 0)
        signal.signal(signal.SIGALRM, before)


def pdf_entries(content: bytes) -> Iterator[tuple]:
    """Name, size, compression, checksum, packed bytes and error of each PDF member; of entries with one name, the last."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        entries = {e.filename: e for e in archive.infolist() if e.filename.lower().endswith(".pdf")}
        shift = archive.start_dir
    for name, e in entries.items():
        header = content[e.header_offset : e.header_offset + _HEADER]
        begin = e.header_offset + _HEADER + int.from_bytes(header[26:28], "little") + int.from_bytes(header[28:30], "little")
        error = None
        if not header.startswith(b"PK\3\4") or begin + e.compress_size > shift:
            error = "the archive is damaged at this member"
        elif e.flag_bits & 1:
            error = "the member is encrypted"
        yield name, e.file_size, e.compress_type, e.CRC, None if error else content[begin : begin + e.compress_size], error


def unpacked(packed: bytes, method: int, size: int, crc: int) -> bytes:
    """A member's bytes, checked against its size and checksum."""
    if method == zipfile.ZIP_DEFLATED:
        # No more than the size that the archive states, so a member that grows without end stops there.
        data = zlib.decompressobj(-zlib.MAX_WBITS).decompress(packed, size + 1)
    elif method == zipfile.ZIP_STORED:
        data = packed
    else:
        raise ValueError(f"compression method {method} is not supported")
    if len(data) != size or zlib.crc32(data) != crc:
        raise ValueError("the member does not match its checksum")
    return data


def read_zip_pages(zip_files: DataFrame, timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS,
                   read_pages: Callable[[bytes], list[str]] = pdf_pages) -> DataFrame:
    """Rows ``zip_path, member_name, file_size, pages, pages_count, error``, one per PDF in ``zip_files`` (path, content).

    An archive that can't be opened gives one row with an empty name.  ``error`` says why a member has no pages; reading one for
    longer than ``timeout_seconds`` is such a reason.
    """
    ship_package(zip_files.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("member_name", "file_size", "method", "crc", "packed", "error")
        kinds = (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.string())
        schema = pa.schema([("zip_path", pa.string()), *zip(names, kinds)])
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    with deadline(timeout_seconds):
                        entries = list(pdf_entries(content.as_py() or b""))
                except Exception as error:  # any damage is this archive's outcome
                    entries = [("", None, None, None, None, _message(error))]
                # One batch a member keeps a large archive from being held twice.
                for entry in entries:
                    yield pa.RecordBatch.from_pylist([{"zip_path": path, **dict(zip(names, entry))}], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("zip_path", pa.string()), ("member_name", pa.string()), ("file_size", pa.int64()),
                            ("pages", pa.list_(pa.string())), ("pages_count", pa.int32()), ("error", pa.string())])
        for batch in batches:
            out = []
            for m in batch.to_pylist():
                pages, error = None, m["error"]
                if error is None:
                    try:
                        with deadline(timeout_seconds):
                            pages = read_pages(unpacked(m["packed"], m["method"], m["file_size"], m["crc"]))
                    except Exception as problem:  # any damage is this member's outcome
                        error = _message(problem)
                out.append({k: m[k] for k in ("zip_path", "member_name", "file_size")} | {
                    "pages": pages, "pages_count": None if pages is None else len(pages), "error": error})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    members = zip_files.select("path", "content").mapInArrow(cut, _MEMBERS)
    return members.repartition("zip_path", "member_name").mapInArrow(read, _PAGES)


def _message(error: Exception) -> str:
    return str(error) if isinstance(error, TimeoutError) else f"{type(error).__name__}: {error}"


def zip_outcomes(zip_files: DataFrame, max_pages: int = DEFAULT_MAX_PAGES, max_chars: int = DEFAULT_MAX_CHARS,
                 timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Extraction outcomes of the PDFs in ``zip_files``: zip_path, member_name, text, file_size, pages_count, error."""
    pages = read_zip_pages(zip_files, timeout_seconds)
    text = F.when(F.col("error").isNull(), extracted_text(F.col("pages"), max_pages, max_chars))
    return pages.select("zip_path", "member_name", text.alias("text"), "file_size", "pages_count", "error")
