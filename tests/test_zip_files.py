"""Reading PDFs from ZIP archives whose bytes are made up for the test, damaged ones included."""

import io
import time
import warnings
import zipfile
import zlib

import pytest
from quire.plans.ingest import IngestSettings, store_outcomes
from quire.sources.pdf_pages import UnreadablePdf, pdf_pages
from quire.sources.zip_files import read_zip_pages


def pdf(*pages, flate=True, trailer=b""):
    """A small PDF; each page is a list of lines as they stand in the file."""
    kids = b" ".join(b"%d 0 R" % (3 + 2 * i) for i in range(len(pages)))
    out = b"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n"
    out += b"2 0 obj\n<< /Type /Pages /Kids [" + kids + b"] /Count %d >>\nendobj\n" % len(pages)
    for i, lines in enumerate(pages):
        stream = b"BT /F1 9 Tf\n" + b"".join(b"(" + line + b") Tj 0 -12 Td\n" for line in lines) + b"ET"
        stream, kind = (zlib.compress(stream), b" /Filter /FlateDecode") if flate else (stream, b"")
        out += b"%d 0 obj\n<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>\nendobj\n" % (3 + 2 * i, 4 + 2 * i)
        out += b"%d 0 obj\n<< /Length %d%s >>\nstream\n" % (4 + 2 * i, len(stream), kind) + stream + b"\nendstream\nendobj\n"
    return out + b"trailer\n<< /Root 1 0 R" + trailer + b" >>\nstartxref\n0\n%%EOF\n"


def archive(*members):
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")  # repeated names are meant
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            for i, (name, content) in enumerate(members):
                z.writestr(name, content, zipfile.ZIP_DEFLATED if i % 2 else zipfile.ZIP_STORED)
    return data.getvalue()


@pytest.mark.parametrize("flate", [True, False])
def test_page_text(flate):
    made = pdf([rb"\(a\) b\\c", rb"caf\351 \2005 \53", "“é”".encode("cp1252")], [], [b"endobj stream"], flate=flate)
    assert pdf_pages(made) == ["(a) b\\c\ncafé €5 +\n“é”", "", "endobj stream"]
    assert pdf_pages(pdf()) == []
    for broken in [b"<html></html>", made[:-40], pdf([b"x"], trailer=b" /Encrypt 9 0 R"), made.replace(b"/Pages 2 0 R", b"/Pages 9 0 R"), b""]:
        with pytest.raises(UnreadablePdf):
            pdf_pages(broken)


def test_a_reader_that_never_returns_is_stopped(spark):
    def stuck(data):
        while b"stuck" in data:
            time.sleep(0.01)
        return ["done"]

    files = [("/in/a.zip", archive(("a.pdf", b"stuck"), ("b.pdf", b"fine")))]
    rows = read_zip_pages(spark.createDataFrame(files, "path string, content binary"), timeout_seconds=0.5, read_pages=stuck).collect()
    got = {r["member_name"]: (r["pages"], r["error"]) for r in rows}
    assert got["b.pdf"] == (["done"], None) and got["a.pdf"][0] is None and got["a.pdf"][1].startswith("TIMEOUT: ")
