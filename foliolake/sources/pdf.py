"""PDF text extraction using the optional ``pypdf`` dependency."""

from __future__ import annotations

from importlib.util import find_spec
from io import BytesIO

from foliolake.operators.documents import Extractor, make_python_extractor


def _pdf_pages(content: bytes) -> list[str]:
    from pypdf import PdfReader

    return [page.extract_text() for page in PdfReader(BytesIO(content)).pages]


def create_pdf_extractor() -> Extractor:
    """Create a PDF extractor. Fail fast if ``pypdf`` is missing, so files are not misreported as unreadable."""
    if find_spec("pypdf") is None:
        raise ModuleNotFoundError(
            "Reading PDF files needs pypdf; install it here and on the executors"
        )
    return make_python_extractor(_pdf_pages)
