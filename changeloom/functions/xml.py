"""Compact XML, built as SQL strings so that nested elements compose into one expression.

Spark's `to_xml` indents its output and trims text, so it cannot produce these documents.
"""

from __future__ import annotations

# Characters to escape in XML text. The ampersand must go first, as the other entities contain one.
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def element(tag: str, *children: str) -> str:
    """Build SQL for an XML element whose children need no escaping (elements, numbers or dates)."""
    content = ", ".join(f"CAST({child} AS string)" for child in children)
    return f"concat('<{tag}>', {content}, '</{tag}>')"


def text_element(tag: str, text_sql: str) -> str:
    """Build SQL for an XML element with escaped text content."""
    for character, entity in ESCAPES.items():
        text_sql = f"replace({text_sql}, '{character}', '{entity}')"
    return element(tag, text_sql)
