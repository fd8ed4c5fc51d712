"""Extract quotes from the quote service's XML responses."""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# The children of a quote element, in the order of a bar line's fields after the symbol.
QUOTE_CHILDREN = ("Date", "Open", "High", "Low", "Close", "Volume", "Adj_Close")
_XML_SPACE = " \t\r\n"


def quote_fields(body: Column) -> Column:
    """Parse each ``results/quote`` element of a document into the eight string fields of a bar.

    The result is null unless the whole document is well-formed. ``from_xml`` cannot validate this:
    it stops at the end of the root element, so it accepts two concatenated responses, or a
    response followed by a gateway error message.
    """
    return arrow_udf(_parse_documents, "array<array<string>>")(body)


def _parse_documents(bodies: pa.Array) -> pa.Array:
    """Parse one document at a time, since its Python objects take many times its raw size."""
    arrow_type = pa.list_(pa.list_(pa.string()))
    quotes = [pa.array([_parse_document(body.as_py())], arrow_type) for body in bodies]
    return pa.chunked_array(quotes, arrow_type).combine_chunks()


def _parse_document(body: str | None) -> list[list[str]] | None:
    try:
        root = ElementTree.fromstring(body or "")
    except ElementTree.ParseError:
        return None
    return [_parse_quote(quote) for quote in root.iterfind("{*}results/{*}quote")]


def _parse_quote(quote: ElementTree.Element) -> list[str]:
    children = {child.tag.rpartition("}")[2]: child.text for child in reversed(quote)}
    values = [quote.get("Symbol"), *map(children.get, QUOTE_CHILDREN)]
    return [(value or "").strip(_XML_SPACE) for value in values]
