"""Column expressions over HTML fragments.

The site's pages are machine-written tables, so a fragment can be taken
apart with regular expressions evaluated by Spark itself: a tag is
``<name ...>``, a text node is a non-empty run of characters between two
tags, and an element's content runs to its closing tag (or to the next
sibling start tag where the end tag is omitted).  Every pattern is a literal,
so Spark compiles it once per task; ``regexp_extract_all`` returns all
matches of one group in a single scan, and two calls with the same pattern
yield aligned arrays.  Character references (``&amp;``, ``&#8212;``) are replaced
once per page by the rules of HTML5, but for the few that keep text apart from
markup; those are decoded where a text or an attribute is read.  No Python runs
per row.
"""

from __future__ import annotations

import json
from html import entities

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.columns import OUTER_SPACE

# Elements whose content is not document text.
_NON_TEXT = r"(?is)<(script|style|title|template)\b.*?(?:</\1\s*>|$)|<!--.*?(?:-->|$)"

# A tag, or a run of text between tags; group 1 is the text.
_NODE = r"(?s)<[^>]*>|([^<]+)"


# The references that keep text apart from markup, the one for ``&`` last.
_MARKUP = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}
_OTHER = r"&(?!(?:lt|gt|quot|#39|amp);)"

# The named references of HTML5 with their characters; a few also stand without a semicolon.
_NAMES = json.dumps(entities.html5)
_BARE = "|".join(sorted((n for n in entities.html5 if not n.endswith(";")), key=len, reverse=True))

# A text's references and the parts between them.  In an attribute, a name that
# runs on without a semicolon is part of an address, not a reference.
_NUMBER = r"#[0-9]+;?|#[xX][0-9a-fA-F]+;?"
_TEXT_PARTS = rf"&(?:{_NUMBER}|[A-Za-z][A-Za-z0-9]*;?)|[^&]+|&"
_ATTRIBUTE_PARTS = rf"&(?:{_NUMBER}|[A-Za-z][A-Za-z0-9]*(?:;|(?![=A-Za-z0-9])))|[^&]+|&"
_PAGE_PARTS = rf"<[A-Za-z][^>]*>|&(?:{_NUMBER}|[A-Za-z][A-Za-z0-9]*;?)|[^&<]+|&|<"

# Codes 128 to 159 are read as the old Windows code page has them.
_WINDOWS = {str(c): bytes([c]).decode("cp1252", "ignore") or chr(c) for c in range(128, 160)}


def _numbered(reference: Column) -> Column:
    """The character of a numeric reference; none for control codes, U+FFFD for what is no character."""
    digits = F.regexp_extract(reference, "([0-9a-fA-F]+);?$", 1)
    base = F.when(F.lower(F.substring(reference, 3, 1)) == "x", F.conv(digits, 16, 10)).otherwise(digits)
    code = F.coalesce(base.try_cast("bigint"), F.lit(2**32))
    control = code.between(1, 8) | (code == 11) | code.between(14, 31) | (code == 127)
    unassigned = code.between(0xFDD0, 0xFDEF) | (code.bitwiseAND(0xFFFE) == 0xFFFE)
    char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return (
        F.when((code == 0) | code.between(0xD800, 0xDFFF) | (code > 0x10FFFF), F.lit("\ufffd"))
        .when(code.between(128, 159), F.element_at(F.from_json(F.lit(json.dumps(_WINDOWS)), "map<string,string>"), code.cast("string")))
        .when(control | unassigned, F.lit(""))
        .otherwise(char)
    )


def _named(reference: Column, in_attribute: bool) -> Column:
    """The characters of a named reference; an unknown name stays, but for the known one it may start with."""
    known = F.from_json(F.lit(_NAMES), "map<string,string>")
    bare = F.regexp_extract(reference, rf"^&({_BARE}){'$' if in_attribute else ''}", 1)
    rest = F.substr(reference, F.length(bare) + 2)
    started = F.when(bare != "", F.concat(F.try_element_at(known, bare), rest))
    return F.coalesce(F.try_element_at(known, F.substr(reference, F.lit(2))), started, reference)


def _part(x: Column, in_attribute: bool = False) -> Column:
    """A part of a text, decoded if it is a reference."""
    return F.when(x.startswith("&#") & (F.length(x) > 2), _numbered(x)).when(x.startswith("&") & (x != "&"), _named(x, in_attribute)).otherwise(x)


def decode_entities(text: Column) -> Column:
    """Decode all HTML character references of a text; strings without ``&`` pass through unchanged."""
    decoded = F.array_join(F.transform(extract_all(text, _TEXT_PARTS, 0), lambda x: _part(x)), "")
    return F.when(text.contains("&"), decoded).otherwise(text)


def with_plain_references(html: Column) -> Column:
    """A page whose only references are those of ``_MARKUP``, all others replaced by their characters."""

    def escaped(x: Column) -> Column:
        for reference, char in reversed(_MARKUP.items()):
            x = F.replace(x, F.lit(char), F.lit(reference))
        return x

    def tag(x: Column) -> Column:
        parts = extract_all(x, _ATTRIBUTE_PARTS, 0)
        plain = F.transform(parts, lambda y: F.when(y.startswith("&"), escaped(_part(y, in_attribute=True))).otherwise(y))
        return F.when(x.contains("&"), F.array_join(plain, "")).otherwise(x)

    def part(x: Column) -> Column:
        return F.when(x.startswith("&"), escaped(_part(x))).when(x.startswith("<"), tag(x)).otherwise(x)

    return F.when(html.rlike(_OTHER), F.array_join(F.transform(extract_all(html, _PAGE_PARTS, 0), part), "")).otherwise(html)


def _decode_markup(text: Column) -> Column:
    """Decode a text of a page with plain references."""
    plain = text
    for reference, char in _MARKUP.items():
        plain = F.replace(plain, F.lit(reference), F.lit(char))
    return F.when(text.contains("&"), plain).otherwise(text)


def without_non_text(html: Column) -> Column:
    """Drop scripts, styles and comments, whose markup is not part of the page's tables."""
    return F.regexp_replace(html, F.lit(_NON_TEXT), F.lit(""))


def extract_all(fragment: Column, pattern: str, group: int) -> Column:
    """Every match of ``pattern`` in ``fragment``, group ``group`` of each."""
    return F.regexp_extract_all(fragment, F.lit(pattern), group)


def element_pattern(tag: str, stops: str) -> str:
    """Pattern of an element: group 1 its start tag's attributes, group 2 its content.

    The content ends at the element's end tag, or where ``stops`` (a
    lookahead alternative such as the next sibling's start tag) or the end of
    the fragment comes first.
    """
    return rf"(?is)<{tag}\b([^>]*)>(.*?)(?:</{tag}\s*>|(?={stops})|$)"


def attribute(tag_text: Column, name: str) -> Column:
    """Value of attribute ``name`` in a start tag of a page with plain references, decoded; NULL when absent."""
    raw = F.regexp_extract(
        tag_text, rf"""(?is)(?:^|\s){name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1
    )
    return F.when(raw != F.lit(""), _decode_markup(F.btrim(raw, F.lit("\"'"))))


def first_tag(fragment: Column, tag: str) -> Column:
    """Text of the first ``<tag ...>`` start tag in a fragment, NULL when there is none."""
    return F.when(
        F.lower(fragment).contains(f"<{tag}"),
        F.regexp_substr(fragment, F.lit(rf"(?is)<{tag}\b[^>]*>")),
    )


def text_nodes(fragment: Column) -> Column:
    """The text nodes of a part of a page with plain references, in document order, decoded and untrimmed.

    White-space-only nodes are kept: on a pretty-printed page the line
    breaks between tags are text nodes too.
    """
    raw = F.filter(extract_all(fragment, _NODE, 1), lambda x: x != F.lit(""))
    return F.when(fragment.contains("&"), F.transform(raw, lambda x: _decode_markup(x))).otherwise(raw)


def node_text(nodes: Column) -> Column:
    """An element's text: its text nodes joined and trimmed of spaces, tabs, CR and LF."""
    return F.btrim(F.array_join(nodes, ""), F.lit(OUTER_SPACE))
