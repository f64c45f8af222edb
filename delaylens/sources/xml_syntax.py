"""Helpers for XML features that Spark's parser does not handle: the prolog, namespace scopes and mixed content."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_prepend,
    array_remove,
    concat,
    flatten,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    transform,
    when,
)

_NAME = r"""[^\s<>:="'/!?]++"""
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_COMMENT_OR_INSTRUCTION = r"<!--.*?-->|<\?.*?\?>"
_NON_TAG_MARKUP = rf"{_COMMENT_OR_INSTRUCTION}|<!\[CDATA\[.*?\]\]>"
_REST_OF_TAG = rf"""(?:[^>"']++|{_QUOTED})*+>"""
_INTERNAL_SUBSET = rf"""\[(?:{_COMMENT_OR_INSTRUCTION}|{_QUOTED}|[^\]"'<]++|<)*+\]"""
_DOCTYPE = rf"""<!DOCTYPE\s(?:[^>\["']++|{_QUOTED})*+(?:{_INTERNAL_SUBSET}\s*+)?>"""
_PROLOG_MISC = r"(?:\s++|<!--(?:[^-]++|-(?!-))*+-->|<\?(?!xml\s).*?\?>)*+"
_PROLOG = (
    rf"(?s)^\x{{FEFF}}?(?:<\?xml\s[^>]*+>)?{_PROLOG_MISC}(?:{_DOCTYPE}{_PROLOG_MISC})?"
)
_PLAIN_ENTITY = rf"""<!ENTITY\s++({_NAME})\s++("[^"&%]*+"|'[^'&%]*+')\s*+>"""
_DECLARED_PREFIX = rf"\sxmlns:({_NAME})\s*+="
_USED_PREFIX = rf"[<\s]({_NAME}):"
_RESERVED_PREFIXES = ["xml", "xmlns"]

# A Unicode noncharacter, which is valid in XML and reserved for internal use.
_LEADING_TEXT_END_MARKER = "﷐"


def strip_prolog(document: Column) -> Column:
    """Remove the XML prolog and expand the plain-text entities declared in its DOCTYPE."""

    def expand_entity(text: Column, declaration: Column) -> Column:
        name, quoted_value = (
            regexp_extract(declaration, _PLAIN_ENTITY, group) for group in (1, 2)
        )
        return replace(
            text,
            format_string("&%s;", name),
            substr(quoted_value, lit(2), length(quoted_value) - 2),
        )

    declarations = regexp_extract_all(
        regexp_extract(document, _PROLOG, 0), lit(_PLAIN_ENTITY), 0
    )
    return aggregate(declarations, regexp_replace(document, _PROLOG, ""), expand_entity)


def has_unbound_prefix(root: Column) -> Column:
    """Check whether any element or attribute uses a namespace prefix that is not in scope.

    The root usually declares every candidate prefix. Tags are only traversed when it does not.
    """

    def get_declared_prefixes(tag: Column) -> Column:
        return regexp_extract_all(tag, lit(_DECLARED_PREFIX))

    def uses_unbound_prefix(text: Column, bound_prefixes: Column) -> Column:
        return (
            size(
                array_except(
                    regexp_extract_all(text, lit(_USED_PREFIX)), bound_prefixes
                )
            )
            > 0
        )

    def strip_attribute_values(tag: Column) -> Column:
        return regexp_replace(tag, _QUOTED, "")

    def update_scopes(scopes: Column, tag: Column) -> Column:
        """The open elements' declarations, innermost first; null from the first unbound prefix on."""
        element_scopes = array_prepend(scopes, get_declared_prefixes(tag))
        return (
            when(tag.startswith("</"), F.slice(scopes, 2, size(scopes)))
            .when(uses_unbound_prefix(tag, flatten(element_scopes)), None)
            .when(tag.endswith("/>"), scopes)
            .otherwise(element_scopes)
        )

    root_tag = strip_attribute_values(regexp_extract(root, f"^<{_REST_OF_TAG}", 0))
    tags = array_remove(
        regexp_extract_all(root, lit(f"(?s){_NON_TAG_MARKUP}|(<{_REST_OF_TAG})")), ""
    )
    final_scopes = aggregate(
        transform(tags, strip_attribute_values),
        array(lit(_RESERVED_PREFIXES)),
        update_scopes,
    )
    needs_scope_check = uses_unbound_prefix(
        root, concat(get_declared_prefixes(root_tag), lit(_RESERVED_PREFIXES))
    )
    return when(needs_scope_check, final_scopes.isNull()).otherwise(False)


def mark_leading_text_end(root: Column, element_names: Iterable[str]) -> Column:
    """Insert a marker before the first child of each named element.

    Spark reads these elements as strings, including any child markup.
    """
    start_tag = rf"<(?:{_NAME}:)?(?:{'|'.join(sorted(element_names))})(?=[\s>]){_REST_OF_TAG}(?<!/>)"
    return regexp_replace(
        root,
        rf"(?s){start_tag}(?:[^<]++|{_NON_TAG_MARKUP})*+(?=<[^/])",
        f"$0{_LEADING_TEXT_END_MARKER}",
    )


def own_text(content: Column) -> Column:
    """Return an element's content up to the marker inserted by :func:`mark_leading_text_end`."""
    return substring_index(content, _LEADING_TEXT_END_MARKER, 1)
