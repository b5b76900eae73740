"""Parse one-record-per-line XML dump files with JVM-side column expressions.

Each dump line is classified as skippable structure (blank, prolog, root tag),
a record (exactly one well-formed empty ``row`` element) or malformed.  Records
are split into attributes with regular expressions and their values decoded, so
the whole parse stays inside Spark's code generation and never leaves the JVM.
Malformed lines are isolated one by one; their neighbours are unaffected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML 1.0 white space and name characters (XML 1.0 fifth edition, productions
# S, NameStartChar and NameChar).
_S = r"[ \t\r\n]"
_NAME_START = (
    r":A-Z_a-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{2FF}\x{370}-\x{37D}"
    r"\x{37F}-\x{1FFF}\x{200C}-\x{200D}\x{2070}-\x{218F}\x{2C00}-\x{2FEF}"
    r"\x{3001}-\x{D7FF}\x{F900}-\x{FDCF}\x{FDF0}-\x{FFFD}\x{10000}-\x{EFFFF}"
)
_NAME_CHAR = _NAME_START + r"\-.0-9\x{B7}\x{300}-\x{36F}\x{203F}-\x{2040}"
# Most names hold only letters, which are found faster than by the full classes.
_NAME = f"(?:[A-Za-z]++(?=[ \\t\\r\\n=])|[{_NAME_START}][{_NAME_CHAR}]*)"
_VALUE = r"""(?:"[^<"]*"|'[^<']*')"""

# One empty row element: <row a="1" b='2'/> or <row a="1"></row>.
RECORD_SHAPE = f"^<row(?:{_S}+{_NAME}{_S}*={_S}*{_VALUE})*{_S}*(?:/>|></row{_S}*>)\\z"
# One attribute: group 1 is the name, group 2 the value with its quotes.  The
# match must start right after ``<row`` or the previous attribute, so the
# search never restarts inside a value.
ATTRIBUTE = f"(?:^<row|\\G){_S}+({_NAME}){_S}*={_S}*({_VALUE})"
# An ampersand that starts neither a reference XML predefines nor a character reference.
BARE_AMPERSAND = r"&(?!(?:lt|gt|amp|apos|quot|#[0-9]+|#x[0-9a-fA-F]+);)"
# Character references except the usual ones for line ends and tabs, which are valid.
CHAR_REFERENCE = r"&#(?!(?:x[9AD]|9|10|13);)(x[0-9a-fA-F]+|[0-9]+);"
# References that plain replacement decodes; an ampersand must come last.
PLAIN_REFERENCES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'", "&#xA;": "\n", "&#xD;": "\r"}
# Characters XML 1.0 forbids anywhere in a document.
FORBIDDEN_CHAR = r"[^\x20-\x{FFFD}\x{10000}-\x{10FFFF}\t\r\n]"
PROLOG = r"^<\?xml([ \t\r\n].*)?\?>\z"

# A record as dumps usually write it: names of letters, one space before each, double
# quotes, and no references but those of PLAIN_REFERENCES and ``&amp;``.  Such a line is
# split at its quotes, which takes a fraction of the time of the general expressions.
_CONTROLS = "".join(rf"\x{code:02X}" for code in range(32) if code not in (9, 10, 13))
USUAL_RECORD = f"""^<row(?: [A-Za-z]++="(?:[^<&"{_CONTROLS}]++|&(?:lt|gt|amp|quot|apos|#xA|#xD);)*+")++ ?/>\\z"""


def clean_line(line: Column) -> Column:
    """Strip one trailing CR, a leading byte-order mark, then spaces and tabs."""
    no_cr = F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)
    no_bom = F.when(no_cr.startswith("\ufeff"), F.substring(no_cr, F.lit(2), F.length(no_cr))).otherwise(no_cr)
    return F.btrim(no_bom, F.lit(" \t"))


def is_structure(clean: Column, root: str) -> Column:
    """Blank lines, the XML prolog and the file's own root tags are skipped."""
    return (
        (clean == "")
        | (clean.startswith("<?xml") & clean.rlike(PROLOG))
        | clean.isin(f"<{root}>", f"</{root}>")
    )


def _valid_code_point(ref: Column) -> Column:
    """True when a character reference body (``x1F`` or ``31``) names an XML Char."""
    is_hex = ref.startswith("x")
    digits = F.regexp_replace(ref, r"^x?0*", "")
    short = F.when(is_hex, F.length(digits) <= 6).otherwise(F.length(digits) <= 7)
    cp = F.when(
        is_hex, F.conv(F.when(digits == "", F.lit("0")).otherwise(digits), 16, 10)
    ).otherwise(F.when(digits == "", F.lit("0")).otherwise(digits)).cast("bigint")
    in_range = (
        cp.isin(0x9, 0xA, 0xD)
        | cp.between(0x20, 0xD7FF)
        | cp.between(0xE000, 0xFFFD)
        | cp.between(0x10000, 0x10FFFF)
    )
    return short & in_range


def is_usual(clean: Column) -> Column:
    """True for lines of the form of USUAL_RECORD, which are records unless a name repeats."""
    return clean.rlike(USUAL_RECORD) & ~clean.contains("\ufffe") & ~clean.contains("\uffff")


def usual_items(clean: Column) -> Column:
    """Names and encoded values of a usual line in turn, and what ends the line."""
    return F.split(F.substr(clean, F.lit(5)), '"')


def usual_names(items: Column) -> Column:
    names = F.filter(items, lambda item, i: (i % 2 == 0) & item.endswith("="))
    return F.transform(names, lambda name: F.btrim(name, F.lit(" =")))


def usual_values(items: Column) -> Column:
    return F.transform(F.filter(items, lambda _, i: i % 2 == 1), lambda v: F.when(v.contains("&"), _decode_plain(v)).otherwise(v))


def _decode_plain(text: Column) -> Column:
    for reference, char in PLAIN_REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(char))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def all_differ(names: Column) -> Column:
    return F.size(F.array_distinct(names)) == F.size(names)


def attribute_names(clean: Column) -> Column:
    return F.regexp_extract_all(clean, F.lit(ATTRIBUTE), 1)


def is_record(clean: Column) -> Column:
    """Exactly one well-formed XML 1.0 empty element named ``row``."""
    names = attribute_names(clean)
    refs = F.regexp_extract_all(clean, F.lit(CHAR_REFERENCE), 1)
    return F.when(is_usual(clean), all_differ(usual_names(usual_items(clean)))).otherwise(
        clean.rlike(RECORD_SHAPE)
        & ~clean.rlike(FORBIDDEN_CHAR)
        & ~clean.rlike(BARE_AMPERSAND)
        & (~clean.contains("&#") | F.forall(refs, _valid_code_point))
        & all_differ(names)
    )


def line_kind(clean: Column, root: str) -> Column:
    """``structure``, ``record`` or ``malformed``."""
    return (
        F.when(is_structure(clean, root), F.lit("structure"))
        .when(is_record(clean), F.lit("record"))
        .otherwise(F.lit("malformed"))
    )


def _code_point_char(cp: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")


def _decode_reference(name: Column) -> Column:
    digits = F.regexp_replace(name, "^#x?0*", "")
    cp = F.when(name.startswith("#x"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("bigint")
    return (
        F.when(name == "lt", F.lit("<"))
        .when(name == "gt", F.lit(">"))
        .when(name == "amp", F.lit("&"))
        .when(name == "apos", F.lit("'"))
        .when(name == "quot", F.lit('"'))
        .otherwise(_code_point_char(cp))
    )


def decode_text(raw: Column) -> Column:
    """Decode entity and character references; all else is kept.

    Usual references are replaced one kind after the other, ``&amp;`` last, so
    a decoded ``&`` never starts a second reference.  Text with other character
    references is split at every ``&``; each piece after the first starts with
    a reference name up to ``;``.
    """
    plain = raw
    for reference, char in PLAIN_REFERENCES.items():
        plain = F.replace(plain, F.lit(reference), F.lit(char))
    pieces = F.split(raw, "&", -1)
    decoded = F.transform(
        pieces,
        lambda p, i: F.when(i == 0, p).otherwise(
            F.concat(
                _decode_reference(F.substring_index(p, ";", 1)),
                F.substr(p, F.instr(p, ";") + 1),
            )
        ),
    )
    return (
        F.when(~raw.contains("&"), raw)
        .when(~plain.contains("&#"), F.replace(plain, F.lit("&amp;"), F.lit("&")))
        .otherwise(F.array_join(decoded, ""))
    )


def attribute_map(clean: Column) -> Column:
    """Map of attribute name to decoded value; call on records only.

    Values are unquoted and decoded in one pass over the value array, so the
    decoder appears once in the generated code however many fields are read.
    """
    raw = F.regexp_extract_all(clean, F.lit(ATTRIBUTE), 2)
    decoded = F.transform(raw, lambda q: decode_text(F.substring(q, F.lit(2), F.length(q) - 2)))
    return F.map_from_arrays(attribute_names(clean), decoded)


def attribute(attrs: Column, name: str) -> Column:
    """Decoded value of one attribute; NULL when absent, '' when empty."""
    return F.try_element_at(attrs, F.lit(name))
