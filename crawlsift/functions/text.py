"""Column expressions for crawled text: decoding, lines, links, tokens and matches.

Everything here returns a ``Column`` built from Spark's built-in functions, so it
stays inside the JVM and whole-stage code generation. The regular expressions are
Java regexes, as Spark evaluates them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, a lone CR or a lone LF (CRLF is tried first).
EOL = r"\r\n|\r|\n"
# One line end at the very end of the text (``\z``: not before a final line end).
TAIL = r"(?:\r\n|\r|\n)\z"
# The first physical line of a text.
FIRST_LINE = r"^[^\r\n]*"
# A token: a maximal run of characters other than the five whitespace characters
# of Java's StringTokenizer: space, tab, LF, CR and form feed. Vertical tab and
# no-break space are token characters.
TOKEN = r"[^ \t\n\r\f]+"
# One line together with its line end, or an unterminated last line.
LINE_WITH_END = r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+\z"
# The UTF-8 byte-order mark, as hex.
UTF8_BOM_HEX = "EFBBBF"
# Bonus added to a file's score when the keyword contains the file's path.
PATH_BONUS = 5


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path: str | Column) -> Column:
    """The last '/'-separated segment of a path (the file name)."""
    return F.substring_index(col_of(path), "/", -1)


def is_hidden(path: str | Column) -> Column:
    """True for temporary and marker files: names starting with '.' or '_'."""
    name = last_segment(path)
    return name.startswith(".") | name.startswith("_")


def is_gzip_path(path: str | Column) -> Column:
    return col_of(path).endswith(".gz")


def has_bom(raw: str | Column) -> Column:
    return F.substring(col_of(raw), 1, 3) == F.unhex(F.lit(UTF8_BOM_HEX))


def strip_bom(raw: str | Column) -> Column:
    """Drop one UTF-8 byte-order mark at the start of a binary value."""
    b = col_of(raw)
    return F.when(has_bom(b), b.substr(F.lit(4), F.octet_length(b))).otherwise(b)


def utf8_text(raw: str | Column) -> Column:
    """Binary to string, with every invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(col_of(raw).cast("string"))


def is_valid_utf8_bytes(raw: str | Column) -> Column:
    return F.is_valid_utf8(col_of(raw).cast("string"))


def split_lines(text: str | Column) -> Column:
    """The lines of a text, without their line ends.

    A final line end adds no empty line, blank lines are kept, and an empty
    text has no lines. A null text stays null. CRLF and lone CR are first turned
    into LF with byte-level replaces, so the split is on one literal character
    (no regular expression), which is several times faster.
    """
    norm = F.replace(F.replace(col_of(text), F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n"))
    return _without_empty_last(F.split(norm, "\n"))


def _without_empty_last(parts: Column) -> Column:
    """The parts, less an empty last one; bound to a name, so that the text is split once."""
    return F.transform(
        F.array(parts), lambda p: F.when(F.element_at(p, -1) == "", F.slice(p, 1, F.size(p) - 1)).otherwise(p)
    )[0]


def split_records(text: str | Column, delimiter: str) -> Column:
    """Records cut at each occurrence of a literal delimiter, left to right without overlap.

    A delimiter at the very end adds no empty record; two adjacent delimiters
    give an empty record; an empty text has none.
    """
    if delimiter is None or delimiter == "":
        raise ValueError("the record delimiter must be a non-empty string")
    return _without_empty_last(F.split(col_of(text), java_quote(delimiter)))


def java_quote(literal: str) -> str:
    """A Java regex that matches ``literal`` exactly."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def lines_with_ends(text: str | Column) -> Column:
    """Each line of a text together with its line end (the last one may have none)."""
    t = col_of(text)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(t, F.lit(LINE_WITH_END), 0)
    )


def first_line(text: str | Column) -> Column:
    """A text's first line, untrimmed; null when the text has no line."""
    t = col_of(text)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(F.regexp_extract(t, FIRST_LINE, 0))


def tokens(text: str | Column) -> Column:
    """The whitespace-separated tokens of a text, case and punctuation kept."""
    return F.regexp_extract_all(col_of(text), F.lit(TOKEN), 0)


def matching_count(items: str | Column, keyword: str | None) -> Column:
    """How many elements of a string array contain ``keyword`` as a literal substring.

    A null keyword matches nothing; an empty keyword matches every element.
    """
    if keyword is None:
        return F.lit(0).cast("bigint")
    kw = F.lit(keyword)
    return F.size(F.filter(col_of(items), lambda x: x.contains(kw))).cast("bigint")


def contains_keyword(text: str | Column, keyword: str | None) -> Column:
    if keyword is None:
        return F.lit(False)
    return col_of(text).contains(F.lit(keyword))


def path_bonus(keyword: str | Column | None, path: str | Column) -> Column:
    """5 when the keyword contains the file's path, else 0 (a null keyword gives 0)."""
    if keyword is None:
        return F.lit(0).cast("bigint")
    kw = F.lit(keyword) if isinstance(keyword, str) else keyword
    return F.when(kw.contains(col_of(path)), F.lit(PATH_BONUS)).otherwise(F.lit(0)).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(micros_per_day)).cast("int"))
