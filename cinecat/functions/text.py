"""Text rules used by the catalog queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(as_column(col), r"^\s+|\s+$", "")


def like_pattern(term: str) -> str:
    """The LIKE pattern '%' + term + '%'.

    In the term '%' and '_' are wildcards and a backslash makes the next '%',
    '_' or backslash literal; any other backslash is an ordinary character.
    """
    out = []
    i = 0
    while i < len(term):
        ch = term[i]
        if ch == "\\":
            nxt = term[i + 1] if i + 1 < len(term) else None
            if nxt in ("%", "_", "\\"):
                out.append("\\" + nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


def like_contains(col, term: str) -> Column:
    """Case-sensitive pattern search anywhere in the text; NULL never matches.

    A plain term becomes a pushed-down ``StringContains`` filter.
    """
    return as_column(col).like(like_pattern(term))


def split_members(col, separators: str = ",|", drop=()) -> Column:
    """Split a list-valued text at any of the separator characters.

    Pieces are trimmed, empty pieces and the texts in ``drop`` are removed and a
    piece repeated within one value is kept once, in first-seen order. NULL
    gives NULL. The separator pattern absorbs the white space around each
    separator, so no per-element lambda is needed.
    """
    cls = "[" + "".join("\\" + s if s in "|\\^]-[" else s for s in separators) + "]"
    body = F.regexp_replace(as_column(col), r"^\s+|\s+$", "")
    pieces = F.split(body, r"\s*" + cls + r"\s*", -1)
    for text in [""] + list(drop):
        pieces = F.array_remove(pieces, text)
    return F.array_distinct(pieces)


def nfc(col) -> Column:
    """Unicode NFC composition, evaluated in the JVM by ICU (bundled with Spark)."""
    c = as_column(col)
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))
    return F.when(c.isNotNull(), composed)


def normalize_title(col) -> Column:
    """Unicode NFC, lower case, outer white space removed, inner runs made one space."""
    text = F.lower(nfc(col))
    return F.regexp_replace(trim_spaces(text), r"\s+", " ")


def preview_cell(col, width: int = 20) -> Column:
    """A cell as a console preview shows it: text, NULL as 'NULL', long cells cut to width-3 plus '...'."""
    text = F.coalesce(as_column(col).cast("string"), F.lit("NULL"))
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(text)
