"""Text expressions: trimming, slugs and delimited fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``trim`` only removes ASCII spaces, so padding with tabs or no-break
    spaces would survive it.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def topic_slug(c: Column | str) -> Column:
    """Topic name of a region: spaces become ``_`` and apostrophes go."""
    return F.translate(_col(c), " '", "_")


def csv_quote(c: Column | str, sep: str) -> Column:
    """One field of a delimited record: quoted only when it has to be.

    A field holding the separator, a double quote or a line break is enclosed in
    double quotes with inner quotes doubled; null becomes the empty field.
    """
    col = _col(c)
    needs = col.rlike(f'[{re.escape(sep)}"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(F.coalesce(col, F.lit("")))


def split_fields(c: Column | str, sep: str) -> Column:
    """Fields of a delimited record, honouring double quotes.

    A field that begins with a quote and whose closing quote ends it may hold
    separators, and doubled quotes in it stand for one.  Any other quote is plain
    text and does not affect its neighbours.  Quantifiers are possessive, so a
    field of any length is matched without backtracking.  Records without a quote
    take the plain split.
    """
    col, s = _col(c), re.escape(sep)
    field = f'{s}("(?:[^"]++|"")*+"(?={s}|\\z)|[^{s}]*+)'
    found = F.regexp_extract_all(F.concat(F.lit(sep), col), F.lit(field), F.lit(1))
    quoted = lambda f: (F.length(f) > 1) & f.startswith('"') & f.endswith('"')
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(~col.contains('"'), F.split(col, s, -1)).otherwise(F.transform(found, lambda f: F.when(quoted(f), inner(f)).otherwise(f)))
