"""Column expressions for cleaning event text.

Everything here returns a ``Column`` built from Spark's built-in functions, so
the work stays inside whole-stage code generation on the executors.  Regular
expressions are written for Java's engine with explicit Unicode classes, so a
"word character" means a letter, a digit or an underscore in any script.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when trimming (every character below
# U+3001 whose str.isspace() is true).
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# A word character, and the lookarounds that act as word boundaries.
WORD = r"[\p{L}\p{N}_]"
WB_LEFT = r"(?<![\p{L}\p{N}_])"
WB_RIGHT = r"(?![\p{L}\p{N}_])"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Trim every kind of white space (Spark's ``trim`` only removes spaces)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or NULL when the value is NULL or blank."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)


def is_blank(c: str | Column) -> Column:
    return F.coalesce(F.length(trim_ws(c)) == 0, F.lit(True))


def collapse_ws(c: str | Column) -> Column:
    """Collapse each run of white space to one space and trim."""
    return trim_ws(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def whole_word(term: str, flags: str = "") -> str:
    """Regex matching ``term`` literally as a whole word (not inside a longer word).

    The character before it is checked last: a search for a literal skips over most of
    a text, while a leading lookbehind is tried at every character.
    """
    prefix = f"(?{flags})" if flags else ""
    quoted = java_quote(term)
    return f"{prefix}{quoted}(?<!{WORD}{quoted}){WB_RIGHT}"


def nonempty(c: str | Column) -> Column:
    """The value, or NULL when it is NULL or the empty string."""
    x = col_of(c)
    return F.when(F.length(x) > 0, x)


def java_quote(term: str) -> str:
    """Quote a literal for a Java regex."""
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def strip_markup(c: str | Column) -> Column:
    """Tags become spaces, four entities are decoded in order, white space collapses.

    NULL stays NULL.
    """
    x = F.regexp_replace(col_of(c), r"<[^>]+>", " ")
    for entity, char in (("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")):
        x = F.replace(x, F.lit(entity), F.lit(char))
    return collapse_ws(x)


# Boilerplate removed before classification: a virtual-event notice (to the end
# of its line) and three tails that run to the end of the text.
BOILERPLATE_LINE = "this is a virtual event"
BOILERPLATE_TAILS = (
    "for more information contact",
    "visit our website",
    "register online here",
)
# Whole words removed, case-sensitively, because they leak the source's style.
STOP_PHRASES = ("room", "limited", "will be", "1st")


def without_boilerplate(title: str | Column, description: str | Column) -> Column:
    """Title and description joined by one space, with boilerplate removed and white space as it is.

    Whole batches are searched by Arrow's expressions, whose time doesn't depend on the number of phrases.
    """
    left, right = r"(^|[^\pL\pN_])", r"($|[^\pL\pN_])"
    any_case = lambda phrase: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in phrase)
    line = left + any_case(BOILERPLATE_LINE) + r"[^\n]*"
    tail = f"(?s){left}(?:{'|'.join(map(any_case, BOILERPLATE_TAILS))})(?:$|[^\\pL\\pN_].*)"
    phrases = f"{left}(?:{'|'.join(map(re.escape, STOP_PHRASES))}){right}"

    @F.arrow_udf("string")
    def cut(texts: pa.Array) -> pa.Array:
        for pattern in (line, tail):
            texts = pc.replace_substring_regex(texts, pattern, r"\1 ")
        # Neighbouring phrases share the character between them, so every other one is left to a second pass.
        for _ in range(2):
            texts = pc.replace_substring_regex(texts, phrases, r"\1 \2")
        return texts

    return cut(F.concat(F.coalesce(col_of(title), F.lit("")), F.lit(" "), F.coalesce(col_of(description), F.lit(""))))


def strip_boilerplate(title: str | Column, description: str | Column) -> Column:
    """Title and description joined by one space, with boilerplate removed."""
    return collapse_ws(without_boilerplate(title, description))


def slug(c: str | Column, sep: str = "_") -> Column:
    """Lowercase, runs outside a-z0-9 become ``sep``, outer separators removed."""
    x = F.regexp_replace(F.lower(col_of(c)), r"[^a-z0-9]+", sep)
    return F.regexp_replace(x, "^" + re.escape(sep) + "+|" + re.escape(sep) + "+$", "")


def url_without_query(c: str | Column) -> Column:
    """URL with query, fragment and trailing slashes removed."""
    x = F.regexp_replace(col_of(c), r"[?#].*$", "")
    return F.regexp_replace(x, r"/+$", "")


def url_host(c: str | Column) -> Column:
    """Lowercased authority of a URL without user part or port ('' when absent)."""
    auth = F.regexp_extract(col_of(c), r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    auth = F.regexp_replace(auth, r"^.*@", "")
    auth = F.regexp_replace(auth, r":[0-9]*$", "")
    return F.lower(auth)


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Translation table for accent folding, derived from Unicode data.

    Maps each Basic Multilingual Plane character whose compatibility
    decomposition, with combining marks dropped, is one other character to that
    character, and deletes combining marks.
    """
    src, dst, drop = [], [], []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(ch):
            drop.append(ch)
            continue
        folded = "".join(x for x in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(x))
        if len(folded) == 1 and folded != ch:
            src.append(ch)
            dst.append(folded)
    return "".join(src) + "".join(drop), "".join(dst)


def fold_accents(c: str | Column) -> Column:
    """Compatibility-decompose and drop combining marks (one character to one)."""
    src, dst = _accent_table()
    x = col_of(c)
    # A text with as many bytes as characters is plain ASCII.
    return F.when(F.octet_length(x) == F.length(x), x).otherwise(F.translate(x, src, dst))


# Tokens: maximal runs of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokens(c: str | Column) -> Column:
    """Lowercased, accent-folded tokens of a text (empty array for NULL)."""
    return F.regexp_extract_all(fold_accents(F.lower(F.coalesce(col_of(c), F.lit("")))),
                                F.lit(TOKEN_PATTERN), 0)


def spaced_words(c: str | Column) -> Column:
    """The text that ``tokens`` searches, ending in a space; beyond ASCII it keeps only word characters and spaces."""
    x = fold_accents(F.lower(F.coalesce(col_of(c), F.lit(""))))
    plain = F.when(F.octet_length(x) == F.length(x), x).otherwise(F.regexp_replace(x, r"[^\p{L}\p{N}_]+", " "))
    return F.concat(plain, F.lit(" "))


def unigrams_and_bigrams(tok: Column) -> Column:
    """Tokens followed by each adjacent pair joined by one space."""
    pairs = F.zip_with(tok, F.slice(F.concat(tok, F.array(F.lit(None).cast("string"))), 2, 1 << 30),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.concat(tok, F.filter(pairs, lambda p: p.isNotNull()))


def resolve_url(base: str | Column, href: str | Column) -> Column:
    """``href`` resolved against the page URL ``base`` (absolute, scheme-relative,
    root-relative, query-only, fragment-only and relative paths with dot segments)."""
    b, h = col_of(base), trim_ws(href)
    scheme = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)
    origin = F.regexp_extract(b, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
    no_frag = F.regexp_replace(b, r"#.*$", "")
    no_query = F.regexp_replace(b, r"[?#].*$", "")
    path_dir = F.regexp_extract(no_query, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*(?:/(?:[^/]*/)*)?)", 1)
    rel = F.concat(F.when(path_dir.endswith("/"), path_dir).otherwise(F.concat(path_dir, F.lit("/"))), h)
    rel = F.regexp_replace(rel, r"/\./", "/")
    for _ in range(4):
        rel = F.regexp_replace(rel, r"(://[^/]*)?/[^/]+/\.\./", "$1/")
    return (F.when(h.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), h)
            .when(h.startswith("//"), F.concat(scheme, F.lit(":"), h))
            .when(h.startswith("/"), F.concat(origin, h))
            .when(h.startswith("?"), F.concat(no_query, h))
            .when(h.startswith("#"), F.concat(no_frag, h))
            .when(F.length(h) == 0, no_frag)
            .otherwise(rel))
