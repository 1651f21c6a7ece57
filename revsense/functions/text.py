"""Review text expressions: cleaning, markup removal and model-text composition.

All functions take and return Spark ``Column`` objects and run inside
whole-stage code generation; none needs a Python UDF. Patterns use Unicode
classes (``\\p{L}``, ``\\p{N}``, ``\\p{Nd}``) because Java's ``\\w`` and
``\\d`` are ASCII-only and would split accented words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters that are neither letters, numbers nor underscore.
PUNCTUATION_RUN = r"[^\p{L}\p{N}_]+"
# A run of decimal digits in any script.
DIGIT_RUN = r"\p{Nd}+"
# Characters with the Unicode White_Space property.
WHITE_SPACE = (r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
# A web link: from http://, https:// or www. up to the next white space.
URL = r"(?:https?://|www\.)[^" + WHITE_SPACE + r"]*"
# An HTML-like tag: '<' to the first '>' on the same line.
HTML_TAG = r"<[^>\n]*>"

EMPTY_REVIEW = "empty_review"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: Column | str) -> Column:
    """Lower-case, turn every punctuation run into one space, trim spaces."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), PUNCTUATION_RUN, " "))


def strip_urls(c: Column | str) -> Column:
    """Delete links starting with http://, https:// or www. up to white space."""
    return F.regexp_replace(_col(c), URL, "")


def strip_html(c: Column | str) -> Column:
    """Delete each '<...>' tag that closes on the same line."""
    return F.regexp_replace(_col(c), HTML_TAG, "")


def strip_digits(c: Column | str) -> Column:
    """Delete runs of decimal digits, leaving the characters around them."""
    return F.regexp_replace(_col(c), DIGIT_RUN, "")


def clean_text(c: Column | str, strip_markup: bool = False) -> Column:
    """Training-text cleaning: normalise, then delete digit runs.

    Punctuation is removed before anything else, so by default links and tags
    are split into words rather than removed ('<b>Bold</b>' gives
    'b bold b'). ``strip_markup=True`` removes links and tags first. Digits go
    after trimming, so their surrounding spaces stay. Null stays null.
    """
    x = _col(c)
    if strip_markup:
        x = strip_html(strip_urls(x))
    return strip_digits(normalize_text(x))


def compose_text(summary: Column | str, body: Column | str) -> Column:
    """Model input text: headline, one space, body; blank text gets a placeholder.

    A null part counts as the empty string and the space is always there.
    Text made only of U+0020 spaces becomes 'empty_review'; other white space
    (tab, newline, no-break space) is kept as text.
    """
    joined = F.concat(F.coalesce(_col(summary), F.lit("")), F.lit(" "),
                      F.coalesce(_col(body), F.lit("")))
    return F.when(F.trim(joined) == "", F.lit(EMPTY_REVIEW)).otherwise(joined)


def model_text(summary: Column | str, body: Column | str) -> Column:
    """The text a classifier sees: the composition of the cleaned parts."""
    return compose_text(clean_text(summary), clean_text(body))


def stored_model_text(c: Column | str) -> Column:
    """The text a classifier sees for a stored, already composed text."""
    cleaned = clean_text(c)
    return F.when(F.coalesce(F.trim(cleaned), F.lit("")) == "", F.lit(EMPTY_REVIEW)).otherwise(cleaned)
