"""Text rules of the raw extracts: missing values, white space and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that a delivered extract uses for "no value", matched exactly (no trimming).
MISSING_TOKENS = (
    "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Unicode white space removed around a status: space, tab, CR, LF, no-break space and
# the other characters Python's str.strip() treats as white space.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is null, empty, or exactly one of MISSING_TOKENS."""
    c = _col(c)
    return c.isNull() | (c == "") | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The value itself, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def fill_missing(c: Column | str, value: str) -> Column:
    """Replace a missing value by a constant; any other value is kept as it is."""
    c = _col(c)
    return F.when(is_missing(c), F.lit(value)).otherwise(c)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    ws = WHITESPACE_CLASS
    return F.regexp_replace(_col(c), rf"^{ws}+|{ws}+$", "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Other characters are unchanged, so 'RE-SUBMITTED' gives 'Re-Submitted' and
    "o'neil 2nd" gives "O'Neil 2Nd". The text is cut after every non-letter, which
    leaves each piece with at most one run of letters at its start; initcap then
    handles each piece.
    """
    pieces = F.split(_col(c), r"(?<=\P{L})")
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def normalize_status(c: Column | str) -> Column:
    """Claim status rule: missing gives null, else strip, then title case.

    A single word of ASCII letters (nearly every status) has nothing to strip. Text of such
    letters and spaces takes initcap, which agrees with title case there; other text takes the
    general rule.
    """
    c = _col(c)
    stripped = strip_unicode(c)
    titled = (
        F.when(c.rlike(r"^[A-Za-z]+\z"), F.initcap(c))
        .when(stripped.rlike("^[A-Za-z ]*$"), F.initcap(stripped))
        .otherwise(title_case(stripped))
    )
    return F.when(~is_missing(c), titled)


# Denial reason categories for root-cause reporting, each with the phrases (regular
# expressions over the lower-cased reason) that put a reason in it. A reason takes the
# first category whose phrases it contains; a missing reason is "unspecified" and any
# other text is "other".
REASON_CATEGORIES = (
    ("authorization", r"authori[sz]ation|autorisation|prior approval|pre-?cert|referral"),
    ("eligibility", r"not eligible|eligibility|coverage terminated"),
    ("coordination_of_benefits", r"coordination of benefits|other payer primary"),
    ("coverage", r"not covered|non-covered|excluded|out-of-network|out of network"),
    ("timely_filing", r"timely filing|filing limit"),
    ("duplicate", r"already adjudicated|duplicate"),
    ("medical_necessity", r"medical necessity|medically necessary|not necessary"),
    ("coding", r"inconsistent with diagnosis|modifier|bundled|coding|procedure code"),
    ("documentation", r"documentation|medical records"),
)


def reason_category(c: Column | str) -> Column:
    """Category of a denial reason text by the phrases of REASON_CATEGORIES.

    The whole text is matched, however long it is.
    """
    c = _col(c)
    text = F.lower(c)
    out = F.when(is_missing(c), F.lit("unspecified"))
    for name, pattern in REASON_CATEGORIES:
        out = out.when(text.rlike(pattern), F.lit(name))
    return out.otherwise(F.lit("other"))
