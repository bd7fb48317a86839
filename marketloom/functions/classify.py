"""Rule-based labels for names, categories and statement periods.

All rules are ordered ``when`` chains over lower-cased text: the first match
wins, exactly as a reader of the rule tables below would apply them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Fund plan classes: (words the lower-cased scheme name must all contain, class).
PLAN_RULES = [
    (("direct", "growth"), "Direct - Growth"),
    (("direct", "dividend"), "Direct - Dividend"),
    (("regular", "growth"), "Regular - Growth"),
    (("regular", "dividend"), "Regular - Dividend"),
    (("growth",), "Growth"),
]
# After those, either word gives the income-distribution class.
IDCW_WORDS = ("dividend", "idcw")


def plan_class(name) -> Column:
    """Plan class of a scheme name; a direct IDCW plan is plain 'IDCW'."""
    low = F.lower(_col(name))
    expr = None
    for words, label in PLAN_RULES:
        cond = F.lit(True)
        for w in words:
            cond = cond & low.contains(w)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    idcw = low.contains(IDCW_WORDS[0]) | low.contains(IDCW_WORDS[1])
    return expr.when(idcw, F.lit("IDCW")).otherwise(F.lit(None).cast("string"))


# Filing types by the first phrase the lower-cased category text contains.
FILING_RULES = [
    ("board meeting", "BOARD_MEETING"),
    ("dividend", "DIVIDEND"),
    ("bonus", "BONUS"),
    ("split", "SPLIT"),
    ("rights", "RIGHTS"),
    ("buyback", "BUYBACK"),
    ("shareholding", "SHAREHOLDING"),
    ("result", "RESULTS"),
    ("annual report", "ANNUAL_REPORT"),
    ("corporate action", "CORPORATE_ACTION"),
    ("announcement", "ANNOUNCEMENT"),
]


def filing_type(category) -> Column:
    """Filing type of an announcement category; 'OTHER' when nothing matches."""
    low = F.lower(F.coalesce(_col(category), F.lit("")))
    expr = None
    for phrase, label in FILING_RULES:
        cond = low.contains(phrase)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("OTHER"))


# Month words that name a quarter end on statement headers (case-sensitive).
QUARTER_MONTHS = {"Mar": 3, "Jun": 6, "Sep": 9, "Dec": 12, "March": 3, "June": 6, "September": 9, "December": 12}


def period_end(label) -> Column:
    """Statement column label to a period end date.

    'FY24' or 'FY 2024' is 31 March of that year. A quarter month word and a
    four-digit year give day 28 of that month. Anything else is null.
    """
    s = _col(label)
    fy = F.regexp_extract(s, r"^FY ?(\d{2}|\d{4})$", 1)
    fy_year = F.when(F.length(fy) == 2, F.lit(2000) + fy.cast("int")).when(F.length(fy) == 4, fy.cast("int"))
    month_word = F.regexp_extract(s, r"^(Mar|Jun|Sep|Dec|March|June|September|December) (\d{4})$", 1)
    month_year = F.regexp_extract(s, r"^(Mar|Jun|Sep|Dec|March|June|September|December) (\d{4})$", 2)
    months = F.create_map(*[F.lit(x) for kv in QUARTER_MONTHS.items() for x in kv])
    month = F.try_element_at(months, month_word)
    return (
        F.when(fy_year.isNotNull(), F.make_date(fy_year, F.lit(3), F.lit(31)))
        .when(month.isNotNull(), F.make_date(month_year.cast("int"), month, F.lit(28)))
        .otherwise(F.lit(None).cast("date"))
    )


# Broker rating vocabulary, upper-cased, and the class each word belongs to.
RATING_MAP = {
    "BUY": "BUY",
    "STRONG BUY": "BUY",
    "ACCUMULATE": "ACCUMULATE",
    "ADD": "ACCUMULATE",
    "HOLD": "HOLD",
    "NEUTRAL": "HOLD",
    "REDUCE": "REDUCE",
    "SELL": "SELL",
}


def rating_class(rating) -> Column:
    """Broker rating text mapped to its rating class, ignoring case and padding; null when unknown."""
    mapping = F.create_map(*[F.lit(x) for kv in RATING_MAP.items() for x in kv])
    return F.try_element_at(mapping, F.upper(F.trim(_col(rating))))


def broker_key(name) -> Column:
    """Broker names compare after trimming and ignoring case."""
    return F.upper(F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", ""))
