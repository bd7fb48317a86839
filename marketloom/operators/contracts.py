"""Record contracts: typed columns with required, length, value-set and URL rules.

``enforce_contract`` trims strings, drops columns the contract does not name,
fills defaults, casts to the declared types, and lists for every row the rules
it breaks, in contract order. Valid rows and rejects (with their reasons) are
split by the caller, so one bad row never fails a whole load.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import cleaning as C

# An absolute http or https address with a host.
URL_PATTERN = r"^https?://[^\s/?#]+[^\s]*$"


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "string"
    required: bool = False
    min_len: int | None = None
    max_len: int | None = None
    values: Sequence[str] | None = None
    url: bool = False
    default: object = None


@dataclass(frozen=True)
class Contract:
    fields: Sequence[Field] = field(default_factory=tuple)


def check_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed`` (names of the rules a row breaks, in rule order) and ``valid``."""
    failed = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return df.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)


def first_broken(*rules: tuple[str, Column]) -> Column:
    """The name of the first rule that a record breaks, null if it keeps them all."""
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules])


def enforce_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Conform ``df`` to ``contract`` and mark each row with the rules it breaks."""
    raws = []
    for f in contract.fields:
        raw = F.col(f.name) if f.name in df.columns else F.lit(None).cast("string")
        if f.type == "string":
            raw = C.strip(raw.cast("string"))
        if f.default is not None:
            raw = F.coalesce(raw, F.lit(f.default))
        raws.append(raw.alias(f"_raw_{f.name}"))
    staged = df.select(*raws)
    values = [(F.col(f"_raw_{f.name}") if f.type == "string" else F.col(f"_raw_{f.name}").try_cast(f.type)).alias(f.name) for f in contract.fields]
    conformed = staged.select(*values, *[f"_raw_{f.name}" for f in contract.fields])
    rules = []
    for f in contract.fields:
        c, raw = F.col(f.name), F.col(f"_raw_{f.name}")
        if f.required:
            rules.append((f"{f.name}_missing", c.isNull() | ((c == "") if f.type == "string" else F.lit(False))))
        if f.type != "string":
            rules.append((f"{f.name}_type", raw.isNotNull() & c.isNull()))
        if f.min_len is not None:
            rules.append((f"{f.name}_too_short", F.length(c) < f.min_len))
        if f.max_len is not None:
            rules.append((f"{f.name}_too_long", F.length(c) > f.max_len))
        if f.values is not None:
            rules.append((f"{f.name}_value", c.isNotNull() & ~c.isin(list(f.values))))
        if f.url:
            rules.append((f"{f.name}_url", c.isNotNull() & ~c.rlike(URL_PATTERN)))
    return check_rules(conformed, rules).drop(*[f"_raw_{f.name}" for f in contract.fields])


# Contracts of the keyed tables the feed loads write.
STOCKS_MASTER = Contract((
    Field("symbol", required=True, min_len=1, max_len=32),
    Field("exchange", required=True, values=("NSE", "BSE", "BOTH")),
    Field("isin", min_len=12, max_len=12),
    Field("company_name", required=True),
    Field("sector"),
    Field("industry"),
    Field("market_cap_cr", "double"),
    Field("listing_date", "date"),
    Field("is_active", "boolean", default=True),
))
STOCK_PRICES = Contract((
    Field("symbol", required=True),
    Field("open", "double"), Field("high", "double"), Field("low", "double"), Field("close", "double"), Field("ltp", "double"),
    Field("volume", "bigint"),
    Field("ts", "timestamp", required=True),
))
MUTUAL_FUNDS = Contract((
    Field("scheme_code", required=True),
    Field("isin_payout"), Field("isin_growth"),
    Field("scheme_name", required=True),
    Field("amc_name"), Field("category"),
    Field("nav", "double", required=True),
    Field("nav_date", "date", required=True),
))
COMPANY_FILINGS = Contract((
    Field("symbol", required=True),
    Field("filing_type", values=(
        "BOARD_MEETING", "CORPORATE_ACTION", "DIVIDEND", "BONUS", "SPLIT", "RIGHTS", "BUYBACK", "SHAREHOLDING", "RESULTS",
        "ANNUAL_REPORT", "ANNOUNCEMENT", "OTHER",
    )),
    Field("title", required=True),
    Field("document_url", url=True),
    Field("filing_date", "timestamp", required=True),
))
COMPANY_NEWS = Contract((
    Field("symbol", required=True),
    Field("headline", required=True),
    Field("url_hash", required=True, min_len=64, max_len=64),
    Field("full_url", required=True, url=True),
    Field("published_at", "timestamp", required=True),
))
MOVERS = Contract((
    Field("symbol", required=True),
    Field("type", required=True, values=("gainer", "loser")),
    Field("ltp", "double", required=True),
    Field("change_pct", "double", required=True),
    Field("volume", "bigint"),
    Field("ts", "timestamp", required=True),
))
