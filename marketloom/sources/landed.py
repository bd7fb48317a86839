"""Scans of the landing table: one row per fetch attempt with its raw body.

Every scan keeps the input order ``(fetched_at, payload_id, pos)`` because
the merge rules downstream are first-wins or last-wins in that order. ``pos``
is the position of a record inside its payload body.

The ``..._records`` scans give every record with ``reason``, the first record rule
that it breaks, and ``raw``, its content as landed. Loads take the records without a
reason, so what is stored and what is refused come from one parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import cleaning as C
from marketloom.operators.contracts import first_broken

IST = "Asia/Kolkata"
ORDER_COLS = ["fetched_at", "payload_id", "pos"]


def ok_payloads(landed: DataFrame, *entities: str) -> DataFrame:
    """Successful fetches (HTTP 200 with a body) of the given entities."""
    return landed.where(
        (F.col("http_status") == 200) & F.col("body").isNotNull() & F.col("entity").isin(list(entities))
    )


def order_key(*extra: str) -> Column:
    """The input-order key as one comparable struct."""
    return F.struct(*[F.col(c) for c in ORDER_COLS + list(extra)])


def ist_text_to_utc(c, fmt: str) -> Column:
    """A zone-less IST wall-clock text to a UTC instant; null when unparseable."""
    local = F.try_to_timestamp(F.col(c) if isinstance(c, str) else c, F.lit(fmt))
    return F.to_utc_timestamp(local, IST)


def json_records(payloads: DataFrame, array_path: str, keep=("payload_id", "entity", "url", "fetched_at")) -> DataFrame:
    """Explode a JSON array inside each body into ``(..., timestamp, pos, item)`` variant rows.

    The payload's own ``timestamp`` is read before the array is exploded; a
    column taken from the body afterwards would parse it again for each record.
    """
    v = F.try_parse_json("body")
    stamped = payloads.select(*keep, "body", F.try_variant_get(v, "$.timestamp", "string").alias("timestamp"))
    arr = F.try_variant_get(v, array_path, "array<variant>")
    return stamped.select(*keep, "timestamp", F.posexplode_outer(arr).alias("pos", "item")).where(F.col("pos").isNotNull())


def field(item: str | Column, name: str) -> Column:
    """A JSON field as text; numbers are rendered as their text."""
    item = F.col(item) if isinstance(item, str) else item
    return F.try_variant_get(item, f"$.{name}", "string")


def field_present(item: str | Column, name: str) -> Column:
    """True when a JSON field is not null, not empty text and not numeric zero.

    The text ``"0"`` counts as present; only a JSON number zero falls through.
    """
    item = F.col(item) if isinstance(item, str) else item
    raw = F.try_variant_get(item, f"$.{name}", "variant")
    kind = F.schema_of_variant(raw)
    is_number = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    txt = F.try_variant_get(item, f"$.{name}", "string")
    zero = is_number & (F.try_variant_get(item, f"$.{name}", "double") == 0)
    return raw.isNotNull() & ~F.coalesce(F.is_variant_null(raw), F.lit(False)) & (txt != "") & ~zero


def first_field(item: str | Column, *names: str) -> Column:
    """Python-style ``a or b or c`` over JSON fields: first present, else the last as given."""
    out = field(item, names[-1])
    for name in reversed(names[:-1]):
        out = F.when(F.coalesce(field_present(item, name), F.lit(False)), field(item, name)).otherwise(out)
    return out


def first_field_is_numeric_zero_or_missing(item, *names: str) -> Column:
    """True when no option is present (the value falls back to zero)."""
    present = F.lit(False)
    for name in names:
        present = present | F.coalesce(field_present(item, name), F.lit(False))
    return ~present


def accepted(records: DataFrame) -> DataFrame:
    """The records that break no rule, without the columns about refusal."""
    return records.where(F.col("reason").isNull()).drop("reason", "raw", "entity")


def quote_snapshots(landed: DataFrame) -> DataFrame:
    """Price snapshot rows from quote payloads, before deduplication."""
    return accepted(quote_records(landed))


def quote_records(landed: DataFrame) -> DataFrame:
    """Every quote but the index's own one, with the reason if it is refused.

    ``close`` carries the feed's previousClose, as the feed defines it.
    """
    recs = json_records(ok_payloads(landed, "quotes"), "$.data")
    sym_raw = field("item", "symbol")
    ts = F.coalesce(ist_text_to_utc("timestamp", "dd-MMM-yyyy HH:mm:ss"), F.col("fetched_at"))
    return recs.where(~sym_raw.eqNullSafe(F.lit("NIFTY 50"))).select(
        "entity",
        first_broken(("symbol", C.symbol(sym_raw).isNull())).alias("reason"),
        F.to_json("item").alias("raw"),
        "payload_id",
        "fetched_at",
        "pos",
        C.symbol(sym_raw).alias("symbol"),
        ts.alias("ts"),
        C.numeric_text(field("item", "open")).alias("open"),
        C.numeric_text(field("item", "dayHigh")).alias("high"),
        C.numeric_text(field("item", "dayLow")).alias("low"),
        C.numeric_text(field("item", "previousClose")).alias("close"),
        C.numeric_text(field("item", "lastPrice")).alias("ltp"),
        C.numeric_text(field("item", "totalTradedVolume"), "long").alias("volume"),
    )


def mover_rows(landed: DataFrame) -> DataFrame:
    """Gainer and loser rows, each stamped with its payload's fetch time."""
    return accepted(mover_records(landed))


def mover_records(landed: DataFrame) -> DataFrame:
    """Every gainer and loser, with the reason if it is refused."""
    recs = json_records(ok_payloads(landed, "gainers", "losers"), "$.NIFTY.data")
    ltp_txt = first_field("item", "ltp", "lastPrice")
    chg_txt = first_field("item", "perChange", "pChange")
    vol_txt = first_field("item", "tradedQuantity", "totalTradedVolume")

    def strict_number(txt: Column, fallback_to_zero: Column) -> Column:
        return F.when(fallback_to_zero | txt.isNull() | (txt == ""), F.lit(0.0)).otherwise(txt.try_cast("double"))

    ltp_zero = first_field_is_numeric_zero_or_missing("item", "ltp", "lastPrice")
    chg_zero = first_field_is_numeric_zero_or_missing("item", "perChange", "pChange")
    out = recs.select(
        "entity",
        F.to_json("item").alias("raw"),
        "payload_id",
        "fetched_at",
        "pos",
        C.symbol(field("item", "symbol")).alias("symbol"),
        F.when(F.col("entity") == "gainers", F.lit("gainer")).otherwise(F.lit("loser")).alias("type"),
        F.col("fetched_at").alias("ts"),
        strict_number(ltp_txt, ltp_zero).alias("ltp"),
        strict_number(chg_txt, chg_zero).alias("change_pct"),
        C.numeric_text(vol_txt, "long").alias("volume"),
    )
    unread = F.col("ltp").isNull() | F.col("change_pct").isNull()
    return out.withColumn("reason", first_broken(("symbol", F.col("symbol").isNull()), ("number", unread)))


def index_rows(landed: DataFrame) -> DataFrame:
    """Index level rows; those without a name are dropped."""
    return accepted(index_records(landed))


def index_records(landed: DataFrame) -> DataFrame:
    """Every index level, with the reason if it is refused."""
    recs = json_records(ok_payloads(landed, "indices"), "$.data")
    name = C.strip(first_field("item", "indexSymbol", "index"))
    ts = F.coalesce(ist_text_to_utc("timestamp", "dd-MMM-yyyy HH:mm"), F.col("fetched_at"))
    return recs.select(
        "entity",
        first_broken(("index_name", name.isNull() | (name == ""))).alias("reason"),
        F.to_json("item").alias("raw"),
        "payload_id",
        "fetched_at",
        "pos",
        name.alias("index_name"),
        ts.alias("ts"),
        C.numeric_text(field("item", "open")).alias("open"),
        C.numeric_text(field("item", "high")).alias("high"),
        C.numeric_text(field("item", "low")).alias("low"),
        C.numeric_text(first_field("item", "last", "previousClose")).alias("close"),
        C.numeric_text(field("item", "percentChange")).alias("change_pct"),
        C.numeric_text(field("item", "advances"), "int").alias("advances"),
        C.numeric_text(field("item", "declines"), "int").alias("declines"),
    )


def _optional_text(c: Column) -> Column:
    s = C.strip(c)
    return F.when(s != "", s)


def master_rows(landed: DataFrame) -> DataFrame:
    """Exchange master rows that have a symbol; one whose ISIN has an odd length is reported but stays."""
    records = master_records(landed).withColumnRenamed("raw", "raw_payload")
    return records.where(F.col("symbol").isNotNull()).drop("reason", "entity")


def master_records(landed: DataFrame) -> DataFrame:
    """Every exchange master record, from a bare array or a ``{Table: [...]}`` body, with the reason if a rule is broken."""
    payloads = ok_payloads(landed, "master")
    v = F.try_parse_json("body")
    arr = F.coalesce(F.try_variant_get(v, "$.Table", "array<variant>"), F.try_variant_get(v, "$", "array<variant>"))
    recs = payloads.select("entity", "payload_id", "fetched_at", F.posexplode_outer(arr).alias("pos", "item")).where(
        F.col("pos").isNotNull()
    )
    sym = first_field("item", "scrip_id", "ScripID", "SC_ID")
    rows = recs.select(
        "entity",
        "payload_id",
        "fetched_at",
        "pos",
        C.symbol(C.strip(sym)).alias("symbol"),
        _optional_text(first_field("item", "SCRIP_CD", "Scripcode")).alias("bse_code"),
        _optional_text(first_field("item", "ISIN_NUMBER", "ISIN")).alias("isin"),
        _optional_text(first_field("item", "scrip_name", "Scripname")).alias("company_name"),
        _optional_text(first_field("item", "INDUSTRY", "Industry")).alias("industry"),
        _optional_text(first_field("item", "SECTOR_NAME", "Sector")).alias("sector"),
        F.to_json("item").alias("raw"),
    )
    return rows.withColumn("reason", first_broken(("symbol", F.col("symbol").isNull()), ("isin", F.length("isin") != 12)))


FILING_LINK_BASE = "https://www.bseindia.com/xml-data/corpfiling/AttachLive/"


def filing_records(landed: DataFrame) -> DataFrame:
    """Raw announcement records with their category text."""
    recs = json_records(ok_payloads(landed, "filings"), "$.Table")
    return recs.where(F.col("item").isNotNull()).select(
        "payload_id",
        "fetched_at",
        "pos",
        "item",
        first_field("item", "CATEGORYNAME", "NEWS_SUBJECT").alias("category_text"),
    )
