"""marketloom: Spark jobs for Indian equity and mutual-fund market data.

Landed feed payloads (exchange JSON, fund NAV text files, company and news
HTML pages) are scanned into typed rows, merged into keyed tables, and
queried for prices, bars, indicators, fund analytics, research views and
data-quality checks. Every job is a DataFrame transformation planned by
Catalyst; Python runs only inside Arrow-batched pandas steps where Spark has
no native operator (HTML extraction, recurrences, option pricing).
"""

__version__ = "0.1.0"
