"""String expressions: white-space stripping and ticker normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, the
# information separators 0x1C-0x1F, NEL and every Unicode space separator.
_EDGE_WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(col, rf"^{_EDGE_WS}+|{_EDGE_WS}+$", "")


def clean_ticker(col: Column) -> Column:
    """A peer or list ticker: stripped of edge white space and upper-cased."""
    return F.upper(strip_ws(col))


def split_ticker_list(col: Column) -> Column:
    """Split a comma list into cleaned, non-empty tickers, order and repeats kept."""
    pieces = F.transform(F.split(F.coalesce(col, F.lit("")), ","), clean_ticker)
    return F.filter(pieces, lambda t: F.length(t) > 0)
